"""Warehouse tables maintained by upserting incremental loads.

Every merge keeps the maximum or minimum ID per key, so the result is the same regardless of load order,
how rows are split across loads, or whether a load is replayed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by

from barcast.columns import KEYS, TARGET
from barcast.functions.numeric import squared_error
from barcast.operators.errors import with_actuals
from barcast.operators.versions import keep_latest
from barcast.sources.partitioned import Layout, PartitionedTable
from barcast.sources.tables import SCHEMAS

_ACTUALS_SCHEMA = f"symbol string, ts date, bar_id bigint, {TARGET} double"
_RESULTS_SCHEMA = """
    symbol string, ts date, model string, forecast_id bigint, prediction double,
    actual double, squared_error double"""


class WeeklyPrices:
    """Stores the provider's weekly prices in `folder`: the latest version of each week and its `first_bar_id`."""

    def __init__(self, spark: SparkSession, folder: str, layout: Layout = Layout()):
        schema = f"{SCHEMAS['weekly_bars']}, first_bar_id bigint"
        self.table = PartitionedTable(
            spark, folder, schema, layout.settled(spark, folder).levels("ts")
        )

    def update(self, batch: DataFrame) -> None:
        """Upsert a batch of bars by symbol and week."""
        incoming = batch.withColumn("first_bar_id", col("bar_id"))
        latest_values = [
            max_by(name, "bar_id").alias(name)
            for name in batch.columns
            if name not in KEYS
        ]
        first_bar_id = F.min("first_bar_id").alias("first_bar_id")
        self.table.rewrite(
            self.table.partitions_of(batch),
            lambda existing: existing.unionByName(incoming)
            .groupBy(*KEYS)
            .agg(*latest_values, first_bar_id),
        )


class ForecastResults:
    """Stores the latest version of each forecast, with its actual price and squared error once available.

    Consumes batches from `union_forecasts_and_prices`. Prices are also stored, to match forecasts that arrive later.
    """

    def __init__(self, spark: SparkSession, folder: str, layout: Layout = Layout()):
        partition_spec = layout.settled(spark, folder).levels("ts")
        self._actuals = PartitionedTable(
            spark, f"{folder}/actuals", _ACTUALS_SCHEMA, partition_spec
        )
        self.table = PartitionedTable(
            spark, f"{folder}/results", _RESULTS_SCHEMA, partition_spec
        )

    def update(self, batch: DataFrame) -> None:
        """Upsert a batch of forecasts and prices."""
        self._actuals.append(batch.filter("model IS NULL"))
        partitions = self.table.partitions_of(batch)

        def merge(existing: DataFrame) -> DataFrame:
            forecasts = existing.unionByName(
                batch.filter("model IS NOT NULL"), allowMissingColumns=True
            )
            return with_actuals(forecasts, self._actuals.read(partitions)).withColumn(
                "squared_error", squared_error()
            )

        self.table.rewrite(partitions, merge)
        self._actuals.compact(
            partitions, lambda prices: keep_latest(prices, KEYS, "bar_id")
        )
