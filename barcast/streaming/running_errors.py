"""Maintain forecast logs and their running error incrementally, without reprocessing unchanged history."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from barcast.operators.errors import error_totals, with_carried_error
from barcast.sources.partitioned import Layout, Partition, PartitionedTable
from barcast.sources.scratch import cached, new_scratch_path
from barcast.sources.tables import write_table

# One row per symbol, model and period; `ts` is the date of the period's first forecast.
_TOTALS_SCHEMA = (
    "symbol string, ts date, model string, scored_count bigint, squared_error double"
)


class RunningErrors(ABC):
    """Maintains a table of forecasts, actuals and running RMSE in `folder`, derived from a narrow input log.

    Each symbol in a batch is recomputed from the period of its last forecast before the earliest change, which is
    normally the latest period. Earlier periods contribute only their stored counts and sums of squared errors, so a
    late or corrected row triggers recomputation for its own symbol only.
    """

    name: str
    schema: str
    log_schema: str

    def __init__(self, spark: SparkSession, folder: str, layout: Layout = Layout()):
        layout = layout.settled(spark, folder)
        self._period = expr(layout.period("ts"))
        partition_spec = layout.levels("ts")
        self._scratch = new_scratch_path(spark, "first-days")
        self._log = PartitionedTable(
            spark, f"{folder}/arrivals", self.log_schema, partition_spec
        )
        self._totals = PartitionedTable(
            spark, f"{folder}/totals", _TOTALS_SCHEMA, partition_spec
        )
        self.table = PartitionedTable(
            spark, f"{folder}/{self.name}", self.schema, partition_spec
        )

    @abstractmethod
    def entries(self, batch: DataFrame) -> DataFrame:
        """Convert a batch to the entries to append to the log."""

    @abstractmethod
    def standing(self, entries: DataFrame) -> DataFrame:
        """Deduplicate log entries and drop those superseded within the same week. Dropped entries can be deleted."""

    @abstractmethod
    def match(self, recent_entries: DataFrame) -> DataFrame:
        """Return `symbol`, `ts`, `model`, `prediction` and `actual` from each symbol's recent, deduplicated entries."""

    def update(self, batch: DataFrame) -> None:
        """Append a batch to the log and recompute the affected partitions."""
        dated_rows = batch.filter("ts IS NOT NULL")
        self._log.append(self.entries(dated_rows))
        self._totals.recover()
        start_dates = write_table(self._first_days(dated_rows), self._scratch)
        affected_partitions = self._log.partitions_from(
            self._log.first_partitions(start_dates)
        )
        if affected_partitions:
            self._redo(
                affected_partitions, start_dates.withColumnRenamed("ts", "since")
            )
        self._log.compact(affected_partitions, self.standing)

    def _first_days(self, batch: DataFrame) -> DataFrame:
        """Return each symbol's recompute start date. A row can supply the actual for the previous row, however old."""
        changes = batch.groupBy("symbol").agg(F.min("ts").alias("changed"))
        previous_ts = expr(
            "coalesce(max(ts) FILTER (WHERE ts < changed), min(changed)) AS ts"
        )
        start_dates = (
            changes.join(self._totals.read(), "symbol", "left")
            .groupBy("symbol")
            .agg(previous_ts)
        )
        return start_dates.withColumn("ts", self._period)

    def _redo(self, partitions: list[Partition], start_dates: DataFrame) -> None:
        def replace_rows(table: PartitionedTable, new_rows: DataFrame) -> None:
            def merge(existing: DataFrame) -> DataFrame:
                unchanged = existing.join(start_dates, "symbol", "left").filter(
                    "since IS NULL OR ts < since"
                )
                return unchanged.select(table.columns).union(
                    new_rows.select(table.columns)
                )

            table.rewrite(partitions, merge)

        recent_entries = (
            self._log.read(partitions)
            .join(start_dates, "symbol")
            .filter("ts >= since")
            .drop("since")
        )
        prior_totals = (
            self._totals.read().join(start_dates, "symbol").filter("ts < since")
        )
        with cached(self.match(self.standing(recent_entries))) as matched:
            replace_rows(self.table, with_carried_error(matched, prior_totals))
            # Rewrite the totals last, because everything above is computed from their existing files.
            by_period = matched.groupBy("symbol", "model", self._period.alias("period"))
            replace_rows(
                self._totals, by_period.agg(F.min("ts").alias("ts"), *error_totals())
            )
