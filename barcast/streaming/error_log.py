"""Join a forecast stream to a price stream, with no limit on the delay between matching records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from barcast.columns import KEYS, TARGET
from barcast.operators.errors import FORECAST_KEYS
from barcast.operators.versions import keep_earliest
from barcast.streaming.running_errors import RunningErrors


def union_forecasts_and_prices(
    forecasts_df: DataFrame, bars_df: DataFrame
) -> DataFrame:
    """Union both streams so that they share a single checkpoint. Price rows have a null `model`."""
    predictions_df = forecasts_df.select(*FORECAST_KEYS, "forecast_id", "prediction")
    return predictions_df.unionByName(
        bars_df.select(*KEYS, "bar_id", TARGET), allowMissingColumns=True
    )


class ErrorLog(RunningErrors):
    """Joins the earliest version of each forecast to the earliest version of its price and tracks running RMSE.

    Consumes batches from `union_forecasts_and_prices`. Records are buffered in the log until their match arrives.
    """

    name = "error_log"
    schema = """
        symbol string, ts date, model string, prediction double, actual double,
        scored_count bigint, running_rmse double"""
    log_schema = "symbol string, ts date, model string, record_id bigint, value double"

    def entries(self, batch: DataFrame) -> DataFrame:
        entries_df = batch.select(
            *FORECAST_KEYS,
            coalesce("forecast_id", "bar_id").alias("record_id"),
            coalesce("prediction", TARGET).alias("value"),
        )
        return entries_df.na.drop(subset="value")

    def standing(self, entries_df: DataFrame) -> DataFrame:
        return keep_earliest(entries_df, FORECAST_KEYS, "record_id")

    def match(self, recent_df: DataFrame) -> DataFrame:
        forecasts_df = recent_df.filter("model IS NOT NULL").select(
            *FORECAST_KEYS, col("value").alias("prediction")
        )
        prices_df = recent_df.filter("model IS NULL").select(
            *KEYS, col("value").alias("actual")
        )
        return forecasts_df.join(prices_df, list(KEYS))
