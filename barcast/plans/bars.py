"""Queries that aggregate trades into bars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, when

from barcast.columns import KEYS
from barcast.indicators import add_indicators
from barcast.operators.adjust import with_adjusted_close, with_corporate_actions
from barcast.operators.bars import build_intraday_bars, clean_ticks, weekly_bars
from barcast.operators.dataset import add_label, split_by_time
from barcast.operators.errors import mse, rmse
from barcast.operators.vwap import (
    compute_daily_vwap,
    compute_running_vwap,
    with_weekly_vwap,
)
from barcast.sources.tables import read_table


def bars_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly OHLCV bars and trade counts per symbol."""
    return weekly_bars(clean_ticks(read_table(spark, data_dir, "ticks")))


def bars_intraday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 15-minute OHLCV bars and trade counts per symbol."""
    return build_intraday_bars(clean_ticks(read_table(spark, data_dir, "ticks")))


def bars_weekly_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly closes from trades, back-adjusted for dividends and splits."""
    closes_df = bars_weekly(spark, data_dir).select(*KEYS, "close")
    return with_adjusted_close(
        with_corporate_actions(
            closes_df, read_table(spark, data_dir, "corporate_actions")
        )
    )


def vwap_intraday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day's running VWAP at each 15-minute bar."""
    return compute_running_vwap(bars_intraday(spark, data_dir))


def vwap_asof_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest VWAP as of the end of each week in the provider's weekly bars."""
    weeks_df = read_table(spark, data_dir, "weekly_bars").select(*KEYS).distinct()
    return with_weekly_vwap(
        weeks_df, compute_daily_vwap(bars_intraday(spark, data_dir))
    )


def sma_baseline_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the 10-week SMA as a forecast of next week's close on each symbol's latest 20% of weeks."""
    labelled_df = add_label(
        add_indicators(bars_weekly(spark, data_dir), ["SMA"]), target="close"
    )
    is_test = col("split") == "test"
    return (
        split_by_time(labelled_df.filter("sma IS NOT NULL AND label IS NOT NULL"))
        .withColumn("actual", when(is_test, col("label")))
        .groupBy("symbol")
        .agg(
            count_if(~is_test).alias("train_rows"),
            count_if(is_test).alias("test_rows"),
            mse("sma").alias("mse"),
            rmse("sma").alias("rmse"),
        )
    )
