"""Volume-weighted average price (VWAP), accumulated over intraday bars and reset every UTC day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, expr, last, trunc, try_divide

from barcast.columns import KEYS
from barcast.functions.dates import utc_date
from barcast.operators.asof import asof_join
from barcast.operators.bars import build_intraday_bars, merge_bars, clean_ticks


def typical_price() -> Column:
    """Return the mean of a bar's high, low and close."""
    return (col("high") + col("low") + col("close")) / 3


def vwap() -> Column:
    """Return an aggregate expression for the volume-weighted typical price, null if there is no volume."""
    return try_divide(F.sum(typical_price() * col("volume")), F.sum("volume")).alias(
        "vwap"
    )


def compute_running_vwap(intraday_df: DataFrame) -> DataFrame:
    """Compute the day's cumulative volume and VWAP at each bar. The VWAP is null until there is volume."""
    day_window = (
        Window.partitionBy("symbol", "day")
        .orderBy("ts")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_df = intraday_df.withColumn("day", utc_date("ts")).select(
        "symbol",
        "ts",
        F.sum("volume").over(day_window).alias("day_volume"),
        F.sum(typical_price() * col("volume")).over(day_window).alias("turnover"),
    )
    return cumulative_df.select(
        "symbol", "ts", "day_volume", try_divide("turnover", "day_volume").alias("vwap")
    )


def compute_daily_vwap(intraday_df: DataFrame) -> DataFrame:
    """Compute the end-of-day VWAP, with `vwap_ts` set to the start time of the day's last bar."""
    return intraday_df.groupBy("symbol", utc_date("ts").alias("trade_date")).agg(
        count("*").cast("int").alias("bar_count"),
        F.sum("volume").alias("day_volume"),
        F.max("ts").alias("vwap_ts"),
        vwap(),
    )


def compute_daily_vwap_from_ticks(ticks_df: DataFrame) -> DataFrame:
    """Clean raw ticks, aggregate them into intraday bars and apply `compute_daily_vwap`."""
    return compute_daily_vwap(build_intraday_bars(clean_ticks(ticks_df)))


def earliest_week_start(day: Column | str) -> Column:
    """Return the earliest start date of a week that includes `day`."""
    return date_sub(day, 6)


def with_weekly_vwap(weekly_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Add the latest `vwap_ts` and `vwap` as of the end of each week, with no lookback limit.

    Weeks end at midnight, so only end-of-day values can match. Joining daily values instead of intraday
    bars limits even the most active symbol to one row per calendar day.
    """
    vwap_df = daily_df.filter("vwap IS NOT NULL").withColumn(
        "ts", earliest_week_start("trade_date")
    )
    return asof_join(weekly_df, vwap_df.select(*KEYS, "vwap_ts", "vwap"))


def build_weekly_bars_with_vwap(intraday_df: DataFrame) -> DataFrame:
    """Build weekly bars with each week's last VWAP, if any. Both come from daily bars, so trades are scanned once."""
    daily_df = merge_bars(intraday_df, utc_date("ts"), vwap())
    return merge_bars(
        daily_df,
        trunc("ts", "week"),
        expr("max_by(vwap, IF(vwap IS NULL, NULL, ts)) AS vwap"),
    )


def forward_fill_vwap(weekly_df: DataFrame) -> DataFrame:
    """Forward-fill null `vwap` values within each symbol."""
    fill_window = (
        Window.partitionBy("symbol")
        .orderBy("ts")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return weekly_df.withColumn(
        "vwap", last("vwap", ignorenulls=True).over(fill_window)
    )
