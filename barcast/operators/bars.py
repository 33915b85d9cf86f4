"""Build OHLCV bars by aggregating trades or cleaning the provider's weekly loads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from barcast.columns import KEYS, OHLCV, PRICE_FEATURES, TARGET
from barcast.functions.dates import interval_start, week_start
from barcast.operators.versions import keep_latest

TRADE_COLUMNS = ("tick_id", "symbol", "ts", "price", "size")
INTRADAY_MINUTES = 15


def is_valid_tick() -> Column:
    """Return a predicate for ticks with a symbol, a timestamp, a positive price and a non-negative size."""
    return expr("symbol IS NOT NULL AND ts IS NOT NULL AND price > 0 AND size >= 0")


def clean_ticks(ticks: DataFrame) -> DataFrame:
    """Drop invalid ticks and deduplicate. The shuffle key is the whole row, so high-volume symbols cause no skew."""
    return ticks.filter(is_valid_tick()).select(*TRADE_COLUMNS).distinct()


def roll_up(trades: DataFrame, period: Column) -> DataFrame:
    """Aggregate trades into one bar per symbol and `period`, ordering them by timestamp and then by id."""
    # Pack timestamp and id into one number, because a struct would force a sort-based aggregation.
    order_expr = (
        f"CAST(unix_micros(ts) AS decimal(19, 0)) * {2**64} + tick_id AS trade_order"
    )
    return (
        trades.selectExpr("*", order_expr)
        .groupBy("symbol", period)
        .agg(
            expr("min_by(price, trade_order) AS open"),
            expr("max(price) AS high"),
            expr("min(price) AS low"),
            expr("max_by(price, trade_order) AS close"),
            expr("sum(size) AS volume"),
            expr("count(*) AS tick_count"),
        )
    )


def weekly_bars(trades: DataFrame) -> DataFrame:
    """Build one bar per symbol and week with trades, with `ts` set to that week's Monday."""
    return roll_up(trades, week_start("ts").alias("ts"))


def build_intraday_bars(
    trades: DataFrame, minutes: int = INTRADAY_MINUTES
) -> DataFrame:
    """Build one bar per symbol and clock-aligned interval with trades, with `ts` set to the interval start."""
    return roll_up(trades, interval_start("ts", minutes).alias("ts"))


def merge_bars(bars: DataFrame, period: Column, *extra_aggs: Column) -> DataFrame:
    """Resample bars to a coarser `period`, whose value becomes `ts`, and compute any `extra_aggs`."""
    resampled_df = bars.groupBy("symbol", period.alias("period")).agg(
        expr("min_by(open, ts) AS open"),
        expr("max(high) AS high"),
        expr("min(low) AS low"),
        expr("max_by(close, ts) AS close"),
        expr("sum(volume) AS volume"),
        *extra_aggs,
    )
    return resampled_df.withColumnRenamed("period", "ts")


def is_usable_bar() -> Column:
    """Return a predicate for bars whose OHLCV columns are all non-null."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in OHLCV))


def get_current_bars(raw_bars: DataFrame) -> DataFrame:
    """Return the latest version of each weekly provider bar, dropping it if that version has a null OHLCV value."""
    columns = (*KEYS, *PRICE_FEATURES, TARGET)
    flagged_df = raw_bars.select("bar_id", is_usable_bar().alias("usable"), *columns)
    return keep_latest(flagged_df, KEYS, "bar_id").filter("usable").select(*columns)
