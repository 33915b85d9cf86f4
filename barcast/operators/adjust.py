"""Back-adjust weekly closes for dividends and splits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    desc_nulls_last,
    lead,
    lit,
    product,
    trunc,
    try_divide,
    when,
)

from barcast.columns import KEYS, TARGET


def with_corporate_actions(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Add each weekly bar's `dividend_amount` (default 0) and `split_ratio` (default 1).

    An action is assigned to the bar for its week or, if that week had no trades, to the next bar. Actions
    outside the date range of a symbol's bars are ignored.
    """
    value_cols = [name for name in bars.columns if name not in KEYS]
    union_df = bars.withColumn("bar_ts", col("ts")).unionByName(
        _aggregate_actions_by_week(actions), allowMissingColumns=True
    )
    desc_window = Window.partitionBy("symbol").orderBy(
        desc("ts"), desc_nulls_last("bar_ts")
    )
    lookahead = desc_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        union_df.withColumns(
            {
                "owner": F.min("bar_ts").over(lookahead),
                "first_ts": F.min("bar_ts").over(full_window),
            }
        )
        .filter("owner IS NOT NULL AND ts >= first_ts")
        .groupBy("symbol", col("owner").alias("ts"))
        .agg(
            *(F.max(name).alias(name) for name in value_cols),
            coalesce(F.sum("dividend"), lit(0.0)).alias("dividend_amount"),
            coalesce(product("split"), lit(1.0)).alias("split_ratio"),
        )
    )


def with_adjusted_close(bars: DataFrame) -> DataFrame:
    """Add the adjusted close: the close multiplied by the dividend and split factors of all later bars.

    A non-positive factor, such as when a dividend exceeds the price, is treated as 1.
    """
    desc_window = Window.partitionBy("symbol").orderBy(desc("ts"))
    previous_close = lead("close").over(desc_window)
    factor = try_divide(
        1 - try_divide("dividend_amount", previous_close), "split_ratio"
    )
    cumulative_factor = product(when(col("factor") > 0, col("factor"))).over(
        desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    adjusted_close = col("close") * coalesce(cumulative_factor, lit(1.0))
    return bars.withColumn("factor", factor).select(
        *bars.columns, adjusted_close.alias(TARGET)
    )


def _aggregate_actions_by_week(actions: DataFrame) -> DataFrame:
    """Deduplicate valid actions, then sum dividends and multiply split ratios per symbol and week."""
    kind, amount = col("kind"), col("amount")
    return (
        actions.filter(
            col("ex_date").isNotNull() & (amount > 0) & kind.isin("dividend", "split")
        )
        .distinct()
        .groupBy("symbol", trunc("ex_date", "week").alias("ts"))
        .agg(
            F.sum(when(kind == "dividend", amount)).alias("dividend"),
            product(when(kind == "split", amount)).alias("split"),
        )
    )
