"""Deduplicate, rank and slice each symbol's history of wide rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

from barcast.columns import FEATURES, KEYS, TARGET
from barcast.functions.numeric import is_complete, nan_to_null
from barcast.functions.sql import select_columns
from barcast.operators.versions import keep_latest


def get_current_rows(rows: DataFrame) -> DataFrame:
    """Return the latest version of each row per symbol and week, dropping padding rows with no date."""
    return keep_latest(rows.filter("ts IS NOT NULL"), KEYS, "row_id")


def get_current_rows_with_completeness(
    rows: DataFrame, carry: Sequence[str]
) -> DataFrame:
    """Return `get_current_rows` with the target, the `carry` columns and a `complete` flag for the full row.

    The flag is computed before the shuffle, so features outside `carry` are pruned in the scan stage.
    """
    flagged_df = rows.withColumn("complete", is_complete((*FEATURES, TARGET)))
    return get_current_rows(
        select_columns(
            flagged_df, dict.fromkeys(["row_id", *KEYS, *carry, TARGET, "complete"])
        )
    )


def newest_rows(rows: DataFrame) -> DataFrame:
    """Return the latest version of each symbol's most recent row, even if it is incomplete.

    Spark applies the rank limit before the shuffle, so each task emits one row per symbol.
    """
    recency_window = Window.partitionBy("symbol").orderBy(desc("ts"), desc("row_id"))
    ranked_df = rows.filter("ts IS NOT NULL").withColumn(
        "_rank", row_number().over(recency_window)
    )
    return ranked_df.filter("_rank = 1").drop("_rank")


def recent_slice(current_df: DataFrame, start: int, stop: int) -> DataFrame:
    """Return rows with `start <= pos < stop`, where `pos` is the zero-based offset from the symbol's latest row."""
    recency_window = Window.partitionBy("symbol").orderBy(desc("ts"))
    ranked_df = current_df.withColumn("pos", row_number().over(recency_window))
    return ranked_df.filter((col("pos") > start) & (col("pos") <= stop)).withColumn(
        "pos", col("pos") - 1
    )


def replace_nan_with_null(rows: DataFrame) -> DataFrame:
    """Replace NaN with null in all double columns."""
    return rows.select(
        *(
            nan_to_null(name) if dtype == "double" else name
            for name, dtype in rows.dtypes
        )
    )
