"""Build labelled examples from wide rows, using chronological rather than random train/test splits."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    expr,
    floor,
    get,
    lead,
    lit,
    row_number,
    size,
    sort_array,
    when,
)

from barcast.columns import FEATURES, KEYS, TARGET
from barcast.functions.sql import select_columns
from barcast.operators.history import get_current_rows_with_completeness

TRAIN_SHARE = 0.8


def add_label(df: DataFrame, horizon: int = 1, target: str = TARGET) -> DataFrame:
    """Add `label` and `label_ts` from the symbol's row `horizon` rows later (earlier if negative)."""
    symbol_window = Window.partitionBy("symbol").orderBy("ts")
    return df.withColumns(
        {
            "label_ts": lead("ts", horizon).over(symbol_window),
            "label": lead(target, horizon).over(symbol_window),
        }
    )


def build_labelled_rows(df: DataFrame, carry: Sequence[str] = FEATURES) -> DataFrame:
    """Return complete rows labelled with the next row's adjusted close.

    Labels are assigned before incomplete rows are dropped, so missing features never cause a label
    to skip a week.
    """
    labelled_df = add_label(get_current_rows_with_completeness(df, carry))
    valid_df = labelled_df.filter("complete AND label IS NOT NULL AND NOT isnan(label)")
    return select_columns(valid_df, [*KEYS, *carry, "label_ts", "label"])


def build_backward_labelled_rows(
    df: DataFrame, carry: Sequence[str] = FEATURES
) -> DataFrame:
    """Return complete rows labelled with the *previous* complete row's adjusted close.

    This is equivalent to shifting a newest-first file down by one row. The labels are past values, so
    use this only for comparison with results that were produced that way.
    """
    labelled_df = add_label(
        get_current_rows_with_completeness(df, carry).filter("complete"), horizon=-1
    )
    return select_columns(
        labelled_df.filter("label IS NOT NULL"), [*KEYS, *carry, "label_ts", "label"]
    )


def split_by_time(df: DataFrame, train_fraction: float = TRAIN_SHARE) -> DataFrame:
    """Add `split`: 'train' for the oldest `train_fraction` of each symbol's rows, otherwise 'test'."""
    symbol_window = Window.partitionBy("symbol").orderBy("ts")
    row_count = F.count("*").over(
        symbol_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    is_train = row_number().over(symbol_window) <= _floor_fraction(
        row_count, train_fraction
    )
    return df.withColumn("split", when(is_train, "train").otherwise("test"))


def split_by_calendar(
    df: DataFrame, train_fraction: float = TRAIN_SHARE, cutoff: date | None = None
) -> DataFrame:
    """Add a global `cutoff` date and the resulting `split`, so train and test weeks never overlap.

    By default, `train_fraction` of the distinct dates fall before the cutoff. Rows dated before the
    cutoff with a label dated after it are marked 'gap' and excluded from both sets.
    """
    if cutoff is None:
        dates_df = (
            df.select("ts")
            .distinct()
            .agg(sort_array(collect_list("ts")).alias("dates"))
        )
        cutoff_col = dates_df.select(
            get("dates", _floor_fraction(size("dates"), train_fraction).cast("int"))
        ).scalar()
    else:
        cutoff_col = lit(cutoff)
    split_col = expr(
        "CASE WHEN ts >= cutoff THEN 'test' WHEN label_ts <= cutoff THEN 'train' ELSE 'gap' END"
    )
    return df.withColumn("cutoff", cutoff_col).withColumn("split", split_col)


def build_examples(df: DataFrame, carry: Sequence[str] = FEATURES) -> DataFrame:
    """Build train and test examples from wide rows, with the keys, `carry` features, `label` and `split`."""
    return split_by_time(build_labelled_rows(df, carry).drop("label_ts"))


def train_rows(examples_df: DataFrame) -> DataFrame:
    """Return the examples in the training split."""
    return examples_df.filter("split = 'train'")


def get_held_out_rows(examples_df: DataFrame) -> DataFrame:
    """Return the examples in the test split."""
    return examples_df.filter("split = 'test'")


def _floor_fraction(count: Column, fraction: float) -> Column:
    """Return the floor of `fraction * count`, using exact decimal arithmetic."""
    return floor(count * lit(Decimal(str(fraction))))
