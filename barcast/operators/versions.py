"""Deduplicate repeated and corrected records, keeping one version per key.

Both operators are plain aggregations, so partial aggregation before the shuffle prevents skew from
heavily duplicated keys. They run before every per-symbol window in this library, so those windows see
at most one row per symbol and date.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# Aggregating each column separately allows a hash aggregate, but generates too much code for wider rows.
_MAX_SEPARATE_COLUMNS = 16


def keep_latest(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Keep the full row with the highest `version_col` per key, nulls included. Ties are assumed to be duplicates."""
    return _deduplicate_by_version("max_by", df, keys, version_col)


def keep_earliest(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Keep the full row with the lowest `version_col` per key."""
    return _deduplicate_by_version("min_by", df, keys, version_col)


def _deduplicate_by_version(
    agg_func: str, df: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    value_cols = [f"`{name}`" for name in df.columns if name not in keys]
    grouped = df.groupBy(*keys)
    if len(value_cols) <= _MAX_SEPARATE_COLUMNS:
        return grouped.agg(
            *(
                expr(f"{agg_func}({name}, `{version_col}`) AS {name}")
                for name in value_cols
            )
        )
    selected_row = expr(
        f"{agg_func}(struct({', '.join(value_cols)}), `{version_col}`) AS picked"
    )
    return grouped.agg(selected_row).select(*keys, "picked.*")
