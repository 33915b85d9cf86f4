"""Per-feature statistics and feature scaling.

Features are unpivoted and aggregated by name. Partial aggregation produces one summary per feature in
each task, so only a few dozen rows per task are shuffled regardless of input size.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    expr,
    get,
    lit,
    posexplode,
    stddev_pop,
    when,
)

from barcast.functions.numeric import double_array
from barcast.functions.sql import identifier, string_array

# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def aggregate_per_feature(
    df: DataFrame, features: Sequence[str], *agg_exprs: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `row_count` and `agg_exprs` over the unpivoted `value` column, grouped by `feature` and `by`."""
    unpivoted_df = df.select(
        *by, posexplode(double_array(features)).alias("feature", "value")
    )
    summary_df = unpivoted_df.groupBy(*by, "feature").agg(
        count("*").alias("row_count"), *agg_exprs
    )
    return summary_df.withColumn("feature", get(string_array(features), "feature"))


def compute_ranges(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the minimum and maximum of each feature."""
    return aggregate_per_feature(
        df,
        features,
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        by=by,
    )


def compute_moments(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's mean and population standard deviation (exactly 0 for a constant feature)."""
    stddev = when(F.min("value") == F.max("value"), 0.0).otherwise(stddev_pop("value"))
    return aggregate_per_feature(
        df, features, avg("value").alias("mean_value"), stddev.alias("std_value")
    )


def compute_bin_edges(df: DataFrame, features: Sequence[str], bins: int) -> DataFrame:
    """Compute `edges`, the `bins - 1` approximate quantiles that divide each feature into equal-frequency bins."""
    probabilities = ", ".join(f"{i / bins}D" for i in range(1, bins))
    edges = expr(
        f"percentile_approx(value, array({probabilities}), {QUANTILE_ACCURACY})"
    )
    return aggregate_per_feature(df, features, edges.alias("edges"))


def count_missing_values(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count the rows where each feature is null or NaN, and those where it is the only missing feature."""
    missing_count_expr = " + ".join(
        f"int(nanvl({identifier(name)}, NULL) IS NULL)" for name in features
    )
    flagged_df = df.selectExpr("*", f"{missing_count_expr} = 1 AS single_gap")
    counts_df = aggregate_per_feature(
        flagged_df,
        features,
        expr("count_if(nanvl(value, NULL) IS NULL) AS gaps"),
        by=["single_gap"],
    )
    return counts_df.groupBy("feature").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("gaps").alias("missing_rows"),
        expr("sum(IF(single_gap, gaps, 0)) AS only_gap_rows"),
    )


@dataclass(frozen=True)
class Scaling:
    """Maps each feature to `(value - center) / spread`, or to `if_constant` where the spread is 0.

    The parameters are fitted on training data and then applied unchanged to other data.
    """

    features: tuple[str, ...]
    center: tuple[float, ...]
    spread: tuple[float, ...]
    if_constant: float

    @classmethod
    def standard(cls, train_df: DataFrame, features: Sequence[str]) -> "Scaling":
        """Fit a standard scaler with zero mean and unit standard deviation."""
        stats = _collect_in_feature_order(compute_moments(train_df, features), features)
        return cls(
            tuple(features),
            tuple(r.mean_value for r in stats),
            tuple(r.std_value for r in stats),
            0.0,
        )

    @classmethod
    def min_max(cls, train_df: DataFrame, features: Sequence[str]) -> "Scaling":
        """Fit a min-max scaler with output range [0, 1]."""
        stats = _collect_in_feature_order(compute_ranges(train_df, features), features)
        spread = tuple(row.max_value - row.min_value for row in stats)
        return cls(tuple(features), tuple(row.min_value for row in stats), spread, 0.5)

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns with their scaled values. Return no rows if fitted on empty data.

        Values outside the fitted range are not clipped.
        """
        scaled_exprs = dict.fromkeys(self.features, f"{self.if_constant}D")
        for name, center, spread in zip(self.features, self.center, self.spread):
            if spread:
                scaled_exprs[name] = f"(`{name}` - {center!r}D) / {spread!r}D"
        select_exprs = (
            f"{scaled_exprs[name]} AS `{name}`" if name in scaled_exprs else f"`{name}`"
            for name in df.columns
        )
        return df.selectExpr(*select_exprs).filter(lit(bool(self.center)))


def _collect_in_feature_order(
    summary_df: DataFrame, features: Sequence[str]
) -> list[Row]:
    """Collect the per-feature summary rows in the order of `features`."""
    return sorted(summary_df.collect(), key=lambda row: features.index(row.feature))
