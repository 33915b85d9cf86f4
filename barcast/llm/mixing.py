"""Sample sources to target weights using hash thresholds instead of a sort.

Each source's target is met by full passes over the source plus the documents whose hash is below a threshold. A
histogram of sizes by source and hash prefix locates the bucket containing the threshold; only that bucket is refined
with more bits, until it holds one document. All budgets share the hashes, so a smaller mix is a subset of a larger one.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    regexp_count,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from barcast.llm.tables import column, id_as_long, materialize, text_or_empty
from barcast.sources.tables import collect_bounded, create_small_table

# Quotas (one per source and budget) are broadcast, so their number is capped.
MAX_QUOTAS = 500_000
_HASH_BITS, _BUCKET_BITS = 60, 10

Source = str | None
Weights = Mapping[Source, float] | Callable[[list[Source]], Mapping[Source, float]]


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))


def round_robin_weights(*pattern: float) -> Weights:
    """Assign weights round-robin to the sources, which are sorted by code point with null last."""
    return lambda sources: dict(zip(sources, cycle(pattern)))


@dataclass(frozen=True)
class Mix:
    """Source mixing settings. Sources without a weight are not sampled; null is treated as a regular source."""

    weights: Weights
    max_passes: int = 3
    seed: int = 0
    size: Callable[[Column], Column] = word_count
    id_column: str = "doc_id"
    text_column: str = "text"
    source_column: str = "source"


@dataclass
class _Quota:
    """Sampling quota for one source and budget.

    Documents that hash below `threshold` get one extra copy. `missing` is the size still to be sampled.
    """

    source: Source
    budget: float
    source_size: int
    target: float
    passes: int
    missing: float
    threshold: int = 0


def plan_mix(
    docs: DataFrame, config: Mix, budgets: Sequence[float] = (1.0,)
) -> DataFrame:
    """Return the sampling plan, with one row per input row and budget.

    Output columns: `doc_id`, `source`, `size`, `budget`, `source_size`, `target`, `copies`, `taken`.

    A budget is a fraction of the total size of all documents. Documents are never split, so a source misses its
    target by at most half a document. Null and empty texts have size 0. Rows with a duplicate or null id all count
    and are sampled together. The result is independent of partitioning and row order. Other columns are ignored,
    and empty input gives empty output.
    """
    sizes_df = _compute_doc_sizes(docs, config)
    plan_df = _add_copy_counts(
        sizes_df, _compute_quotas(sizes_df, config, budgets)
    ).withColumn("taken", col("size") * col("copies"))
    return plan_df.select(
        "doc_id", "source", "size", "budget", "source_size", "target", "copies", "taken"
    )


def apply_mix(docs: DataFrame, config: Mix, budget: float = 1.0) -> DataFrame:
    """Repeat each row, with all its columns, as many times as `plan_mix` specifies. The texts incur no shuffle."""
    keyed_df = docs.select(
        struct(*map(column, docs.columns)).alias("row"), *_keys(config)
    )
    sampled_df = _add_copy_counts(
        keyed_df, _compute_quotas(_compute_doc_sizes(docs, config), config, [budget])
    ).filter("copies > 0")
    return sampled_df.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: Fraction,
    max_passes: int,
) -> dict[Source, Fraction]:
    """Allocate `total` by weight, capping each source at `max_passes` times its size and redistributing the excess."""
    nonzero_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_weight = sum(nonzero_weights.values())
    for source in sorted(
        nonzero_weights, key=lambda source: sizes[source] / nonzero_weights[source]
    ):
        targets[source] = min(
            total * nonzero_weights[source] / remaining_weight,
            Fraction(max_passes * sizes[source]),
        )
        total = total - targets[source]
        remaining_weight = remaining_weight - nonzero_weights[source]
    return targets


def _keys(config: Mix) -> list[Column]:
    sample_hash = shiftrightunsigned(
        xxhash64(lit(f"mix-{config.seed}"), id_as_long(config.id_column)),
        64 - _HASH_BITS,
    )
    return [
        column(config.source_column).cast("string").alias("source"),
        sample_hash.alias("draw"),
    ]


def _compute_doc_sizes(docs: DataFrame, config: Mix) -> DataFrame:
    size = coalesce(config.size(text_or_empty(config.text_column)).cast("long"), lit(0))
    return materialize(
        docs.select(
            id_as_long(config.id_column).alias("doc_id"),
            *_keys(config),
            size.alias("size"),
        ),
        "sizes",
    )


def _compute_quotas(
    sizes_df: DataFrame, config: Mix, budgets: Sequence[float]
) -> list[_Quota]:
    totals_df = sizes_df.groupBy("source").agg(F.sum("size").alias("size"))
    sizes = dict(
        zip(
            *collect_bounded(
                totals_df, MAX_QUOTAS // len(budgets), "the list of sources"
            )
            .to_pydict()
            .values()
        )
    )
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = config.weights(sources) if callable(config.weights) else config.weights
    if min(*weights.values(), *budgets, config.max_passes) < 0:
        raise ValueError("weights, budgets and max_passes must not be negative")
    quotas = []
    for budget in budgets:
        targets = compute_capped_targets(
            sizes, weights, Fraction(budget) * sum(sizes.values()), config.max_passes
        )
        for source, target in targets.items():
            passes, remainder = divmod(target, sizes[source] or 1)
            quotas.append(
                _Quota(
                    source,
                    float(budget),
                    sizes[source],
                    float(target),
                    passes,
                    float(remainder),
                )
            )
    for shift in range(_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        if unfilled_quotas := [quota for quota in quotas if quota.missing]:
            _refine_thresholds(sizes_df, unfilled_quotas, shift)
    return quotas


def _refine_thresholds(sizes_df: DataFrame, quotas: list[_Quota], shift: int) -> None:
    """Advance each threshold, in place, to the bucket of `2 ** shift` hashes in which its quota is reached."""
    ranges_df = create_small_table(
        sizes_df.sparkSession,
        [
            (index, quota.source, quota.threshold, quota.missing)
            for index, quota in enumerate(quotas)
        ],
        "quota int, of_source string, low bigint, missing double",
    )
    histogram_df = (
        sizes_df.join(broadcast(ranges_df), col("source").eqNullSafe(col("of_source")))
        .withColumn("bucket", shiftright(col("draw") - col("low"), shift))
        .filter(col("bucket").between(0, (1 << _BUCKET_BITS) - 1))
        .groupBy("quota", "missing", "bucket")
        .agg(
            F.sum("size").alias("size"),
            (F.min("draw") == F.max("draw")).alias("is_single"),
        )
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy("quota").orderBy("bucket")
    ) - col("size")
    boundaries_df = histogram_df.withColumn("before", preceding_size).filter(
        "before < missing AND missing <= before + size"
    )
    for boundary in boundaries_df.collect():
        quota = quotas[boundary.quota]
        quota.threshold += boundary.bucket << shift
        quota.missing -= boundary.before
        if boundary.is_single:
            quota.threshold += (2 * quota.missing >= boundary.size) << shift
            quota.missing = 0.0


def _add_copy_counts(df: DataFrame, quotas: list[_Quota]) -> DataFrame:
    quotas_df = create_small_table(
        df.sparkSession,
        [
            (q.source, q.budget, q.source_size, q.target, q.passes, q.threshold)
            for q in quotas
        ],
        "of_source string, budget double, source_size bigint, target double, passes int, threshold bigint",
    )
    joined_df = df.join(
        broadcast(quotas_df), col("source").eqNullSafe(col("of_source"))
    )
    return joined_df.withColumn(
        "copies", col("passes") + (col("draw") < col("threshold")).cast("int")
    )
