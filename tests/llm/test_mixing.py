"""Tests for source mixing, checking hash-threshold sampling against a sort-based reference."""

from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from barcast.llm.mixing import (
    Mix,
    apply_mix,
    compute_capped_targets,
    plan_mix,
    round_robin_weights,
)
from tests.llm.support import EDGE_CASE_ROWS, make_documents
from tests.support import values

MIX = Mix(round_robin_weights(5, 2, 1))
ROWS = [
    (1000 + n, "word\t" * (n % 23), ["hot", "hot", "hot", "Z", "é", None][n % 6])
    for n in range(12_000)
]
ROWS += [(1, "one\xa0word", "A"), (2, "", "empty")]


def test_redistributes_excess_until_no_source_exceeds_its_cap():
    sizes = {"a": 10, "b": 100, "c": 890, "d": 50}
    weights = {"a": 5, "b": 1, "c": 2}
    assert compute_capped_targets(sizes, weights, Fraction(1000), 3) == {
        "a": 30,
        "b": 300,
        "c": 670,
        "d": 0,
    }


def test_each_budget_selects_hash_ordered_prefix_closest_to_target(spark):
    sampling_hash = shiftrightunsigned(xxhash64(lit("mix-0"), "doc_id"), 1)
    plan = (
        plan_mix(make_documents(spark, ROWS), MIX, [0.1, 1.0])
        .withColumn("draw", sampling_hash)
        .toPandas()
        .sort_values("draw")
    )
    for _, group in plan.groupby(["source", "budget"], dropna=False):
        assert (
            group["copies"].is_monotonic_decreasing
            and group["copies"].max() - group["copies"].min() <= 1
        )
        assert (
            abs(group["taken"].sum() - group["target"].iloc[0])
            <= group["size"].max() / 2
        )
        assert (group["source_size"] == group["size"].sum()).all()
    small_plan, full_plan = (plan[plan["budget"] == budget] for budget in (0.1, 1.0))
    assert (
        small_plan["copies"].to_numpy() <= full_plan["copies"].to_numpy()
    ).all() and full_plan["copies"].max() == 3
    unit_target = (full_plan["size"].sum() - 3) / 10
    targets = {
        "A": 3,
        "Z": 2 * unit_target,
        "empty": 0,
        "hot": 5 * unit_target,
        "é": 2 * unit_target,
        None: unit_target,
    }
    assert dict(zip(full_plan["source"], full_plan["target"])) == pytest.approx(targets)


def test_repeats_rows_as_planned_regardless_of_partitioning(spark):
    docs_df = make_documents(spark, ROWS[:300] + EDGE_CASE_ROWS)
    expected_counts = Counter()
    for doc_id, copies in values(plan_mix(docs_df, MIX), "doc_id", "copies"):
        expected_counts[doc_id] += copies
    mixed_df = apply_mix(docs_df.repartition(5), MIX)
    assert mixed_df.columns == docs_df.columns
    assert (
        Counter(doc_id for (doc_id,) in values(mixed_df, "doc_id")) == expected_counts
    )


def test_empty_input_returns_empty_mix(spark):
    assert (
        plan_mix(make_documents(spark, []), MIX).collect()
        == apply_mix(make_documents(spark, []), MIX).collect()
        == []
    )
