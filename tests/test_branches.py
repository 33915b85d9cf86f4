"""Test that boosting scans all rows only for large nodes and grows the same trees wherever branches are rooted."""

from unittest.mock import Mock

import numpy as np
import pytest

from barcast.models import boosting, symbol_trees
from barcast.models.boosting import BoostingSettings

FEATURE_NAMES = ("a", "b", "c")
SETTINGS = BoostingSettings(trees=3, depth=5)


def test_trunk_builds_histograms_only_for_smaller_child(spark, monkeypatch):
    bins = np.arange(100, dtype=np.uint8)[:, None]
    blocks = spark.sparkContext.parallelize(
        [(bins, np.repeat([64.0, 0.0, -8.0], [5, 85, 10]))], 1
    )
    count_spy = Mock(wraps=boosting._count)
    monkeypatch.setattr(boosting, "_count", count_spy)
    trunk, branches = boosting._grow_trunk(
        blocks, boosting._FixedPointGrid(1), 20, SETTINGS
    )
    assert [call.args[3] for call in count_spy.call_args_list] == [[0], [1], [4]]
    assert trunk.cut[[0, 2]].tolist() == [4, 89]
    assert branches == {1: (5, 4), 4: (10, 3)}


def test_histograms_are_merged_when_partitions_exceed_fan_in(spark, monkeypatch):
    monkeypatch.setattr(boosting, "FAN_IN", 2)
    blocks = spark.sparkContext.parallelize(
        [(np.uint8([[3, 200]]), np.array([0.5]))] * 5, 6
    )
    (histogram,) = boosting._count(
        blocks, boosting.GrowingTrees([0.0]), boosting._FixedPointGrid(0.25), [0]
    ).values()
    assert histogram[0, 3] == histogram[1, 200] == 5 + 2.5j
    assert np.count_nonzero(histogram) == 2


def test_branch_builds_histograms_only_for_smaller_child(monkeypatch):
    bins = np.arange(100, dtype=np.uint8)[:, None]
    residuals = np.repeat([64.0, 0.0, -8.0], [5, 85, 10])
    add_spy = Mock(wraps=np.add)
    monkeypatch.setattr(np, "add", add_spy)
    branch = boosting._grow_branch(bins, residuals, 3, SETTINGS)
    assert branch.cut[[0, 2]].tolist() == [4, 89]
    assert sum(len(call.args[1]) for call in add_spy.at.call_args_list) == 100 + 5 + 10


@pytest.mark.parametrize("penalty", [0.0, 1.0])
@pytest.mark.parametrize("rows", [2, 40, 3_000])
def test_branch_matches_tree_grown_without_histogram_subtraction(rows, penalty):
    rng = np.random.default_rng(rows)
    settings = BoostingSettings(leaf_penalty=penalty)
    samples = rng.integers(0, [1, 3, 256, 256], (rows, 4))
    bins = np.hstack([samples, 255 - samples]).astype(np.uint8)
    residuals = rng.integers(-40, 40, rows) / 4
    expected = boosting.GrowingTrees([0.0])
    symbol_trees._grow_trees(
        expected,
        bins,
        residuals,
        np.ones((1, rows)),
        None,
        9,
        penalty,
        settings.min_gain,
    )
    branch = boosting._grow_branch(bins, residuals, 9, settings)
    for name in ("left", "feature", "cut", "value", "gain"):
        np.testing.assert_array_equal(getattr(branch, name), getattr(expected, name))
    leaf_ids = branch.leaves(bins)
    selected_leaves = np.unique(leaf_ids)[::-2]
    for leaf, row_indices in zip(
        selected_leaves, branch.rows_at(bins, selected_leaves), strict=True
    ):
        np.testing.assert_array_equal(row_indices, np.flatnonzero(leaf_ids == leaf))
