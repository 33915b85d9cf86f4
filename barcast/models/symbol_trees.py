"""Train a random forest or boosted trees for one symbol whose history fits in a single task's memory."""

from collections.abc import Callable, Sequence

import numpy as np

from barcast.models.boosting import BoostingSettings
from barcast.models.forest import ForestSettings
from barcast.models.growing import (
    BINS,
    GrowingTrees,
    find_best_splits,
    compute_bin_edges,
    get_cell_indices,
    build_tree_model,
    find_run_boundaries,
    to_bins,
)
from barcast.models.trees import Trees

# Minimum gain for a forest split, as a fraction of the label variance.
_MIN_GAIN_SHARE = 1e-9


def grow_forest(
    values: np.ndarray,
    labels: np.ndarray,
    features: Sequence[str],
    settings: ForestSettings,
    rng: np.random.Generator,
) -> Trees:
    """Fit a random forest, growing all trees together. Bootstrap draw counts are used as sample weights."""
    edges = compute_bin_edges(values, min(settings.bins, BINS))
    num_rows = len(labels)
    label_mean = labels.mean()
    weights = rng.multinomial(num_rows, np.full(num_rows, 1 / num_rows), settings.trees)

    def sample_features(num_nodes: int) -> np.ndarray:
        return rng.random((num_nodes, len(features))).argsort()[
            :, : -(-len(features) // 3)
        ]

    forest = GrowingTrees(weights @ (labels - label_mean) / num_rows)
    min_gain = _MIN_GAIN_SHARE * labels.var()
    _grow_trees(
        forest,
        to_bins(values, edges),
        labels - label_mean,
        weights,
        sample_features,
        settings.depth,
        0.0,
        min_gain,
    )
    forest.value += label_mean
    return build_tree_model([forest], features, edges, averaged=True)


def boost_trees(
    values: np.ndarray,
    labels: np.ndarray,
    features: Sequence[str],
    settings: BoostingSettings,
) -> Trees:
    """Fit gradient-boosted trees starting from the mean label, stopping early if a tree has no splits."""
    edges = compute_bin_edges(values, BINS)
    bins = to_bins(values, edges)
    residuals = labels - labels.mean()
    weights = np.ones((1, len(labels)))
    trees = []
    while len(trees) < settings.trees and (not trees or trees[-1].has_splits):
        tree = GrowingTrees([0.0])
        _grow_trees(
            tree,
            bins,
            residuals,
            weights,
            None,
            settings.depth,
            settings.leaf_penalty,
            settings.min_gain,
        )
        tree.value *= settings.rate
        residuals = residuals - tree.value[tree.leaves(bins)]
        trees.append(tree)
    trees[0].value += labels.mean()
    return build_tree_model(trees, features, edges, averaged=False)


def _grow_trees(
    trees: GrowingTrees,
    bins: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    sample_features: Callable[[int], np.ndarray] | None,
    max_depth: int,
    penalty: float,
    min_gain: float,
) -> None:
    """Grow `trees` in place, one level at a time.

    `weights` has one row per tree. `sample_features`, if given, selects the candidate features for each open node.
    """
    node, row = np.nonzero(weights)
    weight = weights[node, row].astype(float)
    num_features = bins.shape[1]
    while trees.depth < max_depth and trees.open_nodes:
        node_offset = node - trees.first_open
        candidates = (
            sample_features(trees.open_nodes)[node_offset]
            if sample_features
            else np.arange(num_features)
        )
        candidate_bins = (
            bins.take(row[:, None] * num_features + candidates)
            if sample_features
            else bins[row]
        )
        cells = get_cell_indices(node_offset, candidates, candidate_bins, num_features)
        trees.split(
            find_best_splits(
                *_sum_by_cell(cells, weight, weight * targets[row]),
                num_features,
                penalty,
                min_gain
            )
        )
        node = trees.step(bins, row, node)
        is_open = node >= trees.first_open
        node = node[is_open]
        row = row[is_open]
        weight = weight[is_open]


def _sum_by_cell(cells: np.ndarray, *row_stats: np.ndarray) -> list[np.ndarray]:
    """Return the distinct histogram cells in ascending order, followed by the per-cell sums of each of `row_stats`."""
    # Pack the row index into the low bits to sort plain integers, which is much faster than an argsort.
    row_bits = len(cells).bit_length()
    keys = ((cells << row_bits) | np.arange(len(cells))[:, None]).ravel()
    keys = keys.astype(np.int32) if keys.max() < 2**31 else keys
    keys.sort()
    sorted_cells = keys >> row_bits
    row = (keys & ((1 << row_bits) - 1)).astype(np.intp)
    bounds = find_run_boundaries(sorted_cells)
    group_ids = np.zeros(len(sorted_cells), np.intp)
    group_ids[bounds[1:-1]] = 1
    np.add.accumulate(group_ids, out=group_ids)
    return [
        sorted_cells[bounds[:-1]],
        *(np.bincount(group_ids, stat[row]) for stat in row_stats),
    ]
