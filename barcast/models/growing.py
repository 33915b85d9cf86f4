"""Grow regression trees one level at a time from histograms of binned features.

A histogram *cell* corresponds to one (open node, feature, bin) combination. It stores a row count and
a target sum, so histograms from different tasks can be merged by addition.
"""

from collections.abc import Mapping, Sequence

import numpy as np

from barcast.models.trees import Trees

BINS = 256

# Splits are ranked by penalised `gain`; `removed` is the raw squared error reduction; `values` are child predictions.
SPLIT_DTYPE = np.dtype(
    [
        ("slot", "i8"),
        ("feature", "i8"),
        ("cut", "i8"),
        ("gain", "f8"),
        ("removed", "f8"),
        ("values", "f8", 2),
    ]
)


def compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute approximately equal-frequency bin edges per feature, each at the midpoint of two distinct values."""
    ranks = np.arange(1, num_bins) * len(values) // num_bins
    edges = []
    for sorted_values in np.sort(values.T):
        next_greater = np.searchsorted(
            sorted_values, sorted_values[ranks], side="right"
        ).clip(max=len(values) - 1)
        edges.append((sorted_values[ranks] + sorted_values[next_greater]) / 2)
    return np.array(edges)


def to_bins(values: np.ndarray, edges: Sequence[np.ndarray]) -> np.ndarray:
    """Map each value to its bin index: the number of its feature's edges that are less than the value."""
    columns = [
        np.searchsorted(feature_edges, values[:, feature])
        for feature, feature_edges in enumerate(edges)
    ]
    return np.column_stack(columns).astype(np.uint8)


def get_cell_indices(
    slot: np.ndarray, feature: np.ndarray, bins: np.ndarray, num_features: int
) -> np.ndarray:
    """Return flat indices into a histogram laid out by open node (`slot`), then feature, then bin."""
    return (slot[:, None] * num_features + feature) * BINS + bins


def find_run_boundaries(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the exclusive end of the last run."""
    is_boundary = np.empty(len(sorted_values) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_boundary[1:-1])
    return is_boundary.nonzero()[0]


def find_best_splits(
    cell_indices: np.ndarray,
    counts: np.ndarray,
    totals: np.ndarray,
    num_features: int,
    penalty: float,
    min_gain: float,
) -> np.ndarray:
    """Find each open node's best split, as `SPLIT_DTYPE` records, from non-empty cells sorted by `cell_indices`.

    A leaf predicts total / (count + penalty), which reduces the L2-penalised squared error by
    total^2 / (count + penalty) (Chen and Guestrin, 2016). The gain is the extra reduction from two leaves over one.
    """
    if not len(cell_indices):
        return np.empty(0, SPLIT_DTYPE)
    run_ids = cell_indices // BINS
    bounds = find_run_boundaries(run_ids)
    starts = bounds[:-1]
    lengths = bounds[1:] - bounds[:-1]

    def sum_left_and_right(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cumulative = np.zeros(len(values) + 1)
        np.add.accumulate(values, out=cumulative[1:])
        boundary_sums = cumulative[bounds]
        return (
            cumulative[1:] - boundary_sums[:-1].repeat(lengths),
            boundary_sums[1:].repeat(lengths) - cumulative[1:],
        )

    (left_count, right_count), (left_total, right_total) = sum_left_and_right(
        counts
    ), sum_left_and_right(totals)
    parent_score = (left_total + right_total) ** 2 / (
        left_count + right_count + penalty
    )
    last_cells = bounds[1:] - 1
    # Splitting after a feature's last cell would leave the right child empty, so it is not a valid split.
    right_count[last_cells] = 1
    left_value = left_total / (left_count + penalty)
    right_value = right_total / (right_count + penalty)
    gain = left_value * left_total + right_value * right_total - parent_score
    gain[last_cells] = 0.0

    node_bounds = bounds[find_run_boundaries(run_ids[starts] // num_features)]
    (best,) = (
        gain
        == np.maximum.reduceat(gain, node_bounds[:-1]).repeat(
            node_bounds[1:] - node_bounds[:-1]
        )
    ).nonzero()
    best = best[find_run_boundaries(run_ids[best] // num_features)[:-1]]
    best = best[gain[best] > min_gain]
    splits = np.empty(len(best), SPLIT_DTYPE)
    num_left = left_count[best]
    num_right = right_count[best]
    splits["slot"], splits["feature"] = np.divmod(run_ids[best], num_features)
    gap_midpoint = (cell_indices[best] + cell_indices[best + 1] - 1) // 2
    splits["cut"], splits["gain"] = gap_midpoint % BINS, gain[best]
    mean_diff = left_total[best] / num_left - right_total[best] / num_right
    splits["removed"] = mean_diff**2 * num_left * num_right / (num_left + num_right)
    splits["values"][:, 0], splits["values"][:, 1] = left_value[best], right_value[best]
    return splits


def find_best_feature(
    left_counts: np.ndarray, left_totals: np.ndarray, penalty: float
) -> int:
    """Return the feature `find_best_splits` would choose, given a node's cumulative sums of shape (features, bins).

    For dense histograms, evaluating every cell is cheaper than finding the non-empty ones.
    """
    count = left_counts[0, -1]
    total = left_totals[0, -1]
    right_counts = count - left_counts
    right_totals = total - left_totals
    with np.errstate(invalid="ignore"):
        gain = (
            left_totals / (left_counts + penalty) * left_totals
            + right_totals / (right_counts + penalty) * right_totals
        )
    gain -= total * total / (count + penalty)
    gain[left_counts * right_counts == 0] = 0.0
    return int(gain.argmax()) // BINS


class GrowingTrees:
    """Trees over binned features. Nodes are indexed in level order; those in the last level are open for splitting.

    A right child's index is its left sibling's plus one. A leaf is its own left child and has a threshold (`cut`)
    that no bin exceeds, so rows that reach it stay there.
    """

    def __init__(self, root_values: Sequence[float]):
        self.depth = 0
        self.first_open = 0
        self.tree_count = len(root_values)
        self.feature, self.cut, self.left = np.empty((3, 0), np.intp)
        self.value, self.gain = np.empty((2, 0))
        self._add_leaves(np.asarray(root_values, float))

    @property
    def open_nodes(self) -> int:
        """The number of nodes that can still be split. Their slots are offsets from `first_open`."""
        return len(self.left) - self.first_open

    @property
    def has_splits(self) -> bool:
        """Whether any root has children."""
        return len(self.left) > self.tree_count

    def split(self, splits: np.ndarray) -> None:
        """Add two children to each open node in `splits`; the other open nodes remain leaves."""
        nodes = self.first_open + splits["slot"]
        self.feature[nodes], self.cut[nodes], self.gain[nodes] = (
            splits["feature"],
            splits["cut"],
            splits["removed"],
        )
        self.depth, self.first_open = self.depth + 1, len(self.left)
        self.left[nodes] = self.first_open + 2 * np.arange(len(splits))
        self._add_leaves(splits["values"].ravel())

    def step(self, bins: np.ndarray, row: np.ndarray, node: np.ndarray) -> np.ndarray:
        """Route the given rows of `bins` one level down from `node` and return their next nodes."""
        return self._step(bins.ravel(), row * bins.shape[1], node)

    def leaves(self, bins: np.ndarray, root: np.ndarray | int = 0) -> np.ndarray:
        """Return the leaf index for each row. A column vector of roots produces one row of leaf indices per root."""
        flat_bins, (row_offset, node) = bins.ravel(), np.broadcast_arrays(
            np.arange(len(bins)) * bins.shape[1], root
        )
        for _ in range(self.depth):
            node = self._step(flat_bins, row_offset, node)
        return node

    def rows_at(self, bins: np.ndarray, nodes: Sequence[int]) -> list[np.ndarray]:
        """Return the indices of the rows that reach each of a few `nodes`, evaluating only splits on their paths."""
        (internal_nodes,) = (self.left != np.arange(len(self.left))).nonzero()
        parents = np.empty(len(self.left), np.intp)
        parents[self.left[internal_nodes]] = parents[self.left[internal_nodes] + 1] = (
            internal_nodes
        )
        row_masks = dict.fromkeys(range(self.tree_count), np.ones(len(bins), bool))
        for node in nodes:
            path = [node]
            while path[-1] not in row_masks:
                path.append(parents[path[-1]])
            for parent in path[:0:-1]:
                right = row_masks[parent] & (
                    bins[:, self.feature[parent]] > int(self.cut[parent])
                )
                row_masks[self.left[parent]], row_masks[self.left[parent] + 1] = (
                    row_masks[parent] ^ right,
                    right,
                )
        return [np.flatnonzero(row_masks[node]) for node in nodes]

    def _step(
        self, flat_bins: np.ndarray, row_offset: np.ndarray, node: np.ndarray
    ) -> np.ndarray:
        return self.left.take(node) + (
            flat_bins.take(row_offset + self.feature.take(node)) > self.cut.take(node)
        )

    def _add_leaves(self, values: np.ndarray) -> None:
        zeros = np.zeros(len(values), np.intp)
        self.feature, self.cut = np.concatenate([self.feature, zeros]), np.concatenate(
            [self.cut, zeros + (BINS - 1)]
        )
        self.left = np.concatenate(
            [self.left, np.arange(self.first_open, self.first_open + len(values))]
        )
        self.value, self.gain = np.concatenate([self.value, values]), np.concatenate(
            [self.gain, zeros]
        )


def _concatenate_trees(tree_groups: Sequence[GrowingTrees]) -> tuple[np.ndarray, ...]:
    """Reindex nodes globally; return group offsets and the concatenated `left`, `feature`, `cut`, `value`, `gain`."""
    offsets = np.cumsum([0, *(len(trees.left) for trees in tree_groups[:-1])])
    columns = zip(
        *(
            (offset + t.left, t.feature, t.cut, t.value, t.gain)
            for t, offset in zip(tree_groups, offsets)
        )
    )
    return offsets, *map(np.concatenate, columns)


def attach_branches(
    trunk: GrowingTrees, branches: Mapping[int, GrowingTrees]
) -> GrowingTrees:
    """Return the trunk with each subtree `branches[leaf]` attached at its leaf, reindexed in level order."""
    offsets, left, feature, cut, value, gain = _concatenate_trees(
        [trunk, *branches.values()]
    )
    node_map = np.arange(len(left))
    node_map[list(branches)] = offsets[1:]
    merged = GrowingTrees(value[: trunk.tree_count])
    level = node_map[: trunk.tree_count]
    while len(slots := np.flatnonzero(left[level] != level)):
        nodes = level[slots]
        splits = np.zeros(len(slots), SPLIT_DTYPE)
        children = left[nodes, None] + [0, 1]
        splits["slot"], splits["feature"], splits["cut"] = (
            slots,
            feature[nodes],
            cut[nodes],
        )
        splits["removed"], splits["values"] = gain[nodes], value[children]
        merged.split(splits)
        level = node_map[children.ravel()]
    return merged


def build_tree_model(
    tree_groups: Sequence[GrowingTrees],
    features: Sequence[str],
    edges: np.ndarray,
    averaged: bool,
) -> Trees:
    """Combine the trees into one model that splits on raw feature values instead of bin indices."""
    offsets, left, feature, cut, value, gain = _concatenate_trees(tree_groups)
    roots = np.concatenate(
        [
            offset + np.arange(trees.tree_count)
            for trees, offset in zip(tree_groups, offsets)
        ]
    )
    is_internal = left != np.arange(len(left))
    threshold = edges[feature, np.where(is_internal, cut, 0)]
    return Trees(
        tuple(features),
        averaged,
        roots,
        feature,
        threshold,
        left,
        left + is_internal,
        value,
        gain,
    )
