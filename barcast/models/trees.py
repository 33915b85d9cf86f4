"""Trained regression tree ensembles in the representation used for storage and scoring."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A model is sent to every task, so this limit keeps its size under about 100 MB.
MAX_NODES = 2_000_000

# Rows traverse the trees in batches small enough for their node indices to fit in the CPU cache.
_TRAVERSAL_BATCH_CELLS = 65_536


@dataclass(frozen=True)
class Trees:
    """A summed or averaged tree ensemble, stored as flat arrays indexed by node.

    A row goes to `left` if its value of `features[feature]` is at most `threshold`, otherwise to
    `right`. A leaf points to itself, so all rows can take the same number of steps. `gain` is a
    split's reduction in squared error.
    """

    features: tuple[str, ...]
    averaged: bool
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    gain: np.ndarray

    @property
    def is_leaf(self) -> np.ndarray:
        """Boolean mask of the leaf nodes."""
        return self.left == np.arange(len(self.left))

    def predict(self, values: np.ndarray) -> np.ndarray:
        """Return the prediction for each row of a matrix of `features`."""
        children = np.column_stack([self.left, self.right]).ravel()
        max_depth = self._places()[1].max()
        batch_size = max(1, _TRAVERSAL_BATCH_CELLS // len(self.roots))
        totals = np.empty(len(values))
        for start in range(0, len(values), batch_size):
            rows = np.ascontiguousarray(values[start : start + batch_size])
            offsets = np.arange(len(rows))[:, None] * rows.shape[1]
            node = np.tile(self.roots, (len(rows), 1))
            for _ in range(max_depth):
                goes_right = rows.take(
                    offsets + self.feature.take(node)
                ) > self.threshold.take(node)
                node = children.take(2 * node + goes_right)
            totals[start : start + batch_size] = self.value.take(node).sum(axis=1)
        return totals / len(self.roots) if self.averaged else totals

    def importance(self) -> dict[str, float]:
        """Return each feature's fraction of the total gain, or all zeros if there are no splits."""
        gains = np.bincount(
            self.feature, np.where(self.is_leaf, 0.0, self.gain), len(self.features)
        )
        return dict(zip(self.features, (gains / (gains.sum() or 1)).tolist()))

    def on_raw_features(self, center: np.ndarray, scale: np.ndarray) -> "Trees":
        """Return the trees with thresholds learned on `(value - center) / scale` converted to raw feature units."""
        if not self.features:
            return self
        return replace(
            self, threshold=center[self.feature] + scale[self.feature] * self.threshold
        )

    def to_nodes(self, model_name: str, first_id: int = 0) -> pa.Table:
        """Serialise to rows of the `tree_nodes` table, with node ids starting at `first_id`."""
        is_leaf, (tree, depth) = self.is_leaf, self._places()
        return pa.table(
            {
                "node_id": np.arange(len(is_leaf)) + first_id,
                "model": pa.repeat(model_name, len(is_leaf)),
                "tree_no": (tree + 1).astype(np.int32),
                "node_depth": depth.astype(np.int32),
                "is_leaf": is_leaf,
                "feature": np.array([*self.features, ""])[
                    np.where(is_leaf, -1, self.feature)
                ],
                "threshold": np.where(is_leaf, 0.0, self.threshold),
                "left_id": self.left + first_id,
                "right_id": self.right + first_id,
                "leaf_value": np.where(is_leaf, self.value, 0.0),
                "gain": np.where(is_leaf, 0.0, self.gain),
            }
        )

    @classmethod
    def from_nodes(cls, nodes: pa.Table, averaged: bool) -> "Trees":
        """Deserialise one model from its rows of the `tree_nodes` table."""
        nodes = nodes.sort_by("node_id")
        left, right = (
            pc.index_in(nodes[side], nodes["node_id"])
            for side in ("left_id", "right_id")
        )
        roots = np.flatnonzero(nodes["node_depth"].to_numpy() == 0)
        if not len(roots):
            raise ValueError("it has no trees")
        if (
            left.null_count
            or right.null_count
            or len(roots) != len(pc.unique(nodes["tree_no"]))
        ):
            raise ValueError("some of its nodes are missing")
        features = tuple(sorted(set(pc.unique(nodes["feature"]).to_pylist()) - {""}))
        feature = pc.index_in(
            nodes["feature"], pa.array(features, nodes["feature"].type)
        ).fill_null(0)
        feature, left, right = (
            column.to_numpy().astype(np.intp) for column in (feature, left, right)
        )
        threshold, value, gain = (
            nodes[name].to_numpy() for name in ("threshold", "leaf_value", "gain")
        )
        return cls(
            features, averaged, roots, feature, threshold, left, right, value, gain
        )

    def _places(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's zero-based tree index and depth."""
        tree, depth = np.full((2, len(self.left)), -1)
        frontier = self.roots
        tree_ids = np.arange(len(self.roots))
        level = 0
        while len(frontier):
            tree[frontier], depth[frontier] = tree_ids, level
            children = np.concatenate([self.left[frontier], self.right[frontier]])
            unvisited = depth[children] < 0
            frontier = children[unvisited]
            tree_ids = np.tile(tree_ids, 2)[unvisited]
            level = level + 1
        return tree, depth
