"""Gradient-boosted trees with squared error loss and an L2 penalty on leaf values.

Spark ML's boosted trees have no such penalty and do not apply shrinkage to the first tree, so trees are grown here,
in two phases (Panda et al., 2009). The *trunk* consists of the few nodes that hold a large fraction of the rows. It
takes one Spark job per level, in which each task aggregates its rows into histograms. All other nodes belong to
*branches*: subtrees whose rows are partitioned in a single shuffle and which tasks then grow locally to full depth.
The boundary between trunk and branches never affects the resulting trees.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, groupby, starmap
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    lead,
    log,
    posexplode,
    signum,
)

from barcast.functions.numeric import double_array
from barcast.models.arrays import FAN_IN, to_matrix
from barcast.models.growing import (
    BINS,
    GrowingTrees,
    find_best_feature,
    find_best_splits,
    build_tree_model,
    attach_branches,
    to_bins,
)
from barcast.models.training_set import TrainingSet
from barcast.models.trees import Trees
from barcast.sources.scratch import new_scratch_path

# Bin edges come from exact counts on a fixed logarithmic grid, with this many cells per factor of e in magnitude.
_CELLS_PER_E = 8_192

# Fixed-point precision of the residuals, in bits relative to the label range.
_GRID_BITS = 28

_BLOCK_SCHEMA = "bins binary, residuals binary"

# Each task holds its binned rows in memory, at one byte per value.
_MAX_TASK_ROWS = 500_000

# A branch starts at a node with at most this fraction of the rows, or with too few rows to justify a Spark job.
_BRANCH_SHARE, _FEW_ROWS = 1 / 16, 1_000

# Branch histograms are accumulated in chunks of this many rows so that their cells fit in the CPU cache.
_GROUP_ROWS = 256

# To bound memory, only nodes with more than this fraction of their branch's rows retain histograms for subtraction.
_RETAINED_FRACTION = 1 / 64

# Residuals are checkpointed at this interval to limit recomputation after an executor is lost.
_TREES_PER_CHECKPOINT = 10

# Binned features and residuals for a batch of rows.
_Block = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. There is no row or feature subsampling, and a leaf may contain a single row."""

    trees: int = 100
    rate: float = 0.67
    depth: int = 10
    leaf_penalty: float = 1.0
    min_gain: float = 1e-6


@dataclass(frozen=True)
class _FixedPointGrid:
    """Quantizes to multiples of a power of two. Sums are exact, so task order cannot affect ties between splits."""

    step: float

    def nearest(self, values: np.ndarray | float) -> np.ndarray:
        return np.rint(values / self.step) * self.step


class _Branch(NamedTuple):
    """The row count and remaining depth of a subtree below the trunk."""

    rows: int
    levels: int


def fit_boosted_trees(
    training: TrainingSet,
    features: Sequence[str],
    settings: BoostingSettings = BoostingSettings(),
) -> Trees:
    """Train a boosted ensemble, starting from the mean label and fitting each tree to the current residuals.

    Training stops early when a tree has no splits, since no later tree could find one either.
    """
    spark = training.rows.sparkSession
    num_tasks = training.tasks_in_waves(_MAX_TASK_ROWS)
    train_df = training.spread(features, num_tasks)
    checkpoint_dir = new_scratch_path(spark, "boosting")
    edges = _compute_quantile_edges(training, features)
    grid = _FixedPointGrid(
        math.ldexp(
            1,
            math.frexp(training.greatest_label - training.least_label)[1] - _GRID_BITS,
        )
    )
    base_score = grid.nearest(training.mean_label)
    max_branch_rows = min(
        max(_BRANCH_SHARE * training.count, _FEW_ROWS), _MAX_TASK_ROWS
    )
    cached_rdds = [
        _checkpoint_blocks(
            _bin_features(train_df, edges, base_score, grid), f"{checkpoint_dir}/0"
        )
    ]
    trees: list[GrowingTrees] = []
    try:
        while len(trees) < settings.trees and (not trees or trees[-1].has_splits):
            if trees:
                cached_rdds.append(_update_residuals(cached_rdds[-1], trees[-1]))
                if len(trees) % _TREES_PER_CHECKPOINT == 0:
                    # Alternate between two directories so storage stays at two tables regardless of tree count.
                    path = f"{checkpoint_dir}/{len(trees) // _TREES_PER_CHECKPOINT % 2}"
                    cached_rdds[-1] = _checkpoint_blocks(
                        spark.createDataFrame(
                            cached_rdds[-1].map(_serialize_block), _BLOCK_SCHEMA
                        ),
                        path,
                    )
            blocks = cached_rdds[-1].persist(StorageLevel.MEMORY_AND_DISK_DESER)
            trunk, branches = _grow_trunk(blocks, grid, max_branch_rows, settings)
            if trees:
                cached_rdds.pop(0).unpersist()
            tree = attach_branches(
                trunk, _grow_branches(blocks, trunk, branches, num_tasks, settings)
            )
            tree.value = grid.nearest(settings.rate * tree.value)
            trees.append(tree)
    finally:
        for blocks in cached_rdds:
            blocks.unpersist()
    trees[0].value += base_score
    return build_tree_model(trees, features, edges, averaged=False)


def _compute_quantile_edges(
    training: TrainingSet, features: Sequence[str]
) -> np.ndarray:
    """Compute approximate quantile bin edges per feature, padded with infinity and independent of partitioning."""
    count = training.count
    value = col("value")
    window = Window.partitionBy("feature").orderBy("least")
    cells_df = (
        training.rows.select(
            posexplode(double_array(features)).alias("feature", "value")
        )
        .groupBy("feature", signum(value), floor(log(F.abs(value)) * _CELLS_PER_E))
        .agg(
            F.count("*").alias("rows"),
            F.min(value).alias("least"),
            F.max(value).alias("greatest"),
        )
        .withColumn("so_far", F.sum("rows").over(window))
        .withColumn("edge", (col("greatest") + lead("least").over(window)) / 2)
    )
    is_bin_edge = f"so_far * {BINS} div {count} > (so_far - rows) * {BINS} div {count} AND edge IS NOT NULL"
    edges = np.full((len(features), BINS - 1), np.inf)
    for feature, feature_edges in (
        cells_df.filter(is_bin_edge)
        .groupBy("feature")
        .agg(collect_list("edge"))
        .collect()
    ):
        edges[feature, : len(feature_edges)] = sorted(feature_edges)
    return edges


def _checkpoint_blocks(blocks_df: DataFrame, path: str) -> RDD[_Block]:
    """Write blocks to `path` and read them back as an RDD, which avoids query planning on repeated passes."""
    blocks_df.write.parquet(path, "overwrite")
    return (
        blocks_df.sparkSession.read.schema(_BLOCK_SCHEMA)
        .parquet(path)
        .rdd.map(_deserialize_block)
    )


def _serialize_block(block: _Block) -> dict[str, bytes]:
    bins, residuals = block
    return {"bins": bins.tobytes(), "residuals": residuals.tobytes()}


def _deserialize_block(record: Mapping[str, bytes]) -> _Block:
    residuals = np.frombuffer(record["residuals"])
    return (
        np.frombuffer(record["bins"], np.uint8).reshape(len(residuals), -1),
        residuals,
    )


def _concat_blocks(blocks: Iterable[tuple[np.ndarray, ...]]) -> list[np.ndarray]:
    return [np.concatenate(parts) for parts in zip(*blocks)]


def _bin_features(
    rows: DataFrame, edges: np.ndarray, base_score: float, grid: _FixedPointGrid
) -> DataFrame:
    """Encode each Arrow batch as one row of binned features (one byte per value) and initial residuals."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = to_bins(to_matrix(batch["features"]), edges), grid.nearest(
                batch["label"].to_numpy() - base_score
            )
            yield pa.RecordBatch.from_pylist([_serialize_block(block)])

    return rows.mapInArrow(encode_batches, _BLOCK_SCHEMA)


def _update_residuals(blocks: RDD[_Block], tree: GrowingTrees) -> RDD[_Block]:
    def subtract_predictions(block: _Block) -> _Block:
        bins, residuals = block
        return bins, residuals - tree.value[tree.leaves(bins)]

    return blocks.map(subtract_predictions)


def _downcast_integers(values: np.ndarray) -> np.ndarray:
    max_abs = np.abs(values).max(initial=0)
    return values.astype(
        np.min_scalar_type(-1 - int(max_abs)) if math.isfinite(max_abs) else np.int8
    )


def _unpack_to_floats(packed: bytes, count: int) -> np.ndarray:
    return np.frombuffer(packed, f"i{len(packed) // count if count else 1}").astype(
        float
    )


def _serialize_histogram(
    feature: int, histogram: np.ndarray, grid: _FixedPointGrid
) -> dict:
    """Serialize a feature's histogram as a bitmap of non-empty cells plus their row counts and fixed-point sums."""
    nonempty = histogram.real > 0
    cells = histogram[nonempty]
    packed = {
        "filled": np.packbits(nonempty),
        "rows": _downcast_integers(cells.real),
        "totals": _downcast_integers(cells.imag / grid.step),
    }
    return {
        "feature": feature,
        **{name: values.tobytes() for name, values in packed.items()},
    }


def _sum_histograms(partials: Sequence[dict], grid: _FixedPointGrid) -> np.ndarray:
    """Sum one feature's serialized partial histograms into a dense histogram."""
    bitmaps = np.frombuffer(
        b"".join(partial["filled"] for partial in partials), np.uint8
    ).reshape(len(partials), -1)
    nonempty_counts = np.bitwise_count(bitmaps).sum(axis=1).tolist()
    num_cells = 8 * bitmaps.shape[1]
    cell_indices = np.flatnonzero(np.unpackbits(bitmaps).view(bool)) % num_cells
    counts, totals = _concat_blocks(
        (_unpack_to_floats(p["rows"], count), _unpack_to_floats(p["totals"], count))
        for p, count in zip(partials, nonempty_counts)
    )
    return np.bincount(cell_indices, counts, num_cells) + 1j * grid.step * np.bincount(
        cell_indices, totals, num_cells
    )


def _compute_histograms(
    blocks: Iterable[_Block],
    tree: GrowingTrees,
    grid: _FixedPointGrid,
    nodes: Sequence[int] = (0,),
) -> Iterator[dict]:
    """Yield one serialized histogram per feature for the given leaf `nodes`.

    One feature's cells fit in the CPU cache. Storing a cell's count and sum as a complex number updates both at once.
    """
    routed_blocks = []
    for bins, residuals in blocks:
        node_rows = tree.rows_at(bins, nodes)
        indices = np.concatenate(node_rows)
        offsets = np.repeat(np.arange(len(nodes)) * BINS, list(map(len, node_rows)))
        routed_blocks.append(
            (
                np.asfortranarray(bins.take(indices, axis=0)),
                offsets,
                1 + 1j * residuals[indices],
            )
        )
    if routed_blocks:
        bins, offsets, row_stats = _concat_blocks(routed_blocks)
        for feature, column in enumerate(bins.T):
            histogram = np.zeros(len(nodes) * BINS, complex)
            np.add.at(histogram, offsets + column, row_stats)
            yield _serialize_histogram(feature, histogram, grid)


def _count(
    blocks: RDD[_Block], tree: GrowingTrees, grid: _FixedPointGrid, nodes: Sequence[int]
) -> dict[int, np.ndarray]:
    """Aggregate a (features, bins) histogram across all partitions for each leaf in `nodes`."""
    partials, feature_key = blocks.mapPartitions(
        lambda partition: _compute_histograms(partition, tree, grid, nodes)
    ), itemgetter("feature")
    if blocks.getNumPartitions() > FAN_IN:
        partials = partials.groupBy(feature_key, FAN_IN).map(
            lambda kv: _serialize_histogram(
                kv[0], _sum_histograms(list(kv[1]), grid), grid
            )
        )
    histograms = [
        _sum_histograms(list(group), grid)
        for _, group in groupby(
            sorted(partials.collect(), key=feature_key), feature_key
        )
    ]
    return dict(zip(nodes, np.hsplit(np.array(histograms), len(nodes))))


def _select_split_feature(
    histogram: np.ndarray, settings: BoostingSettings
) -> tuple[int, np.ndarray]:
    """Return a node's best split feature and that feature's row of the histogram.

    Cumulative sums are computed per feature, since a single sum across all features could be too large to stay exact.
    """
    cumulative = histogram.cumsum(axis=1)
    feature = find_best_feature(
        cumulative.real.copy(), cumulative.imag.copy(), settings.leaf_penalty
    )
    return feature, histogram[feature].copy()


def _find_node_splits(
    best_features: Sequence[tuple[int, np.ndarray]], settings: BoostingSettings
) -> np.ndarray:
    """Find each node's best split from its `_select_split_feature` result."""
    features, histograms = map(np.array, zip(*best_features))
    cell_indices = np.flatnonzero(histograms.real > 0)
    cells = histograms.take(cell_indices)
    splits = find_best_splits(
        cell_indices,
        cells.real,
        cells.imag,
        1,
        settings.leaf_penalty,
        settings.min_gain,
    )
    splits["feature"] = features[splits["slot"]]
    return splits


def _grow_trunk(
    blocks: RDD[_Block],
    grid: _FixedPointGrid,
    max_branch_rows: float,
    settings: BoostingSettings,
) -> tuple[GrowingTrees, dict[int, _Branch]]:
    """Split the root and all nodes with more than `max_branch_rows` rows; return the trunk and its branch roots.

    Only the smaller child's histogram is computed. Its sibling's is derived by subtracting it from the parent's.
    """
    trunk, branches = GrowingTrees([0.0]), {}
    large_nodes, nodes_to_scan, nodes_to_derive = [0], [0], []
    while large_nodes and trunk.depth < settings.depth:
        histograms = _count(blocks, trunk, grid, nodes_to_scan)
        for smaller, (larger, parent_histogram) in zip(nodes_to_scan, nodes_to_derive):
            histograms[larger] = parent_histogram - histograms[smaller]
        splits = _find_node_splits(
            [_select_split_feature(histograms[node], settings) for node in large_nodes],
            settings,
        )
        parents = np.array(large_nodes)[splits["slot"]]
        splits["slot"] = parents - trunk.first_open
        trunk.split(splits)
        large_nodes, nodes_to_scan, nodes_to_derive = [], [], []
        for node in parents:
            child_bin_counts = np.split(
                histograms[node][trunk.feature[node]].real, [trunk.cut[node] + 1]
            )
            sizes = {
                child: int(counts.sum())
                for child, counts in enumerate(child_bin_counts, start=trunk.left[node])
            }
            for child, row_count in sizes.items():
                if row_count > max_branch_rows:
                    large_nodes.append(child)
                elif row_count > 1 and trunk.depth < settings.depth:
                    branches[child] = _Branch(row_count, settings.depth - trunk.depth)
            smaller, larger = sorted(sizes, key=sizes.get)
            if sizes[larger] > max_branch_rows:
                nodes_to_scan.append(smaller)
                nodes_to_derive.append((larger, histograms[node]))
    return trunk, branches


def _grow_branches(
    blocks: RDD[_Block],
    trunk: GrowingTrees,
    branches: Mapping[int, _Branch],
    num_tasks: int,
    settings: BoostingSettings,
) -> dict[int, GrowingTrees]:
    """Grow a subtree for each node in `branches`, assigning them in descending cost order to the least loaded task."""
    if not branches:
        return {}
    nodes = sorted(branches, key=lambda node: -math.prod(branches[node]))
    loads = np.zeros(min(num_tasks, len(nodes)))
    task_by_node = {}
    for node in nodes:
        task_by_node[node] = int(loads.argmin())
        loads[task_by_node[node]] += math.prod(branches[node])

    def key_by_branch(block: _Block) -> Iterator[tuple[int, _Block]]:
        bins, residuals = block
        for node, indices in zip(nodes, trunk.rows_at(bins, nodes)):
            if len(indices):
                yield node, (bins.take(indices, axis=0), residuals[indices])

    def grow_subtrees(
        keyed_blocks: Iterable[tuple[int, _Block]],
    ) -> Iterator[tuple[int, GrowingTrees]]:
        blocks_by_node = defaultdict(list)
        for node, block in keyed_blocks:
            blocks_by_node[node].append(block)
        for node, node_blocks in blocks_by_node.items():
            yield node, _grow_branch(
                *_concat_blocks(node_blocks), branches[node].levels, settings
            )

    return (
        blocks.flatMap(key_by_branch)
        .partitionBy(len(loads), task_by_node.get)
        .mapPartitions(grow_subtrees)
        .collectAsMap()
    )


def _grow_branch(
    bins: np.ndarray, residuals: np.ndarray, max_depth: int, settings: BoostingSettings
) -> GrowingTrees:
    """Grow a subtree up to `max_depth` from in-memory rows, using histogram subtraction as in the trunk."""
    tree = GrowingTrees([0.0])
    row_stats = 1 + 1j * residuals

    def build_children(
        rows: np.ndarray, histogram: np.ndarray | None, node: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        goes_right = (
            bins.take(rows * bins.shape[1] + tree.feature[node]) > tree.cut[node]
        )
        left = rows.compress(~goes_right)
        right = rows.compress(goes_right)
        smaller, larger = sorted((left, right), key=len)
        smaller_histogram = _compute_branch_histogram(bins, row_stats, smaller)
        children = [
            (smaller, smaller_histogram),
            (
                larger,
                (
                    _compute_branch_histogram(bins, row_stats, larger)
                    if histogram is None
                    else histogram - smaller_histogram
                ),
            ),
        ]
        return children if smaller is left else children[::-1]

    all_rows = np.arange(len(bins))
    level = [(all_rows, _compute_branch_histogram(bins, row_stats, all_rows))]
    while tree.depth < max_depth and tree.open_nodes:
        parents, best_features = [], []
        for node, (rows, histogram) in enumerate(level, start=tree.first_open):
            best_features.append(_select_split_feature(histogram, settings))
            parents.append(
                (
                    rows,
                    histogram if len(rows) > _RETAINED_FRACTION * len(bins) else None,
                    node,
                )
            )
        splits = _find_node_splits(best_features, settings)
        tree.split(splits)
        level = chain.from_iterable(
            starmap(build_children, [parents[slot] for slot in splits["slot"]])
        )
    return tree


def _compute_branch_histogram(
    bins: np.ndarray, row_stats: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Compute the (features, bins) histogram for the given `rows` of a branch."""
    num_features = bins.shape[1]
    histogram = np.zeros(num_features * BINS, complex)
    offsets = np.arange(num_features) * BINS
    for start in range(0, len(rows), _GROUP_ROWS):
        chunk = rows[start : start + _GROUP_ROWS]
        np.add.at(
            histogram,
            (bins.take(chunk, axis=0) + offsets).ravel(),
            row_stats.take(chunk).repeat(num_features),
        )
    return histogram.reshape(num_features, BINS)
