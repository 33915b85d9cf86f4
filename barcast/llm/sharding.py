"""Assign documents to shards by traversing a weighted tree of regions, racks and shards.

Each level uses weighted rendezvous hashing: every child gets an exponentially distributed score from the hash of
the id and its name, with its weight as the rate, and the lowest score is selected. Scores are independent, so
changing a weight only moves rows between that child and its siblings. Implemented entirely in Spark SQL.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    from_json,
    lit,
    log,
    pmod,
    row_number,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from barcast.llm.tables import column, id_as_long, join_lookup, materialize

_LEVELS = 3
_CHILDREN_TYPE = "array<array<struct<name: string, weight: double, target: int>>>"


@dataclass(frozen=True)
class Shard:
    """A leaf node whose weight is relative to the other shards in its rack."""

    number: int
    weight: float = 1.0


@dataclass(frozen=True)
class Group:
    """A region of racks or a rack of shards. Its weight is explicit, so internal changes never affect other groups."""

    name: str
    children: Sequence["Group | Shard"]
    weight: float = 1.0


def build_balanced_tree(
    shards: int, regions: int = 2, racks_per_region: int = 2
) -> list[Group]:
    """Build a tree of equally weighted regions and racks, assigning shards to racks round-robin.

    Adding a shard leaves its ancestors' weights unchanged, so rows only move to it from within its rack. Shards
    are evenly loaded when the shard count is a multiple of the rack count.
    """
    num_racks = regions * racks_per_region
    if not 0 < num_racks <= shards:
        raise ValueError("there must be a rack, and a shard for every rack")
    racks = [
        Group(
            f"rack-{rack}", [Shard(number) for number in range(rack, shards, num_racks)]
        )
        for rack in range(num_racks)
    ]
    return [
        Group(f"region-{region}", racks[region::regions]) for region in range(regions)
    ]


def shard_for_key(key: Column, tree: Sequence[Group]) -> Column:
    """Return the shard number for a key. Cost scales with the tree's fan-out, not the shard count."""

    def score_child(child: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(key, child["name"]), 12) + 0.5) / float(
            1 << 52
        )
        return struct(
            (-log(uniform) / child["weight"]).alias("wait"),
            child["target"].alias("target"),
        )

    target = lit(0)
    for level in _levels(tree):
        children = from_json(lit(json.dumps(level)), _CHILDREN_TYPE)[target]
        target = array_min(transform(children, score_child))["target"]
    return target


def assign_shards(
    docs: DataFrame,
    tree: Sequence[Group],
    id_column: str = "doc_id",
    stripes: int = 1024,
    tie_columns: Sequence[str] = (),
) -> DataFrame:
    """Add `shard` and `slot` to every row, where `slot` is a contiguous, zero-based index in the shard's hash order.

    Each shard is numbered in `stripes` independent window partitions, so no task processes a whole shard. The shard
    depends only on the id, never on the text. Rows with the same id, including null, share a shard and get
    consecutive slots unless they differ in `tie_columns`. Set `tie_columns` for skewed ids, such as a host id, to
    spread their rows across all stripes in a deterministic order. Existing `shard` and `slot` columns are
    replaced. Empty input produces empty output.
    """
    payload_columns = [
        name for name in docs.columns if name.lower() not in ("shard", "slot")
    ]
    key = id_as_long(id_column)
    tiebreakers = [column(name) for name in tie_columns]
    sharded_df = docs.select(
        struct(*map(column, payload_columns)).alias("row"),
        xxhash64(key, *tiebreakers).alias("draw"),
        shard_for_key(key, tree).alias("shard"),
        pmod(xxhash64(key, *tiebreakers, lit("stripe")), lit(stripes)).alias("stripe"),
    )
    stripe_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("stripe")
    ) - col("count")
    offsets_df = (
        sharded_df.groupBy("shard", "stripe")
        .count()
        .select("shard", "stripe", stripe_offset.alias("offset"))
    )
    stripe_row_number = row_number().over(
        Window.partitionBy("shard", "stripe").orderBy("draw")
    )
    joined_df = join_lookup(
        sharded_df,
        materialize(offsets_df, "stripe-offsets"),
        ["shard", "stripe"],
        "draw",
    )
    return joined_df.withColumn("slot", col("offset") + stripe_row_number - 1).select(
        "row.*", "shard", "slot"
    )


def write_shards(
    docs: DataFrame,
    tree: Sequence[Group],
    path: str,
    id_column: str = "doc_id",
    tie_columns: Sequence[str] = (),
) -> None:
    """Write a new Parquet table at `path`, partitioned by shard, with a contiguous slot range in each file."""
    sharded_df = assign_shards(
        docs, tree, id_column, tie_columns=tie_columns
    ).repartitionByRange("shard", "slot")
    sharded_df.sortWithinPartitions("shard", "slot").write.parquet(
        path, "errorifexists", ["shard"]
    )


def _levels(tree: Sequence[Group]) -> list[list[list[dict]]]:
    """Return nonzero-weight children by level and parent. `target` is a next-level parent index or a shard number."""
    levels, sibling_groups = [], [tree]
    for depth in range(_LEVELS):
        sibling_groups = [
            [child for child in siblings if child.weight] for siblings in sibling_groups
        ]
        nodes = [child for siblings in sibling_groups for child in siblings]
        is_leaf = depth == _LEVELS - 1
        if not all(isinstance(node, Shard if is_leaf else Group) for node in nodes):
            raise ValueError("the tree must consist of regions, racks and shards")
        if not all(sibling_groups) or not all(
            0 < node.weight < math.inf for node in nodes
        ):
            raise ValueError(
                "weights must be finite and not negative, and each group needs a child with weight"
            )
        names = [f"{depth}:{node.number if is_leaf else node.name}" for node in nodes]
        if len(set(names)) < len(names):
            raise ValueError(
                "names and shard numbers must be unique within their level"
            )
        entries = (
            {
                "name": name,
                "weight": float(node.weight),
                "target": node.number if is_leaf else index,
            }
            for index, (name, node) in enumerate(zip(names, nodes))
        )
        levels.append(
            [[next(entries) for _ in siblings] for siblings in sibling_groups]
        )
        sibling_groups = [] if is_leaf else [node.children for node in nodes]
    return levels
