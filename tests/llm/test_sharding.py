"""Tests for shard balance, slot numbering and data movement during rebalancing."""

import re
from collections import Counter
from dataclasses import replace
from zlib import crc32

import pytest
from pyspark.sql.functions import col, lit

from barcast.llm import queries
from barcast.llm.sharding import (
    Group,
    Shard,
    assign_shards,
    build_balanced_tree,
    shard_for_key,
)
from tests.llm.support import EDGE_CASE_ROWS, make_documents
from tests.support import values

EAST = Group(
    "east",
    [
        Group("a", [Shard(0), Shard(1, 3)]),
        Group("b", [Shard(2), Shard(3, 0)], weight=2),
    ],
    weight=3,
)
WEST = Group("west", [Group("c", [Shard(4), Shard(5)])])


def count_shard_moves(spark, old_tree, new_tree, num_keys=40_000):
    shard_columns = shard_for_key(col("id"), old_tree).alias("before"), shard_for_key(
        col("id"), new_tree
    ).alias("after")
    return Counter(values(spark.range(num_keys).select(*shard_columns)))


def test_shard_fraction_is_product_of_normalized_path_weights(spark):
    fractions = {
        shard: count / 40_000
        for (shard, _), count in count_shard_moves(
            spark, [EAST, WEST], [WEST, EAST]
        ).items()
    }
    assert fractions == pytest.approx(
        {0: 1 / 16, 1: 3 / 16, 2: 1 / 2, 4: 1 / 8, 5: 1 / 8}, abs=0.01
    )


def test_increasing_rack_weight_moves_rows_only_within_its_region(spark):
    reweighted_east = replace(
        EAST, children=[EAST.children[0], replace(EAST.children[1], weight=5)]
    )
    assert {
        move
        for move in count_shard_moves(spark, [EAST, WEST], [reweighted_east, WEST])
        if move[0] != move[1]
    } == {(0, 2), (1, 2)}


def test_adding_shard_moves_rows_only_to_new_shard(spark):
    move_counts = {
        move: count
        for move, count in count_shard_moves(
            spark, build_balanced_tree(40), build_balanced_tree(41)
        ).items()
        if move[0] != move[1]
    }
    assert set(move_counts) == {(shard, 40) for shard in range(0, 40, 4)}
    assert sum(move_counts.values()) == pytest.approx(40_000 / 44, rel=0.15)


def test_slots_are_contiguous_regardless_of_partitioning(spark):
    docs_df = make_documents(
        spark, [*((n, "text") for n in range(500)), *EDGE_CASE_ROWS]
    ).withColumn("slot", lit("old"))
    sharded_df = assign_shards(docs_df, build_balanced_tree(8), stripes=4)
    assert sharded_df.columns == [*docs_df.columns[:-1], "shard", "slot"]
    assignments = values(sharded_df, "shard", "slot", "doc_id")
    shard_sizes = Counter(shard for shard, *_ in assignments)
    assert [row[:2] for row in assignments] == [
        (shard, slot) for shard in range(8) for slot in range(shard_sizes[shard])
    ]
    assert (
        values(
            assign_shards(docs_df.repartition(5), build_balanced_tree(8), stripes=4),
            "shard",
            "slot",
            "doc_id",
        )
        == assignments
    )
    assert len(assignments) == 500 + len(EDGE_CASE_ROWS)
    assert (
        assign_shards(make_documents(spark, []), build_balanced_tree(8)).collect() == []
    )


def test_tie_columns_spread_hot_key_within_shard_deterministically(spark):
    docs_df = make_documents(
        spark, [(n if n % 3 else None, f"text {n}") for n in range(900)]
    )

    def collect_assignments(df):
        return values(
            assign_shards(df, build_balanced_tree(4), stripes=8, tie_columns=["text"]),
            "shard",
            "slot",
            *columns,
        )

    columns = ("doc_id", "text")
    assignments = collect_assignments(docs_df)
    shards, slots = zip(*(row[:2] for row in assignments if row[2] is None))
    assert len(set(shards)) == 1 and max(slots) - min(slots) > 1.3 * len(slots)
    assert collect_assignments(docs_df.repartition(5)) == assignments


def test_query_computes_byte_sizes_without_python_udfs(spark, tmp_path, capsys):
    make_documents(spark, [(1, "é"), (2, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    sharded_df = queries.sharding(spark, str(tmp_path))
    assert values(sharded_df, "doc_id", "size", "text_crc32") == [
        (1, 18, crc32("é".encode())),
        (2, 16, 0),
    ]
    sharded_df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


@pytest.mark.parametrize(
    "tree", [[], [WEST, WEST], [Group("flat", [Shard(0)])], [replace(WEST, weight=-1)]]
)
def test_rejects_invalid_shard_tree(spark, tree):
    with pytest.raises(ValueError):
        shard_for_key(lit(1), tree)
