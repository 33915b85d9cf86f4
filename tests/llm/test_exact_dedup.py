"""Tests for exact deduplication against a dictionary-based reference."""

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barcast.llm import exact_dedup, queries
from barcast.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from barcast.llm.queries_sql import EXACT_DEDUP_SQL
from barcast.llm.radix_trie import RadixTrie
from barcast.sources.tables import table_path
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_table, table, values
from tests.test_lost_tasks import fail_first_attempt

ROWS = [
    *((doc_id, f"text {doc_id % 7}") for doc_id in range(-20, 40)),
    *((doc_id, "a hot group") for doc_id in range(100, 700)),
    *EDGE_CASE_ROWS,
    (906, LONG_TEXT),
    (907, LONG_TEXT[:-1] + "x"),
    (908, "Text 1"),
    (None, "text 2"),
    (2**63 - 1, "no id"),
    (-(2**63), "no id"),
    (100, "the same id with another text"),
]


@settings(deadline=None)
@given(st.lists(st.text("ab", max_size=6).map(str.encode)))
def test_trie_terminal_stores_min_id_and_key_count(keys):
    trie = RadixTrie()
    terminals = [trie.insert(key, (doc_id,)) for doc_id, key in enumerate(keys)]
    assert [(node.owner, node.copies) for node in terminals] == [
        ((keys.index(key),), keys.count(key)) for key in keys
    ]
    assert trie.size == len(
        {key[:end] for key in keys for end in range(1, len(key) + 1)}
    )


@pytest.mark.parametrize(
    ("keep", "choose", "options"),
    [
        ("smallest", min, {"trie_bytes": 1}),
        ("largest", max, {"digest": lambda content: F.hex(content).substr(1, 1)}),
    ],
    ids=["released after every subtree", "colliding digests"],
)
def test_selects_one_canonical_row_per_group_despite_task_failures(
    spark, monkeypatch, keep, choose, options
):
    monkeypatch.setattr(exact_dedup, "_MAX_COPIES_PER_DELEGATE", 70)
    ids_by_text = {}
    for doc_id, text in ROWS:
        ids_by_text.setdefault(text or "", []).append(doc_id)
    expected = []
    for ids in ids_by_text.values():
        canonical_id = choose(doc_id for doc_id in ids if doc_id is not None)
        expected += [
            (doc_id, canonical_id, len(ids), i == ids.index(canonical_id))
            for i, doc_id in enumerate(ids)
        ]
    docs_df = with_conflicting_columns(
        fail_first_attempt(
            table(spark, "doc_id bigint, text string", ROWS).repartition(4)
        )
    )
    duplicates_df = find_exact_duplicates(docs_df, keep, **options)
    assert values(duplicates_df.drop("digest")) == sort_rows(expected)


def test_keeps_one_row_per_text_with_all_columns(spark):
    docs_df = make_documents(
        spark,
        [
            (1, "copied", "a"),
            (2, "copied", "b"),
            (2, "other", "c"),
            (None, "other"),
            *EDGE_CASE_ROWS,
        ],
    )
    deduplicated_df = drop_exact_duplicates(docs_df, "largest")
    assert deduplicated_df.columns == docs_df.columns
    edge_case_rows = [(*row, None) for row in dict.fromkeys(EDGE_CASE_ROWS[1:])]
    assert values(deduplicated_df, "doc_id", "text", "source") == [
        (2, "copied", "b"),
        (2, "other", "c"),
        *edge_case_rows,
    ]


def test_empty_input_returns_no_duplicates(spark):
    assert (
        find_exact_duplicates(make_documents(spark, [])).collect()
        == drop_exact_duplicates(make_documents(spark, [])).collect()
        == []
    )


def test_query_matches_reference_sql(spark, ordinary_tables):
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(ordinary_tables, "documents")).create_view(
            "documents"
        )
        assert_same_table(
            queries.exact_dedup(spark, ordinary_tables).toArrow(),
            pa.table(connection.sql(EXACT_DEDUP_SQL)),
        )
