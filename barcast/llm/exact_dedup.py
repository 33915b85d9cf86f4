"""Exact deduplication using Patricia tries over full texts to select one canonical row per duplicate group.

A text's key is its length, its digest and then its full content. Length and digest determine the partition and
identify a subtree, but only the content decides equality. Rows are sorted by subtree before insertion, so Spark's
sorter can spill pending subtrees to disk, and completed ones are flushed when the trie exceeds its memory budget.

Deduplication runs in two stages. The map side selects one representative per task and text, so the other
duplicates are shuffled without their text and a large group cannot skew a single task. The reduce side selects the
canonical row from the representatives.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    length,
    lit,
    row_number,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from barcast.llm.radix_trie import Node, RadixTrie
from barcast.llm.tables import column, id_as_long, materialize, text_or_empty

_MAX_RANK = (1 << 63) - 1
_BYTES_PER_ROW = 1000
_ROWS_PER_BATCH = 256
_MAX_COPIES_PER_DELEGATE = 100_000
_CANONICAL_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "rank": pa.int64(),
        "digest": pa.string(),
        "copies": pa.int64(),
        "keep_id": pa.int64(),
        "group_size": pa.int64(),
        "kept": pa.bool_(),
    }
)


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest of a binary column as lowercase hex."""
    return sha2(content, 256)


def find_exact_duplicates(
    docs: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    id_column: str = "doc_id",
    text_column: str = "text",
    digest: Callable[[Column], Column] = sha256,
    trie_bytes: int = 8 << 20,
) -> DataFrame:
    """Return `doc_id`, `keep_id` (the group's canonical id), `group_size`, `kept` and `digest` for each input row.

    Texts are compared without truncation or normalization, and null is treated as empty. Exactly one row per group
    is kept, even if duplicates share an id. A row with a null id is canonical only if all ids in its group are
    null. Other columns are ignored. Empty input produces an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    doc_id = id_as_long(id_column)
    content = text_or_empty(text_column).cast("binary")
    keyed_docs = docs.select(
        doc_id.alias("doc_id"),
        # Terminal nodes keep the smallest rank, so use bitwise NOT to reverse the id order for "largest".
        coalesce(
            doc_id if keep == "smallest" else bitwise_not(doc_id), lit(_MAX_RANK)
        ).alias("rank"),
        length(content).alias("length"),
        digest(content).alias("digest"),
        lit(1).cast("long").alias("copies"),
        content.alias("content"),
    )
    subtree_columns = ["length", "digest"]
    is_representative = col("copies") > 0
    labeled_docs = materialize(
        keyed_docs.sortWithinPartitions(*subtree_columns)
        .mapInArrow(
            partial(_deduplicate_partition, budget=trie_bytes), keyed_docs.schema
        )
        .repartition(*subtree_columns, when(~is_representative, col("doc_id")))
        .sortWithinPartitions(*subtree_columns)
        .mapInArrow(
            partial(_select_canonical_rows, budget=trie_bytes),
            from_arrow_schema(_CANONICAL_SCHEMA),
        ),
        "copies",
    )
    canonical_lookup = (
        labeled_docs.where("copies > 1")
        .select("rank", "digest", "keep_id", "group_size")
        .distinct()
    )
    duplicates = (
        labeled_docs.where(~is_representative)
        .select("doc_id", "rank", "digest", "kept")
        .join(canonical_lookup, ["rank", "digest"])
    )
    output_columns = ["doc_id", "keep_id", "group_size", "kept", "digest"]
    return (
        labeled_docs.where(is_representative)
        .select(output_columns)
        .union(duplicates.select(output_columns))
    )


def drop_exact_duplicates(
    docs: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per distinct text, as selected by `find_exact_duplicates`, preserving all columns.

    Rows with duplicate or null ids are all kept if their texts differ.
    """
    canonical_docs = find_exact_duplicates(docs, keep, id_column, text_column).where(
        "kept"
    )
    digest = sha256(text_or_empty(text_column).cast("binary"))
    keyed_docs = docs.select(
        struct(id_as_long(id_column).alias("doc_id"), digest.alias("digest")).alias(
            "key"
        ),
        struct(*map(column, docs.columns)).alias("row"),
    )
    # Spark also applies the row_number limit before the shuffle, so heavily duplicated rows do not create a hot key.
    unique_docs = keyed_docs.withColumn(
        "place", row_number().over(Window.partitionBy("key").orderBy("key"))
    ).where("place = 1")
    return unique_docs.join(
        canonical_docs.select(struct("doc_id", "digest").alias("key")),
        "key",
        "left_semi",
    ).select("row.*")


def _deduplicate_partition(
    batches: Iterator[pa.RecordBatch], budget: int
) -> Iterator[pa.RecordBatch]:
    """Store each text's count on its lowest-rank row. The other rows take that rank and drop their content."""
    for schema, entries in _iter_completed_subtrees(
        batches, budget, _MAX_COPIES_PER_DELEGATE
    ):
        for row_idx, (row, terminal) in enumerate(entries):
            rank, _, representative_idx = terminal.owner
            row |= (
                {"copies": terminal.copies}
                if representative_idx == row_idx
                else {"rank": rank, "copies": 0, "content": b""}
            )
        yield pa.RecordBatch.from_pylist([row for row, _ in entries], schema)


def _select_canonical_rows(
    batches: Iterator[pa.RecordBatch], budget: int
) -> Iterator[pa.RecordBatch]:
    """Annotate each representative with its group's canonical id and size."""
    for _, entries in _iter_completed_subtrees(batches, budget):
        for row_idx, (row, terminal) in enumerate(entries):
            row["kept"] = False
            if terminal:
                canonical_idx = terminal.owner[-1]
                row |= {
                    "keep_id": entries[canonical_idx][0]["doc_id"],
                    "group_size": terminal.copies,
                    "kept": canonical_idx == row_idx,
                }
        yield pa.RecordBatch.from_pylist([row for row, _ in entries], _CANONICAL_SCHEMA)


def _iter_completed_subtrees(
    batches: Iterator[pa.RecordBatch], budget: int, max_rows: float = math.inf
) -> Iterator[tuple[pa.Schema, list[tuple[dict, Node | None]]]]:
    """Yield chunks of rows paired with their terminal nodes, or with None if their content was dropped.

    The last element of a node's `owner` is that row's index in the chunk. A subtree is split across chunks only
    when a chunk reaches `max_rows`.
    """
    trie = RadixTrie()
    buffer = []
    current_prefix = None
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
            duplicates = []
            for row in batch.slice(start, _ROWS_PER_BATCH).to_pylist():
                if not row["copies"]:
                    duplicates.append((row, None))
                    continue
                prefix = f"{row['length']}:{row['digest']}:".encode()
                is_over_budget = trie.size + len(buffer) * _BYTES_PER_ROW > budget
                if (is_over_budget and prefix != current_prefix) or len(
                    buffer
                ) >= max_rows:
                    yield batch.schema, buffer
                    trie, buffer = RadixTrie(), []
                current_prefix = prefix
                sort_key = (row["rank"], row["doc_id"] is None, len(buffer))
                terminal = trie.insert(prefix + row["content"], sort_key, row["copies"])
                if buffer and buffer[-1][1] is terminal:
                    row["content"] = buffer[-1][0]["content"]
                buffer.append((row, terminal))
            if duplicates:
                yield batch.schema, duplicates
    if buffer:
        yield batch.schema, buffer
