"""Tokenize texts and pack them into training sequences using best-fit decreasing (Ding et al., 2024).

A document is split only if it exceeds the sequence length. Each task buffers a pool of chunks, sorts them longest
first, and assigns each to the fullest sequence it fits in, found with a segment tree over remaining capacities.
Pools hold thousands of sequences, which keeps padding low without a shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from barcast.llm.tables import id_as_long, text_or_empty
from barcast.llm.text import get_or_build_cached, slice_by_bytes
from barcast.llm.vocabulary import Tokenizer, Vocabulary

_TOKENS_PER_BATCH = 1 << 19
_PACK_SCHEMA = pa.schema(
    {
        "pack_id": pa.int64(),
        "n_tokens": pa.int32(),
        "sequence_length": pa.int32(),
        "input_ids": pa.binary(),
        "position_ids": pa.binary(),
        "cu_seqlens": pa.list_(pa.int32()),
        "doc_ids": pa.list_(pa.int64()),
        "token_offsets": pa.list_(pa.int64()),
    }
)


class TokenChunk(NamedTuple):
    """A slice of a document's tokens starting at `offset`, no longer than one sequence."""

    doc_id: int | None
    offset: int
    ids: np.ndarray


class CapacityTree:
    """Segment tree over remaining bin capacities. Each node stores the maximum available capacity in its subtree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._bins = defaultdict(list)

    def add(self, bin_index: int, remaining: int) -> None:
        """Register a bin with the given remaining capacity."""
        self._bins[remaining].append(bin_index)
        self._set(remaining, remaining)

    def take(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for `size` and return its index and remaining capacity, or None if no bin fits."""
        if self._largest[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < size)
        remaining = node - self._leaves
        bin_index = self._bins[remaining].pop()
        if not self._bins[remaining]:
            self._set(remaining, 0)
        return bin_index, remaining

    def _set(self, remaining: int, value: int) -> None:
        node = self._leaves + remaining
        while node and self._largest[node] != value:
            self._largest[node] = value
            node, value = node // 2, max(value, self._largest[node ^ 1])


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items of size 1 to `capacity` and return the item indices per bin. Equal-sized items keep their order."""
    tree, bins = CapacityTree(capacity), []
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        bin_index, remaining = tree.take(sizes[item]) or (len(bins), capacity)
        if bin_index == len(bins):
            bins.append([])
        bins[bin_index].append(item)
        tree.add(bin_index, remaining - sizes[item])
    return bins


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    sequence_length: int = 2048,
    pool_sequences: int = 4096,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize and pack documents, returning one row of token ids and position ids per training sequence.

    - `pack_id` is unique, and `n_tokens` is the token count excluding padding.
    - `input_ids` and `position_ids` each hold `sequence_length` little-endian unsigned integers; see `to_matrix`.
      Positions restart at 0 for each segment. Padding uses the end-of-text id with position 0.
    - `cu_seqlens` are the cumulative segment lengths, from 0 to `n_tokens`.
    - `doc_ids` and `token_offsets` record each segment's origin, so every document can be reconstructed.

    The end-of-text id is appended to each text; a null or empty text produces only that id. Long texts are split
    into full sequences and a remainder, without truncation. Duplicate rows are packed once per occurrence, and null
    ids pass through. Other columns are ignored, and empty input gives empty output.
    """
    if sequence_length < 1 or pool_sequences < 1:
        raise ValueError("sequence_length and pool_sequences must be at least 1")
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vars(vocabulary))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = get_or_build_cached(
            broadcast_vocabulary, lambda **fields: Vocabulary(**fields).load()
        )
        pack_id = TaskContext.get().partitionId() << 32
        for pool in _iter_chunk_pools(
            batches, tokenizer, sequence_length, pool_sequences * sequence_length
        ):
            bins = best_fit_decreasing(
                [len(chunk.ids) for chunk in pool], sequence_length
            )
            for bin_batch in batched(bins, 1 + _TOKENS_PER_BATCH // sequence_length):
                yield _packs_to_record_batch(
                    [[pool[item] for item in items] for items in bin_batch],
                    pack_id,
                    tokenizer,
                    sequence_length,
                )
                pack_id += len(bin_batch)

    texts_df = docs.select(
        id_as_long(id_column).alias("doc_id"), text_or_empty(text_column).alias("text")
    )
    return texts_df.mapInArrow(pack_partition, from_arrow_schema(_PACK_SCHEMA))


def to_matrix(
    packs: pa.Table | pa.RecordBatch, column_name: str = "input_ids"
) -> np.ndarray:
    """Decode `input_ids` or `position_ids` into a matrix with one sequence per row, as a training loader would."""
    if not packs.num_rows:
        return np.empty((0, 0), np.uint16)
    rows = packs[column_name].to_pylist()
    sequence_length = packs["sequence_length"][0].as_py()
    return np.frombuffer(
        b"".join(rows), f"<u{len(rows[0]) // sequence_length}"
    ).reshape(-1, sequence_length)


def _iter_chunk_pools(
    batches: Iterator[pa.RecordBatch],
    tokenizer: Tokenizer,
    sequence_length: int,
    tokens_per_pool: int,
) -> Iterator[list[TokenChunk]]:
    """Tokenize and chunk the documents, yielding the chunks in pools to bound memory use."""
    pool, buffered_tokens = [], 0
    for batch in batches:
        encodings = (
            ids
            for texts in slice_by_bytes(batch["text"])
            for ids in tokenizer.encode(texts)
        )
        for doc_id, encoded in zip(batch["doc_id"].to_pylist(), encodings):
            ids = np.empty(len(encoded) + 1, tokenizer.id_type)
            ids[:-1], ids[-1] = encoded, tokenizer.end_id
            pool += [
                TokenChunk(doc_id, offset, ids[offset : offset + sequence_length])
                for offset in range(0, len(ids), sequence_length)
            ]
            buffered_tokens += len(ids)
            if buffered_tokens >= tokens_per_pool or len(pool) >= _TOKENS_PER_BATCH:
                yield pool
                pool, buffered_tokens = [], 0
    yield pool


def _packs_to_record_batch(
    packs: list[list[TokenChunk]],
    first_pack_id: int,
    tokenizer: Tokenizer,
    sequence_length: int,
) -> pa.RecordBatch:
    positions = np.arange(
        sequence_length, dtype="<u2" if sequence_length <= 1 << 16 else "<u4"
    )
    token_padding = np.full(sequence_length, tokenizer.end_id, tokenizer.id_type)
    position_padding = np.zeros_like(positions)
    rows = []
    for pack_id, chunks in enumerate(packs, first_pack_id):
        doc_ids, offsets, segments = zip(*chunks)
        cu_seqlens = np.cumsum([0, *map(len, segments)]).tolist()
        input_ids = b"".join([*segments, token_padding[cu_seqlens[-1] :]])
        position_ids = b"".join(
            [
                *(positions[: len(segment)] for segment in segments),
                position_padding[cu_seqlens[-1] :],
            ]
        )
        rows.append(
            (
                pack_id,
                cu_seqlens[-1],
                sequence_length,
                input_ids,
                position_ids,
                cu_seqlens,
                doc_ids,
                offsets,
            )
        )
    return pa.record_batch([list(values) for values in zip(*rows)], _PACK_SCHEMA)
