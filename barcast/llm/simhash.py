"""Near-duplicate detection using SimHash fingerprints and exact, tiled Hamming distance comparison.

Fingerprints are deduplicated before comparison. Two fingerprints within Hamming distance `r` match on at least two
of `r + 2` bit blocks, so candidates are bucketed by block pair. Oversized buckets are split into slices, and each
pair of slices forms a separate cell, which bounds the work per task. Tasks sort each cell by popcount, split it
into tiles, and compare tiles using XOR and popcount, skipping those whose popcounts differ by more than `r`.
None of these optimizations introduces false negatives.
"""

from collections import deque
from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from barcast.llm.components import find_component_roots
from barcast.llm.tables import (
    column,
    id_as_long,
    join_lookup,
    materialize,
    text_or_empty,
)
from barcast.llm.text import map_texts

SEED = 42
TILE = 128
_SHINGLES_PER_BATCH = 1 << 15
_EDGES_PER_BATCH = 1 << 20


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash: each bit is the strict majority over the XXH64 hashes of its word shingles.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Every occurrence of a shingle counts. A text
    with fewer than `shingle_words` words forms a single shingle. Null or blank texts have fingerprint zero.
    """

    def fingerprint_batch(texts: pa.Array) -> list[int]:
        return [
            _simhash(content.lower().split(), shingle_words)
            for content in texts.cast("large_binary").to_pylist()
        ]

    return map_texts(text, lambda: fingerprint_batch, "bigint")


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
    slice_size: int = 20_000,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` (the connected component's minimum id) for each input row.

    Fingerprints are connected when their Hamming distance is at most `max_distance`. Texts are never truncated. Null
    and empty texts have fingerprint zero, which is matched like any other. Duplicate rows get the same result.
    `component_id` is null only if every id in the component is null. Other columns are ignored, and empty input
    produces empty output. `slice_size` bounds the work per task and does not affect the result.
    """
    if shingle_words < 1 or not 0 <= max_distance <= 62:
        raise ValueError(
            "shingle_words must be at least 1, and max_distance between 0 and 62"
        )
    text = text_or_empty(text_column)
    fingerprints_df = materialize(
        docs.select(
            id_as_long(id_column).alias("doc_id"),
            fingerprint(text, shingle_words).alias("fingerprint"),
        ),
        "prints",
    )
    grouped_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("copies")
    )
    distinct_df = materialize(grouped_df, "distinct-prints")
    edges_df = (
        _bucket_fingerprints(distinct_df, max_distance, slice_size)
        .repartition("cell")
        .sortWithinPartitions("cell", bit_count("fingerprint"))
        .mapInArrow(
            partial(_build_spanning_forest, radius=max_distance),
            "node bigint, parent bigint",
        )
    )
    roots_df = find_component_roots(materialize(edges_df, "links"))
    members_df = roots_df.union(
        roots_df.selectExpr("root AS node", "root").distinct()
    ).toDF("fingerprint", "root")
    component_ids_df = (
        members_df.join(distinct_df, "fingerprint")
        .groupBy("root")
        .agg(F.min("first_id").alias("first_id"))
    )
    # The lookup only holds fingerprints with exact or near duplicates. All other documents are singleton components.
    lookup_df = (
        join_lookup(
            members_df,
            materialize(component_ids_df, "component-names"),
            ["root"],
            "fingerprint",
        )
        .unionByName(distinct_df.filter("copies > 1"), allowMissingColumns=True)
        .groupBy("fingerprint")
        .agg(F.min("first_id").alias("first_id"))
    )
    labeled_df = join_lookup(
        fingerprints_df, materialize(lookup_df, "components"), ["fingerprint"], "doc_id"
    )
    return labeled_df.select(
        "doc_id", "fingerprint", coalesce("first_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each `find_near_duplicates` component, preserving all columns.

    Rows with the same id, including null, are treated as one document, and at most one of them is kept.
    """
    components_df = find_near_duplicates(
        docs, shingle_words, max_distance, id_column, text_column
    )
    canonical_ids_df = components_df.filter(
        col("doc_id").eqNullSafe(col("component_id"))
    ).select(struct("doc_id").alias("key"))
    keyed_df = docs.select(
        struct(id_as_long(id_column).alias("doc_id")).alias("key"),
        xxhash64(text_or_empty(text_column)).alias("tiebreak"),
        struct(*map(column, docs.columns)).alias("row"),
    )
    ranked_df = keyed_df.withColumn(
        "place", row_number().over(Window.partitionBy("key").orderBy("tiebreak"))
    )
    return (
        ranked_df.filter("place = 1")
        .join(canonical_ids_df, "key", "left_semi")
        .select("row.*")
    )


def _simhash(words: list[bytes], shingle_words: int) -> int:
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    num_shingles = len(words) - width + 1
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, _SHINGLES_PER_BATCH):
        hash_batch = np.fromiter(
            hashes, "<u8", min(_SHINGLES_PER_BATCH, num_shingles - start)
        )
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def _bucket_fingerprints(
    distinct_df: DataFrame, radius: int, slice_size: int
) -> DataFrame:
    """Return (`cell`, `fingerprint`) rows such that any two fingerprints within `radius` bits share a cell."""
    blocks = [
        sum(1 << bit for bit in range(start, 64, radius + 2))
        for start in range(radius + 2)
    ]
    masks = (
        np.array([left | right for left, right in combinations(blocks, 2)], np.uint64)
        .view(np.int64)
        .tolist()
    )
    bucket_keys = [
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    bucketed_df = distinct_df.select(
        "fingerprint", explode(array(*bucket_keys)).alias("bucket")
    )
    oversized_df = (
        bucketed_df.groupBy("bucket")
        .agg(ceil(count("*") / slice_size).alias("slices"))
        .filter("slices > 1")
    )
    num_slices = coalesce("slices", lit(1))
    slice_pairs_df = join_lookup(
        bucketed_df,
        materialize(oversized_df, "crowded-buckets"),
        ["bucket"],
        "fingerprint",
    ).select(
        "bucket",
        "fingerprint",
        pmod(xxhash64("fingerprint"), num_slices).alias("own"),
        explode(sequence(lit(0), num_slices - 1)).alias("other"),
    )
    cell = xxhash64("bucket", least("own", "other"), greatest("own", "other"))
    return slice_pairs_df.select(cell.alias("cell"), "fingerprint")


def _build_spanning_forest(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of the near-duplicate graph. Input must be sorted by cell and popcount."""
    candidate_tiles = deque()
    edges = []
    edge_count = 0
    for batch in batches:
        cells = batch["cell"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        popcounts = np.bitwise_count(fingerprints).astype(int)
        for first in range(0, len(fingerprints), TILE):
            tile = fingerprints[first : first + TILE]
            last = first + len(tile) - 1
            # Evict tiles that can no longer match: they end in an earlier cell or their popcount is too low.
            while candidate_tiles and candidate_tiles[0][0] < (
                cells[first],
                popcounts[first] - radius,
            ):
                candidate_tiles.popleft()
            candidate_tiles.append(((cells[last], popcounts[last]), tile))
            for _, candidate in candidate_tiles:
                tile_indices, candidate_indices = np.nonzero(
                    np.bitwise_count(tile[:, None] ^ candidate) <= radius
                )
                pairs = np.stack([tile[tile_indices], candidate[candidate_indices]])
                edges.append(pairs[:, pairs[0] != pairs[1]])
                edge_count += len(tile_indices) + 1
                if edge_count > _EDGES_PER_BATCH:
                    yield _build_star_edges(edges)
                    edges, edge_count = [], 0
    if edges:
        yield _build_star_edges(edges)


def _build_star_edges(edges: list[np.ndarray]) -> pa.RecordBatch:
    """Return an edge from each non-root fingerprint to the smallest fingerprint in its connected component."""
    nodes, endpoints = np.unique(
        np.concatenate(edges, axis=1).view(np.int64), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = parents != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[is_child], "parent": nodes[parents[is_child]]}
    )
