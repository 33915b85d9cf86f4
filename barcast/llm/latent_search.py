"""Latent semantic retrieval: find corpus passages similar to a set of query passages."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from barcast.llm.passages import (
    BLOCK_WORDS,
    PADDING_TERM,
    PASSAGE_WORDS,
    Passages,
    compute_tf_idf_norms,
)
from barcast.llm.randomized_svd import SPARSE_ROW_SCHEMA, randomized_svd
from barcast.llm.text import WordSplitter, slice_by_bytes

_PASSAGES_AT_ONCE, _PAIRS_AT_ONCE = 512, 1 << 22


@dataclass(frozen=True)
class LatentSearch:
    """Latent semantic index. Each occurrence of a term adds `term_vectors[term_rows[term]]` to a passage's vector."""

    idf: np.ndarray
    term_rows: np.ndarray
    term_vectors: np.ndarray
    query_vectors: np.ndarray
    query_lengths: np.ndarray

    @classmethod
    def fit(
        cls,
        queries: Passages,
        query_texts: DataFrame,
        background: DataFrame,
        idf: np.ndarray,
        rank: int,
    ) -> "LatentSearch":
        """Fit a truncated SVD on the TF-IDF rows of all query passages and one passage per `background` text.

        The vocabulary is limited to query terms, since other terms cannot add to a passage's similarity to a query.
        Components are scaled down by their singular values to downweight patterns common to the whole language.
        """
        query_terms = queries.terms()
        vocabulary = np.union1d(query_terms, [PADDING_TERM])
        term_rows = np.full(len(idf), len(vocabulary) - 1, np.int32)
        term_rows[vocabulary] = np.arange(len(vocabulary))
        texts = query_texts.select("text", lit(True).alias("whole")).union(
            background.select("text", lit(False))
        )
        broadcast_lookups = texts.sparkSession.sparkContext.broadcast(
            (idf, term_rows, idf[vocabulary])
        )
        tf_idf_rows = texts.mapInArrow(
            lambda batches: _compute_tf_idf_rows(batches, *broadcast_lookups.value),
            SPARSE_ROW_SCHEMA,
        )
        singular_values, components = randomized_svd(tf_idf_rows, len(vocabulary), rank)
        broadcast_lookups.unpersist()
        term_vectors = (
            idf[vocabulary, None] * components / np.sqrt(1 + singular_values**2)
        ).astype(np.float32)
        query_vectors = _compute_latent_vectors(
            queries, slice(None), term_rows, term_vectors
        )
        query_norms = compute_tf_idf_norms(query_terms, idf)
        # Rescale so that each query has a cosine similarity of 1 with itself, regardless of SVD truncation loss.
        query_vectors *= (
            query_norms / np.maximum((query_vectors * query_vectors).sum(axis=1), 1e-12)
        )[:, None]
        return cls(idf, term_rows, term_vectors, query_vectors, query_norms)

    def candidates(
        self, passages: Passages, min_cosine: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the passage and query indices of similar pairs for each batch of passages, sorted by query.

        A short query covers only part of a passage, which caps their cosine similarity at the ratio of their norms,
        so `min_cosine` is scaled down by that ratio.
        """
        # Ignoring term repetition gives a lower bound on the passage norm, so it can only add candidates.
        squared_norms = np.square(self.idf.take(passages.blocks)).sum(axis=1)
        min_norms = np.sqrt(
            squared_norms[passages.leads] + squared_norms[passages.leads + 1]
        )

        def compute_candidate_mask(start: int) -> np.ndarray:
            passage_slice = slice(start, start + _PASSAGES_AT_ONCE)
            dot_products = (
                self.query_vectors
                @ _compute_latent_vectors(
                    passages, passage_slice, self.term_rows, self.term_vectors
                ).T
            )
            return dot_products >= np.minimum(
                min_cosine * self.query_lengths[:, None],
                min_cosine * min_norms[passage_slice],
            )

        starts = range(0, len(passages.leads), _PASSAGES_AT_ONCE)
        for batch_starts in batched(
            starts,
            max(_PAIRS_AT_ONCE // (_PASSAGES_AT_ONCE * len(self.query_lengths)), 1),
        ):
            candidate_mask = np.hstack(
                [compute_candidate_mask(start) for start in batch_starts]
            )
            query_indices, passage_indices = np.divmod(
                np.flatnonzero(candidate_mask), candidate_mask.shape[1]
            )
            yield passage_indices + batch_starts[0], query_indices


def _compute_latent_vectors(
    passages: Passages,
    passage_slice: slice,
    term_rows: np.ndarray,
    term_vectors: np.ndarray,
) -> np.ndarray:
    """Project passages into the latent space, reusing each block's sum for the two passages that share it."""
    first_blocks = passages.leads[passage_slice]
    row_indices = term_rows.take(
        passages.blocks[first_blocks[0] : first_blocks[-1] + 2].T
    )
    block_sums = term_vectors.take(row_indices[0], axis=0)
    for position in range(1, BLOCK_WORDS):
        block_sums += term_vectors.take(row_indices[position], axis=0)
    return (
        block_sums[first_blocks - first_blocks[0]]
        + block_sums[first_blocks - first_blocks[0] + 1]
    )


def _compute_tf_idf_rows(
    batches: Iterator[pa.RecordBatch],
    idf: np.ndarray,
    term_rows: np.ndarray,
    vocabulary_idf: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield TF-IDF vectors, L2-normalized and then restricted to the vocabulary.

    Texts flagged `whole` contribute every passage. Other texts contribute only their middle passage.
    """
    splitter = WordSplitter()
    for batch in batches:
        use_all_passages = batch["whole"].to_numpy(zero_copy_only=False)
        for texts in slice_by_bytes(batch["text"]):
            passages = Passages.of(splitter(texts))
            middle_offsets = (
                np.bincount(passages.texts, minlength=len(texts)) // 2 * BLOCK_WORDS
            )
            terms = passages.terms(
                use_all_passages[passages.texts]
                | (passages.offsets == middle_offsets[passages.texts])
            )
            columns = term_rows[terms]
            values = vocabulary_idf[columns] / compute_tf_idf_norms(terms, idf)[:, None]
            list_offsets = np.arange(len(terms) + 1) * PASSAGE_WORDS
            list_arrays = [
                pa.ListArray.from_arrays(list_offsets, matrix.ravel())
                for matrix in (columns, values)
            ]
            yield pa.record_batch(list_arrays, ["columns", "values"])
            use_all_passages = use_all_passages[len(texts) :]
