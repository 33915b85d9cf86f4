"""Split texts into overlapping passages and weight their terms by TF-IDF."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barcast.llm.text import WordBatch, WordSplitter, slice_by_bytes

# Words are hashed into this many terms. One extra term, with zero weight, pads the end of a text.
NUM_TERMS = 1 << 18
PADDING_TERM = NUM_TERMS
# Passages are sliding windows of two word blocks, with a stride of one block.
BLOCK_WORDS = 16
PASSAGE_WORDS = 2 * BLOCK_WORDS

# Counts are shuffled as packed term ranges, which is much cheaper than one row per term.
_TERMS_PER_ROW = 256
_COUNTS_SCHEMA = "first_term bigint, counts binary"


@dataclass(frozen=True)
class Passages:
    """Overlapping passages for a batch of texts.

    Passage `p` spans rows `leads[p]` and `leads[p] + 1` of `blocks` and starts at word `offsets[p]` of text `texts[p]`.
    """

    blocks: np.ndarray
    leads: np.ndarray
    texts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: WordBatch) -> "Passages":
        """Build passages covering every word. Texts without words produce no passages."""
        word_counts = np.diff(words.first_words)
        block_counts = np.where(
            word_counts > 0, np.maximum(-(-word_counts // BLOCK_WORDS), 2), 0
        )
        first_blocks = np.cumsum(block_counts) - block_counts
        terms = np.full(block_counts.sum() * BLOCK_WORDS, PADDING_TERM, np.int32)
        shifts = np.repeat(
            first_blocks * BLOCK_WORDS - words.first_words[:-1], word_counts
        )
        terms[np.arange(len(shifts)) + shifts] = hashes_to_terms(words.hashes)
        block_to_text = np.repeat(np.arange(len(word_counts)), block_counts)
        start_blocks = np.flatnonzero(block_to_text[:-1] == block_to_text[1:])
        text_indices = block_to_text[start_blocks]
        return cls(
            terms.reshape(-1, BLOCK_WORDS),
            start_blocks,
            text_indices,
            (start_blocks - first_blocks[text_indices]) * BLOCK_WORDS,
        )

    def terms(self, selection: slice | np.ndarray = slice(None)) -> np.ndarray:
        """Return one row of sorted terms per selected passage, including duplicates and padding."""
        start_blocks = self.leads[selection]
        return np.sort(
            np.hstack([self.blocks[start_blocks], self.blocks[start_blocks + 1]]),
            axis=1,
        )


def hashes_to_terms(hashes: np.ndarray) -> np.ndarray:
    """Map word hashes to term ids."""
    return hashes.astype(np.int64) & (NUM_TERMS - 1)


def compute_idf(texts_df: DataFrame) -> np.ndarray:
    """Compute the IDF of every term over all passages of the `text` column."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = WordSplitter()
        counts = np.zeros(NUM_TERMS + 1, np.int64)
        passage_count = 0
        for batch in batches:
            for text_slice in slice_by_bytes(batch["text"]):
                terms = Passages.of(splitter(text_slice)).terms()
                np.add.at(counts, terms[_find_run_starts(terms)], 1)
                passage_count += len(terms)
        counts[PADDING_TERM] = passage_count
        yield _serialize_counts(counts)

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _serialize_counts(_sum_counts(batches))

    totals_df = (
        texts_df.select("text")
        .mapInArrow(count_partition, _COUNTS_SCHEMA)
        .repartition("first_term")
        .mapInArrow(merge_counts, _COUNTS_SCHEMA)
    )
    frequencies = _sum_counts(totals_df.toArrow().to_batches())
    idf = 1 + np.log((1 + frequencies[PADDING_TERM]) / (1 + frequencies))
    idf[PADDING_TERM] = 0
    return idf.astype(np.float32)


def compute_tf_idf_norms(terms: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Compute the L2 norm of the TF-IDF vector for each row of sorted terms."""
    starts = np.flatnonzero(_find_run_starts(terms))
    weights = idf.take(terms.take(starts)) * np.diff(starts, append=terms.size)
    return np.sqrt(
        np.bincount(starts // PASSAGE_WORDS, weights * weights, len(terms))
    ).astype(np.float32)


def _serialize_counts(counts: np.ndarray) -> pa.RecordBatch:
    first_terms = np.unique(np.flatnonzero(counts) // _TERMS_PER_ROW) * _TERMS_PER_ROW
    packed_ranges = [
        counts[first_term : first_term + _TERMS_PER_ROW].tobytes()
        for first_term in first_terms
    ]
    return pa.record_batch(
        {"first_term": first_terms, "counts": pa.array(packed_ranges, pa.binary())}
    )


def _sum_counts(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
    counts = np.zeros(NUM_TERMS + 1, np.int64)
    for batch in batches:
        for first_term, packed_range in zip(*batch.to_pydict().values()):
            counts[first_term : first_term + _TERMS_PER_ROW] += np.frombuffer(
                packed_range, np.int64
            )
    return counts


def _find_run_starts(terms: np.ndarray) -> np.ndarray:
    is_run_start = terms != np.roll(terms, 1)
    is_run_start[:, 0] = True
    return is_run_start
