"""Vectorized text processing within a Spark task, using slices of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 1 << 19

_NUM_CODE_POINTS = 0x110000
# Kana and CJK unified ideographs are written without spaces, so each character is treated as a word.
_CJK_RANGE = slice(0x3040, 0xA000)
_GAP, _LETTER, _ALONE, _JOINER = range(4)
_HASH_BASE = 0x9E3779B97F4A7C15


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most `max_bytes`, replacing nulls with empty strings.

    Texts are never split, so a text that exceeds the limit gets its own slice.
    """
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    end_offsets, start = np.cumsum(sizes), 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    end_offsets, end_offsets[start] - sizes[start] + max_bytes, "right"
                )
            ),
        )
        yield texts.slice(start, stop - start).fill_null("")
        start = stop


def get_or_build_cached[Built](
    broadcast: Broadcast, factory: Callable[..., Built]
) -> Built:
    """Call `factory` with the broadcast dict as keyword arguments, caching the result in the worker's copy of it."""
    if "built" not in broadcast.value:
        broadcast.value["built"] = factory(**broadcast.value)
    return broadcast.value["built"]


def map_texts(
    text_col: Column,
    make_mapper: Callable[[], Callable[[pa.Array], Iterable]],
    return_type: str,
) -> Column:
    """Compute one value per text with an Arrow UDF.

    Each task calls `make_mapper` once to build a function that maps a slice of texts to their values.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mapper = make_mapper()
        for texts in batches:
            yield pa.array(
                [
                    value
                    for text_slice in slice_by_bytes(texts)
                    for value in mapper(text_slice)
                ],
                arrow_type,
            )

    return arrow_udf(map_batches, spark_type)(text_col)


@dataclass(frozen=True)
class WordBatch:
    """A tokenized batch of texts. Offsets are code point indices into `joined`, the concatenated lowercase texts."""

    joined: str
    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    text_starts: np.ndarray
    first_words: np.ndarray

    def text_numbers(self) -> np.ndarray:
        """Return the index of the source text for each word."""
        return np.repeat(
            np.arange(len(self.first_words) - 1), np.diff(self.first_words)
        )

    def hashes_of(self, text_index: int) -> np.ndarray:
        """Return the word hashes for the text at `text_index`."""
        return self.hashes[
            self.first_words[text_index] : self.first_words[text_index + 1]
        ]

    def spelled(self, index: np.ndarray | slice) -> list[str]:
        """Return the words selected by `index` as strings."""
        return [
            self.joined[start:end]
            for start, end in zip(
                self.starts[index].tolist(), self.ends[index].tolist()
            )
        ]


class WordSplitter:
    """Tokenize texts into lowercase alphanumeric words and hash them without creating a Python object per word.

    A character in `joiners` is part of a word only when it appears between two alphanumeric characters.
    """

    def __init__(self, joiners: str = ""):
        self._kinds = np.strings.isalnum(
            np.arange(_NUM_CODE_POINTS, dtype=np.uint32).view("U1")
        ).astype(np.uint8)
        self._kinds[_CJK_RANGE] *= _ALONE
        self._kinds[[ord(joiner) for joiner in joiners]] = _JOINER
        self._powers = self._inverse_powers = np.empty(0, np.uint64)

    def __call__(self, texts: pa.Array) -> WordBatch:
        lowercased = pc.utf8_lower(texts).to_pylist()
        joined = "\n".join(["", *lowercased, ""])
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        char_classes = self._kinds.take(code_points)
        in_word = char_classes == _LETTER
        in_word[1:-1] |= (char_classes[1:-1] == _JOINER) & in_word[:-2] & in_word[2:]
        is_cjk = char_classes == _ALONE
        starts = np.flatnonzero((in_word[1:] > in_word[:-1]) | is_cjk[1:]) + 1
        ends = np.flatnonzero((in_word[:-1] > in_word[1:]) | is_cjk[:-1]) + 1
        text_starts = np.cumsum([1, *(len(text) + 1 for text in lowercased)])
        hashes = self._hash(code_points, starts, ends)
        return WordBatch(
            joined,
            code_points,
            starts,
            ends,
            hashes,
            text_starts,
            np.searchsorted(starts, text_starts),
        )

    def _hash(
        self, code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Compute each word's polynomial hash from the difference of two prefix sums, then mix its bits."""
        if len(self._powers) < len(code_points):
            length = max(len(code_points), SLICE_BYTES + 1)
            self._powers = np.cumprod(np.full(length, _HASH_BASE, np.uint64))
            self._inverse_powers = np.cumprod(
                np.full(length, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
            )
        prefix_sums = self._powers[: len(code_points)] * code_points
        np.cumsum(prefix_sums, out=prefix_sums)
        hashes = (
            prefix_sums[ends - 1] - prefix_sums[starts - 1]
        ) * self._inverse_powers[starts]
        hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(_HASH_BASE)
        return hashes ^ (hashes >> np.uint64(32))
