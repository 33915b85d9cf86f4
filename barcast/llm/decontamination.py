"""Find documents that hold benchmark items, word for word or reworded, and remove them.

Every passage of the corpus is compared with the benchmark's passages in a latent semantic space. Each candidate
that holds enough of the item's words to be a leak is then checked exactly: by the longest common subsequence of
words with the item, and by the item's answer. The benchmark is indexed in blocks of bounded size, which travel to
the corpus several at a time; the corpus is never shuffled.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from barcast.llm.latent_search import LatentSearch
from barcast.llm.passages import (
    PASSAGE_WORDS,
    NUM_TERMS,
    Passages,
    compute_idf,
    hashes_to_terms,
)
from barcast.llm.tables import can_broadcast, id_as_long, materialize, text_or_empty
from barcast.llm.text import WordBatch, WordSplitter, slice_by_bytes
from barcast.sources.tables import empty_table, union_all

_LEAK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "item_id": pa.int64(),
        "overlap": pa.float64(),
        "has_answer": pa.bool_(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_MAX_BLOCK_BYTES = 64 << 20
_SUFFIX_WORDS = 4
_BIT_MASKS = np.uint64(1) << np.arange(64, dtype=np.uint64)
_WORDS_PER_BATCH = 1 << 18

# Some items of the benchmark, and their index.
_Block = tuple[pa.Table, LatentSearch]


@dataclass(frozen=True)
class Settings:
    """What counts as a leak, and how leaks are searched for.

    A stretch of a document leaks an item if it holds, in order, `min_overlap` of the item's words, or
    `min_overlap_with_answer` of them and the answer; and in either case `min_shared_words` or the whole item.
    It also does if it quotes `excerpt_words` of them unbroken. Items of fewer than `min_item_words` cannot be told
    from chance and never match. The latent space is fitted on the items and on a passage from each of at most
    `background_texts` documents; all documents are searched. Items are indexed in blocks of about `block_bytes`
    of text, and one pass over the documents serves as many blocks as fit into `pass_bytes` of a task's memory.

    `min_cosine` is the latent resemblance from which a stretch is examined. It is low because rewording replaces
    the rare words, which carry most of the cosine. Raising it saves time and misses paraphrases.
    """

    min_overlap: float = 0.7
    min_overlap_with_answer: float = 0.5
    min_shared_words: int = 8
    excerpt_words: int = 20
    min_item_words: int = 5
    min_cosine: float = 0.1
    rank: int = 128
    background_texts: int = 4096
    block_bytes: int = 256 << 10
    pass_bytes: int = 128 << 20


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: Settings = Settings(),
    id_column: str = "doc_id",
    text_column: str = "text",
    answer_column: str | None = None,
) -> DataFrame:
    """One row per document row and item of `benchmark` (`item_id`, `text`) that it leaks.

    The columns are `doc_id`, `text_hash`, `item_id`, `overlap`, `has_answer`, and `start` and `end`, the code
    points between which the leak lies. Case and punctuation are ignored. An item without an answer is taken as a
    completion task, answered by its last four words.

    Texts are searched whole, whatever their length. Null and empty texts match nothing, on either side. Null ids
    pass through, repeated documents are reported again, and repeated items count once. Other columns are ignored,
    and if either table is empty there are no leaks.
    """
    corpus = docs.select(
        id_as_long(id_column).alias("doc_id"), text_or_empty(text_column).alias("text")
    )
    answer = text_or_empty(answer_column) if answer_column else lit("")
    items = benchmark.select(
        id_as_long("item_id").alias("item_id"),
        text_or_empty("text").alias("text"),
        answer.alias("answer"),
    )
    block_count = math.ceil(_estimate_size_bytes(items) / settings.block_bytes)
    found = [empty_table(docs.sparkSession, from_arrow_schema(_LEAK_SCHEMA))]
    if not block_count:
        return found[0]
    passes = _batch_blocks(
        _build_indexed_blocks(items, block_count, corpus, settings), settings.pass_bytes
    )
    found += [_search_corpus(corpus, blocks, settings) for blocks in passes]
    return union_all(found)


def drop_contaminated(
    docs: DataFrame,
    leaks: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The rows of `docs`, with all their columns, for which `find_leaks` reported nothing."""
    leaked = materialize(
        leaks.select(_row_key(col("doc_id"), col("text_hash"))).distinct(),
        "leaked-rows",
    )
    leaked = (broadcast(leaked) if can_broadcast(leaked, lit(2)) else leaked).alias(
        "leaked"
    )
    own_key = _row_key(id_as_long(id_column), xxhash64(text_or_empty(text_column)))
    return docs.join(leaked, own_key == leaked["row_key"], "left_anti")


def common_subsequence_length(
    places: dict[int, int], length: int, words: Sequence[int]
) -> int:
    """The longest common subsequence of `words` and a sequence of `length`, given by a bit mask for each word."""
    unmatched = everything = (1 << length) - 1
    for mask in filter(None, map(places.get, words)):
        matches = unmatched & mask
        unmatched = ((unmatched + matches) | (unmatched - matches)) & everything
    return length - unmatched.bit_count()


class BenchmarkItem:
    """A benchmark item as word hashes, ready for exact checks."""

    def __init__(self, words: np.ndarray, answer: np.ndarray):
        self.length = len(words)
        self.packed = words.tobytes()
        self.answer = (answer if len(answer) else words[-_SUFFIX_WORDS:]).tobytes()
        self.reach = self.length + len(answer)
        self._terms = np.concatenate([hashes_to_terms(words), hashes_to_terms(answer)])
        self._answer_words = len(answer) or _SUFFIX_WORDS
        self.places: dict[int, int] = {}
        for place, word in enumerate(words.tolist()):
            self.places[word] = self.places.get(word, 0) | 1 << place

    def leak_in(
        self, words: np.ndarray, settings: Settings
    ) -> tuple[float, bool] | None:
        """The overlap with a stretch of words and whether that holds the answer, if they amount to a leak."""
        shared = common_subsequence_length(self.places, self.length, words.tolist())
        if self.length < settings.min_item_words or shared < min(
            settings.min_shared_words, self.length
        ):
            return None
        overlap = shared / self.length
        has_answer = self.answer in words.tobytes()
        needed = (
            settings.min_overlap_with_answer if has_answer else settings.min_overlap
        )
        is_excerpt = shared >= settings.excerpt_words and self._is_quoted_in(
            words, settings.excerpt_words
        )
        return (overlap, has_answer) if overlap >= needed or is_excerpt else None

    def may_leak_in(
        self,
        terms: np.ndarray,
        spans: np.ndarray,
        settings: Settings,
        masks: np.ndarray,
    ) -> np.ndarray:
        """Which `spans` (first, stop) of `terms` hold the words that a leak needs, in whatever order.

        Ignoring the order can only count more words, so no stretch that `leak_in` accepts is refused. `masks` is
        working space of a zero for each term, and is left as it was.
        """
        held = self._places_held(terms, spans, masks)
        shared = held[: self.length].sum(axis=0, dtype=np.int32)
        has_answer = held[-self._answer_words :].all(axis=0)
        overlap = shared / self.length
        is_enough = (overlap >= settings.min_overlap) | (
            has_answer & (overlap >= settings.min_overlap_with_answer)
        )
        unbroken, run = held[: self.length], 1
        while (step := min(run, settings.excerpt_words - run)) > 0:
            unbroken = unbroken[step:] & unbroken[:-step]
            run = run + step
        return (is_enough | unbroken.any(axis=0)) & (
            shared >= min(settings.min_shared_words, self.length)
        )

    def _places_held(
        self, terms: np.ndarray, spans: np.ndarray, masks: np.ndarray
    ) -> np.ndarray:
        """A row for each word of the item and its answer, telling which spans hold that word's term."""
        # Shorter spans repeat their last word.
        places = np.minimum(
            spans[:, :1] + np.arange(np.diff(spans).max()), spans[:, 1:] - 1
        )
        stretches, lanes = terms.take(places), []
        for start in range(0, self.reach, len(_BIT_MASKS)):
            own = self._terms[start : start + len(_BIT_MASKS)]
            np.bitwise_or.at(masks, own, _BIT_MASKS[: len(own)])
            lanes.append(np.bitwise_or.reduce(masks.take(stretches), axis=1))
            masks[own] = 0
        packed = np.stack(lanes, axis=1, dtype="<u8").view(np.uint8)
        return (
            np.unpackbits(packed, axis=1, count=self.reach, bitorder="little")
            .view(bool)
            .T.copy()
        )

    def _is_quoted_in(self, words: np.ndarray, run: int) -> bool:
        return any(
            words[start : start + run].tobytes() in self.packed
            for start in range(len(words) - run + 1)
        )


def _row_key(doc_id: Column, text_hash: Column) -> Column:
    return struct(doc_id.alias("doc_id"), text_hash.alias("text_hash")).alias("row_key")


def _sample_corpus(corpus: DataFrame, most: int) -> DataFrame:
    """At most `most` texts, chosen by hash. The filter comes first so that tasks send no more than is needed."""
    draw = pmod(xxhash64("doc_id"), lit(max(corpus.count(), 1)))
    return materialize(
        corpus.where(draw < most).orderBy(draw, "doc_id").limit(most).select("text"),
        "background",
    )


def _estimate_size_bytes(items: DataFrame) -> int:
    return (
        items.agg(F.sum(octet_length("text") + octet_length("answer") + 8)).first()[0]
        or 0
    )


def _build_indexed_blocks(
    items: DataFrame, block_count: int, corpus: DataFrame, settings: Settings
) -> Iterator[_Block]:
    idf = compute_idf(corpus)
    background = _sample_corpus(corpus, settings.background_texts)
    for number in range(block_count):
        block = items.where(
            pmod(xxhash64("item_id", "text"), lit(block_count)) == number
        )
        if _estimate_size_bytes(block) > _MAX_BLOCK_BYTES:
            raise ValueError(
                f"a block of benchmark items exceeds {_MAX_BLOCK_BYTES} bytes; split the longest items"
            )
        table = block.toArrow().group_by(block.columns).aggregate([]).combine_chunks()
        queries = Passages.of(WordSplitter()(table["text"]))
        if len(queries.leads):
            yield table, LatentSearch.fit(
                queries, block, background, idf, settings.rank
            )


def _batch_blocks(blocks: Iterable[_Block], max_bytes: int) -> Iterator[list[_Block]]:
    """Consecutive runs of blocks, each of at most `max_bytes` or else one block."""
    waiting, held = [], 0
    for table, search in blocks:
        size = table.nbytes + sum(array.nbytes for array in vars(search).values())
        if waiting and held + size > max_bytes:
            yield waiting
            waiting, held = [], 0
        waiting.append((table, search))
        held += size
    if waiting:
        yield waiting


def _search_corpus(
    corpus: DataFrame, blocks: Sequence[_Block], settings: Settings
) -> DataFrame:
    """One pass, in which each text is read and cut into passages once for all blocks."""
    shared = corpus.sparkSession.sparkContext.broadcast(
        [(table, vars(search)) for table, search in blocks]
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = WordSplitter()
        matchers = [
            _BlockMatcher(table, LatentSearch(**fields), settings, split)
            for table, fields in shared.value
        ]
        for batch in batches:
            done, leaks = 0, []
            for texts in slice_by_bytes(batch["text"]):
                words = split(texts)
                passages = Passages.of(words)
                for number, *leak in chain.from_iterable(
                    matcher.leaks(words, passages) for matcher in matchers
                ):
                    keys = [
                        batch[name][done + number].as_py()
                        for name in ("doc_id", "text_hash")
                    ]
                    leaks.append(dict(zip(_LEAK_SCHEMA.names, [*keys, *leak])))
                done += len(texts)
            yield pa.RecordBatch.from_pylist(leaks, _LEAK_SCHEMA)

    keyed = corpus.withColumn("text_hash", xxhash64("text"))
    try:
        return materialize(
            keyed.mapInArrow(scan, from_arrow_schema(_LEAK_SCHEMA)), "leaks"
        )
    finally:
        shared.unpersist()


class _BlockMatcher:
    """One block of the benchmark inside a task."""

    def __init__(
        self,
        table: pa.Table,
        search: LatentSearch,
        settings: Settings,
        split: WordSplitter,
    ):
        self._search, self._settings = search, settings
        words = split(table["text"])
        answers = split(table["answer"])
        self._item_ids = table["item_id"].to_pylist()
        self._queries = Passages.of(words)
        self._items = [
            BenchmarkItem(words.hashes_of(number), answers.hashes_of(number))
            for number in range(len(table))
        ]
        self._masks = np.zeros(NUM_TERMS, np.uint64)

    def leaks(self, words: WordBatch, passages: Passages) -> Iterator[tuple]:
        """Each text's best leak of an item: its number, `item_id`, `overlap`, `has_answer`, `start` and `end`."""
        best = {}
        for text, number, first, stop in sorted(set(self._stretches(words, passages))):
            leak = self._items[number].leak_in(words.hashes[first:stop], self._settings)
            if leak and leak > best.get((text, number), ())[:2]:
                base = words.text_starts[text]
                best[text, number] = (
                    *leak,
                    int(words.starts[first] - base),
                    int(words.ends[stop - 1] - base),
                )
        return (
            (text, self._item_ids[number], *leak)
            for (text, number), leak in best.items()
        )

    def _stretches(
        self, words: WordBatch, passages: Passages
    ) -> Iterator[tuple[int, int, int, int]]:
        """The text, item, first word and stop of each stretch that resembles the item and may leak it."""
        terms = hashes_to_terms(words.hashes)
        for number, found, query in self._candidates_by_item(passages):
            item, texts = self._items[number], passages.texts[found]
            origins = (
                words.first_words[texts]
                + passages.offsets[found]
                - self._queries.offsets[query]
            )
            # The item starts within a passage of the origin, and rewording may have stretched it.
            slack = PASSAGE_WORDS + item.length // 4
            firsts = np.maximum(origins - slack, words.first_words[texts])
            spans = np.column_stack(
                [
                    firsts,
                    np.minimum(
                        origins + item.reach + slack, words.first_words[texts + 1]
                    ),
                ]
            )
            kept = item.may_leak_in(terms, spans, self._settings, self._masks)
            yield from (
                (text, number, *span)
                for text, span in zip(texts[kept].tolist(), spans[kept].tolist())
            )

    def _candidates_by_item(
        self, passages: Passages
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for found, query in self._search.candidates(
            passages, self._settings.min_cosine
        ):
            bounds = np.searchsorted(
                self._queries.texts[query], np.arange(len(self._items) + 1)
            )
            for number, (start, stop) in enumerate(pairwise(bounds.tolist())):
                step = (
                    _WORDS_PER_BATCH // (self._items[number].reach + 2 * PASSAGE_WORDS)
                    + 1
                )
                for first in range(start, stop, step):
                    some = slice(first, min(first + step, stop))
                    yield number, found[some], query[some]
