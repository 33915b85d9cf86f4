"""Boolean trigram queries that prefilter regular expression matches, and an inverted index to evaluate them.

Trigrams are extracted from UTF-8 bytes with A-Z lowercased, so one index serves patterns of either case.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from re import _constants as opcodes
from re import _parser

import numpy as np

# A subpattern is expanded into literal strings as long as it matches at most this many distinct strings.
_MAX_EXPANSIONS = 16
_REPEAT_OPCODES = (opcodes.MAX_REPEAT, opcodes.MIN_REPEAT, opcodes.POSSESSIVE_REPEAT)


@dataclass(frozen=True)
class Query:
    """An AND (if `needs_all`) or OR of trigrams and subqueries."""

    needs_all: bool
    parts: frozenset["Query | bytes"]

    def trigrams(self) -> set[bytes]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *(
                {part} if isinstance(part, bytes) else part.trigrams()
                for part in self.parts
            )
        )


MATCH_ALL = Query(True, frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build a query that every text matching `pattern` satisfies, or `MATCH_ALL` if no trigram is required."""
    return _to_query(_analyze_sequence(_parser.parse(pattern, re.ASCII)))


def _all_of(parts: Iterable[Query | bytes]) -> Query:
    return Query(True, frozenset(parts) - {MATCH_ALL})


def _any_of(parts: Iterable[Query]) -> Query:
    alternatives = frozenset(parts)
    return MATCH_ALL if MATCH_ALL in alternatives else Query(False, alternatives)


def _to_query(known: set[bytes] | Query) -> Query:
    if isinstance(known, Query):
        return known
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in known
    )


def _analyze_sequence(items: Iterable) -> set[bytes] | Query:
    """Return all strings a sequence of regex items can match, or a query they satisfy if there are too many."""
    expansions, required = {b""}, []
    for result in map(_analyze_item, items):
        if isinstance(result, Query):
            expansions, required = {b""}, [*required, _to_query(expansions), result]
        elif len(expansions) * len(result) > _MAX_EXPANSIONS:
            expansions, required = result, [*required, _to_query(expansions)]
        else:
            expansions = {prefix + suffix for prefix in expansions for suffix in result}
    return _all_of([*required, _to_query(expansions)]) if required else expansions


def _analyze_item(item: tuple) -> set[bytes] | Query:
    opcode, argument = item
    if opcode is opcodes.LITERAL:
        return {chr(argument).encode(errors="surrogatepass").lower()}
    if opcode is opcodes.IN and all(kind is opcodes.LITERAL for kind, _ in argument):
        return set().union(*map(_analyze_item, argument))
    if opcode is opcodes.SUBPATTERN and not argument[1] & re.UNICODE:
        return _analyze_sequence(argument[3])
    if opcode is opcodes.BRANCH:
        alternatives = [_analyze_sequence(branch) for branch in argument[1]]
        all_expanded = all(isinstance(alternative, set) for alternative in alternatives)
        return (
            set().union(*alternatives)
            if all_expanded
            else _any_of(map(_to_query, alternatives))
        )
    if opcode in _REPEAT_OPCODES:
        min_repeats, max_repeats, body = argument
        if min_repeats:
            return _to_query(_analyze_sequence([*body] * min(min_repeats, 3)))
        if max_repeats == 1 and isinstance(body_result := _analyze_sequence(body), set):
            return body_result | {b""}
    return {b""} if opcode is opcodes.AT else MATCH_ALL


class TrigramIndexer:
    """Builds posting lists for the trigrams referenced by the given queries."""

    def __init__(self, queries: Iterable[Query]):
        self._wanted = np.zeros(1 << 24, bool)
        self._wanted[
            [
                int.from_bytes(trigram)
                for query in queries
                for trigram in query.trigrams()
            ]
        ] = True

    def postings(self, texts: list[bytes]) -> dict[bytes, np.ndarray]:
        """Map each query trigram found in `texts` to the sorted indices of the texts that contain it."""
        # The byte 0xFF never occurs in UTF-8, so no query trigram spans two texts.
        data = np.frombuffer(b"\xff".join(texts).lower(), np.uint8).astype(np.int32)
        trigrams = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
        positions = np.flatnonzero(self._wanted.take(trigrams))
        text_ids = np.searchsorted(
            np.cumsum([len(text) + 1 for text in texts]), positions, "right"
        )
        entries = np.unique(trigrams[positions].astype(np.int64) << 32 | text_ids)
        unique_trigrams, offsets = np.unique(entries >> 32, return_index=True)
        posting_lists = np.split(entries & 0xFFFFFFFF, offsets[1:])
        return {
            trigram.to_bytes(3): ids
            for trigram, ids in zip(unique_trigrams.tolist(), posting_lists)
        }


def candidates(
    query: Query | bytes, postings: dict[bytes, np.ndarray], text_count: int
) -> np.ndarray:
    """Return the indices of the texts that satisfy `query`."""
    if isinstance(query, bytes):
        return postings.get(query, np.empty(0, np.int64))
    if not query.parts:
        return np.arange(text_count)
    posting_lists = sorted(
        (candidates(part, postings, text_count) for part in query.parts), key=len
    )
    if query.needs_all and not len(posting_lists[0]):
        return posting_lists[0]
    return reduce(np.intersect1d if query.needs_all else np.union1d, posting_lists)
