"""Fuzzy-match words against a lexicon by intersecting Levenshtein automata with the lexicon's trie.

Each automaton state is a set of trie nodes paired with their minimum edit distance from the input read so far.
States and transitions are built lazily and cached in a transition table. Matching is vectorized: all words in a
batch advance through the table together, one character at a time.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np

# Leetspeak digits and symbols, mapped to the letters they replace.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}

_START, _UNKNOWN = 0, -1
_MAX_STATES = 100_000


@dataclass(frozen=True)
class Term:
    """A lexicon entry: a whole word, or a stem matched as a prefix. `weight` is the score of one occurrence."""

    text: str
    weight: float = 1.0
    is_stem: bool = False

    @property
    def max_edits(self) -> int:
        """Maximum edit distance. Zero for stems and short words, where edits cause too many false positives."""
        return (
            0 if self.is_stem or len(self.text) < 5 else 1 if len(self.text) < 9 else 2
        )


@dataclass(eq=False)
class _Node:
    """A trie node. `max_edits` is the largest edit distance allowed by any term in its subtree."""

    children: dict[int, "_Node"] = field(default_factory=dict)
    terms: list[int] = field(default_factory=list)
    max_edits: int = 0
    after_stem: "_Node | None" = None


class LexiconAutomaton:
    """Matches each word to the term with the smallest edit distance, breaking ties by highest weight.

    Leetspeak substitutions do not count as edits.
    """

    def __init__(self, terms: Sequence[Term]):
        self._terms = terms
        alphabet = sorted(
            {LEET_SUBSTITUTIONS.get(char, char) for term in terms for char in term.text}
        )
        # Letter id 0 is reserved for characters that do not appear in any term.
        self._letters = np.zeros(0x110000, np.int32)
        self._letters[[ord(char) for char in alphabet]] = np.arange(
            1, len(alphabet) + 1
        )
        for leet_char, letter in LEET_SUBSTITUTIONS.items():
            self._letters[ord(leet_char)] = self._letters[ord(letter)]
        self._width = len(alphabet) + 1
        self._root = _Node(max_edits=max((term.max_edits for term in terms), default=0))
        for term_idx, term in enumerate(terms):
            self._insert(term_idx, term)
        self._forget_states()

    def match(
        self, code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the word indices, term indices and edit distances of the words `code_points[start:end]` that match."""
        if len(self._states) > _MAX_STATES:
            self._forget_states()
        final_states = np.empty(len(starts), np.int32)
        word_indices = np.arange(len(starts))
        positions = starts
        states = np.full(len(starts), _START)
        while len(word_indices):
            states = self._advance(
                states * self._width + self._letters.take(code_points.take(positions))
            )
            positions = positions + 1
            final_states[word_indices] = states
            active = np.flatnonzero(
                (positions < ends.take(word_indices)) & self._can_change.take(states)
            )
            word_indices = word_indices.take(active)
            positions = positions.take(active)
            states = states.take(active)
        matched = np.flatnonzero(self._outcomes[final_states, 0] != _UNKNOWN)
        return matched, *self._outcomes[final_states[matched]].T

    def _insert(self, term_idx: int, term: Term) -> None:
        node = self._root
        for char in term.text:
            node = node.children.setdefault(int(self._letters[ord(char)]), _Node())
            node.max_edits = max(node.max_edits, term.max_edits)
        node.terms.append(term_idx)
        if term.is_stem:
            node.after_stem = node.after_stem or _Node()
            node.after_stem.terms.append(term_idx)
            node.after_stem.after_stem = node.after_stem

    def _forget_states(self) -> None:
        self._states: list[frozenset] = []
        self._numbers: dict[frozenset, int] = {}
        self._table = np.full(self._width, _UNKNOWN, np.int32)
        self._outcomes = np.full((1, 2), _UNKNOWN, np.int32)
        self._can_change = np.zeros(1, bool)
        self._number([(self._root, 0)])

    def _advance(self, transition_indices: np.ndarray) -> np.ndarray:
        next_states = self._table.take(transition_indices)
        cache_misses = np.unique(transition_indices[next_states == _UNKNOWN]).tolist()
        for transition_idx in cache_misses:
            state_id, letter_id = divmod(transition_idx, self._width)
            frontier = []
            for node, edits in self._states[state_id]:
                if node.after_stem and not edits:
                    frontier.append((node.after_stem, 0))
                if letter_id in node.children:
                    frontier.append((node.children[letter_id], edits))
                if edits < node.max_edits:
                    # Treat the character as an insertion or a substitution.
                    frontier += [
                        (next_node, edits + 1)
                        for next_node in (node, *node.children.values())
                    ]
            next_state = self._number(frontier)
            self._table[transition_idx] = next_state
        return self._table.take(transition_indices) if cache_misses else next_states

    def _number(self, frontier: list[tuple[_Node, int]]) -> int:
        """Expand `frontier` with deletions (epsilon closure) and return the resulting state's id, adding it if new."""
        min_edits = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < min_edits.get(node, node.max_edits + 1):
                min_edits[node] = edits
                if edits < node.max_edits:
                    frontier += [(child, edits + 1) for child in node.children.values()]
        state = frozenset(min_edits.items())
        if state not in self._numbers:
            state_id = self._numbers[state] = len(self._states)
            self._states.append(state)
            if state_id == len(self._outcomes):
                self._table = np.concatenate(
                    [self._table, np.full_like(self._table, _UNKNOWN)]
                )
                self._outcomes = np.concatenate(
                    [self._outcomes, np.full_like(self._outcomes, _UNKNOWN)]
                )
                self._can_change = np.tile(self._can_change, 2)
            self._can_change[state_id] = any(
                node is not node.after_stem for node in min_edits
            )
            candidates = [
                (term_idx, edits) for node, edits in state for term_idx in node.terms
            ]
            if matches := [
                (term_idx, edits)
                for term_idx, edits in candidates
                if edits <= self._terms[term_idx].max_edits
            ]:
                self._outcomes[state_id] = min(
                    matches,
                    key=lambda hit: (hit[1], -self._terms[hit[0]].weight, hit[0]),
                )
        return self._numbers[state]
