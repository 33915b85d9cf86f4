"""Tests for batching texts by byte size and splitting them into words."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from barcast.llm.text import WordSplitter, slice_by_bytes

SPLITTER = WordSplitter()


def test_slices_by_byte_limit_without_splitting_texts():
    slices = slice_by_bytes(pa.array(["ab", None, "cd", "long text", "e"]), max_bytes=7)
    assert [text_slice.to_pylist() for text_slice in slices] == [
        ["ab", "", "cd"],
        ["long text"],
        ["e"],
    ]


@settings(deadline=None)
@given(st.lists(st.text("abAÉé1 ,\n“😀\0", max_size=20), max_size=5))
def test_words_match_regex_tokenization_and_hash_consistently(texts):
    words = SPLITTER(pa.array(texts, pa.string()))
    tokens = words.spelled(slice(None))
    expected = [
        (i, word)
        for i, text in enumerate(texts)
        for word in re.findall(r"\w+", text.lower())
    ]
    assert list(zip(words.text_numbers(), tokens)) == expected
    assert (
        len(set(tokens))
        == len(set(words.hashes))
        == len(set(zip(tokens, words.hashes)))
    )


def test_keeps_joiners_inside_words_and_splits_ideographs():
    words = WordSplitter("*")(pa.array(["a*b c* *d 漢字x"]))
    assert words.spelled(slice(None)) == ["a*b", "c", "d", "漢", "字", "x"]
