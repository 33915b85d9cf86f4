"""Tests for sequence packing against a linear-search reference, and for lossless decoding of packs."""

import os
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barcast.llm.packing import to_matrix, best_fit_decreasing, pack_documents
from barcast.llm.vocabulary import SPLIT_PATTERN, Vocabulary
from barcast.sources.tables import table_path
from tests.llm.support import EDGE_CASE_ROWS, make_documents, generate_text


@settings(deadline=None)
@given(st.sampled_from([16, 19]), st.lists(st.integers(1, 16)))
def test_best_fit_decreasing_matches_linear_search(capacity, sizes):
    loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max((load for load in loads if load + size <= capacity), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + size)
    bins = best_fit_decreasing(sizes, capacity)
    assert sorted(sum(sizes[item] for item in items) for items in bins) == sorted(loads)
    assert sorted(item for items in bins for item in items) == list(range(len(sizes)))


@pytest.fixture(scope="module")
def cached_and_plain():
    """Return cached and uncached tokenizers. Any non-default split pattern, even an equivalent one, disables caching."""
    return (
        Vocabulary.read().load(),
        Vocabulary.read(split_pattern=f"(?:{SPLIT_PATTERN})").load(),
    )


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.text(" asl'1<>.é\0\n\xa0\u2003", max_size=20), max_size=4))
def test_cache_preserves_token_ids_for_edge_case_texts(cached_and_plain, texts):
    cached, uncached = (
        tokenizer.encode(pa.array(texts, pa.string())) for tokenizer in cached_and_plain
    )
    assert [ids.tolist() for ids in cached] == uncached


def test_cache_preserves_token_ids_for_corpus(cached_and_plain, ordinary_tables):
    texts = pq.read_table(table_path(ordinary_tables, "documents"))["text"]
    for batch in (texts[::2], texts[1::2]):
        cached, uncached = (tokenizer.encode(batch) for tokenizer in cached_and_plain)
        assert [ids.tolist() for ids in cached] == uncached


@pytest.mark.parametrize(
    "file", ["byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_texts_round_trip_through_written_packs(spark, tmp_path, file):
    vocabulary = Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], file))
    tokenizer = vocabulary.load()
    rows = [
        *((n, generate_text(n, n)) for n in range(80)),
        (80, "漢字 😀 <|endoftext|>  é\r\n"),
        *EDGE_CASE_ROWS,
    ]
    pack_documents(
        make_documents(spark, rows), vocabulary, 64, pool_sequences=50
    ).write.parquet(str(tmp_path / "packs"))
    packs = spark.read.parquet(str(tmp_path / "packs")).toArrow()

    chunks_by_doc = {}
    for pack, ids, positions in zip(
        packs.to_pylist(), to_matrix(packs), to_matrix(packs, "position_ids")
    ):
        assert pack["cu_seqlens"][-1] == pack["n_tokens"] and set(
            ids[pack["n_tokens"] :]
        ) <= {tokenizer.end_id}
        for doc_id, offset, (start, end) in zip(
            pack["doc_ids"], pack["token_offsets"], pairwise(pack["cu_seqlens"])
        ):
            assert (
                positions[start:end].tolist() == list(range(end - start))
                and offset % 64 == 0
            )
            chunks_by_doc.setdefault(doc_id, {})[offset] = ids[start:end].tolist()
    for doc_id, text in rows:
        *ids, last_id = [
            token
            for _, chunk in sorted(chunks_by_doc[doc_id].items())
            for token in chunk
        ]
        assert (tokenizer.decode(ids), last_id) == (text or "", tokenizer.end_id)
    total_tokens = sum(packs["n_tokens"].to_pylist())
    assert total_tokens == sum(
        len(chunk) for doc_id, _ in rows for chunk in chunks_by_doc[doc_id].values()
    )
    assert total_tokens > 0.99 * 64 * len(packs) and len(
        set(packs["pack_id"].to_pylist())
    ) == len(packs)


def test_empty_input_returns_no_packs(spark):
    assert pack_documents(make_documents(spark, []), Vocabulary.read()).collect() == []
