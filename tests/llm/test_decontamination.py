"""Tests for decontamination, using injected leaks from a synthetic benchmark and exact reference computations."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barcast.llm.decontamination import (
    BenchmarkItem,
    Settings,
    common_subsequence_length,
    drop_contaminated,
    find_leaks,
)
from barcast.llm.passages import (
    PADDING_TERM,
    NUM_TERMS,
    Passages,
    compute_idf,
    hashes_to_terms,
    compute_tf_idf_norms,
)
from barcast.llm.randomized_svd import SPARSE_ROW_SCHEMA, randomized_svd
from barcast.llm.text import WordSplitter
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    generate_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import table, values

SPLITTER = WordSplitter()


def make_benchmark(spark, rows):
    return with_conflicting_columns(
        table(spark, "item_id bigint, text string, answer string", rows)
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 4), max_size=70), st.lists(st.integers(0, 5), max_size=70)
)
def test_bit_parallel_lcs_matches_dynamic_programming(left, right):
    row = [0] * (len(right) + 1)
    for word in left:
        prev_row, row = row, [0]
        for j, candidate in enumerate(right):
            row.append(
                prev_row[j] + 1 if word == candidate else max(row[-1], prev_row[j + 1])
            )
    assert (
        common_subsequence_length(
            BenchmarkItem(np.array(left), np.array([])).places, len(left), right
        )
        == row[-1]
    )


def test_randomized_svd_matches_exact_svd_on_low_rank_matrix(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(700, 4)) @ rng.normal(size=(4, 30))
    matrix_df = table(
        spark, SPARSE_ROW_SCHEMA, [(list(range(30)), row) for row in matrix.tolist()]
    )
    singular_values, components = randomized_svd(
        matrix_df, width=30, rank=4, power_steps=1
    )
    expected = np.linalg.svd(matrix, full_matrices=False)
    np.testing.assert_allclose(singular_values, expected.S[:4], rtol=1e-4)
    np.testing.assert_allclose(
        np.abs(expected.Vh[:4] @ components), np.eye(4), atol=1e-3
    )


def test_idf_weights_terms_by_passage_frequency(spark):
    idf = compute_idf(make_documents(spark, [(1, "a a b"), (2, "a " * 40), (3, "")]))
    terms = Passages.of(SPLITTER(pa.array(["a a b"]))).terms()
    assert (terms != PADDING_TERM).sum() == 3
    assert compute_tf_idf_norms(terms, idf) == pytest.approx(
        [np.hypot(2 * 1, 1 + np.log(4 / 2))]
    )


def test_recall_against_brute_force_search(spark):
    rng = random.Random(5)
    items = [generate_words(rng.randint(12, 70), 1000 + n) for n in range(300)]

    def perturb(words, edit_rate):
        return [
            token
            for word in words
            for token in (
                [word] if rng.random() > edit_rate else ["other"] * rng.randint(0, 2)
            )
        ]

    texts = [
        " ".join(
            [
                generate_text(n % 31, n),
                *perturb(items[n], n % 4 / 12),
                generate_text(20, -n),
            ]
        )
        for n in range(200)
    ]
    texts += [generate_text(90, 5000 + n) for n in range(200)]
    item_words = SPLITTER(pa.array(map(" ".join, items)))
    doc_words = SPLITTER(pa.array(texts))
    matchers = [
        BenchmarkItem(item_words.hashes_of(n), np.array([])) for n in range(len(items))
    ]
    all_pairs = product(range(len(texts)), range(len(items)))
    expected = {
        (doc_id, item_id)
        for doc_id, item_id in all_pairs
        if matchers[item_id].leak_in(doc_words.hashes_of(doc_id), Settings())
    }
    leaks_df = find_leaks(
        make_documents(spark, [*enumerate(texts)]),
        make_benchmark(spark, [*enumerate(map(" ".join, items))]),
    )
    detected = set(values(leaks_df, "doc_id", "item_id"))
    assert (
        len(expected) > 180
        and detected <= expected
        and len(detected) >= 0.97 * len(expected)
    )
    assert {(n, n) for n in range(0, 200, 4)} <= detected


def test_detects_paraphrases_that_replace_rarest_words(spark):
    items = [generate_words(20 + n % 60, 1000 + n) for n in range(150)]

    def replace_rarest(words, edit_rate):
        rarest_indices = sorted(
            range(len(words) - 4), key=lambda i: -int(words[i][1:])
        )[: int(edit_rate * len(words))]
        return [
            f"other{word}" if i in rarest_indices else word
            for i, word in enumerate(words)
        ]

    edit_rates = (0.3, 0.4, 0.5)
    texts = [
        " ".join(
            [
                generate_text(n % 31, n),
                *replace_rarest(items[n], edit_rates[n % 3]),
                generate_text(20, -n),
            ]
        )
        for n in range(150)
    ]
    texts += [generate_text(90, 5000 + n) for n in range(200)]
    leaks_df = find_leaks(
        make_documents(spark, [*enumerate(texts)]),
        make_benchmark(spark, [*enumerate(map(" ".join, items))]),
    )
    detected = set(values(leaks_df, "doc_id", "item_id"))
    assert detected <= {(n, n) for n in range(150)}
    assert (
        min(
            sum((n, n) in detected for n in range(offset, 150, 3))
            for offset in range(3)
        )
        >= 48
    )


@settings(deadline=None)
@given(
    st.randoms(use_true_random=True),
    st.integers(1, 150),
    st.integers(0, 3),
    st.floats(0, 0.6),
)
def test_word_overlap_prefilter_has_no_false_negatives(
    rng, question_length, answer_length, edit_rate
):
    vocabulary = np.array([rng.getrandbits(64) for _ in range(200)], np.uint64)
    item_hashes = vocabulary[rng.choices(range(100), k=question_length + answer_length)]
    item = BenchmarkItem(item_hashes[:question_length], item_hashes[question_length:])
    masks = np.zeros(NUM_TERMS, np.uint64)
    perturbed = np.where(
        [rng.random() < edit_rate for _ in item_hashes], vocabulary[100], item_hashes
    )
    doc_hashes = np.concatenate(
        [
            vocabulary[100:],
            perturbed,
            vocabulary[100:],
            item_hashes[question_length // 3 :][:20],
        ]
    )
    spans = [
        (0, 100),
        (100, 100 + len(item_hashes)),
        (len(doc_hashes) - 20, len(doc_hashes)),
    ]
    spans += [sorted(rng.sample(range(len(doc_hashes) + 1), 2)) for _ in range(20)]
    candidate_flags = item.may_leak_in(
        hashes_to_terms(doc_hashes), np.array(spans), Settings(), masks
    )
    assert all(
        flag or not item.leak_in(doc_hashes[start:stop], Settings())
        for flag, (start, stop) in zip(candidate_flags, spans)
    )
    assert not candidate_flags[0] and not masks.any()


def test_handles_answers_edge_cases_and_multi_block_benchmark(spark):
    question = "Which river runs past the old mill and under seven bridges before it reaches the northern sea?"
    paraphrase = "Which stream runs past the ancient mill and beneath seven arches before it meets a northern ocean?"
    rows = [
        (1, f"{paraphrase} The Quill."),
        (2, f"{paraphrase} Unknown."),
        (3, f"{LONG_TEXT} {question.upper()}"),
    ]
    docs_df = make_documents(
        spark,
        [
            *rows,
            (4, f"only its start: {generate_text(22, 8)}"),
            (None, generate_text(60, 8)),
            *EDGE_CASE_ROWS,
        ],
    )
    items = [(7, question, "the Quill")] * 2 + [
        (None, generate_text(60, 8)),
        (9, None),
        (10, ""),
        (11, "no id"),
    ]
    leaks_df = find_leaks(
        docs_df,
        make_benchmark(spark, items),
        Settings(block_bytes=400),
        answer_column="answer",
    )
    expected = [(1, 7, True), (3, 7, False), (4, None, False), (None, None, True)]
    assert values(leaks_df, "doc_id", "item_id", "has_answer") == expected
    ((start, end),) = values(leaks_df.filter("doc_id = 3"), "start", "end")
    assert question.upper()[:-1] in rows[2][1][start:end] and end - start < 1000
    clean_df = drop_contaminated(docs_df, leaks_df)
    assert clean_df.columns == docs_df.columns
    assert values(clean_df, "doc_id", "text") == [rows[1], *EDGE_CASE_ROWS]


@pytest.mark.parametrize(("pass_bytes", "passes"), [(Settings.pass_bytes, 1), (1, 2)])
def test_batches_blocks_into_corpus_passes_up_to_byte_limit(spark, pass_bytes, passes):
    items = [(n, generate_text(30, n)) for n in range(12)]
    docs_df = make_documents(
        spark,
        [(n, f"{generate_text(25, 100 + n)} {text}") for n, text in items]
        + [(50, generate_text(80, 50))],
    )
    two_block_settings = Settings(
        block_bytes=sum(len(text) for _, text in items), pass_bytes=pass_bytes
    )
    leaks_df = find_leaks(docs_df, make_benchmark(spark, items), two_block_settings)
    assert values(leaks_df, "doc_id", "item_id") == [(n, n) for n, _ in items]
    assert len({path.rpartition("/")[0] for path in leaks_df.inputFiles()}) == passes


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], [(1, generate_text(20, 1))]), ([(1, generate_text(20, 1))], [])],
)
def test_empty_input_returns_no_leaks(spark, rows, items):
    assert (
        find_leaks(make_documents(spark, rows), make_benchmark(spark, items)).collect()
        == []
    )
