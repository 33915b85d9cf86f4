"""Tests for the trigram-indexed secret scan against a full regex scan. All credentials are fake."""

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from barcast.llm import queries
from barcast.llm.secret_scan import RULES, find_secrets
from barcast.llm.trigrams import (
    MATCH_ALL,
    TrigramIndexer,
    candidates,
    build_trigram_query,
)
from tests.llm.support import LONG_TEXT, EDGE_CASE_ROWS, make_documents
from tests.support import values

HEX = "0123456789abcdef" * 2
TEXTS = [
    f'😀é Token = "{HEX}" and AKIA{"X" * 12}',
    f"API_key:'made-up-1' passwd=short AKIA{'X' * 11} {HEX[1:]}",
    "ſecret=made-up-value token=a=token=made-up-value",
    "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----",
    f"ghp_{'x' * 36} xoxb-{'0' * 12} BEARER {'y' * 24}",
    f"eyJ{'a' * 9}.eyJ{'b' * 9}.{'c' * 9} ftp://me:made-up@example.org",
    f"{LONG_TEXT} secret: at-the-very-end",
]
PATTERNS = st.recursive(
    st.sampled_from(["a", "ab", "abc", "Ba", "é", "[ab]", "[^a]", ".", r"\b"]),
    lambda inner: st.builds(
        str.format,
        st.sampled_from(
            [
                "{}{}",
                "({}|{})",
                "({})?{}",
                "({})*{}",
                "{}({})+",
                "({}){{2}}{}",
                "(?i:{}){}",
                "(?!{}){}",
            ]
        ),
        inner,
        inner,
    ),
    max_leaves=6,
)


def find_candidates(pattern, texts):
    query = build_trigram_query(pattern)
    return set(
        candidates(
            query,
            TrigramIndexer([query]).postings([text.encode() for text in texts]),
            len(texts),
        )
    )


@settings(deadline=None, max_examples=400)
@given(
    PATTERNS,
    st.lists(
        st.lists(
            st.sampled_from(["a", "ab", "abc", "Ba", "bA", "é", " "]), max_size=6
        ).map("".join)
    ),
)
def test_trigram_index_has_no_false_negatives(pattern, texts):
    assert {
        n for n, text in enumerate(texts) if re.search(pattern, text, re.ASCII)
    } <= find_candidates(pattern, texts)


def test_only_rules_without_required_trigrams_need_full_scan():
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    assert find_candidates(
        "api_?key|token", ["tok ken", "API_KEY", "", "oke tok ken", "api", "key"]
    ) == {1, 3}


def test_spans_match_full_scan(spark):
    def run_full_scan(text):
        spans = [
            (rule, *m.span(rule.group))
            for rule in RULES
            for m in re.finditer(rule.pattern, text, re.ASCII)
        ]
        valid_spans = [
            (rule.kind, start, end)
            for rule, start, end in spans
            if end - start >= rule.min_length
        ]
        return sorted(valid_spans, key=lambda span: span[1])

    rows = [*enumerate(TEXTS), *EDGE_CASE_ROWS]
    results = find_secrets(make_documents(spark, rows)).collect()
    assert [(row.doc_id, list(map(tuple, row.spans))) for row in results] == [
        (n, run_full_scan(t or "")) for n, t in rows
    ]
    assert {span.kind for row in results for span in row.spans} == {
        rule.kind for rule in RULES
    }
    assert [results[0].redacted, results[len(TEXTS)].redacted] == [
        '😀é Token = "[assign]" and [access]',
        "",
    ]
    assert find_secrets(make_documents(spark, [])).collect() == []


def test_query_reports_spans_as_code_point_offsets(spark, tmp_path):
    make_documents(spark, [(1, TEXTS[0]), (2, TEXTS[3])]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected_spans = "assign:3:44,hex:12:44,access:50:66"
    assert values(queries.secret_scan(spark, str(tmp_path))) == [
        (
            1,
            1,
            1,
            1,
            hashlib.sha256(expected_spans.encode()).hexdigest(),
            expected_spans,
        ),
        (2, 0, 0, 0, hashlib.sha256().hexdigest(), f"private_key:0:{len(TEXTS[3])}"),
    ]


def test_assignment_span_includes_key_but_min_length_applies_to_value(spark, tmp_path):
    rows = [(1, "password=1234567"), (2, "my Api_Key': 'made-up1'")]
    make_documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert values(queries.secret_scan(spark, str(tmp_path)), "doc_id", "spans") == [
        (1, ""),
        (2, "assign:3:22"),
    ]
