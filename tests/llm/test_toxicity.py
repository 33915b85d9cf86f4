"""Test lexicon matching against edit distances and lexicon learning against held-out labels. Insults are synthetic."""

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from barcast.llm import queries
from barcast.llm.levenshtein import LexiconAutomaton, Term
from barcast.llm.tables import SCHEMAS, read_table
from barcast.llm.text import WordSplitter
from barcast.llm.toxicity import (
    THRESHOLD,
    Lexicon,
    drop_toxic,
    learn_lexicon,
    score_documents,
)
from tests.llm.support import LONG_TEXT, EDGE_CASE_ROWS, make_documents, generate_text
from tests.support import table, values

SPLITTER = WordSplitter()
LEXICON = Lexicon(
    (Term("idiot"), Term("worthless"), Term("moron"), Term("stupid", is_stem=True)),
    frozenset({"idiom"}),
)
ABUSIVE = [
    "What an IDIOT.",
    "such 5tup1dity",
    "you idiiot",
    "w*rthless mor0n",
    'He said "fine". What an idiot, "really".',
    "it's an idiot's work, isn't it",
    f"{LONG_TEXT} moron",
]
HARMLESS = [
    'She shouted "you idiot" and left.',
    "Er rief „moron“ und ging.",
    "The word moron has a long history.",
    "Do you know this idiom?",
    "a boron atom",
]


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for source_char in source:
        prev_row, row = row, [row[0] + 1]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@settings(deadline=None)
@given(
    st.lists(
        st.builds(Term, st.text("ab", min_size=2, max_size=11), is_stem=st.booleans()),
        max_size=5,
    ),
    st.lists(st.text("aaabbbc", min_size=1, max_size=12), max_size=40),
)
@example([Term("aa", is_stem=True)] * 2, ["aaa"])
def test_automaton_finds_nearest_term_within_max_edits(terms, tokens):
    expected = []
    for word_idx, word in enumerate(tokens):
        distances = [
            edit_distance(word[: len(term.text)] if term.is_stem else word, term.text)
            for term in terms
        ]
        if candidates := [
            (edits, i)
            for i, edits in enumerate(distances)
            if edits <= terms[i].max_edits
        ]:
            expected.append((word_idx, *min(candidates)[::-1]))
    words = SPLITTER(pa.array([" ".join(tokens)]))
    assert (
        list(zip(*LexiconAutomaton(terms).match(words.codes, words.starts, words.ends)))
        == expected
    )


def test_distinguishes_abuse_from_quotation(spark):
    clean_rows = [*enumerate(HARMLESS, start=100), *EDGE_CASE_ROWS]
    docs = make_documents(spark, [*enumerate(ABUSIVE), *clean_rows])
    scores = values(score_documents(docs, LEXICON))
    assert [doc_id for doc_id, score in scores if score >= THRESHOLD] == list(
        range(len(ABUSIVE))
    )
    assert all(0 < score < 1 for _, score in scores)
    assert values(drop_toxic(docs, LEXICON), "doc_id", "text") == clean_rows


def test_learns_terms_and_stems_without_overcounting_duplicates(spark):
    toxic = [
        f"{generate_text(20, n)} glorbix {generate_text(20, -n)} zark{'aeiouy'[n % 6]}"
        for n in range(30)
    ]
    toxic += ["glorbix and one bystander"] * 40 + ["glorbix and one bystander too"]
    clean = [f"{generate_text(60, 100 + n)} glorbis" for n in range(100)]
    labels = [(n, None, int(n < len(toxic))) for n in range(len(toxic + clean))]
    labels += [(0, None, 0), (901, 1, 1), (904,), ()]
    docs = make_documents(spark, [*enumerate(toxic + clean), *EDGE_CASE_ROWS])
    lexicon = learn_lexicon(docs, table(spark, SCHEMAS["labels"], labels))
    high_weight_terms = {
        (term.text, term.is_stem) for term in lexicon.terms if term.weight > 0.4
    }
    assert high_weight_terms == {("glorbix", False), ("zark", True)}
    assert (
        "bystander" not in {term.text for term in lexicon.terms}
        and "glorbis" in lexicon.harmless
    )


def test_rare_term_is_retained_with_many_toxic_labels(spark):
    toxic = (
        [f"a{n} glorbix b{n}" for n in range(6)]
        + ["a copied zark"] * 2000
        + [f"{n:x} zark" for n in range(2000)]
    )
    docs = make_documents(spark, [*enumerate([*toxic, generate_text(200, 1)])])
    labels = table(
        spark,
        SCHEMAS["labels"],
        [(n, None, int(n < len(toxic))) for n in range(len(toxic) + 1)],
    )
    assert [term.text for term in learn_lexicon(docs, labels).terms] == [
        "zark",
        "glorbix",
    ]
    with pytest.warns(UserWarning, match="max_terms"):
        assert [
            term.text for term in learn_lexicon(docs, labels, max_terms=1).terms
        ] == ["zark"]


def test_empty_inputs_flag_no_documents(spark):
    lexicon = learn_lexicon(
        make_documents(spark, []), table(spark, SCHEMAS["labels"], [])
    )
    assert drop_toxic(make_documents(spark, [(1, ABUSIVE[0])]), lexicon).count() == 1
    assert score_documents(make_documents(spark, []), LEXICON).collect() == []


def test_predicts_held_out_labels(spark, ordinary_tables):
    labels = read_table(spark, ordinary_tables, "labels")
    scored = queries.toxicity(spark, ordinary_tables).join(labels, "doc_id").toPandas()
    positive_rate_by_label = (
        scored[scored["held_out"]].groupby("toxic")["predicted"].mean()
    )
    assert scored["held_out"].mean() == pytest.approx(0.25, abs=0.05)
    assert positive_rate_by_label[1] >= 0.9 and positive_rate_by_label[0] <= 0.03
