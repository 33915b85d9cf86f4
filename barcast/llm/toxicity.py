"""Score text toxicity using fuzzy lexicon matching, and learn the lexicon from labeled data.

Each match adds its term's weight to the evidence, discounted by edit distance and scaled by context to distinguish
targeted abuse from quotations and reported speech. The score is a logistic function of the total evidence and its
density, so an isolated match does not necessarily flag a long text as toxic.
"""

import re
import warnings
from collections.abc import Iterator
from dataclasses import astuple, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    exp,
    inline,
    left,
    lit,
    struct,
    when,
    xxhash64,
)

from barcast.llm.levenshtein import LexiconAutomaton, Term
from barcast.llm.tables import can_broadcast, id_as_long, materialize, text_or_empty
from barcast.llm.text import (
    WordBatch,
    WordSplitter,
    map_texts,
    get_or_build_cached,
    slice_by_bytes,
)

THRESHOLD = 0.3
# Characters used to obfuscate letters within a word.
MASK_CHARS = "@$!*"
STEM_LENGTHS, MAX_TERM_LENGTH = (4, 5, 6, 7), 64
_GRID = 0.05
_NEWTON_STEPS = 40
_PRIOR_STRENGTH = 0.5

WINDOW_WORDS = 5
PER_EDIT = 0.3
QUOTED = 0.15
REPORTED = 0.3
ADDRESSED = 2.0
# Second-person and reported-speech markers in English, German, French and Spanish.
SECOND_PERSON_WORDS = frozenset(
    "you your yours yourself dich dir dein deine euch tu toi vous tú eres usted vosotros".split()
)
REPORTED_SPEECH_WORDS = frozenset(
    """said says wrote called calling quote quoted word term slur insult
    sagte schrieb nannte zitat wort begriff dit écrit traité citation mot terme insulte
    dijo escribió llamó palabra término insulto""".split()
)
_OPEN_QUOTE = re.compile(r"""(?<!\w)(?:["'“‘„‚]|[«»] ?)\w[^"“”„«»]*$""")
_CLOSE_QUOTE = re.compile(r"""(?:\S["'”“’‘]|[«»])(?!\w)""")


@dataclass(frozen=True)
class Lexicon:
    """Lowercase toxic terms and an allowlist of harmless words that would otherwise fuzzy-match them.

    `coefficients` holds the intercept (the log-odds with no matches), then the evidence and density coefficients.
    """

    terms: tuple[Term, ...]
    harmless: frozenset[str] = frozenset()
    coefficients: tuple[float, float, float] = (-3.0, 6.0, 0.0)


def toxicity_score(text: Column, lexicon: Lexicon) -> Column:
    """Return the probability that a text is toxic, from 0 to 1. Texts are never truncated."""
    features, (intercept, evidence_coef, density_coef) = (
        _compute_evidence_features(text, lexicon),
        lexicon.coefficients,
    )
    return 1 / (
        1
        + exp(
            -intercept
            - evidence_coef * features["evidence"]
            - density_coef * features["density"]
        )
    )


def score_documents(
    docs: DataFrame,
    lexicon: Lexicon,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `doc_id` and `score` for each input row. The score depends only on the text and the lexicon.

    Null and empty texts are scored as having no matches. Null ids and duplicate rows are preserved, other columns
    are ignored, and empty input produces empty output.
    """
    return docs.select(
        id_as_long(id_column).alias("doc_id"),
        toxicity_score(text_or_empty(text_column), lexicon).alias("score"),
    )


def drop_toxic(
    docs: DataFrame,
    lexicon: Lexicon,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows whose toxicity score is below `threshold`, preserving all columns. Requires no shuffle."""
    return docs.filter(toxicity_score(text_or_empty(text_column), lexicon) < threshold)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    min_lift: float = 20.0,
    min_contexts: int = 5,
    max_terms: int = 5_000,
    max_harmless: int = 50_000,
) -> Lexicon:
    """Learn a lexicon of toxic words and stems from `docs` (`doc_id`, `text`) and `labels` (`doc_id`, `toxic`).

    In toxic texts, a word is counted once per distinct context (pair of adjacent words), so duplicates and repeated
    passages do not inflate counts. Regardless of the number of labels, a term needs `min_contexts` contexts across
    at least two texts, and a rate at least `min_lift` times its rate in clean texts. The model is sent to every
    task, so `max_terms` and `max_harmless` cap its size. Exceeding a cap emits a warning and keeps only the
    highest-weighted terms or the most frequent harmless words.

    Rows with a null id or label are ignored, and conflicting labels resolve to toxic. The lexicon is empty if there
    are no toxic examples.
    """
    labels_df = labels.select(
        id_as_long("doc_id").alias("doc_id"),
        (col("toxic").cast("int") == 1).alias("toxic"),
    ).dropna()
    labels_df = materialize(
        labels_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "labels"
    )
    training_df = docs.select(
        id_as_long("doc_id").alias("doc_id"), text_or_empty("text").alias("text")
    ).join(broadcast(labels_df) if can_broadcast(labels_df) else labels_df, "doc_id")
    occurrences_df = training_df.select(
        "text", "toxic", xxhash64("text").alias("text_hash")
    ).mapInArrow(
        _extract_word_occurrences,
        "word string, context bigint, text_hash bigint, clean bigint",
    )
    agg_exprs = [
        F.sum("clean").alias("clean"),
        F.min("one_text").alias("one_text"),
        F.max("other").alias("other"),
    ]
    word_counts_df = materialize(
        occurrences_df.withColumns(
            {"one_text": col("text_hash"), "other": col("text_hash")}
        )
        .groupBy("word", "context")
        .agg(*agg_exprs)
        .groupBy("word")
        .agg(F.count("context").alias("toxic"), *agg_exprs),
        "word-counts",
    )
    toxic_total, clean_total = word_counts_df.agg(
        F.sum("toxic"), F.sum("clean")
    ).first()
    if not toxic_total:
        return Lexicon(())

    stems = [
        when(F.length("word") >= length, _term_struct(left("word", lit(length)), True))
        for length in STEM_LENGTHS
    ]
    toxic_count = col("toxic")
    clean_count = col("clean")
    candidates_df = (
        word_counts_df.select(
            "*", inline(array(_term_struct(col("word"), False), *stems))
        )
        .filter(F.length("text") <= MAX_TERM_LENGTH)
        .groupBy("text", "is_stem")
        .agg(
            F.sum("toxic").alias("toxic"), F.max("toxic").alias("commonest"), *agg_exprs
        )
        .filter(toxic_count >= min_contexts)
        .filter(
            (toxic_count / toxic_total >= min_lift * clean_count / max(clean_total, 1))
            & (col("one_text") != col("other"))
        )
        # Drop stems dominated by a single word, since that word is evaluated as a separate term.
        .filter(~col("is_stem") | (2 * col("commonest") <= toxic_count))
        .select(
            "text",
            (toxic_count / (toxic_count + 5 * clean_count + 3 * min_contexts)).alias(
                "weight"
            ),
            "is_stem",
        )
    )
    term_rows = _collect_top_rows(
        candidates_df.orderBy(desc("weight"), "text", "is_stem"), max_terms, "max_terms"
    )
    terms = tuple(Term(*row) for row in term_rows)
    mostly_clean_df = word_counts_df.filter(
        (clean_count > toxic_count) & (F.length("word") <= MAX_TERM_LENGTH)
    )
    false_positives_df = mostly_clean_df.filter(
        _compute_evidence_features(col("word"), Lexicon(terms))["evidence"] > 0
    )
    harmless_rows = _collect_top_rows(
        false_positives_df.orderBy(desc("clean"), "word"), max_harmless, "max_harmless"
    )
    return _calibrate_lexicon(
        Lexicon(terms, frozenset(row.word for row in harmless_rows)), training_df
    )


def _collect_top_rows(sorted_df: DataFrame, limit: int, param_name: str) -> list[Row]:
    rows = sorted_df.take(limit + 1)
    if len(rows) > limit:
        warnings.warn(
            f"more than {limit} entries qualify for the lexicon; raise {param_name} to keep all",
            stacklevel=3,
        )
    return rows[:limit]


def _compute_evidence_features(text: Column, lexicon: Lexicon) -> Column:
    """Return log1p of a text's total evidence and of its density (evidence per 100 words)."""
    broadcast_terms = SparkSession.active().sparkContext.broadcast(
        {"terms": [astuple(term) for term in lexicon.terms]}
    )

    def create_extractor():
        split_words = WordSplitter(MASK_CHARS)
        automaton = get_or_build_cached(
            broadcast_terms,
            lambda terms: LexiconAutomaton([Term(*term) for term in terms]),
        )

        def extract_features(texts: pa.Array) -> Iterator[tuple[float, float]]:
            words = split_words(texts)
            evidence = np.zeros(len(texts))
            word_indices, term_indices, edit_distances = automaton.match(
                words.codes, words.starts, words.ends
            )
            text_indices = np.searchsorted(words.first_words, word_indices, "right") - 1
            matches = np.stack(
                [word_indices, term_indices, edit_distances, text_indices], axis=1
            ).tolist()
            for word, (word_index, term_index, edit_distance, text_index) in zip(
                words.spelled(word_indices), matches
            ):
                if word not in lexicon.harmless:
                    evidence[text_index] += (
                        lexicon.terms[term_index].weight
                        * PER_EDIT**edit_distance
                        * _context_weight(words, word_index, text_index)
                    )
            density = 100 * evidence / np.maximum(np.diff(words.first_words), 100)
            return zip(np.log1p(evidence).tolist(), np.log1p(density).tolist())

        return extract_features

    return map_texts(
        text, create_extractor, "struct<evidence: double, density: double>"
    )


def _calibrate_lexicon(lexicon: Lexicon, training_df: DataFrame) -> Lexicon:
    """Fit logistic regression coefficients on all examples, binning features to bound what the driver collects."""
    features_df = training_df.select(
        "toxic", _compute_evidence_features(col("text"), lexicon).alias("signals")
    )
    bins = [
        (F.round(col(f"signals.{name}") / _GRID) * _GRID).alias(name)
        for name in ("evidence", "density")
    ]
    evidence, density, is_toxic, count = np.array(
        sorted(features_df.groupBy(*bins, "toxic").count().collect()), float
    ).T
    design_matrix = np.column_stack([np.ones_like(count), evidence, density])
    prior = np.array(lexicon.coefficients)
    coefficients = np.zeros(3)
    for _ in range(_NEWTON_STEPS):
        probability = (1 + np.tanh(design_matrix @ coefficients / 2)) / 2
        gradient = design_matrix.T @ (
            count * (is_toxic - probability)
        ) - _PRIOR_STRENGTH * (coefficients - prior)
        hessian = (
            design_matrix.T * count * probability * (1 - probability)
        ) @ design_matrix + _PRIOR_STRENGTH * np.eye(3)
        coefficients += np.linalg.solve(hessian, gradient).clip(-1, 1)
    return replace(lexicon, coefficients=tuple(coefficients.tolist()))


def _term_struct(text: Column, is_stem: bool) -> Column:
    return struct(text.alias("text"), lit(is_stem).alias("is_stem"))


def _extract_word_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield distinct word contexts for toxic texts and word counts for clean texts."""
    split_words = WordSplitter(MASK_CHARS)
    for batch in batches:
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        for texts in slice_by_bytes(batch["text"].filter(~is_toxic)):
            words = split_words(texts)
            _, first_indices, counts = np.unique(
                words.hashes, return_index=True, return_counts=True
            )
            yield _build_occurrence_batch(
                words,
                first_indices,
                pa.nulls(len(first_indices), pa.int64()),
                pa.nulls(len(first_indices), pa.int64()),
                counts,
            )
        text_hashes = batch["text_hash"].to_numpy()[is_toxic]
        for texts in slice_by_bytes(batch["text"].filter(is_toxic)):
            words = split_words(texts)
            text_indices = words.text_numbers()
            hashes = words.hashes.view(np.int64)
            context_hashes = hashes.copy()
            is_same_text = text_indices[1:] == text_indices[:-1]
            context_hashes[1:] += 3 * hashes[:-1] * is_same_text
            context_hashes[:-1] += 5 * hashes[1:] * is_same_text
            context_hashes, first_indices = np.unique(context_hashes, return_index=True)
            yield _build_occurrence_batch(
                words,
                first_indices,
                context_hashes,
                text_hashes[text_indices[first_indices]],
                np.zeros_like(first_indices),
            )
            text_hashes = text_hashes[len(texts) :]


def _build_occurrence_batch(
    words: WordBatch, indices: np.ndarray, *columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    word_column = pa.array(words.spelled(indices), pa.string())
    return pa.record_batch(
        [word_column, *columns], ["word", "context", "text_hash", "clean"]
    )


def _context_weight(words: WordBatch, word_index: int, text_index: int) -> float:
    """Return the evidence multiplier for a matched word based on its context window."""
    first = max(word_index - WINDOW_WORDS, words.first_words[text_index])
    last = min(word_index + WINDOW_WORDS, words.first_words[text_index + 1] - 1)
    left_context = words.joined[
        max(words.starts[first] - 3, words.text_starts[text_index]) : words.ends[
            word_index
        ]
    ]
    right_context = words.joined[
        words.starts[word_index] : min(
            words.ends[last] + 3, words.text_starts[text_index + 1]
        )
    ]
    open_quote = _OPEN_QUOTE.search(left_context)
    if (
        open_quote
        and not _CLOSE_QUOTE.search(left_context, open_quote.start() + 1)
        and _CLOSE_QUOTE.search(right_context)
    ):
        return QUOTED
    if not SECOND_PERSON_WORDS.isdisjoint(words.spelled(slice(first, last + 1))):
        return ADDRESSED
    sentence_prefix = re.split(r"[.?!]\W", left_context)[-1]
    return (
        1.0
        if REPORTED_SPEECH_WORDS.isdisjoint(re.findall(r"\w+", sentence_prefix))
        else REPORTED
    )
