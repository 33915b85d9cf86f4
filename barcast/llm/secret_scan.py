"""Find and redact credentials with a trigram inverted index.

The index is partitioned by document: each task indexes its own texts one segment at a time and evaluates every
rule's trigram query against those postings. Regular expressions then run only on the candidates, or on all texts
if a rule has no required trigram. Postings are co-located with their texts, so there is no shuffle and frequent
trigrams do not create hot keys.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from barcast.llm.tables import id_as_long, text_or_empty
from barcast.llm.text import map_texts
from barcast.llm.trigrams import TrigramIndexer, candidates, build_trigram_query


@dataclass(frozen=True)
class Rule:
    """A regex rule for detecting one kind of secret.

    The secret is capture group `group` of each leftmost, non-overlapping match; secrets shorter than `min_length`
    are ignored. The span covers the secret, or the full match (e.g. a name and its value) if `whole_match` is set.
    Character classes such as `\\w` and case-insensitive matching are ASCII-only.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    def spans(self, matches: Iterable[re.Match]) -> list[tuple[str, int, int]]:
        """Return (kind, start, end) for each match whose secret has at least `min_length` characters."""
        span_group = 0 if self.whole_match else self.group
        return [
            (self.kind, *m.span(span_group))
            for m in matches
            if len(m[self.group] or "") >= self.min_length
        ]


GENERIC_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# Publicly documented key and token formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]{1,31}-----)?",
    ),
    Rule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("bearer", r"(?i)\bbearer +([A-Za-z0-9._~+/-]{20,}=*)", 1),
    Rule("url_password", r"://[^\s/:@]+:([^\s/@]+)@", 1),
)
RULES = GENERIC_RULES + FORMAT_RULES


def find_secret_spans(text: Column, rules: Sequence[Rule] = RULES) -> Column:
    """Return the secrets in a text as an array of (`kind`, `start`, `end`), sorted by start and then rule order.

    Offsets are zero-based code point positions with an exclusive end. Spans from different rules may overlap.
    """
    compiled_rules = [
        (rule, re.compile(rule.pattern, re.ASCII), build_trigram_query(rule.pattern))
        for rule in rules
    ]

    def build_scanner():
        indexer = TrigramIndexer(query for _, _, query in compiled_rules)

        def scan_segment(segment: pa.Array) -> list[list[tuple]]:
            texts = segment.to_pylist()
            postings = indexer.postings(segment.cast(pa.large_binary()).to_pylist())
            spans_by_text = [[] for _ in texts]
            for rule, regex, query in compiled_rules:
                for text_index in candidates(query, postings, len(texts)).tolist():
                    spans_by_text[text_index] += rule.spans(
                        regex.finditer(texts[text_index])
                    )
            return [sorted(spans, key=lambda span: span[1]) for spans in spans_by_text]

        return scan_segment

    return map_texts(
        text, build_scanner, "array<struct<kind: string, start: int, end: int>>"
    )


def find_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `doc_id`, `spans` (see `find_secret_spans`) and the `redacted` text for each input row.

    Texts are scanned in full regardless of length; a null text is treated as empty and has no spans. Null ids and
    duplicate rows pass through. Other columns are ignored, and empty input gives empty output.
    """
    df = docs.select(
        id_as_long(id_column).alias("doc_id"), text_or_empty(text_column).alias("text")
    )
    df = df.withColumn("spans", find_secret_spans(col("text"), rules))
    return df.select(
        "doc_id", "spans", redact(col("text"), col("spans")).alias("redacted")
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in the text with `[kind]`. Overlapping spans are merged and use the first span's kind."""

    def redact_text(original: str, secrets: list) -> str:
        parts, cursor = [], 0
        for secret in secrets:
            if secret["start"] >= cursor:
                parts += [original[cursor : secret["start"]], f"[{secret['kind']}]"]
            cursor = max(cursor, secret["end"])
        return "".join([*parts, original[cursor:]])

    def redact_batch(texts: pa.Array, spans_by_text: pa.Array) -> pa.Array:
        return pa.array(
            map(
                redact_text, texts.fill_null("").to_pylist(), spans_by_text.to_pylist()
            ),
            texts.type,
        )

    return arrow_udf(redact_batch, "string")(text, spans)
