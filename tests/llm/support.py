"""Synthetic documents and the edge-case rows that every operator must handle."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "rank",
    "key",
    "row",
    "row_key",
    "size",
    "copies",
    "spans",
    "fingerprint",
    "score",
    "count",
    "a.b",
)


def generate_words(num_words: int, seed: int) -> list[str]:
    """Generate synthetic words with a long-tailed frequency distribution."""
    rng = random.Random(seed)
    return [f"w{int(20_000 ** rng.random())}" for _ in range(num_words)]


def generate_text(num_words: int, seed: int) -> str:
    """Generate a string of space-separated synthetic words."""
    return " ".join(generate_words(num_words, seed))


LONG_TEXT = generate_text(150_000, seed=99)
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\n"),
    (904, LONG_TEXT),
    (905, "twice"),
    (905, "twice"),
    (None, "no id"),
]


def make_documents(spark: SparkSession, rows: Sequence[Sequence]) -> DataFrame:
    """Build a DataFrame from rows of `doc_id`, `text` and optional `source`, adding columns with conflicting names."""
    return with_conflicting_columns(
        table(spark, "doc_id bigint, text string, source string", rows)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names, which operators must neither read nor fail on."""
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def sort_rows(rows) -> list[tuple]:
    """Sort tuples with nulls last, matching the order returned by `values`."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
