"""Build packed training sequences from raw documents: clean, deduplicate, decontaminate, mix and tokenize.

Each stage takes a SparkSession, the previous stage's output and the data directory. All but the last preserve
the input columns, including extra ones. Null text is treated as empty, long text is never truncated, and empty
input produces empty output. See the operators' docstrings for tie-breaking and duplicate handling.
"""

from pyspark.sql import DataFrame, SparkSession

from barcast.llm.decontamination import drop_contaminated, find_leaks
from barcast.llm.mixing import apply_mix
from barcast.llm.packing import pack_documents
from barcast.llm.queries import (
    MAX_BIT_DISTANCE,
    SHINGLE_WORDS,
    SOURCE_MIX,
    labelled_lexicon,
)
from barcast.llm.simhash import drop_near_duplicates
from barcast.llm.tables import read_table, materialize
from barcast.llm.toxicity import drop_toxic
from barcast.llm.vocabulary import Vocabulary


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon learned from the labels in `sf_dir`."""
    return drop_toxic(docs, labelled_lexicon(spark, sf_dir))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest ID in each group."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir`."""
    return drop_contaminated(
        docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so each source has its target share of the word count."""
    return apply_mix(docs, SOURCE_MIX)


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences."""
    return pack_documents(docs, Vocabulary.read())


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
