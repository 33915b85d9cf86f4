"""Run each operator on a full table in a data directory, using its production settings."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    collect_set,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from barcast.llm.decontamination import find_leaks
from barcast.llm.exact_dedup import find_exact_duplicates
from barcast.llm.html_extraction import extract_articles
from barcast.llm.mixing import Mix, plan_mix, round_robin_weights
from barcast.llm.packing import pack_documents
from barcast.llm.secret_scan import FORMAT_RULES, GENERIC_RULES, find_secrets
from barcast.llm.sharding import assign_shards, build_balanced_tree, shard_for_key
from barcast.llm.simhash import find_near_duplicates
from barcast.llm.tables import read_table, text_or_empty
from barcast.llm.toxicity import THRESHOLD, Lexicon, learn_lexicon, score_documents
from barcast.llm.vocabulary import Vocabulary

SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
SHARDS, RECORD_OVERHEAD_BYTES = 40, 16
SOURCE_MIX = Mix(round_robin_weights(5, 2, 1), max_passes=3)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the latest one (largest id) with identical text, which deduplication keeps."""
    duplicates_df = find_exact_duplicates(
        read_table(spark, data_dir, "documents"), keep="largest"
    )
    return duplicates_df.withColumnRenamed("digest", "text_sha256")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a checksum of those matched by the generic rules.

    An assignment's span runs from its name to the end of its value.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    rules = [
        *(replace(rule, whole_match=True) for rule in GENERIC_RULES),
        *FORMAT_RULES,
    ]
    return find_secrets(read_table(spark, data_dir, "documents"), rules).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        sha2(format_spans(filter_spans(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each page."""
    articles_df = extract_articles(read_table(spark, data_dir, "pages"))
    return articles_df.withColumn("n_chars", length("text").cast("long"))


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and its near-duplicate group."""
    duplicates_df = find_near_duplicates(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return duplicates_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark items and maximum overlap with any item."""
    docs = read_table(spark, data_dir, "documents")
    leaks_df = find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    item_ids = array_sort(collect_set("item_id")).cast("array<string>")
    leak_summary_df = leaks_df.groupBy("doc_id").agg(
        F.max("overlap").alias("overlap"), array_join(item_ids, ",").alias("items")
    )
    flagged_df = docs.join(leak_summary_df, "doc_id", "left").withColumn(
        "contaminated", col("overlap").isNotNull()
    )
    return flagged_df.select("doc_id", "contaminated", "overlap", "items").fillna(
        {"overlap": 0.0, "items": ""}
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out from training."""
    scores_df = score_documents(
        read_table(spark, data_dir, "documents"), labelled_lexicon(spark, data_dir)
    )
    predicted = (col("score") >= THRESHOLD).cast("int")
    return scores_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot, plus its shard after scaling out by one shard."""
    content = text_or_empty("text").cast("binary")
    records_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(content).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("key").alias("law"),
    )
    scaled_out_shard = shard_for_key(col("doc_id"), build_balanced_tree(SHARDS + 1))
    return assign_shards(records_df, build_balanced_tree(SHARDS)).withColumn(
        "grown_shard", scaled_out_shard
    )


def token_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents and pack them into training sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"), Vocabulary.read())


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix."""
    plan_df = plan_mix(read_table(spark, data_dir, "documents"), SOURCE_MIX)
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def labelled_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Train a lexicon on the data directory's labels, holding out a quarter for evaluation."""
    train_df = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return learn_lexicon(read_table(spark, data_dir, "documents"), train_df)


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 4 == 2
