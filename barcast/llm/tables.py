"""Corpus table schemas and DataFrame utilities shared by all operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, pmod, xxhash64

from barcast.functions.sql import identifier
from barcast.sources.scratch import new_scratch_path
from barcast.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Broadcast threshold for lookup tables, measured in 8-byte values.
MAX_BROADCAST_VALUES = 1_000_000
# Larger tables use a salted join, which spreads each join key across up to this many tasks.
NUM_SALTS = 4096


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from `data_dir` using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots."""
    return col(identifier(name))


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings."""
    return coalesce(column(name).cast("string"), lit(""))


def id_as_long(name: str) -> Column:
    """Cast an id column to long so its hash does not depend on the source type."""
    return column(name).cast("long")


def materialize(
    rows: DataFrame, purpose: str, compression: str | None = None
) -> DataFrame:
    """Compute rows once into a Parquet table under `spark.checkpoint.dir`, where they outlive any executor.

    Unlike a checkpoint, the table is compressed and its readers skip the columns they do not need.
    """
    path = new_scratch_path(rows.sparkSession, purpose)
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def can_broadcast(df: DataFrame, values_per_row: Column | None = None) -> bool:
    """Return whether a materialized table is small enough to broadcast. By default each column counts as one value."""
    row_size = lit(len(df.columns)) if values_per_row is None else values_per_row
    return (df.agg(F.sum(row_size)).first()[0] or 0) <= MAX_BROADCAST_VALUES


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: str,
    values_per_row: Column | None = None,
) -> DataFrame:
    """Left-join a materialized lookup table with unique join keys, handling key skew in `rows`.

    Small lookup tables are broadcast. Otherwise `rows` is salted by the `salt_by` column, and each lookup row is
    replicated only for the salts that occur with its key.
    """
    if can_broadcast(lookup_df, values_per_row):
        return rows.join(broadcast(lookup_df), list(join_keys), "left")
    salted_df = rows.withColumn("_salt", pmod(xxhash64(salt_by), lit(NUM_SALTS)))
    salted_lookup_df = (
        salted_df.select(*join_keys, "_salt")
        .distinct()
        .join(lookup_df, list(join_keys))
    )
    return salted_df.join(salted_lookup_df, [*join_keys, "_salt"], "left").drop("_salt")
