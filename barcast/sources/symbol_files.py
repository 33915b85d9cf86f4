"""Storage for raw response bodies, with one small file per response at `<symbol>/<series>.csv`.

Names are percent-encoded so that each symbol maps to exactly one non-hidden directory: `BRK/B` becomes `BRK%2FB`.
"""

import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    lit,
    replace,
    size,
    try_url_decode,
    when,
)

from barcast.functions import text
from barcast.sources import files
from barcast.sources.tables import create_small_table

_SUFFIX = ".csv"
_EMPTY_NAME = "%"
_SYMBOLS_PER_TASK = 200


def _encode(name: str) -> str:
    """Percent-encode a name, including any leading dot or underscore, since Spark skips such files."""
    return (
        re.sub(r"^[._]", lambda match: f"%{ord(match[0]):02X}", quote(name, safe=""))
        or _EMPTY_NAME
    )


def _decode(name: Column) -> Column:
    """Reverse `_encode`. Names that are not percent-encoded are returned unchanged."""
    decoded = coalesce(try_url_decode(replace(name, lit("+"), lit("%2B"))), name)
    return when(name == _EMPTY_NAME, "").otherwise(decoded)


def write_symbol_files(df: DataFrame, folder: str) -> int:
    """Write each row's `body` to the file for its `symbol` and `series`, and return the number of files written.

    Spark's writers do not support custom file names, so tasks write through PyArrow's file system API.
    Task retries are idempotent: they write the same bytes to the same paths.
    """
    uri = _to_arrow_uri(df.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        last_created_dir = None
        for batch in batches:
            for symbol, series, body in zip(*batch.columns):
                symbol_dir = f"{root}/{_encode(symbol.as_py())}"
                if symbol_dir != last_created_dir:
                    filesystem.create_dir(last_created_dir := symbol_dir)
                with filesystem.open_output_stream(
                    f"{symbol_dir}/{_encode(series.as_py())}{_SUFFIX}"
                ) as file:
                    file.write(body.as_buffer())
            yield pa.record_batch({"files": [batch.num_rows]})

    counts_df = (
        df.select("symbol", "series", "body")
        .sortWithinPartitions("symbol")
        .mapInArrow(write_partition, "files bigint")
    )
    return counts_df.agg(F.sum("files")).first()[0] or 0


def read_symbol_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per file, with its `body` and the `symbol` and `table_name` parsed from its path.

    Only files directly inside a symbol directory are read; nested directories are ignored. The driver lists
    only the symbol directories, and executors list and read the files in them.
    """
    uri = _to_arrow_uri(spark, folder)
    names = files.list_names(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for entry in filesystem.get_file_info(
                [f"{root}/{name}" for name in batch["name"].to_pylist()]
            ):
                if records := (
                    [] if entry.is_file else _read_folder_tables(filesystem, entry)
                ):
                    yield pa.RecordBatch.from_pylist(records)

    num_partitions = max(
        spark.sparkContext.defaultParallelism, len(names) // _SYMBOLS_PER_TASK
    )
    dirs_df = create_small_table(
        spark, [(name,) for name in names], "name string"
    ).repartition(num_partitions, "name")
    return dirs_df.mapInArrow(
        read_partition, "folder string, stem string, content binary"
    ).select(
        _decode(col("folder")).alias("symbol"),
        _decode(col("stem")).alias("table_name"),
        col("content").cast("string").alias("body"),
    )


def _to_arrow_uri(spark: SparkSession, folder: str) -> str:
    return re.sub("^s3a:", "s3:", files.qualify_path(spark, folder))


def _read_folder_tables(filesystem: fs.FileSystem, folder: fs.FileInfo) -> list[dict]:
    records = []
    for entry in filesystem.get_file_info(fs.FileSelector(folder.path)):
        name = entry.base_name
        if (
            entry.is_file
            and name.endswith(_SUFFIX)
            and not name.startswith(files.HIDDEN_PREFIXES)
        ):
            with filesystem.open_input_stream(entry.path) as file:
                records.append(
                    {
                        "folder": folder.base_name,
                        "stem": name.removesuffix(_SUFFIX),
                        "content": file.read(),
                    }
                )
    return records


def describe_files(files_df: DataFrame) -> DataFrame:
    """Return each file's header, column count and number of non-empty data lines."""
    header = col("header_line")
    non_empty_line_count = size(array_remove(text.split_lines("body"), ""))
    return files_df.withColumn("header_line", text.first_line("body")).select(
        "symbol",
        "table_name",
        header,
        text.count_fields(header).alias("column_count"),
        (non_empty_line_count - (header != "").cast("long")).alias("data_lines"),
    )
