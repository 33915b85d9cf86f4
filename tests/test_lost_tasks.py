"""Jobs produce the same result when tasks fail and are retried, as happens after executor loss."""

import uuid

import numpy as np
from pyspark import TaskContext

from barcast.jobs.refresh import refresh_store
from barcast.sources.partitioned import Layout, PartitionedTable
from barcast.sources.series_store import SeriesStore
from barcast.sources.symbol_files import read_symbol_files, write_symbol_files
from tests.support import make_response, table, values

NUM_ROWS = 25_000


def fail_first_attempt(df):
    """Return the same rows, but fail each task's first attempt after it has emitted all of its batches."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError

    return df.mapInArrow(fail_once, df.schema)


def make_numbers_df(spark):
    """Build a DataFrame large enough that a task writes partial output before it fails."""
    return spark.range(0, NUM_ROWS, 1, 1).selectExpr("string(id % 7) AS symbol", "id")


def test_append_writes_each_row_once_on_task_retry(spark, tmp_path):
    log = PartitionedTable(
        spark,
        str(tmp_path),
        "symbol string, id bigint",
        {"bucket": Layout(buckets=2).bucket},
    )
    log.append(fail_first_attempt(make_numbers_df(spark)))
    assert log.read().count() == log.read().distinct().count() == NUM_ROWS


def test_symbol_files_are_written_and_counted_once_on_task_retry(spark, tmp_path):
    responses_df = table(
        spark, "responses", [make_response(n, f"S{n}", "SMA") for n in range(5)]
    )
    assert write_symbol_files(fail_first_attempt(responses_df), str(tmp_path)) == 5
    assert values(read_symbol_files(spark, str(tmp_path))) == values(
        responses_df, "symbol", "series", "body"
    )


def test_refresh_stores_each_line_once_on_task_retry(spark, catalog, tmp_path):
    responses = [
        make_response(1, "A", "stock"),
        make_response(2, "A", "SMA", "2024-01-08,5", "2024-01-01,4"),
    ]
    refresh_store(
        fail_first_attempt(table(spark, "responses", responses)), catalog, str(tmp_path)
    )
    assert values(
        SeriesStore(spark, str(tmp_path), catalog).read().points, "value_1"
    ) == [(4.0,), (5.0,)]
