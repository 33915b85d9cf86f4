"""Track each symbol's latest wide row. The streaming state holds exactly one row per symbol."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from barcast.operators.history import newest_rows, replace_nan_with_null
from barcast.sources.partitioned import Layout, PartitionedTable
from barcast.sources.tables import SCHEMAS
from barcast.streaming.runner import run_updates


def latest_rows(feature_rows: DataFrame) -> DataFrame:
    """Return each symbol's latest row by `ts` and `row_id`, using a streaming-compatible aggregation.

    Late rows for older weeks are ignored; a correction to the latest week replaces the current row.
    """
    latest = expr(
        f"max_by(struct({', '.join(feature_rows.columns)}), struct(ts, row_id)) AS newest"
    )
    return replace_nan_with_null(
        feature_rows.filter("ts IS NOT NULL")
        .groupBy("symbol")
        .agg(latest)
        .select("newest.*")
    )


def run_latest_rows(
    feature_rows: DataFrame, folder: str, checkpoint: str, interval: str | None = None
) -> None:
    """Append each batch's changed rows to the table in `folder`. Compaction removes superseded rows."""
    table = _table(feature_rows.sparkSession, folder)

    def append_changes(changed_rows: DataFrame) -> None:
        table.append(changed_rows)
        table.compact(table.partitions_below(()), newest_rows)

    run_updates(
        latest_rows(feature_rows), append_changes, checkpoint, interval, "update"
    )


def read_latest_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Read each symbol's current row from the table maintained by `run_latest_rows`."""
    return newest_rows(_table(spark, folder).read())


def _table(spark: SparkSession, folder: str) -> PartitionedTable:
    return PartitionedTable(
        spark, folder, SCHEMAS["feature_rows"], {"bucket": Layout().bucket}
    )
