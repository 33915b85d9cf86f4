"""Build finalized 15-minute bars from a trade feed that arrives in `received_at` order.

A bar accepts ticks until ten minutes after it ends, measured by the feed clock (the latest `received_at`), and is then
written once. A Spark watermark would drop late ticks without identifying them, so the job tracks the clock and buffers
the open bars' ticks itself. Every valid tick is therefore aggregated into a bar, pending, or recorded as late.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, unix_micros, when

from barcast.functions.dates import interval_start
from barcast.operators.bars import (
    INTRADAY_MINUTES,
    build_intraday_bars,
    is_valid_tick,
    clean_ticks,
)
from barcast.sources import files
from barcast.sources.scratch import cached
from barcast.sources.tables import SCHEMAS, empty_table, create_small_table, write_table
from barcast.streaming.runner import start, await_queries

LATENESS_MINUTES = 10
HEARTBEAT_ID = _BEFORE_ALL_TIME = -(2**63) + 1

_BARS_SCHEMA = """
    symbol string, ts timestamp, open double, high double, low double, close double,
    volume bigint, tick_count bigint"""


def run_intraday_bars(
    ticks: DataFrame,
    folder: str,
    checkpoint: str,
    interval: str | None = None,
    lateness: int = LATENESS_MINUTES,
) -> None:
    """Write finalized bars to `folder`/bars and late ticks to `folder`/late_ticks.

    Valid ticks and heartbeats advance the feed clock. Each batch reads the previous batch's state and writes to
    its own directories, so replaying it after a restart is idempotent.
    """
    deadline = _bar_deadline_micros(lateness)
    received_at = unix_micros("received_at")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev_dir, next_dir = (
            f"{checkpoint}/open_bars/{version % 2}"
            for version in (batch_id - 1, batch_id)
        )
        prev_clock = (
            int(files.read_marker(spark, f"{prev_dir}/clock"))
            if batch_id
            else _BEFORE_ALL_TIME
        )
        with cached(
            batch.filter(is_valid_tick() | (col("tick_id") == HEARTBEAT_ID))
        ) as incoming:
            clock = incoming.agg(greatest(F.max(received_at), lit(prev_clock))).first()[
                0
            ]
            is_late = deadline < greatest(received_at, lit(prev_clock))
            pending = _read_parquet(
                spark, f"{prev_dir}/ticks", SCHEMAS["ticks"]
            ).unionByName(incoming.filter(~is_late))
            write_table(
                incoming.filter(is_late), f"{folder}/late_ticks/batch={batch_id}"
            )
            write_table(
                build_intraday_bars(clean_ticks(pending.filter(deadline < clock))),
                f"{folder}/bars/batch={batch_id}",
            )
            write_table(
                pending.filter(deadline >= clock).distinct(), f"{next_dir}/ticks"
            )
        files.write_marker(spark, f"{next_dir}/clock", str(clock))

    await_queries(
        start(ticks.writeStream.foreachBatch(process_batch), checkpoint, interval)
    )


def read_intraday_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Read the bars written by `run_intraday_bars`."""
    return _read_parquet(spark, f"{folder}/bars", _BARS_SCHEMA)


def read_late_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Read the valid ticks received after their bar's deadline, or processed after the feed clock had passed it."""
    return _read_parquet(spark, f"{folder}/late_ticks", SCHEMAS["ticks"])


def get_closing_time(
    ticks: DataFrame, lateness: int = LATENESS_MINUTES
) -> datetime | None:
    """Return the first whole second at which all bars for `ticks` are final, or None if no tick is valid."""
    max_deadline = ticks.agg(F.max(_bar_deadline_micros(lateness))).first()[0]
    return (
        None
        if max_deadline is None
        else datetime.fromtimestamp(max_deadline // 1_000_000 + 1, UTC)
    )


def send_heartbeat(spark: SparkSession, feed_path: str, received_at: datetime) -> None:
    """Append a heartbeat row to the feed to signal that all ticks before `received_at` have arrived.

    Send one at market close; otherwise the last bars stay open until the next session's first tick.
    """
    heartbeat = create_small_table(
        spark, [(HEARTBEAT_ID, None, None, None, None, received_at)], SCHEMAS["ticks"]
    )
    heartbeat.write.parquet(feed_path, mode="append")


def _read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not files.exists(spark, path):
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path, recursiveFileLookup=True)


def _bar_deadline_micros(lateness: int) -> Column:
    """Return the inclusive deadline of a tick's bar in epoch microseconds, or null for an invalid tick."""
    start_time = unix_micros(interval_start("ts", INTRADAY_MINUTES))
    return when(
        is_valid_tick(), start_time + (INTRADAY_MINUTES + lateness) * 60_000_000
    )
