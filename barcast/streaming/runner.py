"""Start streaming queries and await their termination."""

import logging
import time
from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

log = logging.getLogger(__name__)


class Updatable(Protocol):
    """A job that persists its state in its own tables."""

    def update(self, batch: DataFrame, /) -> None:
        """Process a batch. Must be idempotent, even when retried after a partial failure."""


def start(
    writer: DataStreamWriter, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query with a trigger `interval` such as "1 hour". Without one, process the available data and stop."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def start_parquet_sink(
    stream: DataFrame, folder: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Append a stream to a Parquet folder. The file sink commits each batch exactly once."""
    return start(
        stream.writeStream.format("parquet").option("path", folder),
        checkpoint,
        interval,
    )


def await_queries(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def run_updates(
    stream: DataFrame,
    update: Callable[[DataFrame], object],
    checkpoint: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> None:
    """Call `update` on each micro-batch not yet committed to `checkpoint`."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        update(batch)
        log.info("took in batch %d in %.1f s", batch_id, time.monotonic() - start_time)

    await_queries(
        start(
            stream.writeStream.outputMode(output_mode).foreachBatch(process_batch),
            checkpoint,
            interval,
        )
    )
