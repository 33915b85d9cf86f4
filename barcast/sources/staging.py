"""Staged commits for safely overwriting partitions with data derived from those same partitions."""

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

from barcast.sources import files


class Staging:
    """A hidden staging directory inside a table that holds new rows until they are published.

    Partition overwrites are not atomic: an interruption can leave a partition incomplete or missing.
    New rows are therefore staged here, marked as pending, and only then copied to the table. If the
    copy is interrupted, the next writer retries it before reading any data.
    """

    def __init__(
        self, spark: SparkSession, table_path: str, publish: Callable[[Any], None]
    ):
        self.path = f"{table_path}/_staging/rows"
        self._spark = spark
        self._marker = f"{table_path}/_staging/pending"
        self._publish = publish

    def commit(self, metadata: Any = None) -> None:
        """Publish the data staged at `path`. `metadata` is passed to `publish`, either now or during recovery."""
        files.write_marker(self._spark, self._marker, json.dumps(metadata))
        self.recover()

    def recover(self) -> None:
        """Complete the pending commit, if any."""
        pending = files.read_marker(self._spark, self._marker)
        if pending:
            self._publish(json.loads(pending))
            files.write_marker(self._spark, self._marker, "")
