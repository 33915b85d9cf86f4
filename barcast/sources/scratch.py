"""Checkpointing and caching helpers for reusing intermediate results."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """The path of a new folder under `spark.checkpoint.dir`."""
    return f"{_get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Compute rows once into `spark.checkpoint.dir`, where they outlive any executor."""
    _get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a `with` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. It must be configured, except in local mode, which can use a temp dir."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="barcast-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")
