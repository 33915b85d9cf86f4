"""Convert numeric data between Spark's Arrow batches and NumPy arrays."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

VECTOR_SCHEMA = "vector array<double>"

# Maximum number of vectors received by any one task or by the driver.
FAN_IN = 32


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix, mapping nulls to NaN."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def vector_row(vector: np.ndarray) -> pa.RecordBatch:
    """Wrap a vector in a single-row record batch with schema `VECTOR_SCHEMA`."""
    return pa.record_batch(
        {"vector": pa.ListArray.from_arrays([0, len(vector)], vector.astype(float))}
    )


def tree_sum_vectors(vectors_df: DataFrame, num_partitions: int) -> np.ndarray:
    """Sum one `VECTOR_SCHEMA` row per partition using tree aggregation, with one shuffle per level."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_sums = [to_matrix(batch["vector"]).sum(axis=0) for batch in batches]
        if batch_sums:
            yield vector_row(sum(batch_sums))

    while num_partitions > FAN_IN:
        num_partitions = math.ceil(num_partitions / FAN_IN)
        vectors_df = vectors_df.repartition(num_partitions).mapInArrow(
            sum_partition, VECTOR_SCHEMA
        )
    return to_matrix(vectors_df.toArrow()["vector"]).sum(axis=0)
