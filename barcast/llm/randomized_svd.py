"""Randomized truncated SVD of a sparse matrix whose rows stay on the executors (Halko, Martinsson and Tropp, 2011)."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barcast.models.arrays import VECTOR_SCHEMA, tree_sum_vectors, to_matrix, vector_row
from barcast.sources.scratch import cached

# All rows must have the same number of entries. Entries with the same column index are summed.
SPARSE_ROW_SCHEMA = "columns array<int>, values array<float>"
_OVERSAMPLING = 8
_ROWS_PER_BATCH = 256


def randomized_svd(
    matrix_df: DataFrame,
    width: int,
    rank: int,
    num_partitions: int = 4,
    power_steps: int = 0,
    seed: int = 0,
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `rank` leading singular values and the corresponding right singular vectors as columns.

    `matrix_df` must match `SPARSE_ROW_SCHEMA` and have at least one row. Each pass broadcasts a thin basis and sums
    the per-partition products.
    """

    def sum_products(
        basis: np.ndarray, height: int, accumulate: Callable
    ) -> np.ndarray:
        broadcast_basis = matrix_df.sparkSession.sparkContext.broadcast(
            basis.astype(np.float32)
        )

        def multiply_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            result = np.zeros((height, broadcast_basis.value.shape[1]))
            for batch in batches:
                for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
                    columns, values = map(
                        to_matrix, batch.slice(start, _ROWS_PER_BATCH).columns
                    )
                    accumulate(
                        result,
                        columns,
                        values,
                        np.einsum(
                            "re,rek->rk",
                            values,
                            broadcast_basis.value[columns],
                            dtype=float,
                        ),
                    )
            yield vector_row(result.ravel())

        try:
            return tree_sum_vectors(
                partitioned_df.mapInArrow(multiply_partition, VECTOR_SCHEMA),
                num_partitions,
            ).reshape(height, -1)
        finally:
            broadcast_basis.destroy()

    basis = np.random.default_rng(seed).standard_normal(
        (width, min(rank + _OVERSAMPLING, width))
    )
    with cached(
        matrix_df.select("columns", "values").repartition(num_partitions)
    ) as partitioned_df:
        for _ in range(power_steps + 1):
            basis = np.linalg.qr(sum_products(basis, width, _add_transposed_product)).Q
        eigenvalues, eigenvectors = np.linalg.eigh(
            sum_products(basis, basis.shape[1], _add_gram_matrix)
        )
    return (
        np.sqrt(eigenvalues[::-1][:rank].clip(0)),
        basis @ eigenvectors[:, ::-1][:, :rank],
    )


def _add_transposed_product(
    result: np.ndarray, columns: np.ndarray, values: np.ndarray, images: np.ndarray
) -> None:
    unique_columns, inverse_indices = np.unique(columns, return_inverse=True)
    transposed = np.zeros((len(unique_columns), len(columns)))
    np.add.at(
        transposed,
        (inverse_indices.reshape(columns.shape), np.arange(len(columns))[:, None]),
        values,
    )
    result[unique_columns] += transposed @ images


def _add_gram_matrix(
    result: np.ndarray, _columns: np.ndarray, _values: np.ndarray, images: np.ndarray
) -> None:
    result += images.T @ images
