"""Compute recurrences over each symbol's bars, which window functions cannot express.

Spark shuffles and sorts the bars, then each task processes its partition in chunks. The symbol histories
in a chunk are reshaped into *panels*, 2D arrays with a row per bar and a column per symbol, so each NumPy
step is vectorized across symbols and Python never loops over table rows. A task holds one chunk
plus at most one symbol's history in memory, and a history has one row per date.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from barcast.columns import KEYS
from barcast.indicators.settings import Settings
from barcast.indicators.terms import BAR_NO

# With all indicators selected, each row uses about 2 kB across inputs, panels and results.
CHUNK_ROWS = 25_000

Panel = np.ndarray


class Recurrence(NamedTuple):
    """A computation whose output columns depend on their own previous values.

    `advance` receives the settings and, as keyword arguments, a panel for each SQL expression in `inputs`.
    It returns a panel for each column in `outputs`, with NaN representing null.
    """

    advance: Callable[..., Iterable[Panel]]
    outputs: tuple[str, ...]
    inputs: Mapping[str, str]


def compute_recurrences(
    bars: DataFrame,
    columns: Sequence[str],
    recurrences: Sequence[Recurrence],
    settings: Settings,
) -> DataFrame:
    """Return `columns`, passing through those in the numbered `bars` and computing the rest from `recurrences`."""
    inputs = {
        name: sql
        for recurrence in recurrences
        for name, sql in recurrence.inputs.items()
    }
    passthrough = {field.name: field for field in bars.schema if field.name in columns}
    outputs = [name for name in columns if name not in passthrough]

    def process_chunk(chunk: pa.Table) -> list[pa.RecordBatch]:
        input_arrays = {name: chunk[f"_input_{name}"].to_numpy() for name in inputs}
        results = {name: np.empty(chunk.num_rows) for name in outputs}
        for indices, valid_mask in _build_panel_indices(
            chunk[BAR_NO].to_numpy(), 2 * CHUNK_ROWS
        ):
            panels, target_rows = {
                name: values[indices] for name, values in input_arrays.items()
            }, indices[valid_mask]
            for advance, output_names, input_names in recurrences:
                for name, panel in zip(
                    output_names,
                    advance(settings, **{key: panels[key] for key in input_names}),
                ):
                    if name in results:
                        results[name][target_rows] = panel[valid_mask]
        computed = {
            name: pa.array(values, mask=np.isnan(values))
            for name, values in results.items()
        }
        return pa.table(
            {
                name: computed[name] if name in computed else chunk[name]
                for name in columns
            }
        ).to_batches()

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return chain.from_iterable(
            map(process_chunk, _rebatch_by_symbol(batches, CHUNK_ROWS))
        )

    input_df = bars.selectExpr(
        *(f"`{name}`" for name in passthrough),
        BAR_NO,
        *(f"double({sql}) AS _input_{name}" for name, sql in inputs.items()),
    )
    output_fields = [
        passthrough.get(name, StructField(name, DoubleType())) for name in columns
    ]
    # The window that numbers the bars has already partitioned and sorted them, so this adds no extra sort.
    return input_df.sortWithinPartitions(*KEYS).mapInArrow(
        process_partition, StructType(output_fields)
    )


def _rebatch_by_symbol(
    batches: Iterable[pa.RecordBatch], chunk_rows: int
) -> Iterator[pa.Table]:
    """Regroup sorted batches into chunks of about `chunk_rows` rows without splitting a symbol across chunks."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        starts = np.flatnonzero(batch[BAR_NO].to_numpy() == 1)
        offset = 0
        while len(starts := starts[starts >= offset + chunk_rows - buffered_rows]):
            yield pa.Table.from_batches(
                [*buffer, batch.slice(offset, starts[0] - offset)]
            )
            buffer, buffered_rows, offset = [], 0, starts[0]
        buffer.append(batch.slice(offset))
        buffered_rows += batch.num_rows - offset
    if buffered_rows:
        yield pa.Table.from_batches(buffer)


def _build_panel_indices(
    bar_no: np.ndarray, max_cells: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and validity mask for each panel. Shorter histories are padded with their last bar.

    Histories are grouped by similar length, so one long history does not force padding on many short ones.
    """
    starts = np.flatnonzero(bar_no == 1)
    lengths = np.diff(starts, append=len(bar_no))
    remaining = np.argsort(-lengths, kind="stable")
    while len(remaining):
        max_length = lengths[remaining[0]]
        selected, remaining = np.split(remaining, [max(1, max_cells // max_length)])
        offsets = np.arange(max_length)[:, None]
        yield starts[selected] + np.minimum(
            offsets, lengths[selected] - 1
        ), offsets < lengths[selected]
