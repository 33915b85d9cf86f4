"""Test serialization of the histograms that boosting exchanges between tasks."""

import numpy as np
import pytest

from barcast.models import boosting
from barcast.models.growing import BINS, GrowingTrees


@pytest.mark.parametrize(
    ("residual", "cell_bytes"), [(-0.25, 2), (16.0, 3), (2.0**28, 9)]
)
def test_histogram_cells_pack_losslessly_at_minimum_byte_width(residual, cell_bytes):
    block = np.arange(BINS, dtype=np.uint8)[:, None], np.full(BINS, residual)
    (packed,) = boosting._compute_histograms(
        [block, block], GrowingTrees([0.0]), boosting._FixedPointGrid(0.25)
    )
    assert len(packed["rows"] + packed["totals"]) == cell_bytes * BINS
    assert set(boosting._unpack_to_floats(packed["rows"], BINS)) == {2}
    assert set(boosting._unpack_to_floats(packed["totals"], BINS) * 0.25) == {
        2 * residual
    }
