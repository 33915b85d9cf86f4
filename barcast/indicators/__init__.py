"""Technical indicators over bars.

`add_indicators` appends indicator columns to a DataFrame of bars. Indicators with a fixed lookback
are window expressions (`windowed`). Those that depend on their own previous value (`recursive`,
`hilbert`) share one Arrow pass over the same sorted partitions (`scan`), so any selection of
indicators costs a single shuffle by symbol. VWAP needs intraday bars and lives in `operators.vwap`.
"""

from barcast.indicators.compute import add_indicators
from barcast.indicators.settings import Settings

__all__ = ["Settings", "add_indicators"]
