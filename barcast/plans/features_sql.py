"""DuckDB reference SQL for the queries in `features`."""

from barcast.columns import (
    PRICE_FEATURES,
    TRENDING_INDICATORS,
    indicator_columns,
    wide_columns,
)
from barcast.plans.bars_sql import ADJUSTED_CLOSES, WEEKLY_BARS, vwap_at_week_end
from barcast.plans.indicators_sql import (
    ALL_DEFINITIONS,
    TRENDING_DEFINITIONS,
    USABLE_BARS,
    build_indicator_query,
)

PACKED_VALUES = f"""
    {", ".join(PRICE_FEATURES)}, [{", ".join(indicator_columns())}]::DOUBLE[] AS indicators, adjusted_close"""
TRENDING_COLUMNS = ", ".join(wide_columns(TRENDING_INDICATORS))

_BARS_FROM_TRADES = (
    f"FROM ({WEEKLY_BARS}) JOIN ({ADJUSTED_CLOSES}) USING (symbol, ts, close)"
)


def _wide(bars_sql: str, definitions: tuple[str, ...]) -> str:
    return f"({build_indicator_query(*definitions, bars=bars_sql, keep='*')}) JOIN ({vwap_at_week_end(bars_sql)}) USING (symbol, ts)"


WIDE_FROM_PRICES = (
    f"SELECT {', '.join(wide_columns())} FROM {_wide(USABLE_BARS, ALL_DEFINITIONS)}"
)
WIDE_FROM_TRADES = f"SELECT {', '.join(wide_columns())} FROM {_wide(_BARS_FROM_TRADES, ALL_DEFINITIONS)}"

FEATURE_TABLE = f"SELECT symbol, ts, {PACKED_VALUES} FROM ({WIDE_FROM_PRICES})"
TRENDING_FEATURES = (
    f"SELECT {TRENDING_COLUMNS} FROM {_wide(USABLE_BARS, TRENDING_DEFINITIONS)}"
)
FEATURES_FROM_TRADES = f"SELECT symbol, ts, {PACKED_VALUES} FROM ({WIDE_FROM_TRADES})"
