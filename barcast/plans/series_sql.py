"""DuckDB SQL equivalents of the `series` operators."""

from barcast.columns import indicator_columns
from barcast.plans.features_sql import PACKED_VALUES, TRENDING_COLUMNS
from barcast.plans.indicators_sql import CURRENT_PRICES
from barcast.plans.responses_sql import LATEST_PRICES, LATEST_VALUES
from barcast.plans.scoring_sql import MODEL_PIVOT_COLUMNS, all_predictions

POINT_VALUES = """
    SELECT symbol, series, make_timestamp(epoch_us(ts)) AS ts, column_name,
        [value_1, value_2, value_3][field_pos] AS value
    FROM (
        FROM indicator_points
        QUALIFY row_number() OVER (PARTITION BY symbol, series, ts ORDER BY point_id DESC) = 1)
    JOIN series_fields USING (series) WHERE series != 'stock'"""

_INDICATOR_PIVOT_COLUMNS = ", ".join(
    f"max(value) FILTER (column_name = '{name}') AS {name}"
    for name in indicator_columns()
)


def join_indicators_by_date(
    prices_sql: str = CURRENT_PRICES, values_sql: str = POINT_VALUES
) -> str:
    """Build a query that pivots the long-format indicators in `values_sql` and joins them to `prices_sql` by date."""
    return f"""
        WITH points AS ({values_sql})
        SELECT p.*, weekly.* EXCLUDE (symbol, ts, vwap), v.value AS vwap
        FROM ({prices_sql}) p
        LEFT JOIN (SELECT symbol, ts, {_INDICATOR_PIVOT_COLUMNS} FROM points GROUP BY ALL) weekly
            ON weekly.symbol = p.symbol AND weekly.ts = p.ts::TIMESTAMP
        ASOF LEFT JOIN (FROM points WHERE series = 'VWAP' AND value IS NOT NULL) v
            ON v.symbol = p.symbol AND (p.ts + 7)::TIMESTAMP > v.ts"""


STORED_TRENDING_TABLE = f"SELECT {TRENDING_COLUMNS} FROM ({join_indicators_by_date()})"

FRESH_WIDE_TABLE = f"SELECT symbol, ts, {PACKED_VALUES} FROM ({join_indicators_by_date(LATEST_PRICES, LATEST_VALUES)})"

COMBINED_BY_POSITION = f"""
    WITH prices AS (
        SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) AS pos FROM ({CURRENT_PRICES})),
    points AS (
        SELECT symbol, pos, {_INDICATOR_PIVOT_COLUMNS},
            list(DISTINCT struct_pack(series, stamp := ts::DATE)) FILTER (series != 'VWAP') AS stamps
        FROM (
            SELECT *, dense_rank() OVER (PARTITION BY symbol, series ORDER BY ts DESC) AS pos
            FROM ({POINT_VALUES}))
        GROUP BY ALL)
    SELECT symbol, pos::INT AS pos,
        if(ts IS NULL, NULL, coalesce(len(list_filter(stamps, lambda s: s.stamp != ts)), 0))::INT AS misaligned,
        ts, {PACKED_VALUES}
    FROM prices FULL JOIN points USING (symbol, pos)"""

UNKEYED_COMBINE_SIZE = f"""
    SELECT symbol, series, len(weeks) AS price_rows, len(stamps) AS points, price_rows * points AS pairs,
        len(list_intersect(weeks, stamps)) AS same_week
    FROM (SELECT symbol, series, list(DISTINCT ts) AS stamps FROM ({POINT_VALUES}) GROUP BY ALL)
    JOIN (SELECT symbol, list(DISTINCT ts::TIMESTAMP) AS weeks FROM weekly_bars GROUP BY ALL) USING (symbol)"""

STORED_SERIES_SCORES = f"""
    WITH wide AS MATERIALIZED (SELECT *, bar_id AS row_id FROM ({join_indicators_by_date()}))
    SELECT symbol, ts, adjusted_close, {MODEL_PIVOT_COLUMNS}
    FROM wide JOIN ({all_predictions("FROM wide")}) USING (row_id) GROUP BY ALL"""

STALENESS = """
    WITH expected AS (
        SELECT symbol, unnest((SELECT list(DISTINCT series) FROM series_fields WHERE series != 'stock')) AS series
        FROM (SELECT DISTINCT symbol FROM indicator_points)),
    held AS (
        SELECT symbol, series, count(DISTINCT ts) AS points, make_timestamp(epoch_us(max(ts)))::DATE AS newest_point
        FROM indicator_points GROUP BY ALL)
    SELECT symbol, series, coalesce(points, 0) AS point_count, newest_point, newest_bar,
        if(newest_bar < newest_point, 0, newest_bar - newest_point)::INT AS days_behind,
        CASE WHEN point_count = 0 THEN 'missing' WHEN newest_bar IS NULL THEN 'no_prices'
            WHEN days_behind > 0 THEN 'stale' ELSE 'fresh' END AS state
    FROM expected LEFT JOIN held USING (symbol, series)
    LEFT JOIN (SELECT symbol, max(ts) AS newest_bar FROM weekly_bars GROUP BY symbol) USING (symbol)"""
