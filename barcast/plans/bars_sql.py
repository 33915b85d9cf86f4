"""DuckDB reference SQL for the queries in `bars`."""

TRADES = """
    SELECT DISTINCT tick_id, symbol, make_timestamp(epoch_us(ts)) AS traded_at, price, size,
        make_timestamp(epoch_us(received_at)) AS received_at
    FROM ticks WHERE symbol IS NOT NULL AND ts IS NOT NULL AND price > 0 AND size >= 0"""

BAR_AGGREGATES = """
    first(price ORDER BY traded_at, tick_id) AS open, max(price) AS high, min(price) AS low,
    last(price ORDER BY traded_at, tick_id) AS close, sum(size)::BIGINT AS volume, count(*) AS tick_count"""

WEEKLY_BARS = f"""
    SELECT symbol, date_trunc('week', traded_at)::DATE AS ts, {BAR_AGGREGATES} FROM ({TRADES}) GROUP BY ALL"""

INTRADAY_BARS = f"""
    SELECT symbol, time_bucket(INTERVAL 15 MINUTE, traded_at) AS ts, {BAR_AGGREGATES}
    FROM ({TRADES}) GROUP BY ALL"""

ADJUSTED_CLOSES = f"""
    WITH closes AS (SELECT symbol, ts, close FROM ({WEEKLY_BARS})),
    actions AS (
        SELECT DISTINCT action_id, symbol, date_trunc('week', ex_date)::DATE AS week, kind, amount
        FROM corporate_actions WHERE ex_date IS NOT NULL AND amount > 0),
    placed AS (
        SELECT a.*, (SELECT min(ts) FROM closes c WHERE c.symbol = a.symbol AND c.ts >= a.week) AS ts
        FROM actions a WHERE week >= (SELECT min(ts) FROM closes c WHERE c.symbol = a.symbol)),
    totals AS (
        SELECT symbol, ts, close,
            coalesce(sum(amount) FILTER (kind = 'dividend'), 0) AS dividend_amount,
            coalesce(product(amount) FILTER (kind = 'split'), 1) AS split_ratio
        FROM closes LEFT JOIN placed USING (symbol, ts) GROUP BY ALL),
    factors AS (
        SELECT *,
            (1 - dividend_amount / lag(close) OVER (PARTITION BY symbol ORDER BY ts)) / split_ratio AS factor
        FROM totals)
    SELECT * EXCLUDE (factor),
        close * coalesce(product(if(factor > 0, factor, 1)) OVER later, 1) AS adjusted_close
    FROM factors
    WINDOW later AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)"""

RUNNING_VWAP = f"""
    SELECT symbol, ts, (sum(volume) OVER today)::BIGINT AS day_volume,
        sum((high + low + close) / 3 * volume) OVER today / nullif(sum(volume) OVER today, 0) AS vwap
    FROM ({INTRADAY_BARS}) WINDOW today AS (PARTITION BY symbol, ts::DATE ORDER BY ts)"""


def vwap_at_week_end(weeks_sql: str) -> str:
    """Build a query for the last running VWAP before the end of each week in `weeks_sql`."""
    return f"""
        SELECT w.symbol, w.ts, v.ts AS vwap_ts, v.vwap
        FROM (SELECT DISTINCT symbol, ts, (ts + 7)::TIMESTAMP AS week_end FROM ({weeks_sql})) w
        ASOF LEFT JOIN (FROM ({RUNNING_VWAP}) WHERE vwap IS NOT NULL) v
            ON w.symbol = v.symbol AND w.week_end > v.ts"""


WEEKLY_VWAP = vwap_at_week_end("FROM weekly_bars")

MOVING_AVERAGE_ERROR = f"""
    WITH weeks AS (
        SELECT symbol, ts, row_number() OVER history AS bar_no,
            avg(open) OVER (history ROWS 9 PRECEDING) - lead(close) OVER history AS miss
        FROM ({WEEKLY_BARS}) WINDOW history AS (PARTITION BY symbol ORDER BY ts)),
    sides AS (
        SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts)
            > count(*) OVER (PARTITION BY symbol) * 4 // 5 AS is_test
        FROM weeks WHERE bar_no >= 10 AND miss IS NOT NULL)
    SELECT symbol, count(*) FILTER (NOT is_test) AS train_rows, count(*) FILTER (is_test) AS test_rows,
        avg(miss * miss) FILTER (is_test) AS mse, sqrt(mse) AS rmse
    FROM sides GROUP BY symbol"""
