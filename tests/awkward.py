"""Generate an edge-case dataset that still satisfies the tables' data contracts.

It covers symbols with delimiters, quotes and line breaks; weeks starting on any day; prices that are constant, zero
or tied for months; missing values; duplicate keys; and heavy skew, with a third of all rows duplicating a single row.
"""

import shutil
from pathlib import Path

import duckdb

from barcast.sources.tables import SCHEMAS, table_path

SYMBOLS = [
    "",
    "A\nB\rC\x1f",
    " a,b ",
    'say "x"',
    "%0A\r\n%25",
    "_under",
    ".dot",
    "#hash",
    "a/b\\c",
    "100%+x=y",
    "株式:*?[1]",
    "007",
    "NULL",
]

# Synthetic provider response bodies, deliberately malformed.
_STOCK_HEADER = "timestamp,volume,open,high,low,close,dividend amount,adjusted close"
_RESPONSE_BODIES = [
    (
        "stock",
        f"{_STOCK_HEADER}\r\n2025-02-03,999999999999999999,1,2,0.5,-1.5,,1\n\n2025-02-03,1,9,9,9,9,9,9\r",
    ),
    (
        "stock",
        f"{_STOCK_HEADER}\n2025-02-10,1.0,1,1,1,1,1,1\n2025-02-03,,,,,,,\n2025-02-03,7,1,2,1,2,0,2\n,,,,,,,",
    ),
    ("SMA", "time,SMA\r"),
    (
        "SMA",
        "time,SMA\n2025-02-30,1\n2025-2-03,1\n2025-02-03, 1\n2025-02-03,1e3\n2025-02-03,.5\n2025-02-03,-0.50",
    ),
    ("EMA", "time,EMA"),
    ("WMA", "WMA,time\n1,2025-02-03"),
    (
        "T3",
        "time,T3\n2025-02-03,1234567890123456789\n2025-02-03,٣\n2025-02-03 00:00,1\n2025-02-03,1,\r\r\n",
    ),
    ("MOM", "time,MOM\n2025-02-03,NaN\n2024-02-29,5\n2023-02-29,5\ntime,MOM\n"),
    ("MAMA", "time,MAMA,MAMA\n2025-02-03,1,2"),
    (
        "MACD",
        "time,MACD_Hist,MACD,MACD_Signal\n2025-02-03,3,,2\n2025-02-03,9,9,9\n2025-01-27,3,1",
    ),
    (
        "VWAP",
        "time,VWAP\n2025-02-10 00:00,9\n2025-02-09 24:00,8\n2025-02-09 23:45,\n2025-02-09 23:31,7\n2025-02-09,6",
    ),
    ("RSI", "time,RSI\n2025-02-03,50"),
    ("sma", "\ntime,SMA\n2025-02-03,1"),
]

_RECORD_ID_COLUMNS = {
    name: schema.split()[0] for name, schema in SCHEMAS.items() if "symbol" in schema
}


def _corrupt_column_sql(
    id_column: str, column: str, modulus: int, value: str = "NULL"
) -> str:
    return f"if(hash({id_column}::VARCHAR || '{column}') % {modulus} = 0, {value}, {column}) AS {column}"


_CORRUPTION_RULES = {
    "ticks": [("ts", 40, "ts + INTERVAL 3 DAY"), ("price", 30), ("size", 4, "0")],
    "weekly_bars": [
        ("ts", 25, "ts + 3"),
        ("open", 60),
        ("volume", 60),
        ("adjusted_close", 20),
        ("high", 40, "0"),
    ],
    "corporate_actions": [
        ("ex_date", 15),
        ("amount", 9, "amount * 1000"),
        ("kind", 4, "'split'"),
    ],
    "indicator_points": [
        ("ts", 30, "ts + INTERVAL 1 MICROSECOND"),
        ("value_1", 15),
        ("value_3", 9, "1"),
    ],
    "responses": [("status", 30), ("body", 30), ("attempt", 25, "11")],
    "feature_rows": [
        ("ts", 40),
        ("t3", 30, "'NaN'"),
        ("adjusted_close", 30, "'NaN'"),
        ("bop", 1, "0.1"),
    ],
    "forecasts": [("prediction", 15, "'NaN'"), ("model", 30, "'Other model'")],
}

_EXTRA_ROWS = {
    "weekly_bars": """
        SELECT -(1000 * shape + n) AS bar_id, 'shape ' || shape AS symbol, DATE '2020-01-06' + 7 * n::INT AS ts,
            [12.3, 0, 10 + n % 2, if(n BETWEEN 40 AND 90, 7.1, 7 + n % 7 / 10)][shape]::DOUBLE AS open,
            open AS high, open AS low, open AS close, open AS adjusted_close, n % 3 * 100 AS volume,
            0 AS dividend_amount, TIMESTAMPTZ '2024-01-01 00:00Z' AS fetched_at
        FROM (SELECT unnest([1, 2, 3, 4]) AS shape, n FROM range(130) weeks(n))""",
    "responses": """
        SELECT 20000000000 + n AS response_id, '' AS symbol, answer[1] AS series, DATE '2025-02-03' AS refresh_week,
            1 AS attempt, TIMESTAMPTZ '2025-02-08 00:00Z' AS fetched_at, 200 AS status, answer[2] AS body
        FROM (SELECT unnest($bodies) AS answer, generate_subscripts($bodies, 1) AS n)""",
}


def write_edge_case_tables(source_dir: str, target_dir: Path) -> None:
    """Derive edge-case tables from the data in `source_dir` and write them to `target_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(source_dir, name)).create_view(name)
        connection.execute(
            """
            CREATE TABLE renamed AS
            SELECT symbol, $symbols[row_number() OVER (PARTITION BY side ORDER BY rank, symbol)] AS new_symbol
            FROM (
                SELECT symbol, side, min(rank) AS rank FROM (
                    SELECT symbol, 1 AS side, 1 AS rank FROM responses UNION SELECT symbol, 1, 2 FROM weekly_bars
                    UNION SELECT symbol, 2, 1 FROM feature_rows)
                GROUP BY ALL)""",
            {"symbols": SYMBOLS},
        )
        for name in SCHEMAS:
            if name in _RECORD_ID_COLUMNS:
                _write_dirty_table(connection, name, table_path(str(target_dir), name))
            else:
                shutil.copyfile(
                    table_path(source_dir, name), table_path(str(target_dir), name)
                )


def _write_dirty_table(
    connection: duckdb.DuckDBPyConnection, name: str, path: str
) -> None:
    id_column = _RECORD_ID_COLUMNS[name]
    corruption_sql = ", ".join(
        _corrupt_column_sql(id_column, *rule) for rule in _CORRUPTION_RULES[name]
    )
    extra_rows_sql = (
        f"UNION ALL BY NAME ({_EXTRA_ROWS[name]})" if name in _EXTRA_ROWS else ""
    )
    query = f"""
        WITH delivered AS (
            FROM {name} UNION ALL
            SELECT * REPLACE ({id_column} + 1000000000 AS {id_column}) FROM {name} WHERE hash({id_column}) % 20 = 0),
        dirty AS (
            SELECT delivered.* REPLACE (coalesce(new_symbol, symbol) AS symbol, {corruption_sql})
            FROM delivered LEFT JOIN renamed USING (symbol) {extra_rows_sql})
        SELECT * EXCLUDE (copy_no) FROM (
            SELECT *, unnest(range(if({id_column} = (SELECT quantile_disc({id_column}, 0.5) FROM dirty),
                (SELECT count(*) // 2 FROM dirty), 1))) AS copy_no
            FROM dirty)
        ORDER BY hash({id_column}, copy_no)"""
    connection.sql(
        query, params={"bodies": _RESPONSE_BODIES} if name == "responses" else None
    ).write_parquet(path)
