"""Test data builders and DataFrame assertion helpers."""

from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, timedelta

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barcast.columns import FEATURES, TARGET
from barcast.sources.tables import SCHEMAS, table_path

FIRST_MONDAY = date(2024, 1, 1)
PRICE_HEADER = "timestamp,open,high,low,close,adjusted close,volume,dividend amount"


def week(offset: int) -> date:
    """Return the Monday `offset` weeks after 2024-01-01."""
    return FIRST_MONDAY + timedelta(weeks=offset)


def at(timestamp: str) -> datetime:
    """Parse an ISO timestamp as a UTC datetime."""
    return datetime.fromisoformat(timestamp).replace(tzinfo=UTC)


def table(
    spark: SparkSession, schema: str, rows: Sequence[Mapping | Sequence]
) -> DataFrame:
    """Build a DataFrame from tuples or dicts, given a DDL schema or input table name. Omitted columns are null."""
    struct = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    ).coalesce(2)


def make_bar(
    bar_id: int, symbol: str, week_no: int, price: float = 10.0, **overrides
) -> dict:
    """Build a `weekly_bars` row with OHLC values at fixed offsets from `price`."""
    prices = {
        "open": price,
        "high": price + 2,
        "low": price - 1,
        "close": price + 1,
        "adjusted_close": price,
    }
    defaults = {"volume": 100, "dividend_amount": 0.0, "fetched_at": at("2025-01-01")}
    return {
        "bar_id": bar_id,
        "symbol": symbol,
        "ts": week(week_no),
        **prices,
        **defaults,
        **overrides,
    }


def make_feature_row(
    row_id: int, symbol: str, week_no: int | None, price: float = 10.0, **overrides
) -> dict:
    """Build a complete `feature_rows` row. The target and all features except volume default to `price`."""
    keys = {
        "row_id": row_id,
        "symbol": symbol,
        "ts": None if week_no is None else week(week_no),
    }
    return {
        **keys,
        **dict.fromkeys((*FEATURES, TARGET), price),
        "volume": 100,
        **overrides,
    }


def make_response(
    response_id: int,
    symbol: str,
    series: str,
    *lines: str,
    status: int | None = 200,
    attempt: int = 1,
) -> dict:
    """Build a `responses` row with a synthetic CSV body: a valid header followed by `lines`."""
    header = PRICE_HEADER if series == "stock" else f"time,{series}"
    request = {
        "symbol": symbol,
        "series": series,
        "refresh_week": week(0),
        "attempt": attempt,
    }
    response = {
        "fetched_at": at("2025-01-01"),
        "status": status,
        "body": "\n".join([header, *lines]),
    }
    return {"response_id": response_id, **request, **response}


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as sorted tuples, with nulls last and timestamps in UTC."""
    records = (df.select(*columns) if columns else df).toArrow().to_pylist()
    return sorted(
        (tuple(row.values()) for row in records),
        key=lambda row: [(v is None, v) for v in row],
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return pa.table(connection.sql(sql))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the reference query's result is non-empty and matches `df`."""
    expected = run_sql(sql, data_dir)
    assert expected.num_rows
    assert_same_table(df.toArrow(), expected)


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that both DataFrames contain the same rows, comparing only the columns of `actual`."""
    assert_same_table(actual.toArrow(), expected.select(actual.columns).toArrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding error."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col, expected_col = (
            actual[name].combine_chunks(),
            expected[name].combine_chunks(),
        )
        if pa.types.is_list(actual_col.type):
            assert actual_col.value_lengths() == expected_col.value_lengths(), name
            actual_col, expected_col = actual_col.flatten(), expected_col.flatten()
        if pa.types.is_floating(actual_col.type):
            arrays = [
                column.to_numpy(zero_copy_only=False)
                for column in (actual_col, expected_col)
            ]
            np.testing.assert_allclose(*arrays, rtol=1e-9, atol=1e-7, err_msg=name)
            actual_col, expected_col = actual_col.is_null(), expected_col.is_null()
        assert actual_col.equals(
            expected_col
        ), f"{name}: {actual_col.diff(expected_col)[:500]}"


def _normalize_table(arrow_table: pa.Table) -> pa.Table:
    """Cast to canonical Arrow types and sort by the non-float, non-list columns, which are compared exactly."""

    def normalize_type(dtype: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(dtype):
            return pa.timestamp("us")
        return pa.list_(dtype.value_type) if pa.types.is_list(dtype) else dtype

    arrow_table = arrow_table.cast(
        pa.schema(
            [(field.name, normalize_type(field.type)) for field in arrow_table.schema]
        )
    )
    sort_keys = [
        f.name
        for f in arrow_table.schema
        if not (pa.types.is_floating(f.type) or pa.types.is_list(f.type))
    ]
    return arrow_table.sort_by([(name, "ascending") for name in sort_keys])
