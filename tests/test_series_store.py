"""Test refreshing the series store."""

import pytest

from barcast.jobs.refresh import create_store, refresh_store
from tests.awkward import SYMBOLS
from tests.support import at, make_bar, make_response, table, values

RESPONSES = [
    make_response(
        1, "A", "stock", "2024-01-08,20,1,1,1,1,1,0", "2024-01-08,21,1,1,1,1,1,0"
    ),
    make_response(2, "A", "SMA", "2024-01-08,5"),
    make_response(3, "A", "EMA", "2024-01-08,6", status=500),
    make_response(4, "A", "WMA"),
    make_response(5, "B", "stock", status=None),
    make_response(6, "B", "SMA", "2024-01-08,7"),
    make_response(7, "A", "unknown", "2024-01-08,8"),
]
EXPECTED_AFTER_REFRESH = [
    ("A", "ema", 1.0, False),
    ("A", "open", 20.0, True),
    ("A", "sma", 5.0, True),
    ("B", "open", 10.0, False),
    ("B", "sma", 1.0, False),
]


@pytest.fixture
def store(spark, catalog, tmp_path):
    series_keys = [("A", "SMA"), ("A", "EMA"), ("A", "WMA"), ("B", "SMA")]
    points_df = table(
        spark,
        "indicator_points",
        [(n, *key, at("2024-01-01"), 1.0) for n, key in enumerate(series_keys)],
    )
    bars_df = table(spark, "weekly_bars", [make_bar(1, "A", 0), make_bar(2, "B", 0)])
    return create_store(bars_df, points_df, catalog, str(tmp_path), shards=1)


def test_shard_is_written_in_parallel_and_refresh_preserves_edge_case_symbols(
    spark, catalog, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", 100)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    bars_df = table(
        session,
        "weekly_bars",
        [make_bar(n, symbol, n) for n, symbol in enumerate(SYMBOLS * 5)],
    )
    store = create_store(
        bars_df,
        table(session, "indicator_points", []),
        catalog,
        str(tmp_path),
        shards=2,
    )
    assert len(list(tmp_path.glob("series=stock/shard=0/*.csv"))) > 1
    refresh_store(table(session, "responses", RESPONSES[:1]), catalog, str(tmp_path))
    assert values(
        store.read().prices.filter("NOT refreshed"), "symbol", "ts"
    ) == values(bars_df, "symbol", "ts")
