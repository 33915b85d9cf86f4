"""Test combining and validating stored series against manually verified rows."""

import pytest

from barcast.operators.refresh import compute_staleness
from tests.support import at, make_bar, table, values

BARS = [
    make_bar(1, "A", 0),
    make_bar(2, "A", 1),
    make_bar(3, "A", 2),
    make_bar(4, "prices only", 0),
]
INDICATOR_POINTS = [
    (1, "A", "SMA", at("2024-01-01"), 1.0),
    (2, "A", "SMA", at("2024-01-08"), 9.0),
    (3, "A", "SMA", at("2024-01-08"), 2.0),
    (4, "A", "MAMA", at("2024-01-15 00:00:01"), 3.0, 4.0),
    (5, "A", "VWAP", at("2024-01-08 00:00"), 5.0),
    (6, "A", "VWAP", at("2024-01-14 23:45"), 6.0),
    (7, "A", "VWAP", at("2024-01-16 10:00"), None),
    (8, "A", "RSI", at("2024-01-01"), 7.0),
    (9, "points only", "SMA", at("2024-01-01"), 8.0),
]


@pytest.fixture
def three(catalog):
    return catalog.only(["SMA", "MAMA", "VWAP"])


def test_staleness_covers_every_series_for_symbols_with_points(spark, three):
    staleness_df = compute_staleness(
        table(spark, "indicator_points", INDICATOR_POINTS),
        table(spark, "weekly_bars", BARS),
        three,
    )
    assert values(
        staleness_df, "symbol", "series", "point_count", "days_behind", "state"
    ) == [
        ("A", "MAMA", 1, 0, "fresh"),
        ("A", "SMA", 2, 7, "stale"),
        ("A", "VWAP", 3, 0, "fresh"),
        ("points only", "MAMA", 0, None, "missing"),
        ("points only", "SMA", 1, None, "no_prices"),
        ("points only", "VWAP", 0, None, "missing"),
    ]
