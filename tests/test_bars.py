"""Test bar aggregation, adjusted closes and VWAP against hand-computed results."""

from datetime import date

import pytest

from barcast.operators.adjust import with_adjusted_close, with_corporate_actions
from barcast.operators.bars import (
    get_current_bars,
    build_intraday_bars,
    clean_ticks,
    weekly_bars,
)
from barcast.operators.vwap import (
    compute_daily_vwap,
    compute_running_vwap,
    build_weekly_bars_with_vwap,
    forward_fill_vwap,
    with_weekly_vwap,
)
from tests.support import at, make_bar, table, values, week


def test_weekly_bar_orders_by_time_then_id_and_ignores_invalid_ticks(spark):
    ticks = [
        (2**63 - 1, "A", at("2024-01-01 00:00"), 11.0, 2**40),
        (-(2**63), "A", at("2024-01-01 00:00"), 10.0, 0),
        (-5, "A", at("2024-01-07 23:59:59.999999"), 9.0, 1),
        (-5, "A", at("2024-01-07 23:59:59.999999"), 9.0, 1),
        (4, "A", at("2024-01-08 00:00"), 20.0, 5),
        (5, "A", at("2024-01-02"), 0.0, 1),
        (6, "A", at("2024-01-02"), 99.0, -1),
        (7, "A", at("2024-01-02"), 99.0, None),
        (8, None, at("2024-01-02"), 99.0, 1),
        (9, "A", None, 99.0, 1),
        (10, "A ", at("1969-12-31 23:00"), 1.0, 1),
    ]
    assert values(weekly_bars(clean_ticks(table(spark, "ticks", ticks)))) == [
        ("A", week(0), 10.0, 11.0, 9.0, 9.0, 2**40 + 1, 3),
        ("A", week(1), 20.0, 20.0, 20.0, 20.0, 5, 1),
        ("A ", date(1969, 12, 29), 1.0, 1.0, 1.0, 1.0, 1, 1),
    ]


def test_correction_with_null_price_drops_week(spark):
    rows = [
        make_bar(1, "A", 0),
        make_bar(2, "A", 0, close=None),
        make_bar(3, "A", 1, low=None),
        make_bar(4, "A", 1, 7.0),
    ]
    assert values(
        get_current_bars(table(spark, "weekly_bars", rows)), "ts", "open"
    ) == [(week(1), 7.0)]


def test_corporate_actions_roll_forward_to_next_bar_and_adjust_earlier_closes(spark):
    closes = [
        ("A", week(0), 100.0),
        ("A", week(2), 50.0),
        ("A", week(3), 40.0),
        ("A", week(4), 41.0),
    ]
    actions = [
        (1, "A", week(-1), "dividend", 5.0),
        (2, "A", week(1), "split", 2.0),
        (2, "A", week(1), "split", 2.0),
        (3, "A", date(2024, 1, 28), "dividend", 4.0),
        (4, "A", week(3), "dividend", 1.0),
        (5, "A", week(4), "dividend", 400.0),
        (6, "A", week(5), "split", 3.0),
        (7, "B", week(0), "split", 3.0),
    ]
    bars = with_corporate_actions(
        table(spark, "symbol string, ts date, close double", closes),
        table(spark, "corporate_actions", actions),
    )
    assert values(
        with_adjusted_close(bars),
        "ts",
        "dividend_amount",
        "split_ratio",
        "adjusted_close",
    ) == [
        (week(0), 0.0, 1.0, pytest.approx(45.0)),
        (week(2), 0.0, 2.0, pytest.approx(45.0)),
        (week(3), 5.0, 1.0, 40.0),
        (week(4), 400.0, 1.0, 41.0),
    ]


@pytest.fixture
def quarter_hours(spark):
    ticks = [
        (1, "A", at("2024-01-07 09:14:59"), 5.0, 0),
        (2, "A", at("2024-01-07 09:15"), 10.0, 1),
        (3, "A", at("2024-01-07 23:59"), 20.0, 3),
        (4, "A", at("2024-01-08 00:00"), 30.0, 1),
        (5, "A", at("2024-01-09 10:00"), 40.0, 0),
    ]
    return build_intraday_bars(clean_ticks(table(spark, "ticks", ticks)))


def test_running_vwap_is_null_without_volume_and_resets_daily(quarter_hours):
    assert [
        vwap for _, vwap in values(compute_running_vwap(quarter_hours), "ts", "vwap")
    ] == [None, 10, 17.5, 30, None]


def test_weekly_vwap_is_latest_as_of_week_end_regardless_of_age(spark, quarter_hours):
    weeks = table(
        spark,
        "symbol string, ts date",
        [("A", week(n)) for n in (-1, 0, 1, 9)] + [("B", week(0))],
    )
    assert values(with_weekly_vwap(weeks, compute_daily_vwap(quarter_hours))) == [
        ("A", week(-1), None, None),
        ("A", week(0), at("2024-01-07 23:45"), 17.5),
        ("A", week(1), at("2024-01-08 00:00"), 30.0),
        ("A", week(9), at("2024-01-08 00:00"), 30.0),
        ("B", week(0), None, None),
    ]


def test_weekly_rollup_vwap_skips_zero_volume_days(quarter_hours):
    assert values(forward_fill_vwap(build_weekly_bars_with_vwap(quarter_hours))) == [
        ("A", week(0), 5.0, 20.0, 5.0, 20.0, 4, 17.5),
        ("A", week(1), 30.0, 40.0, 30.0, 40.0, 1, 30.0),
    ]
