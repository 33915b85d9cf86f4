"""Example-based and property-based tests for the technical indicators."""

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barcast.columns import FEATURES, INDICATORS, TREE_FEATURES, indicator_columns
from barcast.indicators import Settings, add_indicators, scan
from barcast.indicators.recursive import stop_and_reverse
from barcast.indicators.smoothing import ema
from tests.support import assert_same_table, table, values, week

BARS_SCHEMA = "symbol string, ts date, open double, high double, low double, close double, volume bigint"
WEEKLY_INDICATORS = [name for name in INDICATORS if name != "VWAP"]

LEADING_NULLS = {
    0: "bop ad obv",
    1: "sar trange",
    9: "sma ema wma trima willr bb_upper bb_middle bb_lower midpoint midprice adosc",
    10: "kama mom cmo roc rocr aroon_up aroon_down aroonosc mfi dx minus_di plus_di minus_dm plus_dm atr natr",
    18: "dema",
    25: "apo ppo",
    27: "tema",
    28: "adxr trix ultosc",
    32: "mama fama ht_dcperiod ht_inphase ht_quadrature",
    33: "macd macd_signal macd_hist",
    54: "t3",
    63: "ht_trendline ht_sine ht_lead_sine ht_trendmode ht_dcphase",
}


def make_price_history(symbol, prices, reach=1.0, volume=100):
    return [
        (symbol, week(n), p, p + reach, p - reach, p + reach / 2, volume)
        for n, p in enumerate(prices)
    ]


HISTORIES = [
    *make_price_history(
        "walk", 50 + np.random.default_rng(1).normal(size=120).cumsum()
    ),
    *make_price_history(
        "wave", [50 + 5 * math.sin(2 * math.pi * n / 20) for n in range(300)]
    ),
    *make_price_history("flat", [12.3] * 80, reach=0, volume=0),
    *make_price_history("zero", [0.0] * 70, reach=0),
    *(
        row
        for length in (1, 2, 7, 10, 11)
        for row in make_price_history(f"short {length}", np.arange(length) + 5.0)
    ),
]


@pytest.fixture(scope="module")
def computed(spark):
    return add_indicators(
        table(spark, BARS_SCHEMA, HISTORIES), WEEKLY_INDICATORS
    ).toArrow()


@pytest.fixture(scope="module")
def by_symbol(computed):
    return dict(iter(computed.to_pandas().sort_values("ts").groupby("symbol")))


def test_indicator_and_feature_counts(catalog):
    assert (len(INDICATORS), len(FEATURES), len(TREE_FEATURES)) == (46, 60, 53)
    assert [field.column for field in catalog.fields] == [*FEATURES, "adjusted_close"]


def test_worked_example_with_period_three(spark):
    prices = [(10, 12, 9, 11, 100), (11, 13, 10, 12, 200), (12, 13, 11, 11, 150)]
    prices += [(14, 14, 14, 14, 0), (13, 15, 12, 14, 300), (16, 17, 13, 13, 250)]
    expected = {
        "sma": [None, None, 11, 12.3333, 13, 14.3333],
        "ema": [None, None, 11, 12.5, 12.75, 14.375],
        "wma": [None, None, 11.3333, 12.8333, 13.1667, 14.6667],
        "mom": [None, None, None, 4, 2, 4],
        "trange": [None, 3, 2, 3, 3, 4],
        "atr": [None, None, None, 2.6667, 2.7778, 3.1852],
        "bop": [0.3333, 0.3333, -0.5, 0, 0.3333, -0.75],
        "obv": [100, 300, 150, 150, 150, -100],
    }
    bars = table(
        spark, BARS_SCHEMA, [("A", week(n), *row) for n, row in enumerate(prices)]
    )
    _, *columns = zip(
        *values(
            add_indicators(bars, map(str.upper, expected), Settings(period=3)),
            "ts",
            *expected,
        )
    )
    for (name, expected_col), actual_col in zip(expected.items(), columns):
        assert list(actual_col) == pytest.approx(expected_col, abs=1e-4), name


def test_uses_configured_source_price(spark):
    bars = table(spark, BARS_SCHEMA, make_price_history("A", [1.0, 3.0]))
    result = add_indicators(bars, ["SMA", "EMA"], Settings(period=2, source="close"))
    assert values(result, "sma", "ema") == [(2.5, 2.5), (None, None)]


def test_indicators_are_null_only_during_warm_up(by_symbol):
    warm_up = {
        name: num_bars
        for num_bars, names in LEADING_NULLS.items()
        for name in names.split()
    }
    assert set(warm_up) == set(indicator_columns(WEEKLY_INDICATORS))
    for symbol, pdf in by_symbol.items():
        for name, num_bars in warm_up.items():
            assert list(np.isfinite(pdf[name])) == [
                n >= num_bars for n in range(len(pdf))
            ], (symbol, name)


def test_moving_averages_equal_constant_price(by_symbol):
    last_row = by_symbol["flat"].iloc[-1]
    for (
        name
    ) in "sma ema wma dema tema trima kama mama fama t3 bb_upper bb_lower ht_trendline".split():
        assert last_row[name] == pytest.approx(12.3), name
    assert last_row["bb_upper"] == last_row["bb_lower"]
    assert [last_row[name] for name in ("cmo", "mfi", "willr", "ultosc", "dx")] == [
        0
    ] * 5


def test_recovers_dominant_cycle_of_sine_wave(by_symbol):
    steady_state = by_symbol["wave"].iloc[150:]
    assert np.allclose(steady_state["ht_dcperiod"], 20, atol=0.1)
    assert np.corrcoef(steady_state["ht_sine"], steady_state["open"])[0, 1] > 0.99


def test_oscillators_stay_in_range(by_symbol):
    pdf = by_symbol["walk"].dropna()
    for name, lower, upper in [
        ("willr", -100, 0),
        ("cmo", -100, 100),
        ("mfi", 0, 100),
        ("ultosc", 0, 100),
    ]:
        assert pdf[name].between(lower, upper).all(), name


def test_results_are_independent_of_future_bars_row_order_and_chunking(
    spark, computed, monkeypatch
):
    monkeypatch.setattr(scan, "CHUNK_ROWS", 20)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        prefix_df = add_indicators(
            table(
                spark,
                BARS_SCHEMA,
                [row for row in HISTORIES[::-1] if row[1] < week(75)],
            ),
            WEEKLY_INDICATORS,
        )
        assert_same_table(
            prefix_df.toArrow(),
            computed.filter([ts < week(75) for ts in computed["ts"].to_pylist()]),
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_rebatching_bounds_chunk_size_for_large_batches():
    bars = pa.table({scan.BAR_NO: np.tile(np.arange(1, 301), 1_000)})
    chunks = list(scan._rebatch_by_symbol(bars.to_batches(70_000), scan.CHUNK_ROWS))
    assert all(
        chunk.num_rows % 300 == 0 and chunk.num_rows < 26_000 for chunk in chunks
    )
    assert pa.concat_tables(chunks) == bars


@pytest.mark.parametrize(
    "rows", [[], make_price_history("A", [1.0])], ids=["no bars", "one bar"]
)
def test_insufficient_history_does_not_raise(spark, rows):
    assert values(
        add_indicators(table(spark, BARS_SCHEMA, rows), WEEKLY_INDICATORS), "ht_sine"
    ) == [(None,)] * len(rows)


def test_rejects_invalid_indicators_and_period(spark):
    with pytest.raises(ValueError, match="unknown indicators"):
        add_indicators(table(spark, BARS_SCHEMA, []), ["RSI"])
    with pytest.raises(ValueError, match="intraday"):
        add_indicators(table(spark, BARS_SCHEMA, []), ["VWAP"])
    with pytest.raises(ValueError, match="at least one bar"):
        Settings(period=0)


@settings(deadline=None, database=None)
@given(st.lists(st.floats(-1e6, 1e6), min_size=1, max_size=30), st.integers(1, 12))
def test_ema_matches_reference_implementation(prices, period):
    expected = [math.nan] * min(period - 1, len(prices))
    for n in range(period - 1, len(prices)):
        if n == period - 1:
            expected.append(sum(prices[:period]) / period)
        else:
            expected.append(
                expected[-1] + 2 / (period + 1) * (prices[n] - expected[-1])
            )
    np.testing.assert_allclose(
        ema(np.array(prices)[:, None], period)[:, 0], expected, atol=1e-8
    )


def reference_parabolic_sar(highs, lows, is_long):
    stop, extreme = (lows[0], highs[1]) if is_long else (highs[0], lows[1])
    acceleration, levels = 0.02, [math.nan]
    for high, low, prev_high, prev_low in zip(highs[1:], lows[1:], highs, lows):
        if is_long and low <= stop + 1e-9:
            is_long = False
            stop = max(extreme, high)
            extreme = low
            acceleration = 0.02
        elif not is_long and high >= stop - 1e-9:
            is_long = True
            stop = min(extreme, low)
            extreme = high
            acceleration = 0.02
        elif high > extreme if is_long else low < extreme:
            extreme = high if is_long else low
            acceleration = min(acceleration + 0.02, 0.2)
        levels.append(stop)
        stop += acceleration * (extreme - stop)
        stop = min(stop, low, prev_low) if is_long else max(stop, high, prev_high)
    return levels


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 20), st.integers(0, 20)), min_size=2, max_size=40
    ),
    st.booleans(),
)
def test_parabolic_sar_matches_long_short_reference(ranges, is_long):
    high, low = np.array(ranges, float).T[:, :, None]
    [levels] = stop_and_reverse(
        Settings(), high, low, down=np.full(high.shape, not is_long)
    )
    np.testing.assert_allclose(
        levels[:, 0], reference_parabolic_sar(*zip(*ranges), is_long)
    )
