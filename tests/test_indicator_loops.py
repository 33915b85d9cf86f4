"""Test recursive and long-window indicators against reference implementations on a random walk."""

import math

import numpy as np
import pandas as pd
import pytest

from barcast.indicators import add_indicators
from tests.support import table, week
from tests.test_indicators import BARS_SCHEMA, LEADING_NULLS, WEEKLY_INDICATORS

NUM_BARS = 220
_RNG = np.random.default_rng(5)
OPEN = pd.Series(100 + _RNG.normal(size=NUM_BARS).cumsum())
HIGH = OPEN + _RNG.uniform(1, 2, NUM_BARS)
LOW = OPEN - _RNG.uniform(1, 2, NUM_BARS)
CLOSE = OPEN + _RNG.uniform(-1, 1, NUM_BARS)
VOLUME = pd.Series(_RNG.integers(1, 500, NUM_BARS))


def reference_exponential_smoothing(values, alphas, start, initial_value):
    result = [math.nan] * start + [initial_value]
    for t in range(start + 1, NUM_BARS):
        result.append(result[-1] + alphas[t] * (values[t] - result[-1]))
    return pd.Series(result)


def reference_ema(values, period, alpha=None):
    seed = values.dropna()[:period]
    return reference_exponential_smoothing(
        values, [alpha or 2 / (period + 1)] * NUM_BARS, seed.index[-1], seed.mean()
    )


def averages():
    emas = [OPEN]
    while len(emas) < 7:
        emas.append(reference_ema(emas[-1], 10))
    efficiency = OPEN.diff(10).abs() / OPEN.diff().abs().rolling(10).sum()
    macd = reference_ema(OPEN, 12) - reference_ema(OPEN, 26)
    return {
        "dema": 2 * emas[1] - emas[2],
        "tema": 3 * emas[1] - 3 * emas[2] + emas[3],
        "t3": -0.343 * emas[6] + 2.499 * emas[5] - 6.069 * emas[4] + 4.913 * emas[3],
        "trix": 100 * emas[3].diff() / emas[3].shift(),
        "kama": reference_exponential_smoothing(
            OPEN, (efficiency * (2 / 3 - 2 / 31) + 2 / 31) ** 2, 9, OPEN[9]
        ),
        "macd": macd,
        "macd_signal": reference_ema(macd, 9),
        "macd_hist": macd - reference_ema(macd, 9),
    }


def oscillators():
    true_low = np.minimum(LOW, CLOSE.shift())
    true_range = np.maximum(HIGH, CLOSE.shift()) - true_low
    typical = (HIGH + LOW + CLOSE) / 3
    pressure = {
        n: (CLOSE - true_low).rolling(n).sum() / true_range.rolling(n).sum()
        for n in (7, 14, 28)
    }
    up, down = HIGH.diff(), -LOW.diff()
    plus_dm, minus_dm = (
        reference_ema(a * (a > np.maximum(b, 0)), 10, 0.1)
        for a, b in ((up, down), (down, up))
    )
    dx = 100 * (plus_dm - minus_dm).abs() / (plus_dm + minus_dm)
    adx = reference_ema(dx, 10, 0.1)
    ad_line = (VOLUME * (2 * CLOSE - LOW - HIGH) / (HIGH - LOW)).cumsum()
    return {
        "aroon_up": 10 * HIGH.rolling(11).apply(np.argmax),
        "aroon_down": 10 * LOW.rolling(11).apply(np.argmin),
        "mfi": 100
        * (typical * VOLUME * (typical.diff() > 0)).rolling(10).sum()
        / (typical * VOLUME).rolling(10).sum(),
        "ultosc": 100 * (4 * pressure[7] + 2 * pressure[14] + pressure[28]) / 7,
        "plus_dm": 10 * plus_dm,
        "minus_dm": 10 * minus_dm,
        "plus_di": 100 * plus_dm / reference_ema(true_range, 10, 0.1),
        "minus_di": 100 * minus_dm / reference_ema(true_range, 10, 0.1),
        "dx": dx,
        "adxr": (adx + adx.shift(9)) / 2,
        "adosc": reference_ema(ad_line, 3) - reference_ema(ad_line, 10),
    }


def cycles():
    (
        smooth,
        detrender,
        q1,
        i1,
        i2,
        q2,
        re,
        im,
        period,
        dc_period,
        mean,
        phase,
        angle,
        trend,
        mode,
    ) = np.zeros((15, NUM_BARS))
    smooth[3:], bars_in_trend, was_above = (
        np.convolve(OPEN, [0.4, 0.3, 0.2, 0.1], "valid"),
        0,
        False,
    )

    def hilbert(y, t):
        return (0.0962 * (y[t] - y[t - 6]) + 0.5769 * (y[t - 2] - y[t - 4])) * (
            0.075 * period[t - 1] + 0.54
        )

    for t in range(6, NUM_BARS):
        detrender[t] = hilbert(smooth, t)
        q1[t], i1[t] = hilbert(detrender, t), detrender[t - 3]
        i2[t], q2[t] = (
            0.2 * (i1[t] - hilbert(q1, t)) + 0.8 * i2[t - 1],
            0.2 * (q1[t] + hilbert(i1, t)) + 0.8 * q2[t - 1],
        )
        re[t] = 0.2 * (i2[t] * i2[t - 1] + q2[t] * q2[t - 1]) + 0.8 * re[t - 1]
        im[t] = 0.2 * (i2[t] * q2[t - 1] - q2[t] * i2[t - 1]) + 0.8 * im[t - 1]
        raw_period = (
            2 * math.pi / math.atan(im[t] / re[t]) if im[t] and re[t] else period[t - 1]
        )
        period[t] = (
            0.2
            * np.clip(
                np.clip(raw_period, 0.67 * period[t - 1], 1.5 * period[t - 1]), 6, 50
            )
            + 0.8 * period[t - 1]
        )
        dc_period[t] = 0.33 * period[t] + 0.67 * dc_period[t - 1]
        angle[t] = math.degrees(math.atan(q1[t] / i1[t])) if i1[t] else 0
        window_size = max(int(dc_period[t] + 0.5), 1)
        phasor = sum(
            np.exp(2j * math.pi * k / window_size) * smooth[t - k]
            for k in range(window_size)
        )
        phase[t] = (np.angle(phasor, deg=True) + 90) % 360 + 360 / dc_period[t]
        phase[t] -= 360 * (phase[t] > 315)
        mean[t] = OPEN[t - window_size + 1 : t + 1].mean()
        trend[t] = mean[t - 3 : t + 1] @ [0.1, 0.2, 0.3, 0.4]
        is_above = math.sin(math.radians(phase[t])) > math.sin(
            math.radians(phase[t] + 45)
        )
        bars_in_trend = 1 if is_above != was_above else bars_in_trend + 1
        was_above = is_above
        is_cycling = (
            bars_in_trend < dc_period[t] / 2
            or 0.67 < (phase[t] - phase[t - 1]) * dc_period[t] / 360 < 1.5
        )
        mode[t] = abs(smooth[t] - trend[t]) >= 0.015 * abs(trend[t]) or not is_cycling
    alphas = np.maximum(0.5 / np.maximum(-np.diff(angle, prepend=0), 1), 0.05)
    mama = reference_exponential_smoothing(OPEN, alphas, 0, OPEN[0])
    fama = reference_exponential_smoothing(mama, alphas / 2, 0, OPEN[0])
    ht_indicators = {
        "ht_dcperiod": dc_period,
        "ht_dcphase": phase,
        "ht_trendline": trend,
        "ht_trendmode": mode,
    }
    return {"mama": mama, "fama": fama, **ht_indicators}


@pytest.fixture(scope="module")
def computed(spark):
    bars = [
        ("walk", week(n), *prices)
        for n, prices in enumerate(zip(OPEN, HIGH, LOW, CLOSE, VOLUME))
    ]
    return (
        add_indicators(table(spark, BARS_SCHEMA, bars), WEEKLY_INDICATORS)
        .toPandas()
        .sort_values("ts")
    )


@pytest.mark.parametrize("family", [averages, oscillators, cycles])
def test_indicators_match_reference_implementations(computed, family):
    warm_up = {
        name: num_bars
        for num_bars, names in LEADING_NULLS.items()
        for name in names.split()
    }
    for name, expected in family().items():
        valid_range = slice(warm_up[name], None)
        np.testing.assert_allclose(
            computed[name].to_numpy()[valid_range],
            expected[valid_range],
            atol=1e-6,
            err_msg=name,
        )
