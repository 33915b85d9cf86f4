"""Indicators that depend on their own previous value.

Inputs that window functions can express (true range, directional movement, efficiency ratio, the A/D line)
are computed in Spark; only the recursive step runs on NumPy panels.
"""

import numpy as np

from barcast.indicators import hilbert, terms
from barcast.indicators.scan import Panel, Recurrence
from barcast.indicators.settings import EPSILON, Settings
from barcast.indicators.smoothing import (
    mask_warm_up,
    lag,
    ema,
    exponential_smooth,
    safe_divide,
    wilder_smooth,
)
from barcast.indicators.terms import DOWN_MOVE, TRUE_RANGE, UP_MOVE, History


def exponential_average(s: Settings, price: Panel) -> list[Panel]:
    """Compute the exponential moving average (EMA)."""
    return [ema(price, s.period)]


def chained_averages(s: Settings, price: Panel) -> list[Panel]:
    """Compute DEMA, TEMA, TRIX and T3 from a chain of repeated EMAs."""
    ema_chain = [price]
    for _ in range(6):
        ema_chain.append(ema(ema_chain[-1], s.period))
    _, e1, e2, e3, e4, e5, e6 = ema_chain
    v, prev_e3 = s.t3_factor, lag(e3, 1)
    t3 = (
        -(v**3) * e6
        + 3 * v**2 * (1 + v) * e5
        - 3 * v * (1 + v) ** 2 * e4
        + (1 + v) ** 3 * e3
    )
    return [
        2 * e1 - e2,
        3 * e1 - 3 * e2 + e3,
        safe_divide(100 * (e3 - prev_e3), prev_e3),
        t3,
    ]


def adaptive_average(s: Settings, price: Panel, efficiency: Panel) -> list[Panel]:
    """Compute Kaufman's adaptive moving average (KAMA), which reacts faster to steady moves than choppy ones."""
    fast, slow = (2 / (period + 1) for period in s.kama_periods)
    alpha = (efficiency * (fast - slow) + slow) ** 2
    return [
        mask_warm_up(
            exponential_smooth(
                price, alpha, s.period - 1, price[s.period - 1 : s.period]
            ),
            s.period,
        )
    ]


def convergence_divergence(s: Settings, price: Panel) -> list[Panel]:
    """Compute the MACD line, signal line and histogram. All are NaN until the signal line has warmed up."""
    macd = ema(price, s.fast_period) - ema(price, s.slow_period)
    signal = ema(macd, s.signal_period)
    return [np.where(np.isnan(signal), np.nan, macd), signal, macd - signal]


def average_range(s: Settings, true_range: Panel, close: Panel) -> list[Panel]:
    """Compute the average true range (ATR) and its value as a percentage of the close (NATR)."""
    atr = wilder_smooth(true_range, s.period)
    return [atr, safe_divide(100 * atr, close)]


def directional_movement(
    s: Settings, up: Panel, down: Panel, true_range: Panel
) -> list[Panel]:
    """Compute Wilder's directional movement indicators: +DM, -DM, +DI, -DI, DX and ADXR."""
    avg_up, avg_down, atr = (
        wilder_smooth(values, s.period) for values in (up, down, true_range)
    )
    plus_di = safe_divide(100 * avg_up, atr)
    minus_di = safe_divide(100 * avg_down, atr)
    dx = safe_divide(100 * np.abs(plus_di - minus_di), plus_di + minus_di)
    adx = wilder_smooth(dx, s.period)
    adxr = (adx + lag(adx, s.period - 1)) / 2
    return [s.period * avg_up, s.period * avg_down, plus_di, minus_di, dx, adxr]


def accumulation_oscillator(s: Settings, accumulation: Panel) -> list[Panel]:
    """Compute the Chaikin oscillator (ADOSC): the fast EMA of the A/D line minus the slow EMA."""
    fast, slow = s.adosc_periods
    return [ema(accumulation, fast) - ema(accumulation, slow)]


def stop_and_reverse(s: Settings, high: Panel, low: Panel, down: Panel) -> list[Panel]:
    """Compute the parabolic SAR, a trailing stop that reverses direction when the price hits it.

    A short position is equivalent to a long one on negated prices, so `stop` and `extreme` are stored
    multiplied by `side` (1 or -1) and the same logic handles both.
    """
    sar = np.full(high.shape, np.nan)
    if len(high) < 2:
        return [sar]

    def signed_high(t: int) -> np.ndarray:
        return np.where(side > 0, high[t], -low[t])

    def signed_low(t: int) -> np.ndarray:
        return np.where(side > 0, low[t], -high[t])

    side = np.where(down[1] > 0, -1.0, 1.0)
    stop = signed_low(0)
    extreme = signed_high(1)
    acceleration = s.sar_step
    for t in range(1, len(high)):
        stop_hit = signed_low(t) - stop < EPSILON
        stop = np.where(stop_hit, -np.maximum(extreme, signed_high(t)), stop)
        side = np.where(stop_hit, -side, side)
        bar_extreme = signed_high(t)
        is_new_extreme = bar_extreme - extreme >= EPSILON
        acceleration = np.where(
            stop_hit,
            s.sar_step,
            np.minimum(acceleration + s.sar_step * is_new_extreme, s.sar_limit),
        )
        extreme = np.where(stop_hit | is_new_extreme, bar_extreme, extreme)
        sar[t] = side * stop
        stop = np.minimum(
            stop + acceleration * (extreme - stop),
            np.minimum(signed_low(t), signed_low(t - 1)),
        )
    return [sar]


def build_recurrences(s: Settings, windows: History) -> list[Recurrence]:
    """Build all recurrences with their output columns and input SQL expressions."""
    price = {"price": "_price"}
    true_range = {"true_range": TRUE_RANGE}
    return [
        Recurrence(exponential_average, ("ema",), price),
        Recurrence(chained_averages, ("dema", "tema", "trix", "t3"), price),
        Recurrence(
            adaptive_average,
            ("kama",),
            {**price, "efficiency": terms.efficiency_ratio(s, windows)},
        ),
        Recurrence(convergence_divergence, ("macd", "macd_signal", "macd_hist"), price),
        Recurrence(average_range, ("atr", "natr"), {**true_range, "close": "close"}),
        Recurrence(
            directional_movement,
            ("plus_dm", "minus_dm", "plus_di", "minus_di", "dx", "adxr"),
            {"up": UP_MOVE, "down": DOWN_MOVE, **true_range},
        ),
        Recurrence(
            accumulation_oscillator,
            ("adosc",),
            {"accumulation": terms.accumulation_distribution(windows)},
        ),
        Recurrence(
            stop_and_reverse,
            ("sar",),
            {"high": "high", "low": "low", "down": DOWN_MOVE},
        ),
        Recurrence(
            hilbert.cycle_indicators,
            hilbert.CYCLE_OUTPUTS + hilbert.PHASE_OUTPUTS,
            price,
        ),
    ]
