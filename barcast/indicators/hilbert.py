"""Dominant cycle estimation using the Hilbert transform, and the adaptive indicators derived from it.

The method is from J. F. Ehlers, "Rocket Science for Traders" (2001). Angles are in degrees.
"""

import numpy as np

from barcast.indicators.scan import Panel
from barcast.indicators.settings import EPSILON, Settings
from barcast.indicators.smoothing import (
    mask_warm_up,
    lag,
    exponential_smooth,
    safe_divide,
)

SHORTEST_CYCLE, LONGEST_CYCLE = 6, 50
CYCLE_WARM_UP, PHASE_WARM_UP = 32, 63

CYCLE_OUTPUTS = ("ht_dcperiod", "ht_inphase", "ht_quadrature", "mama", "fama")
PHASE_OUTPUTS = (
    "ht_dcphase",
    "ht_sine",
    "ht_lead_sine",
    "ht_trendline",
    "ht_trendmode",
)


def cycle_indicators(s: Settings, price: Panel) -> list[Panel]:
    """Compute `CYCLE_OUTPUTS` followed by `PHASE_OUTPUTS` from a single dominant cycle estimate."""
    smoothed = np.nan_to_num(_four_bar_wma(price))
    cycle, inphase, quadrature = _estimate_dominant_cycle(smoothed)
    cycle_bars = np.maximum(np.floor(cycle + 0.5).astype(int), 1)
    phase = _compute_phase(smoothed, cycle, cycle_bars)
    sine = np.sin(np.radians(phase))
    lead_sine = np.sin(np.radians(phase + 45))
    trendline = _four_bar_wma(
        _sum_over_cycle(price, cycle_bars, np.ones_like) / cycle_bars
    )
    trend_mode = _is_trending(smoothed, trendline, cycle, phase, sine > lead_sine)
    cycle_panels = (
        cycle,
        inphase,
        quadrature,
        *_compute_mama_fama(s, price, inphase, quadrature),
    )
    phase_panels = (phase, sine, lead_sine, trendline, trend_mode)
    return [mask_warm_up(p, CYCLE_WARM_UP) for p in cycle_panels] + [
        mask_warm_up(p, PHASE_WARM_UP) for p in phase_panels
    ]


def _four_bar_wma(values: Panel) -> Panel:
    return (4 * values + 3 * lag(values, 1) + 2 * lag(values, 2) + lag(values, 3)) / 10


def _angle(opposite: np.ndarray, adjacent: np.ndarray) -> np.ndarray:
    return np.degrees(np.arctan(safe_divide(opposite, adjacent)))


def _zero_small_values(values: Panel) -> Panel:
    return np.where(np.abs(values) < EPSILON, 0.0, values)


def _hilbert_transform(values: Panel, t: int, gain: np.ndarray) -> np.ndarray:
    """Apply the Hilbert transform filter at row `t`, giving a 90-degree phase lag."""
    filtered = (
        0.0962 * values[t]
        + 0.5769 * values[t - 2]
        - 0.5769 * values[t - 4]
        - 0.0962 * values[t - 6]
    )
    return filtered * gain


def _estimate_dominant_cycle(smoothed: Panel) -> tuple[Panel, Panel, Panel]:
    """Return the period in bars, from the phase change per bar, and the in-phase and quadrature components."""
    detrended, inphase, quadrature, cycle = np.zeros((4, *smoothed.shape))
    period, i2, q2, real, imaginary = np.zeros((5, smoothed.shape[1]))
    for t in range(6, len(smoothed)):
        gain = 0.075 * period + 0.54
        detrended[t] = _hilbert_transform(smoothed, t, gain)
        quadrature[t] = _hilbert_transform(detrended, t, gain)
        inphase[t] = detrended[t - 3]
        prev_i2, prev_q2 = i2, q2
        i2 = (
            0.2 * (inphase[t] - _hilbert_transform(quadrature, t, gain)) + 0.8 * prev_i2
        )
        q2 = (
            0.2 * (quadrature[t] + _hilbert_transform(inphase, t, gain)) + 0.8 * prev_q2
        )
        real = 0.2 * (i2 * prev_i2 + q2 * prev_q2) + 0.8 * real
        imaginary = 0.2 * (i2 * prev_q2 - q2 * prev_i2) + 0.8 * imaginary
        delta_phase = _angle(imaginary, real)
        measured_period = np.divide(
            360, delta_phase, out=period.copy(), where=delta_phase != 0
        )
        measured_period = measured_period.clip(0.67 * period, 1.5 * period).clip(
            SHORTEST_CYCLE, LONGEST_CYCLE
        )
        period = 0.2 * measured_period + 0.8 * period
        cycle[t] = 0.33 * period + 0.67 * cycle[t - 1]
    return cycle, inphase, quadrature


def _compute_mama_fama(
    s: Settings, price: Panel, inphase: Panel, quadrature: Panel
) -> tuple[Panel, Panel]:
    """Compute the MESA adaptive moving average (MAMA) and FAMA. Faster phase changes lower the smoothing factor."""
    fast_limit, slow_limit = s.mama_limits
    phase = _angle(quadrature, _zero_small_values(inphase))
    alpha = np.maximum(fast_limit / np.maximum(lag(phase, 1) - phase, 1), slow_limit)
    mama = exponential_smooth(price, alpha, 0, price[0])
    return mama, exponential_smooth(mama, alpha / 2, 0, price[0])


def _sum_over_cycle(values: Panel, cycle_bars: Panel, weight_fn) -> Panel:
    """Sum the values over the trailing cycle, weighting each by `weight_fn` of its phase angle in radians."""
    lags, lengths = np.ogrid[:LONGEST_CYCLE, 1 : LONGEST_CYCLE + 1]
    weights = np.where(lags < lengths, weight_fn(np.radians(360 * lags / lengths)), 0.0)
    total = np.zeros(values.shape)
    length_index = cycle_bars - 1
    for offset in range(min(cycle_bars.max(), len(values))):
        total[offset:] += (
            weights[offset].take(length_index[offset:]) * values[: len(values) - offset]
        )
    return total


def _compute_phase(smoothed: Panel, cycle: Panel, cycle_bars: Panel) -> Panel:
    """Compute the dominant cycle phase, from -45 to 315 degrees."""
    sin_sum, cos_sum = (
        _zero_small_values(_sum_over_cycle(smoothed, cycle_bars, fn))
        for fn in (np.sin, np.cos)
    )
    phase = np.where(cos_sum == 0, 90 * np.sign(sin_sum), _angle(sin_sum, cos_sum))
    phase = (
        phase
        + 90
        + safe_divide(np.full(cycle.shape, 360.0), cycle)
        + 180 * (cos_sum < 0)
    )
    return phase - 360 * (phase > 315)


def _is_trending(
    smoothed: Panel,
    trendline: Panel,
    cycle: Panel,
    phase: Panel,
    sine_above_lead: Panel,
) -> Panel:
    """Flag trend mode: price is far from the trendline, or has no recent sine crossover and no steady phase advance."""
    row_index = np.arange(len(smoothed))[:, None]
    is_crossover = sine_above_lead != lag(sine_above_lead, 1, fill=False)
    bars_since_crossover = (
        row_index + 1 - np.maximum.accumulate(np.where(is_crossover, row_index, 0))
    )
    delta_phase = phase - lag(phase, 1)
    expected = safe_divide(np.full(cycle.shape, 360.0), cycle)
    cycle_mode = (bars_since_crossover < cycle / 2) | (
        (delta_phase > 0.67 * expected) & (delta_phase < 1.5 * expected)
    )
    return (np.abs(smoothed - trendline) >= 0.015 * np.abs(trendline)) | ~cycle_mode
