"""Smoothing and lag operations along a panel's time axis. NaN marks values that are not yet available."""

import numpy as np

from barcast.indicators.scan import Panel


def exponential_smooth(
    values: Panel, alpha: Panel | float, start: int, seed: np.ndarray
) -> Panel:
    """Apply exponential smoothing with smoothing factor `alpha`, initialized to `seed` at row `start`."""
    alphas = np.broadcast_to(alpha, values.shape)
    smoothed = np.full(values.shape, np.nan)
    smoothed[start : start + 1] = seed
    for t in range(start + 1, len(values)):
        smoothed[t] = smoothed[t - 1] + alphas[t] * (values[t] - smoothed[t - 1])
    return smoothed


def _smooth_with_sma_seed(values: Panel, period: int, alpha: float) -> Panel:
    start = int(np.isnan(values[:, 0]).sum())
    return exponential_smooth(
        values, alpha, start + period - 1, sum(values[start : start + period]) / period
    )


def ema(values: Panel, period: int) -> Panel:
    """Compute the exponential moving average, seeded with the mean of the first `period` values."""
    return _smooth_with_sma_seed(values, period, 2 / (period + 1))


def wilder_smooth(values: Panel, period: int) -> Panel:
    """Apply Wilder's smoothing, a slower `ema` with smoothing factor `1 / period`."""
    return _smooth_with_sma_seed(values, period, 1 / period)


def lag(values: Panel, offset: int, fill: float = np.nan) -> Panel:
    """Lag the values by `offset` rows, padding the start with `fill`."""
    return np.concatenate(
        [np.full_like(values[:offset], fill), values[: max(len(values) - offset, 0)]]
    )


def mask_warm_up(values: Panel, warm_up_bars: int) -> Panel:
    """Replace the first `warm_up_bars` rows with NaN."""
    return np.where(np.arange(len(values))[:, None] < warm_up_bars, np.nan, values)


def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide element-wise, returning 0 where the denominator is 0. NaN numerators stay NaN."""
    return np.divide(
        numerator, denominator, out=numerator - numerator, where=denominator != 0
    )
