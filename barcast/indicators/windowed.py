"""Indicators computed with window expressions. Each formula's function name is its output column name."""

from collections.abc import Callable, Sequence

from barcast.indicators.settings import EPSILON, Settings
from barcast.indicators.terms import (
    BAR_NO,
    PRICE_CHANGE,
    TRUE_LOW,
    TRUE_RANGE,
    History,
    accumulation_distribution,
    after_warm_up,
    safe_ratio,
)

Formula = Callable[[Settings, History], str]

FORMULAS: dict[str, Formula] = {}


def _output(formula: Formula) -> Formula:
    FORMULAS[formula.__name__] = formula
    return formula


def _rolling_mean(history: History, period: int) -> str:
    return f"({history.last(period, 'sum(_price)')} / {period})"


def _rolling_weighted_mean(history: History, weights: Sequence[int]) -> str:
    """Build a weighted moving average, with `weights` ordered from the current bar to the oldest."""
    terms = (
        f"{weight} * {history.ago('_price', lag)}" for lag, weight in enumerate(weights)
    )
    return f"({' + '.join(terms)}) / {sum(weights)}"


def _rolling_midpoint(
    history: History, period: int, high_col: str, low_col: str
) -> str:
    return after_warm_up(
        period - 1,
        f"({history.last(period, f'max({high_col})')} + {history.last(period, f'min({low_col})')}) / 2",
    )


def _band_width(s: Settings, history: History) -> str:
    return f"{s.band_deviations} * {history.last(s.period, 'stddev_pop(_price)')}"


def _aroon_score(history: History, period: int, expr: str) -> str:
    """Score how recently `expr` peaked, from 100 (current bar) to 0 (`period` bars ago). Ties use the latest bar."""
    peak = history.last(period + 1, f"max(struct({expr}, {BAR_NO}))")
    return after_warm_up(
        period, f"100 * ({period} - ({BAR_NO} - {peak}.{BAR_NO})) / {period}"
    )


@_output
def sma(s: Settings, history: History) -> str:
    """Simple moving average."""
    return after_warm_up(s.period - 1, _rolling_mean(history, s.period))


@_output
def wma(s: Settings, history: History) -> str:
    """Weighted moving average: weights decrease linearly with age."""
    return _rolling_weighted_mean(history, range(s.period, 0, -1))


@_output
def trima(s: Settings, history: History) -> str:
    """Triangular moving average: weights peak in the middle of the period."""
    return _rolling_weighted_mean(
        history, [min(lag + 1, s.period - lag) for lag in range(s.period)]
    )


@_output
def bb_middle(s: Settings, history: History) -> str:
    """Middle Bollinger Band: the SMA."""
    return sma(s, history)


@_output
def bb_upper(s: Settings, history: History) -> str:
    """Upper Bollinger Band: the SMA plus a multiple of the population standard deviation."""
    return f"{sma(s, history)} + {_band_width(s, history)}"


@_output
def bb_lower(s: Settings, history: History) -> str:
    """Lower Bollinger Band: the SMA minus a multiple of the population standard deviation."""
    return f"{sma(s, history)} - {_band_width(s, history)}"


@_output
def midpoint(s: Settings, history: History) -> str:
    """Midpoint of the period's highest and lowest source prices."""
    return _rolling_midpoint(history, s.period, "_price", "_price")


@_output
def midprice(s: Settings, history: History) -> str:
    """Midpoint of the period's highest high and lowest low."""
    return _rolling_midpoint(history, s.period, "high", "low")


@_output
def willr(s: Settings, history: History) -> str:
    """Williams %R: where the close lies between the period's highest high (0) and lowest low (-100)."""
    highest_high = history.last(s.period, "max(high)")
    lowest_low = history.last(s.period, "min(low)")
    return after_warm_up(
        s.period - 1,
        safe_ratio(f"100 * (close - {highest_high})", f"{highest_high} - {lowest_low}"),
    )


@_output
def apo(s: Settings, history: History) -> str:
    """Absolute price oscillator: the fast SMA minus the slow SMA."""
    return after_warm_up(
        s.slow_period - 1,
        f"{_rolling_mean(history, s.fast_period)} - {_rolling_mean(history, s.slow_period)}",
    )


@_output
def ppo(s: Settings, history: History) -> str:
    """Percentage price oscillator: the APO as a percentage of the slow SMA."""
    return after_warm_up(
        s.slow_period - 1,
        safe_ratio(f"100 * {apo(s, history)}", _rolling_mean(history, s.slow_period)),
    )


@_output
def mom(s: Settings, history: History) -> str:
    """Momentum: the price change over one period."""
    return f"(_price - {history.ago('_price', s.period)})"


@_output
def roc(s: Settings, history: History) -> str:
    """Rate of change: the percentage price change over one period."""
    return after_warm_up(
        s.period,
        safe_ratio(f"100 * {mom(s, history)}", history.ago("_price", s.period)),
    )


@_output
def rocr(s: Settings, history: History) -> str:
    """Rate of change ratio: the price divided by the price one period earlier."""
    return after_warm_up(
        s.period, safe_ratio("_price", history.ago("_price", s.period))
    )


@_output
def bop(s: Settings, history: History) -> str:
    """Balance of power: the change from open to close as a fraction of the bar's range."""
    return safe_ratio("close - open", "high - low")


@_output
def cmo(s: Settings, history: History) -> str:
    """Chande momentum oscillator: gains minus losses, as a percentage of gains plus losses."""
    net_change = history.last(s.period, f"sum({PRICE_CHANGE})")
    total_abs_change = history.last(s.period, f"sum(abs({PRICE_CHANGE}))")
    return after_warm_up(s.period, f"100 * {safe_ratio(net_change, total_abs_change)}")


@_output
def aroon_up(s: Settings, history: History) -> str:
    """Aroon Up: how recently the period's highest high occurred."""
    return _aroon_score(history, s.period, "high")


@_output
def aroon_down(s: Settings, history: History) -> str:
    """Aroon Down: how recently the period's lowest low occurred."""
    return _aroon_score(history, s.period, "-low")


@_output
def aroonosc(s: Settings, history: History) -> str:
    """Aroon oscillator: Aroon Up minus Aroon Down."""
    return f"{aroon_up(s, history)} - {aroon_down(s, history)}"


@_output
def mfi(s: Settings, history: History) -> str:
    """Money flow index: positive money flow as a percentage of positive plus negative money flow."""
    typical_price = "(high + low + close) / 3"
    price_change = f"{typical_price} - (_last_high + _last_low + _last_close) / 3"
    inflow = history.last(
        s.period, f"sum(IF({price_change} >= {EPSILON}, {typical_price} * volume, 0))"
    )
    outflow = history.last(
        s.period, f"sum(IF({price_change} <= -{EPSILON}, {typical_price} * volume, 0))"
    )
    return after_warm_up(
        s.period, f"100 * {safe_ratio(inflow, f'{inflow} + {outflow}')}"
    )


@_output
def ultosc(s: Settings, history: History) -> str:
    """Ultimate oscillator: buying pressure over three periods, weighted 4, 2 and 1."""
    short, medium, long = (
        safe_ratio(
            history.last(period, f"sum(close - {TRUE_LOW})"),
            history.last(period, f"sum({TRUE_RANGE})"),
        )
        for period in s.ultosc_periods
    )
    return after_warm_up(
        max(s.ultosc_periods), f"100 * (4 * {short} + 2 * {medium} + {long}) / 7"
    )


@_output
def trange(s: Settings, history: History) -> str:
    """True range."""
    return TRUE_RANGE


@_output
def ad(s: Settings, history: History) -> str:
    """Accumulation/distribution line."""
    return accumulation_distribution(history)


@_output
def obv(s: Settings, history: History) -> str:
    """On-balance volume: cumulative volume, signed by the change in close. The sum is exact."""
    return history.so_far(
        "sum(volume * coalesce(bigint(sign(close - _last_close)), 1))"
    )
