"""Shared building blocks for indicator formulas.

Formulas are Spark SQL strings, so they read like their definitions and are passed to Spark in a single call.
"""

from pyspark.sql import DataFrame

from barcast.indicators.settings import EPSILON, Settings

BAR_NO = "_bar_no"

_SYMBOL_WINDOW_SPEC = "PARTITION BY symbol ORDER BY ts"


def after_warm_up(warm_up_bars: int, expr: str) -> str:
    """Mask `expr` with null for each symbol's first `warm_up_bars` bars."""
    return f"IF({BAR_NO} > {warm_up_bars}, {expr}, NULL)"


def safe_ratio(numerator: str, denominator: str, if_zero: int = 0) -> str:
    """Build a division that falls back to `if_zero` if the denominator is 0 or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), {if_zero})"


def _directional_movement(move: str, opposite_move: str) -> str:
    return after_warm_up(
        1, f"IF(({move}) - greatest({opposite_move}, 0) > {EPSILON}, {move}, 0)"
    )


# Change in the source price since the previous bar.
PRICE_CHANGE = "(_price - _last_price)"

# The bar's low and range, extended to the previous close.
TRUE_LOW = "least(low, _last_close)"
TRUE_RANGE = after_warm_up(1, f"greatest(high, _last_close) - {TRUE_LOW}")

# Directional movement (+DM and -DM) relative to the previous bar. Only the larger move counts.
UP_MOVE = _directional_movement("high - _last_high", "_last_low - low")
DOWN_MOVE = _directional_movement("_last_low - low", "high - _last_high")


class History:
    """Collects and deduplicates the per-symbol window expressions used by formulas.

    Spark evaluates every occurrence of a window expression separately. The registry assigns each distinct
    expression a column alias, so one shared by several indicators is computed only once.
    """

    def __init__(self, settings: Settings):
        self._source = settings.source
        self._names: dict[str, str] = {}

    def ago(self, expr: str, offset: int) -> str:
        """Lag `expr` by `offset` bars."""
        return (
            self._named(f"lag({expr}, {offset}) OVER ({_SYMBOL_WINDOW_SPEC})")
            if offset
            else expr
        )

    def last(self, window_size: int, aggregate: str) -> str:
        """Register a rolling aggregate over the last `window_size` bars, including the current one."""
        return self._named(
            f"{aggregate} OVER ({_SYMBOL_WINDOW_SPEC} ROWS {window_size - 1} PRECEDING)"
        )

    def so_far(self, aggregate: str) -> str:
        """Register a cumulative aggregate from the symbol's first bar through the current one."""
        return self._named(
            f"{aggregate} OVER ({_SYMBOL_WINDOW_SPEC} ROWS UNBOUNDED PRECEDING)"
        )

    def attach(self, bars: DataFrame) -> DataFrame:
        """Add the bar number, `_price`, the previous bar's prices and all registered window columns."""
        lag_columns = {
            "price": self._source,
            "high": "high",
            "low": "low",
            "close": "close",
        }
        return bars.selectExpr(
            "*",
            f"`{self._source}` AS _price",
            f"row_number() OVER ({_SYMBOL_WINDOW_SPEC}) AS {BAR_NO}",
            *(
                f"lag(`{column}`) OVER ({_SYMBOL_WINDOW_SPEC}) AS _last_{name}"
                for name, column in lag_columns.items()
            ),
        ).selectExpr(
            "*",
            *(f"{window_expr} AS {name}" for window_expr, name in self._names.items()),
        )

    def _named(self, window_expr: str) -> str:
        return self._names.setdefault(window_expr, f"_window_{len(self._names)}")


def efficiency_ratio(settings: Settings, history: History) -> str:
    """Divide the period's absolute net change by its sum of absolute changes. A flat price gives 1."""
    total_abs_change = history.last(settings.period, f"sum(abs({PRICE_CHANGE}))")
    return safe_ratio(
        f"abs(_price - {history.ago('_price', settings.period)})",
        total_abs_change,
        if_zero=1,
    )


def accumulation_distribution(history: History) -> str:
    """Compute cumulative volume, weighting each bar from -1 to 1 by where it closed within its range."""
    money_flow_volume = safe_ratio(
        "volume * ((close - low) - (high - close))", "high - low"
    )
    return history.so_far(f"sum({money_flow_volume})")
