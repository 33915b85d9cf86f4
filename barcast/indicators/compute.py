"""Append selected indicator columns to a DataFrame of bars."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from barcast.columns import indicator_columns
from barcast.functions.sql import select_columns
from barcast.indicators.recursive import build_recurrences
from barcast.indicators.scan import compute_recurrences
from barcast.indicators.settings import Settings
from barcast.indicators.terms import History
from barcast.indicators.windowed import FORMULAS


def add_indicators(
    bars: DataFrame,
    indicators: Iterable[str],
    settings: Settings = Settings(),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Append the given indicators to `bars` as double columns.

    Bars must be unique on symbol and ts and have no missing prices; `get_current_bars` and `weekly_bars`
    both guarantee this. Each indicator is null during its warm-up period, and later bars never change
    earlier values.

    Spark cannot prune or reorder columns within the Arrow pass. To get a subset of the output or a
    different column order, passing `columns` is cheaper than selecting afterwards.
    """
    output_columns = indicator_columns(indicators)
    if "vwap" in output_columns:
        raise ValueError("VWAP needs intraday bars; see barcast.operators.vwap")
    windows = History(settings)
    columns = list(columns or [*bars.columns, *output_columns])
    window_exprs = {
        name: FORMULAS[name](settings, windows)
        for name in output_columns
        if name in FORMULAS
    }
    recurrences = [
        rec
        for rec in build_recurrences(settings, windows)
        if set(rec.outputs) & set(output_columns)
    ]

    result = windows.attach(bars)
    result = result.selectExpr(
        "*", *(f"double({sql}) AS {name}" for name, sql in window_exprs.items())
    )
    return (
        compute_recurrences(result, columns, recurrences, settings)
        if recurrences
        else select_columns(result, columns)
    )
