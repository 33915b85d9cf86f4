"""Incrementally compute trending indicators for each symbol as an append-only stream.

Per-symbol state has a fixed size: recent prices, four moving averages and two running totals. The cost
of a micro-batch therefore does not grow with history. The formulas match `barcast.indicators`, but
resume from the saved state instead of recomputing from the first bar.
"""

from collections.abc import Iterable, Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_from_unix_date, unix_date
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from barcast.columns import (
    INTRADAY_SERIES,
    OHLCV,
    TRENDING_INDICATORS,
    indicator_columns,
)
from barcast.indicators import Settings
from barcast.indicators.smoothing import exponential_smooth, safe_divide
from barcast.streaming.runner import start_parquet_sink, await_queries

COLUMNS = indicator_columns(
    name for name in TRENDING_INDICATORS if name != INTRADAY_SERIES
)

_VALUES_SCHEMA = ", ".join(f"{name} double" for name in COLUMNS)
_OUTPUT_SCHEMA = f"symbol string, day int, bar_id bigint, {_VALUES_SCHEMA}"
_STATE_SCHEMA = """
    day int, bars bigint, close double, ad double, obv bigint, averages array<double>,
    prices array<double>, highs array<double>, lows array<double>"""
_MAX_BUFFERED_ARROW_BATCHES = 50


class _IndicatorState(NamedTuple):
    """State accumulated from a symbol's accepted bars. The defaults are the initial state for a new symbol."""

    day: int = -(2**31)
    bars: int = 0
    close: float = -np.inf
    ad: float = 0.0
    obv: int = 0
    averages: Iterable[float] = (0.0,) * 4
    prices: Iterable[float] = ()
    highs: Iterable[float] = ()
    lows: Iterable[float] = ()


def extend_indicators(bars_df: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Return one row of indicators per accepted bar. The input stream must arrive in `bar_id` order.

    A bar is accepted if it has no missing OHLCV values and its week is later than the last accepted week
    for its symbol, so duplicates, corrections and late-arriving bars are dropped.
    """

    def deduplicate_partition(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return map(_keep_first_per_week, batched(chunks, _MAX_BUFFERED_ARROW_BATCHES))

    def update_group(
        _key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        indicator_state = (
            _IndicatorState(*state.get) if state.exists else _IndicatorState()
        )
        bars = _filter_in_order_bars(chunks, indicator_state.day)
        if len(bars):
            values, indicator_state = _advance(indicator_state, bars, settings)
            state.update(tuple(indicator_state))
            yield pd.DataFrame(
                {
                    **{
                        name: bars[name].to_numpy()
                        for name in ("symbol", "day", "bar_id")
                    },
                    **values,
                }
            )

    valid_df = bars_df.na.drop(subset=OHLCV).select(
        "symbol", unix_date("ts").alias("day"), "bar_id", *OHLCV
    )
    # Deduplicate by symbol and week within each task before the shuffle to limit skew from hot symbols.
    return (
        valid_df.mapInPandas(deduplicate_partition, valid_df.schema)
        .groupBy("symbol")
        .applyInPandasWithState(
            update_group,
            _OUTPUT_SCHEMA,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .select("symbol", date_from_unix_date("day").alias("ts"), "bar_id", *COLUMNS)
    )


def run_indicator_log(
    bars_df: DataFrame, path: str, checkpoint: str, trigger_interval: str | None = None
) -> None:
    """Append each accepted bar's indicators to the Parquet directory at `path`, exactly once."""
    await_queries(
        start_parquet_sink(
            extend_indicators(bars_df), path, checkpoint, trigger_interval
        )
    )


def read_indicator_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the rows committed by `run_indicator_log`."""
    return spark.read.schema(
        f"symbol string, ts date, bar_id bigint, {_VALUES_SCHEMA}"
    ).parquet(path)


def _keep_first_per_week(chunks: Iterable[pd.DataFrame]) -> pd.DataFrame:
    """Deduplicate by symbol and week, keeping the lowest `bar_id` since only the first arrival can be accepted."""
    return pd.concat(chunks).sort_values("bar_id").drop_duplicates(["symbol", "day"])


def _filter_in_order_bars(
    chunks: Iterable[pd.DataFrame], last_day: int
) -> pd.DataFrame:
    """Return one symbol's bars dated after `last_day` and after all earlier arrivals, oldest first.

    A bar rejected within a subset of rows would also be rejected in the full set, so filtering runs
    after each chunk and only the bars accepted so far are buffered.
    """
    bars = None
    for chunk in chunks:
        bars = chunk if bars is None else pd.concat([bars, chunk])
        arrival_order = bars["bar_id"].to_numpy().argsort()
        days = bars["day"].to_numpy()[arrival_order]
        bars = bars.take(
            arrival_order[days > np.maximum.accumulate(np.append(last_day, days[:-1]))]
        )
    return bars


def _resume_ema(
    values: np.ndarray, counts: np.ndarray, period: int, prev_ema: float
) -> np.ndarray:
    """Resume an EMA from `prev_ema`, using the cumulative mean for the first `period` values of the series."""
    alpha = np.where(counts > period, 2 / (period + 1), 1 / np.maximum(counts, 1))
    return exponential_smooth(
        np.append(prev_ema, values), np.append(0.0, alpha), 0, prev_ema
    )[1:]


def _sliding_windows(
    history: Iterable[float], values: np.ndarray, period: int
) -> np.ndarray:
    """Return a window of each value and its `period` preceding values, zero-padded before the first bar."""
    return sliding_window_view(
        np.append(history or np.zeros(period), values), period + 1
    )


def _advance(
    state: _IndicatorState, bars: pd.DataFrame, cfg: Settings
) -> tuple[dict[str, np.ndarray], _IndicatorState]:
    price, high, low, close, volume = (
        bars[name].to_numpy() for name in (cfg.source, *OHLCV[1:])
    )
    bar_counts = state.bars + np.arange(1, len(bars) + 1)

    def after(warm_up: int, **indicators: np.ndarray) -> dict[str, np.ndarray]:
        return {
            name: np.where(bar_counts > warm_up, series, np.nan)
            for name, series in indicators.items()
        }

    prices = _sliding_windows(state.prices, price, cfg.period)
    highs = _sliding_windows(state.highs, high, cfg.period)
    lows = _sliding_windows(state.lows, low, cfg.period)
    mean = prices[:, 1:].mean(axis=1)
    width = cfg.band_deviations * (prices[:, 1:] - price[:, None]).std(axis=1)
    up, down = (
        100 * (cfg.period - windows[:, ::-1].argmax(axis=1)) / cfg.period
        for windows in (highs, -lows)
    )

    periods = (cfg.period, cfg.fast_period, cfg.slow_period)
    macd_warm_up = cfg.slow_period - 1
    ema, fast_ema, slow_ema = (
        _resume_ema(price, bar_counts, *ema_args)
        for ema_args in zip(periods, state.averages)
    )
    macd = fast_ema - slow_ema
    signal = _resume_ema(
        macd, bar_counts - macd_warm_up, cfg.signal_period, state.averages[-1]
    )

    ad = np.append(
        state.ad, safe_divide(volume * ((close - low) - (high - close)), high - low)
    ).cumsum()[1:]
    obv = (
        state.obv
        + (np.sign(np.diff(close, prepend=state.close)).astype(int) * volume).cumsum()
    )

    values = {
        **after(
            cfg.period - 1,
            sma=mean,
            ema=ema,
            bb_upper=mean + width,
            bb_middle=mean,
            bb_lower=mean - width,
        ),
        **after(
            macd_warm_up + cfg.signal_period - 1,
            macd=macd,
            macd_signal=signal,
            macd_hist=macd - signal,
        ),
        **after(cfg.period, aroon_up=up, aroon_down=down),
        **after(0, ad=ad, obv=obv),
    }
    latest = (
        series[-1].item()
        for series in (bars["day"].to_numpy(), bar_counts, close, ad, obv)
    )
    averages = [series[-1].item() for series in (ema, fast_ema, slow_ema, signal)]
    return values, _IndicatorState(
        *latest,
        averages,
        *(windows[-1, 1:].tolist() for windows in (prices, highs, lows)),
    )
