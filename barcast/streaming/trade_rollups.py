"""Incremental aggregates of the trade feed that accept arbitrarily late ticks.

No watermark bounds how late a tick may be redelivered, so tick IDs cannot be kept in streaming state. Instead,
trades are logged by period and each batch recomputes only the affected aggregate rows. The cost depends on
the tick count for those symbols and weeks or days, not on the length of the feed's history.
"""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set

from barcast.functions.dates import utc_date, week_start
from barcast.operators.bars import (
    build_intraday_bars,
    is_valid_tick,
    clean_ticks,
    weekly_bars,
)
from barcast.operators.vwap import compute_daily_vwap, build_weekly_bars_with_vwap
from barcast.sources.partitioned import Layout, PartitionedTable
from barcast.sources.scratch import cached

_TRADES_SCHEMA = "tick_id bigint, symbol string, ts timestamp, price double, size bigint, row_date date"


class TradeRollup(ABC):
    """Maintains an aggregate table in `folder` with one row per symbol and `date_column` value."""

    name: str
    schema: str
    date_column: str

    def __init__(self, spark: SparkSession, folder: str, layout: Layout = Layout()):
        layout = layout.settled(spark, folder)
        self._log = PartitionedTable(
            spark, f"{folder}/trades", _TRADES_SCHEMA, layout.levels("row_date")
        )
        self.table = PartitionedTable(
            spark, f"{folder}/{self.name}", self.schema, layout.levels(self.date_column)
        )

    @abstractmethod
    def row_date(self) -> Column:
        """Return the date of the aggregate row that a tick belongs to."""

    @abstractmethod
    def roll_up(self, unique_trades: DataFrame) -> DataFrame:
        """Aggregate trades into table rows. The input contains all trades for the affected symbols and periods."""

    def update(self, ticks: DataFrame) -> None:
        """Log a batch's valid ticks and recompute the affected aggregates."""
        valid_ticks = ticks.filter(is_valid_tick()).withColumn(
            "row_date", self.row_date()
        )
        self._log.append(valid_ticks)
        with cached(valid_ticks.select("symbol", "row_date").distinct()) as keys:
            partitions = self._log.partitions_of(keys)
            # Inline the dates as literals so predicate pushdown can skip unrelated files and row groups.
            dates = keys.agg(collect_set("row_date")).first()[0]
            date_filter = (
                f"row_date IN ({', '.join(f"DATE '{day}'" for day in dates) or 'NULL'})"
            )
            trades = (
                self._log.read(partitions)
                .filter(date_filter)
                .join(keys, keys.columns, "left_semi")
            )
            self.table.replace(
                partitions,
                keys.toDF("symbol", self.date_column),
                self.roll_up(clean_ticks(trades)),
            )
        self._log.compact(partitions, lambda df: df.distinct())


class WeeklyBars(TradeRollup):
    """Weekly bars, including the current partial week."""

    name = "weekly_bars"
    schema = """
        symbol string, ts date, open double, high double, low double, close double,
        volume bigint, tick_count bigint"""
    date_column = "ts"

    def row_date(self) -> Column:
        return week_start("ts")

    def roll_up(self, unique_trades: DataFrame) -> DataFrame:
        return weekly_bars(unique_trades)


class WeeklyBarsWithVwap(WeeklyBars):
    """Weekly bars with each week's last volume-weighted average price (VWAP)."""

    schema = "symbol string, ts date, open double, high double, low double, close double, volume bigint, vwap double"

    def roll_up(self, unique_trades: DataFrame) -> DataFrame:
        return build_weekly_bars_with_vwap(build_intraday_bars(unique_trades))


class DailyVwap(TradeRollup):
    """Daily VWAP, computed from the day's 15-minute bars so far."""

    name = "daily_vwap"
    schema = (
        "symbol string, trade_date date, bar_count int, day_volume bigint, vwap double"
    )
    date_column = "trade_date"

    def row_date(self) -> Column:
        return utc_date("ts")

    def roll_up(self, unique_trades: DataFrame) -> DataFrame:
        return compute_daily_vwap(build_intraday_bars(unique_trades))
