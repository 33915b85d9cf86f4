"""Incrementally update the wide feature table."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from barcast.columns import INDICATORS, KEYS
from barcast.functions.sql import lookup
from barcast.indicators import Settings
from barcast.operators.bars import is_usable_bar
from barcast.operators.features import features_from_bars
from barcast.operators.versions import keep_latest
from barcast.operators.vwap import compute_daily_vwap_from_ticks
from barcast.sources import files
from barcast.sources.partitioned import Layout, PartitionedTable
from barcast.sources.scratch import cached, checkpoint_rows
from barcast.sources.tables import SCHEMAS, wide_schema

# Broadcast up to this many symbols to avoid shuffling a table just to filter it by symbol.
MAX_BROADCAST_SYMBOLS = 1_000_000


class FeatureTable:
    """Maintains the wide feature table from a stream of the provider's weekly bars, using static `ticks` for VWAP.

    Each batch recomputes only its own symbols from the bar log and rewrites the periods from the earliest
    change onward. A correction with a missing price deletes that week's row, matching the batch table.

    Feature rows are much larger than the source bars, so they are written directly, without a shuffle or
    staging. Periods left partially written by an interruption are recomputed from the log.
    """

    def __init__(
        self,
        ticks: DataFrame,
        folder: str,
        layout: Layout = Layout(),
        indicators: Sequence[str] = INDICATORS,
        settings: Settings = Settings(),
    ):
        spark = ticks.sparkSession
        self._indicators = indicators
        self._settings = settings
        self._vwap_by_day = checkpoint_rows(compute_daily_vwap_from_ticks(ticks))
        layout = layout.settled(spark, folder)
        self._bucket = f"string({layout.bucket})"
        self._log = PartitionedTable(
            spark,
            f"{folder}/arrivals",
            SCHEMAS["weekly_bars"],
            {"bucket": layout.bucket},
        )
        self.table = PartitionedTable(
            spark, f"{folder}/features", wide_schema(indicators), layout.levels("ts")
        )
        self._spark = spark
        self._unfinished = f"{folder}/_unfinished"

    def update(self, batch: DataFrame) -> None:
        """Log a micro-batch of bars, recover any interrupted update, and recompute the affected features."""
        self._log.append(batch)
        self.table.recover()
        if pending_json := files.read_marker(self._spark, self._unfinished):
            pending_periods = json.loads(pending_json)
            self._revise(
                pending_periods,
                self._log.read([(bucket,) for bucket in pending_periods]),
            )
        if start_periods := self.table.first_partitions(batch.filter("ts IS NOT NULL")):
            files.write_marker(self._spark, self._unfinished, json.dumps(start_periods))
            self._revise(start_periods, batch)
            self._log.compact(
                [(bucket,) for bucket in start_periods], _deduplicate_bars
            )

    def _revise(self, start_periods: Mapping[str, str], bars: DataFrame) -> None:
        """Recompute the symbols in `bars` from each bucket's start period onward, then clear the recovery marker."""
        stale_partitions = sorted(
            {*self.table.partitions_from(start_periods), *start_periods.items()}
        )
        start_date = lookup(self._bucket, start_periods, "date")
        log_df = self._log.read(list(zip(start_periods)))
        with cached(bars.select("symbol").distinct()) as distinct_df:
            symbols_df = (
                broadcast(distinct_df)
                if distinct_df.count() <= MAX_BROADCAST_SYMBOLS
                else distinct_df
            )
            history_df = _deduplicate_bars(
                log_df.join(symbols_df, "symbol", "left_semi")
            )
            recomputed_df = self.compute(history_df, symbols_df).filter(
                col("ts") >= start_date
            )
            unchanged_df = self.table.read(stale_partitions).join(
                symbols_df, "symbol", "left_anti"
            )
            self.table.overwrite(
                stale_partitions, unchanged_df.unionByName(recomputed_df), regroup=False
            )
        files.write_marker(self._spark, self._unfinished, "")

    def compute(self, history_df: DataFrame, symbols_df: DataFrame) -> DataFrame:
        """Compute feature rows from the full, deduplicated bar history of the given symbols."""
        bars = history_df.filter(is_usable_bar())
        vwap_df = self._vwap_by_day.join(symbols_df, "symbol", "left_semi")
        return features_from_bars(bars, vwap_df, self._indicators, self._settings)


def _deduplicate_bars(bars: DataFrame) -> DataFrame:
    return keep_latest(bars, KEYS, "bar_id")
