"""Queries that build the wide feature table without using the provider's indicators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barcast.columns import INDICATORS, TRENDING_INDICATORS
from barcast.indicators import Settings
from barcast.operators.features import (
    features_from_prices,
    features_from_trades,
    pack_indicators,
)
from barcast.sources.scratch import new_scratch_path
from barcast.sources.tables import read_table, write_table


def feature_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    indicators: Sequence[str] = INDICATORS,
    settings: Settings = Settings(),
) -> DataFrame:
    """Return the provider's weekly prices with indicators computed from them, and the target as the last column.

    The table is written to `output` with one column per indicator, and returned with them packed into an array.
    """
    bars_df = read_table(spark, data_dir, "weekly_bars")
    ticks_df = read_table(spark, data_dir, "ticks")
    features_df = features_from_prices(bars_df, ticks_df, indicators, settings)
    return pack_indicators(
        write_table(features_df, output or new_scratch_path(spark, "feature-table"))
    )


def trending_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provider's weekly prices with the eight trending indicators computed from them."""
    bars_df = read_table(spark, data_dir, "weekly_bars")
    ticks_df = read_table(spark, data_dir, "ticks")
    return features_from_prices(bars_df, ticks_df, TRENDING_INDICATORS)


def ticks_to_feature_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    indicators: Sequence[str] = INDICATORS,
    settings: Settings = Settings(),
) -> DataFrame:
    """Build the wide table (bars, adjusted close and indicators) from trades and corporate actions only.

    The table is written to `output` with one column per indicator, and returned with them packed into an array.
    """
    ticks_df = read_table(spark, data_dir, "ticks")
    actions_df = read_table(spark, data_dir, "corporate_actions")
    features_df = features_from_trades(ticks_df, actions_df, indicators, settings)
    return pack_indicators(
        write_table(features_df, output or new_scratch_path(spark, "feature-table"))
    )
