"""Queries that combine and check the provider's price and indicator series."""

from pyspark.sql import DataFrame, SparkSession

from barcast.columns import FEATURES, KEYS, TARGET, TRENDING_INDICATORS
from barcast.functions.numeric import is_complete
from barcast.jobs.wide_file import read_wide_file
from barcast.models.scoring import score_rows
from barcast.models.store import load_models
from barcast.operators import series
from barcast.operators.features import pack_indicators
from barcast.operators.refresh import (
    parse_latest_series,
    compute_staleness,
    get_latest_responses,
)
from barcast.operators.responses import failure_reason
from barcast.sources.catalog import Catalog
from barcast.sources.csv_files import write_csv
from barcast.sources.scratch import checkpoint_rows, new_scratch_path
from barcast.sources.tables import read_table


def format_trending_series(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join stored prices with the eight stored trending indicators and write the result to `output` as CSV."""
    catalog = Catalog.read(spark, data_dir).only(TRENDING_INDICATORS)
    output = output or new_scratch_path(spark, "trending-series")
    write_csv(
        series.combine_by_date(_read_stored_series(spark, data_dir, catalog), catalog),
        output,
    )
    return read_wide_file(spark, output, TRENDING_INDICATORS)


def responses_to_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide table from the raw responses of each series' latest refresh, bypassing the store."""
    catalog = Catalog.read(spark, data_dir)
    responses = read_table(spark, data_dir, "responses")
    latest_responses = checkpoint_rows(
        get_latest_responses(responses.filter(failure_reason(catalog).isNull()))
    )
    latest_series = series.Series.unstacked(
        parse_latest_series(responses, latest_responses, catalog)
    )
    return pack_indicators(series.combine_by_date(latest_series, catalog))


def combine_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all series by row position, newest first, and count the series with mismatched dates."""
    catalog = Catalog.read(spark, data_dir)
    return pack_indicators(
        series.combine_by_position(
            _read_stored_series(spark, data_dir, catalog), catalog
        )
    )


def combine_cross_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and correctly matched rows of a join without the date key, per symbol and series."""
    return series.unkeyed_combine_size(
        _read_stored_series(spark, data_dir, Catalog.read(spark, data_dir))
    )


def score_stored_series(
    spark: SparkSession, data_dir: str, models: str | None = None
) -> DataFrame:
    """Join the stored series by date and run all three saved models on every week that has all features."""
    catalog = Catalog.read(spark, data_dir)
    saved_models = load_models(spark, models or data_dir)
    wide_table = series.combine_by_date(
        _read_stored_series(spark, data_dir, catalog), catalog
    )
    return score_rows(
        wide_table.filter(is_complete(FEATURES)), saved_models, (*KEYS, TARGET)
    )


def series_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which stored indicator series are missing or stale (ending before their symbol's latest price)."""
    points = read_table(spark, data_dir, "indicator_points")
    bars = read_table(spark, data_dir, "weekly_bars")
    return compute_staleness(points, bars, Catalog.read(spark, data_dir))


def _read_stored_series(
    spark: SparkSession, data_dir: str, catalog: Catalog
) -> series.Series:
    bars = read_table(spark, data_dir, "weekly_bars")
    points = read_table(spark, data_dir, "indicator_points")
    return series.current_series(bars, points, catalog)
