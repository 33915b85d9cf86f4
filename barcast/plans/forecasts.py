"""Queries that evaluate recorded forecasts against actual prices."""

from pyspark.sql import DataFrame, SparkSession

from barcast.jobs.forecasting import replay_forecasts
from barcast.models.store import load_models
from barcast.operators import errors
from barcast.operators.features import features_from_prices
from barcast.sources.scratch import new_scratch_path
from barcast.sources.tables import read_table, write_table


def publish_error_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each forecast with its actual price and running RMSE to `output`, partitioned by model."""
    forecasts = (
        errors.with_actuals(*_read_inputs(spark, data_dir))
        .filter("prediction IS NOT NULL")
        .drop("forecast_id")
    )
    return write_table(
        errors.with_running_error(forecasts),
        output or new_scratch_path(spark, "error-log"),
        ["model"],
    )


def bars_to_error_log(
    spark: SparkSession,
    data_dir: str,
    models: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Compute features from raw prices, forecast every week with the saved models and write the error log."""
    saved_models = load_models(spark, models or data_dir)
    bars = read_table(spark, data_dir, "weekly_bars")
    ticks = read_table(spark, data_dir, "ticks")
    error_log = replay_forecasts(features_from_prices(bars, ticks), bars, saved_models)
    return write_table(
        error_log, output or new_scratch_path(spark, "error-log"), ["model"]
    )


def forecast_error_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each model's error across all symbols, per week and overall."""
    return errors.error_by_week(errors.with_actuals(*_read_inputs(spark, data_dir)))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models by RMSE per symbol and flag those that beat the naive baseline (the previous week's price)."""
    return errors.leaderboard(*_read_inputs(spark, data_dir))


def forecast_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's relative error quantiles.

    These show the typical and tail errors that a pooled RMSE hides when prices differ widely.
    """
    return errors.error_quantiles(errors.with_actuals(*_read_inputs(spark, data_dir)))


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    forecasts = read_table(spark, data_dir, "forecasts")
    return forecasts, errors.bars_in_reach(
        read_table(spark, data_dir, "weekly_bars"), forecasts
    )
