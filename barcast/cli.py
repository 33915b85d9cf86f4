"""Run barcast's queries, batch jobs and streaming jobs. `barcast COMMAND --help` describes each."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from barcast.columns import INDICATORS, OHLCV
from barcast.indicators import Settings
from barcast.jobs.database import (
    LoadError,
    export_wide_table,
    push_folder,
    summarize_tables,
)
from barcast.jobs.forecasting import (
    to_forecast_records,
    forecast_next_week,
    score_symbol_histories,
)
from barcast.jobs.refresh import (
    archive_responses,
    read_archived_responses,
    create_store,
    refresh_store,
)
from barcast.jobs.training import train_and_save
from barcast.jobs.wide_file import format_series, read_feature_rows
from barcast.models.boosting import BoostingSettings
from barcast.models.settings import TrainingSettings
from barcast.models.store import ModelError
from barcast.models.symbol_models import train_symbol_models
from barcast.operators.dataset import build_examples
from barcast.plans.features import feature_table, ticks_to_feature_table
from barcast.plans.forecasts import bars_to_error_log, publish_error_log
from barcast.plans.registry import all_queries
from barcast.session import build_session
from barcast.sources.catalog import Catalog
from barcast.sources.database import Database
from barcast.sources.partitioned import GRAINS, Layout
from barcast.sources.series_store import SHARDS
from barcast.sources.symbol_files import describe_files, read_symbol_files
from barcast.sources.tables import read_table, stream_table, write_table
from barcast.streaming.error_log import ErrorLog, union_forecasts_and_prices
from barcast.streaming.features import FeatureTable
from barcast.streaming.forecasts import RefreshForecasts, TradeForecasts
from barcast.streaming.indicators import run_indicator_log
from barcast.streaming.intraday import run_intraday_bars, send_heartbeat
from barcast.streaming.latest_rows import run_latest_rows
from barcast.streaming.refresh import RefreshLoop
from barcast.streaming.runner import Updatable, run_updates
from barcast.streaming.scoring import EvaluationLog, PredictionLog
from barcast.streaming.trade_rollups import DailyVwap, WeeklyBars
from barcast.streaming.warehouse import ForecastResults, WeeklyPrices

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame | None]

_MAX_DISPLAY_ROWS = 100

# Option definitions shared by all commands. Options without a default are required.
_OPTIONS: dict[str, dict] = {
    "name": {
        "help": "the query to run: %(choices)s",
        "choices": sorted(all_queries()),
        "metavar": "NAME",
    },
    "data": {"help": "folder of the input tables, each as <name>.parquet"},
    "output": {"help": "folder to write to"},
    "save": {
        "help": "write the result to this Parquet folder instead of showing its first rows",
        "default": None,
    },
    "indicators": {
        "help": "indicator series, all 46 by default",
        "nargs": "+",
        "default": INDICATORS,
    },
    "period": {
        "help": "bars that an indicator looks back",
        "type": int,
        "default": Settings.period,
    },
    "source": {
        "help": "the price that indicators follow",
        "choices": OHLCV[:-1],
        "default": Settings.source,
    },
    "boosted-trees": {
        "help": "how many trees to boost",
        "type": int,
        "default": BoostingSettings.trees,
    },
    "scale-forest": {
        "help": "scale the forest's features to 0 to 1",
        "action": "store_true",
        "default": False,
    },
    "store": {"help": "folder of the stored series"},
    "shards": {
        "help": "how many groups of symbols a new store has",
        "type": int,
        "default": SHARDS,
    },
    "archive": {
        "help": "folder of the provider's files, each as <symbol>/<series>.csv"
    },
    "wide-file": {"help": "the wide table as a CSV or Parquet file or folder"},
    "models": {"help": "folder of the saved models"},
    "url": {"help": "JDBC URL of the database"},
    "login": {
        "help": "file of key=value connection properties, such as user and password",
        "default": None,
    },
    "gzip-output": {"help": "folder for the compressed copy"},
    "feed": {"help": "folder in which the input lands as Parquet files"},
    "price-feed": {"help": "folder in which weekly bars land as Parquet files"},
    "checkpoint": {
        "help": "folder that records the stream's progress; keep it for as long as the output"
    },
    "every": {
        "help": "keep running, with a batch at this interval, such as '10 minutes'",
        "default": None,
    },
    "files-per-batch": {
        "help": "the most files to take into one batch",
        "type": int,
        "default": None,
    },
    "grain": {
        "help": "the period of one partition of a new table",
        "choices": GRAINS,
        "default": Layout.grain,
    },
    "buckets": {
        "help": "how many groups of symbols a new table has",
        "type": int,
        "default": Layout.buckets,
    },
}
_STREAM_OPTIONS = ("feed", "output", "checkpoint", "every", "files-per-batch")
_UPSERT_OPTIONS = (*_STREAM_OPTIONS, "grain", "buckets")

_COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, options)
        return handler

    return register


@_register_command("query", "name", "data", "save")
def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run one of the predefined queries."""
    return all_queries()[args.name](spark, args.data)


@_register_command("features", "data", "output", "indicators", "period", "source")
def _features(spark: SparkSession, args: Arguments) -> None:
    """Compute the wide table from weekly prices, with VWAP from trades."""
    feature_table(
        spark,
        args.data,
        args.output,
        args.indicators,
        Settings(args.period, args.source),
    )


@_register_command(
    "features-from-trades", "data", "output", "indicators", "period", "source"
)
def _features_from_trades(spark: SparkSession, args: Arguments) -> None:
    """Compute the wide table from trades and corporate actions alone."""
    ticks_to_feature_table(
        spark,
        args.data,
        args.output,
        args.indicators,
        Settings(args.period, args.source),
    )


@_register_command("create-store", "data", "store", "shards")
def _create_store(spark: SparkSession, args: Arguments) -> None:
    """Create a series store from loaded weekly prices and indicator points."""
    bars = read_table(spark, args.data, "weekly_bars")
    points = read_table(spark, args.data, "indicator_points")
    create_store(bars, points, Catalog.read(spark, args.data), args.store, args.shards)


@_register_command("refresh", "data", "store", "indicators", "save")
def _refresh(spark: SparkSession, args: Arguments) -> DataFrame:
    """Refresh a series store from landed responses, and list the requests that failed."""
    return refresh_store(
        read_table(spark, args.data, "responses"), _catalog(spark, args), args.store
    )


@_register_command("format", "data", "store", "output", "indicators")
def _format(spark: SparkSession, args: Arguments) -> None:
    """Combine stored series into the wide CSV file."""
    format_series(spark, _catalog(spark, args), args.store, args.output)


@_register_command("archive", "data", "archive")
def _archive(spark: SparkSession, args: Arguments) -> None:
    """Archive each symbol's latest response bodies, one file per series."""
    logging.info(
        "wrote %d files",
        archive_responses(read_table(spark, args.data, "responses"), args.archive),
    )


@_register_command("restore", "archive", "data", "store", "indicators", "save")
def _restore(spark: SparkSession, args: Arguments) -> DataFrame:
    """Restore a series store from archived provider files, and list the invalid files."""
    return refresh_store(
        read_archived_responses(spark, args.archive), _catalog(spark, args), args.store
    )


@_register_command("inventory", "archive", "save")
def _inventory(spark: SparkSession, args: Arguments) -> DataFrame:
    """Summarize the files in an archive."""
    return describe_files(read_symbol_files(spark, args.archive))


@_register_command("push", "store", "url", "login", "save")
def _push(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load stored series into a database, one table per series, and summarize the tables."""
    database = _database(spark, args)
    push_folder(spark, args.store, database)
    return summarize_tables(spark, database)


@_register_command("pull", "url", "login", "data", "gzip-output", "output")
def _pull(spark: SparkSession, args: Arguments) -> None:
    """Combine a database's series tables into the wide table and export it as CSV."""
    export_wide_table(
        spark,
        _database(spark, args),
        Catalog.read(spark, args.data),
        args.gzip_output,
        args.output,
    )


@_register_command(
    "train", "wide-file", "models", "boosted-trees", "scale-forest", "save"
)
def _train(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train and save the three models, and report their error on held-out weeks."""
    return train_and_save(spark, args.wide_file, args.models, _training_settings(args))


@_register_command(
    "train-per-symbol", "wide-file", "models", "boosted-trees", "scale-forest"
)
def _train_per_symbol(spark: SparkSession, args: Arguments) -> None:
    """Train and save three models for every symbol, each on that symbol's own history."""
    train_symbol_models(
        build_examples(read_feature_rows(spark, args.wide_file)),
        args.models,
        _training_settings(args),
    )


@_register_command("score-per-symbol", "wide-file", "models", "save")
def _score_per_symbol(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score each symbol's history and forecast its next week with its own saved models."""
    return score_symbol_histories(read_feature_rows(spark, args.wide_file), args.models)


@_register_command("forecast", "wide-file", "models", "save")
def _forecast(spark: SparkSession, args: Arguments) -> DataFrame:
    """Forecast each symbol's next adjusted close with the saved models."""
    return forecast_next_week(read_feature_rows(spark, args.wide_file), args.models)


@_register_command("issue", "wide-file", "models", "output")
def _publish_forecasts(spark: SparkSession, args: Arguments) -> None:
    """Append next week's forecasts to the table or feed used to measure forecast error."""
    to_forecast_records(_forecast(spark, args), datetime.now(UTC)).write.parquet(
        args.output, mode="append"
    )


@_register_command("publish", "data", "output")
def _publish(spark: SparkSession, args: Arguments) -> None:
    """Publish recorded forecasts with actual prices and the running RMSE, by model."""
    publish_error_log(spark, args.data, args.output)


@_register_command("replay", "data", "models", "output")
def _replay(spark: SparkSession, args: Arguments) -> None:
    """Compute features from weekly prices, forecast every week with the saved models, and publish the error log."""
    bars_to_error_log(spark, args.data, args.models, args.output)


@_register_command("stream-weekly-bars", *_UPSERT_OPTIONS)
def _stream_weekly_bars(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update weekly bars from a feed of ticks."""
    _run_update_job(
        WeeklyBars(spark, args.output, _layout(args)),
        _read_stream(spark, args, "ticks"),
        args,
    )


@_register_command("stream-vwap", *_UPSERT_OPTIONS)
def _stream_vwap(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update daily VWAP from a feed of ticks."""
    _run_update_job(
        DailyVwap(spark, args.output, _layout(args)),
        _read_stream(spark, args, "ticks"),
        args,
    )


@_register_command("stream-intraday-bars", *_STREAM_OPTIONS)
def _stream_intraday_bars(spark: SparkSession, args: Arguments) -> None:
    """Append finalized 15-minute bars from a feed of ticks, and quarantine late ticks."""
    run_intraday_bars(
        _read_stream(spark, args, "ticks"), args.output, args.checkpoint, args.every
    )


@_register_command("heartbeat", "feed")
def _heartbeat(spark: SparkSession, args: Arguments) -> None:
    """Mark an idle tick feed as complete up to now, so that its pending 15-minute bars are written."""
    send_heartbeat(spark, args.feed, datetime.now(UTC))


@_register_command("stream-indicators", *_STREAM_OPTIONS)
def _stream_indicators(spark: SparkSession, args: Arguments) -> None:
    """Append the trend indicators for each new week in a feed of weekly bars."""
    run_indicator_log(
        _read_stream(spark, args, "weekly_bars"),
        args.output,
        args.checkpoint,
        args.every,
    )


@_register_command(
    "stream-features", *_UPSERT_OPTIONS, "data", "indicators", "period", "source"
)
def _stream_features(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update the wide table from a feed of weekly bars, including late data and corrections."""
    ticks = read_table(spark, args.data, "ticks")
    settings = Settings(args.period, args.source)
    job = FeatureTable(ticks, args.output, _layout(args), args.indicators, settings)
    _run_update_job(job, _read_stream(spark, args, "weekly_bars"), args)


@_register_command("stream-refresh", *_STREAM_OPTIONS, "buckets", "data", "indicators")
def _stream_refresh(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update the stored series and their wide table from a feed of responses."""
    job = RefreshLoop(
        spark, _catalog(spark, args), args.output, Layout(buckets=args.buckets)
    )
    _run_update_job(job, _read_stream(spark, args, "responses"), args)


@_register_command(
    "stream-refresh-forecasts", *_STREAM_OPTIONS, "buckets", "data", "store", "models"
)
def _stream_refresh_forecasts(spark: SparkSession, args: Arguments) -> None:
    """Refresh a series store from a feed of responses, and forecast each refreshed symbol's next week."""
    catalog = Catalog.read(spark, args.data)
    layout = Layout(buckets=args.buckets)
    job = RefreshForecasts(spark, catalog, args.store, args.models, args.output, layout)
    _run_update_job(job, _read_stream(spark, args, "responses"), args)


@_register_command(
    "stream-trade-forecasts", *_UPSERT_OPTIONS, "data", "models", "period", "source"
)
def _stream_trade_forecasts(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update weekly rows, next week's forecasts and their errors from a feed of ticks."""
    actions = read_table(spark, args.data, "corporate_actions")
    settings = Settings(args.period, args.source)
    job = TradeForecasts(actions, args.models, args.output, _layout(args), settings)
    _run_update_job(job, _read_stream(spark, args, "ticks"), args)


@_register_command("stream-latest-rows", *_STREAM_OPTIONS)
def _stream_latest_rows(spark: SparkSession, args: Arguments) -> None:
    """Track each symbol's most recent row in a feed of feature rows."""
    run_latest_rows(
        _read_stream(spark, args, "feature_rows"),
        args.output,
        args.checkpoint,
        args.every,
    )


@_register_command("stream-scores", *_STREAM_OPTIONS, "grain", "models")
def _stream_scores(spark: SparkSession, args: Arguments) -> None:
    """Append the three models' predictions for a feed of feature rows."""
    job = PredictionLog(spark, args.models, args.output, Layout(args.grain))
    _run_update_job(job, _read_stream(spark, args, "feature_rows"), args)


@_register_command("stream-evaluation", *_UPSERT_OPTIONS, "models")
def _stream_evaluation(spark: SparkSession, args: Arguments) -> None:
    """Score a feed of feature rows, and log each forecast with the actual price and the running RMSE."""
    job = EvaluationLog(spark, args.models, args.output, _layout(args))
    _run_update_job(job, _read_stream(spark, args, "feature_rows"), args)


@_register_command("stream-error-log", *_UPSERT_OPTIONS, "price-feed")
def _stream_error_log(spark: SparkSession, args: Arguments) -> None:
    """Join a feed of forecasts to a feed of prices, keeping the first-seen version of each record."""
    _run_update_job(
        ErrorLog(spark, args.output, _layout(args)),
        _read_forecasts_and_prices(spark, args),
        args,
    )


@_register_command("merge-prices", *_UPSERT_OPTIONS)
def _merge_prices(spark: SparkSession, args: Arguments) -> None:
    """Merge the weekly bars that have landed since the last run into one table."""
    _run_update_job(
        WeeklyPrices(spark, args.output, _layout(args)),
        _read_stream(spark, args, "weekly_bars"),
        args,
    )


@_register_command("merge-results", *_UPSERT_OPTIONS, "price-feed")
def _merge_results(spark: SparkSession, args: Arguments) -> None:
    """Merge the forecasts and prices that have landed since the last run into the results table."""
    _run_update_job(
        ForecastResults(spark, args.output, _layout(args)),
        _read_forecasts_and_prices(spark, args),
        args,
    )


def _catalog(spark: SparkSession, args: Arguments) -> Catalog:
    return Catalog.read(spark, args.data).only(args.indicators)


def _training_settings(args: Arguments) -> TrainingSettings:
    return TrainingSettings(
        boosted=BoostingSettings(trees=args.boosted_trees),
        scale_forest=args.scale_forest,
    )


def _layout(args: Arguments) -> Layout:
    return Layout(args.grain, args.buckets)


def _database(spark: SparkSession, args: Arguments) -> Database:
    lines = Path(args.login).read_text().splitlines() if args.login else []
    return Database(
        spark, args.url, dict(line.split("=", 1) for line in lines if "=" in line)
    )


def _read_stream(spark: SparkSession, args: Arguments, table: str) -> DataFrame:
    return stream_table(spark, args.feed, table, args.files_per_batch)


def _read_forecasts_and_prices(spark: SparkSession, args: Arguments) -> DataFrame:
    prices = stream_table(spark, args.price_feed, "weekly_bars", args.files_per_batch)
    return union_forecasts_and_prices(_read_stream(spark, args, "forecasts"), prices)


def _run_update_job(job: Updatable, stream: DataFrame, args: Arguments) -> None:
    run_updates(stream, job.update, args.checkpoint, args.every)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a subparser for each registered command."""
    parser = argparse.ArgumentParser(prog="barcast", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(handler), description=inspect.getdoc(handler)
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(
                f"--{option}",
                required="default" not in _OPTIONS[option],
                **_OPTIONS[option],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in `argv`, which defaults to the command-line arguments."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(levelname)s %(message)s")
    logging.getLogger("py4j").setLevel(logging.WARNING)
    try:
        result = args.run(
            SparkSession.getActiveSession() or build_session(f"barcast {args.command}"),
            args,
        )
        if result is not None and args.save:
            write_table(result, args.save)
        elif result is not None:
            result.show(_MAX_DISPLAY_ROWS)
    except (
        ModelError,
        LoadError,
        FileExistsError,
        FileNotFoundError,
        LookupError,
        ValueError,
    ) as error:
        raise SystemExit(f"barcast {args.command}: {error}") from error
