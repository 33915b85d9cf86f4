"""Test the CLI commands, from response ingestion to forecasting."""

import pytest

from barcast.cli import main
from barcast.plans.bars_sql import WEEKLY_BARS
from barcast.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    make_bar,
    make_feature_row,
    table,
    values,
    week,
)


def run(command, **options):
    arg_groups = (
        (f"--{name.replace('_', '-')}", *str(value).split())
        for name, value in options.items()
    )
    main([command, *(arg for group in arg_groups for arg in group)])


def test_query_prints_or_saves_results(spark, tiny_tables, tmp_path, capsys):
    run("query", name="bars_weekly", data=tiny_tables)
    assert "tick_count" in capsys.readouterr().out
    run("query", name="bars_weekly", data=tiny_tables, save=tmp_path)
    assert_matches_sql(spark.read.parquet(str(tmp_path)), WEEKLY_BARS, tiny_tables)


def test_issued_forecasts_join_to_next_week_price(spark, tiny_tables, tmp_path):
    wide_df = table(
        spark,
        "feature_rows",
        [make_feature_row(1, "A", 0), make_feature_row(2, "B", 0, sma=None)],
    ).drop("row_id")
    wide_df.write.parquet(str(tmp_path / "wide"))
    table(spark, "weekly_bars", [make_bar(1, "A", 1, 12.0)]).write.parquet(
        str(tmp_path / "weekly_bars.parquet")
    )
    for _ in range(2):
        run(
            "issue",
            wide_file=tmp_path / "wide",
            models=tiny_tables,
            output=tmp_path / "forecasts.parquet",
        )
    run("publish", data=tmp_path, output=tmp_path / "log")
    assert (
        values(spark.read.parquet(str(tmp_path / "log")), "symbol", "ts", "actual")
        == [("A", week(1), 12.0)] * 3
    )


def test_rejects_wide_table_with_missing_feature_columns(spark, tiny_tables, tmp_path):
    table(spark, "feature_rows", [make_feature_row(1, "A", 0)]).drop(
        "kama"
    ).write.parquet(str(tmp_path / "wide"))
    with pytest.raises(SystemExit, match="lacks the columns .*kama"):
        run("forecast", wide_file=tmp_path / "wide", models=tiny_tables)


def test_stream_processes_available_files(spark, tiny_tables, tmp_path):
    read_table(spark, tiny_tables, "ticks").repartition(2).write.parquet(
        str(tmp_path / "feed")
    )
    paths = {name: tmp_path / name for name in ("feed", "output", "checkpoint")}
    run("stream-weekly-bars", **paths, files_per_batch=1, grain="year", buckets=2)
    output_df = spark.read.parquet(str(tmp_path / "output" / "weekly_bars")).drop(
        "bucket", "period"
    )
    assert_matches_sql(output_df, WEEKLY_BARS, tiny_tables)


def test_indicators_use_period_and_source_options(spark, tiny_tables, tmp_path):
    run(
        "features-from-trades",
        data=tiny_tables,
        output=tmp_path,
        indicators="SMA",
        period=1,
        source="close",
    )
    wide_df = spark.read.parquet(str(tmp_path))
    assert wide_df.columns[-2:] == ["sma", "adjusted_close"]
    assert 0 < wide_df.filter("sma = close").count() == wide_df.count()


@pytest.mark.parametrize(
    ("command", "more"),
    [
        ("stream-vwap", []),
        ("stream-intraday-bars", []),
        ("stream-indicators", []),
        ("stream-features", ["data"]),
        ("stream-refresh", ["data"]),
        ("stream-refresh-forecasts", ["data", "store", "models"]),
        ("stream-trade-forecasts", ["data", "models"]),
        ("stream-latest-rows", []),
        ("stream-scores", ["models"]),
        ("stream-evaluation", ["models"]),
        ("stream-error-log", ["price_feed"]),
        ("merge-prices", []),
        ("merge-results", ["price_feed"]),
    ],
)
def test_stream_starts_and_terminates_on_empty_source(
    spark, tiny_tables, tmp_path, command, more
):
    paths = {name: tmp_path / name for name in ("feed", "output", "checkpoint")}
    paths["feed"].mkdir()
    inputs = {
        "data": tiny_tables,
        "models": tiny_tables,
        "price_feed": paths["feed"],
        "store": tmp_path / "store",
    }
    run(command, **paths, **{name: inputs[name] for name in more})
    assert paths["checkpoint"].exists()
