"""Test the forecasting jobs with minimal models whose predictions can be verified by hand."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit
from barcast.jobs.forecasting import to_forecast_records, replay_forecasts
from barcast.jobs.refresh import create_store
from barcast.models.network import Network
from barcast.models.store import save_models
from barcast.models.trees import Trees
from barcast.plans import dataset, scoring, series
from barcast.plans.bars import sma_baseline_error
from barcast.sources.tables import read_table
from barcast.streaming.forecasts import RefreshForecasts
from tests.support import (
    at,
    make_bar,
    make_feature_row,
    make_response,
    table,
    values,
    week,
)

# The tree models predict 1 if open <= 10 and 2 otherwise. The network predicts open + 1.
STUMP = Trees(
    ("open",),
    True,
    *map(
        np.array,
        ([0], [0] * 3, [10.0] * 3, [1, 1, 2], [2, 1, 2], [0.0, 1, 2], [1.0] * 3),
    ),
)
MODELS = {
    "forest": STUMP,
    "boosted": STUMP,
    "network": Network(
        ("open",), np.zeros(1), np.ones(1), ((np.ones((1, 1)), np.ones(1)),)
    ),
}


@pytest.fixture(scope="module")
def models(spark, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("models"))
    save_models(spark, MODELS, model_dir)
    return model_dir


def write_data_folder(spark, data_dir, **tables):
    for name, rows in tables.items():
        table(spark, name, rows).write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def make_indicator_points(symbol, catalog):
    return [
        (n, symbol, name, at("2024-01-01"), 1.0, 1.0, 1.0)
        for n, name in enumerate(catalog.indicators)
    ]


def test_replayed_forecasts_join_to_next_calendar_week_price(spark):
    rows = [
        make_feature_row(1, "A", 0, 10 + 1e-10),
        make_feature_row(2, "A", 1, 11.0),
        make_feature_row(3, "A", 2, 12.0),
    ]
    wide_df = table(
        spark, "feature_rows", [*rows, make_feature_row(4, "A", 3, t3=None)]
    )
    bars = table(
        spark,
        "weekly_bars",
        [
            make_bar(1, "A", 1, 9.0),
            make_bar(2, "A", 1, 4.0, open=None),
            make_bar(3, "A", 3, 6.0),
        ],
    )
    assert values(
        replay_forecasts(wide_df, bars, MODELS)
        .filter("model = 'forest'")
        .drop("symbol", "model")
    ) == [
        (week(1), 1.0, 4.0, 1, 3.0),
        (week(2), 2.0, None, 1, 3.0),
        (week(3), 2.0, 6.0, 2, math.sqrt(12.5)),
    ]


def test_refresh_forecasts_use_new_prices_and_last_valid_indicators(
    spark, catalog, models, tmp_path
):
    bars = table(
        spark, "weekly_bars", [make_bar(1, "A", 0), make_bar(2, "never refreshed", 0)]
    )
    create_store(
        bars,
        table(spark, "indicator_points", make_indicator_points("A", catalog)),
        catalog,
        str(tmp_path / "store"),
    )
    job = RefreshForecasts(
        spark, catalog, str(tmp_path / "store"), models, str(tmp_path / "output")
    )
    indicator_batch = [
        make_response(2, "A", "SMA", "2024-01-15,", "2024-01-08,5"),
        make_response(3, "A", "EMA", status=500),
    ]
    price_batch = [
        make_response(n, symbol, "stock", "2024-01-08,20,1,1,1,7,1,0")
        for n, symbol in ((1, "A"), (4, "B"))
    ]
    for batch in (indicator_batch, price_batch):
        job.update(table(spark, "responses", batch))
    assert values(job.table.read().filter("model = 'network'").drop("model")) == [
        ("A", week(1), week(2), 7.0, 44, 21.0),
        ("B", week(1), week(2), 7.0, 0, None),
    ]


def test_refresh_rewrites_small_shard_as_single_compressed_file(
    spark, catalog, models, tmp_path
):
    job = RefreshForecasts(
        spark, catalog, str(tmp_path / "store"), models, str(tmp_path / "output")
    )
    price_batch = [
        make_response(n, f"S{n}", "stock", "2024-01-08,20,1,1,1,7,1,0")
        for n in range(9)
    ]
    job.update(table(spark, "responses", price_batch))
    assert [
        file.suffixes[-2:] for file in tmp_path.glob("store/series=stock/*/part-*")
    ] == [[".csv", ".gz"]]
    assert job.table.read().count() == 27


def test_forecast_ids_are_unique_within_batch(spark):
    forecasts = spark.range(600_000).selectExpr(
        "string(id div 3) symbol", "string(id % 3) model", "1D prediction"
    )
    records = to_forecast_records(
        forecasts.withColumn("ts", lit(week(0))), at("2025-01-01")
    )
    assert records.select("forecast_id").distinct().count() == 600_000


def test_saved_models_and_naive_baseline_are_evaluated_on_latest_20_percent(
    spark, models, tmp_path
):
    data_dir = write_data_folder(
        spark,
        tmp_path,
        feature_rows=[make_feature_row(n, "A", n, 3.0 * n) for n in range(6)],
    )
    assert values(scoring.saved_model_error(spark, data_dir, models)) == [
        ("boosted", 1, 13.0, 3.0),
        ("forest", 1, 13.0, 3.0),
        ("network", 1, 2.0, 3.0),
    ]


def test_scores_only_weeks_with_all_stored_series(
    spark, catalog, tiny_tables, models, tmp_path
):
    bars = [make_bar(1, "A", 0, 30.0), make_bar(2, "A", 1)]
    data_dir = write_data_folder(
        spark,
        tmp_path,
        weekly_bars=bars,
        indicator_points=make_indicator_points("A", catalog),
    )
    read_table(spark, tiny_tables, "series_fields").write.parquet(
        f"{data_dir}/series_fields.parquet"
    )
    assert values(series.score_stored_series(spark, data_dir, models)) == [
        ("A", week(0), 30.0, 2.0, 2.0, 31.0)
    ]


def test_sma_baseline_lags_linear_trend(spark, tmp_path):
    ticks = [
        (n, "A", at(f"{week(n)} 10:00"), 1.0 + n, 5, at("2026-01-01"))
        for n in range(15)
    ]
    assert values(
        sma_baseline_error(spark, write_data_folder(spark, tmp_path, ticks=ticks))
    ) == [("A", 4, 1, 5.5**2, 5.5)]


def test_recent_rows_and_feature_completeness_on_short_history(spark, tmp_path):
    rows = [
        make_feature_row(1, "A", 0, 5.0, sma=None),
        make_feature_row(2, "A", 4, sma=None, ema=math.nan),
    ]
    rows.append(make_feature_row(3, "A", 5))
    data_dir = write_data_folder(spark, tmp_path, feature_rows=rows)
    recent_df = dataset.slice_recent_rows(spark, data_dir)
    assert values(recent_df) == [
        ("A", 1, week(4), 10.0, 10.0),
        ("A", 2, week(0), 5.0, 5.0),
    ]
    incomplete_features = dataset.feature_completeness(spark, data_dir).filter(
        "missing_rows > 0"
    )
    assert values(incomplete_features) == [("ema", 3, 1, 0), ("sma", 3, 2, 1)]
