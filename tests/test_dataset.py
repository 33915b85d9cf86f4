"""Test labelling, train/test splits, feature scaling and approximate quantiles."""

import math

import numpy as np

from barcast.columns import TREE_FEATURES
from barcast.operators import dataset
from barcast.operators.statistics import Scaling
from barcast.plans.dataset import feature_bin_edges
from barcast.plans.dataset_sql import EXAMPLES
from barcast.plans.forecasts import forecast_error_quantiles
from barcast.plans.forecasts_sql import MATCHED_FORECASTS
from tests.support import make_feature_row, run_sql, table, values, week

ROWS = [
    make_feature_row(1, "A", 0, 10.0),
    make_feature_row(2, "A", 1, 11.0, sma=math.nan),
    make_feature_row(3, "A", 2, 99.0),
    make_feature_row(4, "A", 2, 12.0),
    make_feature_row(5, "A", 5, 13.0),
    make_feature_row(6, "A", 6, 14.0),
    make_feature_row(7, "A", None, 15.0),
    make_feature_row(8, "B", 0, 20.0),
    make_feature_row(9, "B", 1, 21.0),
]


def test_labels_use_next_row_even_if_incomplete(spark):
    assert values(
        dataset.build_examples(table(spark, "feature_rows", ROWS), carry=())
    ) == [
        ("A", week(0), 11.0, "train"),
        ("A", week(2), 13.0, "train"),
        ("A", week(5), 14.0, "test"),
        ("B", week(0), 21.0, "test"),
    ]


def test_backward_labels_skip_incomplete_rows(spark):
    labelled_df = dataset.build_backward_labelled_rows(
        table(spark, "feature_rows", ROWS), carry=()
    )
    assert values(labelled_df.where("symbol = 'A'"), "ts", "label") == [
        (week(2), 10),
        (week(5), 12),
        (week(6), 13),
    ]


def test_label_crossing_cutoff_is_excluded_from_train_and_test(spark):
    labelled_df = dataset.build_labelled_rows(
        table(spark, "feature_rows", ROWS), carry=()
    )
    splits = values(
        dataset.split_by_calendar(labelled_df, cutoff=week(3)), "symbol", "ts", "split"
    )
    assert [split for *_, split in splits] == ["train", "gap", "test", "train"]


def test_scaling_fits_on_training_rows_and_does_not_clip(spark):
    train_df, test_df = (
        table(spark, "x double, flat double", rows)
        for rows in ([(-2, 0.1), (-4, 0.1)], [(0, 7)])
    )
    assert values(Scaling.min_max(train_df, ["x", "flat"]).apply(test_df)) == [
        (2.0, 0.5)
    ]
    assert values(Scaling.standard(train_df, ["x", "flat"]).apply(test_df)) == [
        (3.0, 0.0)
    ]
    assert (
        values(Scaling.standard(train_df.where("false"), ["x", "flat"]).apply(test_df))
        == []
    )


def assert_near_quantile(estimate, population, quantile):
    assert estimate in population
    assert (population < estimate).sum() <= (quantile + 0.001) * len(population) + 1
    assert (population <= estimate).sum() >= (quantile - 0.001) * len(population) - 1


def test_bin_edges_approximate_exact_quantiles(spark, awkward_tables):
    train = run_sql(f"FROM ({EXAMPLES}) WHERE split = 'train'", awkward_tables)
    edges = values(feature_bin_edges(spark, awkward_tables))
    assert [row[:3] for row in edges] == [
        (f, n, train.num_rows) for f in sorted(TREE_FEATURES) for n in range(1, 32)
    ]
    for feature, edge_no, _, edge in edges:
        assert_near_quantile(edge, train[feature].to_numpy(), edge_no / 32)
    assert (np.diff(np.array([row[3] for row in edges]).reshape(-1, 31)) >= 0).all()


def test_error_quantiles_approximate_exact_quantiles(spark, awkward_tables):
    sql = f"SELECT model, abs(prediction - actual) / actual AS error FROM ({MATCHED_FORECASTS}) WHERE actual > 0"
    errors = dict(
        iter(
            run_sql(sql, awkward_tables).to_pandas().dropna().groupby("model")["error"]
        )
    )
    quantiles = values(forecast_error_quantiles(spark, awkward_tables))
    assert [row[:3] for row in quantiles] == [
        (m, pct, len(errors[m])) for m in errors for pct in (50, 90, 95, 99)
    ]
    for model, pct, _, error in quantiles:
        assert_near_quantile(error, errors[model].to_numpy(), pct / 100)
