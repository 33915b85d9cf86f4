"""Tests for training, persisting and scoring per-symbol models."""

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from barcast.jobs.forecasting import score_symbol_histories
from barcast.models.boosting import BoostingSettings
from barcast.models.network_training import NetworkSettings
from barcast.models.settings import TrainingSettings
from barcast.models.store import MODEL_NAMES, ModelError
from barcast.models.symbol_models import (
    SYMBOLS_PER_BATCH,
    load_symbol_models,
    train_symbol_models,
)
from barcast.models.symbol_trees import boost_trees
from barcast.operators.dataset import build_examples
from tests.support import make_feature_row, table, values, week
from tests.test_models import INPUTS, LABELS, FEATURE_NAMES, fit_reference_tree

SETTINGS = TrainingSettings(network=NetworkSettings(epochs=5), scale_forest=True)
RISING_ROWS = [make_feature_row(n, "A", n, 10.0 + n) for n in range(11)]
OTHER_SYMBOL_ROWS = [
    make_feature_row(20 + n, "B", n, sma=None if n == 2 else 1.0) for n in range(3)
] + [make_feature_row(30, "C", 0)]


def train_and_score(spark, rows, model_dir):
    features_df = table(spark, "feature_rows", rows)
    train_symbol_models(build_examples(features_df), str(model_dir), SETTINGS)
    return score_symbol_histories(features_df, str(model_dir))


def test_boost_trees_matches_exhaustive_split_search():
    expected = np.full(len(LABELS), LABELS.mean())
    for _ in range(2):
        expected += 0.67 * fit_reference_tree(INPUTS, LABELS - expected, 3, [])
    model = boost_trees(
        INPUTS, LABELS, FEATURE_NAMES, BoostingSettings(trees=2, depth=3)
    )
    np.testing.assert_allclose(model.predict(INPUTS), expected)


def test_saved_models_score_history_and_next_week_without_data_leakage(spark, tmp_path):
    scored = values(train_and_score(spark, RISING_ROWS + OTHER_SYMBOL_ROWS, tmp_path))
    assert [row[2] for row in scored] == ["train"] * 8 + ["test"] * 2 + [
        "next",
        "train",
        "test",
        "next",
    ]
    assert scored[-2:] == [
        ("B", week(1), "test", *[10.0] * 4),
        ("B", week(2), "next", *[None] * 4),
    ]
    for *_, label, forest_pred, boosted_pred, _ in scored[:11]:
        assert 11 <= forest_pred <= 18 and boosted_pred == pytest.approx(
            min(label or 18, 18), abs=0.01
        )
    model_row = load_symbol_models(spark, str(tmp_path)).filter("symbol = 'A'").first()
    assert (
        tuple(model_row.forest_inputs[0]) == ("open", 10.0, 7.0)
        and model_row.net_inputs[0].center == 13.5
    )
    assert [loss.epoch for loss in model_row.losses] == [1, 2, 3, 4, 5]
    assert model_row.losses[-1].test_mse == pytest.approx(
        np.mean([(row[-1] - row[3]) ** 2 for row in scored[8:10]])
    )

    rows_with_outliers = [
        *RISING_ROWS[:9],
        make_feature_row(9, "A", 9, 500.0),
        make_feature_row(10, "A", 10, 900.0),
    ]
    assert (
        values(
            train_and_score(spark, rows_with_outliers, tmp_path).filter(
                "split = 'train'"
            )
        )
        == scored[:8]
    )


def test_batched_training_matches_single_symbol_training(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    extra_symbol_rows = [
        make_feature_row(100 * s + n, f"S{s}", n)
        for s in range(1, SYMBOLS_PER_BATCH + 2)
        for n in range(3 + s % 11)
    ]
    scored = values(
        train_and_score(session, RISING_ROWS + extra_symbol_rows, tmp_path / "together")
    )
    assert len(scored) == len(RISING_ROWS + extra_symbol_rows)
    assert scored[: len(RISING_ROWS)] == values(
        train_and_score(spark, RISING_ROWS, tmp_path / "alone")
    )


def test_scoring_raises_on_missing_or_corrupt_models(spark, tmp_path):
    features_df = table(spark, "feature_rows", RISING_ROWS)
    with pytest.raises(ModelError, match="missing or unreadable"):
        score_symbol_histories(features_df, str(tmp_path))
    train_symbol_models(build_examples(features_df), str(tmp_path / "whole"), SETTINGS)
    corrupt_models_df = load_symbol_models(spark, str(tmp_path / "whole")).withColumn(
        "tree_nodes", F.slice("tree_nodes", 1, 5)
    )
    corrupt_models_df.write.parquet(str(tmp_path / "symbol_models.parquet"))
    with pytest.raises(PythonException, match="models of symbol 'A' are unreadable"):
        score_symbol_histories(features_df, str(tmp_path)).select(
            *MODEL_NAMES
        ).collect()
