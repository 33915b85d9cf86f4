"""Queries that score the wide feature table with saved models, loaded from the data directory by default."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from barcast.columns import FEATURES, KEYS, TARGET, TREE_FEATURES
from barcast.functions.numeric import is_complete
from barcast.jobs.forecasting import forecast_next_week
from barcast.models.scoring import unpivot_predictions, score_rows
from barcast.models.store import load_models
from barcast.operators.dataset import build_examples, get_held_out_rows
from barcast.operators.errors import rmse
from barcast.operators.history import get_current_rows
from barcast.sources.tables import read_table


def score_saved_trees(
    spark: SparkSession, data_dir: str, models: str | None = None
) -> DataFrame:
    """Run the forest and boosted tree models on every week that has all tree features."""
    tree_models = load_models(spark, models or data_dir, ["forest", "boosted"])
    return unpivot_predictions(
        score_rows(
            _read_complete_rows(spark, data_dir, TREE_FEATURES), tree_models, KEYS
        ),
        list(tree_models),
    )


def score_saved_network(
    spark: SparkSession, data_dir: str, models: str | None = None
) -> DataFrame:
    """Run the neural network on every week that has all features."""
    network = load_models(spark, models or data_dir, ["network"])["network"]
    return score_rows(
        _read_complete_rows(spark, data_dir, FEATURES), {"prediction": network}, KEYS
    )


def score_latest_week(
    spark: SparkSession, data_dir: str, models: str | None = None
) -> DataFrame:
    """Forecast next week's adjusted close for every symbol with each of the three models."""
    return forecast_next_week(
        read_table(spark, data_dir, "feature_rows"), models or data_dir
    )


def saved_model_error(
    spark: SparkSession, data_dir: str, models: str | None = None
) -> DataFrame:
    """Compare each saved model's RMSE on the held-out weeks with the naive baseline (the current week's price).

    A model that performs much worse than the baseline is due for retraining.
    """
    saved_models = load_models(spark, models or data_dir)
    held_out = get_held_out_rows(
        build_examples(read_table(spark, data_dir, "feature_rows"), (*FEATURES, TARGET))
    )
    return (
        unpivot_predictions(
            score_rows(held_out, saved_models, ("label", TARGET)), list(saved_models)
        )
        .groupBy("model")
        .agg(
            count("*").alias("test_rows"),
            rmse("prediction", "label").alias("test_rmse"),
            rmse(TARGET, "label").alias("naive_rmse"),
        )
    )


def _read_complete_rows(
    spark: SparkSession, data_dir: str, features: tuple[str, ...]
) -> DataFrame:
    feature_rows = read_table(spark, data_dir, "feature_rows").select(
        "row_id", *KEYS, *features
    )
    return get_current_rows(feature_rows).filter(is_complete(features))
