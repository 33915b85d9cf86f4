"""Queries that select, label, split, profile and scale the rows of the wide feature table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from barcast.columns import FEATURES, KEYS, TARGET, TREE_FEATURES
from barcast.functions.numeric import double_array
from barcast.models.forest import ForestSettings
from barcast.operators import dataset, statistics
from barcast.operators.features import pack_indicators
from barcast.operators.history import (
    get_current_rows,
    newest_rows,
    recent_slice,
    replace_nan_with_null,
)
from barcast.operators.statistics import Scaling
from barcast.sources.scratch import checkpoint_rows
from barcast.sources.tables import read_table


def latest_feature_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's most recent row, even if it is incomplete."""
    return pack_indicators(
        replace_nan_with_null(
            newest_rows(_read_feature_rows(spark, data_dir)).drop("row_id")
        )
    )


def slice_recent_rows(
    spark: SparkSession, data_dir: str, start: int = 1, stop: int = 53
) -> DataFrame:
    """Return a slice of each symbol's newest-first history, by default the 52 rows before the latest."""
    current_df = get_current_rows(
        _read_feature_rows(spark, data_dir).select("row_id", *KEYS, "close", TARGET)
    )
    return replace_nan_with_null(
        recent_slice(current_df, start, stop).select(
            "symbol", "pos", "ts", "close", TARGET
        )
    )


def training_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label complete rows with next week's adjusted close and assign each symbol's oldest 80% to training."""
    return _assemble_vectors(
        dataset.build_examples(_read_feature_rows(spark, data_dir)), FEATURES
    )


def assemble_tree_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the examples with the 53 tree model features assembled into one vector."""
    return _assemble_vectors(
        dataset.build_examples(_read_feature_rows(spark, data_dir), TREE_FEATURES),
        TREE_FEATURES,
    )


def label_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label complete rows with the previous complete row's price, for comparison with earlier results."""
    return dataset.split_by_time(
        dataset.build_backward_labelled_rows(
            _read_feature_rows(spark, data_dir), carry=()
        )
    )


def split_by_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the examples at a global cutoff date, so train and test weeks never overlap."""
    return dataset.split_by_calendar(
        dataset.build_labelled_rows(_read_feature_rows(spark, data_dir), carry=())
    )


def feature_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training rows lost per column: those where it is missing, and those where only it is missing."""
    return statistics.count_missing_values(
        get_current_rows(_read_feature_rows(spark, data_dir)), (*FEATURES, TARGET)
    )


def feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum and maximum of each tree feature per split."""
    examples_df = dataset.build_examples(
        _read_feature_rows(spark, data_dir), TREE_FEATURES
    )
    return statistics.compute_ranges(examples_df, TREE_FEATURES, by=["split"])


def feature_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and population standard deviation of each feature over the training split."""
    return statistics.compute_moments(
        dataset.train_rows(dataset.build_examples(_read_feature_rows(spark, data_dir))),
        FEATURES,
    )


def feature_bin_edges(
    spark: SparkSession, data_dir: str, bins: int = ForestSettings.bins
) -> DataFrame:
    """Compute equal-frequency bin edges for each tree feature over the training split."""
    train_df = dataset.train_rows(
        dataset.build_examples(_read_feature_rows(spark, data_dir), TREE_FEATURES)
    )
    return (
        statistics.compute_bin_edges(train_df, TREE_FEATURES, bins)
        .select("feature", "row_count", posexplode("edges").alias("index", "edge"))
        .select("feature", (col("index") + 1).alias("edge_no"), "row_count", "edge")
    )


def scale_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the examples with tree features min-max scaled so that the training split spans [0, 1]."""
    examples_df = checkpoint_rows(
        dataset.build_examples(_read_feature_rows(spark, data_dir), TREE_FEATURES)
    )
    return Scaling.min_max(dataset.train_rows(examples_df), TREE_FEATURES).apply(
        examples_df
    )


def scale_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the examples with all features standardised by the training split's mean and standard deviation."""
    examples_df = checkpoint_rows(
        dataset.build_examples(_read_feature_rows(spark, data_dir))
    )
    return _assemble_vectors(
        Scaling.standard(dataset.train_rows(examples_df), FEATURES).apply(examples_df),
        FEATURES,
    )


def _read_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_rows")


def _assemble_vectors(examples_df: DataFrame, features: tuple[str, ...]) -> DataFrame:
    return examples_df.select(
        *KEYS, double_array(features).alias("features"), "label", "split"
    )
