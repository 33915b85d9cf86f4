"""Walk-forward backtest of the random forest with periodic retraining."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, lit, sort_array

from barcast.columns import KEYS, TREE_FEATURES
from barcast.models.forest import ForestSettings, fit_forest
from barcast.models.training_set import TrainingSet
from barcast.operators.dataset import build_labelled_rows
from barcast.parallel import in_parallel
from barcast.sources.scratch import checkpoint_rows
from barcast.sources.tables import union_all


def walk_forward(
    features_df: DataFrame, folds: int = 4, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Score each example from the first cutoff onward with the forest trained at the latest `cutoff` on or before it.

    The cutoffs split the distinct dates into `folds + 1` periods. Each fold trains only on labels available by its
    cutoff; `baseline` is their mean. If there are none, the baseline and prediction are null.
    """
    labelled_df = checkpoint_rows(build_labelled_rows(features_df, TREE_FEATURES))
    dates_df = (
        labelled_df.select("ts")
        .distinct()
        .agg(sort_array(collect_list("ts")).alias("dates"))
    )
    index_exprs = (
        f"int({fold} * size(dates) div {folds + 1})" for fold in range(1, folds + 1)
    )
    cutoffs = dates_df.selectExpr(
        *(f"get(dates, {index_expr})" for index_expr in index_exprs)
    ).first()

    def run_fold(fold_index: int) -> DataFrame:
        cutoff = lit(cutoffs[fold_index]).cast("date")
        training = TrainingSet.of(labelled_df.filter(col("label_ts") <= cutoff))
        test_df = labelled_df.filter(col("ts") >= cutoff)
        if fold_index + 1 < folds:
            test_df = test_df.filter(col("ts") < lit(cutoffs[fold_index + 1]))
        if training.count:
            scored_df = fit_forest(training, TREE_FEATURES, settings).transform(test_df)
        else:
            scored_df = test_df.withColumn("prediction", lit(None).cast("double"))
        return scored_df.select(
            *KEYS,
            lit(fold_index + 1).alias("fold"),
            cutoff.alias("cutoff"),
            lit(training.count).cast("long").alias("train_rows"),
            "label",
            lit(training.mean_label).cast("double").alias("baseline"),
            "prediction",
        )

    return union_all(in_parallel(labelled_df.sparkSession, run_fold, range(folds)))
