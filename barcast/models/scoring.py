"""Score wide-format rows with saved models. Scoring needs no shuffle and supports batch and streaming DataFrames."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from barcast.functions.numeric import double_array
from barcast.indicators.settings import EPSILON
from barcast.models.arrays import to_matrix
from barcast.models.store import Model
from barcast.models.trees import Trees


def add_threshold_tolerance(models: Mapping[str, Model]) -> dict[str, Model]:
    """Add `EPSILON` to tree thresholds, so that a value just above one due to rounding error still goes left."""
    return {
        name: (
            replace(model, threshold=model.threshold + EPSILON)
            if isinstance(model, Trees)
            else model
        )
        for name, model in models.items()
    }


def score_rows(
    df: DataFrame,
    models: Mapping[str, Model],
    keep_cols: Sequence[str],
    required: Sequence[str] = (),
) -> DataFrame:
    """Return `keep_cols` followed by one prediction column per model, named after the model.

    All predictions for a row are null if any model input or `required` feature is null or NaN.
    Features are serialised to Python once for all models.
    """
    features = list(
        dict.fromkeys(
            [*required, *(name for model in models.values() for name in model.features)]
        )
    )
    model_inputs = [
        (model, [features.index(name) for name in model.features])
        for model in models.values()
    ]
    model_names = list(models)

    @arrow_udf(", ".join(f"{name} double" for name in model_names))
    def predict(feature_vectors: pa.Array) -> pa.Array:
        values = to_matrix(feature_vectors)
        has_missing = np.isnan(values).any(axis=1)
        scores = [
            pa.array(model.predict(values[:, indices]), mask=has_missing)
            for model, indices in model_inputs
        ]
        return pa.StructArray.from_arrays(scores, model_names)

    return df.select(
        *keep_cols, predict(double_array(features)).alias("scores")
    ).select(*keep_cols, "scores.*")


def unpivot_predictions(scored_df: DataFrame, model_names: Sequence[str]) -> DataFrame:
    """Unpivot the per-model columns into `model` and `prediction`, with one row per input row and model."""
    id_cols = [column for column in scored_df.columns if column not in model_names]
    return scored_df.unpivot(id_cols, list(model_names), "model", "prediction")
