"""Generate next-week forecasts from saved models."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    date_add,
    lit,
    pmod,
    raise_error,
    row_number,
    shiftleft,
    timestamp_seconds,
    when,
    xxhash64,
)

from barcast.columns import FEATURES, KEYS, TARGET
from barcast.functions.numeric import is_complete, nan_to_null
from barcast.models.scoring import (
    unpivot_predictions,
    add_threshold_tolerance,
    score_rows,
)
from barcast.models.store import MODEL_NAMES, Model, load_models
from barcast.models.symbol_models import load_symbol_models, score_with_symbol_models
from barcast.operators.dataset import build_examples
from barcast.operators.errors import current_actuals, with_running_error
from barcast.operators.history import newest_rows

# Each forecast run is numbered in _ID_GROUPS independent hash buckets. Sequence numbers must fit in _ID_BITS bits.
_ID_GROUPS, _ID_BITS = 1024, 31


def forecast_next_week(feature_rows: DataFrame, model_dir: str) -> DataFrame:
    """Score each symbol's latest row with every model.

    Predictions are null if that row is missing a feature, since falling back to an older row would forecast
    a past week. A missing or unreadable model raises `ModelError` before anything is scored.
    """
    models = load_models(feature_rows.sparkSession, model_dir)
    scored = score_rows(
        newest_rows(feature_rows), models, (*KEYS, TARGET), required=FEATURES
    )
    return unpivot_predictions(scored, MODEL_NAMES).select(
        "symbol", "model", "ts", nan_to_null(TARGET), "prediction"
    )


def score_symbol_histories(feature_rows: DataFrame, model_dir: str) -> DataFrame:
    """Score each symbol's examples and latest row (split 'next') with its saved per-symbol models, if any."""
    symbol_models = load_symbol_models(feature_rows.sparkSession, model_dir)
    latest_rows = newest_rows(feature_rows).selectExpr(
        *KEYS, *FEATURES, "double(NULL) AS label", "'next' AS split"
    )
    return score_with_symbol_models(
        build_examples(feature_rows).unionByName(latest_rows), symbol_models
    )


def replay_forecasts(
    feature_rows: DataFrame, loaded_bars: DataFrame, models: Mapping[str, Model]
) -> DataFrame:
    """Backtest the models on every row with complete features and return the error log, dated by target week."""
    scored = score_rows(
        feature_rows.filter(is_complete(FEATURES)),
        add_threshold_tolerance(models),
        KEYS,
    )
    with_actuals = scored.withColumn("ts", date_add("ts", 7)).join(
        current_actuals(loaded_bars), list(KEYS), "left"
    )
    return with_running_error(
        unpivot_predictions(with_actuals, list(models)).select(
            *KEYS, "model", "prediction", "actual"
        )
    )


def to_forecast_records(forecasts: DataFrame, made_at: datetime) -> DataFrame:
    """Convert non-null `forecast_next_week` predictions to `forecasts` table rows, dated by target week.

    Each id packs `made_at` in epoch seconds into the high bits and a sequence number, unique within the run, into
    the low bits. A rerun in a later second therefore gets higher ids.
    """
    epoch_seconds = lit(int(made_at.timestamp())).cast("long")
    bucket = pmod(xxhash64("symbol", "model"), lit(_ID_GROUPS))
    row_index = (
        row_number()
        .over(Window.partitionBy(bucket).orderBy("symbol", "model"))
        .cast("long")
        - 1
    )
    overflow_error = raise_error("there are too many forecasts to number in one issue")
    sequence_number = when(
        row_index < 2**_ID_BITS // _ID_GROUPS, row_index * _ID_GROUPS + bucket
    ).otherwise(overflow_error)
    return forecasts.filter("prediction IS NOT NULL").select(
        (shiftleft(epoch_seconds, _ID_BITS) + sequence_number).alias("forecast_id"),
        "symbol",
        date_add("ts", 7).alias("ts"),
        "model",
        "prediction",
        timestamp_seconds(epoch_seconds).alias("made_at"),
    )
