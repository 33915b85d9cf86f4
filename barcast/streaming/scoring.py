"""Score incoming feature rows with the saved models and evaluate the forecasts against actuals."""

from pyspark.sql import DataFrame, SparkSession

from barcast.columns import FEATURES, KEYS, TARGET
from barcast.functions.numeric import is_complete
from barcast.models.scoring import unpivot_predictions, score_rows
from barcast.models.store import MODEL_NAMES, load_models
from barcast.operators.dataset import add_label
from barcast.operators.history import get_current_rows, replace_nan_with_null
from barcast.operators.versions import keep_latest
from barcast.sources.partitioned import Layout, PartitionedTable
from barcast.streaming.running_errors import RunningErrors

_SCORES_SCHEMA = "row_id bigint, symbol string, ts date, " + ", ".join(
    f"{name} double" for name in MODEL_NAMES
)


class PredictionLog:
    """Appends the three models' predictions for each complete feature row to `folder`, once per `row_id`."""

    def __init__(
        self,
        spark: SparkSession,
        model_folder: str,
        folder: str,
        layout: Layout = Layout(),
    ):
        self._models = load_models(spark, model_folder)
        self.table = PartitionedTable(
            spark,
            folder,
            _SCORES_SCHEMA,
            {"period": layout.settled(spark, folder).period("ts")},
        )

    def update(self, feature_rows: DataFrame) -> None:
        """Score a batch's new rows. A duplicate has the original's date, so only that partition is checked."""
        dated_rows = feature_rows.filter("ts IS NOT NULL")
        partitions = self.table.partitions_of(dated_rows)
        self.table.compact(partitions, lambda df: df)
        existing = self.table.read(partitions)
        deduped = keep_latest(
            dated_rows.filter(is_complete(FEATURES)), ["row_id"], "row_id"
        )
        self.table.append(
            score_rows(
                deduped.join(existing, "row_id", "left_anti"),
                self._models,
                ("row_id", *KEYS),
            )
        )


class EvaluationLog(RunningErrors):
    """Tracks each current feature row's forecasts, actual (the next row's adjusted close) and running RMSE.

    Rows are scored once, on arrival. Only their predictions are logged, not their 60 features.
    """

    name = "evaluation"
    schema = "symbol string, ts date, model string, prediction double, actual double, running_rmse double"
    log_schema = f"{_SCORES_SCHEMA}, {TARGET} double"

    def __init__(
        self,
        spark: SparkSession,
        model_folder: str,
        folder: str,
        layout: Layout = Layout(),
    ):
        self._models = load_models(spark, model_folder)
        super().__init__(spark, folder, layout)

    def entries(self, batch: DataFrame) -> DataFrame:
        return replace_nan_with_null(
            score_rows(
                get_current_rows(batch),
                self._models,
                ("row_id", *KEYS, TARGET),
                FEATURES,
            )
        )

    def standing(self, entries: DataFrame) -> DataFrame:
        return get_current_rows(entries)

    def match(self, recent_entries: DataFrame) -> DataFrame:
        labeled = add_label(recent_entries).withColumnRenamed("label", "actual")
        return unpivot_predictions(
            labeled.select(*KEYS, "actual", *MODEL_NAMES), MODEL_NAMES
        ).filter("prediction IS NOT NULL")
