"""Per-symbol model training and scoring.

One Spark ML fit per model does not scale to millions of small models. Instead Spark groups the examples by symbol
(at most one per date), and each task trains the models for its symbols. They are saved as a table with one row per
symbol, which is cogrouped with the feature rows for scoring, so no model is collected to the driver.
"""

import zlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count_if
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barcast.columns import FEATURES, KEYS, TREE_FEATURES
from barcast.functions.numeric import double_array
from barcast.models.arrays import to_matrix
from barcast.models.forest import ForestSettings
from barcast.models.growing import find_run_boundaries
from barcast.models.network import Network
from barcast.models.network_training import train_in_task
from barcast.models.settings import TrainingSettings
from barcast.models.store import MODEL_NAMES, ModelError, models_to_tables
from barcast.models.symbol_trees import boost_trees, grow_forest
from barcast.models.trees import Trees
from barcast.sources.tables import SCHEMAS, table_path, write_table

# Number of symbols whose networks train in lockstep. Each retains its weights for every epoch, about 4 MB.
SYMBOLS_PER_BATCH = 24

_TABLE = "symbol_models"
_SAVED_MODELS_SCHEMA = f"""
    symbol string, least_label double, greatest_label double,
    tree_nodes array<struct<{SCHEMAS["tree_nodes"]}>>,
    net_inputs array<struct<{SCHEMAS["net_inputs"]}>>,
    net_units array<struct<{SCHEMAS["net_units"]}>>,
    forest_inputs array<struct<feature string, center double, spread double>>,
    losses array<struct<epoch int, train_mse double, test_mse double>>"""
_EXAMPLE_SCHEMA = "symbol string, ts date, split string, label double"
_TREE_FEATURE_INDICES = [FEATURES.index(name) for name in TREE_FEATURES]


def predict_per_symbol(
    examples: DataFrame,
    features: Sequence[str],
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Fit a forest on each symbol's training rows and return every example with its `prediction`.

    The forests are not saved. The prediction is null for a symbol without training rows.
    """

    def fit_and_score(history: pa.Table) -> pa.Table:
        history = history.sort_by("ts")
        values, labels, is_train = _unpack_history(history)
        prediction = pa.nulls(history.num_rows, pa.float64())
        if is_train.any():
            y_train = labels[is_train]
            forest = grow_forest(
                values[is_train],
                y_train,
                features,
                settings,
                _make_symbol_rng(history, settings),
            )
            prediction = pa.array(
                forest.predict(values).clip(y_train.min(), y_train.max())
            )
        return history.drop_columns("features").append_column("prediction", prediction)

    return (
        _pack_features(examples, features)
        .groupBy("symbol")
        .applyInArrow(fit_and_score, f"{_EXAMPLE_SCHEMA}, prediction double")
    )


def train_symbol_models(
    examples: DataFrame, model_dir: str, settings: TrainingSettings = TrainingSettings()
) -> None:
    """Train a forest, boosted trees and a network per symbol with training rows, overwriting those in `model_dir`.

    Each symbol's row also holds the input scalings of its network and forest, and the network's losses per epoch.
    """
    schema = StructType.fromDDL(_SAVED_MODELS_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for histories in batched(_iter_symbol_histories(batches), SYMBOLS_PER_BATCH):
            datasets = [
                (x[is_train], y[is_train])
                for x, y, is_train in map(_unpack_history, histories)
            ]
            rows = map(
                build_model_row,
                histories,
                train_in_task(datasets, FEATURES, settings.network),
            )
            yield from pa.concat_tables(rows).to_batches()

    def build_model_row(history: pa.Table, networks: Sequence[Network]) -> pa.Table:
        values, labels, is_train = _unpack_history(history)
        x_train = values[is_train][:, _TREE_FEATURE_INDICES]
        y_train = labels[is_train]
        center, scale = (
            _fit_min_max(x_train)
            if settings.scale_forest
            else _fit_min_max(np.zeros_like(x_train))
        )
        rng = _make_symbol_rng(history, settings.forest)
        models = {
            "forest": grow_forest(
                (x_train - center) / scale, y_train, TREE_FEATURES, settings.forest, rng
            ),
            "boosted": boost_trees(x_train, y_train, TREE_FEATURES, settings.boosted),
            "network": networks[-1],
        }
        tables = models_to_tables(models) | {
            "forest_inputs": pa.table(
                {"feature": TREE_FEATURES, "center": center, "spread": scale}
            ),
            "losses": _compute_losses(networks, values, labels, is_train),
        }
        row = {
            "symbol": history["symbol"][:1],
            "least_label": [y_train.min()],
            "greatest_label": [y_train.max()],
        }
        return pa.table(
            row | {name: _to_nested_array(table) for name, table in tables.items()}
        ).cast(arrow_schema)

    train_rows = count_if(col("split") == "train").over(Window.partitionBy("symbol"))
    trainable_df = (
        _pack_features(examples, FEATURES)
        .withColumn("train_rows", train_rows)
        .where("train_rows > 0")
    )
    # Sort by training row count so that networks batched together take similar numbers of steps, avoiding stragglers.
    sorted_df = trainable_df.sortWithinPartitions("train_rows", *KEYS)
    write_table(
        sorted_df.mapInArrow(train_partition, schema), table_path(model_dir, _TABLE)
    )


def load_symbol_models(spark: SparkSession, model_dir: str) -> DataFrame:
    """Load the table written by `train_symbol_models`. Raise `ModelError` if it is missing or unreadable."""
    try:
        models_df = spark.read.schema(_SAVED_MODELS_SCHEMA).parquet(
            table_path(model_dir, _TABLE)
        )
        models_df.count()
    except (PySparkException, Py4JJavaError) as error:
        raise ModelError(
            f"the symbols' models in {model_dir} are missing or unreadable: {error}"
        ) from error
    return models_df


def score_with_symbol_models(df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Return the keys, `split`, `label` and three predictions for each row whose symbol has saved models.

    There must be at most one row per symbol and date. Rows with a missing feature get null predictions.
    """
    schema = StructType.fromDDL(
        ", ".join([_EXAMPLE_SCHEMA, *(f"{name} double" for name in MODEL_NAMES)])
    )
    arrow_schema = to_arrow_schema(schema)

    def score(history: pa.Table, models: pa.Table) -> pa.Table:
        if not history.num_rows or not models.num_rows:
            return arrow_schema.empty_table()
        values = to_matrix(history["features"])
        try:
            scores = _predict_with_saved_models(models, values)
        except ValueError as error:
            raise ModelError(
                f"the models of symbol '{models['symbol'][0]}' are unreadable: {error}"
            ) from error
        masked = [
            pa.array(score, mask=np.isnan(values).any(axis=1)) for score in scores
        ]
        return pa.table(
            [*history.drop_columns("features").columns, *masked], schema=arrow_schema
        )

    return (
        _pack_features(df, FEATURES)
        .groupBy("symbol")
        .cogroup(models_df.groupBy("symbol"))
        .applyInArrow(score, schema)
    )


def _pack_features(examples: DataFrame, features: Sequence[str]) -> DataFrame:
    return examples.select(
        *KEYS, "split", "label", double_array(features).alias("features")
    )


def _iter_symbol_histories(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield one table per symbol. Each symbol's rows must be contiguous across `batches`."""
    chunks = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(
            find_run_boundaries(batch["symbol"].to_numpy(zero_copy_only=False))
        )
    )
    return (
        pa.Table.from_batches(group)
        for _, group in groupby(chunks, lambda chunk: chunk["symbol"][0].as_py())
    )


def _unpack_history(history: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (
        to_matrix(history["features"]),
        history["label"].to_numpy(),
        pc.equal(history["split"], "train").to_numpy(),
    )


def _make_symbol_rng(
    history: pa.Table, settings: ForestSettings
) -> np.random.Generator:
    return np.random.default_rng(
        [settings.seed, zlib.crc32(history["symbol"][0].as_buffer())]
    )


def _fit_min_max(inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    ranges = np.ptp(inputs, axis=0)
    return inputs.min(axis=0), np.where(ranges > 0, ranges, 1.0)


def _compute_losses(
    networks: Sequence[Network],
    values: np.ndarray,
    labels: np.ndarray,
    is_train: np.ndarray,
) -> pa.Table:
    errors = np.array([(network.predict(values) - labels) ** 2 for network in networks])
    test_mse = (
        pa.nulls(len(networks)) if is_train.all() else errors[:, ~is_train].mean(axis=1)
    )
    epochs = np.arange(1, len(networks) + 1)
    return pa.table(
        {
            "epoch": epochs,
            "train_mse": errors[:, is_train].mean(axis=1),
            "test_mse": test_mse,
        }
    )


def _to_nested_array(table: pa.Table) -> pa.Array:
    return pa.ListArray.from_arrays(
        [0, table.num_rows], table.to_struct_array().combine_chunks()
    )


def _predict_with_saved_models(
    model_row: pa.Table, values: np.ndarray
) -> list[np.ndarray]:
    """Score a matrix of all `FEATURES` with one symbol's saved forest, boosted trees and network."""

    def unnest(name: str) -> pa.Table:
        return pa.Table.from_struct_array(model_row[name].combine_chunks().flatten())

    def predict(model: Trees | Network, inputs: np.ndarray) -> np.ndarray:
        return model.predict(
            inputs[:, [FEATURES.index(name) for name in model.features]]
        )

    nodes = unnest("tree_nodes")
    scaling = unnest("forest_inputs")
    scaled = values.copy()
    indices = [FEATURES.index(name) for name in scaling["feature"].to_pylist()]
    scaled[:, indices] = (values[:, indices] - scaling["center"].to_numpy()) / scaling[
        "spread"
    ].to_numpy()
    forest = Trees.from_nodes(
        nodes.filter(pc.field("model") == "forest"), averaged=True
    )
    boosted = Trees.from_nodes(
        nodes.filter(pc.field("model") == "boosted"), averaged=False
    )
    network = Network.from_tables(unnest("net_inputs"), unnest("net_units"))
    label_range = (
        model_row["least_label"][0].as_py(),
        model_row["greatest_label"][0].as_py(),
    )
    return [
        predict(forest, scaled).clip(*label_range),
        predict(boosted, values),
        predict(network, values),
    ]
