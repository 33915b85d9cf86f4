"""Save and load models as three Parquet tables: `tree_nodes`, `net_inputs` and `net_units`."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from barcast.models.network import Network
from barcast.models.trees import MAX_NODES, Trees
from barcast.sources import files
from barcast.sources.tables import (
    SCHEMAS,
    collect_bounded,
    read_table,
    table_path,
    write_table,
)

MODEL_NAMES = ("forest", "boosted", "network")

MAX_UNITS = 4_096

_SAVING_MARKER = "_saving"

Model = Trees | Network


class ModelError(RuntimeError):
    """A saved model is missing or unreadable."""


def models_to_tables(models: Mapping[str, Model]) -> dict[str, pa.Table]:
    """Serialise the three models to Arrow tables, keyed by table name."""
    forest = models["forest"].to_nodes("forest")
    nodes = pa.concat_tables(
        [forest, models["boosted"].to_nodes("boosted", first_id=forest.num_rows)]
    )
    inputs, units = models["network"].to_tables()
    return {"tree_nodes": nodes, "net_inputs": inputs, "net_units": units}


def save_models(
    spark: SparkSession, models: Mapping[str, Model], model_dir: str
) -> None:
    """Overwrite the three models in `model_dir`, including the network's input scaling.

    An in-progress marker is set until all tables are written, so that old and new tables are never loaded together.
    """
    files.write_marker(spark, f"{model_dir}/{_SAVING_MARKER}", "unfinished")
    for name, table in models_to_tables(models).items():
        write_table(
            spark.createDataFrame(table, SCHEMAS[name]).coalesce(1),
            table_path(model_dir, name),
        )
    files.write_marker(spark, f"{model_dir}/{_SAVING_MARKER}", "")


def load_models(
    spark: SparkSession, model_dir: str, model_names: Sequence[str] = MODEL_NAMES
) -> dict[str, Model]:
    """Load the named models and validate their size and consistency. Raise `ModelError` on failure."""
    if files.read_marker(spark, f"{model_dir}/{_SAVING_MARKER}"):
        raise ModelError(
            f"the models in {model_dir} are unreadable, because saving them has not finished"
        )
    table_cache: dict[str, pa.Table] = {}

    def load_table(name: str, max_rows: int) -> pa.Table:
        if name not in table_cache:
            table_cache[name] = collect_bounded(
                read_table(spark, model_dir, name), max_rows, name
            )
            if any(column.null_count for column in table_cache[name].columns):
                raise ValueError(f"{name} has missing values")
        return table_cache[name]

    def load_model(name: str) -> Model:
        try:
            if name == "network":
                return Network.from_tables(
                    load_table("net_inputs", MAX_UNITS),
                    load_table("net_units", MAX_UNITS),
                )
            nodes = load_table("tree_nodes", MAX_NODES).filter(
                pc.field("model") == name
            )
            return Trees.from_nodes(nodes, averaged=name == "forest")
        except (ValueError, PySparkException, Py4JJavaError) as error:
            raise ModelError(
                f"model '{name}' in {model_dir} is missing or unreadable: {error}"
            ) from error

    return {name: load_model(name) for name in model_names}
