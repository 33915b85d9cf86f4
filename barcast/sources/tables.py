"""Input table schemas and read/write helpers.

Each table is stored in the data directory as `<name>.parquet`, either a file or a directory of files. In
append-only tables, the first column is a record ID: rows with the same ID are duplicates, and among rows
with the same natural key, a higher ID means a later arrival.
"""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import DoubleType, StructType

from barcast.columns import INDICATORS, wide_columns
from barcast.functions.sql import select_columns
from barcast.sources import files

_WIDE_TYPES = {"symbol": "string", "ts": "date", "volume": "bigint"}


def wide_schema(indicators: Iterable[str] = INDICATORS) -> str:
    """Return the DDL schema of a wide table with the given indicators."""
    return ", ".join(
        f"{name} {_WIDE_TYPES.get(name, 'double')}" for name in wide_columns(indicators)
    )


SCHEMAS = {
    "ticks": "tick_id bigint, symbol string, ts timestamp, price double, size bigint, received_at timestamp",
    "weekly_bars": """
        bar_id bigint, symbol string, ts date, open double, high double, low double, close double,
        adjusted_close double, volume bigint, dividend_amount double, fetched_at timestamp""",
    "corporate_actions": "action_id bigint, symbol string, ex_date date, kind string, amount double",
    "indicator_points": """
        point_id bigint, symbol string, series string, ts timestamp,
        value_1 double, value_2 double, value_3 double""",
    "responses": """
        response_id bigint, symbol string, series string, refresh_week date, attempt int,
        fetched_at timestamp, status int, body string""",
    "feature_rows": f"row_id bigint, {wide_schema()}",
    "forecasts": """
        forecast_id bigint, symbol string, ts date, model string, prediction double, made_at timestamp""",
    "series_fields": "column_name string, series string, field_pos int, header_name string, wide_pos int",
    "tree_nodes": """
        node_id bigint, model string, tree_no int, node_depth int, is_leaf boolean, feature string,
        threshold double, left_id bigint, right_id bigint, leaf_value double, gain double""",
    "net_inputs": "feature string, input_no int, center double, spread double",
    "net_units": "unit_id bigint, layer_no int, unit_no int, bias double, weights array<double>",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from `data_dir` using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def parquet_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer with dictionary encoding disabled for double columns.

    Doubles rarely repeat, and trying to dictionary-encode them accounts for a third of the write cost.
    """
    dict_cols = [
        field.name
        for field in rows.schema
        if not isinstance(field.dataType, DoubleType)
    ]
    options = {
        "parquet.enable.dictionary": False,
        **{f"parquet.enable.dictionary#{name}": True for name in dict_cols},
    }
    return rows.write.options(**options)


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the entire Parquet table at `path` and return a DataFrame that reads it back."""
    files.check_replaceable(rows.sparkSession, path, partition_by)
    parquet_writer(rows).option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", list(partition_by)
    )
    return select_columns(
        rows.sparkSession.read.schema(rows.schema).parquet(path), rows.columns
    )


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table from the Parquet files landing in `folder`, oldest file first."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in fields
    ]
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")


def create_small_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid launching Python tasks."""
    if not rows:
        return empty_table(spark, schema)
    fields = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.table([list(column) for column in zip(*rows)], names=fields.names), fields
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column position, using a balanced tree to avoid reanalyzing a growing chain of unions."""
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).union(union_all(dfs[middle:])) if middle else dfs[0]


def collect_bounded(rows: DataFrame, limit: int, description: str) -> pa.Table:
    """Collect a small DataFrame, such as model parameters, as an Arrow table. Raise if it exceeds `limit` rows."""
    table = rows.limit(limit + 1).toArrow()
    if table.num_rows > limit:
        raise ValueError(
            f"{description} has more than {limit} rows, too many to send to every task"
        )
    return table
