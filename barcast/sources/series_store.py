"""Storage for each symbol's price and indicator series, backed by a series folder."""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, collect_set, expr, lit

from barcast.functions.sql import lookup
from barcast.operators.refresh import SERIES_KEYS
from barcast.operators.series import Series
from barcast.sources.catalog import Catalog, Field
from barcast.sources.partitioned import Layout
from barcast.sources.series_folder import publish_series, read_series, stage_series
from barcast.sources.staging import Staging

SHARDS = 1


class SeriesStore:
    """Stores one snapshot per (symbol, series) as CSV files partitioned by `series=<name>/shard=<n>`.

    Snapshots are sharded by symbol hash, and replacing one rewrites its shard. Multiple tasks can write to one
    shard, so more shards only help when a refresh contains few symbols. The `refreshed` column indicates
    whether a snapshot came from a response rather than the initial load. `compression` applies to newly written
    shards; compressed and uncompressed shards can be read together.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalog: Catalog,
        shards: int = SHARDS,
        compression: str = "none",
    ):
        self._spark = spark
        self._folder = folder
        self._catalog = catalog
        self._compression = compression
        self._shard = expr(Layout(buckets=shards).settled(spark, folder).bucket)
        self._staging = Staging(spark, folder, self._publish)

    def load(self, series: Series) -> None:
        """Run the initial load. Each series must have one row per symbol and timestamp."""
        self._staging.recover()
        self._write(series.stacked().withColumn("refreshed", lit(False)), {})

    def read(self) -> Series:
        """Read all stored rows for the series in the catalog."""
        return read_series(
            self._spark, self._folder, self._catalog, refreshed="boolean"
        )

    def replace(self, keys_df: DataFrame, new_df: DataFrame) -> None:
        """Replace each (symbol, series) in `keys_df` with its rows from the stacked series `new_df`.

        Keys with no new rows are deleted. Shards that contain none of the keys are not rewritten.
        """
        self._staging.recover()
        affected = dict(
            keys_df.groupBy("series").agg(collect_set(self._shard)).collect()
        )
        if not affected:
            return
        stored_df = read_series(
            self._spark, self._folder, self._catalog.only(affected), refreshed="boolean"
        ).stacked()
        is_affected = array_contains(
            lookup("series", affected, "array<long>"), self._shard
        )
        unchanged_df = stored_df.filter(is_affected).join(
            keys_df.select(*SERIES_KEYS), list(SERIES_KEYS), "left_anti"
        )
        self._write(
            new_df.withColumn("refreshed", lit(True)).unionByName(unchanged_df),
            affected,
        )

    def _write(self, df: DataFrame, replaced: dict[str, list[int]]) -> None:
        sharded_df = df.withColumn("shard", self._shard)
        stage_series(
            sharded_df,
            self._catalog,
            self._staging.path,
            ["refreshed"],
            regroup=not replaced,
        )
        # Save the catalog too, since the writer that recovers an interrupted publish may only have a subset of it.
        self._staging.commit(
            {
                "replaced": replaced,
                "fields": [astuple(field) for field in self._catalog.fields],
            }
        )

    def _publish(self, metadata: dict) -> None:
        catalog = Catalog(tuple(Field(*field) for field in metadata["fields"]))
        staged = self._staging.path
        replaced = metadata["replaced"]
        publish_series(
            self._spark,
            staged,
            catalog,
            self._folder,
            replaced,
            self._compression,
            refreshed="boolean",
        )
