"""Parquet tables that support incremental, partition-level updates."""

import json
import random
import re
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from barcast.functions.sql import select_columns
from barcast.sources import files
from barcast.sources.staging import Staging
from barcast.sources.tables import empty_table, parquet_writer

GRAINS = ("day", "week", "month", "quarter", "year")

MAX_APPENDS = 32

# All files from a single Spark write share a UUID in their names.
_WRITE_ID = re.compile(r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}")

# A partition is identified by its partition column values as strings, outermost level first.
Partition = tuple[str, ...]


@dataclass(frozen=True)
class Layout:
    """Partitioning scheme for a job's tables: the number of symbol hash `buckets` and the date `grain`.

    A batch rewrites every partition it affects, so finer partitions mean less write amplification but more
    files. Multiple tasks can read or write one partition, so neither setting limits parallelism. Bucketing
    only helps when batches contain few symbols; a market-wide batch affects every bucket.
    """

    grain: str = "quarter"
    buckets: int = 1

    def __post_init__(self) -> None:
        if self.grain not in GRAINS or self.buckets < 1:
            raise ValueError(
                f"a layout needs a grain out of {GRAINS} and at least one bucket"
            )

    @property
    def bucket(self) -> str:
        """The SQL expression that hashes a row's symbol to a bucket."""
        return f"pmod(xxhash64(symbol), {self.buckets})"

    def period(self, date_column: str) -> str:
        """Return a SQL expression that truncates a date column to the start of its period."""
        return (
            date_column
            if self.grain == "day"
            else f"trunc({date_column}, '{self.grain}')"
        )

    def levels(self, date_column: str) -> dict[str, str]:
        """Return the partition expressions for a table partitioned by bucket, then by period."""
        return {"bucket": self.bucket, "period": self.period(date_column)}

    def settled(self, spark: SparkSession, folder: str) -> "Layout":
        """Return the layout saved in `folder`, or save and return this one if there is none."""
        layout_json = files.read_marker(spark, f"{folder}/_layout")
        if layout_json:
            return Layout(**json.loads(layout_json))
        files.write_marker(spark, f"{folder}/_layout", json.dumps(asdict(self)))
        return self


class PartitionedTable:
    """A Hive-style partitioned Parquet table. `levels` maps each partition column to its SQL expression.

    An update lists, reads and writes only the affected partitions. Concurrent writers are not
    supported; a writer interrupted at any point can safely be rerun.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, levels: Mapping[str, str]
    ):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema)
        self._levels = list(levels)
        self._level_columns = [f"{sql} AS {name}" for name, sql in levels.items()]
        self._staging = Staging(spark, path, self._publish)
        self.columns = self._schema.names

    def partitions_of(self, rows: DataFrame) -> list[Partition]:
        """Collect the distinct partitions of `rows`. Their number is bounded by the layout and the date range."""
        partitions_df = rows.selectExpr(*self._level_columns).distinct()
        return sorted(
            map(
                tuple,
                partitions_df.selectExpr(
                    *(f"string({name})" for name in self._levels)
                ).collect(),
            )
        )

    def partitions_below(self, parent: Partition) -> list[Partition]:
        """List the existing partitions directly under `parent`."""
        names = files.list_names(self._spark, self._folder(parent))
        return [(*parent, name.partition("=")[2]) for name in names]

    def first_partitions(self, rows: DataFrame) -> dict[str, str]:
        """Map each outer partition value in `rows` to its minimum inner value. Requires two partition levels."""
        return dict(reversed(self.partitions_of(rows)))

    def partitions_from(self, lower_bounds: Mapping[str, str]) -> list[Partition]:
        """List existing partitions at or after each outer value's lower bound. Requires two partition levels."""
        existing = (
            partition
            for outer in lower_bounds
            for partition in self.partitions_below((outer,))
        )
        return [
            (outer, inner) for outer, inner in existing if inner >= lower_bounds[outer]
        ]

    def recover(self) -> None:
        """Complete an interrupted rewrite. Writers that read the table before modifying it must call this first."""
        self._staging.recover()

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        return self._scan(
            self._present(
                self.partitions_below(()) if partitions is None else partitions
            )
        )

    def append(self, rows: DataFrame, compression: str | None = None) -> None:
        """Append rows without shuffling them or reading existing data."""
        self._staging.recover()
        # Use a random attempt ID so the commit does not pick up files left by an interrupted write.
        attempt_options = {
            "mapreduce.job.application.attempt.id": random.randrange(1, 2**31)
        }
        self._writer(rows).options(**attempt_options).parquet(
            self._path, "append", compression=compression
        )

    def overwrite(
        self, partitions: Collection[Partition], rows: DataFrame, regroup: bool = True
    ) -> None:
        """Dynamically overwrite the partitions in `rows`, and truncate any of `partitions` that receive no rows.

        An interrupted write can lose a partition, so the caller must be able to recompute `rows`
        without reading this table.
        """
        old_files = {
            folder: files.list_names(self._spark, folder)
            for folder in self._present(partitions)
        }
        self._writer(rows, regroup).option("partitionOverwriteMode", "dynamic").parquet(
            self._path, "overwrite"
        )
        for folder, names in old_files.items():
            if files.list_names(self._spark, folder) == names:
                empty_table(self._spark, self._schema).write.parquet(
                    folder, "overwrite"
                )

    def rewrite(
        self,
        partitions: Collection[Partition],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite `partitions` by applying `transform`. Output rows must belong to those partitions or to new ones."""
        self._staging.recover()
        existing_paths = self._present(partitions)
        if existing_paths:
            writer = self._writer(transform(self._scan(existing_paths)), regroup=True)
            writer.option("partitionOverwriteMode", "static").parquet(
                self._staging.path, "overwrite"
            )
            self._staging.commit(list(partitions))
        elif partitions:
            self.overwrite([], transform(self._scan([])))

    def replace(
        self, partitions: Collection[Partition], keys_df: DataFrame, rows: DataFrame
    ) -> None:
        """Within `partitions`, delete the rows that match `keys_df` and insert `rows`."""
        new_df = select_columns(rows, self.columns)
        self.rewrite(
            partitions,
            lambda df: df.join(keys_df, keys_df.columns, "left_anti").unionByName(
                new_df
            ),
        )

    def compact(
        self,
        partitions: Collection[Partition],
        deduplicate: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Compact any of `partitions` with files from more than `MAX_APPENDS` writes, applying `deduplicate`."""
        self.rewrite(
            [
                partition
                for partition in partitions
                if self._writes(partition) > MAX_APPENDS
            ],
            deduplicate,
        )

    def _writes(self, partition: Partition) -> int:
        names = files.list_names(self._spark, self._folder(partition))
        return len({write_id for name in names for write_id in _WRITE_ID.findall(name)})

    def _folder(self, partition: Partition) -> str:
        return "/".join(
            [
                self._path,
                *(f"{name}={value}" for name, value in zip(self._levels, partition)),
            ]
        )

    def _present(self, partitions: Collection[Partition]) -> list[str]:
        parents = {tuple(partition[:-1]) for partition in partitions}
        existing = {
            partition
            for parent in parents
            for partition in self.partitions_below(parent)
        }
        return [
            self._folder(partition)
            for partition in partitions
            if tuple(partition) in existing
        ]

    def _scan(self, paths: Collection[str]) -> DataFrame:
        if not paths:
            return empty_table(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _writer(self, rows: DataFrame, regroup: bool = False) -> DataFrameWriter:
        """Build a writer. `regroup` rebalances small partitions into one file each and large ones across tasks."""
        df = rows.selectExpr(*self.columns, *self._level_columns)
        return parquet_writer(
            df.hint("rebalance", *self._levels) if regroup else df
        ).partitionBy(self._levels)

    def _publish(self, partitions: Collection[Partition]) -> None:
        self.overwrite(partitions, self._scan([self._staging.path]), regroup=False)
