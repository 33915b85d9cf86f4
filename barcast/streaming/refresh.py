"""Streaming weekly refresh: build each symbol's latest wide row from incoming responses."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, expr, lit, row_number, when

from barcast.jobs.refresh import log_failures
from barcast.operators.refresh import (
    parse_series,
    get_candidate_responses,
    get_latest_responses,
)
from barcast.operators.responses import (
    filter_requested,
    deduplicate_responses,
    with_validation_result,
)
from barcast.operators.series import Series, combine_by_date, is_prices
from barcast.sources.catalog import Catalog
from barcast.sources.partitioned import Layout, Partition, PartitionedTable
from barcast.sources.scratch import cached
from barcast.sources.tables import wide_schema

_LOG_SCHEMA = """
    response_id bigint, symbol string, series string, refresh_week date, attempt int,
    verdict string, reason string, body string"""
_IS_VALID = "verdict = 'ok'"


class ResponseLog:
    """Append-only log of responses and their validation results. CSV bodies are stored for valid responses only.

    An indicator response becomes eligible once its attempt has a valid price response, which may arrive before or
    after it. Its body is therefore retained until a newer response is eligible, then dropped during compaction.
    """

    def __init__(
        self, spark: SparkSession, catalog: Catalog, path: str, layout: Layout
    ):
        self._catalog = catalog
        self._table = PartitionedTable(
            spark, path, _LOG_SCHEMA, {"bucket": layout.bucket}
        )

    @contextmanager
    def taking_in(
        self, responses: DataFrame
    ) -> Iterator[tuple[list[Partition], DataFrame]]:
        """Append a batch, log its failures and yield the buckets and symbols with a valid response. Compact on exit."""
        validated = with_validation_result(
            filter_requested(responses, self._catalog), self._catalog
        )
        self._table.append(
            validated.withColumn("body", when(expr(_IS_VALID), col("body"))), "zstd"
        )
        log_failures(
            validated.filter(~expr(_IS_VALID))
            .select("response_id", "verdict", "reason")
            .distinct()
        )
        with cached(validated.filter(_IS_VALID).select("symbol").distinct()) as symbols:
            buckets = self._table.partitions_of(symbols)
            yield buckets, symbols
        self._table.compact(buckets, _drop_superseded_bodies)

    def winners(
        self, buckets: list[Partition] | None = None, symbols: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest eligible response per symbol and series, optionally limited to `buckets` and `symbols`."""
        valid = self._table.read(buckets).filter(_IS_VALID)
        return get_latest_responses(
            valid if symbols is None else valid.join(symbols, "symbol", "left_semi")
        )

    def series_of(
        self, latest_responses: DataFrame, buckets: list[Partition] | None = None
    ) -> DataFrame:
        """Parse the logged bodies of `latest_responses` into stacked series."""
        bodies = self._table.read(buckets).join(
            latest_responses, "response_id", "left_semi"
        )
        return parse_series(deduplicate_responses(bodies), self._catalog)

    def failed_requests(self) -> DataFrame:
        """Return all failed requests with their failure reasons."""
        return self._table.read().filter(~expr(_IS_VALID)).drop("body").distinct()


class RefreshLoop:
    """Maintains two tables in `folder`: the `responses` log, which stores the series, and the `wide` table."""

    def __init__(
        self,
        spark: SparkSession,
        catalog: Catalog,
        folder: str,
        layout: Layout = Layout(),
    ):
        layout = layout.settled(spark, folder)
        schema = f"is_latest boolean, {wide_schema(catalog.indicators)}"
        self._catalog = catalog
        self.log = ResponseLog(spark, catalog, f"{folder}/responses", layout)
        self.wide = PartitionedTable(
            spark, f"{folder}/wide", schema, {"bucket": layout.bucket}
        )

    def update(self, responses: DataFrame) -> None:
        """Process a batch of responses, rebuilding wide rows only for symbols with a valid response."""
        with self.log.taking_in(responses) as (buckets, symbols):
            series = self.log.series_of(self.log.winners(buckets, symbols), buckets)
            wide = combine_by_date(Series.unstacked(series), self._catalog)
            is_latest = (
                row_number().over(Window.partitionBy("symbol").orderBy(desc("ts"))) == 1
            )
            self.wide.replace(buckets, symbols, wide.withColumn("is_latest", is_latest))

    def series(self) -> Series:
        """Return the stored series as typed rows."""
        return Series.unstacked(self.log.series_of(self.log.winners()))

    def latest_rows(self) -> DataFrame:
        """Return each symbol's latest wide row, ready for scoring."""
        return self.wide.read().filter("is_latest").drop("is_latest")


def _drop_superseded_bodies(logged: DataFrame) -> DataFrame:
    valid = logged.filter(_IS_VALID)
    live = get_candidate_responses(valid, valid.filter(is_prices())).select(
        "response_id", lit(True).alias("is_live")
    )
    pruned = logged.join(live, "response_id", "left").withColumn(
        "body", when(col("is_live"), col("body"))
    )
    return pruned.dropDuplicates(["response_id"])
