"""Refresh stored series from the provider's landed responses."""

import logging

from pyspark.sql import DataFrame, SparkSession

from barcast.operators.refresh import (
    SERIES_KEYS,
    parse_latest_series,
    get_latest_responses,
)
from barcast.operators.responses import filter_requested, validate_responses
from barcast.operators.series import current_series
from barcast.operators.versions import keep_latest
from barcast.sources.catalog import Catalog
from barcast.sources.scratch import checkpoint_rows
from barcast.sources.series_store import SHARDS, SeriesStore
from barcast.sources.symbol_files import read_symbol_files, write_symbol_files
from barcast.sources.tables import write_table

log = logging.getLogger(__name__)


def create_store(
    loaded_bars: DataFrame,
    loaded_points: DataFrame,
    catalog: Catalog,
    store_dir: str,
    shards: int = SHARDS,
    compression: str = "none",
) -> SeriesStore:
    """Create a series store from the latest version of every price row and indicator point."""
    store = SeriesStore(
        loaded_bars.sparkSession, store_dir, catalog, shards, compression
    )
    store.load(current_series(loaded_bars, loaded_points, catalog))
    return store


def refresh_store(responses: DataFrame, catalog: Catalog, store_dir: str) -> DataFrame:
    """Overwrite each stored series with its latest valid response and return the failed requests.

    Only the catalog's series are refreshed; use `Catalog.only` to select a subset. Series without a valid
    response are left unchanged. Failures are also written to `_failed_requests` in the store.
    The job is idempotent, so it is safe to rerun after an interrupted or successful run.
    """
    validated = checkpoint_rows(
        validate_responses(filter_requested(responses, catalog), catalog)
    )
    failures = write_table(
        validated.filter("verdict != 'ok'"), f"{store_dir}/_failed_requests"
    )
    log_failures(failures)
    latest_responses = checkpoint_rows(
        get_latest_responses(validated.filter("verdict = 'ok'"))
    )
    SeriesStore(responses.sparkSession, store_dir, catalog).replace(
        latest_responses, parse_latest_series(responses, latest_responses, catalog)
    )
    return failures


def log_failures(failures: DataFrame) -> None:
    """Log the number of failed requests per reason and their effect on the refresh."""
    impact_by_verdict = {
        "fatal": "their attempts are void",
        "skip": "their series keep the older copy",
    }
    for verdict, reason, count in sorted(
        failures.groupBy("verdict", "reason").count().collect()
    ):
        log.warning(
            "%d requests failed with %s; %s", count, reason, impact_by_verdict[verdict]
        )


def archive_responses(responses: DataFrame, archive_dir: str) -> int:
    """Write the latest non-empty HTTP 200 response body for each symbol and series to its own file.

    Bodies are not validated, so the archive records what the provider sent. Returns the number of files.
    """
    successful = responses.filter("status = 200 AND body != ''").select(
        "response_id", *SERIES_KEYS, "body"
    )
    return write_symbol_files(
        keep_latest(successful, SERIES_KEYS, "response_id"), archive_dir
    )


def read_archived_responses(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read provider-format `<symbol>/<series>.csv` files as responses, with one attempt per symbol.

    Pass the result to `refresh_store` to restore a store from its archive or to import downloaded files.
    """
    responses = read_symbol_files(spark, archive_dir).selectExpr(
        "monotonically_increasing_id() AS response_id",
        "symbol",
        "table_name AS series",
        "trunc(current_date(), 'week') AS refresh_week",
        "1 AS attempt",
        "200 AS status",
        "body",
    )
    # Checkpoint to keep the generated ids stable and avoid rereading the small files.
    return checkpoint_rows(responses)
