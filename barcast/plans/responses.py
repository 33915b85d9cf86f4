"""Queries over the provider's raw responses."""

from pyspark.sql import Column, DataFrame, SparkSession

from barcast.operators import responses
from barcast.operators.refresh import get_retry_outcomes
from barcast.operators.series import Series, is_prices, point_values
from barcast.sources.catalog import Catalog
from barcast.sources.scratch import new_scratch_path
from barcast.sources.tables import read_table, write_table


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each response as valid, skippable or fatal to its refresh, with the failure reason."""
    validated = responses.validate_responses(
        read_table(spark, data_dir, "responses"), Catalog.read(spark, data_dir)
    )
    return validated.drop("refresh_week", "attempt")


def parse_price_responses(
    spark: SparkSession, data_dir: str, rejects: str | None = None
) -> DataFrame:
    """Parse valid price responses into typed weekly rows. Malformed lines are written to `rejects`."""
    return _parse_responses(
        spark, data_dir, Catalog.read(spark, data_dir), is_prices(), rejects
    ).prices


def parse_indicator_responses(
    spark: SparkSession, data_dir: str, rejects: str | None = None
) -> DataFrame:
    """Parse valid indicator responses into a long-format table. Malformed lines are written to `rejects`."""
    catalog = Catalog.read(spark, data_dir)
    values = point_values(
        _parse_responses(spark, data_dir, catalog, ~is_prices(), rejects).points,
        catalog,
    )
    return values.select(
        "response_id", "line_no", "column_name", "symbol", "series", "ts", "value"
    )


def malformed_response_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed lines of valid responses, with their raw text, for reporting to the provider."""
    catalog = Catalog.read(spark, data_dir)
    valid = responses.get_valid_responses(
        read_table(spark, data_dir, "responses"), catalog
    )
    return responses.get_malformed_lines(responses.explode_data_lines(valid, catalog))


def infer_series_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the SQL column types of each valid response, showing where dirty data would change a table's schema."""
    valid = responses.get_valid_responses(
        read_table(spark, data_dir, "responses"), Catalog.read(spark, data_dir)
    )
    return responses.infer_column_types(valid)


def refresh_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each symbol's weekly refresh succeeded within ten attempts, was skipped or is pending."""
    return get_retry_outcomes(
        read_table(spark, data_dir, "responses"), Catalog.read(spark, data_dir)
    )


def _parse_responses(
    spark: SparkSession,
    data_dir: str,
    catalog: Catalog,
    wanted: Column,
    rejects: str | None,
) -> Series:
    """Parse the valid responses matching `wanted`, writing malformed lines to `rejects`.

    The exploded lines are materialized so that response bodies are read only once.
    """
    valid = responses.get_valid_responses(
        read_table(spark, data_dir, "responses").filter(wanted), catalog
    )
    lines = write_table(
        responses.explode_data_lines(valid, catalog), new_scratch_path(spark, "lines")
    )
    write_table(
        responses.get_malformed_lines(lines),
        rejects or new_scratch_path(spark, "rejects"),
    )
    return Series.unstacked(responses.parse_lines(lines, catalog))
