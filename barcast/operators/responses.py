"""Validate and parse provider responses, each of which contains one series' history as CSV text.

A response is *valid* if it has status 200 and the expected header: the time column, then exactly the
series' value columns in any order. A data line is *well formed* if it has as many cells as the header,
starts with a valid timestamp, and otherwise contains only plain numbers and empty cells.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    bit_and,
    coalesce,
    col,
    count,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    split_part,
    transform,
    when,
)

from barcast.columns import PRICE_SERIES
from barcast.functions import text
from barcast.functions.sql import is_one_of, lookup
from barcast.operators.series import is_intraday, is_prices
from barcast.sources.catalog import POINT_VALUE_COLUMNS, Catalog

# Database types in order of preference. Inference picks the first that fits all of a column's values.
_COLUMN_TYPES = ("bigint", "numeric", "date", "timestamp")


def failure_reason(catalog: Catalog) -> Column:
    """Return the reason a response fails validation, or null if it is valid."""
    expected_headers = {
        series: sorted(
            [
                _time_header(series),
                *(field.header for field in catalog.fields_of(series)),
            ]
        )
        for series in catalog.series
    }
    expected_prefixes = {
        series: f"{_time_header(series)}," for series in catalog.series
    }
    has_valid_header = col("body").startswith(
        lookup("series", expected_prefixes, "string")
    ) & (
        sort_array(_header_cells())
        == lookup("series", expected_headers, "array<string>")
    )
    return (
        when(col("status").isNull(), "no_answer")
        .when(col("status") != 200, "bad_status")
        .when(~has_valid_header.eqNullSafe(True), "bad_header")
    )


def filter_requested(responses_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Drop responses for series the catalog excludes. Unknown series are kept so they can be reported."""
    return (
        responses_df.filter(~is_one_of("series", catalog.left_out))
        if catalog.left_out
        else responses_df
    )


def with_validation_result(responses_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Add `reason` and `verdict`. A price failure is fatal to the refresh; a failed indicator is skipped."""
    verdict = (
        when(col("reason").isNull(), "ok").when(is_prices(), "fatal").otherwise("skip")
    )
    return responses_df.withColumn("reason", failure_reason(catalog)).withColumn(
        "verdict", verdict
    )


def validate_responses(responses_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Return one validation result per response. Bodies are validated in the scan stage and never shuffled."""
    validated_df = with_validation_result(responses_df, catalog)
    return validated_df.select(
        "response_id",
        "symbol",
        "series",
        "refresh_week",
        "attempt",
        "verdict",
        "reason",
    ).distinct()


def get_valid_responses(responses_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the valid responses, deduplicated by ID."""
    return deduplicate_responses(responses_df.filter(failure_reason(catalog).isNull()))


def deduplicate_responses(responses_df: DataFrame) -> DataFrame:
    """Deduplicate responses by ID, keeping only the columns needed for parsing."""
    return responses_df.select(
        "response_id", "symbol", "series", "body"
    ).dropDuplicates(["response_id"])


def explode_data_lines(valid_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Explode each body into one row per non-blank data line, with its line number and a `well_formed` flag.

    `places` holds the one-based CSV column position of each of the series' fields, in catalog order.
    """
    headers = {
        series: [field.header for field in catalog.fields_of(series)]
        for series in catalog.series
    }
    field_positions = transform(
        lookup("series", headers, "array<string>"),
        lambda name: array_position("header", name).cast("int"),
    )
    passthrough_cols = ("response_id", "symbol", "series", "places")
    return (
        valid_df.withColumn("header", _header_cells())
        .withColumn("places", field_positions)
        .select(
            *passthrough_cols,
            posexplode(text.split_lines("body")).alias("index", "line"),
        )
        .filter("index > 0 AND line != ''")
        .select(*passthrough_cols, (col("index") + 1).alias("line_no"), "line")
        .withColumn("well_formed", _is_well_formed(catalog))
    )


def get_malformed_lines(lines_df: DataFrame) -> DataFrame:
    """Return the malformed lines that parsing skips, including their raw text."""
    return lines_df.filter("NOT well_formed").select(
        "response_id", "line_no", "symbol", "series", "line"
    )


def parse_lines(lines_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Parse well-formed lines into stacked series (see `Series.stacked`), with `response_id` and `line_no`."""

    def build_cast_expr(position: int, data_type: str, condition: str) -> str:
        # Skip empty cells, because one failed cast costs as much as hundreds of successful ones.
        raw_value = f"get(cells, get(places, {position - 1}) - 1)"
        return f"IF({condition} AND {raw_value} != '', try_cast({raw_value} AS {data_type}), NULL)"

    is_price = f"series = '{PRICE_SERIES}'"
    price_exprs = (
        f"{build_cast_expr(f.position, f.data_type, is_price)} AS {f.column}"
        for f in catalog.fields_of(PRICE_SERIES)
    )
    indicator_exprs = (
        f"{build_cast_expr(pos, 'double', f'NOT {is_price}')} AS {name}"
        for pos, name in enumerate(POINT_VALUE_COLUMNS, start=1)
    )
    return (
        lines_df.filter("well_formed")
        .withColumn("cells", text.split_fields("line"))
        .withColumn("ts", text.parse_timestamp_prefix(col("line"), is_intraday()))
        .selectExpr(
            "response_id",
            "line_no",
            "symbol",
            "series",
            "ts",
            *price_exprs,
            *indicator_exprs,
        )
    )


def infer_column_types(valid_df: DataFrame) -> DataFrame:
    """Infer the narrowest database type for each CSV column of each response.

    Each cell is mapped to a bitmask of compatible types, and the masks are combined per column with a
    bitwise AND. Lines with the wrong number of cells are ignored.
    """
    cells_df = (
        valid_df.select("response_id", _header_cells().alias("header"), "body")
        .select(
            "response_id",
            "header",
            posexplode(text.split_lines("body")).alias("index", "line"),
        )
        .filter(text.count_fields("line") == size("header"))
        .select(
            "response_id",
            "header",
            "index",
            posexplode(text.split_fields("line")).alias("place", "cell"),
        )
        .withColumn(
            "fits",
            when(
                (col("index") > 0) & (col("cell") != ""),
                _compatible_types_mask(col("cell")),
            ),
        )
    )
    column_masks_df = cells_df.groupBy(
        "response_id",
        (col("place") + 1).alias("column_no"),
        get("header", "place").alias("header_name"),
    ).agg(bit_and("fits").alias("fits"), count("fits").alias("filled_cells"))
    candidate_types = (
        when(col("fits").bitwiseAND(_type_bitmask(name)) != 0, name)
        for name in _COLUMN_TYPES
    )
    column_type = coalesce(*candidate_types, lit("string")).alias("column_type")
    return column_masks_df.select(
        "response_id", "column_no", "header_name", column_type, "filled_cells"
    )


def _time_header(series: str) -> str:
    return "timestamp" if series == PRICE_SERIES else "time"


def _header_cells() -> Column:
    return text.split_fields(text.first_line("body"))


def _is_well_formed(catalog: Catalog) -> Column:
    line = col("line")
    max_fields = max(field.position for field in catalog.fields)
    values_pattern = rf"(?:,(?:{text.DECIMAL_PATTERN})?){{1,{max_fields}}}"
    matches_pattern = when(
        is_intraday(), text.is_full_match(line, text.DATETIME_PATTERN + values_pattern)
    )
    well_formed = (
        matches_pattern.otherwise(
            text.is_full_match(line, text.DATE_PATTERN + values_pattern)
        )
        & (text.count_fields(line) == size("places") + 1)
        & text.parse_date_prefix(line).isNotNull()
    )
    for field in catalog.fields:
        if field.data_type == "bigint":
            cell = split_part(line, lit(","), get("places", field.position - 1))
            well_formed &= (col("series") != field.series) | ~cell.contains(".")
    return well_formed


def _type_bitmask(*type_names: str) -> int:
    return sum(1 << _COLUMN_TYPES.index(name) for name in type_names)


def _compatible_types_mask(cell: Column) -> Column:
    is_valid_date = text.parse_date_prefix(cell).isNotNull()
    return (
        when(
            text.is_full_match(cell, text.DECIMAL_PATTERN),
            when(cell.contains("."), _type_bitmask("numeric")).otherwise(
                _type_bitmask("bigint", "numeric")
            ),
        )
        .when(
            text.is_full_match(cell, text.DATE_PATTERN) & is_valid_date,
            _type_bitmask("date"),
        )
        .when(
            text.is_full_match(cell, text.DATETIME_PATTERN) & is_valid_date,
            _type_bitmask("timestamp"),
        )
        .otherwise(_type_bitmask())
    )
