"""Parse lines, fields, numbers and timestamps in the provider's format, without quote handling or trimming."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    instr,
    left,
    lit,
    octet_length,
    replace,
    split,
    substring,
    timestamp_seconds,
    unix_date,
    when,
)

from barcast.functions.dates import SECONDS_PER_DAY

# Regular expressions for integers, decimals, dates and datetimes.
INTEGER_PATTERN = r"-?[0-9]{1,18}"
DECIMAL_PATTERN = rf"{INTEGER_PATTERN}(?:\.[0-9]+)?"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
DATETIME_PATTERN = rf"{DATE_PATTERN} (?:[01][0-9]|2[0-3]):[0-5][0-9]"

_DATE_LENGTH = len("yyyy-MM-dd")


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches the pattern."""
    return text.rlike(rf"\A(?:{pattern})\z")


def split_lines(text: Column | str) -> Column:
    """Split text into lines, dropping the LF or CRLF line endings."""
    return split(replace(text, lit("\r\n"), lit("\n")), "\n")


def first_line(column: str) -> Column:
    """Return the first line of a string column without splitting the remaining lines."""
    newline_pos = instr(column, "\n")
    return split_lines(
        when(newline_pos > 0, left(column, newline_pos)).otherwise(col(column))
    )[0]


def split_fields(line: Column | str) -> Column:
    """Split a line into fields at every comma."""
    return split(line, ",")


def count_fields(line: Column | str) -> Column:
    """Count the comma-separated fields without splitting the line."""
    return octet_length(line) - octet_length(replace(line, lit(","))) + 1


def parse_date_prefix(text: Column) -> Column:
    """Parse a leading date matching `DATE_PATTERN`, returning null if it is not a valid calendar date."""
    return substring(text, 1, _DATE_LENGTH).try_cast("date")


def parse_timestamp_prefix(text: Column, has_time: Column) -> Column:
    """Parse a leading UTC timestamp matching `DATETIME_PATTERN` if `has_time` is true, else `DATE_PATTERN`."""
    hour, minute = (
        substring(text, _DATE_LENGTH + offset, 2).try_cast("int") for offset in (2, 5)
    )
    time_of_day = when(has_time, 3600 * hour + 60 * minute).otherwise(0)
    return timestamp_seconds(
        unix_date(parse_date_prefix(text)).cast("long") * SECONDS_PER_DAY + time_of_day
    )
