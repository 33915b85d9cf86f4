"""UTC date arithmetic. Uses epoch seconds, so results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
)

SECONDS_PER_DAY = 86_400


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def day_start(day: Column | str) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return timestamp_seconds(unix_date(day).cast("long") * SECONDS_PER_DAY)


def is_midnight(ts: Column | str) -> Column:
    """Return whether a timestamp is exactly midnight UTC."""
    return unix_micros(ts) % (SECONDS_PER_DAY * 1_000_000) == 0


def week_start(ts: Column | str) -> Column:
    """Return the Monday of the week containing a timestamp."""
    return trunc(utc_date(ts), "week")


def interval_start(ts: Column | str, minutes: int) -> Column:
    """Floor a timestamp to the start of its interval of length `minutes`."""
    seconds = unix_seconds(ts)
    return timestamp_seconds(seconds - pmod(seconds, lit(minutes * 60)))
