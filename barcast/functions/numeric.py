"""Null- and NaN-safe numeric expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from barcast.functions.sql import identifier


def nan_to_null(column: str) -> Column:
    """Replace NaN with null in a double column."""
    return expr(f"nanvl({identifier(column)}, NULL) AS {identifier(column)}")


def is_complete(columns: Iterable[str]) -> Column:
    """Return true if none of the given numeric columns is null or NaN."""
    # Nulls and NaN propagate through a sum, and its generated code stays small enough for the JVM to compile.
    sum_sql = " + ".join(["0D", *map(identifier, columns)])
    return expr(f"nanvl({sum_sql}, NULL) IS NOT NULL")


def double_array(columns: Iterable[str]) -> Column:
    """Combine the given columns into an array of doubles, preserving order and nulls."""
    elements_sql = ", ".join(f"double({identifier(column)})" for column in columns)
    return expr(f"CAST(array({elements_sql}) AS array<double>)")


def squared_error(prediction: str = "prediction", actual: str = "actual") -> Column:
    """Return the squared difference of two columns, or null if either is null."""
    error = col(prediction) - col(actual)
    return error * error
