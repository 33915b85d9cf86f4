"""Registry for looking up predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from barcast.plans import (
    bars,
    dataset,
    features,
    forecasts,
    indicators,
    responses,
    scoring,
    series,
)

_MODULES = (bars, indicators, features, responses, series, dataset, scoring, forecasts)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
