"""Look up the predefined queries by name."""

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans import (
    backtests,
    bar_datasets,
    daily,
    ensembles,
    experiments,
    minutes,
    stores,
    streams,
    value_bars,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    minutes,
    value_bars,
    bar_datasets,
    stores,
    daily,
    backtests,
    ensembles,
    experiments,
    streams,
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
