"""Registry of the built-in queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from visitrisk.plans import (
    cohort,
    database,
    export,
    history,
    mappings,
    matrix,
    modelling,
    risk,
    streams,
    windows,
)

_QUERY_MODULES = (
    database,
    mappings,
    cohort,
    history,
    windows,
    matrix,
    export,
    risk,
    modelling,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
