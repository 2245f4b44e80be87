"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from threadwarden.plans import (
    abbreviations,
    cleaning,
    deployment,
    evaluation,
    features,
    ingestion,
    reports,
    scoring,
    streams,
    training,
)

_MODULES = (
    ingestion,
    cleaning,
    abbreviations,
    features,
    scoring,
    training,
    evaluation,
    reports,
    streams,
    deployment,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: query
        for module in _MODULES
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
