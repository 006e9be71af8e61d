"""Index of built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gleanery.queries import (
    documents,
    extraction,
    hierarchies,
    loading,
    metadata,
    protection,
    quality,
    tasks,
    transformations,
)

_MODULES = (
    extraction,
    transformations,
    documents,
    hierarchies,
    loading,
    tasks,
    protection,
    quality,
    metadata,
)


def ready_made_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions that take exactly ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
