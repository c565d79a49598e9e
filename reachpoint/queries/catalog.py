"""Registry of the predefined queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reachpoint.queries import (
    clustering,
    layouts,
    loading,
    popularity,
    proximity,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions by name. Each one's docstring describes its result."""
    return {
        name: function
        for module in (loading, popularity, proximity, layouts, clustering, streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
