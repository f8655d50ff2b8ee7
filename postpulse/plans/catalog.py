"""Registry of predefined queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from postpulse.plans import (
    authors,
    collection,
    estimates,
    hashtags,
    learning,
    live,
    networks,
    records,
    sentiment,
    steps,
    text,
    upkeep,
    vocabulary,
)

_QUERY_MODULES = (
    collection,
    live,
    records,
    text,
    upkeep,
    sentiment,
    vocabulary,
    hashtags,
    authors,
    estimates,
    networks,
    learning,
    steps,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
