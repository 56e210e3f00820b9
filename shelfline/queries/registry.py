"""Registry for looking up the built-in queries and their SQL equivalents by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from shelfline.queries import (
    analysis,
    capture,
    cleaning,
    crawl,
    reports,
    sightings,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            crawl,
            sightings,
            cleaning,
            warehouse,
            reports,
            analysis,
            capture,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_equivalent_sql(query: Query) -> str | None:
    """Return the equivalent DuckDB SQL, or None if the query is non-deterministic or not expressible in SQL."""
    return getattr(
        import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )
