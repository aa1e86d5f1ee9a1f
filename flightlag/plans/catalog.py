"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from flightlag.plans import (
    archive,
    correlations,
    delays,
    distributions,
    features,
    models,
    network,
    quality,
    rankings,
    reports,
    rotations,
    scorecards,
    speed,
    traffic,
    updates,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    archive,
    quality,
    reports,
    traffic,
    delays,
    rankings,
    speed,
    correlations,
    distributions,
    scorecards,
    rotations,
    network,
    features,
    models,
    updates,
)


def get_named_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_query_sql(query: Query) -> str | None:
    """Return the query's reference SQL, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
