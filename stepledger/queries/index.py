"""Registry for looking up the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stepledger.queries import (
    accuracy,
    audience,
    best_plays,
    exports,
    feed,
    leaderboards,
    live,
    merges,
    metrics,
    models,
    progression,
    quality,
    reports,
    summary,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    reports,
    merges,
    exports,
    feed,
    metrics,
    best_plays,
    accuracy,
    progression,
    summary,
    quality,
    leaderboards,
    audience,
    live,
    models,
)


def all_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in module order."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's reference DuckDB SQL, or None if it has none (e.g. estimates and fitted models)."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
