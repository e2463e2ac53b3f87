"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wardsight.plans import (
    analyses,
    changes,
    kpis,
    layers,
    models,
    profiles,
    quality,
    raw_analyses,
    reports,
    serving,
    streams,
    uploads,
)

_MODULES = (
    uploads,
    layers,
    serving,
    kpis,
    reports,
    profiles,
    quality,
    changes,
    streams,
    analyses,
    raw_analyses,
    models,
)


@dataclass(frozen=True)
class Query:
    """A query function with its description and equivalent SQL statement, if any."""

    run: Callable[[SparkSession, str], DataFrame]
    purpose: str
    sql: str | None


def discover_queries() -> dict[str, Query]:
    """Return a ``Query`` for each public function defined in the query modules, keyed by name."""
    return {
        name: Query(
            function,
            inspect.getdoc(function),
            getattr(module, f"{name.upper()}_SQL", None),
        )
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
