"""Job and report entry points, each a function of ``(spark, data_dir)`` returning a DataFrame.

An optional third argument, ``settings``, configures the clock, policy and warehouse. The default
is a dry run on a fixed date: see :data:`pledgebook.queries.defaults.DRY_RUN_SETTINGS`.

``sql/`` contains the equivalent DuckDB queries, and the tests compare the results of both.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

TOPICS = (
    "ingest",
    "raw_layer",
    "data_quality",
    "loans",
    "renewals",
    "inspections",
    "realization",
    "day",
    "portfolio",
    "streams",
)


def get_public_functions(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a module, in definition order."""
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_queries() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    modules = (import_module(f"{__name__}.{topic}") for topic in TOPICS)
    return {
        name: query
        for module in modules
        for name, query in get_public_functions(module).items()
    }
