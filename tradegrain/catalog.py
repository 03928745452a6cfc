"""Registry of queries that can be run by name against a directory of input tables."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "ingest",
    "plans",
    "warehouse",
    "dashboard",
    "quality",
    "inference",
    "research",
    "ml",
)


def named_queries() -> dict[str, Query]:
    """Return the public functions defined in each package's `queries` module, keyed by name."""
    modules = [import_module(f"tradegrain.{package}.queries") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
