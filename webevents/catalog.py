"""Catalog of built-in queries, keyed by name, for the CLI."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

QUERY_PACKAGES = (
    "streaming",
    "operators",
    "sources",
    "sinks",
    "quality",
    "plans",
    "analytics",
    "models",
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions in each package's ``queries`` module. Each takes a SparkSession and a data directory."""
    modules = [
        import_module(f"webevents.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
