"""Discovery of built-in queries: the public `(spark, data_dir)` functions in each `queries` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = "analytics estimates functions maintenance models networks operators quality reports sources streaming"


def get_builtin_queries() -> dict[str, Query]:
    """Return all built-in encounter queries, keyed by name and ordered by package."""
    modules = [
        import_module(f"wardlight.{package}.queries") for package in _PACKAGES.split()
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
