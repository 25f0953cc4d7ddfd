"""Discovery of the built-in queries by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from billwright import queries

Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Return the queries from all query packages, keyed by name."""
    queries_by_name = {}
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        if module.ispkg:
            queries_by_name |= _discover_queries(module.name)
    return queries_by_name


def _discover_queries(package: str) -> dict[str, Query]:
    """Return the public functions defined in a package, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(
            import_module(package), inspect.isfunction
        )
        if function.__module__ == package and not name.startswith("_")
    }
