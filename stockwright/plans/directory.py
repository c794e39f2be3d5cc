"""Discover the built-in queries and look up their reference SQL."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from stockwright import plans

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return every public function in this package with the signature ``(spark, folder)``, keyed by name."""
    query_modules = [
        import_module(module.name)
        for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    ]
    return {
        name: function
        for query_module in query_modules
        for name, function in vars(query_module).items()
        if inspect.isfunction(function)
        and function.__module__ == query_module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "folder"]
    }


def get_query_sql(query: Query) -> str | None:
    """Return the query's reference SQL, or ``None`` if it has no SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
