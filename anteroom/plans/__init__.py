"""Predefined queries over a site's folder of tables. Each query is a function that takes ``(spark, folder)``.

Queries that write data also accept an ``output`` folder, which defaults to a new folder under
``spark.checkpoint.dir``. Each module has a companion ``<module>_sql`` with reference implementations in plain
DuckDB SQL, which the tests compare the queries against.
"""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction
from pkgutil import iter_modules
from types import ModuleType

from pyspark.sql import DataFrame


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries in this package, keyed by name."""
    modules = (
        import_module(f"{__name__}.{module_info.name}")
        for module_info in iter_modules(__path__)
    )
    return discover_queries(
        *(module for module in modules if not module.__name__.endswith("_sql"))
    )


def discover_queries(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: query
        for module in modules
        for name, query in getmembers(module, isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def get_query_sql(query: Callable[..., DataFrame]) -> str | None:
    """Return the reference SQL for a query with default arguments, or None if it cannot be expressed in SQL."""
    return getattr(
        import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )
