"""Predefined jobs and reports over a directory of Parquet tables.

Each query takes a Spark session and that directory, and returns a DataFrame. The directory is
read-only: jobs that write use a new warehouse under ``spark.checkpoint.dir``.

Each module has a companion ``<module>_sql`` that defines the exact expected results in plain
DuckDB SQL, which the tests use as a reference.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def get_query_catalogue() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions in this package, keyed by name."""
    module_names = (
        module.name for module in pkgutil.iter_modules(__path__, f"{__name__}.")
    )
    modules = [
        importlib.import_module(name)
        for name in module_names
        if not name.endswith("_sql")
    ]
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
