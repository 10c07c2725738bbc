"""Ready-to-run queries: each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` contains the input tables as ``NAME.parquet``; pass a ``Excerpt`` to filter them
by site or time range. Queries that use local time also take a ``zone``. Queries that write output
do so in a new directory under ``spark.checkpoint.dir`` and return the written data.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in this package's modules, keyed by name."""
    modules = (
        import_module(f"{__name__}.{info.name}")
        for info in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def reference_sql(query_name: str) -> str:
    """Return the query's reference DuckDB SQL, which omits the optimizations for scale."""
    return (resources.files(__name__) / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )
