"""Predefined queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries that write data use a new directory under ``spark.checkpoint.dir`` and return the data read back from it.
Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL, which the tests use as a reference.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skyledger.queries import (
    analytics,
    estimates,
    ingest,
    loads,
    marts,
    reports,
    streams,
    tables,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return a mapping of query name to query function."""
    return {
        name: function
        for module in (
            ingest,
            tables,
            loads,
            marts,
            reports,
            analytics,
            estimates,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
