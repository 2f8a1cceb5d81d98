"""Registry of named queries that run each of the library's jobs against a capture's tables.

A named query takes a SparkSession and the capture directory, and returns a DataFrame. Any data it
writes goes to a new directory under ``spark.checkpoint.dir``, retained until the application ends.

The ``sql`` directory holds equivalent DuckDB SQL for most queries. Tests compare the results.
"""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from ticklane.plans import (
    dashboard,
    features,
    ingest,
    live,
    market,
    quality,
    rankings,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    ingest,
    dashboard,
    rankings,
    features,
    market,
    quality,
    live,
)


def get_named_queries() -> dict[str, Query]:
    """Return all named queries, keyed by function name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_sql_statements() -> dict[str, str]:
    """Return the available reference SQL over the capture's tables, keyed by query name."""
    sql_dir = resources.files(__name__) / "sql"

    def expand_includes(sql: str) -> str:
        """Recursively replace each ``<<name>>`` with the subquery in ``shared/name.sql``."""
        return re.sub(
            r"<<(\w+)>>",
            lambda match: f"(\n{expand_includes((sql_dir / 'shared' / f'{match[1]}.sql').read_text())})",
            sql,
        )

    sql_files = (entry for entry in sql_dir.iterdir() if entry.name.endswith(".sql"))
    return {
        entry.name.removesuffix(".sql"): expand_includes(entry.read_text())
        for entry in sql_files
    }
