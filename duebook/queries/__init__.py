"""The standard reports. Each takes a SparkSession and the folder containing the input tables.

They use a fixed reporting period and settings (see `period`); for other values, call the
operators and jobs directly. A report backed by a job publishes that job's outputs to a new
folder under `spark.checkpoint.dir` and reads its result from there.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from duebook.queries import (
    catalog,
    dashboard,
    directory,
    invoices,
    migration,
    payments,
    register,
    traffic,
    trees,
    upgrade,
    workflow,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    dashboard,
    payments,
    traffic,
    register,
    invoices,
    workflow,
    directory,
    catalog,
    migration,
    upgrade,
    trees,
)

_SQL_FOLDER = resources.files(__name__) / "sql"


def get_standard_queries() -> dict[str, Query]:
    """Return all report functions, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    """Return whether the report has a reference SQL implementation."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def load_sql_statement(name: str) -> str:
    """Load a report's reference DuckDB SQL, used to validate the Spark job on the same tables.

    In the `.sql` files, `@other` expands to the statement in `other.sql` as a subquery.
    """
    sql = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"(?<=\s)@(\w+)", lambda match: f"(\n{load_sql_statement(match[1])})", sql
    )
