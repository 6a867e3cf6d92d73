"""Look up queries and their equivalent SQL by name."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from spikesieve.queries import (
    dashboard,
    events,
    facts,
    landing,
    models,
    process_control,
    production,
    readings,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    landing,
    readings,
    facts,
    dashboard,
    events,
    production,
    process_control,
    models,
    streams,
)
_SQL_DIR = files(__package__) / "sql"


def get_all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def get_equivalent_sql(name: str) -> str | None:
    """Return a query's equivalent DuckDB SQL over the named tables, or None if it has none."""
    sql_file = _SQL_DIR / f"{name}.sql"
    return (
        expand_sql(sql_file.read_text(encoding="utf-8")) if sql_file.is_file() else None
    )


def expand_sql(sql: str) -> str:
    """Recursively replace each ``$name`` placeholder with the contents of ``sql/name.sql``."""

    def resolve_include(match: re.Match) -> str:
        return "\n" + expand_sql(
            (_SQL_DIR / f"{match[1]}.sql").read_text(encoding="utf-8")
        )

    return re.sub(r"\$([a-z_/]+)", resolve_include, sql)
