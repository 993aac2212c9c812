"""Registry of built-in queries by name, used by the CLI and the tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from roomtide.queries import (
    documents,
    extracts,
    history,
    models,
    readings,
    sensor_jobs,
    upkeep,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (sensor_jobs, readings, history, extracts, upkeep, documents, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and inspect.getmodule(function) is module
    and name[0] != "_"
}


def get_query_sql(name: str) -> str | None:
    """Return the reference DuckDB SQL for a query, or None if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
