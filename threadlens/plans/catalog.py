"""Catalog of named queries and their reference SQL."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame, SparkSession

from threadlens.plans import (
    bots,
    channels,
    corpus,
    engagement,
    ingestion,
    learning,
    selection,
    sentiment,
    stance,
    streams,
    terms,
    topics,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    ingestion,
    corpus,
    selection,
    stance,
    sentiment,
    engagement,
    channels,
    bots,
    terms,
    topics,
    learning,
    streams,
)

_SQL_DIR = files("threadlens.plans") / "sql"


def named_queries() -> dict[str, Query]:
    """Return all public functions defined in ``QUERY_MODULES``, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def _load_statements(directory: Traversable) -> dict[str, str]:
    sql_files = (entry for entry in directory.iterdir() if entry.name.endswith(".sql"))
    return {
        entry.name.removesuffix(".sql"): entry.read_text("utf-8") for entry in sql_files
    }


def _resolve_view_dependencies(statement: str, views: dict[str, str]) -> list[str]:
    """Return the shared views a statement transitively depends on, in topological order."""
    direct = [
        name
        for name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", statement)
        if name in views
    ]
    ordered = [
        view
        for name in direct
        for view in [*_resolve_view_dependencies(views[name], views), name]
    ]
    return list(dict.fromkeys(ordered))


def with_shared_views(statement: str) -> str:
    """Prepend the views in ``sql/shared/`` that the statement depends on as CTEs."""
    views = _load_statements(_SQL_DIR / "shared")
    ctes = [
        f"{name} AS (\n{views[name]})"
        for name in _resolve_view_dependencies(statement, views)
    ]
    return (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})" if ctes else statement
    )


def sql_statements() -> dict[str, str]:
    """Return equivalent DuckDB SQL over the same tables for each query with an exact result.

    These statements define the expected results in tests, and favor clarity over scalability.
    """
    return {
        name: with_shared_views(sql)
        for name, sql in sorted(_load_statements(_SQL_DIR).items())
    }
