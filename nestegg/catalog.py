"""Registry of built-in queries and the reference SQL that defines their expected results.

A query is a public function taking ``(spark, folder)`` in a package's ``queries`` module. If it can be
expressed in SQL, the package's ``sql`` directory contains a file of the same name. The SQL targets
DuckDB in a UTC session, with the input tables registered as views. A ``{{name}}`` placeholder expands
to the shared fragment ``nestegg/sql/name.sql``.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "sync",
    "models",
    "plans",
    "quality",
    "history",
    "analytics",
    "streaming",
    "learning",
)


def discover_queries() -> dict[str, Query]:
    modules = [import_module(f"nestegg.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_equivalent_sql(query: Query) -> str | None:
    """Return the DuckDB SQL that produces the same rows as ``query``, or ``None`` if there is none."""
    package = inspect.getmodule(query).__package__
    sql_file = (
        resources.files(package) / "sql" / f"{query.__name__}.sql" if package else None
    )
    return (
        expand_sql_fragments(sql_file.read_text("utf-8"))
        if sql_file and sql_file.is_file()
        else None
    )


def expand_sql_fragments(sql: str) -> str:
    """Recursively replace ``{{name}}`` placeholders in ``sql`` with the shared fragments they reference."""

    def load_fragment(match: re.Match) -> str:
        return expand_sql_fragments(
            (resources.files("nestegg") / "sql" / f"{match[1]}.sql").read_text("utf-8")
        )

    return re.sub(r"\{\{(\w+)\}\}", load_fragment, sql).strip()
