"""Publish the models for consumers that do not use this library, such as dashboards.

Each model becomes a view of the same name in a catalog database. The views are plain Spark SQL over external
tables on the warehouse directories, so large models are not copied. The DDL is also saved as a script, so a
session without that catalog, such as ``spark-sql -i <script>``, can recreate the same views.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from hashlib import sha256

from nestegg.buckets import build_external_table_ddl, quote_sql_string
from nestegg.plans.project import MODELS, Model
from nestegg.tables import Table
from nestegg.warehouse import TOMBSTONE_COLUMN, Layout, Transaction, Warehouse

log = logging.getLogger(__name__)

# These columns depend on the query time, so the published view computes them on read.
COMPUTED_ON_READ = {
    "staleness_micros": "unix_micros(current_timestamp()) - unix_micros(last_update)",
    "staleness": "current_timestamp() - last_update",
}
_STATEMENT_TERMINATOR = ";\n"


def publish_marts(warehouse: Warehouse, database: str) -> str:
    """Publish the current snapshot of the models as views in ``database`` and return the DDL script's path.

    Steps that write data or can fail on permissions run first. If replacing a view still fails, the
    previous views are restored. The external tables are in a separate database, ``<database>_files``.
    """
    if not re.fullmatch("[a-z][a-z0-9_]*", database):
        raise ValueError(f"{database!r} is no lower-case name of a database")
    with warehouse.transaction() as transaction:
        tables_by_model = {
            model.name: model.table or _materialize_view(transaction, model)
            for model in MODELS
        }

    database_paths = {
        name: warehouse.resolve(f"_published/{name}")
        for name in (database, f"{database}_files")
    }
    statements = [
        f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {quote_sql_string(path)}"
        for name, path in database_paths.items()
    ]
    view_statements = []
    for name, table in tables_by_model.items():
        layout = transaction.layout(table)
        external_tables = {}
        for directory in filter(None, [*layout.base, layout.changes]):
            location = warehouse.resolve(directory)
            external_tables[directory] = (
                f"{database}_files.{name}_{sha256(location.encode()).hexdigest()[:16]}"
            )
            table_ddl = build_external_table_ddl(
                location,
                f"{table.ddl}, {TOMBSTONE_COLUMN} boolean",
                table.key,
                layout.buckets,
            )
            statements.append(
                f"CREATE TABLE IF NOT EXISTS {external_tables[directory]} {table_ddl}"
            )
        view_statements.append(
            f"CREATE OR REPLACE VIEW {database}.{name} AS {_build_snapshot_sql(table, layout, external_tables)}"
        )

    script_path = warehouse.resolve(f"_published/{database}.sql")
    _swap_views(warehouse, script_path, [*statements, *view_statements])
    log.info(
        "published the models as %s; the statements are in %s", database, script_path
    )
    return script_path


def _materialize_view(transaction: Transaction, model: Model) -> Table:
    """Write a view model's current rows to a table, since external tools cannot evaluate its DataFrame."""
    df = model.read(transaction)
    table = Table(f"published_{model.name}", dict(df.dtypes), key=())
    transaction.replace(table, df)
    return table


def _build_snapshot_sql(
    table: Table, layout: Layout, external_tables: dict[str, str]
) -> str:
    """Build the SQL equivalent of ``Snapshot.read``."""
    columns = ", ".join(
        (
            f"{COMPUTED_ON_READ[name]} AS {name}"
            if name in COMPUTED_ON_READ
            else f"`{name}`"
        )
        for name in table.columns
    )
    changes_table = external_tables.get(layout.changes)
    anti_join = (
        f" ANTI JOIN {changes_table} USING ({', '.join(table.key)})"
        if changes_table
        else ""
    )
    sources = [
        f"{external_tables[directory]}{anti_join} WHERE {predicate}"
        for directory, predicate in layout.base.items()
    ]
    sources += (
        [f"{changes_table} WHERE {TOMBSTONE_COLUMN} IS NULL"] if changes_table else []
    )
    return " UNION ALL ".join(f"SELECT {columns} FROM {source}" for source in sources)


def _swap_views(
    warehouse: Warehouse, script_path: str, statements: Sequence[str]
) -> None:
    spark, fs = warehouse.spark, warehouse.files
    previous_statements = (
        fs.read_text(script_path).split(_STATEMENT_TERMINATOR)[:-1]
        if fs.exists(script_path)
        else []
    )
    try:
        for statement in statements:
            spark.sql(statement)
        fs.swap_text(
            script_path,
            "".join(statement + _STATEMENT_TERMINATOR for statement in statements),
        )
    except Exception:
        for statement in previous_statements:
            spark.sql(statement)
        raise
    # Dropping an external table does not delete its files.
    for stale_table in re.findall(
        r"(?m)^CREATE TABLE IF NOT EXISTS (\S+)",
        "\n".join(set(previous_statements) - set(statements)),
    ):
        spark.sql(f"DROP TABLE IF EXISTS {stale_table}")
