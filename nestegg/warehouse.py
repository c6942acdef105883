"""Parquet tables with atomic multi-table transactions.

Overwriting a directory loses data if the job fails. Instead, a run writes new directories and then swaps a small
manifest that lists the directories of every table. A failed run leaves only unreferenced directories::

    <root>/<table>/<random name>/part-*.parquet
    <root>/_manifest.json

Upserts are merge-on-read: they leave the base untouched and rewrite the table's single delta directory. Both are
bucketed identically, so reads need no shuffle. Periodic compaction merges the delta into the base.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from nestegg.buckets import (
    bucket_count,
    build_key_filter,
    read_bucketed,
    anti_join_on_key,
    write_bucketed,
)
from nestegg.jvm import Files
from nestegg.operators.frames import create_literal_df, union_by_name
from nestegg.operators.joins import filter_by_batch_keys
from nestegg.session import configure_session
from nestegg.tables import Table

# True for a delta row that marks its key as deleted.
TOMBSTONE_COLUMN = "_removed"
# Rebucket a table once it needs this many times its current bucket count.
COMPACTION_FACTOR = 4

_manifest_lock = threading.Lock()


class ConcurrentWriteError(RuntimeError):
    """Another run modified the same table first. Nothing was committed, so it is safe to retry."""


@dataclass(frozen=True)
class Layout:
    """The physical storage layout of a table."""

    base: Mapping[str, str] = field(default_factory=dict)
    """Maps each directory to a SQL predicate for its live partitions. One entry, unless partitions were replaced."""
    buckets: int = 0
    changes: str | None = None
    spent_bytes: int = 0
    """Bytes written for deltas and replaced partitions since the last full rewrite."""


class Snapshot:
    """A point-in-time view of the warehouse. Its DataFrames remain valid after later commits."""

    def __init__(self, warehouse: Warehouse, manifest: dict):
        self.spark = warehouse.spark
        self._warehouse = warehouse
        self._manifest = {
            section: dict(entries) for section, entries in manifest.items()
        }
        # Directories are immutable, so cache scans to list their files only once.
        self._scan = cache(warehouse.scan)

    def exists(self, table: Table) -> bool:
        return table.name in self._manifest["tables"]

    def tables(self) -> list[Table]:
        """Return the definition of each stored table as of its last write."""
        return [
            Table(**entry["declared"]) for entry in self._manifest["tables"].values()
        ]

    def layout(self, table: Table) -> Layout:
        if not self.exists(table):
            raise LookupError(
                f"table {table.name} does not exist in {self._warehouse.root}"
            )
        return Layout(**self._manifest["tables"][table.name]["layout"])

    def mark(self, name: str):
        """Return the progress marker last committed under ``name``, or None."""
        return self._manifest["marks"].get(name)

    def read(
        self,
        table: Table,
        partitions: Column | None = None,
        keys_of: DataFrame | None = None,
    ) -> DataFrame:
        """Read a table, optionally filtered by the ``partitions`` predicate or the keys in ``keys_of``.

        ``keys_of`` may contain just a prefix of the key columns.
        """
        layout = self.layout(table)
        if not layout.base:
            return create_literal_df(self.spark, table.columns, [])
        scans = [self._base(table, layout), *self._changes(table, layout)]
        if keys_of is not None:
            key_columns = [name for name in table.key if name in keys_of.columns]
            scans = map(build_key_filter(keys_of, key_columns, layout.buckets), scans)
        df, *deltas = scans
        if deltas:
            df = union_by_name(
                [anti_join_on_key(df, *deltas, table.key), _drop_tombstones(*deltas)]
            )
        return (df if partitions is None else df.filter(partitions)).selectExpr(
            *table.quoted_columns
        )

    def read_newest(self, table: Table, time_column: str) -> DataFrame:
        """Return a subset of the table guaranteed to contain the maximum value of ``time_column``.

        Delta rows are never superseded, so the base scan can skip rows older than the latest delta row.
        """
        df = self.read(table)
        if deltas := self._changes(table, self.layout(table)):
            lower_bound = _drop_tombstones(*deltas).selectExpr(
                f"coalesce(max({time_column}), timestamp '0001-01-01')"
            )
            df = df.filter(col(time_column) >= lower_bound.scalar())
        return df

    def _base(self, table: Table, layout: Layout) -> DataFrame:
        return union_by_name(
            self._scan(table, folder, layout.buckets).filter(predicate)
            for folder, predicate in layout.base.items()
        )

    def _changes(self, table: Table, layout: Layout) -> list[DataFrame]:
        return (
            [self._scan(table, layout.changes, layout.buckets)]
            if layout.changes
            else []
        )


class Transaction(Snapshot):
    """A snapshot that reads its own writes, which are invisible to other readers until committed.

    ``upsert`` and ``merge`` return the written rows, read back from storage. Different tables may be
    written from different threads.
    """

    def create(self, table: Table) -> None:
        """Create an empty ``table`` if it does not exist."""
        if not self.exists(table):
            self._set(table, Layout())

    def attach(self, table: Table, location: str) -> None:
        """Register existing Parquet data as ``table`` without copying it. The source files are never modified."""
        if self.exists(table):
            raise ValueError(f"table {table.name} already exists")
        folder = self._warehouse.files.qualified(location).removeprefix(
            f"{self._warehouse.root}/"
        )
        self._set(table, Layout({folder: "true"}))

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        num_buckets = bucket_count(df) if table.bucketed else 0
        self._set(table, Layout(self._write_base(table, df, num_buckets), num_buckets))

    def replace_partitions(self, table: Table, condition: str, df: DataFrame) -> None:
        """Overwrite partitions matching a SQL condition with ``df``, and delete its keys from other partitions."""
        old_layout = self.layout(table)
        if not old_layout.base:
            return self.replace(table, df)
        retained_base = {
            folder: f"{predicate} AND ({condition}) IS NOT TRUE"
            for folder, predicate in old_layout.base.items()
        }
        new_base = self._write_base(table, df, old_layout.buckets)
        spent_bytes = old_layout.spent_bytes + self._warehouse.size(*new_base)
        self._set(
            table,
            replace(old_layout, base=retained_base | new_base, spent_bytes=spent_bytes),
        )
        deltas = self._changes(table, old_layout)
        existing_df = union_by_name(
            [self._base(table, replace(old_layout, base=retained_base)), *deltas]
        )
        moved_df = filter_by_batch_keys(
            self._base(table, replace(old_layout, base=new_base)),
            existing_df,
            table.key,
        )
        self.upsert(
            table,
            moved_df,
            remove=_drop_tombstones(*deltas).filter(condition) if deltas else None,
        )

    def upsert(
        self, table: Table, df: DataFrame, remove: DataFrame | None = None
    ) -> DataFrame:
        """Delete existing rows whose key appears in ``df`` or ``remove``, then insert ``df``."""
        batch_df = table.conform(df, f"cast(null as boolean) as {TOMBSTONE_COLUMN}")
        tombstones = (
            []
            if remove is None
            else [remove.select(*table.key, lit(True).alias(TOMBSTONE_COLUMN))]
        )
        return self._change(table, union_by_name([batch_df, *tombstones]))

    def merge(self, table: Table, df: DataFrame, is_removed: Column) -> DataFrame:
        """Like ``upsert``, but take a single DataFrame and treat rows matching ``is_removed`` as deletes."""
        return self._change(
            table,
            table.conform(
                df.withColumn(TOMBSTONE_COLUMN, when(is_removed, True)),
                TOMBSTONE_COLUMN,
            ),
        )

    def set_mark(self, name: str, value) -> None:
        """Set a JSON progress marker, such as a streaming batch ID, to commit atomically with the data."""
        self._manifest["marks"][name] = value

    def _change(self, table: Table, batch_df: DataFrame) -> DataFrame:
        self.create(table)
        old_layout = self.layout(table)
        if not old_layout.base:
            self.replace(table, _drop_tombstones(batch_df))
            if self.read(table).isEmpty():
                self._set(table, old_layout)
            return self.read(table)

        deltas = self._changes(table, old_layout)
        target_buckets = (
            max(map(bucket_count, [batch_df, self._base(table, old_layout), *deltas]))
            if table.bucketed
            else 0
        )
        num_buckets = (
            target_buckets
            if target_buckets >= COMPACTION_FACTOR * old_layout.buckets
            else old_layout.buckets
        )
        folder = self._warehouse.write(table, batch_df, num_buckets)
        written_df = self._scan(table, folder, num_buckets)
        if not written_df.isEmpty():
            if deltas:
                merged_delta_df = union_by_name(
                    [anti_join_on_key(*deltas, written_df, table.key), written_df]
                )
                folder = self._warehouse.write(
                    table, table.conform(merged_delta_df, TOMBSTONE_COLUMN), num_buckets
                )
            base = (
                old_layout.base
                if num_buckets == old_layout.buckets
                else self._write_base(table, self._base(table, old_layout), num_buckets)
            )
            self._set(
                table,
                Layout(
                    base,
                    num_buckets,
                    folder,
                    old_layout.spent_bytes + self._warehouse.size(folder),
                ),
            )
        return _drop_tombstones(written_df).selectExpr(*table.quoted_columns)

    def _write_base(
        self, table: Table, df: DataFrame, num_buckets: int
    ) -> dict[str, str]:
        return {
            self._warehouse.write(
                table, table.conform(df), num_buckets, table.partitions
            ): "true"
        }

    def _set(self, table: Table, layout: Layout) -> None:
        definition = asdict(table) | {"key": list(table.key)}
        self._manifest["tables"][table.name] = {
            "declared": definition,
            "layout": asdict(layout),
        }


class Warehouse:
    """Tables under one root directory on storage shared by all executors. Only one application may write at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure_session(spark)
        self.files = Files(spark)
        self.root = self.files.qualified(str(root))
        self._manifest_file = self.resolve("_manifest.json")

    def snapshot(self) -> Snapshot:
        return Snapshot(self, self._manifest())

    def read(self, table: Table, partitions: Column | None = None) -> DataFrame:
        return self.snapshot().read(table, partitions)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit all writes in the ``with`` block atomically, or none of them if it raises."""
        initial_manifest = self._manifest()
        transaction = Transaction(self, initial_manifest)
        yield transaction
        if transaction._manifest != initial_manifest:
            self._publish(initial_manifest, transaction._manifest)

    def create(self, *tables: Table) -> None:
        """Create an empty table for each of ``tables`` that does not exist."""
        with self.transaction() as transaction:
            for table in tables:
                transaction.create(table)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` in its own transaction and return the stored rows."""
        with self.transaction() as transaction:
            transaction.replace(table, df)
        return transaction.read(table)

    def fold(self, *tables: Table, only_if_due: bool = False) -> None:
        """Compact each table into one directory. Compaction is due once incremental writes reach the base size."""
        snapshot = self.snapshot()
        for table, layout in zip(tables, map(snapshot.layout, tables)):
            is_due = layout.spent_bytes and layout.spent_bytes >= sum(
                map(self.size, layout.base)
            )
            if is_due or not only_if_due and (layout.changes or len(layout.base) > 1):
                with self.transaction() as transaction:
                    transaction.replace(table, transaction.read(table))

    def unused_folders(self) -> list[str]:
        """List directories not referenced by the manifest. They are safe to delete while no job is running."""
        snapshot, unused = self.snapshot(), []
        for table in snapshot.tables():
            layout, table_dir = snapshot.layout(table), self.resolve(table.name)
            used = {
                self.resolve(folder)
                for folder in (*layout.base, layout.changes)
                if folder
            }
            unused += sorted(
                {f"{table_dir}/{child}" for child in self.files.children(table_dir)}
                - used
            )
        return unused

    def resolve(self, location: str) -> str:
        """Return a fully qualified path. Managed paths are relative to the root so the warehouse can be moved."""
        return location if ":/" in location else f"{self.root}/{location}"

    def size(self, folder: str) -> int:
        return self.files.size(self.resolve(folder))

    def scan(self, table: Table, folder: str, num_buckets: int) -> DataFrame:
        """Read one table directory, deriving any partition columns missing from its layout."""
        location = self.resolve(folder)
        ddl = f"{table.ddl}, {TOMBSTONE_COLUMN} boolean"
        if num_buckets:
            df = read_bucketed(self.spark, location, ddl, table.key, num_buckets)
        else:
            df = self.spark.read.schema(ddl).parquet(location)
        return _with_partition_columns(
            df,
            {
                name: sql
                for name, sql in table.partitions.items()
                if name not in df.columns
            },
        )

    def write(
        self,
        table: Table,
        df: DataFrame,
        num_buckets: int,
        partitions: Mapping[str, str] | None = None,
    ) -> str:
        """Write ``df`` to a new table directory and return its relative path."""
        folder = f"{table.name}/{uuid.uuid4().hex}"
        partitions = partitions or {}
        df = _with_partition_columns(df, partitions)
        if num_buckets:
            write_bucketed(
                df, self.resolve(folder), table.key, num_buckets, list(partitions)
            )
        else:
            # Rebalance to limit files per partition while still splitting large partitions across tasks.
            output_df = (
                df.hint("rebalance", *partitions) if partitions and table.gather else df
            )
            output_df.write.partitionBy(*partitions).parquet(self.resolve(folder))
        return folder

    def _manifest(self) -> dict:
        if not self.files.exists(self._manifest_file):
            return {"tables": {}, "marks": {}}
        return json.loads(self.files.read_text(self._manifest_file))

    def _publish(self, initial_manifest: dict, updated_manifest: dict) -> None:
        """Commit by swapping the manifest, preserving concurrent commits from streams writing to other tables."""
        with _manifest_lock:
            manifest = self._manifest()
            for section, entries in updated_manifest.items():
                updates = {
                    name: value
                    for name, value in entries.items()
                    if value != initial_manifest[section].get(name)
                }
                if conflicts := [
                    name
                    for name in updates
                    if manifest[section].get(name)
                    != initial_manifest[section].get(name)
                ]:
                    raise ConcurrentWriteError(f"another run has changed {conflicts}")
                manifest[section] |= updates
            self.files.swap_text(self._manifest_file, json.dumps(manifest, indent=1))


def _drop_tombstones(delta_df: DataFrame) -> DataFrame:
    return delta_df.filter(f"{TOMBSTONE_COLUMN} IS NULL")


def _with_partition_columns(df: DataFrame, partitions: Mapping[str, str]) -> DataFrame:
    return (
        df.withColumns({name: expr(sql) for name, sql in partitions.items()})
        if partitions
        else df
    )
