"""Timestamp-based CDC for relational tables, plus full reloads, reconciliation, appends and batch upserts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from nestegg.functions.times import timestamp_lit
from nestegg.operators.changes import (
    changed_after,
    differs,
    get_latest_per_key,
    get_new_or_changed_rows,
    join_source_and_stored,
)
from nestegg.operators.frames import alias_columns
from nestegg.operators.joins import filter_by_batch_keys
from nestegg.session import materialize
from nestegg.sources import SavingsSources, SchemaDriftError, Source
from nestegg.sources.databases import JdbcSource
from nestegg.sync.control import (
    MODELS_EXACT_THROUGH,
    PLANS_SOURCE,
    TRANSACTIONS_SOURCE,
    Loaders,
    SyncResult,
    read_source,
    run_loads,
)
from nestegg.tables import RAW_PLANS, RAW_TRANSACTIONS, Table
from nestegg.warehouse import Transaction, Warehouse


class DuplicateKeyError(ValueError):
    """Raised when a source batch contains duplicate keys, making the upsert ambiguous."""


@dataclass(frozen=True)
class TableSync:
    """Sync configuration: a source, the raw table it is replicated to by key, and its name in the control table."""

    source: Source
    target: Table
    control_name: str

    def read(self, transaction: Transaction) -> DataFrame:
        """Read the source. Raise ``SchemaDriftError`` rather than drop columns missing from the target schema."""
        source_df = read_source(transaction, self.control_name, self.source)
        unexpected_columns = [
            name for name in source_df.columns if name not in self.target.columns
        ]
        if unexpected_columns:
            raise SchemaDriftError(
                f"{self.target.name} has no column for {unexpected_columns}"
            )
        return source_df

    @property
    def commit_lag(self) -> timedelta:
        """Maximum delay between a row's timestamp and its commit. Only a live database has in-flight writes."""
        return timedelta(
            minutes=(
                self.source.commit_lag_minutes
                if isinstance(self.source, JdbcSource)
                else 0
            )
        )


def get_table_syncs(sources: SavingsSources) -> list[TableSync]:
    """Return the sync configurations for the relational tables in load order: plans, then transactions."""
    return [
        TableSync(sources.plans, RAW_PLANS, PLANS_SOURCE),
        TableSync(sources.transactions, RAW_TRANSACTIONS, TRANSACTIONS_SOURCE),
    ]


def sync_tables(
    warehouse: Warehouse,
    tables: Sequence[TableSync],
    run_time: datetime,
    lookback: timedelta | None = None,
) -> list[SyncResult]:
    """Upsert the rows updated or deleted after each table's watermark, and advance the watermarks.

    All tables and control rows are committed atomically. ``run_time`` becomes the next watermark,
    so it must be captured before the sources are read. With a ``lookback``, extraction starts that much
    earlier to catch backdated rows and late commits, and unchanged rows are not rewritten.
    ``lookback`` defaults to each source's commit lag.
    """
    return run_loads(
        warehouse, run_time, build_table_loaders(tables, run_time, lookback)
    )


def build_table_loaders(
    tables: Sequence[TableSync], run_time: datetime, lookback: timedelta | None
) -> Loaders:
    if lookback and lookback < timedelta(0):
        raise ValueError(f"a lookback of {lookback} would skip changes")
    return {
        table.control_name: partial(
            _load_table,
            table,
            run_time,
            table.commit_lag if lookback is None else lookback,
        )
        for table in tables
    }


def reload_tables(
    warehouse: Warehouse, tables: Sequence[TableSync], run_time: datetime
) -> None:
    """Overwrite the raw tables with a full load from their sources. The old rows stay readable until the commit.

    Removed rows cannot be detected by load time, so the next exact refresh rebuilds the models.
    """
    with warehouse.transaction() as transaction:
        for table in tables:
            transaction.replace(
                table.target, _with_extracted_at(table.read(transaction), run_time)
            )
        transaction.set_mark(MODELS_EXACT_THROUGH, None)


def repair_tables(
    warehouse: Warehouse, tables: Sequence[TableSync], run_time: datetime
) -> None:
    """Reconcile the raw tables against their full sources, upserting only missing or mismatched rows.

    Rows hard-deleted from the source are soft-deleted at ``run_time`` so the delete propagates to the models.
    An empty source is skipped because it most likely indicates an outage.
    """
    soft_deleted_row = col("stored").withField(
        "deleted_at", coalesce("stored.deleted_at", timestamp_lit(run_time))
    )
    with warehouse.transaction() as transaction:
        for table in tables:
            source_df, key_columns = table.read(transaction), table.target.key
            if not source_df.isEmpty():
                joined_df = join_source_and_stored(
                    source_df, transaction.read(table.target), key_columns, "full"
                )
                mismatched_df = joined_df.withColumn(
                    "source", coalesce("source", soft_deleted_row)
                ).filter(differs())
                transaction.upsert(
                    table.target,
                    _with_extracted_at(
                        mismatched_df.select(*key_columns, "source.*"), run_time
                    ),
                )


def append_new_rows(warehouse: Warehouse, table: TableSync, run_time: datetime) -> int:
    """Insert source rows whose key is not in the target, regardless of timestamps, and return the inserted count."""
    with warehouse.transaction() as transaction:
        new_rows_df = table.read(transaction).join(
            transaction.read(table.target), list(table.target.key), "left_anti"
        )
        return transaction.upsert(
            table.target, _with_extracted_at(new_rows_df, run_time)
        ).count()


def apply_backlog(
    warehouse: Warehouse, target: Table, changes_df: DataFrame, run_time: datetime
) -> None:
    """Deduplicate a batch of changes by key, keeping the highest ``change_id``, and upsert the result."""
    with warehouse.transaction() as transaction:
        transaction.upsert(
            target,
            _with_extracted_at(
                get_latest_per_key(changes_df, target.key, "change_id"), run_time
            ),
        )


def _load_table(
    table: TableSync,
    run_time: datetime,
    lookback: timedelta,
    transaction: Transaction,
    watermark: datetime,
) -> SyncResult:
    key_columns = table.target.key
    target_df = transaction.read(table.target)
    batch_df = changes_df = table.read(transaction).filter(
        changed_after(watermark - lookback)
    )
    if lookback:
        # Materialize so the comparison and the counts use the same read of a source that may be changing.
        batch_df = materialize(batch_df, "extract")
        changes_df = get_new_or_changed_rows(
            batch_df, transaction.read(table.target, keys_of=batch_df), key_columns
        )
    upserted_df = transaction.upsert(
        table.target, _with_extracted_at(changes_df, run_time)
    )
    written = _count_and_check_unique(upserted_df, table)
    fetched = batch_df.count() if lookback else written
    updated = count("*")
    outcomes_df = filter_by_batch_keys(target_df, upserted_df, key_columns).agg(
        *alias_columns(
            inserted=written - updated,
            updated=updated,
            unchanged=lit(fetched - written),
            skipped=lit(0),
        )
    )
    return SyncResult(table.control_name, watermark, fetched, written, outcomes_df)


def _count_and_check_unique(df: DataFrame, table: TableSync) -> int:
    """Return the row count, raising ``DuplicateKeyError`` if any key is duplicated."""
    key_counts_df = df.groupBy(*table.target.key).count()
    key_count, duplicate_key_count = key_counts_df.agg(
        count("*"), count_if(col("count") > 1)
    ).first()
    if duplicate_key_count:
        raise DuplicateKeyError(
            f"{table.control_name} delivered {duplicate_key_count} keys more than once"
        )
    return key_count


def _with_extracted_at(df: DataFrame, run_time: datetime) -> DataFrame:
    return df.withColumn("extracted_at", timestamp_lit(run_time))
