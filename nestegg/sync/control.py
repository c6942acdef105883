"""Control table that tracks the watermark and load status of each source."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    lit,
    try_element_at,
    unix_micros,
    when,
)

from nestegg.functions.money import AMOUNT_TOTAL_TYPE
from nestegg.functions.times import EPOCH, as_utc, from_micros, timestamp_lit
from nestegg.operators.frames import create_literal_df, alias_columns, union_by_name
from nestegg.session import run_concurrently
from nestegg.sources import Source
from nestegg.sources.files import ParquetSource
from nestegg.tables import (
    CONTROL,
    RAW_PLANS,
    RAW_TABLES,
    RAW_TRANSACTIONS,
    RAW_USERS,
    Table,
)
from nestegg.warehouse import Snapshot, Transaction, Warehouse

log = logging.getLogger(__name__)

# Source names used as keys in the control table.
USERS_SOURCE = "mongodb_users"
PLANS_SOURCE = "postgres_savings_plan"
TRANSACTIONS_SOURCE = "postgres_savingstransaction"
TARGETS = {
    USERS_SOURCE: RAW_USERS,
    PLANS_SOURCE: RAW_PLANS,
    TRANSACTIONS_SOURCE: RAW_TRANSACTIONS,
}
SOURCE_NAMES = tuple(TARGETS)

OUTCOMES = ("inserted", "updated", "unchanged", "skipped")
# Key of the mark that stores the load time up to which the models match a full refresh.
MODELS_EXACT_THROUGH = "models exact through"


@dataclass(frozen=True)
class SyncResult:
    """Result of one sync run for a single source."""

    source_name: str
    previous_watermark: datetime
    fetched: int
    written: int
    outcomes: DataFrame
    """Single-row breakdown of ``fetched`` into the four ``OUTCOMES``. Evaluated lazily."""
    advances: bool = True
    """Whether to update the source's control row and advance its watermark."""


# Loaders for one data store, keyed by source name, in execution order. Each takes the transaction and its watermark.
Loaders = Mapping[str, Callable[[Transaction, datetime], SyncResult]]


def initialize(
    warehouse: Warehouse, run_time: datetime, source_names: Sequence[str] = SOURCE_NAMES
) -> None:
    """Create the raw tables and control table if they do not exist, and seed any missing control rows."""
    with warehouse.transaction() as transaction:
        for table in (*RAW_TABLES, CONTROL):
            transaction.create(table)
        control_df = transaction.read(CONTROL)
        watermarks = _read_stored_watermarks(control_df, source_names)
        seed_rows = [
            (name, EPOCH, "never_run", 0, as_utc(run_time))
            for name in source_names
            if name not in watermarks
        ]
        if seed_rows:
            seeded_df = control_df.union(
                create_literal_df(warehouse.spark, CONTROL.columns, seed_rows)
            )
            transaction.replace(CONTROL, seeded_df)


def read_watermarks(
    control_df: DataFrame, source_names: Sequence[str] = SOURCE_NAMES
) -> dict[str, datetime]:
    """Return each source's watermark, defaulting to the epoch if it is missing or null."""
    watermarks = _read_stored_watermarks(control_df, source_names)
    return {name: watermarks.get(name) or EPOCH for name in source_names}


def read_source(
    transaction: Transaction, source_name: str, source: Source
) -> DataFrame:
    """Read a source. For Parquet, skip schema validation of files already checked by a committed load."""
    if not isinstance(source, ParquetSource):
        return source.read(transaction.spark)
    mark_key = f"checked files of {source_name}"
    source_df, receipt = source.read_with_receipt(
        transaction.spark, transaction.mark(mark_key)
    )
    transaction.set_mark(mark_key, receipt)
    return source_df


def run_loads(
    warehouse: Warehouse, run_time: datetime, *stores: Loaders
) -> list[SyncResult]:
    """Load from the data stores concurrently, committing all tables and control rows atomically.

    ``run_time`` becomes the next watermark, so it must be captured before any source is read.
    """
    start_time = time.monotonic()
    with warehouse.transaction() as transaction:
        watermarks = read_watermarks(transaction.read(CONTROL), list(chain(*stores)))

        def load_serially(loaders: Loaders) -> list[SyncResult]:
            return [
                loader(transaction, watermarks[name])
                for name, loader in loaders.items()
            ]

        results = list(
            chain(
                *run_concurrently(
                    warehouse.spark,
                    *(partial(load_serially, loaders) for loaders in stores),
                )
            )
        )
        if results_to_record := [result for result in results if result.advances]:
            _record_success(transaction, results_to_record, run_time)
    for result in results:
        log.info(
            "%s: fetched %d records, wrote %d",
            result.source_name,
            result.fetched,
            result.written,
        )
    log.info("the sync took %.1f seconds", time.monotonic() - start_time)
    return results


def build_run_report(snapshot: Snapshot, results: Sequence[SyncResult]) -> DataFrame:
    """Return one row per source with its record counts by outcome, joined to its current control row."""
    runs_df = union_by_name(
        result.outcomes.select(
            *alias_columns(
                source_name=lit(result.source_name),
                previous_watermark=timestamp_lit(result.previous_watermark),
                fetched=lit(result.fetched).cast("bigint"),
            ),
            *(col(outcome).cast("bigint") for outcome in OUTCOMES),
        )
        for result in results
    )
    return runs_df.join(
        snapshot.read(CONTROL).drop("updated_at"), "source_name", "left"
    )


def get_load_status(
    snapshot: Snapshot, targets: Mapping[str, Table] = TARGETS
) -> DataFrame:
    """Return each raw table's row count, control totals and latest load time, joined to its source's control row."""
    totals_df = union_by_name(
        _compute_control_totals(snapshot.read(table)).withColumns(
            {"source_name": lit(name), "table_name": lit(table.name)}
        )
        for name, table in targets.items()
    )
    return totals_df.join(
        snapshot.read(CONTROL).drop("updated_at"), "source_name", "left"
    )


def _record_success(
    transaction: Transaction, results: Sequence[SyncResult], run_time: datetime
) -> None:
    """Advance the sources' watermarks to ``run_time``. Missing control rows are not inserted."""
    counts = create_map(
        *(
            lit(item)
            for result in results
            for item in (result.source_name, result.fetched)
        )
    )
    fetched_count = try_element_at(counts, col("source_name"))
    values = {
        "last_extracted_timestamp": timestamp_lit(run_time),
        "last_extraction_status": lit("success"),
        "records_extracted": fetched_count,
        "updated_at": timestamp_lit(run_time),
    }
    updates = {
        name: when(fetched_count.isNotNull(), value).otherwise(col(name))
        for name, value in values.items()
    }
    transaction.replace(CONTROL, transaction.read(CONTROL).withColumns(updates))


def _compute_control_totals(df: DataFrame) -> DataFrame:
    def col_or_null(name: str) -> Column:
        return col(name) if name in df.columns else lit(None)

    return df.agg(
        count("*").alias("row_count"),
        count(col_or_null("deleted_at")).alias("deleted_rows"),
        F.sum(col_or_null("amount")).cast(AMOUNT_TOTAL_TYPE).alias("amount_total"),
        F.max("extracted_at").alias("last_extracted_at"),
    )


def _read_stored_watermarks(
    control_df: DataFrame, source_names: Sequence[str]
) -> dict[str, datetime | None]:
    filtered_df = control_df.filter(col("source_name").isin(*source_names))
    rows = filtered_df.select(
        "source_name", unix_micros("last_extracted_timestamp")
    ).collect()
    return {name: from_micros(micros) for name, micros in rows}
