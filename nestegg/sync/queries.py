"""Sync jobs. Each runs on a clone of a dataset's raw tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from nestegg.dataset import FEEDS_READ_AT, SOURCES_READ_AT, Dataset
from nestegg.operators.frames import alias_columns, union_by_name
from nestegg.session import new_scratch_path
from nestegg.sync import control, drill, extracts, relational, runs, users
from nestegg.tables import (
    CONTROL,
    PLAN_CHANGES,
    RAW_PLANS,
    RAW_TABLES,
    RAW_TRANSACTIONS,
    RAW_USERS,
    SOURCE_PLANS,
    SOURCE_TRANSACTIONS,
    USER_DOCUMENTS,
)


def warehouse_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create missing tables, seed missing control rows, and return the control table."""
    warehouse = Dataset(spark, data_dir).warehouse(CONTROL)
    control.initialize(warehouse, SOURCES_READ_AT)
    return warehouse.read(CONTROL)


def user_document_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every user document as typed columns with its outcome: accepted, or the quarantine reason."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse()
    users.ingest_documents(warehouse, dataset.read(USER_DOCUMENTS))
    return union_by_name(
        map(warehouse.read, (users.ACCEPTED_DOCUMENTS, users.QUARANTINED_DOCUMENTS))
    ).drop("document")


def user_change_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the user sync and return the action it would take for each incoming user."""
    classified_df = users.classify_users(
        *Dataset(spark, data_dir).read_all(USER_DOCUMENTS, RAW_USERS)
    )
    return classified_df.dropna(subset="uid").select(
        "uid", "doc_id", "documents", "action"
    )


def user_cdc_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a hash-based CDC sync and return the raw users."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse(RAW_USERS, CONTROL)
    users.sync_users(warehouse, dataset.sources().users, SOURCES_READ_AT)
    return warehouse.read(RAW_USERS)


def relational_cdc_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a timestamp-based CDC sync and return the union of the raw plans and transactions."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse(RAW_PLANS, RAW_TRANSACTIONS, CONTROL)
    tables = relational.get_table_syncs(dataset.sources())
    relational.sync_tables(warehouse, tables, SOURCES_READ_AT)
    combined_df = union_by_name(
        warehouse.read(table.target).select(
            *alias_columns(
                source_name=lit(table.control_name), row_id=col(*table.target.key)
            ),
            "*",
        )
        for table in tables
    )
    audit_columns = ["updated_at", "deleted_at", "extracted_at"]
    return combined_df.select(
        *combined_df.drop("txn_id", *audit_columns).columns, *audit_columns
    )


def cdc_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load an empty warehouse and return each raw table's row count, control totals and load status."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse()
    runs.sync_all(warehouse, dataset.sources(), SOURCES_READ_AT)
    totals_columns = ["table_name", "row_count", "deleted_rows", "amount_total"]
    status_columns = [
        "last_extraction_status",
        "last_extracted_timestamp",
        "records_extracted",
    ]
    return control.get_load_status(warehouse.snapshot()).select(
        *totals_columns, *status_columns
    )


def cdc_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a sync and return the fetched, inserted, updated, unchanged and skipped counts for each source."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse(*RAW_TABLES, CONTROL)
    results = runs.sync_all(warehouse, dataset.sources(), SOURCES_READ_AT)
    return control.build_run_report(warehouse.snapshot(), results)


def cdc_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load status after a sync fails between its two tables, and after it restarts an hour later."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse(RAW_PLANS, RAW_TRANSACTIONS, CONTROL)
    tables = relational.get_table_syncs(dataset.sources())
    status_df = drill.run_recovery_drill(
        warehouse, tables, SOURCES_READ_AT, SOURCES_READ_AT + timedelta(hours=1)
    )
    watermark = col("last_extracted_timestamp").alias("watermark")
    return status_df.select(
        "stage", "table_name", "row_count", "last_extracted_at", watermark
    )


def transaction_sync_with_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync with a 7-day lookback to capture backdated rows, and return the raw transactions."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse(RAW_TRANSACTIONS, CONTROL)
    _, transactions_sync = relational.get_table_syncs(dataset.sources())
    relational.sync_tables(
        warehouse, [transactions_sync], SOURCES_READ_AT, lookback=timedelta(days=7)
    )
    return warehouse.read(RAW_TRANSACTIONS)


def ordered_change_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the transactions changed since the watermark, numbered in order of change time."""
    dataset = Dataset(spark, data_dir)
    watermark = control.read_watermarks(dataset.read(CONTROL))[
        control.TRANSACTIONS_SOURCE
    ]
    output_dir = new_scratch_path(spark, "export")
    return extracts.export_changes(
        dataset.read(SOURCE_TRANSACTIONS),
        SOURCE_TRANSACTIONS.key,
        watermark,
        output_dir,
    )


def raw_clear_and_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full reload of plans and transactions, and return the raw transactions."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse(RAW_PLANS, RAW_TRANSACTIONS)
    relational.reload_tables(
        warehouse, relational.get_table_syncs(dataset.sources()), SOURCES_READ_AT
    )
    return warehouse.read(RAW_TRANSACTIONS)


def raw_heal_from_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw transactions after a full reconciliation applies missed changes and soft-deletes purged rows."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse(RAW_PLANS, RAW_TRANSACTIONS)
    relational.repair_tables(
        warehouse, relational.get_table_syncs(dataset.sources()), SOURCES_READ_AT
    )
    return warehouse.read(RAW_TRANSACTIONS)


def append_new_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append source transactions that have not been loaded yet, and return the raw transactions."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse(RAW_TRANSACTIONS)
    _, transactions_sync = relational.get_table_syncs(dataset.sources())
    relational.append_new_rows(warehouse, transactions_sync, SOURCES_READ_AT)
    return warehouse.read(RAW_TRANSACTIONS)


def plan_change_batch_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the full backlog of plan changes as one batch, and return the raw plans."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse(RAW_PLANS)
    relational.apply_backlog(
        warehouse, RAW_PLANS, dataset.read(PLAN_CHANGES), FEEDS_READ_AT
    )
    return warehouse.read(RAW_PLANS)


def active_plan_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic batch of 50 active plans from the source."""
    return extracts.get_first_active_plans(Dataset(spark, data_dir).read(SOURCE_PLANS))
