"""Entry points that run each data quality check on the tables in a dataset folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from nestegg.dataset import SOURCES_READ_AT, TRANSACTION_FEED_START, Dataset
from nestegg.functions.times import EPOCH
from nestegg.operators.frames import union_with_label
from nestegg.quality import (
    audit,
    constraints,
    profiles,
    quarantine,
    reconciliation,
    suspects,
)
from nestegg.sync.control import PLANS_SOURCE, TRANSACTIONS_SOURCE, read_watermarks
from nestegg.sync.users import parse_valid_users
from nestegg.tables import (
    CONTROL,
    PLAN_CHANGES,
    RAW_PLANS,
    RAW_TABLES,
    RAW_TRANSACTIONS,
    RAW_USERS,
    SOURCE_PLANS,
    SOURCE_TRANSACTIONS,
    TRANSACTION_CHANGES,
    USER_DOCUMENTS,
)


def dq_not_null_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw rows that have a null in a column the marts require."""
    return constraints.find_missing_values(
        *Dataset(spark, folder).read_all(RAW_TRANSACTIONS, RAW_PLANS)
    )


def dq_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate user IDs and change IDs."""
    inputs = Dataset(spark, folder).read_all(
        USER_DOCUMENTS, PLAN_CHANGES, TRANSACTION_CHANGES
    )
    return constraints.find_duplicate_keys(*inputs)


def dq_unaccepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Count the occurrences of each unknown side, currency, status and frequency."""
    return constraints.find_unaccepted_codes(
        *Dataset(spark, folder).read_all(RAW_TRANSACTIONS, RAW_PLANS)
    )


def dq_orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the foreign keys that reference plans or users missing from the warehouse."""
    return constraints.find_orphan_keys(
        *Dataset(spark, folder).read_all(RAW_TRANSACTIONS, RAW_PLANS, RAW_USERS)
    )


def cdc_missed_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the source rows that are missing or stale in the warehouse and that no later sync will extract."""
    return _compare_plans_and_transactions(
        Dataset(spark, folder), reconciliation.missed_changes
    )


def cdc_lookback_tradeoff(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows read and mismatches fixed per lookback window, to help tune a sync's lookback."""
    return _compare_plans_and_transactions(
        Dataset(spark, folder), reconciliation.lookback_yield
    )


def feed_source_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the change feeds with their sources. Run this before replacing nightly polling with streaming."""
    dataset = Dataset(spark, folder)
    feeds = {
        PLAN_CHANGES: (SOURCE_PLANS, EPOCH),
        TRANSACTION_CHANGES: (SOURCE_TRANSACTIONS, TRANSACTION_FEED_START),
    }
    mismatches_by_feed = {
        feed.name: reconciliation.find_feed_mismatches(
            *dataset.read_all(source, feed), *source.key, since, SOURCES_READ_AT
        )
        for feed, (source, since) in feeds.items()
    }
    return union_with_label("feed", mismatches_by_feed)


def hard_delete_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Return the users, plans and transactions that were hard-deleted at the source but remain in the warehouse."""
    dataset = Dataset(spark, folder)
    sources = {
        RAW_USERS: parse_valid_users(dataset.read(USER_DOCUMENTS))
        .select("uid")
        .distinct(),
        RAW_PLANS: dataset.read(SOURCE_PLANS),
        RAW_TRANSACTIONS: dataset.read(SOURCE_TRANSACTIONS),
    }
    hard_deletes = {
        raw.name: reconciliation.find_hard_deletes(
            dataset.read(raw), source_df, *raw.key
        )
        for raw, source_df in sources.items()
    }
    return union_with_label("table_name", hard_deletes)


def source_raw_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Compare source and warehouse transaction counts and amounts per month and currency."""
    inputs = Dataset(spark, folder).read_all(SOURCE_TRANSACTIONS, RAW_TRANSACTIONS)
    return reconciliation.reconcile_by_month(*inputs)


def fact_incremental_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fact rows where an incremental load would drift from a full rebuild."""
    return reconciliation.find_incremental_drift(
        *Dataset(spark, folder).read_all(RAW_TRANSACTIONS, SOURCE_TRANSACTIONS)
    )


def transaction_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Store each raw transaction as clean or quarantined, and return its destination and failure reasons."""
    warehouse = Dataset(spark, folder).warehouse(*RAW_TABLES)
    return quarantine.split_transactions(warehouse).select(
        "txn_id", "destination", "reasons"
    )


def raw_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the null, blank and distinct counts and the maximum string length of every raw column."""
    return profiles.profile_columns(Dataset(spark, folder).by_name(*RAW_TABLES))


def load_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw table's load history: row counts, days between loads and ingestion lag."""
    return profiles.profile_load_history(Dataset(spark, folder).by_name(*RAW_TABLES))


def daily_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily transaction counts, flagging large deviations from the weekday's recent baseline."""
    return suspects.flag_volume_anomalies(Dataset(spark, folder).read(RAW_TRANSACTIONS))


def duplicate_payment_suspects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the payments that duplicate another within a minute under a different ID."""
    return suspects.find_duplicate_payments(
        Dataset(spark, folder).read(RAW_TRANSACTIONS)
    )


def fx_rate_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the transactions whose exchange rate deviates from the daily median by more than 10%."""
    return suspects.find_rate_outliers(Dataset(spark, folder).read(RAW_TRANSACTIONS))


def similar_user_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of likely duplicate users: same state, and names within an edit distance of 1."""
    return suspects.find_similar_users(Dataset(spark, folder).read(RAW_USERS))


def similar_user_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return groups of likely duplicate users, with one row per user."""
    return suspects.group_similar_users(Dataset(spark, folder).read(RAW_USERS))


def audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a reproducible, weighted sample of up to 25 transactions per month and currency."""
    return audit.stratified_sample(Dataset(spark, folder).read(RAW_TRANSACTIONS))


def _compare_plans_and_transactions(
    dataset: Dataset, compare: Callable[..., DataFrame]
) -> DataFrame:
    """Call ``compare(source, raw, key, watermark)`` for plans and for transactions, and union the results."""
    watermarks = read_watermarks(dataset.read(CONTROL))
    table_pairs = {
        PLANS_SOURCE: (SOURCE_PLANS, RAW_PLANS),
        TRANSACTIONS_SOURCE: (SOURCE_TRANSACTIONS, RAW_TRANSACTIONS),
    }
    results_by_source = {
        name: compare(
            dataset.read(source), dataset.read(raw), *raw.key, watermarks[name]
        )
        for name, (source, raw) in table_pairs.items()
    }
    return union_with_label("source_name", results_by_source)
