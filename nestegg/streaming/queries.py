"""Queries that each run a stream over all available files in a folder and return the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nestegg.dataset import TRANSACTION_FEED_START, Dataset
from nestegg.models.marts import FACT
from nestegg.streaming import deposits, landing, monitors, sessions, transactions, users
from nestegg.tables import (
    PLAN_CHANGES,
    RAW_PLANS,
    RAW_TRANSACTIONS,
    RAW_USERS,
    SOURCE_PLANS,
    SOURCE_TRANSACTIONS,
    TRANSACTION_CHANGES,
    USER_SNAPSHOTS,
)


def stream_change_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Land the transaction feed and return its deduplicated changes."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.warehouse()
    landing.land_changes(
        warehouse, dataset.stream(TRANSACTION_CHANGES)
    ).awaitTermination()
    return warehouse.read(landing.LANDED_CHANGES)


def stream_transaction_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw transactions, upserted from the change feed instead of by nightly polling."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.warehouse(RAW_TRANSACTIONS)
    transactions.keep_raw_current(
        warehouse, dataset.stream(TRANSACTION_CHANGES)
    ).awaitTermination()
    return warehouse.read(RAW_TRANSACTIONS)


def stream_fact_maintenance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the transaction fact table, maintained directly from the change feed."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.warehouse(RAW_PLANS, RAW_USERS)
    transactions.keep_fact_current(
        warehouse, dataset.stream(TRANSACTION_CHANGES)
    ).awaitTermination()
    return warehouse.read(FACT)


def stream_plan_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Return each plan's naira balance, updated as transactions are inserted, corrected, moved and deleted."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.warehouse(RAW_TRANSACTIONS)
    transactions.keep_balances_current(
        warehouse, dataset.stream(TRANSACTION_CHANGES)
    ).awaitTermination()
    return warehouse.read(transactions.PLAN_BALANCES)


def stream_user_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Return users and their update counts, synced from each export as it arrives."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.warehouse()
    users.sync_exports(warehouse, dataset.stream(USER_SNAPSHOTS)).awaitTermination()
    return warehouse.read(users.EXPORTED_USERS).drop("record_hash")


def stream_hourly_change_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly counts of changes, deletes, late records and invalid records in the transaction feed."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.warehouse()
    monitors.count_changes_hourly(
        warehouse, dataset.stream(TRANSACTION_CHANGES)
    ).awaitTermination()
    return warehouse.read(monitors.HOURLY_VOLUME)


def stream_staleness_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return an alert for every gap of more than an hour in a change feed."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.warehouse()
    feeds = {
        table.name: dataset.stream(table)
        for table in (PLAN_CHANGES, TRANSACTION_CHANGES)
    }
    monitors.alert_on_silence(warehouse, feeds).awaitTermination()
    return warehouse.read(monitors.SILENCES)


def stream_plan_first_deposit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the plans opened since the transaction feed began, with deposit counts for their first seven days."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.warehouse()
    feeds = dataset.stream(PLAN_CHANGES), dataset.stream(TRANSACTION_CHANGES)
    deposits.track_first_deposits(
        warehouse, *feeds, since=TRANSACTION_FEED_START
    ).awaitTermination()
    return warehouse.read(deposits.FIRST_DEPOSITS)


def stream_user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's activity sessions, merged as transactions arrive."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.warehouse()
    transaction_stream = dataset.stream(SOURCE_TRANSACTIONS)
    sessions.sessionize_transactions(
        warehouse, transaction_stream, dataset.read(SOURCE_PLANS)
    ).awaitTermination()
    return warehouse.read(sessions.SESSIONS)
