"""Standalone queries that build each model from the tables in a dataset folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from nestegg.dataset import LAST_FULL_MONTH, SOURCES_READ_AT, Dataset
from nestegg.models import incremental, marts, monitoring, repairs, staging
from nestegg.operators.changes import changed_after
from nestegg.session import materialize_if_large
from nestegg.sync.control import TRANSACTIONS_SOURCE, read_watermarks
from nestegg.tables import (
    CONTROL,
    RAW_PLANS,
    RAW_TABLES,
    RAW_TRANSACTIONS,
    RAW_USERS,
    SOURCE_PLANS,
    SOURCE_TRANSACTIONS,
)

# Transactions and plans for two consecutive runs: the last loaded raw tables, then the current source tables.
_INCREMENTAL_RUN_INPUTS = (
    (RAW_TRANSACTIONS, RAW_PLANS),
    (SOURCE_TRANSACTIONS, SOURCE_PLANS),
)
_BACKFILL_FROM = date(2025, 3, 1)


def stg_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return users with cleaned name, occupation and state fields."""
    return staging.stage_users(Dataset(spark, folder).read(RAW_USERS))


def stg_savings_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return non-deleted plans with columns renamed for analytics."""
    return staging.stage_plans(Dataset(spark, folder).read(RAW_PLANS))


def stg_savings_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Build the transaction staging table with a full refresh."""
    dataset = Dataset(spark, folder)
    staged_df = staging.stage_transactions(
        *dataset.read_all(RAW_TRANSACTIONS, RAW_PLANS)
    )
    return dataset.warehouse().replace(staging.STAGED_TRANSACTIONS, staged_df)


def stg_savings_transactions_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Build the staging table from the raw tables, then incrementally load source changes."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.warehouse()
    for tables in _INCREMENTAL_RUN_INPUTS:
        with warehouse.transaction() as transaction:
            incremental.load_staging(transaction, *dataset.read_all(*tables))
    return warehouse.read(staging.STAGED_TRANSACTIONS)


def dim_users(spark: SparkSession, folder: str) -> DataFrame:
    """Build the user dimension with its surrogate key."""
    dataset = Dataset(spark, folder)
    return dataset.warehouse().replace(
        marts.DIM_USERS,
        marts.build_user_dimension(staging.stage_users(dataset.read(RAW_USERS))),
    )


def dim_date_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date dimension with daily transaction and user counts from the fact table."""
    dataset = Dataset(spark, folder)
    fact = marts.build_transaction_fact(
        dataset.read(RAW_TRANSACTIONS),
        marts.get_user_keys_by_plan(*dataset.read_all(RAW_PLANS, RAW_USERS)),
    )
    return marts.aggregate_activity_by_date(marts.build_date_dimension(spark), fact)


def fact_savings_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Build the transaction fact table with a full refresh."""
    dataset = Dataset(spark, folder)
    user_keys = marts.get_user_keys_by_plan(*dataset.read_all(RAW_PLANS, RAW_USERS))
    return dataset.warehouse().replace(
        marts.FACT,
        marts.build_transaction_fact(dataset.read(RAW_TRANSACTIONS), user_keys),
    )


def fact_savings_transactions_incremental(
    spark: SparkSession, folder: str
) -> DataFrame:
    """Build the fact table from the raw tables, then incrementally load newer source transactions."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.warehouse()
    for transactions, plans in _INCREMENTAL_RUN_INPUTS:
        user_keys = marts.get_user_keys_by_plan(*dataset.read_all(plans, RAW_USERS))
        with warehouse.transaction() as transaction:
            incremental.load_fact(transaction, dataset.read(transactions), user_keys)
    return warehouse.read(marts.FACT)


def fact_merge_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact table, then merge source updates, late-arriving rows and deletes since the watermark."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.warehouse()
    user_keys = materialize_if_large(
        marts.get_user_keys_by_plan(*dataset.read_all(RAW_PLANS, RAW_USERS)),
        "user-keys",
    )
    warehouse.replace(
        marts.FACT,
        marts.build_transaction_fact(dataset.read(RAW_TRANSACTIONS), user_keys),
    )
    watermark = read_watermarks(dataset.read(CONTROL))[TRANSACTIONS_SOURCE]
    with warehouse.transaction() as transaction:
        repairs.merge_changes(
            transaction,
            dataset.read(SOURCE_TRANSACTIONS).filter(changed_after(watermark)),
            user_keys,
        )
    return warehouse.read(marts.FACT)


def fact_month_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact table, then backfill its last three full months from the source."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.warehouse()
    user_keys = materialize_if_large(
        marts.get_user_keys_by_plan(*dataset.read_all(RAW_PLANS, RAW_USERS)),
        "user-keys",
    )
    warehouse.replace(
        marts.FACT,
        marts.build_transaction_fact(dataset.read(RAW_TRANSACTIONS), user_keys),
    )
    with warehouse.transaction() as transaction:
        repairs.backfill_months(
            transaction,
            dataset.read(SOURCE_TRANSACTIONS),
            user_keys,
            _BACKFILL_FROM,
            LAST_FULL_MONTH,
        )
    return warehouse.read(marts.FACT)


def data_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last load time and staleness of each raw table."""
    return monitoring.compute_freshness(
        Dataset(spark, folder).by_name(*RAW_TABLES), SOURCES_READ_AT
    )


def table_volumes(spark: SparkSession, folder: str) -> DataFrame:
    """Count active and soft-deleted plans and transactions in the source and the warehouse."""
    tables = Dataset(spark, folder).by_name(
        SOURCE_PLANS, SOURCE_TRANSACTIONS, RAW_PLANS, RAW_TRANSACTIONS
    )
    return monitoring.compute_row_counts(tables)
