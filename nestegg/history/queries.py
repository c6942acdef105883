"""Built-in queries that run the history jobs on a folder's exports and change feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nestegg.dataset import Dataset
from nestegg.history import exports, feeds, users
from nestegg.operators.frames import union_by_name
from nestegg.tables import (
    PLAN_CHANGES,
    RAW_PLANS,
    RAW_TRANSACTIONS,
    TRANSACTION_CHANGES,
    USER_DOCUMENTS,
    USER_SNAPSHOTS,
)


def dim_users_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 user dimension from the archived exports."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.warehouse()
    users.update_user_versions(warehouse, dataset.read(USER_SNAPSHOTS))
    return warehouse.read(users.USER_VERSIONS)


def dim_plans_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 plan dimension from the change feed."""
    dataset = Dataset(spark, folder)
    return dataset.warehouse().replace(
        feeds.PLAN_VERSIONS, feeds.build_plan_versions(dataset.read(PLAN_CHANGES))
    )


def fact_point_in_time_users(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each transaction with its user's occupation and state as of the transaction time."""
    tables = Dataset(spark, folder).read_all(
        RAW_TRANSACTIONS, RAW_PLANS, USER_SNAPSHOTS
    )
    return users.users_at_transaction_time(*tables)


def user_field_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return an audit trail of the document fields added, removed or changed between exports."""
    return exports.detect_field_changes(Dataset(spark, folder).read(USER_SNAPSHOTS))


def document_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """List the fields and JSON types in each export and flag the new ones."""
    return exports.detect_schema_drift(Dataset(spark, folder).read(USER_SNAPSHOTS))


def user_snapshot_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the raw users by replaying the archived exports, and return the sync counts for each export."""
    dataset = Dataset(spark, folder)
    return exports.replay_exports(dataset.warehouse(), dataset.read(USER_SNAPSHOTS))


def user_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each user id to a single identity across re-created and re-keyed documents."""
    return users.identities(
        union_by_name(Dataset(spark, folder).read_all(USER_SNAPSHOTS, USER_DOCUMENTS))
    )


def plan_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize plan status transitions and the time spent in the previous status."""
    return feeds.compute_status_transitions(Dataset(spark, folder).read(PLAN_CHANGES))


def transaction_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize daily transaction corrections, deletes and restores, with their net impact on recorded value."""
    return feeds.summarize_restatements(
        Dataset(spark, folder).read(TRANSACTION_CHANGES)
    )
