"""Staging models that lightly clean the raw tables and rename their columns for analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from nestegg.functions.money import currency, is_not_deleted, side
from nestegg.functions.text import clean_user_fields
from nestegg.operators.frames import alias_columns
from nestegg.operators.joins import lookup_join
from nestegg.tables import Table

# Maps raw plan column names to their analytics names.
PLAN_RENAMES = {
    "customer_uid": "user_id",
    "product_type": "plan_type",
    "amount": "target_amount",
}

STAGED_TRANSACTIONS = Table(
    "stg_savings_transactions",
    {
        "txn_id": "string",
        "plan_id": "string",
        "user_id": "string",
        "amount": "decimal(15,2)",
        "side": "string",
        "currency": "string",
        "rate": "decimal(10,2)",
        "txn_timestamp": "timestamp",
        "updated_at": "timestamp",
        "deleted_at": "timestamp",
        "is_deleted": "boolean",
    },
    key=("txn_id",),
    bucketed=True,
)


def stage_users(raw_users: DataFrame) -> DataFrame:
    """Clean user text fields and add ``record_timestamp``: the last update time, or else the first load time."""
    record_time = coalesce("updated_at", "extracted_at")
    columns = alias_columns(
        user_id=col("uid"), **clean_user_fields(), record_timestamp=record_time
    )
    return raw_users.filter(col("uid").isNotNull()).select(*columns)


def stage_plans(plans: DataFrame) -> DataFrame:
    """Filter out soft-deleted plans and rename columns, leaving values unchanged."""
    term_columns = ["start_date", "end_date", "frequency", "status"]
    renamed_df = plans.filter(is_not_deleted()).withColumnsRenamed(PLAN_RENAMES)
    return renamed_df.select(
        "plan_id",
        *PLAN_RENAMES.values(),
        *term_columns,
        "created_at",
        "updated_at",
        "extracted_at",
    )


def stage_transactions(transactions: DataFrame, plans: DataFrame) -> DataFrame:
    """Return all transactions with their owner, case-normalized codes and a soft-delete flag."""
    derived_columns = {
        "side": side(),
        "currency": currency(),
        "is_deleted": ~is_not_deleted(),
    }
    return (
        with_owner(transactions, plans)
        .withColumns(derived_columns)
        .select(*STAGED_TRANSACTIONS.columns)
    )


def get_plan_owners(plans: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each plan's ``user_id``. Soft-deleted plans are included so their transactions keep an owner."""
    return plans.select("plan_id", col("customer_uid").alias("user_id"), *extra_columns)


def with_owner(df: DataFrame, plans: DataFrame) -> DataFrame:
    """Add the ``user_id`` of each row's plan, or null if the plan is unknown."""
    return lookup_join(df, get_plan_owners(plans), "plan_id")


def filter_owned_rows(df: DataFrame, plans: DataFrame) -> DataFrame:
    """Add the plan owner's ``user_id`` and drop rows that have no owner."""
    return with_owner(df, plans).filter(col("user_id").isNotNull())
