"""Quarantine invalid transactions so they do not block the mart builds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, nullif, when

from nestegg.functions.money import has_invalid_side
from nestegg.models.staging import get_plan_owners
from nestegg.operators.frames import alias_columns
from nestegg.operators.joins import lookup_join
from nestegg.tables import RAW_PLANS, RAW_TRANSACTIONS, RAW_USERS, Table
from nestegg.warehouse import Snapshot, Warehouse

# Partition by destination so that a single write produces both outputs.
SCREENED_TRANSACTIONS = Table(
    "screened_transactions",
    {**RAW_TRANSACTIONS.columns, "destination": "string", "reasons": "string"},
    key=("txn_id",),
    partitions={"destination": "destination"},
    gather=False,
)


def validate_transactions(
    transactions: DataFrame, plans: DataFrame, users: DataFrame
) -> DataFrame:
    """Add each transaction's validation failure ``reasons``, if any, and its ``destination``: clean or quarantine."""
    known_users = users.select(*alias_columns(user_id=col("uid"), is_user=lit(True)))
    plan_owners = lookup_join(get_plan_owners(plans), known_users, "user_id")
    known_plans = plan_owners.select(
        "plan_id", col("is_user").isNotNull().alias("owner_is_known")
    )
    failure_conditions = {
        "null_amount": col("amount").isNull(),
        "bad_side": has_invalid_side(),
        "unknown_plan": col("owner_is_known").isNull(),
        "unknown_user": ~col("owner_is_known"),
    }
    reasons = concat_ws(
        ",",
        *(when(condition, reason) for reason, condition in failure_conditions.items()),
    )
    validated_df = lookup_join(transactions, known_plans, "plan_id").withColumn(
        "reasons", nullif(reasons, lit(""))
    )
    destination = when(col("reasons").isNull(), "clean").otherwise("quarantine")
    return validated_df.withColumn("destination", destination).drop("owner_is_known")


def split_transactions(warehouse: Warehouse) -> DataFrame:
    """Validate the raw transactions and overwrite the clean and quarantine partitions, keeping all columns."""
    raw_dfs = map(warehouse.snapshot().read, (RAW_TRANSACTIONS, RAW_PLANS, RAW_USERS))
    return warehouse.replace(SCREENED_TRANSACTIONS, validate_transactions(*raw_dfs))


def read_clean_transactions(snapshot: Snapshot) -> DataFrame:
    """Read the transactions that passed validation, with the raw table's schema."""
    return snapshot.read(SCREENED_TRANSACTIONS, col("destination") == "clean").select(
        *RAW_TRANSACTIONS.columns
    )


def read_quarantined_transactions(snapshot: Snapshot) -> DataFrame:
    return snapshot.read(
        SCREENED_TRANSACTIONS, col("destination") == "quarantine"
    ).drop("destination")
