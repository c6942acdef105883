"""Report the rows and values that violate a constraint, so they can be fixed at the source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, when

from nestegg.functions.money import (
    CURRENCIES,
    PERIOD_DAYS,
    PLAN_STATUSES,
    SIDES,
    currency,
    is_not_deleted,
    side,
)
from nestegg.models.staging import stage_plans
from nestegg.operators.frames import alias_columns, union_with_label
from nestegg.operators.keys import (
    find_orphan_values,
    find_duplicate_values,
    find_unaccepted_values,
)
from nestegg.sync.users import parse_users
from nestegg.tables import (
    PLAN_CHANGES,
    RAW_PLANS,
    RAW_TRANSACTIONS,
    TRANSACTION_CHANGES,
    USER_DOCUMENTS,
)


def find_missing_values(transactions: DataFrame, plans: DataFrame) -> DataFrame:
    """Return one row for each null in a raw column that the marts require."""
    nulls_by_table = {
        RAW_TRANSACTIONS.name: _find_nulls(
            transactions, "txn_id", ["plan_id", "amount", "txn_timestamp"]
        ),
        RAW_PLANS.name: _find_nulls(plans, "plan_id", ["customer_uid", "amount"]),
    }
    return union_with_label("table_name", nulls_by_table)


def find_duplicate_keys(
    documents: DataFrame, plan_changes: DataFrame, transaction_changes: DataFrame
) -> DataFrame:
    """Return the duplicate keys in the three inputs that have no uniqueness constraint."""
    keyed_inputs = {
        USER_DOCUMENTS.name: (parse_users(documents), "uid"),
        PLAN_CHANGES.name: (plan_changes, "change_id"),
        TRANSACTION_CHANGES.name: (transaction_changes, "change_id"),
    }
    duplicates_by_table = {
        name: find_duplicate_values(df, key).select(
            col(key).cast("string").alias("key_value"), "n_records"
        )
        for name, (df, key) in keyed_inputs.items()
    }
    return union_with_label("table_name", duplicates_by_table)


def find_unaccepted_codes(transactions: DataFrame, plans: DataFrame) -> DataFrame:
    """Return the codes that are outside the service's accepted values after staging normalization."""
    staged_transactions = transactions.select(
        *alias_columns(side=side(), currency=currency())
    )
    staged_plans = stage_plans(plans)
    rules = {
        "side": (staged_transactions, SIDES),
        "currency": (staged_transactions, CURRENCIES),
        "status": (staged_plans, PLAN_STATUSES),
        "frequency": (staged_plans, PERIOD_DAYS),
    }
    violations_by_column = {
        column: find_unaccepted_values(df, column, accepted).withColumnRenamed(
            column, "value"
        )
        for column, (df, accepted) in rules.items()
    }
    return union_with_label("column_name", violations_by_column)


def find_orphan_keys(
    transactions: DataFrame, plans: DataFrame, users: DataFrame
) -> DataFrame:
    """Return orphaned plan IDs in transactions and user IDs in plans, with their earliest extraction time."""
    first_seen = F.min("extracted_at").alias("first_extracted_at")
    relationships = {
        RAW_TRANSACTIONS.name: (transactions, "plan_id", plans, "plan_id"),
        RAW_PLANS.name: (plans, "customer_uid", users, "uid"),
    }
    orphans_by_table = {
        name: find_orphan_values(
            child_df, column, parent_df, key, first_seen
        ).withColumnRenamed(column, "missing_key")
        for name, (child_df, column, parent_df, key) in relationships.items()
    }
    return union_with_label("child_table", orphans_by_table)


def _find_nulls(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    null_columns = array(*(when(col(name).isNull(), name) for name in columns))
    invalid_df = df.filter(" OR ".join(f"{name} IS NULL" for name in columns))
    exploded_df = invalid_df.select(
        *alias_columns(
            row_id=col(key),
            column_name=explode(null_columns),
            is_deleted=~is_not_deleted(),
        )
    )
    return exploded_df.dropna(subset="column_name")
