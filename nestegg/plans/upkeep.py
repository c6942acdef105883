"""Ad hoc warehouse maintenance between nightly runs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from nestegg.models.marts import (
    DIM_USERS,
    FACT,
    get_user_keys_by_plan,
    build_user_dimension,
)
from nestegg.models.repairs import backfill_months, repair_user_keys
from nestegg.models.staging import stage_users
from nestegg.quality.expectations import Relationship, evaluate, raise_on_failures
from nestegg.sources import Source
from nestegg.tables import RAW_PLANS, RAW_USERS
from nestegg.warehouse import Warehouse


def backfill_fact(
    warehouse: Warehouse, transactions: Source, first_month: date, last_month: date
) -> None:
    """Backfill a range of months in the fact table from the source, using the warehouse's plans and users."""
    with warehouse.transaction() as transaction:
        user_keys = get_user_keys_by_plan(
            transaction.read(RAW_PLANS), transaction.read(RAW_USERS)
        )
        backfill_months(
            transaction,
            transactions.read(warehouse.spark),
            user_keys,
            first_month,
            last_month,
        )


def refresh_user_keys(warehouse: Warehouse) -> DataFrame:
    """Rebuild the user dimension, update the fact table's user keys to match, and return the changed rows.

    The transaction commits only if every user key in the fact table exists in the dimension.
    """
    with warehouse.transaction() as transaction:
        raw_users = transaction.read(RAW_USERS)
        transaction.replace(DIM_USERS, build_user_dimension(stage_users(raw_users)))
        repaired_df = repair_user_keys(
            transaction, get_user_keys_by_plan(transaction.read(RAW_PLANS), raw_users)
        )
        tables = {table.name: transaction.read(table) for table in (FACT, DIM_USERS)}
        raise_on_failures(
            evaluate(
                tables,
                [Relationship(FACT.name, "user_key", DIM_USERS.name, "user_key")],
            )
        )
    return repaired_df


def compact_tables(warehouse: Warehouse) -> list[str]:
    """Compact each table's changes into its base files and return the unused folders."""
    warehouse.fold(*warehouse.snapshot().tables())
    return warehouse.unused_folders()
