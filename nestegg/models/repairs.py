"""Merges, backfills and key repairs for fact rows that the incremental load never revisits."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, broadcast, col, lit, when

from nestegg.functions.money import is_not_deleted
from nestegg.functions.times import day
from nestegg.models.marts import FACT, build_transaction_fact
from nestegg.operators.joins import can_broadcast, lookup_join
from nestegg.session import materialize, materialize_if_large
from nestegg.warehouse import Transaction


def merge_changes(
    transaction: Transaction, changes: DataFrame, user_keys: DataFrame
) -> None:
    """Merge changed transactions regardless of age, upserting active rows and removing soft-deleted ones."""
    transaction.upsert(
        FACT,
        build_transaction_fact(changes, user_keys),
        remove=changes.filter(~is_not_deleted()),
    )


def backfill_months(
    transaction: Transaction,
    source: DataFrame,
    user_keys: DataFrame,
    first_month: date,
    last_month: date,
) -> None:
    """Reload the fact table's partitions for ``first_month`` through ``last_month`` (inclusive) from ``source``.

    Months with no source rows end up empty, and a transaction that has moved into the range is removed
    from its old partition. Files in other partitions are left unchanged.
    """
    if last_month.replace(day=1) < first_month.replace(day=1):
        raise ValueError(
            f"the range ends in {last_month:%Y-%m}, before it begins in {first_month:%Y-%m}"
        )
    first_partition = first_month.replace(day=1)
    last_partition = last_month.replace(day=1)
    txn_time = col("txn_timestamp")
    backfill_df = source.filter(
        is_not_deleted()
        & (txn_time >= day(first_partition))
        & (txn_time < add_months(day(last_partition), 1))
    )
    partition_filter = f"transaction_month BETWEEN DATE '{first_partition}' AND DATE '{last_partition}'"
    transaction.replace_partitions(
        FACT, partition_filter, build_transaction_fact(backfill_df, user_keys)
    )


def repair_user_keys(transaction: Transaction, keys_by_plan: DataFrame) -> DataFrame:
    """Set each fact row's ``user_key`` to the current key of its plan's owner, and return the changes.

    ``reason`` is ``late`` if the old key was null, ``lost`` if the new key is null, and ``stale`` otherwise.
    """
    repaired_df = materialize(
        find_reassigned_rows(transaction.read(FACT), keys_by_plan, "user_key", "left"),
        "repaired-keys",
    )
    transaction.upsert(FACT, repaired_df)
    old_key = col("old_user_key")
    new_key = col("user_key")
    reason = (
        when(old_key.isNull(), "late").when(new_key.isNull(), "lost").otherwise("stale")
    )
    return repaired_df.select(
        "txn_id", old_key, new_key.alias("new_user_key"), reason.alias("reason")
    )


def find_reassigned_rows(
    df: DataFrame, plans: DataFrame, column: str, how: str
) -> DataFrame:
    """Return rows whose ``column`` differs from their plan's, with the plan's value and their own as ``old_<column>``.

    Rows with no matching plan are dropped if ``how`` is inner and get null if it is left. If ``plans`` is too large
    to broadcast, a two-column scan first narrows it to the affected plans, which can usually be broadcast.
    """
    old_column = f"old_{column}"
    plans = plans.select("plan_id", column)
    df = df.withColumnRenamed(column, old_column)
    is_outdated = ~col(old_column).eqNullSafe(col(column))
    if can_broadcast(plans):
        return df.join(broadcast(plans), "plan_id", how).filter(is_outdated)
    comparison_df = (
        df.select("plan_id", old_column).distinct().join(plans, "plan_id", how)
    )
    affected_plans = (
        comparison_df.filter(is_outdated)
        .select("plan_id", column, lit(True).alias("is_concerned"))
        .distinct()
    )
    flagged_df = lookup_join(
        df, materialize_if_large(affected_plans, "outdated-plans"), "plan_id"
    )
    return flagged_df.filter(col("is_concerned") & is_outdated).drop("is_concerned")
