"""Savings plan metrics: balances, target progress, schedule adherence and renewals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    dense_rank,
    explode,
    floor,
    greatest,
    least,
    lit,
    min_by,
    sequence,
    struct,
    to_date,
    unix_date,
    when,
)

from nestegg.functions.money import (
    AMOUNT_TOTAL_TYPE,
    VALUE_TOTAL_TYPE,
    is_deposit,
    is_not_deleted,
    coalesce_zero,
    period_days,
    signed_value,
    sum_or_zero,
)
from nestegg.functions.times import day
from nestegg.operators.frames import alias_columns, all_not_null, union_by_name
from nestegg.operators.graphs import find_roots
from nestegg.operators.intervals import aggregate_intervals_by_day
from nestegg.operators.joins import lookup_join, salted_join
from nestegg.operators.windows import SlicedWindow, position, running_sum
from nestegg.session import materialize


def build_ledger(transactions: DataFrame) -> DataFrame:
    """Return each plan's timestamped transactions with their sequence number and running naira balance."""
    entries = transactions.filter(
        is_not_deleted() & all_not_null("plan_id", "txn_timestamp")
    ).select("txn_id", "plan_id", "txn_timestamp", signed_value().alias("signed_value"))
    window = SlicedWindow(entries, ["plan_id"], ["txn_timestamp", "txn_id"])
    return window.scan(
        entries, position=position(), balance=running_sum(col("signed_value"))
    ).select(
        "txn_id",
        "plan_id",
        "txn_timestamp",
        "position",
        col("signed_value").cast(VALUE_TOTAL_TYPE),
        col("balance").cast(VALUE_TOTAL_TYPE),
        (col("balance") < 0).alias("is_overdrawn"),
    )


def progress(plans: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute each non-deleted plan's progress towards its target and when the target was first reached.

    To avoid joining transactions to plans, the target is unioned in as a negative opening balance and
    is reached once the running balance is non-negative. Withdrawals sort first within a timestamp, so
    an intermediate balance cannot reach the target unless that timestamp's final balance does too.
    """
    timestamp = col("txn_timestamp")
    value = col("value")
    target = col("target_amount")
    plan_targets = plans.filter(is_not_deleted()).select(
        "plan_id", col("amount").alias("target_amount")
    )
    entries = transactions.filter(is_not_deleted() & all_not_null("plan_id")).select(
        "plan_id",
        timestamp,
        *alias_columns(value=signed_value(), tie_break=F.hash("txn_id")),
    )
    balance_delta = coalesce(-target, when(timestamp.isNotNull(), value), lit(0))
    window = SlicedWindow(entries, ["plan_id"], ["txn_timestamp", "value", "tie_break"])
    balances = window.scan(
        union_by_name([plan_targets, entries]), balance=running_sum(balance_delta)
    )
    plan_totals = balances.groupBy("plan_id").agg(
        *alias_columns(
            is_plan=bool_or(value.isNull()),
            target_amount=F.max(target),
            transactions=count(value),
        ),
        *alias_columns(
            saved_value=sum_or_zero(value),
            reached_at=F.min(when(col("balance") >= 0, timestamp)),
        ),
    )
    return plan_totals.filter("is_plan").select(
        "plan_id",
        target,
        "transactions",
        "saved_value",
        when(
            target > 0, col("saved_value").cast("double") / target.cast("double")
        ).alias("progress"),
        when(target > 0, col("reached_at")).alias("reached_at"),
    )


def adherence(plans: DataFrame, transactions: DataFrame, through: date) -> DataFrame:
    """Compute each non-deleted plan's share of contribution periods with a deposit, and its longest streak.

    Only periods that start on or before ``through`` are counted.
    """
    elapsed_days = datediff(least("end_date", day(through)), "start_date")
    schedules = plans.filter(
        is_not_deleted() & period_days().isNotNull() & (elapsed_days >= 0)
    ).select(
        "plan_id",
        "start_date",
        *alias_columns(
            period_days=period_days(),
            periods_due=floor(elapsed_days / period_days()) + 1,
        ),
    )
    # Deduplicate to one row per plan and day, so even a hot plan's window partition is bounded by its term.
    deposits = transactions.filter(
        is_not_deleted() & is_deposit() & all_not_null("txn_timestamp")
    )
    deposit_days = deposits.select(
        "plan_id", to_date("txn_timestamp").alias("paid_on")
    ).distinct()
    period_index = floor(datediff("paid_on", "start_date") / col("period_days"))
    period = col("period")
    deposit_periods = schedules.join(deposit_days, "plan_id", "left").withColumn(
        "period",
        when((period_index >= 0) & (period_index < col("periods_due")), period_index),
    )
    streaks = (
        deposit_periods.withColumn(
            "streak",
            period - dense_rank().over(Window.partitionBy("plan_id").orderBy(period)),
        )
        .groupBy("plan_id", "periods_due", "streak")
        .agg(coalesce_zero(F.max(period) - F.min(period) + 1).alias("length"))
    )
    by_plan = streaks.groupBy("plan_id", "periods_due").agg(
        *alias_columns(periods_paid=F.sum("length"), longest_streak=F.max("length"))
    )
    return by_plan.withColumn("adherence", col("periods_paid") / col("periods_due"))


def open_plans(plans: DataFrame) -> DataFrame:
    """Count the non-deleted plans whose term covers each calendar day and sum their targets, by plan type."""
    intervals = plans.filter(is_not_deleted()).withColumnsRenamed(
        {"product_type": "plan_type", "start_date": "first_day", "end_date": "last_day"}
    )
    return aggregate_intervals_by_day(intervals, ["plan_type"], ["amount"]).select(
        "date_day",
        "plan_type",
        col("open").alias("open_plans"),
        col("starting").alias("starting_plans"),
        coalesce_zero("amount", AMOUNT_TOTAL_TYPE).alias("target_total"),
    )


def renewals(plans: DataFrame, grace_days: int = 7) -> DataFrame:
    """Find plans that renew an earlier plan with the same owner and product, returned as ``previous_plan_id``.

    A candidate must start before the new plan and end 0 to ``grace_days`` days before the new plan starts.
    The latest end date wins, with ties broken by smallest ID. Candidates are deduplicated by renewal window
    and range-joined on date bins, so each plan is compared with only a few, however many its owner has.
    """

    def date_bin(date_col: Column | str) -> Column:
        return floor(unix_date(date_col) / (grace_days + 1))

    join_keys = ["customer_uid", "product_type"]
    valid_plans = plans.filter(all_not_null(*join_keys, "start_date"))
    window_start = greatest("end_date", date_add("start_date", 1))
    window_end = date_add("end_date", grace_days)
    renewal_windows = (
        valid_plans.filter(window_start <= window_end)
        .groupBy(*join_keys, *alias_columns(opens=window_start, closes=window_end))
        .agg(F.min("plan_id").alias("previous_plan_id"))
        .withColumn("block", explode(sequence(date_bin("opens"), date_bin("closes"))))
    )
    plan_starts = valid_plans.select(
        "plan_id", *join_keys, "start_date", date_bin("start_date").alias("block")
    )
    in_renewal_window = col("start_date").between(col("opens"), col("closes"))
    candidates = salted_join(
        plan_starts, renewal_windows, [*join_keys, "block"], in_renewal_window
    ).filter(all_not_null("previous_plan_id"))
    best_match = min_by(
        "previous_plan_id", struct(-unix_date("closes"), "previous_plan_id")
    )
    return candidates.groupBy("plan_id").agg(best_match.alias("previous_plan_id"))


def find_rollover_chains(plans: DataFrame, grace_days: int = 7) -> DataFrame:
    """Return each plan with the root of its renewal chain, its depth in the chain and the chain's size."""
    edges = materialize(renewals(plans, grace_days), "renewals")
    plan_roots = find_roots(edges).toDF("plan_id", "first_plan_id", "renewals")
    chain_sizes = plan_roots.groupBy("first_plan_id").agg(
        (count("*") + 1).alias("chain_plans")
    )
    chain_members = union_by_name(
        [
            lookup_join(plan_roots, chain_sizes, "first_plan_id"),
            chain_sizes.withColumn("plan_id", col("first_plan_id")),
        ]
    )
    return (
        plans.join(edges, "plan_id", "left")
        .join(chain_members, "plan_id", "left")
        .select(
            "plan_id",
            "previous_plan_id",
            coalesce("first_plan_id", "plan_id").alias("first_plan_id"),
            coalesce_zero("renewals", "int").alias("renewals"),
            coalesce("chain_plans", lit(1)).alias("chain_plans"),
        )
    )
