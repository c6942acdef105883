"""Metrics based on fixed-size sketches, for cases where exact aggregation would shuffle too much data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    struct,
    to_date,
    trunc,
    xxhash64,
)

from nestegg.functions.money import currency, is_not_deleted, side
from nestegg.functions.times import truncate_to_month
from nestegg.models.staging import filter_owned_rows
from nestegg.operators.frames import alias_columns, all_not_null
from nestegg.operators.joins import lookup_join
from nestegg.session import materialize_if_large
from nestegg.tables import Table

# 2^14 registers give a standard error of 0.8% in about 8 KB.
SKETCH_BITS = 14
PERIOD_TYPES = ("month", "quarter", "year")
# The relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
PLAN_BUCKETS = 2_048

DAILY_USER_SKETCHES = Table(
    "daily_user_sketches",
    {"date_day": "date", "transactions": "bigint", "users": "binary"},
    key=("date_day",),
)


def daily_user_sketches(transactions: DataFrame, plans: DataFrame) -> DataFrame:
    """Return the transaction count and a mergeable HyperLogLog sketch of users for each day."""
    valid_txns = transactions.filter(
        is_not_deleted() & all_not_null("txn_timestamp")
    ).select("plan_id", "txn_timestamp")
    # Hash the IDs first because the sketch ignores empty strings.
    user_sketch = hll_sketch_agg(xxhash64("user_id"), SKETCH_BITS)
    by_day = filter_owned_rows(valid_txns, plans).groupBy(
        to_date("txn_timestamp").alias("date_day")
    )
    return by_day.agg(*alias_columns(transactions=count("*"), users=user_sketch))


def estimate_users_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into transaction counts and approximate distinct users per month, quarter and year."""
    period_starts = {
        period_type: trunc("date_day", period_type) for period_type in PERIOD_TYPES
    }
    periods = (
        struct(*alias_columns(period_type=lit(period_type), period_start=start))
        for period_type, start in period_starts.items()
    )
    approx_users = hll_sketch_estimate(hll_union_agg("users"))
    return (
        sketches.select("*", inline(array(*periods)))
        .groupBy("period_type", "period_start")
        .agg(
            *alias_columns(
                transactions=F.sum("transactions"), approx_users=approx_users
            )
        )
    )


def estimate_amount_percentiles(transactions: DataFrame) -> DataFrame:
    """Compute the exact min and max and approximate percentiles of transaction amounts by currency and side."""
    grouped = transactions.filter(is_not_deleted() & all_not_null("amount")).groupBy(
        *alias_columns(currency=currency(), side=side())
    )
    summary = grouped.agg(
        *alias_columns(
            transactions=count("*"),
            min_amount=F.min("amount"),
            max_amount=F.max("amount"),
        ),
        percentile_approx(
            "amount", list(PERCENTILES.values()), PERCENTILE_ACCURACY
        ).alias("percentiles"),
    )
    percentiles = (
        col("percentiles")[index].alias(name) for index, name in enumerate(PERCENTILES)
    )
    return summary.select(
        "currency", "side", "transactions", "min_amount", *percentiles, "max_amount"
    )


def find_heavy_hitter_plans(
    transactions: DataFrame, threshold_divisor: int = 100
) -> DataFrame:
    """Find plans that account for more than ``1 / threshold_divisor`` of a month's transactions.

    The first pass counts transactions per plan hash bucket. A heavy hitter's bucket must also exceed the
    threshold, and few buckets can, so the second pass counts only the plans in those buckets. The resulting
    counts are exact (Fang et al., "Computing Iceberg Queries Efficiently", 1998).
    """
    bucket = pmod(xxhash64("plan_id"), lit(PLAN_BUCKETS))
    valid_txns = transactions.filter(
        is_not_deleted() & all_not_null("plan_id", "txn_timestamp")
    ).select(
        "plan_id",
        *alias_columns(month=truncate_to_month("txn_timestamp"), bucket=bucket),
    )
    exceeds_threshold = col("count") * threshold_divisor > col("month_transactions")
    bucket_counts = valid_txns.groupBy("month", "bucket").count()
    with_totals = bucket_counts.withColumn(
        "month_transactions", F.sum("count").over(Window.partitionBy("month"))
    )
    candidates = lookup_join(
        valid_txns,
        materialize_if_large(
            with_totals.filter(exceeds_threshold).drop("count"), "busy-buckets"
        ),
        "month",
        "bucket",
    )
    plan_counts = (
        candidates.filter(all_not_null("month_transactions"))
        .groupBy("month", "plan_id", "month_transactions")
        .count()
    )
    txn_count = col("count").alias("approx_transactions")
    return plan_counts.filter(exceeds_threshold).select(
        "month", "plan_id", txn_count, "month_transactions"
    )
