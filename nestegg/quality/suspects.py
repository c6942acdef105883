"""Detect anomalies and likely duplicates in data that passes the data tests."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    dayofweek,
    lag,
    lower,
    sort_array,
    to_date,
    trim,
    when,
)

from nestegg.analytics.volumes import count_daily_transactions
from nestegg.functions.money import CURRENCIES, currency, is_not_deleted, side
from nestegg.functions.text import state_code
from nestegg.functions.times import to_micros, micros_between
from nestegg.operators.frames import alias_columns, all_not_null
from nestegg.operators.joins import lookup_join
from nestegg.operators.similarity import find_fuzzy_groups, find_fuzzy_pairs
from nestegg.operators.windows import SlicedWindow, lower_median, lag_struct
from nestegg.session import materialize_if_large

BASELINE_WEEKS = 5


def flag_volume_anomalies(transactions: DataFrame, factor: int = 2) -> DataFrame:
    """Compare each day's count with the median of the same weekday in prior weeks, and flag large deviations."""
    weekday_window = Window.partitionBy(dayofweek("date_day")).orderBy("date_day")
    prior_counts = array(
        *(
            lag("transactions", weeks, 0).over(weekday_window)
            for weeks in range(1, BASELINE_WEEKS + 1)
        )
    )
    count = col("transactions")
    baseline = col("baseline")
    flag = (
        when(baseline == 0, "unknown")
        .when(count > factor * baseline, "high")
        .when(factor * count < baseline, "low")
        .otherwise("normal")
    )
    daily_counts_df = count_daily_transactions(transactions).withColumn(
        "baseline", sort_array(prior_counts)[BASELINE_WEEKS // 2]
    )
    return daily_counts_df.withColumn("flag", flag)


def find_duplicate_payments(
    transactions: DataFrame, max_gap: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Return non-deleted payments made at most ``max_gap`` after one with the same plan, amount, currency and side."""
    payments = transactions.filter(
        is_not_deleted() & all_not_null("plan_id", "amount", "txn_timestamp")
    ).select(
        "txn_id",
        "plan_id",
        "amount",
        *alias_columns(currency=currency(), side=side()),
        "txn_timestamp",
    )
    payment_window = SlicedWindow(
        payments, ["plan_id", "amount", "currency", "side"], ["txn_timestamp", "txn_id"]
    )
    gaps_df = payment_window.scan(
        payments, before=lag_struct("txn_id", "txn_timestamp")
    ).select(
        "txn_id",
        col("before.txn_id").alias("previous_txn_id"),
        "plan_id",
        "amount",
        micros_between("before.txn_timestamp", "txn_timestamp").alias("gap_micros"),
    )
    return gaps_df.filter(col("gap_micros") <= to_micros(max_gap))


def with_median_rate(df: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Add ``median_rate``, the exact lower median rate in ``rates_df`` per ``currency`` and ``transaction_date``."""
    join_keys = ["currency", "transaction_date"]
    medians_df = lower_median(rates_df, join_keys, "rate").withColumnRenamed(
        "rate", "median_rate"
    )
    return lookup_join(df, materialize_if_large(medians_df, "median-rates"), *join_keys)


def find_rate_outliers(
    transactions: DataFrame, tolerance: Decimal = Decimal("0.1")
) -> DataFrame:
    """Return non-deleted transactions whose rate is outside a relative ``tolerance`` of the currency's daily median."""
    rates_df = transactions.filter(
        is_not_deleted()
        & all_not_null("rate", "txn_timestamp")
        & currency().isin(*CURRENCIES)
    ).select(
        "txn_id",
        *alias_columns(currency=currency(), transaction_date=to_date("txn_timestamp")),
        "rate",
    )
    deviation = F.abs(col("rate") - col("median_rate"))
    return with_median_rate(rates_df, rates_df).filter(
        deviation > F.abs("median_rate") * tolerance
    )


def find_similar_users(users: DataFrame) -> DataFrame:
    """Return pairs of users in the same state whose full names are within an edit distance of 1, ignoring case."""
    return find_fuzzy_pairs(_normalize_full_names(users)).toDF(
        "uid_a", "uid_b", "state_code", "distance"
    )


def group_similar_users(users: DataFrame) -> DataFrame:
    """Group similar user pairs into connected components, so each group can be reviewed as one case."""
    return find_fuzzy_groups(_normalize_full_names(users)).toDF(
        "uid", "state_code", "group_id", "group_size"
    )


def _normalize_full_names(users: DataFrame) -> DataFrame:
    first_name = trim("first_name")
    last_name = trim("last_name")
    complete_df = users.filter(
        (first_name != "") & (last_name != "") & (state_code() != "")
    )
    return complete_df.select(
        *alias_columns(
            id=col("uid"),
            scope=state_code(),
            text=lower(concat_ws(" ", first_name, last_name)),
        )
    )
