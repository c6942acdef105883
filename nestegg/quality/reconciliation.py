"""Reconcile the warehouse with its sources to find errors left by timestamp-based incremental loads."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from nestegg.functions.money import (
    AMOUNT_TOTAL_TYPE,
    currency,
    is_not_deleted,
    side,
    sum_or_zero,
)
from nestegg.functions.times import timestamp_lit, truncate_to_month
from nestegg.operators.changes import (
    CHANGE_TIMESTAMP_COLUMNS,
    changed_after,
    differs,
    get_latest_per_key,
    get_max_timestamp,
    join_source_and_stored,
)
from nestegg.operators.frames import alias_columns, all_not_null, union_with_label

LOOKBACK_DAYS = (0, 1, 3, 7, 14, 30, 90, 365)
_SOURCE_TIMESTAMP_COLUMNS = [f"source.{column}" for column in CHANGE_TIMESTAMP_COLUMNS]


def missed_changes(
    source: DataFrame, stored: DataFrame, key: str, watermark: datetime
) -> DataFrame:
    """Return source rows that are missing or stale in the warehouse but excluded by the next sync's watermark."""
    skipped_df = source.filter(~coalesce(changed_after(watermark), lit(False)))
    return (
        join_source_and_stored(skipped_df, stored, [key])
        .filter(differs())
        .select(
            col(key).alias("row_id"),
            when(all_not_null("stored"), "stale").otherwise("missing").alias("problem"),
            _changed_columns(source, key),
            when(coalesce(*_SOURCE_TIMESTAMP_COLUMNS).isNull(), "no_timestamp")
            .otherwise("old_timestamp")
            .alias("cause"),
        )
    )


def lookback_yield(
    source: DataFrame,
    stored: DataFrame,
    key: str,
    watermark: datetime,
    lookback_days: Sequence[int] = LOOKBACK_DAYS,
) -> DataFrame:
    """For each lookback window, count the rows the next sync would read and the mismatches it would fix or miss."""

    def build_lookback_stats(days: int) -> Column:
        is_read = coalesce(
            changed_after(watermark - timedelta(days), _SOURCE_TIMESTAMP_COLUMNS),
            lit(False),
        )
        is_mismatch = col("is_wrong")
        conditions = {
            "rows_read": is_read,
            "rows_fixed": is_read & is_mismatch,
            "rows_left_wrong": ~is_read & is_mismatch,
        }
        counts = (
            count_if(condition).alias(name) for name, condition in conditions.items()
        )
        return struct(lit(days).alias("lookback_days"), *counts)

    joined_df = join_source_and_stored(source, stored, [key]).withColumn(
        "is_wrong", differs()
    )
    return joined_df.agg(
        array(*map(build_lookback_stats, lookback_days)).alias("outcomes")
    ).select(inline("outcomes"))


def find_feed_mismatches(
    source: DataFrame, changes: DataFrame, key: str, since: datetime, until: datetime
) -> DataFrame:
    """Replay a change feed that began at ``since`` and return mismatches with the source snapshot at ``until``.

    A mismatch is ``not_fed`` if the row changed after ``since`` but is missing from the feed,
    ``not_in_source`` if it exists only in the feed, and ``differs`` otherwise.
    """
    replayed_df = get_latest_per_key(
        changes.filter(col("captured_at") <= timestamp_lit(until)), [key], "change_id"
    )
    should_match = all_not_null("stored") | changed_after(
        since, _SOURCE_TIMESTAMP_COLUMNS
    )
    problem = (
        when(~all_not_null("stored"), "not_fed")
        .when(~all_not_null("source"), "not_in_source")
        .otherwise("differs")
    )
    mismatched_df = join_source_and_stored(source, replayed_df, [key], "full").filter(
        should_match & differs()
    )
    return mismatched_df.select(
        *alias_columns(row_id=col(key), problem=problem), _changed_columns(source, key)
    )


def find_hard_deletes(stored: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Report, without deleting, stored rows whose key is no longer in the source. Syncs do not detect these."""
    was_soft_deleted = (
        ~is_not_deleted() if "deleted_at" in stored.columns else lit(False)
    )
    hard_deleted_df = stored.join(source, key, "left_anti")
    return hard_deleted_df.select(
        col(key).alias("row_id"),
        "extracted_at",
        was_soft_deleted.alias("was_soft_deleted"),
    )


def reconcile_by_month(source: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare counts and amounts of non-deleted transactions by month and currency, without a row-level join."""
    in_source = col("copy") == "source"
    totals_df = (
        union_with_label("copy", {"source": source, "raw": stored})
        .filter(is_not_deleted())
        .groupBy(
            *alias_columns(
                month=truncate_to_month("txn_timestamp"), currency=currency()
            )
        )
        .agg(
            count_if(in_source).alias("source_rows"),
            count_if(~in_source).alias("raw_rows"),
            sum_or_zero(when(in_source, col("amount")), AMOUNT_TOTAL_TYPE).alias(
                "source_amount"
            ),
            sum_or_zero(when(~in_source, col("amount")), AMOUNT_TOTAL_TYPE).alias(
                "raw_amount"
            ),
        )
    )
    difference = (col("source_amount") - col("raw_amount")).cast(AMOUNT_TOTAL_TYPE)
    matches = (col("source_rows") == col("raw_rows")) & (difference == 0)
    return totals_df.withColumns({"amount_difference": difference, "matches": matches})


def find_incremental_drift(stored: DataFrame, source: DataFrame) -> DataFrame:
    """Compare a fact table built from ``stored`` plus an incremental load against a full rebuild from ``source``.

    A mismatch is ``missing`` (rebuild only), ``ghost`` (incremental only) or ``changed``. Neither table has to
    be built: they match on the incrementally loaded rows, and elsewhere the incremental one still reflects ``stored``.
    """

    def select_fact_values(transactions: DataFrame) -> DataFrame:
        codes = alias_columns(currency=currency(), side=side())
        return transactions.filter(is_not_deleted()).select(
            "txn_id", "plan_id", "amount", "rate", "txn_timestamp", *codes
        )

    watermark = get_max_timestamp(stored.filter(is_not_deleted()), "txn_timestamp")
    is_after_watermark = coalesce(
        changed_after(watermark, ["source.txn_timestamp"]), lit(False)
    )
    problem = (
        when(~all_not_null("stored"), "missing")
        .when(~all_not_null("source"), "ghost")
        .otherwise("changed")
    )
    mismatched_df = join_source_and_stored(
        select_fact_values(source), select_fact_values(stored), ["txn_id"], "full"
    ).filter(~is_after_watermark & differs())
    amounts = alias_columns(
        incremental_amount=col("stored.amount"), rebuilt_amount=col("source.amount")
    )
    return mismatched_df.select("txn_id", problem.alias("problem"), *amounts)


def _changed_columns(source: DataFrame, key: str) -> Column:
    """Return the sorted, comma-separated names of differing columns, or null if either side of the join is missing."""
    names = sorted(set(source.columns) - {key})
    changed_names = (
        when(~col("source")[name].eqNullSafe(col("stored")[name]), name)
        for name in names
    )
    return when(all_not_null("source", "stored"), concat_ws(",", *changed_names)).alias(
        "changed_columns"
    )
