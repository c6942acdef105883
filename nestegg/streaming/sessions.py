"""Gap-based sessionization of each user's transactions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from nestegg.functions.money import (
    VALUE_TOTAL_TYPE,
    is_not_deleted,
    naira_value,
    sum_or_zero,
)
from nestegg.functions.times import to_micros, micros_between, time_bucket
from nestegg.models.staging import filter_owned_rows
from nestegg.operators.frames import alias_columns, all_not_null, union_by_name
from nestegg.session import materialize_if_large
from nestegg.streaming.batches import start_foreach_batch
from nestegg.tables import Table
from nestegg.warehouse import Transaction, Warehouse

SESSION_GAP = timedelta(minutes=30)

SESSIONS = Table(
    "user_sessions",
    {
        "user_id": "string",
        "session_start": "timestamp",
        "session_end": "timestamp",
        "transactions": "bigint",
        "gross_value": VALUE_TOTAL_TYPE,
    },
    key=("user_id", "session_start"),
    bucketed=True,
)


def sessionize_transactions(
    warehouse: Warehouse,
    transactions: DataFrame,
    plans: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Group each user's non-deleted transactions into sessions with gaps of at most 30 minutes.

    Transactions may arrive arbitrarily late. Each one starts a session, extends one, or merges two.
    """
    event_time = col("txn_timestamp")
    events = transactions.filter(
        is_not_deleted() & all_not_null("txn_timestamp")
    ).select("plan_id", event_time, "amount", "rate")

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        single_event_sessions = filter_owned_rows(batch_df, plans).select(
            "user_id",
            *alias_columns(
                session_start=event_time,
                session_end=event_time,
                transactions=lit(1),
                gross_value=naira_value(),
            ),
        )
        # Pre-aggregate by 30-minute bucket, which never spans two sessions, so even the busiest user has few rows.
        partial_sessions = materialize_if_large(
            _aggregate_sessions(
                single_event_sessions, time_bucket("session_start", SESSION_GAP)
            ),
            "session-pieces",
        )
        merge_candidates = _find_merge_candidates(
            transaction.read(SESSIONS), partial_sessions
        )
        transaction.upsert(
            SESSIONS,
            merge_sessions(union_by_name([partial_sessions, merge_candidates])),
            remove=merge_candidates,
        )

    return start_foreach_batch(warehouse, [SESSIONS], events, process_batch, every)


def merge_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Merge each user's sessions that overlap or are at most ``SESSION_GAP`` apart."""
    user_window = Window.partitionBy("user_id").orderBy("session_start")
    previous_max_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_sessions = partial_sessions.withColumn(
        "starts",
        when(_is_within_gap(previous_max_end, "session_start"), 0).otherwise(1),
    )
    return _aggregate_sessions(
        flagged_sessions.withColumn("session", F.sum("starts").over(user_window)),
        col("session"),
    )


def _is_within_gap(end: Column | str, start: Column | str) -> Column:
    return micros_between(end, start) <= to_micros(SESSION_GAP)


def _aggregate_sessions(partial_sessions: DataFrame, group_key: Column) -> DataFrame:
    sessions = partial_sessions.groupBy("user_id", group_key).agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("transactions").alias("transactions"),
        sum_or_zero("gross_value").alias("gross_value"),
    )
    return sessions.select(*SESSIONS.columns)


def _find_merge_candidates(
    stored_sessions: DataFrame, partial_sessions: DataFrame
) -> DataFrame:
    """Return stored sessions within ``SESSION_GAP`` of the time range covered by their user's new partial sessions."""
    user_time_ranges = partial_sessions.groupBy(
        col("user_id").alias("arrived_for")
    ).agg(*alias_columns(earliest=F.min("session_start"), latest=F.max("session_end")))
    is_candidate = _is_within_gap("session_end", "earliest") & _is_within_gap(
        "latest", "session_start"
    )
    recent_sessions = stored_sessions.filter(
        col("session_end")
        >= partial_sessions.agg(F.min("session_start") - lit(SESSION_GAP)).scalar()
    )
    return recent_sessions.join(
        user_time_ranges,
        (col("user_id") == col("arrived_for")) & is_candidate,
        "left_semi",
    )
