"""Volume and staleness monitoring for the change feeds."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_trunc, lead, lit, when
from pyspark.sql.streaming import StreamingQuery

from nestegg.functions.money import has_invalid_side, is_not_deleted
from nestegg.functions.times import to_micros, micros_between, time_bucket
from nestegg.operators.frames import Frames, alias_columns, union_with_label
from nestegg.session import materialize
from nestegg.streaming.batches import (
    merge_aggregates,
    deduplicate_changes,
    start_foreach_batch,
)
from nestegg.tables import Table
from nestegg.warehouse import Transaction, Warehouse

LATENESS_THRESHOLD = timedelta(hours=24)
SILENCE_THRESHOLD = timedelta(hours=1)

_COUNTERS = dict.fromkeys(["changes", "deletes", "late", "invalid"], "bigint")
HOURLY_VOLUME = Table(
    "hourly_change_volume",
    {"hour_start": "timestamp", **_COUNTERS},
    key=("hour_start",),
)

SILENCES = Table(
    "feed_silences",
    {
        "feed": "string",
        "silent_from": "timestamp",
        "silent_until": "timestamp",
        "silence_micros": "bigint",
    },
    key=("feed", "silent_from"),
)
_ACTIVE_HOURS = Table(
    "feed_active_hours",
    {
        "feed": "string",
        "hour": "bigint",
        "first_at": "timestamp",
        "last_at": "timestamp",
    },
    key=("feed", "hour"),
)


def count_changes_hourly(
    warehouse: Warehouse, changes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Count distinct transaction changes per hour, along with how many are deletes, late or invalid."""
    counter_conditions = {
        "changes": lit(True),
        "deletes": ~is_not_deleted(),
        "late": micros_between("txn_timestamp", "captured_at")
        > to_micros(LATENESS_THRESHOLD),
        "invalid": col("amount").isNull() | has_invalid_side(),
    }
    flag_columns = (
        when(condition, 1).otherwise(0).alias(name)
        for name, condition in counter_conditions.items()
    )
    flagged_changes = deduplicate_changes(changes).select(
        date_trunc("hour", "captured_at").alias("hour_start"), *flag_columns
    )

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        batch_counts = batch_df.groupBy("hour_start").agg(
            *(F.sum(name).alias(name) for name in _COUNTERS)
        )
        # Materialize so that the batch goes through the state store exactly once.
        hourly_totals = merge_aggregates(
            transaction,
            HOURLY_VOLUME,
            materialize(batch_counts, "hours"),
            **dict.fromkeys(_COUNTERS, F.sum),
        )
        transaction.upsert(HOURLY_VOLUME, hourly_totals)

    return start_foreach_batch(
        warehouse, [HOURLY_VOLUME], flagged_changes, process_batch, every
    )


def alert_on_silence(
    warehouse: Warehouse, feeds: Frames, every: str | None = None
) -> StreamingQuery:
    """Maintain one alert for each gap of over an hour between consecutive capture times in each named feed.

    Such a gap cannot fit within a clock hour, so the only state needed is each hour's first and last capture
    time. A late change that falls within a gap splits or removes its alert.
    """
    captured_at = col("captured_at")
    activity_columns = alias_columns(
        hour=time_bucket(captured_at, SILENCE_THRESHOLD),
        first_at=captured_at,
        last_at=captured_at,
    )
    feed_activity = union_with_label(
        "feed",
        {name: changes.select(*activity_columns) for name, changes in feeds.items()},
    )

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        transaction.upsert(
            _ACTIVE_HOURS,
            merge_aggregates(
                transaction, _ACTIVE_HOURS, batch_df, first_at=F.min, last_at=F.max
            ),
        )
        transaction.replace(SILENCES, _find_silences(transaction.read(_ACTIVE_HOURS)))

    return start_foreach_batch(
        warehouse, [SILENCES, _ACTIVE_HOURS], feed_activity, process_batch, every
    )


def _find_silences(active_hours: DataFrame) -> DataFrame:
    next_capture_at = lead("first_at").over(Window.partitionBy("feed").orderBy("hour"))
    gaps = active_hours.select(
        "feed", *alias_columns(silent_from=col("last_at"), silent_until=next_capture_at)
    )
    gaps_with_duration = gaps.withColumn(
        "silence_micros", micros_between("silent_from", "silent_until")
    )
    return gaps_with_duration.filter(
        col("silence_micros") > to_micros(SILENCE_THRESHOLD)
    )
