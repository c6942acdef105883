"""Timestamp, month and reporting calendar helpers. All times are UTC."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    lit,
    months_between,
    pmod,
    to_date,
    trunc,
    unix_micros,
)

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# The range of the date dimension, and the sentinel end date for current dimension rows.
CALENDAR_START = date(2020, 1, 1)
CALENDAR_END = date(2030, 12, 31)
OPEN_END = date(9999, 12, 31)


def as_utc(dt: datetime) -> datetime:
    """Convert to UTC. Naive datetimes are treated as UTC regardless of the system time zone."""
    return (
        dt.replace(tzinfo=timezone.utc)
        if dt.tzinfo is None
        else dt.astimezone(timezone.utc)
    )


def now() -> datetime:
    return datetime.now(timezone.utc)


def from_micros(since_epoch: int | None) -> datetime | None:
    """Convert a collected ``unix_micros`` to a UTC datetime. Collected timestamps would use the system time zone."""
    return None if since_epoch is None else EPOCH + timedelta(microseconds=since_epoch)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def timestamp_lit(dt: datetime) -> Column:
    return lit(as_utc(dt))


def day(value: date) -> Column:
    return lit(value.isoformat()).cast("date")


def truncate_to_month(timestamp: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(to_date(timestamp), "month")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months between two month-start dates."""
    return months_between(end, start).cast("int")


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def time_bucket(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the start of the timestamp's tumbling window of length ``duration``, in epoch microseconds."""
    return unix_micros(timestamp) - pmod(
        unix_micros(timestamp), lit(to_micros(duration))
    )


def in_calendar(date_day: Column) -> Column:
    return date_day.between(day(CALENDAR_START), day(CALENDAR_END))


def build_calendar(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Build a date spine with one ``date_day`` row per day from ``start`` to ``end``, inclusive."""
    day_offsets = spark.range((end - start).days + 1, numPartitions=1)
    return day_offsets.select(
        date_add(day(start), col("id").cast("int")).alias("date_day")
    )


def with_utc_timestamps(df: DataFrame) -> DataFrame:
    """Cast ``timestamp_ntz`` columns to ``timestamp``. The cast does not block predicate pushdown."""
    ntz_cols = [name for name, data_type in df.dtypes if data_type == "timestamp_ntz"]
    return (
        df.withColumns({name: col(name).cast("timestamp") for name in ntz_cols})
        if ntz_cols
        else df
    )
