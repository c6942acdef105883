"""Change detection by timestamp, delivery order or value comparison."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct, unix_micros

from nestegg.functions.times import EPOCH, from_micros, timestamp_lit

CHANGE_TIMESTAMP_COLUMNS = ("updated_at", "deleted_at")


def changed_after(
    watermark: datetime, timestamp_columns: Sequence[str] = CHANGE_TIMESTAMP_COLUMNS
) -> Column:
    """Check whether any timestamp column is strictly after ``watermark``. Null timestamps never match.

    The watermark is a literal, so the filter is pushed down to Parquet or to the source database.
    """
    return reduce(
        or_, (col(name) > timestamp_lit(watermark) for name in timestamp_columns)
    )


def get_max_timestamp(df: DataFrame, column: str) -> datetime:
    """Return the maximum value of a timestamp column, or the epoch if it has no non-null values."""
    return from_micros(df.agg(unix_micros(F.max(column))).first()[0]) or EPOCH


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, count_as: str | None = None
) -> DataFrame:
    """Return the row with the highest ``order_by`` value per key, optionally with the key's row count as ``count_as``.

    Partial aggregation reduces each key to one row per task before the shuffle, so neither hot keys
    nor large numbers of duplicates cause skew.
    """
    value_columns = [name for name in df.columns if name not in keys]
    count_columns = [count_as] if count_as else []
    latest_df = df.groupBy(*keys).agg(
        max_by(struct(*value_columns), order_by).alias("_latest"),
        *(count("*").alias(name) for name in count_columns),
    )
    return latest_df.select(*keys, "_latest.*", *count_columns)


def join_source_and_stored(
    source_df: DataFrame, stored_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys``, returning ``source`` and ``stored`` structs of the source's non-key columns.

    A struct is null if the key is missing from that side.
    """
    values = struct(*(name for name in source_df.columns if name not in keys))
    source_df, stored_df = source_df.select(
        *keys, values.alias("source")
    ), stored_df.select(*keys, values.alias("stored"))
    return source_df.join(stored_df, list(keys), how)


def differs() -> Column:
    """Check whether ``source`` and ``stored`` differ in any field or one is missing, using null-safe equality."""
    return ~col("source").eqNullSafe(col("stored"))


def get_new_or_changed_rows(
    batch_df: DataFrame, stored_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return batch rows that are missing from ``stored_df`` or differ from it in any batch column."""
    return (
        join_source_and_stored(batch_df, stored_df, keys)
        .filter(differs())
        .select(*keys, "source.*")
    )
