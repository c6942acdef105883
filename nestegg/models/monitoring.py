"""Table freshness and row count metrics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, current_timestamp, expr

from nestegg.functions.money import is_not_deleted
from nestegg.functions.times import timestamp_lit, micros_between
from nestegg.operators.frames import Frames, alias_columns, union_with_label
from nestegg.tables import RAW_TABLES
from nestegg.warehouse import Snapshot


def compute_freshness(tables: Frames, check_time: datetime | None = None) -> DataFrame:
    """Return each table's latest ``extracted_at`` and its staleness at ``check_time`` (default: query execution time)."""
    last_updates = {
        name: df.agg(F.max("extracted_at").alias("last_update"))
        for name, df in tables.items()
    }
    checked_at = (
        current_timestamp() if check_time is None else timestamp_lit(check_time)
    )
    staleness = micros_between("last_update", checked_at)
    return union_with_label("table_name", last_updates).withColumn(
        "staleness_micros", staleness
    )


def raw_freshness(stored: Snapshot, check_time: datetime | None = None) -> DataFrame:
    """Return freshness metrics for the warehouse's raw tables, including ``staleness`` as an interval."""
    freshness_df = compute_freshness(
        {table.name: stored.read_newest(table, "extracted_at") for table in RAW_TABLES},
        check_time,
    )
    return freshness_df.withColumn(
        "staleness",
        expr("staleness_micros * INTERVAL '0 00:00:00.000001' DAY TO SECOND"),
    )


def compute_row_counts(tables: Frames) -> DataFrame:
    """Return total, active and soft-deleted row counts for each table."""
    aggregations = alias_columns(
        total_rows=count("*"),
        active_rows=count_if(is_not_deleted()),
        deleted_rows=count("deleted_at"),
    )
    return union_with_label(
        "table_name", {name: df.agg(*aggregations) for name, df in tables.items()}
    )
