"""Find values that violate a constraint. Each result has one row per value, with its count in ``n_records``."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from nestegg.operators.frames import all_not_null


def find_duplicate_values(df: DataFrame, *columns: str) -> DataFrame:
    """Return keys that appear in more than one row. Keys containing a null are ignored."""
    return _count_by(df.filter(all_not_null(*columns)), columns).filter(
        col("n_records") > 1
    )


def find_unaccepted_values(
    df: DataFrame, column: str, accepted_values: Collection
) -> DataFrame:
    """Return values outside the accepted set. Nulls are ignored."""
    return _count_by(df.filter(~col(column).isin(*accepted_values)), [column])


def find_orphan_values(
    df: DataFrame,
    column: str,
    parent_df: DataFrame,
    parent_key: str,
    *extra_aggs: Column,
) -> DataFrame:
    """Return non-null foreign keys with no matching parent key, plus any ``extra_aggs`` over their rows.

    Rows are aggregated before the join, so hot keys cannot skew it.
    """
    counts = _count_by(df.filter(all_not_null(column)), [column], *extra_aggs)
    return counts.join(
        parent_df.select(col(parent_key).alias(column)), column, "left_anti"
    )


def _count_by(
    df: DataFrame, columns: Collection[str], *extra_aggs: Column
) -> DataFrame:
    return df.groupBy(*columns).agg(count("*").alias("n_records"), *extra_aggs)
