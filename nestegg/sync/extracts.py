"""Batch extracts from a source for downstream consumers. These do not modify the warehouse or its watermarks."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from nestegg.operators.changes import CHANGE_TIMESTAMP_COLUMNS, changed_after
from nestegg.operators.windows import with_row_number


def export_changes(
    df: DataFrame, key: Sequence[str], since: datetime, output_dir: str
) -> DataFrame:
    """Write rows changed after ``since`` to a new directory, sorted by change time, and read them back.

    File names follow the same sort order, and each row has its row number in ``position``.
    """
    changes_df = df.filter(changed_after(since)).select(
        coalesce(*CHANGE_TIMESTAMP_COLUMNS).alias("change_time"), "*"
    )
    numbered_df = with_row_number(changes_df, ["change_time", *key], "position")
    numbered_df.write.parquet(output_dir)
    return df.sparkSession.read.schema(numbered_df.schema).parquet(output_dir)


def get_first_active_plans(plans_df: DataFrame, batch_size: int = 50) -> DataFrame:
    """Return the first ``batch_size`` active plans, ordered by ``plan_id`` so the batch is deterministic."""
    active_df = plans_df.filter(col("status") == "active").select(
        "plan_id", "customer_uid", "product_type", "amount"
    )
    return active_df.orderBy("plan_id").limit(batch_size)
