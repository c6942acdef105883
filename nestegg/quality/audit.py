"""Transaction sampling for audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, least, lit, md5, row_number

from nestegg.functions.money import currency, is_not_deleted
from nestegg.functions.times import truncate_to_month
from nestegg.operators.frames import alias_columns
from nestegg.operators.joins import left_join

_STRATUM_COLUMNS = ("month", "currency")


def stratified_sample(transactions: DataFrame, per_stratum: int = 25) -> DataFrame:
    """Sample up to ``per_stratum`` non-deleted transactions per month and currency, with sampling weights.

    Rows with the smallest MD5 hash of their ID are selected, so the sample is reproducible. Each
    task shuffles only its own top-ranked rows.
    """
    active_df = transactions.filter(is_not_deleted()).select(
        "txn_id",
        *alias_columns(month=truncate_to_month("txn_timestamp"), currency=currency()),
        "amount",
    )
    sample_rank = row_number().over(
        Window.partitionBy(*_STRATUM_COLUMNS).orderBy(md5("txn_id"), "txn_id")
    )
    sample_df = (
        active_df.withColumn("draw", sample_rank)
        .filter(col("draw") <= per_stratum)
        .drop("draw")
    )
    stratum_sizes_df = active_df.groupBy(*_STRATUM_COLUMNS).agg(
        count("*").alias("stratum_rows")
    )
    weight = col("stratum_rows") / least("stratum_rows", lit(per_stratum))
    return left_join(
        sample_df, stratum_sizes_df, _STRATUM_COLUMNS, null_safe=True
    ).withColumn("weight", weight)
