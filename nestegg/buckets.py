"""Read and write bucketed Parquet directories, so joins and aggregations on the bucket key avoid a shuffle.

Spark only supports bucketing through its catalog, so each directory is registered as an external table
for the duration of the call. Dropping an external table does not delete its files.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from nestegg.jvm import estimate_input_bytes
from nestegg.operators.joins import filter_by_batch_keys
from nestegg.session import is_small, get_shuffle_partitions

MIN_BUCKET_BYTES_CONF = "spark.nestegg.minBucketBytes"
DEFAULT_MIN_BUCKET_BYTES = 8 * 2**20
MAX_PUSHDOWN_KEYS = 4_096


def bucket_count(rows: DataFrame) -> int:
    """Return the bucket count: one per shuffle partition, capped by input size, or 0 (no bucketing) for small inputs."""
    spark = rows.sparkSession
    if is_small(rows):
        return 0
    max_buckets_by_size = estimate_input_bytes(rows) // int(
        spark.conf.get(MIN_BUCKET_BYTES_CONF, str(DEFAULT_MIN_BUCKET_BYTES))
    )
    return max(
        2,
        min(
            max_buckets_by_size,
            get_shuffle_partitions(spark),
            int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
        ),
    )


def write_bucketed(
    rows: DataFrame,
    path: str,
    key: Sequence[str],
    num_buckets: int,
    partition_cols: Sequence[str],
) -> None:
    """Write ``rows`` to a new directory with one file per partition and bucket, sorted by ``key``."""
    writer = (
        rows.repartition(num_buckets, *key)
        .write.partitionBy(*partition_cols)
        .bucketBy(num_buckets, *key)
        .sortBy(*key)
    )
    with _temporary_table_name(rows.sparkSession) as table_name:
        writer.saveAsTable(table_name, "parquet", path=path)


def read_bucketed(
    spark: SparkSession,
    path: str,
    schema_ddl: str,
    key: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} {build_external_table_ddl(path, schema_ddl, key, num_buckets)}"
        )
        return spark.table(table_name)


def build_external_table_ddl(
    path: str, schema_ddl: str, key: Sequence[str], num_buckets: int
) -> str:
    """Build the CREATE TABLE clauses that follow the table name. Spark discovers partitions from subdirectories."""
    bucket_clause = (
        f" CLUSTERED BY ({', '.join(f'`{name}`' for name in key)}) INTO {num_buckets} BUCKETS"
        if num_buckets
        else ""
    )
    return (
        f"({schema_ddl}) USING parquet{bucket_clause} LOCATION {quote_sql_string(path)}"
    )


def quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def anti_join_on_key(
    rows: DataFrame, other: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return rows whose key is not in ``other``. No shuffle or sort is needed if both sides are bucketed identically."""
    other_keys = other.select(*key)
    return rows.join(
        other_keys if is_small(other_keys) else other_keys.hint("shuffle_hash"),
        list(key),
        "left_anti",
    )


def build_key_filter(
    batch: DataFrame, key: Sequence[str], num_buckets: int
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a table scan to the keys in ``batch`` without shuffling the table.

    Small key sets are pushed down as a predicate, enabling Spark bucket pruning and Parquet page skipping.
    """
    batch_keys = batch.select(*key)
    if not num_buckets:
        return lambda scan: filter_by_batch_keys(scan, batch_keys, key)
    leading_key_values = [
        value
        for (value,) in batch_keys.select(key[0]).distinct().take(MAX_PUSHDOWN_KEYS + 1)
    ]
    pushdown_filter = (
        col(key[0]).isin(leading_key_values)
        if len(leading_key_values) <= MAX_PUSHDOWN_KEYS
        else lit(True)
    )
    aligned_keys = (
        batch_keys
        if is_small(batch_keys)
        else batch_keys.repartition(num_buckets, *key)
    )
    return lambda scan: filter_by_batch_keys(
        scan.filter(pushdown_filter), aligned_keys, key
    )


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"nestegg_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
