"""Join strategies that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, eq

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    equal_null,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from nestegg.jvm import get_broadcast_threshold, estimate_input_bytes
from nestegg.session import get_hot_key_threshold, is_small, get_shuffle_partitions

# Spark's broadcast threshold applies to compressed file sizes. Rows measured as text may be this many times larger.
DECOMPRESSION_FACTOR = 10
# Any key beyond this limit has under 0.1% of the rows and is left to adaptive query execution.
MAX_HOT_KEYS = 1_000
# Salt buckets are hash-partitioned, so several are needed per task to balance the load.
PIECES_PER_TASK = 16
MAX_SALTS = 2_048
# Expected number of sampled rows for a key at the hot-key threshold.
SAMPLES_PER_HOT_KEY = 32
_SALT = "_salt"


def lookup_join(rows: DataFrame, table: DataFrame, *keys: str) -> DataFrame:
    """Left-join ``rows`` to a ``table`` with one row per key, shuffling a large side only if both are large."""
    if is_small(rows) and not is_small(table):
        return left_join(rows, filter_by_batch_keys(table, rows, keys), keys)
    if can_broadcast(table):
        return left_join(rows, broadcast(table), keys)
    return salted_join(rows, table, keys)


def can_broadcast(table: DataFrame) -> bool:
    """Check whether ``table`` is small enough to broadcast, measuring its rows if the file size is inconclusive."""
    threshold = get_broadcast_threshold(table.sparkSession)
    input_bytes = estimate_input_bytes(table)
    if not threshold < input_bytes <= DECOMPRESSION_FACTOR * threshold:
        return input_bytes <= threshold
    uncompressed_bytes = (
        table.agg(F.sum(octet_length(struct("*").cast("string")))).first()[0] or 0
    )
    return uncompressed_bytes <= DECOMPRESSION_FACTOR * threshold


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    extra_condition: Column | None = None,
) -> DataFrame:
    """Left-join ``rows`` to a ``table`` of any size with few rows per key, with an optional ``extra_condition``.

    Hot keys in ``rows``, including null, are detected by sampling. Their rows are salted across many tasks, and
    only the ``table`` rows for those keys are replicated for each salt value.
    """
    hot_hashes = [] if is_small(rows) else _hot_key_hashes(rows, keys)
    if not hot_hashes:
        return left_join(rows, table, keys, extra_condition)
    n_salts = min(
        PIECES_PER_TASK * get_shuffle_partitions(rows.sparkSession), MAX_SALTS
    )
    is_hot = has_key_hash(keys, hot_hashes)
    # The partition ID spreads out duplicate rows. Unlike a random salt, it is stable across task retries.
    salt = pmod(F.hash(*rows.columns, spark_partition_id()), lit(n_salts))
    salted_df = rows.withColumn(_SALT, when(is_hot, salt).otherwise(0))
    replicated_df = table.withColumn(
        _SALT, explode(sequence(lit(0), when(is_hot, n_salts - 1).otherwise(0)))
    )
    return left_join(salted_df, replicated_df, [*keys, _SALT], extra_condition).drop(
        _SALT
    )


def left_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    extra_condition: Column | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Left-join on ``keys`` named the same on both sides, preserving the left side's column order."""
    right_keys = {key: f"_right_{key}" for key in keys}
    equals = equal_null if null_safe else eq
    key_conditions = [
        equals(col(key), col(right_key)) for key, right_key in right_keys.items()
    ]
    condition = reduce(
        and_,
        (
            key_conditions
            if extra_condition is None
            else [*key_conditions, extra_condition]
        ),
    )
    return rows.join(table.withColumnsRenamed(right_keys), condition, "left").drop(
        *right_keys.values()
    )


def filter_by_batch_keys(
    stored_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the stored rows whose key appears in ``batch_df``.

    Applying this semi join first lets Spark broadcast a small batch and only scan the large table. An outer
    join from the batch would shuffle the entire table.
    """
    return stored_df.join(batch_df.select(*keys), list(keys), "left_semi")


def key_hash(keys: Sequence[str]) -> Column:
    """Hash key columns of any type, including nulls, into a single 64-bit value."""
    return xxhash64(*keys)


def has_key_hash(keys: Sequence[str], hashes: Sequence[int]) -> Column:
    return key_hash(keys).isin(list(hashes))


def _hot_key_hashes(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    sample_fraction = min(
        1.0, SAMPLES_PER_HOT_KEY / get_hot_key_threshold(rows.sparkSession)
    )
    key_counts = (
        rows.select(*keys)
        .sample(sample_fraction, seed=1)
        .groupBy(key_hash(keys).alias("key"))
        .count()
    )
    hot_keys = (
        key_counts.filter(col("count") >= SAMPLES_PER_HOT_KEY)
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    return [row.key for row in hot_keys.collect()]
