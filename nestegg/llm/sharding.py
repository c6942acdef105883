"""Balanced assignment of rows to shards, using a consistent hashing lookup table.

The table follows Eisenbud et al., "Maglev: A Fast and Reliable Software Network Load Balancer" (2016).
Each shard's name determines a permutation of a prime number of slots, and the shards claim their next free
slot in round-robin order. Every shard gets its share to within one round, and adding or removing a shard
leaves nearly all other slot assignments unchanged. Rows are mapped to slots by hashing their key.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import cycle, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64
from xxhash import xxh3_64_intdigest

DEFAULT_SLOTS = 65_537
# Caps the size of the broadcast table, regardless of the row count.
MAX_SLOTS = 2**21


def make_equal_weight_shards(num_shards: int) -> dict[str, int]:
    """Return ``num_shards`` equally weighted shards. Increasing the count preserves existing shard names."""
    return {f"shard-{index:05d}": 1 for index in range(num_shards)}


def build_slot_table(
    shard_weights: Mapping[str, int], num_slots: int = DEFAULT_SLOTS
) -> list[str]:
    """Return the shard for each slot. Weights are slots claimed per round; the mapping's order does not matter."""
    if not 2 <= num_slots <= MAX_SLOTS or any(
        num_slots % divisor == 0 for divisor in range(2, math.isqrt(num_slots) + 1)
    ):
        raise ValueError(f"the number of slots must be a prime of at most {MAX_SLOTS}")
    if (
        not shard_weights
        or min(shard_weights.values()) < 1
        or sum(shard_weights.values()) > num_slots
    ):
        raise ValueError(
            "there must be shards, with positive weights that add up to no more than the slots"
        )
    permutations = {name: _slot_permutation(name, num_slots) for name in shard_weights}
    round_robin_order = [
        name for name in sorted(shard_weights) for _ in range(shard_weights[name])
    ]
    shard_by_slot: dict[int, str] = {}
    for name in islice(cycle(round_robin_order), num_slots):
        shard_by_slot[
            next(slot for slot in permutations[name] if slot not in shard_by_slot)
        ] = name
    return [shard_by_slot[slot] for slot in range(num_slots)]


def assign_shards(
    df: DataFrame,
    shard_weights: Mapping[str, int],
    key: Sequence[str] = ("doc_id",),
    num_slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns, broadcasting the lookup table to avoid a shuffle.

    Assignment depends only on the ``key`` columns, so texts may be null, empty or of any length. Rows with
    equal keys go to the same shard, and null is treated like any other key.
    """
    slot_table = pa.table(
        {
            "slot": pa.array(range(num_slots), pa.int32()),
            "shard": build_slot_table(shard_weights, num_slots),
        }
    )
    with_slots = df.withColumn(
        "slot", pmod(xxhash64(*key), lit(num_slots)).cast("int")
    ).drop("shard")
    return with_slots.join(
        broadcast(df.sparkSession.createDataFrame(slot_table)), "slot"
    )


def write_shards(
    df: DataFrame,
    output_path: str,
    shard_weights: Mapping[str, int],
    key: Sequence[str] = ("doc_id",),
    num_slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Write ``df`` to a new ``output_path`` as Parquet partitioned by shard, and read it back.

    Large shards and skewed keys are written by multiple tasks. Empty shards have no partition directory.
    """
    with_shards = assign_shards(df, shard_weights, key, num_slots)
    with_shards.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        output_path, compression="zstd"
    )
    return df.sparkSession.read.schema(with_shards.schema).parquet(output_path)


def _slot_permutation(shard_name: str, num_slots: int) -> Iterator[int]:
    """Yield every slot exactly once. ``num_slots`` is prime, so any step is coprime to it."""
    offset = xxh3_64_intdigest(shard_name.encode(), seed=0) % num_slots
    step = xxh3_64_intdigest(shard_name.encode(), seed=1) % (num_slots - 1) + 1
    return ((offset + step * rank) % num_slots for rank in range(num_slots))
