"""Skew-tolerant window functions.

Spark processes each window partition in one task, so a hot key with a third of the rows stalls the job.
``SlicedWindow`` splits a hot key's rows into consecutive slices, evaluates the window on each slice in
parallel, and adjusts the results with a one-row summary of every other slice. Slice boundaries are
chosen by sampling, which affects only load balancing, never the result.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    from_json,
    get,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    shiftright,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from nestegg.operators.joins import PIECES_PER_TASK, has_key_hash, key_hash, left_join
from nestegg.session import (
    checkpoint,
    get_hot_key_threshold,
    is_small,
    materialize,
    materialize_if_large,
    get_shuffle_partitions,
)

# Sampling targets at most half this many boundaries: 1.5 GB slices for 100 TB, and about 8 MB in the query plan.
MAX_SLICE_BOUNDARIES = 131_072
SAMPLES_PER_SLICE = 32
_SLICE = "_slice"
_POINT = "_point"
_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


class WindowFunction(NamedTuple):
    """A window function decomposed into four steps so it can be computed per slice."""

    within: Callable[[WindowSpec], Column]
    """Evaluates the function over the ordered rows of one slice."""
    summary: Callable[[Column], Column]
    """Aggregates a slice to a single value, given the sort key."""
    across: Callable[[Column, WindowSpec], Column]
    """Computes the carry-over from other slices, using the ordered summaries."""
    combine: Callable[[Column, Column], Column]
    """Merges the ``within`` and ``across`` results. The latter is null for unsliced groups."""


def running_sum(value: Column) -> WindowFunction:
    """Compute the cumulative sum of a non-null ``value``, including the current row."""
    return _running_aggregate(
        F.sum,
        value,
        lambda local_sum, preceding_sum: local_sum + coalesce(preceding_sum, lit(0)),
    )


def running_min(value: Column) -> WindowFunction:
    """Compute the cumulative minimum of ``value``, including the current row."""
    return _running_aggregate(F.min, value, least)


def position() -> WindowFunction:
    """Compute the 1-based row number within each group, as a bigint."""
    return running_sum(lit(1))


def group_sum(value: Column) -> WindowFunction:
    """Compute the sum of a non-null ``value`` over the whole group."""
    return _group_aggregate(F.sum, value)


def group_min(value: Column) -> WindowFunction:
    """Compute the minimum of ``value`` over the whole group."""
    return _group_aggregate(F.min, value)


def lag_struct(*columns: Column | str) -> WindowFunction:
    """Build a struct of ``columns`` from the previous row; null for a group's first row."""
    return _offset_function(struct(*columns), lag, max_by)


def lead_struct(*columns: Column | str) -> WindowFunction:
    """Build a struct of ``columns`` from the next row; null for a group's last row."""
    return _offset_function(struct(*columns), lead, min_by)


def _running_aggregate(
    agg_fn: Callable, value: Column, combine: Callable
) -> WindowFunction:
    return WindowFunction(
        within=lambda row_window: agg_fn(value).over(_frame_up_to(row_window, 0)),
        summary=lambda _: agg_fn(value),
        across=lambda summary, summary_window: agg_fn(summary).over(
            _frame_up_to(summary_window, -1)
        ),
        combine=combine,
    )


def _group_aggregate(agg_fn: Callable, value: Column) -> WindowFunction:
    return WindowFunction(
        within=lambda row_window: agg_fn(value).over(
            _frame_up_to(row_window, Window.unboundedFollowing)
        ),
        summary=lambda _: agg_fn(value),
        across=lambda summary, summary_window: agg_fn(summary).over(
            _frame_up_to(summary_window, Window.unboundedFollowing)
        ),
        combine=lambda local_value, group_value: coalesce(group_value, local_value),
    )


def _offset_function(
    record: Column, offset_fn: Callable, boundary_agg_fn: Callable
) -> WindowFunction:
    return WindowFunction(
        within=lambda row_window: offset_fn(record).over(row_window),
        summary=lambda order: boundary_agg_fn(record, order),
        across=lambda summary, summary_window: offset_fn(summary).over(summary_window),
        combine=coalesce,
    )


def _frame_up_to(window: WindowSpec, end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end)


class SlicedWindow:
    """A window partitioned by ``keys`` and sorted by ``order`` (ascending, nulls first), with hot keys sliced.

    Slice boundaries are sampled once from ``df``, unless it is small, and can be reused for any DataFrame
    derived from it. Rows that tie on ``order`` stay in the same slice, in no particular order.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self._keys = list(keys)
        self._order = list(order)
        self._sort_key = struct(*keys, *order)
        sort_keys_df = df.select(*keys, *order)
        boundaries = [] if is_small(df) else self._sample_cuts(sort_keys_df)
        self._cuts = [boundary.point for boundary in boundaries]
        self._cut_type = ArrayType(sort_keys_df.schema)
        self._is_cut = has_key_hash(
            self._keys, sorted({boundary.key for boundary in boundaries})
        )

    def scan(self, df: DataFrame, **functions: WindowFunction) -> DataFrame:
        """Add a column to ``df`` for each named window function."""
        if not self._cuts:
            window = Window.partitionBy(*self._keys).orderBy(*self._order)
            return df.withColumns(
                {name: function.within(window) for name, function in functions.items()}
            )
        sliced = self._sliced(df)
        window = Window.partitionBy(*self._keys, _SLICE).orderBy(*self._order)
        local_results = sliced.withColumns(
            {name: function.within(window) for name, function in functions.items()}
        )
        # There are at most two slices per boundary, so the carry-over values are safe to broadcast.
        carry_over = broadcast(self._carried(sliced, functions))
        joined = left_join(
            local_results, carry_over, [*self._keys, _SLICE], null_safe=True
        )
        result_columns = {
            name: function.combine(col(name), col(f"_carried_{name}"))
            for name, function in functions.items()
        }
        return joined.withColumns(result_columns).select(*df.columns, *functions)

    def distinct(self, df: DataFrame) -> DataFrame:
        """Deduplicate ``df``. If no group is sliced, subsequent scans reuse the same shuffle."""
        return (df if self._cuts else df.repartition(*self._keys)).distinct()

    def rescannable(self, scan_result: DataFrame) -> DataFrame:
        """Materialize a large scan result if any group is sliced, as the next scan then reads its input twice."""
        return (
            materialize_if_large(scan_result, "scanned-groups")
            if self._cuts
            else scan_result
        )

    def _carried(
        self, sliced: DataFrame, functions: dict[str, WindowFunction]
    ) -> DataFrame:
        order = struct(*self._order)
        summaries = (
            sliced.filter(self._is_cut)
            .groupBy(*self._keys, _SLICE)
            .agg(
                *(
                    function.summary(order).alias(name)
                    for name, function in functions.items()
                )
            )
        )
        summary_window = Window.partitionBy(*self._keys).orderBy(_SLICE)
        carry_over_columns = {
            f"_carried_{name}": function.across(col(name), summary_window)
            for name, function in functions.items()
        }
        return summaries.withColumns(carry_over_columns).drop(*functions)

    def _sliced(self, df: DataFrame) -> DataFrame:
        """Add the slice index: for hot keys, the number of boundaries at or before the row, by bitwise binary search."""
        df = df.withColumns(
            {_POINT: when(self._is_cut, self._sort_key), _SLICE: lit(0)}
        )
        for bit in reversed(range(len(self._cuts).bit_length())):
            pivots_json = "[" + ",".join(self._cuts[2**bit - 1 :: 2 ** (bit + 1)]) + "]"
            pivot = get(
                from_json(
                    lit(pivots_json), self._cut_type, _MICROSECOND_TIMESTAMP_OPTIONS
                ),
                _SLICE,
            )
            df = df.withColumn(
                _SLICE, 2 * col(_SLICE) + when(col(_POINT) >= pivot, 1).otherwise(0)
            )
        return df.drop(_POINT)

    def _sample_cuts(self, sort_keys_df: DataFrame) -> list:
        spark = sort_keys_df.sparkSession
        sample = sort_keys_df.sample(
            min(1.0, SAMPLES_PER_SLICE / get_hot_key_threshold(spark)), seed=1
        )
        sample = materialize(sample, "sample")
        sample_size = sample.count()
        if sample_size <= SAMPLES_PER_SLICE:
            return []
        max_slices = min(
            PIECES_PER_TASK * get_shuffle_partitions(spark), MAX_SLICE_BOUNDARIES // 2
        )
        sample = sample.sample(
            min(1.0, SAMPLES_PER_SLICE * max_slices / sample_size), seed=2
        )
        rank = row_number().over(Window.partitionBy(*self._keys).orderBy(*self._order))
        boundaries = sample.withColumn("_rank", rank).filter(
            col("_rank") % SAMPLES_PER_SLICE == 0
        )
        boundary_json = to_json(self._sort_key, _MICROSECOND_TIMESTAMP_OPTIONS)
        sorted_boundaries = boundaries.orderBy(*self._keys, *self._order).limit(
            MAX_SLICE_BOUNDARIES
        )
        return sorted_boundaries.select(
            key_hash(self._keys).alias("key"), boundary_json.alias("point")
        ).collect()


def lower_median(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return the exact lower median, at position ceil(n/2), for each group with a non-null ``value``.

    Rows are aggregated to value counts before sorting, and no single task holds all values of a large group.
    """
    value_counts = materialize_if_large(
        df.filter(col(value).isNotNull()).groupBy(*keys, value).count(), "value-counts"
    )
    frequency = col("count")
    ranked = SlicedWindow(value_counts, keys, [value]).scan(
        value_counts, _through=running_sum(frequency), _all=group_sum(frequency)
    )
    is_median = (2 * col("_through") >= col("_all")) & (
        2 * (col("_through") - frequency) < col("_all")
    )
    return ranked.filter(is_median).select(*keys, value)


def with_row_number(
    df: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Sort ``df`` by ``order`` and prepend a column of consecutive row numbers starting at 1.

    Each partition of the distributed sort numbers its own rows. Only the partition sizes are collected
    to the driver, to compute each partition's starting offset.
    """
    sorted_df = checkpoint(
        df.orderBy(*order).withColumn("_place", monotonically_increasing_id())
    )
    partition_id = shiftright("_place", 33).cast("int")
    local_index = col("_place") % (1 << 33)
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    offset = from_json(lit(json.dumps(list(offsets))), "array<bigint>")[partition_id]
    return sorted_df.select((offset + local_index).alias(name), *df.columns)
