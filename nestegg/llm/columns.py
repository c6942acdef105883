"""Column expressions shared by the text operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    inline,
    length,
    lit,
    md5,
    size,
    sort_array,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
    zip_with,
)

ROW_KEY = "row_key"
# Offsets are zero-based and ``end`` is exclusive.
SPANS_TYPE = "array<struct<start:int,end:int>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it on every lambda call."""
    return transform(array(value), lambda bound: body(bound))[0]


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name).cast("string"), lit(""))


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def row_key() -> Column:
    """Return a 16-byte surrogate key that distinguishes documents even when ids are null or duplicated.

    Rows with the same id and text have the same key.
    """
    return unhex(
        md5(concat_ws(" ", xxhash64(text_bytes()), col("doc_id").cast("string")))
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add a struct's fields as columns. The struct is evaluated once, regardless of downstream filters."""
    struct_name = unique_column_name(df, "record")
    return _flatten_struct(
        df.withColumn(struct_name, explode(array(struct_column))), struct_name
    )


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a DataFrame of per-document arrays.

    The arrays compress so well that file size does not bound their in-memory size, so broadcasting is unsafe.
    """
    return df.hint("shuffle_hash")


def join_on_row_key(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``docs`` to ``results``, which must have at most one row per ``row_key``."""
    join_key = unique_column_name(docs, ROW_KEY)
    struct_name = unique_column_name(docs, "finding")
    packed = results.select(
        col(ROW_KEY).alias(join_key),
        struct(*results.drop(ROW_KEY).columns).alias(struct_name),
    )
    return _flatten_struct(
        docs.withColumn(join_key, row_key())
        .join(disable_broadcast(packed), join_key, "left")
        .drop(join_key),
        struct_name,
    )


def span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order.

    Starts and ends are sorted independently. There is a gap wherever a start exceeds the previous end.
    """

    def merge_sorted_bounds(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda start, index: (index == 0) | (start > get(ends, index - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, index: coalesce(get(starts, index + 1) > end, lit(True))
        )
        return zip_with(merged_starts, merged_ends, span)

    return let(
        struct(
            sort_array(spans["start"]).alias("starts"),
            sort_array(spans["end"]).alias("ends"),
        ),
        merge_sorted_bounds,
    )


def total_length(spans: Column) -> Column:
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
    )


def bytes_outside_spans(spans: Column) -> Column:
    """Return exactly the bytes of ``text`` not covered by ``spans``, which must be sorted and disjoint."""
    return _concat_outside_spans(spans, _byte_range).cast("binary")


def text_outside_spans(spans: Column) -> Column:
    """Like ``bytes_outside_spans``, but return valid text by also dropping split characters. Preserves nulls."""
    return when(
        size(spans) > 0, _concat_outside_spans(spans, _char_aligned_byte_range)
    ).otherwise(col("text"))


def with_original_row(docs: DataFrame) -> DataFrame:
    """Select the id, the text and the full row as an ``original`` struct, so added columns cannot overwrite it."""
    return docs.select("doc_id", "text", struct("*").alias("original"))


def restore_rows_without_spans(df: DataFrame, spans: Column) -> DataFrame:
    """Restore the rows saved by ``with_original_row``, removing ``spans`` from their text."""
    return df.select(
        inline(array(col("original").withField("text", text_outside_spans(spans))))
    )


def _concat_outside_spans(
    spans: Column, slice_fn: Callable[[Column, Column, Column], Column]
) -> Column:
    def concat_gaps(data: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], length(data))
        return array_join(
            zip_with(
                starts,
                ends,
                lambda start, end: slice_fn(data, start, end).cast("string"),
            ),
            "",
        )

    return let(text_bytes(), concat_gaps)


def _byte_range(data: Column, start: Column, end: Column) -> Column:
    return substring(data, start + 1, end - start)


def _char_aligned_byte_range(data: Column, start: Column, end: Column) -> Column:
    def find_char_boundary(position: Column, direction: int) -> Column:
        candidates = [position + direction * step for step in range(4)]
        continuation_flags = [
            _byte_range(data, offset, offset + 1).between(lit(b"\x80"), lit(b"\xbf"))
            for offset in candidates
        ]
        return coalesce(
            *(
                when(~is_continuation, offset)
                for offset, is_continuation in zip(candidates, continuation_flags)
            ),
            position,
        )

    return _byte_range(data, find_char_boundary(start, 1), find_char_boundary(end, -1))


def _flatten_struct(df: DataFrame, name: str) -> DataFrame:
    return df.withColumns(
        {field: col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)
