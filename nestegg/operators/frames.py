"""Helpers for creating and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

Frames = Mapping[str, DataFrame]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_column: str, dfs: Frames) -> DataFrame:
    """Union DataFrames with ``union_by_name``, prepending a column that labels each row's source."""
    return union_by_name(
        df.select(lit(label).alias(label_column), "*") for label, df in dfs.items()
    )


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each expression to its keyword name, for use in ``select``, ``groupBy`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def all_not_null(*columns: str) -> Column:
    """Check that all the given columns are non-null. Unlike ``dropna``, this is pushed down to the scan."""
    return reduce(and_, (col(name).isNotNull() for name in columns))


def create_literal_df(
    spark: SparkSession, columns: Mapping[str, str], rows: Sequence[Sequence]
) -> DataFrame:
    """Create a small DataFrame of report or seed rows from literals, without starting Python workers."""

    def to_struct(values: Sequence) -> Column:
        return struct(
            *(
                lit(value).cast(dtype).alias(name)
                for (name, dtype), value in zip(columns.items(), values)
            )
        )

    structs = [to_struct(values) for values in rows or [[None] * len(columns)]]
    df = spark.range(1, numPartitions=1).select(inline(array(*structs)))
    return df if rows else df.limit(0)
