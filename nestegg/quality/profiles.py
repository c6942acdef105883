"""Data profiling for the raw tables: column statistics and load history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    datediff,
    expr,
    greatest,
    inline,
    length,
    lit,
    struct,
    to_date,
    trim,
    when,
)

from nestegg.functions.money import coalesce_zero
from nestegg.functions.times import micros_between
from nestegg.operators.changes import CHANGE_TIMESTAMP_COLUMNS
from nestegg.operators.frames import (
    Frames,
    create_literal_df,
    alias_columns,
    union_by_name,
    union_with_label,
)
from nestegg.operators.windows import lower_median


def profile_columns(tables: Frames) -> DataFrame:
    """Compute row, null and exact distinct counts per column, plus blank count and max length for strings.

    Each table is scanned once. Its columns are unpivoted, and all statistics are derived from the value counts.
    """
    columns = [
        (table, name, dtype)
        for table, df in tables.items()
        for name, dtype in df.dtypes
    ]
    dtypes = list(dict.fromkeys(["string", *(dtype for _, _, dtype in columns)]))
    value_columns = [f"value_{index}" for index in range(len(dtypes))]

    def build_value_struct(index: int, name: str, column_dtype: str) -> Column:
        """Build a struct with one field per data type, so that no value needs a cast."""
        values = (
            col(name) if dtype == column_dtype else lit(None).cast(dtype)
            for dtype in dtypes
        )
        return struct(
            lit(index).alias("number"),
            *alias_columns(**dict(zip(value_columns, values))),
        )

    def unpivot_table(table: str) -> DataFrame:
        structs = [
            build_value_struct(index, name, dtype)
            for index, (table_name, name, dtype) in enumerate(columns)
            if table_name == table
        ]
        return tables[table].select(inline(array(*structs)))

    string_value = col(value_columns[0])
    count = col("count")
    is_null = expr(" AND ".join(f"{column} IS NULL" for column in value_columns))
    value_counts_df = (
        union_by_name(map(unpivot_table, tables))
        .groupBy("number", *value_columns)
        .count()
    )
    stats_df = value_counts_df.groupBy("number").agg(
        F.sum(count).alias("row_count"),
        F.sum(when(is_null, count)).alias("null_count"),
        count_if(~is_null).alias("distinct_count"),
        F.sum(when(trim(string_value) == "", count)).alias("blank_count"),
        F.max(length(string_value)).alias("max_length"),
    )
    metadata_df = create_literal_df(
        value_counts_df.sparkSession,
        {
            "number": "int",
            "table_name": "string",
            "column_name": "string",
            "kind": "string",
        },
        [(index, *column) for index, column in enumerate(columns)],
    )
    return metadata_df.join(stats_df, "number", "left").select(
        "table_name",
        "column_name",
        *(
            coalesce_zero(name).alias(name)
            for name in ("row_count", "null_count", "distinct_count")
        ),
        when(col("kind") == "string", coalesce_zero("blank_count")).alias(
            "blank_count"
        ),
        "max_length",
    )


def profile_load_history(tables: Frames) -> DataFrame:
    """Compute the row count, days since the previous load and ingestion lag per table and load date.

    Ingestion lag is available only for tables that have both update and delete timestamps from their source.
    """
    keys = ["table_name", "load_date"]
    lags_df = union_with_label(
        "table_name", {name: _compute_load_lags(df) for name, df in tables.items()}
    )
    loads_df = lags_df.groupBy(*keys).agg(
        *alias_columns(row_count=F.count("*"), max_lag_micros=F.max("lag"))
    )
    previous_load_date = F.lag("load_date").over(
        Window.partitionBy("table_name").orderBy("load_date")
    )
    return loads_df.join(lower_median(lags_df, keys, "lag"), keys, "left").select(
        *keys,
        "row_count",
        datediff("load_date", previous_load_date).alias("days_since_previous"),
        col("lag").alias("median_lag_micros"),
        "max_lag_micros",
    )


def _compute_load_lags(df: DataFrame) -> DataFrame:
    has_change_timestamps = set(CHANGE_TIMESTAMP_COLUMNS) <= set(df.columns)
    lag = (
        micros_between(greatest(*CHANGE_TIMESTAMP_COLUMNS), "extracted_at")
        if has_change_timestamps
        else lit(None).cast("bigint")
    )
    return df.filter(col("extracted_at").isNotNull()).select(
        *alias_columns(load_date=to_date("extracted_at"), lag=lag)
    )
