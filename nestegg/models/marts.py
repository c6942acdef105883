"""Star schema: the user and date dimensions and the transaction fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_format,
    dayofmonth,
    lit,
    month,
    rpad,
    to_date,
    year,
)

from nestegg.functions.money import currency, is_not_deleted, side
from nestegg.functions.text import user_key
from nestegg.functions.times import OPEN_END, build_calendar, day
from nestegg.models.staging import get_plan_owners, stage_users
from nestegg.operators.frames import alias_columns
from nestegg.operators.joins import lookup_join
from nestegg.tables import Table

DIM_USERS = Table(
    "dim_users",
    {
        "user_key": "string",
        "user_id": "string",
        "first_name": "string",
        "last_name": "string",
        "occupation": "string",
        "state_code": "string",
        "effective_start_date": "timestamp",
        "effective_end_date": "date",
        "is_current": "boolean",
    },
    key=("user_id",),
)
DIM_DATE = Table(
    "dim_date",
    {
        "date_day": "date",
        "year": "int",
        "month": "int",
        "day": "int",
        "day_name": "string",
        "month_name": "string",
    },
    key=("date_day",),
)
FACT = Table(
    "fact_savings_transactions",
    {
        "txn_id": "string",
        "user_key": "string",
        "plan_id": "string",
        "amount": "decimal(15,2)",
        "currency": "string",
        "side": "string",
        "rate": "decimal(10,2)",
        "txn_timestamp": "timestamp",
        "transaction_date": "date",
    },
    key=("txn_id",),
    partitions={"transaction_month": "trunc(transaction_date, 'month')"},
    bucketed=True,
)


def build_user_dimension(staged_users: DataFrame) -> DataFrame:
    """Build one current row per user, with a surrogate key that changes whenever the user's record does.

    The raw table has no history, so each row is effective from its own timestamp and no window is needed.
    See ``nestegg.history.users`` for the dimension that includes historical versions.
    """
    scd_columns = {
        "user_key": user_key("user_id", "record_timestamp"),
        "effective_start_date": col("record_timestamp"),
        "effective_end_date": day(OPEN_END),
        "is_current": lit(True),
    }
    return staged_users.withColumns(scd_columns).select(*DIM_USERS.columns)


def build_date_dimension(spark: SparkSession) -> DataFrame:
    """Build the date dimension. Day names are padded to nine characters, as existing reports expect."""
    return build_calendar(spark).withColumns(
        {
            "year": year("date_day"),
            "month": month("date_day"),
            "day": dayofmonth("date_day"),
            "day_name": rpad(date_format("date_day", "EEEE"), 9, " "),
            "month_name": date_format("date_day", "MMM"),
        }
    )


def get_user_keys_by_user(users: DataFrame) -> DataFrame:
    """Return the current ``user_key`` for each ``user_id`` in the user dimension."""
    return users.filter("is_current").select("user_id", "user_key")


def get_user_keys_by_plan(plans: DataFrame, raw_users: DataFrame) -> DataFrame:
    """Return the ``user_key`` of each plan's owner, so transactions can look it up in one join instead of two."""
    user_keys = get_user_keys_by_user(build_user_dimension(stage_users(raw_users)))
    return lookup_join(get_plan_owners(plans), user_keys, "user_id").select(
        "plan_id", "user_key"
    )


def build_transaction_fact(transactions: DataFrame, user_keys: DataFrame) -> DataFrame:
    """Build fact rows from non-deleted transactions, adding the date and the user key (null if unmatched).

    ``user_keys`` comes from ``get_user_keys_by_user`` (staged transactions only) or ``get_user_keys_by_plan``.
    """
    join_key, _ = user_keys.columns
    active_df = transactions.filter(is_not_deleted()).drop(
        *set(transactions.columns) - {join_key, *FACT.columns}
    )
    derived_columns = {
        "currency": currency(),
        "side": side(),
        "transaction_date": to_date("txn_timestamp"),
    }
    return (
        lookup_join(active_df, user_keys, join_key)
        .withColumns(derived_columns)
        .select(*FACT.columns)
    )


def aggregate_activity_by_date(dates: DataFrame, fact: DataFrame) -> DataFrame:
    """Add daily transaction and distinct user counts to the date dimension, for slicing by weekday, month or year."""
    aggregations = alias_columns(
        transactions=count("*"), users=count_distinct("user_key")
    )
    daily_counts = fact.groupBy(col("transaction_date").alias("date_day")).agg(
        *aggregations
    )
    return dates.join(daily_counts, "date_day", "left").fillna(
        0, ["transactions", "users"]
    )
