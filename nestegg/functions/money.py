"""Business rules for transaction rows. Codes are compared case-insensitively but are never trimmed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    lit,
    lower,
    try_element_at,
    upper,
    when,
)

# Codes used by the savings service.
SIDES = ("buy", "sell")
FOREIGN_CURRENCIES = ("USD", "GBP", "EUR")
CURRENCIES = ("NGN", *FOREIGN_CURRENCIES)
PLAN_STATUSES = ("active", "paused", "completed", "cancelled")
PERIOD_DAYS = {"daily": 1, "weekly": 7, "monthly": 30}

AMOUNT_TOTAL_TYPE = "decimal(38,2)"
VALUE_TOTAL_TYPE = "decimal(38,4)"


def is_not_deleted() -> Column:
    """Return whether the row is not soft-deleted. Applies to both transactions and plans."""
    return col("deleted_at").isNull()


def side() -> Column:
    return lower("side")


def currency() -> Column:
    return upper("currency")


def has_invalid_side() -> Column:
    """Return whether ``side`` is non-null and not one of ``SIDES``."""
    return coalesce(~side().isin(*SIDES), lit(False))


def is_deposit() -> Column:
    return (side() == "buy") & (col("amount") > 0)


def value_for_side(side_name: str, value: Column) -> Column:
    """Return ``value`` if the transaction's side is ``side_name``, otherwise null."""
    return when(side() == side_name, value)


def naira_value() -> Column:
    return col("amount") * col("rate")


def signed_value() -> Column:
    """Return the naira value: positive for a buy, negative for a sell, 0 for other sides or a null amount or rate."""
    value = when(side() == "buy", naira_value()).when(side() == "sell", -naira_value())
    return coalesce(value, lit(0))


def period_days() -> Column:
    """Return the days between a plan's scheduled contributions, or null for an unknown frequency."""
    days_by_frequency = create_map(
        *(lit(item) for pair in PERIOD_DAYS.items() for item in pair)
    )
    return try_element_at(days_by_frequency, lower("frequency"))


def coalesce_zero(column: Column | str, data_type: str = "bigint") -> Column:
    return coalesce(column, lit(0)).cast(data_type)


def sum_or_zero(column: Column | str, data_type: str = VALUE_TOTAL_TYPE) -> Column:
    """Return the exact sum of the non-null values, or 0 if there are none."""
    return coalesce_zero(F.sum(column), data_type)
