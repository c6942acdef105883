"""Monthly user account statements."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lead,
    sequence,
    when,
)

from nestegg.functions.money import (
    AMOUNT_TOTAL_TYPE,
    CURRENCIES,
    SIDES,
    currency,
    is_not_deleted,
    value_for_side,
    side,
    sum_or_zero,
)
from nestegg.functions.times import day, truncate_to_month
from nestegg.models.staging import get_plan_owners
from nestegg.operators.frames import alias_columns, all_not_null
from nestegg.tables import Table

STATEMENTS = Table(
    "user_monthly_statements",
    {
        "user_id": "string",
        "currency": "string",
        "month": "date",
        **dict.fromkeys(
            ["opening_balance", "bought", "sold", "closing_balance"], AMOUNT_TOTAL_TYPE
        ),
    },
    key=("user_id", "currency", "month"),
    partitions={"month": "month"},
)


def build_monthly_statements(
    transactions: DataFrame, plans: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Compute balances and movements per user and currency for each month in the period, from first activity onwards.

    Amounts are in the transaction currency. Activity before the period is rolled into the opening balance.
    """
    start_month = day(first_month.replace(day=1))
    end_month = day(last_month.replace(day=1))
    is_valid = (
        is_not_deleted()
        & all_not_null("amount")
        & side().isin(*SIDES)
        & currency().isin(*CURRENCIES)
    )
    active_month = greatest(
        truncate_to_month("txn_timestamp"), add_months(start_month, -1)
    )
    by_plan = (
        transactions.filter(
            is_valid & (col("txn_timestamp") < add_months(end_month, 1))
        )
        .groupBy(
            "plan_id", *alias_columns(currency=currency(), active_month=active_month)
        )
        .agg(
            *alias_columns(
                bought=F.sum(value_for_side("buy", col("amount"))),
                sold=F.sum(value_for_side("sell", col("amount"))),
            )
        )
    )
    movements = (
        by_plan.join(get_plan_owners(plans).filter(all_not_null("user_id")), "plan_id")
        .groupBy("user_id", "currency", "active_month")
        .agg(
            *(
                sum_or_zero(name, AMOUNT_TOTAL_TYPE).alias(name)
                for name in ("bought", "sold")
            )
        )
    )
    window = Window.partitionBy("user_id", "currency").orderBy("active_month")
    balances = movements.withColumns(
        {
            "closing_balance": F.sum(col("bought") - col("sold")).over(window),
            "holds_through": coalesce(
                add_months(lead("active_month").over(window), -1), end_month
            ),
        }
    )

    def zero_if_inactive(col_name: str) -> Column:
        return when(col("month") == col("active_month"), col(col_name)).otherwise(0)

    forward_fill_months = sequence(
        "active_month", "holds_through", expr("interval 1 month")
    )
    monthly_balances = balances.withColumn("month", explode(forward_fill_months))
    bought = zero_if_inactive("bought")
    sold = zero_if_inactive("sold")
    statement_cols = {
        "bought": bought,
        "sold": sold,
        "opening_balance": col("closing_balance") - bought + sold,
    }
    return STATEMENTS.conform(
        monthly_balances.filter(col("month") >= start_month).withColumns(statement_cols)
    )
