"""Transaction volumes and exchange rates over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    greatest,
    grouping,
    least,
    map_from_entries,
    max_by,
    min_by,
    sequence,
    struct,
    to_date,
    try_element_at,
)

from nestegg.functions.money import (
    AMOUNT_TOTAL_TYPE,
    FOREIGN_CURRENCIES,
    VALUE_TOTAL_TYPE,
    currency,
    is_not_deleted,
    naira_value,
    value_for_side,
    coalesce_zero,
    sum_or_zero,
)
from nestegg.functions.text import state_code
from nestegg.functions.times import build_calendar, in_calendar, truncate_to_month
from nestegg.models.staging import get_plan_owners
from nestegg.operators.frames import alias_columns, all_not_null
from nestegg.operators.joins import lookup_join


def filter_to_calendar_days(transactions: DataFrame) -> DataFrame:
    """Return non-deleted transactions within the calendar's date range, adding a ``date_day`` column."""
    with_date = transactions.withColumn("date_day", to_date("txn_timestamp"))
    return with_date.filter(is_not_deleted() & in_calendar(col("date_day")))


def count_daily_transactions(transactions: DataFrame) -> DataFrame:
    """Count ``transactions`` per day from the first to the last transaction date, filling gaps with zero."""
    counts = filter_to_calendar_days(transactions).groupBy("date_day").count()
    # The map is bounded: at most one entry per calendar day.
    counts_by_day = map_from_entries(collect_list(struct("date_day", "count")))
    series = counts.agg(
        *alias_columns(
            days=sequence(F.min("date_day"), F.max("date_day")), by_day=counts_by_day
        )
    )
    date_spine = series.select(explode("days").alias("date_day"), "by_day")
    return date_spine.select(
        "date_day",
        coalesce_zero(try_element_at("by_day", col("date_day"))).alias("transactions"),
    )


def compute_daily_volume(transactions: DataFrame) -> DataFrame:
    """Compute transaction counts, distinct plans, and naira inflows and outflows for each calendar day."""
    daily_totals = (
        filter_to_calendar_days(transactions)
        .groupBy("date_day")
        .agg(
            count("*").alias("transactions"),
            count_distinct("plan_id").alias("plans"),
            F.sum(value_for_side("buy", naira_value())).alias("buy_value"),
            F.sum(value_for_side("sell", naira_value())).alias("sell_value"),
        )
    )
    zero_filled = (
        build_calendar(transactions.sparkSession)
        .join(daily_totals, "date_day", "left")
        .select(
            "date_day",
            *(coalesce_zero(name).alias(name) for name in ("transactions", "plans")),
            *(
                coalesce_zero(name, VALUE_TOTAL_TYPE).alias(name)
                for name in ("buy_value", "sell_value")
            ),
        )
    )
    net_value = (col("buy_value") - col("sell_value")).cast(VALUE_TOTAL_TYPE)
    # An unpartitioned window is safe here because the calendar has a fixed size.
    return zero_filled.withColumns(
        {
            "net_value": net_value,
            "cumulative_net_value": F.sum(net_value).over(Window.orderBy("date_day")),
        }
    )


def build_volume_cube(
    transactions: DataFrame, plans: DataFrame, users: DataFrame
) -> DataFrame:
    """Aggregate transactions, exact distinct users and gross value by month, state and plan type, with all subtotals.

    Each user belongs to one state, so distinct user counts are additive across states. Only the month and plan
    type subtotals need user-level aggregation; cross-state totals are summed from the small per-state result.
    """
    by_plan = (
        transactions.filter(is_not_deleted())
        .groupBy("plan_id", truncate_to_month("txn_timestamp").alias("month"))
        .agg(*alias_columns(transactions=count("*"), gross_value=F.sum(naira_value())))
    )
    user_states = users.select(
        "uid", *alias_columns(user_id=col("uid"), state_code=state_code())
    )
    enriched_plans = lookup_join(
        get_plan_owners(plans, "product_type"), user_states, "user_id"
    )
    agg_exprs = alias_columns(
        transactions=F.sum("transactions"), gross_value=sum_or_zero("gross_value")
    )
    user_cols = ["uid", "state_code"]
    month_col = "month"
    type_col = "product_type"
    by_user = (
        by_plan.join(enriched_plans, "plan_id", "left")
        .groupingSets(
            [
                [*user_cols, month_col, type_col],
                [*user_cols, month_col],
                [*user_cols, type_col],
                user_cols,
            ],
            *user_cols,
            month_col,
            type_col,
        )
        .agg(
            *alias_columns(
                all_months=grouping(month_col) == 1, all_types=grouping(type_col) == 1
            ),
            *agg_exprs,
        )
    )
    group_cols = ["all_months", "all_types", month_col, type_col]
    by_state = by_user.groupBy(*group_cols, "state_code").agg(
        count("uid").alias("users"), *agg_exprs
    )
    cube = by_state.groupingSets(
        [[*group_cols, "state_code"], group_cols], *group_cols, "state_code"
    ).agg(
        *alias_columns(all_states=grouping("state_code") == 1, users=F.sum("users")),
        *agg_exprs,
    )
    dimensions = [
        "all_months",
        "all_states",
        "all_types",
        "month",
        "state_code",
        col(type_col).alias("plan_type"),
    ]
    return cube.select(*dimensions, "transactions", "users", "gross_value")


def compute_daily_rates(transactions: DataFrame) -> DataFrame:
    """Compute daily open, high, low, close (OHLC) and amount-weighted rates for each foreign currency."""
    is_trade = (
        (col("amount") > 0) & (col("rate") > 0) & currency().isin(*FOREIGN_CURRENCIES)
    )
    booking_order = struct("txn_timestamp", "txn_id")
    return (
        transactions.filter(is_not_deleted() & all_not_null("txn_timestamp") & is_trade)
        .groupBy(
            *alias_columns(
                currency=currency(), transaction_date=to_date("txn_timestamp")
            )
        )
        .agg(
            min_by("rate", booking_order).alias("open_rate"),
            F.max("rate").alias("high_rate"),
            F.min("rate").alias("low_rate"),
            max_by("rate", booking_order).alias("close_rate"),
            count("*").alias("transactions"),
            sum_or_zero("amount", AMOUNT_TOTAL_TYPE).alias("amount_total"),
            (
                F.sum(naira_value()).cast("double") / F.sum("amount").cast("double")
            ).alias("weighted_rate"),
        )
        # Clamp to the day's range, since floating-point error can push the result slightly outside it.
        .withColumn(
            "weighted_rate", least(greatest("weighted_rate", "low_rate"), "high_rate")
        )
    )
