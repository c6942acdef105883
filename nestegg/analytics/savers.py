"""User engagement, activity, retention and conversion metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    lead,
    least,
    lit,
    lower,
    map_from_entries,
    row_number,
    sequence,
    struct,
    to_date,
    try_element_at,
    when,
)

from nestegg.analytics.volumes import filter_to_calendar_days
from nestegg.functions.money import (
    VALUE_TOTAL_TYPE,
    is_deposit,
    is_not_deleted,
    naira_value,
    value_for_side,
    coalesce_zero,
    signed_value,
    sum_or_zero,
)
from nestegg.functions.text import state_code
from nestegg.functions.times import day, truncate_to_month, calendar_months_between
from nestegg.models.staging import filter_owned_rows, get_plan_owners
from nestegg.operators.frames import alias_columns, all_not_null
from nestegg.operators.intervals import aggregate_intervals_by_day

ACTIVITY_WINDOW_DAYS = (1, 7, 30)


def compute_user_engagement(
    users: DataFrame, plans: DataFrame, transactions: DataFrame, as_of_date: date
) -> DataFrame:
    """Compute plan counts, activity and transaction values for each user, including inactive users."""
    plan_counts = (
        get_plan_owners(plans.filter(is_not_deleted()), "status")
        .groupBy("user_id")
        .agg(
            *alias_columns(
                plans=count("*"), active_plans=count_if(col("status") == "active")
            )
        )
    )
    valid_txns = transactions.filter(is_not_deleted()).select(
        "plan_id", "txn_timestamp", "side", "amount", "rate"
    )
    activity = (
        filter_owned_rows(valid_txns, plans)
        .groupBy("user_id")
        .agg(
            count("*").alias("transactions"),
            count_distinct(to_date("txn_timestamp")).alias("active_days"),
            F.min("txn_timestamp").alias("first_txn_at"),
            F.max("txn_timestamp").alias("last_txn_at"),
            F.sum(value_for_side("buy", naira_value())).alias("buy_value"),
            F.sum(value_for_side("sell", naira_value())).alias("sell_value"),
        )
    )
    all_users = users.select(col("uid").alias("user_id"))
    return (
        all_users.join(plan_counts, "user_id", "left")
        .join(activity, "user_id", "left")
        .select(
            "user_id",
            *(
                coalesce_zero(name).alias(name)
                for name in ("plans", "active_plans", "transactions", "active_days")
            ),
            "first_txn_at",
            "last_txn_at",
            *(
                coalesce_zero(name, VALUE_TOTAL_TYPE).alias(name)
                for name in ("buy_value", "sell_value")
            ),
            datediff(day(as_of_date), to_date("last_txn_at")).alias("days_inactive"),
        )
    )


def count_active_users(transactions: DataFrame, plans: DataFrame) -> DataFrame:
    """Compute exact active user counts over the trailing 1-, 7- and 30-day windows ending on each day.

    Each active day starts an interval that ends when the window expires or just before the user's next
    active day. A user's intervals never overlap, so the interval count equals the distinct user count.
    """
    valid_txns = transactions.filter(
        is_not_deleted() & all_not_null("txn_timestamp")
    ).select("plan_id", "txn_timestamp")
    active_days = (
        filter_owned_rows(valid_txns, plans)
        .select("user_id", to_date("txn_timestamp").alias("first_day"))
        .distinct()
    )
    next_active_day = lead("first_day").over(
        Window.partitionBy("user_id").orderBy("first_day")
    )
    intervals = (
        active_days.withColumn("next_day", next_active_day)
        .withColumn("length", explode(lit(list(ACTIVITY_WINDOW_DAYS))))
        .withColumn(
            "last_day", date_sub(least(date_add("first_day", "length"), "next_day"), 1)
        )
    )
    counts = (
        sum_or_zero(when(col("length") == days, col("open")), "bigint").alias(
            f"active_{days}d"
        )
        for days in ACTIVITY_WINDOW_DAYS
    )
    by_day = (
        aggregate_intervals_by_day(intervals, ["length"])
        .groupBy("date_day")
        .agg(*counts)
    )
    return by_day.withColumn("stickiness", col("active_1d") / col("active_30d"))


def compute_cohort_retention(transactions: DataFrame, plans: DataFrame) -> DataFrame:
    """Compute monthly user retention rates, with cohorts defined by month of first transaction."""
    plan_months = (
        filter_to_calendar_days(transactions)
        .select("plan_id", truncate_to_month("date_day").alias("month"))
        .distinct()
    )
    user_months = (
        plan_months.join(get_plan_owners(plans), "plan_id")
        .filter(all_not_null("user_id"))
        .drop("plan_id")
        .distinct()
    )
    with_cohort = user_months.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("user_id"))
    )
    counts = with_cohort.groupBy("cohort_month", "month").count()
    # The data is small from here: at most one row per calendar month, each with at most one map entry per month.
    counts_by_offset = map_from_entries(
        collect_list(struct(calendar_months_between("cohort_month", "month"), "count"))
    )
    cohorts = counts.groupBy("cohort_month").agg(
        *alias_columns(by_month=counts_by_offset, last_month=F.max("month"))
    )
    latest_month = F.max("last_month").over(Window.partitionBy())
    with_cohort_age = cohorts.withColumn(
        "months", calendar_months_between("cohort_month", latest_month)
    )
    grid = with_cohort_age.withColumn(
        "months_since", explode(sequence(lit(0), "months"))
    )
    cohort_size = col("by_month")[0]
    active_users = coalesce_zero(try_element_at("by_month", col("months_since")))
    metrics = alias_columns(
        cohort_size=cohort_size,
        active_users=active_users,
        retention=active_users / cohort_size,
    )
    return grid.select("cohort_month", "months_since", *metrics)


def compute_conversion_funnel(
    users: DataFrame, plans: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Count users who opened a plan, funded a plan and completed a funded plan, by month of first load."""
    funded_plans = (
        transactions.filter(is_not_deleted() & is_deposit())
        .groupBy("plan_id")
        .agg(lit(True).alias("is_funded"))
    )
    funnel_step = (
        when(col("is_funded").isNull(), 1)
        .when(lower("status") == "completed", 3)
        .otherwise(2)
    )
    user_plans = get_plan_owners(plans, "status").join(funded_plans, "plan_id", "left")
    max_step_by_user = user_plans.groupBy("user_id").agg(
        F.max(funnel_step).alias("step")
    )
    user_cohorts = users.select(
        *alias_columns(
            user_id=col("uid"), first_seen_month=truncate_to_month("extracted_at")
        )
    )
    steps = enumerate(["with_plan", "with_funded_plan", "with_completed_plan"], start=1)
    return (
        user_cohorts.join(max_step_by_user, "user_id", "left")
        .groupBy("first_seen_month")
        .agg(
            count("*").alias("users"),
            *(count_if(col("step") >= step).alias(name) for step, name in steps),
        )
    )


def get_top_savers(
    transactions: DataFrame, plans: DataFrame, users: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` users by net savings in each state. Each task shuffles only its local top N for ranking."""
    agg_exprs = alias_columns(transactions=count("*"), net_value=F.sum(signed_value()))
    by_plan = transactions.filter(is_not_deleted()).groupBy("plan_id").agg(*agg_exprs)
    by_user = (
        by_plan.join(get_plan_owners(plans), "plan_id")
        .groupBy("user_id")
        .agg(
            *alias_columns(
                transactions=F.sum("transactions"), net_value=sum_or_zero("net_value")
            )
        )
    )
    user_states = users.select(
        *alias_columns(user_id=col("uid"), state_code=state_code())
    )
    rank = row_number().over(
        Window.partitionBy("state_code").orderBy(desc("net_value"), "user_id")
    )
    ranked = by_user.join(user_states, "user_id").select(
        "state_code", rank.alias("position"), *by_user.columns
    )
    return ranked.filter(col("position") <= top_n)
