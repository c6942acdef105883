"""Predict which recently active savers will make no transactions in the next 30 days."""

from __future__ import annotations

import logging
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    explode,
    least,
    lit,
    log1p,
    pmod,
    sequence,
    to_date,
    when,
)

from nestegg.functions.money import is_not_deleted, coalesce_zero, period_days, side
from nestegg.functions.times import day
from nestegg.learning.classifier import fit_classifier, with_probability
from nestegg.models.staging import get_plan_owners
from nestegg.operators.frames import alias_columns, all_not_null
from nestegg.session import materialize

log = logging.getLogger(__name__)

RECENT_DAYS = 90
HORIZON_DAYS = 30


def saver_examples(
    transactions: DataFrame, plans: DataFrame, last_cutoff: date
) -> DataFrame:
    """Build point-in-time features and a ``lapsed`` label for users active in the 90 days before each ``cutoff``.

    Cutoffs are 30 days apart, going back from ``last_cutoff`` through the full history.
    """
    timestamp = col("txn_timestamp")
    age = col("age")
    # Each transaction is in the label window of the preceding cutoff and the lookback windows of the next few.
    age_at_previous_cutoff = -pmod(
        datediff(to_date(timestamp), day(last_cutoff)), lit(HORIZON_DAYS)
    )
    by_plan = (
        transactions.filter(
            is_not_deleted() & (timestamp < day(last_cutoff + timedelta(HORIZON_DAYS)))
        )
        .withColumn(
            "age",
            explode(
                sequence(age_at_previous_cutoff, lit(RECENT_DAYS), lit(HORIZON_DAYS))
            ),
        )
        .withColumn("cutoff", date_add(to_date(timestamp), age))
        .filter(col("cutoff") <= day(last_cutoff))
        .groupBy("plan_id", "cutoff")
        .agg(
            F.min(when(age > 0, age)).alias("days_since_last"),
            count_if(age > 0).alias("recent"),
            count_if(age.between(1, HORIZON_DAYS)).alias("last_month"),
            count_if(age.between(1, HORIZON_DAYS) & (side() == "sell")).alias(
                "withdrawals"
            ),
            count_if(age <= 0).alias("later"),
        )
    )
    plan_owners = get_plan_owners(plans, "frequency", "start_date", "end_date").filter(
        all_not_null("user_id")
    )
    by_user = (
        by_plan.join(plan_owners, "plan_id")
        .groupBy("user_id", "cutoff")
        .agg(
            *alias_columns(
                days_since_last=F.min("days_since_last"),
                lapsed=F.sum("later") == 0,
                **_features(),
            )
        )
    )
    return by_user.filter(all_not_null("days_since_last"))


def score_savers(
    transactions: DataFrame, plans: DataFrame, cutoff: date, model_path: str
) -> DataFrame:
    """Score savers as of ``cutoff`` and save the model to a new directory.

    The model is trained on all earlier cutoffs. Their 30-day label windows have closed, so no future data leaks in.
    """
    examples = materialize(
        saver_examples(transactions, plans, cutoff), "saver-examples"
    )
    model = fit_classifier(
        examples.filter(col("cutoff") < day(cutoff)), "lapsed", list(_features())
    )
    model.save(model_path)
    log.info("saved the lapse model to %s", model_path)
    scored_df = with_probability(
        model, examples.filter(col("cutoff") == day(cutoff)), "lapse_probability"
    )
    return scored_df.select("user_id", "days_since_last", "lapsed", "lapse_probability")


def _features() -> dict[str, Column]:
    """Return per-user feature aggregates. Terms count only for plans started and recently used before the cutoff."""
    is_known_at_cutoff = (col("start_date") < col("cutoff")) & (col("recent") > 0)
    days_left = least(datediff("end_date", "cutoff") + 1, lit(HORIZON_DAYS + 1))
    is_running = is_known_at_cutoff & (days_left > 0)
    period = coalesce(period_days(), lit(HORIZON_DAYS))
    is_on_schedule = is_running & (col("days_since_last") <= 2 * period + 3)

    def log_sum(value: Column) -> Column:
        return log1p(coalesce_zero(F.sum(value), "double"))

    def any_plan(condition: Column) -> Column:
        return (count_if(condition) > 0).cast("double")

    return {
        "log_idle_days": log1p(F.min("days_since_last")),
        "log_recent": log_sum(col("recent")),
        "log_last_month": log_sum(col("last_month")),
        "log_withdrawals": log_sum(col("withdrawals")),
        "log_recent_on_running": log_sum(when(is_running, col("recent"))),
        "log_payments_due": log_sum(when(is_on_schedule, days_left / period)),
        "has_running_plan": any_plan(is_running),
        "has_kept_plan": any_plan(is_on_schedule),
        "has_maturing_plan": any_plan(is_on_schedule & (days_left <= HORIZON_DAYS)),
    }
