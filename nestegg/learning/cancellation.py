"""Predict plan cancellation from a plan's terms and its first 30 days of activity."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    datediff,
    floor,
    greatest,
    least,
    lit,
    log1p,
    lower,
    md5,
    substring,
    to_date,
    trim,
    when,
)

from nestegg.functions.money import (
    is_deposit,
    is_not_deleted,
    coalesce_zero,
    period_days,
    side,
)
from nestegg.learning.classifier import (
    ClassifierMetrics,
    fit_classifier,
    evaluate_classifier,
    with_probability,
)
from nestegg.operators.frames import alias_columns, all_not_null
from nestegg.operators.joins import lookup_join
from nestegg.session import materialize

log = logging.getLogger(__name__)

OBSERVATION_DAYS = 30
# Hold out 25% of finished plans for testing, based on the first hex digit of the plan ID's MD5 hash.
TEST_SPLIT_DIGITS = ("0", "1", "2", "3")


def plan_examples(plans: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return the label, ``role`` (train, test or open) and features for each plan with a start date.

    Features exclude the plan's status and update timestamps to avoid target leakage.
    """
    started_plans = plans.filter(all_not_null("start_date"))
    active_txns = transactions.filter(is_not_deleted()).select(
        "plan_id", "txn_timestamp", "side", "amount"
    )
    days_since_start = datediff(to_date("txn_timestamp"), "start_date")
    early_activity = (
        lookup_join(
            active_txns, started_plans.select("plan_id", "start_date"), "plan_id"
        )
        .filter(days_since_start.between(0, OBSERVATION_DAYS - 1))
        .groupBy("plan_id")
        .agg(
            *alias_columns(
                deposits=count_if(is_deposit()), withdrawals=count_if(side() == "sell")
            ),
            F.max(when(is_deposit(), days_since_start)).alias("last_deposit_age"),
        )
    )
    status = lower("status")
    cancelled = when(status.isin("cancelled", "completed"), status == "cancelled")
    is_held_out = substring(md5("plan_id"), 1, 1).isin(*TEST_SPLIT_DIGITS)
    role = when(cancelled.isNull(), "open").when(is_held_out, "test").otherwise("train")
    output_columns = alias_columns(
        role=role, cancelled=cancelled, **_numeric_features(), **_categorical_features()
    )
    return started_plans.join(early_activity, "plan_id", "left").select(
        "plan_id", *output_columns
    )


def score_plans(
    plans: DataFrame, transactions: DataFrame, model_path: str
) -> tuple[DataFrame, ClassifierMetrics]:
    """Fit on the training split, save the model to a new directory, and return plan scores and test metrics."""
    examples = materialize(plan_examples(plans, transactions), "plan-examples")
    train_df = examples.filter(col("role") == "train")
    model = fit_classifier(
        train_df, "cancelled", list(_numeric_features()), list(_categorical_features())
    )
    model.save(model_path)
    scored_df = with_probability(model, examples, "cancel_probability")
    metrics = evaluate_classifier(
        scored_df.filter(col("role") == "test"), "cancelled", "cancel_probability"
    )
    log.info(
        "saved the cancellation model to %s; on the test plans: %s", model_path, metrics
    )
    return (
        scored_df.select("plan_id", "role", "cancelled", "cancel_probability"),
        metrics,
    )


def _categorical_features() -> dict[str, Column]:
    return {
        "product": lower(trim("product_type")),
        "schedule": lower(trim("frequency")),
    }


def _numeric_features() -> dict[str, Column]:
    period = coalesce(period_days(), lit(OBSERVATION_DAYS))
    payments_due = ceil(OBSERVATION_DAYS / period)
    payments_made = least(coalesce_zero("deposits"), payments_due)
    idle_periods = (
        OBSERVATION_DAYS - 1 - coalesce("last_deposit_age", lit(-1))
    ) / period
    return {
        "log_term": log1p(greatest(datediff("end_date", "start_date"), lit(0))),
        "has_no_end": col("end_date").isNull().cast("double"),
        "log_target": log1p(greatest("amount", lit(0))),
        # Apply Laplace smoothing towards 0.5: one monthly payment is weaker evidence than thirty daily ones.
        "kept_share": (payments_made + 1) / (payments_due + 2),
        "log_idle_periods": log1p(floor(idle_periods)),
        "log_withdrawals": log1p(coalesce_zero("withdrawals")),
    }
