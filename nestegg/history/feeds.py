"""Plan and transaction history built from the change feeds."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lower,
    struct,
    to_date,
    trim,
    when,
)

from nestegg.functions.money import is_not_deleted, signed_value, sum_or_zero
from nestegg.functions.times import to_micros, micros_between
from nestegg.models.staging import PLAN_RENAMES
from nestegg.operators.frames import alias_columns, all_not_null
from nestegg.operators.windows import SlicedWindow, lead_struct, position, lag_struct
from nestegg.session import materialize_if_large
from nestegg.tables import Table

_TRACKED_COLUMNS = {
    "user_id": "string",
    "plan_type": "string",
    "target_amount": "decimal(15,2)",
    "frequency": "string",
    "start_date": "date",
    "end_date": "date",
    "status": "string",
    "is_deleted": "boolean",
}
PLAN_VERSIONS = Table(
    "dim_plans_history",
    {
        "plan_id": "string",
        "version": "int",
        **_TRACKED_COLUMNS,
        "valid_from": "timestamp",
        "valid_to": "timestamp",
        "is_current": "boolean",
    },
    key=("plan_id", "version"),
)


def build_plan_versions(changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 plan history, starting a new version whenever a tracked column changes."""
    renamed = changes.withColumnsRenamed(PLAN_RENAMES).withColumn(
        "is_deleted", ~is_not_deleted()
    )
    plan_window = SlicedWindow(changes, ["plan_id"], ["change_id"])
    version_starts = _filter_state_changes(
        plan_window, renamed, struct(*_TRACKED_COLUMNS)
    )
    return plan_window.scan(
        version_starts, version=position(), after=lead_struct("captured_at")
    ).select(
        "plan_id",
        col("version").cast("int"),
        "state.*",
        col("captured_at").alias("valid_from"),
        col("after.captured_at").alias("valid_to"),
        col("after").isNull().alias("is_current"),
    )


def compute_status_transitions(changes: DataFrame) -> DataFrame:
    """Compute the frequency of each plan status transition and the mean days spent in the previous status."""
    status = lower(trim("status"))
    plan_window = SlicedWindow(changes, ["plan_id"], ["change_id"])
    status_changes = _filter_state_changes(
        plan_window, changes.filter(status != ""), status
    )
    transitions = plan_window.scan(
        status_changes, before=lag_struct("state", "captured_at")
    ).filter(all_not_null("before"))
    duration_micros = micros_between("before.captured_at", "captured_at").cast(
        "decimal(20,0)"
    )
    stats = transitions.groupBy(
        *alias_columns(from_status=col("before.state"), to_status=col("state"))
    ).agg(
        count("*").alias("transitions"),
        count_distinct("plan_id").alias("plans"),
        (
            F.sum(duration_micros).cast("double")
            / count("*")
            / to_micros(timedelta(days=1))
        ).alias("mean_days"),
    )
    stats = materialize_if_large(stats, "transitions")
    status_totals = stats.groupBy("from_status").agg(
        F.sum("transitions").alias("departures")
    )
    shares = stats.join(status_totals, "from_status").withColumn(
        "share", col("transitions") / col("departures")
    )
    return shares.drop("departures")


def summarize_restatements(changes: DataFrame) -> DataFrame:
    """Count changes to previously seen transactions and sum their net naira impact, by day and change type."""
    tracked_fields = struct(
        "plan_id", "amount", "currency", "side", "rate", "txn_timestamp"
    )
    state_cols = alias_columns(
        terms=tracked_fields,
        live=is_not_deleted(),
        value=when(is_not_deleted(), signed_value()).otherwise(0),
    )
    versions = changes.select(
        "txn_id",
        "change_id",
        to_date("captured_at").alias("captured_date"),
        *state_cols,
    )
    txn_window = SlicedWindow(changes, ["txn_id"], ["change_id"])
    with_previous = txn_window.scan(
        txn_window.distinct(versions), before=lag_struct("terms", "live", "value")
    )
    change_type = (
        when(col("before.live") & ~col("live"), "deleted")
        .when(~col("before.live") & col("live"), "restored")
        .when(~col("terms").eqNullSafe(col("before.terms")), "corrected")
        .otherwise("touched")
    )
    return (
        with_previous.filter(all_not_null("before"))
        .groupBy("captured_date", change_type.alias("kind"))
        .agg(
            *alias_columns(
                changes=count("*"),
                value_change=sum_or_zero(col("value") - col("before.value")),
            )
        )
    )


def _filter_state_changes(
    plan_window: SlicedWindow, changes: DataFrame, state: Column
) -> DataFrame:
    """Keep each plan's first change and every change whose ``state`` differs from the previous one."""
    deduplicated = plan_window.distinct(
        changes.select("plan_id", "change_id", "captured_at", state.alias("state"))
    )
    with_previous = plan_window.scan(deduplicated, before=lag_struct("state"))
    return plan_window.rescannable(
        with_previous.filter(~col("state").eqNullSafe(col("before.state"))).drop(
            "before"
        )
    )
