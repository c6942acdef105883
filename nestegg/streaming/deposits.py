"""Join the plan and transaction feeds to track early deposits into new plans."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct
from pyspark.sql.streaming import StreamingQuery

from nestegg.functions.money import is_not_deleted, side
from nestegg.functions.times import timestamp_lit, to_micros, micros_between
from nestegg.operators.frames import alias_columns, all_not_null, union_by_name
from nestegg.operators.joins import lookup_join, filter_by_batch_keys
from nestegg.session import materialize_if_large
from nestegg.streaming.batches import merge_aggregates, start_foreach_batch
from nestegg.tables import Table
from nestegg.warehouse import Transaction, Warehouse

DEPOSIT_WINDOW = timedelta(days=7)

FIRST_DEPOSITS = Table(
    "plan_first_deposits",
    {
        "plan_id": "string",
        "opened_at": "timestamp",
        "deposits": "bigint",
        "first_deposit_at": "timestamp",
    },
    key=("plan_id",),
    bucketed=True,
)
_OPENINGS = Table(
    "plan_openings",
    {"plan_id": "string", "opened_at": "timestamp"},
    key=("plan_id",),
    bucketed=True,
)
# Bucketing on the full key avoids skew from high-volume plans, and each bucket still clusters deposits by plan.
_EARLY_DEPOSITS = Table(
    "plan_early_deposits",
    {"plan_id": "string", "txn_id": "string", "captured_at": "timestamp"},
    key=("plan_id", "txn_id", "captured_at"),
    bucketed=True,
)


def track_first_deposits(
    warehouse: Warehouse,
    plan_changes: DataFrame,
    transaction_changes: DataFrame,
    since: datetime,
    every: str | None = None,
) -> StreamingQuery:
    """Track the first seven days of deposits for each plan first captured at or after ``since``.

    Either feed may run ahead of the other. A late change can only move a plan's opening time earlier, so a
    deposit is retained for recounts unless it is already past the window or its plan opened before ``since``.
    """
    deposits = transaction_changes.filter(
        is_not_deleted() & (side() == "buy") & all_not_null("plan_id")
    )
    events = union_by_name(
        [
            plan_changes.select("plan_id", "captured_at"),
            deposits.select(*_EARLY_DEPOSITS.columns),
        ]
    )
    is_new_plan = col("opened_at") >= timestamp_lit(since)

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        plan_events = batch_df.filter(~all_not_null("txn_id")).withColumnRenamed(
            "captured_at", "opened_at"
        )
        upserted_openings = transaction.upsert(
            _OPENINGS,
            merge_aggregates(transaction, _OPENINGS, plan_events, opened_at=F.min),
        )
        openings = materialize_if_large(
            transaction.read(_OPENINGS, keys_of=batch_df.select("plan_id").distinct()),
            "openings",
        )
        batch_deposits = lookup_join(
            batch_df.filter(all_not_null("txn_id")), openings, "plan_id"
        )
        is_candidate = ~all_not_null("opened_at") | (
            is_new_plan & (_deposit_delay_micros() <= to_micros(DEPOSIT_WINDOW))
        )
        upserted_deposits = transaction.upsert(
            _EARLY_DEPOSITS, batch_deposits.filter(is_candidate).distinct()
        )
        affected_plans = materialize_if_large(
            filter_by_batch_keys(
                openings,
                union_by_name([upserted_openings, upserted_deposits])
                .select("plan_id")
                .distinct(),
                ["plan_id"],
            ),
            "plans",
        )
        stored_deposits = materialize_if_large(
            transaction.read(
                _EARLY_DEPOSITS, keys_of=affected_plans.filter(is_new_plan)
            ),
            "deposits",
        )
        transaction.merge(
            FIRST_DEPOSITS,
            _count_deposits_in_window(affected_plans, stored_deposits),
            is_removed=~is_new_plan,
        )

    return start_foreach_batch(
        warehouse,
        [FIRST_DEPOSITS, _OPENINGS, _EARLY_DEPOSITS],
        events,
        process_batch,
        every,
    )


def _deposit_delay_micros() -> Column:
    return micros_between("opened_at", "captured_at")


def _count_deposits_in_window(openings: DataFrame, deposits: DataFrame) -> DataFrame:
    deposits_in_window = lookup_join(deposits, openings, "plan_id").filter(
        _deposit_delay_micros().between(0, to_micros(DEPOSIT_WINDOW))
    )
    agg_exprs = alias_columns(
        deposits=count_distinct("txn_id"), first_deposit_at=F.min("captured_at")
    )
    return openings.join(
        deposits_in_window.groupBy("plan_id").agg(*agg_exprs), "plan_id", "left"
    ).fillna(0, ["deposits"])
