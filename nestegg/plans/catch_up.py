"""Incrementally update the models to match a full refresh, writing only changed rows."""

from __future__ import annotations

from datetime import datetime, timedelta

from nestegg.functions.times import as_utc
from nestegg.models.marts import DIM_USERS, FACT, get_user_keys_by_user
from nestegg.models.repairs import merge_changes, find_reassigned_rows
from nestegg.models.staging import (
    STAGED_TRANSACTIONS,
    get_plan_owners,
    stage_transactions,
)
from nestegg.operators.changes import changed_after
from nestegg.operators.joins import lookup_join
from nestegg.plans.build import register_models, store_models
from nestegg.plans.project import MODELS
from nestegg.sync.control import MODELS_EXACT_THROUGH
from nestegg.tables import RAW_PLANS, RAW_TRANSACTIONS
from nestegg.warehouse import Snapshot, Transaction, Warehouse


def catch_up_models(warehouse: Warehouse, loaded_through: datetime) -> Snapshot:
    """Apply everything loaded since the previous call to the models. The first call runs a full refresh.

    Rows are selected by load time rather than event time, which captures late-arriving rows, corrections,
    deletes, plan ownership changes and user updates. ``loaded_through`` is the run time of the latest load;
    any other load since the previous call must be timestamped after that call's watermark. Reloading the
    raw tables triggers another full refresh.
    """
    with warehouse.transaction() as transaction:
        watermark = transaction.mark(MODELS_EXACT_THROUGH)
        models_to_rebuild = [
            model
            for model in MODELS
            if watermark is None or model.materialization == "table"
        ]
        store_models(transaction, models_to_rebuild, full_refresh=True)
        if watermark is not None:
            # A rerun with the same run time may have loaded more rows with that timestamp.
            _apply_loads(
                transaction,
                min(
                    datetime.fromisoformat(watermark),
                    as_utc(loaded_through) - timedelta.resolution,
                ),
            )
        transaction.set_mark(MODELS_EXACT_THROUGH, as_utc(loaded_through).isoformat())
    register_models(transaction)
    return transaction


def _apply_loads(transaction: Transaction, watermark: datetime) -> None:
    is_newly_loaded = changed_after(watermark, ["extracted_at"])
    plans = transaction.read(RAW_PLANS)
    users = transaction.read(DIM_USERS)
    owners = get_plan_owners(plans, "extracted_at")
    owner_keys = lookup_join(
        owners, users.select("user_id", "user_key", "effective_start_date"), "user_id"
    )
    owner_changes_by_table = {
        STAGED_TRANSACTIONS: (owners.filter(is_newly_loaded), "user_id"),
        FACT: (
            owner_keys.filter(
                changed_after(watermark, ["extracted_at", "effective_start_date"])
            ),
            "user_key",
        ),
    }
    for table, (changed_plans, column) in owner_changes_by_table.items():
        transaction.upsert(
            table,
            find_reassigned_rows(
                transaction.read(table), changed_plans, column, "inner"
            ),
        )
    staged = stage_transactions(
        transaction.read(RAW_TRANSACTIONS).filter(is_newly_loaded), plans
    )
    merge_changes(
        transaction,
        transaction.upsert(STAGED_TRANSACTIONS, staged),
        get_user_keys_by_user(users),
    )
