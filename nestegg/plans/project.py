"""Definitions of the seven models, in dependency order, and their data tests."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from nestegg.functions.money import SIDES
from nestegg.models.incremental import load_fact, load_staging
from nestegg.models.marts import (
    DIM_DATE,
    DIM_USERS,
    FACT,
    build_date_dimension,
    get_user_keys_by_user,
    build_user_dimension,
)
from nestegg.models.monitoring import raw_freshness
from nestegg.models.staging import STAGED_TRANSACTIONS, stage_plans, stage_users
from nestegg.quality.expectations import AcceptedValues, NotNull, Relationship, Unique
from nestegg.tables import RAW_PLANS, RAW_TRANSACTIONS, RAW_USERS, Table
from nestegg.warehouse import Snapshot, Transaction


@dataclass(frozen=True)
class Model:
    """A relation that users query by name. Views are computed on read and have no ``store`` function."""

    name: str
    layer: str
    materialization: str
    read: Callable[[Snapshot], DataFrame]
    table: Table | None = None
    store: Callable[[Transaction, bool], None] | None = None
    """Refreshes the table. The boolean argument requests a full refresh."""
    upstream: tuple[str, ...] = ()

    @property
    def selectors(self) -> set[str]:
        """The selector strings that match this model."""
        return {self.name, self.layer, f"{self.layer}.{self.name}"}

    def is_readable(self, stored: Snapshot) -> bool:
        return self.table is None or stored.exists(self.table)


def _define_view_model(
    name: str, layer: str, read: Callable[[Snapshot], DataFrame]
) -> Model:
    return Model(name, layer, "view", read)


def _define_table_model(
    table: Table, layer: str, materialization: str, store: Callable, *upstream: str
) -> Model:
    return Model(
        table.name,
        layer,
        materialization,
        lambda stored: stored.read(table),
        table,
        store,
        upstream,
    )


def _read_staged_users(stored: Snapshot) -> DataFrame:
    return stage_users(stored.read(RAW_USERS))


def _read_staged_plans(stored: Snapshot) -> DataFrame:
    return stage_plans(stored.read(RAW_PLANS))


def _store_staging(transaction: Transaction, full_refresh: bool) -> None:
    load_staging(
        transaction,
        transaction.read(RAW_TRANSACTIONS),
        transaction.read(RAW_PLANS),
        full_refresh,
    )


def _store_users(transaction: Transaction, full_refresh: bool) -> None:
    transaction.replace(
        DIM_USERS, build_user_dimension(_read_staged_users(transaction))
    )


def _store_dates(transaction: Transaction, full_refresh: bool) -> None:
    transaction.replace(DIM_DATE, build_date_dimension(transaction.spark))


def _store_fact(transaction: Transaction, full_refresh: bool) -> None:
    user_keys = get_user_keys_by_user(transaction.read(DIM_USERS))
    load_fact(
        transaction, transaction.read(STAGED_TRANSACTIONS), user_keys, full_refresh
    )


# Tables within a step do not depend on each other, so they can be built concurrently.
BUILD_STEPS = (
    (
        _define_view_model("stg_users", "staging", _read_staged_users),
        _define_view_model("stg_savings_plan", "staging", _read_staged_plans),
        _define_table_model(
            STAGED_TRANSACTIONS, "staging", "incremental", _store_staging
        ),
        _define_table_model(DIM_USERS, "marts", "table", _store_users, "stg_users"),
        _define_table_model(DIM_DATE, "marts", "table", _store_dates),
    ),
    (
        _define_table_model(
            FACT,
            "marts",
            "incremental",
            _store_fact,
            "stg_savings_transactions",
            "dim_users",
        ),
        _define_view_model("data_freshness", "monitoring", raw_freshness),
    ),
)
MODELS = tuple(model for step in BUILD_STEPS for model in step)

DATA_TESTS = (
    NotNull("stg_users", "user_id"),
    Unique("stg_users", "user_id"),
    NotNull("stg_savings_plan", "plan_id"),
    Unique("stg_savings_plan", "plan_id"),
    NotNull("stg_savings_transactions", "txn_id"),
    Unique("stg_savings_transactions", "txn_id"),
    NotNull("stg_savings_transactions", "amount"),
    AcceptedValues("stg_savings_transactions", "side", SIDES),
    NotNull("dim_users", "user_key"),
    Unique("dim_users", "user_key"),
    NotNull("fact_savings_transactions", "txn_id"),
    Unique("fact_savings_transactions", "txn_id"),
    Relationship("fact_savings_transactions", "user_key", "dim_users", "user_key"),
)
