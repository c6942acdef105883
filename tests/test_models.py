"""Tests for model outputs and the rows affected by incremental loads and repairs."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest

from nestegg.models import incremental, marts, monitoring, repairs, staging
from nestegg.models.marts import FACT
from nestegg.models.staging import STAGED_TRANSACTIONS
from nestegg.tables import RAW_PLANS, RAW_TABLES, RAW_TRANSACTIONS, RAW_USERS
from tests.rows import (
    create_table_df,
    collect_by_key,
    may,
    payment,
    plan,
    collect_records,
    create_df_from_tuples,
    user,
)


def apply(warehouse, job, payments, *job_args, key="key 1") -> None:
    """Run a fact table job on the given payments, mapping plan p1 to the user key `key`."""
    spark = warehouse.spark
    user_keys = create_df_from_tuples(
        spark, [("p1", key)], plan_id="string", user_key="string"
    )
    with warehouse.transaction() as transaction:
        job(
            transaction,
            create_table_df(spark, RAW_TRANSACTIONS, payments),
            user_keys,
            *job_args,
        )


def stage(warehouse, payments, owner, full_refresh=False) -> dict:
    spark = warehouse.spark
    inputs = create_table_df(spark, RAW_TRANSACTIONS, payments), create_table_df(
        spark, RAW_PLANS, [plan("p1", owner, deleted_at=may(1))]
    )
    with warehouse.transaction() as transaction:
        incremental.load_staging(transaction, *inputs, full_refresh)
    return collect_by_key(
        warehouse.read(STAGED_TRANSACTIONS), "txn_id", "user_id", "is_deleted"
    )


def test_date_dimension_matches_calendar(spark):
    days = [date(2020, 1, 1) + timedelta(offset) for offset in range(4_018)]
    expected = {
        day: (day.year, day.month, day.day, f"{day:%A}".ljust(9), f"{day:%b}")
        for day in days
    }
    assert days[-1] == date(2030, 12, 31)
    assert (
        collect_by_key(marts.build_date_dimension(spark), *marts.DIM_DATE.columns)
        == expected
    )


def test_user_dimension_normalizes_fields_and_derives_key_from_record_timestamp(spark):
    raw_fields = {
        "first_name": " mary-ANN ",
        "last_name": "  ",
        "occupation": "\tPilot ",
        "state": " sé ",
    }
    raw_df = create_table_df(
        spark, RAW_USERS, [user("u1", **raw_fields, updated_at=None), user(None)]
    )
    (row,) = collect_records(marts.build_user_dimension(staging.stage_users(raw_df)))
    expected_fields = ("Mary-Ann", "", "\tpilot", "SÉ")
    assert tuple(row.values()) == (
        "u1_20250501000000",
        "u1",
        *expected_fields,
        may(1),
        date(9999, 12, 31),
        True,
    )


def test_fact_retains_transactions_without_user_key(spark):
    owners = {
        "known": "u1",
        "timeless user": "u2",
        "unknown user": "u3",
        "ownerless": None,
    }
    plans = create_table_df(
        spark,
        RAW_PLANS,
        [plan(name, owner, deleted_at=may(1)) for name, owner in owners.items()],
    )
    users = create_table_df(
        spark, RAW_USERS, [user("u1"), user("u2", extracted_at=None, updated_at=None)]
    )
    payments = [payment(name, plan_id=name) for name in [*owners, "unknown plan"]]
    transactions = create_table_df(
        spark, RAW_TRANSACTIONS, [*payments, payment("deleted", deleted_at=may(2))]
    )
    fact = marts.build_transaction_fact(
        transactions, marts.get_user_keys_by_plan(plans, users)
    )
    expected = dict.fromkeys([*owners, "unknown plan"]) | {"known": "u1_20250501000000"}
    assert collect_by_key(fact, "txn_id", "user_key") == expected


def test_staging_loads_only_changes_after_watermark_unless_full_refresh(warehouse):
    stage(warehouse, [payment("kept", may(5)), payment("deleted", may(1))], "u1")
    next_batch = [
        payment("kept", may(5)),
        payment("deleted", deleted_at=may(6)),
        payment("new", may(6)),
        payment("late"),
    ]
    assert stage(warehouse, next_batch, "u2") == {
        "kept": ("u1", False),
        "deleted": ("u2", True),
        "new": ("u2", False),
    }
    refreshed = stage(warehouse, next_batch, "u2", full_refresh=True)
    assert (refreshed["kept"], refreshed["late"]) == (("u2", False), ("u2", False))


def test_watermark_moves_back_when_latest_row_is_replaced_by_older_row(warehouse):
    stage(warehouse, [payment("newest", may(9)), payment("second", may(5))], "u1")
    stage(warehouse, [payment("newest", may(2), deleted_at=may(10))], "u1")
    staged = stage(
        warehouse, [payment("between", may(7)), payment("late", may(4))], "u1"
    )
    assert set(staged) == {"newest", "second", "between"}


def test_only_merge_applies_corrections_deletes_and_late_rows_to_fact(warehouse):
    apply(
        warehouse,
        incremental.load_fact,
        [payment("corrected", may(5)), payment("deleted", may(4))],
    )
    changes = [
        payment("corrected", may(5), amount=Decimal(7)),
        payment("deleted", may(4), deleted_at=may(6)),
        payment("late", may(1)),
        payment("new", may(6)),
    ]
    apply(warehouse, incremental.load_fact, changes)
    assert collect_by_key(warehouse.read(FACT), "txn_id", "amount") == {
        "corrected": 10,
        "deleted": 10,
        "new": 10,
    }
    for _ in range(2):
        apply(warehouse, repairs.merge_changes, changes)
        assert collect_by_key(warehouse.read(FACT), "txn_id", "amount") == {
            "corrected": 7,
            "late": 10,
            "new": 10,
        }


def test_backfill_overwrites_whole_months_and_preserves_other_rows(warehouse):
    existing = {
        "march": may(-40),
        "april": may(-10),
        "may": may(5),
        "moved": may(40),
        "june": may(32),
        "undated": None,
    }
    apply(
        warehouse, incremental.load_fact, [payment(*item) for item in existing.items()]
    )
    source = [
        payment("march", may(-40)),
        payment("may", may(32, microseconds=-1)),
        payment("moved", may(1)),
    ]
    apply(
        warehouse,
        repairs.backfill_months,
        source,
        date(2025, 4, 20),
        date(2025, 5, 2),
        key="key 2",
    )
    unchanged = dict.fromkeys(["march", "june", "undated"], "key 1")
    assert collect_by_key(warehouse.read(FACT), "txn_id", "user_key") == unchanged | {
        "may": "key 2",
        "moved": "key 2",
    }
    with pytest.raises(ValueError, match="before it begins"):
        apply(
            warehouse,
            repairs.backfill_months,
            source,
            date(2025, 5, 1),
            date(2025, 4, 1),
        )


def test_freshness_reflects_current_rows_after_upsert(spark, warehouse):
    warehouse.create(*RAW_TABLES)
    warehouse.replace(
        RAW_USERS,
        create_table_df(
            spark, RAW_USERS, [user("u1", extracted_at=may(11, microseconds=1))]
        ),
    )
    batches = [
        [plan("p1", extracted_at=may(9)), plan("p2", extracted_at=may(7))],
        [plan("p1", extracted_at=None)],
    ]
    with warehouse.transaction() as transaction:
        for batch in batches:
            transaction.upsert(RAW_PLANS, create_table_df(spark, RAW_PLANS, batch))
    assert collect_by_key(
        monitoring.raw_freshness(transaction, may(10)),
        "table_name",
        "last_update",
        "staleness",
    ) == {
        "raw_users": (may(11, microseconds=1), -timedelta(days=1, microseconds=1)),
        "raw_savings_plan": (may(7), timedelta(days=3)),
        "raw_savingstransaction": (None, None),
    }
