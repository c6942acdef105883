"""Tests for data quality expectations and for splitting transactions into clean and quarantined rows."""

from __future__ import annotations

import pytest

from nestegg.quality import expectations, quarantine
from nestegg.quality.expectations import AcceptedValues, NotNull, Relationship, Unique
from nestegg.tables import RAW_PLANS, RAW_TRANSACTIONS, RAW_USERS
from tests.rows import (
    create_table_df,
    collect_by_key,
    payment,
    plan,
    create_df_from_tuples,
    user,
)


@pytest.fixture
def models(spark):
    codes = ["a", "a", "b", "x", "x", "x", "y", "y", None, None, None, None]
    return {
        "orders": create_df_from_tuples(
            spark, enumerate(codes), id="int", code="string"
        ),
        "codes": create_df_from_tuples(
            spark, [("a",), ("b",), ("b",), (None,)], name="string"
        ),
    }


def test_evaluate_runs_all_expectations_and_counts_failures_for_each(models):
    tests = [
        NotNull("orders", "code"),
        Unique("orders", "code"),
        AcceptedValues("orders", "code", ("a", "b")),
        Relationship("orders", "code", "codes", "name"),
        Unique("orders", "id"),
    ]
    results = expectations.evaluate(models, tests)
    assert [result.failures for result in results] == [4, 3, 2, 5, 0]
    expectations.raise_on_failures(results[-1:])
    with pytest.raises(expectations.DataTestError):
        expectations.raise_on_failures(results)


@pytest.mark.parametrize(
    "test",
    [
        NotNull("order", "id"),
        Unique("orders", "key"),
        Relationship("orders", "code", "codes", "code"),
    ],
)
def test_evaluate_rejects_unknown_model_or_column(models, test):
    with pytest.raises(ValueError, match="does not exist"):
        expectations.evaluate(models, [test])


def test_quarantine_rerun_releases_newly_valid_rows(spark, warehouse):
    invalid_payment = payment(
        "bad", amount=None, side="hold", plan_id=None, currency="usd"
    )
    rows_by_table = {
        RAW_USERS: [user("u1")],
        RAW_PLANS: [plan("p1"), plan("p2", "u2")],
        RAW_TRANSACTIONS: [
            payment("good", side=None),
            payment("early", plan_id="p2"),
            invalid_payment,
        ],
    }
    for table, rows in rows_by_table.items():
        warehouse.replace(table, create_table_df(spark, table, rows))
    quarantine.split_transactions(warehouse)
    assert collect_by_key(
        quarantine.read_quarantined_transactions(warehouse.snapshot()),
        "txn_id",
        "currency",
        "reasons",
    ) == {
        "early": ("NGN", "unknown_user"),
        "bad": ("usd", "null_amount,bad_side,unknown_plan"),
    }
    warehouse.replace(
        RAW_USERS, create_table_df(spark, RAW_USERS, [user("u1"), user("u2")])
    )
    quarantine.split_transactions(warehouse)
    clean_df = quarantine.read_clean_transactions(warehouse.snapshot())
    assert dict(clean_df.dtypes) == RAW_TRANSACTIONS.columns and set(
        collect_by_key(clean_df, "txn_id")
    ) == {"good", "early"}
    assert set(
        collect_by_key(
            quarantine.read_quarantined_transactions(warehouse.snapshot()), "txn_id"
        )
    ) == {"bad"}
