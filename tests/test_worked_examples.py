"""Tests of report queries against hand-computed results, covering ties, nulls and boundary values."""

from __future__ import annotations

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from nestegg import tables
from nestegg.analytics import queries as analytics
from nestegg.dataset import SOURCES_READ_AT, TRANSACTION_FEED_START
from nestegg.history import queries as history
from nestegg.quality import queries as quality
from nestegg.sync.control import PLANS_SOURCE, TRANSACTIONS_SOURCE
from nestegg.tables import (
    CONTROL,
    PLAN_CHANGES,
    RAW_PLANS,
    RAW_TRANSACTIONS,
    RAW_USERS,
    SOURCE_PLANS,
    SOURCE_TRANSACTIONS,
    TRANSACTION_CHANGES,
    USER_SNAPSHOTS,
)
from tests.rows import document, may, payment, plan, collect_records, user, write_tables

APRIL, MAY = date(2025, 4, 1), date(2025, 5, 1)
END_OF_APRIL = may(1, microseconds=-1)
WATERMARK_TABLE_ROWS = {
    CONTROL: [{"source_name": TRANSACTIONS_SOURCE, "last_extracted_timestamp": may(10)}]
}


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that runs a query and returns a Counter of row tuples. Unspecified tables are empty."""

    def run_query(query, input_tables: dict) -> Counter:
        empty_tables = {
            table: []
            for table in vars(tables).values()
            if isinstance(table, tables.Table)
        }
        return Counter(
            tuple(row.values())
            for row in collect_records(
                query(spark, write_tables(tmp_path, empty_tables | input_tables))
            )
        )

    return run_query


def make_trade(
    txn_id: str, timestamp, side: str, amount: int, rate: int | None, **overrides
) -> dict:
    trade_fields = {
        "side": side,
        "amount": Decimal(amount),
        "rate": rate and Decimal(rate),
        "currency": "usd",
    }
    return payment(txn_id, timestamp, **trade_fields | overrides)


def to_change_record(change_id: int, row: dict, captured_at=None) -> dict:
    return {**row, "change_id": change_id, "captured_at": captured_at or may(change_id)}


def test_cohort_retention(result):
    plans = [
        plan("a", "early", deleted_at=may(1)),
        plan("b", "late"),
        plan("c", "late too"),
        plan("d", None),
    ]
    times_by_plan = {
        "a": [END_OF_APRIL, may(32), may(32)],
        "b": [may(1), may(40)],
        "c": [may(9), None, may(-9_000)],
    }
    payments = [
        payment(f"{plan_id}{i}", ts, plan_id=plan_id)
        for plan_id in times_by_plan
        for i, ts in enumerate(times_by_plan[plan_id])
    ]
    excluded_payments = [
        payment("ownerless", may(99), plan_id="d"),
        payment("deleted", may(5), plan_id="a", deleted_at=may(6)),
    ]
    assert result(
        analytics.cohort_retention,
        {RAW_PLANS: plans, RAW_TRANSACTIONS: payments + excluded_payments},
    ) == Counter(
        [
            (APRIL, 0, 1, 1, 1),
            (APRIL, 1, 1, 0, 0),
            (APRIL, 2, 1, 1, 1),
            (MAY, 0, 2, 2, 1),
            (MAY, 1, 2, 1, 0.5),
        ]
    )


def test_activation_funnel(result):
    users = [
        *map(user, ["done", "split", "unfunded"]),
        user("idle", extracted_at=END_OF_APRIL),
    ]
    plan_owners = {"d1": "done", "d2": "done", "s1": "split", "u1": "unfunded"}
    plans = [
        *(
            plan(plan_id, owner, status="COMPLETED")
            for plan_id, owner in plan_owners.items()
        ),
        plan("s2", "split"),
    ]
    payments = [
        payment(plan_id, plan_id=plan_id, side="Buy") for plan_id in ("d1", "d2", "s2")
    ]
    payments += [
        payment("zero", plan_id="u1", amount=Decimal(0)),
        payment("padded", plan_id="u1", side="buy "),
    ]
    input_tables = {
        RAW_USERS: [*users, user("undated", extracted_at=None)],
        RAW_PLANS: plans,
        RAW_TRANSACTIONS: payments,
    }
    expected = [(MAY, 3, 3, 2, 1), (APRIL, 1, 0, 0, 0), (None, 1, 0, 0, 0)]
    assert result(analytics.activation_funnel, input_tables) == Counter(expected)


def test_transaction_volume_cube(result):
    input_tables = {
        RAW_USERS: [user("u1", state=" ok ")],
        RAW_PLANS: [plan("p1"), plan("p2", "stranger")],
        RAW_TRANSACTIONS: [
            payment("t1", END_OF_APRIL),
            payment("t2", rate=None),
            payment("t3", plan_id="p2"),
        ],
    }
    cells = [
        (False, False, APRIL, "OK", 1, 1, 10),
        (False, False, MAY, "OK", 1, 1, 0),
        (False, False, MAY, None, 1, 0, 10),
        (False, True, APRIL, None, 1, 1, 10),
        (False, True, MAY, None, 2, 1, 10),
        (True, False, None, "OK", 2, 1, 10),
        (True, False, None, None, 1, 0, 10),
        (True, True, None, None, 3, 1, 20),
    ]
    expected = [
        (*cell[:2], plan_type is None, *cell[2:4], plan_type, *cell[4:])
        for cell in cells
        for plan_type in ("fixed", None)
    ]
    assert result(analytics.transaction_volume_cube, input_tables) == Counter(expected)


def test_daily_fx_rates(result):
    payments = [
        make_trade("b", may(1), "buy", 1, 900),
        make_trade("a", may(1), "hold", 1, 100),
        make_trade("c", may(2, microseconds=-1), "sell", 2, 200),
        make_trade("next day", may(2), "buy", 5, 300),
        *(
            make_trade("no rate", may(1), "buy", 1, None),
            make_trade("zero", may(1), "buy", 0, 1),
            make_trade("x", None, "buy", 1, 1),
        ),
    ]
    assert result(analytics.daily_fx_rates, {RAW_TRANSACTIONS: payments}) == Counter(
        [
            ("USD", MAY, 100, 900, 100, 200, 3, 4, 350),
            ("USD", date(2025, 5, 2), 300, 300, 300, 300, 1, 5, 300),
        ]
    )


def test_fx_holding_gains(result):
    payments = [
        make_trade("a sells before the tied buy", may(1), "sell", 2, 999),
        make_trade("b", may(1), "BUY", 10, 100),
        make_trade("c", may(2), "buy", 5, 200),
        make_trade("d", may(3, microseconds=-1), "sell", 12, 300),
        make_trade("e", may(3), "sell", 4, 150),
        make_trade("f", may(8), "buy", 6, 400),
        make_trade("g", may(9), "sell", 1, 500),
        make_trade("other plan", may(9), "buy", 1, 450, plan_id="p2"),
        make_trade("no rate", may(30), "buy", 1, None),
    ]
    realised_gain = (
        10 * (300 - 100) + 2 * (300 - 200) + 3 * (150 - 200) + 1 * (500 - 400)
    )
    assert result(analytics.fx_holding_gains, {RAW_TRANSACTIONS: payments}) == Counter(
        [
            ("p1", "USD", 5, 2_000, 3, realised_gain, 400, 0),
            ("p2", "USD", 1, 450, 0, 0, 400, -50),
        ]
    )


def test_dim_plans_scd2(result):
    changes = [
        to_change_record(5, plan("p1", status=None, deleted_at=may(5)), may(3)),
        *[to_change_record(3, plan("p1", status=None))] * 2,
        to_change_record(4, plan("p1", status=None, updated_at=may(4))),
        to_change_record(1, plan("p1")),
    ]
    plan_attributes = ("u1", "fixed", 100, "daily", MAY, None)
    assert result(history.dim_plans_scd2, {PLAN_CHANGES: changes}) == Counter(
        [
            ("p1", 1, *plan_attributes, "active", False, may(1), may(3), False),
            ("p1", 2, *plan_attributes, None, False, may(3), may(3), False),
            ("p1", 3, *plan_attributes, None, True, may(3), None, True),
        ]
    )


def test_plan_status_transitions(result):
    status_history = {
        "p1": {
            1: "active",
            2: None,
            3: " ACTIVE",
            4: "paused",
            5: " ",
            6: "active",
            7: "paused",
        },
        "p2": {10: "active", 12: "paused", 13: "active", 14: "completed"},
    }
    changes = [
        to_change_record(day, plan(plan_id, status=status))
        for plan_id, statuses in status_history.items()
        for day, status in statuses.items()
    ]
    assert result(
        history.plan_status_transitions, {PLAN_CHANGES: changes * 2}
    ) == Counter(
        [
            ("active", "paused", 3, 2, 2, 0.75),
            ("active", "completed", 1, 1, 1, 0.25),
            ("paused", "active", 2, 2, 1.5, 1),
        ]
    )


def test_transaction_restatements(result):
    changes = [
        to_change_record(1, payment("t1")),
        *[to_change_record(2, payment("t1", side="SELL"), may(2, microseconds=-1))] * 2,
        to_change_record(3, payment("t1", side="SELL", deleted_at=may(2)), may(2)),
        to_change_record(4, payment("t1", rate=None), may(2)),
        to_change_record(5, payment("t1", rate=None, updated_at=may(2)), may(2)),
        to_change_record(6, payment("first seen deleted", deleted_at=may(6))),
    ]
    may_2 = date(2025, 5, 2)
    expected = [
        (MAY, "corrected", 1, -20),
        (may_2, "deleted", 1, 10),
        (may_2, "restored", 1, 0),
    ]
    expected.append((may_2, "touched", 1, 0))
    assert result(
        history.transaction_restatements, {TRANSACTION_CHANGES: changes}
    ) == Counter(expected)


def test_fact_point_in_time_users(result):
    exports_by_day = {
        2: [
            document("d1", "u1", state="outvoted"),
            document("d2", "u1", state=" old ", occupation="Cook"),
        ],
        4: [document("d9", "someone else")],
        6: [document("d2", "u1", state="new")],
    }
    txn_times = {
        "before": may(2, microseconds=-1),
        "at": may(2),
        "absent": may(5),
        "after": may(7),
        "undated": None,
    }
    input_tables = {
        USER_SNAPSHOTS: [
            {**doc, "exported_at": may(day)}
            for day, docs in exports_by_day.items()
            for doc in docs
        ],
        RAW_PLANS: [plan("p1")],
        RAW_TRANSACTIONS: [
            *(payment(*item) for item in txn_times.items()),
            payment("planless", may(7), plan_id=None),
        ],
    }
    assert result(history.fact_point_in_time_users, input_tables) == Counter(
        [
            ("before", "u1", txn_times["before"], None, None, None),
            ("at", "u1", may(2), may(2), "cook", "OLD"),
            ("absent", "u1", may(5), may(2), "cook", "OLD"),
            ("after", "u1", may(7), may(6), None, "NEW"),
            ("undated", "u1", None, None, None, None),
            ("planless", None, may(7), None, None, None),
        ]
    )


def test_document_schema_drift(result):
    # One document is intentionally truncated JSON.
    exports_by_day = {
        1: ['{"a":1}', "{}", '{"a":'],
        2: ['{"a":2.5,"A":{"inner":1}}', '{"a":null}'],
    }
    snapshot_rows = [
        {"doc_id": f"d{i}", "exported_at": may(day), "document": payload}
        for day, payloads in exports_by_day.items()
        for i, payload in enumerate(payloads)
    ]
    assert result(
        history.document_schema_drift,
        {USER_SNAPSHOTS: [*snapshot_rows, snapshot_rows[0]]},
    ) == Counter(
        [
            (may(1), "a", "number", 1, 0.5, True),
            (may(2), "a", "number", 1, 0.5, False),
            (may(2), "A", "object", 1, 0.5, True),
            (may(2), "a", "null", 1, 0.5, True),
        ]
    )


@pytest.fixture
def lagging() -> dict:
    """Return source rows on both sides of the watermark and a raw table with missing, stale and orphaned rows."""
    source_rows = [
        payment("equal", rate=None),
        payment("stale", may(9), side="sell", amount=None),
        payment("at the watermark", may(10)),
        payment("just after", may(10, microseconds=1)),
        payment("unstamped", None),
    ]
    raw_rows = [
        payment("equal", rate=None),
        payment("stale", may(9)),
        payment("purged"),
    ]
    return {
        **WATERMARK_TABLE_ROWS,
        SOURCE_TRANSACTIONS: source_rows,
        RAW_TRANSACTIONS: raw_rows,
    }


def test_cdc_missed_changes(result, lagging):
    assert result(
        quality.cdc_missed_changes, lagging | {SOURCE_PLANS: [plan("after the epoch")]}
    ) == Counter(
        [
            (TRANSACTIONS_SOURCE, "stale", "stale", "amount,side", "old_timestamp"),
            (TRANSACTIONS_SOURCE, "at the watermark", "missing", None, "old_timestamp"),
            (TRANSACTIONS_SOURCE, "unstamped", "missing", None, "no_timestamp"),
        ]
    )


def test_cdc_lookback_tradeoff(result, lagging):
    counts_by_lookback = {
        0: (1, 1, 3),
        1: (2, 2, 2),
        3: (3, 3, 1),
        7: (3, 3, 1),
        **dict.fromkeys([14, 30, 90, 365], (4, 3, 1)),
    }
    expected = [
        (TRANSACTIONS_SOURCE, days, *counts)
        for days, counts in counts_by_lookback.items()
    ]
    expected += [(PLANS_SOURCE, days, 0, 0, 0) for days in counts_by_lookback]
    assert result(quality.cdc_lookback_tradeoff, lagging) == Counter(expected)


def test_fact_incremental_drift(result):
    raw_rows = [
        payment("newest", may(5)),
        payment("same", rate=None),
        *map(payment, ["fixed", "deleted", "redated"]),
    ]
    source_rows = [
        payment("newest", may(5)),
        payment("same", rate=None, currency="ngn"),
        payment("fixed", amount=None),
        payment("deleted", deleted_at=may(6)),
        payment("redated", may(5, microseconds=1), amount=Decimal(1)),
        payment("tied with the newest", may(5)),
        payment("undated", None),
    ]
    assert result(
        quality.fact_incremental_drift,
        {RAW_TRANSACTIONS: raw_rows, SOURCE_TRANSACTIONS: source_rows},
    ) == Counter(
        [
            ("fixed", "changed", 10, None),
            ("deleted", "ghost", 10, None),
            ("tied with the newest", "missing", None, 10),
            ("undated", "missing", None, 10),
        ]
    )


def test_feed_source_reconciliation(result):
    source_rows = [payment("agrees", rate=None), payment("differs"), payment("unfed")]
    source_rows.append(payment("as old as the feed", TRANSACTION_FEED_START))
    changes = [
        *[to_change_record(2, payment("agrees", rate=None), SOURCES_READ_AT)] * 2,
        to_change_record(1, payment("agrees"), SOURCES_READ_AT),
        to_change_record(3, payment("differs", side=None)),
        to_change_record(4, payment("purged")),
        to_change_record(99, payment("agrees", side="captured after the read")),
    ]
    assert result(
        quality.feed_source_reconciliation,
        {SOURCE_TRANSACTIONS: source_rows, TRANSACTION_CHANGES: changes},
    ) == {
        (TRANSACTION_CHANGES.name, "differs", "differs", "side"): 1,
        (TRANSACTION_CHANGES.name, "unfed", "not_fed", None): 1,
        (TRANSACTION_CHANGES.name, "purged", "not_in_source", None): 1,
    }
