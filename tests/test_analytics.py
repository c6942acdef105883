"""Example-based tests for the savings plan and saver metrics."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from nestegg.analytics import savers, savings_plans, statements
from nestegg.tables import RAW_PLANS, RAW_TRANSACTIONS
from tests.rows import create_table_df, collect_by_key, may, payment, plan


def test_reached_at_is_first_timestamp_with_closing_balance_meeting_target(any_session):
    large_amount = Decimal(100)
    payments = [
        payment("undated", None, amount=large_amount),
        payment("a: in", may(1), amount=large_amount),
        payment("b: straight out again", may(1), amount=large_amount, side="sell"),
        *(
            payment(f"instalment {i}", may(2 + i // 50), amount=Decimal(1))
            for i in range(100)
        ),
        payment("withdrawal", may(9), side="sell"),
    ]
    plans = create_table_df(
        any_session,
        RAW_PLANS,
        [plan("p1"), plan("unused"), plan("no target", amount=Decimal(0))],
    )
    progress = savings_plans.progress(
        plans, create_table_df(any_session, RAW_TRANSACTIONS, payments)
    )
    assert collect_by_key(
        progress, "plan_id", "transactions", "progress", "reached_at"
    ) == {
        "p1": (104, 1.9, may(3)),
        "unused": (0, 0, None),
        "no target": (0, None, None),
    }


def test_adherence_counts_distinct_paid_periods_including_after_end_date(spark):
    plans = create_table_df(
        spark, RAW_PLANS, [plan("p1", frequency="Weekly", end_date=date(2025, 5, 29))]
    )
    deposits = [payment(f"t{day}", may(day)) for day in (0, 1, 7, 15, 28, 35, 36)]
    transactions = create_table_df(
        spark, RAW_TRANSACTIONS, [*deposits, payment("no deposit", may(8), side="sell")]
    )
    adherence = savings_plans.adherence(plans, transactions, through=date(2025, 12, 31))
    assert collect_by_key(
        adherence, "plan_id", "periods_due", "periods_paid", "longest_streak"
    ) == {"p1": (5, 4, 3)}


def test_rollover_links_to_latest_plan_ending_within_grace_period(spark):
    terms = {
        "first": (1, 10),
        "ends sooner": (1, 9),
        "second": (12, 20),
        "third": (23, 25),
        "too late": (29, 30),
    }
    plans = [
        plan(name, start_date=may(start).date(), end_date=may(end).date())
        for name, (start, end) in terms.items()
    ]
    other_user_plans = [plan("other owner", "u2", start_date=may(12).date())]
    chains = savings_plans.find_rollover_chains(
        create_table_df(spark, RAW_PLANS, plans + other_user_plans), grace_days=3
    )
    assert collect_by_key(
        chains, "plan_id", "first_plan_id", "renewals", "chain_plans"
    ) == {
        **{
            name: ("first", renewals, 3)
            for renewals, name in enumerate(["first", "second", "third"])
        },
        **{name: (name, 0, 1) for name in ("ends sooner", "too late", "other owner")},
    }


def test_statements_carry_prior_balance_forward_through_inactive_months(spark):
    payments = [
        payment("before", may(-200)),
        payment("april", may(0), side="sell", amount=Decimal(25)),
    ]
    transactions = create_table_df(
        spark, RAW_TRANSACTIONS, [*payments, payment("after", may(32))]
    )
    march, april, end_month = (date(2025, month, 1) for month in (3, 4, 5))
    statements_df = statements.build_monthly_statements(
        transactions, create_table_df(spark, RAW_PLANS, [plan("p1")]), march, end_month
    )
    assert collect_by_key(
        statements_df, "month", "opening_balance", "sold", "closing_balance"
    ) == {
        march: (10, 0, 10),
        april: (10, 25, -15),
        end_month: (-15, 0, -15),
    }


def test_active_user_is_counted_once_per_rolling_window(spark):
    transactions = create_table_df(
        spark, RAW_TRANSACTIONS, [payment("t1"), payment("t2"), payment("t3", may(3))]
    )
    active_users = savers.count_active_users(
        transactions, create_table_df(spark, RAW_PLANS, [plan("p1")])
    )
    expected = {
        may(day).date(): (int(day in (1, 3)), int(day <= 9), 1) for day in range(1, 33)
    }
    assert (
        collect_by_key(active_users, "date_day", "active_1d", "active_7d", "active_30d")
        == expected
    )
