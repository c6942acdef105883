"""Tests that approximate aggregates match exact results within their error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from nestegg.analytics import queries
from nestegg.analytics.estimates import PERCENTILES
from nestegg.catalog import expand_sql_fragments
from tests.compare import run_sql
from tests.rows import collect_records


@pytest.fixture(scope="module", params=["usual", "odd"])
def folder(request, data_dir, odd_folder) -> str:
    return str(data_dir / "sf0.1" if request.param == "usual" else odd_folder)


@pytest.fixture(scope="module")
def live(folder) -> list[dict]:
    return run_sql(folder, expand_sql_fragments("{{live_transactions}}")).to_pylist()


def test_approx_active_users_are_within_five_percent(spark, folder, live):
    users_by_period = {}
    for row in live:
        if (month := row["month"]) and row["user_id"] is not None:
            quarter = month.replace(month=month.month - (month.month - 1) % 3)
            for period in {
                "month": month,
                "quarter": quarter,
                "year": month.replace(month=1),
            }.items():
                users_by_period.setdefault(period, []).append(row["user_id"])
    estimates = collect_records(queries.approx_active_users(spark, folder))
    assert len(estimates) == len(users_by_period)
    for row in estimates:
        users = users_by_period[row["period_type"], row["period_start"]]
        assert row["transactions"] == len(users)
        assert row["approx_users"] == pytest.approx(len(set(users)), rel=0.05, abs=2)


def test_approx_percentiles_are_observed_amounts_within_rank_tolerance(
    spark, folder, live
):
    amounts_by_group = {}
    for row in live:
        if row["amount"] is not None:
            amounts_by_group.setdefault((row["currency"], row["side"]), []).append(
                row["amount"]
            )
    estimates = collect_records(queries.approx_amount_percentiles(spark, folder))
    assert len(estimates) == len(amounts_by_group)
    for row in estimates:
        amounts = sorted(amounts_by_group[row["currency"], row["side"]])
        assert (row["transactions"], row["min_amount"], row["max_amount"]) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        tolerance = len(amounts) / 1_000 + 1
        for name, quantile in PERCENTILES.items():
            min_rank = bisect_left(amounts, row[name]) + 1
            max_rank = bisect_right(amounts, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(amounts)
                <= max_rank + tolerance
            )
