"""Checks for each built-in query on three datasets, against its equivalent SQL where available."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from nestegg.catalog import get_equivalent_sql, discover_queries
from tests.compare import assert_same_result, get_physical_plan, submit_checks, run_sql

QUERIES = discover_queries()
# These queries have no SQL equivalent. Their results are validated in test_estimates and test_learning.
APPROXIMATE_QUERIES = {
    "approx_active_users",
    "approx_amount_percentiles",
    "daily_volume_forecast",
    "plan_cancellation_model",
    "saver_segments",
    "transaction_anomaly_scores",
    "user_lapse_model",
}


@pytest.fixture(scope="module")
def comparisons(request, spark, strained, data_dir, odd_folder, empty_folder):
    scenarios = {
        "usual": (spark, data_dir / "sf0.01"),
        "odd": (strained, odd_folder),
        "empty": (spark, empty_folder),
    }

    def check_query(tables: str, name: str) -> None:
        session, dataset_dir = scenarios[tables]
        result_df = QUERIES[name](session, str(dataset_dir))
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython",
            get_physical_plan(result_df),
        )
        if name in APPROXIMATE_QUERIES:
            arrow_table = result_df.toArrow()
        else:
            arrow_table = run_sql(dataset_dir, get_equivalent_sql(QUERIES[name]))
            assert_same_result(result_df, arrow_table)
        assert arrow_table.num_rows or tables == "empty"

    yield from submit_checks(request, check_query, "tables", "name")


def test_queries_md_lists_every_query_with_its_docstring():
    markdown = (Path(__file__).parents[1] / "QUERIES.md").read_text("utf-8")
    descriptions = dict(re.findall(r"^\| `(\w+)` \| (.*?) \|", markdown, re.MULTILINE))
    assert descriptions == {name: query.__doc__ for name, query in QUERIES.items()}
