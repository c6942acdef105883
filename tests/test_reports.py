"""Tests that each warehouse report matches the built-in query of the same name on the same tables."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from nestegg.catalog import discover_queries
from nestegg.dataset import LAST_FULL_MONTH, LAST_LOAD_DATE, Dataset
from nestegg.plans.reports import REPORTS, build_report
from nestegg.tables import RAW_TABLES
from tests.compare import assert_same_result, submit_checks


@pytest.fixture(scope="module")
def compared_reports(request, spark, odd_folder):
    snapshot = Dataset(spark, odd_folder).warehouse(*RAW_TABLES).snapshot()

    def check_report(name: str) -> None:
        as_of_date = (
            LAST_FULL_MONTH if name == "daily_volume_forecast" else LAST_LOAD_DATE
        )
        expected_df = discover_queries()[name](spark, odd_folder)
        if name == "user_monthly_statement":
            expected_df = expected_df.filter(col("month") == LAST_FULL_MONTH)
        assert_same_result(
            build_report(snapshot, name, as_of_date), expected_df.toArrow()
        )

    yield from submit_checks(request, check_report, "name")


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_query(compared_reports, name):
    compared_reports[(name,)].result()
