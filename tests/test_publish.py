"""Tests that published models are readable without the library and that a failed publish changes nothing."""

from __future__ import annotations

import json
import subprocess
import sys
from datetime import date
from decimal import Decimal
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException

from nestegg.models.marts import FACT
from nestegg.plans import publish
from nestegg.plans.build import build_models
from nestegg.plans.catch_up import catch_up_models
from nestegg.plans.project import MODELS
from nestegg.plans.publish import publish_marts
from nestegg.plans.upkeep import backfill_fact
from nestegg.sync.runs import sync_all
from nestegg.warehouse import Warehouse
from tests.compare import assert_same_result, get_physical_plan
from tests.rows import document, may, payment, plan, sources

FIRST_RUN_SOURCES = sources(
    [document("d1", "u1", firstName="ada")],
    [plan("p1")],
    [*map(payment, "ab"), payment("c", may(-5))],
)
SECOND_RUN_SOURCES = sources(
    payments=[
        payment("a", amount=Decimal(7), updated_at=may(3)),
        payment("b", deleted_at=may(3)),
    ]
)

EXTERNAL_READER_SCRIPT = """
import json, sys
from pyspark.sql import SparkSession

spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
for statement in filter(str.strip, open(sys.argv[1]).read().split(";")):
    spark.sql(statement)
rows = spark.sql(
    "SELECT txn_id, first_name, int(amount) FROM shop.fact_savings_transactions JOIN shop.dim_users USING (user_key)"
)
print(json.dumps([sorted(rows.collect()), "nestegg" in sys.modules]))
"""


def test_external_application_reads_current_rows_from_published_views(
    strained, tmp_path
):
    warehouse = Warehouse(strained, tmp_path / "warehouse")
    for run_sources, run_time in (
        (FIRST_RUN_SOURCES, may(2)),
        (SECOND_RUN_SOURCES, may(4)),
    ):
        sync_all(warehouse, run_sources, run_time)
        catch_up_models(warehouse, run_time)
    publish_marts(warehouse, "shop")
    backfill_fact(
        warehouse,
        sources(payments=[payment("d", may(-5))]).transactions,
        date(2025, 4, 1),
        date(2025, 4, 1),
    )
    script_uri = publish_marts(warehouse, "shop")
    snapshot = warehouse.snapshot()

    for model in MODELS:
        published_df = strained.table(f"shop.{model.name}")
        expected_df = model.read(snapshot)
        assert published_df.dtypes == expected_df.dtypes
        assert_same_result(
            published_df.drop(*publish.COMPUTED_ON_READ),
            expected_df.drop(*publish.COMPUTED_ON_READ).toArrow(),
        )
    assert "Exchange" not in get_physical_plan(strained.table(f"shop.{FACT.name}"))
    assert len(strained.catalog.listTables("shop_files", "stg_users_*")) == 1

    command = [sys.executable, "-c", EXTERNAL_READER_SCRIPT, urlparse(script_uri).path]
    stdout = subprocess.run(
        command, cwd=tmp_path, capture_output=True, text=True, check=True, timeout=300
    ).stdout
    assert json.loads(stdout.splitlines()[-1]) == [
        [["a", "Ada", 7], ["d", "Ada", 10]],
        False,
    ]


def test_publish_failure_on_last_view_preserves_previous_version(
    spark, warehouse, monkeypatch
):
    sync_all(warehouse, FIRST_RUN_SOURCES, may(2))
    build_models(warehouse)
    script_uri = publish_marts(warehouse, "fragile")
    original_sql = warehouse.files.read_text(script_uri)
    warehouse.replace(FACT, warehouse.read(FACT).limit(0))
    monkeypatch.setitem(publish.COMPUTED_ON_READ, "staleness", "no_such_column")
    with pytest.raises(AnalysisException):
        publish_marts(warehouse, "fragile")
    assert (
        spark.table(f"fragile.{FACT.name}").count() == 3
        and warehouse.files.read_text(script_uri) == original_sql
    )
