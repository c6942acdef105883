"""End-to-end tests for model builds and nightly runs."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

import pytest

from nestegg.models.marts import DIM_DATE, DIM_USERS, FACT
from nestegg.models.staging import STAGED_TRANSACTIONS
from nestegg.plans import project
from nestegg.plans.build import build_gated, build_models, run_data_tests
from nestegg.plans.catch_up import catch_up_models
from nestegg.plans.nightly import Refresh, run_nightly
from nestegg.plans.upkeep import compact_tables, refresh_user_keys
from nestegg.sync.relational import reload_tables, get_table_syncs
from nestegg.sync.runs import sync_all
from nestegg.tables import RAW_PLANS, RAW_TABLES, RAW_TRANSACTIONS, RAW_USERS
from nestegg.warehouse import Warehouse
from tests.compare import assert_same_result
from tests.rows import (
    document,
    create_table_df,
    collect_by_key,
    may,
    payment,
    plan,
    sources,
    user,
)

FIRST_RUN_SOURCES = sources([document("d1", "u1")], [plan("p1")], [payment("t1")])
SECOND_RUN_SOURCES = sources(
    [document("d1", "u1", state="Moved")],
    [plan("p1")],
    [payment("t1"), payment("t2", may(3))],
)


def populate_warehouse(warehouse, users=(user("u1"),), payments=(payment("t1"),)):
    for table, rows in {
        RAW_USERS: users,
        RAW_PLANS: [plan("p1")],
        RAW_TRANSACTIONS: payments,
    }.items():
        warehouse.replace(table, create_table_df(warehouse.spark, table, rows))
    return warehouse


def failures(test_results) -> list[tuple]:
    return [tuple(result) for result in test_results if not result.passed]


def test_tables_are_built_after_their_upstream_dependencies():
    step_by_model = {
        model.name: i
        for i, step in enumerate(project.BUILD_STEPS)
        for model in step
        if model.store
    }
    names = [model.name for model in project.MODELS]
    for model in project.MODELS:
        assert set(model.upstream) <= set(names[: names.index(model.name)])
        assert all(
            step_by_model[name] < step_by_model[model.name]
            for name in model.upstream
            if name in step_by_model
        )


def test_all_models_are_queryable_by_name_after_build(spark, warehouse):
    build_models(populate_warehouse(warehouse))
    row_counts = {
        model.name: spark.table(model.name).count() for model in project.MODELS
    }
    assert row_counts == dict.fromkeys(row_counts, 1) | {
        "dim_date": 4_018,
        "data_freshness": 3,
    }


def test_selected_model_is_built_with_only_its_missing_dependencies(warehouse):
    users_only = build_models(populate_warehouse(warehouse), [DIM_USERS.name])
    assert not users_only.exists(STAGED_TRANSACTIONS)
    snapshot = build_models(warehouse, [FACT.name])
    assert snapshot.read(FACT).count() == 1 and not snapshot.exists(DIM_DATE)
    assert snapshot.layout(DIM_USERS) == users_only.layout(DIM_USERS)
    with pytest.raises(ValueError, match="stg_savings_plans"):
        build_models(warehouse, ["stg_savings_plans"])


def test_models_are_selected_by_layer_and_unmatched_selector_aborts_build(warehouse):
    assert not build_models(
        populate_warehouse(warehouse), ["monitoring.data_freshness"]
    ).exists(STAGED_TRANSACTIONS)
    with pytest.raises(ValueError, match="staging.dim_users"):
        build_models(warehouse, ["marts", "staging.dim_users"])
    snapshot = build_models(warehouse, ["staging"])
    assert snapshot.exists(STAGED_TRANSACTIONS) and not snapshot.exists(DIM_USERS)


def test_gated_build_passes_all_data_tests_on_clean_data(warehouse):
    result = build_gated(populate_warehouse(warehouse))
    assert (
        result.succeeded
        and len(result.tests) == 13
        and warehouse.snapshot().exists(FACT)
    )


@pytest.mark.parametrize(
    ("flaw", "failing"),
    [
        (
            {"payments": [payment("t1", amount=None, deleted_at=may(2))]},
            STAGED_TRANSACTIONS,
        ),
        ({"users": [user("u1", extracted_at=None, updated_at=None)]}, DIM_USERS),
    ],
)
def test_failing_model_is_persisted_but_downstream_models_are_skipped(
    warehouse, flaw, failing
):
    result = build_gated(populate_warehouse(warehouse, **flaw))
    non_passing = {
        name: status for name, status in result.statuses.items() if status != "passed"
    }
    assert (
        non_passing == {failing.name: "failed", FACT.name: "skipped"}
        and not result.succeeded
    )
    assert warehouse.snapshot().exists(failing) and not warehouse.snapshot().exists(
        FACT
    )


def test_user_update_leaves_stale_fact_keys_until_refreshed(warehouse):
    first_run = run_nightly(warehouse, FIRST_RUN_SOURCES, may(2))
    assert failures(first_run.tests) == [] and set(first_run.staleness.values()) == {
        timedelta(0)
    }
    second_run = run_nightly(warehouse, SECOND_RUN_SOURCES, may(4))
    assert failures(second_run.tests) == [(FACT.name, "user_key", "relationships", 1)]
    assert [second_run.staleness[table.name].days for table in RAW_TABLES] == [2, 2, 0]
    fact_before = warehouse.read(FACT).drop("user_key").toArrow()
    repaired_keys = collect_by_key(
        refresh_user_keys(warehouse), "txn_id", "new_user_key", "reason"
    )
    assert repaired_keys == {"t1": ("u1_20250504000000", "stale")}
    assert_same_result(warehouse.read(FACT).drop("user_key"), fact_before)
    assert (
        failures(run_data_tests(warehouse.snapshot(), [FACT.name])) == []
        and refresh_user_keys(warehouse).isEmpty()
    )


def test_run_interrupted_during_build_can_be_retried(warehouse, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(project, "load_fact", raise_interrupted)
        run_nightly(warehouse, FIRST_RUN_SOURCES, may(2))
    assert not warehouse.snapshot().exists(STAGED_TRANSACTIONS)
    assert failures(run_nightly(warehouse, FIRST_RUN_SOURCES, may(3)).tests) == []
    assert collect_by_key(warehouse.read(FACT), "txn_id", "user_key") == {
        "t1": "u1_20250502000000"
    }


def test_exact_mode_rerun_with_same_timestamp_loads_new_rows(warehouse):
    run_nightly(warehouse, FIRST_RUN_SOURCES, may(2), Refresh.EXACT)
    run_nightly(warehouse, SECOND_RUN_SOURCES, may(2), Refresh.EXACT)
    assert set(collect_by_key(warehouse.read(FACT), "txn_id")) == {"t1", "t2"}


def test_exact_mode_deletes_rows_removed_by_reload(warehouse):
    run_nightly(warehouse, SECOND_RUN_SOURCES, may(4), Refresh.EXACT)
    reload_tables(warehouse, get_table_syncs(FIRST_RUN_SOURCES), may(5))
    run_nightly(warehouse, FIRST_RUN_SOURCES, may(6), Refresh.EXACT)
    incremental_df = warehouse.read(FACT)
    assert_same_result(
        incremental_df, build_models(warehouse, full_refresh=True).read(FACT).toArrow()
    )
    assert set(collect_by_key(incremental_df, "txn_id")) == {"t1"}


def test_exact_mode_matches_full_refresh_after_compaction(strained, tmp_path):
    warehouse = Warehouse(strained, tmp_path)
    per_plan_payments = [
        payment(name, plan_id=name)
        for name in ("sold", "abandoned", "late plan", "late user")
    ]
    initial_sources = sources(
        [document("d1", "u1"), document("d2", "u2")],
        [plan("p1"), plan("sold"), plan("abandoned"), plan("late user", "u3")],
        [
            *per_plan_payments,
            payment("rekeyed"),
            payment("fixed"),
            payment("deleted"),
            payment("back", deleted_at=may(1)),
        ],
    )
    owners = {"sold": "u2", "abandoned": None, "late plan": "u2"}
    updates = {
        "fixed": {"amount": Decimal(7)},
        "deleted": {"deleted_at": may(3)},
        "back": {},
        "late": {},
    }
    updated_sources = sources(
        [
            document("d1", "u1", state="Moved"),
            document("d2", "u2"),
            document("d3", "u3"),
        ],
        [plan(name, owner, updated_at=may(3)) for name, owner in owners.items()],
        [
            payment(name, updated_at=may(3), **values)
            for name, values in updates.items()
        ],
    )
    run_nightly(warehouse, initial_sources, may(2), Refresh.EXACT)
    compact_tables(warehouse)
    assert warehouse.snapshot().layout(STAGED_TRANSACTIONS).buckets
    sync_all(warehouse, updated_sources, may(4))
    assert failures(run_data_tests(catch_up_models(warehouse, may(4)))) == []
    incremental_snapshot = warehouse.snapshot()
    rebuilt_snapshot = build_models(warehouse, full_refresh=True)
    for table in (STAGED_TRANSACTIONS, FACT):
        assert incremental_snapshot.layout(table).changes
        assert_same_result(
            incremental_snapshot.read(table), rebuilt_snapshot.read(table).toArrow()
        )
