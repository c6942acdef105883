"""Tests for incremental syncs across multiple runs, including failure recovery."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameReader
from pyspark.sql.functions import coalesce, lit

from nestegg.dataset import SOURCES_READ_AT, Dataset
from nestegg.functions.times import EPOCH
from nestegg.operators.changes import changed_after
from nestegg.sources import SchemaDriftError
from nestegg.sources.databases import JdbcSource
from nestegg.sync import control, relational, users
from nestegg.sync.control import PLANS_SOURCE, TRANSACTIONS_SOURCE, USERS_SOURCE
from nestegg.sync.extracts import export_changes
from nestegg.sync.runs import sync_all
from nestegg.tables import (
    CONTROL,
    RAW_PLANS,
    RAW_TABLES,
    RAW_TRANSACTIONS,
    RAW_USERS,
    SOURCE_TRANSACTIONS,
)
from tests.rows import (
    DataFrameSource,
    UnreachableSource,
    document,
    create_table_df,
    collect_by_key,
    may,
    payment,
    plan,
    sources,
)


def progress(warehouse) -> dict:
    columns = [
        "last_extracted_timestamp",
        "last_extraction_status",
        "records_extracted",
    ]
    return collect_by_key(warehouse.read(CONTROL), "source_name", *columns)


def get_table_versions(warehouse, tables=(*RAW_TABLES, CONTROL)) -> list:
    return list(map(warehouse.snapshot().layout, tables))


def loaded(warehouse, *columns) -> dict:
    return collect_by_key(warehouse.read(RAW_TRANSACTIONS), "txn_id", *columns)


def outcomes(result) -> tuple:
    return tuple(result.outcomes.select(*control.OUTCOMES).first())


def make_default_payments(*txn_ids) -> list[dict]:
    return list(map(payment, txn_ids))


def sync_tables(warehouse, given, run_time, **options):
    return relational.sync_tables(
        warehouse, relational.get_table_syncs(given), run_time, **options
    )


@pytest.fixture
def ready(warehouse):
    control.initialize(warehouse, may(1))
    return warehouse


def test_initialize_creates_tables_and_seeds_control_rows_idempotently(ready):
    assert progress(ready) == dict.fromkeys(
        control.SOURCE_NAMES, (EPOCH, "never_run", 0)
    )
    assert [dict(ready.read(table).dtypes) for table in RAW_TABLES] == [
        table.columns for table in RAW_TABLES
    ]
    versions_before = get_table_versions(ready)
    control.initialize(ready, may(9))
    assert get_table_versions(ready) == versions_before


def test_user_sync_upserts_without_deleting(ready):
    initial_docs = [
        document("d1", "same", state="A"),
        document("d2", "moved", state="A"),
        document("d3", "gone"),
    ]
    users.sync_users(ready, sources(initial_docs).users, may(2))
    changed_docs = [
        document("d2", "moved", state="B"),
        document("d9", "moved", state="C"),
        document("d5", "new"),
    ]
    updated_sources = sources(
        [document("d8", "same", state="A"), *changed_docs, document("d6", "")]
    )
    result = users.sync_users(ready, updated_sources.users, may(3))
    assert collect_by_key(
        ready.read(RAW_USERS), "uid", "state", "extracted_at", "updated_at"
    ) == {
        "same": ("A", may(2), may(2)),
        "moved": ("C", may(2), may(3)),
        "gone": (None, may(2), may(2)),
        "new": (None, may(3), may(3)),
    }
    assert outcomes(result) == (1, 1, 1, 2)
    assert progress(ready)[USERS_SOURCE] == (may(3), "success", 5)
    versions_before = get_table_versions(ready, RAW_TABLES)
    assert outcomes(users.sync_users(ready, updated_sources.users, may(4))) == (
        0,
        0,
        3,
        2,
    )
    assert get_table_versions(ready, RAW_TABLES) == versions_before


def test_watermark_advances_for_empty_tables_but_not_for_empty_collection(ready):
    versions_before = get_table_versions(ready, RAW_TABLES)
    sync_all(ready, sources(), may(2))
    assert get_table_versions(ready, RAW_TABLES) == versions_before
    assert progress(ready) == {
        USERS_SOURCE: (EPOCH, "never_run", 0),
        PLANS_SOURCE: (may(2), "success", 0),
        TRANSACTIONS_SOURCE: (may(2), "success", 0),
    }


def test_rejected_documents_are_quarantined_with_raw_text(spark, warehouse):
    # The last document is intentionally truncated JSON.
    documents = [
        document("d1", "a"),
        document("d2", "a"),
        document("d3", None),
        {"doc_id": "d4", "document": '{"U'},
    ]
    users.ingest_documents(warehouse, sources(documents).users.read(spark))
    assert collect_by_key(
        warehouse.read(users.ACCEPTED_DOCUMENTS), "doc_id", "uid"
    ) == {"d2": "a"}
    assert collect_by_key(
        warehouse.read(users.QUARANTINED_DOCUMENTS), "document", "outcome"
    ) == {
        documents[0]["document"]: "superseded",
        documents[2]["document"]: "no_uid",
        documents[3]["document"]: "malformed",
    }


def test_table_sync_loads_only_rows_changed_after_watermark(ready):
    sync_tables(
        ready,
        sources(
            payments=make_default_payments("edited", "deleted", "silent", "purged")
        ),
        may(2),
    )
    updated_payments = [
        payment("edited", amount=None, updated_at=may(3)),
        payment("deleted", deleted_at=may(3)),
        payment("silent", amount=Decimal(99)),
        payment("new", may(3)),
        payment("at the watermark", may(2)),
        payment("unstamped", None),
    ]
    _, result = sync_tables(ready, sources(payments=updated_payments), may(4))
    assert loaded(ready, "amount", "deleted_at", "extracted_at") == {
        "edited": (None, None, may(4)),
        "deleted": (10, may(3), may(4)),
        "silent": (10, None, may(2)),
        "purged": (10, None, may(2)),
        "new": (10, None, may(4)),
    }
    assert (result.previous_watermark, outcomes(result)) == (may(2), (1, 2, 0, 0))
    assert progress(ready)[TRANSACTIONS_SOURCE] == (may(4), "success", 3)


def test_lookback_loads_backdated_rows_and_skips_unchanged_rows(ready):
    sync_tables(
        ready, sources(payments=make_default_payments("same", "silent")), may(2)
    )
    updated_payments = [
        payment("same"),
        payment("silent", side=None),
        payment("back-dated"),
        payment("too old", may(-5)),
    ]
    _, result = sync_tables(
        ready, sources(payments=updated_payments), may(3), lookback=timedelta(days=7)
    )
    assert loaded(ready, "extracted_at") == {
        "same": may(2),
        "silent": may(3),
        "back-dated": may(3),
    }
    assert outcomes(result) == (1, 1, 1, 0)
    with pytest.raises(ValueError, match="lookback"):
        sync_tables(ready, sources(), may(4), lookback=timedelta(days=-1))


def test_missing_control_row_defaults_to_epoch_and_is_not_created(warehouse):
    control.initialize(warehouse, may(1), ["retired"])
    sync_tables(
        warehouse,
        sources(payments=[payment("t1"), payment("at the epoch", EPOCH)]),
        may(2),
    )
    assert loaded(warehouse, "extracted_at") == {"t1": may(2)}
    assert progress(warehouse) == {"retired": (EPOCH, "never_run", 0)}


@pytest.mark.parametrize("failing", ["users", "plans", "transactions"])
def test_source_failure_rolls_back_entire_sync(ready, failing):
    healthy_sources = sources([document("d1", "u1")], [plan("p1")], [payment("t1")])
    versions_before = get_table_versions(ready)
    with pytest.raises(ConnectionError):
        sync_all(
            ready, replace(healthy_sources, **{failing: UnreachableSource()}), may(2)
        )
    assert get_table_versions(ready) == versions_before
    assert [result.written for result in sync_all(ready, healthy_sources, may(3))] == [
        1,
        1,
        1,
    ]


def test_sync_fails_on_schema_drift_or_duplicate_key(spark, ready):
    versions_before = get_table_versions(ready)
    source_df = create_table_df(spark, SOURCE_TRANSACTIONS, [payment("t1")])
    with pytest.raises(SchemaDriftError, match="channel"):
        sync_tables(
            ready,
            replace(
                sources(),
                transactions=DataFrameSource(source_df.withColumn("channel", lit(1))),
            ),
            may(2),
        )
    with pytest.raises(relational.DuplicateKeyError):
        sync_tables(
            ready,
            sources(plans=[plan("p1")], payments=make_default_payments("t1", "t1")),
            may(2),
        )
    assert get_table_versions(ready) == versions_before


def test_task_retries_do_not_lose_or_duplicate_rows(spark, ready):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    source_df = create_table_df(
        spark, SOURCE_TRANSACTIONS, make_default_payments(*"abcdefgh")
    )
    flaky_source = DataFrameSource(
        source_df.mapInArrow(fail_first_attempt, source_df.schema)
    )
    sync_tables(ready, replace(sources(), transactions=flaky_source), may(2))
    assert loaded(ready, "extracted_at") == dict.fromkeys("abcdefgh", may(2))
    assert progress(ready)[TRANSACTIONS_SOURCE] == (may(2), "success", 8)


def test_rows_committed_during_sync_are_loaded_by_next_run(
    spark, warehouse, monkeypatch
):
    committed_rows = [payment("seen", may(2, minutes=-20))]
    monkeypatch.setattr(
        DataFrameReader,
        "jdbc",
        lambda *_, **__: create_table_df(spark, SOURCE_TRANSACTIONS, committed_rows),
    )
    live_sources = replace(
        sources(), transactions=JdbcSource("jdbc:none", "payments", "txn_id")
    )
    sync_all(warehouse, live_sources, may(2))
    committed_rows += [
        payment("slow commit", may(2, seconds=-1)),
        payment("during the run", may(2, seconds=1)),
    ]
    sync_all(warehouse, live_sources, may(3))
    assert loaded(warehouse, "extracted_at") == {
        "seen": may(2),
        "slow commit": may(3),
        "during the run": may(3),
    }


@pytest.mark.parametrize(
    ("lookback", "loses_rows"), [(None, False), (timedelta(0), True)]
)
def test_late_commits_are_missed_only_without_commit_lag_lookback(
    spark, ready, data_dir, monkeypatch, lookback, loses_rows
):
    final_df = Dataset(spark, data_dir / "sf0.1").read(SOURCE_TRANSACTIONS)
    first_run_time = SOURCES_READ_AT - timedelta(hours=6)
    is_uncommitted = coalesce(
        changed_after(first_run_time - timedelta(minutes=50)), lit(False)
    )
    jdbc_reads = iter([final_df.filter(~is_uncommitted), final_df])
    monkeypatch.setattr(DataFrameReader, "jdbc", lambda *_, **__: next(jdbc_reads))
    live_sources = replace(
        sources(), transactions=JdbcSource("jdbc:none", "payments", "txn_id")
    )
    for run_time in (first_run_time, SOURCES_READ_AT):
        sync_tables(ready, live_sources, run_time, lookback=lookback)
    assert (
        ready.read(RAW_TRANSACTIONS).count()
        < final_df.filter(changed_after(EPOCH)).count()
    ) == loses_rows


def test_reload_replaces_both_tables_atomically(ready):
    sync_tables(ready, sources(plans=[plan("old")], payments=[payment("old")]), may(2))
    versions_before = get_table_versions(ready)
    updated_sources = sources(
        plans=[plan("new")], payments=[payment("unstamped", None)]
    )
    failing_sources = replace(updated_sources, transactions=UnreachableSource())
    with pytest.raises(ConnectionError):
        relational.reload_tables(
            ready, relational.get_table_syncs(failing_sources), may(3)
        )
    assert get_table_versions(ready) == versions_before
    relational.reload_tables(ready, relational.get_table_syncs(updated_sources), may(4))
    assert collect_by_key(ready.read(RAW_PLANS), "plan_id", "extracted_at") == {
        "new": may(4)
    }
    assert loaded(ready, "extracted_at") == {"unstamped": may(4)}


def test_repair_writes_only_changed_rows_and_ignores_empty_source(ready):
    initial_payments = [
        *make_default_payments("same", "silent", "purged"),
        payment("deleted, then purged", deleted_at=may(1)),
    ]
    sync_tables(ready, sources(plans=[plan("p1")], payments=initial_payments), may(2))
    updated_sources = sources(
        payments=[
            payment("same"),
            payment("silent", side=None),
            payment("unstamped", None),
        ]
    )
    for day in (3, 4):
        relational.repair_tables(
            ready, relational.get_table_syncs(updated_sources), may(day)
        )
    assert loaded(ready, "side", "deleted_at", "extracted_at") == {
        "same": ("buy", None, may(2)),
        "silent": (None, None, may(3)),
        "unstamped": ("buy", None, may(3)),
        "purged": ("buy", may(3), may(3)),
        "deleted, then purged": ("buy", may(1), may(2)),
    }
    assert collect_by_key(ready.read(RAW_PLANS), "plan_id", "deleted_at") == {
        "p1": None
    }


def test_append_preserves_existing_rows_and_is_idempotent(ready):
    sync_tables(ready, sources(payments=[payment("old")]), may(2))
    _, table_sync = relational.get_table_syncs(
        sources(payments=[payment("old", side="sell"), payment("new", None)])
    )
    assert [
        relational.append_new_rows(ready, table_sync, may(day)) for day in (3, 4)
    ] == [1, 0]
    assert loaded(ready, "side", "extracted_at") == {
        "old": ("buy", may(2)),
        "new": ("buy", may(3)),
    }


def test_export_files_are_sorted_by_change_time(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = create_table_df(
        session,
        RAW_TRANSACTIONS,
        [payment(f"t{i:03d}", may(2 + i * 7 % 10)) for i in range(200)],
    )
    export_changes(df, ["txn_id"], may(2), str(tmp_path / "export"))
    files = sorted((tmp_path / "export").glob("*.parquet"))
    rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    assert len(files) > 1 and [row["position"] for row in rows] == list(range(1, 181))
    assert rows == sorted(rows, key=lambda row: (row["change_time"], row["txn_id"]))
