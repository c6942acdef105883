"""Tests that streams produce the same tables regardless of micro-batch boundaries and failure points."""

from __future__ import annotations

import shutil
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import assert_true, col, lit

from nestegg import tables
from nestegg.buckets import MIN_BUCKET_BYTES_CONF
from nestegg.catalog import get_equivalent_sql
from nestegg.dataset import TRANSACTION_FEED_START, Dataset
from nestegg.models.marts import FACT
from nestegg.streaming import (
    deposits,
    landing,
    monitors,
    queries,
    sessions,
    transactions,
    users,
)
from nestegg.streaming.batches import LostCheckpointError
from nestegg.streaming.folders import STREAMS, FeedFolder
from nestegg.warehouse import Snapshot, Transaction, Warehouse
from tests.compare import assert_same_result, count_scanned_rows, submit_checks, run_sql
from tests.odd_tables import EXPORT_TIMES, odd_tables
from tests.rows import document, collect_by_key, may, payment, plan, write_tables

# Maps each stream to its output table and the built-in query whose SQL defines the expected rows.
STREAM_OUTPUTS = {
    "landing": (landing.LANDED_CHANGES, queries.stream_change_landing),
    "raw-transactions": (tables.RAW_TRANSACTIONS, queries.stream_transaction_upsert),
    "fact": (FACT, queries.stream_fact_maintenance),
    "balances": (transactions.PLAN_BALANCES, queries.stream_plan_balances),
    "users": (users.EXPORTED_USERS, queries.stream_user_sync),
    "hourly-volume": (monitors.HOURLY_VOLUME, queries.stream_hourly_change_volume),
    "silences": (monitors.SILENCES, queries.stream_staleness_alerts),
    "first-deposits": (deposits.FIRST_DEPOSITS, queries.stream_plan_first_deposit),
    "sessions": (sessions.SESSIONS, queries.stream_user_sessions),
}
UNORDERED_FEEDS = (
    tables.TRANSACTION_CHANGES,
    tables.PLAN_CHANGES,
    tables.SOURCE_TRANSACTIONS,
)


class FailingWarehouse(Warehouse):
    """Warehouse that fails a micro-batch once its rows are written, just before or just after the commit."""

    def __init__(self, warehouse: Warehouse, after_commit: bool):
        super().__init__(warehouse.spark, warehouse.root)
        self._after_commit = after_commit

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        in_micro_batch = (
            self.spark.sparkContext.getLocalProperty("streaming.sql.batchId")
            is not None
        )
        with super().transaction() as transaction:
            yield transaction
            if in_micro_batch and not self._after_commit:
                raise InterruptedError("power cut")
        if in_micro_batch:
            raise InterruptedError("power cut")


def make_feed_batch(batch_index: int) -> dict:
    """Return one user export and a proportional slice of each other feed."""
    rows_by_table = odd_tables()
    export_rows = [
        row
        for row in rows_by_table[tables.USER_SNAPSHOTS]
        if row["exported_at"] == EXPORT_TIMES[batch_index]
    ]
    return {
        tables.USER_SNAPSHOTS: export_rows,
        **{
            feed: rows_by_table[feed][batch_index :: len(EXPORT_TIMES)]
            for feed in UNORDERED_FEEDS
        },
    }


def run_stream_to_completion(
    name: str, warehouse: Warehouse, feeds: FeedFolder
) -> None:
    STREAMS[name](warehouse, feeds, None).awaitTermination()


class FailingFeeds(FeedFolder):
    """Feed source that fails a micro-batch while its rows are being read."""

    def stream(self, table):
        return (
            super()
            .stream(table)
            .filter(assert_true(col("change_id") % 5 != 0, "power cut").isNull())
        )


def simulate_stream_failure(
    name: str, warehouse: Warehouse, feeds: FeedFolder, after_commit: bool
) -> None:
    """Fail a stream's next micro-batch. Landing uses Spark's built-in sink, which bypasses warehouse transactions."""
    if name == "landing" and after_commit:
        run_stream_to_completion(name, warehouse, feeds)
        commits_dir = Path(
            urlparse(
                warehouse.resolve(f"_streams/{landing.LANDED_CHANGES.name}/commits")
            ).path
        )
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for file in (
            commits_dir / f"{last_batch_id}",
            commits_dir / f".{last_batch_id}.crc",
        ):
            file.unlink()
        return
    with pytest.raises(StreamingQueryException, match="power cut"):
        run_stream_to_completion(
            name,
            FailingWarehouse(warehouse, after_commit),
            FailingFeeds(feeds.data) if name == "landing" else feeds,
        )


@pytest.fixture(scope="module")
def interrupted_runs(request, spark, strained, odd_folder, tmp_path_factory):
    root_dir = tmp_path_factory.mktemp("feeds")

    def check_stream_recovery(scale: str, name: str) -> None:
        session = spark if scale == "small" else strained
        feed_dir = root_dir / scale / name
        warehouse = Dataset(session, odd_folder).warehouse(*tables.RAW_TABLES)
        feeds = FeedFolder(
            Dataset(session, feed_dir), transactions_since=TRANSACTION_FEED_START
        )
        write_tables(feed_dir, {tables.SOURCE_PLANS: odd_tables()[tables.SOURCE_PLANS]})
        for batch_index, after_commit in enumerate([False, True]):
            write_tables(feed_dir, make_feed_batch(batch_index))
            simulate_stream_failure(name, warehouse, feeds, after_commit)
            run_stream_to_completion(name, warehouse, feeds)
        write_tables(feed_dir, make_feed_batch(2))
        streaming_query = STREAMS[name](
            warehouse, replace(feeds, files_per_batch=1), "1 second"
        )
        streaming_query.processAllAvailable()
        streaming_query.stop()
        write_tables(feed_dir, make_feed_batch(3))
        run_stream_to_completion(name, warehouse, feeds)
        table, reference_query = STREAM_OUTPUTS[name]
        expected = run_sql(odd_folder, get_equivalent_sql(reference_query))
        assert_same_result(
            warehouse.read(table).select(expected.column_names), expected
        )

    yield from submit_checks(request, check_stream_recovery, "scale", "name")


@pytest.mark.parametrize("name", STREAMS)
@pytest.mark.parametrize("scale", ["small", "large"])
def test_output_is_exactly_once_across_restarts_and_batch_boundaries(
    interrupted_runs, scale, name
):
    interrupted_runs[scale, name].result()


@pytest.fixture
def deliver(spark, warehouse, tmp_path: Path):
    """Return a function that appends rows to a feed, runs a stream to completion and reads its output table."""
    feed_dir = write_tables(
        tmp_path / "feeds",
        {tables.SOURCE_PLANS: [plan("p1")], **dict.fromkeys(UNORDERED_FEEDS, [])},
    )

    def append_and_process(name: str, feed: tables.Table, *rows: dict):
        run_stream_to_completion(
            name,
            warehouse,
            FeedFolder(Dataset(spark, write_tables(feed_dir, {feed: rows}))),
        )
        return warehouse.read(STREAM_OUTPUTS[name][0])

    warehouse.create(*tables.RAW_TABLES)
    return append_and_process


def make_transaction_change(
    change_id: int, txn_id: str = "t1", captured_at=may(1), **overrides
) -> dict:
    return payment(txn_id, change_id=change_id, captured_at=captured_at, **overrides)


def test_only_newer_change_restores_deleted_row(deliver):
    feed = tables.TRANSACTION_CHANGES
    assert deliver(
        "fact", feed, make_transaction_change(5, deleted_at=may(2))
    ).isEmpty()
    assert deliver("fact", feed, make_transaction_change(4)).isEmpty()
    assert collect_by_key(
        deliver("fact", feed, make_transaction_change(6, amount=Decimal(3))),
        "txn_id",
        "amount",
    ) == {"t1": 3}


def test_reassigned_transaction_is_removed_from_previous_plan_balance(deliver):
    deliver("balances", tables.TRANSACTION_CHANGES, make_transaction_change(1))
    balances_df = deliver(
        "balances",
        tables.TRANSACTION_CHANGES,
        make_transaction_change(2, plan_id="p2", side="sell"),
    )
    assert collect_by_key(balances_df, "plan_id", "transactions", "balance") == {
        "p2": (1, -10)
    }


def test_late_transaction_merges_two_sessions(deliver):
    feed = tables.SOURCE_TRANSACTIONS
    assert (
        deliver(
            "sessions", feed, payment("t1", may(1)), payment("t2", may(1, hours=1))
        ).count()
        == 2
    )
    merged_df = deliver("sessions", feed, payment("t3", may(1, minutes=30)))
    assert collect_by_key(
        merged_df, "session_start", "session_end", "transactions"
    ) == {may(1): (may(1, hours=1), 3)}


def test_late_change_retracts_staleness_alert(deliver):
    feed = tables.TRANSACTION_CHANGES
    assert (
        deliver(
            "silences",
            feed,
            make_transaction_change(1),
            make_transaction_change(3, captured_at=may(1, hours=2)),
        ).count()
        == 1
    )
    assert deliver(
        "silences", feed, make_transaction_change(2, captured_at=may(1, hours=1))
    ).isEmpty()


def test_earlier_plan_open_time_shifts_deposit_window(deliver):
    deposit_changes = [
        make_transaction_change(day, f"t{day}", may(day)) for day in (2, 6, 9, 12)
    ]
    assert deliver(
        "first-deposits", tables.TRANSACTION_CHANGES, *deposit_changes
    ).isEmpty()
    for opened_at, expected in {may(5): (3, may(6)), may(1): (2, may(2))}.items():
        deposits_df = deliver(
            "first-deposits",
            tables.PLAN_CHANGES,
            plan("p1", change_id=opened_at.day, captured_at=opened_at),
        )
        assert collect_by_key(
            deposits_df, "plan_id", "deposits", "first_deposit_at"
        ) == {"p1": expected}


def test_out_of_order_export_fails_user_stream(deliver):
    deliver(
        "users", tables.USER_SNAPSHOTS, {**document("d1", "u1"), "exported_at": may(2)}
    )
    with pytest.raises(StreamingQueryException, match="ExportOrderError"):
        deliver(
            "users",
            tables.USER_SNAPSHOTS,
            {**document("d1", "u1"), "exported_at": may(1)},
        )


def test_export_split_across_batches_matches_single_batch_result(deliver):
    def make_export_row(doc_id: str, uid: str, state: str, day: int) -> dict:
        return {**document(doc_id, uid, state=state), "exported_at": may(day)}

    batches = [
        [
            make_export_row("d5", "same", "A", 1),
            make_export_row("d6", "moved", "A", 1),
            make_export_row("d1", "same", "outvoted", 2),
        ],
        [
            make_export_row("d5", "same", "A", 2),
            make_export_row("d6", "moved", "B", 2),
            make_export_row("d3", "new", "outvoted", 2),
        ],
        [
            make_export_row("d2", "moved", "outvoted", 2),
            make_export_row("d7", "new", "C", 2),
            make_export_row("d6", "moved", "A", 3),
        ],
    ]
    *_, users_df = (
        deliver("users", tables.USER_SNAPSHOTS, *batch) for batch in batches
    )
    assert collect_by_key(
        users_df, "uid", "state", "extracted_at", "updated_at", "updates"
    ) == {
        "same": ("A", may(1), may(1), 0),
        "moved": ("A", may(1), may(3), 2),
        "new": ("C", may(2), may(2), 0),
    }


@pytest.mark.parametrize("name", ["balances", "fact", "first-deposits"])
def test_small_batch_scans_small_fraction_of_large_tables(
    spark, tmp_path, monkeypatch, name
):
    session, num_rows = spark.newSession(), 20_000
    cluster_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
        MIN_BUCKET_BYTES_CONF: "1",
        "parquet.page.row.count.limit": "100",
    }
    for setting in cluster_conf.items():
        session.conf.set(*setting)
    warehouse = Warehouse(session, tmp_path / "warehouse")
    feed_dir = tmp_path / "feeds"

    def make_large_df(table: tables.Table):
        base_df = session.range(num_rows).withColumns(
            dict.fromkeys(table.columns, lit(None))
        )
        id_columns = dict.fromkeys(
            ["change_id", "txn_id", "plan_id", "customer_uid", "uid"], col("id")
        )
        return table.conform(
            base_df.withColumns(
                {**id_columns, "side": lit("buy"), "captured_at": lit(may(1))}
            )
        )

    for table in tables.RAW_TABLES:
        warehouse.replace(table, make_large_df(table))
    for feed in (tables.PLAN_CHANGES, tables.TRANSACTION_CHANGES):
        make_large_df(feed).write.parquet(str(feed_dir / f"{feed.name}.parquet"))
    run_stream_to_completion(name, warehouse, FeedFolder(Dataset(session, feed_dir)))

    original_read = Snapshot.read
    scanned_row_counts = []

    def spy_read(*args, **kwargs):
        df = original_read(*args, **kwargs)
        scanned_row_counts.append(count_scanned_rows(df))
        return df

    monkeypatch.setattr(Snapshot, "read", spy_read)
    write_tables(
        feed_dir,
        {
            tables.TRANSACTION_CHANGES: [
                make_transaction_change(num_rows, "7", may(2), plan_id="8")
            ]
        },
    )
    run_stream_to_completion(name, warehouse, FeedFolder(Dataset(session, feed_dir)))
    assert 0 < max(scanned_row_counts) < num_rows / 5


@pytest.mark.parametrize("name", ["landing", "fact"])
def test_restart_without_checkpoint_raises_when_output_exists(tmp_path, deliver, name):
    deliver(name, tables.TRANSACTION_CHANGES, make_transaction_change(1))
    shutil.rmtree(tmp_path / "warehouse" / "_streams")
    with pytest.raises(LostCheckpointError):
        deliver(name, tables.TRANSACTION_CHANGES, make_transaction_change(2))
