"""Registry of named streams for feeds that arrive as Parquet files under one folder."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from nestegg.dataset import Dataset
from nestegg.functions.times import EPOCH
from nestegg.streaming import deposits, landing, monitors, sessions, transactions, users
from nestegg.tables import (
    PLAN_CHANGES,
    SOURCE_PLANS,
    SOURCE_TRANSACTIONS,
    TRANSACTION_CHANGES,
    USER_SNAPSHOTS,
    Table,
)
from nestegg.warehouse import Warehouse


@dataclass(frozen=True)
class FeedFolder:
    """Input settings: the dataset, the file limit per batch and the time from which the transaction feed is complete."""

    data: Dataset
    files_per_batch: int | None = None
    transactions_since: datetime = EPOCH

    def stream(self, table: Table) -> DataFrame:
        return self.data.stream(table, self.files_per_batch)


# Starts or resumes a stream into a warehouse. Takes a trigger interval, or None to process available data and stop.
Start = Callable[[Warehouse, FeedFolder, str | None], StreamingQuery]


def _make_single_feed_starter(
    job: Callable[..., StreamingQuery], table: Table
) -> Start:
    return lambda warehouse, feeds, every: job(warehouse, feeds.stream(table), every)


def _start_silence_alerts(
    warehouse: Warehouse, feeds: FeedFolder, every: str | None
) -> StreamingQuery:
    monitored_feeds = {
        table.name: feeds.stream(table) for table in (PLAN_CHANGES, TRANSACTION_CHANGES)
    }
    return monitors.alert_on_silence(warehouse, monitored_feeds, every)


def _start_first_deposits(
    warehouse: Warehouse, feeds: FeedFolder, every: str | None
) -> StreamingQuery:
    change_streams = feeds.stream(PLAN_CHANGES), feeds.stream(TRANSACTION_CHANGES)
    return deposits.track_first_deposits(
        warehouse, *change_streams, feeds.transactions_since, every
    )


def _start_sessions(
    warehouse: Warehouse, feeds: FeedFolder, every: str | None
) -> StreamingQuery:
    transaction_stream = feeds.stream(SOURCE_TRANSACTIONS)
    return sessions.sessionize_transactions(
        warehouse, transaction_stream, feeds.data.read(SOURCE_PLANS), every
    )


STREAMS: dict[str, Start] = {
    "landing": _make_single_feed_starter(landing.land_changes, TRANSACTION_CHANGES),
    "raw-transactions": _make_single_feed_starter(
        transactions.keep_raw_current, TRANSACTION_CHANGES
    ),
    "fact": _make_single_feed_starter(
        transactions.keep_fact_current, TRANSACTION_CHANGES
    ),
    "balances": _make_single_feed_starter(
        transactions.keep_balances_current, TRANSACTION_CHANGES
    ),
    "users": _make_single_feed_starter(users.sync_exports, USER_SNAPSHOTS),
    "hourly-volume": _make_single_feed_starter(
        monitors.count_changes_hourly, TRANSACTION_CHANGES
    ),
    "silences": _start_silence_alerts,
    "first-deposits": _start_first_deposits,
    "sessions": _start_sessions,
}
