"""Sync all sources in a single run."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from nestegg.sources import SavingsSources
from nestegg.sync.control import SyncResult, initialize, run_loads
from nestegg.sync.relational import get_table_syncs, build_table_loaders
from nestegg.sync.users import build_user_loaders
from nestegg.warehouse import Warehouse

STORES = ("users", "tables")


def sync_all(
    warehouse: Warehouse,
    sources: SavingsSources,
    run_time: datetime,
    lookback: timedelta | None = None,
    stores: Sequence[str] = STORES,
) -> list[SyncResult]:
    """Initialize the warehouse if needed, then sync users, plans and transactions in a single commit.

    The sources may receive concurrent writes. If ``run_time`` is captured before this call and ``lookback`` is left
    at its default (each database's commit lag), rows committed during the run are loaded by this run or the next.
    """
    initialize(warehouse, run_time)
    loaders_by_store = {
        "users": build_user_loaders(sources.users, run_time),
        "tables": build_table_loaders(get_table_syncs(sources), run_time, lookback),
    }
    return run_loads(
        warehouse, run_time, *(loaders_by_store[store] for store in stores)
    )
