"""The end-to-end nightly pipeline, from source ingestion to tested marts."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime, timedelta
from enum import StrEnum
from functools import partial

from nestegg.models.monitoring import raw_freshness
from nestegg.plans.build import build_models, run_data_tests
from nestegg.plans.catch_up import catch_up_models
from nestegg.plans.project import MODELS
from nestegg.plans.publish import publish_marts
from nestegg.quality.expectations import Outcome
from nestegg.session import run_concurrently
from nestegg.sources import SavingsSources
from nestegg.sync.control import SyncResult
from nestegg.sync.runs import sync_all
from nestegg.tables import RAW_TABLES
from nestegg.warehouse import Snapshot, Warehouse

log = logging.getLogger(__name__)


class Refresh(StrEnum):
    """How a run refreshes the staged transactions and the fact table."""

    INCREMENTAL = "incremental"
    """Load only rows newer than those already stored. Cheapest, but older fact rows can become stale."""
    EXACT = "exact"
    """Apply everything loaded since the last exact run. The result matches a full refresh."""
    FULL = "full"


@dataclass(frozen=True)
class NightlyRunResult:
    """A run's sync results, data test results, and the staleness of each raw table at run time."""

    syncs: list[SyncResult]
    tests: list[Outcome]
    staleness: dict[str, timedelta | None]


def run_nightly(
    warehouse: Warehouse,
    sources: SavingsSources,
    run_time: datetime,
    refresh_mode: Refresh = Refresh.INCREMENTAL,
    lookback: timedelta | None = None,
    publish_as: str | None = None,
) -> NightlyRunResult:
    """Sync the sources, build the models, test them and check freshness, on a new or an existing warehouse.

    Test failures are reported but do not abort the run. Every step commits atomically, so an interrupted
    run is safe to retry. If ``publish_as`` is set, the models are published as views in that database.
    """
    sync_results = sync_all(warehouse, sources, run_time, lookback)
    if refresh_mode == Refresh.EXACT:
        snapshot = catch_up_models(warehouse, run_time)
    else:
        snapshot = build_models(warehouse, full_refresh=refresh_mode == Refresh.FULL)
    warehouse.fold(
        *RAW_TABLES, *(model.table for model in MODELS if model.table), only_if_due=True
    )
    checks = partial(run_data_tests, snapshot), partial(
        check_staleness, snapshot, run_time
    )
    result = NightlyRunResult(sync_results, *run_concurrently(warehouse.spark, *checks))
    if publish_as:
        publish_marts(warehouse, publish_as)
    return result


def check_staleness(
    stored: Snapshot, check_time: datetime
) -> dict[str, timedelta | None]:
    """Log and return the age of each raw table's latest load, or None for a table with no loads."""
    staleness_by_table = dict(
        raw_freshness(stored, check_time).select("table_name", "staleness").collect()
    )
    for table_name, staleness in staleness_by_table.items():
        log.info("age of the newest load of %s: %s", table_name, staleness)
    return staleness_by_table
