"""Recovery drill using fault injection. Run it on a clone of the warehouse."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from nestegg.operators.frames import union_by_name
from nestegg.sync.control import get_load_status
from nestegg.sync.relational import TableSync, sync_tables
from nestegg.warehouse import Warehouse

log = logging.getLogger(__name__)


class InjectedFailure(RuntimeError):
    """Raised by the drill to simulate a sync failure."""


class _FailingSource:
    def read(self, spark: SparkSession) -> DataFrame:
        raise InjectedFailure("stopped before the last table")


def run_recovery_drill(
    warehouse: Warehouse,
    tables: Sequence[TableSync],
    failure_time: datetime,
    restart_time: datetime,
) -> DataFrame:
    """Fail a sync before its last table, rerun it, and return the load status visible to readers after each ``stage``."""
    try:
        sync_tables(
            warehouse,
            [*tables[:-1], replace(tables[-1], source=_FailingSource())],
            failure_time,
        )
    except InjectedFailure as error:
        log.warning("the sync of %s failed: %s", failure_time, error)
    reopened_warehouse = Warehouse(warehouse.spark, warehouse.root)
    snapshots = {"stopped": reopened_warehouse.snapshot()}
    sync_tables(reopened_warehouse, tables, restart_time)
    snapshots["restarted"] = reopened_warehouse.snapshot()
    targets = {table.control_name: table.target for table in tables}
    return union_by_name(
        get_load_status(snapshot, targets).withColumn("stage", lit(stage))
        for stage, snapshot in snapshots.items()
    )
