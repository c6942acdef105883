"""Run the savings warehouse's jobs. A command exits with status 1 if a data test or a freshness check fails."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from nestegg.catalog import discover_queries
from nestegg.dataset import Dataset
from nestegg.functions.times import EPOCH, as_utc, now
from nestegg.plans.build import (
    build_gated,
    build_models,
    list_test_failures,
    count_model_rows,
    register_models,
    run_data_tests,
)
from nestegg.plans.nightly import Refresh, check_staleness, run_nightly
from nestegg.plans.publish import publish_marts
from nestegg.plans.reports import REPORTS, build_report
from nestegg.plans.upkeep import backfill_fact, compact_tables, refresh_user_keys
from nestegg.quality.expectations import Outcome, results_to_df
from nestegg.session import start_session
from nestegg.sources import SavingsSources
from nestegg.sources.config import parse_sources_toml
from nestegg.streaming.folders import STREAMS, FeedFolder
from nestegg.sync.control import initialize, get_load_status, build_run_report
from nestegg.sync.relational import repair_tables, reload_tables, get_table_syncs
from nestegg.sync.runs import STORES, sync_all
from nestegg.tables import CONTROL
from nestegg.warehouse import Warehouse

MAX_DISPLAY_ROWS = 50


def init(spark: SparkSession, options: Namespace) -> bool:
    """Create any missing raw and control tables."""
    warehouse = Warehouse(spark, options.warehouse)
    initialize(warehouse, options.run_time)
    return _show(warehouse.read(CONTROL))


def sync(spark: SparkSession, options: Namespace) -> bool:
    """Sync the raw tables from the sources."""
    warehouse = Warehouse(spark, options.warehouse)
    sources = _load_sources(spark, options.sources)
    stores = [options.only] if options.only else STORES
    results = sync_all(
        warehouse, sources, options.run_time, options.lookback_hours, stores
    )
    return _show(build_run_report(warehouse.snapshot(), results))


def reload(spark: SparkSession, options: Namespace) -> bool:
    """Fully reload the raw plans and transactions from their sources."""
    warehouse = Warehouse(spark, options.warehouse)
    reload_tables(
        warehouse,
        get_table_syncs(_load_sources(spark, options.sources)),
        options.run_time,
    )
    return _show(get_load_status(warehouse.snapshot()))


def heal(spark: SparkSession, options: Namespace) -> bool:
    """Reconcile the raw plans and transactions with their sources and repair mismatched rows."""
    warehouse = Warehouse(spark, options.warehouse)
    repair_tables(
        warehouse,
        get_table_syncs(_load_sources(spark, options.sources)),
        options.run_time,
    )
    return _show(get_load_status(warehouse.snapshot()))


def build(spark: SparkSession, options: Namespace) -> bool:
    """Build the models from the raw tables."""
    warehouse = Warehouse(spark, options.warehouse)
    if options.gated:
        result = build_gated(warehouse, options.select, options.full_refresh)
        return _show(result.report()) and result.succeeded
    return _show(
        count_model_rows(
            build_models(warehouse, options.select, options.full_refresh),
            options.select,
        )
    )


def test(spark: SparkSession, options: Namespace) -> bool:
    """Run the data tests without rebuilding the models."""
    return _show_test_results(
        spark,
        run_data_tests(Warehouse(spark, options.warehouse).snapshot(), options.select),
    )


def failures(spark: SparkSession, options: Namespace) -> bool:
    """List the values that fail the data tests."""
    return _show(
        list_test_failures(Warehouse(spark, options.warehouse).snapshot()),
        options.output,
    )


def nightly(spark: SparkSession, options: Namespace) -> bool:
    """Sync, build, test and check freshness."""
    warehouse = Warehouse(spark, options.warehouse)
    sources = _load_sources(spark, options.sources)
    run = run_nightly(
        warehouse,
        sources,
        options.run_time,
        options.refresh,
        options.lookback_hours,
        options.publish,
    )
    return _show_test_results(spark, run.tests)


def publish(spark: SparkSession, options: Namespace) -> bool:
    """Publish the models as views in a catalog database for external tools."""
    print(publish_marts(Warehouse(spark, options.warehouse), options.database))
    return True


def freshness(spark: SparkSession, options: Namespace) -> bool:
    """Report the time since each raw table was last loaded."""
    ages = check_staleness(
        Warehouse(spark, options.warehouse).snapshot(), options.run_time
    )
    for name, age in ages.items():
        print(f"{name}: {'never loaded' if age is None else age}")
    max_age = options.max_age_hours
    return max_age is None or all(
        age is not None and age <= max_age for age in ages.values()
    )


def backfill(spark: SparkSession, options: Namespace) -> bool:
    """Backfill a range of months in the fact table from the source."""
    transactions = _load_sources(spark, options.sources).transactions
    backfill_fact(
        Warehouse(spark, options.warehouse),
        transactions,
        options.first_month,
        options.last_month,
    )
    return True


def rekey(spark: SparkSession, options: Namespace) -> bool:
    """Rebuild the user dimension and update every fact row with its user's current surrogate key."""
    return _show(refresh_user_keys(Warehouse(spark, options.warehouse)), options.output)


def stream(spark: SparkSession, options: Namespace) -> bool:
    """Start or resume a stream over the files that arrive in a folder."""
    feeds = FeedFolder(
        Dataset(spark, options.folder), options.files_per_batch, options.since
    )
    STREAMS[options.stream](
        Warehouse(spark, options.warehouse), feeds, options.every
    ).awaitTermination()
    return True


def report(spark: SparkSession, options: Namespace) -> bool:
    """Compute a report from the warehouse's raw tables."""
    snapshot = Warehouse(spark, options.warehouse).snapshot()
    return _show(
        build_report(snapshot, options.report, as_utc(options.run_time).date()),
        options.output,
    )


def sql(spark: SparkSession, options: Namespace) -> bool:
    """Run a Spark SQL query over the warehouse's tables and models."""
    snapshot = Warehouse(spark, options.warehouse).snapshot()
    for table in snapshot.tables():
        snapshot.read(table).createOrReplaceTempView(table.name)
    register_models(snapshot)
    return _show(spark.sql(options.statement), options.output)


def compact(spark: SparkSession, options: Namespace) -> bool:
    """Compact each table and list the folders that are no longer needed."""
    print(*compact_tables(Warehouse(spark, options.warehouse)), sep="\n")
    return True


def query(spark: SparkSession, options: Namespace) -> bool:
    """Run a built-in query on a folder of Parquet tables."""
    return _show(
        discover_queries()[options.name](spark, options.folder), options.output
    )


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("nestegg").setLevel(logging.INFO)
    return 0 if options.command(start_session(), options) else 1


def _build_parser() -> ArgumentParser:
    arg_specs = {
        "warehouse": {"help": "the warehouse's root folder"},
        "database": {"help": "the database that gets the views"},
        "statement": {"help": "a SELECT statement"},
        "name": {
            "choices": sorted(discover_queries()),
            "metavar": "name",
            "help": "one of: %(choices)s",
        },
        "folder": {"help": "a folder with one <table>.parquet per table"},
        "stream": {"choices": list(STREAMS)},
        "report": {
            "choices": list(REPORTS),
            "metavar": "report",
            "help": "one of: %(choices)s",
        },
        "first_month": {"type": _month, "help": "as YYYY-MM"},
        "last_month": {"type": _month, "help": "as YYYY-MM; included"},
        "--only": {
            "choices": STORES,
            "help": "only the document store, or only the relational one",
        },
        "--every": {
            "help": "keep polling at this interval, such as '1 minute'; default: stop when caught up"
        },
        "--files-per-batch": {
            "type": int,
            "help": "take at most this many new files at a time",
        },
        "--since": {
            "type": datetime.fromisoformat,
            "default": EPOCH,
            "help": "when the transaction feed began",
        },
        "--sources": {
            "required": True,
            "help": "a .toml file that names the sources, or a folder of Parquet copies",
        },
        "--run-time": {
            "type": datetime.fromisoformat,
            "default": now(),
            "help": "an ISO time in UTC; default: now",
        },
        "--lookback-hours": {
            "type": _hours,
            "help": "start this early; default: a database's commit lag",
        },
        "--select": {
            "nargs": "+",
            "default": (),
            "help": "only these, each a model, a layer or layer.model",
        },
        "--full-refresh": {
            "action": "store_true",
            "help": "rebuild the incremental models from scratch",
        },
        "--gated": {
            "action": "store_true",
            "help": "test each model, and skip the readers of one that fails",
        },
        "--refresh": {
            "type": Refresh,
            "choices": list(Refresh),
            "default": Refresh.INCREMENTAL,
        },
        "--publish": {
            "metavar": "DATABASE",
            "help": "afterwards, publish the models as this database's views",
        },
        "--max-age-hours": {
            "type": _hours,
            "help": "fail if a table's last load is older",
        },
        "--output": {
            "help": "write all rows to this new folder as Parquet, instead of showing the first ones"
        },
    }
    commands: dict[Callable, list[str]] = {
        init: ["warehouse", "--run-time"],
        sync: ["warehouse", "--sources", "--run-time", "--lookback-hours", "--only"],
        reload: ["warehouse", "--sources", "--run-time"],
        heal: ["warehouse", "--sources", "--run-time"],
        build: ["warehouse", "--select", "--full-refresh", "--gated"],
        test: ["warehouse", "--select"],
        failures: ["warehouse", "--output"],
        nightly: [
            "warehouse",
            "--sources",
            "--run-time",
            "--lookback-hours",
            "--refresh",
            "--publish",
        ],
        publish: ["warehouse", "database"],
        freshness: ["warehouse", "--run-time", "--max-age-hours"],
        backfill: ["warehouse", "first_month", "last_month", "--sources"],
        rekey: ["warehouse", "--output"],
        stream: [
            "warehouse",
            "stream",
            "folder",
            "--every",
            "--files-per-batch",
            "--since",
        ],
        report: ["warehouse", "report", "--run-time", "--output"],
        sql: ["warehouse", "statement", "--output"],
        compact: ["warehouse"],
        query: ["name", "folder", "--output"],
    }
    parser = ArgumentParser(prog="nestegg", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for command, arg_names in commands.items():
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name in arg_names:
            subparser.add_argument(name, **arg_specs[name])
    return parser


def _hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def _month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _load_sources(spark: SparkSession, path: str) -> SavingsSources:
    if path.endswith(".toml"):
        return parse_sources_toml(Path(path).read_text("utf-8"))
    return Dataset(spark, path).sources()


def _show(df: DataFrame, output_path: str | None = None) -> bool:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)
    return True


def _show_test_results(spark: SparkSession, results: Sequence[Outcome]) -> bool:
    return _show(results_to_df(spark, results)) and all(
        result.passed for result in results
    )
