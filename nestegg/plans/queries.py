"""Queries that each run a pipeline against a clone of a dataset's raw tables."""

from __future__ import annotations

import logging
import uuid
from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from nestegg.dataset import LAST_LOAD_DATE, SOURCES_READ_AT, Dataset
from nestegg.models.marts import FACT, get_user_keys_by_plan, build_transaction_fact
from nestegg.operators.frames import alias_columns, union_by_name, union_with_label
from nestegg.plans import build, catch_up, nightly, publish, upkeep
from nestegg.quality.expectations import results_to_df
from nestegg.session import materialize
from nestegg.sync.relational import get_table_syncs, sync_tables
from nestegg.sync.runs import sync_all
from nestegg.sync.users import sync_users
from nestegg.tables import CONTROL, RAW_PLANS, RAW_TABLES, RAW_TRANSACTIONS, RAW_USERS

log = logging.getLogger(__name__)

_SELECTORS = (
    "monitoring.data_freshness",
    "marts",
    "staging",
    "fact_savings_transactions",
)
# Pre-aggregate by user so the most active user does not skew the join.
_DASHBOARD = """
WITH by_user AS (
    SELECT year, month, user_key, count(*) AS transactions, sum(amount * rate) AS gross_value
    FROM {0}.fact_savings_transactions LEFT JOIN {0}.dim_date ON date_day = transaction_date
    GROUP BY year, month, user_key
)
SELECT
    year, month, state_code, sum(transactions) AS transactions, count(dim_users.user_key) AS users,
    coalesce(sum(gross_value), 0) AS gross_value,
    (SELECT max(last_update) FROM {0}.data_freshness WHERE table_name = 'raw_savingstransaction') AS last_update
FROM by_user LEFT JOIN {0}.dim_users ON dim_users.user_key = by_user.user_key
GROUP BY year, month, state_code
"""


def warehouse_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's row count after a full refresh from the raw tables."""
    warehouse = Dataset(spark, data_dir).warehouse(*RAW_TABLES)
    return build.count_model_rows(build.build_models(warehouse, full_refresh=True))


def warehouse_gated_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which models pass, fail or are skipped when test failures block downstream models."""
    result = build.build_gated(Dataset(spark, data_dir).warehouse(*RAW_TABLES))
    if not result.succeeded:
        log.error("the gated build failed: %s", result.statuses)
    return result.report()


def model_test_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure count of each declared data test on freshly built models."""
    snapshot = build.build_models(Dataset(spark, data_dir).warehouse(*RAW_TABLES))
    return results_to_df(spark, build.run_data_tests(snapshot))


def model_test_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that fail the data tests on freshly built models, with a row count for each."""
    return build.list_test_failures(
        build.build_models(Dataset(spark, data_dir).warehouse(*RAW_TABLES))
    )


def end_to_end_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after syncing the sources and rebuilding every model."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse(*RAW_TABLES, CONTROL)
    nightly.run_nightly(
        warehouse, dataset.sources(), SOURCES_READ_AT, nightly.Refresh.FULL
    )
    return warehouse.read(FACT)


def end_to_end_incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after one incremental nightly run on previously built models."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse(*RAW_TABLES, CONTROL)
    build.build_models(warehouse)
    nightly.run_nightly(warehouse, dataset.sources(), SOURCES_READ_AT)
    return warehouse.read(FACT)


def end_to_end_exact_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after a nightly run that writes only changed rows but matches a full refresh."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse(*RAW_TABLES, CONTROL)
    catch_up.catch_up_models(warehouse, datetime.combine(LAST_LOAD_DATE, time.max))
    nightly.run_nightly(
        warehouse, dataset.sources(), SOURCES_READ_AT, nightly.Refresh.EXACT
    )
    return warehouse.read(FACT)


def warehouse_selective_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the sources, run four builds selected by layer or name, and return all model row counts after each."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse(*RAW_TABLES, CONTROL)
    build.build_models(warehouse)
    sync_all(warehouse, dataset.sources(), SOURCES_READ_AT)
    step_results = []
    for step, selector in enumerate(_SELECTORS, 1):
        row_counts = build.count_model_rows(build.build_models(warehouse, [selector]))
        is_built = (
            col("model")
            .isin([model.name for model in build.select_models([selector])])
            .alias("built")
        )
        step_results.append(
            row_counts.select(
                *alias_columns(step=lit(step), selector=lit(selector)),
                "model",
                is_built,
                "row_count",
            )
        )
    return union_by_name(step_results)


def marts_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the published views in plain SQL for activity by month and state, before and after a nightly run."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse(*RAW_TABLES, CONTROL)
    database = f"marts_{uuid.uuid4().hex}"
    build.build_models(warehouse)
    publish.publish_marts(warehouse, database)
    results_by_stage = {
        "initial": materialize(spark.sql(_DASHBOARD.format(database)), "dashboard")
    }
    nightly.run_nightly(
        warehouse, dataset.sources(), SOURCES_READ_AT, publish_as=database
    )
    return union_with_label(
        "stage", results_by_stage | {"nightly": spark.sql(_DASHBOARD.format(database))}
    )


def fact_user_key_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows whose user key was repaired after syncing users and plans."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse(RAW_USERS, RAW_PLANS, CONTROL)
    user_keys = get_user_keys_by_plan(*dataset.read_all(RAW_PLANS, RAW_USERS))
    warehouse.replace(
        FACT, build_transaction_fact(dataset.read(RAW_TRANSACTIONS), user_keys)
    )
    plans_sync, _ = get_table_syncs(dataset.sources())
    sync_users(warehouse, dataset.sources().users, SOURCES_READ_AT)
    sync_tables(warehouse, [plans_sync], SOURCES_READ_AT)
    return upkeep.refresh_user_keys(warehouse)
