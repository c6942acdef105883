"""Tests for cluster performance: pruned scans, minimal shuffles and data skew handling."""

from __future__ import annotations

import re
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id, when

from nestegg.analytics import queries as analytics
from nestegg.dataset import SOURCES_READ_AT, Dataset
from nestegg.functions.times import EPOCH
from nestegg.history.feeds import build_plan_versions
from nestegg.models import queries as models
from nestegg.models.marts import FACT, get_user_keys_by_plan, build_transaction_fact
from nestegg.models.staging import STAGED_TRANSACTIONS
from nestegg.operators import joins
from nestegg.operators.changes import changed_after
from nestegg.operators.joins import lookup_join
from nestegg.operators.windows import SlicedWindow, position
from nestegg.plans.build import build_models, list_test_failures
from nestegg.plans.catch_up import catch_up_models
from nestegg.plans.nightly import Refresh, run_nightly
from nestegg.quality import queries as quality
from nestegg.session import HOT_KEY_ROWS_CONF
from nestegg.sync.users import parse_valid_users
from nestegg.tables import (
    CONTROL,
    PLAN_CHANGES,
    RAW_PLANS,
    RAW_TABLES,
    RAW_TRANSACTIONS,
    RAW_USERS,
    USER_DOCUMENTS,
    Table,
)
from nestegg.warehouse import Warehouse
from tests.compare import get_physical_plan
from tests.rows import create_table_df, may, payment

NUM_ROWS = 300_000
NUM_TASKS = 16
NUMBERS = Table("numbers", {"id": "string", "version": "int"}, key=("id",))


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session with AQE and auto-broadcast disabled, so only the library determines partitioning."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", NUM_TASKS)
    session.conf.set(HOT_KEY_ROWS_CONF, 2_000)
    return session


@pytest.fixture(params=[7, None])
def skewed(request, cluster):
    """Return a DataFrame in which a third of the rows share one key, which may be null."""
    key = when(col("id") % 3 == 0, request.param).otherwise(col("id"))
    return cluster.range(NUM_ROWS, numPartitions=2 * NUM_TASKS).withColumn("key", key)


def get_max_rows_per_task(df, column: str) -> int:
    partition_stats = (
        df.groupBy(spark_partition_id())
        .agg(count("*").alias("rows"), F.max(column))
        .collect()
    )
    assert sum(stats.rows for stats in partition_stats) == NUM_ROWS
    return max(stats.rows for stats in partition_stats)


def test_lookup_join_mitigates_skew_even_with_identical_rows(cluster, skewed):
    lookup_df = cluster.range(NUM_ROWS).selectExpr("id AS key", "id AS label")
    assert (
        get_max_rows_per_task(skewed.join(lookup_df, "key", "left"), "label")
        > NUM_ROWS / 3
    )
    for df in (skewed, skewed.drop("id")):
        assert (
            get_max_rows_per_task(lookup_join(df, lookup_df, "key"), "label")
            < 2 * NUM_ROWS / NUM_TASKS
        )


def test_sliced_window_mitigates_skew(skewed):
    numbered_df = SlicedWindow(skewed, ["key"], ["id"]).scan(skewed, place=position())
    assert get_max_rows_per_task(numbered_df, "place") < 2 * NUM_ROWS / NUM_TASKS


def test_watermark_filter_is_pushed_down_to_timestamp_ntz_source(spark, odd_folder):
    changes_df = (
        Dataset(spark, odd_folder)
        .sources()
        .transactions.read(spark)
        .filter(changed_after(may(1)))
    )
    assert "PushedFilters: [Or(GreaterThan(updated_at," in get_physical_plan(changes_df)


def test_read_after_upsert_avoids_shuffle_and_pushes_filters_to_every_scan(
    spark, odd_folder
):
    with (
        Dataset(spark, odd_folder)
        .warehouse(RAW_TRANSACTIONS)
        .transaction() as transaction
    ):
        transaction.upsert(
            RAW_TRANSACTIONS,
            create_table_df(spark, RAW_TRANSACTIONS, [payment("t0001")]),
        )
    plan = get_physical_plan(
        transaction.read(RAW_TRANSACTIONS).filter(changed_after(EPOCH))
    )
    assert plan.count("GreaterThan(updated_at,") == 2 and "hashpartitioning" not in plan


@pytest.mark.parametrize(
    "table", [RAW_TRANSACTIONS, STAGED_TRANSACTIONS, FACT], ids=lambda table: table.name
)
def test_read_after_seven_upserts_avoids_shuffle_and_sort(cluster, tmp_path, table):
    def make_batch(version: int):
        base_df = cluster.range(100 * version, 100 * version + 300).withColumns(
            dict.fromkeys(table.columns, lit(None))
        )
        dated_df = base_df.withColumn(
            "transaction_date", expr("date'2025-05-01' + int(id % 2) * 31")
        )
        return dated_df.withColumns({"txn_id": col("id"), "amount": lit(version)})

    warehouse = Warehouse(cluster, tmp_path / "the team's warehouse")
    warehouse.replace(table, make_batch(0))
    for version in range(1, 8):
        with warehouse.transaction() as transaction:
            transaction.upsert(table, make_batch(version))
    result_df = Warehouse(cluster, warehouse.root).read(table)
    plan = get_physical_plan(result_df)
    assert (
        "Bucketed: true" in plan
        and not re.search("Exchange|Sort", plan)
        and plan.count("ReadSchema") == 3
    )
    assert dict(result_df.groupBy("amount").count().collect()) == dict.fromkeys(
        range(7), 100
    ) | {7: 300}
    assert (
        result_df.filter(col("txn_id") == "77").count() == 1
        and not cluster.catalog.listTables()
    )


def test_large_attached_table_is_bucketed_on_first_upsert(cluster, odd_folder):
    with (
        Dataset(cluster, odd_folder)
        .warehouse(RAW_TRANSACTIONS)
        .transaction() as transaction
    ):
        transaction.upsert(
            RAW_TRANSACTIONS,
            create_table_df(cluster, RAW_TRANSACTIONS, [payment("t0001")]),
        )
    assert "Exchange" not in get_physical_plan(transaction.read(RAW_TRANSACTIONS))


def test_small_batch_key_lookup_does_not_shuffle_large_table(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    with Warehouse(session, tmp_path).transaction() as transaction:
        for version, num_rows in enumerate([30_000, 20_000, 10_000]):
            transaction.upsert(
                NUMBERS, session.range(num_rows).withColumn("version", lit(version))
            )
    batch_df = session.range(5, 40_000, 10_000).selectExpr("string(id) AS id")
    matched_df = transaction.read(NUMBERS, keys_of=batch_df)
    plan_nodes = re.findall(
        r"^\(\d+\) (Scan parquet|Exchange|\w+Join)",
        get_physical_plan(matched_df),
        re.MULTILINE,
    )
    assert {
        next_node for node, next_node in pairwise(plan_nodes) if node == "Scan parquet"
    } == {"BroadcastHashJoin"}
    assert dict(matched_df.collect()) == {"5": 2, "10005": 1, "20005": 0}


def test_month_filter_prunes_fact_partitions(any_session, odd_folder):
    dataset = Dataset(any_session, odd_folder)
    warehouse = dataset.warehouse()
    user_keys_df = get_user_keys_by_plan(*dataset.read_all(RAW_PLANS, RAW_USERS))
    warehouse.replace(
        FACT, build_transaction_fact(dataset.read(RAW_TRANSACTIONS), user_keys_df)
    )
    plan = get_physical_plan(
        warehouse.read(FACT, col("transaction_month") == may(1).date())
    )
    assert re.search(r"PartitionFilters: \[.*transaction_month#\d+ = 2025-05-01", plan)


def test_data_tests_scan_each_model_at_most_twice(spark, odd_folder):
    built_models = build_models(Dataset(spark, odd_folder).warehouse(*RAW_TABLES))
    scan_counts = Counter(
        re.findall(r"Location: .*", get_physical_plan(list_test_failures(built_models)))
    )
    assert sorted(scan_counts.values()) == [1, 1, 2, 2, 2]


@pytest.mark.parametrize("refresh", [Refresh.INCREMENTAL, Refresh.EXACT])
def test_nightly_run_samples_each_join_key_once_per_table(
    strained, odd_folder, monkeypatch, refresh
):
    dataset = Dataset(strained, odd_folder)
    original_hot_key_hashes = joins._hot_key_hashes
    sample_counts = Counter()

    def spy_hot_key_hashes(df, keys):
        sample_counts[frozenset(df.inputFiles()), *keys] += 1
        return original_hot_key_hashes(df, keys)

    warehouse = dataset.warehouse(*RAW_TABLES, CONTROL)
    catch_up_models(warehouse, may(32))
    monkeypatch.setattr(joins, "_hot_key_hashes", spy_hot_key_hashes)
    run_nightly(warehouse, dataset.sources(), SOURCES_READ_AT, refresh)
    assert set(sample_counts.values()) == {1}


def test_documents_are_parsed_once_when_multiple_fields_are_used(spark, odd_folder):
    users_df = parse_valid_users(Dataset(spark, odd_folder).read(USER_DOCUMENTS))
    assert (
        get_physical_plan(users_df.filter(col("state") != col("occupation"))).count(
            "from_json("
        )
        == 1
    )


def test_plan_history_shuffles_once_without_hot_keys(cluster, data_dir):
    versions_df = build_plan_versions(
        Dataset(cluster, data_dir / "sf0.1").read(PLAN_CHANGES)
    )
    assert get_physical_plan(versions_df).count("hashpartitioning") == 1


def test_freshness_reads_one_column(spark, odd_folder):
    schemas = re.findall(
        r"ReadSchema: (.*)", get_physical_plan(models.data_freshness(spark, odd_folder))
    )
    assert schemas == ["struct<extracted_at:timestamp>"] * 3


@pytest.mark.parametrize("query", [quality.audit_sample, analytics.top_savers_by_state])
def test_top_n_limit_is_applied_before_shuffle(cluster, odd_folder, query):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_physical_plan(query(cluster, odd_folder))
    )
