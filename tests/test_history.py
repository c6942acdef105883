"""Tests that batch processing an archive matches processing its exports incrementally."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from nestegg.dataset import Dataset
from nestegg.history.exports import replay_exports
from nestegg.history.users import USER_VERSIONS, update_user_versions
from nestegg.sync.control import initialize
from nestegg.sync.users import sync_users
from nestegg.tables import RAW_USERS, USER_SNAPSHOTS
from tests.compare import assert_same_result
from tests.odd_tables import EXPORT_TIMES
from tests.rows import DataFrameSource, collect_by_key


@pytest.fixture
def archive(spark, odd_folder):
    return Dataset(spark, odd_folder).read(USER_SNAPSHOTS)


def test_incremental_user_history_matches_full_refresh(warehouse, archive):
    exported_at = col("exported_at")
    first, second, *_ = EXPORT_TIMES
    for batch_filter in (
        exported_at < first,
        exported_at == first,
        exported_at == second,
        exported_at <= second,
    ):
        update_user_versions(warehouse, archive.filter(batch_filter))
    update_user_versions(warehouse, archive)
    incremental_df = warehouse.read(USER_VERSIONS)
    update_user_versions(warehouse, archive, full_refresh=True)
    assert_same_result(incremental_df, warehouse.read(USER_VERSIONS).toArrow())
    assert incremental_df.agg(F.max("version")).first()[0] > 2


@pytest.mark.parametrize("with_archive", [True, False])
def test_late_arriving_full_and_partial_exports_are_merged_into_history(
    warehouse, archive, with_archive
):
    exported_at = col("exported_at")
    is_late = (exported_at == EXPORT_TIMES[1]) | (
        (exported_at == EXPORT_TIMES[-1]) & (F.hash("doc_id") > 0)
    )
    update_user_versions(warehouse, archive.filter(~is_late))
    partial_df = warehouse.read(USER_VERSIONS)
    update_user_versions(
        warehouse, archive if with_archive else archive.filter(is_late)
    )
    complete_df = warehouse.read(USER_VERSIONS)
    update_user_versions(warehouse, archive, full_refresh=True)
    assert_same_result(complete_df, warehouse.read(USER_VERSIONS).toArrow())
    assert complete_df.count() > partial_df.count()


def test_replay_matches_one_sync_per_export(warehouse, archive):
    initialize(warehouse, EXPORT_TIMES[0])
    expected_counts = {}
    for ts in EXPORT_TIMES:
        result = sync_users(
            warehouse,
            DataFrameSource(archive.filter(col("exported_at") == ts).distinct()),
            ts,
        )
        expected_counts[ts] = (result.fetched, *result.outcomes.first())
    synced_users = warehouse.read(RAW_USERS).toArrow()
    report = replay_exports(warehouse, archive)
    assert (
        collect_by_key(
            report,
            "exported_at",
            "fetched",
            "inserted",
            "updated",
            "unchanged",
            "skipped",
        )
        == expected_counts
    )
    assert_same_result(warehouse.read(RAW_USERS), synced_users)
