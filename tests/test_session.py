"""Tests for session setup, materialization of intermediate results and concurrent step execution."""

from __future__ import annotations

import time
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from nestegg.jvm import Files
from nestegg.session import (
    DEFAULT_SETTINGS,
    STEPWISE_SETTINGS,
    is_small,
    materialize,
    materialize_steps,
    configure_session,
    get_shared_folder,
    ship_package,
    short_lived_results,
    run_concurrently,
    repartition_if_needed,
)


def get_input_dir(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_materialize_writes_to_checkpoint_dir(spark):
    assert get_input_dir(materialize(spark.range(3), "numbers")).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_short_lived_results_deletes_only_results_created_in_scope(spark, tmp_path):
    outer_dir = get_input_dir(materialize(spark.range(3), "earlier"))
    with short_lived_results(spark):
        inner_dir = get_input_dir(materialize(spark.range(3), "inner"))
    Files(spark).expire_now(str(tmp_path))
    assert (outer_dir.exists(), inner_dir.exists(), tmp_path.exists()) == (
        True,
        False,
        True,
    )


def test_materialize_steps_keeps_only_final_result_and_restores_config(spark):
    intermediate_dirs = []

    def run_job():
        numbers_df = materialize(spark.range(3), "step")
        intermediate_dirs.append(get_input_dir(numbers_df))
        return numbers_df.filter("id > 0")

    assert (
        materialize_steps(spark, "result", run_job).count() == 2
        and not intermediate_dirs[0].exists()
    )
    assert not any(spark.conf.get(key, None) for key in STEPWISE_SETTINGS)


def test_ship_package_is_idempotent(spark):
    ship_package(spark)
    ship_package(spark)
    assert sum("nestegg-" in file for file in spark.sparkContext.listFiles) == 1


def test_is_small_respects_broadcast_threshold(spark, strained):
    assert is_small(spark.range(10))
    assert not is_small(spark.range(10**9)) and not is_small(strained.range(10))


def test_only_medium_sized_inputs_are_repartitioned(spark):
    small_df, medium_df, large_df = (
        spark.range(num_rows, numPartitions=1) for num_rows in (10, 2**17, 2**40)
    )
    assert (
        repartition_if_needed(small_df) is small_df
        and repartition_if_needed(large_df) is large_df
    )
    assert repartition_if_needed(medium_df).rdd.getNumPartitions() == min(
        4, spark.sparkContext.defaultParallelism
    )


def test_configure_session_forces_utc_and_preserves_user_overrides(spark):
    timezone_key, (overridden_key, unset_key), session = (
        "spark.sql.session.timeZone",
        DEFAULT_SETTINGS,
        spark.newSession(),
    )
    session.conf.set(timezone_key, "Africa/Lagos")
    session.conf.set(overridden_key, "false")
    assert list(
        map(
            configure_session(session).conf.get,
            [timezone_key, overridden_key, unset_key],
        )
    ) == ["UTC", "false", DEFAULT_SETTINGS[unset_key]]


def test_run_concurrently_preserves_result_order_and_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("team", "savings")
    assert run_concurrently(
        spark, lambda: context.getLocalProperty("team"), spark.range(3).count
    ) == ["savings", 3]


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    completed_steps = []

    def run_slow_step() -> None:
        time.sleep(0.2)
        completed_steps.append("slow")

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, run_slow_step)
    assert completed_steps == ["slow"]
