"""Build and test the models. Builds are atomic: readers see all models at once, or none if the build aborts."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from nestegg.operators.frames import Frames, create_literal_df, union_with_label
from nestegg.plans.project import BUILD_STEPS, DATA_TESTS, MODELS, Model
from nestegg.quality.expectations import (
    Expectation,
    Outcome,
    evaluate,
    find_failing_values,
)
from nestegg.session import run_concurrently
from nestegg.warehouse import Snapshot, Transaction, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class GatedBuildResult:
    """The result of a gated build. Each model's status is passed, failed or skipped."""

    stored: Snapshot
    statuses: dict[str, str]
    tests: list[Outcome]

    @property
    def succeeded(self) -> bool:
        return all(status == "passed" for status in self.statuses.values())

    def report(self) -> DataFrame:
        """Return one row per model. ``row_count`` and ``failed_tests`` are null for skipped models."""
        failed_test_models = [
            result.model for result in self.tests if not result.passed
        ]
        built_models = [
            name for name, status in self.statuses.items() if status != "skipped"
        ]
        status_df = create_literal_df(
            self.stored.spark,
            {"model": "string", "status": "string", "failed_tests": "bigint"},
            [
                (
                    name,
                    status,
                    failed_test_models.count(name) if name in built_models else None,
                )
                for name, status in self.statuses.items()
            ],
        )
        report_df = status_df.join(
            count_model_rows(self.stored, built_models), "model", "left"
        )
        return report_df.select("model", "status", "row_count", "failed_tests")


def build_models(
    warehouse: Warehouse, select: Collection[str] = (), full_refresh: bool = False
) -> Snapshot:
    """Build all models, or the selected ones plus any upstream dependencies that have never been built.

    The models are then registered as temporary views, so the session can query them by name.
    """
    with warehouse.transaction() as transaction:
        store_models(
            transaction, _get_models_to_build(transaction, select), full_refresh
        )
    register_models(transaction)
    return transaction


def select_models(select: Collection[str]) -> list[Model]:
    """Return the models matching any selector (name, layer or ``layer.model``), or all if none is given."""
    if unmatched := set(select).difference(*(model.selectors for model in MODELS)):
        raise ValueError(f"no model matches {sorted(unmatched)}")
    return [model for model in MODELS if not select or model.selectors & set(select)]


def store_models(
    transaction: Transaction, models: Collection[Model], full_refresh: bool
) -> None:
    """Refresh the tables of the given models in dependency order."""
    for step in BUILD_STEPS:
        step_models = [model for model in step if model.store and model in models]
        run_concurrently(
            transaction.spark,
            *(partial(model.store, transaction, full_refresh) for model in step_models),
        )
        for model in step_models:
            log.info("built %s", model.name)


def build_gated(
    warehouse: Warehouse, select: Collection[str] = (), full_refresh: bool = False
) -> GatedBuildResult:
    """Like ``build_models``, but test each model as it is built and skip models downstream of a failure."""
    statuses: dict[str, str] = {}
    test_results: list[Outcome] = []
    with warehouse.transaction() as transaction:
        for model in _get_models_to_build(transaction, select):
            if any(statuses.get(name, "passed") != "passed" for name in model.upstream):
                statuses[model.name] = "skipped"
                continue
            store_models(transaction, [model], full_refresh)
            model_results = run_data_tests(transaction, [model.name])
            statuses[model.name] = (
                "passed" if all(result.passed for result in model_results) else "failed"
            )
            test_results += model_results
    register_models(transaction)
    return GatedBuildResult(transaction, statuses, test_results)


def run_data_tests(stored: Snapshot, select: Collection[str] = ()) -> list[Outcome]:
    """Run the declared tests of all models, or of the selected ones."""
    return evaluate(*_get_test_inputs(stored, select))


def list_test_failures(stored: Snapshot) -> DataFrame:
    """Return the values that cause the failures counted by ``run_data_tests``."""
    return find_failing_values(*_get_test_inputs(stored)).drop("number")


def register_models(stored: Snapshot) -> None:
    """Register every readable model as a temporary view in the session."""
    for model in MODELS:
        if model.is_readable(stored):
            model.read(stored).createOrReplaceTempView(model.name)


def count_model_rows(stored: Snapshot, select: Collection[str] = ()) -> DataFrame:
    """Return each model's row count as seen by readers."""
    counts = {
        model.name: model.read(stored).agg(
            lit(model.layer).alias("layer"),
            lit(model.materialization).alias("materialization"),
            count("*").alias("row_count"),
        )
        for model in select_models(select)
    }
    return union_with_label("model", counts)


def _get_test_inputs(
    stored: Snapshot, select: Collection[str] = ()
) -> tuple[Frames, list[Expectation]]:
    """Return the DataFrames needed by the selected models' tests, along with those tests."""
    selected_names = {model.name for model in select_models(select)}
    tests = [test for test in DATA_TESTS if test.model in selected_names]
    required_names = {name for test in tests for name, _ in test.columns}
    return {
        model.name: model.read(stored)
        for model in MODELS
        if model.name in required_names
    }, tests


def _get_models_to_build(stored: Snapshot, select: Collection[str]) -> list[Model]:
    models_to_build = select_models(select)
    for model in reversed(MODELS):
        if not model.is_readable(stored) and any(
            model.name in downstream.upstream for downstream in models_to_build
        ):
            models_to_build.append(model)
    return [model for model in MODELS if model in models_to_build]
