"""Declarative data tests for the columns of named models."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)

from nestegg.operators.frames import (
    Frames,
    create_literal_df,
    alias_columns,
    all_not_null,
    union_by_name,
)

log = logging.getLogger(__name__)


class DataTestError(RuntimeError):
    """Raised when required data tests fail."""


class Outcome(NamedTuple):
    model: str
    column_name: str
    test: str
    failures: int

    @property
    def passed(self) -> bool:
        return self.failures == 0


@dataclass(frozen=True)
class Expectation(ABC):
    """Base class for column constraints. Only ``NotNull`` treats nulls as failures."""

    model: str
    column: str
    name: ClassVar[str]
    counts_rows: ClassVar[bool] = False
    """Whether failures are counted per row rather than per distinct value."""
    needs_counts: ClassVar[bool] = False
    """Whether the test needs row counts grouped by value rather than individual rows."""

    @property
    def columns(self) -> list[tuple[str, str]]:
        """The ``(model, column)`` pairs that the test reads."""
        return [(self.model, self.column)]

    @abstractmethod
    def flag(self, df: DataFrame, flag_column: str, models: Frames) -> DataFrame:
        """Add ``flag_column``, which is true for failing rows. Each row of ``df`` represents ``n_records`` records."""


@dataclass(frozen=True)
class NotNull(Expectation):
    """Fails once for each row with a null."""

    name = "not_null"
    counts_rows = True

    def flag(self, df: DataFrame, flag_column: str, models: Frames) -> DataFrame:
        return df.withColumn(flag_column, ~all_not_null(self.column))


@dataclass(frozen=True)
class Unique(Expectation):
    """Fails once for each value that occurs more than once."""

    name = "unique"
    needs_counts = True

    def flag(self, df: DataFrame, flag_column: str, models: Frames) -> DataFrame:
        return df.withColumn(
            flag_column, all_not_null(self.column) & (col("n_records") > 1)
        )


@dataclass(frozen=True)
class AcceptedValues(Expectation):
    """Fails once for each distinct value that is not in ``accepted``."""

    accepted: tuple
    name = "accepted_values"

    def flag(self, df: DataFrame, flag_column: str, models: Frames) -> DataFrame:
        return df.withColumn(flag_column, ~col(self.column).isin(*self.accepted))


@dataclass(frozen=True)
class Relationship(Expectation):
    """Fails once for each row whose foreign key is missing from the parent column."""

    parent: str
    parent_column: str
    name = "relationships"
    counts_rows = True
    needs_counts = True

    @property
    def columns(self) -> list[tuple[str, str]]:
        return [*super().columns, (self.parent, self.parent_column)]

    def flag(self, df: DataFrame, flag_column: str, models: Frames) -> DataFrame:
        parent_keys_df = (
            models[self.parent]
            .select(col(self.parent_column).alias(flag_column))
            .distinct()
        )
        joined_df = df.join(
            parent_keys_df, col(self.column) == col(flag_column), "left"
        )
        return joined_df.withColumn(
            flag_column, all_not_null(self.column) & ~all_not_null(flag_column)
        )


def find_failing_values(models: Frames, tests: Sequence[Expectation]) -> DataFrame:
    """Return one row per test and failing ``value``, where ``number`` is the test's index in ``tests``.

    Each model is scanned once per column that needs value counts, and once for all of its other tests.
    A test that references a missing model or column raises ``ValueError`` instead of passing.
    """
    grouped_columns = {(test.model, test.column) for test in tests if test.needs_counts}
    tests_by_scan: dict[tuple[str, str | None], dict[int, Expectation]] = defaultdict(
        dict
    )
    for index, test in enumerate(tests):
        for model, column in test.columns:
            if model not in models or column not in models[model].columns:
                raise ValueError(f"{test} names {model}.{column}, which does not exist")
        tests_by_scan[
            test.model,
            test.column if (test.model, test.column) in grouped_columns else None,
        ][index] = test
    return union_by_name(
        _find_model_failures(models, *scan, scan_tests)
        for scan, scan_tests in tests_by_scan.items()
    )


def _find_model_failures(
    models: Frames,
    model: str,
    group_column: str | None,
    tests: Mapping[int, Expectation],
) -> DataFrame:
    df = models[model].withColumn("n_records", lit(1))
    if group_column:
        df = df.groupBy(group_column).agg(count("*").alias("n_records"))
    flag_columns = [f"_fails_{index}" for index in tests]
    failure_structs = []
    for flag_column, (index, test) in zip(flag_columns, tests.items()):
        df = test.flag(df, flag_column, models)
        labels = alias_columns(
            number=lit(index),
            model=lit(model),
            column_name=lit(test.column),
            test=lit(test.name),
        )
        failure_structs.append(
            when(
                col(flag_column),
                struct(*labels, col(test.column).cast("string").alias("value")),
            )
        )
    failures_df = df.filter(" OR ".join(flag_columns)).select(
        inline(array_compact(array(*failure_structs))), "n_records"
    )
    return (
        failures_df
        if group_column
        else failures_df.groupBy(*failures_df.columns[:-1]).agg(
            count("*").alias("n_records")
        )
    )


def evaluate(models: Frames, tests: Sequence[Expectation]) -> list[Outcome]:
    """Run all tests as one Spark query."""
    if not tests:
        return []
    totals = (
        find_failing_values(models, tests)
        .groupBy("number")
        .agg(count("*"), F.sum("n_records"))
        .collect()
    )
    failures = {
        index: row_count if tests[index].counts_rows else value_count
        for index, value_count, row_count in totals
    }
    results = [
        Outcome(test.model, test.column, test.name, failures.get(index, 0))
        for index, test in enumerate(tests)
    ]
    for result in results:
        log.log(
            logging.INFO if result.passed else logging.WARNING,
            "%s.%s %s: %d failures",
            *result,
        )
    return results


def raise_on_failures(results: Sequence[Outcome]) -> None:
    if failed := [result for result in results if not result.passed]:
        raise DataTestError(f"failed data tests: {failed}")


def results_to_df(spark: SparkSession, results: Sequence[Outcome]) -> DataFrame:
    schema = {
        "model": "string",
        "column_name": "string",
        "test": "string",
        "failures": "bigint",
        "passed": "boolean",
    }
    return create_literal_df(
        spark, schema, [(*result, result.passed) for result in results]
    )
