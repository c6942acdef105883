"""Data sources for the jobs: files, relational databases and document stores."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession


class Source(Protocol):
    """A data source that is opened lazily, when a job reads it."""

    def read(self, spark: SparkSession) -> DataFrame: ...


class SchemaDriftError(ValueError):
    """Raised when a source's columns no longer match the schema declared for its target."""


@dataclass(frozen=True)
class SavingsSources:
    """The three sources of the savings service. ``users`` yields ``doc_id`` and the JSON ``document``."""

    users: Source
    plans: Source
    transactions: Source
