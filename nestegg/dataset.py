"""Input for the built-in queries: a folder with one ``<table>.parquet`` per table."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from nestegg.session import new_scratch_path
from nestegg.sources import SavingsSources
from nestegg.sources.files import ParquetSource, read_parquet, stream_parquet
from nestegg.tables import SOURCE_PLANS, SOURCE_TRANSACTIONS, USER_DOCUMENTS, Table
from nestegg.warehouse import Warehouse

# Fixed dates assumed by the built-in queries. The underlying jobs take all dates and times as arguments.
FIRST_MONTH = date(2023, 7, 1)
TRANSACTION_FEED_START = datetime(2025, 4, 1, tzinfo=timezone.utc)
LAST_FULL_MONTH = date(2025, 5, 1)
LAST_LOAD_DATE = date(2025, 6, 1)
SOURCES_READ_AT = datetime(2025, 7, 1, tzinfo=timezone.utc)
FEEDS_READ_AT = datetime(2025, 7, 15, tzinfo=timezone.utc)


@dataclass(frozen=True)
class Dataset:
    """Read-only access to a folder of Parquet tables. Each query writes to its own separate warehouse."""

    spark: SparkSession
    folder: str

    def location(self, table: Table) -> str:
        return f"{str(self.folder).rstrip('/')}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        return read_parquet(self.spark, self.location(table), table)

    def read_all(self, *tables: Table) -> list[DataFrame]:
        return [self.read(table) for table in tables]

    def by_name(self, *tables: Table) -> dict[str, DataFrame]:
        return {table.name: self.read(table) for table in tables}

    def stream(self, table: Table, files_per_batch: int | None = None) -> DataFrame:
        return stream_parquet(self.spark, self.location(table), table, files_per_batch)

    def sources(self) -> SavingsSources:
        tables = (USER_DOCUMENTS, SOURCE_PLANS, SOURCE_TRANSACTIONS)
        return SavingsSources(
            *(ParquetSource(self.location(table), table) for table in tables)
        )

    def warehouse(self, *tables: Table) -> Warehouse:
        """Create a warehouse in the shared scratch folder, initialized as a copy-on-write clone of ``tables``."""
        warehouse = Warehouse(self.spark, new_scratch_path(self.spark, "warehouse"))
        with warehouse.transaction() as transaction:
            for table in tables:
                transaction.attach(table, self.location(table))
        return warehouse
