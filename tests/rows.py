"""Helpers for building small test inputs and collecting results. All users, plans and payments are synthetic."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from nestegg.functions.times import with_utc_timestamps
from nestegg.sources import SavingsSources
from nestegg.tables import SOURCE_PLANS, SOURCE_TRANSACTIONS, USER_DOCUMENTS, Table

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(15,2)": pa.decimal128(15, 2),
    "decimal(10,2)": pa.decimal128(10, 2),
}


def may(day: int, **offset: float) -> datetime:
    """Return midnight UTC on ``day`` of May 2025, plus ``offset``. Out-of-range days roll over into other months."""
    return datetime(2025, 5, 1, tzinfo=timezone.utc) + timedelta(days=day - 1, **offset)


def user(uid: str, **values) -> dict:
    defaults = {
        "first_name": "Ada",
        "last_name": "Obi",
        "occupation": "Baker",
        "state": "Velmora",
    }
    return {
        "uid": uid,
        **defaults,
        "extracted_at": may(1),
        "updated_at": may(1),
        **values,
    }


def document(doc_id: str, uid: object, **fields) -> dict:
    return {
        "doc_id": doc_id,
        "document": json.dumps({"_id": doc_id, "Uid": uid, **fields}),
    }


def plan(plan_id: str, owner_uid: str | None = "u1", **values) -> dict:
    defaults = {
        "product_type": "fixed",
        "amount": Decimal(100),
        "frequency": "daily",
        "start_date": date(2025, 5, 1),
    }
    return {
        "plan_id": plan_id,
        "customer_uid": owner_uid,
        **defaults,
        "status": "active",
        "updated_at": may(1),
        **values,
    }


def payment(txn_id: str, time: datetime | None = may(1), **values) -> dict:
    defaults = {
        "plan_id": "p1",
        "amount": Decimal(10),
        "currency": "NGN",
        "side": "buy",
        "rate": Decimal(1),
    }
    return {
        "txn_id": txn_id,
        **defaults,
        "txn_timestamp": time,
        "updated_at": time,
        **values,
    }


def to_arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Convert ``rows`` to an Arrow table with the schema of ``table``, filling missing columns with nulls."""
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in table.columns.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def create_table_df(
    spark: SparkSession, table: Table, rows: Iterable[Mapping]
) -> DataFrame:
    return with_utc_timestamps(
        spark.createDataFrame(to_arrow_table(table, rows), table.ddl)
    )


def create_df_from_tuples(
    spark: SparkSession, rows: Iterable[Sequence], **columns: str
) -> DataFrame:
    """Create a DataFrame from tuples, using the column names and types in ``columns``."""
    return create_table_df(
        spark, Table("rows", columns, key=()), (dict(zip(columns, row)) for row in rows)
    )


def write_tables(
    output_dir: Path, rows_by_table: Mapping[Table, Sequence[Mapping]]
) -> Path:
    """Add one Parquet file to each table's directory."""
    for table, rows in rows_by_table.items():
        table_dir = output_dir / f"{table.name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            to_arrow_table(table, rows), table_dir / f"{uuid.uuid4().hex}.parquet"
        )
    return output_dir


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC regardless of the system time zone."""
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Map each key to its column value, or to a tuple of values for multiple columns. Keys must be unique."""
    records = collect_records(df)
    values_by_key = {
        row[key]: row[columns[0]] if len(columns) == 1 else tuple(map(row.get, columns))
        for row in records
    }
    assert len(values_by_key) == len(records), f"{key} is not unique"
    return values_by_key


@dataclass(frozen=True)
class InMemorySource:
    table: Table
    rows: Sequence[Mapping]

    def read(self, spark: SparkSession) -> DataFrame:
        return create_table_df(spark, self.table, self.rows)


@dataclass(frozen=True)
class DataFrameSource:
    rows: DataFrame

    def read(self, spark: SparkSession) -> DataFrame:
        return self.rows


class UnreachableSource:
    def read(self, spark: SparkSession) -> DataFrame:
        raise ConnectionError("the source is down")


def sources(
    documents: Sequence = (), plans: Sequence = (), payments: Sequence = ()
) -> SavingsSources:
    return SavingsSources(
        InMemorySource(USER_DOCUMENTS, documents),
        InMemorySource(SOURCE_PLANS, plans),
        InMemorySource(SOURCE_TRANSACTIONS, payments),
    )
