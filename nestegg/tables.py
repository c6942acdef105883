"""Schema definitions for the source tables, their history tables and the warehouse's raw layer."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass(frozen=True, eq=False)
class Table:
    """Table definition: name, column types and primary key.

    ``partitions`` maps each partition column to the SQL expression that derives it. A partition column may be
    one of ``columns`` or exist only in storage. ``gather`` repartitions rows by the partition columns before
    writing, which is worth the shuffle unless there are only a few partitions. Set ``bucketed`` for growing
    tables that receive upserts: the warehouse buckets them by key once they are large.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    partitions: Mapping[str, str] = field(default_factory=dict)
    gather: bool = True
    bucketed: bool = False

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def quoted_columns(self) -> list[str]:
        return [f"`{name}`" for name in self.columns]

    def conform(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Cast and reorder ``df`` to match this table's schema, dropping all other columns except ``extra_columns``."""
        cast_exprs = (
            f"cast(`{name}` as {data_type}) as `{name}`"
            for name, data_type in self.columns.items()
        )
        return df.selectExpr(*cast_exprs, *extra_columns)


def _plan_columns(timestamp_type: str) -> dict[str, str]:
    return {
        "plan_id": "string",
        "product_type": "string",
        "customer_uid": "string",
        "amount": "decimal(15,2)",
        "frequency": "string",
        "start_date": "date",
        "end_date": "date",
        "status": "string",
        "created_at": timestamp_type,
        "updated_at": timestamp_type,
        "deleted_at": timestamp_type,
    }


def _transaction_columns(timestamp_type: str) -> dict[str, str]:
    return {
        "txn_id": "string",
        "plan_id": "string",
        "amount": "decimal(15,2)",
        "currency": "string",
        "side": "string",
        "rate": "decimal(10,2)",
        "txn_timestamp": timestamp_type,
        "updated_at": timestamp_type,
        "deleted_at": timestamp_type,
    }


USER_DOCUMENTS = Table(
    "user_documents", {"doc_id": "string", "document": "string"}, key=("doc_id",)
)
SOURCE_PLANS = Table("savings_plan", _plan_columns("timestamp_ntz"), key=("plan_id",))
SOURCE_TRANSACTIONS = Table(
    "savingstransaction", _transaction_columns("timestamp_ntz"), key=("txn_id",)
)

# The three history tables may contain duplicate keys, but only as exact duplicate rows.
USER_SNAPSHOTS = Table(
    "user_snapshots",
    {"doc_id": "string", "exported_at": "timestamp", "document": "string"},
    key=("doc_id", "exported_at"),
)
PLAN_CHANGES = Table(
    "plan_changes",
    {"change_id": "bigint", **_plan_columns("timestamp"), "captured_at": "timestamp"},
    key=("change_id",),
)
TRANSACTION_CHANGES = Table(
    "transaction_changes",
    {
        "change_id": "bigint",
        **_transaction_columns("timestamp"),
        "captured_at": "timestamp",
    },
    key=("change_id",),
)

RAW_USERS = Table(
    "raw_users",
    {
        "uid": "string",
        "first_name": "string",
        "last_name": "string",
        "occupation": "string",
        "state": "string",
        "record_hash": "string",
        "extracted_at": "timestamp",
        "updated_at": "timestamp",
    },
    key=("uid",),
    bucketed=True,
)
RAW_PLANS = Table(
    "raw_savings_plan",
    {**_plan_columns("timestamp"), "extracted_at": "timestamp"},
    key=("plan_id",),
    bucketed=True,
)
RAW_TRANSACTIONS = Table(
    "raw_savingstransaction",
    {**_transaction_columns("timestamp"), "extracted_at": "timestamp"},
    key=("txn_id",),
    bucketed=True,
)
RAW_TABLES = (RAW_USERS, RAW_PLANS, RAW_TRANSACTIONS)

CONTROL = Table(
    "cdc_metadata",
    {
        "source_name": "string",
        "last_extracted_timestamp": "timestamp",
        "last_extraction_status": "string",
        "records_extracted": "bigint",
        "updated_at": "timestamp",
    },
    key=("source_name",),
)
