"""Write a deduplicated change feed to the landing table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date
from pyspark.sql.streaming import StreamingQuery

from nestegg.streaming.batches import deduplicate_changes, start_stream
from nestegg.tables import TRANSACTION_CHANGES, Table
from nestegg.warehouse import Warehouse

LANDED_CHANGES = Table(
    "landed_transaction_changes",
    {**TRANSACTION_CHANGES.columns, "captured_date": "date"},
    key=("change_id",),
    partitions={"captured_date": "captured_date"},
)


def land_changes(
    warehouse: Warehouse, changes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Write each transaction change exactly once, partitioned by capture date.

    The table is append-only, so it uses Spark's built-in file sink, which exposes only complete batches to readers.
    """
    output_path = warehouse.resolve(f"{LANDED_CHANGES.name}/days")
    dated_changes = deduplicate_changes(changes).withColumn(
        "captured_date", to_date("captured_at")
    )
    writer = (
        LANDED_CHANGES.conform(dated_changes)
        .writeStream.format("parquet")
        .partitionBy("captured_date")
    )
    has_committed_batches = bool(warehouse.files.children(output_path))
    with warehouse.transaction() as transaction:
        if not transaction.exists(LANDED_CHANGES):
            transaction.attach(LANDED_CHANGES, output_path)
    return start_stream(
        warehouse,
        LANDED_CHANGES.name,
        writer.option("path", output_path),
        every,
        has_committed_batches,
    )
