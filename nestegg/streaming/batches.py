"""Exactly-once writes of streaming micro-batches to the warehouse."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from nestegg.operators.frames import union_by_name
from nestegg.session import materialize_if_large, set_defaults, short_lived_results
from nestegg.tables import Table
from nestegg.warehouse import Snapshot, Transaction, Warehouse

# State never expires, so store it on disk and checkpoint only each batch's changelog.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class LostCheckpointError(RuntimeError):
    """Raised when a stream's checkpoint is missing or behind the batches already committed to its tables."""


def deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate a change stream by ``change_id``, no matter how late the duplicates arrive."""
    set_defaults(changes.sparkSession, STATE_SETTINGS)
    return changes.dropDuplicates(["change_id"])


def start_stream(
    warehouse: Warehouse,
    name: str,
    writer: DataStreamWriter,
    every: str | None,
    has_committed_batches: bool,
) -> StreamingQuery:
    """Start or resume the stream ``name``. If ``has_committed_batches`` is true, its checkpoint must exist.

    ``every`` is the trigger interval, such as "1 minute". If None, the stream processes available data and stops.
    """
    checkpoint = warehouse.resolve(f"_streams/{name}")
    if has_committed_batches and not warehouse.files.exists(checkpoint):
        raise LostCheckpointError(
            f"{name} has stored batches, but {checkpoint} is gone"
        )
    writer = writer.option("checkpointLocation", checkpoint)
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()


def start_foreach_batch(
    warehouse: Warehouse,
    tables: Sequence[Table],
    stream_df: DataFrame,
    process_batch: Callable[[Transaction, DataFrame], None],
    every: str | None,
) -> StreamingQuery:
    """Update ``tables`` by calling ``process_batch`` in a transaction for each micro-batch of ``stream_df``.

    The stream is named after the first table. On restart, Spark replays the in-flight batch, which is skipped
    if its ID is already committed. Compaction runs between batches, once a batch is visible to readers.
    """
    name = tables[0].name
    progress_key = f"stream {name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_results(
            warehouse.spark
        ), warehouse.transaction() as transaction:
            last_committed_id = transaction.mark(progress_key)
            if last_committed_id is not None and batch_id < last_committed_id:
                raise LostCheckpointError(
                    f"{name} is at batch {batch_id}, but batch {last_committed_id} is already stored"
                )
            if batch_id == last_committed_id:
                # Spark's state store advances only if the batch is evaluated.
                batch_df.write.format("noop").mode("append").save()
            else:
                process_batch(transaction, batch_df)
                transaction.set_mark(progress_key, batch_id)
        warehouse.fold(*tables, only_if_due=True)

    warehouse.create(*tables)
    has_committed_batches = warehouse.snapshot().mark(progress_key) is not None
    return start_stream(
        warehouse,
        name,
        stream_df.writeStream.foreachBatch(commit_batch),
        every,
        has_committed_batches,
    )


def merge_aggregates(
    snapshot: Snapshot,
    table: Table,
    batch_df: DataFrame,
    **combine: Callable[[str], Column],
) -> DataFrame:
    """Return the updated rows of an aggregate table for the keys in ``batch_df``.

    ``combine`` maps each column to an aggregate function that can be reapplied to partial results, such as sum or min.
    """
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in combine.items()]
    batch_aggregates = batch_df.groupBy(*table.key).agg(*agg_exprs)
    if not snapshot.layout(table).base:
        return batch_aggregates
    batch_aggregates = materialize_if_large(batch_aggregates, "batch-totals")
    return (
        union_by_name(
            [batch_aggregates, snapshot.read(table, keys_of=batch_aggregates)]
        )
        .groupBy(*table.key)
        .agg(*agg_exprs)
    )
