"""Sync users as each export of the user collection arrives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    greatest,
    lag,
    lead,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from nestegg.functions.money import coalesce_zero
from nestegg.functions.times import from_micros
from nestegg.history.exports import hash_snapshot_records, user_export_window
from nestegg.operators.changes import get_latest_per_key, get_new_or_changed_rows
from nestegg.session import materialize, materialize_if_large
from nestegg.streaming.batches import start_foreach_batch
from nestegg.sync.users import USER_FIELDS
from nestegg.tables import RAW_USERS, Table
from nestegg.warehouse import Transaction, Warehouse

EXPORTED_USERS = Table(
    "exported_users",
    {**RAW_USERS.columns, "updates": "bigint"},
    key=("uid",),
    bucketed=True,
)

# Each user's latest exported record, which a later part of the same export may still replace, and the prior state.
_EXPORT_COLUMNS = {
    "exported_at": "timestamp",
    **dict.fromkeys(["doc_id", *USER_FIELDS, "record_hash"], "string"),
}
_PRIOR_STATE_COLUMNS = {
    "extracted_at": "timestamp",
    "earlier_hash": "string",
    "earlier_change_at": "timestamp",
    "earlier_changes": "bigint",
}
_LAST_SEEN = Table(
    "exported_users_last_seen",
    {"uid": "string", **_EXPORT_COLUMNS, **_PRIOR_STATE_COLUMNS},
    ("uid",),
    bucketed=True,
)


class ExportOrderError(RuntimeError):
    """Raised when an export, or part of one, arrives after a newer export."""


def sync_exports(
    warehouse: Warehouse, snapshots: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert new and changed users from each export, and count each user's ``updates``.

    Exports must arrive oldest first. A batch may contain any number of exports, or only part of one.
    """
    return start_foreach_batch(
        warehouse, [EXPORTED_USERS, _LAST_SEEN], snapshots, _sync_exports, every
    )


def _sync_exports(transaction: Transaction, exports: DataFrame) -> None:
    _validate_export_order(transaction, exports)
    incoming_records = materialize(hash_snapshot_records(exports), "appearances")
    previous_state = materialize_if_large(
        transaction.read(_LAST_SEEN, keys_of=incoming_records), "last-seen"
    )
    updated_state = transaction.upsert(
        _LAST_SEEN, _get_latest_exports(incoming_records, previous_state)
    )
    # A user's first change is the insert, so exclude it from the update count.
    update_count = col("earlier_changes") - when(_change_time().isNull(), 1).otherwise(
        0
    )
    users = updated_state.withColumns(
        {
            "updated_at": coalesce(_change_time(), "earlier_change_at"),
            "updates": update_count,
        }
    )
    stored_users = transaction.read(EXPORTED_USERS, keys_of=updated_state)
    transaction.upsert(
        EXPORTED_USERS,
        get_new_or_changed_rows(EXPORTED_USERS.conform(users), stored_users, ["uid"]),
    )


def _get_latest_exports(
    incoming_records: DataFrame, previous_state: DataFrame
) -> DataFrame:
    deduplicated_records = get_latest_per_key(
        incoming_records.unionByName(previous_state.drop(*_PRIOR_STATE_COLUMNS)),
        ["uid", "exported_at"],
        "doc_id",
    )
    user_window = user_export_window()
    preceding_window = user_window.rowsBetween(Window.unboundedPreceding, -1)
    with_previous_state = deduplicated_records.join(
        previous_state.drop(*_EXPORT_COLUMNS), "uid", "left"
    )
    with_previous_hash = with_previous_state.withColumn(
        "earlier_hash", coalesce(lag("record_hash").over(user_window), "earlier_hash")
    )
    history_columns = {
        "extracted_at": coalesce(
            "extracted_at", first("exported_at").over(user_window)
        ),
        "earlier_change_at": greatest(
            "earlier_change_at", F.max(_change_time()).over(preceding_window)
        ),
        "earlier_changes": coalesce_zero("earlier_changes")
        + count(_change_time()).over(preceding_window),
        "is_last": lead("exported_at").over(user_window).isNull(),
    }
    return with_previous_hash.withColumns(history_columns).filter("is_last")


def _change_time() -> Column:
    return when(~col("record_hash").eqNullSafe(col("earlier_hash")), col("exported_at"))


def _validate_export_order(transaction: Transaction, exports: DataFrame) -> None:
    oldest_micros, newest_micros = exports.agg(
        *(unix_micros(agg_func("exported_at")) for agg_func in (F.min, F.max))
    ).first()
    if newest_micros is None:
        return
    last_synced_micros = transaction.mark(EXPORTED_USERS.name)
    if last_synced_micros is not None and oldest_micros < last_synced_micros:
        raise ExportOrderError(
            f"the export of {from_micros(oldest_micros)} came after that of {from_micros(last_synced_micros)}"
        )
    transaction.set_mark(EXPORTED_USERS.name, newest_micros)
