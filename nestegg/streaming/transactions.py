"""Apply the transaction change feed to the raw table, the fact table and the plan balances.

Each stream tracks the ID of the last change applied to every transaction, including deleted
ones, so that stale changes arriving out of order are ignored.
"""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from nestegg.functions.money import VALUE_TOTAL_TYPE, is_not_deleted, signed_value
from nestegg.models.marts import FACT, get_user_keys_by_plan
from nestegg.models.repairs import merge_changes
from nestegg.operators.changes import get_latest_per_key
from nestegg.operators.frames import alias_columns, all_not_null, union_by_name
from nestegg.session import materialize_if_large
from nestegg.streaming.batches import merge_aggregates, start_foreach_batch
from nestegg.tables import (
    RAW_PLANS,
    RAW_TRANSACTIONS,
    RAW_USERS,
    TRANSACTION_CHANGES,
    Table,
)
from nestegg.warehouse import Transaction, Warehouse

PLAN_BALANCES = Table(
    "plan_balances",
    {"plan_id": "string", "transactions": "bigint", "balance": VALUE_TOTAL_TYPE},
    key=("plan_id",),
    bucketed=True,
)
# The balance contribution of each transaction's latest version. plan_id is null if it counts toward no balance.
_BOOKED_TRANSACTIONS = Table(
    "plan_balances_booked_transactions",
    {
        "txn_id": "string",
        "change_id": "bigint",
        "plan_id": "string",
        "value": VALUE_TOTAL_TYPE,
    },
    key=("txn_id",),
    bucketed=True,
)
_PLAN_KEYS = Table(
    "plan_user_keys",
    {"plan_id": "string", "user_key": "string"},
    key=("plan_id",),
    bucketed=True,
)


def keep_raw_current(
    warehouse: Warehouse, changes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert the feed into the raw transactions table, setting ``extracted_at`` to each change's capture time."""
    state_table = _define_applied_changes_table(RAW_TRANSACTIONS)

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        new_changes = _record_latest_changes(transaction, state_table, batch_df)
        transaction.upsert(
            RAW_TRANSACTIONS,
            new_changes.withColumnRenamed("captured_at", "extracted_at"),
        )

    return start_foreach_batch(
        warehouse, [RAW_TRANSACTIONS, state_table], changes, process_batch, every
    )


def keep_fact_current(
    warehouse: Warehouse, changes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Apply the feed's inserts, updates and deletes to the fact table, using the warehouse's plans and users."""
    state_table = _define_applied_changes_table(FACT)

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        _derive_plan_keys(transaction)
        new_changes = _record_latest_changes(transaction, state_table, batch_df)
        user_keys = transaction.read(
            _PLAN_KEYS, keys_of=new_changes.select("plan_id").distinct()
        )
        merge_changes(
            transaction, new_changes, materialize_if_large(user_keys, "batch-keys")
        )

    return start_foreach_batch(
        warehouse, [FACT, state_table], changes, process_batch, every
    )


def keep_balances_current(
    warehouse: Warehouse, changes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain each plan's non-deleted transaction count and naira balance, initialized from the raw transactions.

    Each change reverses the previous version's contribution, which may be on a different plan, and adds its
    own. Updates are incremental, so a plan's other transactions are never re-aggregated.
    """

    def apply_deltas(transaction: Transaction, deltas: DataFrame) -> None:
        totals = merge_aggregates(
            transaction, PLAN_BALANCES, deltas, transactions=F.sum, balance=F.sum
        )
        transaction.merge(PLAN_BALANCES, totals, is_removed=col("transactions") == 0)

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        new_bookings = _record_latest_changes(
            transaction, _BOOKED_TRANSACTIONS, _to_bookings(batch_df)
        )
        # The committed snapshot still holds the versions that this warehouse transaction has just replaced.
        previous_bookings = warehouse.snapshot().read(
            _BOOKED_TRANSACTIONS, keys_of=new_bookings
        )
        apply_deltas(
            transaction,
            union_by_name(
                [
                    _to_balance_deltas(new_bookings, 1),
                    _to_balance_deltas(previous_bookings, -1),
                ]
            ),
        )

    with warehouse.transaction() as init_transaction:
        if not init_transaction.exists(PLAN_BALANCES):
            init_transaction.create(PLAN_BALANCES)
            init_transaction.replace(
                _BOOKED_TRANSACTIONS,
                _to_bookings(
                    init_transaction.read(RAW_TRANSACTIONS).withColumn(
                        "change_id", lit(None)
                    )
                ),
            )
            apply_deltas(
                init_transaction,
                _to_balance_deltas(init_transaction.read(_BOOKED_TRANSACTIONS), 1),
            )
    return start_foreach_batch(
        warehouse, [PLAN_BALANCES, _BOOKED_TRANSACTIONS], changes, process_batch, every
    )


def _define_applied_changes_table(target: Table) -> Table:
    """Define the state table that holds the last change applied to each transaction in ``target``."""
    return Table(
        f"{target.name}_applied_changes",
        TRANSACTION_CHANGES.columns,
        key=("txn_id",),
        bucketed=True,
    )


def _derive_plan_keys(transaction: Transaction) -> None:
    """Rebuild the lookup table of user keys by plan, unless plans and users are unchanged since the last build."""
    input_layouts = [
        asdict(transaction.layout(table)) for table in (RAW_PLANS, RAW_USERS)
    ]
    if transaction.mark(_PLAN_KEYS.name) != input_layouts:
        transaction.replace(
            _PLAN_KEYS,
            get_user_keys_by_plan(
                transaction.read(RAW_PLANS), transaction.read(RAW_USERS)
            ),
        )
        transaction.set_mark(_PLAN_KEYS.name, input_layouts)


def _record_latest_changes(
    transaction: Transaction, state_table: Table, batch_df: DataFrame
) -> DataFrame:
    """Record and return each transaction's latest change in the batch, if it is newer than the last one applied.

    Changes older than the entire batch cannot supersede any of its rows, so files holding only those are skipped.
    """
    applied_changes = transaction.read(
        state_table, keys_of=batch_df.select("txn_id").distinct()
    )
    recent_applied_changes = applied_changes.filter(
        col("change_id") >= batch_df.agg(F.min("change_id")).scalar()
    )
    joined_df = get_latest_per_key(batch_df, ["txn_id"], "change_id").join(
        recent_applied_changes.select("txn_id", col("change_id").alias("applied_id")),
        "txn_id",
        "left",
    )
    new_changes = joined_df.filter(
        col("applied_id").isNull() | (col("change_id") > col("applied_id"))
    )
    return transaction.upsert(state_table, new_changes)


def _to_bookings(versions: DataFrame) -> DataFrame:
    booking_columns = {
        "plan_id": when(is_not_deleted(), col("plan_id")),
        "value": signed_value(),
    }
    return _BOOKED_TRANSACTIONS.conform(versions.withColumns(booking_columns))


def _to_balance_deltas(bookings: DataFrame, sign: int) -> DataFrame:
    delta = col("value") if sign > 0 else -col("value")
    return bookings.filter(all_not_null("plan_id")).select(
        "plan_id", *alias_columns(transactions=lit(sign), balance=delta)
    )
