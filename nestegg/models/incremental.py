"""Incremental loads for the two large models: staged transactions and the transaction fact table.

The watermark is derived from the target table, so these loads need no external state. As a trade-off, they
never revisit rows at or before the watermark; see ``nestegg.models.repairs`` for updating those.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from nestegg.models.marts import FACT, build_transaction_fact
from nestegg.models.staging import STAGED_TRANSACTIONS, stage_transactions
from nestegg.operators.changes import (
    CHANGE_TIMESTAMP_COLUMNS,
    changed_after,
    get_max_timestamp,
)
from nestegg.tables import Table
from nestegg.warehouse import Transaction


def load_staging(
    transaction: Transaction,
    source: DataFrame,
    plans: DataFrame,
    full_refresh: bool = False,
) -> None:
    """Stage transactions updated or deleted after the target table's latest ``updated_at``."""
    load_incrementally(
        transaction,
        STAGED_TRANSACTIONS,
        source,
        lambda df: stage_transactions(df, plans),
        cutoff_column="updated_at",
        signals=CHANGE_TIMESTAMP_COLUMNS,
        full_refresh=full_refresh,
    )


def load_fact(
    transaction: Transaction,
    source: DataFrame,
    user_keys: DataFrame,
    full_refresh: bool = False,
) -> None:
    """Load transactions that occurred after the fact table's latest ``txn_timestamp``."""
    load_incrementally(
        transaction,
        FACT,
        source,
        lambda df: build_transaction_fact(df, user_keys),
        cutoff_column="txn_timestamp",
        signals=["txn_timestamp"],
        full_refresh=full_refresh,
    )


def load_incrementally(
    transaction: Transaction,
    table: Table,
    source: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    cutoff_column: str,
    signals: Sequence[str],
    full_refresh: bool = False,
) -> None:
    """Transform and upsert source rows with any ``signals`` timestamp after the table's maximum ``cutoff_column``.

    The table is built in full if it does not exist or ``full_refresh`` is set.
    """
    if full_refresh or not transaction.exists(table):
        transaction.replace(table, transform(source))
    else:
        watermark = get_max_timestamp(
            transaction.read_newest(table, cutoff_column), cutoff_column
        )
        transaction.upsert(
            table, transform(source.filter(changed_after(watermark, signals)))
        )
