"""User history: SCD Type 2 versions, point-in-time joins to transactions, and identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    first,
    lag,
    lead,
    lit,
    row_number,
    struct,
    to_date,
    unix_micros,
    when,
)

from nestegg.functions.money import is_not_deleted
from nestegg.functions.text import clean_user_fields, occupation, state_code, user_key
from nestegg.functions.times import OPEN_END, day, from_micros
from nestegg.history.exports import appearances, user_export_window
from nestegg.models.marts import DIM_USERS
from nestegg.models.staging import get_plan_owners
from nestegg.operators.changes import get_latest_per_key
from nestegg.operators.frames import create_literal_df, alias_columns, union_by_name
from nestegg.operators.graphs import connected_components
from nestegg.operators.joins import lookup_join, salted_join
from nestegg.session import materialize
from nestegg.sync.users import USER_FIELDS, parse_valid_users
from nestegg.tables import Table
from nestegg.warehouse import Transaction, Warehouse

USER_VERSIONS = Table(
    "dim_users_history",
    {"user_key": "string", "user_id": "string", "version": "int", **DIM_USERS.columns},
    key=("user_id", "version"),
    bucketed=True,
)
# Source records for the versions, retained so that late-arriving exports can be merged in.
_USER_SNAPSHOT_RECORDS = Table(
    "dim_users_history_listings",
    {
        "uid": "string",
        "exported_at": "timestamp",
        **dict.fromkeys(
            ["doc_id", "first_name", "last_name", "occupation", "state_code"], "string"
        ),
    },
    key=("uid", "exported_at"),
    bucketed=True,
)


def build_user_versions(records: DataFrame, current: DataFrame) -> DataFrame:
    """Return the new versions built from cleaned snapshot records, plus the ``current`` versions they expire.

    A version starts when a user first appears and whenever a cleaned field changes.
    """
    tracked_cols = clean_user_fields()
    incoming = records.drop("doc_id")
    existing = current.withColumnsRenamed(
        {"user_id": "uid", "effective_start_date": "exported_at", "version": "stored"}
    )
    fields = struct(*tracked_cols)
    window = user_export_window()
    version_starts = (
        union_by_name([incoming, existing.select(*incoming.columns, "stored")])
        .withColumn("continues", fields.eqNullSafe(lag(fields).over(window)))
        .filter(~col("continues"))
    )
    next_start = lead("exported_at").over(window)
    versions = version_starts.withColumns(
        {
            "user_key": user_key("uid", "exported_at"),
            "user_id": col("uid"),
            "version": row_number().over(window)
            + coalesce(first("stored").over(window) - 1, lit(0)),
            "effective_start_date": col("exported_at"),
            "effective_end_date": coalesce(to_date(next_start), day(OPEN_END)),
            "is_current": next_start.isNull(),
        }
    )
    return versions.filter(col("stored").isNull() | ~col("is_current")).select(
        *USER_VERSIONS.columns
    )


def update_user_versions(
    warehouse: Warehouse, snapshots: DataFrame, full_refresh: bool = False
) -> None:
    """Incrementally apply unprocessed exports, full or partial, to the dimension. The result matches a full rebuild.

    Exports may arrive out of order. Those already applied are identified by a checksum of their document ids and
    are not parsed again, so it is safe to pass the whole archive on every run.
    """
    checksum = F.sum(F.hash("doc_id").cast("long"))
    incoming = set(
        map(
            tuple, snapshots.groupBy(unix_micros("exported_at")).agg(checksum).collect()
        )
    )
    with warehouse.transaction() as transaction:
        applied = (
            set()
            if full_refresh
            else set(map(tuple, transaction.mark(USER_VERSIONS.name) or ()))
        )
        pending = [export_time for export_time, _ in incoming - applied]
        exports = snapshots.filter(col("exported_at").isin(*map(from_micros, pending)))
        records = _USER_SNAPSHOT_RECORDS.conform(
            appearances(exports, *USER_FIELDS).withColumns(clean_user_fields())
        )
        if not applied:
            transaction.replace(_USER_SNAPSHOT_RECORDS, records)
            transaction.replace(
                USER_VERSIONS,
                _rebuild_versions(transaction.read(_USER_SNAPSHOT_RECORDS)),
            )
        elif pending and min(pending) > max(export_time for export_time, _ in applied):
            current = transaction.read(USER_VERSIONS).filter("is_current")
            transaction.upsert(
                USER_VERSIONS,
                build_user_versions(
                    transaction.upsert(_USER_SNAPSHOT_RECORDS, records), current
                ),
            )
        elif pending:
            _merge_late_records(transaction, materialize(records, "late-listings"))
        transaction.set_mark(USER_VERSIONS.name, sorted(map(list, applied | incoming)))


def _merge_late_records(transaction: Transaction, late_records: DataFrame) -> None:
    """Upsert late-arriving snapshot records and rebuild all versions of the affected users."""
    candidates = union_by_name(
        [late_records, transaction.read(_USER_SNAPSHOT_RECORDS, keys_of=late_records)]
    )
    uids = transaction.upsert(
        _USER_SNAPSHOT_RECORDS,
        get_latest_per_key(candidates, _USER_SNAPSHOT_RECORDS.key, "doc_id"),
    ).select("uid")
    stale_versions = transaction.read(USER_VERSIONS, keys_of=uids.toDF("user_id"))
    transaction.upsert(
        USER_VERSIONS,
        _rebuild_versions(transaction.read(_USER_SNAPSHOT_RECORDS, keys_of=uids)),
        remove=stale_versions,
    )


def _rebuild_versions(records: DataFrame) -> DataFrame:
    return build_user_versions(
        records, create_literal_df(records.sparkSession, USER_VERSIONS.columns, [])
    )


def users_at_transaction_time(
    transactions: DataFrame, plans: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Join each non-deleted transaction to its user's latest exported occupation and state as of its timestamp.

    Each plan is joined to its owner's snapshot records as validity intervals that together cover all time, so a
    single join matches a transaction to both its user and exactly one interval.
    """
    window = user_export_window()
    intervals = appearances(
        snapshots, *alias_columns(occupation=occupation(), state_code=state_code())
    ).select(
        col("uid").alias("user_id"),
        struct(col("exported_at").alias("known_at"), "occupation", "state_code").alias(
            "known"
        ),
        when(row_number().over(window) > 1, col("exported_at")).alias("span_start"),
        lead("exported_at").over(window).alias("span_end"),
    )
    txn_time = col("txn_timestamp")
    has_started = col("span_start").isNull() | (txn_time >= col("span_start"))
    has_ended = coalesce(txn_time >= col("span_end"), lit(False))
    active_txns = transactions.filter(is_not_deleted()).select(
        "txn_id", "plan_id", "txn_timestamp"
    )
    joined = salted_join(
        active_txns,
        salted_join(get_plan_owners(plans), intervals, ["user_id"]),
        ["plan_id"],
        has_started & ~has_ended,
    )
    point_in_time = joined.withColumn(
        "known", when(col("known.known_at") <= txn_time, col("known"))
    )
    return point_in_time.select("txn_id", "user_id", "txn_timestamp", "known.*")


def identities(documents: DataFrame) -> DataFrame:
    """Cluster uids linked by shared documents, returning each uid with its cluster's smallest uid and size."""
    doc_links = materialize(
        parse_valid_users(documents).select("doc_id", "uid").distinct(),
        "document-links",
    )
    min_uid_per_doc = doc_links.groupBy("doc_id").agg(F.min("uid").alias("anchor"))
    edges = materialize(
        lookup_join(doc_links, min_uid_per_doc, "doc_id").drop("doc_id"), "uid-links"
    )
    # Count each document only under its smallest uid to avoid double counting when summing per identity.
    doc_counts = edges.groupBy("uid").agg(
        count_if(col("uid") == col("anchor")).alias("documents")
    )
    components = connected_components(edges).withColumnRenamed("node", "uid")
    members = doc_counts.join(components, "uid", "left").withColumn(
        "identity_id", coalesce("component", "uid")
    )
    members = materialize(members, "identities")
    size_aggs = alias_columns(
        identity_uids=count("*"), identity_documents=F.sum("documents")
    )
    return lookup_join(
        members.select("uid", "identity_id"),
        members.groupBy("identity_id").agg(*size_aggs),
        "identity_id",
    )
