"""Sync the user collection. Its documents have no change timestamp, so changes are detected by record hash."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, nullif, struct, when

from nestegg.functions.documents import fingerprint, string_value, with_parsed_document
from nestegg.functions.money import sum_or_zero
from nestegg.functions.times import timestamp_lit
from nestegg.operators.changes import get_latest_per_key
from nestegg.operators.frames import create_literal_df, alias_columns, all_not_null
from nestegg.operators.joins import lookup_join
from nestegg.session import (
    materialize,
    materialize_if_large,
    run_concurrently,
    repartition_if_needed,
)
from nestegg.sources import Source
from nestegg.sync.control import (
    OUTCOMES,
    USERS_SOURCE,
    Loaders,
    SyncResult,
    read_source,
    run_loads,
)
from nestegg.tables import RAW_USERS, Table
from nestegg.warehouse import Transaction, Warehouse

# The user ID field, and the mapping from raw table columns to the other document fields.
UID_FIELD = "Uid"
USER_FIELDS = {
    "first_name": "firstName",
    "last_name": "lastName",
    "occupation": "occupation",
    "state": "state",
}
# User fields coerce non-string JSON values to strings. The ID is parsed as a variant because only string IDs are valid.
USER_SCHEMA = f"struct<{UID_FIELD}: variant, {', '.join(f'{field}: string' for field in USER_FIELDS.values())}>"

ACCEPTED_DOCUMENTS = Table(
    "accepted_user_documents",
    dict.fromkeys(["doc_id", "outcome", "uid", *USER_FIELDS], "string"),
    key=("doc_id",),
)
QUARANTINED_DOCUMENTS = Table(
    "quarantined_user_documents",
    {**ACCEPTED_DOCUMENTS.columns, "document": "string"},
    key=("doc_id",),
)


def parse_users(documents_df: DataFrame) -> DataFrame:
    """Add ``well_formed``, the four user fields, and ``uid``, which is null unless it is a non-empty string."""
    parsed = col("parsed")
    fields = {column: parsed[field] for column, field in USER_FIELDS.items()}
    columns = {
        "well_formed": parsed.isNotNull(),
        "uid": nullif(string_value(parsed[UID_FIELD]), lit("")),
        **fields,
    }
    return (
        with_parsed_document(repartition_if_needed(documents_df), USER_SCHEMA)
        .withColumns(columns)
        .drop("parsed")
    )


def parse_valid_users(documents_df: DataFrame) -> DataFrame:
    """Parse the documents and keep those with a valid ``uid``."""
    return parse_users(documents_df).filter(col("uid").isNotNull()).drop("well_formed")


def classify_users(documents_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return one row per uid with its latest document, its document count (``documents``) and its sync ``action``.

    The action is insert, update or unchanged. Documents missing a uid or record hash are grouped into a single row
    with the action skip. ``extracted_at`` comes from the existing target row.
    """
    record_hash = fingerprint(when(all_not_null("uid"), col("document")))
    parsed_df = parse_users(documents_df).select(
        "uid", "doc_id", *USER_FIELDS, record_hash.alias("record_hash")
    )
    validated_df = parsed_df.withColumn(
        "uid", when(all_not_null("record_hash"), col("uid"))
    )
    incoming_df = get_latest_per_key(
        validated_df, ["uid"], "doc_id", count_as="documents"
    )
    existing_df = target_df.select(
        "uid",
        "extracted_at",
        *alias_columns(stored_hash=col("record_hash"), is_stored=lit(True)),
    )
    action = (
        when(col("uid").isNull(), "skip")
        .when(col("is_stored").isNull(), "insert")
        .when(col("stored_hash") == col("record_hash"), "unchanged")
        .otherwise("update")
    )
    return (
        incoming_df.join(existing_df, "uid", "left")
        .withColumn("action", action)
        .drop("stored_hash", "is_stored")
    )


def sync_users(warehouse: Warehouse, source: Source, run_time: datetime) -> SyncResult:
    """Upsert new and changed users and update the control row in one atomic commit.

    Updates preserve the original ``extracted_at``, and users are never deleted. An empty collection
    most likely indicates an outage, so it leaves the control row unchanged.
    """
    (result,) = run_loads(warehouse, run_time, build_user_loaders(source, run_time))
    return result


def build_user_loaders(source: Source, run_time: datetime) -> Loaders:
    return {USERS_SOURCE: partial(_load_users, source, run_time)}


def ingest_documents(warehouse: Warehouse, documents_df: DataFrame) -> None:
    """Store each user's latest document as typed columns, and quarantine the rest with their raw text and reason."""
    parsed_df = materialize(parse_users(documents_df), "parsed-documents")
    uid_stats_df = (
        parsed_df.filter(all_not_null("uid"))
        .groupBy("uid")
        .agg(*alias_columns(newest=F.max("doc_id"), rivals=count("*")))
    )
    duplicate_uids_df = materialize_if_large(
        uid_stats_df.filter(col("rivals") > 1), "contested-uids"
    )
    outcome = (
        when(~col("well_formed"), "malformed")
        .when(col("uid").isNull(), "no_uid")
        .when(col("doc_id") < col("newest"), "superseded")
        .otherwise("accepted")
    )
    classified_df = lookup_join(parsed_df, duplicate_uids_df, "uid").withColumn(
        "outcome", outcome
    )
    is_accepted = col("outcome") == "accepted"
    with warehouse.transaction() as transaction:
        run_concurrently(
            warehouse.spark,
            partial(
                transaction.replace,
                ACCEPTED_DOCUMENTS,
                classified_df.filter(is_accepted),
            ),
            partial(
                transaction.replace,
                QUARANTINED_DOCUMENTS,
                classified_df.filter(~is_accepted),
            ),
        )


def _load_users(
    source: Source, run_time: datetime, transaction: Transaction, watermark: datetime
) -> SyncResult:
    classified_df = classify_users(
        read_source(transaction, USERS_SOURCE, source), transaction.read(RAW_USERS)
    )
    # Materialize so the counts and the upsert use the same read of a collection that may be changing.
    changes_df = materialize(
        _prepare_user_changes(classified_df, run_time), "user-changes"
    )
    fetched, inserted, updated, unchanged = changes_df.agg(
        sum_or_zero("documents", "bigint"),
        *(
            count_if(col("action") == action)
            for action in ("insert", "update", "unchanged")
        ),
    ).first()
    if inserted or updated:
        transaction.upsert(
            RAW_USERS, changes_df.filter(all_not_null("user")).select("user.*")
        )
    counts = (inserted, updated, unchanged, fetched - inserted - updated - unchanged)
    outcomes_df = create_literal_df(
        transaction.spark, dict.fromkeys(OUTCOMES, "bigint"), [counts]
    )
    return SyncResult(
        USERS_SOURCE,
        watermark,
        fetched,
        inserted + updated,
        outcomes_df,
        advances=fetched > 0,
    )


def _prepare_user_changes(classified_df: DataFrame, run_time: datetime) -> DataFrame:
    """Return each uid's action and document count, with the row to upsert, if any, in a ``user`` struct."""
    action = col("action")
    first_extracted_at = when(action == "insert", timestamp_lit(run_time)).otherwise(
        col("extracted_at")
    )
    timestamped_df = classified_df.withColumns(
        {"extracted_at": first_extracted_at, "updated_at": timestamp_lit(run_time)}
    )
    user_struct = when(action.isin("insert", "update"), struct(*RAW_USERS.columns))
    return timestamped_df.select("action", "documents", user_struct.alias("user"))
