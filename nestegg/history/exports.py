"""Change detection across successive full exports of the user collection.

Records are deduplicated to one per user and export before any sorting, so a window partition
never has more rows than there are exports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_union,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    from_json,
    lag,
    lit,
    map_contains_key,
    map_keys,
    max_by,
    posexplode_outer,
    struct,
    to_json,
    try_element_at,
    when,
)

from nestegg.functions.documents import (
    JSON_OBJECT_TYPE,
    DOCUMENT_ID,
    fingerprint,
    json_type,
    string_value,
    with_parsed_document,
)
from nestegg.operators.changes import get_latest_per_key
from nestegg.operators.frames import alias_columns, all_not_null
from nestegg.operators.joins import lookup_join
from nestegg.session import materialize
from nestegg.sync.users import USER_FIELDS, parse_valid_users
from nestegg.tables import RAW_USERS
from nestegg.warehouse import Warehouse


def appearances(snapshots: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate to the latest document per ``uid`` and ``exported_at``, keeping ``doc_id`` and ``columns``."""
    documents = parse_valid_users(snapshots).select(
        "uid", "exported_at", "doc_id", *columns
    )
    return get_latest_per_key(documents, ["uid", "exported_at"], "doc_id")


def hash_snapshot_records(snapshots: DataFrame) -> DataFrame:
    """Return one row per user and export with the raw user fields and the document fingerprint as ``record_hash``."""
    return appearances(
        snapshots, *USER_FIELDS, fingerprint("document").alias("record_hash")
    )


def user_export_window() -> WindowSpec:
    return Window.partitionBy("uid").orderBy("exported_at")


def compute_sync_outcomes(snapshots: DataFrame) -> DataFrame:
    """Return each hashed snapshot record with its sync ``outcome``: inserted, updated or unchanged."""
    prev_hash = lag("record_hash").over(user_export_window())
    outcome = (
        when(prev_hash.isNull(), "inserted")
        .when(prev_hash == col("record_hash"), "unchanged")
        .otherwise("updated")
    )
    return hash_snapshot_records(snapshots).withColumn("outcome", outcome)


def build_synced_users(outcomes: DataFrame) -> DataFrame:
    """Build the final raw user rows from the sync outcomes, with each user's update count as ``updates``."""
    users = (
        outcomes.filter(col("outcome") != "unchanged")
        .groupBy("uid")
        .agg(
            max_by(struct(*USER_FIELDS, "record_hash"), "exported_at").alias("latest"),
            F.min("exported_at").alias("extracted_at"),
            F.max("exported_at").alias("updated_at"),
            count_if(col("outcome") == "updated").alias("updates"),
        )
    )
    return users.select("*", "latest.*").drop("latest")


def replay_exports(warehouse: Warehouse, snapshots: DataFrame) -> DataFrame:
    """Rebuild the raw users as if each export had been synced in order, and return the counts for each sync.

    The archive is parsed once, regardless of the number of exports.
    """
    outcomes = materialize(compute_sync_outcomes(snapshots), "replayed-exports")
    warehouse.replace(RAW_USERS, build_synced_users(outcomes))
    outcome_names = ["inserted", "updated", "unchanged"]
    outcome_counts = outcomes.groupBy("exported_at").agg(
        *(count_if(col("outcome") == name).alias(name) for name in outcome_names)
    )
    fetched_counts = snapshots.groupBy("exported_at").agg(
        count_distinct("doc_id").alias("fetched")
    )
    synced_count = sum(map(col, outcome_names))
    stored_count = F.sum("inserted").over(Window.orderBy("exported_at"))
    derived_cols = {
        "skipped": col("fetched") - synced_count,
        "missing": stored_count - synced_count,
        "stored_users": stored_count,
    }
    return (
        fetched_counts.join(outcome_counts, "exported_at", "left")
        .fillna(0, outcome_names)
        .withColumns(derived_cols)
    )


def detect_field_changes(snapshots: DataFrame) -> DataFrame:
    """Return the top-level fields added, removed or changed since each user's previous snapshot record."""
    with_previous = appearances(snapshots, "document").withColumn(
        "earlier", lag("document").over(user_export_window())
    )
    changed_docs = with_previous.filter(col("document") != col("earlier")).select(
        "uid",
        "exported_at",
        *alias_columns(
            old=from_json("earlier", JSON_OBJECT_TYPE),
            new=from_json("document", JSON_OBJECT_TYPE),
        ),
    )
    field = col("field")
    old_value = try_element_at("old", field)
    new_value = try_element_at("new", field)
    change_type = (
        when(~map_contains_key("old", field), "added")
        .when(~map_contains_key("new", field), "removed")
        .when(~to_json(old_value).eqNullSafe(to_json(new_value)), "changed")
    )
    field_names = array_remove(
        array_union(map_keys("old"), map_keys("new")), DOCUMENT_ID
    )
    diff_cols = alias_columns(
        change_type=change_type,
        old_text=string_value(old_value),
        new_text=string_value(new_value),
    )
    diffs = changed_docs.withColumn("field", explode(field_names)).select(
        "uid", "exported_at", "field", *diff_cols
    )
    return diffs.filter(all_not_null("change_type"))


def detect_schema_drift(snapshots: DataFrame) -> DataFrame:
    """Count each export's objects by top-level field and JSON type, and flag new field/type combinations."""
    objects = with_parsed_document(snapshots.distinct(), JSON_OBJECT_TYPE).filter(
        all_not_null("parsed")
    )
    fields = objects.select("exported_at", posexplode_outer("parsed"))
    # Every object, even an empty one, has exactly one first row, so objects can be counted without a second pass.
    is_first = coalesce("pos", lit(0)) == 0
    grouped = fields.groupBy(
        "exported_at",
        *alias_columns(field=col("key"), json_type=json_type(col("value"))),
    )
    field_counts = materialize(
        grouped.agg(*alias_columns(documents=count("*"), firsts=count_if(is_first))),
        "field-counts",
    )
    export_totals = field_counts.groupBy("exported_at").agg(
        F.sum("firsts").alias("objects")
    )
    first_seen = F.min("exported_at").over(Window.partitionBy("field", "json_type"))
    derived_cols = alias_columns(
        share=col("documents") / col("objects"), is_new=col("exported_at") == first_seen
    )
    with_totals = lookup_join(
        field_counts.filter(all_not_null("field")), export_totals, "exported_at"
    )
    return with_totals.select(
        "exported_at", "field", "json_type", "documents", *derived_cols
    )
