"""Parsing and fingerprinting of schemaless JSON documents."""

from __future__ import annotations

import hashlib
import json
import re
import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    concat,
    explode,
    expr,
    from_json,
    get,
    get_json_object,
    lit,
    md5,
    schema_of_variant,
    trim,
    when,
)

DOCUMENT_ID = "_id"
# Generic schema for any document: a map of top-level field names to their JSON values.
JSON_OBJECT_TYPE = "map<string, variant>"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
# Randomized so that it cannot collide with a document's field names.
_SENTINEL = f"marker_{uuid.uuid4().hex}"


def with_parsed_document(df: DataFrame, schema: str) -> DataFrame:
    """Parse ``document`` into a ``parsed`` struct or map of type ``schema``; null unless exactly one JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the text is placed in an array,
    followed by a sentinel, inside an envelope object that must parse completely. The single-element ``explode``
    prevents downstream filters and projections from parsing the text again.
    """
    wrapped = concat(
        lit(f'{{"{_SENTINEL}":['), "document", lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    item_schema = re.sub("^struct<", f"struct<{_SENTINEL}: boolean, ", schema)
    envelope = from_json(
        wrapped, f"{_SENTINEL} array<{item_schema}>, error string", _STRICT_JSON_OPTIONS
    )
    items = f"parsed.{_SENTINEL}"
    is_valid = expr(
        f"parsed.error IS NULL AND size({items}) = 2 AND get({items}, 1)['{_SENTINEL}'] IS NOT NULL"
    )
    payload = when(is_valid, get(items, 0))
    return df.withColumn("parsed", envelope).withColumn(
        "parsed", explode(array(payload))
    )


def to_documents(json_df: DataFrame) -> DataFrame:
    """Convert a single column of JSON strings to ``doc_id`` and ``document``, dropping blank rows.

    The id is the ``_id`` field, either plain or as ``{"$oid": ...}``, falling back to the MD5 of the text.
    """
    id_cols = [
        get_json_object("document", path)
        for path in (f"$.{DOCUMENT_ID}['$oid']", f"$.{DOCUMENT_ID}")
    ]
    documents = json_df.toDF("document").filter(trim("document") != "")
    return documents.select(
        coalesce(*id_cols, md5("document")).alias("doc_id"), "document"
    )


def string_value(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: string, number, boolean, null, object or array."""
    schema = coalesce(schema_of_variant(value), lit("VOID"))
    return (
        when(schema == "STRING", "string")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema == "VOID", "null")
        .when(schema.startswith("OBJECT"), "object")
        .when(schema.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def fingerprint(text: Column | str) -> Column:
    """Return the MD5 of the document's canonical JSON (ASCII, sorted keys, no ``_id``); null if not an object.

    To stay compatible with stored hashes, the JSON must match Python's serialization byte for byte. Spark's
    writer differs in spacing, escapes, number formats and key order, and post-processing its output is both
    inexact and slower than this Arrow UDF. The UDF is nested so that it is pickled by value for the executors.
    """

    @arrow_udf("string")
    def canonical_md5(batch: pa.Array) -> pa.Array:
        decode = json.JSONDecoder().decode
        encode = json.JSONEncoder(sort_keys=True, check_circular=False).encode

        def hash_document(raw_json: str | None) -> str | None:
            try:
                document = decode(raw_json or "")
                if not isinstance(document, dict):
                    return None
                document.pop(DOCUMENT_ID, None)
                return hashlib.md5(
                    encode(document).encode(), usedforsecurity=False
                ).hexdigest()
            except (ValueError, RecursionError):
                return None

        return pa.array(
            [hash_document(raw_json) for raw_json in batch.to_pylist()], pa.string()
        )

    return canonical_md5(text)
