"""Tests for text, document and time functions. The documents are synthetic, and many are deliberately malformed."""

from __future__ import annotations

import hashlib
from datetime import datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql.functions import col, lit

from nestegg.functions.documents import fingerprint
from nestegg.functions.money import signed_value
from nestegg.functions.text import capitalize_words, user_key
from nestegg.functions.times import EPOCH, as_utc, time_bucket
from nestegg.sync.users import parse_users
from nestegg.tables import RAW_TRANSACTIONS
from tests.rows import (
    create_table_df,
    collect_by_key,
    may,
    payment,
    create_df_from_tuples,
)


def apply_to_values(spark, column_fn, values, data_type="string") -> dict:
    df = create_df_from_tuples(spark, [(value,) for value in values], given=data_type)
    return collect_by_key(
        df.withColumn("result", column_fn(col("given"))), "given", "result"
    )


def parsed(spark, documents, *columns) -> dict:
    return collect_by_key(
        parse_users(
            create_df_from_tuples(
                spark, [(doc,) for doc in documents], document="string"
            )
        ),
        "document",
        *columns,
    )


def test_capitalize_words_treats_alphanumeric_runs_as_words(spark):
    expected = {
        "o'NEIL-smith 3RD": "O'Neil-Smith 3rd",
        "élan\tÉLAN x_y": "Élan\tÉlan X_Y",
        "e\u0301mile": "E\u0301Mile",
        "a😀b": "A😀B",
        "": "",
        None: None,
    }
    assert apply_to_values(spark, capitalize_words, expected) == expected


def test_user_key_truncates_to_seconds_and_is_null_without_timestamp(spark):
    expected = {may(2, seconds=59.999): "u1_20250502000059", None: None}
    assert (
        apply_to_values(
            spark, lambda ts: user_key(lit("u1"), ts), expected, "timestamp"
        )
        == expected
    )


def test_fingerprint_is_md5_of_sorted_ascii_json_without_id(spark):
    document = (
        '{"state":"Sé/😀\\n","_id":"x","prefs":{"b":true,"a":[1,null]},"Uid":"u1"}'
    )
    canonical = rb'{"Uid": "u1", "prefs": {"a": [1, null], "b": true}, "state": "S\u00e9/\ud83d\ude00\n"}'
    expected = {
        document: hashlib.md5(canonical).hexdigest(),
        "[1]": None,
        '{"a":': None,
        None: None,
    }
    assert apply_to_values(spark, fingerprint, expected) == expected


def test_fingerprint_ignores_formatting_but_detects_content_changes(spark):
    equivalent_docs = [
        '{"a":"é","b":1}',
        ' { "b" : 1, "a" : "\\u00E9" }',
        '{"_id":7,"a":"é","b":1}',
    ]
    distinct_docs = [
        '{"a":1}',
        '{"a":"1"}',
        '{"A":1}',
        '{"a":1,"b":null}',
        '{"a":[1,2]}',
        '{"a":[2,1]}',
        '{"a":{"_id":1}}',
    ]
    assert len(set(apply_to_values(spark, fingerprint, equivalent_docs).values())) == 1
    assert len(set(apply_to_values(spark, fingerprint, distinct_docs).values())) == len(
        distinct_docs
    )


def test_well_formed_requires_exactly_one_valid_json_object(spark):
    truncated_or_trailing = [
        '{"Uid":"a"',
        '{"Uid":"a"} x',
        '{"Uid":"a"}}',
        '{"Uid":"a"}]}',
        '{"Uid":"a"},{}',
        "",
    ]
    nonstandard = [
        "{'Uid':'a'}",
        '{"Uid":"a",}',
        '{"Uid":"a","x":NaN}',
        '{"Uid":"a","x":01}',
        '{"Uid":"a","x":"\\q"}',
    ]
    injections = [
        '{"Uid":"a","state":"junk"}],"x":[1',
        '{"Uid":"a"},{}],"x":[1',
        '{"Uid":"a"},null]} [1',
        '{"Uid":"a"}],"items":[{"Uid":"b"}',
    ]
    malformed = [
        *truncated_or_trailing,
        *nonstandard,
        *injections,
        '[{"Uid":"a"}]',
        "null",
        "7",
        '"a"',
    ]
    expected = dict.fromkeys(malformed, (False, None)) | {
        "{}": (True, None),
        ' {"Uid":"a"}\n': (True, "a"),
    }
    assert parsed(spark, expected, "well_formed", "uid") == expected


def test_uid_must_be_non_empty_string(spark):
    invalid_uid_docs = [
        '{"Uid":""}',
        '{"Uid":null}',
        '{"Uid":7}',
        '{"Uid":true}',
        '{"Uid":["a"]}',
        '{"uid":"a"}',
    ]
    expected = dict.fromkeys(invalid_uid_docs) | {
        '{"Uid":"7"}': "7",
        '{"\\u0055id":" \\u0061"}': " a",
    }
    assert parsed(spark, expected, "uid") == expected


def test_non_string_field_is_preserved_as_json_text(spark):
    values = {
        '"null"': "null",
        "null": None,
        "12": "12",
        "true": "true",
        '{"b":[1],"a":"x"}': '{"b":[1],"a":"x"}',
    }
    expected = {f'{{"state":{text}}}': value for text, value in values.items()}
    assert parsed(spark, expected, "state") == expected


def test_signed_value_is_exact_and_zero_for_unknown_side_or_rate(spark):
    payments = [
        payment(
            "huge", amount=Decimal("9999999999999.99"), rate=Decimal("99999999.99")
        ),
        payment("sell", side="SELL"),
        payment("padded", side="buy "),
        payment("no rate", rate=None),
    ]
    signed_df = create_table_df(spark, RAW_TRANSACTIONS, payments).withColumn(
        "value", signed_value()
    )
    expected = {
        "huge": Decimal("999999999899999000000.0001"),
        "sell": -10,
        "padded": 0,
        "no rate": 0,
    }
    assert collect_by_key(signed_df, "txn_id", "value") == expected


def test_time_bucket_rounds_down_on_both_sides_of_epoch(spark):
    timestamps = [
        EPOCH + timedelta(minutes=minutes) for minutes in (-59, -1, 0, 59, 60)
    ]
    buckets = apply_to_values(
        spark, lambda ts: time_bucket(ts, timedelta(hours=1)), timestamps, "timestamp"
    )
    assert [buckets[ts] // 3_600_000_000 for ts in timestamps] == [-1, -1, 0, 0, 1]


def test_naive_datetimes_are_treated_as_utc():
    utc_plus_one = timezone(timedelta(hours=1))
    assert (
        as_utc(datetime(2025, 5, 1))
        == as_utc(datetime(2025, 5, 1, 1, tzinfo=utc_plus_one))
        == may(1)
    )
