"""Tests for source readers and their configuration. All hosts, usernames and passwords are fake."""

from __future__ import annotations

import os
import uuid
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameReader
from pyspark.sql.functions import coalesce, expr, lit

from nestegg.functions.documents import fingerprint
from nestegg.sources import SchemaDriftError
from nestegg.sources.config import parse_sources_toml
from nestegg.sources.databases import (
    DocumentStoreSource,
    JdbcSource,
    build_uuid_range_predicates,
)
from nestegg.sources.files import JsonLinesSource, ParquetSource, stream_parquet
from nestegg.sync.control import read_source
from nestegg.tables import SOURCE_PLANS, SOURCE_TRANSACTIONS, USER_DOCUMENTS, Table
from tests.rows import (
    document,
    collect_by_key,
    may,
    payment,
    create_df_from_tuples,
    write_tables,
)

CONFIG = """
[users]
kind = "json_lines"
location = "/exports/users"

[plans]
kind = "parquet"
location = "/copies/plans"

[transactions]
kind = "jdbc"
url = "jdbc:postgresql://${HOST}/savings"
table = "public.savingstransaction"
connections = 4
properties = { user = "reader", password = "${PASSWORD}" }
"""
ENV_VARS = {"HOST": "db.invalid", "PASSWORD": 'made-up "word"'}
EXTENDED_TRANSACTIONS = Table(
    SOURCE_TRANSACTIONS.name,
    {**SOURCE_TRANSACTIONS.columns, "channel": "string"},
    key=(),
)


def test_parquet_timestamp_ntz_is_read_as_utc(spark, tmp_path):
    write_tables(tmp_path, {SOURCE_TRANSACTIONS: [payment("t1", may(2, hours=23.5))]})
    source = ParquetSource(
        str(tmp_path / "savingstransaction.parquet"), SOURCE_TRANSACTIONS
    )
    assert collect_by_key(source.read(spark), "txn_id", "txn_timestamp") == {
        "t1": may(2, hours=23.5)
    }


def test_new_column_in_any_parquet_file_raises_schema_drift_error(spark, tmp_path):
    write_tables(
        tmp_path,
        {
            SOURCE_TRANSACTIONS: [payment("t1")],
            EXTENDED_TRANSACTIONS: [payment("t2", channel="app")],
        },
    )
    with pytest.raises(SchemaDriftError, match="channel"):
        ParquetSource(
            str(tmp_path / "savingstransaction.parquet"), SOURCE_TRANSACTIONS
        ).read(spark)


def backdate_files(directory: Path) -> None:
    for file in directory.rglob("*.parquet"):
        os.utime(file, (may(1).timestamp(),) * 2)


def test_schema_check_skips_previously_validated_files(warehouse, tmp_path):
    source_dir = (
        write_tables(tmp_path, {SOURCE_TRANSACTIONS: [payment("t1")]})
        / "savingstransaction.parquet"
    )
    source, (validated_file,) = (
        ParquetSource(str(source_dir), SOURCE_TRANSACTIONS),
        source_dir.iterdir(),
    )
    backdate_files(source_dir)
    with warehouse.transaction() as transaction:
        read_source(transaction, "payments", source)
    # Corrupt the file so that any attempt to read it again fails.
    validated_file.write_bytes(bytes(validated_file.stat().st_size))
    backdate_files(source_dir)
    for new_data in ({}, {SOURCE_TRANSACTIONS: [payment("t2")]}):
        write_tables(tmp_path, new_data)
        with warehouse.transaction() as transaction:
            assert len(
                read_source(transaction, "payments", source).inputFiles()
            ) == 1 + len(new_data)


@pytest.mark.parametrize("has_old_time", [False, True])
def test_schema_drift_since_last_read_is_detected_regardless_of_mtime(
    spark, tmp_path, has_old_time
):
    source_dir = (
        write_tables(tmp_path, {SOURCE_TRANSACTIONS: [payment("t1")]})
        / "savingstransaction.parquet"
    )
    source = ParquetSource(str(source_dir), SOURCE_TRANSACTIONS)
    backdate_files(source_dir)
    _, receipt = source.read_with_receipt(spark, None)
    write_tables(tmp_path, {EXTENDED_TRANSACTIONS: [payment("t2", channel="app")]})
    if has_old_time:
        backdate_files(source_dir)
    with pytest.raises(SchemaDriftError, match="channel"):
        source.read_with_receipt(spark, receipt)


def test_stream_parquet_raises_on_missing_path(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        stream_parquet(spark, str(tmp_path / "mistyped"), SOURCE_TRANSACTIONS)


def test_json_lines_source_preserves_raw_text_and_assigns_ids(spark, tmp_path):
    # The last line is intentionally truncated.
    string_id_line = '{"_id": "d1", "Uid": "a"}'
    object_id_line = '{"_id": {"$oid": "d2"}, "Uid": "b"}'
    truncated_line = '{"Uid": "c'
    (tmp_path / "users.jsonl").write_text(
        "\n".join([string_id_line, "", object_id_line, truncated_line])
    )
    ids = collect_by_key(
        JsonLinesSource(str(tmp_path)).read(spark), "document", "doc_id"
    )
    assert (len(ids), ids[string_id_line], ids[object_id_line]) == (
        3,
        "d1",
        "d2",
    ) and ids[truncated_line]


def test_fingerprints_match_across_sources_with_nulls_and_mixed_types(spark, tmp_path):
    documents = [
        document("d1", "a", tier=1, note=None),
        document("d2", "b", tier="1"),
        document("d3", "c"),
    ]
    export_path = tmp_path / "users.jsonl"
    export_path.write_text("\n".join(row["document"] for row in documents))
    write_tables(tmp_path, {USER_DOCUMENTS: documents})
    sources = [
        ParquetSource(str(tmp_path / "user_documents.parquet"), USER_DOCUMENTS),
        JsonLinesSource(str(export_path)),
        DocumentStoreSource(
            {"path": str(export_path)}, connector="text", document_column="value"
        ),
    ]
    hashes = [
        collect_by_key(
            source.read(spark).withColumn("hash", fingerprint("document")),
            "doc_id",
            "hash",
        )
        for source in sources
    ]
    assert hashes[0] == hashes[1] == hashes[2] and len(set(hashes[0].values())) == 3
    with pytest.raises(SchemaDriftError, match="JSON text"):
        DocumentStoreSource({"path": str(export_path)}, connector="json").read(spark)


@pytest.mark.parametrize("parts", [1, 2, 7])
def test_uuid_ranges_are_balanced_and_match_each_key_once(spark, parts):
    rng = Random(1)
    uuid_ints = [0, 2**127, 2**128 - 1, *(rng.getrandbits(128) for _ in range(2_000))]
    keys_df = create_df_from_tuples(
        spark,
        [(None,), *((str(uuid.UUID(int=value)),) for value in uuid_ints)],
        key="string",
    )
    matches = keys_df.select(
        *(
            coalesce(expr(predicate), lit(False))
            for predicate in build_uuid_range_predicates("key", parts)
        )
    ).collect()
    assert {sum(row) for row in matches} == {1}
    assert min(map(sum, zip(*matches))) > 0.8 * len(matches) / parts


def test_jdbc_source_partitions_by_key_range_and_reads_timestamps_as_utc(
    spark, monkeypatch
):
    captured_options = {}

    def fake_jdbc(reader, url, table, **options):
        captured_options.update(options)
        return spark.sql(
            "SELECT 't1' AS TXN_ID, TIMESTAMP_NTZ '2025-05-01 00:00:00' AS UPDATED_AT"
        )

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    result_df = JdbcSource(
        "jdbc:none", "payments", "txn_id", 3, {"fetchsize": "5"}
    ).read(spark)
    assert collect_by_key(result_df, "txn_id", "updated_at") == {"t1": may(1)}
    assert captured_options["predicates"] == build_uuid_range_predicates("txn_id", 3)
    assert captured_options["properties"] == {
        "preferTimestampNTZ": "true",
        "fetchsize": "5",
    }


def test_source_config_reads_secrets_from_env_and_hides_them_in_repr():
    sources = parse_sources_toml(CONFIG, ENV_VARS)
    assert sources.users == JsonLinesSource("/exports/users")
    assert sources.plans == ParquetSource("/copies/plans", SOURCE_PLANS)
    assert (sources.transactions.key, sources.transactions.connections) == ("txn_id", 4)
    assert sources.transactions.properties["password"] == ENV_VARS["PASSWORD"]
    assert not any(value in repr(sources) for value in ENV_VARS.values())


@pytest.mark.parametrize(
    ("right", "wrong", "error"),
    [
        ("[plans]", "[plan]", ValueError),
        ('"parquet"', '"tape"', ValueError),
        ("HOST", "UNSET", KeyError),
    ],
)
def test_invalid_source_config_raises(right, wrong, error):
    with pytest.raises(error):
        parse_sources_toml(CONFIG.replace(right, wrong), ENV_VARS)
