"""Tests for atomic warehouse transactions and consistent reads across storage layouts."""

from __future__ import annotations

import shutil
from functools import partial
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from nestegg.plans.upkeep import compact_tables
from nestegg.session import run_concurrently
from nestegg.tables import Table
from nestegg.warehouse import ConcurrentWriteError, Warehouse
from tests.rows import collect_by_key, create_df_from_tuples, write_tables

COLUMNS = {"id": "bigint", "colour": "string"}
PAINTS = Table("paints", COLUMNS, key=("id",), bucketed=True)
INKS = Table("inks", COLUMNS, key=("id",))
BY_INITIAL = Table(
    "by_initial",
    COLUMNS,
    key=("id",),
    partitions={"initial": "left(colour, 1)"},
    bucketed=True,
)


@pytest.fixture
def colours(spark):
    return lambda colours_by_id: create_df_from_tuples(
        spark, colours_by_id.items(), **COLUMNS
    )


def stored(reader, table=PAINTS, partition_filter=None) -> dict:
    return collect_by_key(reader.read(table, partition_filter), "id", "colour")


def test_upsert_updates_inserts_and_deletes_by_key(warehouse, colours):
    warehouse.replace(PAINTS, colours({1: "red", 2: "green", 3: "blue", 4: "grey"}))
    with warehouse.transaction() as transaction:
        written_df = transaction.upsert(
            PAINTS,
            colours({1: None, 3: "teal", 5: "pink"}),
            remove=colours({2: "", 3: ""}),
        )
    assert stored(warehouse) == {1: None, 3: "teal", 4: "grey", 5: "pink"}
    assert collect_by_key(written_df, "id", "colour") == {1: None, 3: "teal", 5: "pink"}


def test_writes_are_isolated_until_commit_and_old_snapshots_stay_readable(
    warehouse, colours
):
    warehouse.replace(PAINTS, colours({1: "red"}))
    old_snapshot = warehouse.snapshot()
    with warehouse.transaction() as transaction:
        transaction.replace(PAINTS, colours({2: "blue"}))
        assert (stored(transaction), stored(warehouse)) == ({2: "blue"}, {1: "red"})
    assert (stored(warehouse), stored(old_snapshot)) == ({2: "blue"}, {1: "red"})


def test_failed_write_rolls_back_transaction(warehouse, colours):
    warehouse.replace(PAINTS, colours({1: "red"}))
    with pytest.raises(
        PySparkException, match="spilt"
    ), warehouse.transaction() as transaction:
        transaction.upsert(PAINTS, colours({1: "blue"}))
        transaction.set_mark("progress", 1)
        transaction.replace(
            INKS, warehouse.read(PAINTS).withColumn("colour", raise_error("spilt"))
        )
    snapshot = warehouse.snapshot()
    assert (stored(snapshot), snapshot.exists(INKS), snapshot.mark("progress")) == (
        {1: "red"},
        False,
        None,
    )


def test_concurrent_writes_to_same_table_reject_second_commit(warehouse, colours):
    with pytest.raises(
        ConcurrentWriteError
    ), warehouse.transaction() as slow_transaction:
        slow_transaction.replace(PAINTS, colours({1: "slow"}))
        Warehouse(warehouse.spark, warehouse.root).replace(
            PAINTS, colours({1: "quick"})
        )
    assert stored(warehouse) == {1: "quick"}


def test_concurrent_writes_to_different_tables_all_commit(warehouse):
    tables = [Table(f"table_{i}", COLUMNS, key=("id",)) for i in range(12)]
    run_concurrently(
        warehouse.spark, *(partial(warehouse.create, table) for table in tables)
    )
    assert all(map(warehouse.snapshot().exists, tables))


def test_empty_upsert_is_noop(warehouse, colours):
    warehouse.replace(PAINTS, colours({1: "red"}))
    layout_before = warehouse.snapshot().layout(PAINTS)
    with warehouse.transaction() as transaction:
        transaction.upsert(PAINTS, colours({}))
    assert warehouse.snapshot().layout(PAINTS) == layout_before


@pytest.mark.parametrize(("base_rows", "keeps_base"), [(5, False), (50_000, True)])
def test_random_upserts_match_reference_dict_without_rewriting_large_base(
    spark, warehouse, colours, base_rows, keeps_base
):
    expected, rng = {key: str(key) for key in range(base_rows)}, Random(3)
    warehouse.replace(PAINTS, spark.range(base_rows).withColumn("colour", col("id")))
    original_base = warehouse.snapshot().layout(PAINTS).base
    for batch_id in range(16):
        upserts, deletes = (
            dict.fromkeys(rng.sample(range(25), 3), f"batch {batch_id}")
            for _ in range(2)
        )
        with warehouse.transaction() as transaction:
            if batch_id % 3:
                transaction.upsert(PAINTS, colours(upserts), remove=colours(deletes))
                expected = {
                    key: colour
                    for key, colour in expected.items()
                    if key not in deletes
                } | upserts
            else:
                transaction.upsert(
                    PAINTS,
                    colours(
                        {key: upserts[key] for key in upserts.keys() - expected.keys()}
                    ),
                )
                expected = upserts | expected
        warehouse.fold(PAINTS, only_if_due=True)
    assert stored(warehouse) == expected
    assert (warehouse.snapshot().layout(PAINTS).base == original_base) == keeps_base


def test_upsert_changing_partition_removes_row_from_old_partition(warehouse, colours):
    warehouse.replace(BY_INITIAL, colours({1: "red", 2: "rose", 3: None}))
    with warehouse.transaction() as transaction:
        transaction.upsert(BY_INITIAL, colours({1: "blue"}))
    assert stored(warehouse, BY_INITIAL, col("initial") == "r") == {2: "rose"}
    assert stored(warehouse, BY_INITIAL) == {1: "blue", 2: "rose", 3: None}


def test_replace_partitions_supersedes_matching_keys_and_preserves_other_files(
    any_session, tmp_path
):
    warehouse = Warehouse(any_session, tmp_path)

    def create_df(colours_by_id):
        return create_df_from_tuples(any_session, colours_by_id.items(), **COLUMNS)

    warehouse.replace(
        BY_INITIAL,
        create_df(
            {1: "red", 2: "rose", 3: None, 4: "blue", 5: "black", 6: "grey", 7: "green"}
        ),
    )
    other_partition_files = {
        file
        for file in warehouse.read(BY_INITIAL).inputFiles()
        if "initial=r" not in file
    }
    with warehouse.transaction() as transaction:
        transaction.upsert(
            BY_INITIAL,
            create_df({4: "rust", 2: "teal", 8: "pink"}),
            remove=create_df({6: ""}),
        )
    for _ in range(2):
        with warehouse.transaction() as transaction:
            transaction.replace_partitions(
                BY_INITIAL,
                "initial = 'r'",
                create_df(dict.fromkeys([5, 6, 8, 9], "ruby")),
            )
        assert stored(warehouse, BY_INITIAL) == {
            2: "teal",
            3: None,
            7: "green",
            **dict.fromkeys([5, 6, 8, 9], "ruby"),
        }
    assert other_partition_files <= set(warehouse.read(BY_INITIAL).inputFiles())
    with warehouse.transaction() as transaction:
        transaction.replace_partitions(
            BY_INITIAL, "initial IN ('r', 'g')", create_df({})
        )
    assert stored(warehouse, BY_INITIAL) == {2: "teal", 3: None}


def test_manifest_swap_works_on_non_local_filesystem(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.paints.link./data", tmp_path.as_uri())
    warehouse = Warehouse(session, "viewfs://paints/data/warehouse")
    warehouse.create(PAINTS)
    warehouse.create(INKS)
    assert [table.name for table in warehouse.snapshot().tables()] == ["paints", "inks"]


def test_attached_data_is_never_modified_or_listed_as_unused(
    warehouse, colours, tmp_path
):
    external_path = (
        write_tables(tmp_path / "outside", {PAINTS: [{"id": 1, "colour": "red"}]})
        / "paints.parquet"
    )
    original_contents = {file: file.read_bytes() for file in external_path.iterdir()}
    with warehouse.transaction() as transaction:
        transaction.attach(PAINTS, str(external_path))
        transaction.upsert(PAINTS, colours({2: "blue"}))
    assert compact_tables(warehouse) == [
        warehouse.resolve(transaction.layout(PAINTS).changes)
    ]
    assert (
        stored(warehouse) == {1: "red", 2: "blue"}
        and not warehouse.snapshot().layout(PAINTS).changes
    )
    assert {
        file: file.read_bytes() for file in external_path.iterdir()
    } == original_contents


def test_copied_warehouse_reads_its_own_files(spark, warehouse, colours, tmp_path):
    warehouse.replace(PAINTS, colours({1: "red"}))
    copied_warehouse = Warehouse(
        spark, shutil.copytree(tmp_path / "warehouse", tmp_path / "a copy")
    )
    assert stored(copied_warehouse) == {1: "red"}
    assert not any(
        "warehouse" in Path(file).parts
        for file in copied_warehouse.read(PAINTS).inputFiles()
    )


def test_reading_missing_table_raises_and_new_table_is_empty(warehouse):
    with pytest.raises(LookupError, match="paints"):
        warehouse.read(PAINTS)
    warehouse.create(PAINTS)
    assert dict(warehouse.read(PAINTS).dtypes) == COLUMNS and stored(warehouse) == {}
