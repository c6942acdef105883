"""Tests operators against brute-force results, covering the code paths for small and for large, skewed inputs."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import accumulate, combinations, pairwise
from random import Random
from statistics import median_low

import pytest
from pyspark.sql.functions import col, desc, lit

from nestegg.functions.times import CALENDAR_END, CALENDAR_START, EPOCH
from nestegg.operators import similarity, windows
from nestegg.operators.changes import (
    changed_after,
    get_latest_per_key,
    get_new_or_changed_rows,
    get_max_timestamp,
)
from nestegg.operators.graphs import connected_components, find_roots
from nestegg.operators.intervals import aggregate_intervals_by_day
from nestegg.operators.joins import can_broadcast, lookup_join
from nestegg.session import materialize
from nestegg.tables import RAW_TRANSACTIONS
from tests.rows import (
    create_table_df,
    collect_by_key,
    may,
    payment,
    collect_records,
    create_df_from_tuples,
)


def generate_skewed_keys(count: int) -> list[str | None]:
    """Return keys where about a third are one hot key, a third are null and a third are spread over 40 values."""
    rng = Random(5)
    return [rng.choice(["hot", None, f"k{rng.randrange(40)}"]) for _ in range(count)]


def is_one_edit_apart(left: str, right: str) -> bool:
    if len(left) == len(right):
        return sum(map(str.__ne__, left, right)) == 1
    shorter, longer = sorted([left, right], key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_changed_after_matches_updates_and_deletes_strictly_after_watermark(spark):
    timestamps = {
        "at": (may(5), may(5)),
        "updated": (may(5, microseconds=1), None),
        "deleted": (None, may(6)),
    }
    payments = [
        payment(name, updated_at=updated_at, deleted_at=deleted_at)
        for name, (updated_at, deleted_at) in timestamps.items()
    ]
    df = create_table_df(spark, RAW_TRANSACTIONS, [*payments, payment("never", None)])
    assert {row.txn_id for row in df.filter(changed_after(may(5))).collect()} == {
        "updated",
        "deleted",
    }
    assert (
        get_max_timestamp(df, "updated_at"),
        get_max_timestamp(df, "extracted_at"),
    ) == (may(5, microseconds=1), EPOCH)


def test_latest_per_key_returns_entire_row_including_nulls(spark):
    rows = [("a", 2, None), ("a", 1, "old"), ("a", 2, None), ("b", 1, "only")]
    df = create_df_from_tuples(spark, rows, key="string", order="int", value="string")
    latest_df = get_latest_per_key(df, ["key"], "order", count_as="rows")
    assert collect_by_key(latest_df, "key", "value", "rows") == {
        "a": (None, 3),
        "b": ("only", 1),
    }


def test_change_detection_uses_null_safe_equality(spark):
    existing_df = create_df_from_tuples(
        spark, [(1, None), (2, None), (3, "a"), (4, "a")], key="int", value="string"
    )
    batch_df = create_df_from_tuples(
        spark,
        [(1, None), (2, "a"), (3, "A"), (4, "a"), (5, None)],
        key="int",
        value="string",
    )
    assert collect_by_key(
        get_new_or_changed_rows(batch_df, existing_df, ["key"]), "key", "value"
    ) == {2: "a", 3: "A", 5: None}


def test_lookup_join_returns_match_or_null_for_every_row(any_session):
    keys = generate_skewed_keys(600)
    labels = {key: key.upper() for key in ["hot", "k1", "k2", "unused"]}
    df = create_df_from_tuples(any_session, enumerate(keys), id="int", key="string")
    lookup_df = create_df_from_tuples(
        any_session, [*labels.items(), (None, "never")], key="string", label="string"
    )
    assert collect_by_key(lookup_join(df, lookup_df, "key"), "id", "label") == dict(
        enumerate(map(labels.get, keys))
    )


def test_lookup_join_matches_small_batch_against_large_table(spark):
    lookup_df = spark.range(3_000_000).select("id", (col("id") * 2).alias("twice"))
    batch_df = create_df_from_tuples(
        spark, [("a", 5), ("b", 5), ("c", -1), ("d", None)], name="string", id="bigint"
    )
    assert collect_by_key(lookup_join(batch_df, lookup_df, "id"), "name", "twice") == {
        "a": 10,
        "b": 10,
        "c": None,
        "d": None,
    }


def test_table_is_not_broadcast_when_uncompressed_size_exceeds_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    df = materialize(session.range(8_000).withColumn("note", lit("x" * 500)), "notes")
    assert can_broadcast(df.select("id"))
    assert not can_broadcast(df) and not can_broadcast(session.range(10**9))


def test_window_functions_span_slices_of_large_groups(any_session):
    rng, groups = Random(7), defaultdict(list)
    timestamps = [
        None,
        EPOCH - timedelta(microseconds=1),
        *(may(1, microseconds=offset) for offset in range(20)),
    ]
    rows = [
        (id, key, rng.choice(timestamps), rng.randint(-9, 9))
        for id, key in enumerate(generate_skewed_keys(900))
    ]
    for id, key, _, value in sorted(
        rows, key=lambda row: (timestamps.index(row[2]), row[0])
    ):
        groups[key].append((id, value))
    expected = {}
    for group_rows in groups.values():
        ids, values = zip(*group_rows)
        neighbours = [None, *({"id": id} for id in ids), None]
        for row_number, (id, running_sum) in enumerate(
            zip(ids, accumulate(values)), start=1
        ):
            expected[id] = (
                row_number,
                running_sum,
                sum(values),
                neighbours[row_number - 1],
                neighbours[row_number + 1],
            )
    window_functions = {
        "place": windows.position(),
        "running": windows.running_sum(col("value")),
        "whole": windows.group_sum(col("value")),
        "before": windows.lag_struct("id"),
        "after": windows.lead_struct("id"),
    }
    df = create_df_from_tuples(
        any_session, rows, id="int", key="string", time="timestamp", value="int"
    )
    windowed_df = windows.SlicedWindow(df, ["key"], ["time", "id"]).scan(
        df, **window_functions
    )
    assert collect_by_key(windowed_df, "id", *window_functions) == expected


def test_single_group_can_be_split_into_tens_of_thousands_of_slices(
    strained, monkeypatch
):
    monkeypatch.setattr(windows, "PIECES_PER_TASK", windows.MAX_SLICE_BOUNDARIES)
    df = strained.range(20_000 * windows.SAMPLES_PER_SLICE).withColumn(
        "key", lit("hot")
    )
    window = windows.SlicedWindow(df, ["key"], ["id"])
    assert len(window._cuts) == 20_000
    assert (
        window.scan(df, place=windows.position()).filter("place = id + 1").count()
        == df.count()
    )


def test_lower_median_is_exact(any_session):
    rng, groups = Random(9), defaultdict(list)
    rows = [
        (key, rng.choice([None, 3, rng.randint(-500, 500)]))
        for key in generate_skewed_keys(1_500)
    ]
    for key, value in rows:
        if value is not None:
            groups[key].append(value)
    medians = windows.lower_median(
        create_df_from_tuples(any_session, rows, key="string", value="int"),
        ["key"],
        "value",
    )
    assert collect_by_key(medians, "key", "value") == {
        key: median_low(values) for key, values in groups.items()
    }


def test_row_numbers_are_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    numbered_df = windows.with_row_number(session.range(1_000), [desc("id")], "place")
    assert numbered_df.rdd.getNumPartitions() > 1
    assert collect_by_key(numbered_df, "id", "place") == {
        id: 1_000 - id for id in range(1_000)
    }


def test_connected_components_of_long_chain_star_and_cycle(any_session):
    chain = Random(11).sample(range(100), 100)
    cycle = [301, 300, 302]
    edges = [
        *pairwise(chain),
        *((250, leaf) for leaf in range(100, 200)),
        *pairwise(cycle * 2),
        (400, 400),
    ]
    expected = (
        dict.fromkeys(range(1, 100), 0)
        | dict.fromkeys([*range(101, 200), 250], 100)
        | {301: 300, 302: 300}
    )
    components = connected_components(
        create_df_from_tuples(any_session, edges, one="int", other="int")
    )
    assert collect_by_key(components, "node", "component") == expected


def test_find_roots_returns_root_and_depth_for_each_node(any_session):
    edges = [
        *((node + 1, node) for node in range(70)),
        *((leaf, 3) for leaf in range(100, 200)),
        (301, 300),
    ]
    expected = (
        {node: (0, node) for node in range(1, 71)}
        | dict.fromkeys(range(100, 200), (0, 4))
        | {301: (300, 1)}
    )
    roots = find_roots(
        create_df_from_tuples(any_session, edges, node="int", parent="int")
    )
    assert collect_by_key(roots, "node", "root", "steps") == expected


def test_intervals_are_counted_on_every_calendar_day_they_cover(spark):
    start = date(2025, 1, 1)
    date_ranges = [
        (start, start),
        (start, None),
        (start, date(2024, 1, 1)),
        (date(2019, 1, 1), start),
        (None, start),
    ]
    intervals = [
        ("a", first, last, weight)
        for weight, (first, last) in enumerate([*date_ranges, (date(2031, 1, 1), None)])
    ]
    expected = {}
    for offset in range((CALENDAR_END - CALENDAR_START).days + 1):
        day = CALENDAR_START + timedelta(offset)
        if active := {
            weight: first
            for _, first, last, weight in intervals
            if first and first <= day <= (last or day)
        }:
            expected[day] = (len(active), list(active.values()).count(day), sum(active))
    df = create_df_from_tuples(
        spark, intervals, key="string", first_day="date", last_day="date", weight="int"
    )
    assert (
        collect_by_key(
            aggregate_intervals_by_day(df, ["key"], ["weight"]),
            "date_day",
            "open",
            "starting",
            "weight",
        )
        == expected
    )


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str, str]]:
    rng, long_text = Random(13), "ab" * 1_500
    short_texts = [
        "".join(rng.choices("aaé😀 ", k=rng.randint(0, 6))) for _ in range(150)
    ]
    all_texts = [
        *short_texts,
        *["common"] * 70,
        "commom",
        long_text,
        long_text[:-1],
        f"x{long_text[1:]}",
        f"x{long_text[1:-1]}x",
        "xy",
        "yx",
    ]
    return [
        (id, "other" if id < 200 and id % 4 == 0 else "main", text)
        for id, text in enumerate(all_texts)
    ]


@pytest.fixture(scope="module")
def near_pairs(texts) -> list[tuple[int, int, str, int]]:
    return [
        (id_a, id_b, scope_a, int(text_a != text_b))
        for (id_a, scope_a, text_a), (id_b, scope_b, text_b) in combinations(texts, 2)
        if scope_a == scope_b
        and abs(len(text_a) - len(text_b)) <= 1
        and (text_a == text_b or is_one_edit_apart(text_a, text_b))
    ]


def test_each_fuzzy_pair_is_found_exactly_once(
    any_session, texts, near_pairs, monkeypatch
):
    monkeypatch.setattr(similarity, "TILE_ROWS", 8)
    pairs = similarity.find_fuzzy_pairs(
        create_df_from_tuples(
            any_session, texts, id="int", scope="string", text="string"
        )
    )
    assert sorted(map(tuple, pairs.collect())) == near_pairs


def test_fuzzy_groups_are_connected_components_of_fuzzy_pairs(spark, texts, near_pairs):
    group_by_id = {id: id for id, _, _ in texts}
    for id_a, id_b, _, _ in near_pairs:
        min_label, max_label = sorted([group_by_id[id_a], group_by_id[id_b]])
        group_by_id = {
            id: min_label if label == max_label else label
            for id, label in group_by_id.items()
        }
    sizes = Counter(group_by_id.values())
    actual = collect_records(
        similarity.find_fuzzy_groups(
            create_df_from_tuples(spark, texts, id="int", scope="string", text="string")
        )
    )
    expected = [
        (id, label, sizes[label])
        for id, label in group_by_id.items()
        if sizes[label] > 1
    ]
    assert (
        sorted((row["id"], row["group_id"], row["group_size"]) for row in actual)
        == expected
    )
