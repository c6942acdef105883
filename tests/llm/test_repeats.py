"""The sparse suffix array removes exactly the same bytes as a brute-force comparison of all windows."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from nestegg.llm import repeats
from nestegg.llm.anchors import AnchorExtractor
from nestegg.llm.repeats import remove_repeated_spans, find_repeats
from nestegg.llm.suffix_sort import deep_shallow_sort
from tests.llm import brute_force
from tests.llm.samples import (
    to_multiset,
    documents,
    edited,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)


def assert_equals_brute_force(actual_df, rows, min_bytes):
    expected = brute_force.find_repeated_runs([text for _, text in rows], min_bytes)
    assert any(expected) and not all(expected)
    assert to_multiset(actual_df, "doc_id", "text", "repeated_bytes") == Counter(
        (*row, spans) for row, spans in zip(rows, expected)
    )


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from([b"a", b"b", b"\0", b"a" * 20, b"ab" * 20]), max_size=12),
    st.sampled_from([0, 5, 32]),
)
def test_deep_shallow_sort_returns_suffix_and_lcp_arrays(parts, shallow_depth):
    text = b"".join(parts)
    suffixes = [
        text[start:] for start in (*range(len(text) + 1), *range(0, len(text), 7))
    ]
    order, lcp = deep_shallow_sort(suffixes, shallow_depth)
    assert sorted(order) == list(range(len(suffixes))) and [
        suffixes[index] for index in order
    ] == sorted(suffixes)
    assert lcp == [
        len(os.path.commonprefix(pair)) for pair in pairwise([b"", *sorted(suffixes)])
    ]


def test_each_window_is_in_exactly_one_chunk_after_repeated_splits():
    text, extractor = generate_text(1, 400).encode(), AnchorExtractor(
        window=100, reach=50
    )
    chunks = list(extractor.pieces(text, set(extractor.cores(text))))
    assert len(chunks) < len(text) / 15
    for _ in range(4):
        window_starts = [
            chunk.start + offset
            for chunk in chunks
            for offset in range(len(chunk.content) - 99)
        ]
        assert sorted(window_starts) == list(range(len(text) - 99))
        extractor = extractor.narrowed()
        chunks = [subchunk for chunk in chunks for subchunk in extractor.split(chunk)]


def test_periodic_text_produces_few_chunks():
    text = b"spam " * 20_000
    extractor = AnchorExtractor(window=400, reach=200)
    assert len(list(extractor.pieces(text, set(extractor.cores(text))))) <= 3


def test_edge_cases_and_boundary_lengths_match_brute_force(any_session):
    at_threshold, below_threshold, passage = (
        generate_text(seed, 200).encode("ascii", "ignore").decode()
        for seed in (1, 2, 3)
    )
    rows = [
        (1, f"<{at_threshold[:400]}>{below_threshold[:399]}<"),
        (2, f"({at_threshold[:400]}){below_threshold[:399]}("),
        (3, passage[:500]),
        (4, generate_text(4, 30) + passage[:250]),
        (5, passage[250:500] + generate_text(5, 30)),
        (6, f"{generate_text(6, 100)}|{generate_text(7, 50)}|{generate_text(6, 100)}"),
        (7, generate_text(200, 60_000)[230_000:260_000]),
        *[(10 + seed, edited(generate_text(8, 600), seed, 5)) for seed in range(6)],
        *make_edge_case_rows(),
    ]
    docs = with_clashing_columns(
        documents(any_session, rows), "repeated_bytes", "core", "start"
    )
    repeats_df = find_repeats(docs)
    assert repeats_df.columns == docs.columns
    assert_equals_brute_force(repeats_df, rows, 400)


@pytest.mark.parametrize(
    "min_bytes, max_pieces_per_core", [(16, 1_000), (17, 2), (45, 3)]
)
def test_random_overlaps_match_brute_force(spark, min_bytes, max_pieces_per_core):
    rng = random.Random(min_bytes)
    fragments = [
        "".join(rng.choices("abé", k=rng.randint(1, min_bytes // 2))) for _ in range(9)
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randint(0, 14))))
        for doc_id in range(150)
    ]
    assert_equals_brute_force(
        find_repeats(documents(spark, rows), min_bytes, max_pieces_per_core),
        rows,
        min_bytes,
    )


def test_splits_skewed_sort_groups_at_boilerplate_boundaries(strained, monkeypatch):
    original_split = repeats._split_crowded
    max_group_sizes = []

    def split_spy(*args):
        chunks_df = original_split(*args)
        max_group_sizes.append(
            chunks_df.groupBy("core")
            .agg(count_distinct("piece_id").alias("n"))
            .agg(F.max("n"))
            .first()[0]
        )
        return chunks_df

    monkeypatch.setattr(repeats, "_split_crowded", split_spy)
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 20)} {generate_text(500, 40)} {generate_text(1_000 + doc_id, 20)}",
        )
        for doc_id in range(200)
    ]
    rows.append((200, generate_text(501, 80)))
    assert_equals_brute_force(
        find_repeats(documents(strained, rows), 72, max_pieces_per_core=10), rows, 72
    )
    assert max_group_sizes[0] <= 10


def test_finds_both_word_and_byte_level_repeats(strained):
    short_words = [f"w{i}" for i in range(51)]
    rows = [
        (1, " ".join(short_words)),
        (2, "before\t" + " \r\n".join(short_words) + "\vafter"),
        (3, " ".join(["other", *short_words[1:], "words"])),
        (4, "\N{NO-BREAK SPACE}".join(short_words)),
        (5, f"{generate_text(5, 51)} | {generate_text(5, 51)}"),
        *[(6, " ".join(chr(33 + i) for i in range(51)))] * 2,
        *[(10 + seed, edited(generate_text(8, 600), seed, 5)) for seed in range(6)],
        *make_edge_case_rows(),
    ]
    docs = with_clashing_columns(
        documents(strained, rows), "repeated_bytes", "repeated_words"
    )
    repeats_df = find_repeats(docs, max_pieces_per_core=3, min_words=51)
    assert repeats_df.columns == docs.columns
    texts = [text for _, text in rows]
    byte_spans = brute_force.find_repeated_runs(texts, 400)
    word_spans = brute_force.find_repeated_word_runs(texts, 51)
    assert word_spans[:6] == [
        ((0, 51),),
        ((1, 52),),
        (),
        (),
        ((0, 51), (52, 103)),
        ((0, 51),),
    ]
    expected = Counter(
        (*row, *spans) for row, *spans in zip(rows, byte_spans, word_spans)
    )
    assert (
        to_multiset(repeats_df, "doc_id", "text", "repeated_bytes", "repeated_words")
        == expected
    )


def test_span_removal_respects_utf8_character_boundaries(spark):
    passage = generate_text(1, 100)
    # The characters adjacent to the passage differ between the two texts by only one UTF-8 byte.
    rows = [
        (1, f"�aé{passage}€b"),
        (2, f"cũ{passage}₭d"),
        (3, passage),
        (4, None),
        (5, "é"),
    ]
    docs = with_clashing_columns(documents(spark, rows), "repeated_bytes")
    deduplicated_df = remove_repeated_spans(docs)
    assert deduplicated_df.columns == docs.columns
    assert dict(deduplicated_df.select("doc_id", "text").collect()) == {
        1: "�ab",
        2: "cd",
        3: "",
        4: None,
        5: "é",
    }


def test_empty_input_returns_no_rows(spark):
    assert find_repeats(documents(spark, [])).collect() == []


def test_rejects_min_bytes_too_small_to_anchor(spark):
    with pytest.raises(ValueError, match="min_bytes"):
        find_repeats(documents(spark, []), 15)


def test_rejects_min_words_too_small_to_anchor(spark):
    with pytest.raises(ValueError, match="min_words"):
        find_repeats(documents(spark, []), min_words=3)
