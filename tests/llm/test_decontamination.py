"""Tests that benchmark n-grams are detected at any position, with no false positives."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from nestegg.llm import decontamination
from nestegg.llm.decontamination import (
    BenchmarkIndex,
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.llm import brute_force
from tests.llm.samples import (
    to_multiset,
    documents,
    create_df,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)

QUESTION = generate_text(1, 30).split()
# Synthetic benchmark with overlapping, short, wordless, duplicate and null-ID items.
BENCHMARK_ITEMS = [
    (2, " ".join(QUESTION[:20])),
    (10, " ".join(QUESTION[8:])),
    (3, "Zwölf, Eier?"),
    (3, "Zwölf, Eier?"),
    (4, "lone"),
    (5, None),
    (6, "?!"),
    (None, "nameless item text"),
]
DOCUMENT_ROWS = [
    (
        1,
        f"{generate_text(2, 20)} {' '.join(QUESTION)} {generate_text(3, 20)} {' '.join(QUESTION[:10])}",
    ),
    (2, "Start: " + ",\n".join(QUESTION[1:11]).replace("a", "A") + ". End"),
    (3, " ".join(QUESTION[:9]) + " x " + " ".join(QUESTION[9:18])),
    (4, "zwölf_EIER but not ZWÖLF eier, nor lones"),
    (5, "LONE lone a nameless item text"),
    (5, "LONE lone a nameless item text"),
    (None, generate_text(4, 50_000) + " lone"),
    *make_edge_case_rows(),
]


@pytest.fixture
def benchmark(spark):
    return with_clashing_columns(
        create_df(spark, "item_id bigint, text string", BENCHMARK_ITEMS), "doc_id"
    )


@pytest.mark.parametrize("max_broadcast_bytes", [10**6, 300])
def test_matches_brute_force_with_single_or_multiple_broadcasts(
    spark, benchmark, max_broadcast_bytes
):
    docs = with_clashing_columns(
        documents(spark, DOCUMENT_ROWS), "n_words", "hit_words", "item_id"
    )
    contamination_df = find_contamination(
        docs, benchmark, max_broadcast_bytes=max_broadcast_bytes
    )
    expected = brute_force.contamination(
        [text for _, text in DOCUMENT_ROWS], BENCHMARK_ITEMS
    )
    assert (
        expected[0] == (80, ((20, 50), (70, 80)), ("10", "2")) and expected[2][1] == ()
    )
    assert to_multiset(
        contamination_df, "doc_id", "n_words", "hit_words", "item_ids", "row_key"
    ) == Counter(
        (doc_id, *result, "extra")
        for (doc_id, _), result in zip(DOCUMENT_ROWS, expected)
    )


def test_hash_collision_is_not_a_match(monkeypatch):
    monkeypatch.setattr(
        decontamination, "word_hashes", lambda words: np.zeros(len(words), np.uint64)
    )
    index = BenchmarkIndex([("1", b"a b c d"), ("2", b"z")], 3)
    assert index.scan(b"x y b c d b") == (6, [(2, 5)], [(4, 9)], ["1"])


def test_verifies_long_items_per_ngram():
    long_text = generate_text(5, 200_000).encode()
    periodic_text = b"again " * 100_000
    index = BenchmarkIndex([("long", long_text), ("periodic", periodic_text)], 10)
    assert index.scan(long_text)[1] == [(0, 200_000)] and index.scan(periodic_text)[
        1
    ] == [(0, 100_000)]


def test_removes_contaminated_spans_and_preserves_clean_text(spark, benchmark):
    docs = with_clashing_columns(
        documents(spark, [*DOCUMENT_ROWS[1:4], (6, None)]), "hit_bytes"
    )
    clean_df = remove_contaminated_spans(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert dict(clean_df.select("doc_id", "text").collect()) == {
        2: "Start: . End",
        3: DOCUMENT_ROWS[2][1],
        4: " but not ZWÖLF eier, nor lones",
        6: None,
    }


def test_drops_contaminated_documents(spark, benchmark):
    docs = with_clashing_columns(documents(spark, DOCUMENT_ROWS), "hit_words")
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns and to_multiset(
        clean_df, "doc_id", "text"
    ) == Counter([DOCUMENT_ROWS[2], *make_edge_case_rows()])


def test_handles_empty_documents_or_benchmark(spark, benchmark):
    assert find_contamination(documents(spark, []), benchmark).collect() == []
    assert (
        drop_contaminated(
            documents(spark, DOCUMENT_ROWS[:3]), benchmark.limit(0)
        ).count()
        == 3
    )
