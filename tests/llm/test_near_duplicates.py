"""Near-duplicate groups match an all-pairs comparison, including large clusters and those near the threshold."""

from __future__ import annotations

from collections import Counter

import pytest

from nestegg.llm.near_duplicates import drop_near_duplicates, find_near_duplicate_groups
from nestegg.llm.sketches import BlockMember, SimilarityConfig, find_block_edges
from tests.compare import get_physical_plan
from tests.llm import brute_force
from tests.llm.samples import (
    to_multiset,
    documents,
    edited,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def numbered_words(start: int, count: int) -> str:
    return " ".join(f"w{i}" for i in range(start, start + count))


def members(config: SimilarityConfig, *texts: str) -> list[BlockMember]:
    sketches = [config.sketch(text.encode()) for text in texts]
    return [
        BlockMember(0, label, size, sketch, texts[label].encode())
        for label, (size, _, sketch) in enumerate(sketches)
    ]


@pytest.mark.parametrize("percent, n_shingles", [(80, 20), (85, 100), (85, 2_000)])
def test_links_pairs_at_threshold_but_not_below(percent, n_shingles):
    config = SimilarityConfig(percent)
    min_overlap = n_shingles * percent // 100
    for start in range(0, 10**6, 10**4):
        full_text, at_threshold, below_threshold = (
            numbered_words(start, count + 4)
            for count in (n_shingles, min_overlap, min_overlap - 1)
        )
        assert find_block_edges(members(config, full_text, at_threshold), config) == {
            (1, 0)
        }
        assert (
            find_block_edges(members(config, full_text, below_threshold), config)
            == set()
        )


def test_sketch_collision_does_not_create_edge():
    left, right = members(
        SimilarityConfig(), generate_text(1, 100), generate_text(2, 100)
    )
    assert (
        find_block_edges([left, right._replace(sketch=left.sketch)], SimilarityConfig())
        == set()
    )


def test_rejects_sketch_too_small_for_target_false_negative_rate():
    with pytest.raises(ValueError, match="too small"):
        SimilarityConfig(percent=50, sketch_size=8)


def test_groups_edge_cases_duplicates_and_transitive_matches(any_session):
    rows = [
        (7, "Short TEXT"),
        (3, "short\ttext\n"),
        (4, "text short"),
        (5, "ÉTÉ"),
        (6, "été"),
        (8, " "),
        *[(30 - step, numbered_words(7 * step, 104)) for step in range(12)],
        *[(40 + seed, edited(generate_text(1, 300), seed, seed)) for seed in range(10)],
        (60, edited(generate_text(200, 60_000), 1, 300)),
        *make_edge_case_rows(),
    ]
    docs = with_clashing_columns(
        documents(any_session, rows), "node", "digest", "kept", "component_id"
    )
    expected = brute_force.near_duplicate_groups(rows, 85)
    assert {
        (30, 100, 19, False),
        (7, 1, 3, False),
        (8, 0, 8, True),
        (None, 86, 202, False),
    } <= set(expected)
    assert to_multiset(
        find_near_duplicate_groups(docs, SimilarityConfig(85)), *COLUMNS
    ) == Counter(expected)


def test_clusters_spanning_multiple_blocks_match_brute_force(strained):
    boilerplate = generate_text(1, 150)
    template = generate_text(2, 150)
    template_variants = [edited(template, seed, 3) for seed in range(120)]
    texts = [
        *[generate_text(3, 80)] * 150,
        *(edited(generate_text(4, 200), seed, 1) for seed in range(150)),
        *template_variants,
        *(f"{text} tail" for text in template_variants[::9]),
        *(
            f"{boilerplate} {generate_text(100 + seed, 5 + seed % 40)}"
            for seed in range(120)
        ),
    ]
    rows = [(len(texts) - i, text) for i, text in enumerate(texts)]
    groups_df = find_near_duplicate_groups(
        documents(strained, rows), SimilarityConfig(85), block_texts=16
    )
    assert to_multiset(groups_df, *COLUMNS) == Counter(
        brute_force.near_duplicate_groups(rows, 85)
    )


def test_keeps_one_document_per_group(spark):
    text = generate_text(1, 200)
    rows = [
        (2, text),
        (1, edited(text, 1, 1)),
        (1, edited(text, 1, 1)),
        (None, text),
        (3, None),
        (None, "alone"),
    ]
    docs = with_clashing_columns(documents(spark, rows), "kept")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df, "doc_id", "text") == Counter(
        [rows[1], (3, None), (None, "alone")]
    )


def test_avoids_sort_when_rows_are_unique(strained):
    deduplicated_df = drop_near_duplicates(
        documents(
            strained, [(1, generate_text(1, 30)), (2, generate_text(1, 30)), (3, None)]
        )
    )
    assert "Sort" not in get_physical_plan(deduplicated_df)
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [1, 3]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
