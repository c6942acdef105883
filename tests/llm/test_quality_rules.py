"""Test quality metrics against brute force, rule ordering and short-circuiting, and agreement with labelled data."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql.functions import avg, col, raise_error

from nestegg.llm.inputs import read_documents
from nestegg.llm.quality_rules import (
    DEFAULT_RULES,
    Rule,
    drop_low_quality,
    evaluate_quality,
    rank_rules,
)
from nestegg.llm.queries import REPORTED_METRICS
from tests.llm import brute_force
from tests.llm.samples import (
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)

# Synthetic low-quality texts, one per rule.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 19),
    "repeated_passages": f"{generate_text(2, 15)} {generate_text(3, 69)} {generate_text(2, 15)}",
    "symbols": generate_text(4, 50).replace(" ", " | "),
    "repeated_lines": "".join(
        f"{generate_text(seed, 9)}\nmenu\nhome\n" for seed in range(20)
    ),
    "few_letters": " ".join(str(number * 7919) for number in range(100, 150)),
    "shouting": generate_text(5, 50).upper(),
    "odd_word_length": " ".join(
        generate_text(seed, 9).replace(" ", "") for seed in range(30)
    ),
    "small_vocabulary": " ".join(
        random.Random(1).choices(generate_text(6, 12).split(), k=200)
    ),
}
CLEAN_TEXTS = [
    generate_text(1, 20),
    f"{generate_text(2, 15)} {generate_text(3, 70)} {generate_text(2, 15)}",
    generate_text(7, 5_000),
]


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(["a ", "b\t", "a\n", "#\r\n", " \n"], k=size))
        for size in range(0, 300, 3)
    ]
    rows = [
        *enumerate(["x " * 8, "x " * 9, *random_texts, *LOW_QUALITY_TEXTS.values()]),
        *make_edge_case_rows(),
    ]
    docs = with_clashing_columns(documents(spark, rows), "n_words", "KEPT")
    quality_df = evaluate_quality(docs, report=REPORTED_METRICS)
    expected = Counter(
        (doc_id, *brute_force.compute_base_metrics(text), "extra")
        for doc_id, text in rows
    )
    assert to_multiset(quality_df, "doc_id", *REPORTED_METRICS, "record") == expected


def test_each_rule_rejects_low_quality_text_and_boundary_cases_pass(spark):
    results = (
        evaluate_quality(
            documents(
                spark, enumerate([*LOW_QUALITY_TEXTS.values(), *CLEAN_TEXTS, None])
            )
        )
        .orderBy("doc_id")
        .collect()
    )
    assert list(LOW_QUALITY_TEXTS) == [rule.name for rule in DEFAULT_RULES]
    assert [row.rejected_by for row in results] == [
        *LOW_QUALITY_TEXTS,
        None,
        None,
        None,
        "too_short",
    ]
    assert all(row.kept == (row.rejected_by is None) for row in results)


def test_retained_documents_are_unchanged(spark):
    rows = [
        (None, text) for text in (*LOW_QUALITY_TEXTS.values(), *CLEAN_TEXTS * 2, None)
    ]
    docs = with_clashing_columns(documents(spark, rows), "kept")
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns and to_multiset(
        filtered_df, "text", "kept"
    ) == Counter((text, "extra") for text in CLEAN_TEXTS * 2)


def test_ranks_rules_by_rejection_rate_per_unit_cost(spark):
    docs = documents(
        spark,
        [
            (doc_id, generate_text(doc_id, 600) * (1 + doc_id % 2))
            for doc_id in range(200)
        ],
    )
    noop_rule = Rule("idle", lambda metrics: metrics["n_words"] < 0)
    expensive_rule = Rule("costly", lambda metrics: metrics["n_repeat_words"] > 0)
    cheap_rule = Rule("cheap", lambda metrics: metrics["n_words"] > 600)
    estimates = rank_rules(docs, [noop_rule, expensive_rule, cheap_rule])
    assert [
        (estimate.rule.name, estimate.rejected_share) for estimate in estimates
    ] == [("cheap", 0.5), ("costly", 0.5), ("idle", 0)]


def test_short_circuits_after_first_rejection(spark):
    rules = [
        Rule("all", lambda metrics: metrics["n_words"] >= 0),
        Rule("never", lambda metrics: raise_error(metrics.text).isNull()),
    ]
    assert (
        evaluate_quality(documents(spark, [(1, "text")]), rules, sample_rows=0)
        .first()
        .rejected_by
        == "all"
    )


def test_handles_empty_documents_or_rules(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []
    assert drop_low_quality(documents(spark, [(1, None)]), rules=[]).count() == 1


def test_results_agree_with_quality_labels(spark, data_dir):
    dataset_dir = data_dir / "sf0.01"
    quality_df = evaluate_quality(read_documents(spark, dataset_dir)).filter(
        "n_words >= 20"
    )
    labelled_df = quality_df.join(
        spark.read.parquet(str(dataset_dir / "labels.parquet")), "doc_id"
    )
    pass_rate_by_label = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rate_by_label[1] > 0.98 and pass_rate_by_label[0] < 0.05
