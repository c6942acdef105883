"""Tests that each pipeline stage handles only the data quality issue it targets. All texts are synthetic."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import raise_error

import corpus_pipeline
from nestegg.llm.inputs import (
    BENCHMARK,
    DOCUMENTS,
    MULTILINGUAL_RANKS_FILE,
    resolve_vocabulary_path,
)
from tests.llm.brute_force import build_tiktoken_encoding
from tests.llm.samples import edited, create_df, generate_text, with_clashing_columns

QUESTION = generate_text(1, 12)
PASSAGE = generate_text(2, 51)
LONG = generate_text(3, 60_000)
TWICE = generate_text(4, 100)
EDGE_CASE_TEXTS = [
    (1, None),
    (2, ""),
    (3, LONG),
    (4, TWICE),
    (4, TWICE),
    (None, "no id"),
]
STAGE_RESULTS = {
    "quality_rules": [3, 4, 4],
    "near_duplicates": [1, 2, 3, 4, None],
    "repeated_passages": [3, None],
    "decontamination": [1, 2, 3, 4, 4, None],
    "byte_bpe": [1, 2, 3, 4, 4, None],
}


def create_documents_df(spark, texts):
    return create_df(
        spark,
        DOCUMENTS.ddl,
        [(doc_id, text, None, None, len(text or "")) for doc_id, text in texts],
    )


@pytest.fixture
def folder(spark, tmp_path) -> str:
    create_df(spark, BENCHMARK.ddl, [(1, QUESTION)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_pipeline_applies_all_stages(spark, folder):
    texts = {
        1: generate_text(11, 200),
        2: generate_text(12, 60).replace(" ", "### "),
        3: generate_text(13, 200),
        4: generate_text(13, 200),
        5: edited(generate_text(13, 200), 1, 3),
        6: f"{generate_text(16, 80)}({PASSAGE}){generate_text(17, 80)}",
        7: f"{generate_text(18, 80)}[{PASSAGE}]",
        8: f"{generate_text(19, 80)} {QUESTION}",
    }
    create_documents_df(spark, texts.items()).write.parquet(
        f"{folder}/documents.parquet"
    )
    reference = build_tiktoken_encoding(
        resolve_vocabulary_path(MULTILINGUAL_RANKS_FILE)
    )
    rows = corpus_pipeline.run(spark, folder).collect()
    assert sorted((row.doc_id, reference.decode(row.token_ids)) for row in rows) == [
        (doc_id, texts[doc_id].replace(PASSAGE, "")) for doc_id in (1, 3, 6, 7)
    ]
    assert all(
        row.decodes_to_text and row.n_tokens == len(row.token_ids) for row in rows
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_extra_columns(spark, folder, name, stage):
    docs = with_clashing_columns(
        create_documents_df(spark, EDGE_CASE_TEXTS),
        "kept",
        "n_words",
        "token_ids",
        "repeated_bytes",
    )
    result = stage(spark, docs, folder)
    assert Counter(row.doc_id for row in result.collect()) == Counter(
        STAGE_RESULTS[name]
    )
    assert result.dtypes == docs.dtypes or stage is corpus_pipeline.tokenize


def test_empty_input_returns_no_rows(spark, folder):
    create_documents_df(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []


def test_failed_run_resumes_after_last_completed_stage(spark, folder, monkeypatch):
    def failing_stage(spark, docs, sf_dir):
        return docs.filter(raise_error("text").isNull())

    create_documents_df(spark, [(1, "short"), (2, generate_text(5, 50))]).write.parquet(
        f"{folder}/documents.parquet"
    )
    (first_stage, *_, last_stage), work_dir = corpus_pipeline.STAGES, f"{folder}/work"
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [first_stage, (last_stage[0], failing_stage)]
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        corpus_pipeline.main([folder, work_dir])
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(first_stage[0], failing_stage), last_stage]
    )
    tokens_df = corpus_pipeline.run_with_checkpoints(spark, folder, work_dir)
    assert tokens_df.select("doc_id", "decodes_to_text").collect() == [(2, True)]
    with pytest.raises(ValueError, match="holds the work on"):
        corpus_pipeline.run_with_checkpoints(spark, f"{folder}/other", work_dir)
