"""Test the built-in text queries on the sample tables against brute force and reference tokenizer libraries."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

from nestegg.catalog import get_equivalent_sql
from nestegg.llm import queries
from nestegg.llm.inputs import (
    MULTILINGUAL_RANKS_FILE,
    WORD_TOKENIZER_FILE,
    resolve_vocabulary_path,
)
from tests.compare import assert_same_result, get_physical_plan, run_sql
from tests.llm import brute_force
from tests.llm.brute_force import digest
from tests.llm.samples import to_multiset, documents, read_parquet_rows


@pytest.fixture(scope="module")
def folder(data_dir):
    return data_dir / "sf0.01"


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    return dict(read_parquet_rows(folder, "documents", "doc_id", "text"))


def test_token_round_trip(spark, folder, texts):
    encoded = map(
        brute_force.build_tiktoken_encoding(
            resolve_vocabulary_path(MULTILINGUAL_RANKS_FILE)
        ).encode_ordinary,
        texts.values(),
    )
    assert to_multiset(queries.token_round_trip(spark, folder)) == Counter(
        (
            doc_id,
            len(token_ids),
            digest(",".join(map(str, token_ids))),
            digest(texts[doc_id]),
        )
        for doc_id, token_ids in zip(texts, encoded)
    )


def test_benchmark_contamination(spark, folder, texts):
    expected = brute_force.contamination(
        texts.values(), read_parquet_rows(folder, "benchmark", "item_id", "text")
    )
    assert to_multiset(queries.benchmark_contamination(spark, folder)) == Counter(
        (
            doc_id,
            n_words,
            sum(end - start for start, end in spans),
            len(item_ids),
            digest(",".join(item_ids)),
            bool(spans),
        )
        for doc_id, (n_words, spans, item_ids) in zip(texts, expected)
    )


def test_repeated_passages(spark, folder, texts):
    def build_expected_row(doc_id, byte_spans, word_spans):
        n_bytes = len(texts[doc_id].encode())
        remaining = brute_force.remove_runs(texts[doc_id], byte_spans)
        return (
            doc_id,
            n_bytes,
            n_bytes - len(remaining),
            len(byte_spans),
            digest(remaining),
            sum(end - start for start, end in word_spans),
        )

    expected_word_spans = brute_force.find_repeated_word_runs(texts.values(), 51)
    expected = map(
        build_expected_row,
        texts,
        brute_force.find_repeated_runs(texts.values(), 400),
        expected_word_spans,
    )
    assert to_multiset(queries.repeated_passages(spark, folder)) == Counter(expected)


def test_repeat_of_51_short_words_is_reported_but_not_removed(spark, tmp_path):
    # The texts are synthetic.
    long_enough, too_short = (
        " ".join(f"{letter}{i}" for i in range(n))
        for letter, n in (("a", 51), ("b", 50))
    )
    synthetic_texts = [
        f"one {long_enough} two",
        f"three {long_enough}",
        f"four {too_short} five",
        f"six {too_short} seven",
    ]
    docs = documents(spark, enumerate(synthetic_texts))
    docs = docs.withColumns(
        {
            "lang": lit("en"),
            "source": lit("web"),
            "n_chars": length("text").cast("long"),
        }
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert to_multiset(queries.repeated_passages(spark, tmp_path)) == Counter(
        (doc_id, len(text), 0, 0, digest(text), 51 * (long_enough in text))
        for doc_id, text in enumerate(synthetic_texts)
    )


def test_page_languages_match_url_paths(spark, folder):
    expected_langs = {
        page_id: url.split("/")[3]
        for page_id, url in read_parquet_rows(folder, "pages", "page_id", "url")
    }
    results = queries.page_languages(spark, folder).collect()
    assert sorted(row.page_id for row in results) == sorted(expected_langs)
    assert sum(row.lang == expected_langs[row.page_id] for row in results) > 0.98 * len(
        results
    )


def test_near_duplicates(spark, folder, texts):
    expected = brute_force.near_duplicate_groups(list(texts.items()), 85)
    assert to_multiset(queries.near_duplicates(spark, folder)) == Counter(expected)


def test_document_shards(spark, folder, texts):
    results = queries.document_shards(spark, folder).collect()
    assert sorted((row.doc_id, row.text_sha256) for row in results) == sorted(
        zip(texts, map(digest, texts.values()))
    )
    assert len({row.shard for row in results}) == queries.TRAINING_SHARDS


def test_token_counts(spark, folder, texts):
    reference_tokenizer = Tokenizer.from_file(
        str(resolve_vocabulary_path(WORD_TOKENIZER_FILE))
    )
    expected_counts = [
        len(reference_tokenizer.encode(text, add_special_tokens=False))
        for text in texts.values()
    ]
    assert to_multiset(queries.token_counts(spark, folder)) == Counter(
        (doc_id, len(texts[doc_id].encode()), n_tokens, n_tokens > 2_048)
        for doc_id, n_tokens in zip(texts, expected_counts)
    )


def test_url_verdicts(spark, folder):
    pages = read_parquet_rows(folder, "pages", "page_id", "url")
    expected = [
        (page_id, *brute_force.evaluate_url_rules(url, queries.URL_RULES))
        for page_id, url in pages
    ]
    assert to_multiset(queries.url_verdicts(spark, folder)) == Counter(expected)


def test_document_quality(spark, folder, texts):
    results = queries.document_quality(spark, folder).collect()
    assert sorted(row[:6] for row in results) == sorted(
        (doc_id, *brute_force.compute_base_metrics(texts[doc_id])) for doc_id in texts
    )
    assert all(
        row.base_failed
        == (row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words)
        for row in results
    )
    assert not any(row.kept and row.base_failed for row in results)


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.near_duplicates,
        queries.url_verdicts,
        queries.document_quality,
    ],
)
def test_query_matches_equivalent_sql(spark, data_dir, query):
    assert_same_result(
        query(spark, data_dir / "sf0.001"),
        run_sql(data_dir / "sf0.001", get_equivalent_sql(query)),
    )


@pytest.mark.parametrize("query", [queries.url_verdicts, queries.document_quality])
def test_filter_plans_have_no_python_operators(spark, folder, query):
    assert not re.search(
        "Python|Arrow|Pandas|RDD", get_physical_plan(query(spark, folder))
    )
