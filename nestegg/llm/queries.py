"""Predefined queries that run each text operator over a full input table, replacing long outputs with digests."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, length, sha2, size

from nestegg.llm.byte_bpe import encode_and_decode
from nestegg.llm.columns import bytes_outside_spans, text_bytes, total_length
from nestegg.llm.decontamination import find_contamination
from nestegg.llm.inputs import (
    BENCHMARK,
    DOCUMENTS,
    MULTILINGUAL_RANKS_FILE,
    PAGES,
    WORD_TOKENIZER_FILE,
    repartition_small_input,
    read_documents,
    read_table,
    resolve_vocabulary_path,
)
from nestegg.llm.language import identify_languages, train_text_model
from nestegg.llm.near_duplicates import find_near_duplicate_groups
from nestegg.llm.quality_rules import BASE_RULES, evaluate_quality
from nestegg.llm.repeats import find_repeats
from nestegg.llm.sharding import make_equal_weight_shards, write_shards
from nestegg.llm.sketches import SimilarityConfig
from nestegg.llm.token_counts import count_tokens
from nestegg.llm.url_filter import ALLOW, BLOCK, judge_urls, build_rule_table
from nestegg.session import new_scratch_path

CONTEXT_TOKENS = 2_048
MIN_PASSAGE_WORDS = 51
NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(percent=85)
TRAINING_SHARDS = 64
URL_RULES = (
    (BLOCK, "net/"),
    (ALLOW, "example.net/en/"),
    (BLOCK, "example.com/de/"),
    (ALLOW, "org/fr/"),
)
REPORTED_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token IDs and decoded bytes."""
    return encode_and_decode(
        read_documents(spark, folder), resolve_vocabulary_path(MULTILINGUAL_RANKS_FILE)
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document's 10-gram overlap with the benchmark: the words covered and the items matched."""
    return find_contamination(
        read_documents(spark, folder), read_table(spark, folder, BENCHMARK)
    ).select(
        "doc_id",
        "n_words",
        total_length(col("hit_words")).alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes in repeats of at least 400 bytes, and compute a digest of the remaining text.

    ``n_repeated_words`` counts the words in repeats of over 50 words, including those with too few bytes to be removed.
    """
    spans = col("repeated_bytes")
    return find_repeats(
        read_documents(spark, folder), min_words=MIN_PASSAGE_WORDS
    ).select(
        "doc_id",
        length(text_bytes()).cast("long").alias("n_bytes"),
        total_length(spans).alias("n_removed"),
        size(spans).cast("long").alias("n_spans"),
        sha2(bytes_outside_spans(spans), 256).alias("kept_sha256"),
        total_length(col("repeated_words")).alias("n_repeated_words"),
    )


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of each page using a text model trained on all labelled documents."""
    model = train_text_model(read_documents(spark, folder))
    return identify_languages(
        repartition_small_input(read_table(spark, folder, PAGES)), model
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the first document in its connected component, using an 85% similarity threshold."""
    groups = find_near_duplicate_groups(
        read_documents(spark, folder), NEAR_DUPLICATE_SIMILARITY
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents as shards to shared scratch storage, then read back each document's slot and shard."""
    docs = read_table(spark, folder, DOCUMENTS)
    sharded_docs = write_shards(
        docs,
        new_scratch_path(spark, "shards"),
        make_equal_weight_shards(TRAINING_SHARDS),
    )
    return sharded_docs.select(
        "doc_id", "slot", "shard", sha2(text_bytes(), 256).alias("text_sha256")
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 2,048-token context window."""
    return count_tokens(
        read_documents(spark, folder), resolve_vocabulary_path(WORD_TOKENIZER_FILE)
    ).select(
        "doc_id",
        length(text_bytes()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each page's URL against ``URL_RULES``, returning the verdict and the matching rule."""
    evaluated_pages = judge_urls(
        read_table(spark, folder, PAGES), build_rule_table(spark, URL_RULES)
    )
    return evaluated_pages.select("page_id", "host", "path", "rule", "verdict")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's basic metrics, whether it fails either base rule, and whether it passes all rules."""
    evaluated_docs = evaluate_quality(
        read_documents(spark, folder), report=REPORTED_METRICS
    )
    base_failed = reduce(or_, (rule.rejects(evaluated_docs) for rule in BASE_RULES))
    return evaluated_docs.select(
        "doc_id", *REPORTED_METRICS, base_failed.alias("base_failed"), "kept"
    )
