"""Token counts derived from BPE merge counts match the reference tokenizer library."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from nestegg.llm.inputs import WORD_TOKENIZER_FILE, resolve_vocabulary_path
from nestegg.llm.tasks import WordCache
from nestegg.llm.token_counts import TokenCounter, count_merges, count_tokens
from tests.llm.samples import (
    to_multiset,
    documents,
    make_edge_case_rows,
    with_clashing_columns,
)

VOCABULARY_FILE = resolve_vocabulary_path(WORD_TOKENIZER_FILE)
FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    " ",
    "\n",
    " ",
    "'s",
    "'",
    "Σ",
    "e",
    "́",
    "the",
    "7",
    "!",
]


@pytest.fixture(scope="module", params=[WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def counters(request):
    tokenizer_json = resolve_vocabulary_path(request.param).read_text("utf-8")
    return TokenCounter(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    text=st.text()
    | st.text("aeinrst ", max_size=80)
    | st.lists(st.sampled_from(FRAGMENTS)).map("".join)
)
def test_token_count_matches_reference_tokenizer(counters, text):
    token_counter, reference_tokenizer = counters
    assert token_counter.count(text.encode()) == len(
        reference_tokenizer.encode(text, add_special_tokens=False)
    )


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    assert count_merges("abc", {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 1
    assert count_merges("aaa", {("a", "a"): 0, ("aa", "a"): 1}) == 2
    assert count_merges("aaa", {("a", "a"): 0, ("a", "aa"): 1}) == 1
    assert count_merges("", {}) == 0


def test_counts_tokens_in_edge_case_rows(spark):
    reference_tokenizer = Tokenizer.from_file(str(VOCABULARY_FILE))
    expected = [
        (
            doc_id,
            len(reference_tokenizer.encode(text or "", add_special_tokens=False)),
            "extra",
        )
        for doc_id, text in make_edge_case_rows()
    ]
    counts_df = count_tokens(
        with_clashing_columns(documents(spark, make_edge_case_rows()), "n_tokens"),
        VOCABULARY_FILE,
    )
    assert to_multiset(counts_df, "doc_id", "n_tokens", "record") == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(documents(spark, []), VOCABULARY_FILE).collect() == []


def test_rejects_unsupported_options_that_affect_token_counts(spark, tmp_path):
    spec = json.loads(VOCABULARY_FILE.read_text("utf-8"))
    spec["model"]["dropout"] = 0.1
    (tmp_path / "tokenizer.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="dropout"):
        count_tokens(documents(spark, []), tmp_path / "tokenizer.json")


def test_word_cache_limits_entry_count_and_word_length():
    cache = WordCache(len, capacity=10)
    assert [cache["x" * size] for size in range(100)] == list(range(100))
    assert (
        len(cache) <= 10
        and "" in cache
        and max(map(len, cache)) <= WordCache.LONGEST_WORD
    )
