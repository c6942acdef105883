"""Tests that the backtracking encoder matches rank-ordered BPE merging and that decoding restores the bytes."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from nestegg.llm.byte_bpe import (
    BacktrackingEncoder,
    decode_tokens,
    encode_and_decode,
    encode_texts,
    parse_ranks,
)
from nestegg.llm.inputs import MULTILINGUAL_RANKS_FILE, resolve_vocabulary_path
from nestegg.llm.tasks import BatchCache
from tests.llm.brute_force import build_tiktoken_encoding
from tests.llm.samples import (
    to_multiset,
    documents,
    create_df,
    make_edge_case_rows,
    with_clashing_columns,
)

RANKS = resolve_vocabulary_path(MULTILINGUAL_RANKS_FILE)
SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(
    scope="module", params=[MULTILINGUAL_RANKS_FILE, "byte_bpe_50k.tiktoken"]
)
def encoders(request):
    ranks_path = resolve_vocabulary_path(request.param)
    return BacktrackingEncoder(
        parse_ranks(ranks_path.read_bytes())
    ), build_tiktoken_encoding(ranks_path)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    text=st.text()
    | st.text("aeinrst ", max_size=80)
    | st.text(" \n'sl=-.é0", max_size=80)
)
def test_encoding_matches_tiktoken(encoders, text):
    encoder, reference = encoders
    assert encoder.encode(text).tolist() == reference.encode_ordinary(text)


@pytest.mark.parametrize("seed", range(20))
def test_encoding_matches_tiktoken_with_random_ranks(seed):
    """Random vocabularies cover ties, tokens unreachable by merging, and tokens ranked before their parts."""
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        "".join(rng.choices("ab", k=rng.randint(2, 6))).encode() for _ in range(30)
    )
    ranks = SINGLE_BYTES | {token: rank for rank, token in enumerate(tokens, 256)}
    encoder = BacktrackingEncoder(ranks)
    reference = build_tiktoken_encoding(ranks)
    for _ in range(100):
        word = "".join(rng.choices("ab", k=rng.randint(1, 30)))
        assert encoder.encode(word).tolist() == reference.encode_ordinary(word)


def test_splits_recent_unicode_characters_like_tiktoken(encoders):
    encoder, reference = encoders
    text = " ".join(
        f"the{chr(code_point)}'s 1{chr(code_point)}'ll"
        for code_point in (0x88F, 0x1C89, 0x11DE0, 0x323B0, 0x50000)
    )
    assert encoder.encode(text).tolist() == reference.encode_ordinary(text)


def test_encodes_long_word_in_linear_time(encoders):
    encoder, reference = encoders
    word = "thereinhereby" * 20_000 + "a" * 100_001
    assert encoder.encode(word).tolist() == reference.encode_ordinary(word)


def test_cache_reuses_results_and_respects_byte_limit():
    cache_misses = []
    cache = BatchCache(
        lambda word: cache_misses.append(word) or len(word),
        pa.int32(),
        max_bytes=60_000,
    )
    for start in range(0, 20_000, 2_000):
        words = [
            "common",
            *map(str, range(start, start + 2_000)),
            "x" * 5 * start,
            "common",
        ]
        assert cache(pa.array(words)).to_pylist() == list(map(len, words))
        assert cache.nbytes <= 60_000
    assert (
        cache_misses.count("common") == 1 and len(cache(pa.array([], pa.string()))) == 0
    )


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        BacktrackingEncoder({b"a": 0})


def test_edge_case_rows_round_trip(spark):
    docs = with_clashing_columns(
        documents(spark, make_edge_case_rows()), "token_ids", "Decoded"
    )
    reference = build_tiktoken_encoding(RANKS)
    texts = [(doc_id, text or "") for doc_id, text in make_edge_case_rows()]
    expected = [
        (doc_id, tuple(reference.encode_ordinary(text)), text.encode(), "extra")
        for doc_id, text in texts
    ]
    for decoded_df in (
        decode_tokens(encode_texts(docs, RANKS), RANKS),
        encode_and_decode(docs, RANKS),
    ):
        assert to_multiset(
            decoded_df, "doc_id", "token_ids", "decoded", "record"
        ) == Counter(expected)


def test_invalid_utf8_becomes_replacement_character(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs = spark.range(1).select(lit(b"a\xffb").cast("string").alias("text"))
    assert (
        decode_tokens(encode_texts(docs, RANKS), RANKS).select("decoded").first()[0]
        == "a�b".encode()
    )


def test_null_and_unknown_ids_decode_to_null(spark):
    tokens_df = create_df(
        spark,
        "name string, token_ids array<int>",
        dict(a=None, b=[64, 99_999], c=[None], d=[64]).items(),
    )
    assert dict(
        decode_tokens(tokens_df, RANKS).select("name", "decoded").collect()
    ) == dict(a=None, b=None, c=None, d=b"a")


def test_empty_input_returns_no_rows(spark):
    assert (
        decode_tokens(encode_texts(documents(spark, []), RANKS), RANKS).collect() == []
    )
