"""Byte-level BPE encoding and decoding, using a backtracking encoder.

A token sequence matches the output of rank-ordered BPE merging if and only if every adjacent pair is
*compatible*: encoding the pair's bytes in isolation gives the same two tokens. Words can therefore be
encoded without running the merges. The encoder takes the longest token at each position, found by an
Aho-Corasick automaton, and falls back to shorter ones if it is incompatible with the previous token.
Failed positions are never retried, so encoding time is linear in the word length.

The automaton matches strings, so bytes are represented as Latin-1 characters.
"""

from __future__ import annotations

import base64
import unicodedata
from collections.abc import Iterable, Mapping
from functools import cache, lru_cache, partial
from itertools import pairwise
from math import inf
from os import PathLike
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from nestegg.llm.columns import text_bytes
from nestegg.llm.tasks import BatchCache, with_batch_results

# Pre-tokenization pattern used to train the public byte-level rank files. Merges never cross matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Per-worker cache limits: about a million words and 15 MB of token pairs. These affect speed, not results.
MAX_CACHE_BYTES = 32 * 2**20
MAX_CACHED_PAIRS = 100_000


def encode_texts(
    docs: DataFrame, rank_file: PathLike | str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add ``token_ids`` with the BPE ranks of each full text, encoding each ``pattern`` match separately.

    ``rank_file`` has one base64 token and its rank per line. It is read on the driver and sent to executors.
    Null or empty text produces no tokens, special tokens are treated as plain text, and invalid UTF-8 is
    replaced with U+FFFD. Rows are encoded independently, so duplicates get the same result and there is no shuffle.
    """
    encode = partial(_encode_batch, Path(rank_file).read_bytes(), pattern)
    return with_batch_results(
        docs, lambda texts: [encode(texts)], text_bytes(), "token_ids array<int>"
    )


def decode_tokens(encoded_df: DataFrame, rank_file: PathLike | str) -> DataFrame:
    """Decode ``token_ids`` to bytes in ``decoded``, which is null if the list is null or has a null or unknown ID."""
    decode = partial(_decode_batch, Path(rank_file).read_bytes())
    ids = col("token_ids").cast("array<int>")
    return with_batch_results(
        encoded_df, lambda lists: [decode(lists)], ids, "decoded binary"
    )


def encode_and_decode(
    docs: DataFrame, rank_file: PathLike | str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Combine ``encode_texts`` and ``decode_tokens``, using one Python worker per task instead of two."""
    content = Path(rank_file).read_bytes()

    def round_trip(texts: pa.BinaryArray) -> list[pa.Array]:
        token_ids = _encode_batch(content, pattern, texts)
        return [token_ids, _decode_batch(content, token_ids)]

    return with_batch_results(
        docs, round_trip, text_bytes(), "token_ids array<int>, decoded binary"
    )


def parse_ranks(content: bytes) -> dict[bytes, int]:
    lines = (line.split() for line in content.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class BacktrackingEncoder:
    """BPE encoder for a fixed vocabulary, which must include all 256 single-byte tokens."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        if any(chr(byte) not in self._ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._automaton = ahocorasick.Automaton()
        for token in self._ranks:
            self._automaton.add_word(token, token)
        self._automaton.make_automaton()
        self._shorter = {
            token: self._longest_proper_prefix(token) for token in self._ranks
        }
        self._merge_steps = cache(self._replay_merges)
        self._compatible = lru_cache(MAX_CACHED_PAIRS)(self._stay_apart)
        self._pattern = regex.compile(pattern)
        self._native_pattern = Split(Regex(pattern), "removed", invert=True)
        self._ids_of_words = BatchCache(
            self._ids, pa.list_(pa.int32()), MAX_CACHE_BYTES
        )

    def encode(self, text: str) -> np.ndarray:
        return self.encode_all([text]).flatten().to_numpy()

    def encode_all(self, texts: Iterable[str]) -> pa.ListArray:
        """Return the token IDs for each text, encoding each distinct word only once."""
        words = [
            pa.array([], pa.string()),
            *(pa.array(self._split(text), pa.string()) for text in texts),
        ]
        ids_by_word = self._ids_of_words(pa.concat_arrays(words))
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(np.cumsum(list(map(len, words)))),
            ids_by_word.values,
        )

    def _split(self, text: str) -> list[str]:
        """Pre-tokenize text. ``regex`` is faster, but its newer Unicode tables can disagree with common tokenizers."""
        if text.isascii() or not any(
            unicodedata.category(character) == "Cn" for character in set(text)
        ):
            return self._pattern.findall(text)
        return [word for word, _ in self._native_pattern.pre_tokenize_str(text)]

    def _ids(self, match: str) -> list[int]:
        word = match.encode().decode("latin-1")
        # Emit an in-vocabulary word as a single token, even if no merge sequence produces it.
        tokens = [word] if word in self._ranks else self._tokens(word)
        return list(map(self._ranks.__getitem__, tokens))

    def _tokens(self, word: str) -> list[str]:
        longest_matches = [""] * (len(word) + 1)
        for last_index, token in self._automaton.iter(word):
            longest_matches[last_index + 1 - len(token)] = token

        tokens, position, dead_ends = [""], 0, set()
        token = longest_matches[0]
        while position < len(word):
            end = position + len(token)
            if end not in dead_ends and self._compatible(tokens[-1], token):
                tokens.append(token)
                position, token = end, longest_matches[end]
                continue
            while not (token := self._shorter[token]):
                dead_ends.add(position)
                token = tokens.pop()
                position -= len(token)
        return tokens[1:]

    def _longest_proper_prefix(self, token: str) -> str:
        return next(
            (
                token[:size]
                for size in range(len(token) - 1, 0, -1)
                if token[:size] in self._ranks
            ),
            "",
        )

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check whether BPE on the pair's bytes gives the same two tokens. An empty ``left`` marks the word start.

        Replay both tokens' merges in rank order, leftmost first, and reject the pair if a cross-boundary merge is next.
        """
        right_steps = self._merge_steps(right)
        if not left or not right_steps:
            return bool(right_steps)
        left_steps = self._merge_steps(left)
        left_index = 0
        right_index = 0
        while True:
            (_, last_part, left_rank), (first_part, _, right_rank) = (
                left_steps[left_index],
                right_steps[right_index],
            )
            boundary_rank = self._ranks.get(last_part + first_part, inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == inf:
                return True
            if left_rank <= right_rank:
                left_index += 1
            else:
                right_index += 1

    def _replay_merges(self, token: str) -> list[tuple[str, str, float]]:
        """Return (first part, last part, next merge rank) per merge step, or an empty list for an unreachable token."""
        parts, ranks, steps = list(token), self._ranks, []
        while merges := [
            (ranks[a + b], index)
            for index, (a, b) in enumerate(pairwise(parts))
            if a + b in ranks
        ]:
            rank, index = min(merges)
            steps.append((parts[0], parts[-1], rank))
            parts[index] += parts.pop(index + 1)
        return [*steps, (token, token, inf)] if len(parts) == 1 else []


def _encode_batch(content: bytes, pattern: str, texts: pa.BinaryArray) -> pa.ListArray:
    token_ids = _get_encoder(content, pattern).encode_all(
        text.decode(errors="replace") for text in texts.to_pylist()
    )
    # Arrow would otherwise retain the memory used by the batch's hash tables, which are larger than the caches.
    pa.default_memory_pool().release_unused()
    return token_ids


def _decode_batch(content: bytes, lists: pa.ListArray) -> pa.BinaryArray:
    ids, tokens = _load_vocabulary(content)
    token_bytes = pa.ListArray.from_arrays(
        lists.offsets, tokens.take(pc.index_in(lists.values, ids))
    )
    return pc.if_else(lists.is_valid(), pc.binary_join(token_bytes, b""), None)


@lru_cache(maxsize=1)
def _get_encoder(content: bytes, pattern: str) -> BacktrackingEncoder:
    """Return the worker's encoder, reusing it and its caches across tasks."""
    return BacktrackingEncoder(parse_ranks(content), pattern)


@lru_cache(maxsize=1)
def _load_vocabulary(content: bytes) -> tuple[pa.Array, pa.Array]:
    ranks = parse_ranks(content)
    return pa.array(ranks.values(), pa.int32()), pa.array(ranks.keys(), pa.binary())
