"""Count BPE tokens without encoding the text.

Each word is represented as a linked list of symbols. The lowest-ranked adjacent pair is popped from a heap and
merged until no mergeable pair remains. The token count is symbols minus merges, so no token IDs are looked up.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise
from os import PathLike
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from nestegg.llm.columns import text_bytes
from nestegg.llm.tasks import WordCache, with_batch_results

UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")
# Together with the segment cache, which holds twice as many entries, this uses about 200 MB per worker.
MAX_CACHED_WORDS = 600_000


def count_tokens(docs: DataFrame, tokenizer_file: PathLike | str) -> DataFrame:
    """Add ``n_tokens``: the length of each whole text by a BPE ``tokenizer.json``, with nothing added or cut.

    The file is read here and travels with the job; one with options that are not followed is refused.
    A null or empty text has no tokens, a special string inside a text is one, and bytes that are not UTF-8
    count as U+FFFD. Rows are independent, so repeated ones get equal results and nothing is shuffled.
    """
    definition = Path(tokenizer_file).read_text("utf-8")
    _check_supported(json.loads(definition))

    def count_batch(texts: pa.BinaryArray) -> list[pa.Array]:
        return [
            pa.array(
                map(_get_token_counter(definition).count, texts.to_pylist()), pa.int64()
            )
        ]

    return with_batch_results(docs, count_batch, text_bytes(), "n_tokens bigint")


def count_merges(
    initial_symbols: Sequence[str], ranks: Mapping[tuple[str, str], int]
) -> int:
    """Count the BPE merges applied when the lowest-ranked pair is merged first, with ties going to the leftmost."""
    heap = [
        (ranks[pair], left)
        for left, pair in enumerate(pairwise(initial_symbols))
        if pair in ranks
    ]
    heapify(heap)
    # The trailing None is a sentinel for both ends of the list (index -1 also points to it) and never merges.
    symbols = [*initial_symbols, None]
    next_index = list(range(1, len(symbols) + 1))
    prev_index = list(range(-1, len(initial_symbols)))
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if ranks.get((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = None
        before = prev_index[left]
        after = next_index[right]
        next_index[left], prev_index[after] = after, left
        n_merges += 1
        if (rank := ranks.get((symbols[before], merged))) is not None:
            heappush(heap, (rank, before))
        if (rank := ranks.get((merged, symbols[after]))) is not None:
            heappush(heap, (rank, left))
    return n_merges


class TokenCounter:
    """Token counter for one tokenizer definition. Runs its normalizer and pre-tokenizer, but never its model."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self._word_end = model.get("end_of_word_suffix") or ""
        self._alphabet = {
            token
            for token in model["vocab"]
            if len(token.removesuffix(self._word_end)) == 1
        }
        empty_vocab_spec = spec | {
            "added_tokens": [],
            "model": model | {"vocab": {}, "merges": []},
        }
        tokenizer = Tokenizer.from_str(json.dumps(empty_vocab_spec))
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        special_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
        )
        self._around_specials = re.compile(
            "|".join(map(re.escape, special_tokens)) or "(?!)"
        ).split
        # If whitespace is only a delimiter, each whitespace-separated segment can be counted and cached independently.
        self._drops_spaces = not self._words(" \t\n\v\f\r") and not re.search(
            r"\s", "".join(special_tokens)
        )
        self._stretch_counts = WordCache(self._count_stretch, 2 * MAX_CACHED_WORDS)
        self._word_counts = WordCache(self._count_word, MAX_CACHED_WORDS)

    def count(self, text: bytes) -> int:
        return sum(
            map(
                self._stretch_counts.__getitem__,
                text.split() if self._drops_spaces else [text],
            )
        )

    def _count_stretch(self, segment: bytes) -> int:
        parts = self._around_specials(segment.decode(errors="replace"))
        return (
            len(parts)
            - 1
            + sum(
                self._word_counts[word] for part in parts for word in self._words(part)
            )
        )

    def _words(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        return (
            [word for word, _ in self._pre_tokenizer.pre_tokenize_str(text)]
            if text
            else []
        )

    def _count_word(self, word: str) -> int:
        symbols = [
            symbol
            for symbol in (*word[:-1], word[-1] + self._word_end)
            if symbol in self._alphabet
        ]
        return len(symbols) - count_merges(symbols, self._ranks)


def _check_supported(spec: dict) -> None:
    if spec["model"].get("type") != "BPE" or not spec["pre_tokenizer"]:
        raise ValueError(
            "tokens can only be counted for a BPE model with a pre-tokenizer"
        )
    token_options = (
        (*UNSUPPORTED_TOKEN_OPTIONS, "normalized")
        if spec["normalizer"]
        else UNSUPPORTED_TOKEN_OPTIONS
    )
    unsupported = {
        option for option in UNSUPPORTED_MODEL_OPTIONS if spec["model"].get(option)
    }
    unsupported |= {
        option
        for option in token_options
        for token in spec["added_tokens"]
        if token.get(option)
    }
    if unsupported:
        raise ValueError(
            f"the tokenizer uses options that the count does not follow: {sorted(unsupported)}"
        )


@lru_cache(maxsize=1)
def _get_token_counter(definition: str) -> TokenCounter:
    """Return the worker's cached counter so that its caches are reused across tasks."""
    return TokenCounter(definition)
