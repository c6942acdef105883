"""Detect and remove benchmark contamination in a training corpus.

The hashes of the benchmark's word n-grams are broadcast as an index. Every document n-gram is looked up in it,
and each match is verified against the item's words to rule out hash collisions. Words are runs of ASCII letters,
digits and non-ASCII characters, with A-Z lowercased, so matching ignores ASCII case and punctuation.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    flatten,
    length,
    lit,
    pmod,
    regexp_count,
    size,
    sort_array,
    xxhash64,
)

from nestegg.llm.columns import (
    ROW_KEY,
    SPANS_TYPE,
    merge_spans,
    restore_rows_without_spans,
    row_key,
    text_bytes,
    text_or_empty,
    join_on_row_key,
    with_original_row,
)
from nestegg.llm.ngrams import ngram_hashes, word_hashes
from nestegg.llm.tasks import with_row_results
from nestegg.operators.frames import union_by_name
from nestegg.session import materialize, materialize_steps

WINDOW_WORDS = 10
# Maximum benchmark text per broadcast. The index is typically about 4x this size, and at most 9x.
MAX_BROADCAST_BYTES = 16 * 2**20
BYTES_PER_ITEM = 64

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_WORD_BYTES_REGEX = re.compile(WORD_PATTERN.encode())
_NORMALISATION_TABLE = bytes(
    byte if _WORD_BYTES_REGEX.match(bytes([byte])) else ord(" ") for byte in range(256)
).lower()
_HIT_COLUMNS = {
    "hit_words": SPANS_TYPE,
    "hit_bytes": SPANS_TYPE,
    "item_ids": "array<string>",
}


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add ``n_words``, the contaminated spans (``hit_words`` and ``hit_bytes``) and ``item_ids`` to each document.

    ``benchmark`` must have ``item_id`` and ``text``. Matching uses n-grams of ``window_words`` words, or the whole
    item if it is shorter. Null text is treated as empty in both inputs. ``item_ids`` holds the distinct matched
    ids as sorted strings; items with a null id still match but are not listed. Duplicate documents get identical
    results, and text is never truncated.

    The corpus needs no shuffle unless the benchmark exceeds ``max_broadcast_bytes``. In that case the benchmark is
    split into chunks of about that size, the corpus is scanned once per chunk, and the hits are joined back.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    items = benchmark.select(
        col("item_id").cast("string"), text_bytes().alias("text")
    ).distinct()
    size_bytes = items.agg(F.sum(length("text") + BYTES_PER_ITEM)).first()[0] or 0
    if size_bytes <= max_broadcast_bytes:
        return _scan(docs, _broadcast_benchmark_index(items, window_words))
    job = partial(
        _find_hits_in_chunks,
        docs,
        items,
        window_words,
        math.ceil(size_bytes / max_broadcast_bytes),
    )
    with_word_counts = docs.withColumn(
        "n_words", regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    )
    joined = join_on_row_key(
        with_word_counts, materialize_steps(docs.sparkSession, "hits", job)
    )
    return joined.withColumns(
        {
            name: coalesce(name, array().cast(data_type))
            for name, data_type in _HIT_COLUMNS.items()
        }
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the documents with no benchmark hits, unchanged. Null and empty texts never match."""
    scanned = find_contamination(with_original_row(docs), benchmark, window_words)
    return scanned.filter(size("hit_words") == 0).select("original.*")


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return all documents with contaminated spans removed from ``text``. Clean and null texts are unchanged."""
    scanned = find_contamination(with_original_row(docs), benchmark, window_words)
    return restore_rows_without_spans(scanned, col("hit_bytes"))


def split_normalised_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALISATION_TABLE).split()


class BenchmarkIndex:
    """A sorted index of benchmark n-gram hashes, storing each n-gram's item and offset for verifying matches."""

    def __init__(self, items: Iterable[tuple[str | None, bytes]], window_words: int):
        self._items: list[tuple[str | None, int, bytes]] = []
        window_hashes = [np.empty(0, np.uint64)]
        locations = [np.empty((0, 2), np.int32)]
        for item_id, text in items:
            if words := split_normalised_words(text):
                width, padded_text = min(window_words, len(words)), _join_and_pad_words(
                    words
                )
                offsets = list(accumulate((len(word) + 1 for word in words), initial=0))
                start_by_ngram = {
                    padded_text[offsets[start] : end]: start
                    for start, end in enumerate(offsets[width:])
                }
                window_hashes.append(
                    ngram_hashes(word_hashes(words), width)[
                        list(start_by_ngram.values())
                    ]
                )
                locations.append(
                    np.array(
                        [
                            (len(self._items), offsets[start])
                            for start in start_by_ngram.values()
                        ],
                        np.int32,
                    )
                )
                self._items.append((item_id, width, padded_text))
        self._widths = sorted({width for _, width, _ in self._items})
        hashes = np.concatenate(window_hashes)
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._places = np.concatenate(locations)[order]

    def scan(self, text: bytes) -> tuple[int, list, list, list[str]]:
        """Return the word count, the matched spans as word and byte offsets, and the matched item ids."""
        words = split_normalised_words(text)
        hit_mask, item_ids = bytearray(len(words)), set()
        for start, width, locations in self._hash_hits(words):
            ngram = _join_and_pad_words(words[start : start + width])
            for item_index, offset in locations:
                item_id, item_width, item_text = self._items[item_index]
                if item_width == width and item_text.startswith(ngram, offset):
                    hit_mask[start : start + width] = b"\1" * width
                    item_ids.add(item_id)
        if not item_ids:
            return len(words), [], [], []
        word_spans = [match.span() for match in re.finditer(b"\1+", hit_mask)]
        word_bounds = [match.span() for match in _WORD_BYTES_REGEX.finditer(text)]
        byte_spans = [
            (word_bounds[start][0], word_bounds[end - 1][1])
            for start, end in word_spans
        ]
        return len(words), word_spans, byte_spans, sorted(item_ids - {None})

    def _hash_hits(self, words: list[bytes]) -> Iterator[tuple[int, int, list]]:
        hashes = word_hashes(words)
        for width in self._widths:
            window_hashes = ngram_hashes(hashes, width)
            lower_bounds = self._hashes.searchsorted(window_hashes)
            starts = np.flatnonzero(
                self._hashes.take(lower_bounds, mode="clip") == window_hashes
            )
            upper_bounds = self._hashes.searchsorted(window_hashes[starts], "right")
            for start, lower, upper in zip(
                starts.tolist(), lower_bounds[starts].tolist(), upper_bounds.tolist()
            ):
                yield start, width, self._places[lower:upper].tolist()


def _join_and_pad_words(words: list[bytes]) -> bytes:
    """Join words with spaces and pad both ends, so substring searches match only whole words."""
    return b" " + b" ".join(words) + b" "


def _broadcast_benchmark_index(items: DataFrame, window_words: int) -> Broadcast:
    return items.sparkSession.sparkContext.broadcast(
        BenchmarkIndex(items.collect(), window_words)
    )


def _scan(docs: DataFrame, broadcast_index: Broadcast) -> DataFrame:
    schema = ", ".join(
        f"{name} {data_type}"
        for name, data_type in {"n_words": "bigint", **_HIT_COLUMNS}.items()
    )
    return with_row_results(
        docs, lambda text: broadcast_index.value.scan(text), text_bytes(), schema
    )


def _find_hits_in_chunks(
    docs: DataFrame, items: DataFrame, window_words: int, parts: int
) -> DataFrame:
    keyed = docs.select(row_key().alias(ROW_KEY), "text")
    hits = []
    for part in range(parts):
        broadcast_index = _broadcast_benchmark_index(
            items.filter(pmod(xxhash64("item_id", "text"), lit(parts)) == part),
            window_words,
        )
        matched = _scan(keyed, broadcast_index).filter(size("hit_words") > 0)
        hits.append(materialize(matched.select(ROW_KEY, *_HIT_COLUMNS), "hits"))
        broadcast_index.destroy()
    hits_by_doc = (
        union_by_name(hits)
        .groupBy(ROW_KEY)
        .agg(*(flatten(collect_set(name)).alias(name) for name in _HIT_COLUMNS))
    )
    merged_spans = {name: merge_spans(col(name)) for name in ("hit_words", "hit_bytes")}
    return hits_by_doc.withColumns(
        {**merged_spans, "item_ids": sort_array(array_distinct("item_ids"))}
    )
