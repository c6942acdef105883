"""Exact substring deduplication of long passages, using a partitioned sparse suffix array.

Only suffixes that start at anchors are sorted (see ``anchors``), about one in a hundred:

1. Count the core hashes across all texts. A suffix with a unique core cannot be part of a repeat and is pruned.
2. Extract the remaining suffixes as segments. Identical segments are counted and deduplicated before the shuffle.
3. Partition the segments by core and order their suffixes by deep-shallow sorting. The LCP array gives the
   match length after the anchor; extending the match backward from the anchor completes it.

Skewed cores with too many distinct segments, such as those at the edges of boilerplate, are split into segments
with longer cores until every group is small. Hashes only group candidates; matches are verified on the bytes.

Word-level repeats are found by the same steps, with each word encoded as a four-byte code.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    explode,
    floor,
    format_string,
    length,
    sha2,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from nestegg.llm.anchors import (
    GRAM_BYTES,
    WINDOWS_PER_SLICE,
    WORD_CODE_BYTES,
    AnchorExtractor,
    AnchoredSegment,
    WordAnchorExtractor,
)
from nestegg.llm.columns import (
    ROW_KEY,
    SPANS_TYPE,
    merge_spans,
    disable_broadcast,
    restore_rows_without_spans,
    row_key,
    span,
    text_bytes,
    join_on_row_key,
    with_original_row,
)
from nestegg.llm.suffix_sort import common_prefix_length, deep_shallow_sort
from nestegg.llm.tasks import map_rows, with_row_results
from nestegg.operators.frames import alias_columns, all_not_null, union_by_name
from nestegg.operators.joins import lookup_join
from nestegg.session import materialize, materialize_steps, configure_session

MIN_REPEAT_BYTES = 400
MAX_SEGMENTS_PER_CORE = 1_024

_SEGMENT_SCHEMA = f"{ROW_KEY} binary, core bigint, anchor int, content binary, start int, last_start int"


def find_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    max_pieces_per_core: int = MAX_SEGMENTS_PER_CORE,
    min_words: int | None = None,
) -> DataFrame:
    """Add ``repeated_bytes``: the maximal spans covered by repeated substrings of at least ``min_bytes`` bytes.

    Texts are UTF-8, and null is treated as empty. Occurrences may be in the same text and may overlap, but a
    match never crosses a text boundary. Every occurrence is marked, including the first, so no tie-breaking is
    needed. Duplicate rows count as repeats, and IDs may be null or non-unique. Long texts are searched in full,
    one slice at a time. ``max_pieces_per_core`` bounds sort memory and never changes the result.

    A passage of many short words can fall below ``min_bytes``. If ``min_words`` is set, also add ``repeated_words``:
    the maximal spans of word positions covered by repeated sequences of that many words.
    Words are split on ASCII whitespace and compared by 32-bit hashes, so no repeat is missed, and two
    different words collide with a probability of about one in four billion.
    """
    if not 2 * GRAM_BYTES <= min_bytes <= WINDOWS_PER_SLICE:
        raise ValueError(
            f"min_bytes must be between {2 * GRAM_BYTES} and {WINDOWS_PER_SLICE}"
        )
    lower_bound = 2 * GRAM_BYTES // WORD_CODE_BYTES
    upper_bound = WINDOWS_PER_SLICE // WORD_CODE_BYTES
    if min_words is not None and not lower_bound <= min_words <= upper_bound:
        raise ValueError(f"min_words must be between {lower_bound} and {upper_bound}")
    repeats = _run_repeat_search(
        docs, min_bytes, AnchorExtractor(min_bytes, min_bytes // 2), max_pieces_per_core
    )
    if min_words is not None:
        repeats = repeats.join(
            _find_repeated_word_spans(docs, min_words, max_pieces_per_core),
            ROW_KEY,
            "full",
        )
    coalesced_spans = {
        name: coalesce(name, array().cast(SPANS_TYPE))
        for name in repeats.drop(ROW_KEY).columns
    }
    return join_on_row_key(docs, repeats).withColumns(coalesced_spans)


def remove_repeated_spans(
    docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES
) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from ``text``, expanding them to character boundaries.

    All rows are kept. A fully repeated text becomes empty. Null texts and texts without repeats are unchanged.
    """
    return restore_rows_without_spans(
        find_repeats(with_original_row(docs), min_bytes), col("repeated_bytes")
    )


def _find_repeated_word_spans(
    docs: DataFrame, min_words: int, max_pieces_per_core: int
) -> DataFrame:
    def to_word_span(byte_span: Column) -> Column:
        return span(
            ceil(byte_span["start"] / WORD_CODE_BYTES),
            floor(byte_span["end"] / WORD_CODE_BYTES),
        )

    window = min_words * WORD_CODE_BYTES
    repeats = _run_repeat_search(
        docs,
        2 * min_words - 1,
        WordAnchorExtractor(window, window // 2),
        max_pieces_per_core,
    )
    return repeats.select(
        ROW_KEY,
        transform("repeated_bytes", to_word_span)
        .cast(SPANS_TYPE)
        .alias("repeated_words"),
    )


def _run_repeat_search(
    docs: DataFrame,
    min_text_bytes: int,
    anchoring: AnchorExtractor,
    max_pieces_per_core: int,
) -> DataFrame:
    texts = docs.select(row_key().alias(ROW_KEY), text_bytes().alias("text")).filter(
        length("text") >= min_text_bytes
    )
    job = partial(_find_repeated_spans, texts, anchoring, max_pieces_per_core)
    return materialize_steps(configure_session(docs.sparkSession), "repeats", job)


def _find_repeated_spans(
    texts: DataFrame, anchoring: AnchorExtractor, max_pieces_per_core: int
) -> DataFrame:
    segments = _split_crowded(
        _find_candidate_segments(texts, anchoring), anchoring, max_pieces_per_core
    )
    min_occurrences = F.sum(when(col("last_start") > col("start"), 2).otherwise(1))
    distinct_segments = segments.groupBy("core", "anchor", "content", "piece_id").agg(
        (min_occurrences > 1).alias("has_copies")
    )
    matches = map_rows(
        distinct_segments.repartition("core").sortWithinPartitions("core"),
        partial(_find_matches_in_batches, anchoring, max_pieces_per_core),
        "piece_id binary, match_start int, match_end int",
    )
    offsets = segments.select("piece_id", ROW_KEY, "start", "last_start")
    with_matches = lookup_join(offsets, materialize(matches, "matches"), "piece_id")
    match_span = span(
        col("start") + col("match_start"), col("last_start") + col("match_end")
    )
    spans_by_text = (
        with_matches.filter(all_not_null("match_end"))
        .groupBy(ROW_KEY)
        .agg(collect_set(match_span).alias("spans"))
    )
    return spans_by_text.select(
        ROW_KEY, merge_spans(col("spans")).alias("repeated_bytes")
    )


def _find_candidate_segments(texts: DataFrame, anchoring: AnchorExtractor) -> DataFrame:
    # A 64-bit key is enough here: a collision only causes texts to be searched for each other's cores as well.
    texts = texts.withColumn("short_key", xxhash64(ROW_KEY))
    with_cores = with_row_results(
        texts, lambda text: (anchoring.cores(text),), col("text"), "cores array<bigint>"
    )
    cores_by_text = materialize(with_cores.select("short_key", "cores"), "cores")
    cores = cores_by_text.select("short_key", explode("cores").alias("core"))
    shared_cores = cores.groupBy("core").count().filter(col("count") > 1)
    shared_occurrences = lookup_join(
        cores, materialize(shared_cores, "shared-cores"), "core"
    ).filter(all_not_null("count"))
    candidate_cores = shared_occurrences.groupBy("short_key").agg(
        collect_set("core").alias("cores")
    )

    def extract_segments(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (key, *segment)
            for key, text, text_cores in rows
            for segment in anchoring.pieces(text, set(text_cores))
        )

    candidate_texts = texts.join(
        disable_broadcast(materialize(candidate_cores, "wanted")), "short_key"
    ).select(ROW_KEY, "text", "cores")
    return _materialize_segments(
        map_rows(candidate_texts, extract_segments, _SEGMENT_SCHEMA)
    )


def _split_crowded(
    pieces: DataFrame, anchoring: AnchorExtractor, max_pieces_per_core: int
) -> DataFrame:
    """The same windows in pieces of which at most ``max_pieces_per_core`` different ones have one core."""
    completed = []
    while anchoring.reach > 1:
        segment_counts = pieces.groupBy("core").agg(
            *alias_columns(size=count_distinct("piece_id"))
        )
        skewed_cores = materialize(
            segment_counts.filter(col("size") > max_pieces_per_core), "crowded"
        )
        if skewed_cores.isEmpty():
            break
        with_counts = lookup_join(pieces, skewed_cores, "core")
        completed.append(with_counts.filter(~all_not_null("size")).drop("size"))
        anchoring = anchoring.narrowed()
        skewed_segments = with_counts.filter(all_not_null("size")).select(
            ROW_KEY, *AnchoredSegment._fields
        )
        pieces = _materialize_segments(
            map_rows(skewed_segments, partial(_split, anchoring), _SEGMENT_SCHEMA)
        )
    return union_by_name([*completed, pieces])


def _split(anchoring: AnchorExtractor, rows: Iterator[tuple]) -> Iterator[tuple]:
    return (
        (key, *subsegment)
        for key, *fields in rows
        for subsegment in anchoring.split(AnchoredSegment(*fields))
    )


def _materialize_segments(pieces: DataFrame) -> DataFrame:
    hash_input = concat(format_string("%d ", "anchor").cast("binary"), "content")
    return materialize(
        pieces.withColumn("piece_id", unhex(substring(sha2(hash_input, 256), 1, 32))),
        "pieces",
    )


class _DistinctSegment(NamedTuple):
    core: int
    anchor: int
    content: bytes
    piece_id: bytes
    has_copies: bool


def _find_matches_in_batches(
    anchoring: AnchorExtractor, part_size: int, rows: Iterator[tuple]
) -> Iterator[tuple]:
    """Accumulate complete core groups until a batch reaches ``part_size`` suffixes, then yield its matches."""
    batch: list[_DistinctSegment] = []
    for _, core_group in groupby(map(_DistinctSegment._make, rows), attrgetter("core")):
        for segment in core_group:
            batch += [segment, segment] if segment.has_copies else [segment]
        if len(batch) >= part_size:
            yield from _find_matched_spans(batch, anchoring)
            batch = []
    yield from _find_matched_spans(batch, anchoring)


def _find_matched_spans(
    pieces: Sequence[_DistinctSegment], anchoring: AnchorExtractor
) -> Iterator[tuple[bytes, int, int]]:
    """Return the matched span of each segment. All its matches contain the anchor, so they merge into one span."""
    spans_by_id: dict[bytes, tuple[int, int]] = {}
    for pair, bytes_before, bytes_after in _find_longest_match_pairs(
        pieces, anchoring.core_bytes
    ):
        if bytes_before + bytes_after >= anchoring.window:
            for segment in pair:
                start, end = spans_by_id.get(
                    segment.piece_id, (segment.anchor, segment.anchor)
                )
                spans_by_id[segment.piece_id] = min(
                    start, segment.anchor - bytes_before
                ), max(end, segment.anchor + bytes_after)
    return ((segment_id, *bounds) for segment_id, bounds in spans_by_id.items())


def _find_longest_match_pairs(
    pieces: Sequence[_DistinctSegment], min_lcp: int
) -> Iterator[tuple[tuple, int, int]]:
    """Yield segment pairs with the number of matching bytes before and after their anchors.

    Adjacent runs of the suffix array are merged in descending LCP order. Each run is sorted by the reversed
    text before the anchor, so a segment's longest backward match is with an adjacent entry. Merging the
    smaller run into the larger therefore finds every segment's best matches in O(n log n) pairs.
    """
    suffix_array, lcp_array = deep_shallow_sort(
        [segment.content[segment.anchor :] for segment in pieces]
    )
    runs = [
        [(pieces[index].content[: pieces[index].anchor][::-1], index)]
        for index in suffix_array
    ]
    opposite_end = list(range(len(suffix_array)))
    boundaries = [boundary for boundary, lcp in enumerate(lcp_array) if lcp >= min_lcp]
    for boundary in sorted(boundaries, key=lcp_array.__getitem__, reverse=True):
        first = opposite_end[boundary - 1]
        last = opposite_end[boundary]
        smaller, larger = sorted((runs[first], runs[boundary]), key=len)
        for rev_prefix, index in smaller:
            position = bisect(larger, (rev_prefix, index))
            for other_rev_prefix, other_index in larger[
                max(position - 1, 0) : position + 1
            ]:
                yield (pieces[index], pieces[other_index]), common_prefix_length(
                    rev_prefix, other_rev_prefix
                ), lcp_array[boundary]
            larger.insert(position, (rev_prefix, index))
        runs[first], opposite_end[first], opposite_end[last] = larger, last, first
