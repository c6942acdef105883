"""Bottom-k sketches of word shingles, and sketch-based text comparison within blocks of bounded size.

A sketch is the k smallest values of one hash function over a text's shingles. The k smallest values of two
combined sketches are a uniform sample of the union of the two sets, and the fraction present in both
sketches estimates the Jaccard similarity (Broder, "On the resemblance and containment of documents", 1997).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import accumulate, count
from math import comb
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_128_digest

from nestegg.llm.ngrams import HASH_MULTIPLIER, ngram_hashes, word_hashes

# Padding for short sketches. Hash values have 62 bits, so they never collide with it.
_EMPTY_SENTINEL = np.iinfo(np.int64).max


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings: two texts match if the Jaccard similarity of their shingles is at least ``percent``.

    Words are split on ASCII whitespace, with A-Z lowercased. A shingle is ``shingle_words`` consecutive
    words, or the whole text if it is shorter. ``miss_rate`` bounds the false negative rate for pairs whose
    similarity is exactly ``percent``; the rate falls steeply for more similar pairs.
    """

    percent: int = 80
    shingle_words: int = 5
    sketch_size: int = 64
    miss_rate: float = 1e-6

    def __post_init__(self):
        if not (
            0 < self.percent <= 100
            and self.shingle_words > 0
            and 0 < self.miss_rate < 1
        ):
            raise ValueError(
                "percent must be in 1..100, shingle_words positive and miss_rate between 0 and 1"
            )
        if not self.least_matches:
            raise ValueError("the sketch is too small for this percent and miss rate")

    @cached_property
    def least_matches(self) -> int:
        """The minimum number of shared values in a full union sketch: the binomial quantile at ``miss_rate``."""
        size = self.sketch_size
        threshold = self.percent / 100
        probabilities = (
            comb(size, hits) * threshold**hits * (1 - threshold) ** (size - hits)
            for hits in range(size)
        )
        return sum(
            cumulative <= self.miss_rate for cumulative in accumulate(probabilities)
        )

    def sketch(self, text: bytes) -> tuple[int, bytes | None, np.ndarray]:
        """Return the distinct shingle count, a digest of the shingle set (None if empty), and the sketch."""
        words = text.lower().split()
        hashes = ngram_hashes(word_hashes(words), min(self.shingle_words, len(words)))
        values = np.sort((hashes ^ hashes >> 32) * HASH_MULTIPLIER >> 2).view(np.int64)
        values = np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
        return (
            len(values),
            xxh3_128_digest(values) if words else None,
            values[: self.sketch_size].copy(),
        )

    def shingles(self, text: bytes) -> zip:
        words = text.lower().split()
        return zip(
            *(words[offset:] for offset in range(min(self.shingle_words, len(words))))
        )


class BlockMember(NamedTuple):
    """A text in a block. Members with the same ``label`` are known to be in the same connected component."""

    side: int
    label: int
    n_shingles: int
    sketch: Sequence[int]
    text: bytes


def find_block_edges(
    members: Sequence[BlockMember], config: SimilarityConfig
) -> set[tuple[int, int]]:
    """Return an edge from each label to the smallest label in its component of similar texts, omitting self-loops.

    Members must be sorted by side. If there are two sides, only cross-side pairs are compared. Pairs that are
    already connected are skipped, so a cluster of near-duplicates costs one exact comparison per member.
    """
    labels = np.array([member.label for member in members])
    sizes = np.array([member.n_shingles for member in members])
    first_side_count = sum(member.side == members[0].side for member in members)
    first_candidate = first_side_count % len(members)
    index = _SketchIndex([member.sketch for member in members], config)
    shingle_ids = defaultdict(count().__next__)

    @cache
    def get_shingle_set(position: int) -> set[int]:
        return set(
            map(shingle_ids.__getitem__, config.shingles(members[position].text))
        )

    def are_similar(left: set[int], right: set[int]) -> bool:
        intersection_size = len(left & right)
        return 100 * intersection_size >= config.percent * (
            len(left) + len(right) - intersection_size
        )

    for probe in range(first_side_count):
        is_eligible = 100 * np.minimum(
            sizes, sizes[probe]
        ) >= config.percent * np.maximum(sizes, sizes[probe])
        is_eligible &= labels != labels[probe]
        is_eligible[: max(probe, first_candidate)] = False
        for candidate in (
            index.likely_partners(probe, is_eligible) if is_eligible.any() else ()
        ):
            min_label, max_label = sorted((labels[probe], labels[candidate]))
            if min_label != max_label and are_similar(
                get_shingle_set(probe), get_shingle_set(candidate)
            ):
                labels[labels == max_label] = min_label
    return {
        (member.label, label)
        for member, label in zip(members, labels.tolist())
        if label != member.label
    }


class _SketchIndex:
    """A block's sketches, with an inverted index from each hash value to the sketches that contain it."""

    def __init__(self, sketches: Sequence[Sequence[int]], config: SimilarityConfig):
        self._size = config.sketch_size
        self._least_matches = config.least_matches
        self._lengths = np.array([len(sketch) for sketch in sketches])
        self._values = np.array(
            [
                [*sketch, *[_EMPTY_SENTINEL] * (self._size - len(sketch))]
                for sketch in sketches
            ]
        )
        order = np.argsort(self._values, axis=None)
        self._listed_values, self._listed_holders = (
            self._values.ravel()[order],
            order // self._size,
        )

    def likely_partners(self, probe: int, is_eligible: np.ndarray) -> list[int]:
        """Return the eligible members that overlap enough with ``probe`` and pass the union-sketch estimate."""
        probe_sketch = self._values[probe, : self._lengths[probe]]
        bounds = zip(
            *(
                self._listed_values.searchsorted(probe_sketch, side).tolist()
                for side in ("left", "right")
            )
        )
        postings = np.concatenate(
            [self._listed_holders[start:end] for start, end in bounds]
        )
        overlaps = np.bincount(postings, minlength=len(is_eligible))
        candidates = np.flatnonzero(
            is_eligible
            & (overlaps * self._size >= self._least_matches * len(probe_sketch))
        )

        candidate_sketches = self._values[candidates]
        rank_in_probe = probe_sketch.searchsorted(candidate_sketches)
        in_both = probe_sketch.take(rank_in_probe, mode="clip") == candidate_sketches
        rank_in_union = rank_in_probe + np.cumsum(~in_both, axis=1)
        matches = (in_both & (rank_in_union < self._size)).sum(axis=1)
        sample_sizes = np.minimum(
            len(probe_sketch) + self._lengths[candidates] - overlaps[candidates],
            self._size,
        )
        return candidates[
            matches * self._size >= self._least_matches * sample_sizes
        ].tolist()
