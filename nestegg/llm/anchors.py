"""Use minimizers to select which suffixes to sort when searching for duplicate substrings.

A *window* is a substring of the minimum duplicate length. Its *anchor* (minimizer) is the start of the
8-byte n-gram with the lowest hash among the first ``reach`` positions. The anchor depends only on the
window's bytes, so identical windows have the same anchor offset and the same *core*: the bytes from the
anchor onwards that are guaranteed to be inside the window. Adjacent windows usually share an anchor, and
together they span a *segment*. Every window belongs to exactly one segment.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Set
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest, xxh32_digest

from nestegg.llm.ngrams import HASH_MULTIPLIER

GRAM_BYTES = 8
# Scan long texts in slices so a position and a hash can be packed into 64 bits.
WINDOWS_PER_SLICE = 2**18
POSITION_MASK = np.uint64(2**24 - 1)
NARROWING = 6
WORD_CODE_BYTES = 4


class AnchoredSegment(NamedTuple):
    """A text segment at byte offset ``start``, with its ``anchor`` offset relative to ``content``.

    In periodic text, adjacent or overlapping repeats are merged into one segment whose last copy is at ``last_start``.
    """

    core: int
    anchor: int
    content: bytes
    start: int
    last_start: int


@dataclass(frozen=True)
class AnchorExtractor:
    window: int
    reach: int

    @property
    def core_bytes(self) -> int:
        return self.window - self.reach + 1

    def narrowed(self) -> AnchorExtractor:
        """Return an extractor with a smaller reach and longer cores. At reach 1, the core is the whole window."""
        return AnchorExtractor(self.window, math.ceil(self.reach / NARROWING))

    def cores(self, text: bytes) -> list[int]:
        """Return the text's core hashes. Hashes that occur more than once are listed exactly twice."""
        counts = Counter(
            self._core(text, anchor) for _, anchor, _ in self._places(text)
        )
        return [
            *counts,
            *(core_hash for core_hash, count in counts.items() if count > 1),
        ]

    def pieces(self, text: bytes, core_hashes: Set[int]) -> Iterator[AnchoredSegment]:
        """Yield the segments whose core hash is in ``core_hashes``."""
        open_runs: dict[bytes, list] = {}
        for start, anchor, end in self._places(text):
            if run := open_runs.get(content := text[start:end]):
                if start <= run[-1] + len(content):
                    run[-1] = start
                    continue
                yield AnchoredSegment(*open_runs.pop(content))
            if (core_hash := self._core(text, anchor)) in core_hashes:
                open_runs[content] = [core_hash, anchor - start, content, start, start]
                if len(open_runs) > self.window + self.reach:
                    yield AnchoredSegment(*open_runs.pop(next(iter(open_runs))))
        yield from map(AnchoredSegment._make, open_runs.values())

    def split(self, segment: AnchoredSegment) -> Iterator[AnchoredSegment]:
        """Split a segment extracted with a larger reach into segments for this extractor.

        New anchors step back from the original by ``reach``, so identical windows still get the same anchor.
        """
        for anchor in range(segment.anchor, -1, -self.reach):
            offset = max(anchor - self.reach + 1, 0)
            content = segment.content[offset : anchor + self.window]
            if len(content) >= self.window:
                core_hash = self._core(segment.content, anchor)
                yield AnchoredSegment(
                    core_hash,
                    anchor - offset,
                    content,
                    segment.start + offset,
                    segment.last_start + offset,
                )

    def _core(self, text: bytes, anchor: int) -> int:
        return xxh3_64_intdigest(text[anchor : anchor + self.core_bytes]) >> 1

    def _places(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """Yield the start, anchor and end offsets of each segment."""
        n_windows = len(text) - self.window + 1
        for offset in range(0, n_windows, WINDOWS_PER_SLICE):
            count = min(WINDOWS_PER_SLICE, n_windows - offset)
            ngrams = np.ndarray(count + self.reach - 1, "<u8", text, offset, strides=1)
            packed_hashes = (ngrams * HASH_MULTIPLIER & ~POSITION_MASK) | np.arange(
                len(ngrams), dtype=np.uint64
            )
            minimizers = _sliding_minimum(packed_hashes, self.reach)
            bounds = np.concatenate(
                [[0], np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1, [count]]
            )
            anchors = (minimizers[bounds[:-1]] & POSITION_MASK) + offset
            bounds += offset
            yield from zip(
                bounds.tolist(),
                anchors.tolist(),
                (bounds[1:] + self.window - 1).tolist(),
            )


class WordAnchorExtractor(AnchorExtractor):
    """Extracts anchors from word hashes, so each window has a fixed word count regardless of word length."""

    def cores(self, text: bytes) -> list[int]:
        return super().cores(_hash_words(text))

    def pieces(self, text: bytes, core_hashes: Set[int]) -> Iterator[AnchoredSegment]:
        return super().pieces(_hash_words(text), core_hashes)


def _hash_words(text: bytes) -> bytes:
    return b"".join(map(xxh32_digest, text.split()))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
