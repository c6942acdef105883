"""64-bit word and n-gram hashes that are deterministic across machines."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# Fibonacci hashing constant (2**64 / golden ratio): an odd multiplier that mixes the input into the high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine word hashes into one hash per n-gram of ``width`` words. Shorter input gives an empty array."""
    count = max(len(hashes) - width + 1, 0)
    combined = hashes[:count].copy()
    for offset in range(1, width):
        combined *= HASH_MULTIPLIER
        combined += hashes[offset : offset + count]
    return combined
