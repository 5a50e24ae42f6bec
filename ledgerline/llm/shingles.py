"""Sets of hashed word shingles."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

SHINGLE_WORDS = 5
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def _mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole word."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(32))


def shingle_set(text: bytes | None) -> np.ndarray:
    """The distinct 5-word shingles of a text as sorted 64-bit hashes.

    Words are what ASCII white space separates. A text of fewer than five words is one shingle;
    a text without words has none.
    """
    words = (text or b"").split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(len(words), SHINGLE_WORDS)
    n = len(words) - width + 1
    total = np.full(n, width, np.uint64)
    for i in range(width):
        total += hashes[i : i + n] * _FACTORS[i]
        total ^= total >> np.uint64(31)
    return np.unique(_mixed(total))
