"""One-permutation MinHash with optimal densification.

A set's hashes are dealt once into equal ranges (bins), and each bin keeps its smallest hash. An
empty bin borrows from the first filled bin in an order of its own, drawn at random but the same
for every set, so that two sets agree in any bin with a probability equal to their similarity.
"""

from __future__ import annotations

from functools import cache

import numpy as np


@cache
def _preference(bins: int) -> np.ndarray:
    """Row i: the place of every bin in the order in which bin i looks for one to borrow from."""
    rng = np.random.default_rng(20240229)
    return np.stack([rng.permutation(bins) for _ in range(bins)]).astype(np.uint16)


@cache
def _edges(bins: int) -> np.ndarray:
    return (np.arange(bins, dtype=np.uint64) * np.uint64(2**64 // bins)).astype(np.uint64)


def signature(hashes: np.ndarray, bins: int) -> np.ndarray:
    """One hash per bin for a sorted, non-empty array of distinct hashes; ``bins`` is a power of two."""
    first = np.searchsorted(hashes, _edges(bins))
    filled = np.diff(first, append=len(hashes)) > 0
    found = np.flatnonzero(filled)
    out = np.empty(bins, np.uint64)
    out[found] = hashes[first[found]]
    if len(found) < bins:
        empty = np.flatnonzero(~filled)
        lender = found[_preference(bins)[np.ix_(empty, found)].argmin(axis=1)]
        # Mixed with the borrower's number, so that copies in other bins are not equal to it.
        out[empty] = out[lender] * np.uint64(0x9E3779B97F4A7C15) + empty.astype(np.uint64)
    return out
