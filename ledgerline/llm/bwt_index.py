"""Long repeats in a block of strings, by a run-length compressed Burrows-Wheeler transform.

The suffixes of the block are sorted. Where two neighbours in that order are preceded by the same byte,
the suffixes one byte longer are neighbours too, and their common beginning is one byte longer. So lengths
are needed only at the ends of the runs of equal bytes in the transform, and in a repetitive block these
are few. From the lengths sampled there, a pass along the text gives the matching statistics: at each
position, the length of the longest match that begins anywhere else in the block.
"""

from __future__ import annotations

import numpy as np

_BITS = 21
# Bytes in a block at most, with one more for each string: two ranks and a position fit into 63 bits.
MOST_BYTES = (1 << _BITS) - 2


def _packed_sort(first: np.ndarray, second: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    if int(first.max(initial=0)) >> _BITS == 0 and int(second.max(initial=0)) >> _BITS == 0 and int(at.max(initial=0)) >> _BITS == 0:
        key = np.sort(first << 2 * _BITS | second << _BITS | at)
        mask = (1 << _BITS) - 1
        return key >> 2 * _BITS, key >> _BITS & mask, key & mask
    order = np.lexsort((second, first))
    return first[order], second[order], at[order]


def suffix_ranks(symbols: np.ndarray) -> np.ndarray:
    """The place of each suffix in their order, by doubling; suffixes already told apart are left alone."""
    n = len(symbols)
    rank = np.zeros(n + 1, np.int64)
    # The first round sorts by four bytes at once; 0 stands for what lies beyond the end.
    four = np.concatenate([symbols + 1, np.zeros(3, symbols.dtype)]).astype(np.int64)
    two = four[:-1] << 9 | four[1:]
    at, first, second, step = np.arange(n), two[:n], two[2:], 4
    whole = True
    while len(at):
        first, second, at = _packed_sort(first, second, at)
        k = np.arange(len(at))
        if whole:
            second, first, whole = first << 18 | second, np.zeros(n, np.int64), False
        new_group = np.diff(first, prepend=-1) != 0
        new = new_group | (np.diff(second, prepend=-1) != 0)
        begin = np.maximum.accumulate(np.where(new, k, 0))
        # Ranks begin at 1; 0 stands for the end of the text.
        group = np.maximum(first, 1)
        rank[at] = group + begin - np.maximum.accumulate(np.where(new_group, k, 0))
        at = at[~(new & np.append(new[1:], True))]
        first, second = rank[at], rank[np.minimum(at + step, n)]
        step *= 2
    return rank[:n] - 1


def _common(symbols: np.ndarray, a: np.ndarray, b: np.ndarray, least: int) -> np.ndarray:
    """Length of the match between the text at a and at b, up to the string's end; 0 where it is below ``least``."""
    n = len(symbols)
    length = np.zeros(len(a), np.int64)
    open_ = np.flatnonzero(np.maximum(a, b) + least <= n)
    for probe in (least - 1, least // 2, 0, least // 4):
        open_ = open_[symbols[a[open_] + probe] == symbols[b[open_] + probe]]
    width = 32
    padded = np.concatenate([symbols, np.zeros(width, symbols.dtype)])
    while len(open_):
        places = np.arange(width) + length[open_][:, None]
        left, right = (padded[np.minimum(x[open_][:, None] + places, n)] for x in (a, b))
        same = (left == right) & (left != 0)
        whole = same.all(axis=1)
        length[open_] += np.where(whole, width, same.argmin(axis=1))
        open_ = open_[whole]
    return np.where(length >= least, length, 0)


def repeated_windows(strings: list[bytes], width: int) -> list[np.ndarray]:
    """For each string, which of its windows of ``width`` bytes also begin anywhere else in ``strings``."""
    sizes = np.array([len(s) for s in strings])
    # Bytes from 1 on; a 0 ends each string.
    symbols = np.zeros(sizes.sum() + len(strings), np.int16)
    starts = np.cumsum(sizes + 1) - sizes - 1
    inside = np.ones(len(symbols), bool)
    inside[starts + sizes] = False
    symbols[inside] = np.frombuffer(b"".join(strings), np.uint8).astype(np.int16) + 1
    order = np.empty(len(symbols), np.int64)
    order[suffix_ranks(symbols)] = np.arange(len(symbols))
    transform = symbols[order - 1]
    run_ends = np.flatnonzero((transform[1:] != transform[:-1]) | (transform[1:] == 0))
    a, b = order[run_ends], order[run_ends + 1]
    sampled = _common(symbols, a, b, width)
    reach = np.zeros(len(symbols), np.int64)
    np.maximum.at(reach, a, a + sampled)
    np.maximum.at(reach, b, b + sampled)
    statistics = np.maximum.accumulate(reach) - np.arange(len(symbols))
    return [statistics[s : s + max(0, n - width + 1)] >= width for s, n in zip(starts, sizes, strict=True)]
