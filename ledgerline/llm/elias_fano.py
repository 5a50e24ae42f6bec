"""Ascending numbers in close to the least space, any of them at hand without decoding the rest.

Each number is split. Its low bits are stored as they are. The high parts form a row of bits: number i with
the high part h sets bit h + i, so where the i-th one stands gives h back. To find it, the places of some of
the ones are stored too. A number takes about two bits more than the logarithm of the mean gap.
"""

from __future__ import annotations

import struct

import numpy as np

# Of so many ones, the place of the first is stored.
SAMPLED = 256
_HEAD = struct.Struct("<QBQ")


def encoded(numbers: np.ndarray) -> bytes:
    """``numbers``, ascending with repeats allowed and of type ``uint64``, in compressed form."""
    n = len(numbers)
    if not n:
        return _HEAD.pack(0, 0, 0)
    low = max(0, (int(numbers[-1]) // n).bit_length() - 1)
    ones = (numbers >> np.uint64(low)).astype(np.int64) + np.arange(n)
    row = np.zeros(int(ones[-1]) + 1, np.uint8)
    row[ones] = 1
    upper = np.packbits(row, bitorder="little").tobytes()
    # Eight numbers at a time fill whole bytes, so the low bits can be packed in parts.
    lower = [
        np.packbits((numbers[at : at + 65_536, None] >> np.arange(low, dtype=np.uint64)).astype(np.uint8) & 1, bitorder="little").tobytes()
        for at in range(0, n if low else 0, 65_536)
    ]
    return b"".join([_HEAD.pack(n, low, len(upper)), ones[::SAMPLED].astype("<u4").tobytes(), upper, *lower])


class Numbers:
    """The numbers behind a compressed form."""

    def __init__(self, data: bytes):
        self.n, self.low, length = _HEAD.unpack_from(data)
        samples = -(-self.n // SAMPLED)
        self.samples = np.frombuffer(data, "<u4", samples, _HEAD.size)
        start = _HEAD.size + 4 * samples
        self.upper = np.frombuffer(data, np.uint8, length, start)
        self.lower = np.frombuffer(data, np.uint8, -(-self.n * self.low // 8), start + length)

    def __len__(self) -> int:
        return self.n

    def __getitem__(self, i: int) -> int:
        return int(self.part(i, i + 1)[0])

    def part(self, start: int, end: int) -> np.ndarray:
        """The numbers from place ``start`` up to ``end``."""
        if start >= end:
            return np.empty(0, np.uint64)
        first = int(self.samples[start // SAMPLED])
        after = -(-end // SAMPLED)
        last = int(self.samples[after]) if after < len(self.samples) else 8 * len(self.upper)
        row = np.unpackbits(self.upper[first // 8 : -(-last // 8)], bitorder="little")
        row[: first % 8] = 0
        ones = np.flatnonzero(row)[start % SAMPLED :][: end - start] + first // 8 * 8
        high = (ones - np.arange(start, end)).astype(np.uint64) << np.uint64(self.low)
        if not self.low:
            return high
        begin, stop = start * self.low, end * self.low
        bits = np.unpackbits(self.lower[begin // 8 : -(-stop // 8)], bitorder="little")[begin % 8 :][: stop - begin]
        weights = np.uint64(1) << np.arange(self.low, dtype=np.uint64)
        return high | (bits.reshape(-1, self.low).astype(np.uint64) * weights).sum(axis=1, dtype=np.uint64)
