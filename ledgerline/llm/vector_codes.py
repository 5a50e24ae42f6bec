"""Vectors compressed to one byte for each part, by codebooks that are fitted to all of them.

A vector is cut into parts, and each part is replaced by the number of its codebook's nearest entry. The
nearest one is exact, but few distances are computed: for each dimension the entries are sorted by their
coordinate, and a bit mask for each place in that order has the entries before it. A first entry gives a
radius. In every dimension, the entries within the radius are the difference of two masks. Only entries in
the intersection over all dimensions can be nearer.

All coordinates are integers, so sums don't depend on the order in which tasks add them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.arrow import with_columns

PARTS = 16
# As many as the bits of a mask.
ENTRIES = 64
ROUNDS = 2
SCALE = 256
# Scaled coordinates beyond this are set to it: squared distances then fit into 64 bits for up to 2,000 dimensions.
LARGEST = 2**25


class Codebook:
    """The entries of one part's codebook, as rows of integers."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, axis=0)
        before = np.bitwise_or.accumulate(np.uint64(1) << order.astype(np.uint64), axis=0)
        self.before = np.concatenate([np.zeros((1, entries.shape[1]), np.uint64), before])
        self.order = order

    def _distances(self, points: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        return ((points - self.entries[chosen]) ** 2).sum(axis=1)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each point, the first of equally near ones, and its squared distance."""
        n, dimensions = points.shape
        best, distance = np.zeros(n, np.int64), np.full(n, np.iinfo(np.int64).max)
        # A first radius: the nearest of the entries that are next to the point in some dimension.
        for d in range(dimensions):
            place = np.minimum(np.searchsorted(self.sorted[:, d], points[:, d]), len(self.entries) - 1)
            entry = self.order[place, d]
            found = self._distances(points, entry)
            nearer = found < distance
            best[nearer], distance[nearer] = entry[nearer], found[nearer]
        # Rounded up, as a root may come out a little too small.
        radius = np.sqrt(distance.astype(np.float64)).astype(np.int64) + 1
        masks = np.full(n, np.uint64(2**64 - 1))
        for d in range(dimensions):
            low = np.searchsorted(self.sorted[:, d], points[:, d] - radius, side="left")
            high = np.searchsorted(self.sorted[:, d], points[:, d] + radius, side="right")
            masks &= self.before[high, d] ^ self.before[low, d]
        left = np.arange(n)
        while len(left):
            mask = masks[left]
            lowest = mask & (~mask + np.uint64(1))
            entry = np.bitwise_count(lowest - np.uint64(1)).astype(np.int64)
            found = self._distances(points[left], entry)
            nearer = (found < distance[left]) | ((found == distance[left]) & (entry < best[left]))
            best[left[nearer]], distance[left[nearer]] = entry[nearer], found[nearer]
            masks[left] = mask ^ lowest
            left = left[masks[left] != 0]
        return best, distance


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """The rows whose vector is there and has only finite components."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.filter(F.col(column).isNotNull() & finite)


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """Scaled integer coordinates; rows of another width are an error."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if (column.value_lengths().to_numpy(zero_copy_only=False) != width).any():
        raise ValueError(f"all vectors must have {width} components")
    return np.clip(np.floor(flat * SCALE), -LARGEST, LARGEST).astype(np.int64).reshape(-1, width)


def _assigned(points: np.ndarray, codebooks: list[Codebook]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Each part of the points, with the entries and distances of its codebook."""
    for part, codebook in zip(np.split(points, len(codebooks), axis=1), codebooks, strict=True):
        yield part, *codebook.nearest(part)


def _totals(vectors: DataFrame, column: str, codebooks: np.ndarray) -> DataFrame:
    """``part``, ``entry``, ``place``, ``total`` and ``n``: the sums of the coordinates that fall to each entry.

    Every task adds up its own rows first, so the table has as many rows for each task as the codebooks have numbers.
    """
    parts, entries, size = codebooks.shape
    books = [Codebook(book) for book in codebooks]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros(codebooks.shape, np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            for i, (part, entry, _) in enumerate(_assigned(_matrix(batch.column(column), parts * size), books)):
                np.add.at(totals[i], entry, part)
                counts[i] += np.bincount(entry, minlength=entries)
        at = np.indices(codebooks.shape).reshape(3, -1)
        numbers = [*at, totals.ravel(), np.repeat(counts.ravel(), size)]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in numbers], names=["part", "entry", "place", "total", "n"])

    return vectors.select(column).mapInArrow(run, "part bigint, entry bigint, place bigint, total bigint, n bigint")


def fitted(vectors: DataFrame, key: str = "vec_id", column: str = "embedding", parts: int = PARTS, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks for the ``usable`` rows of ``vectors``: integers by part, entry and place in the part.

    They begin as the parts of the rows with the lowest keys, at most ``ENTRIES``. In each round every row counts.
    An entry becomes the mean of the parts nearest to it, rounded down; one that is nearest to none stays. Without
    rows there is an empty codebook. ``parts`` must divide the number of components, which all rows share.
    """
    first = vectors.select(key, column).orderBy(F.col(key).asc_nulls_last(), column).limit(ENTRIES).toArrow().column(column).combine_chunks()
    if not len(first):
        return np.empty((parts, 0, 0), np.int64)
    width = len(first[0])
    codebooks = np.stack(np.split(_matrix(first, width), parts, axis=1))
    for _ in range(rounds):
        sums = _totals(vectors, column, codebooks).groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
        used = sums.filter("n > 0").toArrow()
        part, entry, place, total, n = (used.column(c).to_numpy() for c in ("part", "entry", "place", "total", "n"))
        codebooks = codebooks.copy()
        codebooks[part, entry, place] = total // n
    return codebooks


def coded(vectors: DataFrame, codebooks: np.ndarray, column: str = "embedding") -> DataFrame:
    """``vectors`` with ``code``, a byte for each part, and ``error``, its squared distance to the entries, in place of the vector."""
    parts, _, size = codebooks.shape
    books = [Codebook(book) for book in codebooks] if size else []

    def compute(batch: pa.RecordBatch):
        found = list(_assigned(_matrix(batch.column(column), parts * size), books))
        codes = np.stack([entry for _, entry, _ in found], axis=1).astype(np.uint8)
        errors = reduce(np.add, (distance for _, _, distance in found))
        return zip(map(bytes, codes), errors.tolist(), strict=True)

    return with_columns(vectors, "code binary, error bigint", compute, drop=(column,))
