"""Which tokens of two vocabularies, A and B, go together in the same texts.

The tokens of both are intervals of a text's bytes. Sorted by their start, they fall into groups where one
begins at or after the furthest end so far: there, both vocabularies cut. Within a group, tokens that overlap
are linked. How many documents link two ids tells how well they translate into each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.arrow import utf8, with_columns
from ledgerline.llm.storage import saved
from ledgerline.llm.vocabularies import byte_vocabulary, path_of, piece_vocabulary

# Texts are aligned together until they have so many bytes.
BLOCK_BYTES = 500_000
# Pairs sent to every executor at most (about 50 bytes each): those in the largest shares of the documents.
MOST_SENT = 200_000
NOTHING = (0, 0, 0, "", [], [])


class Aligner:
    """Aligns texts under the byte-level vocabulary file ``path_a`` and the ``sentencepiece`` model ``path_b``."""

    def __init__(self, path_a: str, path_b: str):
        self.a, self.b = byte_vocabulary(path_a), piece_vocabulary(path_b)
        self.length_a, self.length_b = (np.array([len(t) for t in v.tokens]) for v in (self.a, self.b))
        # How an id is written within a group, and as the last one of its side there.
        self.names = [f"{i}{end}" for i in range(len(self.a.tokens)) for end in ",|"]
        self.names += [f"{i}{end}" for i in range(len(self.b.tokens)) for end in ",;"]

    def ids(self, text: bytes | None) -> tuple[np.ndarray, np.ndarray] | None:
        """A's and B's ids of the text after a space, or nothing where these don't spell it."""
        if not text:
            return None
        whole = b" " + text
        decoded = text.decode()
        ids = self.a.encode(" " + decoded), self.b.encode(decoded)
        spelled = (b"".join(map(v.tokens.__getitem__, i.tolist())) == whole for v, i in zip((self.a, self.b), ids, strict=True))
        return ids if all(spelled) else None

    def aligned(self, texts: list[bytes | None]) -> Iterator[tuple]:
        """For each text the columns that ``aligned`` adds."""
        waiting, size = [], 0
        for text in texts:
            waiting.append(self.ids(text))
            size += len(text or b"")
            if size > BLOCK_BYTES:
                yield from self._together(waiting)
                waiting, size = [], 0
        yield from self._together(waiting)

    def _together(self, waiting: list[tuple[np.ndarray, np.ndarray] | None]) -> Iterator[tuple]:
        some = [ids for ids in waiting if ids]
        results = self._align([ids[0] for ids in some], [ids[1] for ids in some]) if some else iter(())
        return (next(results) if ids else NOTHING for ids in waiting)

    def _align(self, own_a: list[np.ndarray], own_b: list[np.ndarray]) -> Iterator[tuple]:
        a, b = np.concatenate(own_a).astype(np.int64), np.concatenate(own_b).astype(np.int64)
        edge_a, edge_b = (np.cumsum([0, *map(len, own)]) for own in (own_a, own_b))
        length_a, length_b = self.length_a[a], self.length_b[b]
        # Both vocabularies spell each text in full, so its intervals never reach into the next text.
        end_a, end_b = np.cumsum(length_a), np.cumsum(length_b)
        start, end = np.concatenate([end_a - length_a, end_b - length_b]), np.concatenate([end_a, end_b])
        side = np.repeat([0, 1], [len(a), len(b)])
        order = np.lexsort((side, start))
        reach = np.maximum.accumulate(end[order])
        group = np.empty(len(order), np.int64)
        group[order] = np.cumsum(np.append(False, start[order][1:] >= reach[:-1]))
        group_a, group_b = group[: len(a)], group[len(a) :]

        spelled = self._spelled(a, b, group_a, group_b)
        text_edges = edge_a + edge_b

        # Each A token is linked with the B tokens from that at its first byte to that at its last.
        owner = np.repeat(np.arange(len(b)), length_b)
        first, last = owner[end_a - length_a], owner[end_a - 1]
        many = last - first + 1
        link_a = np.repeat(np.arange(len(a)), many)
        link_b = np.arange(len(link_a)) + np.repeat(first - np.cumsum(many) + many, many)
        possible = len(self.a.tokens) * len(self.b.tokens)
        text_of = np.repeat(np.arange(len(own_a)), np.diff(edge_a))
        pairs, times = np.unique(text_of[link_a] * possible + a[link_a] * len(self.b.tokens) + b[link_b], return_counts=True)
        pair_edges = np.searchsorted(pairs, np.arange(len(own_a) + 1) * possible)
        for i in range(len(own_a)):
            mine = slice(pair_edges[i], pair_edges[i + 1])
            groups = int(group_a[edge_a[i + 1] - 1] - group_a[edge_a[i]]) + 1
            text = "".join(spelled[text_edges[i] : text_edges[i + 1]])[:-1]
            yield len(own_a[i]), len(own_b[i]), groups, text, pairs[mine] - i * possible, times[mine].astype(np.int32)

    def _spelled(self, a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray) -> list[str]:
        """The ids with the marks between them, group by group, A's before B's."""
        groups = int(group_a[-1]) + 1
        before_b = np.cumsum(np.bincount(group_b, minlength=groups)) - np.bincount(group_b, minlength=groups)
        upto_a = np.cumsum(np.bincount(group_a, minlength=groups))
        name = np.empty(len(a) + len(b), np.int64)
        name[np.arange(len(a)) + before_b[group_a]] = 2 * a + np.append(np.diff(group_a) > 0, True)
        name[np.arange(len(b)) + upto_a[group_b]] = 2 * (len(self.a.tokens) + b) + np.append(np.diff(group_b) > 0, True)
        return list(map(self.names.__getitem__, name.tolist()))


@cache
def aligner(path_a: str, path_b: str) -> Aligner:
    return Aligner(path_a, path_b)


def aligned(docs: DataFrame, a: str | None = None, b: str | None = None) -> DataFrame:
    """``docs`` with ``n_a``, ``n_b``, ``n_groups``, ``groups``, ``pairs`` and ``times`` in place of ``text``.

    ``n_a`` and ``n_b`` count the tokens. ``groups`` has the ids of each group, as in ``a1,a2|b1;a3|b2,b3``.
    ``pairs`` holds each pair of linked ids once, as A's id times the size of B plus B's id, and ``times`` how often
    the text has it. Both vocabularies read a text after a space. One that is null or empty, or that the tokens of
    a vocabulary don't spell, has none. ``a`` and ``b`` are paths of vocabulary files, by default of
    ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names.
    """
    paths = path_of("byte_bpe_50k.json", a), path_of("piece_bpe_32k.model", b)

    def compute(batch: pa.RecordBatch):
        return aligner(*paths).aligned(utf8(batch.column("text")))

    columns = "n_a bigint, n_b bigint, n_groups bigint, groups string, pairs array<bigint>, times array<int>"
    return with_columns(docs, columns, compute, drop=("text",))


def pair_counts(texts: DataFrame, b: str | None = None) -> DataFrame:
    """``pair``, ``a_id``, ``b_id``, ``n_docs``, and ``best``: no other pair of this A id is in more documents.

    ``texts`` has the column ``pairs`` of ``aligned``. There is a row for each pair found.
    """
    size = len(piece_vocabulary(path_of("piece_bpe_32k.model", b)).tokens)
    found = texts.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n_docs"))
    a_id = F.floor(F.col("pair") / size).cast("int")
    counts = saved(found.select("pair", a_id.alias("a_id"), F.pmod("pair", F.lit(size)).cast("int").alias("b_id"), "n_docs"), "pairs")
    # One row for each id of A: a table no longer than the vocabulary.
    most = F.broadcast(counts.groupBy("a_id").agg(F.max("n_docs").alias("_most")))
    return saved(counts.join(most, "a_id").select("pair", "a_id", "b_id", "n_docs", (F.col("n_docs") == F.col("_most")).alias("best")), "pairs")


def rated(texts: DataFrame, counts: DataFrame, key: str, most_sent: int = MOST_SENT) -> DataFrame:
    """``key``, ``n_links``, ``n_best`` and ``count_sum`` of every text that has links.

    ``n_best`` counts links of pairs that are ``best``, and ``count_sum`` adds up ``n_docs`` over the links. Pairs
    found in more than one in ``most_sent`` of all rows are sent to every executor; there can't be more than
    ``most_sent``. No other pair has enough rows to burden the task that joins them.
    """
    wanted = counts.select("pair", "n_docs", "best")
    total = counts.agg(F.sum("n_docs")).first()[0] or 0
    common = F.broadcast(wanted.filter(F.col("n_docs") * most_sent > total))
    links = texts.select(key, F.inline(F.arrays_zip(F.col("pairs").alias("pair"), "times")))

    def summed(rows: DataFrame) -> DataFrame:
        n = F.col("times").cast("bigint")
        best = F.sum(F.when(F.col("best"), n).otherwise(0))
        return rows.groupBy(key).agg(F.sum(n).alias("n_links"), best.alias("n_best"), F.sum(n * F.col("n_docs")).alias("count_sum"))

    rare = links.join(common.select("pair"), "pair", "left_anti").join(wanted.filter(F.col("n_docs") * most_sent <= total), "pair")
    both = summed(links.join(common, "pair")).unionByName(summed(rare))
    return both.groupBy(key).agg(*(F.sum(c).alias(c) for c in ("n_links", "n_best", "count_sum")))
