"""Tokenized documents in binary files that a training job can map into memory.

A file holds the ids of its documents one after another, each in two bytes if the vocabulary allows, and
after them where each document begins and which ``doc_id`` it has, as compressed ascending numbers
(``elias_fano``). So a document is found in a few steps, and the tables take two or three bytes a document.
Documents are in ascending order of ``doc_id`` within and across files.

Tasks write their files under names of their own. The list of files is a table that Spark writes, so the
files of an attempt that failed are in no list.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm import elias_fano
from ledgerline.llm.arrow import utf8
from ledgerline.llm.storage import saved
from ledgerline.llm.vocabularies import path_of, word_vocabulary

END_OF_DOCUMENT = 2
# Texts encoded at once, and ids read at once unless one document has more.
BATCH_ROWS = 256
BATCH_IDS = 1_000_000
# At a file's end: bytes an id, documents, documents without an id, lowest id, bytes of the two tables, mark.
TAIL = struct.Struct("<BQQqQQ8s")
MARK = b"LLTOKENS"


def _write(path: str, docs: Iterator[tuple[int | None, bytes]], width: int) -> tuple[int, int]:
    """Writes the ids of ``docs``, given with their ``doc_id`` in ascending order, nulls first."""
    filesystem, place = FileSystem.from_uri(path)
    starts, doc_ids, total = [], [], 0
    with filesystem.open_output_stream(place) as out:
        for doc_id, ids in docs:
            starts.append(total)
            doc_ids.append(doc_id)
            total += len(ids) // 4
            out.write(ids if width == 4 else np.frombuffer(ids, "<u4").astype("<u2").tobytes())
        nameless = sum(doc_id is None for doc_id in doc_ids)
        known = np.array(doc_ids[nameless:], np.int64)
        lowest = int(known[0]) if len(known) else 0
        tables = [elias_fano.encoded(x) for x in (np.array([*starts, total], np.uint64), known.view(np.uint64) - np.uint64(lowest % 2**64))]
        out.write(b"".join([*tables, TAIL.pack(width, len(starts), nameless, lowest, *map(len, tables), MARK)]))
    return len(starts), total


def written(docs: DataFrame, folder: str, tokenizer: str | None = None, end: int = END_OF_DOCUMENT) -> DataFrame:
    """Writes the ids of every document's text, closed by ``end``, to files in ``folder``, and lists these.

    The list has ``part``, a file's place among the files, ``path``, ``n_docs`` and ``n_tokens``. ``folder`` is
    an existing one that all machines reach under this path or address. A null text has the closing id alone.
    Documents without an id come first, and those with one id are in a fixed order. An empty table gives no file.
    ``tokenizer`` is the path of the vocabulary, ``word_bpe_49k.json`` in ``TOKENIZER_DIR`` by default.
    """
    path = path_of("word_bpe_49k.json", tokenizer)
    closing = np.array([end], "<u4").tobytes()

    def tokenized(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, bytes]]:
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(at, BATCH_ROWS)
                ids = word_vocabulary(path).encode(utf8(part.column("text")))
                yield from zip(part.column("doc_id").to_pylist(), (own + closing for own in ids), strict=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((batch for batch in batches if batch.num_rows), None)
        if first is None:
            return
        part = TaskContext.get().partitionId()
        name = f"{folder.rstrip('/')}/part-{part:06d}-{uuid.uuid4().hex}.tokens"
        width = 2 if max(word_vocabulary(path).size - 1, end) < 2**16 else 4

        def all_batches() -> Iterator[pa.RecordBatch]:
            yield first
            yield from batches

        n_docs, n_tokens = _write(name, tokenized(all_batches()), width)
        yield pa.RecordBatch.from_pydict({"part": [part], "path": [name], "n_docs": [n_docs], "n_tokens": [n_tokens]})

    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
    return saved(ordered.mapInArrow(run, "part bigint, path string, n_docs bigint, n_tokens bigint"), "token-files")


class TokenFile:
    """One file, read without holding its ids in memory."""

    def __init__(self, path: str):
        filesystem, place = FileSystem.from_uri(path)
        self.file = filesystem.open_input_file(place)
        size = self.file.size()
        self.width, self.n_docs, self.nameless, self.lowest, *lengths, mark = TAIL.unpack(self.file.read_at(TAIL.size, size - TAIL.size))
        if mark != MARK:
            raise ValueError(f"{path} is no token file")
        tables = size - TAIL.size - sum(lengths)
        self.starts = elias_fano.Numbers(self.file.read_at(lengths[0], tables))
        self.known = elias_fano.Numbers(self.file.read_at(lengths[1], tables + lengths[0]))

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids from place ``start`` of the file up to ``end``."""
        raw = self.file.read_at((end - start) * self.width, start * self.width)
        return np.frombuffer(raw, f"<u{self.width}").astype("<u4")

    def document(self, place: int) -> np.ndarray:
        """The ids of the document at a place, from 0 on."""
        return self.ids(self.starts[place], self.starts[place + 1])

    def doc_ids(self, first: int, last: int) -> list[int | None]:
        """The ``doc_id`` of the documents from place ``first`` up to ``last``."""
        known = self.known.part(max(0, first - self.nameless), max(0, last - self.nameless))
        ids = (known + np.uint64(self.lowest % 2**64)).view(np.int64).tolist()
        return [None] * (last - first - len(ids)) + ids

    def documents(self) -> Iterator[tuple[int | None, int, bytes]]:
        """``doc_id``, first place in the file, and ids as little-endian 32-bit numbers, of each document."""
        for first in range(0, self.n_docs, BATCH_ROWS):
            last = min(first + BATCH_ROWS, self.n_docs)
            starts = self.starts.part(first, last + 1).astype(np.int64)
            doc_ids = self.doc_ids(first, last)
            at = 0
            while at < last - first:
                # As many whole documents as the limit allows, but at least one.
                to = max(at + 1, int(np.searchsorted(starts, starts[at] + BATCH_IDS, side="right")) - 1)
                ids = self.ids(int(starts[at]), int(starts[to]))
                for i in range(at, to):
                    yield doc_ids[i], int(starts[i]), ids[starts[i] - starts[at] : starts[i + 1] - starts[at]].tobytes()
                at = to


def documents(files: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids`` of every document in the files that ``written`` has listed.

    ``start`` counts the ids of all documents before, over all files. ``ids`` are little-endian unsigned 32-bit
    numbers, the closing one included.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])
        for row in (row for batch in batches for row in batch.to_pylist()):
            held, size = [], 0
            for doc_id, start, ids in TokenFile(row["path"]).documents():
                held.append({"doc_id": doc_id, "start": row["_before"] + start, "n_tokens": len(ids) // 4, "ids": ids})
                size += len(ids)
                if size > 4 * BATCH_IDS or len(held) >= BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(held, schema)
                    held, size = [], 0
            if held:
                yield pa.RecordBatch.from_pylist(held, schema)

    # One row for each file: few enough for one task to add up.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("part", "path", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("_before"))
    spread = placed.repartitionByRange(max(1, files.count()), "part")
    return spread.mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
