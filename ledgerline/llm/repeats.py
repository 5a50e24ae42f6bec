"""Removal of long passages that occur more than once, in one document or in several.

Every window of a set number of bytes that begins anywhere else too is removed. Equal windows have the same
anchor, the smallest hash among their 16-byte strings, so only windows with one anchor need be compared.
Neighbouring windows mostly share their anchor and form a run; the text under a run is one string.

1. Strings are counted by their digests. Those found twice are repeats throughout.
2. Where different strings share an anchor, they may still have windows in common: at the ends of shared
   passages and around edits. They are brought together by anchor and matched with a run-length
   compressed index of their text.
3. An anchor with very many different strings, as in a common phrase, would need an index of unbounded size.
   Equal windows also agree in half a window's text before or after the anchor, and few strings do. So these
   are brought together by that. What is common even then is counted window by window, which spreads over all tasks.

Windows of two lengths can be looked for at once. Equal long windows begin with equal short ones, so it is enough
that the anchors are those of the short windows and that each string reaches as far as its last long window.

The result is exact and does not depend on which way a string takes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from ledgerline.llm.arrow import utf8, with_columns
from ledgerline.llm.bwt_index import repeated_windows
from ledgerline.llm.storage import saved

WINDOW = 400
# A passage has at least so many bytes, and more than so many words.
PASSAGE_BYTES = 250
PASSAGE_WORDS = 50
ANCHOR_BYTES = 16
# Different strings of one anchor that are indexed together at most.
MOST_STRINGS = 1_000
# Bytes of strings after which an index is built.
BLOCK_BYTES = 250_000


def _anchor_hashes(text: bytes) -> np.ndarray:
    """A hash of the 16 bytes at each position, built from those of 1, 2, 4 and 8 bytes."""
    h, step = np.frombuffer(text, np.uint8).astype(np.uint64), 1
    while step < ANCHOR_BYTES:
        right = h[step:]
        h = h[:-step] * np.uint64(0xD6E8FEB86659FD93 + 2 * step) + (right ^ (right >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
        step *= 2
    return h ^ (h >> np.uint64(32))


def _window_minima(h: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size * 2 <= width:
        h, size = np.minimum(h[:-size], h[size:]), size * 2
    rest = width - size
    return np.minimum(h[:-rest], h[rest:]) if rest else h


def runs_of(text: bytes | None, window: int = WINDOW, longest: int = 0) -> list[dict]:
    """The runs of a text's windows: anchor, digest of the string, first window, windows, and ``looped``.

    The string reaches to the end of the last window, or of one of ``longest`` bytes that begins there.
    ``looped`` says that the anchor occurs twice under the run, without which no window repeats within it.
    """
    if text is None or len(text) < window:
        return []
    hashes = _anchor_hashes(text)
    longest = max(window, longest)
    width = window - ANCHOR_BYTES + 1
    anchors = _window_minima(hashes, width)
    first = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
    runs = []
    for start, end, anchor in zip(first.tolist(), [*first[1:].tolist(), len(anchors)], anchors[first], strict=True):
        runs.append(
            {
                "anchor": int(anchor) - 2**63,
                "digest": xxh3_64_intdigest(text[start : end + longest - 1]) - 2**63,
                "start": start,
                "windows": end - start,
                "looped": bool(np.count_nonzero(hashes[start : end + width - 1] == anchor) > 1),
            }
        )
    return runs


def _stretches(flags: np.ndarray) -> list[tuple[int, int]]:
    """Begin and end of each stretch of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True))


def _match(rows: list[dict], widths: tuple[int, ...]) -> Iterator[dict]:
    for width in widths:
        if not rows:
            return
        # Each place of a text begins a window in one string only.
        strings = [row["string"][: row["windows"] + width - 1] for row in rows]
        found = list(zip(rows, repeated_windows(strings, width), strict=True))
        for row, flags in found:
            for begin, end in _stretches(flags):
                yield {"text_no": row["text_no"], "first": row["start"] + begin, "last": row["start"] + end, "width": width}
        rows = [row for row, flags in found if flags.any()]


def _with_company(rows: list[dict], window: int) -> list[dict]:
    """The strings that share half a window's text before or after their anchor with another one, or have it twice.

    Only these can have equal windows, and finding them takes much less than an index.
    """
    half = (window - ANCHOR_BYTES) // 2
    text = b"".join(row["string"] for row in rows)
    sizes = np.array([len(row["string"]) for row in rows])
    ends = np.cumsum(sizes)
    wanted = np.repeat(np.array([row["anchor"] for row in rows], np.int64).view(np.uint64) ^ np.uint64(1 << 63), sizes)
    places = np.flatnonzero(_anchor_hashes(text) == wanted[: len(text) - ANCHOR_BYTES + 1])
    sides = []
    for place, owner in zip(places.tolist(), np.searchsorted(ends, places, "right").tolist(), strict=True):
        end = int(ends[owner])
        if place + ANCHOR_BYTES + half <= end:
            sides.append((owner, b">" + text[place : place + ANCHOR_BYTES + half]))
        if place - half >= end - len(rows[owner]["string"]):
            sides.append((owner, b"<" + text[place - half : place + ANCHOR_BYTES]))
    times = Counter(side for _, side in sides)
    return [rows[owner] for owner in sorted({owner for owner, side in sides if times[side] > 1})]


def indexed(strings: DataFrame, widths: tuple[int, ...], by_context: bool = False) -> DataFrame:
    """``text_no``, ``first``, ``last`` and ``width`` of the repeated windows in ``strings``, which are compared within an anchor.

    ``by_context`` says that ``anchor`` is one of the contexts from ``with_contexts``.
    """

    def match(rows: list[dict]) -> list[dict]:
        return list(_match(rows if by_context else _with_company(rows, widths[0]), widths))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("text_no", pa.int64()), ("first", pa.int32()), ("last", pa.int32()), ("width", pa.int32())])
        rows = (row for batch in batches for at in range(0, batch.num_rows, 256) for row in batch.slice(at, 256).to_pylist())
        # A text that is in the table twice brings its strings twice, and a string can have several anchors here.
        # It would match itself, so a block has it once.
        block, size = {}, 0
        for _, same_anchor in groupby(rows, key=lambda row: row["anchor"]):
            for row in same_anchor:
                if row["digest"] not in block:
                    block[row["digest"]] = row
                    size += len(row["string"]) + 1
            if size > BLOCK_BYTES:
                yield pa.RecordBatch.from_pylist(match(list(block.values())), schema)
                block, size = {}, 0
        if block:
            yield pa.RecordBatch.from_pylist(match(list(block.values())), schema)

    together = strings.repartition("anchor").sortWithinPartitions("anchor")
    return together.mapInArrow(run, "text_no bigint, first int, last int, width int")


def with_contexts(strings: DataFrame, window: int = WINDOW) -> DataFrame:
    """``strings`` plus ``contexts``, hashes of the anchor with half a window's text after it or before it, and ``looped``."""
    half = (window - ANCHOR_BYTES) // 2

    def compute(batch: pa.RecordBatch):
        for string, anchor in zip(batch.column("string").to_pylist(), batch.column("anchor").to_pylist(), strict=True):
            places = np.flatnonzero(_anchor_hashes(string) == np.uint64(anchor + 2**63)).tolist()
            sides = {b">" + string[p : p + ANCHOR_BYTES + half] for p in places if p + ANCHOR_BYTES + half <= len(string)}
            sides |= {b"<" + string[p - half : p + ANCHOR_BYTES] for p in places if p >= half}
            yield [xxh3_64_intdigest(side) - 2**63 for side in sides], len(places) > 1

    return with_columns(strings, "contexts array<bigint>, looped boolean", compute)


def counted(strings: DataFrame, width: int) -> DataFrame:
    """The same as ``indexed`` for one width, by counting each window."""

    def compute(batch: pa.RecordBatch):
        for string, windows in zip(batch.column("string").to_pylist(), batch.column("windows").to_pylist(), strict=True):
            yield ([xxh3_128_digest(string[i : i + width]) for i in range(min(windows, len(string) - width + 1))],)

    drop = ("string", "anchor", "digest", "windows")
    digests = with_columns(strings.dropDuplicates(["anchor", "digest"]), "digests array<binary>", compute, drop=drop)
    windows = saved(digests.select("text_no", "start", F.posexplode("digests").alias("at", "window")), "windows")
    repeated = windows.groupBy("window").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("window")
    first = (F.col("start") + F.col("at")).alias("first")
    return windows.join(repeated, "window").select("text_no", first, (F.col("start") + F.col("at") + 1).alias("last"), F.lit(width).alias("width"))


def _with_id(docs: DataFrame) -> DataFrame:
    return docs.withColumn("text_id", F.unhex(F.md5("text")))


def repeated_spans(docs: DataFrame, widths: tuple[int, ...] = (WINDOW,)) -> DataFrame:
    """``text_id`` and ``spans``: for each different text, the windows (first, last) that occur elsewhere too.

    ``widths`` are ascending. The windows of a span repeat with ``width`` bytes, as far as the text has so many,
    and so with fewer too.
    """
    window, longest = widths[0], widths[-1]

    def compute(batch: pa.RecordBatch):
        return ((runs_of(text, window, longest),) for text in utf8(batch.column("text")))

    run = "anchor: bigint, digest: bigint, start: int, windows: int, looped: boolean"
    long = _with_id(docs.select("doc_id", "text").filter(F.octet_length("text") >= window))
    texts = saved(
        with_columns(long, f"runs array<struct<{run}>>", compute, drop=("text",))
        .groupBy("text_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("doc_id"), F.first("runs").alias("runs"))
        # Takes less room than the id in the many rows that point to a text.
        .withColumn("text_no", F.monotonically_increasing_id()),
        "texts",
    )
    runs = texts.select("text_no", "copies", F.inline("runs"))
    strings = saved(
        runs.groupBy("anchor", "digest").agg(
            F.sum("copies").alias("times"), F.max("looped").alias("looped"), F.min(F.struct("text_no", "start", "windows")).alias("at")
        ),
        "strings",
    )
    rivals = strings.groupBy("anchor").agg(F.count(F.lit(1)).alias("strings"), F.max("looped").alias("any_looped"))
    open_ = strings.join(rivals.filter("strings > 1 or any_looped"), "anchor")
    wanted = open_.select("anchor", "digest", "strings", "at.*").groupBy("text_no")
    pieces = wanted.agg(F.collect_list(F.struct("anchor", "digest", "strings", "start", "windows")).alias("pieces"))
    pieces = texts.select("text_no", "text_id", F.coalesce("doc_id", F.lit(0)).alias("doc_id")).join(pieces, "text_no")

    def cut(batch: pa.RecordBatch):
        for text, own in zip(utf8(batch.column("text")), batch.column("pieces").to_pylist(), strict=True):
            yield ([{**p, "string": text[p["start"] : p["start"] + p["windows"] + longest - 1]} for p in own],)

    piece = "anchor: bigint, digest: bigint, strings: bigint, start: int, windows: int, string: binary"
    sources = long.withColumn("doc_id", F.coalesce("doc_id", F.lit(0))).join(pieces, ["text_id", "doc_id"])
    compared = with_columns(sources, f"cut array<struct<{piece}>>", cut, drop=("text", "pieces", "doc_id")).select("text_no", F.inline("cut"))
    compared = saved(compared, "compared", compression="zstd")
    few = F.col("strings") <= MOST_STRINGS
    phrases = saved(with_contexts(compared.filter(~few).drop("strings"), window), "phrases")
    contexts = phrases.select("text_no", "start", "looped", F.explode("contexts").alias("context"))
    shared = contexts.groupBy("context").agg(F.count(F.lit(1)).alias("strings"), F.max("looped").alias("any_looped")).filter("strings > 1 or any_looped")
    wanted = saved(contexts.join(shared, "context").select("text_no", "start", F.col("context").alias("anchor"), "strings"), "contexts")
    close = phrases.select("text_no", "start", "windows", "digest", "string").join(wanted.filter(few), ["text_no", "start"])
    common = phrases.drop("contexts", "looped").join(wanted.filter(~few), ["text_no", "start"], "left_semi")
    throughout = runs.join(strings.filter("times > 1").select("anchor", "digest"), ["anchor", "digest"])
    spans = (
        throughout.select("text_no", F.col("start").alias("first"), (F.col("start") + F.col("windows")).alias("last"), F.lit(longest).alias("width"))
        .unionByName(indexed(compared.filter(few), widths))
        .unionByName(indexed(close, widths, by_context=True))
    )
    for width in widths:
        spans = spans.unionByName(counted(common, width))
    spans = spans.groupBy("text_no").agg(F.collect_list(F.struct("first", "last", "width")).alias("spans"))
    return texts.select("text_no", "text_id").join(spans, "text_no").drop("text_no")


def repeats_in(text: bytes, spans: list[dict] | None, window: int = WINDOW, least_words: int = 0) -> list[list[int]]:
    """Begin and end of each stretch of a text that its repeated windows cover and that touches more than ``least_words`` words."""
    stretches: list[list[int]] = []
    ends = len(text) - window + 1
    for first, last in sorted((span["first"], min(span["last"], ends)) for span in spans or () if span["width"] >= window):
        if first >= last:
            continue
        if stretches and first <= stretches[-1][1]:
            stretches[-1][1] = max(stretches[-1][1], last + window - 1)
        else:
            stretches.append([first, last + window - 1])
    if least_words:
        stretches = [[first, last] for first, last in stretches if len(text[first:last].split()) > least_words]
    return stretches


def without(text: bytes, stretches: list[list[int]]) -> tuple[int, int, int, bytes]:
    """Bytes of a text, removed bytes, removed stretches, and what is left."""
    edges = [0, *(edge for stretch in stretches for edge in stretch), len(text)]
    kept = b"".join(text[first:last] for first, last in zip(edges[::2], edges[1::2], strict=True))
    return len(text), len(text) - len(kept), len(stretches), kept


def deduplicated(docs: DataFrame, window: int = WINDOW, least_words: int = 0, passages: bool = False) -> DataFrame:
    """``docs`` without its long repeats: ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` replace ``text``.

    A repeat has at least ``window`` bytes and more than ``least_words`` words, words in part included.
    ``kept`` holds the bytes left of the text; where a stretch ended within a character, they aren't valid
    UTF-8. A null text counts as empty. Texts of less than ``window`` bytes stay whole, as do rows without repeats.

    With ``passages``, ``n_passages`` counts the passages of a text that occur elsewhere too, those of
    ``PASSAGE_BYTES`` and over ``PASSAGE_WORDS`` words. They may be shorter than what is removed.
    """

    def compute(batch: pa.RecordBatch):
        for text, spans in zip(utf8(batch.column("text")), batch.column("spans").to_pylist(), strict=True):
            text = text or b""
            counts = (len(repeats_in(text, spans, PASSAGE_BYTES, PASSAGE_WORDS)),) if passages else ()
            yield *without(text, repeats_in(text, spans, window, least_words)), *counts

    widths = tuple(sorted({window, PASSAGE_BYTES})) if passages else (window,)
    joined = _with_id(docs.drop("spans", "text_id")).join(repeated_spans(docs, widths), "text_id", "left")
    columns = "n_bytes bigint, n_removed bigint, n_spans bigint, kept binary" + (", n_passages bigint" if passages else "")
    return with_columns(joined, columns, compute, drop=("text", "text_id", "spans"))


def remaining_documents(docs: DataFrame, window: int = WINDOW, least_words: int = 0) -> DataFrame:
    """``docs`` with what is left in ``text``, and its length in ``n_chars`` if there is such a column.

    A character of which a part was removed goes too.
    """
    text = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    left = deduplicated(docs, window, least_words).withColumn("text", text)
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(docs.columns)
