"""Packing by powers of two.

A tokenized document is cut into pieces whose lengths are powers of two: as many of the longest as fit,
then the binary digits of the rest, from the largest down. Every piece is a sequence by itself, so no
sequence holds two documents and none needs padding. Pieces of one length share a ``bucket``, from which
batches of one shape are drawn.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.arrow import utf8, with_columns
from ledgerline.llm.vocabularies import path_of, word_vocabulary

LONGEST = 2048
END_OF_DOCUMENT = 1


def piece_lengths(tokens: int, longest: int = LONGEST) -> list[int]:
    """``tokens`` as a sum of powers of two up to ``longest``, the largest first."""
    lengths = [longest] * (tokens // longest)
    rest = tokens % longest
    return lengths + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def packed(docs: DataFrame, tokenizer: str | None = None, longest: int = LONGEST) -> DataFrame:
    """A row for each piece of each text of ``docs``, with the other columns of its document.

    ``start`` and ``length`` say where in its document's ids the piece lies, ``doc_tokens`` how many there
    are with the closing id, and ``ids`` holds the piece's ids as little-endian unsigned 32-bit numbers.
    ``sequence_id`` is unique, ``offset`` is the piece's place in its sequence, always 0, and ``bucket``
    the sequence's length. A null or empty text is a piece of the closing id alone. ``tokenizer`` is the
    path of the vocabulary file, which must lie at the same place on every machine; by default, it is
    ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    path = path_of("word_bpe_49k.json", tokenizer)
    closing = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def cut(ids: bytes):
        start, pieces = 0, []
        for length in piece_lengths(len(ids) // 4, longest):
            pieces.append((start, length, ids[4 * start : 4 * (start + length)]))
            start += length
        return start, [dict(zip(("start", "length", "ids"), piece, strict=True)) for piece in pieces]

    def compute(batch: pa.RecordBatch):
        return (cut(ids + closing) for ids in word_vocabulary(path).encode(utf8(batch.column("text"))))

    pieces = "doc_tokens bigint, _pieces array<struct<start: bigint, length: bigint, ids: binary>>"
    others = [c for c in docs.columns if c.lower() not in ("text", "doc_tokens", "start", "length", "ids", "sequence_id", "offset", "bucket")]
    return (
        with_columns(docs.select("text", *others), pieces, compute, drop=("text",))
        .select(*others, "doc_tokens", F.inline("_pieces"))
        .withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("bigint"), "bucket": F.col("length")})
    )
