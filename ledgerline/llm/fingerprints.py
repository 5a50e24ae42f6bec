"""Document fingerprints: the low-order bits of a one-permutation MinHash signature.

Two bins that hold different hashes still agree in their lowest bits now and then. The likeness of two
fingerprints corrects for that, so it estimates the share of common five-word shingles without bias.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.arrow import utf8, with_columns
from ledgerline.llm.minhash import signature
from ledgerline.llm.shingles import shingle_set

BINS = 512
BITS = 4
# Rows in a block when neighbours are looked up: small enough for one task to sort with their texts.
BLOCK_ROWS = 5_000


# The texts of one row are often the next row's: each is then hashed once.
@lru_cache(maxsize=4)
def fingerprint(text: bytes) -> str:
    """``BINS`` hexadecimal digits, each with the lowest ``BITS`` bits of a bin; empty for a text without words."""
    hashes = shingle_set(text)
    if not len(hashes):
        return ""
    low = (signature(hashes, BINS) & np.uint64(2**BITS - 1)).astype(np.uint8)
    return (low[::2] << BITS | low[1::2]).tobytes().hex()


def likeness(one: str, other: str) -> float:
    """Estimated similarity of two texts by their fingerprints, 0 to 1. Equal fingerprints give 1."""
    if one == other:
        return 1.0
    if not one or not other:
        return 0.0
    a, b = (np.frombuffer(x.encode(), np.uint8) for x in (one, other))
    by_chance = 2.0**-BITS
    return float(max(0.0, ((a == b).mean() - by_chance) / (1 - by_chance)))


def fingerprinted(docs: DataFrame) -> DataFrame:
    """``docs`` plus ``fingerprint``. A null text is taken as empty."""

    def compute(batch: pa.RecordBatch):
        return ((fingerprint(text or b""),) for text in utf8(batch.column("text")))

    return with_columns(docs, "fingerprint string", compute)


def with_next_text(docs: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``doc_id``, ``text`` and ``next_text``, the text of the next document by descending ``doc_id``.

    The last document is followed by the first. The ids are cut into blocks of about ``block_rows``
    rows, each sorted by itself. The first document of each block is lent to the block before, as the
    one that follows its last. Null ids come last; repeated ids are ordered by their texts' hashes.
    """
    rows = docs.select(
        "doc_id",
        F.coalesce("text", F.lit("")).alias("text"),
        F.struct(F.col("doc_id").isNotNull().alias("known"), F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("text").alias("hash")).alias("_at"),
    )
    blocks = max(1, docs.count() // block_rows)
    cuts = docs.agg(F.percentile_approx("doc_id", [i / blocks for i in range(1, blocks)] or [0.5], 10 * blocks)).first()[0]
    bounds = np.array(sorted(set(cuts or [])) if blocks > 1 else [], np.int64)

    @F.pandas_udf("int")
    def block_of(doc_id: pd.Series) -> pd.Series:
        lowest = np.iinfo(np.int64).min
        return pd.Series(np.searchsorted(bounds, doc_id.fillna(lowest).astype(np.int64).to_numpy(), side="right").astype(np.int32))

    rows = rows.withColumn("_block", block_of("doc_id"))
    firsts = rows.groupBy("_block").agg(F.max("_at").alias("_at"))
    before = F.lag("_block").over(Window.orderBy(F.desc("_block")))
    last = F.min("_block").over(Window.partitionBy())
    lent = firsts.select("_at", F.coalesce(before, last).alias("_to"))
    borrowed = rows.join(F.broadcast(lent), "_at").select("doc_id", "text", "_at", F.col("_to").alias("_block"), F.lit(True).alias("_lent"))
    order = Window.partitionBy("_block").orderBy("_lent", F.desc("_at"))
    return (
        rows.select("doc_id", "text", "_at", "_block", F.lit(False).alias("_lent"))
        .unionByName(borrowed)
        .withColumn("next_text", F.lead("text").over(order))
        .filter(~F.col("_lent"))
        .select("doc_id", "text", "next_text")
    )


def compared(pairs: DataFrame) -> DataFrame:
    """How fingerprints rate an edited text and an unrelated one, for rows of ``with_next_text``.

    The edited text has its last half replaced by the beginning of the next document.
    """

    def compute(batch: pa.RecordBatch):
        for text, following in zip(utf8(batch.column("text")), utf8(batch.column("next_text")), strict=True):
            whole, other = text.decode("utf-8", "replace"), following.decode("utf-8", "replace")
            half = len(whole) // 2
            edited = (whole[: len(whole) - half] + other[:half]).encode()
            own, new = fingerprint(text), fingerprint(edited)
            yield len(whole), hashlib.sha256(edited).hexdigest(), own, new, likeness(own, new), likeness(own, fingerprint(following))

    columns = "n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return with_columns(pairs, columns, compute, drop=("text", "next_text"))
