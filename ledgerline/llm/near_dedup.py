"""Near-duplicate documents by MinHash bands and star-shaped candidate links.

Documents are sets of five-word shingles. Equal sets are one class, and one document stands for it. The
signature of each class is cut into bands; classes that agree in a band share a bucket. In each bucket
only links to two centres are candidates, so their number is at most twice that of the bucket's members,
however large it is. One centre is the member whose buckets are the largest: in a group of edited copies
that is the original, or the copy nearest to it. The other is drawn at random in each bucket, so that
classes meet in some bucket, directly or through others. Candidates are confirmed on the full sets. Those most likely to hold are tested first;
after that, only candidates between classes that aren't connected yet.

A class may be similar to members that are centres nowhere. So those that still share a bucket with classes
that they aren't connected with are compared by their rarest shingles: two similar sets always have one of
these in common, and few other sets do.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from ledgerline.llm.arrow import utf8, with_columns
from ledgerline.llm.minhash import signature
from ledgerline.llm.shingles import shingle_set
from ledgerline.llm.storage import saved
from ledgerline.operators.components import components

# A pair of the least similarity, 0.75, misses all of 32 bands of 4 bins once in 190,000 times.
BANDS = 32
BAND_BINS = 4
PERCENT = 75
# Shingles are counted in so many slots to tell rare from common ones.
SLOT_BITS = 20
# Sizes of shingle sets are one class up to this factor.
SIZE_STEP = 1.05
# Ids that are sent to every executor at most (8 bytes each); more are joined by a shuffle.
MOST_SENT = 1_000_000


def sketch(text: bytes | None) -> tuple[int, bytes | None, list[int]]:
    """Size of a text's shingle set, a digest of the set, and its bucket in each band; none for an empty set."""
    shingles = shingle_set((text or b"").lower())
    if not len(shingles):
        return 0, None, []
    bands = signature(shingles, BANDS * BAND_BINS).reshape(BANDS, BAND_BINS)
    buckets = [xxh3_64_intdigest(band.tobytes(), seed=i) - 2**63 for i, band in enumerate(bands)]
    return len(shingles), xxh3_128_digest(shingles.tobytes()), buckets


def shared_buckets(classes: DataFrame) -> DataFrame:
    """``bucket``, ``node`` and ``n``, the bucket's size, for the buckets that have several members."""
    members = classes.select("node", F.explode("buckets").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    return members.join(sizes, "bucket")


def candidates(shared: DataFrame) -> DataFrame:
    """``a``, ``b`` and ``bands``, the number of buckets in which b is a centre and a another member."""
    weights = shared.groupBy("node").agg(F.sum("n").alias("weight"))
    random = F.struct(F.xxhash64("node", "bucket").alias("order"), "node")
    centres = (
        shared.join(weights, "node")
        .groupBy("bucket")
        .agg(F.max(F.struct("weight", "node"))["node"].alias("heaviest"), F.min(random)["node"].alias("random"))
    )
    centre = F.explode(F.array_distinct(F.array("heaviest", "random")))
    return (
        shared.join(centres, "bucket")
        .select(F.col("node").alias("a"), centre.alias("b"))
        .filter("a != b")
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("bands"))
    )


# Rows of one centre follow each other, and its set is built once.
@lru_cache(maxsize=8)
def _shingles(text: bytes) -> np.ndarray:
    return shingle_set(text.lower())


def similar(one: bytes, other: bytes, percent: int = PERCENT) -> bool:
    a, b = _shingles(one), _shingles(other)
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)


def confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose texts are similar enough."""

    def compute(batch: pa.RecordBatch):
        return ((similar(*both),) for both in zip(utf8(batch.column("text_a")), utf8(batch.column("text_b")), strict=True))

    left = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    both = pairs.select("a", "b").join(left, "a").join(right, "b")
    return with_columns(both, "similar boolean", compute, drop=("text_a", "text_b")).filter("similar").select("a", "b")


def texts_of(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node`` and ``text`` of the documents that stand for a class."""
    if nodes.count() <= MOST_SENT:
        nodes = F.broadcast(nodes)
    found = docs.select(F.col("doc_id").alias("node"), "text").join(nodes, "node")
    return found.dropDuplicates(["node", "text"])


def unconnected(shared: DataFrame, roots: DataFrame) -> DataFrame:
    """``node``, ``root`` and ``seeks`` of the classes that share a bucket with another component.

    ``seeks`` is false for those that are in the largest component of each of their buckets: it is enough
    that the others are compared with them.
    """
    sizes = roots.groupBy("root").agg(F.count(F.lit(1)).alias("others"))
    rooted = (
        shared.select("node", "bucket")
        .join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
        .join(sizes, "root", "left")
        .select("node", "bucket", "root", F.struct(F.coalesce("others", F.lit(0)).alias("others"), "root").alias("component"))
    )
    rooted = saved(rooted, "rooted")
    mixed = rooted.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("largest")).filter("least != largest")
    return rooted.join(mixed, "bucket").groupBy("node", "root").agg(F.max(F.col("component") != F.col("largest")).alias("seeks"))


def slot_counts(texts: DataFrame) -> np.ndarray:
    """How many shingles of the texts fall in each slot of the hash range."""

    def compute(batch: pa.RecordBatch):
        return (((shingle_set(text.lower()) >> np.uint64(64 - SLOT_BITS)).astype(np.int32),) for text in utf8(batch.column("text")))

    slots = with_columns(texts.select("text"), "slots array<int>", compute, drop=("text",))
    found = slots.select(F.explode("slots").alias("slot")).groupBy("slot").agg(F.count(F.lit(1)).cast("int").alias("n")).toArrow()
    counts = np.zeros(1 << SLOT_BITS, np.int32)
    counts[found["slot"].to_numpy()] = found["n"].to_numpy()
    return counts


def rarest(text: bytes, counts: np.ndarray, percent: int = PERCENT) -> tuple[int, np.ndarray]:
    """Size of a text's shingle set, and its rarest shingles, rarest first.

    The order is the same for all texts. A similar set lacks too few shingles to have none of these.
    """
    shingles = shingle_set(text.lower())
    order = np.lexsort((shingles, counts[shingles >> np.uint64(64 - SLOT_BITS)]))
    return len(shingles), shingles[order[: len(shingles) * (100 - percent) // 100 + 1]].view(np.int64)


def rare_shingle_sides(rare: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows that a set is found by where it is the smaller, and where it is the larger of two.

    ``left`` is the number of shingles from a place on: all that can be common to two sets whose rarest common
    one is there. Similar sets share more than six sevenths of the smaller one, so that one needs fewer rows. It names
    the size classes of the larger sets that it can still be similar to. Documents on a common form that differ too
    much therefore don't meet at the form's shingles, however many they are.
    """
    size_class = F.floor(F.log(F.col("n").cast("double")) / F.log(F.lit(SIZE_STEP))).cast("int")
    largest = F.floor((100 + PERCENT) * F.col("left") / PERCENT).cast("int") - F.col("n")
    reach = F.floor(F.log(largest.cast("double")) / F.log(F.lit(SIZE_STEP))).cast("int")
    smaller = rare.filter(largest >= F.col("n")).withColumn("size_class", F.explode(F.sequence(size_class, reach)))
    return smaller, rare.withColumn("size_class", size_class)


def by_rare_shingles(open_nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """All pairs ``a``, ``b`` of different components that can be similar, by the place of their rarest common shingle."""
    texts = saved(texts.join(open_nodes, "node"), "texts")
    counts = texts.sparkSession.sparkContext.broadcast(slot_counts(texts))

    def compute(batch: pa.RecordBatch):
        return (rarest(text, counts.value) for text in utf8(batch.column("text")))

    rare = with_columns(texts, "n int, rare array<bigint>", compute, drop=("text",))
    rare = rare.select("node", "root", "seeks", "n", F.posexplode("rare").alias("place", "shingle")).withColumn("left", F.col("n") - F.col("place"))
    sides = rare_shingle_sides(saved(rare.drop("place"), "rare"))
    a, b = (side.select("shingle", "size_class", *(F.col(c).alias(f"{c}_{x}") for c in ("node", "root", "seeks", "n", "left"))) for side, x in zip(sides, "ab", strict=True))
    enough = (100 + PERCENT) * F.least("left_a", "left_b") >= PERCENT * (F.col("n_a") + F.col("n_b"))
    in_order = F.struct("n_a", "node_a") < F.struct("n_b", "node_b")

    def met(one: DataFrame, other: DataFrame) -> DataFrame:
        return one.join(other, ["shingle", "size_class"]).filter((F.col("root_a") != F.col("root_b")) & enough & in_order)

    # Two that don't seek are never paired: they may be most of a large component.
    pairs = met(a.filter("seeks_a"), b).union(met(a.filter("not seeks_a"), b.filter("seeks_b")))
    return pairs.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``text_hash`` for each row of ``docs``.

    ``component_id`` is the smallest id that the document is linked with, directly or through others, and
    ``kept`` says whether it is its own. Texts without words are linked with nothing. A document without an
    id takes part, but its id is no component's; if no other is linked with it, its component is null and it
    is kept. Rows that repeat an id and its text have the same result.
    """

    def compute(batch: pa.RecordBatch):
        return map(sketch, utf8(batch.column("text")))

    columns = "n_shingles bigint, digest binary, buckets array<bigint>"
    sketches = saved(with_columns(docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")), columns, compute, drop=("text",)), "sketches")
    classes = saved(
        sketches.filter("digest is not null")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("node"), F.first("buckets").alias("buckets")),
        "classes",
    )
    shared = saved(shared_buckets(classes.filter("node is not null")), "buckets")
    pairs = saved(candidates(shared), "candidates")
    involved = saved(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "nodes")
    texts = saved(texts_of(docs, involved), "texts")

    likely = pairs.groupBy("a").agg(F.max(F.struct("bands", "b"))["b"].alias("b"))
    links = saved(confirmed(likely, texts), "links")
    roots = components(links)
    of = {x: roots.select(F.col("node").alias(x), F.col("root").alias(f"root_{x}")) for x in "ab"}
    apart = (
        pairs.join(likely, ["a", "b"], "left_anti")
        .join(of["a"], "a", "left")
        .join(of["b"], "b", "left")
        .filter(F.coalesce("root_a", "a") != F.coalesce("root_b", "b"))
    )
    more = saved(confirmed(saved(apart.select("a", "b"), "candidates"), texts), "links")
    roots = components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(more))
    last = saved(by_rare_shingles(saved(unconnected(shared, roots), "unconnected"), texts), "candidates")
    last = saved(confirmed(last, texts), "links")
    found = components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(last))

    named = classes.join(found, "node", "left").select("digest", F.coalesce("root", "node").alias("component_id"))
    component = F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return (
        sketches.select("doc_id", "n_shingles", "digest", "text_hash")
        .join(named, "digest", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"), "text_hash")
    )


def one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group one row stays, that of its smallest id.

    Rows that repeat an id count as one document. Of rows without an id, one of each different text stays.
    """
    by_text = F.when(F.col("doc_id").isNull(), F.col("text_hash"))
    chosen = near_duplicates(docs).filter("kept").groupBy("doc_id", by_text.alias("_")).agg(F.min("text_hash").alias("_text"))
    chosen = chosen.select(F.coalesce("doc_id", F.lit(0)).alias("_id"), F.col("doc_id").isNull().alias("_none"), "_text")
    key = {"_id": F.coalesce("doc_id", F.lit(0)), "_none": F.col("doc_id").isNull(), "_text": F.xxhash64("text")}
    return docs.withColumns(key).join(chosen, list(key), "left_semi").dropDuplicates(list(key)).select(docs.columns)
