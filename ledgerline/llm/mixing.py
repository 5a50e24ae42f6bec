"""Mixing sources to target weights by systematic sampling.

A source's target, divided by its size, is the number of copies expected of each of its documents.
These are summed along the source, in order of size, from one random offset, and a document is emitted
once for each whole number that the sum passes at it. Along the order by size, neighbours are alike, so
the words taken stay within about one document of the target. Where single documents weigh much in their
source, they are drawn first, and the others make up what these miss or exceed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.ordinal import dense_ordinal

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_REPEATS = 2.0
SEED = 17
# A document weighs much if it has more than this part of its source's words.
HEAVY = 0.01


def word_count(text: str | Column = "text") -> Column:
    """Number of words between ASCII white space; 0 without a text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MAX_REPEATS
) -> DataFrame:
    """One row per source: ``source``, ``source_size``, ``source_rows`` and ``target`` size.

    ``sizes`` has ``source`` and ``size`` of each document. The sources in code-point order, null last,
    get ``weights`` in turn. They share ``share`` times the sum of all sizes; none gets over ``most``
    times its own size, and what it would get beyond goes to the others by weight. With sources sorted
    by the level at which they reach that limit, those below a common level are full, and the others
    get that level times their weight. The windows run over this table of sources only.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy("_level", "_rank")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("_rank") % len(weights) + 1).cast("int"))
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("source_rows"))
        .withColumn("_rank", F.row_number().over(by_name) - 1)
        .withColumn("_weight", weight)
        .withColumn("_most", most * F.col("source_size"))
        .withColumn("_level", F.col("_most") / F.col("_weight"))
        # The common level if all sources before this one are full and the rest, this one included, are not.
        .withColumn("_left", share * F.sum("source_size").over(everything) - F.coalesce(F.sum("_most").over(before), F.lit(0.0)))
        .withColumn("_try", F.col("_left") / F.sum("_weight").over(onwards))
        .withColumn("_common", F.min(F.when(F.col("_try") <= F.col("_level"), F.struct("_level", "_rank", "_try"))).over(everything)["_try"])
        .withColumn("target", F.least("_most", F.coalesce(F.col("_common") * F.col("_weight"), F.col("_most"))))
        .select("source", "source_size", "source_rows", "target")
    )


def copies(sizes: DataFrame, targets: DataFrame, key: str = "doc_id", most: float = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """``key``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` (0 or more) of each row of ``sizes``.

    Rows of a source that agree in size and key are interchangeable. The result is the same in every run.
    """
    order = [F.col("source").asc_nulls_last(), F.col("size"), F.col(key)]
    placed = dense_ordinal(sizes.select(key, "source", "size"), order, "_place")
    earlier = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    starts = targets.select(
        F.col("source").alias("_source"),
        "source_size",
        "target",
        F.coalesce(F.sum("source_rows").over(earlier), F.lit(0)).alias("_start"),
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("_expected"),
        (F.pmod(F.xxhash64(F.col("source"), F.lit(seed)), F.lit(1_000_000)) / 1_000_000).alias("_offset"),
    )
    rows = placed.join(starts, F.col("source").eqNullSafe(F.col("_source"))).withColumn("_place", F.col("_place") - F.col("_start"))
    heavy = F.col("size") > HEAVY * F.col("source_size")

    def drawn(expected: str) -> Column:
        passed = [F.floor(place * F.col(expected) + F.col("_offset")) for place in (F.col("_place"), F.col("_place") - 1)]
        return passed[0] - passed[1]

    missing = F.first("target") - F.sum(F.col("size") * drawn("_expected"))
    others = F.first("source_size") - F.sum("size")
    rest = (
        rows.filter(heavy)
        .groupBy(F.col("_source").alias("_heavy"))
        .agg(F.when(others > 0, F.greatest(F.lit(0.0), F.least(F.lit(most), missing / others))).alias("_rest"))
    )
    return (
        rows.join(rest, F.col("_source").eqNullSafe(F.col("_heavy")), "left")
        .withColumn("_rest", F.coalesce("_rest", "_expected"))
        .select(key, "source", "size", "source_size", "target", F.when(heavy, drawn("_expected")).otherwise(drawn("_rest")).alias("copies"))
    )


def mixed(docs: DataFrame, seed: int = SEED, **shares) -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as it takes them.

    Texts move once, to meet the number of copies of their row. Rows that are equal in every column
    are first folded into one, which then carries the copies of all of them.
    """
    sizes = docs.select("source", word_count().alias("size"), F.xxhash64(*docs.columns).alias("_row"))
    taken = copies(sizes, source_targets(sizes, **shares), key="_row", seed=seed)
    wanted = taken.filter("copies > 0").groupBy("_row").agg(F.sum("copies").cast("int").alias("_copies"))
    rows = docs.groupBy(F.xxhash64(*docs.columns).alias("_row")).agg(F.first(F.struct(*docs.columns)).alias("_doc"))
    repeated = F.explode(F.sequence(F.lit(1), F.col("_copies")))
    return rows.join(wanted, "_row").select("_doc", repeated.alias("_copy")).select("_doc.*")
