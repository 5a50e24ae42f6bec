"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import scratch_path


def _written(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back, so that no later round computes it again."""
    path = scratch_path(df.sparkSession, "links")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _stars(links: DataFrame, to_larger: bool) -> DataFrame:
    """Ties each node's larger (or smaller) neighbours to the smallest node among itself and its neighbours."""
    both = links.select("a", "b").union(links.select(F.col("b"), F.col("a")))
    near = both if to_larger else both.filter("b < a")
    lowest = near.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
    far = near.filter("b > a") if to_larger else near
    tied = far.join(lowest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    if not to_larger:
        tied = tied.union(lowest.select("a", F.col("root").alias("b")))
    return tied.filter("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it is connected with, for every node but the roots.

    ``links`` has columns ``a`` and ``b`` of one type, in either order. Two kinds of steps alternate until
    nothing changes: both replace links by links to the smallest neighbour, so every component shrinks to a
    star around its smallest node, in about as many rounds as the logarithm of its size. The links of one
    node are never gathered; each round is written to the shared folder.
    """
    state = None
    links = _written(links.select("a", "b").filter("a != b").distinct())
    while True:
        links = _written(_stars(_stars(links, to_larger=True), to_larger=False))
        seen = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if seen == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = seen
