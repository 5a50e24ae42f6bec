"""Dense 1..N numbering of a whole table in a sort order, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the table is range-partitioned and sorted, each row takes
``monotonically_increasing_id()`` (partition index in the high bits, position
in the partition in the low bits), and the sorted table is checkpointed to the
shared checkpoint folder: range bounds are sampled, so a recomputation could
otherwise move rows between partitions. Row counts per partition (one row per
partition, broadcast with that proven bound) turn positions into global
numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_root

_POSITION_BITS = 33


def dense_ordinal(df: DataFrame, order: list[Column], name: str = "ordinal") -> DataFrame:
    """``df`` plus column ``name``: each row's 1-based place in ``order`` over the whole table."""
    checkpoint_root(df.sparkSession)
    ranked = df.orderBy(*order).withColumn("_pos", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_pos"), _POSITION_BITS)
    counts = ranked.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    numbered = ranked.join(F.broadcast(offsets), part == F.col("_part"))
    position = F.col("_pos") - F.shiftleft(F.col("_part"), _POSITION_BITS)
    return numbered.select(
        (F.col("_offset") + position + F.lit(1)).cast("bigint").alias(name), *[F.col(c) for c in df.columns]
    )
