"""Reconciliation of computed tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import scratch_path

# Parts of the row values that are compared by checksums; their numbers are collected, so there are at most so many.
SLOTS = 4096


def bag_diff(left: DataFrame, right: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Row values whose number of copies differs between two bags, with ``n_left`` and ``n_right``.

    The rows of both sides are counted together, NULL being a value like any other, so each is shuffled once.
    """
    columns = columns or left.columns

    def counted(df: DataFrame, n_left: int, n_right: int) -> DataFrame:
        return df.select(*columns, F.lit(n_left).alias("n_left"), F.lit(n_right).alias("n_right"))

    both = counted(left, 1, 0).union(counted(right, 0, 1))
    return both.groupBy(*columns).agg(F.sum("n_left").alias("n_left"), F.sum("n_right").alias("n_right")).where("n_left != n_right")


def unequal_slots(left: DataFrame, right: DataFrame, columns: list[str]) -> list[int]:
    """The slots of row values (see ``slot_of``) in which two bags differ, by the number and the sum of row hashes."""

    def signed(df: DataFrame, sign: int) -> DataFrame:
        row_hash = F.xxhash64(F.lit("row"), *_null_safe(columns)).cast("decimal(20,0)")
        return df.select(slot_of(columns).alias("slot"), F.lit(sign).alias("n"), (row_hash if sign > 0 else -row_hash).alias("row_hash"))

    sums = signed(left, 1).union(signed(right, -1)).groupBy("slot").agg(F.sum("n").alias("n"), F.sum("row_hash").alias("row_hash"))
    return [r.slot for r in sums.where("n != 0 or row_hash != 0").select("slot").collect()]


def _null_safe(columns: list[str]) -> list[Column]:
    """Hash functions skip NULL, so each column is told apart from a missing one."""
    return [part for c in columns for part in (F.col(c).isNull(), F.col(c))]


def slot_of(columns: list[str]) -> Column:
    return F.pmod(F.xxhash64(*_null_safe(columns)), F.lit(SLOTS)).cast("int")


def _kept(df: DataFrame) -> DataFrame:
    path = scratch_path(df.sparkSession, "compared")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def large_bag_diff(left: DataFrame, right: DataFrame, columns: list[str]) -> DataFrame:
    """``bag_diff`` for large tables that are mostly equal and whose columns have the same types.

    Rows are dealt into slots by their values, and a slot's checksums are compared first: one row a slot is
    shuffled. Only rows in slots that differ are then compared one by one, so rows of equal tables aren't shuffled.
    Both sides are kept as files under ``spark.checkpoint.dir`` for that, so each is computed once.
    """
    left, right = (_kept(df.select(*columns)) for df in (left, right))
    slots = unequal_slots(left, right, columns)
    differ = slot_of(columns).isin(slots) if slots else F.lit(False)
    return bag_diff(left.where(differ), right.where(differ), columns)


def keyed_diff(left: DataFrame, right: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Keys on one side only, or whose values differ (NULL equal to NULL, also in the key).

    Output: the key, then ``left_<v>`` and ``right_<v>`` for every value column,
    NULL for the side lacking the key.
    """
    lc = left.select(key, *values, F.lit(True).alias("_in")).alias("l")
    rc = right.select(key, *values, F.lit(True).alias("_in")).alias("r")
    lcol = {c: F.col(f"l.{c}") for c in [key, *values, "_in"]}
    rcol = {c: F.col(f"r.{c}") for c in [key, *values, "_in"]}
    joined = lc.join(rc, lcol[key].eqNullSafe(rcol[key]), "full_outer")
    one_side = lcol["_in"].isNull() | rcol["_in"].isNull()
    differs = reduce(lambda a, b: a | b, [~lcol[v].eqNullSafe(rcol[v]) for v in values])
    cols = [F.when(lcol["_in"].isNotNull(), lcol[key]).otherwise(rcol[key]).alias(key)]
    cols += [lcol[v].alias(f"left_{v}") for v in values]
    cols += [rcol[v].alias(f"right_{v}") for v in values]
    return joined.where(one_side | differs).select(*cols)
