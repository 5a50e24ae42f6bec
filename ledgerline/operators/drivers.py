"""The few transactions that drive a category's amount.

A category may hold a large part of all rows, so none is sorted in one task: the rows are cut into ranges of
category and falling amount (``operators.ranges``), the sums of the ranges say where each begins, and ranges that
begin beyond the wanted share are left out before anything is sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.ranges import RANGE, RANGE_ROWS, ascending, in_ranges
from ledgerline.operators.report import CATEGORY, semi_join_active


def report_drivers(transactions: DataFrame, users: DataFrame, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Per category, the fewest transactions that make up half of its amount, largest first.

    Taken are positive amounts of transactions that aren't blocked, by active users. Equal amounts are ordered by
    transaction, user and date; repeated rows count each time. ``running_amount`` includes the row itself.
    """
    columns = [CATEGORY, "transaction_id", "user_id", "date", "transaction_amount"]
    counted = semi_join_active(transactions.where("not is_blocked and transaction_amount > 0").select(*columns), users)
    counted = counted.withColumn("_down", -F.col("transaction_amount").cast("bigint"))
    ranged = in_ranges(counted, [CATEGORY, "_down", "transaction_id"], range_rows)

    # One row for each range and category in it.
    parts = ranged.groupBy(CATEGORY, RANGE).agg(F.count(F.lit(1)).alias("_n"), F.sum(-F.col("_down")).alias("_amount"))
    whole = Window.partitionBy(CATEGORY)
    earlier = whole.orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    begins = parts.select(
        F.col(CATEGORY).alias("_category"),
        F.col(RANGE).alias("_part"),
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_rows_before"),
        F.coalesce(F.sum("_amount").over(earlier), F.lit(0)).alias("_amount_before"),
        F.sum("_amount").over(whole).alias("_total"),
    ).where("_amount_before < _total - _amount_before")

    inside = Window.partitionBy(CATEGORY, RANGE).orderBy(*ascending(["_down", "transaction_id", "user_id", "date"]))
    rows = ranged.join(begins, F.col(CATEGORY).eqNullSafe(F.col("_category")) & (F.col(RANGE) == F.col("_part")))
    amount = F.sum(-F.col("_down")).over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = rows.withColumns({"position": F.col("_rows_before") + F.row_number().over(inside), "running_amount": F.col("_amount_before") + amount})
    before = F.col("running_amount") + F.col("_down")
    return placed.where(before < F.col("_total") - before).select(
        CATEGORY, "position", "transaction_id", "user_id", "date", "transaction_amount", "running_amount"
    )
