"""The validated category report for many small deliveries at once.

A delivery is a pair of headerless files, users and transactions. Each is validated and reported on by
itself, so a bad line stops the report of its own delivery only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators import quality
from ledgerline.operators.report import CATEGORY
from ledgerline.session import checkpoint_root

DELIVERY = "delivery_id"


def _first_bad() -> Column:
    return F.min(F.when(F.col("error").isNotNull(), F.struct("line_no", "line", "error"))).alias("first_bad")


def delivery_file(lines: DataFrame, kind: str) -> DataFrame:
    """One kind of file of every delivery, named by its delivery as the decoders expect."""
    return lines.where(F.col("kind") == kind).select(F.col(DELIVERY).alias("file_name"), "line_no", "line")


def _failures(first_bad: DataFrame, source: str) -> DataFrame:
    return first_bad.select(DELIVERY, F.lit(source).alias("source"), "first_bad.line_no", "first_bad.line", "first_bad.error")


def delivery_reports(lines: DataFrame) -> DataFrame:
    """Per delivery either its report's rows or its first bad line, the other's columns being NULL.

    Users lines are checked first. Transactions lines are checked only where some user is active; without
    one, a delivery has no rows. Every line is decoded once: transactions are summed per delivery,
    category and user, and these totals, which also carry the first bad line, are written to the
    checkpoint folder. A large delivery is spread over its users.
    """
    checkpoint_root(lines.sparkSession)
    users = quality.decode_users(delivery_file(lines, "users"), keep_line=True, skip_header=False)
    users = users.withColumnRenamed("file_name", DELIVERY).where("error is not null or is_active").checkpoint()
    active = users.where("error is null").select(DELIVERY, "user_id").distinct()

    decoded = quality.transaction_values(delivery_file(lines, "transactions")).withColumnRenamed("file_name", DELIVERY)
    good = F.col("error").isNull()
    totals = (
        decoded.where(~good | ~F.col("is_blocked"))
        .groupBy(DELIVERY, F.when(good, F.col(CATEGORY)).alias(CATEGORY), F.when(good, F.col("user_id")).alias("user_id"))
        .agg(F.sum(F.when(good, F.col("transaction_amount").cast("bigint"))).alias("amount"), _first_bad())
        .checkpoint()
    )

    bad_users = _failures(users.where("error is not null").groupBy(DELIVERY).agg(_first_bad()), "users")
    bad_transactions = (
        _failures(totals.where("first_bad is not null"), "transactions")
        .join(active.select(DELIVERY).distinct(), DELIVERY, "left_semi")
        .join(bad_users, DELIVERY, "left_anti")
    )
    failures = bad_users.unionByName(bad_transactions)
    reports = (
        totals.where("first_bad is null")
        .join(active, [DELIVERY, "user_id"])
        .groupBy(DELIVERY, CATEGORY)
        .agg(F.sum("amount").alias("sum_amount"), F.count("user_id").alias("num_users"))
        .join(failures, DELIVERY, "left_anti")
    )
    return reports.unionByName(failures, allowMissingColumns=True).select(
        DELIVERY, CATEGORY, "sum_amount", "num_users", "source", "line_no", "line", "error"
    )
