"""Building blocks of the category report.

The report keeps non-blocked transactions of active users and gives, per
category, the total amount and the number of distinct users.

Scale notes. One user may hold a large share of all transactions, so the
report never shuffles raw transactions by user: it first aggregates to one row
per ``(category, user)`` (map-side partial aggregation collapses a hot user's
rows inside every task), and only those pairs meet the users side. The join is
a plain equi-join; adaptive execution broadcasts the users side when its
measured size is under the broadcast threshold and shuffles it otherwise, so no
side is broadcast on faith.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORY = "transaction_category_id"


def active_users(users: DataFrame) -> DataFrame:
    """Distinct non-NULL ``user_id`` with at least one row whose ``is_active`` is true."""
    return users.where(F.col("is_active") & F.col("user_id").isNotNull()).select("user_id").distinct()


def unblocked_transactions(transactions: DataFrame) -> DataFrame:
    """Rows whose ``is_blocked`` is false (NULL is dropped), with the report's columns."""
    return transactions.where(~F.col("is_blocked")).select(
        "transaction_id", "user_id", "transaction_amount", CATEGORY
    )


def semi_join_active(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Transactions whose user is active; a user listed several times never multiplies a row."""
    # Repeated ids do no harm here, and without a step that removes them Spark can split a hot user's partition.
    active = users.where("is_active").select("user_id")
    return transactions.join(active, "user_id", "left_semi").select(*transactions.columns)


def inner_join_users(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Every transactions row paired with every users row of the same ``user_id``."""
    return transactions.join(users.select("user_id", "is_active"), "user_id", "inner").select(
        *transactions.columns, "is_active"
    )


def sum_by_category(transactions: DataFrame) -> DataFrame:
    """Total amount per category; NULL is a group, a group of NULL amounts sums to NULL."""
    return transactions.groupBy(CATEGORY).agg(F.sum(F.col("transaction_amount").cast("bigint")).alias("sum_amount"))


def distinct_users_by_category(transactions: DataFrame) -> DataFrame:
    """Exact number of distinct non-NULL users per category.

    Grouping by ``(category, user)`` first lets every task collapse repeated
    pairs before the shuffle; the second aggregation then counts pairs.
    """
    pairs = transactions.select(CATEGORY, "user_id").distinct()
    return pairs.groupBy(CATEGORY).agg(F.count("user_id").alias("num_users"))


def user_category_totals(transactions: DataFrame) -> DataFrame:
    """One row per ``(category, user_id)``: the amount sum of the rows (NULL if all NULL)."""
    return transactions.groupBy(CATEGORY, "user_id").agg(
        F.sum(F.col("transaction_amount").cast("bigint")).alias("_amount")
    )


def order_report(report: DataFrame, descending: bool = True) -> DataFrame:
    """Order by ``sum_amount`` (descending by default), then category, NULLs last."""
    amount = F.col("sum_amount").desc_nulls_last() if descending else F.col("sum_amount").asc_nulls_last()
    return report.orderBy(amount, F.col(CATEGORY).asc_nulls_last())


def report_from_totals(totals: DataFrame, multiplicity: str | None = None) -> DataFrame:
    """Finish the report from ``user_category_totals`` rows already restricted to active users.

    With ``multiplicity`` each user's amount counts that many times, which is
    how an inner join with repeated users rows weighs it.
    """
    amount = F.col("_amount") if multiplicity is None else F.col("_amount") * F.col(multiplicity)
    return totals.groupBy(CATEGORY).agg(
        F.sum(amount).cast("bigint").alias("sum_amount"),
        F.count("user_id").cast("bigint").alias("num_users"),
    )


def category_report(transactions: DataFrame, active: DataFrame, descending: bool = True) -> DataFrame:
    """The report over typed transactions and a set of active user ids (semi-join form).

    ``transactions`` needs ``user_id``, ``is_blocked``, ``transaction_amount`` and
    the category; ``active`` needs ``user_id``. Each kept row counts once however
    often its user is listed.
    """
    totals = user_category_totals(transactions.where(~F.col("is_blocked")))
    # An inner join with the distinct active ids keeps the same rows as a semi
    # join, and the optimizer does not push it below the aggregation (it would
    # push a semi join down and shuffle raw rows by user).
    kept = totals.join(active.select("user_id").distinct(), "user_id", "inner")
    return order_report(report_from_totals(kept), descending)


def category_report_inner_join(transactions: DataFrame, users: DataFrame, descending: bool = True) -> DataFrame:
    """The report as an inner join of transactions to users rows: repeated active rows multiply.

    Joining the per-user totals to the number of active rows of each user gives
    the same sums as joining every transaction to every row, without producing
    the pairs.
    """
    totals = user_category_totals(transactions.where(~F.col("is_blocked")))
    weight = users.where(F.col("is_active")).groupBy("user_id").agg(F.count(F.lit(1)).alias("_rows"))
    kept = totals.join(weight, "user_id", "inner")
    return order_report(report_from_totals(kept, multiplicity="_rows"), descending)


def category_sketches(transactions: DataFrame, active: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Per category and month, the exact amount and a sketch of the distinct users, for kept transactions.

    Sketches of any months and of separate deliveries can be merged later without reading transactions again.
    Each task reduces its rows to one sketch per group, so no ids are shuffled to count them. With
    ``2 ** log2_buckets`` buckets a count is off by about ``1 / 2 ** (log2_buckets / 2)``, small ones by far less.
    """
    kept = transactions.where(~F.col("is_blocked")).join(active.select("user_id").distinct(), "user_id", "left_semi")
    return kept.groupBy(CATEGORY, F.trunc("date", "MM").alias("month")).agg(
        F.sum(F.col("transaction_amount").cast("bigint")).alias("sum_amount"),
        F.hll_sketch_agg("user_id", F.lit(log2_buckets)).alias("users"),
    )


def report_from_sketches(sketches: DataFrame) -> DataFrame:
    """The category report with ``num_users_approx``, merged from rows of ``category_sketches``."""
    merged = sketches.groupBy(CATEGORY).agg(
        F.sum("sum_amount").cast("bigint").alias("sum_amount"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).cast("double").alias("num_users_approx"),
    )
    return order_report(merged)
