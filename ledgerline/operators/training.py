"""Training rows for models that predict blocked transactions.

A user's history is summed per day first, so the windows below work on one row for each day and category of a
user, however many transactions that user has. One join then carries the sums to the transactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.features import lookback_sum
from ledgerline.operators.report import CATEGORY
from ledgerline.schemas import TRANSACTIONS

FEATURES = ["total", "days_since_last", "n_blocked", "avg_amount", "n_same_category"]


def _before(*keys: str):
    return Window.partitionBy(*keys).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)


def blocked_training_rows(transactions: DataFrame, days: int = 7) -> DataFrame:
    """Each transaction whose outcome is known, with its user's history up to the day before.

    ``total`` counts the user's transactions in the ``days`` days before. The other features cover all earlier
    days, transactions with an unknown outcome included: days since the last one, how many were blocked, the mean
    amount, and how many had the same category. Rows without an id, user or date are left out, and equal rows
    count once. Nothing of the same or a later day enters a feature.
    """
    columns = TRANSACTIONS.fieldNames()
    rows = transactions.select(*columns).dropna(subset=["transaction_id", "user_id", "date"]).distinct()

    by_category = rows.groupBy("user_id", "date", CATEGORY).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("is_blocked").alias("blocked"),
        F.sum(F.col("transaction_amount").cast("bigint")).alias("amount"),
        F.count("transaction_amount").alias("n_amounts"),
    )
    same = by_category.select("user_id", "date", CATEGORY, F.coalesce(F.sum("n").over(_before("user_id", CATEGORY)), F.lit(0)).alias("n_same_category"))
    by_day = by_category.groupBy("user_id", "date").agg(*[F.sum(c).alias(c) for c in ("blocked", "amount", "n_amounts")])
    earlier = _before("user_id")
    history = by_day.select(
        "user_id",
        "date",
        F.date_diff("date", F.max("date").over(earlier)).alias("days_since_last"),
        F.coalesce(F.sum("blocked").over(earlier), F.lit(0)).alias("n_blocked"),
        F.try_divide(F.sum("amount").over(earlier), F.sum("n_amounts").over(earlier)).cast("double").alias("avg_amount"),
    )
    # An id may stand on several rows of a day, but the look-back counts ids.
    daily = rows.select("user_id", "date", "transaction_id").distinct().groupBy("user_id", "date").agg(F.count(F.lit(1)).alias("cnt_daily"))
    known = same.join(history, ["user_id", "date"]).join(lookback_sum(daily, days), ["user_id", "date"])

    # Joined by the number of the day, so that Spark deals the rows anew and can split a hot user-day.
    known = known.select(F.col("user_id").alias("_user"), F.unix_date("date").alias("_day"), F.col(CATEGORY).alias("_category"), *FEATURES)
    matches = (F.col("user_id") == F.col("_user")) & (F.unix_date("date") == F.col("_day")) & F.col(CATEGORY).eqNullSafe(F.col("_category"))
    return rows.where("is_blocked is not null").join(known, matches).select(*columns, *FEATURES)
