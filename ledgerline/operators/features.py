"""Building blocks of the rolling transaction count feature.

For each transaction, the feature counts the transactions of the same user in
the ``days`` days before the transaction's day (the day itself excluded).

Plan. Transactions are first reduced to one row per distinct
``(transaction_id, user_id, date)`` and then to one row per user-day, so the
look-back window works on at most one row per user and calendar day: a user's
window partition is bounded by the number of days the data spans, never by how
many transactions the user has. The window's frame is a range of days over
``unix_date(date)`` (a row frame would be wrong as soon as a user has two
transactions on one day). The totals go back to the transactions with a
two-column equi-join; a very busy user-day is a skewed join key, which adaptive
execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FEATURE_KEY = ["transaction_id", "user_id", "date"]


def distinct_feature_rows(transactions: DataFrame, drop_null_keys: bool = True) -> DataFrame:
    """Distinct ``(transaction_id, user_id, date)``, by default without NULL user or date."""
    rows = transactions.select(*FEATURE_KEY)
    if drop_null_keys:
        rows = rows.where(F.col("user_id").isNotNull() & F.col("date").isNotNull())
    return rows.distinct()


def daily_distinct_counts(transactions: DataFrame) -> DataFrame:
    """Per ``(user_id, date)`` (NULLs are values), the number of distinct non-NULL ids."""
    return transactions.groupBy("user_id", "date").agg(
        F.count_distinct("transaction_id").cast("bigint").alias("cnt_daily")
    )


def daily_counts_of_rows(rows: DataFrame) -> DataFrame:
    """``cnt_daily`` per user-day from rows already distinct in the feature key."""
    return rows.groupBy("user_id", "date").agg(F.count("transaction_id").cast("bigint").alias("cnt_daily"))


def _lookback_window(days: int) -> Window:
    return Window.partitionBy("user_id").orderBy(F.unix_date("date")).rangeBetween(-days, -1)


def lookback_sum(daily: DataFrame, days: int = 7) -> DataFrame:
    """Per user-day, the sum of ``cnt_daily`` over the ``days`` days before; 0 when none."""
    total = F.coalesce(F.sum("cnt_daily").over(_lookback_window(days)), F.lit(0)).cast("bigint")
    return daily.select("user_id", "date", total.alias("total"))


def daily_join_back(rows: DataFrame, daily: DataFrame, value: str = "cnt_daily") -> DataFrame:
    """Attach the user-day value to each row by an equi-join on user and day."""
    return join_by_day(rows, daily.select("user_id", "date", value), "inner").select(*FEATURE_KEY, value)


def join_by_day(rows: DataFrame, daily: DataFrame, how: str) -> DataFrame:
    """``rows`` joined to the other columns of ``daily``, which has one row per user and day.

    The day is matched by its number. ``daily`` is mostly grouped by user and date already, and joining on
    these columns would reuse that layout, in which Spark can't split the partition of a hot user-day.
    """
    days = daily.withColumnRenamed("user_id", "_user").withColumn("_day", F.unix_date("date")).drop("date")
    return rows.join(days, (F.col("user_id") == F.col("_user")) & (F.unix_date("date") == F.col("_day")), how)


def order_features(features: DataFrame) -> DataFrame:
    """Order feature rows by user, date and id, NULLs last."""
    return features.orderBy(
        F.col("user_id").asc_nulls_last(), F.col("date").asc_nulls_last(), F.col("transaction_id").asc_nulls_last()
    )


def rolling_transaction_count(transactions: DataFrame, days: int = 7, ordered: bool = True) -> DataFrame:
    """Per distinct ``(transaction_id, user_id, date)``: the user's transactions in the prior ``days`` days.

    Rows with a NULL user or date are dropped; a NULL id gives a row but is
    never counted; an id seen on two days counts on each; blocked rows count.
    """
    if days < 1:
        raise ValueError("days must be at least 1")
    rows = distinct_feature_rows(transactions)
    totals = lookback_sum(daily_counts_of_rows(rows), days)
    features = daily_join_back(rows, totals, value="total")
    return order_features(features) if ordered else features


def lookback_range_join(daily: DataFrame, days: int = 7) -> DataFrame:
    """Each user-day with every earlier day of the user at most ``days`` back.

    A window gathers the at most ``days`` earlier rows of each user-day. One without any gives a row with NULL
    ``prior_date``.
    """
    row = F.struct(F.col("date").alias("prior_date"), F.col("cnt_daily").alias("prior_cnt"))
    gathered = daily.select("user_id", "date", F.collect_list(row).over(_lookback_window(days)).alias("_earlier"))
    return gathered.select("user_id", "date", F.inline_outer("_earlier"))


def lookback_distinct_count(transactions: DataFrame, days: int = 7) -> DataFrame:
    """Per distinct ``(transaction_id, user_id, date)``: distinct ids of the user in the prior ``days`` days.

    Unlike the rolling count, an id seen on several days of the window counts
    once, and rows with a NULL user or date stay with a total of 0.

    Exact without listing every id against every day: the number of distinct
    ids in a window is the sum of the daily counts minus, for every id, the
    number of its consecutive day pairs that both fall in the window (the days
    of one id inside a window are consecutive in that id's own day list). Pairs
    exist only for ids seen on several days at most ``days - 1`` apart, and each
    pair touches at most ``days - 1`` target days.
    """
    rows = distinct_feature_rows(transactions, drop_null_keys=False)
    keyed = rows.where(F.col("user_id").isNotNull() & F.col("date").isNotNull())
    totals = lookback_sum(daily_counts_of_rows(keyed), days)

    id_days = keyed.where(F.col("transaction_id").isNotNull()).select("user_id", "transaction_id", "date").distinct()
    by_id = Window.partitionBy("user_id", "transaction_id").orderBy("date")
    pairs = id_days.select(
        "user_id", F.lag("date").over(by_id).alias("_prev"), F.col("date").alias("_next")
    ).where(F.col("_prev").isNotNull() & (F.datediff("_next", "_prev") < days))
    # A pair (p, n) lies inside the window of target day t when t - days <= p and n <= t - 1.
    overlap = (
        pairs.select(
            "user_id",
            F.explode(F.sequence(F.date_add("_next", 1), F.date_add("_prev", days))).alias("date"),
        )
        .groupBy("user_id", "date")
        .agg(F.count(F.lit(1)).alias("_pairs"))
    )
    corrected = totals.join(overlap, ["user_id", "date"], "left").select(
        "user_id", "date", (F.col("total") - F.coalesce(F.col("_pairs"), F.lit(0))).cast("bigint").alias("total")
    )
    features = join_by_day(rows, corrected, "left").select(
        *FEATURE_KEY, F.coalesce(F.col("total"), F.lit(0)).cast("bigint").alias("total")
    )
    return order_features(features)
