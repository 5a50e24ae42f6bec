"""Rolling transaction count jobs over the typed ``transactions`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import features
from ledgerline.operators.diff import large_bag_diff
from ledgerline.operators.ordinal import dense_ordinal
from ledgerline.operators.training import blocked_training_rows
from ledgerline.plans.common import save_if_absent_then_read
from ledgerline.sources.tables import read_table

FEATURE_TABLE = "transaction_features"
TRAINING_TABLE = "blocked_training"


def _transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "transactions")


def rolling_transaction_count(
    spark: SparkSession, tables_dir: str, feature_table: str | None = FEATURE_TABLE
) -> DataFrame:
    """Feature table: per transaction, the user's transactions in the seven days before its day.

    The rows are saved as ``feature_table`` when no such table exists (a rerun
    leaves an existing table unchanged); pass ``None`` to skip saving.
    """
    rows = features.rolling_transaction_count(_transactions(spark, tables_dir), ordered=False)
    if feature_table:
        rows, _ = save_if_absent_then_read(spark, rows, feature_table)
    return features.order_features(rows)


def blocked_training_table(spark: SparkSession, tables_dir: str, table: str | None = TRAINING_TABLE) -> DataFrame:
    """Each transaction's outcome, blocked or not, with its user's history up to the day before.

    The rows are saved as ``table`` when no such table exists; pass ``None`` to skip saving.
    """
    rows = blocked_training_rows(_transactions(spark, tables_dir))
    return save_if_absent_then_read(spark, rows, table)[0] if table else rows


def rolling_transaction_count_days(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """The rolling count with a look-back of ``days`` days, which ``window_days`` records."""
    rows = features.rolling_transaction_count(_transactions(spark, tables_dir), days=days)
    return rows.select(
        "transaction_id", "user_id", "date", F.lit(days).cast("int").alias("window_days"), "total"
    )


def daily_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct transactions per user and day, NULL user or day being values of their own."""
    return features.daily_distinct_counts(_transactions(spark, tables_dir))


def daily_join_back(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct ``(transaction_id, user_id, date)`` with its user-day count."""
    rows = features.distinct_feature_rows(_transactions(spark, tables_dir))
    return features.daily_join_back(rows, features.daily_counts_of_rows(rows))


def _keyed_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = features.distinct_feature_rows(_transactions(spark, tables_dir))
    return features.daily_counts_of_rows(rows)


def lookback_range_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user-day with the same user's days at most seven days earlier."""
    return features.lookback_range_join(_keyed_daily(spark, tables_dir))


def lookback_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user-day, the sum of the user's daily counts over the seven days before."""
    return features.lookback_sum(_keyed_daily(spark, tables_dir))


def lookback_distinct_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per transaction, distinct ids of the same user in the seven days before."""
    return features.lookback_distinct_count(_transactions(spark, tables_dir))


def result_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows on which the rolling count and its distinct-count alternative disagree."""
    txs = _transactions(spark, tables_dir)
    left = features.rolling_transaction_count(txs, ordered=False)
    right = features.lookback_distinct_count(txs)
    return large_bag_diff(left, right, ["transaction_id", "user_id", "date", "total"])


def sort_by_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows numbered 1..N by user, date and id (bytewise, NULLs last) over the whole table."""
    rows = features.rolling_transaction_count(_transactions(spark, tables_dir), ordered=False)
    order = [F.col(c).asc_nulls_last() for c in ("user_id", "date", "transaction_id")]
    numbered = dense_ordinal(rows, order, name="position")
    return numbered.select("position", "transaction_id", "user_id", "date", "total").orderBy("position")


# Check SQL (DuckDB): the daily counts feed a correlated look-back, joined
# back to the distinct transaction keys.
ROLLING_TRANSACTION_COUNT_SQL = """
WITH base AS (
    SELECT DISTINCT transaction_id, user_id, date FROM transactions
    WHERE user_id IS NOT NULL AND date IS NOT NULL
), daily AS (
    SELECT user_id, date, COUNT(transaction_id) AS cnt_daily FROM base GROUP BY 1, 2
)
SELECT b.transaction_id, b.user_id, b.date,
       CAST(COALESCE((SELECT SUM(d.cnt_daily) FROM daily d
                      WHERE d.user_id = b.user_id AND d.date < b.date
                        AND d.date >= b.date - INTERVAL 7 DAY), 0) AS BIGINT) AS total
FROM base b
ORDER BY b.user_id, b.date, b.transaction_id NULLS LAST
"""

ROLLING_TRANSACTION_COUNT_DAYS_SQL = """
WITH base AS (
    SELECT DISTINCT transaction_id, user_id, date FROM transactions
    WHERE user_id IS NOT NULL AND date IS NOT NULL
), daily AS (
    SELECT user_id, date, COUNT(transaction_id) AS cnt_daily FROM base GROUP BY 1, 2
)
SELECT b.transaction_id, b.user_id, b.date, CAST(30 AS INTEGER) AS window_days,
       CAST(COALESCE((SELECT SUM(d.cnt_daily) FROM daily d
                      WHERE d.user_id = b.user_id AND d.date < b.date
                        AND d.date >= b.date - INTERVAL 30 DAY), 0) AS BIGINT) AS total
FROM base b
ORDER BY b.user_id, b.date, b.transaction_id NULLS LAST
"""

DAILY_DISTINCT_COUNTS_SQL = """
SELECT user_id, date, CAST(COUNT(DISTINCT transaction_id) AS BIGINT) AS cnt_daily
FROM transactions GROUP BY user_id, date
"""

DAILY_JOIN_BACK_SQL = """
WITH base AS (
    SELECT DISTINCT transaction_id, user_id, date FROM transactions
    WHERE user_id IS NOT NULL AND date IS NOT NULL
)
SELECT b.transaction_id, b.user_id, b.date, d.cnt_daily
FROM base b
JOIN (SELECT user_id, date, CAST(COUNT(DISTINCT transaction_id) AS BIGINT) AS cnt_daily
      FROM transactions GROUP BY 1, 2) d
  ON d.user_id = b.user_id AND d.date = b.date
"""

LOOKBACK_RANGE_JOIN_SQL = """
WITH daily AS (
    SELECT user_id, date, CAST(COUNT(DISTINCT transaction_id) AS BIGINT) AS cnt_daily
    FROM transactions WHERE user_id IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2
)
SELECT a.user_id, a.date, b.date AS prior_date, b.cnt_daily AS prior_cnt
FROM daily a LEFT JOIN daily b
  ON b.user_id = a.user_id AND b.date < a.date AND b.date >= a.date - INTERVAL 7 DAY
"""

SORT_BY_KEYS_SQL = """
WITH f AS (""" + ROLLING_TRANSACTION_COUNT_SQL.replace(
    "ORDER BY b.user_id, b.date, b.transaction_id NULLS LAST", ""
) + """)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY user_id ASC NULLS LAST, date ASC NULLS LAST,
                                transaction_id ASC NULLS LAST) AS BIGINT) AS position,
       transaction_id, user_id, date, total
FROM f ORDER BY position
"""
