"""Category report jobs over the typed ``users`` and ``transactions`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import drivers, report
from ledgerline.operators.diff import keyed_diff
from ledgerline.operators.ordinal import dense_ordinal
from ledgerline.session import scratch_path
from ledgerline.sources.sinks import append_by_position, read_back_lines, write_single_csv
from ledgerline.sources.tables import read_table

REPORT_COLUMNS = ["transaction_category_id", "sum_amount", "num_users"]


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "users"), read_table(spark, tables_dir, "transactions")


def report_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each category of the report, the fewest transactions that make up half of its amount."""
    return drivers.report_drivers(read_table(spark, tables_dir, "transactions"), read_table(spark, tables_dir, "users"))


def category_report_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: total amount and distinct active users of non-blocked transactions.

    A user is active when some users row says so; a user listed several times
    counts once. Ordered by ``sum_amount`` descending, then category.
    """
    users, txs = _inputs(spark, tables_dir)
    return report.category_report(txs, report.active_users(users))


def category_report_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report as the classic SQL inner join defines it: repeated active users rows multiply sums."""
    users, txs = _inputs(spark, tables_dir)
    return report.category_report_inner_join(txs, users)


def approx_distinct_users_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed report with an approximate distinct-user count, for very large inputs."""
    users, txs = _inputs(spark, tables_dir)
    return report.report_from_sketches(report.category_sketches(txs, report.active_users(users)))


def active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ids of users with at least one active row."""
    return report.active_users(read_table(spark, tables_dir, "users"))


def unblocked_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-blocked transactions with the columns the report needs."""
    return report.unblocked_transactions(read_table(spark, tables_dir, "transactions"))


def semi_join_active(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions of active users, each row kept once however often its user is listed."""
    users, txs = _inputs(spark, tables_dir)
    return report.semi_join_active(txs, users)


def inner_join_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each transaction paired with every users row of its user, with that row's ``is_active``."""
    users, txs = _inputs(spark, tables_dir)
    return report.inner_join_users(txs, users)


def sum_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total amount per category over all transactions."""
    return report.sum_by_category(read_table(spark, tables_dir, "transactions"))


def distinct_users_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct users per category over all transactions."""
    return report.distinct_users_by_category(read_table(spark, tables_dir, "transactions"))


def sort_by_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed report in ascending amount order, with each row's position 1..N."""
    users, txs = _inputs(spark, tables_dir)
    rows = report.category_report(txs, report.active_users(users), descending=False)
    order = [F.col("sum_amount").asc_nulls_last(), F.col("transaction_category_id").asc_nulls_last()]
    numbered = dense_ordinal(rows, order, name="position")
    return numbered.select("position", *REPORT_COLUMNS).orderBy("position")


def report_forms_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories where the semi-join report and the inner-join report disagree."""
    left = category_report_typed(spark, tables_dir)
    right = category_report_sql(spark, tables_dir)
    d = keyed_diff(left, right, "transaction_category_id", ["sum_amount", "num_users"])
    return d.select(
        "transaction_category_id", "left_sum_amount", "right_sum_amount", "left_num_users", "right_num_users"
    )


def csv_report_sink(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Write the typed report as one CSV file into ``folder`` and return the file's lines.

    Without ``folder``, a new folder under the session's checkpoint root is used.
    """
    folder = folder or scratch_path(spark, "report-csv")
    rows = category_report_typed(spark, tables_dir)
    order = [F.col("sum_amount").desc_nulls_last(), F.col("transaction_category_id").asc_nulls_last()]
    write_single_csv(rows, folder, order)
    return read_back_lines(spark, folder).orderBy("line_no")


def append_report(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Append the inner-join report to the existing results ``table`` by position; returns the table."""
    append_by_position(category_report_sql(spark, tables_dir).select(*REPORT_COLUMNS), table)
    return spark.table(table)


# Check SQL (DuckDB) for the typed report, written independently of the
# DataFrame plan: an EXISTS semi join, so repeated users rows never multiply.
CATEGORY_REPORT_TYPED_SQL = """
SELECT t.transaction_category_id,
       CAST(SUM(t.transaction_amount) AS BIGINT) AS sum_amount,
       CAST(COUNT(DISTINCT t.user_id) AS BIGINT) AS num_users
FROM transactions t
WHERE t.is_blocked = FALSE
  AND EXISTS (SELECT 1 FROM users u WHERE u.user_id = t.user_id AND u.is_active)
GROUP BY t.transaction_category_id
ORDER BY sum_amount DESC NULLS LAST, transaction_category_id ASC NULLS LAST
"""

ACTIVE_USERS_SQL = """
SELECT DISTINCT user_id FROM users WHERE is_active AND user_id IS NOT NULL
"""

UNBLOCKED_TRANSACTIONS_SQL = """
SELECT transaction_id, user_id, transaction_amount, transaction_category_id
FROM transactions WHERE is_blocked = FALSE
"""

SEMI_JOIN_ACTIVE_SQL = """
SELECT t.* FROM transactions t
WHERE t.user_id IN (SELECT user_id FROM users WHERE is_active)
"""

INNER_JOIN_USERS_SQL = """
SELECT t.transaction_id, t.date, t.user_id, t.is_blocked, t.transaction_amount,
       t.transaction_category_id, u.is_active
FROM transactions t JOIN users u ON t.user_id = u.user_id
"""

SUM_BY_CATEGORY_SQL = """
SELECT transaction_category_id, CAST(SUM(transaction_amount) AS BIGINT) AS sum_amount
FROM transactions GROUP BY transaction_category_id
"""

DISTINCT_USERS_BY_CATEGORY_SQL = """
SELECT transaction_category_id, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS num_users
FROM transactions GROUP BY transaction_category_id
"""

SORT_BY_AMOUNT_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY sum_amount ASC NULLS LAST,
                                transaction_category_id ASC NULLS LAST) AS BIGINT) AS position,
       transaction_category_id, sum_amount, num_users
FROM (""" + CATEGORY_REPORT_TYPED_SQL.replace(
    "ORDER BY sum_amount DESC NULLS LAST, transaction_category_id ASC NULLS LAST", ""
) + """) r
ORDER BY position
"""
