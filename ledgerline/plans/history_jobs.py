"""Agreement history jobs over the ``dim_dep_agreement`` table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerline.errors import HistoryError
from ledgerline.operators import history
from ledgerline.operators.clients import client_groups as grouped_clients
from ledgerline.operators.diff import keyed_diff
from ledgerline.operators.smooth import month_end_portfolio, smooth_versions
from ledgerline.operators.smooth import smooth_history as smoothed
from ledgerline.plans.common import save_if_absent_then_read
from ledgerline.sources.sinks import save_table_if_absent
from ledgerline.sources.tables import read_table

COMPACTED_TABLE = "dim_dep_agreement_compacted"
SMOOTH_TABLE = "dim_dep_agreement_smooth"


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dim_dep_agreement")


def compact_history(spark: SparkSession, tables_dir: str, table: str | None = COMPACTED_TABLE) -> DataFrame:
    """Merge runs of unchanged versions and renumber ``sk``; saved as ``table`` if it does not exist."""
    rows = history.compact_history(_history(spark, tables_dir))
    if table:
        rows, _ = save_if_absent_then_read(spark, rows, table)
    return rows.orderBy("sk")


def create_table_if_absent(spark: SparkSession, tables_dir: str, table: str = COMPACTED_TABLE) -> DataFrame:
    """Save the compacted history as ``table`` unless it exists, and return the table's content."""
    if not spark.catalog.tableExists(table):
        save_table_if_absent(history.compact_history(_history(spark, tables_dir)), table)
    return spark.table(table)


def compacted_history_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps and overlaps that remain between consecutive versions after compaction."""
    return history.compacted_history_check(history.compact_history(_history(spark, tables_dir)))


def history_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps and overlaps between consecutive versions of each agreement."""
    return history.history_check(_history(spark, tables_dir))


def run_start_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version, flagged when it starts a run."""
    return history.run_start_flag(_history(spark, tables_dir))


def run_end_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version, flagged when it ends a run."""
    return history.run_end_flag(_history(spark, tables_dir))


def run_boundary_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions that start or end runs, with their role."""
    return history.run_boundary_split(_history(spark, tables_dir))


def run_endpoint_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged interval of every multi-version run."""
    return history.run_endpoint_join(_history(spark, tables_dir))


def union_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The compacted history without keys, built from run endpoints and single versions."""
    return history.union_distinct(_history(spark, tables_dir))


def surrogate_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct versions numbered 1..N in agreement and date order."""
    return history.surrogate_key(_history(spark, tables_dir)).orderBy("new_sk")


def compact_history_check_large(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The compacted history of pool agreements, a few of which hold most versions.

    The rows are compared, keys included, with those found in another way, by joins; any difference is a
    ``HistoryError``.
    """
    versions = read_table(spark, tables_dir, "dim_pool_agreement")
    rows = history.compact_history(versions)
    differing = keyed_diff(rows, history.compact_history_by_joins(versions), "sk", history.VALUE_COLUMNS).take(1)
    if differing:
        raise HistoryError(f"the two compactions of the pool agreements differ at {differing[0]}")
    return rows.orderBy("sk")


def smooth_history(spark: SparkSession, tables_dir: str, table: str | None = SMOOTH_TABLE) -> DataFrame:
    """The history merged and without gaps or overlaps; saved as ``table`` if it does not exist.

    The result is checked first: a gap or overlap that is left is a ``HistoryError``, and nothing is saved.
    """
    rows = smoothed(_history(spark, tables_dir))
    left = history.compacted_history_check(rows).take(1)
    if left:
        raise HistoryError(f"the smoothed history still has a gap or an overlap: {left[0]}")
    if table:
        rows, _ = save_if_absent_then_read(spark, rows, table)
    return rows.orderBy("sk")


def monthly_product_portfolio(
    spark: SparkSession, tables_dir: str, first: dt.date = dt.date(2010, 1, 31), last: dt.date = dt.date(2026, 12, 31)
) -> DataFrame:
    """Agreements in force, clients and average rate per product at each month end from ``first`` to ``last``."""
    return month_end_portfolio(smooth_versions(_history(spark, tables_dir)), first, last)


def compacted_key_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Old surrogate keys with the keys that replace them in the compacted history."""
    return history.compacted_key_map(_history(spark, tables_dir))


def client_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients connected through agreements they held, directly or through other clients, as one group."""
    return grouped_clients(_history(spark, tables_dir))


_ORDER = "actual_from_dt ASC NULLS LAST, actual_to_dt ASC NULLS LAST, client_id ASC NULLS LAST, " \
    "product_id ASC NULLS LAST, interest_rate ASC NULLS LAST"

# Check SQL (DuckDB) for the compaction: gaps-and-islands with a running
# count of attribute changes per agreement.
COMPACT_HISTORY_SQL = f"""
WITH v AS (SELECT DISTINCT agrmnt_id, actual_from_dt, actual_to_dt, client_id, product_id, interest_rate
           FROM dim_dep_agreement),
f AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY agrmnt_id ORDER BY {_ORDER}) AS rn,
           CASE WHEN LAG(client_id) OVER w IS NOT DISTINCT FROM client_id
                 AND LAG(product_id) OVER w IS NOT DISTINCT FROM product_id
                 AND LAG(interest_rate) OVER w IS NOT DISTINCT FROM interest_rate
                 AND ROW_NUMBER() OVER w > 1 THEN 0 ELSE 1 END AS chg
    FROM v WINDOW w AS (PARTITION BY agrmnt_id ORDER BY {_ORDER})
),
g AS (SELECT *, SUM(chg) OVER (PARTITION BY agrmnt_id ORDER BY rn) AS run FROM f),
r AS (
    SELECT agrmnt_id, arg_min_null(actual_from_dt, rn) AS actual_from_dt, arg_max_null(actual_to_dt, rn) AS actual_to_dt,
           client_id, product_id, interest_rate
    FROM g GROUP BY agrmnt_id, run, client_id, product_id, interest_rate
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY agrmnt_id ASC NULLS LAST, {_ORDER}) AS BIGINT) AS sk,
       agrmnt_id, actual_from_dt, actual_to_dt, client_id, product_id, interest_rate
FROM r ORDER BY sk
"""

RUN_START_FLAG_SQL = f"""
SELECT *, COALESCE(NOT (LAG(client_id) OVER w IS NOT DISTINCT FROM client_id
                        AND LAG(product_id) OVER w IS NOT DISTINCT FROM product_id
                        AND LAG(interest_rate) OVER w IS NOT DISTINCT FROM interest_rate)
                   OR ROW_NUMBER() OVER w = 1, TRUE) AS run_start
FROM dim_dep_agreement WINDOW w AS (PARTITION BY agrmnt_id ORDER BY {_ORDER}, sk ASC NULLS LAST)
"""

RUN_END_FLAG_SQL = f"""
SELECT *, COALESCE(NOT (LEAD(client_id) OVER w IS NOT DISTINCT FROM client_id
                        AND LEAD(product_id) OVER w IS NOT DISTINCT FROM product_id
                        AND LEAD(interest_rate) OVER w IS NOT DISTINCT FROM interest_rate)
                   OR ROW_NUMBER() OVER w = COUNT(*) OVER (PARTITION BY agrmnt_id), TRUE) AS run_end
FROM dim_dep_agreement WINDOW w AS (PARTITION BY agrmnt_id ORDER BY {_ORDER}, sk ASC NULLS LAST)
"""

SURROGATE_KEY_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY agrmnt_id ASC NULLS LAST, {_ORDER}, sk ASC NULLS LAST) AS BIGINT)
           AS new_sk, *
FROM (SELECT DISTINCT * FROM dim_dep_agreement) d ORDER BY new_sk
"""

UNION_DISTINCT_SQL = COMPACT_HISTORY_SQL.replace(
    "SELECT CAST(ROW_NUMBER() OVER (ORDER BY agrmnt_id ASC NULLS LAST, " + _ORDER + ") AS BIGINT) AS sk,\n       ",
    "SELECT DISTINCT ",
).replace("FROM r ORDER BY sk", "FROM r")

_PAIR_RULES = """
    CASE WHEN e_from IS NULL OR e_to IS NULL OR l_from IS NULL OR l_to IS NULL THEN 'unknown'
         WHEN l_from > e_to + 1 THEN 'gap' ELSE 'overlap' END AS kind,
    CAST(CASE WHEN e_from IS NULL OR e_to IS NULL OR l_from IS NULL OR l_to IS NULL THEN NULL
              WHEN l_from > e_to + 1 THEN l_from - e_to - 1
              ELSE GREATEST(LEAST(e_to, l_to) - GREATEST(e_from, l_from) + 1, 1) END AS BIGINT) AS days
"""

HISTORY_CHECK_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM dim_dep_agreement),
p AS (
    SELECT agrmnt_id, sk AS earlier_sk, actual_from_dt AS e_from, actual_to_dt AS e_to,
           LEAD(sk) OVER w AS later_sk, LEAD(actual_from_dt) OVER w AS l_from,
           LEAD(actual_to_dt) OVER w AS l_to, ROW_NUMBER() OVER w AS rn, COUNT(*) OVER (PARTITION BY agrmnt_id) AS n
    FROM d WINDOW w AS (PARTITION BY agrmnt_id ORDER BY {_ORDER}, sk ASC NULLS LAST)
)
SELECT agrmnt_id, earlier_sk, e_from AS earlier_from_dt, e_to AS earlier_to_dt, later_sk,
       l_from AS later_from_dt, l_to AS later_to_dt, {_PAIR_RULES}
FROM p WHERE rn < n AND (e_from IS NULL OR e_to IS NULL OR l_from IS NULL OR l_to IS NULL OR l_from <> e_to + 1)
"""

COMPACTED_HISTORY_CHECK_SQL = f"""
WITH c AS ({COMPACT_HISTORY_SQL.replace("FROM r ORDER BY sk", "FROM r")}),
p AS (
    SELECT agrmnt_id, sk AS earlier_sk, actual_from_dt AS e_from, actual_to_dt AS e_to,
           LEAD(sk) OVER w AS later_sk, LEAD(actual_from_dt) OVER w AS l_from, LEAD(actual_to_dt) OVER w AS l_to
    FROM c WINDOW w AS (PARTITION BY agrmnt_id ORDER BY sk)
)
SELECT agrmnt_id, earlier_sk, later_sk, e_to AS earlier_to_dt, l_from AS later_from_dt, {_PAIR_RULES}
FROM p WHERE later_sk IS NOT NULL AND (e_from IS NULL OR e_to IS NULL OR l_from IS NULL OR l_to IS NULL OR l_from <> e_to + 1)
"""

RUN_BOUNDARY_SPLIT_SQL = f"""
WITH f AS (
    SELECT *,
           COALESCE(NOT (LAG(client_id) OVER w IS NOT DISTINCT FROM client_id
                         AND LAG(product_id) OVER w IS NOT DISTINCT FROM product_id
                         AND LAG(interest_rate) OVER w IS NOT DISTINCT FROM interest_rate)
                    OR ROW_NUMBER() OVER w = 1, TRUE) AS s,
           COALESCE(NOT (LEAD(client_id) OVER w IS NOT DISTINCT FROM client_id
                         AND LEAD(product_id) OVER w IS NOT DISTINCT FROM product_id
                         AND LEAD(interest_rate) OVER w IS NOT DISTINCT FROM interest_rate)
                    OR ROW_NUMBER() OVER w = COUNT(*) OVER (PARTITION BY agrmnt_id), TRUE) AS e
    FROM dim_dep_agreement WINDOW w AS (PARTITION BY agrmnt_id ORDER BY {_ORDER}, sk ASC NULLS LAST)
)
SELECT sk, agrmnt_id, actual_from_dt, actual_to_dt, client_id, product_id, interest_rate,
       CASE WHEN s AND e THEN 'single' WHEN s THEN 'start' ELSE 'end' END AS role
FROM f WHERE s OR e
"""

RUN_ENDPOINT_JOIN_SQL = f"""
WITH b AS ({RUN_BOUNDARY_SPLIT_SQL}),
n AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY agrmnt_id, role ORDER BY {_ORDER}, sk ASC NULLS LAST) AS k
    FROM b WHERE role <> 'single'
)
SELECT s.agrmnt_id, s.actual_from_dt, e.actual_to_dt, s.client_id, s.product_id, s.interest_rate
FROM n s JOIN n e ON s.agrmnt_id IS NOT DISTINCT FROM e.agrmnt_id AND s.k = e.k
WHERE s.role = 'start' AND e.role = 'end'
"""

COMPACT_LARGE_HISTORY_SQL = COMPACT_HISTORY_SQL.replace("dim_dep_agreement", "dim_pool_agreement")

SMOOTH_HISTORY_SQL = """
WITH d AS (
    SELECT * FROM dim_dep_agreement WHERE actual_from_dt IS NOT NULL
    QUALIFY ROW_NUMBER() OVER (PARTITION BY agrmnt_id, actual_from_dt
        ORDER BY actual_to_dt DESC NULLS FIRST, client_id DESC NULLS FIRST, product_id DESC NULLS FIRST,
                 interest_rate DESC NULLS FIRST) = 1
), v AS (
    SELECT * REPLACE (COALESCE(LEAD(actual_from_dt) OVER w - 1,
                               GREATEST(COALESCE(actual_to_dt, DATE '9999-12-31'), actual_from_dt)) AS actual_to_dt),
           (client_id, product_id, interest_rate)::VARCHAR AS state
    FROM d WINDOW w AS (PARTITION BY agrmnt_id ORDER BY actual_from_dt)
), f AS (
    SELECT *, (LAG(state) OVER w IS DISTINCT FROM state)::INT AS changed
    FROM v WINDOW w AS (PARTITION BY agrmnt_id ORDER BY actual_from_dt)
), g AS (SELECT *, SUM(changed) OVER (PARTITION BY agrmnt_id ORDER BY actual_from_dt) AS run FROM f),
r AS (
    SELECT agrmnt_id, MIN(actual_from_dt) AS actual_from_dt, MAX(actual_to_dt) AS actual_to_dt,
           client_id, product_id, interest_rate
    FROM g GROUP BY agrmnt_id, run, client_id, product_id, interest_rate
)
SELECT ROW_NUMBER() OVER (ORDER BY agrmnt_id NULLS LAST, actual_from_dt) AS sk, * FROM r ORDER BY sk
"""

MONTHLY_PRODUCT_PORTFOLIO_SQL = f"""
WITH s AS ({SMOOTH_HISTORY_SQL}),
m AS (SELECT LAST_DAY(x::DATE) AS month_end
      FROM generate_series(DATE '2010-01-01', DATE '2026-12-01', INTERVAL 1 MONTH) AS t(x))
SELECT month_end, product_id, COUNT(*) AS n_agreements, COUNT(DISTINCT client_id) AS n_clients,
       AVG(interest_rate) AS avg_interest_rate
FROM m JOIN s ON actual_from_dt <= month_end AND actual_to_dt >= month_end
GROUP BY month_end, product_id
"""
