"""Jobs over the given tables agree with their check SQL run in DuckDB."""

import decimal
import os
from collections import Counter

import duckdb
import pytest

from ledgerline.plans import feature_jobs, history_jobs, ingest_jobs, report_jobs, table_jobs

TABLES = [
    "users",
    "transactions",
    "dim_dep_agreement",
    "dim_pool_agreement",
    "user_lines",
    "transaction_lines",
    "delivery_lines",
]

CASES = [
    (report_jobs.category_report_typed, report_jobs.CATEGORY_REPORT_TYPED_SQL, True),
    (report_jobs.active_users, report_jobs.ACTIVE_USERS_SQL, False),
    (report_jobs.semi_join_active, report_jobs.SEMI_JOIN_ACTIVE_SQL, False),
    (report_jobs.inner_join_users, report_jobs.INNER_JOIN_USERS_SQL, False),
    (report_jobs.sum_by_category, report_jobs.SUM_BY_CATEGORY_SQL, False),
    (report_jobs.distinct_users_by_category, report_jobs.DISTINCT_USERS_BY_CATEGORY_SQL, False),
    (report_jobs.sort_by_amount, report_jobs.SORT_BY_AMOUNT_SQL, True),
    (feature_jobs.rolling_transaction_count_days, feature_jobs.ROLLING_TRANSACTION_COUNT_DAYS_SQL, False),
    (feature_jobs.daily_distinct_counts, feature_jobs.DAILY_DISTINCT_COUNTS_SQL, False),
    (feature_jobs.daily_join_back, feature_jobs.DAILY_JOIN_BACK_SQL, False),
    (feature_jobs.lookback_range_join, feature_jobs.LOOKBACK_RANGE_JOIN_SQL, False),
    (feature_jobs.sort_by_keys, feature_jobs.SORT_BY_KEYS_SQL, True),
    (history_jobs.history_check, history_jobs.HISTORY_CHECK_SQL, False),
    (history_jobs.compacted_history_check, history_jobs.COMPACTED_HISTORY_CHECK_SQL, False),
    (history_jobs.run_start_flag, history_jobs.RUN_START_FLAG_SQL, False),
    (history_jobs.run_end_flag, history_jobs.RUN_END_FLAG_SQL, False),
    (history_jobs.run_boundary_split, history_jobs.RUN_BOUNDARY_SPLIT_SQL, False),
    (history_jobs.run_endpoint_join, history_jobs.RUN_ENDPOINT_JOIN_SQL, False),
    (history_jobs.union_distinct, history_jobs.UNION_DISTINCT_SQL, False),
    (history_jobs.surrogate_key, history_jobs.SURROGATE_KEY_SQL, True),
    (ingest_jobs.decode_users, ingest_jobs.DECODE_USERS_SQL, False),
    (ingest_jobs.decode_transactions, ingest_jobs.DECODE_TRANSACTIONS_SQL, False),
    (ingest_jobs.quality_violations, ingest_jobs.QUALITY_VIOLATIONS_SQL, False),
    (ingest_jobs.quality_gate, ingest_jobs.QUALITY_GATE_SQL, False),
    (ingest_jobs.violation_counts, ingest_jobs.VIOLATION_COUNTS_SQL, False),
    (table_jobs.table_scan, table_jobs.TABLE_SCAN_SQL, False),
    (history_jobs.compact_history_check_large, history_jobs.COMPACT_LARGE_HISTORY_SQL, True),
    (history_jobs.monthly_product_portfolio, history_jobs.MONTHLY_PRODUCT_PORTFOLIO_SQL, False),
    (ingest_jobs.category_report_or_failure, ingest_jobs.CATEGORY_REPORT_OR_FAILURE_SQL, True),
    (ingest_jobs.delivery_category_reports, ingest_jobs.DELIVERY_CATEGORY_REPORTS_SQL, False),
    (ingest_jobs.active_users_from_csv, ingest_jobs.ACTIVE_USERS_FROM_CSV_SQL, False),
]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    return round(v, 9) if isinstance(v, float) else v


def _folders(data_dir):
    out = [os.path.join(data_dir, "sf0.001")]
    odd = os.path.join(data_dir, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.fixture(scope="module")
def duck(data_dir):
    cons = {}
    for folder in _folders(data_dir):
        con = duckdb.connect()
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
        cons[folder] = con
    return cons


@pytest.mark.parametrize("job, sql, ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_check_sql(spark, duck, job, sql, ordered):
    for folder, con in duck.items():
        df = job(spark, folder)
        got = [tuple(_norm(v) for v in r) for r in df.collect()]
        res = con.execute(sql)
        want = [tuple(_norm(v) for v in r) for r in res.fetchall()]
        assert df.columns == [d[0] for d in res.description]
        if ordered:
            assert got == want, folder
        else:
            assert Counter(got) == Counter(want), folder


def test_saved_jobs_match_check_sql(spark, duck):
    for folder, con in duck.items():
        rows = feature_jobs.rolling_transaction_count(spark, folder, feature_table=None)
        assert [tuple(r) for r in rows.collect()] == con.execute(feature_jobs.ROLLING_TRANSACTION_COUNT_SQL).fetchall()
        hist = history_jobs.compact_history(spark, folder, table=None)
        want = [tuple(_norm(v) for v in r) for r in con.execute(history_jobs.COMPACT_HISTORY_SQL).fetchall()]
        assert [tuple(_norm(v) for v in r) for r in hist.collect()] == want
        smooth = history_jobs.smooth_history(spark, folder, table=None)
        want = [tuple(_norm(v) for v in r) for r in con.execute(history_jobs.SMOOTH_HISTORY_SQL).fetchall()]
        assert [tuple(_norm(v) for v in r) for r in smooth.collect()] == want
