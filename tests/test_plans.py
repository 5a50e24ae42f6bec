"""Plan checks: no Python UDFs, no nested-loop or cartesian joins, no single-partition window over a table."""

import os
import re

import pytest

from ledgerline.plans import feature_jobs, history_jobs, ingest_jobs, report_jobs

JOBS = [
    report_jobs.category_report_typed,
    report_jobs.category_report_sql,
    report_jobs.approx_distinct_users_by_category,
    report_jobs.inner_join_users,
    feature_jobs.rolling_transaction_count_days,
    feature_jobs.lookback_distinct_count,
    feature_jobs.lookback_range_join,
    feature_jobs.result_diff,
    history_jobs.history_check,
    history_jobs.run_boundary_split,
    history_jobs.run_endpoint_join,
    ingest_jobs.decode_transactions,
    ingest_jobs.quality_violations,
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct")


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_shape(spark, data_dir, job):
    df = job(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for word in FORBIDDEN:
        assert word not in plan
    for line in plan.splitlines():
        if "Window [" in line:
            assert not re.search(r"windowspecdefinition\((?!\w+#)", line), line


def test_report_aggregates_before_the_first_shuffle(spark, data_dir):
    df = report_jobs.category_report_typed(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    pattern = r"HashAggregate\(keys=\[transaction_category_id#\d+, user_id#\d+\], functions=\[partial_sum"
    assert re.search(pattern, plan)


def test_scans_read_only_needed_columns_and_push_filters(spark, data_dir):
    df = report_jobs.unblocked_transactions(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(is_blocked), Not(EqualTo(is_blocked,true))]" in plan
    read = plan.split("ReadSchema: ")[1].split(" ")[0]
    assert read.startswith("struct<transaction_id:string,user_id:string,is_blocked:boolean,transaction_amount:int")
    assert "date" not in read
