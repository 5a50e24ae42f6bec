"""The category report and its parts."""

import os

import pytest

from ledgerline import DataQualityError, schemas
from ledgerline.operators import features, report
from ledgerline.plans import ingest_jobs, report_jobs
from tests.helpers import collect, day, no_python_udf, t, transactions_df, u, users_df, write_export

USERS_HEADER = "user_id,is_active"
TX_HEADER = "transaction_id,date,user_id,is_blocked,transaction_amount,transaction_category_id"


def typed_report(spark, txs, users):
    return collect(report.category_report(transactions_df(spark, txs), report.active_users(users_df(spark, users))))


def report_of(spark, scratch, users, txs, job=ingest_jobs.category_report, **options):
    write_export(f"{scratch}/u", {"users.csv": users})
    write_export(f"{scratch}/t", {"2021/05/tx.csv": txs}, ending=options.pop("ending", "\n"))
    places = [f"{scratch}/r", *([f"{scratch}/q"] if job is ingest_jobs.category_report_skip_invalid else [])]
    return collect(job(spark, f"{scratch}/u", f"{scratch}/t", *places, **options))


# A made-up export: one user active, one not; one row blocked; two rows in category 9 and one in 4.
ROWS = [
    f"{t(11)},2021-05-03,{u(7)},0,35,9",
    f"{t(12)},2021-05-03,{u(7)},0,-5,9",
    f"{t(13)},2021-05-04,{u(7)},1,900,4",
    f"{t(14)},2021-05-04,{u(7)},0,31,4",
    f"{t(15)},2021-05-04,{u(8)},0,77,4",
]


def test_report_is_written_and_returned(spark, scratch):
    users = [USERS_HEADER, f"{u(7)},true", f"{u(8)},0"]
    assert report_of(spark, scratch, users, [TX_HEADER, *ROWS], ending="\r\n") == [(4, 31, 1), (9, 30, 1)]
    (part,) = [f for f in os.listdir(f"{scratch}/r") if f.endswith(".csv")]
    with open(os.path.join(f"{scratch}/r", part)) as fh:
        assert fh.read().splitlines() == ["transaction_category_id,sum_amount,num_users", "4,31,1", "9,30,1"]


def test_files_without_header_keep_their_first_record(spark, scratch):
    assert report_of(spark, scratch, [f"{u(7)},1"], ROWS[:1], skip_header=False) == [(9, 35, 1)]


@pytest.mark.parametrize("job", [ingest_jobs.category_report, ingest_jobs.category_report_skip_invalid])
@pytest.mark.parametrize("rows", [[], [ROWS[2]], [ROWS[4]]], ids=["header only", "all blocked", "user not active"])
def test_report_without_a_kept_transaction_is_empty(spark, scratch, job, rows):
    assert report_of(spark, scratch, [USERS_HEADER, f"{u(7)},1"], [TX_HEADER, *rows], job) == []
    (part,) = [f for f in os.listdir(f"{scratch}/r") if f.endswith(".csv")]
    with open(os.path.join(f"{scratch}/r", part)) as fh:
        assert fh.read().splitlines() == ["transaction_category_id,sum_amount,num_users"]


def test_only_unblocked_line_is_bad(spark, scratch):
    # Made-up export whose only unblocked line has no amount.
    with pytest.raises(DataQualityError) as info:
        report_of(spark, scratch, [USERS_HEADER, f"{u(7)},1"], [TX_HEADER, ROWS[2], f"{t(1)},2021-05-03,{u(7)},0,none,4"])
    assert (info.value.file_name, info.value.line_no) == ("2021/05/tx.csv", 2)


def test_first_bad_line_stops_the_job(spark, scratch):
    write_export(f"{scratch}/u", {"u.csv": [USERS_HEADER, f"{u(1)},1"]})
    # Made-up export with a bad amount on line 2 of the second file.
    write_export(
        f"{scratch}/t",
        {"a.csv": [TX_HEADER, f"{t(1)},2022-01-01,{u(1)},0,5,1"], "b.csv": [TX_HEADER, f"{t(2)},2022-01-01,{u(9)},0,5,1", f"{t(3)},2022-01-01,{u(9)},0,x,1"]},
    )
    with pytest.raises(DataQualityError) as info:
        ingest_jobs.category_report(spark, f"{scratch}/u", f"{scratch}/t", f"{scratch}/r")
    assert (info.value.file_name, info.value.line_no, info.value.rule) == ("b.csv", 2, "failed to decode transaction_amount")


def test_users_are_checked_before_transactions(spark, scratch):
    write_export(f"{scratch}/u", {"u.csv": [USERS_HEADER, f"{u(1)},1", "1,1"]})
    write_export(f"{scratch}/t", {"a.csv": [TX_HEADER, "broken"]})
    with pytest.raises(DataQualityError) as info:
        ingest_jobs.category_report(spark, f"{scratch}/u", f"{scratch}/t", f"{scratch}/r")
    assert (info.value.source, info.value.line_no, info.value.rule) == ("users", 2, "failed to decode user_id")


def test_no_active_user_gives_an_empty_report_without_checking_transactions(spark, scratch):
    write_export(f"{scratch}/u", {"u.csv": [USERS_HEADER, f"{u(1)},0"]})
    write_export(f"{scratch}/t", {"a.csv": [TX_HEADER, "broken"]})
    rows = ingest_jobs.category_report(spark, f"{scratch}/u", f"{scratch}/t", f"{scratch}/r")
    assert rows.collect() == [] and rows.schema == schemas.CATEGORY_REPORT
    part = [f for f in os.listdir(f"{scratch}/r") if f.endswith(".csv")]
    with open(os.path.join(f"{scratch}/r", part[0])) as fh:
        assert fh.read().splitlines() == ["transaction_category_id,sum_amount,num_users"]


def test_skip_invalid_quarantines_bad_lines(spark, scratch):
    write_export(f"{scratch}/u", {"u.csv": [USERS_HEADER, f"{u(1)},1", "1,1", f"{u(1).upper()},0"]})
    write_export(
        f"{scratch}/t",
        {"a.csv": [TX_HEADER, f"{t(1)},2022-01-01,{u(1)},0,5,1", f"{t(2)},2022-01-01,{u(1)},0,x,1", "", f"{t(3)},2022-1-2,{{{u(1)}}},0,7,1"]},
    )
    rows = ingest_jobs.category_report_skip_invalid(
        spark, f"{scratch}/u", f"{scratch}/t", f"{scratch}/r", f"{scratch}/q"
    )
    assert collect(rows) == [(1, 12, 1)]
    q = spark.read.parquet(f"{scratch}/q")
    assert collect(q.select("source", "line_no", "error"), ["source", "line_no"]) == [
        ("transactions", 2, "failed to decode transaction_amount"),
        ("transactions", 3, "wrong number of columns"),
        ("users", 2, "failed to decode user_id"),
    ]


def test_categories_are_summed_apart_and_ordered_by_amount(spark):
    users = [(u(5), True), (u(6), True)]
    txs = [(t(n), day(n), u(5 + n % 2), n == 4, 100 - n * n, n // 3) for n in range(1, 8)]
    # Amounts 99, 96 in category 0; 91, (84 blocked), 75 in 1; 64, 51 in 2.
    assert typed_report(spark, txs, users) == [(0, 195, 2), (1, 166, 1), (2, 115, 2)]


def test_forms_of_the_report_differ_where_active_users_are_repeated(spark, scratch):
    users_df(spark, [(u(1), True), (u(1), True), (u(2), True)]).write.parquet(f"{scratch}/users.parquet")
    txs = [(t(1), day(1), u(1), False, 10, 1), (t(2), day(1), u(2), False, 3, 2)]
    transactions_df(spark, txs).write.parquet(f"{scratch}/transactions.parquet")
    assert collect(report_jobs.category_report_sql(spark, scratch)) == [(1, 20, 1), (2, 3, 1)]
    (row,) = report_jobs.report_forms_diff(spark, scratch).collect()
    assert (row.transaction_category_id, row.left_sum_amount, row.right_sum_amount) == (1, 10, 20)


def test_hot_user_partition_is_split(spark):
    changed = ["autoBroadcastJoinThreshold", "adaptive.advisoryPartitionSizeInBytes", "adaptive.coalescePartitions.enabled"]
    keep = {f"spark.sql.{k}": spark.conf.get(f"spark.sql.{k}") for k in changed}
    low = {k: f"spark.sql.adaptive.skewJoin.{k}" for k in ("skewedPartitionThresholdInBytes", "skewedPartitionFactor")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
        # A partition is split between the tasks that wrote it, of which so little data would have one only.
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        spark.conf.set(low["skewedPartitionThresholdInBytes"], "20k")
        spark.conf.set(low["skewedPartitionFactor"], "1.1")
        n = spark.range(0, 40_000, numPartitions=8).selectExpr(
            "uuid() as transaction_id", "date_add(date'2021-01-01', int(id % 9 div 8)) as date", f"if(id % 4 = 0, uuid(), '{u(1)}') as user_id",
            "false as is_blocked", "1 as transaction_amount", "1 as transaction_category_id",
        )
        joins = {
            "semi join": report.semi_join_active(n, users_df(spark, [(u(1), True), (u(2), True)])),
            "join back": features.daily_join_back(features.distinct_feature_rows(n), features.daily_distinct_counts(n)),
            "distinct look-back": features.lookback_distinct_count(n),
        }
        for name, rows in joins.items():
            rows.collect()
            assert "skew=true" in rows._jdf.queryExecution().executedPlan().toString(), name
    finally:
        for key, value in keep.items():
            spark.conf.set(key, value)
        for key in low.values():
            spark.conf.unset(key)


def test_user_listed_twice_counts_once_but_multiplies_in_the_join_form(spark):
    users = [(u(1), True), (u(1), True), (u(2), False), (None, True)]
    txs = [(t(1), day(1), u(1), False, 10, 1), (t(2), day(1), u(2), False, 3, 1), (t(3), day(1), None, False, 3, 1)]
    assert typed_report(spark, txs, users) == [(1, 10, 1)]
    joined = report.category_report_inner_join(transactions_df(spark, txs), users_df(spark, users))
    assert collect(joined) == [(1, 20, 1)]
    pairs = report.inner_join_users(transactions_df(spark, txs), users_df(spark, users))
    assert pairs.where("user_id = '%s'" % u(1)).count() == 2


def test_sums_do_not_overflow(spark):
    users = [(u(1), True)]
    txs = [(t(i), day(1), u(1), False, 2_000_000_000, 1) for i in range(3)]
    assert typed_report(spark, txs, users) == [(1, 6_000_000_000, 1)]


def test_ties_and_nulls_order(spark):
    users = [(u(1), True)]
    txs = [
        (t(1), day(1), u(1), False, 5, 2),
        (t(2), day(1), u(1), False, 5, 1),
        (t(3), day(1), u(1), False, None, 3),
        (t(4), day(1), u(1), False, 9, None),
        (t(5), day(1), u(1), None, 100, 4),
    ]
    assert typed_report(spark, txs, users) == [(None, 9, 1), (1, 5, 1), (2, 5, 1), (3, None, 1)]


def test_no_active_user_gives_no_rows(spark):
    assert typed_report(spark, [(t(1), day(1), u(1), False, 5, 2)], [(u(1), False), (u(2), None)]) == []


def test_semi_join_keeps_repeated_transactions(spark):
    users = [(u(1), True), (u(1), True), (u(1), False)]
    row = (t(1), day(1), u(1), True, 5, 2)
    out = report.semi_join_active(transactions_df(spark, [row, row]), users_df(spark, users))
    assert collect(out) == [row, row]


def test_distinct_users_and_sums_per_category(spark):
    txs = [(t(1), day(1), u(1), True, 5, 2), (t(1), day(1), u(1), True, 5, 2), (t(2), day(1), None, False, None, 2), (t(3), day(1), u(2), None, None, None)]
    df = transactions_df(spark, txs)
    assert collect(report.distinct_users_by_category(df), ["transaction_category_id"]) == [(None, 1), (2, 1)]
    assert collect(report.sum_by_category(df), ["transaction_category_id"]) == [(None, None), (2, 10)]


def test_approximate_counts_are_close_and_merge(spark):
    users = [(u(i), i % 10 > 0) for i in range(5000)]
    sizes = {0: 5000, 1: 300, 2: 3, None: 40}
    txs = [(t(i), day(1, 1 + i % 3), u(i), i % 7 == 0, i, category) for category, n in sizes.items() for i in range(n)]
    active = report.active_users(users_df(spark, users))
    exact = collect(report.category_report(transactions_df(spark, txs), active))
    parts = [report.category_sketches(transactions_df(spark, part), active) for part in (txs[:2000], txs[1000:])]
    for rows in (report.category_sketches(transactions_df(spark, txs), active), parts[0].unionByName(parts[1])):
        found = collect(report.report_from_sketches(rows))
        assert [r[0] for r in found] == [r[0] for r in exact] and all(abs(f[2] - e[2]) <= 0.05 * e[2] for f, e in zip(found, exact, strict=True))
    assert [r[:2] for r in collect(report.report_from_sketches(report.category_sketches(transactions_df(spark, txs), active)))] == [r[:2] for r in exact]


def test_report_plan_has_no_python_udf(spark):
    df = report.category_report(transactions_df(spark, [(t(1), day(1), u(1), False, 5, 2)]), users_df(spark, [(u(1), True)]))
    assert no_python_udf(df)
