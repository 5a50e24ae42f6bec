"""Numbered lines, CSV fields and sinks."""

import os

import pytest

from ledgerline.plans import ingest_jobs
from ledgerline.plans.common import save_if_absent_then_read
from ledgerline.sources import sinks
from tests.helpers import collect, write_export


def test_csv_scan_splits_by_position(spark, scratch):
    write_export(f"{scratch}/u", {"u.csv": ["user_id,is_active", "a, b ,c  ", ""]})
    write_export(f"{scratch}/t", {"t.csv": ["h", "1,2,3,4,5,6,7"]})
    rows = collect(ingest_jobs.csv_scan(spark, f"{scratch}/u", f"{scratch}/t"), ["source", "line_no"])
    assert rows == [
        ("transactions", "t.csv", 1, 7, "1", "2", "3", "4", "5", "6"),
        ("users", "u.csv", 1, 3, "a", " b ", "c", None, None, None),
        ("users", "u.csv", 2, 1, "", None, None, None, None, None),
    ]


def test_report_csv_has_header_even_when_empty(spark, scratch):
    from pyspark.sql import functions as F

    from ledgerline import schemas

    empty = spark.createDataFrame([], schemas.CATEGORY_REPORT)
    sinks.write_single_csv(empty, f"{scratch}/e", [F.col("sum_amount")])
    assert collect(sinks.read_back_lines(spark, f"{scratch}/e")) == [(0, "transaction_category_id,sum_amount,num_users")]
    rows = spark.createDataFrame([(1, 5, 2), (None, 9, 1)], schemas.CATEGORY_REPORT)
    sinks.write_single_csv(rows, f"{scratch}/r", [F.col("sum_amount").desc()])
    assert collect(sinks.read_back_lines(spark, f"{scratch}/r"), ["line_no"]) == [
        (0, "transaction_category_id,sum_amount,num_users"), (1, ",9,1"), (2, "1,5,2")
    ]


def test_table_saved_once_and_appends_by_position(spark, scratch):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS io_test LOCATION '{scratch}/db'")
    first = spark.createDataFrame([(1, "a")], "k int, v string")
    second = spark.createDataFrame([(2, "b")], "k int, v string")
    sinks.save_table_if_absent(first, "io_test.once")
    sinks.save_table_if_absent(second, "io_test.once")
    assert collect(spark.table("io_test.once")) == [(1, "a")]
    spark.sql("CREATE TABLE io_test.results (x INT, y STRING) USING parquet")
    renamed = spark.createDataFrame([(3, "c")], "first int, second string")
    sinks.append_by_position(renamed, "io_test.results")
    sinks.append_by_position(renamed, "io_test.results")
    assert collect(spark.table("io_test.results")) == [(3, "c"), (3, "c")]


def test_file_names_are_reported_as_they_are(spark, scratch):
    names = ["a b%20c.csv", "d+e.csv", "ü/f.csv"]
    write_export(f"{scratch}/in", {name: ["h", "x"] for name in names})
    for root in (f"{scratch}/in", os.path.relpath(f"{scratch}/in", spark._jvm.java.lang.System.getProperty("user.dir"))):
        found = ingest_jobs.export_lines(spark, root).select("file_name").distinct().collect()
        assert {r.file_name for r in found} == set(names)


def test_saved_table_is_found_again_or_reported(spark, scratch):
    rows = spark.range(3)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS leftovers LOCATION '{scratch}/db'")
    rows.write.parquet(f"{scratch}/db/whole")
    os.makedirs(f"{scratch}/db/broken/part")
    _, saved = save_if_absent_then_read(spark, spark.range(9), "leftovers.whole")
    assert not saved and spark.table("leftovers.whole").count() == 3
    with pytest.raises(RuntimeError, match="unfinished write"):
        save_if_absent_then_read(spark, rows, "leftovers.broken")
    spark.sql("DROP DATABASE leftovers CASCADE")
