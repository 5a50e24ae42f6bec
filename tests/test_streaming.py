"""Incremental jobs reach the batch result, whatever the arrival order and replays."""

import datetime as dt
import glob
import os
import random
import time
from collections import Counter
from decimal import Decimal

from ledgerline.operators import features
from ledgerline.plans import ingest_jobs
from ledgerline.streaming import features as feature_streams
from ledgerline.streaming import history as history_streams
from ledgerline.streaming import ingest
from tests.helpers import collect, history_df, t, transactions_df, u, write_export

TX_HEADER = "transaction_id,date,user_id,is_blocked,transaction_amount,transaction_category_id"


def _rows(seed, n=200):
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        d = dt.date(2021, 1, 1) + dt.timedelta(days=rng.randrange(70))
        out.append((t(rng.randrange(150)), d, u(rng.randrange(5)), rng.random() < 0.2, rng.randrange(100), rng.randrange(3)))
    return out


def test_rolling_and_daily_counts_with_late_rows_and_replays(spark, scratch):
    rows = _rows(1)
    rows += [(None, *rows[0][1:]), (t(1), None, *rows[1][2:]), (t(2), rows[2][1], None, *rows[2][3:])]
    waves = [rows[100:], rows[:100], rows[:30]]
    for i, wave in enumerate(waves):
        transactions_df(spark, wave).write.parquet(f"{scratch}/in/wave-{i}")
        feature_streams.rolling_count_stream(spark, f"{scratch}/in", f"{scratch}/f", f"{scratch}/ck")
        feature_streams.daily_counts_stream(spark, f"{scratch}/in", f"{scratch}/d", f"{scratch}/ck2")
    batch = features.rolling_transaction_count(transactions_df(spark, rows))
    assert collect(feature_streams.read_features(spark, f"{scratch}/f")) == collect(batch)
    month = features.rolling_transaction_count(transactions_df(spark, rows), days=30)
    assert collect(feature_streams.read_features(spark, f"{scratch}/f", days=30)) == collect(month)
    daily = features.daily_distinct_counts(transactions_df(spark, rows))
    assert Counter(collect(feature_streams.read_daily(spark, f"{scratch}/d"))) == Counter(collect(daily))


def test_a_batch_of_versions_rewrites_only_its_buckets(spark, scratch):
    def deliver(name, agreement):
        version = (1, agreement, dt.date(2020, 1, 1), dt.date(2020, 1, 9), 1, 1, Decimal("3.5"))
        history_df(spark, [version]).write.parquet(f"{scratch}/in/{name}")
        history_streams.compact_history_stream(spark, f"{scratch}/in", f"{scratch}/log", f"{scratch}/c", f"{scratch}/ck", bucket_width=10)
        return {folder: os.listdir(f"{scratch}/c/{folder}") for folder in os.listdir(f"{scratch}/c") if "=" in folder}

    before, after = deliver("first", 5), deliver("second", 12)
    assert set(after) == {"bucket=0", "bucket=1"} and after["bucket=0"] == before["bucket=0"]


def test_loading_files_twice_adds_nothing(spark, scratch):
    files = {"a.csv": [TX_HEADER, f"{t(1)},2021-01-01,{u(1)},0,5,1", "bad"], "b.csv": [TX_HEADER, f"{t(2)},2021-01-02,{u(1)},1,x,1"]}
    write_export(f"{scratch}/in", {"a.csv": files["a.csv"]})
    args = (f"{scratch}/in", "transactions", f"{scratch}/typed", f"{scratch}/q", f"{scratch}/ck")
    ingest.ingest_exports(spark, *args)
    write_export(f"{scratch}/in", files)
    ingest.ingest_exports(spark, *args)
    ingest.ingest_exports(spark, *args)
    typed = collect(ingest.read_typed_transactions(spark, f"{scratch}/typed").select("file_name", "line_no"), ["file_name"])
    assert typed == [("a.csv", 1), ("b.csv", 1)]
    bad = collect(ingest.read_quarantine(spark, f"{scratch}/q").select("file_name", "line_no", "error"))
    assert bad == [("a.csv", 2, "wrong number of columns")]


def test_late_and_redelivered_files(spark, scratch):
    """A file much older than the newest one is loaded, and an old one delivered again adds nothing."""
    now = time.time()
    places = (f"{scratch}/table", f"{scratch}/bad", f"{scratch}/stream")

    def deliver(name, row, days_old):
        write_export(f"{scratch}/in", {name: ["user_id,is_active", row]})
        os.utime(f"{scratch}/in/{name}", (now - days_old * 86_400,) * 2)
        return ingest_jobs.users_from_csv(spark, f"{scratch}/in", *places)

    assert deliver("new.csv", f"{u(1)},1", 0).count() == 1
    assert deliver("late.csv", f"{u(2)},1", 10).count() == 2
    assert deliver("late.csv", f"{u(2)},1", 9).count() == 2
    assert {r.user_id for r in deliver("later.csv", f"{u(3)},0", 400).collect()} == {u(1), u(2), u(3)}
