"""Exports without a header line keep their first record in every way they are read."""

from ledgerline.plans import ingest_jobs
from tests.helpers import collect, t, u, write_export


def headerless(scratch):
    write_export(f"{scratch}/users", {"a.csv": [f"{u(1)},1"]})
    write_export(f"{scratch}/txs", {"b.csv": [f"{t(1)},2021-05-03,{u(1)},0,7,3", f"{t(2)},2021-05-04,{u(1)},0,8,3"]})
    return f"{scratch}/users", f"{scratch}/txs"


def test_scan_and_loaders_keep_the_first_record(spark, scratch):
    users, txs = headerless(scratch)
    scanned = ingest_jobs.csv_scan(spark, users, txs, skip_header=False)
    assert collect(scanned.select("source", "line_no", "n_fields"), ["source", "line_no"]) == [("transactions", 0, 6), ("transactions", 1, 6), ("users", 0, 2)]
    loaded = ingest_jobs.users_from_csv(spark, users, f"{scratch}/u", f"{scratch}/uq", f"{scratch}/uc", skip_header=False)
    assert collect(loaded) == [("a.csv", 0, u(1), True)]
    places = [f"{scratch}/{name}" for name in ("t", "tq", "tc")]
    counts = ingest_jobs.rolling_transaction_count_from_csv(spark, txs, *places, skip_header=False)
    assert [(r.transaction_id, r.total) for r in counts.collect()] == [(t(1), 0), (t(2), 1)]
