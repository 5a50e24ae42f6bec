"""The rolling transaction count and its parts."""

import random
from collections import Counter

from pyspark.sql import functions as F

from ledgerline.operators import features
from ledgerline.operators.diff import bag_diff, large_bag_diff, unequal_slots
from tests.helpers import collect, day, t, transactions_df, u


def rolling(spark, rows, days=7):
    df = features.rolling_transaction_count(transactions_df(spark, rows), days=days)
    return [r["total"] for r in df.collect()]


def tx(n, d, user=1, blocked=False):
    return (t(n), day(d), u(user), blocked, 1, 1)


def test_worked_example(spark):
    rows = [tx(1, 1), tx(2, 5), tx(3, 7), tx(4, 15), tx(5, 16), tx(6, 1, user=2), tx(7, 12, user=2)]
    df = features.rolling_transaction_count(transactions_df(spark, rows))
    assert collect(df.select("user_id", "date", "total")) == [
        (u(1), day(1), 0), (u(1), day(5), 1), (u(1), day(7), 2), (u(1), day(15), 0), (u(1), day(16), 1),
        (u(2), day(1), 0), (u(2), day(12), 0),
    ]


def test_window_edges(spark):
    assert rolling(spark, [tx(1, 1), tx(2, 8), tx(3, 9)]) == [0, 1, 1]
    assert rolling(spark, [tx(1, 1), tx(2, 1), tx(3, 2)]) == [0, 0, 2]
    assert rolling(spark, [tx(1, 1, blocked=True), tx(2, 2)]) == [0, 1]


def test_repeated_rows_count_once_and_null_keys_drop(spark):
    rows = [tx(1, 1), tx(2, 2), tx(2, 2), (t(3), None, u(1), False, 1, 1), (t(4), None, u(1), False, 1, 1), (t(5), day(3), None, False, 1, 1)]
    assert rolling(spark, rows) == [0, 1]


def test_null_id_gives_a_row_but_is_not_counted(spark):
    rows = [(None, day(1), u(1), False, 1, 1), tx(2, 2)]
    df = features.rolling_transaction_count(transactions_df(spark, rows))
    assert collect(df.select("transaction_id", "total")) == [(None, 0), (t(2), 0)]


def test_an_id_on_two_days_counts_on_each_but_once_in_the_distinct_form(spark):
    rows = [tx(1, 1), tx(1, 2), tx(2, 3)]
    assert rolling(spark, rows) == [0, 1, 2]
    alt = features.lookback_distinct_count(transactions_df(spark, rows))
    assert [r["total"] for r in alt.collect()] == [0, 1, 1]


def test_distinct_form_keeps_null_keys_with_zero(spark):
    rows = [(t(1), None, u(1), False, 1, 1), (t(2), None, u(1), False, 1, 1), tx(3, 1)]
    alt = features.lookback_distinct_count(transactions_df(spark, rows))
    assert collect(alt.select("transaction_id", "total")) == [(t(3), 0), (t(1), 0), (t(2), 0)]


def brute_force_distinct(rows, days=7):
    keys = {(r[0], r[2], r[1]) for r in rows}
    out = {}
    for tid, user, d in keys:
        if user is None or d is None:
            out[(tid, user, d)] = 0
            continue
        ids = {k[0] for k in keys if k[1] == user and k[2] is not None and k[0] is not None and 1 <= (d - k[2]).days <= days}
        out[(tid, user, d)] = len(ids)
    return out


def brute_force_rolling(rows, days=7):
    keys = {(r[0], r[2], r[1]) for r in rows if r[2] is not None and r[1] is not None}
    return {
        (tid, user, d): sum(1 for k in keys if k[1] == user and k[0] is not None and 1 <= (d - k[2]).days <= days)
        for tid, user, d in keys
    }


def random_rows(seed, n=300):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        tid = t(rng.randrange(120)) if rng.random() > 0.05 else None
        user = u(rng.randrange(4)) if rng.random() > 0.05 else None
        d = day(rng.randrange(1, 40)) if rng.random() > 0.05 else None
        rows.append((tid, d, user, rng.random() < 0.3, 1, 1))
    return rows


def test_both_forms_match_brute_force(spark):
    for seed in range(3):
        rows = random_rows(seed)
        df = transactions_df(spark, rows)
        got = {(r[0], r[1], r[2]): r[3] for r in features.rolling_transaction_count(df).collect()}
        assert got == brute_force_rolling(rows)
        got = {(r[0], r[1], r[2]): r[3] for r in features.lookback_distinct_count(df, days=5).collect()}
        assert got == brute_force_distinct(rows, days=5)


def test_longer_lookback_never_lowers_totals(spark):
    rows = random_rows(11)
    df = transactions_df(spark, rows)
    short = {tuple(r[:3]): r[3] for r in features.rolling_transaction_count(df, days=7).collect()}
    long = {tuple(r[:3]): r[3] for r in features.rolling_transaction_count(df, days=30).collect()}
    assert short.keys() == long.keys() and all(long[k] >= short[k] for k in short)


def test_range_join_and_sum_agree(spark):
    rows = random_rows(5)
    keyed = features.distinct_feature_rows(transactions_df(spark, rows))
    daily = features.daily_counts_of_rows(keyed)
    pairs = features.lookback_range_join(daily)
    summed = {(r[0], r[1]): r[2] for r in features.lookback_sum(daily).collect()}
    from_pairs = {}
    for r in pairs.collect():
        from_pairs[(r[0], r[1])] = from_pairs.get((r[0], r[1]), 0) + (r[3] or 0)
    assert summed == from_pairs
    lonely = pairs.where("prior_date IS NULL").count()
    assert lonely == sum(1 for v in from_pairs.values() if v == 0)


def test_output_order(spark):
    rows = random_rows(3)
    df = features.rolling_transaction_count(transactions_df(spark, rows))
    keys = [(r[1], r[2]) for r in df.collect()]
    assert keys == sorted(keys)


def test_differences_are_listed_with_their_copies(spark):
    left = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c")], "n int, s string")
    right = spark.createDataFrame([(1, "a"), (2, None), (4, "d")], "n int, s string")
    assert collect(bag_diff(left, right), ["n"]) == [(1, "a", 2, 1), (3, "c", 1, 0), (4, "d", 0, 1)]
    assert bag_diff(left, left).count() == 0


def test_large_tables_are_compared_row_by_row_only_where_checksums_differ(spark):
    same = [(i, f"v{i}") for i in range(300)] + [(None, "5"), (5, None), (7, "v7")]
    left = spark.createDataFrame([*same, (1000, "a"), (None, "b")], "n int, v string")
    right = spark.createDataFrame([*same, (None, "1000"), (7, "v7"), (None, None)], "n int, v string")
    found = Counter(collect(large_bag_diff(left, right, ["n", "v"])))
    assert found == Counter([(1000, "a", 1, 0), (None, "b", 1, 0), (None, "1000", 0, 1), (7, "v7", 2, 3), (None, None, 0, 1)])
    assert len(unequal_slots(left, right, ["n", "v"])) <= len(found)
    assert unequal_slots(left, left.repartition(3), ["n", "v"]) == []
    assert large_bag_diff(left, left, ["n", "v"]).count() == 0


def test_compared_tables_are_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def value(n):
        computed.add(1)
        return n

    left = spark.range(50).select(F.udf(value, "long")("id").alias("n"))
    assert collect(large_bag_diff(left, spark.range(49).toDF("n"), ["n"])) == [(49, 1, 0)]
    assert computed.value == 50
