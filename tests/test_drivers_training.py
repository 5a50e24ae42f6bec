"""Drivers of the report and training rows, against plain versions on small made-up tables."""

import random
from collections import Counter, defaultdict

from ledgerline.operators.drivers import report_drivers
from ledgerline.operators.training import blocked_training_rows
from tests.helpers import collect, day, t, transactions_df, u, users_df


def made_up_transactions(seed, n):
    """Rows with missing values, repeated rows and ids, and equal amounts."""
    rng = random.Random(seed)

    def some(value):
        return None if rng.random() < 0.04 else value

    rows = [
        (some(t(rng.randrange(n))), some(day(rng.randrange(1, 25))), some(u(rng.randrange(5))), some(rng.random() < 0.3), some(rng.randrange(-3, 40)), some(rng.randrange(3)))
        for _ in range(n)
    ]
    return rows + rows[: n // 6]


def missing_last(*values):
    return [(v is None, "" if v is None else str(v)) for v in values]


def expected_drivers(rows, active):
    categories = defaultdict(list)
    for tid, date, user, blocked, amount, category in rows:
        if blocked is False and user in active and (amount or 0) > 0:
            categories[category].append((-amount, missing_last(tid, user, date), tid, user, date))
    found = []
    for category, members in categories.items():
        total, running = -sum(m[0] for m in members), 0
        for position, (down, _, tid, user, date) in enumerate(sorted(members, key=lambda m: m[:2]), 1):
            if 2 * running >= total:
                break
            running -= down
            found.append((category, position, tid, user, date, -down, running))
    return Counter(found)


def test_drivers_make_up_half_of_each_category(spark):
    users = [(u(0), True), (u(0), True), (u(1), False), (u(1), True), (u(2), True), (u(3), None), (None, True)]
    for seed, range_rows in ((1, 500_000), (2, 50), (3, 9)):
        rows = made_up_transactions(seed, 300)
        found = collect(report_drivers(transactions_df(spark, rows), users_df(spark, users), range_rows))
        assert Counter(found) == expected_drivers(rows, {u(0), u(1), u(2)})


def test_large_amounts_do_not_overflow(spark):
    rows = [(t(i), day(1), u(1), False, 2**31 - 1, 1) for i in range(5)]
    found = collect(report_drivers(transactions_df(spark, rows), users_df(spark, [(u(1), True)])), ["position"])
    assert [r[-1] for r in found] == [(2**31 - 1) * i for i in (1, 2, 3)]


def expected_training(rows):
    kept = {r for r in rows if None not in r[:3]}
    found = {}
    for r in kept:
        if r[3] is None:
            continue
        past = [p for p in kept if p[2] == r[2] and p[1] < r[1]]
        amounts = [p[4] for p in past if p[4] is not None]
        found[r] = (
            len({(p[0], p[1]) for p in past if (r[1] - p[1]).days <= 7}),
            min([(r[1] - p[1]).days for p in past], default=None),
            sum(p[3] is True for p in past),
            sum(amounts) / len(amounts) if amounts else None,
            sum(p[5] == r[5] for p in past),
        )
    return found


def test_training_rows_know_only_earlier_days(spark):
    rows = made_up_transactions(7, 250)
    found = collect(blocked_training_rows(transactions_df(spark, rows)))
    assert len(found) == len({r[:6] for r in found})
    assert {r[:6]: r[6:] for r in found} == expected_training(rows)


def test_no_transactions(spark):
    assert collect(blocked_training_rows(transactions_df(spark, []))) == []
    assert collect(report_drivers(transactions_df(spark, []), users_df(spark, []))) == []
