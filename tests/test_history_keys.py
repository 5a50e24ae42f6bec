"""Keys of compacted versions and groups of connected clients, against plain versions of both."""

import random
from collections import defaultdict

from ledgerline.operators.clients import client_groups
from tests.helpers import collect, day, history_df


def made_up_history(seed, n, agreements=9, clients=4):
    """Versions with missing values, repeated rows, repeated keys and days covered several times."""
    rng = random.Random(seed)

    def some(value):
        return None if rng.random() < 0.05 else value

    rows = [
        (some(rng.randrange(n)), some(rng.randrange(agreements)), some(day(rng.randrange(1, 20))), some(day(rng.randrange(1, 30))), some(rng.randrange(clients)), 1, None)
        for _ in range(n)
    ]
    return rows + rows[: n // 5]


def last(*values):
    """Sorts as the values do, with missing ones last."""
    return tuple((v is None, v or 0) if v is None or isinstance(v, int) else (False, v) for v in values)


def expected_keys(rows):
    runs = []
    for sk, agreement, start, end, *attrs in sorted(set(rows), key=lambda r: last(*r[1:], r[0])):
        if not runs or runs[-1]["state"] != (agreement, *attrs):
            runs.append({"state": (agreement, *attrs), "start": start, "keys": set()})
        runs[-1]["end"] = end
        runs[-1]["keys"].add(sk)
    runs.sort(key=lambda r: last(r["state"][0], r["start"], r["end"], *r["state"][1:]))
    return sorted((old, new) for new, run in enumerate(runs, 1) for old in run["keys"] if old is not None)


def expected_groups(rows):
    group = {r[4]: {r[4]} for r in rows if r[4] is not None}
    holders = defaultdict(set)
    for r in rows:
        if r[1] is not None and r[4] is not None:
            holders[r[1]].add(r[4])
    for clients in holders.values():
        merged = set().union(*[group[c] for c in clients])
        for c in merged:
            group[c] = merged
    return sorted((c, min(g), len(g), sum(1 for clients in holders.values() if clients <= g)) for c, g in group.items())


def test_clients_are_grouped_through_agreements(spark):
    for seed in (4, 5):
        rows = made_up_history(seed, 80, agreements=90, clients=70)
        assert collect(client_groups(history_df(spark, rows)), ["client_id"]) == expected_groups(rows)


def test_a_long_chain_of_clients_is_one_group(spark):
    rows = [(1, i // 2, day(1), day(2), (i + 1) // 2, 1, None) for i in range(120)] + [(1, None, day(1), day(2), c, 1, None) for c in (500, 501)]
    found = collect(client_groups(history_df(spark, rows)), ["client_id"])
    assert found == [(c, 0, 61, 60) for c in range(61)] + [(500, 500, 1, 0), (501, 501, 1, 0)]


def test_no_clients(spark):
    assert collect(client_groups(history_df(spark, [(1, 1, day(1), day(2), None, 1, None)]))) == []
