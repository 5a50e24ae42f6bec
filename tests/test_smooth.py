"""The smoothed agreement history and the month-end portfolio."""

import datetime as dt
from decimal import Decimal

import pytest
from ledgerline.operators import smooth
from tests.helpers import collect, history_df

D = dt.date
OPEN = D(9999, 12, 31)


def version(agreement, start, end, client=1, product=1, rate="2"):
    return (None, agreement, start, end, client, product, None if rate is None else Decimal(rate))


def smoothed(spark, rows):
    return collect(smooth.smooth_history(history_df(spark, rows)), ["sk"])


def test_gaps_go_to_the_version_before_and_overlaps_to_the_one_after(spark):
    rows = [
        version(7, D(2020, 1, 1), D(2020, 1, 10), product=1),
        version(7, D(2020, 2, 1), D(2020, 6, 30), product=2),
        version(7, D(2020, 3, 1), None, product=3),
    ]
    spans = [(r[0], r[2], r[3], r[5]) for r in smoothed(spark, rows[::-1] + rows)]
    assert spans == [
        (1, D(2020, 1, 1), D(2020, 1, 31), 1),
        (2, D(2020, 2, 1), D(2020, 2, 29), 2),
        (3, D(2020, 3, 1), OPEN, 3),
    ]


def test_last_version_of_a_day_counts_with_nulls_last(spark):
    start = D(2020, 1, 1)
    rows = [version(1, start, D(2020, 5, 1), rate=None), version(1, start, D(2020, 5, 1)), version(1, None, OPEN)]
    assert [r[2:] for r in smoothed(spark, rows)] == [(start, D(2020, 5, 1), 1, 1, None)]
    rows.append(version(1, start, None, client=9))
    assert [r[2:5] for r in smoothed(spark, rows)] == [(start, OPEN, 9)]


def test_equal_neighbours_merge_and_the_result_is_stable(spark):
    rows = [
        version(None, D(2020, 1, 1), D(2020, 1, 31), rate=None),
        version(None, D(2020, 4, 1), D(2020, 3, 1), rate=None),
        version(2, D(2020, 1, 1), OPEN),
    ]
    once = smoothed(spark, rows)
    assert [r[:4] for r in once] == [(1, 2, D(2020, 1, 1), OPEN), (2, None, D(2020, 1, 1), D(2020, 4, 1))]
    assert smoothed(spark, once) == once
    assert smoothed(spark, []) == []


def test_portfolio_counts_agreements_and_clients_at_month_ends(spark):
    rows = [
        version(1, D(2019, 5, 5), D(2020, 2, 29), client=5, rate="1"),
        version(2, D(2020, 1, 31), D(2020, 2, 28), client=5, rate="3"),
        version(3, D(2020, 2, 1), OPEN, client=None, rate=None),
        version(4, D(2020, 1, 2), D(2020, 1, 30), client=6),
        version(5, D(2020, 3, 31), OPEN, client=6, product=None, rate=None),
    ]
    found = smooth.month_end_portfolio(history_df(spark, rows), D(2020, 1, 31), D(2020, 4, 30))
    assert collect(found, ["month_end", "product_id"]) == [
        (D(2020, 1, 31), 1, 2, 1, 2.0),
        (D(2020, 2, 29), 1, 2, 1, 1.0),
        (D(2020, 3, 31), None, 1, 1, None),
        (D(2020, 3, 31), 1, 1, 0, None),
        (D(2020, 4, 30), None, 1, 1, None),
        (D(2020, 4, 30), 1, 1, 0, None),
    ]
