"""Property checks over generated inputs."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerline.operators import features
from tests.helpers import collect, t, transactions_df, u

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

state = st.tuples(st.sampled_from([1, 2]), st.sampled_from([10, 11, None]), st.sampled_from([Decimal("3.5"), None]))


@st.composite
def histories(draw):
    rows, sk = [], 0
    for agr in range(draw(st.integers(1, 3))):
        start = dt.date(2020, 1, 1)
        for _ in range(draw(st.integers(1, 6))):
            sk += 1
            end = start + dt.timedelta(days=draw(st.integers(0, 20)))
            rows.append((sk, agr, start, end, *draw(state)))
            start = end + dt.timedelta(days=draw(st.sampled_from([1, 1, 1, 3, -2])))
    if draw(st.booleans()):
        rows.append(rows[0])
    return draw(st.permutations(rows))


@st.composite
def clean_transactions(draw):
    rows = []
    for i in range(draw(st.integers(1, 40))):
        d = dt.date(2021, 1, 1) + dt.timedelta(days=draw(st.integers(0, 25)))
        rows.append((t(i), d, u(draw(st.integers(0, 3))), draw(st.booleans()), 1, 1))
    return rows


@SETTINGS
@given(clean_transactions())
def test_both_counts_agree_when_every_id_has_one_day(spark, rows):
    df = transactions_df(spark, rows)
    a = collect(features.rolling_transaction_count(df))
    b = collect(features.lookback_distinct_count(df))
    assert a == b
