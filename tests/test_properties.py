"""Randomized checks of the series operators against a plain-Python brute force.

Inputs are small made-up cells: a few periods, a few sector codes (some tied,
some NULL), amounts with cents, NULL amounts, negative amounts.
"""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from aidlens.operators.series import cells, running_delta, top_n_with_rest

PERIODS = [dt.date(2020, 4, 6) + dt.timedelta(days=7 * i) for i in range(5)]
SECTORS = ["A", "B", "C", "D", "E", "F", "G", "Z", None]

fact = st.tuples(
    st.sampled_from(PERIODS),
    st.sampled_from(SECTORS),
    st.one_of(st.none(), st.integers(min_value=-500, max_value=5000).map(lambda c: Decimal(c) / 100)),
)


def brute_force(rows, n=5):
    cell = {}
    for period, sector, amount in rows:
        if sector is None:
            continue
        cell[(period, sector)] = cell.get((period, sector), Decimal(0)) + (amount or Decimal(0))
    totals = {}
    for (_, sector), a in cell.items():
        totals[sector] = totals.get(sector, Decimal(0)) + a
    top = {s for s, _ in sorted(totals.items(), key=lambda kv: (-kv[1], kv[0]))[:n]}
    folded = {}
    for (period, sector), a in cell.items():
        key = (period, sector if sector in top else "Z")
        folded[key] = folded.get(key, Decimal(0)) + a
    out = {}
    for sector in {s for _, s in folded}:
        prev = None
        for period in sorted(p for p, s in folded if s == sector):
            a = folded[(period, sector)]
            out[(period, sector)] = (a, a if prev is None else a - prev)
            prev = a
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(fact, min_size=0, max_size=40))
def test_top_n_with_rest_and_delta_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "period date, sector string, amount decimal(18,2)")
    got = {
        (r.period, r.sector): (r.amount, r.delta)
        for r in running_delta(top_n_with_rest(cells(df), 5)).collect()
    }
    assert got == brute_force(rows)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(fact, min_size=1, max_size=40), st.integers(min_value=1, max_value=4))
def test_result_does_not_depend_on_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "period date, sector string, amount decimal(18,2)")
    one = sorted(map(tuple, top_n_with_rest(cells(df.coalesce(1)), 3).collect()))
    many = sorted(map(tuple, top_n_with_rest(cells(df.repartition(parts)), 3).collect()))
    assert one == many
