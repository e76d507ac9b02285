"""Mended facts, the monthly panel, growth parts, payment rounds and twin offices on hand-worked rows."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from aidlens.plans import mending, panel, rounds, snapshots, twins
from aidlens.sources.raw import RAW_SCHEMAS

from .helpers import rows, same_rows
from .made_tables import GEOGRAPHY


@pytest.mark.parametrize(
    ("function", "sql"),
    [
        (mending.repaired_facts, mending.REPAIRED_FACTS_SQL),
        (panel.monthly_aid_panel, panel.MONTHLY_AID_PANEL_SQL),
        (panel.department_growth_breakdown, panel.DEPARTMENT_GROWTH_BREAKDOWN_SQL),
        (rounds.payment_rounds, rounds.PAYMENT_ROUNDS_SQL),
    ],
)
def test_matches_sql_on_odd_rows(spark, odd_dir, function, sql):
    ok, got, expected = same_rows(function(spark, odd_dir), sql, odd_dir)
    assert ok, (len(got), len(expected), sorted(set(got) - set(expected), key=repr)[:3])


CODES = [  # dep, reg, sector, code_naf as written; dep, reg, sector, mended
    (("01", "R1", "C", None), ("01", "R1", "C", False)),
    (("01", "R3", "C", None), ("01", "R1", "C", True)),  # the department decides the region
    ((" 2a ", None, "C", None), ("2A", "R2", "C", True)),
    (("2B", "R2", "C", None), ("2B", "R2", "C", False)),  # two regions: the written one is among them
    (("2b", "R3", "C", None), ("2B", "R1", "C", True)),  # neither is written: the smallest
    ((None, "R3", "C", None), (None, "R3", "C", False)),
    (("99", "zz", "C", None), (None, None, "C", True)),
    (("01", "R1", None, "56.1A"), ("01", "R1", "I", True)),
    (("01", "R1", None, "00.0Z"), ("01", "R1", None, False)),
    (("01", "R1", "X", "56.1A"), ("01", "R1", "X", False)),
]


def test_codes_are_mended_by_the_reference_tables(spark):
    facts = spark.createDataFrame([("payments", nth, dt.date(2020, 5, 1), *written, nth) for nth, (written, _) in enumerate(CODES)],
                                  "programme string, id long, day date, dep string, reg string, sector string, code_naf string, amount int")
    tables = [spark.createDataFrame(GEOGRAPHY[name], RAW_SCHEMAS[name]) for name in ("geo_departments", "geo_regions", "naf_sectors")]
    found = mending.mend(facts, *tables).orderBy("id").collect()
    assert [(row.dep, row.reg, row.sector, row.mended) for row in found] == [mended for _, mended in CODES]
    assert [row.amount for row in found] == list(range(len(CODES)))


def test_panel_adds_up_to_the_latest_stock(spark, odd_dir):
    found = panel.monthly_aid_panel(spark, odd_dir).agg(F.sum("loans"), F.sum("deferrals"), F.sum("grants")).first()
    stock = snapshots.latest_stock_by_department(spark, odd_dir)
    total = dict(stock.groupBy("programme").agg(F.sum("stock")).collect())
    assert list(found) == pytest.approx([float(total[name]) for name in ("loans", "deferrals", "grants")])


def growth(spark, lines: list[tuple]) -> dict[str, tuple]:
    facts = spark.createDataFrame([(dep, sector, dt.date(year, 3, 1), amount) for dep, sector, year, amount in lines], "dep string, sector string, paid_on date, amount int")
    deps = spark.createDataFrame([("01",), ("02",), ("02",)], "dep string")
    return {row.dep: tuple(row)[1:] for row in panel.growth_parts(facts, deps).collect()}


def test_growth_parts_by_hand(spark):
    # All payments grow from 200 to 300 (1.5), C from 150 to 150 (1), I from 50 to 150 (3).
    found = growth(spark, [("01", "C", 2020, 100), ("01", "C", 2021, 120), ("02", "C", 2020, 50), ("02", "C", 2021, 30), ("02", "I", 2020, 50),
                           ("02", "I", 2021, 150), ("99", "I", 2020, 7), ("01", None, 2021, 7), ("01", "C", 2019, 7), ("01", "C", 2021, None)])
    assert found["01"] == pytest.approx((100, 120, 20, 50, -50, 20))
    assert found["02"] == pytest.approx((100, 180, 80, 50, 50, -20))


def test_growth_without_a_first_year(spark):
    # A sector that begins in the second year counts as growing like all payments (2.5).
    found = growth(spark, [("01", "C", 2020, 10), ("01", "C", 2021, 20), ("02", "I", 2021, 5)])
    assert found["02"] == pytest.approx((0, 5, 5, 0, 0, 5))
    assert growth(spark, [("01", "C", 2021, 20)])["01"] == (0, 20, 20, None, None, None)


def test_rounds_equal_a_pass_over_sorted_days(spark):
    rng = random.Random(6)
    lines = [(rng.choice(["01", "02", None]), rng.choice(["a", "b"]), dt.date(2020, 4, 1) + dt.timedelta(days=int(rng.expovariate(0.02))), rng.choice([5, -5, None])) for _ in range(300)]
    held, wanted = defaultdict(list), []
    for dep, naf, day, amount in lines:
        if dep:
            held[dep, naf].append((day, amount or 0))
    for key, payments in held.items():
        begun: list[list] = []
        for day, amount in sorted(payments):
            if not begun or (day - begun[-1][-1][0]).days >= 7:
                begun.append([])
            begun[-1].append((day, amount))
        wanted += [(*key, r[0][0], r[-1][0], len({day for day, _ in r}), len(r), float(sum(amount for _, amount in r))) for r in begun]
    for parts in (1, 7):
        facts = spark.createDataFrame(lines, "dep string, code_naf string, paid_on date, amount int").repartition(parts)
        assert rows(rounds.rounds(facts).collect()) == rows(wanted)


def test_twins_equal_comparing_all_pairs(spark):
    """Made-up offices: copies, near copies, one total that all of them share, and nulls."""
    rng = random.Random(9)
    base = [[(nth, sector, rng.randrange(10**6)) for nth in range(12) for sector in "CG"] for _ in range(8)]
    offices = {}
    for office in range(60):
        reports = list(base[office % 8][: rng.choice([24, 24, 22, 20, 3])])
        for _ in range(rng.choice([0, 0, 1, 3])):
            reports[rng.randrange(len(reports))] = (rng.randrange(12), "C", rng.randrange(10**6))
        offices[office] = {*reports, (50, "A", 1500)}
    start = dt.date(2020, 5, 1)
    lines = [(programme, office, start + dt.timedelta(days=nth), sector, amount) for programme in ("loans", "grants") for office, held in offices.items() for nth, sector, amount in held]
    frame = spark.createDataFrame([*lines, ("loans", 1, start, "X", None), ("loans", None, start, "X", 5)], "programme string, office long, period date, sector string, amount int")
    wanted = []
    for a, one in offices.items():
        for b, other in offices.items():
            if a < b and len(one & other) >= 0.8 * len(one | other):
                wanted += [(name, a, b, len(one & other), len(one & other) / len(one | other)) for name in ("loans", "grants")]
    assert len(wanted) > 50
    assert rows(twins.twin_reports(frame).collect()) == rows(wanted)


def test_twins_with_repeated_rows_and_null_keys(spark):
    day = dt.date(2020, 5, 1)
    reports = [(day, None, 1), (None, "C", 2), (day, "D", 3), (day, "E", 4), (day, "F", 5)]
    lines = [("loans", office, *report) for office in (1, 2) for report in reports] * 2
    lines += [("loans", 3, *report) for report in reports[:4]] + [(None, office, *report) for office in (1, 2) for report in reports]
    frame = spark.createDataFrame(lines, "programme string, office long, period date, sector string, amount int")
    assert rows(twins.twin_reports(frame).collect()) == rows([("loans", 1, 2, 5, 1.0), ("loans", 1, 3, 4, 0.8), ("loans", 2, 3, 4, 0.8)])


def test_only_shared_reports_are_ranked_and_sets_are_known_by_an_id(spark):
    frame = spark.createDataFrame([("loans", 1, None, "C", 2)], "programme string, office long, period date, sector string, amount int")
    plan = twins.twin_reports(frame)._jdf.queryExecution().executedPlan().toString()
    ranked = [line for line in plan.splitlines() if "row_number()" in line]
    assert ranked and not any("same#" in line for line in ranked)
    assert "LeftOuter" not in plan
