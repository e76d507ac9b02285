"""Column expressions: missing-value tokens, strict parsing, ISO weeks."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from aidlens.functions import anchored_monday, iso_week, iso_year, null_tokens, parse_day, to_cents, true_week_start
from aidlens.functions.text import is_plain_number


def test_null_tokens_exact_and_case_sensitive(spark):
    df = spark.createDataFrame([("NA",), ("na",), (" NA",), ("",), ("#N/A N/A",), ("x",), (None,)], "v string")
    got = [r[0] for r in df.select(null_tokens("v")).collect()]
    assert got == [None, "na", " NA", None, None, "x", None]


def test_parse_day_loose_and_padded(spark):
    df = spark.createDataFrame(
        [("2020-04-08",), ("2020-4-8",), ("2020-02-30",), ("2020-13-01",), ("31/05/2020",), ("20200415",), (None,)],
        "d string",
    )
    loose = [r[0] for r in df.select(parse_day(F.col("d"))).collect()]
    padded = [r[0] for r in df.select(parse_day(F.col("d"), padded=True)).collect()]
    day = dt.date(2020, 4, 8)
    assert loose == [day, day, None, None, None, None, None]
    assert padded == [day, None, None, None, None, None, None]


def test_plain_numbers_and_cents(spark):
    df = spark.createDataFrame(
        [("1500",), ("1500.0",), ("1234.5",), ("1500.000000001",), ("1.005",), ("-1.005",), ("1 500,00",), ("1e3",), (".5",)],
        "m string",
    )
    out = df.select(is_plain_number(F.col("m")).alias("ok"), to_cents(F.col("m")).alias("c")).collect()
    assert [r.ok for r in out] == [True, True, True, True, True, True, False, False, False]
    assert [r.c for r in out[:6]] == [
        Decimal("1500.00"), Decimal("1500.00"), Decimal("1234.50"), Decimal("1500.00"), Decimal("1.01"), Decimal("-1.01"),
    ]


def test_iso_weeks_and_anchor(spark):
    days = [dt.date(2020, 4, 6), dt.date(2020, 12, 31), dt.date(2021, 1, 3), dt.date(2021, 1, 4), dt.date(2019, 12, 30)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    out = df.select(
        iso_week(F.col("d")).alias("w"),
        iso_year(F.col("d")).alias("y"),
        anchored_monday(iso_week(F.col("d"))).alias("p"),
        true_week_start(F.col("d")).alias("t"),
    ).collect()
    assert [r.w for r in out] == [15, 53, 53, 1, 1]
    assert [r.y for r in out] == [2020, 2020, 2020, 2021, 2020]
    assert [r.p for r in out] == [dt.date(2020, 4, 6), dt.date(2020, 12, 28), dt.date(2020, 12, 28), dt.date(2019, 12, 30), dt.date(2019, 12, 30)]
    assert [r.t for r in out] == [dt.date(2020, 4, 6), dt.date(2020, 12, 28), dt.date(2020, 12, 28), dt.date(2021, 1, 4), dt.date(2019, 12, 30)]


def test_anchor_matches_python_iso_calendar_over_2020(spark):
    start = dt.date(2019, 12, 30)
    days = [start + dt.timedelta(days=i) for i in range(371)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    out = df.select("d", anchored_monday(iso_week(F.col("d"))).alias("p"), true_week_start(F.col("d")).alias("t"))
    for r in out.collect():
        y, w, _ = r.d.isocalendar()
        assert r.p == dt.date.fromisocalendar(2020, w, 1)
        assert r.t == dt.date.fromisocalendar(y, w, 1)
