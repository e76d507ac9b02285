"""Per-office views, on snapshots made up for the test whose results are worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from aidlens.plans.snapshots import gap_filled, office_increments

DATES = [dt.date(2020, 5, day) for day in (4, 11, 18, 25)]


def current(spark, *rows):
    """(office, number of the date, sector, amount) as current snapshots of one programme."""
    made = [("loans", office, DATES[date], sector, amount) for office, date, sector, amount in rows]
    schema = "programme string, office bigint, period date, sector string, amount int"
    return spark.createDataFrame(made, schema).withColumn("amount", F.col("amount").cast("decimal(18,2)"))


def test_values_are_carried_over_skipped_dates_only(spark):
    # Office 1 skips dates 1 and 2, office 2 stops after date 1, and sector B has no row on date 2.
    rows = current(spark, (1, 0, "A", 10), (1, 3, "A", 15), (2, 0, "A", 1), (2, 1, "A", 3), (3, 2, "A", 7), (4, 1, "B", 5), (4, 3, "B", 4))
    got = {(r.sector, DATES.index(r.period)): (r.stock, r.n_offices, r.n_carried) for r in gap_filled(rows).collect()}
    assert got == {
        ("A", 0): (11.0, 2, 0),
        ("A", 1): (13.0, 2, 1),
        ("A", 2): (17.0, 2, 1),
        ("A", 3): (15.0, 1, 0),
        ("B", 1): (5.0, 1, 0),
        ("B", 2): (5.0, 1, 1),
        ("B", 3): (4.0, 1, 0),
    }


def test_dates_without_any_office_are_left_out(spark):
    rows = current(spark, (1, 0, "A", 10), (2, 2, "A", 4), (3, 1, "B", 1))
    got = {(r.sector, DATES.index(r.period)): r.stock for r in gap_filled(rows).collect()}
    assert got == {("A", 0): 10.0, ("A", 2): 4.0, ("B", 1): 1.0}


def test_gap_filling_moves_no_snapshot_rows_by_date(spark):
    rows = current(spark, (1, 0, "A", 10)).repartition("programme", "office", "sector")
    plan = gap_filled(rows)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan


def test_increments_are_taken_per_office(spark):
    rows = current(spark, (1, 0, "A", 10), (1, 2, "A", 15), (2, 1, "A", 3))
    got = {(r.office, DATES.index(r.period)): int(r.increment) for r in office_increments(rows).collect()}
    assert got == {(1, 0): 10, (1, 2): 5, (2, 1): 3}
