"""Jobs about when rows arrive: replayed quarantine, unfinished weeks, revised and refreshed reports."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from aidlens.functions.text import plain_day_text, plain_number_text
from aidlens.plans import completion, refresh, replay, reports, revisions
from aidlens.sources.catalog import Catalog

from .helpers import rows, same_rows
from .made_tables import at, payment, write_tables


class Stop(Exception):
    pass


@pytest.mark.parametrize(
    ("text", "plain"),
    [("1 500,00", "1500.00"), ("-1 234 567,5", "-1234567.5"), ("1500,5", "1500.5"), ("12", "12"), ("15 00", "15 00"), ("1  500", "1  500"),
     ("1500 000", "1500 000"), ("1,234", "1,234"), ("1.500,00", "1.500,00"), (" 1", " 1"), ("1 500,", "1 500,"), ("12\n", "12\n"), (None, None)],
)
def test_spaced_amounts(spark, text, plain):
    frame = spark.createDataFrame([(text,)], "c string")
    assert frame.select(plain_number_text(F.col("c"))).first()[0] == plain


def test_other_days(spark):
    texts = ["31/05/2020", "20200531", "2020-05-31", "31/5/2020", "1/05/2020", "202005311", "31/05/2020 ", None]
    frame = spark.createDataFrame([(nth, text) for nth, text in enumerate(texts)], "n int, c string").orderBy("n")
    found = [row[0] for row in frame.select(plain_day_text(F.col("c"))).collect()]
    assert found == ["2020-05-31"] * 3 + texts[3:]


def test_a_stopped_replay_neither_loses_nor_doubles_a_line(spark):
    good, spaced, slashed, bad = (payment(1, "2020-05-04", "01", "10.5", "2020-05-05"), payment(2, "2020-05-04", "01", "1 500,00", "2020-05-05"),
                                  payment(3, "31/05/2020", "02", None, "2020-06-01"), payment(4, "30/02/2020", "02", "1 000", "2020-06-01"))
    tables = write_tables(spark, fds_payments=[good, spaced, spaced, slashed, bad])
    payments = replay.ReplayedPayments(spark, tables)

    def places() -> list[list[int]]:
        state = replay.ReplayedPayments(spark, tables)
        return [sorted(row.id_ligne for row in part.collect()) for part in (state.facts(), state.quarantine())]

    def stop(days):
        raise Stop(days)

    with pytest.raises(Stop):
        payments.replay(before_log=stop)
    assert places() == [[1], [2, 2, 3, 4]]
    for _ in range(2):
        payments.replay()
        assert places() == [[1, 2, 2, 3], [4]]
    left = payments.quarantine().first()
    assert (left.date_paiement, left.montant, left.reason) == ("30/02/2020", "1 000", "date")
    # A day that is delivered again, with more lines, is replayed again.
    write_tables(spark, tables, "append", fds_payments=[payment(5, "20200531", "02", "7,5", "2020-06-01")])
    found = replay.payments_quarantine_replay(spark, tables)
    assert rows(found.select("id_ligne", "paid_on", "amount").collect()) == rows(
        [(2, dt.date(2020, 5, 4), 1500), (2, dt.date(2020, 5, 4), 1500), (3, dt.date(2020, 5, 31), None), (5, dt.date(2020, 5, 31), 7.5)]
    )
    assert places() == [[1, 2, 2, 3, 5], [4]]


def test_replay_on_odd_rows(spark, odd_dir):
    ok, got, expected = same_rows(replay.payments_quarantine_replay(spark, odd_dir), replay.PAYMENTS_QUARANTINE_REPLAY_SQL, odd_dir)
    assert ok, (len(got), len(expected))


def test_weeks_are_raised_by_what_older_weeks_got_later(spark):
    """Each made-up week gets 8 lines at once and 2 more in its third week."""
    as_of, lines = dt.datetime(2021, 3, 1), []
    for nth in range(1, 21):
        start = as_of - dt.timedelta(days=7 * nth)
        lines += [(start.date(), 10, start + dt.timedelta(days=2))] * 8 + [(start.date(), 10, start + dt.timedelta(days=15))] * 2
    facts = spark.createDataFrame(lines, "paid_on date, amount int, recu_le timestamp_ntz")
    found = [tuple(row)[1:] for row in completion.weeks_completed(facts, as_of).orderBy(F.desc("week_start")).collect()]
    assert [received for received, _ in found] == [80, 80] + [100] * 6
    assert [estimate for _, estimate in found] == pytest.approx([100] * 8)


@pytest.mark.parametrize("as_of", [dt.datetime(2021, 3, 1), dt.datetime(2020, 12, 9, 15)])
def test_estimates_halve_the_gap(spark, data_root, as_of):
    facts = Catalog(spark, os.path.join(data_root, "sf0.01")).payments().cache()
    found = {row.week_start: row for row in completion.weeks_completed(facts, as_of).collect()}
    week = F.to_date(F.date_trunc("week", "paid_on")).alias("week")
    final = {row.week: float(row.total) for row in facts.groupBy(week).agg(F.sum("amount").alias("total")).collect()}
    gap = sum(abs(row.received - final[start]) for start, row in found.items())
    assert len(found) == 8 and sum(abs(row.estimate - final[start]) for start, row in found.items()) <= gap / 2
    # What arrives later has no say.
    changed = facts.where(F.col("recu_le") < F.lit(str(as_of)).cast("timestamp_ntz")).unionByName(facts.where("recu_le >= '2021-04-01'").withColumn("amount", F.lit(10**9)))
    assert rows(completion.weeks_completed(changed, as_of).collect()) == rows(found.values())


def test_changes_turn_the_old_report_into_the_new_one(spark, odd_dir):
    cat = Catalog(spark, odd_dir)
    versions = revisions.report_versions(cat, revisions.AS_OF).cache()
    report = {name: {tuple(row)[:-1]: row.value for row in versions.where(F.col("version") == name).select(*reports.REPORT_COLUMNS).collect()} for name in ("before", "after")}
    state, kinds = report["before"], set()
    for *key, change, before, after in revisions.changes(versions).collect():
        kinds.add(change)
        assert state.get(tuple(key)) == before
        if after is None:
            del state[tuple(key)]
        else:
            state[tuple(key)] = after
    assert state == report["after"] and kinds == {"added", "removed", "revised"}


def test_revisions_on_odd_rows(spark, odd_dir):
    ok, got, expected = same_rows(revisions.report_revisions(spark, odd_dir), revisions.REPORT_REVISIONS_SQL, odd_dir)
    assert ok, (len(got), len(expected))


def loan(office: int, period: str, dep: str, amount: str, published: str, reg: str = "R1", sector: str = "C") -> tuple:
    return (office, period, reg, dep, sector, amount, "1", at(published))


def test_refresh_in_any_split_and_only_where_rows_arrive(spark):
    rng = random.Random(4)
    days = [f"2020-06-{day:02}" for day in range(1, 9)]
    lines = [payment(nth, "2020-05-11", rng.choice(["01", "02", "2A", None, "xx"]), str(rng.randrange(1, 99)), rng.choice(days), rng.choice(["R1", "R2", None]),
                     rng.choice("CDEFGHI")) for nth in range(80)]
    loans = [loan(nth % 5, f"2020-05-{1 + nth % 20:02}", "02", str(100 * nth), rng.choice(days[:4]), sector=rng.choice("CGI")) for nth in range(40)]
    tables = write_tables(spark, fds_payments=lines, pge_snapshots=loans)
    report = refresh.TerritoryReport(spark, tables)

    def same(until: str) -> None:
        cat, end = Catalog(spark, tables), F.lit(f"{until} 23:59:59").cast("timestamp_ntz")
        wanted = reports.all_territories(cat.payments().where(F.col("recu_le") <= end), cat.snapshots().where(F.col("published") <= end), cat.departments(), cat.sectors())
        assert rows(report.read().drop("last_arrival").collect()) == rows(wanted.collect())

    def stop(touched):
        raise Stop(touched)

    report.load(until=days[2])
    report.update()
    same(days[2])
    report.load(until=days[5])
    with pytest.raises(Stop):
        report.update(before_commit=stop)
    same(days[2])
    report.update()
    same(days[5])
    report.load()
    report.update()
    same(days[-1])
    assert report.update() == []
    # One more payment in one department: nothing else is written.
    write_tables(spark, tables, "append", fds_payments=[payment(900, "2020-05-12", "2A", "5", "2020-07-01", reg="R2")])
    report = refresh.TerritoryReport(spark, tables)
    report.load()
    assert sorted(report.update(), key=str) == [("payments", "departemental", "2A"), ("payments", "national", None), ("payments", "regional", "R2")]
    ok, got, expected = same_rows(report.read(), refresh.TERRITORY_REPORT_REFRESH_SQL, tables)
    assert ok, (set(got) ^ set(expected))
