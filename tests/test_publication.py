"""Snapshot history, cancelled payments and the open-data release, against laws and brute force. All rows are made up."""

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidlens.plans import history, release, reversals, snapshots
from aidlens.plans.series import first_delivery
from aidlens.sources.catalog import Catalog
from aidlens.sources.store import VersionedTable

from .helpers import rows, same_rows
from .made_tables import at, write_tables

START = dt.date(2020, 4, 1)


def test_history_matches_sql_on_odd_rows(spark, odd_dir):
    ok, got, expected = same_rows(history.snapshot_history(spark, odd_dir), history.SNAPSHOT_HISTORY_SQL, odd_dir)
    assert ok, (len(got), len(expected), sorted(set(got) - set(expected), key=repr)[:3])


def test_history_gives_every_earlier_state(spark, odd_dir):
    facts, found = Catalog(spark, odd_dir).snapshots(), history.snapshot_history(spark, odd_dir)
    columns = [*snapshots.KEY, "amount"]
    for quantile in (0.1, 0.6, 1.0):
        times = sorted(row[0] for row in facts.select("published").distinct().collect())
        moment = times[int(quantile * (len(times) - 1))]
        then = snapshots.current_snapshots(facts.where(F.col("published") <= F.lit(moment).cast("timestamp_ntz")))
        assert rows(history.as_of(found, moment).select(columns).collect()) == rows(then.select(columns).collect())


def test_history_follows_batches_in_any_order(spark):
    def loan(day: str, amount: str, published: str, hour: int = 9) -> tuple:
        values = {"id_etablissement": 1, "date": day, "reg": "R1", "dep": "01", "section_naf": "C", "montant": amount, "nombre": "1", "publie_le": at(published, hour)}
        return tuple(values[field.name] for field in fields)

    fields = Catalog(spark, write_tables(spark)).raw("pge_snapshots").schema
    late, first, second = loan("2020-05-01", "30", "2020-06-09"), loan("2020-05-01", "10", "2020-05-02"), loan("2020-05-01", "20", "2020-05-02", 12)
    tables = write_tables(spark, pge_snapshots=[late])
    wanted = {"30.00": None}
    for batch, amount, until in ((first, "10.00", at("2020-06-09")), (second, "20.00", at("2020-06-09")), (first, None, None)):
        if amount == "20.00":
            wanted["10.00"] = at("2020-05-02", 12)
        if amount:
            wanted[amount] = until
        write_tables(spark, tables, "append", pge_snapshots=[batch])
        found = history.snapshot_history(spark, tables).collect()
        assert {str(row.amount): row.valid_to for row in found} == wanted and len(found) == len(wanted)


def cancelled_one_by_one(lines: list[tuple]) -> list[tuple]:
    """Each reversal in its turn looks through all payments."""
    taken, found = set(), []
    for number, day, *kind, amount in sorted((line for line in lines if (line[-1] or 0) < 0), key=lambda line: (line[1], line[0])):
        fit = [(other[1], other[0]) for other in lines
               if other[-1] == -amount and other[2:5] == tuple(kind) and None not in kind and other[1] <= day and other[0] not in taken]
        paid_on, payment = max(fit, default=(None, None))
        taken.add(payment)
        found.append((number, day, *kind, amount, payment, paid_on))
    return found


@pytest.mark.parametrize("block", [1, 7, reversals.BLOCK])
def test_reversals_equal_a_search_one_by_one(spark, monkeypatch, block):
    monkeypatch.setattr(reversals, "BLOCK", block)
    rng = random.Random(block)
    numbers = rng.sample(range(5000), 600)
    lines = [(number, START + dt.timedelta(days=rng.randrange(12)), rng.choice(["01", "02", None]), "C", rng.choice(["a", "a", None]),
              rng.choice([1500, 1500, -1500, -1500, 7, -7, 0, None])) for number in numbers]
    facts = spark.createDataFrame(lines, "id_ligne long, paid_on date, dep string, sector string, code_naf string, amount int")
    found = reversals.reversed_payments(facts)
    assert rows(found.collect()) == rows(cancelled_one_by_one(lines))
    kept = reversals.kept_payments(facts, found)
    pairs = found.where("payment_id is not null").count()
    assert kept.count() == len(lines) - 2 * pairs and pairs > 50


def test_reversals_of_the_odd_rows(spark, odd_dir):
    facts = first_delivery(Catalog(spark, odd_dir).payments())
    lines = [tuple(row) for row in facts.select("id_ligne", "paid_on", "dep", "sector", "code_naf", "amount").collect()]
    assert rows(reversals.payments_net_of_reversals(spark, odd_dir).collect()) == rows(cancelled_one_by_one(lines))
    total = F.sum("amount")
    assert reversals.net_payments_table(spark, odd_dir).read().agg(total).first() == facts.agg(total).first()


def test_both_tables_of_reversals_start_from_lines_read_once(spark, odd_dir, monkeypatch):
    read, publish, held = [], VersionedTable.publish, spark.sparkContext._jsc.getPersistentRDDs().size()

    def noting(table: VersionedTable, rows: DataFrame) -> str:
        read.append([file for file in rows.inputFiles() if "fds_payments" in file])
        return publish(table, rows)

    monkeypatch.setattr(VersionedTable, "publish", noting)
    reversals.payments_net_of_reversals(spark, odd_dir)
    assert read == [[], []]  # neither goes back to the raw lines
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == held


def follow(hidden: list[tuple], all_rows: list[tuple]) -> list[tuple]:
    """The hidden rows whose amounts follow from the shown ones, by solving the table's equations."""
    deps, sectors = sorted({d for d, _ in all_rows if d}), sorted({s for _, s in all_rows if s})
    if not hidden:
        return []
    # All cells of a line of the table add up to its total; the last line is that of the totals.
    equations = [[(-1 if s is None else 1) * (d == dep) for d, s in hidden] for dep in [*deps, None]]
    equations += [[(-1 if d is None else 1) * (s == sector) for d, s in hidden] for sector in [*sectors, None]]
    matrix = np.array(equations, float)
    free = np.linalg.svd(matrix)[2][np.linalg.matrix_rank(matrix) :]
    return [row for row, change in zip(hidden, np.abs(free).max(axis=0, initial=0), strict=True) if change < 1e-9]


def check_hidden(lines: dict[tuple, int], hidden: set[tuple]) -> None:
    assert {row for row, n in lines.items() if n < release.LEAST} <= hidden
    order = sorted(hidden, key=str)
    assert follow(order, list(lines)) == []
    for row in order:
        if lines[row] >= release.LEAST:
            assert follow([other for other in order if other != row], list(lines)), row


def with_totals(cells: dict[tuple, int]) -> dict[tuple, int]:
    lines = Counter()
    for (dep, sector), n in cells.items():
        for row in ((dep, sector), (dep, None), (None, sector), (None, None)):
            lines[row] += n
    return dict(lines)


@pytest.mark.parametrize("seed", range(40))
def test_no_hidden_amount_follows_and_none_is_hidden_needlessly(seed):
    rng = random.Random(seed)
    cells = {(f"{dep}", sector): rng.choice([1, 2, 3, 5, 9, 40]) if rng.random() < seed / 40 else rng.randrange(3, 50)
             for dep in range(rng.randrange(1, 9)) for sector in "ABCDEF"[: rng.randrange(1, 7)] if rng.random() < 0.7}
    lines = with_totals(cells)
    check_hidden(lines, release.hidden_rows(lines))


def test_release_of_the_odd_rows(spark, odd_dir):
    cells, amounts = defaultdict(Counter), defaultdict(float)
    for row in first_delivery(Catalog(spark, odd_dir).payments()).collect():
        if row.dep is not None and row.sector is not None:
            cells[row.paid_on.replace(day=1)][row.dep, row.sector] += 1
            for key in ((row.dep, row.sector), (row.dep, None), (None, row.sector), (None, None)):
                amounts[row.paid_on.replace(day=1), *key] += float(row.amount or 0)
    found = release.open_data_release(spark, odd_dir).collect()
    assert len(found) == len(amounts)
    for month, held in cells.items():
        lines = with_totals(held)
        table = {(row.dep, row.sector): row for row in found if row.month == month}
        assert {key: row.small for key, row in table.items()} == {key: n < release.LEAST for key, n in lines.items()}
        check_hidden(lines, {key for key, row in table.items() if row.amount is None})
        assert all(row.amount == pytest.approx(amounts[month, *key], abs=1e-6) for key, row in table.items() if row.amount is not None)
