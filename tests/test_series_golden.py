"""Hand-worked cases of the series rules: ranking ties, remainder, week anchoring,
territory filters, increments, labels and the drop of unlabelled rows.

The amounts and sector labels below are made up for the tests; departments and regions are real ones.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aidlens.operators.series import scope
from aidlens.plans.series import payment_series, snapshot_series
from aidlens.sources import ingest
from aidlens.sources.dimensions import geography, sectors
from aidlens.sources.raw import RAW_SCHEMAS

D = dt.date

DEPARTMENTS = [
    ("01", "84", "Ain"),
    ("2A", "94", "Corse-du-Sud"),
    ("33", "75", "Gironde"),
    ("75", "11", "Paris"),
    ("75", "11", "Paris"),
    ("92", "11", "Hauts-de-Seine"),
    ("971", "01", "Guadeloupe"),
]
REGIONS = [("01", "Guadeloupe"), ("11", "Île-de-France"), ("53", "Bretagne"), ("75", "Nouvelle-Aquitaine"), ("84", "Auvergne-Rhône-Alpes")]
SECTORS = [
    ("A", "Farming"), ("A", "Farming"), ("B", "Mining"), ("C", "Industry"), ("D", "Energy"),
    ("E", "Water"), ("F", "Building"), ("G", "Trade"), ("H", "Transport"),
]
PAYMENTS = [
    ("2020-04-06", "11", "75", "A", "100"),
    ("2020-04-12", "11", "92", "A", "50"),
    ("2020-04-13", "11", "75", "B", "90"),
    ("2020-04-07", "75", "33", "C", "80"),
    ("2020-4-8", "94", "2A", "D", "70"),
    ("2021-01-03", "84", "01", "E", "60"),
    ("2020-04-09", "01", "971", "F", "60"),
    ("2021-01-04", "11", "75", "A", "7"),
    ("2020-04-10", None, None, "G", "5"),
    ("2020-04-14", "11", "75", "H", None),
    ("2020-04-06", "11", "75", "NA", "999"),
]
SNAPSHOTS = [
    ("2020-04-03", "A", "100"), ("2020-04-10", "A", "150"), ("2020-04-17", "A", "210"),
    ("2020-04-03", "B", "90"), ("2020-04-17", "B", "120"),
    ("2020-04-03", "C", "80"), ("2020-04-10", "C", "70"), ("2020-04-17", "C", "95"),
    ("2020-04-03", "X", "60"), ("2020-04-10", "X", "60"), ("2020-04-17", "X", "60"),
    ("2020-04-10", "E", "70"), ("2020-04-17", "E", "80"),
    ("2020-04-17", "F", "140"),
    ("2020-04-03", "G", "10"), ("2020-04-10", "G", "20"),
]


@pytest.fixture(scope="module")
def dims(spark):
    deps = spark.createDataFrame(
        [(d, r, "x", "0", "X", l, l) for d, r, l in DEPARTMENTS],
        "dep string, reg string, cheflieu string, tncc string, ncc string, nccenr string, libelle string",
    )
    regs = spark.createDataFrame(
        [(r, "x", "0", "X", l, l) for r, l in REGIONS],
        "reg string, cheflieu string, tncc string, ncc string, nccenr string, libelle string",
    )
    naf = spark.createDataFrame(
        [(f"{i:02d}.00Z", "activity", c, l, "#000000") for i, (c, l) in enumerate(SECTORS)], RAW_SCHEMAS["naf_sectors"]
    )
    return deps, regs, sectors(naf)


def payment_facts(spark, rows=PAYMENTS):
    raw = spark.createDataFrame(
        [(i, d, r, p, s, "00.00Z", m, "1", dt.datetime(2020, 5, 1)) for i, (d, r, p, s, m) in enumerate(rows)],
        RAW_SCHEMAS["fds_payments"],
    )
    return ingest.valid_payments(raw)


def snapshot_facts(spark, rows=SNAPSHOTS, programme="loans"):
    raw = spark.createDataFrame(
        [(programme, 1, d, "11", "75", s, m, "1", dt.datetime(2020, 5, 1)) for d, s, m in rows],
        "programme string, office bigint, date string, reg string, dep string, section_naf string, montant string, "
        "nombre string, publie_le timestamp_ntz",
    )
    return ingest.valid_snapshots(raw)


def as_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_payments_national(spark, dims):
    deps, _, sec = dims
    got = as_rows(payment_series(scope(payment_facts(spark), deps, "national", None), sec))
    assert got == sorted([
        (D(2019, 12, 30), "A", "Farming", 7.0),
        (D(2020, 4, 6), "A", "Farming", 150.0),
        (D(2020, 4, 6), "C", "Industry", 80.0),
        (D(2020, 4, 6), "D", "Energy", 70.0),
        (D(2020, 4, 6), "Z", "Autres sections NAF", 65.0),
        (D(2020, 4, 13), "B", "Mining", 90.0),
        (D(2020, 4, 13), "Z", "Autres sections NAF", 0.0),
        (D(2020, 12, 28), "E", "Water", 60.0),
    ])


def test_payments_region_uses_own_region_code(spark, dims):
    deps, _, sec = dims
    got = as_rows(payment_series(scope(payment_facts(spark), deps, "regional", "75"), sec))
    assert got == [(D(2020, 4, 6), "C", "Industry", 80.0)]


def test_payments_department(spark, dims):
    deps, _, sec = dims
    got = as_rows(payment_series(scope(payment_facts(spark), deps, "departemental", "75"), sec))
    assert got == sorted([
        (D(2019, 12, 30), "A", "Farming", 7.0),
        (D(2020, 4, 6), "A", "Farming", 100.0),
        (D(2020, 4, 13), "B", "Mining", 90.0),
        (D(2020, 4, 13), "H", "Transport", 0.0),
    ])


def test_unknown_or_missing_codes_give_no_rows(spark, dims):
    deps, _, sec = dims
    facts = payment_facts(spark, PAYMENTS + [("2020-04-06", "11", "99", "A", "5")])
    for level, code in [("departemental", "99"), ("regional", "53"), ("regional", None), ("departemental", None)]:
        out = payment_series(scope(facts, deps, level, code), sec)
        assert out.count() == 0
        assert out.columns == ["period", "sector", "sector_label", "amount"]
    national = payment_series(scope(facts, deps, "national", None), sec)
    assert national.where("period = date'2020-04-06' and sector = 'A'").first().amount == 155.0


def test_unknown_level_raises(spark, dims):
    deps, _, _ = dims
    with pytest.raises(ValueError):
        scope(payment_facts(spark), deps, "city", "75")


EXPECTED_SNAPSHOTS = [
    (D(2020, 4, 3), "A", "Farming", 100.0, 100.0),
    (D(2020, 4, 10), "A", "Farming", 150.0, 50.0),
    (D(2020, 4, 17), "A", "Farming", 210.0, 60.0),
    (D(2020, 4, 3), "B", "Mining", 90.0, 90.0),
    (D(2020, 4, 17), "B", "Mining", 120.0, 30.0),
    (D(2020, 4, 3), "C", "Industry", 80.0, 80.0),
    (D(2020, 4, 10), "C", "Industry", 70.0, -10.0),
    (D(2020, 4, 17), "C", "Industry", 95.0, 25.0),
    (D(2020, 4, 10), "E", "Water", 70.0, 70.0),
    (D(2020, 4, 17), "E", "Water", 80.0, 10.0),
    (D(2020, 4, 3), "X", None, 60.0, 60.0),
    (D(2020, 4, 10), "X", None, 60.0, 0.0),
    (D(2020, 4, 17), "X", None, 60.0, 0.0),
    (D(2020, 4, 3), "Z", "Autres sections NAF", 10.0, 10.0),
    (D(2020, 4, 10), "Z", "Autres sections NAF", 20.0, 10.0),
    (D(2020, 4, 17), "Z", "Autres sections NAF", 140.0, 120.0),
]


def _key(r):
    return tuple("" if v is None else v for v in r)


@pytest.mark.parametrize("level,code", [("national", None), ("regional", "11"), ("departemental", "75")])
def test_snapshot_series(spark, dims, level, code):
    deps, _, sec = dims
    got = snapshot_series(scope(snapshot_facts(spark), deps, level, code), sec).collect()
    assert sorted(map(tuple, got), key=_key) == sorted(EXPECTED_SNAPSHOTS, key=_key)


def test_snapshot_series_drops_unlabelled_last(spark, dims):
    deps, _, sec = dims
    got = snapshot_series(scope(snapshot_facts(spark), deps, "departemental", "75"), sec, drop_unlabelled=True).collect()
    expected = [r for r in EXPECTED_SNAPSHOTS if r[1] != "X"]
    assert sorted(map(tuple, got), key=_key) == sorted(expected, key=_key)


def test_two_labels_double_rows(spark, dims):
    deps, _, sec = dims
    sec2 = sec.unionByName(spark.createDataFrame([("A", "Agriculture")], "sector string, sector_label string"))
    got = snapshot_series(snapshot_facts(spark), sec2).where("sector = 'A'").collect()
    assert len(got) == 6
    assert {(r.period, r.amount, r.delta) for r in got} == {
        (D(2020, 4, 3), 100.0, 100.0), (D(2020, 4, 10), 150.0, 50.0), (D(2020, 4, 17), 210.0, 60.0)
    }


def test_real_remainder_code_is_merged(spark, dims):
    _, _, sec = dims
    recoded = [(d, "Z" if s == "A" else s, m) for d, s, m in SNAPSHOTS]
    got = snapshot_series(snapshot_facts(spark, recoded), sec).where("sector = 'Z'").orderBy("period").collect()
    assert [(r.amount, r.delta) for r in got] == [(110.0, 110.0), (170.0, 60.0), (350.0, 180.0)]


def test_bad_payment_text_is_quarantined(spark):
    rows = [
        ("2020-04-06", "11", "75", "A", "1,5"),
        ("2020-02-30", "11", "75", "A", "1"),
        (None, "11", "75", "A", "1"),
        ("NA", "11", "75", "A", "1"),
        ("2020-04-06", "11", "75", "A", "10"),
    ]
    raw = spark.createDataFrame(
        [(i, d, r, p, s, None, m, "x" if i == 4 else "1", dt.datetime(2020, 5, 1)) for i, (d, r, p, s, m) in enumerate(rows)],
        RAW_SCHEMAS["fds_payments"],
    )
    classified = ingest.classify_payments(raw)
    reasons = {r.id_ligne: r.reason for r in ingest.payment_quarantine(classified).collect()}
    assert reasons == {0: "amount", 1: "date", 2: "date", 3: "date", 4: "count"}
    assert ingest.payment_facts(classified).count() == 0


def test_geography_keeps_label_duplicates_and_unknown_regions(spark, dims):
    deps, regs, _ = dims
    geo = {tuple(r) for r in geography(deps, regs).collect()}
    assert ("2A", "94", "Corse-du-Sud", None) in geo
    assert ("75", "11", "Paris", "Île-de-France") in geo
    assert len(geo) == 6
    assert geography(deps, regs).count() == 6


def test_folding_keeps_period_totals(spark, dims):
    deps, _, sec = dims
    facts = payment_facts(spark)
    series = payment_series(facts, sec)
    per_period = {r.period: r.t for r in series.groupBy("period").agg(F.sum("amount").alias("t")).collect()}
    raw = (
        facts.where("sector is not null")
        .groupBy("period")
        .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("t"))
    )
    assert per_period == {r.period: r.t for r in raw.collect()}
