"""CSV exports read as text: quoted headers, CRLF line ends, leading zeros and letters kept.

The rows are made up for the test.
"""

import datetime as dt
import os
import tempfile

from aidlens.plans.series import programme_series
from aidlens.sources.catalog import Catalog

from .test_series_golden import DEPARTMENTS, PAYMENTS, REGIONS, SECTORS


def _write(folder, name, header, rows, quote_header=False):
    def cell(v):
        return "" if v is None else str(v)

    head = ",".join(f'"{h}"' if quote_header else h for h in header)
    lines = [head] + [",".join(cell(v) for v in r) for r in rows]
    with open(os.path.join(folder, f"{name}.csv"), "w", encoding="utf-8", newline="") as f:
        f.write("\r\n".join(lines) + "\r\n")


def make_tables():
    folder = tempfile.mkdtemp(prefix="aidlens-csv-")
    _write(folder, "geo_departments", ["dep", "reg", "cheflieu", "tncc", "ncc", "nccenr", "libelle"],
           [(d, r, "00000", "0", l.upper(), l, l) for d, r, l in DEPARTMENTS])
    _write(folder, "geo_regions", ["reg", "cheflieu", "tncc", "ncc", "nccenr", "libelle"],
           [(r, "00000", "0", l.upper(), l, l) for r, l in REGIONS], quote_header=True)
    _write(folder, "naf_sectors", ["code_naf", "libelle_naf", "code_section", "libelle_section", "couleur"],
           [(f"{i:02d}.00Z", "activity", c, l, "#000000") for i, (c, l) in enumerate(SECTORS)])
    # Columns in another order than usual: they are bound by name.
    _write(folder, "fds_payments",
           ["montant", "id_ligne", "date_paiement", "reg", "dep", "code_section", "code_naf", "nombre", "recu_le"],
           [(m, i, d, r, p, s, "00.00Z", "1", "2020-05-01 00:00:00") for i, (d, r, p, s, m) in enumerate(PAYMENTS)])
    return folder


def test_csv_tables_give_the_same_series(spark):
    cat = Catalog(spark, make_tables(), fmt="csv")
    deps = {r.dep for r in cat.departments().collect()}
    assert {"01", "2A", "971"} <= deps
    got = sorted(tuple(r) for r in programme_series(cat, "payments", "departemental", "75").collect())
    assert got == sorted([
        (dt.date(2019, 12, 30), "A", "Farming", 7.0),
        (dt.date(2020, 4, 6), "A", "Farming", 100.0),
        (dt.date(2020, 4, 13), "B", "Mining", 90.0),
        (dt.date(2020, 4, 13), "H", "Transport", 0.0),
    ])
    labels = {r.reg: r.reg_label for r in cat.geography().collect()}
    assert labels["11"] == "Île-de-France"


def test_landed_csv_exports_run_every_payment_job(spark):
    from aidlens.plans import series
    from aidlens.sources.raw import land_csv_exports

    csv_dir = make_tables()
    out = land_csv_exports(
        spark, csv_dir, os.path.join(tempfile.mkdtemp(prefix="aidlens-landed-"), "tables"),
        names=("geo_departments", "geo_regions", "naf_sectors", "fds_payments"),
    )
    assert spark.read.parquet(os.path.join(out, "fds_payments.parquet")).schema["id_ligne"].dataType.simpleString() == "bigint"
    got = sorted(tuple(r) for r in series.payments_department(spark, out, code="75").collect())
    assert got == sorted([
        (dt.date(2019, 12, 30), "A", "Farming", 7.0),
        (dt.date(2020, 4, 6), "A", "Farming", 100.0),
        (dt.date(2020, 4, 13), "B", "Mining", 90.0),
        (dt.date(2020, 4, 13), "H", "Transport", 0.0),
    ])
