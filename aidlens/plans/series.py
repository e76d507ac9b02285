"""The dashboard's twelve series: four programmes at three territory levels.

A payments series is, per week, the amounts of the five largest sectors of the
territory plus one remainder row (``Z``) for all other sectors. A snapshot series
does the same on cumulative totals and adds ``delta``, the increment against the
sector's previous snapshot; it is the drawn value.

``payment_series`` and ``snapshot_series`` are the reusable operators (facts in,
series out); the ``*_national`` / ``*_region`` / ``*_department`` functions bind
them to a folder of raw tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidlens.functions.calendar import true_week_start
from aidlens.operators.series import cells, label_sectors, running_delta, scope, top_n_with_rest
from aidlens.sources.catalog import Catalog
from aidlens.sources.ingest import PAYMENT_FACTS_SQL, SNAPSHOT_FACTS_SQL

TOP_N = 5
# Programmes whose department series drop rows without a sector label.
DROP_UNLABELLED_AT_DEPARTMENT = ("loans", "deferrals")


def payment_series(
    facts: DataFrame, sector_dim: DataFrame, n: int = TOP_N, by: Sequence[str] = (), period: str = "period"
) -> DataFrame:
    """(by..., period, sector, sector_label, amount): top ``n`` sectors and remainder per period."""
    folded = top_n_with_rest(cells(facts, by, period), n, by)
    out = label_sectors(folded, sector_dim)
    return out.select(*by, "period", "sector", "sector_label", F.col("amount").cast("double").alias("amount"))


def snapshot_series(
    facts: DataFrame,
    sector_dim: DataFrame,
    n: int = TOP_N,
    by: Sequence[str] = (),
    drop_unlabelled: bool = False,
) -> DataFrame:
    """(by..., period, sector, sector_label, amount, delta) for cumulative snapshot facts.

    The top ``n`` ranks sectors by the sum of their running totals over all
    periods; folding happens before the increments and labels after them. With
    ``drop_unlabelled``, rows without a label are removed last (no other sector
    takes their place).
    """
    folded = top_n_with_rest(cells(facts, by), n, by)
    out = label_sectors(running_delta(folded, by), sector_dim)
    if drop_unlabelled:
        out = out.where(F.col("sector_label").isNotNull())
    return out.select(
        *by,
        "period",
        "sector",
        "sector_label",
        F.col("amount").cast("double").alias("amount"),
        F.col("delta").cast("double").alias("delta"),
    )


def programme_series(cat: Catalog, programme: str, level: str, code: str | None) -> DataFrame:
    """One programme's series for one territory (``level`` in national, regional, departemental)."""
    deps = cat.departments()
    if programme == "payments":
        return payment_series(scope(cat.payments(), deps, level, code), cat.sectors())
    drop = level == "departemental" and programme in DROP_UNLABELLED_AT_DEPARTMENT
    return snapshot_series(scope(cat.snapshots(programme), deps, level, code), cat.sectors(), drop_unlabelled=drop)


def payments_national(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly solidarity-fund amounts, whole country: five largest sectors and the rest."""
    return programme_series(Catalog(spark, tables_dir), "payments", "national", None)


def loans_national(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newly lent guaranteed-loan amounts per snapshot, whole country."""
    return programme_series(Catalog(spark, tables_dir), "loans", "national", None)


def deferrals_national(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newly deferred tax amounts per snapshot, whole country."""
    return programme_series(Catalog(spark, tables_dir), "deferrals", "national", None)


def grants_national(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newly paid artisan and shopkeeper aid per snapshot, whole country."""
    return programme_series(Catalog(spark, tables_dir), "grants", "national", None)


def payments_region(spark: SparkSession, tables_dir: str, code: str | None = "41") -> DataFrame:
    """Weekly solidarity-fund amounts of one region (by the facts' own region code)."""
    return programme_series(Catalog(spark, tables_dir), "payments", "regional", code)


def loans_region(spark: SparkSession, tables_dir: str, code: str | None = "41") -> DataFrame:
    """Newly lent amounts per snapshot in one region."""
    return programme_series(Catalog(spark, tables_dir), "loans", "regional", code)


def deferrals_region(spark: SparkSession, tables_dir: str, code: str | None = "41") -> DataFrame:
    """Newly deferred amounts per snapshot in one region."""
    return programme_series(Catalog(spark, tables_dir), "deferrals", "regional", code)


def grants_region(spark: SparkSession, tables_dir: str, code: str | None = "41") -> DataFrame:
    """Newly paid artisan aid per snapshot in one region."""
    return programme_series(Catalog(spark, tables_dir), "grants", "regional", code)


def payments_department(spark: SparkSession, tables_dir: str, code: str | None = "64") -> DataFrame:
    """Weekly solidarity-fund amounts of one department (unlabelled rows kept)."""
    return programme_series(Catalog(spark, tables_dir), "payments", "departemental", code)


def loans_department(spark: SparkSession, tables_dir: str, code: str | None = "963") -> DataFrame:
    """Newly lent amounts per snapshot in one department, unlabelled sectors removed."""
    return programme_series(Catalog(spark, tables_dir), "loans", "departemental", code)


def deferrals_department(spark: SparkSession, tables_dir: str, code: str | None = "963") -> DataFrame:
    """Newly deferred amounts per snapshot in one department, unlabelled sectors removed."""
    return programme_series(Catalog(spark, tables_dir), "deferrals", "departemental", code)


def grants_department(spark: SparkSession, tables_dir: str, code: str | None = "64") -> DataFrame:
    """Newly paid artisan aid per snapshot in one department (unlabelled rows kept)."""
    return programme_series(Catalog(spark, tables_dir), "grants", "departemental", code)


def true_week_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """National payments series bucketed by each day's own ISO week start, not the 2020-anchored week."""
    cat = Catalog(spark, tables_dir)
    facts = cat.payments().withColumn("period", true_week_start(F.col("paid_on")))
    return payment_series(facts, cat.sectors())


def payments_deduplicated_national(spark: SparkSession, tables_dir: str) -> DataFrame:
    """National payments series after keeping one row per payment line (its earliest delivery)."""
    cat = Catalog(spark, tables_dir)
    deduplicated = first_delivery(cat.payments(), keep=("period", "sector", "amount"))
    return payment_series(deduplicated, cat.sectors())


def first_delivery(payments: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """One row per ``id_ligne``: the copy with the earliest ``recu_le``.

    Copies of a line that tie on arrival are identical, so any one is kept. This
    is a hash aggregate on the line id (``min_by`` over a struct of the ``keep``
    columns, all by default); only those columns cross the shuffle, so callers
    should name the few they use.
    """
    cols = [c for c in (keep or payments.columns) if c != "id_ligne"]
    best = F.min_by(F.struct(*cols), F.col("recu_le"))
    return payments.groupBy("id_ligne").agg(best.alias("_row")).select("id_ligne", "_row.*")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) of the series, over the raw tables registered under
# their names. It restates the rules above in plain SQL for the tests.

SECTOR_DIM_SQL = "sector_dim AS (SELECT DISTINCT code_section AS sector, libelle_section AS sector_label FROM naf_sectors)"


def series_sql(
    facts_ctes: str,
    facts: str,
    where: str = "TRUE",
    delta: bool = False,
    drop_unlabelled: bool = False,
    period: str = "period",
) -> str:
    """DuckDB SQL of one series: cells, top five by total, remainder 'Z', optional delta, labels."""
    value_cols = "CAST(f.amount AS DOUBLE) AS amount" + (", CAST(f.delta AS DOUBLE) AS delta" if delta else "")
    deltas = (
        "deltas AS (SELECT *, COALESCE(amount - LAG(amount) OVER (PARTITION BY sector ORDER BY period), amount) AS delta FROM folded)"
        if delta
        else "deltas AS (SELECT * FROM folded)"
    )
    keep = "WHERE sector_label IS NOT NULL" if drop_unlabelled else ""
    return f"""WITH {facts_ctes}, {SECTOR_DIM_SQL},
scoped AS (SELECT {period} AS period, sector, amount FROM {facts} WHERE {where}),
cells AS (
  SELECT period, sector, COALESCE(SUM(amount), 0) AS amount FROM scoped
  WHERE period IS NOT NULL AND sector IS NOT NULL GROUP BY period, sector
),
top5 AS (
  SELECT sector FROM (SELECT sector, SUM(amount) AS total FROM cells GROUP BY sector)
  ORDER BY total DESC, sector ASC LIMIT 5
),
folded AS (
  SELECT period, CASE WHEN sector IN (SELECT sector FROM top5) THEN sector ELSE 'Z' END AS sector, SUM(amount) AS amount
  FROM cells GROUP BY 1, 2
),
{deltas},
labelled AS (
  SELECT f.period, f.sector,
         CASE WHEN f.sector = 'Z' THEN 'Autres sections NAF' ELSE s.sector_label END AS sector_label,
         {value_cols}
  FROM deltas f LEFT JOIN sector_dim s ON f.sector = s.sector AND f.sector <> 'Z'
)
SELECT * FROM labelled {keep}"""


def _regional(code: str) -> str:
    return f"reg = '{code}' AND EXISTS (SELECT 1 FROM geo_departments g WHERE g.reg = '{code}')"


def _departmental(code: str) -> str:
    return f"dep = '{code}' AND EXISTS (SELECT 1 FROM geo_departments g WHERE g.dep = '{code}')"


def _snap(programme: str, extra: str = "TRUE") -> str:
    return f"programme = '{programme}' AND {extra}"


PAYMENTS_NATIONAL_SQL = series_sql(PAYMENT_FACTS_SQL, "payments")
LOANS_NATIONAL_SQL = series_sql(SNAPSHOT_FACTS_SQL, "snapshots", _snap("loans"), delta=True)
DEFERRALS_NATIONAL_SQL = series_sql(SNAPSHOT_FACTS_SQL, "snapshots", _snap("deferrals"), delta=True)
GRANTS_NATIONAL_SQL = series_sql(SNAPSHOT_FACTS_SQL, "snapshots", _snap("grants"), delta=True)
PAYMENTS_REGION_SQL = series_sql(PAYMENT_FACTS_SQL, "payments", _regional("41"))
LOANS_REGION_SQL = series_sql(SNAPSHOT_FACTS_SQL, "snapshots", _snap("loans", _regional("41")), delta=True)
DEFERRALS_REGION_SQL = series_sql(SNAPSHOT_FACTS_SQL, "snapshots", _snap("deferrals", _regional("41")), delta=True)
GRANTS_REGION_SQL = series_sql(SNAPSHOT_FACTS_SQL, "snapshots", _snap("grants", _regional("41")), delta=True)
PAYMENTS_DEPARTMENT_SQL = series_sql(PAYMENT_FACTS_SQL, "payments", _departmental("64"))
LOANS_DEPARTMENT_SQL = series_sql(
    SNAPSHOT_FACTS_SQL, "snapshots", _snap("loans", _departmental("963")), delta=True, drop_unlabelled=True
)
DEFERRALS_DEPARTMENT_SQL = series_sql(
    SNAPSHOT_FACTS_SQL, "snapshots", _snap("deferrals", _departmental("963")), delta=True, drop_unlabelled=True
)
GRANTS_DEPARTMENT_SQL = series_sql(SNAPSHOT_FACTS_SQL, "snapshots", _snap("grants", _departmental("64")), delta=True)
TRUE_WEEK_PAYMENTS_SQL = series_sql(PAYMENT_FACTS_SQL, "payments", period="CAST(date_trunc('week', paid_on) AS DATE)")
PAYMENTS_DEDUPLICATED_NATIONAL_SQL = series_sql(
    PAYMENT_FACTS_SQL
    + ",\nfirst_copies AS (SELECT * FROM payments QUALIFY ROW_NUMBER() OVER (PARTITION BY id_ligne ORDER BY recu_le) = 1)",
    "first_copies",
)
