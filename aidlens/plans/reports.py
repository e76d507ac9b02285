"""Reports: all four programme series for one territory, or for every territory at once.

``all_territories`` computes the 1 + regions + departments territories in one
job instead of one job per territory: facts are summed per (reg, dep, period,
sector), each of those cells is routed to its three territories (nation, its own
region code, its own department code), cells of codes that are not selectable
are dropped by a join with the small territory dimension, and the series steps
run with (programme, level, code) as extra grouping columns. Only the first
aggregation sees fact-sized data."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidlens.plans.load import (
    load_payments,
    load_snapshots,
    payments_table,
    snapshots_table,
    stored_payment_facts,
    stored_snapshot_facts,
)
from aidlens.plans.series import (
    DROP_UNLABELLED_AT_DEPARTMENT,
    SECTOR_DIM_SQL,
    payment_series,
    programme_series,
    snapshot_series,
)
from aidlens.session import job_folder
from aidlens.sources.catalog import Catalog
from aidlens.sources.ingest import PAYMENT_FACTS_SQL, SNAPSHOT_FACTS_SQL
from aidlens.sources.dimensions import territories
from aidlens.sources.store import VersionedTable

PROGRAMMES = ("payments", "loans", "deferrals", "grants")
REPORT_COLUMNS = ("level", "code", "programme", "period", "sector", "sector_label", "value")


def territory_report_of(cat: Catalog, level: str, code: str | None) -> DataFrame:
    """(programme, period, sector, sector_label, value) of the four programmes for one territory."""
    parts = []
    for programme in PROGRAMMES:
        s = programme_series(cat, programme, level, code)
        value = F.col("amount") if programme == "payments" else F.col("delta")
        parts.append(
            s.select(F.lit(programme).alias("programme"), "period", "sector", "sector_label", value.alias("value"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def route_to_territories(facts: DataFrame, departments: DataFrame) -> DataFrame:
    """Each row (a fact or a pre-summed cell) once per selectable territory it belongs to, as (level, code).

    The nation takes every row; a region or department takes the rows whose own
    code equals it, if the code is selectable. The territory dimension is bounded
    by the department file, so the planner broadcasts it and the filter runs
    map-side, before any shuffle.
    """
    routed = facts.select(
        "*",
        F.inline(
            F.array(
                F.struct(F.lit("national").alias("level"), F.lit(None).cast("string").alias("code")),
                F.struct(F.lit("regional").alias("level"), F.col("reg").alias("code")),
                F.struct(F.lit("departemental").alias("level"), F.col("dep").alias("code")),
            )
        ),
    )
    dims = territories(departments).withColumnsRenamed({"level": "_level", "code": "_code"})
    cond = (routed["level"] == dims["_level"]) & routed["code"].eqNullSafe(dims["_code"])
    return routed.join(dims, cond, "left_semi")


def territory_cells(facts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Sums per (by..., reg, dep, period, sector): the finest grain the territories need.

    Summing before routing means each fact is hashed once; the routing then
    triples only these cells, whose number is bounded by territories x periods
    x sectors. Rows without a period or sector never reach a series and are
    dropped here; NULL amounts stay NULL so an all-NULL cell still sums to 0 later.
    """
    keyed = facts.where(F.col("period").isNotNull() & F.col("sector").isNotNull())
    return keyed.groupBy(*by, "reg", "dep", "period", "sector").agg(F.sum("amount").alias("amount"))


def report_series(payments: DataFrame, snapshots: DataFrame, sector_dim: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """The report from cells that are already routed to (level, code); ``by`` adds grouping columns to both."""
    pay = payment_series(payments, sector_dim, by=(*by, "level", "code"))
    pay = pay.select(
        *by, "level", "code", F.lit("payments").alias("programme"), "period", "sector", "sector_label",
        F.col("amount").alias("value"),
    )
    snap = snapshot_series(snapshots, sector_dim, by=(*by, "programme", "level", "code"))
    unlabelled_dropped = (F.col("level") == "departemental") & F.col("programme").isin(*DROP_UNLABELLED_AT_DEPARTMENT)
    snap = snap.where(~unlabelled_dropped | F.col("sector_label").isNotNull()).select(
        *by, "level", "code", "programme", "period", "sector", "sector_label", F.col("delta").alias("value")
    )
    return pay.unionByName(snap)


def all_territories(
    payments: DataFrame, snapshots: DataFrame, departments: DataFrame, sector_dim: DataFrame, by: tuple[str, ...] = ()
) -> DataFrame:
    """The report of every territory: (by..., level, code, programme, period, sector, sector_label, value)."""
    pay_cells = route_to_territories(territory_cells(payments, by=by), departments)
    snap_cells = route_to_territories(territory_cells(snapshots, by=(*by, "programme")), departments)
    return report_series(pay_cells, snap_cells, sector_dim, by)


def remainder_share(report: DataFrame) -> DataFrame:
    """Per (level, code, programme): how much of the drawn value the remainder row ``Z`` holds.

    Each (period, sector) counts once even when its sector carries two labels.
    Values are whole cents, so they are summed exactly as decimals.
    """
    cents = F.col("value").cast("decimal(38,2)")
    cells = report.groupBy("level", "code", "programme", "period", "sector").agg(F.max(cents).alias("value"))
    per = cells.groupBy("level", "code", "programme").agg(
        F.sum("value").alias("total"),
        F.coalesce(F.sum(F.when(F.col("sector") == "Z", F.col("value"))), F.lit(0).cast("decimal(38,2)")).alias(
            "remainder"
        ),
        F.count_distinct("period").alias("n_periods"),
    )
    share = F.when(F.col("total") != 0, F.col("remainder").cast("double") / F.col("total").cast("double"))
    return per.select(
        "level",
        "code",
        "programme",
        F.col("total").cast("double").alias("total"),
        F.col("remainder").cast("double").alias("remainder"),
        share.alias("remainder_share"),
        "n_periods",
    )


def remainder_share_by_territory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each territory's and programme's charted money that falls in the remainder row.

    A high share means the five largest sectors leave much of the money out of view.
    """
    cat = Catalog(spark, tables_dir)
    return remainder_share(all_territories(cat.payments(), cat.snapshots(), cat.departments(), cat.sectors()))


def territory_report(
    spark: SparkSession, tables_dir: str, level: str = "departemental", code: str | None = "64"
) -> DataFrame:
    """All four programme series of one territory in one long, chart-ready table."""
    return territory_report_of(Catalog(spark, tables_dir), level, code)


def report_table(spark: SparkSession, tables_dir: str) -> VersionedTable:
    return VersionedTable(spark, job_folder(spark, tables_dir, "report"))


def export_table(spark: SparkSession, tables_dir: str) -> VersionedTable:
    return VersionedTable(spark, job_folder(spark, tables_dir, "chart_export"))


def all_territories_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute and write the report of every territory; return it as stored."""
    cat = Catalog(spark, tables_dir)
    table = report_table(spark, tables_dir)
    table.publish(all_territories(cat.payments(), cat.snapshots(), cat.departments(), cat.sectors()))
    return table.read()


def export_charts(report: DataFrame, table: VersionedTable) -> DataFrame:
    """Publish ``report`` as one folder per programme and level; return what reading it back gives."""
    table.publish(report.select(*REPORT_COLUMNS), partition_by=("programme", "level"))
    return table.read().select(*REPORT_COLUMNS)


def chart_table_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the all-territories report split by programme and level, and read it back."""
    report = all_territories_report(spark, tables_dir)
    return export_charts(report, export_table(spark, tables_dir))


def dashboard_refresh(
    spark: SparkSession, tables_dir: str, after_step: Callable[[str], None] | None = None
) -> DataFrame:
    """The whole refresh, from raw tables to published chart folders; safe to run again after a stop.

    Steps: geography and sectors, typed payments and snapshots with their
    quarantines, the all-territories report computed from the written tables,
    then the chart export. Each step publishes a new version only once it is
    complete, so a stopped run leaves the previous tables in place. ``after_step``
    is called with each step's name once it is published.
    """

    def done(step: str) -> None:
        if after_step is not None:
            after_step(step)

    cat = Catalog(spark, tables_dir)
    geo = VersionedTable(spark, job_folder(spark, tables_dir, "geography"))
    geo.publish(cat.geography())
    done("geography")
    sec = VersionedTable(spark, job_folder(spark, tables_dir, "sectors"))
    sec.publish(cat.sectors())
    done("sectors")
    deps = VersionedTable(spark, job_folder(spark, tables_dir, "departments"))
    deps.publish(cat.departments().select("dep", "reg", "libelle"))
    done("departments")
    pay = load_payments(cat.classified_payments(), payments_table(spark, tables_dir))
    done("payments")
    snap = load_snapshots(cat.classified_snapshots(), snapshots_table(spark, tables_dir))
    done("snapshots")
    report = all_territories(
        stored_payment_facts(pay.read()), stored_snapshot_facts(snap.read()), deps.read(), sec.read()
    )
    table = report_table(spark, tables_dir)
    table.publish(report)
    done("report")
    out = export_charts(table.read(), export_table(spark, tables_dir))
    done("export")
    return out


# Reference SQL (DuckDB) of the all-territories report over the raw tables.
ALL_TERRITORIES_REPORT_SQL = f"""WITH {PAYMENT_FACTS_SQL}, {SNAPSHOT_FACTS_SQL}, {SECTOR_DIM_SQL},
facts AS (
  SELECT 'payments' AS programme, reg, dep, period, sector, amount FROM payments
  UNION ALL SELECT programme, reg, dep, period, sector, amount FROM snapshots
),
routed AS (
  SELECT programme, 'national' AS level, CAST(NULL AS VARCHAR) AS code, period, sector, amount FROM facts
  UNION ALL
  SELECT programme, 'regional', reg, period, sector, amount FROM facts
  WHERE reg IN (SELECT reg FROM geo_departments)
  UNION ALL
  SELECT programme, 'departemental', dep, period, sector, amount FROM facts
  WHERE dep IN (SELECT dep FROM geo_departments)
),
cells AS (
  SELECT programme, level, code, period, sector, COALESCE(SUM(amount), 0) AS amount FROM routed
  WHERE period IS NOT NULL AND sector IS NOT NULL GROUP BY programme, level, code, period, sector
),
ranked AS (
  SELECT programme, level, code, sector,
         row_number() OVER (PARTITION BY programme, level, code ORDER BY SUM(amount) DESC, sector) AS rk
  FROM cells GROUP BY programme, level, code, sector
),
folded AS (
  SELECT c.programme, c.level, c.code, c.period, CASE WHEN r.rk <= 5 THEN c.sector ELSE 'Z' END AS sector,
         SUM(c.amount) AS amount
  FROM cells c JOIN ranked r
    ON c.programme = r.programme AND c.level = r.level AND c.code IS NOT DISTINCT FROM r.code AND c.sector = r.sector
  GROUP BY 1, 2, 3, 4, 5
),
valued AS (
  SELECT *, CASE WHEN programme = 'payments' THEN amount
                 ELSE COALESCE(amount - LAG(amount) OVER (PARTITION BY programme, level, code, sector ORDER BY period), amount)
            END AS value
  FROM folded
),
labelled AS (
  SELECT v.level, v.code, v.programme, v.period, v.sector,
         CASE WHEN v.sector = 'Z' THEN 'Autres sections NAF' ELSE s.sector_label END AS sector_label,
         CAST(v.value AS DOUBLE) AS value
  FROM valued v LEFT JOIN sector_dim s ON v.sector = s.sector AND v.sector <> 'Z'
)
SELECT * FROM labelled
WHERE NOT (level = 'departemental' AND programme IN ('loans', 'deferrals') AND sector_label IS NULL)"""

TERRITORY_REPORT_SQL = f"""SELECT programme, period, sector, sector_label, value FROM ({ALL_TERRITORIES_REPORT_SQL})
WHERE level = 'departemental' AND code = '64'"""

REMAINDER_SHARE_BY_TERRITORY_SQL = f"""WITH r AS ({ALL_TERRITORIES_REPORT_SQL}),
c AS (SELECT level, code, programme, period, sector, MAX(CAST(value AS DECIMAL(38,2))) AS value FROM r
      GROUP BY 1, 2, 3, 4, 5),
p AS (SELECT level, code, programme, SUM(value) AS total,
             COALESCE(SUM(value) FILTER (WHERE sector = 'Z'), 0) AS remainder, COUNT(DISTINCT period) AS n_periods
      FROM c GROUP BY 1, 2, 3)
SELECT level, code, programme, CAST(total AS DOUBLE) AS total, CAST(remainder AS DOUBLE) AS remainder,
       CASE WHEN total <> 0 THEN CAST(remainder AS DOUBLE) / CAST(total AS DOUBLE) END AS remainder_share, n_periods
FROM p"""
