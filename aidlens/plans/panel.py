"""Tables for studies: a complete monthly panel of all programmes, and the parts of each department's growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aidlens.functions.calendar import month_start
from aidlens.plans.snapshots import OFFICE_SERIES, SNAPSHOT_UPSERT_SQL, current_snapshots
from aidlens.sources.catalog import Catalog
from aidlens.sources.ingest import PAYMENT_FACTS_SQL

PROGRAMMES = ("payments", "loans", "deferrals", "grants")


def new_money(current: DataFrame) -> DataFrame:
    """(programme, dep, sector, month, amount): what each snapshot adds to its office's previous one, per month."""
    w = Window.partitionBy(*OFFICE_SERIES).orderBy("period")
    stock = current.where(F.col("amount").isNotNull())
    added = stock.withColumn("amount", F.col("amount") - F.coalesce(F.lag("amount").over(w), F.lit(0)))
    return added.groupBy("programme", "dep", "sector", month_start(F.col("period")).alias("month")).agg(F.sum("amount").alias("amount"))


def monthly_panel(payments: DataFrame, current: DataFrame) -> DataFrame:
    """One row per (dep, sector) of any programme and month of any programme; programmes without rows are 0."""
    amount = F.coalesce("amount", F.lit(0))
    paid = payments.where(F.col("sector").isNotNull()).groupBy("dep", "sector", month_start(F.col("paid_on")).alias("month"))
    paid = paid.agg(F.sum(amount).alias("amount")).withColumn("programme", F.lit("payments"))
    cells = paid.unionByName(new_money(current))
    months = cells.agg(F.array_sort(F.collect_set("month"))).scalar()
    sums = [F.coalesce(F.sum(F.when(F.col("programme") == name, F.col("amount"))), F.lit(0)).cast("double").alias(name) for name in PROGRAMMES]
    monthly = cells.groupBy("dep", "sector", "month").agg(F.struct(*sums).alias("sums"))
    # A (dep, sector) has at most one entry per month: the map is bounded by the calendar.
    rows = monthly.groupBy("dep", "sector").agg(F.map_from_entries(F.collect_list(F.struct("month", "sums"))).alias("known"))
    grid = rows.withColumn("months", months).withColumn("month", F.explode("months")).withColumn("sums", F.try_element_at("known", "month"))
    return grid.select("dep", "sector", "month", *[F.coalesce(f"sums.{name}", F.lit(0.0)).alias(name) for name in PROGRAMMES])


def monthly_aid_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New money of the four programmes per department, sector and month, without gaps."""
    cat = Catalog(spark, tables_dir)
    return monthly_panel(cat.payments(), current_snapshots(cat.snapshots(), cluster_by=OFFICE_SERIES))


def growth_parts(payments: DataFrame, departments: DataFrame, years: tuple[int, int] = (2020, 2021)) -> DataFrame:
    """Split each department's change between two years into national growth, sector mix and a local part.

    The national part is what the department would have gained at the growth of all payments, the
    mix part what its sectors' own growth adds to that, the local part all else. A sector without
    payments in the first year counts as growing like all payments; if there were none at all, the
    parts are NULL.
    """
    before, after = years
    year = F.year("paid_on")
    sums = [F.coalesce(F.sum(F.when(year == y, F.col("amount"))), F.lit(0)).alias(name) for y, name in ((before, "old"), (after, "new"))]
    facts = payments.where(year.isin(before, after) & F.col("sector").isNotNull()).join(departments.select("dep").distinct(), "dep", "left_semi")
    cells = facts.groupBy("dep", "sector").agg(*sums)  # bounded: departments times sectors
    sectors = cells.groupBy("sector").agg(F.sum("old").alias("all_old"), F.sum("new").alias("all_new"))
    growth = sectors.agg(F.when(F.sum("all_old") != 0, F.sum("all_new").cast("double") / F.sum("all_old").cast("double"))).scalar()
    own = F.when(F.col("all_old") != 0, F.col("all_new").cast("double") / F.col("all_old").cast("double")).otherwise(F.col("growth"))
    old, new = F.col("old").cast("double"), F.col("new").cast("double")
    parts = cells.join(sectors.withColumn("growth", growth).withColumn("own", own), "sector")
    return parts.groupBy("dep").agg(
        F.sum("old").cast("double").alias(f"amount_{before}"),
        F.sum("new").cast("double").alias(f"amount_{after}"),
        (F.sum("new") - F.sum("old")).cast("double").alias("change"),
        F.sum(old * (F.col("growth") - 1)).alias("national_part"),
        F.sum(old * (F.col("own") - F.col("growth"))).alias("mix_part"),
        F.sum(F.when(F.col("growth").isNotNull(), new - old * F.col("own"))).alias("local_part"),
    )


def department_growth_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each department's change in payments from 2020 to 2021, in three parts."""
    cat = Catalog(spark, tables_dir)
    return growth_parts(cat.payments(), cat.departments())


MONTHLY_AID_PANEL_SQL = f"""WITH {PAYMENT_FACTS_SQL}, stock AS (SELECT * FROM ({SNAPSHOT_UPSERT_SQL}) WHERE amount IS NOT NULL),
added AS (
  SELECT programme, dep, sector, date_trunc('month', period)::DATE AS month,
         amount - COALESCE(LAG(amount) OVER (PARTITION BY programme, office, sector ORDER BY period), 0) AS amount
  FROM stock
  UNION ALL
  SELECT 'payments', dep, sector, date_trunc('month', paid_on)::DATE, COALESCE(amount, 0) FROM payments WHERE sector IS NOT NULL
),
grid AS (SELECT * FROM (SELECT DISTINCT dep, sector FROM added), (SELECT DISTINCT month FROM added))
SELECT g.dep, g.sector, g.month,
       {", ".join(f"CAST(COALESCE(SUM(a.amount) FILTER (WHERE a.programme = '{name}'), 0) AS DOUBLE)" for name in PROGRAMMES)}
FROM grid g LEFT JOIN added a ON g.dep IS NOT DISTINCT FROM a.dep AND g.sector = a.sector AND g.month = a.month
GROUP BY 1, 2, 3"""

DEPARTMENT_GROWTH_BREAKDOWN_SQL = f"""WITH {PAYMENT_FACTS_SQL},
f AS (SELECT dep, sector, year(paid_on) AS y, COALESCE(amount, 0) AS amount FROM payments
      WHERE year(paid_on) IN (2020, 2021) AND sector IS NOT NULL AND dep IN (SELECT dep FROM geo_departments)),
c AS (SELECT dep, sector, COALESCE(SUM(amount) FILTER (WHERE y = 2020), 0) AS o, COALESCE(SUM(amount) FILTER (WHERE y = 2021), 0) AS n
      FROM f GROUP BY 1, 2),
g AS (SELECT CAST(SUM(n) AS DOUBLE) / NULLIF(CAST(SUM(o) AS DOUBLE), 0) AS g FROM c),
s AS (SELECT sector, CASE WHEN SUM(o) <> 0 THEN CAST(SUM(n) AS DOUBLE) / CAST(SUM(o) AS DOUBLE) ELSE (SELECT g FROM g) END AS gs FROM c GROUP BY 1)
SELECT dep, CAST(SUM(o) AS DOUBLE), CAST(SUM(n) AS DOUBLE), CAST(SUM(n) - SUM(o) AS DOUBLE), CAST(SUM(o) AS DOUBLE) * ((SELECT g FROM g) - 1), SUM(o * (gs - (SELECT g FROM g))),
       CASE WHEN (SELECT g FROM g) IS NOT NULL THEN SUM(n - o * gs) END
FROM c JOIN s USING (sector) GROUP BY dep"""
