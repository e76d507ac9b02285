"""Analyses of the solidarity-fund payments beyond the dashboard's top-five series.

All of them start from the valid typed payment facts and aggregate first, so
only one shuffle sees fact-sized data (a hash aggregate with map-side partial
aggregation, which absorbs hot departments and sectors). Windows and rankings
then run on aggregated rows: (period, sector), (dep, sector) and the like, whose
count is bounded by the calendar, the geography and the classification, not by
the number of payment lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aidlens.functions.calendar import anchored_monday, iso_week, iso_year, month_start, true_week_start
from aidlens.operators.ranking import top_k_within
from aidlens.sources.catalog import Catalog
from aidlens.sources.dimensions import department_codes
from aidlens.sources.ingest import PAYMENT_FACTS_SQL, SNAPSHOT_FACTS_SQL


def _sum0(c: str | Column) -> Column:
    """Sum with NULLs skipped; an all-NULL or empty group gives 0."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(c), F.lit(0))


def _ratio(num: Column, den: Column) -> Column:
    """num / den as double, NULL when den is 0 or NULL."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def weekly_amounts(payments: DataFrame) -> DataFrame:
    """(period, sector, amount) national weekly sums of facts with a sector; weeks without facts absent."""
    return (
        payments.where(F.col("sector").isNotNull())
        .groupBy("period", "sector")
        .agg(_sum0("amount").alias("amount"))
    )


def in_geography(payments: DataFrame, departments: DataFrame) -> DataFrame:
    """Facts whose department code is one of the geography's (exact match)."""
    return payments.join(department_codes(departments), "dep", "left_semi")


# -- calendar ---------------------------------------------------------------


def week_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each payment day maps to its ISO week, the 2020-anchored period and the true week start."""
    facts = Catalog(spark, tables_dir).payments()
    days = facts.groupBy("paid_on").agg(F.count(F.lit(1)).alias("n_rows"))
    d = F.col("paid_on")
    return days.select(
        "paid_on",
        iso_year(d).cast("int").alias("iso_year"),
        iso_week(d).alias("week"),
        anchored_monday(iso_week(d)).alias("period"),
        true_week_start(d).alias("true_week_start"),
        "n_rows",
    )


def payments_weekly_all_sectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly amounts, payment counts and lines for every sector, nothing folded away."""
    cat = Catalog(spark, tables_dir)
    weekly = (
        cat.payments()
        .where(F.col("sector").isNotNull())
        .groupBy("period", "sector")
        .agg(
            _sum0("amount").alias("amount"),
            _sum0("n_payments").alias("n_payments"),
            F.count(F.lit(1)).alias("n_lines"),
        )
    )
    labels = cat.sectors().groupBy("sector").agg(F.min("sector_label").alias("sector_label"))
    return weekly.join(labels, "sector", "left").select(
        "period",
        "sector",
        "sector_label",
        F.col("amount").cast("double").alias("amount"),
        F.col("n_payments").cast("double").alias("n_payments"),
        "n_lines",
    )


def payments_by_activity_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly national payments per activity code within each sector: the drill-down below a sector series.

    Facts without a sector or an activity code are left out; the activity label
    comes from the classification (NULL when the code is unknown there).
    """
    cat = Catalog(spark, tables_dir)
    facts = cat.payments().where(F.col("sector").isNotNull() & F.col("code_naf").isNotNull())
    weekly = facts.groupBy("period", "sector", "code_naf").agg(
        _sum0("amount").alias("amount"), F.count(F.lit(1)).alias("n_lines")
    )
    labels = cat.raw("naf_sectors").select("code_naf", F.col("libelle_naf").alias("activity_label"))
    return weekly.join(labels, "code_naf", "left").select(
        "period", "sector", "code_naf", "activity_label", F.col("amount").cast("double").alias("amount"), "n_lines"
    )


def department_sector_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total payments per (department, sector) over the whole period; NULL codes are groups of their own."""
    return (
        Catalog(spark, tables_dir)
        .payments()
        .groupBy("dep", "sector")
        .agg(
            _sum0("amount").cast("double").alias("amount"),
            _sum0("n_payments").cast("double").alias("n_payments"),
            F.count(F.lit(1)).alias("n_lines"),
        )
    )


def cumulative_weekly_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total of each sector's national payments, week after week."""
    weekly = weekly_amounts(Catalog(spark, tables_dir).payments())
    w = Window.partitionBy("sector").orderBy("period").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return weekly.select(
        "period",
        "sector",
        F.col("amount").cast("double").alias("amount"),
        F.sum("amount").over(w).cast("double").alias("cumulative"),
    )


def week_over_week_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sector's weekly national amount against the same sector seven days earlier (0 if none)."""
    weekly = weekly_amounts(Catalog(spark, tables_dir).payments())
    w = Window.partitionBy("sector").orderBy("period")
    prev_period, prev_amount = F.lag("period").over(w), F.lag("amount").over(w)
    previous = F.when(prev_period == F.date_sub(F.col("period"), 7), prev_amount).otherwise(F.lit(0))
    out = weekly.withColumn("previous", previous).withColumn("change", F.col("amount") - F.col("previous"))
    return out.select(
        "period",
        "sector",
        F.col("amount").cast("double").alias("amount"),
        F.col("previous").cast("double").alias("previous"),
        F.col("change").cast("double").alias("change"),
        _ratio(F.col("change"), F.col("previous")).alias("change_ratio"),
    )


def sector_share_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sector's share of the country's weekly payments."""
    weekly = weekly_amounts(Catalog(spark, tables_dir).payments())
    total = F.sum("amount").over(Window.partitionBy("period"))
    return weekly.withColumn("week_total", total).select(
        "period",
        "sector",
        F.col("amount").cast("double").alias("amount"),
        F.col("week_total").cast("double").alias("week_total"),
        _ratio(F.col("amount"), F.col("week_total")).alias("share"),
    )


def average_payment_by_sector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average amount per individual payment, per sector and month."""
    facts = Catalog(spark, tables_dir).payments().where(
        F.col("sector").isNotNull() & F.col("amount").isNotNull() & F.col("n_payments").isNotNull()
    )
    monthly = facts.groupBy(month_start(F.col("paid_on")).alias("month"), "sector").agg(
        F.sum("amount").alias("amount"), F.sum("n_payments").alias("n_payments")
    )
    return monthly.select(
        "month",
        "sector",
        F.col("amount").cast("double").alias("amount"),
        F.col("n_payments").cast("double").alias("n_payments"),
        _ratio(F.col("amount"), F.col("n_payments")).alias("average"),
    )


def monthly_territory_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly totals for the nation, each region code and each department code found in the facts.

    Facts are first summed per (month, reg, dep), then each of those small cells
    is routed to its three levels and summed again.
    """
    facts = Catalog(spark, tables_dir).payments()
    fine = facts.groupBy(month_start(F.col("paid_on")).alias("month"), "reg", "dep").agg(
        F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("n_lines")
    )
    routed = fine.select(
        "month",
        "amount",
        "n_lines",
        F.inline(
            F.array(
                F.struct(F.lit("national").alias("level"), F.lit(None).cast("string").alias("code")),
                F.struct(F.lit("regional").alias("level"), F.col("reg").alias("code")),
                F.struct(F.lit("departemental").alias("level"), F.col("dep").alias("code")),
            )
        ),
    ).where((F.col("level") == "national") | F.col("code").isNotNull())
    return routed.groupBy("level", "code", "month").agg(
        _sum0("amount").cast("double").alias("amount"), F.sum("n_lines").alias("n_lines")
    )


def late_arrivals_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late payment lines arrive after their payment day, per true week of payment."""
    facts = Catalog(spark, tables_dir).payments()
    lag = F.datediff(F.to_date("recu_le"), F.col("paid_on"))
    late = lag > 14
    return (
        facts.withColumn("week_start", true_week_start(F.col("paid_on")))
        .groupBy("week_start")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(late, F.lit(1))).alias("n_late"),
            _sum0(F.when(late, F.col("amount"))).cast("double").alias("late_amount"),
            F.max(lag).cast("int").alias("max_lag_days"),
        )
    )


def reversals_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative payment lines (reversals) per week and sector, against the gross payments."""
    facts = Catalog(spark, tables_dir).payments().where(F.col("sector").isNotNull() & F.col("amount").isNotNull())
    neg = F.col("amount") < 0
    agg = facts.groupBy("period", "sector").agg(
        F.count(F.when(neg, F.lit(1))).alias("n_reversals"),
        _sum0(F.when(neg, F.col("amount"))).alias("reversed"),
        _sum0(F.when(F.col("amount") > 0, F.col("amount"))).alias("gross"),
    )
    return agg.where(F.col("n_reversals") > 0).select(
        "period",
        "sector",
        "n_reversals",
        F.col("reversed").cast("double").alias("reversed"),
        F.col("gross").cast("double").alias("gross"),
        (F.col("gross") + F.col("reversed")).cast("double").alias("net"),
    )


def first_payment_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last payment day of each (department, sector), and the number of paying days."""
    facts = Catalog(spark, tables_dir).payments().where(F.col("dep").isNotNull() & F.col("sector").isNotNull())
    agg = facts.groupBy("dep", "sector").agg(
        F.min("paid_on").alias("first_paid"),
        F.max("paid_on").alias("last_paid"),
        F.count_distinct("paid_on").alias("n_days"),
    )
    return agg.select(
        "dep", "sector", "first_paid", "last_paid", anchored_monday(iso_week(F.col("first_paid"))).alias("first_period"),
        "n_days",
    )


def sector_year_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sector's money in 2020 against 2021, per region code as written."""
    facts = Catalog(spark, tables_dir).payments().where(F.col("sector").isNotNull())
    year = F.year("paid_on")
    agg = facts.groupBy("reg", "sector").agg(
        _sum0(F.when(year == 2020, F.col("amount"))).alias("a20"),
        _sum0(F.when(year == 2021, F.col("amount"))).alias("a21"),
    )
    return agg.select(
        "reg",
        "sector",
        F.col("a20").cast("double").alias("amount_2020"),
        F.col("a21").cast("double").alias("amount_2021"),
        _ratio(F.col("a21") - F.col("a20"), F.col("a20")).alias("change_ratio"),
    )


# -- rankings ---------------------------------------------------------------


def top_sectors_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest payment sectors of every department, with rank and share of the department."""
    cat = Catalog(spark, tables_dir)
    facts = in_geography(cat.payments().where(F.col("sector").isNotNull()), cat.departments())
    totals = facts.groupBy("dep", "sector").agg(_sum0("amount").alias("total"))
    totals = totals.withColumn("_dep_total", F.sum("total").over(Window.partitionBy("dep")))
    top = top_k_within(totals, ["dep"], [F.col("total").desc(), F.col("sector").asc()], 5)
    return top.select(
        "dep",
        F.col("rank").cast("int").alias("rank"),
        "sector",
        F.col("total").cast("double").alias("total"),
        _ratio(F.col("total"), F.col("_dep_total")).alias("share"),
    )


def top_departments_per_sector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every sector, the five departments that received the most money."""
    cat = Catalog(spark, tables_dir)
    facts = cat.payments().where(F.col("sector").isNotNull() & F.col("dep").isNotNull())
    totals = facts.groupBy("sector", "dep").agg(_sum0("amount").alias("total"))
    top = top_k_within(totals, ["sector"], [F.col("total").desc(), F.col("dep").asc()], 5)
    labels = cat.departments().groupBy("dep").agg(F.min("libelle").alias("dep_label"))
    return top.join(labels, "dep", "left").select(
        "sector", F.col("rank").cast("int").alias("rank"), "dep", "dep_label", F.col("total").cast("double").alias("total")
    )


def department_rank_in_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departments of each region ranked by money received, with their share of the region."""
    cat = Catalog(spark, tables_dir)
    members = cat.geography().select("dep", "reg").distinct()
    per_dep = cat.payments().groupBy("dep").agg(_sum0("amount").alias("total"))
    joined = members.join(per_dep, "dep", "left").withColumn("total", F.coalesce("total", F.lit(0)))
    w = Window.partitionBy("reg").orderBy(F.col("total").desc(), F.col("dep").asc())
    out = joined.withColumn("rank", F.row_number().over(w)).withColumn(
        "_reg_total", F.sum("total").over(Window.partitionBy("reg"))
    )
    return out.select(
        "reg",
        "dep",
        F.col("total").cast("double").alias("total"),
        F.col("rank").cast("int").alias("rank"),
        _ratio(F.col("total"), F.col("_reg_total")).alias("share_of_region"),
    )


def top_activity_codes_per_sector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten activity codes with the most money within each sector."""
    cat = Catalog(spark, tables_dir)
    facts = cat.payments().where(F.col("sector").isNotNull() & F.col("code_naf").isNotNull())
    totals = facts.groupBy("sector", "code_naf").agg(_sum0("amount").alias("total"), F.count(F.lit(1)).alias("n_lines"))
    top = top_k_within(totals, ["sector"], [F.col("total").desc(), F.col("code_naf").asc()], 10)
    labels = cat.raw("naf_sectors").select("code_naf", F.col("libelle_naf").alias("activity_label"))
    return top.join(labels, "code_naf", "left").select(
        "sector",
        F.col("rank").cast("int").alias("rank"),
        "code_naf",
        "activity_label",
        F.col("total").cast("double").alias("total"),
        "n_lines",
    )


def _department_sector_sums(cat: Catalog) -> DataFrame:
    facts = in_geography(cat.payments().where(F.col("sector").isNotNull()), cat.departments())
    return facts.groupBy("dep", "sector").agg(_sum0("amount").alias("s"))


def sector_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How concentrated each department's money is across sectors (Herfindahl index, top share)."""
    sums = _department_sector_sums(Catalog(spark, tables_dir))
    total = F.sum("s").over(Window.partitionBy("dep"))
    shares = sums.withColumn("total", total).withColumn("share", _ratio(F.col("s"), F.col("total")))
    per_dep = shares.groupBy("dep").agg(
        F.max("total").alias("total"),
        F.count(F.when(F.col("s") != 0, F.lit(1))).alias("n_sectors"),
        F.sum(F.col("share") * F.col("share")).alias("hhi"),
        F.max("s").alias("top"),
    )
    return per_dep.select(
        "dep",
        F.col("total").cast("double").alias("total"),
        "n_sectors",
        F.when(F.col("total") != 0, F.col("hhi")).alias("hhi"),
        _ratio(F.col("top"), F.col("total")).alias("top_share"),
    )


def sectors_for_80_percent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of a department's largest sectors it takes to reach 80 percent of its money."""
    sums = _department_sector_sums(Catalog(spark, tables_dir))
    order = Window.partitionBy("dep").orderBy(F.col("s").desc(), F.col("sector").asc())
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = sums.select(
        "dep",
        F.row_number().over(order).alias("k"),
        F.sum("s").over(running).alias("cum"),
        F.sum("s").over(Window.partitionBy("dep")).alias("total"),
    )
    reached = (F.col("total") > 0) & (F.col("cum") >= F.col("total") * F.lit(0.8).cast("decimal(2,1)"))
    return ranked.groupBy("dep").agg(
        F.min(F.when(reached, F.col("k"))).cast("int").alias("n_needed"),
        F.count(F.lit(1)).alias("n_sectors"),
    )


def peak_week_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The week each department received the most money (earliest on ties)."""
    cat = Catalog(spark, tables_dir)
    weekly = in_geography(cat.payments(), cat.departments()).groupBy("dep", "period").agg(
        _sum0("amount").alias("amount")
    )
    w = Window.partitionBy("dep")
    top = top_k_within(
        weekly.withColumn("n_weeks", F.count(F.lit(1)).over(w)),
        ["dep"],
        [F.col("amount").desc(), F.col("period").asc()],
        1,
    )
    return top.select(
        "dep", F.col("period").alias("peak_period"), F.col("amount").cast("double").alias("peak_amount"), "n_weeks"
    )


def all_programme_facts(cat: Catalog) -> DataFrame:
    """(programme, period, reg, dep, sector, amount) of payments and the three snapshot programmes."""
    pay = cat.payments().select(F.lit("payments").alias("programme"), "period", "reg", "dep", "sector", "amount")
    snap = cat.snapshots().select("programme", "period", "reg", "dep", "sector", "amount")
    return pay.unionByName(snap)


def sector_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sectors ranked per programme nationally by the total that decides the dashboard's top five."""
    facts = all_programme_facts(Catalog(spark, tables_dir)).where(
        F.col("period").isNotNull() & F.col("sector").isNotNull()
    )
    totals = facts.groupBy("programme", "sector").agg(_sum0("amount").alias("total"))
    w = Window.partitionBy("programme").orderBy(F.col("total").desc(), F.col("sector").asc())
    return totals.select(
        "programme", "sector", F.col("total").cast("double").alias("total"), F.row_number().over(w).cast("int").alias("rank")
    )


def national_totals_by_programme(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline national total per period of each programme, with the increment for cumulative ones."""
    facts = all_programme_facts(Catalog(spark, tables_dir)).where(F.col("period").isNotNull())
    totals = facts.groupBy("programme", "period").agg(_sum0("amount").alias("amount"))
    w = Window.partitionBy("programme").orderBy("period")
    delta = F.coalesce(F.col("amount") - F.lag("amount").over(w), F.col("amount"))
    return totals.select(
        "programme",
        "period",
        F.col("amount").cast("double").alias("amount"),
        F.when(F.col("programme") != "payments", delta).cast("double").alias("delta"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables registered under their names.

_P = f"WITH {PAYMENT_FACTS_SQL}"
_WEEKLY = "weekly AS (SELECT period, sector, COALESCE(SUM(amount), 0) AS amount FROM payments WHERE sector IS NOT NULL GROUP BY 1, 2)"
_IN_GEO = "dep IN (SELECT dep FROM geo_departments)"

WEEK_BUCKET_SQL = f"""{_P}
SELECT paid_on, CAST(isoyear(paid_on) AS INTEGER) AS iso_year, CAST(weekofyear(paid_on) AS INTEGER) AS week,
       DATE '2019-12-30' + CAST(7 * (weekofyear(paid_on) - 1) AS INTEGER) AS period,
       CAST(date_trunc('week', paid_on) AS DATE) AS true_week_start, COUNT(*) AS n_rows
FROM payments GROUP BY paid_on"""

PAYMENTS_WEEKLY_ALL_SECTORS_SQL = f"""{_P},
labels AS (SELECT code_section AS sector, MIN(libelle_section) AS sector_label FROM naf_sectors GROUP BY 1)
SELECT w.period, w.sector, l.sector_label, CAST(w.amount AS DOUBLE) AS amount, CAST(w.n_payments AS DOUBLE) AS n_payments, w.n_lines
FROM (SELECT period, sector, COALESCE(SUM(amount), 0) AS amount, COALESCE(SUM(n_payments), 0) AS n_payments, COUNT(*) AS n_lines
      FROM payments WHERE sector IS NOT NULL GROUP BY 1, 2) w LEFT JOIN labels l ON w.sector = l.sector"""

PAYMENTS_BY_ACTIVITY_WEEK_SQL = f"""{_P}
SELECT w.period, w.sector, w.code_naf, n.libelle_naf AS activity_label, CAST(w.amount AS DOUBLE) AS amount, w.n_lines
FROM (SELECT period, sector, code_naf, COALESCE(SUM(amount), 0) AS amount, COUNT(*) AS n_lines FROM payments
      WHERE sector IS NOT NULL AND code_naf IS NOT NULL GROUP BY 1, 2, 3) w
LEFT JOIN naf_sectors n ON w.code_naf = n.code_naf"""

DEPARTMENT_SECTOR_MATRIX_SQL = f"""{_P}
SELECT dep, sector, CAST(COALESCE(SUM(amount), 0) AS DOUBLE) AS amount,
       CAST(COALESCE(SUM(n_payments), 0) AS DOUBLE) AS n_payments, COUNT(*) AS n_lines
FROM payments GROUP BY dep, sector"""

CUMULATIVE_WEEKLY_PAYMENTS_SQL = f"""{_P}, {_WEEKLY}
SELECT period, sector, CAST(amount AS DOUBLE) AS amount,
       CAST(SUM(amount) OVER (PARTITION BY sector ORDER BY period) AS DOUBLE) AS cumulative
FROM weekly"""

WEEK_OVER_WEEK_CHANGE_SQL = f"""{_P}, {_WEEKLY},
j AS (SELECT a.period, a.sector, a.amount, COALESCE(b.amount, 0) AS previous
      FROM weekly a LEFT JOIN weekly b ON a.sector = b.sector AND b.period = a.period - 7)
SELECT period, sector, CAST(amount AS DOUBLE) AS amount, CAST(previous AS DOUBLE) AS previous,
       CAST(amount - previous AS DOUBLE) AS change,
       CASE WHEN previous <> 0 THEN CAST(amount - previous AS DOUBLE) / CAST(previous AS DOUBLE) END AS change_ratio
FROM j"""

SECTOR_SHARE_BY_WEEK_SQL = f"""{_P}, {_WEEKLY},
t AS (SELECT *, SUM(amount) OVER (PARTITION BY period) AS week_total FROM weekly)
SELECT period, sector, CAST(amount AS DOUBLE) AS amount, CAST(week_total AS DOUBLE) AS week_total,
       CASE WHEN week_total <> 0 THEN CAST(amount AS DOUBLE) / CAST(week_total AS DOUBLE) END AS share
FROM t"""

AVERAGE_PAYMENT_BY_SECTOR_SQL = f"""{_P}
SELECT CAST(date_trunc('month', paid_on) AS DATE) AS month, sector, CAST(SUM(amount) AS DOUBLE) AS amount,
       CAST(SUM(n_payments) AS DOUBLE) AS n_payments,
       CASE WHEN SUM(n_payments) <> 0 THEN CAST(SUM(amount) AS DOUBLE) / SUM(n_payments) END AS average
FROM payments WHERE sector IS NOT NULL AND amount IS NOT NULL AND n_payments IS NOT NULL GROUP BY 1, 2"""

MONTHLY_TERRITORY_ROLLUP_SQL = f"""{_P},
m AS (SELECT CAST(date_trunc('month', paid_on) AS DATE) AS month, reg, dep, amount FROM payments),
r AS (SELECT 'national' AS level, CAST(NULL AS VARCHAR) AS code, month, amount FROM m
      UNION ALL SELECT 'regional', reg, month, amount FROM m WHERE reg IS NOT NULL
      UNION ALL SELECT 'departemental', dep, month, amount FROM m WHERE dep IS NOT NULL)
SELECT level, code, month, CAST(COALESCE(SUM(amount), 0) AS DOUBLE) AS amount, COUNT(*) AS n_lines
FROM r GROUP BY 1, 2, 3"""

LATE_ARRIVALS_BY_WEEK_SQL = f"""{_P},
l AS (SELECT CAST(date_trunc('week', paid_on) AS DATE) AS week_start, amount,
             date_diff('day', paid_on, CAST(recu_le AS DATE)) AS lag_days FROM payments)
SELECT week_start, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE lag_days > 14) AS n_late,
       CAST(COALESCE(SUM(amount) FILTER (WHERE lag_days > 14), 0) AS DOUBLE) AS late_amount,
       CAST(MAX(lag_days) AS INTEGER) AS max_lag_days
FROM l GROUP BY 1"""

REVERSALS_BY_WEEK_SQL = f"""{_P}
SELECT period, sector, COUNT(*) FILTER (WHERE amount < 0) AS n_reversals,
       CAST(COALESCE(SUM(amount) FILTER (WHERE amount < 0), 0) AS DOUBLE) AS reversed,
       CAST(COALESCE(SUM(amount) FILTER (WHERE amount > 0), 0) AS DOUBLE) AS gross,
       CAST(COALESCE(SUM(amount) FILTER (WHERE amount > 0), 0) + COALESCE(SUM(amount) FILTER (WHERE amount < 0), 0) AS DOUBLE) AS net
FROM payments WHERE sector IS NOT NULL AND amount IS NOT NULL GROUP BY 1, 2
HAVING COUNT(*) FILTER (WHERE amount < 0) > 0"""

FIRST_PAYMENT_WEEK_SQL = f"""{_P}
SELECT dep, sector, MIN(paid_on) AS first_paid, MAX(paid_on) AS last_paid,
       DATE '2019-12-30' + CAST(7 * (weekofyear(MIN(paid_on)) - 1) AS INTEGER) AS first_period,
       COUNT(DISTINCT paid_on) AS n_days
FROM payments WHERE dep IS NOT NULL AND sector IS NOT NULL GROUP BY 1, 2"""

SECTOR_YEAR_COMPARISON_SQL = f"""{_P},
a AS (SELECT reg, sector, COALESCE(SUM(amount) FILTER (WHERE year(paid_on) = 2020), 0) AS a20,
             COALESCE(SUM(amount) FILTER (WHERE year(paid_on) = 2021), 0) AS a21
      FROM payments WHERE sector IS NOT NULL GROUP BY 1, 2)
SELECT reg, sector, CAST(a20 AS DOUBLE) AS amount_2020, CAST(a21 AS DOUBLE) AS amount_2021,
       CASE WHEN a20 <> 0 THEN CAST(a21 - a20 AS DOUBLE) / CAST(a20 AS DOUBLE) END AS change_ratio
FROM a"""

TOP_SECTORS_BY_DEPARTMENT_SQL = f"""{_P},
t AS (SELECT dep, sector, COALESCE(SUM(amount), 0) AS total FROM payments
      WHERE sector IS NOT NULL AND {_IN_GEO} GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY dep ORDER BY total DESC, sector) AS rank,
             SUM(total) OVER (PARTITION BY dep) AS dep_total FROM t)
SELECT dep, CAST(rank AS INTEGER) AS rank, sector, CAST(total AS DOUBLE) AS total,
       CASE WHEN dep_total <> 0 THEN CAST(total AS DOUBLE) / CAST(dep_total AS DOUBLE) END AS share
FROM r WHERE rank <= 5"""

TOP_DEPARTMENTS_PER_SECTOR_SQL = f"""{_P},
t AS (SELECT sector, dep, COALESCE(SUM(amount), 0) AS total FROM payments
      WHERE sector IS NOT NULL AND dep IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY sector ORDER BY total DESC, dep) AS rank FROM t),
l AS (SELECT dep, MIN(libelle) AS dep_label FROM geo_departments GROUP BY 1)
SELECT r.sector, CAST(r.rank AS INTEGER) AS rank, r.dep, l.dep_label, CAST(r.total AS DOUBLE) AS total
FROM r LEFT JOIN l ON r.dep = l.dep WHERE r.rank <= 5"""

DEPARTMENT_RANK_IN_REGION_SQL = f"""{_P},
m AS (SELECT DISTINCT dep, reg FROM geo_departments),
t AS (SELECT dep, SUM(amount) AS total FROM payments GROUP BY 1),
j AS (SELECT m.reg, m.dep, COALESCE(t.total, 0) AS total FROM m LEFT JOIN t ON m.dep = t.dep)
SELECT reg, dep, CAST(total AS DOUBLE) AS total,
       CAST(row_number() OVER (PARTITION BY reg ORDER BY total DESC, dep) AS INTEGER) AS rank,
       CASE WHEN SUM(total) OVER (PARTITION BY reg) <> 0
            THEN CAST(total AS DOUBLE) / CAST(SUM(total) OVER (PARTITION BY reg) AS DOUBLE) END AS share_of_region
FROM j"""

TOP_ACTIVITY_CODES_PER_SECTOR_SQL = f"""{_P},
t AS (SELECT sector, code_naf, COALESCE(SUM(amount), 0) AS total, COUNT(*) AS n_lines FROM payments
      WHERE sector IS NOT NULL AND code_naf IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY sector ORDER BY total DESC, code_naf) AS rank FROM t)
SELECT r.sector, CAST(r.rank AS INTEGER) AS rank, r.code_naf, n.libelle_naf AS activity_label,
       CAST(r.total AS DOUBLE) AS total, r.n_lines
FROM r LEFT JOIN naf_sectors n ON r.code_naf = n.code_naf WHERE r.rank <= 10"""

_DEP_SECTOR_SUMS = f"""s AS (SELECT dep, sector, COALESCE(SUM(amount), 0) AS s FROM payments
      WHERE sector IS NOT NULL AND {_IN_GEO} GROUP BY 1, 2)"""

SECTOR_CONCENTRATION_SQL = f"""{_P}, {_DEP_SECTOR_SUMS},
t AS (SELECT dep, SUM(s) AS total, COUNT(*) FILTER (WHERE s <> 0) AS n_sectors, MAX(s) AS top FROM s GROUP BY 1),
h AS (SELECT s.dep, SUM(POWER(CAST(s.s AS DOUBLE) / CAST(t.total AS DOUBLE), 2)) AS hhi
      FROM s JOIN t ON s.dep = t.dep WHERE t.total <> 0 GROUP BY 1)
SELECT t.dep, CAST(t.total AS DOUBLE) AS total, t.n_sectors, h.hhi,
       CASE WHEN t.total <> 0 THEN CAST(t.top AS DOUBLE) / CAST(t.total AS DOUBLE) END AS top_share
FROM t LEFT JOIN h ON t.dep = h.dep"""

SECTORS_FOR_80_PERCENT_SQL = f"""{_P}, {_DEP_SECTOR_SUMS},
r AS (SELECT dep, row_number() OVER (PARTITION BY dep ORDER BY s DESC, sector) AS k,
             SUM(s) OVER (PARTITION BY dep ORDER BY s DESC, sector ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             SUM(s) OVER (PARTITION BY dep) AS total FROM s)
SELECT dep, CAST(MIN(k) FILTER (WHERE total > 0 AND cum >= 0.8 * total) AS INTEGER) AS n_needed, COUNT(*) AS n_sectors
FROM r GROUP BY 1"""

PEAK_WEEK_BY_DEPARTMENT_SQL = f"""{_P},
w AS (SELECT dep, period, COALESCE(SUM(amount), 0) AS amount FROM payments WHERE {_IN_GEO} GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY dep ORDER BY amount DESC, period) AS rk,
             COUNT(*) OVER (PARTITION BY dep) AS n_weeks FROM w)
SELECT dep, period AS peak_period, CAST(amount AS DOUBLE) AS peak_amount, n_weeks FROM r WHERE rk = 1"""

_ALL_FACTS = f"""WITH {PAYMENT_FACTS_SQL}, {SNAPSHOT_FACTS_SQL},
facts AS (SELECT 'payments' AS programme, period, sector, amount FROM payments
          UNION ALL SELECT programme, period, sector, amount FROM snapshots)"""

SECTOR_RANKING_SQL = f"""{_ALL_FACTS},
t AS (SELECT programme, sector, COALESCE(SUM(amount), 0) AS total FROM facts
      WHERE period IS NOT NULL AND sector IS NOT NULL GROUP BY 1, 2)
SELECT programme, sector, CAST(total AS DOUBLE) AS total,
       CAST(row_number() OVER (PARTITION BY programme ORDER BY total DESC, sector) AS INTEGER) AS rank
FROM t"""

NATIONAL_TOTALS_BY_PROGRAMME_SQL = f"""{_ALL_FACTS},
t AS (SELECT programme, period, COALESCE(SUM(amount), 0) AS amount FROM facts WHERE period IS NOT NULL GROUP BY 1, 2)
SELECT programme, period, CAST(amount AS DOUBLE) AS amount,
       CASE WHEN programme <> 'payments'
            THEN CAST(COALESCE(amount - LAG(amount) OVER (PARTITION BY programme ORDER BY period), amount) AS DOUBLE) END AS delta
FROM t"""
