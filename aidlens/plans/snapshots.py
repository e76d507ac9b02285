"""Cumulative snapshot feeds: corrections, the current-snapshot table and per-office views.

Each office publishes, per snapshot date and sector, its running total since the
start. The same (office, date, sector) key can be published again later (a
correction) or delivered twice (a copy). ``current_snapshots`` keeps one row per
key: the latest publication, then a non-NULL amount, then the largest amount.
``merge_days`` keeps that table up to date in a stored, versioned table from the
publication days loaded since; ``merge_batch`` does so for a stream.

Per-office views (increments, gap filling, decreases, latest stock) partition by
(programme, office, sector): many small groups, no hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aidlens.plans.incremental import DayTable, incremental_snapshots
from aidlens.plans.load import stored_snapshot_facts
from aidlens.session import job_folder
from aidlens.sources.catalog import Catalog
from aidlens.sources.dimensions import department_codes
from aidlens.sources.ingest import PAYMENT_FACTS_SQL, SNAPSHOT_FACTS_SQL
from aidlens.sources.store import PartitionedTable

KEY = ("programme", "office", "period", "sector")
VALUES = ("reg", "dep", "amount", "n_files", "published")
CURRENT_COLUMNS = (*KEY, *VALUES, "n_versions")


def _preference() -> Column:
    """Order of preference among versions of a key: latest published, non-NULL amount, largest amount."""
    return F.struct(
        F.col("published"), F.col("amount").isNotNull(), F.col("amount"), F.col("n_files"), F.col("reg"), F.col("dep")
    )


def _reduce(rows: DataFrame, versions: Column) -> DataFrame:
    best = F.max_by(F.struct(*VALUES), _preference())
    # Grouping in (programme, office, sector, period) order: the sort-based aggregate then
    # emits rows in the order the per-office windows need, so they sort nothing again.
    grouping = ("programme", "office", "sector", "period")
    return rows.groupBy(*grouping).agg(best.alias("_best"), versions.alias("n_versions")).select(
        *KEY, *[F.col(f"_best.{c}").alias(c) for c in VALUES], "n_versions"
    )


def current_snapshots(facts: DataFrame, cluster_by: tuple[str, ...] = ()) -> DataFrame:
    """One current row per (programme, office, period, sector) of typed snapshot facts.

    Rows with a NULL period or sector have no key and are left out. ``n_versions``
    counts the input rows of the key.

    ``cluster_by`` (a subset of the key) hash-partitions the facts by those
    columns first; the aggregate then needs no shuffle of its own, and later
    steps partitioned the same way (per-office windows) reuse the partitioning.
    """
    keyed = facts.where(F.col("period").isNotNull() & F.col("sector").isNotNull())
    if cluster_by:
        keyed = keyed.repartition(*cluster_by)
    return _reduce(keyed, F.count(F.lit(1)))


# Per-office views partition by these columns; an (office, sector) has at most one row per snapshot date.
OFFICE_SERIES = ("programme", "office", "sector")


def empty_current(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [],
        "programme string, office bigint, period date, sector string, reg string, dep string, "
        "amount decimal(18,2), n_files double, published timestamp_ntz, n_versions bigint",
    )


def current_table(spark: SparkSession, path: str) -> PartitionedTable:
    """The stored current-snapshot table, partitioned by programme and period month."""
    return PartitionedTable(spark, path, ("programme", "_month"))


def with_key(facts: DataFrame) -> DataFrame:
    """Rows that have a key, with the month of their snapshot date."""
    keyed = facts.where(F.col("period").isNotNull() & F.col("sector").isNotNull())
    return keyed.withColumn("_month", F.trunc("period", "month"))


def months_touched(facts: DataFrame) -> list[tuple]:
    """The (programme, month) partitions that ``facts`` belong to: bounded by the time span."""
    return [tuple(row) for row in with_key(facts).select("programme", "_month").distinct().collect()]


def merge_batch(table: PartitionedTable, batch_facts: DataFrame, epoch: int, note: str | None = None) -> bool:
    """Merge one micro-batch of a stream into the stored table; an epoch merged before changes nothing.

    Only the partitions the batch touches are read, merged and written again. They are
    committed together with the epoch, so a stop before the commit leaves the previous state
    untouched. ``note`` (for example where the rejected rows were written) is kept in the commit.
    Returns True when the batch was merged now.
    """
    if epoch <= table.meta().get("epoch", -1):
        return False
    touched = months_touched(batch_facts)
    incoming = current_snapshots(batch_facts)
    if table.current() is not None:
        incoming = _reduce(table.read_partitions(touched).drop("_month").unionByName(incoming), F.sum("n_versions"))
    table.replace_partitions(with_key(incoming), touched, meta={"epoch": epoch, "note": note})
    return True


def merge_days(table: PartitionedTable, loaded: DayTable, schema: StructType) -> list[tuple]:
    """Merge the publication days loaded since the last merge; return the partitions rewritten.

    Each (programme, month) that such a day touches is built again from all its loaded rows.
    So the result doesn't depend on how the days were split or ordered, and a day that was
    loaded again because it had grown counts once. The newest load merged is committed with the
    partitions: a stopped merge starts again from there, and without new loads nothing is written.
    """
    log = loaded.log()
    merged = table.meta().get("merged_until", "")
    days = {day for day, _, version in log if version > merged}
    if not days:
        return []
    # Earlier loads of these days too: a row that has left its day must leave the table.
    touched = months_touched(stored_snapshot_facts(loaded.read(schema, [(day, at) for day, _, at in log if day in days])))
    facts = with_key(stored_snapshot_facts(loaded.read(schema)))
    wanted = F.lit(False)
    for programme in sorted({programme for programme, _ in touched}):
        months = sorted(month for name, month in touched if name == programme)
        # The plain range of dates lets the scan skip row groups.
        dates = (F.col("period") >= F.lit(months[0])) & (F.col("period") <= F.last_day(F.lit(months[-1])))
        wanted = wanted | ((F.col("programme") == programme) & dates & F.col("_month").isin(months))
    rows = with_key(current_snapshots(facts.where(wanted)))
    table.replace_partitions(rows, touched, meta={"merged_until": log[-1][2]})
    return touched


def snapshot_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep one current row per office, snapshot date and sector in a stored table.

    New or changed publication days are loaded first, then merged.
    """
    loaded = DayTable(spark, job_folder(spark, tables_dir, "snapshots_incremental"))
    stored = incremental_snapshots(spark, tables_dir, loaded.folder)
    table = current_table(spark, job_folder(spark, tables_dir, "current_snapshots"))
    merge_days(table, loaded, stored.schema)
    return table.read().select(*CURRENT_COLUMNS)


def office_reporting_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many snapshot dates of its programme each office missed between its first and last report."""
    facts = Catalog(spark, tables_dir).snapshots().where(F.col("period").isNotNull())
    reports = facts.select("programme", "office", "period").distinct()
    offices = reports.groupBy("programme", "office").agg(
        F.min("period").alias("first_period"), F.max("period").alias("last_period"), F.count("*").alias("n_reported")
    )
    # One row per programme, holding its dates: Spark sees its size and broadcasts it.
    dates = facts.groupBy("programme").agg(F.collect_set("period").alias("dates"))
    due = F.size(F.filter("dates", lambda date: date.between(F.col("first_period"), F.col("last_period"))))
    return offices.join(dates, "programme").select(
        "programme", "office", "first_period", "last_period", "n_reported", (due - F.col("n_reported")).alias("n_missed")
    )


def snapshot_publication_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many days after each snapshot date its rows were published, per programme and date."""
    facts = Catalog(spark, tables_dir).snapshots().where(F.col("period").isNotNull())
    delay = F.datediff(F.to_date("published"), F.col("period"))
    return facts.groupBy("programme", "period").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(delay).cast("int").alias("min_delay_days"),
        F.avg(delay).alias("avg_delay_days"),
        F.max(delay).cast("int").alias("max_delay_days"),
        F.count(F.when(delay > 3, F.lit(1))).alias("n_late"),
    )


def snapshot_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot keys published more than once, and what the latest publication says.

    Facts are clustered by (programme, office) once; the distinct count and the
    latest-version aggregate both run within that partitioning without further
    shuffles (an office publishes a bounded number of rows).
    """
    facts = Catalog(spark, tables_dir).snapshots().where(F.col("period").isNotNull() & F.col("sector").isNotNull())
    agg = facts.repartition("programme", "office").groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.count_distinct("amount").alias("n_amounts"),
        F.min("published").alias("first_published"),
        F.max("published").alias("last_published"),
        F.max_by("amount", F.struct(F.col("published"), F.col("amount").isNotNull(), F.col("amount"))).alias(
            "latest_amount"
        ),
    )
    return agg.where(F.col("n_versions") >= 2)


def _current_with_amount(cat: Catalog) -> DataFrame:
    return current_snapshots(cat.snapshots(), cluster_by=OFFICE_SERIES).where(F.col("amount").isNotNull())


def office_increments(current: DataFrame) -> DataFrame:
    """Per office row: ``increment`` against the office's previous row of the same sector."""
    w = Window.partitionBy("programme", "office", "sector").orderBy("period")
    return current.withColumn("increment", F.coalesce(F.col("amount") - F.lag("amount").over(w), F.col("amount")))


def office_level_increments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """National increments per snapshot and sector, computed per office first."""
    inc = office_increments(_current_with_amount(Catalog(spark, tables_dir)))
    return inc.groupBy("programme", "period", "sector").agg(
        F.sum("amount").cast("double").alias("stock"), F.sum("increment").cast("double").alias("increment")
    )


def gap_filled(current: DataFrame) -> DataFrame:
    """(programme, period, sector, stock, n_offices, n_carried) with each office's last value carried over gaps.

    An office counts from its first to its last row of a sector. Its rows are reduced to what
    they change on their date (amounts, first and last rows) and summed per sector and date.
    Running totals over that small table give the stock, also on dates that the sector skipped.
    """
    series = Window.partitionBy(*OFFICE_SERIES).orderBy("period")
    rows = current.select(
        "programme", "sector", "period", "amount",
        F.lag("amount").over(series).alias("before"),
        F.lead("period").over(series).isNull().alias("last"),
    )
    changes = rows.groupBy("programme", "sector", "period").agg(
        F.sum(F.col("amount") - F.coalesce("before", F.lit(0))).alias("change"),
        F.coalesce(F.sum(F.when(F.col("last"), F.col("amount"))), F.lit(0)).alias("ended"),
        F.count_if(F.col("before").isNull()).alias("n_first"),
        F.count_if(F.col("last")).alias("n_last"),
        F.count("*").alias("n_rows"),
    )
    running = Window.partitionBy("programme", "sector").orderBy("period")
    totals = changes.select(
        "*",
        F.sum(F.col("change") - F.col("ended")).over(running).alias("left"),
        F.sum(F.col("n_first") - F.col("n_last")).over(running).alias("n_left"),
        F.lead("period").over(running).alias("next"),
        F.collect_set("period").over(Window.partitionBy("programme")).alias("dates"),
    )
    skipped = F.filter("dates", lambda date: (date > F.col("period")) & (date < F.col("next")))
    dated = totals.withColumn("date", F.explode(F.concat(F.array("period"), skipped)))
    own = F.col("date") == F.col("period")
    return dated.select(
        "programme",
        F.col("date").alias("period"),
        "sector",
        (F.col("left") + F.when(own, F.col("ended")).otherwise(0)).cast("double").alias("stock"),
        (F.col("n_left") + F.when(own, F.col("n_last")).otherwise(0)).alias("n_offices"),
        (F.col("n_left") + F.when(own, F.col("n_last") - F.col("n_rows")).otherwise(0)).alias("n_carried"),
    ).where(F.col("n_offices") > 0)


def gap_filled_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """National running totals per sector with each office's last value carried over skipped snapshots."""
    return gap_filled(_current_with_amount(Catalog(spark, tables_dir)))


def stock_decreases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offices whose running total for a sector went down between two reports."""
    current = _current_with_amount(Catalog(spark, tables_dir))
    w = Window.partitionBy("programme", "office", "sector").orderBy("period")
    out = current.select(
        "programme", "office", "sector", "dep",
        F.lag("period").over(w).alias("previous_period"),
        "period",
        F.lag("amount").over(w).alias("previous_amount"),
        "amount",
    )
    return out.where(F.col("amount") < F.col("previous_amount")).withColumn(
        "decrease", (F.col("previous_amount") - F.col("amount")).cast("decimal(18,2)")
    )


def latest_stock(current: DataFrame) -> DataFrame:
    """(programme, dep, sector, stock, n_offices, last_period) from each office's latest row per sector."""
    latest = current.groupBy("programme", "office", "sector").agg(
        F.max_by(F.struct("dep", "amount", "period"), F.col("period")).alias("_l")
    ).select("programme", "office", "sector", "_l.*")
    return latest.groupBy("programme", "dep", "sector").agg(
        F.sum("amount").cast("double").alias("stock"),
        F.count_distinct("office").alias("n_offices"),
        F.max("period").alias("last_period"),
    )


def latest_stock_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest known cumulative amount per department, sector and programme."""
    return latest_stock(_current_with_amount(Catalog(spark, tables_dir)))


def programme_totals_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per department comparing the four programmes' totals."""
    cat = Catalog(spark, tables_dir)
    deps = department_codes(cat.departments())
    pay = cat.payments().groupBy("dep").agg(F.sum("amount").cast("double").alias("payments"))
    stock = latest_stock(_current_with_amount(cat))
    per_prog = stock.groupBy("dep").pivot("programme", ["loans", "deferrals", "grants"]).agg(F.sum("stock"))
    out = deps.join(pay, "dep", "left").join(per_prog, "dep", "left")
    cols = ["payments", "loans", "deferrals", "grants"]
    out = out.select("dep", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in cols])
    return out.withColumn("total", sum((F.col(c) for c in cols[1:]), F.col(cols[0])))


def snapshot_cells(facts: DataFrame) -> DataFrame:
    """(programme, period, sector, amount): national sums of running totals, every sector kept."""
    keyed = facts.where(F.col("period").isNotNull() & F.col("sector").isNotNull())
    return keyed.groupBy("programme", "period", "sector").agg(
        F.coalesce(F.sum("amount"), F.lit(0).cast("decimal(18,2)")).alias("amount")
    )


def snapshot_series_all_sectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """National snapshot series per programme for every sector, with increments."""
    cells = snapshot_cells(Catalog(spark, tables_dir).snapshots())
    w = Window.partitionBy("programme", "sector").orderBy("period")
    return cells.select(
        "programme",
        "period",
        "sector",
        F.col("amount").cast("double").alias("amount"),
        F.coalesce(F.col("amount") - F.lag("amount").over(w), F.col("amount")).cast("double").alias("delta"),
    )


def ranking_method_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the top five differs when ranking by summed running totals versus by the latest snapshot."""
    cells = snapshot_cells(Catalog(spark, tables_dir).snapshots())
    latest_period = F.max("period").over(Window.partitionBy("programme"))
    cells = cells.withColumn("_at_latest", F.when(F.col("period") == latest_period, F.col("amount")))
    per_sector = cells.groupBy("programme", "sector").agg(
        F.sum("amount").alias("by_sum"), F.max("_at_latest").alias("by_latest")
    )
    w_sum = Window.partitionBy("programme").orderBy(F.col("by_sum").desc(), F.col("sector").asc())
    w_latest = Window.partitionBy("programme").orderBy(
        F.col("by_latest").isNull().asc(), F.col("by_latest").desc(), F.col("sector").asc()
    )
    ranked = per_sector.select(
        "programme",
        "sector",
        F.row_number().over(w_sum).cast("int").alias("rank_by_sum"),
        F.row_number().over(w_latest).cast("int").alias("rank_by_latest"),
    )
    return ranked.withColumn("in_top5_changed", (F.col("rank_by_sum") <= 5) != (F.col("rank_by_latest") <= 5))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables registered under their names.

_S = f"WITH {SNAPSHOT_FACTS_SQL}"
_CURRENT = """current AS (
  SELECT programme, office, period, sector, reg, dep, amount, n_files, published, n_versions FROM (
    SELECT *, COUNT(*) OVER (PARTITION BY programme, office, period, sector) AS n_versions,
           row_number() OVER (PARTITION BY programme, office, period, sector
                              ORDER BY published DESC, amount DESC NULLS LAST, n_files DESC, reg DESC, dep DESC) AS rn
    FROM snapshots WHERE period IS NOT NULL AND sector IS NOT NULL) WHERE rn = 1
),
held AS (SELECT * FROM current WHERE amount IS NOT NULL)"""

SNAPSHOT_UPSERT_SQL = f"{_S}, {_CURRENT} SELECT * FROM current"

SNAPSHOT_CORRECTIONS_SQL = f"""{_S}
SELECT programme, office, period, sector, COUNT(*) AS n_versions, COUNT(DISTINCT amount) AS n_amounts,
       MIN(published) AS first_published, MAX(published) AS last_published,
       arg_max_null(amount, (published, amount IS NOT NULL, amount)) AS latest_amount
FROM snapshots WHERE period IS NOT NULL AND sector IS NOT NULL
GROUP BY 1, 2, 3, 4 HAVING COUNT(*) >= 2"""

OFFICE_LEVEL_INCREMENTS_SQL = f"""{_S}, {_CURRENT},
inc AS (SELECT *, COALESCE(amount - LAG(amount) OVER (PARTITION BY programme, office, sector ORDER BY period), amount) AS increment
        FROM held)
SELECT programme, period, sector, CAST(SUM(amount) AS DOUBLE) AS stock, CAST(SUM(increment) AS DOUBLE) AS increment
FROM inc GROUP BY 1, 2, 3"""

GAP_FILLED_STOCK_SQL = f"""{_S}, {_CURRENT},
dates AS (SELECT DISTINCT programme, period FROM held),
spans AS (SELECT programme, office, sector, MIN(period) AS first_p, MAX(period) AS last_p FROM held GROUP BY 1, 2, 3),
grid AS (SELECT s.programme, s.office, s.sector, d.period FROM spans s JOIN dates d
         ON s.programme = d.programme AND d.period BETWEEN s.first_p AND s.last_p),
valued AS (
  SELECT g.programme, g.period, g.sector, g.office,
         (SELECT arg_max(h.amount, h.period) FROM held h WHERE h.programme = g.programme AND h.office = g.office
            AND h.sector = g.sector AND h.period <= g.period) AS value,
         NOT EXISTS (SELECT 1 FROM held h WHERE h.programme = g.programme AND h.office = g.office
            AND h.sector = g.sector AND h.period = g.period) AS carried
  FROM grid g)
SELECT programme, period, sector, CAST(SUM(value) AS DOUBLE) AS stock, COUNT(*) AS n_offices,
       COUNT(*) FILTER (WHERE carried) AS n_carried
FROM valued GROUP BY 1, 2, 3"""

STOCK_DECREASES_SQL = f"""{_S}, {_CURRENT},
l AS (SELECT programme, office, sector, dep, period, amount,
             LAG(period) OVER (PARTITION BY programme, office, sector ORDER BY period) AS previous_period,
             LAG(amount) OVER (PARTITION BY programme, office, sector ORDER BY period) AS previous_amount
      FROM held)
SELECT programme, office, sector, dep, previous_period, period, previous_amount, amount,
       CAST(previous_amount - amount AS DECIMAL(18,2)) AS decrease
FROM l WHERE amount < previous_amount"""

_LATEST = """latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY programme, office, sector ORDER BY period DESC) AS rl
                    FROM held) WHERE rl = 1),
stock AS (SELECT programme, dep, sector, CAST(SUM(amount) AS DOUBLE) AS stock, COUNT(DISTINCT office) AS n_offices,
                 MAX(period) AS last_period FROM latest GROUP BY 1, 2, 3)"""

LATEST_STOCK_BY_DEPARTMENT_SQL = f"{_S}, {_CURRENT}, {_LATEST} SELECT * FROM stock"

PROGRAMME_TOTALS_BY_DEPARTMENT_SQL = f"""WITH {PAYMENT_FACTS_SQL}, {SNAPSHOT_FACTS_SQL}, {_CURRENT}, {_LATEST},
deps AS (SELECT DISTINCT dep FROM geo_departments),
pay AS (SELECT dep, CAST(SUM(amount) AS DOUBLE) AS a FROM payments GROUP BY 1),
st AS (SELECT dep, SUM(stock) FILTER (WHERE programme = 'loans') AS loans,
              SUM(stock) FILTER (WHERE programme = 'deferrals') AS deferrals,
              SUM(stock) FILTER (WHERE programme = 'grants') AS grants FROM stock GROUP BY 1)
SELECT d.dep, COALESCE(p.a, 0) AS payments, COALESCE(s.loans, 0) AS loans, COALESCE(s.deferrals, 0) AS deferrals,
       COALESCE(s.grants, 0) AS grants,
       COALESCE(p.a, 0) + COALESCE(s.loans, 0) + COALESCE(s.deferrals, 0) + COALESCE(s.grants, 0) AS total
FROM deps d LEFT JOIN pay p ON d.dep = p.dep LEFT JOIN st s ON d.dep = s.dep"""

_CELLS = """cells AS (SELECT programme, period, sector, COALESCE(SUM(amount), 0) AS amount FROM snapshots
          WHERE period IS NOT NULL AND sector IS NOT NULL GROUP BY 1, 2, 3)"""

SNAPSHOT_SERIES_ALL_SECTORS_SQL = f"""{_S}, {_CELLS}
SELECT programme, period, sector, CAST(amount AS DOUBLE) AS amount,
       CAST(COALESCE(amount - LAG(amount) OVER (PARTITION BY programme, sector ORDER BY period), amount) AS DOUBLE) AS delta
FROM cells"""

RANKING_METHOD_COMPARISON_SQL = f"""{_S}, {_CELLS},
lp AS (SELECT programme, MAX(period) AS p FROM cells GROUP BY 1),
per AS (SELECT c.programme, c.sector, SUM(c.amount) AS by_sum,
               MAX(CASE WHEN c.period = lp.p THEN c.amount END) AS by_latest
        FROM cells c JOIN lp ON c.programme = lp.programme GROUP BY 1, 2),
r AS (SELECT programme, sector,
             CAST(row_number() OVER (PARTITION BY programme ORDER BY by_sum DESC, sector) AS INTEGER) AS rank_by_sum,
             CAST(row_number() OVER (PARTITION BY programme ORDER BY by_latest IS NULL, by_latest DESC, sector) AS INTEGER) AS rank_by_latest
      FROM per)
SELECT *, (rank_by_sum <= 5) <> (rank_by_latest <= 5) AS in_top5_changed FROM r"""

SNAPSHOT_PUBLICATION_DELAY_SQL = f"""{_S},
d AS (SELECT programme, period, date_diff('day', period, CAST(published AS DATE)) AS delay FROM snapshots
      WHERE period IS NOT NULL)
SELECT programme, period, COUNT(*) AS n_rows, CAST(MIN(delay) AS INTEGER) AS min_delay_days,
       AVG(delay) AS avg_delay_days, CAST(MAX(delay) AS INTEGER) AS max_delay_days,
       COUNT(*) FILTER (WHERE delay > 3) AS n_late
FROM d GROUP BY 1, 2"""

OFFICE_REPORTING_GAPS_SQL = f"""{_S},
reported AS (SELECT DISTINCT programme, office, period FROM snapshots WHERE period IS NOT NULL),
dates AS (SELECT DISTINCT programme, period FROM reported),
offices AS (SELECT programme, office, MIN(period) AS first_period, MAX(period) AS last_period, COUNT(*) AS n_reported
            FROM reported GROUP BY 1, 2)
SELECT o.programme, o.office, first_period, last_period, n_reported, COUNT(*) - n_reported AS n_missed
FROM offices o JOIN dates d ON d.programme = o.programme AND d.period BETWEEN first_period AND last_period
GROUP BY 1, 2, 3, 4, 5"""
