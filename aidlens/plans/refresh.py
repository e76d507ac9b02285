"""The report of every territory, kept up to date as new rows arrive.

New and corrected days are loaded first (``aidlens.plans.incremental``). Each load of a day is summed
once into cells: amounts per programme, territory codes, period and sector, so later runs read no
facts of earlier days. The stored report has one partition per programme and territory. A run
finds those that the new days touch, builds their series again from the cells of all days, and
commits them together with the newest load they hold. All other partitions stay as they are. A run
that stops before its commit leaves the report as it was, and the next one starts from there.

A change of the reference tables can move any row of the report, so it is built again whole.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidlens.plans.incremental import DayTable, derive_days, incremental_payments, incremental_snapshots
from aidlens.plans.load import stored_payment_facts, stored_snapshot_facts
from aidlens.plans.reports import ALL_TERRITORIES_REPORT_SQL, REPORT_COLUMNS, report_series, route_to_territories
from aidlens.session import job_folder
from aidlens.sources.catalog import Catalog
from aidlens.sources.ingest import PAYMENT_FACTS_SQL, SNAPSHOT_FACTS_SQL
from aidlens.sources.store import PartitionedTable

SERIES = ("programme", "level", "code")
CELL_KEYS = ("programme", "reg", "dep", "period", "sector", "arrived")


def day_cells(facts: DataFrame, arrival: str) -> DataFrame:
    """Sums of the facts that count for a territory, by the day they arrived on."""
    dated = facts.where(F.col("period").isNotNull() & F.col("sector").isNotNull()).withColumn("arrived", F.to_date(arrival))
    return dated.groupBy(*CELL_KEYS).agg(F.sum("amount").alias("amount"))


def payment_cells(stored: DataFrame) -> DataFrame:
    return day_cells(stored_payment_facts(stored).withColumn("programme", F.lit("payments")), "recu_le")


def snapshot_cells(stored: DataFrame) -> DataFrame:
    return day_cells(stored_snapshot_facts(stored), "published")


def reference_state(departments: DataFrame, sector_dim: DataFrame) -> str:
    """Names the content of the reference tables that the report depends on."""
    parts = [departments.select("dep", "reg").distinct(), sector_dim.distinct()]
    sums = [df.agg(F.sum(F.xxhash64(*[F.coalesce(c, F.lit("\0")) for c in df.columns]).cast("decimal(38,0)"))).first()[0] for df in parts]
    return ":".join(map(str, sums))


class TerritoryReport:
    """The stored report of the tables in ``tables_dir`` and what it is made from."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark, self.tables_dir, self.cat = spark, tables_dir, Catalog(spark, tables_dir)
        self.table = PartitionedTable(spark, job_folder(spark, tables_dir, "territory_report"), SERIES)
        self.cells = [DayTable(spark, job_folder(spark, tables_dir, f"{name}_cells"), by_day=False) for name in ("payments", "snapshots")]

    def load(self, until: str | None = None) -> None:
        """Load new days up to ``until`` (yyyy-MM-dd; all if None) and sum them into cells."""
        feeds = (("payments_incremental", incremental_payments, payment_cells), ("snapshots_incremental", incremental_snapshots, snapshot_cells))
        for (name, load, summed), cells in zip(feeds, self.cells, strict=True):
            loaded = DayTable(self.spark, job_folder(self.spark, self.tables_dir, name))
            schema = load(self.spark, self.tables_dir, loaded.folder, until=until).schema
            derive_days(loaded, schema, cells, summed, "arrived")

    def update(self, before_commit: Callable[[list[tuple]], None] | None = None) -> list[tuple]:
        """Build the series again that newly summed days touch; return their (programme, level, code)."""
        departments, sector_dim = self.cat.departments(), self.cat.sectors()
        merged = self.table.meta()
        reference = reference_state(departments, sector_dim)
        logs = [cells.log() for cells in self.cells]
        schema = self.spark.createDataFrame(
            [], "programme string, reg string, dep string, period date, sector string, arrived date, amount decimal(38,2)"
        ).schema
        changed = None
        for cells, log, seen in zip(self.cells, logs, merged.get("merged_until", ["", ""]), strict=True):
            days = {day for day, _, version in log if version > seen or merged.get("reference") != reference}
            # Earlier loads of these days too: a row that has left its day must leave the report.
            part = cells.read(schema, [(day, version) for day, _, version in log if day in days])
            changed = part if changed is None else changed.unionByName(part)
        # Bounded by the geography: at most one entry for each programme and territory.
        touched = [tuple(row) for row in route_to_territories(changed, departments).select(*SERIES).distinct().collect()]
        if merged.get("reference") != reference:
            touched = sorted({*touched, *self.stored_series()}, key=str)
        newest = [max((version for *_, version in log), default="") for log in logs]
        if not touched and newest == merged.get("merged_until"):
            return []
        wanted = self.spark.createDataFrame(touched, "_programme string, _level string, _code string")
        same = [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in SERIES]
        payments, snapshots = (
            route_to_territories(cells.read(schema), departments).join(F.broadcast(wanted), same, "left_semi") for cells in self.cells
        )
        last = payments.unionByName(snapshots).groupBy(*SERIES).agg(F.max("arrived").alias("last_arrival"))
        last = last.select(*[F.col(name).alias(f"_{name}") for name in SERIES], "last_arrival")
        report = report_series(payments, snapshots, sector_dim).join(last, same).select(*REPORT_COLUMNS, "last_arrival")
        if before_commit is not None:
            before_commit(touched)
        self.table.replace_partitions(report, touched, meta={"merged_until": newest, "reference": reference})
        return touched

    def stored_series(self) -> list[tuple]:
        return [] if self.table.current() is None else [tuple(row) for row in self.read().select(*SERIES).distinct().collect()]

    def read(self) -> DataFrame:
        return self.table.read().select(*REPORT_COLUMNS, "last_arrival")


def territory_report_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the stored report of every territory up to date with the rows that have arrived, and return it."""
    report = TerritoryReport(spark, tables_dir)
    report.load()
    report.update()
    return report.read()


TERRITORY_REPORT_REFRESH_SQL = f"""WITH r AS ({ALL_TERRITORIES_REPORT_SQL}), {PAYMENT_FACTS_SQL}, {SNAPSHOT_FACTS_SQL},
f AS (
  SELECT 'payments' AS programme, reg, dep, CAST(recu_le AS DATE) AS arrived FROM payments WHERE sector IS NOT NULL
  UNION ALL SELECT programme, reg, dep, CAST(published AS DATE) FROM snapshots WHERE sector IS NOT NULL AND period IS NOT NULL
),
l AS (
  SELECT programme, 'national' AS level, '' AS code, MAX(arrived) AS last_arrival FROM f GROUP BY 1
  UNION ALL SELECT programme, 'regional', reg, MAX(arrived) FROM f GROUP BY 1, 3
  UNION ALL SELECT programme, 'departemental', dep, MAX(arrived) FROM f GROUP BY 1, 3
)
SELECT r.*, l.last_arrival FROM r JOIN l ON r.programme = l.programme AND r.level = l.level AND COALESCE(r.code, '') = l.code"""
