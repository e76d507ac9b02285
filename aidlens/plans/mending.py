"""Facts with territory and sector codes mended from the reference tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aidlens.session import job_folder
from aidlens.sources.catalog import Catalog
from aidlens.sources.ingest import PAYMENT_FACTS_SQL, SNAPSHOT_FACTS_SQL
from aidlens.sources.store import VersionedTable

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def loosely(code: str) -> Column:
    """A code without surrounding spaces, A-Z in lower case."""
    return F.translate(F.trim(code), UPPER, LOWER)


def mend(facts: DataFrame, departments: DataFrame, regions: DataFrame, classification: DataFrame) -> DataFrame:
    """Mend ``dep``, ``reg`` and ``sector`` of ``facts``; one row per row, with ``mended``.

    - dep: the code as written if ``departments`` has it, else the smallest code there that equals it
      but for surrounding spaces and the case of A-Z, else NULL.
    - reg: the region of that department; of several, the written one if it is among them, else
      the smallest. Without a department, the written code if ``regions`` has it, else NULL.
    - sector: as written, else the sector of ``code_naf`` in ``classification``.

    The reference tables are small and don't grow with the facts, so Spark broadcasts them.
    """
    exact = departments.groupBy("dep").agg(F.array_sort(F.collect_set("reg")).alias("_regs"))
    loose = exact.groupBy(loosely("dep").alias("_loose")).agg(F.min_by("_regs", "dep").alias("_loose_regs"), F.min("dep").alias("_loose_dep"))
    known = regions.select("reg").distinct().select(F.col("reg").alias("_known_reg"))
    naf = classification.groupBy(F.col("code_naf")).agg(F.min("code_section").alias("_section"))
    joined = (
        facts.join(exact, "dep", "left")
        .join(loose, loosely("dep") == F.col("_loose"), "left")
        .join(known, F.col("reg") == F.col("_known_reg"), "left")
        .join(naf, "code_naf", "left")
    )
    dep = F.when(F.col("_regs").isNotNull(), F.col("dep")).otherwise(F.col("_loose_dep"))
    regs = F.coalesce("_regs", "_loose_regs")
    reg = F.when(regs.isNull(), F.col("_known_reg")).when(F.array_contains(regs, F.col("reg")), F.col("reg")).otherwise(F.get(regs, F.lit(0)))
    sector = F.coalesce("sector", "_section")
    same = dep.eqNullSafe(F.col("dep")) & reg.eqNullSafe(F.col("reg")) & sector.eqNullSafe(F.col("sector"))
    return joined.select(
        "programme", "id", "day", dep.alias("dep"), reg.alias("reg"), sector.alias("sector"), "amount", (~same).alias("mended")
    )


def all_facts(cat: Catalog) -> DataFrame:
    """Valid facts of all programmes as (programme, id, day, dep, reg, sector, code_naf, amount)."""
    columns = ("dep", "reg", "sector", "code_naf", "amount")
    payments = cat.payments().select(F.lit("payments").alias("programme"), F.col("id_ligne").alias("id"), F.col("paid_on").alias("day"), *columns)
    snapshots = cat.snapshots().withColumn("code_naf", F.lit(None).cast("string"))
    return payments.unionByName(snapshots.select("programme", F.col("office").alias("id"), F.col("period").alias("day"), *columns))


def repaired_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the facts of all programmes with mended codes, and return them as stored."""
    cat = Catalog(spark, tables_dir)
    table = VersionedTable(spark, job_folder(spark, tables_dir, "repaired_facts"))
    table.publish(mend(all_facts(cat), cat.departments(), cat.regions(), cat.raw("naf_sectors")), partition_by=("programme",))
    return table.read()


REPAIRED_FACTS_SQL = f"""WITH {PAYMENT_FACTS_SQL}, {SNAPSHOT_FACTS_SQL},
facts AS (
  SELECT 'payments' AS programme, id_ligne AS id, paid_on AS day, dep, reg, sector, code_naf, amount FROM payments
  UNION ALL SELECT programme, office, period, dep, reg, sector, NULL, amount FROM snapshots
),
placed AS (
  SELECT f.*, CASE WHEN dep IN (SELECT dep FROM geo_departments) THEN dep
    ELSE (SELECT MIN(g.dep) FROM geo_departments g WHERE lower(trim(g.dep)) = lower(trim(f.dep))) END AS new_dep,
    COALESCE(sector, (SELECT MIN(n.code_section) FROM naf_sectors n WHERE n.code_naf = f.code_naf)) AS new_sector
  FROM facts f
),
regions AS (
  SELECT p.*, CASE
    WHEN new_dep IS NULL THEN CASE WHEN reg IN (SELECT reg FROM geo_regions) THEN reg END
    WHEN EXISTS (SELECT 1 FROM geo_departments g WHERE g.dep = p.new_dep AND g.reg = p.reg) THEN reg
    ELSE (SELECT MIN(g.reg) FROM geo_departments g WHERE g.dep = p.new_dep) END AS new_reg
  FROM placed p
)
SELECT programme, id, day, new_dep, new_reg, new_sector, amount,
       new_dep IS DISTINCT FROM dep OR new_reg IS DISTINCT FROM reg OR new_sector IS DISTINCT FROM sector
FROM regions"""
