"""Load jobs: dimensions and typed facts written as versioned tables.

The fact loads make one pass over the raw input and one write: valid and
rejected rows land in the same table, split by the ``status`` partition, and are
published together, so facts and quarantine always hold every input row exactly
once. Valid rows carry only typed columns; rejected rows carry their original
text; the unused side is NULL and costs nearly nothing in Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidlens.functions.text import null_tokens
from aidlens.session import job_folder
from aidlens.sources import ingest
from aidlens.sources.catalog import Catalog
from aidlens.sources.store import VersionedTable


def _status() -> F.Column:
    return F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("rejected"))


def _raw_or_clean(name: str) -> F.Column:
    """Rejected rows keep the text as delivered; valid rows get missing-value tokens as NULL."""
    return F.when(F.col("reason").isNull(), null_tokens(name)).otherwise(F.col(name))


def _raw_only(name: str) -> F.Column:
    return F.when(F.col("reason").isNotNull(), F.col(name))


def stage_payments(classified: DataFrame) -> DataFrame:
    """Rows of ``classify_payments`` in the stored layout (typed and raw sides, ``status``)."""
    return classified.select(
        "id_ligne",
        F.col("t_paid_on").alias("paid_on"),
        F.col("t_week").alias("week"),
        F.col("t_period").alias("period"),
        _raw_or_clean("reg").alias("reg"),
        _raw_or_clean("dep").alias("dep"),
        _raw_or_clean("code_section").alias("sector"),
        _raw_or_clean("code_naf").alias("code_naf"),
        F.when(F.col("reason").isNull(), F.col("t_amount")).alias("amount"),
        F.when(F.col("reason").isNull(), F.col("t_n_payments")).alias("n_payments"),
        "recu_le",
        _raw_only("date_paiement").alias("date_paiement"),
        _raw_only("montant").alias("montant"),
        _raw_only("nombre").alias("nombre"),
        "reason",
        _status().alias("status"),
    )


def stored_payment_facts(stored: DataFrame) -> DataFrame:
    return stored.where(F.col("status") == "valid").select(*ingest.PAYMENT_FACT_COLUMNS)


def stored_payment_quarantine(stored: DataFrame) -> DataFrame:
    return stored.where(F.col("status") == "rejected").select(
        "id_ligne",
        "date_paiement",
        "reg",
        "dep",
        F.col("sector").alias("code_section"),
        "code_naf",
        "montant",
        "nombre",
        "recu_le",
        "reason",
    )


def stage_snapshots(classified: DataFrame) -> DataFrame:
    """Rows of ``classify_snapshots`` in the stored layout (typed and raw sides, ``status``)."""
    return classified.select(
        "programme",
        "office",
        F.col("t_period").alias("period"),
        _raw_or_clean("reg").alias("reg"),
        _raw_or_clean("dep").alias("dep"),
        _raw_or_clean("section_naf").alias("sector"),
        F.when(F.col("reason").isNull(), F.col("t_amount")).alias("amount"),
        F.when(F.col("reason").isNull(), F.col("t_n_files")).alias("n_files"),
        F.col("publie_le").alias("published"),
        _raw_only("date").alias("date"),
        _raw_only("montant").alias("montant"),
        _raw_only("nombre").alias("nombre"),
        "reason",
        _status().alias("status"),
    )


def stored_snapshot_facts(stored: DataFrame) -> DataFrame:
    return stored.where(F.col("status") == "valid").select(*ingest.SNAPSHOT_FACT_COLUMNS)


def stored_snapshot_quarantine(stored: DataFrame) -> DataFrame:
    return stored.where(F.col("status") == "rejected").select(
        "programme",
        "office",
        "date",
        "reg",
        "dep",
        F.col("sector").alias("section_naf"),
        "montant",
        "nombre",
        "published",
        "reason",
    )


def load_payments(classified: DataFrame, table: VersionedTable) -> VersionedTable:
    """Write typed payments and their quarantine as one new version of ``table``."""
    table.publish(stage_payments(classified), partition_by=("status",))
    return table


def load_snapshots(classified: DataFrame, table: VersionedTable) -> VersionedTable:
    """Write typed snapshots and their quarantine as one new version of ``table``."""
    table.publish(stage_snapshots(classified), partition_by=("status", "programme"))
    return table


def payments_table(spark: SparkSession, tables_dir: str) -> VersionedTable:
    return VersionedTable(spark, job_folder(spark, tables_dir, "payments"))


def snapshots_table(spark: SparkSession, tables_dir: str) -> VersionedTable:
    return VersionedTable(spark, job_folder(spark, tables_dir, "snapshots"))


def geography_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the territory dimension (department, region, both labels) and return it as stored."""
    table = VersionedTable(spark, job_folder(spark, tables_dir, "geography"))
    table.publish(Catalog(spark, tables_dir).geography())
    return table.read()


def sector_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the distinct (sector, label) pairs of the activity classification and return them."""
    table = VersionedTable(spark, job_folder(spark, tables_dir, "sectors"))
    table.publish(Catalog(spark, tables_dir).sectors())
    return table.read()


def payments_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type the raw payment lines, write facts and quarantine, return the typed facts."""
    table = load_payments(Catalog(spark, tables_dir).classified_payments(), payments_table(spark, tables_dir))
    return stored_payment_facts(table.read())


def payments_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the payment lines that can't be typed, with reasons, to a table of their own and return it."""
    table = VersionedTable(spark, job_folder(spark, tables_dir, "payments_quarantine"))
    table.publish(ingest.payment_quarantine(Catalog(spark, tables_dir).classified_payments()))
    return table.read()


def snapshot_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type the three snapshot feeds into one fact table tagged by programme, and return it."""
    table = load_snapshots(Catalog(spark, tables_dir).classified_snapshots(), snapshots_table(spark, tables_dir))
    return stored_snapshot_facts(table.read())


def snapshot_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the snapshot rows that can't be typed, with reasons, to a table of their own and return it."""
    table = VersionedTable(spark, job_folder(spark, tables_dir, "snapshot_quarantine"))
    table.publish(ingest.snapshot_quarantine(Catalog(spark, tables_dir).classified_snapshots()))
    return table.read()


GEOGRAPHY_LOAD_SQL = """
WITH deps AS (SELECT DISTINCT dep, reg, libelle AS dep_label FROM geo_departments),
regs AS (SELECT DISTINCT reg, libelle AS reg_label FROM geo_regions)
SELECT d.dep, d.reg, d.dep_label, r.reg_label FROM deps d LEFT JOIN regs r ON d.reg = r.reg
"""

SECTOR_LOAD_SQL = """
SELECT DISTINCT code_section AS sector, libelle_section AS sector_label FROM naf_sectors
"""
