"""What changed in the report of all territories since an earlier time.

Both versions come from one pass: facts are summed by whether they had arrived by then, and the
sums, not the facts, are dealt to the version before and the one after.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidlens.plans.reports import ALL_TERRITORIES_REPORT_SQL, REPORT_COLUMNS, all_territories, territory_cells
from aidlens.sources.catalog import Catalog

AS_OF = dt.datetime(2021, 6, 1)
KEY = REPORT_COLUMNS[:-1]


def _in_versions(facts: DataFrame, arrival: str, as_of: dt.datetime, by: tuple[str, ...] = ()) -> DataFrame:
    """Cells of ``facts`` for the version ``after``, and again for ``before`` where they had arrived earlier than ``as_of``."""
    early = F.coalesce(F.col(arrival) < F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz"), F.lit(False))
    cells = territory_cells(facts.withColumn("early", early), by=(*by, "early"))
    versions = F.when(F.col("early"), F.array(F.lit("before"), F.lit("after"))).otherwise(F.array(F.lit("after")))
    return cells.withColumn("version", F.explode(versions))


def report_versions(cat: Catalog, as_of: dt.datetime) -> DataFrame:
    """The report as it is (version ``after``) and as it stood at ``as_of`` (``before``), with today's reference tables."""
    payments = _in_versions(cat.payments(), "recu_le", as_of)
    snapshots = _in_versions(cat.snapshots(), "published", as_of, by=("programme",))
    return all_territories(payments, snapshots, cat.departments(), cat.sectors(), by=("version",))


def changes(versions: DataFrame) -> DataFrame:
    """Rows of ``report_versions`` that were added, removed or revised by a cent or more."""
    value = {name: F.max(F.when(F.col("version") == name, F.col("value"))).alias(f"value_{name}") for name in ("before", "after")}
    before, after = F.col("value_before"), F.col("value_after")
    change = F.when(before.isNull(), "added").when(after.isNull(), "removed").otherwise("revised")
    cents = "decimal(38,2)"
    return (
        versions.groupBy(*KEY)
        .agg(value["before"], value["after"])
        .where(before.isNull() | after.isNull() | (before.cast(cents) != after.cast(cents)))
        .select(*KEY, change.alias("change"), before, after)
    )


def report_revisions(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """New periods, late lines and corrections in the report since ``as_of``."""
    return changes(report_versions(Catalog(spark, tables_dir), as_of))


def _before_sql() -> str:
    early = ALL_TERRITORIES_REPORT_SQL.replace("FROM fds_payments", f"FROM fds_payments WHERE recu_le < TIMESTAMP '{AS_OF}'")
    for table in ("pge_snapshots", "report_snapshots", "cpsti_snapshots"):
        early = early.replace(f"FROM {table}", f"FROM {table} WHERE publie_le < TIMESTAMP '{AS_OF}'")
    return early


REPORT_REVISIONS_SQL = f"""WITH b AS ({_before_sql()}), a AS ({ALL_TERRITORIES_REPORT_SQL})
SELECT COALESCE(a.level, b.level), COALESCE(a.code, b.code), COALESCE(a.programme, b.programme), COALESCE(a.period, b.period),
       COALESCE(a.sector, b.sector), COALESCE(a.sector_label, b.sector_label),
       CASE WHEN b.level IS NULL THEN 'added' WHEN a.level IS NULL THEN 'removed' ELSE 'revised' END, b.value, a.value
FROM a FULL JOIN b ON a.level = b.level AND COALESCE(a.code, '') = COALESCE(b.code, '') AND a.programme = b.programme
  AND a.period = b.period AND a.sector = b.sector AND COALESCE(a.sector_label, '') = COALESCE(b.sector_label, '')
WHERE a.level IS NULL OR b.level IS NULL OR abs(a.value - b.value) > 0.005"""
