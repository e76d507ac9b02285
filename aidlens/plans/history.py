"""Every version of each office's snapshots, with the time in which it was current.

A version is what an office said at one publication about one snapshot date and sector. It is
current from then until the next publication about the same date and sector. With the history,
any earlier state of the snapshots can be reported again (``as_of``).

The history is stored by programme and month. New publication days are merged into the months
that they touch: their versions take the place of those that came from an earlier load of the
same days, and versions that now have a later one are closed. So neither the split and order of
the days nor a repeated merge changes the result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aidlens.plans.incremental import DayTable, arrival_day, incremental_snapshots
from aidlens.plans.load import stored_snapshot_facts
from aidlens.plans.snapshots import KEY, months_touched, with_key
from aidlens.session import job_folder
from aidlens.sources.ingest import SNAPSHOT_FACTS_SQL
from aidlens.sources.store import PartitionedTable

VALUES = ("amount", "n_files", "reg", "dep")
HISTORY_COLUMNS = (*KEY, "reg", "dep", "amount", "n_files", "valid_from", "valid_to")


def versions(facts: DataFrame) -> DataFrame:
    """One row per key and publication; of several facts the largest amount counts, then files, region and department."""
    grouped = with_key(facts).groupBy(*KEY, "_month", F.col("published").alias("valid_from"))
    return grouped.agg(F.max(F.struct(*VALUES)).alias("_best")).select(*KEY, "_month", "valid_from", "_best.*")


def closed(rows: DataFrame) -> DataFrame:
    """``rows`` of ``versions`` with the time at which the next version took over. A version without a time is the first."""
    later = Window.partitionBy(*KEY).orderBy(F.asc_nulls_first("valid_from"))
    return rows.withColumn("valid_to", F.lead("valid_from").over(later))


def as_of(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The versions that were current at ``moment``."""
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= F.lit(moment).cast("timestamp_ntz"))
    return history.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(moment).cast("timestamp_ntz"))))


def merge_history(table: PartitionedTable, loaded: DayTable, schema: StructType) -> None:
    """Merge the publication days that were loaded since the last merge into the stored history."""
    log = loaded.log()
    merged = table.meta().get("merged_until", "")
    days = sorted({day for day, _, version in log if version > merged})
    if not days:
        return
    # Earlier loads of these days too: a version that has left its day must leave the history.
    touched = months_touched(stored_snapshot_facts(loaded.read(schema, [(day, version) for day, _, version in log if day in days])))
    newest = loaded.current()
    rows = versions(stored_snapshot_facts(loaded.read(schema, {day: newest[day] for day in days})))
    if table.current() is not None:
        known = table.read_partitions(touched).where(~arrival_day("valid_from").isin(days))
        rows = rows.unionByName(known.drop("valid_to"))
    table.replace_partitions(closed(rows), touched, meta={"merged_until": log[-1][2]})


def snapshot_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep every version of the snapshots in a stored table, with the time in which it was current."""
    loaded = DayTable(spark, job_folder(spark, tables_dir, "snapshots_incremental"))
    stored = incremental_snapshots(spark, tables_dir, loaded.folder)
    table = PartitionedTable(spark, job_folder(spark, tables_dir, "snapshot_history"), ("programme", "_month"))
    merge_history(table, loaded, stored.schema)
    return table.read().select(*HISTORY_COLUMNS)


SNAPSHOT_HISTORY_SQL = f"""WITH {SNAPSHOT_FACTS_SQL},
versions AS (
  SELECT * FROM snapshots WHERE period IS NOT NULL AND sector IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (
    PARTITION BY programme, office, period, sector, published
    ORDER BY amount DESC NULLS LAST, n_files DESC NULLS LAST, reg DESC NULLS LAST, dep DESC NULLS LAST) = 1
)
SELECT programme, office, period, sector, reg, dep, amount, n_files, published AS valid_from,
       LEAD(published) OVER (PARTITION BY programme, office, period, sector ORDER BY published) AS valid_to
FROM versions"""
