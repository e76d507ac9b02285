"""Incremental loads: new raw rows typed and appended by arrival day, resumable after a stop.

Input rows are taken by the whole calendar day of their arrival time (``recu_le``
for payments, ``publie_le`` for snapshots). The log keeps, for each loaded day, the state
of its input rows (their number and a sum of their hashes) and the folder that its typed and
rejected rows were written to.

- A day that is logged with the same state is skipped: a rerun repeats nothing.
- A day whose rows have changed is written again, whole, to a new folder, which takes the
  place of the earlier one. So a day loaded while half of it had arrived is completed, and
  values that were corrected in place are followed.
- A day that has left the input since stays loaded.
- The states are kept for each input file too, with its size and time of change: only new and
  changed files are read to find out what has changed.
- A stop before the log entry leaves an orphan folder that nobody reads; the next run
  writes those days again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from aidlens.plans.load import (
    stage_payments,
    stage_snapshots,
    stored_payment_facts,
    stored_payment_quarantine,
    stored_snapshot_facts,
    stored_snapshot_quarantine,
)
from aidlens.session import job_folder
from aidlens.sources import ingest
from aidlens.sources.catalog import Catalog
from aidlens.sources.raw import FILE, read_snapshot_feeds
from aidlens.sources.store import new_version, read_records

LOG_SCHEMA = "day string, state string, version string"
FILE_KEY = ["path", "size", "changed"]
FILES_SCHEMA = "path string, size bigint, changed bigint, day string, n bigint, hashes decimal(38,0)"
NO_DAY = "none"  # rows without an arrival time are one "day" of their own


def arrival_day(column: str) -> Column:
    """The calendar day of an arrival time as text."""
    return F.coalesce(F.to_date(column).cast("string"), F.lit(NO_DAY))


def day_states(raw: DataFrame, arrival: str, folder: str) -> dict[str, str]:
    """The state of the input rows of each arrival day. One entry per day: bounded by the time span of the input.

    Where rows name their files, the states of files that haven't changed are taken from ``folder``.
    """
    spark, texts = raw.sparkSession, {name for name, kind in raw.dtypes if kind == "string"}
    values = [F.coalesce(name, F.lit("\0")) if name in texts else F.col(name) for name in raw.columns if name != FILE]
    rows = raw.select("*", arrival_day(arrival).alias("day"), F.xxhash64(*values).cast("decimal(38,0)").alias("hash"))
    counted = [F.count(F.lit(1)).alias("n"), F.sum("hash").alias("hashes")]
    if FILE in raw.columns:
        files = raw.select(f"{FILE}.*").distinct()
        known = read_records(spark, folder, FILES_SCHEMA)
        fresh = files if known is None else files.join(known, FILE_KEY, "left_anti")
        paths = [row.path for row in fresh.collect()]
        if paths:
            new = rows.where(F.col(f"{FILE}.path").isin(paths)).groupBy(f"{FILE}.path", f"{FILE}.size", f"{FILE}.changed", "day")
            new.agg(*counted).coalesce(1).write.mode("append").json(folder)
        known = read_records(spark, folder, FILES_SCHEMA)
        if known is None:
            return {}
        days = known.join(files, FILE_KEY, "left_semi").dropDuplicates([*FILE_KEY, "day"])
        states = days.groupBy("day").agg(F.sum("n").alias("n"), F.sum("hashes").alias("hashes"))
    else:
        states = rows.groupBy("day").agg(*counted)
    return {row.day: f"{row.n}:{row.hashes}" for row in states.collect()}


class DayTable:
    """Typed rows by arrival day, with the log of the days loaded.

    Each day gets files of its own, or, for small tables, all days of a load share them (``by_day=False``).
    """

    def __init__(self, spark: SparkSession, folder: str, by_day: bool = True):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.by_day = by_day

    def log(self) -> list[tuple[str, str, str]]:
        """(day, state, version) of every load of a day, oldest load first."""
        records = read_records(self.spark, f"{self.folder}/_days", LOG_SCHEMA)
        return [] if records is None else sorted(map(tuple, records.collect()), key=lambda entry: entry[2])

    def append(self, rows: DataFrame, arrival: str, states: dict[str, str], before_log: Callable | None = None) -> None:
        """Write the days of ``states`` in one pass, then log them together."""
        version = new_version()
        dated = rows.withColumn("_day", arrival_day(arrival))
        # Rebalancing gives a day few files, and splits a day that is much larger than others.
        writer = dated.hint("rebalance", "_day").write.partitionBy("_day") if self.by_day else dated.hint("rebalance").write
        writer.mode("errorifexists").parquet(f"{self.folder}/data/_load={version}")
        if before_log is not None:
            before_log(sorted(states))
        entries = self.spark.createDataFrame([(day, state, version) for day, state in states.items()], LOG_SCHEMA)
        entries.coalesce(1).write.mode("append").json(f"{self.folder}/_days")

    def current(self) -> dict[str, str]:
        """The version of the newest load of each day."""
        return {day: version for day, _, version in self.log()}

    def read(self, schema: StructType, loads: dict[str, str] | list[tuple[str, str]] | None = None) -> DataFrame:
        """Rows of the newest load of every day, or of the given (day, version) loads."""
        loads = self.current() if loads is None else loads
        pairs = list(loads.items() if isinstance(loads, dict) else loads)
        if not pairs:
            return self.spark.createDataFrame([], schema)
        versions = F.col("_load").isin(sorted({version for _, version in pairs}))
        wanted = F.concat_ws("/", "_load", "_day").isin([f"{version}/{day}" for day, version in pairs])
        placed = StructType([*schema.fields, StructField("_load", StringType()), StructField("_day", StringType())])
        rows = self.spark.read.schema(placed).parquet(f"{self.folder}/data")
        return rows.where(versions & wanted).select(*schema.fieldNames())


def derive_days(
    loaded: DayTable,
    schema: StructType,
    target: DayTable,
    derive: Callable[[DataFrame], DataFrame],
    arrival: str,
    before_log: Callable[[list[str]], None] | None = None,
) -> None:
    """Bring ``target`` up to date with ``loaded``: what ``derive`` makes of each day's rows, once for each load.

    ``derive`` gets the rows of all days that were loaded since, in the layout ``schema``, and
    keeps their arrival time in the column ``arrival``. The load that a day was derived from is
    its logged state: a day that was loaded again is derived again, and a stop repeats nothing.
    """
    done = {day: state for day, state, _ in target.log()}
    pending = {day: version for day, version in loaded.current().items() if done.get(day) != version}
    if pending:
        target.append(derive(loaded.read(schema, pending)), arrival, pending, before_log)


def load_incrementally(
    raw: DataFrame,
    arrival: str,
    stage: Callable[[DataFrame], DataFrame],
    stored_arrival: str,
    folder: str,
    days_per_batch: int | None = None,
    until: str | None = None,
    after_write: Callable[[list[str]], None] | None = None,
    after_batch: Callable[[list[str]], None] | None = None,
) -> DataFrame:
    """Type and store the days of ``raw`` that are new or changed; return every loaded row (stored layout).

    ``stage`` turns raw rows into the stored layout, where the arrival time is called
    ``stored_arrival``. All open days are written in one pass over the input, or, with
    ``days_per_batch``, oldest first in passes of so many days, each logged when it is
    written: a long backlog then resumes where it stopped. With ``until``, later days (and rows
    without an arrival time) stay open. ``after_write`` is called with
    the days of a batch before they are logged, ``after_batch`` after that.
    """
    table = DayTable(raw.sparkSession, folder)
    loaded = {day: state for day, state, _ in table.log()}
    states = day_states(raw, arrival, f"{table.folder}/_files")
    pending = sorted(day for day, state in states.items() if loaded.get(day) != state and (until is None or day <= until))
    size = days_per_batch or len(pending) or 1
    for start in range(0, len(pending), size):
        days = pending[start : start + size]
        rows = raw if len(days) == len(states) else raw.where(arrival_day(arrival).isin(days))
        table.append(stage(rows), stored_arrival, {day: states[day] for day in days}, after_write)
        if after_batch is not None:
            after_batch(days)
    return table.read(stage(raw).schema)


def incremental_payments(spark: SparkSession, tables_dir: str, folder: str, **kwargs) -> DataFrame:
    cat = Catalog(spark, tables_dir)

    def stage(df: DataFrame) -> DataFrame:
        return stage_payments(ingest.classify_payments(df, cat.anchor_year))

    return load_incrementally(cat.with_files("fds_payments"), "recu_le", stage, "recu_le", folder, **kwargs)


def incremental_snapshots(spark: SparkSession, tables_dir: str, folder: str, **kwargs) -> DataFrame:
    cat = Catalog(spark, tables_dir)

    def stage(df: DataFrame) -> DataFrame:
        return stage_snapshots(ingest.classify_snapshots(df))

    return load_incrementally(read_snapshot_feeds(cat.with_files), "publie_le", stage, "published", folder, **kwargs)


def incremental_payments_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the payment lines of new or changed arrival days, resuming after a stop; return the typed table."""
    stored = incremental_payments(spark, tables_dir, job_folder(spark, tables_dir, "payments_incremental"))
    return stored_payment_facts(stored)


def incremental_payments_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines of the incremental payment load."""
    stored = incremental_payments(spark, tables_dir, job_folder(spark, tables_dir, "payments_incremental"))
    return stored_payment_quarantine(stored)


def incremental_snapshot_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the snapshots of new or changed publication days, resuming after a stop; return the typed table."""
    stored = incremental_snapshots(spark, tables_dir, job_folder(spark, tables_dir, "snapshots_incremental"))
    return stored_snapshot_facts(stored)


def incremental_snapshot_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected rows of the incremental snapshot load."""
    stored = incremental_snapshots(spark, tables_dir, job_folder(spark, tables_dir, "snapshots_incremental"))
    return stored_snapshot_quarantine(stored)
