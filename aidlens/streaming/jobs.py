"""Structured Streaming versions of the payment totals and the snapshot upsert.

Sources are the raw extract folders, read as file streams: every new file
(for example one daily extract) is picked up once. Rows are typed by the same
column expressions as the batch ingest. Progress lives in each query's
checkpoint folder under the shared folder, so a restarted query neither loses
nor repeats input; sinks that merge into stored tables record the last epoch they
merged and skip an epoch replayed after a stop.

``run_available`` processes everything available now and stops (the
``availableNow`` trigger); a deployment runs the same query with a processing
time trigger instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aidlens.functions.calendar import true_week_start
from aidlens.plans.snapshots import CURRENT_COLUMNS, current_table, empty_current, merge_batch
from aidlens.session import job_folder
from aidlens.sources import ingest
from aidlens.sources.raw import RAW_SCHEMAS, SNAPSHOT_FEEDS
from aidlens.sources.store import VersionedTable

CLOSE_AFTER_DAYS = 35
BATCH_BYTES = 64 << 30  # input files that one micro-batch takes, by their size


def read_stream(spark: SparkSession, tables_dir: str, name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Stream the extract files ``<name>*.parquet`` of ``tables_dir`` with the table's fixed schema.

    A micro-batch takes files, oldest first, up to ``batch_bytes`` and at least one.
    """
    return (
        spark.readStream.schema(RAW_SCHEMAS[name])
        .option("basePath", tables_dir)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(f"{tables_dir.rstrip('/')}/{name}*.parquet")
    )


def snapshot_stream(spark: SparkSession, tables_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The three snapshot feeds as one stream tagged by programme, office id as ``office``."""
    parts = [
        read_stream(spark, tables_dir, table, batch_bytes).select(
            F.lit(programme).alias("programme"), F.col(office).alias("office"),
            "date", "reg", "dep", "section_naf", "montant", "nombre", "publie_le",
        )
        for programme, table, office in SNAPSHOT_FEEDS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_available(query: StreamingQuery) -> None:
    """Wait until a query started with the ``availableNow`` trigger has processed its input."""
    query.awaitTermination()


# -- payments: weekly totals --------------------------------------------------


def payments_stream_weekly(spark: SparkSession, tables_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Weekly national payment totals per sector, kept up to date as payment lines arrive.

    A streaming aggregation (complete mode: late lines always count) publishes
    the whole small (week x sector) table at each trigger; rejected lines go to
    a file-sink quarantine, which Spark commits exactly once per batch.
    """
    folder = job_folder(spark, tables_dir, "payments_stream_weekly")
    classified = ingest.classify_payments(read_stream(spark, tables_dir, "fds_payments", batch_bytes))
    totals = (
        ingest.payment_facts(classified)
        .where(F.col("sector").isNotNull())
        .groupBy("period", "sector")
        .agg(F.coalesce(F.sum("amount"), F.lit(0).cast("decimal(18,2)")).alias("amount"), F.count(F.lit(1)).alias("n_lines"))
    )
    table = VersionedTable(spark, f"{folder}/totals")

    def publish(batch: DataFrame, epoch: int) -> None:
        table.publish(batch, meta={"epoch": epoch})

    q1 = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{folder}/checkpoints/totals")
        .trigger(availableNow=True)
        .start()
    )
    q2 = (
        ingest.payment_quarantine(classified)
        .writeStream.format("parquet")
        .option("path", f"{folder}/quarantine")
        .option("checkpointLocation", f"{folder}/checkpoints/quarantine")
        .trigger(availableNow=True)
        .start()
    )
    run_available(q1)
    run_available(q2)
    return table.read().select("period", "sector", F.col("amount").cast("double").alias("amount"), "n_lines")


# -- payments: weeks that close after a cutoff ---------------------------------


def cutoff_parts(facts: DataFrame, close_after_days: int = CLOSE_AFTER_DAYS) -> DataFrame:
    """Per (week_start, sector): on-time and late sums of typed facts with a sector.

    A line is on time when it arrives before midnight at the start of
    ``week_start + close_after_days``.
    """
    ws = true_week_start(F.col("paid_on"))
    closes = F.to_timestamp_ntz(F.date_add(ws, close_after_days))
    on_time = F.col("recu_le") < closes
    return (
        facts.where(F.col("sector").isNotNull())
        .withColumn("week_start", ws)
        .groupBy("week_start", "sector")
        .agg(
            F.coalesce(F.sum(F.when(on_time, F.col("amount"))), F.lit(0).cast("decimal(18,2)")).alias("amount"),
            F.count(F.when(on_time, F.lit(1))).alias("n_lines"),
            F.count(F.when(~on_time, F.lit(1))).alias("n_late"),
            F.coalesce(F.sum(F.when(~on_time, F.col("amount"))), F.lit(0).cast("decimal(18,2)")).alias("late_amount"),
            F.max("recu_le").alias("seen_until"),
        )
    )


def _merge_cutoff(state: DataFrame, parts: DataFrame) -> DataFrame:
    merged = state.select("week_start", "sector", "amount", "n_lines", "n_late", "late_amount", "seen_until").unionByName(
        parts
    )
    totals = merged.groupBy("week_start", "sector").agg(
        F.sum("amount").alias("amount"),
        F.sum("n_lines").alias("n_lines"),
        F.sum("n_late").alias("n_late"),
        F.sum("late_amount").alias("late_amount"),
        F.max("seen_until").alias("seen_until"),
    )
    return totals


def closed_weeks(weeks: DataFrame, close_after_days: int = CLOSE_AFTER_DAYS) -> DataFrame:
    """Rows of the cutoff table whose week has closed: the stream has seen a line arriving after closing time."""
    # One row per (week, sector): the table is small, so one window over it is cheap.
    now = F.max("seen_until").over(Window.partitionBy())
    closes = F.to_timestamp_ntz(F.date_add("week_start", close_after_days))
    return weeks.withColumn("_now", now).where(F.col("_now") >= closes).drop("_now")


def emitted_weeks(spark: SparkSession, table: VersionedTable) -> DataFrame | None:
    """The (week_start, sector, amount, n_lines) rows emitted so far, each week once."""
    paths = sorted(table.meta().get("emitted_paths", {}).values())
    if not paths:
        return None
    return spark.read.parquet(*paths)


def payments_stream_late_cutoff(spark: SparkSession, tables_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Weekly totals per sector that close 35 days after the week starts; later lines are counted apart.

    Each micro-batch is reduced to (week, sector) partial sums and merged into a
    stored table, once per epoch. The stored table keeps the latest arrival time
    seen, so ``closed_weeks`` of it gives the weeks whose on-time totals are
    final (the stream has passed their closing time); later lines only add to
    ``n_late`` and ``late_amount``. Each week is emitted once, when it closes:
    its on-time totals are appended to a new folder named in the commit.
    """
    folder = job_folder(spark, tables_dir, "payments_stream_late_cutoff")
    table = VersionedTable(spark, f"{folder}/weeks")
    facts = ingest.payment_facts(ingest.classify_payments(read_stream(spark, tables_dir, "fds_payments", batch_bytes)))
    empty = cutoff_parts(ingest.valid_payments(spark.createDataFrame([], RAW_SCHEMAS["fds_payments"])))

    def merge(batch: DataFrame, epoch: int) -> None:
        meta = table.meta()
        if epoch <= meta.get("epoch", -1):
            return
        state = table.read() if meta else empty
        merged = _merge_cutoff(state, cutoff_parts(batch))
        # Weeks that closed with this batch are emitted once, with their final on-time totals.
        emitted = set(meta.get("emitted", []))
        closed = closed_weeks(merged).select("week_start").distinct().collect()
        newly = sorted(r["week_start"].isoformat() for r in closed if r["week_start"].isoformat() not in emitted)
        paths = dict(meta.get("emitted_paths", {}))
        if newly:
            path = f"{folder}/emitted/{epoch}-{uuid.uuid4().hex[:8]}"
            out = merged.where(F.col("week_start").cast("string").isin(*newly))
            out.select("week_start", "sector", "amount", "n_lines").write.mode("errorifexists").parquet(path)
            paths[str(epoch)] = path
        table.publish(
            merged,
            meta={"epoch": epoch, "emitted": sorted(emitted | set(newly)), "emitted_paths": paths},
        )

    q = (
        facts.writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{folder}/checkpoints/weeks")
        .trigger(availableNow=True)
        .start()
    )
    run_available(q)
    out = table.read() if table.current() else empty
    return out.select(
        "week_start",
        "sector",
        F.col("amount").cast("double").alias("amount"),
        "n_lines",
        "n_late",
        F.col("late_amount").cast("double").alias("late_amount"),
    )


# -- snapshots: continuous upsert ---------------------------------------------


def snapshot_stream_upsert(spark: SparkSession, tables_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Maintain the current-snapshot table as publications of the three programmes arrive.

    Each micro-batch is typed, its rejected rows are written to a new quarantine
    folder, and its valid rows are merged into the stored current-snapshot table
    (only the programme and period months the batch touches are rewritten). The
    epoch id is committed with the new state, so a replayed epoch is skipped.
    """
    folder = job_folder(spark, tables_dir, "snapshot_stream_upsert")
    table = current_table(spark, f"{folder}/current")
    classified = ingest.classify_snapshots(snapshot_stream(spark, tables_dir, batch_bytes))

    def merge(batch: DataFrame, epoch: int) -> None:
        if epoch <= table.meta().get("epoch", -1):
            return
        quarantine_path = f"{folder}/quarantine/{epoch}-{uuid.uuid4().hex[:8]}"
        ingest.snapshot_quarantine(batch).write.mode("errorifexists").parquet(quarantine_path)
        merge_batch(table, ingest.snapshot_facts(batch), epoch, note=quarantine_path)

    q = (
        classified.writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{folder}/checkpoints/current")
        .trigger(availableNow=True)
        .start()
    )
    run_available(q)
    current = table.read() if table.current() else empty_current(spark)
    return current.select(*CURRENT_COLUMNS)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): the same totals computed in one batch.

PAYMENTS_STREAM_WEEKLY_SQL = f"""WITH {ingest.PAYMENT_FACTS_SQL}
SELECT period, sector, CAST(COALESCE(SUM(amount), 0) AS DOUBLE) AS amount, COUNT(*) AS n_lines
FROM payments WHERE sector IS NOT NULL GROUP BY 1, 2"""

PAYMENTS_STREAM_LATE_CUTOFF_SQL = f"""WITH {ingest.PAYMENT_FACTS_SQL},
t AS (SELECT CAST(date_trunc('week', paid_on) AS DATE) AS week_start, sector, amount, recu_le FROM payments
      WHERE sector IS NOT NULL),
f AS (SELECT *, recu_le < CAST(week_start + 35 AS TIMESTAMP) AS on_time FROM t)
SELECT week_start, sector, CAST(COALESCE(SUM(amount) FILTER (WHERE on_time), 0) AS DOUBLE) AS amount,
       COUNT(*) FILTER (WHERE on_time) AS n_lines, COUNT(*) FILTER (WHERE NOT on_time) AS n_late,
       CAST(COALESCE(SUM(amount) FILTER (WHERE NOT on_time), 0) AS DOUBLE) AS late_amount
FROM f GROUP BY 1, 2"""
