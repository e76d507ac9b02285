"""Laws the jobs must keep, and restarts after a stop."""

import tempfile

import pytest
from pyspark.sql import DataFrameWriter, Window
from pyspark.sql import functions as F

from aidlens.plans import incremental, load, reports, series
from aidlens.plans.load import stage_payments, stage_snapshots, stored_payment_facts, stored_payment_quarantine
from aidlens.plans.snapshots import CURRENT_COLUMNS, current_snapshots, current_table, merge_batch, merge_days
from aidlens.sources import ingest
from aidlens.sources.catalog import Catalog
from aidlens.sources.store import PartitionedTable, VersionedTable


def fresh_folder():
    return tempfile.mkdtemp(prefix="aidlens-test-")


def test_facts_and_quarantine_partition_the_input(spark, odd_dir):
    cat = Catalog(spark, odd_dir)
    n_raw = cat.raw("fds_payments").count()
    assert load.payments_ingest(spark, odd_dir).count() + load.payments_quarantine(spark, odd_dir).count() == n_raw
    n_snap = cat.raw_snapshots().count()
    assert load.snapshot_ingest(spark, odd_dir).count() + load.snapshot_quarantine(spark, odd_dir).count() == n_snap


def test_each_territory_slice_equals_its_report(spark, small_dir):
    everything = reports.all_territories_report(spark, small_dir)
    cat = Catalog(spark, small_dir)
    some = [("national", None), ("regional", "41"), ("departemental", "64"), ("departemental", "963")]
    for level, code in some:
        code_match = F.col("code").isNull() if code is None else F.col("code") == code
        part = everything.where((F.col("level") == level) & code_match).drop("level", "code")
        one = reports.territory_report_of(cat, level, code)
        assert part.exceptAll(one).count() == 0 and one.exceptAll(part).count() == 0, (level, code)


def test_export_reads_back_unchanged(spark, small_dir):
    report = reports.all_territories_report(spark, small_dir)
    exported = reports.chart_table_export(spark, small_dir)
    assert exported.exceptAll(report).count() == 0 and report.exceptAll(exported).count() == 0


def test_deltas_add_back_to_amounts(spark, small_dir):
    s = series.loans_national(spark, small_dir)
    w = F.sum("delta").over(Window.partitionBy("sector", "sector_label").orderBy("period"))
    diffs = s.withColumn("back", w).where(F.abs(F.col("back") - F.col("amount")) > 0.005)
    assert diffs.count() == 0


def test_at_most_six_sectors_per_period(spark, small_dir):
    for fn in (series.payments_national, series.grants_national, series.payments_department):
        per = fn(spark, small_dir).groupBy("period").agg(F.countDistinct("sector").alias("n"))
        assert per.where("n > 6").count() == 0


def test_versioned_table_reads_latest_commit_only(spark):
    table = VersionedTable(spark, fresh_folder())
    table.publish(spark.range(3).withColumnRenamed("id", "x"))
    table.publish(spark.range(5).withColumnRenamed("id", "x"))
    # A version written without its commit (a stopped run) stays invisible.
    spark.range(100).withColumnRenamed("id", "x").write.parquet(f"{table.path}/versions/99999999999999999999-stopped")
    assert VersionedTable(spark, table.path).read().count() == 5


def test_partitioned_table_reads_thousands_of_partitions(spark):
    table = PartitionedTable(spark, fresh_folder(), ("a", "b"))
    rows = [("1", None, 1), (None, "1", 2), ("1:1", "é", 3), ("1", "1:é", 4), ("x", "y", 5)]
    many = [("empty", str(n)) for n in range(3000)]
    table.replace_partitions(spark.createDataFrame(rows, "a string, b string, x int"), [row[:2] for row in rows] + many)
    assert sorted(map(tuple, table.read().collect()), key=str) == sorted(rows, key=str)
    table.replace_partitions(spark.createDataFrame([("x", "y", 6)], "a string, b string, x int"), [("x", "y"), ("1", None)])
    assert sorted(row.x for row in table.read().collect()) == [2, 3, 4, 6]
    assert [row.x for row in table.read_partitions([(None, "1"), ("1", None)]).collect()] == [2]


CONCURRENT_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture
def writers(spark, monkeypatch):
    """A session of its own, and the number of concurrent writers that each Parquet write in it had."""
    session, seen, write = spark.newSession(), [], DataFrameWriter.parquet

    def watched(writer, path, *args, **kwargs):
        seen.append(session.conf.get(CONCURRENT_WRITERS))
        write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", watched)
    return session, seen


@pytest.mark.parametrize("own, used", [("0", "16"), ("3", "3")])
def test_payments_are_split_by_status_without_a_sort(writers, small_dir, own, used):
    session, seen = writers
    session.conf.set(CONCURRENT_WRITERS, own)
    table = load.load_payments(Catalog(session, small_dir).classified_payments(), VersionedTable(session, fresh_folder()))
    assert seen == [used] and session.conf.get(CONCURRENT_WRITERS) == own
    assert same_content(stored_payment_facts(table.read()), Catalog(session, small_dir).payments())


def test_no_step_of_the_refresh_sorts_what_it_writes(writers, small_dir):
    session, seen = writers
    session.conf.set(CONCURRENT_WRITERS, "0")
    steps = []
    reports.dashboard_refresh(session, small_dir, after_step=steps.append)
    assert len(steps) == 7 and seen == ["16"] * 7


class Stop(Exception):
    pass


def same_content(got, expected):
    return got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_incremental_load_resumes_after_a_stop(spark, odd_dir):
    folder = fresh_folder()
    seen = []

    def stop_on_third(days):
        seen.append(days)
        if len(seen) == 3:
            raise Stop(days)

    with pytest.raises(Stop):
        incremental.incremental_payments(spark, odd_dir, folder, days_per_batch=60, after_write=stop_on_third)
    stored = incremental.incremental_payments(spark, odd_dir, folder)
    facts, quarantine = stored_payment_facts(stored), stored_payment_quarantine(stored)
    assert same_content(facts, Catalog(spark, odd_dir).payments())
    assert facts.count() + quarantine.count() == Catalog(spark, odd_dir).raw("fds_payments").count()
    # Another run finds every day logged and writes none.
    again = incremental.incremental_payments(spark, odd_dir, folder, after_write=stop_on_third)
    assert len(seen) == 3 and again.count() == stored.count()


def test_incremental_load_follows_an_input_that_changes(spark, odd_dir):
    raw = Catalog(spark, odd_dir).raw("fds_payments")
    folder, written = fresh_folder(), []

    def load(rows):
        def stage(df):
            return stage_payments(ingest.classify_payments(df))

        return incremental.load_incrementally(rows, "recu_le", stage, "recu_le", folder, after_write=written.append)

    days = sorted(r[0] for r in raw.select(F.to_date("recu_le")).where("recu_le is not null").distinct().collect())
    middle = days[len(days) // 2]
    day = F.to_date("recu_le")
    # First only half of the middle day has arrived; then all days; then the oldest ones have left the input.
    load(raw.where((day < F.lit(middle)) | ((day == F.lit(middle)) & (F.hour("recu_le") < 12))))
    full = load(raw)
    assert full.count() == raw.count()
    assert same_content(stored_payment_facts(full), Catalog(spark, odd_dir).payments())
    writes = len(written)
    later = load(raw.where(day >= F.lit(days[10])))
    assert len(written) == writes and later.count() == raw.count()


def test_loads_follow_values_corrected_in_place(spark, odd_dir):
    """Amounts of one day change while every day keeps its number of rows."""
    tables = fresh_folder()
    folder, written = fresh_folder(), []
    cat = Catalog(spark, odd_dir)
    raw = cat.raw("fds_payments")
    days = sorted(r[0] for r in raw.select(F.to_date("recu_le")).where("recu_le is not null").distinct().collect())
    late = F.to_date("recu_le") > F.lit(days[len(days) // 2])

    def deliver(rows, mode, keep):
        # One file for each half of the time, as extracts are delivered; only the second is replaced.
        rows.where(keep).coalesce(1).write.mode(mode).parquet(f"{tables}/fds_payments.parquet/half={'b' if keep is late else 'a'}")

    deliver(raw, "errorifexists", late)
    deliver(raw, "errorifexists", ~late | F.col("recu_le").isNull())
    first = incremental.incremental_payments(spark, tables, folder, after_write=written.append)
    assert same_content(stored_payment_facts(first), cat.payments())
    corrected = F.when(F.to_date("recu_le") == F.lit(days[-1]), F.lit("4.5")).otherwise(F.col("montant"))
    deliver(raw.withColumn("montant", corrected), "overwrite", late)
    again = incremental.incremental_payments(spark, tables, folder, after_write=written.append)
    assert written[1:] == [[str(days[-1])]]
    assert same_content(stored_payment_facts(again), ingest.valid_payments(raw.withColumn("montant", corrected)))


def test_upsert_follows_days_that_grow(spark, odd_dir):
    raw = Catalog(spark, odd_dir).raw_snapshots()
    folder = fresh_folder()
    table, loaded = current_table(spark, fresh_folder()), incremental.DayTable(spark, folder)

    def stage(df):
        return stage_snapshots(ingest.classify_snapshots(df))

    def merge(rows):
        stored = incremental.load_incrementally(rows, "publie_le", stage, "published", folder)
        return merge_days(table, loaded, stored.schema)

    # At first half of the offices have published, on half of the days.
    days = sorted(r[0] for r in raw.select(F.to_date("publie_le")).where("publie_le is not null").distinct().collect())
    assert merge(raw.where((F.col("office") % 2 == 0) & (F.to_date("publie_le") <= F.lit(days[len(days) // 2]))))
    assert merge(raw)
    assert same_content(table.read().select(*CURRENT_COLUMNS), current_snapshots(Catalog(spark, odd_dir).snapshots()))
    # Without a change nothing is merged or written.
    version = table.current()["version"]
    assert merge(raw) == [] and current_table(spark, table.path).current()["version"] == version


def test_micro_batches_merge_once_in_any_split(spark, odd_dir):
    facts = Catalog(spark, odd_dir).snapshots()
    table = current_table(spark, fresh_folder())
    for epoch in range(3):
        assert merge_batch(table, facts.where(F.coalesce(F.col("office"), F.lit(0)) % 3 == epoch), epoch)
    assert same_content(table.read().select(*CURRENT_COLUMNS), current_snapshots(facts))
    assert merge_batch(current_table(spark, table.path), facts, 2) is False


def test_stream_rerun_neither_loses_nor_repeats(spark, odd_dir):
    from aidlens.plans.snapshots import snapshot_upsert
    from aidlens.streaming import jobs

    first = jobs.payments_stream_weekly(spark, odd_dir)
    second = jobs.payments_stream_weekly(spark, odd_dir)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect()))
    streamed = jobs.snapshot_stream_upsert(spark, odd_dir)
    batch = snapshot_upsert(spark, odd_dir)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_refresh_stopped_midway_then_rerun_gives_the_same_tables(spark, small_dir):
    from aidlens.plans.load import payments_table

    def stop_after_payments(step):
        if step == "payments":
            raise Stop(step)

    with pytest.raises(Stop):
        reports.dashboard_refresh(spark, small_dir, after_step=stop_after_payments)
    rerun = reports.dashboard_refresh(spark, small_dir)
    clean = reports.all_territories_report(spark, small_dir)
    assert rerun.exceptAll(clean).count() == 0 and clean.exceptAll(rerun).count() == 0
    facts = stored_payment_facts(payments_table(spark, small_dir).read())
    expected = Catalog(spark, small_dir).payments()
    assert facts.exceptAll(expected).count() == 0 and expected.exceptAll(facts).count() == 0


def test_late_cutoff_emits_each_closed_week_once(spark, odd_dir):
    from aidlens.session import job_folder
    from aidlens.sources.store import PartitionedTable, VersionedTable
    from aidlens.streaming import jobs

    result = jobs.payments_stream_late_cutoff(spark, odd_dir)
    table = VersionedTable(spark, f"{job_folder(spark, odd_dir, 'payments_stream_late_cutoff')}/weeks")
    emitted = jobs.emitted_weeks(spark, table)
    closed = jobs.closed_weeks(table.read()).select("week_start", "sector", "amount", "n_lines")
    assert emitted is not None
    assert emitted.groupBy("week_start", "sector").count().where("count > 1").count() == 0
    got = {(r.week_start, r.sector): (float(r.amount), r.n_lines) for r in emitted.collect()}
    want = {(r.week_start, r.sector): (float(r.amount), r.n_lines) for r in closed.collect()}
    assert got == want
    on_time = {(r.week_start, r.sector): (r.amount, r.n_lines) for r in result.collect()}
    assert all(on_time[k] == v for k, v in got.items())
