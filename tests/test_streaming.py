"""Streams fed several extract files, in one micro-batch or several: same totals as one batch.

The payment lines of the odd-rows table are split by arrival time into two
extract files for the test; the split is made up, the rows are not changed.
"""

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from aidlens.plans.snapshots import SNAPSHOT_UPSERT_SQL
from aidlens.session import job_folder
from aidlens.sources.raw import SNAPSHOT_FEEDS
from aidlens.sources.store import VersionedTable
from aidlens.streaming import jobs

from .helpers import same_rows


def split_extracts(odd_dir):
    folder = tempfile.mkdtemp(prefix="aidlens-extracts-")
    table = pq.read_table(os.path.join(odd_dir, "fds_payments.parquet")).sort_by("recu_le")
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(folder, "fds_payments-1.parquet"))
    pq.write_table(table.slice(half), os.path.join(folder, "fds_payments-2.parquet"))
    for name in ("geo_departments", "geo_regions", "naf_sectors"):
        pq.write_table(pq.read_table(os.path.join(odd_dir, f"{name}.parquet")), os.path.join(folder, f"{name}.parquet"))
    return folder


def test_two_extracts_give_the_one_batch_totals(spark, odd_dir):
    folder = split_extracts(odd_dir)
    weekly = jobs.payments_stream_weekly(spark, folder)
    cutoff = jobs.payments_stream_late_cutoff(spark, folder, batch_bytes=1)
    # One-batch totals over the original table.
    ok_w, _, _ = same_rows(weekly, jobs.PAYMENTS_STREAM_WEEKLY_SQL, odd_dir)
    ok_c, _, _ = same_rows(cutoff, jobs.PAYMENTS_STREAM_LATE_CUTOFF_SQL, odd_dir)
    assert ok_w and ok_c
    table = VersionedTable(spark, f"{job_folder(spark, folder, 'payments_stream_late_cutoff')}/weeks")
    assert table.meta()["epoch"] == 1  # a file each, counted from 0
    totals = VersionedTable(spark, f"{job_folder(spark, folder, 'payments_stream_weekly')}/totals")
    assert totals.meta()["epoch"] == 0  # both files together
    emitted = jobs.emitted_weeks(spark, table)
    assert emitted is not None
    assert emitted.groupBy("week_start", "sector").count().where(F.col("count") > 1).count() == 0
    closed = jobs.closed_weeks(table.read()).select("week_start", "sector").distinct().count()
    assert emitted.count() == closed


def test_snapshot_files_update_the_current_table(spark, odd_dir):
    folder = tempfile.mkdtemp(prefix="aidlens-extracts-")
    for _, name, _ in SNAPSHOT_FEEDS:
        table = pq.read_table(os.path.join(odd_dir, f"{name}.parquet")).sort_by("publie_le")
        third = table.num_rows // 3 + 1
        for part in range(3):
            pq.write_table(table.slice(part * third, third), os.path.join(folder, f"{name}-{part}.parquet"))
    streamed = jobs.snapshot_stream_upsert(spark, folder, batch_bytes=1)
    ok, got, expected = same_rows(streamed, SNAPSHOT_UPSERT_SQL, odd_dir)
    assert ok, (len(got), len(expected))
