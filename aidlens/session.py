"""Spark session helpers and the shared folder where jobs keep their tables.

Jobs that write (ingest, reports, exports, incremental loads, upserts) keep their
tables under the folder named by ``spark.checkpoint.dir``: on a cluster that is a
shared, fault-tolerant file system every executor can reach, and it is also where
``DataFrame.checkpoint()`` cuts long lineages. The setting is read from the
session. Only a local-mode session without it gets a fresh temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[str, str] = {}

# Version of the on-disk layout of written tables; a new layout gets new folders.
LAYOUT = "v8"


def local_session(
    cores: int | str = "*", shuffle_partitions: int = 8, app: str = "aidlens", checkpoint_dir: str | None = None
) -> SparkSession:
    """A local-mode session with the settings the jobs expect (AQE on, UTC, no web UI)."""
    builder = SparkSession.builder
    if checkpoint_dir is not None:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return (
        builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        # Partitioned writes here hold a few partitions per task (status, programme):
        # write them concurrently instead of sorting each task's rows first.
        .config("spark.sql.maxConcurrentOutputFileWriters", "4")
        .getOrCreate()
    )


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Taken from ``spark.checkpoint.dir`` (or a checkpoint folder already set on the
    context). A local-mode session without one gets a new temporary folder, which
    also becomes its checkpoint folder; any other master without it is an error.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder; the jobs keep their tables there")
    key = sc.applicationId
    if key not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="aidlens-")
        sc.setCheckpointDir(os.path.join(_LOCAL_ROOTS[key], "checkpoints"))
    return _LOCAL_ROOTS[key]


def job_folder(spark: SparkSession, source_dir: str, job: str) -> str:
    """A stable folder for ``job`` run on the tables of ``source_dir``.

    The same inputs always map to the same folder, so a job that is stopped and run
    again finds what it already committed. A path with a scheme is taken as it is; a plain
    path counts from the working directory.
    """
    named = source_dir.rstrip("/") if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:/", source_dir) else os.path.abspath(source_dir)
    digest = hashlib.sha1(named.encode("utf-8")).hexdigest()[:12]
    return f"{shared_root(spark)}/aidlens/{LAYOUT}/{digest}/{job}"
