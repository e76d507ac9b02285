"""Tables written by the jobs, published as immutable versions.

A job never overwrites or deletes: each run writes a new version folder and
then appends one commit record naming it. Readers take the newest committed
version. A run that stops part-way leaves an uncommitted folder nobody reads, so
running the job again gives the same table, with no duplicate and no missing
rows, and a reader never sees a half-written table.

Layout under the table folder::

    versions/<version>/...   data (Parquet, optionally partitioned)
    _commits/                one JSON record per published version

Old versions stay until an operator removes them with their own retention rule.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

COMMIT_SCHEMA = "version string, committed_at timestamp, table_schema string, partition_by string, meta string"


def read_records(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The JSON records under ``path``, or None if nothing was written there yet."""
    try:
        return spark.read.schema(schema).json(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


@contextmanager
def unsorted_partitions(spark: SparkSession, files: int = 16) -> Iterator[None]:
    """Tasks write up to ``files`` partitions side by side, instead of holding all their rows to sort them first.

    A number that the session has set itself is kept.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    if int(spark.conf.get(name)) > 0:
        yield
        return
    spark.conf.set(name, str(files))
    try:
        yield
    finally:
        spark.conf.unset(name)


def new_version() -> str:
    """A version id that sorts by creation time."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._current: dict | None = None

    def _commits(self) -> DataFrame | None:
        return read_records(self.spark, f"{self.path}/_commits", COMMIT_SCHEMA)

    def current(self) -> dict | None:
        """The newest commit record, or None before the first publish.

        Remembered after the first look; this object's own publishes update it.
        """
        if self._current is None:
            commits = self._commits()
            if commits is None:
                return None
            row = commits.orderBy(F.col("version").desc()).limit(1).collect()
            self._current = row[0].asDict() if row else None
        return self._current

    def publish(self, df: DataFrame, partition_by: tuple[str, ...] = (), meta: dict | None = None) -> str:
        """Write ``df`` as a new version, then commit it with ``meta``. Returns the version id.

        ``partition_by`` names columns of few values, such as a status.
        """
        version = new_version()
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        with unsorted_partitions(df.sparkSession):
            writer.parquet(f"{self.path}/versions/{version}")
        record = (version, json.dumps(df.schema.jsonValue()), ",".join(partition_by), json.dumps(meta or {}))
        commit = self.spark.createDataFrame(
            [record], "version string, table_schema string, partition_by string, meta string"
        ).select("version", F.current_timestamp().alias("committed_at"), "table_schema", "partition_by", "meta")
        commit.coalesce(1).write.mode("append").json(f"{self.path}/_commits")
        self._current = {
            "version": version,
            "committed_at": None,
            "table_schema": record[1],
            "partition_by": record[2],
            "meta": record[3],
        }
        return version

    def current_path(self) -> str | None:
        """Folder of the newest committed version (what an outside reader, such as a chart tool, opens)."""
        commit = self.current()
        return None if commit is None else f"{self.path}/versions/{commit['version']}"

    def meta(self) -> dict:
        """Metadata stored with the newest commit ({} before the first publish)."""
        commit = self.current()
        return json.loads(commit["meta"]) if commit and commit["meta"] else {}

    def read(self, version: str | None = None) -> DataFrame:
        """The newest committed version (or ``version``), with its original schema and column order."""
        commit = self.current() if version is None else self._find(version)
        if commit is None:
            raise FileNotFoundError(f"no committed version in {self.path}")
        schema = StructType.fromJson(json.loads(commit["table_schema"]))
        df = self.spark.read.schema(schema).parquet(f"{self.path}/versions/{commit['version']}")
        return df.select(*schema.fieldNames())

    def _find(self, version: str) -> dict | None:
        commits = self._commits()
        if commits is None:
            return None
        row = commits.where(F.col("version") == version).limit(1).collect()
        return row[0].asDict() if row else None


def partition_name(*values: Column) -> Column:
    """One text for a partition's values: each with its length in front, ``-`` for NULL, so no two partitions share it."""
    return F.concat(*[F.coalesce(F.concat(F.length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values])


def _name_of(values: list[str | None]) -> str:
    """``partition_name`` of known values."""
    return "".join("-" if v is None else f"{len(v)}:{v}" for v in values)


class PartitionedTable(VersionedTable):
    """A versioned table whose partitions can be replaced one by one.

    Each publish writes only the partitions it replaces, into a new version
    folder; the commit's manifest maps every partition to the version holding
    its current rows. Reading takes each partition from its version, with
    partition pruning, so a merge that touches a few partitions rewrites only
    those, and nothing is ever overwritten or deleted.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: tuple[str, ...]):
        super().__init__(spark, path)
        self.partition_by = partition_by

    @staticmethod
    def _key(values) -> str:
        return json.dumps([None if v is None else str(v) for v in values])

    def manifest(self) -> dict[str, str]:
        return self.meta().get("parts", {})

    def replace_partitions(self, df: DataFrame, keys: list[tuple], meta: dict | None = None) -> str:
        """Publish ``df`` as the new content of partitions ``keys`` (the values it holds); others stay."""
        keys = [self._key(k) for k in keys]
        version = new_version()
        # Rebalanced first, so that a partition gets few files.
        by_partition = df.hint("rebalance", *self.partition_by)
        by_partition.write.mode("errorifexists").partitionBy(*self.partition_by).parquet(f"{self.path}/versions/{version}")
        parts = {**self.manifest(), **{k: version for k in keys}}
        record = (version, json.dumps(df.schema.jsonValue()), ",".join(self.partition_by), json.dumps({**(meta or {}), "parts": parts}))
        commit = self.spark.createDataFrame(
            [record], "version string, table_schema string, partition_by string, meta string"
        ).select("version", F.current_timestamp().alias("committed_at"), "table_schema", "partition_by", "meta")
        commit.coalesce(1).write.mode("append").json(f"{self.path}/_commits")
        self._current = {"version": version, "committed_at": None, "table_schema": record[1],
                         "partition_by": record[2], "meta": record[3]}
        return version

    def read_partitions(self, keys: list[tuple] | None = None) -> DataFrame:
        """Rows of the given partitions (all when ``keys`` is None)."""
        commit = self.current()
        if commit is None:
            raise FileNotFoundError(f"no committed version in {self.path}")
        schema = StructType.fromJson(json.loads(commit["table_schema"]))
        wanted = None if keys is None else {self._key(k) for k in keys}
        by_version: dict[str, list[list]] = {}
        for key, version in self.manifest().items():
            if wanted is None or key in wanted:
                by_version.setdefault(version, []).append(json.loads(key))
        out = None
        for version, values in sorted(by_version.items()):
            # One list instead of a chain of conditions, which Spark can't take for hundreds of partitions.
            wanted_here = partition_name(*[F.col(c).cast("string") for c in self.partition_by]).isin([_name_of(v) for v in values])
            part = self.spark.read.schema(schema).parquet(f"{self.path}/versions/{version}").where(wanted_here)
            part = part.select(*schema.fieldNames())
            out = part if out is None else out.unionByName(part)
        if out is None:
            return self.spark.createDataFrame([], schema)
        return out

    def read(self, version: str | None = None) -> DataFrame:
        return self.read_partitions()
