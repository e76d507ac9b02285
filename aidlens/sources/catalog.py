"""Typed views over a folder of raw tables.

``Catalog`` binds a session to a folder holding the raw tables and hands out
lazily typed DataFrames; nothing is read until an action runs, so Catalyst can
push filters and column pruning down into the Parquet scans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aidlens.sources import dimensions, ingest
from aidlens.sources.raw import FILE, read_csv_text, read_snapshot_feeds, read_table


class Catalog:
    """Typed views over the raw tables of ``tables_dir``.

    ``fmt`` is ``parquet`` (``<name>.parquet``) or ``csv`` (``<name>.csv`` CSV
    exports with a header, every column read as text and bound by name).
    """

    def __init__(self, spark: SparkSession, tables_dir: str, anchor_year: int = 2020, fmt: str = "parquet"):
        if fmt not in ("parquet", "csv"):
            raise ValueError(f"unknown table format {fmt!r}")
        self.spark = spark
        self.tables_dir = tables_dir
        self.anchor_year = anchor_year
        self.fmt = fmt

    def raw(self, name: str) -> DataFrame:
        if self.fmt == "csv":
            return read_csv_text(self.spark, f"{self.tables_dir.rstrip('/')}/{name}.csv", name)
        return read_table(self.spark, self.tables_dir, name)

    def with_files(self, name: str) -> DataFrame:
        """A raw table with the column ``FILE``: path, size and time of change of the file that a row comes from."""
        path, size, changed = F.col("_metadata.file_path"), F.col("_metadata.file_size"), F.col("_metadata.file_modification_time")
        named = F.struct(path.alias("path"), size.alias("size"), F.unix_micros(changed).alias("changed"))
        return self.raw(name).select("*", named.alias(FILE))

    def file_order(self) -> Column:
        """Sorts the rows of a small raw table as its files hold them."""
        if self.fmt == "csv":  # one file, read in one piece
            return F.monotonically_increasing_id()
        return F.struct("_metadata.file_name", "_metadata.row_index")

    # dimensions
    def departments(self) -> DataFrame:
        return self.raw("geo_departments")

    def regions(self) -> DataFrame:
        return self.raw("geo_regions")

    def geography(self) -> DataFrame:
        return dimensions.geography(self.departments(), self.regions())

    def sectors(self) -> DataFrame:
        return dimensions.sectors(self.raw("naf_sectors"))

    # payments
    def classified_payments(self) -> DataFrame:
        return ingest.classify_payments(self.raw("fds_payments"), self.anchor_year)

    def payments(self) -> DataFrame:
        """Valid typed payment facts (repeats kept)."""
        return ingest.payment_facts(self.classified_payments())

    # snapshots
    def raw_snapshots(self) -> DataFrame:
        return read_snapshot_feeds(self.raw)

    def classified_snapshots(self) -> DataFrame:
        return ingest.classify_snapshots(self.raw_snapshots())

    def snapshots(self, programme: str | None = None) -> DataFrame:
        """Valid typed snapshot facts of all programmes, or of one."""
        facts = ingest.snapshot_facts(self.classified_snapshots())
        return facts if programme is None else facts.where(F.col("programme") == F.lit(programme))
