"""Small raw tables that tests write themselves. All rows are made up."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import SparkSession

from aidlens.sources.raw import RAW_SCHEMAS, table_path

GEOGRAPHY = {
    "geo_regions": [(code, "x", "0", code, code, f"Region {code}") for code in ("R1", "R2", "R3")],
    "geo_departments": [(dep, reg, "x", "0", dep, dep, f"Dep {dep}") for dep, reg in (("01", "R1"), ("02", "R2"), ("2A", "R2"), ("2B", "R2"), ("2B", "R1"))],
    "naf_sectors": [("10.1A", "a", "C", "Making", "#1"), ("56.1A", "b", "I", "Eating", "#2"), ("47.1A", "c", "G", "Trade", "#3")],
}


def at(day: str, hour: int = 9) -> dt.datetime:
    return dt.datetime.fromisoformat(day) + dt.timedelta(hours=hour)


def payment(number: int, paid: str | None, dep: str | None, amount: str | None, arrived: str, reg: str | None = "R1", sector: str | None = "C",
            naf: str | None = "10.1A", count: str | None = "1") -> tuple:
    return (number, paid, reg, dep, sector, naf, amount, count, at(arrived))


def write_tables(spark: SparkSession, folder: str | None = None, mode: str = "errorifexists", **tables: list[tuple]) -> str:
    """Write ``tables`` by name, and empty or standard ones for the others unless the folder exists already."""
    rows = tables if folder else {name: [] for name in RAW_SCHEMAS} | GEOGRAPHY | tables
    folder = folder or tempfile.mkdtemp(prefix="aidlens-tables-")
    for name, content in rows.items():
        spark.createDataFrame(content, RAW_SCHEMAS[name]).coalesce(1).write.mode(mode).parquet(table_path(folder, name))
    return folder
