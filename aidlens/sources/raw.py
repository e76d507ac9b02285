"""Readers of the raw extracts.

Every text column is read as a string, with its leading zeros, letters and
missing-value tokens intact; typing happens later (``aidlens.sources.ingest``).
Tables are read with a fixed schema so a column is always bound by name.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_SCHEMAS = {
    "geo_regions": "reg string, cheflieu string, tncc string, ncc string, nccenr string, libelle string",
    "geo_departments": (
        "dep string, reg string, cheflieu string, tncc string, ncc string, nccenr string, libelle string"
    ),
    "naf_sectors": (
        "code_naf string, libelle_naf string, code_section string, libelle_section string, couleur string"
    ),
    "fds_payments": (
        "id_ligne bigint, date_paiement string, reg string, dep string, code_section string, "
        "code_naf string, montant string, nombre string, recu_le timestamp_ntz"
    ),
    "pge_snapshots": (
        "id_etablissement bigint, date string, reg string, dep string, section_naf string, "
        "montant string, nombre string, publie_le timestamp_ntz"
    ),
    "report_snapshots": (
        "id_service bigint, date string, reg string, dep string, section_naf string, "
        "montant string, nombre string, publie_le timestamp_ntz"
    ),
    "cpsti_snapshots": (
        "id_caisse bigint, date string, reg string, dep string, section_naf string, "
        "montant string, nombre string, publie_le timestamp_ntz"
    ),
}

# The three cumulative feeds: programme name, table and its office id column.
SNAPSHOT_FEEDS = (
    ("loans", "pge_snapshots", "id_etablissement"),
    ("deferrals", "report_snapshots", "id_service"),
    ("grants", "cpsti_snapshots", "id_caisse"),
)

# Raw text columns of the fact tables, used by profiling jobs.
FACT_TEXT_COLUMNS = {
    "fds_payments": ("date_paiement", "reg", "dep", "code_section", "code_naf", "montant", "nombre"),
    "pge_snapshots": ("date", "reg", "dep", "section_naf", "montant", "nombre"),
    "report_snapshots": ("date", "reg", "dep", "section_naf", "montant", "nombre"),
    "cpsti_snapshots": ("date", "reg", "dep", "section_naf", "montant", "nombre"),
}


# Column that ``Catalog.with_files`` adds: the input file of a row, its size and its time of change.
FILE = "file__"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


REFERENCE_TABLES = ("geo_regions", "geo_departments", "naf_sectors")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw Parquet table of ``tables_dir`` with its fixed schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_csv_text(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a CSV export with a header, every column as text, and bind its columns by name.

    Columns missing from the file come back as NULL; extra columns are ignored.
    Empty fields read as NULL, which the missing-value rules treat alike. Quotes inside
    quoted fields are doubled. Only the small reference tables may hold line breaks
    inside quotes: reading those keeps Spark from splitting a file.
    """
    options = {"header": True, "encoding": "UTF-8", "escape": '"', "multiLine": name in REFERENCE_TABLES}
    raw = spark.read.options(**options).csv(path)
    fields = [f.strip().split(" ") for f in RAW_SCHEMAS[name].split(",")]
    present = set(raw.columns)
    return raw.select(
        *[
            (F.col(f"`{n}`") if n in present else F.lit(None)).cast(t).alias(n)
            for n, t in fields
        ]
    )


def read_snapshot_feeds(read: Callable[[str], DataFrame]) -> DataFrame:
    """The three snapshot feeds as one raw table tagged by ``programme``, office id as ``office``.

    ``read`` returns the raw table of a name (for example ``Catalog.raw``).
    """
    common = ["date", "reg", "dep", "section_naf", "montant", "nombre", "publie_le"]
    parts = []
    for programme, table, office in SNAPSHOT_FEEDS:
        raw = read(table)
        named = [FILE] if FILE in raw.columns else []
        parts.append(raw.select(F.lit(programme).alias("programme"), F.col(office).alias("office"), *common, *named))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def land_csv_exports(spark: SparkSession, csv_dir: str, out_dir: str, names: tuple[str, ...] | None = None) -> str:
    """Write the CSV exports ``<name>.csv`` of ``csv_dir`` as the Parquet tables ``<name>.parquet`` of ``out_dir``.

    Every column is read as text and bound by name (``read_csv_text``), then cast
    to the table's fixed schema, so the jobs run on ``out_dir`` unchanged.
    ``out_dir`` must not exist yet; nothing is replaced. Returns ``out_dir``.
    """
    for name in names or tuple(RAW_SCHEMAS):
        table = read_csv_text(spark, f"{csv_dir.rstrip('/')}/{name}.csv", name)
        table.write.mode("errorifexists").parquet(table_path(out_dir, name))
    return out_dir
