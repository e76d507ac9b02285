"""Territory pickers: the regions and departments a user can choose, in display order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aidlens.sources.catalog import Catalog


def region_choices(geo: DataFrame) -> DataFrame:
    """(value, label, position) per region that has a department.

    Regions are shown in the order of their smallest department code, which is
    the order of first appearance in a department file sorted by code.
    """
    per_region = geo.groupBy("reg").agg(F.min("reg_label").alias("label"), F.min("dep").alias("_first_dep"))
    # At most one row per region: a small, bounded window.
    w = Window.orderBy("_first_dep", "reg")
    return per_region.select(
        F.col("reg").alias("value"), "label", F.row_number().over(w).cast("int").alias("position")
    )


def department_choices(departments: DataFrame, order: Column) -> DataFrame:
    """(value, label, position) per department code.

    The label is that of the code's first row by ``order``; the position is the
    rank of the code in text order.
    """
    ordered = departments.select("dep", "libelle", order.alias("_row"))
    per_dep = ordered.groupBy("dep").agg(F.min_by("libelle", "_row").alias("label"))
    w = Window.orderBy("dep")
    return per_dep.select(F.col("dep").alias("value"), "label", F.row_number().over(w).cast("int").alias("position"))


def options(cat: Catalog, level: str) -> DataFrame:
    """Choices of one level; levels other than regional and departemental have none."""
    if level == "regional":
        return region_choices(cat.geography())
    if level == "departemental":
        return department_choices(cat.departments(), cat.file_order())
    return cat.spark.createDataFrame([], "value string, label string, position int")


def region_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The regions a user can pick, with label and display order."""
    return options(Catalog(spark, tables_dir), "regional")


def department_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The departments a user can pick, with label and display order."""
    return options(Catalog(spark, tables_dir), "departemental")


REGION_OPTIONS_SQL = """
WITH deps AS (SELECT DISTINCT dep, reg, libelle FROM geo_departments),
geo AS (SELECT d.dep, d.reg, r.libelle AS reg_label FROM deps d
        LEFT JOIN (SELECT DISTINCT reg, libelle FROM geo_regions) r ON d.reg = r.reg),
per AS (SELECT reg, min(reg_label) AS label, min(dep) AS first_dep FROM geo GROUP BY reg)
SELECT reg AS value, label, CAST(row_number() OVER (ORDER BY first_dep, reg) AS INTEGER) AS position FROM per
"""
