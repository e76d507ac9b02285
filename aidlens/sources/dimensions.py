"""Geography and sector dimensions.

Both are small reference tables (about a hundred departments, eighteen regions,
a few hundred activity codes) that do not grow with the facts. They are joined
to aggregated series, never to raw facts, and Spark's size-based planning
broadcasts them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REMAINDER_CODE = "Z"
REMAINDER_LABEL = "Autres sections NAF"


def geography(departments: DataFrame, regions: DataFrame) -> DataFrame:
    """Every distinct (dep, reg, label) of the departments with the label of its region.

    Codes compare exactly; a department listed with two labels gives two rows, a
    region without departments gives none, and a region code unknown to
    ``regions`` gives a NULL ``reg_label``.
    """
    deps = departments.select("dep", "reg", F.col("libelle").alias("dep_label")).distinct()
    regs = regions.select("reg", F.col("libelle").alias("reg_label")).distinct()
    return deps.join(regs, "reg", "left").select("dep", "reg", "dep_label", "reg_label")


def sectors(classification: DataFrame) -> DataFrame:
    """Distinct (sector, sector_label) pairs of the activity classification, text kept as is."""
    return classification.select(
        F.col("code_section").alias("sector"), F.col("libelle_section").alias("sector_label")
    ).distinct()


def region_codes(departments: DataFrame) -> DataFrame:
    """Region codes that have at least one department (the selectable regions)."""
    return departments.select("reg").where(F.col("reg").isNotNull()).distinct()


def department_codes(departments: DataFrame) -> DataFrame:
    """Distinct department codes (the selectable departments)."""
    return departments.select("dep").where(F.col("dep").isNotNull()).distinct()


def territories(departments: DataFrame) -> DataFrame:
    """Every selectable territory as (level, code): the nation, each region, each department."""
    national = departments.sparkSession.createDataFrame([("national", None)], "level string, code string")
    regional = region_codes(departments).select(F.lit("regional").alias("level"), F.col("reg").alias("code"))
    departmental = department_codes(departments).select(
        F.lit("departemental").alias("level"), F.col("dep").alias("code")
    )
    return national.unionByName(regional).unionByName(departmental)
