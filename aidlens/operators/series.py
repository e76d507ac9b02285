"""The series pipeline: scope, cells, top N with remainder, increments, labels.

Order matters and is fixed here: filter the territory, sum the cells, rank the
sectors over all periods, fold the others into one remainder code, take
increments of the folded running totals, then join labels. Every step takes
extra ``by`` columns, so one territory and all territories at once (by level
and code, and programme) run the same code.

Only ``cells`` sees fact-sized data; it is a hash aggregate with partial
(map-side) aggregation, so a hot sector or department is absorbed before the
shuffle. Everything after works on (territory, period, sector) cells.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aidlens.sources.dimensions import REMAINDER_CODE, REMAINDER_LABEL, department_codes, region_codes

LEVELS = ("national", "regional", "departemental")
MONEY = "decimal(18,2)"


def scope(facts: DataFrame, departments: DataFrame, level: str, code: str | None) -> DataFrame:
    """Facts of one territory.

    ``national``: every fact, including NULL and unknown territories.
    ``regional`` / ``departemental``: facts whose own ``reg`` / ``dep`` equals
    ``code`` exactly, and only when ``code`` is a region (among departments) or a
    department of the geography; otherwise no rows. Other levels raise.
    """
    if level == "national":
        return facts
    if level not in LEVELS:
        raise ValueError(f"unknown territory level {level!r}; expected one of {LEVELS}")
    if code is None:
        return facts.where(F.lit(False))
    key, known = ("reg", region_codes(departments)) if level == "regional" else ("dep", department_codes(departments))
    return facts.where(F.col(key) == F.lit(code)).join(known.where(F.col(key) == F.lit(code)), key, "left_semi")


def cells(facts: DataFrame, by: Sequence[str] = (), period: str = "period") -> DataFrame:
    """Sum of ``amount`` per (by, period, sector); rows with a NULL period or sector are dropped.

    NULL amounts are skipped and a group of only NULL amounts sums to 0.
    """
    keys = [*by, period, "sector"]
    return (
        facts.where(F.col(period).isNotNull() & F.col("sector").isNotNull())
        .groupBy(*keys)
        .agg(F.coalesce(F.sum("amount"), F.lit(0).cast(MONEY)).alias("amount"))
        .withColumnRenamed(period, "period")
    )


def top_sectors(cell_df: DataFrame, n: int = 5, by: Sequence[str] = ()) -> DataFrame:
    """The ``n`` sectors with the largest total over all periods, per ``by`` group.

    Ties go to the smaller sector code. Returns (by..., sector, rank).
    """
    totals = cell_df.groupBy(*by, "sector").agg(F.sum("amount").alias("total"))
    order = [F.col("total").desc(), F.col("sector").asc()]
    if not by:
        # One global top-n: Spark plans TakeOrderedAndProject (per-partition top-n, then merge).
        top = totals.orderBy(*order).limit(n)
        return top.select("sector", F.row_number().over(Window.orderBy(*order)).alias("rank"))
    w = Window.partitionBy(*by).orderBy(*order)
    return totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n).drop("total")


def top_n_with_rest(
    cell_df: DataFrame, n: int = 5, by: Sequence[str] = (), rest_code: str = REMAINDER_CODE
) -> DataFrame:
    """Keep the cells of the top ``n`` sectors; fold every other sector into ``rest_code`` per period.

    A period without any other sector gets no remainder row. A real sector coded
    ``rest_code`` is merged with the remainder, so each period has at most one
    such row.
    """
    top = top_sectors(cell_df, n, by).select(
        *[F.col(b).alias(f"_top_{b}") for b in by], F.col("sector").alias("_top_sector"), F.lit(True).alias("_top")
    )
    # Grouping columns may be NULL (the nation has no code), so they match null-safely.
    cond = cell_df["sector"] == top["_top_sector"]
    for b in by:
        cond = cond & cell_df[b].eqNullSafe(top[f"_top_{b}"])
    folded = cell_df.join(top, cond, "left").withColumn(
        "sector", F.when(F.col("_top"), F.col("sector")).otherwise(F.lit(rest_code))
    )
    return folded.groupBy(*by, "period", "sector").agg(F.sum("amount").alias("amount"))


def running_delta(series: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``delta`` = amount minus the amount at the sector's previous present period.

    The first period of a sector keeps its full amount; absent periods are not
    filled and negative deltas stay.
    """
    w = Window.partitionBy(*by, "sector").orderBy("period")
    return series.withColumn("delta", F.coalesce(F.col("amount") - F.lag("amount").over(w), F.col("amount")))


def label_sectors(
    series: DataFrame,
    sector_dim: DataFrame,
    rest_code: str = REMAINDER_CODE,
    rest_label: str = REMAINDER_LABEL,
) -> DataFrame:
    """Join every (code, label) pair of ``sector_dim`` to each row; remainder rows get ``rest_label``.

    A code with k labels gives k rows; an unknown code gives one row with a NULL label.
    """
    labels = sector_dim.select(F.col("sector").alias("_code"), "sector_label")
    joined = series.join(
        labels, (series["sector"] == labels["_code"]) & (series["sector"] != F.lit(rest_code)), "left"
    ).drop("_code")
    return joined.withColumn(
        "sector_label",
        F.when(F.col("sector") == F.lit(rest_code), F.lit(rest_label)).otherwise(F.col("sector_label")),
    )
