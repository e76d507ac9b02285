"""Offices that report nearly the same totals under two ids.

The reports of an office are a set of (period, sector, amount). Two sets that are similar enough
must share one of the first few elements of each, whatever the common order of elements. Taking the
rarest first, offices meet only over reports that few others have, so no pair is missed and
common amounts bring nobody together. Offices with equal sets are compared as one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aidlens.plans.snapshots import snapshot_upsert

SIMILARITY = 0.8


def twin_reports(current: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Pairs of offices of a programme whose reports overlap by ``similarity`` or more.

    ``current`` has programme, office, period, sector and amount (``snapshots.current_snapshots``).
    Columns: programme, office (the smaller id), twin, n_common (reports that both have) and
    similarity (n_common divided by the reports that at least one has). Rows with a null amount or
    office don't count.
    """
    report = F.struct("period", "sector", F.col("amount").cast("decimal(18,2)").alias("amount")).alias("report")
    reports = current.where(F.col("amount").isNotNull() & F.col("office").isNotNull()).select("programme", "office", report)
    # An office has at most one report per date and sector: its set is bounded by the calendar.
    offices = reports.groupBy("programme", "office").agg(F.array_sort(F.collect_set("report")).alias("reports"))
    offices = offices.withColumn("same", F.sha2(F.to_json("reports"), 256))
    n = F.size("reports").alias("n")
    members = offices.select("programme", "same", "office", n)
    first = members.groupBy("programme", "same").agg(F.min("office").alias("office"), F.count("*").alias("copies"), F.max("n").alias("n"))
    # The first office of each set stands for it. Its list of reports stays where it was made; only ids travel to it.
    heads = offices.join(first.select("programme", "office"), ["programme", "office"])
    elements = heads.select("programme", "office", n, F.explode("reports").alias("report"))
    shared = elements.withColumn("holders", F.count("*").over(Window.partitionBy("programme", "report"))).where("holders > 1")
    # Counted from the most common element down, so that elements that nobody else has, the rarest, needn't be there.
    order = Window.partitionBy("programme", "office").orderBy(F.desc("holders"), F.desc("report"))
    ranked = shared.withColumn("nth", F.row_number().over(order))
    leading = ranked.where(F.col("nth") >= F.ceil(F.col("n") * similarity - 1e-9))
    one, other = leading.select("programme", "report", "office", "n"), leading.select("programme", "report", F.col("office").alias("twin"), F.col("n").alias("n2"))
    near = (F.col("office") < F.col("twin")) & (F.least("n", "n2") >= F.greatest("n", "n2") * similarity - 1e-9)
    # Merged, not broadcast: both sides grow with the number of offices.
    met = one.hint("merge").join(other, ["programme", "report"]).where(near).select("programme", "office", "twin").distinct()
    compared = met.join(offices.select("programme", "office", "same", "reports"), ["programme", "office"]).join(
        offices.select("programme", F.col("office").alias("twin"), F.col("same").alias("same2"), F.col("reports").alias("reports2")), ["programme", "twin"]
    )
    common, total = F.size(F.array_intersect("reports", "reports2")), F.size("reports") + F.size("reports2")
    pairs = compared.select("programme", "same", "same2", common.alias("n_common"), (common / (total - common)).alias("similarity"))
    alike = first.where("copies > 1").select("programme", "same", F.col("same").alias("same2"), F.col("n").alias("n_common"), F.lit(1.0).alias("similarity"))
    pairs = pairs.where(F.col("similarity") >= similarity).unionByName(alike)
    twins = members.select("programme", F.col("same").alias("same2"), F.col("office").alias("twin"))
    found = pairs.join(members.drop("n"), ["programme", "same"]).join(twins, ["programme", "same2"])
    return found.where((F.col("same") != F.col("same2")) | (F.col("office") < F.col("twin"))).select(
        "programme", F.least("office", "twin").alias("office"), F.greatest("office", "twin").alias("twin"),
        F.col("n_common").cast("long").alias("n_common"), "similarity",
    )


def office_twins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offices whose current snapshots nearly repeat those of another office. Totals of 0 don't count."""
    return twin_reports(snapshot_upsert(spark, tables_dir).where(F.col("amount") != 0))
