"""Rounds of payments: when aid came to a department's activities, and how long it lasted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aidlens.sources.catalog import Catalog
from aidlens.sources.ingest import PAYMENT_FACTS_SQL

GAP_DAYS = 7


def rounds(payments: DataFrame, gap: int = GAP_DAYS) -> DataFrame:
    """Rounds of each (dep, code_naf): payment days that follow each other in less than ``gap`` days.

    Payments are summed per day first, so a busy department or activity has one row a day when its
    days are put in order.
    """
    key = ["dep", "code_naf"]
    days = payments.where(F.col("dep").isNotNull() & F.col("code_naf").isNotNull()).groupBy(*key, "paid_on")
    days = days.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("amount"), F.lit(0)).alias("amount"))
    w = Window.partitionBy(*key).orderBy("paid_on")
    begins = F.coalesce(F.datediff("paid_on", F.lag("paid_on").over(w)) >= gap, F.lit(True))
    numbered = days.withColumn("begins", begins.cast("int")).withColumn("round", F.sum("begins").over(w))
    return numbered.groupBy(*key, "round").agg(
        F.min("paid_on").alias("first_day"),
        F.max("paid_on").alias("last_day"),
        F.count(F.lit(1)).alias("n_days"),
        F.sum("n").alias("n_lines"),
        F.sum("amount").cast("double").alias("amount"),
    ).drop("round")


def payment_rounds(spark: SparkSession, tables_dir: str, gap: int = GAP_DAYS) -> DataFrame:
    """Rounds of payments per department and activity, separated by quiet days."""
    return rounds(Catalog(spark, tables_dir).payments(), gap)


PAYMENT_ROUNDS_SQL = f"""WITH {PAYMENT_FACTS_SQL},
p AS (SELECT * FROM payments WHERE dep IS NOT NULL AND code_naf IS NOT NULL),
starts AS (
  SELECT DISTINCT dep, code_naf, paid_on FROM p a WHERE NOT EXISTS (
    SELECT 1 FROM p b WHERE b.dep = a.dep AND b.code_naf = a.code_naf AND b.paid_on < a.paid_on AND b.paid_on > a.paid_on - {GAP_DAYS})
)
SELECT p.dep, p.code_naf, s.paid_on AS first_day, MAX(p.paid_on), COUNT(DISTINCT p.paid_on), COUNT(*),
       CAST(COALESCE(SUM(p.amount), 0) AS DOUBLE)
FROM p ASOF JOIN starts s ON p.dep = s.dep AND p.code_naf = s.code_naf AND p.paid_on >= s.paid_on
GROUP BY 1, 2, 3"""
