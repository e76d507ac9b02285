"""Payments that were taken back: which payment each reversal cancels, and the facts without both.

A reversal cancels the latest payment of the opposite amount that is still open, for the same
department, sector and activity. Payments and reversals so behave like opening and closing
brackets: each payment raises the number of open payments by one, each reversal lowers it. A
reversal closes the payment that last raised the number to where the reversal found it. Both are
neighbours among the lines that cross this level, so windows find all pairs at once.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aidlens.plans.series import first_delivery
from aidlens.session import job_folder
from aidlens.sources.catalog import Catalog
from aidlens.sources.ingest import PAYMENT_FACT_COLUMNS
from aidlens.sources.store import VersionedTable

SAME = ("dep", "sector", "code_naf", "size")  # what a payment and its reversal share; size: the amount without its sign
BLOCK = 1_000_000  # line ids that are counted together, so at most as many lines


def levels(lines: DataFrame) -> DataFrame:
    """``lines`` with the number of open payments that each one reaches (a payment) or leaves (a reversal).

    Lines are counted by day and block of ids first; only these counts are summed up in one
    place per ``SAME``. So an amount that very many payments share is spread over tasks.
    """
    turn = (*SAME, "paid_on", "reversal", "block")
    lines = lines.withColumn("block", F.floor(F.col("id_ligne") / BLOCK))
    counted = lines.groupBy(*turn).agg(F.sum(F.when(F.col("reversal"), -1).otherwise(1)).alias("change"))
    earlier = Window.partitionBy(*SAME).orderBy("paid_on", "reversal", "block").rowsBetween(Window.unboundedPreceding, -1)
    before = counted.select(*turn, F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before"))
    nth = F.row_number().over(Window.partitionBy(*turn).orderBy("id_ligne"))
    return lines.join(before, list(turn)).withColumn("level", F.col("before") + F.when(F.col("reversal"), 1 - nth).otherwise(nth))


def signed_lines(facts: DataFrame) -> DataFrame:
    """Payments and reversals among ``facts``, with the size of their amount."""
    return facts.where(F.col("amount") != 0).select(
        "id_ligne", "paid_on", "dep", "sector", "code_naf", "amount", F.abs("amount").alias("size"), (F.col("amount") < 0).alias("reversal")
    )


def reversible_lines(facts: DataFrame) -> DataFrame:
    """Reversals and the payments of their kind. Most payments have no reversal of their kind."""
    lines = signed_lines(facts)
    kinds = lines.where("reversal").select(*SAME).distinct()
    return lines.join(kinds, list(SAME), "left_semi").select("id_ligne", "paid_on", *SAME, "reversal")


def reversed_payments(facts: DataFrame) -> DataFrame:
    """One row per reversal of ``facts`` (one row per id_ligne), with the payment that it cancels, or nulls."""
    reversals = signed_lines(facts).where("reversal")
    crossing = levels(reversible_lines(facts))
    order = Window.partitionBy(*SAME, "level").orderBy("paid_on", "reversal", "id_ligne")
    paired = crossing.select("id_ligne", "reversal", F.lag(F.struct("id_ligne", "paid_on")).over(order).alias("payment"))
    paired = paired.where("reversal").select(F.col("id_ligne").alias("reversal_id"), "payment")
    named = reversals.select(F.col("id_ligne").alias("reversal_id"), F.col("paid_on").alias("reversed_on"), "dep", "sector", "code_naf", "amount")
    return named.join(paired, "reversal_id", "left").select(
        *named.columns, F.col("payment.id_ligne").alias("payment_id"), F.col("payment.paid_on").alias("paid_on")
    )


def kept_payments(facts: DataFrame, cancelled: DataFrame) -> DataFrame:
    """``facts`` without the pairs of ``reversed_payments``; reversals that cancel nothing stay."""
    pairs = cancelled.where(F.col("payment_id").isNotNull())
    return facts.join(pairs.select(F.explode(F.array("payment_id", "reversal_id")).alias("id_ligne")), "id_ligne", "left_anti")


def net_payments_table(spark: SparkSession, tables_dir: str) -> VersionedTable:
    """The stored payment facts without cancelled payments and their reversals."""
    return VersionedTable(spark, job_folder(spark, tables_dir, "payments_net"))


def payments_net_of_reversals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the payments that stayed paid; return each reversal with the payment that it cancels."""
    facts = first_delivery(Catalog(spark, tables_dir).payments())
    cancelled = VersionedTable(spark, job_folder(spark, tables_dir, "payment_reversals"))
    # Both are used more than once below, and each takes a shuffle of all lines. They grow with the input, so they stay on disk.
    reused = [rows.persist(StorageLevel.DISK_ONLY) for rows in (facts, reversible_lines(facts))]
    try:
        cancelled.publish(reversed_payments(facts))
        net_payments_table(spark, tables_dir).publish(kept_payments(facts, cancelled.read()).select(*PAYMENT_FACT_COLUMNS))
    finally:
        for rows in reused:
            rows.unpersist()
    return cancelled.read()
