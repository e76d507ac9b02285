"""Estimates of what the latest payment weeks will hold once their late lines have arrived.

Lines arrive for months after the payment, so recent weeks look too small. Older weeks show how a
week fills up: of every later step of seven days, the number of lines that came in it is compared
with those that the same weeks held before. The steps that a recent week still has ahead,
multiplied, are what its amount is raised by. Lines are counted instead of amounts, as a few large
late amounts would sway the result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aidlens.functions.calendar import true_week_start
from aidlens.sources.catalog import Catalog

AS_OF = dt.datetime(2021, 3, 1)


def weeks_completed(payments: DataFrame, as_of: dt.datetime, n_weeks: int = 8) -> DataFrame:
    """(week_start, received, estimate) of the last ``n_weeks`` whole weeks before ``as_of``.

    Only lines that arrived before ``as_of`` count. ``age`` is the number of whole steps since a week
    began, ``step`` the one in which a line came. A week without lines gets zeros.
    """
    now = F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")
    week = F.unix_date(true_week_start(F.col("paid_on")))
    known = payments.where(F.col("recu_le") < now).where(F.col("amount").isNotNull())
    back = F.timestamp_diff("SECOND", F.col("recu_le"), now)
    seconds = (F.unix_date(now.cast("date")) - week) * 86_400 + (as_of.hour * 3600 + as_of.minute * 60 + as_of.second)
    age = F.floor(seconds / (7 * 86_400))
    # Bounded by the calendar from here on: weeks times steps.
    cells = (
        known.select("amount", week.alias("week"), age.alias("age"), F.greatest(age - F.floor(back / (7 * 86_400)), F.lit(0)).alias("step"))
        .where("age >= 1")
        .groupBy("week", "age", "step")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    )
    came = cells.where("step > 0").groupBy((F.col("step") - 1).alias("step")).agg(F.sum("n").alias("more"))
    held = cells.where("step < age").withColumn("step", F.explode(F.sequence("step", F.col("age") - 1)))
    growth = held.groupBy("step").agg(F.sum("n").alias("n")).join(came, "step", "left")
    ahead = Window.orderBy(F.desc("step"))  # one row for each step: bounded by the calendar
    factors = growth.select(F.col("step").alias("age"), F.exp(F.sum(F.log1p(F.coalesce("more", F.lit(0)) / F.col("n"))).over(ahead)).alias("factor"))
    last = as_of.date() - dt.timedelta(days=as_of.weekday() + 7)
    starts = [(last - dt.timedelta(days=7 * nth), nth + 1) for nth in range(n_weeks)]
    weeks = payments.sparkSession.createDataFrame(starts, "week_start date, age bigint")
    received = cells.groupBy("age").agg(F.sum("amount").cast("double").alias("received"))
    value = F.coalesce("received", F.lit(0.0))
    return weeks.join(received, "age", "left").join(factors, "age", "left").select(
        "week_start", value.alias("received"), (value * F.coalesce("factor", F.lit(1.0))).alias("estimate")
    )


def recent_weeks_completed(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Received and expected final amounts of the eight weeks before ``as_of``."""
    return weeks_completed(Catalog(spark, tables_dir).payments(), as_of)
