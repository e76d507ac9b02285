"""Intermediate results that later steps of a job start from."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from aidlens.session import shared_root

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Within it, Spark deletes the shuffle files of a query as soon as the query is done."""
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEANUP, before)


def stored(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """``rows`` as a checkpoint in the shared folder: for small tables that change often."""
    shared_root(spark)
    with shuffles_dropped(spark):
        return rows.checkpoint()


def written(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """``rows`` as a compressed table in the shared folder: for large tables."""
    path = f"{shared_root(spark)}/aidlens/steps/{uuid.uuid4().hex}"
    with shuffles_dropped(spark):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
