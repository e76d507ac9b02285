"""Connected components of a large graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidlens.llm.steps import stored


MANY = 1_000_000  # links that one task may hold; up to so many in all, no node needs care


def beside_least(links: DataFrame, total: int, many: int) -> DataFrame:
    """``links`` with ``low``, the smallest ``b`` among those of the same ``a``.

    A node with a large share of all links would send them all to one task. There can only be
    few such nodes, so their minima are broadcast instead, and their links stay where they are.
    """
    least = links.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("n"))
    if total <= many:
        return links.join(least.drop("n"), "a")
    large = least.where(F.col("n") > max(many, total) / 1000).select("a", F.col("low").alias("lowest"))
    marked = links.join(F.broadcast(large), "a", "left")
    others = marked.where("lowest is null").drop("lowest").join(least.drop("n"), "a")
    return marked.where("lowest is not null").withColumnRenamed("lowest", "low").unionByName(others)


def smallest_reachable(spark: SparkSession, links: DataFrame, many: int = MANY) -> DataFrame:
    """Return (node, root): the smallest node that each linked node reaches.

    ``links`` has columns ``a`` and ``b`` of one ordered type; a link holds both ways. Links of
    a node to itself and repeated links do no harm; a node without other links has no row.
    Links are rewired in turns: larger neighbours move to the smallest neighbour, then smaller
    ones do, until every node hangs on its root. Only minima per node are gathered, so a node
    may have any number of links.
    """
    edges = stored(
        spark, links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    seen, total = None, edges.count()
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        known = beside_least(both, 2 * total, many).withColumn("low", F.least("a", "low"))
        far = known.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        near = beside_least(far.where("a <> b").distinct(), 2 * total, many)
        edges = stored(
            spark,
            near.select("a", F.col("low").alias("b"))
            .union(near.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")))
            .distinct(),
        )
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen, total = state, state[0]
