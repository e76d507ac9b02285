"""Near-duplicate vectors by product quantisation.

Unit vectors are dealt to coarse lists by their nearest centre, and what is left after the
centre is coded by the nearest codewords of a few subspaces. A vector searches every list that
can hold a partner: by the triangle inequality those whose centre is not much farther than its
nearest one. Tables of distances to the codewords give an approximate distance to each code;
with the known error of the code, that rules out nearly all vectors and never a partner. The
rest is compared by exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aidlens.llm.components import smallest_reachable
from aidlens.llm.simhash_dedup import roots_of
from aidlens.llm.steps import stored

COSINE = 0.98
SAMPLE = 20_000  # distinct vectors, at most, that centres and codewords are fitted to
LISTS, PARTS, CODES = 64, 8, 32  # coarse lists, subspaces, codewords of each
HELD = 8192  # own vectors of a list that one task holds, about
BLOCK, PAIRS = 512, 1 << 17  # vectors that search together, and pairs that are compared together


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all centres."""
    return np.maximum((points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1), 0)


def fit(points: np.ndarray, count: int, rounds: int = 12, seed: int = 3) -> np.ndarray:
    """At most ``count`` centres of ``points`` by k-means."""
    centres = np.random.default_rng(seed).permutation(points)[:count]
    for _ in range(rounds):
        own = nearest(points, centres).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        sizes = np.bincount(own, minlength=len(centres))[:, None]
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres)
    return centres


class Quantizer:
    """Coarse centres and, for each subspace of what they leave, codewords."""

    def __init__(self, sample: np.ndarray):
        self.centres = fit(sample, LISTS)
        self.apart = np.sqrt(nearest(self.centres, self.centres))
        left = sample - self.centres[nearest(sample, self.centres).argmin(1)]
        self.cuts = np.linspace(0, sample.shape[1], min(PARTS, sample.shape[1]) + 1).astype(int)
        self.words = [fit(left[:, a:b], CODES) for a, b in zip(self.cuts[:-1], self.cuts[1:], strict=True)]

    def encode(self, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(codes, distance between each vector and its code)."""
        parts = [left[:, a:b] for a, b in zip(self.cuts[:-1], self.cuts[1:], strict=True)]
        tables = [nearest(part, words) for part, words in zip(parts, self.words, strict=True)]
        codes = np.stack([table.argmin(1) for table in tables], 1)
        errors = sum(((part - words[code]) ** 2).sum(1) for part, words, code in zip(parts, self.words, codes.T, strict=True))
        return codes, np.sqrt(errors)

    def distances(self, left: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Distance of each query to each code, added up from table entries."""
        total = np.zeros((len(left), len(codes)))
        for (a, b), words, code in zip(zip(self.cuts[:-1], self.cuts[1:], strict=True), self.words, codes.T, strict=True):
            total += nearest(left[:, a:b], words)[:, code]
        return np.sqrt(total)


def unit_vectors(column: pa.Array) -> np.ndarray:
    """Rows of an Arrow list column as vectors of length 1."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    largest = np.abs(flat).max(1, keepdims=True)  # first, so that squares neither vanish nor overflow
    flat = flat / largest
    return flat / np.sqrt((flat**2).sum(1, keepdims=True))


def valid(vector: str = "embedding", label: str = "label") -> Column:
    """Whether a row can have partners: a label, and a finite vector that isn't zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(F.col(label).isNotNull() & ~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def deal(vectors: DataFrame, quantizer: Quantizer, radius: float) -> DataFrame:
    """(shard, list, own, node, copies, vector): each vector in its own list and in all others that it must search.

    A shard is one list of one label and one length of vectors.
    """

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                far = nearest(unit_vectors(batch.column("vector")), quantizer.centres)
                # The difference of two squared distances, over twice the distance of the
                # centres, is how far a vector lies from the border between their lists.
                reach = 2 * radius * quantizer.apart[far.argmin(1)] + 1e-9
                row, at = np.nonzero(far - far.min(1, keepdims=True) <= reach)
                taken = [batch.column(name).take(pa.array(row)) for name in ("group", "node", "copies", "vector")]
                own = pa.array(far.argmin(1)[row] == at)
                yield pa.RecordBatch.from_arrays([pa.array(at), own, *taken], ["list", "own", "group", "node", "copies", "vector"])

    dealt = vectors.mapInArrow(lists, "list long, own boolean, group long, node long, copies long, vector array<double>")
    return dealt.withColumn("shard", F.xxhash64("group", "list"))


def blocks(dealt: DataFrame) -> DataFrame:
    """``dealt`` with large lists cut into shards of about ``HELD`` own vectors; all others of the list search each of them."""
    large = dealt.where("own").groupBy("shard").agg(F.ceil(F.count("*") / HELD).alias("blocks")).where("blocks > 1")
    counted = dealt.join(F.broadcast(large), "shard", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    return (
        counted.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumn("own", F.col("own") & (F.pmod(F.xxhash64(F.lit(1), "node"), "blocks") == F.col("block")))
        .withColumn("shard", F.xxhash64("shard", "block"))
        .drop("block", "blocks")
    )


class Block:
    """Own vectors of a shard, which others search batch by batch."""

    def __init__(self, rows: pa.Table, quantizer: Quantizer, cosine: float, radius: float):
        rows = rows.combine_chunks()
        self.quantizer, self.cosine, self.units = quantizer, cosine, unit_vectors(rows.column("vector").chunk(0))
        self.node, self.copies = rows.column("node").to_numpy(), rows.column("copies").to_numpy()
        self.centre = quantizer.centres[rows.column("list")[0].as_py()]
        self.codes, error = quantizer.encode(self.units - self.centre)
        self.reach = radius + error + 1e-9
        self.found = np.zeros(len(self.units), np.int64)
        self.root = roots_of(len(self.units), self.links(self.units, self.found, own=True))

    def links(self, units: np.ndarray, found: np.ndarray, own: bool = False, first: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Links between own vectors that ``units`` make; counts partners in ``found`` and notes one in ``first``."""
        for at in range(0, len(units), BLOCK):
            near = self.quantizer.distances(units[at : at + BLOCK] - self.centre, self.codes) <= self.reach
            query, other = np.nonzero(near)
            query += at
            parts = [slice(start, start + PAIRS) for start in range(0, len(query), PAIRS)]
            exact = [np.einsum("ij,ij->i", units[query[part]], self.units[other[part]]) >= self.cosine for part in parts]
            fits = np.concatenate([*exact, np.empty(0, bool)])
            if own:
                fits &= query != other
            query, other = query[fits], other[fits]
            np.add.at(found, query, self.copies[other])
            if first is None:
                yield query, other
            else:
                first[query] = other
                yield first[query], other

    def search(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        """(a, b, n) of the vectors of other blocks or lists that have partners here."""
        found, first = np.zeros(rows.num_rows, np.int64), np.zeros(rows.num_rows, np.int64)
        before = (np.arange(len(self.root)), self.root)
        self.root = roots_of(len(self.root), chain([before], self.links(unit_vectors(rows.column("vector")), found, first=first)))
        linked = np.flatnonzero(found)
        return self.batch(rows.column("node").to_numpy()[linked], self.node[first[linked]], found[linked])

    def own(self) -> pa.RecordBatch:
        """(a, b, n) of the own vectors, once all others have searched."""
        return self.batch(self.node, self.node[self.root], self.found)

    @staticmethod
    def batch(*columns: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["a", "b", "n"])


def partners(dealt: DataFrame, quantizer: Quantizer, cosine: float, radius: float) -> DataFrame:
    """(a, b, n): for each vector the partners found in one block, by number, and one link to a vector it reaches there."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, block = None, [], None

        def built() -> Block | None:
            return Block(pa.Table.from_batches(held), quantizer, cosine, radius) if held else None

        for batch in batches:
            shards, own = batch.column("shard").to_numpy(), np.asarray(batch.column("own"))
            cuts = np.flatnonzero((np.diff(shards) != 0) | (np.diff(own.astype(np.int8)) != 0)) + 1
            for begin, end in pairwise([0, *cuts.tolist(), len(shards)] if len(shards) else []):
                part = batch.slice(begin, end - begin)
                if shards[begin] != shard:
                    if block := block or built():
                        yield block.own()
                    shard, held, block = shards[begin], [], None
                if own[begin]:  # they come first
                    held.append(part)
                elif block := block or built():
                    yield block.search(part)
        if block := block or built():
            yield block.own()

    sorted_ = blocks(dealt).repartition("shard").sortWithinPartitions("shard", F.desc("own"), "node")
    return sorted_.mapInArrow(search, "a long, b long, n long")


def near_vectors(spark: SparkSession, vectors: DataFrame, cosine: float = COSINE, sample: int = SAMPLE) -> DataFrame:
    """Return one row per row of ``vectors`` (vec_id, embedding, label) with its links and its group.

    Vectors link if their labels are equal and their cosine, in double precision, is ``cosine`` or
    more. A null label, a null or zero vector, and one with null or non-finite components link
    with nothing; vectors of different lengths don't link. ``n_links`` counts the other rows that
    a row links with, ``component_id`` is the smallest ``vec_id`` it reaches, and that one is
    ``kept``. Every vector is indexed; centres and codewords are fitted to at most ``sample``.
    Other columns are left out. Columns: vec_id, n_links, component_id, kept.
    """
    fine = valid()
    rows = vectors.select("vec_id", F.when(fine, F.col("embedding").cast("array<double>")).alias("vector"), F.when(fine, F.col("label")).alias("label"))
    # Rows with the same label and vector are one node; the hash is wide enough to name it.
    node = F.when(F.col("vector").isNotNull(), F.xxhash64("label", "vector")).alias("node")
    named = rows.select("vec_id", "vector", F.xxhash64("label", F.size("vector")).alias("group"), node)
    nodes = stored(
        spark,
        named.where("node is not null")
        .groupBy("node")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("least"), F.first("group").alias("group"), F.first("vector").alias("vector")),
    )
    radius = float(np.sqrt(2 - 2 * cosine))
    found = []
    for size in [row[0] for row in nodes.select(F.size("vector")).distinct().collect()]:
        same = nodes.where(F.size("vector") == size)
        drawn = same.orderBy(F.xxhash64("node")).limit(sample).select("vector").toArrow()
        quantizer = Quantizer(unit_vectors(drawn.column("vector").combine_chunks()))
        found.append(partners(deal(same, quantizer, radius), quantizer, cosine, radius))
    none = spark.createDataFrame([], "a long, b long, n long")
    links = stored(spark, reduce(DataFrame.union, found, none))
    roots = smallest_reachable(spark, links.select("a", "b"))
    rooted = nodes.join(roots.withColumnRenamed("node", "linked"), F.col("node") == F.col("linked"), "left").select(
        "node", "copies", "least", F.coalesce("root", "node").alias("root")
    )
    groups = rooted.groupBy("root").agg(F.min("least").alias("first")).withColumn("odd", F.col("root") % 2)
    members = rooted.withColumn("odd", F.col("root") % 2).join(groups, ["root", "odd"]).select("node", "copies", "first")
    totals = links.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    answers = members.join(totals, "node").withColumn("odd", F.col("node") % 2)
    return (
        named.select("vec_id", "node", (F.col("node") % 2).alias("odd"))
        .join(answers, ["node", "odd"], "left")
        .select(
            "vec_id",
            F.coalesce(F.col("n") + F.col("copies") - 1, F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("first", "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicates among all vectors of ``embeddings``."""
    return near_vectors(spark, spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
