"""Ranked search for the documents that share the most telling terms with each query.

A document's score for a query sums, over the query's terms, the weight of the term times its
saturated number of occurrences, corrected for the document's length. Everything is computed in
integers, so scores are equal wherever they are computed.

All documents are read once to count terms; what they hold of the queries' terms is kept as an
index. Tasks then search the index in shards by MaxScore: the most a term can add to any
document of the shard tells when documents not met yet can't reach the best ones any more. Terms
are bounded in pairs: for each pair the list of documents with both is intersected beforehand,
and the largest joint impact found there is mostly well below the sum of both terms' maxima.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aidlens.llm.steps import written
from aidlens.llm.texts import read_documents, slices, utf8

BEST = 50  # documents returned for a query
QUERY_BYTES = 8 << 20  # texts of the queries that are answered together
SHARD = 4_000_000  # entries of the index that are searched together

# Digits, letters and all bytes beyond ASCII are parts of terms, A-Z in lower case; others end them.
TERM_BYTES = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if 48 <= byte <= 57 or 97 <= byte <= 122 or byte > 127 else 32 for byte in range(256)
)


def terms(text: bytes) -> list[bytes]:
    """The terms of a text in their order, repeats included."""
    return text.translate(TERM_BYTES).split()


def index(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, terms, times) of each row: all its terms, and how often it has those of ``numbers``."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in slices(batches):
            sizes, found, times, ends = [], [], [], [0]
            for text in utf8(batch.column("text")):
                words = terms(text)
                counts = Counter(map(number, words))
                counts.pop(None, None)
                sizes.append(len(words))
                found.extend(counts)
                times.extend(counts.values())
                ends.append(len(found))
            offsets = pa.array(ends, pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(values, kind)) for values, kind in ((found, pa.int32()), (times, pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "terms", "times"])

    key = docs.select("doc_id").schema[0].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(read, f"doc_id {key}, n long, terms array<int>, times array<long>")


def document_counts(indexed: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each of ``size`` terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(size, np.int64)
        for batch in batches:
            held += np.bincount(batch.column("terms").flatten(), minlength=size)
        term = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(held[term])], ["term", "df"])

    held = np.zeros(size, np.int64)
    for term, df in indexed.select("terms").mapInArrow(count, "term long, df long").groupBy("term").agg(F.sum("df")).collect():
        held[term] = df
    return held


class Shard:
    """The documents of a part of the index, by term, with the impact of the term on each."""

    def __init__(self, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, n_docs: int):
        order = np.argsort(term, kind="stable")
        doc, term, impact = doc[order], term[order], impact[order]
        found, starts = np.unique(term, return_index=True)
        ends = [*starts[1:], len(term)]
        self.lists = {int(t): (doc[a:b], impact[a:b]) for t, a, b in zip(found, starts, ends, strict=True)}
        self.most = {t: int(impacts.max()) for t, (_, impacts) in self.lists.items()}
        self.pairs: dict[tuple[int, int], int] = {}
        self.scores = np.zeros(n_docs, np.int64)

    def bound(self, pair: tuple[int, ...]) -> int:
        """The most that one or two terms add to a document."""
        if len(pair) == 1:
            return self.most[pair[0]]
        known = self.pairs.get(pair)
        if known is None:
            (docs, impacts), (others, more) = self.lists[pair[0]], self.lists[pair[1]]
            self.scores[docs] = impacts
            both = self.scores[others]
            joint = int((both + more)[both > 0].max(initial=0))
            self.scores[docs] = 0
            known = self.pairs[pair] = max(joint, self.most[pair[0]], self.most[pair[1]])
        return known

    def best(self, query: list[int], most: int) -> tuple[np.ndarray, np.ndarray]:
        """(documents, scores) that hold the ``most`` highest scores above 0, and all that are equal to the last."""
        held = sorted((t for t in query if t in self.lists), key=lambda t: (-self.most[t], t))
        pairs = sorted((tuple(sorted(held[at : at + 2])) for at in range(0, len(held), 2)), key=self.bound, reverse=True)
        rest = sum(map(self.bound, pairs))
        bar, scores, left = 1, self.scores, None  # ``left``: the documents that can still be among the best
        for pair in pairs:
            if left is None and rest < bar:  # documents not met yet can't reach the best any more
                left = np.flatnonzero(scores)
            for term in pair:
                docs, impacts = self.lists[term]
                if left is None:
                    scores[docs] += impacts
                else:
                    at = np.minimum(np.searchsorted(docs, left), len(docs) - 1)
                    scores[left] += np.where(docs[at] == left, impacts[at], 0)
            rest -= self.bound(pair)
            reached = scores if left is None else scores[left]
            if len(reached) >= most:
                bar = max(bar, int(np.partition(reached, len(reached) - most)[len(reached) - most]))
            if left is not None:
                left = self.drop(left, bar - rest)
        if left is None:
            left = np.flatnonzero(scores)
        left = self.drop(left, bar)
        found = scores[left]
        scores[:] = 0
        return left, found

    def drop(self, left: np.ndarray, least: int) -> np.ndarray:
        """The documents of ``left`` whose score is at least ``least``."""
        stays = self.scores[left] >= least
        self.scores[left[~stays]] = 0
        return left[stays]


def search_shard(batches: list[pa.RecordBatch], weights: np.ndarray, n_docs: int, length: int, queries: list[list[int]]) -> pa.RecordBatch:
    """(query, doc_id, score) of the best documents of a part of the index for each query."""
    table = pa.Table.from_batches(batches).combine_chunks()
    lists = table.column("terms").combine_chunks()
    term, times = lists.flatten().to_numpy(), table.column("times").combine_chunks().flatten().to_numpy()
    doc = np.repeat(np.arange(len(table)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    norm = 100 - 50 + 50 * table.column("n").to_numpy() * n_docs // max(1, length)
    impact = weights[term] * (1_000_000_000 * times // (1000 * times + 20 * norm[doc]))
    told = impact > 0
    shard = Shard(doc[told], term[told], impact[told], len(table))
    place = pc.rank(table.column("doc_id"), sort_keys="ascending", null_placement="at_end", tiebreaker="first").to_numpy()
    number, docs, scores = [], [], []
    for nth, query in enumerate(queries):
        found, score = shard.best(query, BEST)
        order = np.lexsort((place[found], -score))[:BEST]
        number.append(np.full(len(order), nth))
        docs.append(found[order])
        scores.append(score[order])
    ids = table.column("doc_id").combine_chunks().take(pa.array(np.concatenate(docs)))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(number)), ids, pa.array(np.concatenate(scores))], ["query", "doc_id", "score"])


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """Batches of the index, taken together up to ``SHARD`` entries."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch.column("terms").flatten())
        if size >= SHARD:
            yield held
            held, size = [], 0
    if held:
        yield held


def search_block(docs: DataFrame, block: list[tuple[int, bytes]]) -> DataFrame:
    """(query, rank, doc_id, score) for the queries of a block of (number, text)."""
    spark = docs.sparkSession
    texts = [sorted(set(terms(text))) for _, text in block]
    numbers = {term: nth for nth, term in enumerate(sorted(set().union(*texts)))}
    queries = [[numbers[term] for term in text] for text in texts]
    indexed = written(spark, index(docs, numbers))
    n_docs, length = indexed.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in document_counts(indexed, len(numbers))], np.int64)
    shared = spark.sparkContext.broadcast((weights, queries))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, queries = shared.value
        for held in shards(batches) if queries else ():
            yield search_shard(held, weights, n_docs, length, queries)

    key = docs.select("doc_id").schema[0].dataType.simpleString()
    found = indexed.where("n > 0").mapInArrow(search, f"query long, doc_id {key}, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    name = F.element_at(F.array(*[F.lit(number) for number, _ in block]).cast("array<long>"), (F.col("query") + 1).cast("int"))
    return found.withColumn("rank", rank).where(F.col("rank") <= BEST).select(name.alias("query"), "rank", "doc_id", "score")


def search(docs: DataFrame, queries: DataFrame) -> DataFrame:
    """Return the ``BEST`` highest-scoring rows of ``docs`` for each row of ``queries``.

    ``docs`` has doc_id and text, ``queries`` item_id and text. Rows that repeat both item_id and
    text are one query. Columns: item_id, rank (from 1), doc_id, score. Documents without a
    common term aren't returned, nor are queries without any such document; of equal scores the
    smallest doc_id comes first, null last. Each row of ``docs`` is a document of its own. Null
    texts have no terms. Queries are read in blocks of bounded size, and each block reads ``docs``.
    """
    spark = docs.sparkSession
    numbered = written(spark, queries.select("item_id", "text").distinct().withColumn("query", F.monotonically_increasing_id()))
    blocks, size = [[]], 0
    for number, text in numbered.select("query", "text").toLocalIterator():
        if size > QUERY_BYTES:
            blocks.append([])
            size = 0
        blocks[-1].append((number, (text or "").encode()))
        size += len(blocks[-1][-1][1])
    found = reduce(DataFrame.union, [search_block(docs, block) for block in blocks])
    return found.join(numbered.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score")


def benchmark_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that are most like each item of ``benchmark``."""
    return search(read_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
