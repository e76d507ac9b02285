"""Quality scores of texts by regularised quadratic discriminant analysis.

A text is described by a few statistics of its bytes and words, put on a scale on which ordinary
texts are spread about evenly. Each class of labelled texts, good and poor, gets a normal
distribution over them. Its covariance is shrunk towards the spread that all classes share, so it
stays invertible with few labels or constant statistics. A text is scored by the difference of
its log densities, for which the inverse Cholesky factors are kept.

Means and covariances are sums over all labelled texts, added up in Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aidlens.llm.steps import written
from aidlens.llm.texts import read_documents, slices, utf8

SHRINK = 0.05  # least weight of the shared spread in a class's covariance
SHARE_FLOOR = 0.01  # added to shares before their logarithm is taken
POOR, GOOD = 0, 1

UPPER, DIGIT, STOP, BLANK, SYMBOL, LETTER = range(6)


def byte_kinds() -> np.ndarray:
    """One column for each kind of byte, with ones at its bytes."""
    kinds = np.full(256, SYMBOL)
    kinds[ord("A") : ord("Z") + 1] = UPPER
    kinds[ord("a") : ord("z") + 1] = LETTER
    kinds[128:] = LETTER
    kinds[ord("0") : ord("9") + 1] = DIGIT
    kinds[[ord(mark) for mark in ".,"]] = STOP
    kinds[[ord(" "), *range(0x09, 0x0E)]] = BLANK
    return np.eye(6)[kinds]


KINDS = byte_kinds()
WIDTH = 13


def statistics(text: bytes) -> np.ndarray:
    """The transformed statistics of one whole text."""
    times = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    kinds, size = times @ KINDS, max(1, len(text))
    words = text.split()
    n = max(1, len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words)) if words else np.zeros(1)
    seen = times[times > 0] / size
    shares = np.array(
        [
            kinds[UPPER] / max(1, kinds[UPPER] + kinds[LETTER]),
            kinds[DIGIT] / size,
            kinds[STOP] / size,
            kinds[SYMBOL] / size,
            sum(map(eq, words, words[1:])) / n,  # words that repeat the one before
            len(set(words)) / n,
            np.count_nonzero(lengths <= 2) / n,
            np.count_nonzero(lengths >= 12) / n,
        ]
    )
    lines = text.split(b"\n")
    more = [np.log1p(len(words)), np.log1p(lengths.mean()), np.log1p(lengths.std()), -(seen * np.log(seen)).sum(), len(set(lines)) / len(lines)]
    return np.concatenate((np.log(shares + SHARE_FLOOR), more))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return (doc_id, stats) for every row of ``docs``, from its whole text.

    A null text is an empty one. Repeated rows stay; other columns are left out.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = np.array([statistics(text) for text in utf8(batch.column("text"))])
            stats = pa.ListArray.from_arrays(pa.array(np.arange(0, rows.size + 1, WIDTH, np.int32)), pa.array(rows.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), stats], ["doc_id", "stats"])

    key = docs.select("doc_id").schema[0].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(describe, f"doc_id {key}, stats array<double>")


def matrix(column: pa.Array) -> np.ndarray:
    """The statistics of a batch, one row a text."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, WIDTH)


class Discriminant:
    """Normal distributions of the two classes; ``moments`` holds (number, sums, sums of products) of each."""

    def __init__(self, moments: dict[int, tuple[float, np.ndarray, np.ndarray]]):
        self.classes = []
        if len(moments) < 2:
            return
        total = sum(n for n, *_ in moments.values())
        means = {label: sums / n for label, (n, sums, _) in moments.items()}
        spreads = {label: products / n - np.outer(means[label], means[label]) for label, (n, _, products) in moments.items()}
        shared = np.diag(sum(moments[label][0] * np.diag(spreads[label]) for label in moments) / total + 1e-6)
        for label in (POOR, GOOD):
            n = moments[label][0]
            weight = max(SHRINK, WIDTH / (n + WIDTH))
            factor = np.linalg.cholesky((1 - weight) * spreads[label] + weight * shared)
            self.classes.append((means[label], np.linalg.inv(factor).T, np.log(n / total) - np.log(np.diag(factor)).sum()))

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Scores from 0 (poor) to 1 (good); 0.5 for all texts if labels of a class are missing.

        The difference of log densities is divided by the number of statistics, as these
        depend on each other; that changes neither the order of texts nor the side of 0.5.
        """
        if not self.classes:
            return np.full(len(stats), 0.5)
        poor, good = (rest - ((stats - mean) @ factor) ** 2 @ np.full(WIDTH, 0.5) for mean, factor, rest in self.classes)
        return 1 / (1 + np.exp(np.clip((poor - good) / WIDTH, -700, 700)))


def fit(labelled: DataFrame) -> Discriminant:
    """Learn from rows of (stats, label); ``label`` is 1 for good texts and 0 for poor ones, others don't count."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, WIDTH + 1, WIDTH + 1))
        for batch in batches:
            stats, label = matrix(batch.column("stats")), np.asarray(batch.column("label"))
            rows = np.column_stack((np.ones(len(stats)), stats))
            for which in (POOR, GOOD):
                sums[which] += rows[label == which].T @ rows[label == which]
        place = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(sums.ravel()[place])], ["place", "total"])

    known = labelled.where(F.col("label").isin(POOR, GOOD)).select("stats", F.col("label").cast("int").alias("label"))
    sums = np.zeros(2 * (WIDTH + 1) ** 2)
    for place, total in known.mapInArrow(add_up, "place long, total double").groupBy("place").agg(F.sum("total")).collect():
        sums[place] = total
    sums = sums.reshape(2, WIDTH + 1, WIDTH + 1)
    return Discriminant({label: (sums[label, 0, 0], sums[label, 0, 1:], sums[label, 1:, 1:]) for label in (POOR, GOOD) if sums[label, 0, 0]})


def score_texts(stats: DataFrame, model: Discriminant) -> DataFrame:
    """Return (doc_id, score) for every row of ``text_statistics``."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(matrix(batch.column("stats"))))], ["doc_id", "score"])

    return stats.select("doc_id", "stats").mapInArrow(score, f"doc_id {stats.schema['doc_id'].dataType.simpleString()}, score double")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all texts of ``documents``, learned from two thirds of the table ``labels``."""
    held_out: Column = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    stats = written(spark, text_statistics(read_documents(spark, tables_dir)))
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    model = fit(stats.where(~held_out).join(labels, "doc_id"))
    return score_texts(stats, model).select(
        "doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted")
    )
