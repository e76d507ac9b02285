"""Language identification by averaged subword embeddings.

A text is the average of the embeddings of its subwords: letter sequences inside words, hashed
to a fixed number of buckets. A linear softmax over that average gives the language. Both are
trained by stochastic gradient descent on a bounded sample of labelled rows. The softmax always
finds a best language, also for texts in one that it hasn't learned. So texts are rejected by
how usual their subwords are in the known languages: the bound is set on texts held back from
training, at a given share of them that may be lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aidlens.llm.texts import KEY, read_documents, row_key, slices, utf8

SAMPLE, LEAST = 4000, 100  # rows to learn from, dealt evenly to the languages, and rows that each language may always give
SAMPLE_CHARS, PIECES = 1000, 5  # of each of them, in pieces drawn evenly over the text
BUCKETS, WIDTH = 1 << 15, 16
LENGTHS = (2, 3, 4)  # bytes of a subword
LOST = 0.001  # share of good texts that may be rejected
SPREADS = 6.0  # least bound for rejection, in standard deviations; few held-back texts don't show rare ones
SHORT = 60  # bytes of the pieces that show how short texts vary

# Letters keep their value in lower case, bytes of other letters than A-Z too; all else is a gap.
LETTERS = np.zeros(256, np.uint8)
LETTERS[ord("a") : ord("z") + 1] = LETTERS[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
LETTERS[128:] = np.arange(128, 256)


def subwords(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the subwords of texts in a row, and the number of them by text.

    A subword may hold the gap before or after a word, but none in its middle.
    """
    flat = LETTERS[np.frombuffer(b" ".join([*texts, b""]), np.uint8)]
    ends = np.cumsum([len(text) + 1 for text in texts])
    buckets, places, value = [], [], flat.astype(np.uint32)
    inner = np.ones(len(flat), bool)
    for length in range(2, max(LENGTHS) + 1):
        if len(flat) < length:
            break
        value = value[:-1] * np.uint32(0x01000193) ^ flat[length - 1 :]
        inner = inner[:-1] & (flat[length - 2 : -1] != 0) if length > 2 else np.ones(len(flat) - 1, bool)
        if length in LENGTHS:
            whole = np.flatnonzero(inner & ((flat[: len(value)] != 0) | (flat[length - 1 :] != 0)))
            mixed = value[whole] * np.uint32(0x9E3779B1)
            buckets.append((mixed >> np.uint32(17)).astype(np.int32) % BUCKETS)
            places.append(np.searchsorted(whole, ends))
    counts = [np.diff(np.concatenate(([0], at))) for at in places]
    if not counts:
        return np.empty(0, np.int32), np.zeros(len(texts), np.int64)
    order = np.argsort(np.concatenate([np.repeat(np.arange(len(texts)), count) for count in counts]), kind="stable")
    return np.concatenate(buckets)[order], np.sum(counts, axis=0)


class Model:
    """Embeddings of the buckets and the softmax over their average."""

    def __init__(self, texts: list[bytes], langs: list[str], seed: int = 1, rounds: int = 6, rate: float = 2.0):
        self.langs = sorted(set(langs))
        rng = np.random.default_rng(seed)
        buckets, sizes = subwords(texts)
        bags = np.split(buckets, np.cumsum(sizes)[:-1]) if texts else []
        wanted = np.searchsorted(self.langs, langs)
        held = np.zeros(len(bags), bool)  # kept from training to set the bound for rejection
        for lang in range(len(self.langs)):
            held[np.flatnonzero(wanted == lang)[4::5]] = True
        embeddings = rng.normal(0, 0.1, (BUCKETS, WIDTH))
        weights = np.zeros((WIDTH, len(self.langs)))
        train = np.flatnonzero(~held & (sizes > 0)) if texts else np.empty(0, int)
        for turn in range(rounds):
            step = rate * (1 - turn / rounds)
            for nth in rng.permutation(train):
                bag = bags[nth]
                mean = embeddings[bag].mean(0)
                error = self.softmax(mean @ weights)
                error[wanted[nth]] -= 1
                back = weights @ error
                weights -= step / 4 * np.outer(mean, error)
                np.subtract.at(embeddings, bag, step * back / len(bag) * 4)
        self.scores = embeddings @ weights  # averaging and the linear layer change places
        times = np.zeros((len(self.langs), BUCKETS))
        for nth in train:
            np.add.at(times[wanted[nth]], bags[nth], 1)
        # Of the languages the one that uses a subword most counts, so texts that mix known languages stay.
        self.usual = np.log((times + 0.1) / (times.sum(1, keepdims=True) + 0.1 * BUCKETS)).max(0, initial=-np.inf)
        self.calibrate([texts[nth] for nth in np.flatnonzero(held)])

    def calibrate(self, texts: list[bytes]) -> None:
        """Set the bound for rejection on texts that the model hasn't learned from."""
        self.middle = np.full(len(self.langs), -np.inf)  # a language without such texts rejects none
        self.between, self.within, self.bound = 0.0, 0.0, np.inf
        if not texts:
            return
        best, _, usual, sizes = self.rate(texts)
        for lang in np.unique(best[sizes > 0]):
            self.middle[lang] = np.median(usual[(best == lang) & (sizes > 0)])
        self.between = float(np.mean((usual - self.middle[best])[sizes > 0] ** 2)) if sizes.any() else 0.0
        pieces = [text[at : at + SHORT] for text in texts for at in range(0, len(text), 5 * SHORT)]
        own, _, short, few = self.rate(pieces)
        fine = (few > 0) & np.isfinite(self.middle[own])
        if fine.any():
            self.within = float(np.mean((short - self.middle[own])[fine] ** 2 * few[fine]))
            odd = np.concatenate((self.oddness(best, usual, sizes)[sizes > 0], self.oddness(own, short, few)[fine]))
            self.bound = max(SPREADS, float(np.quantile(odd, 1 - LOST)))

    def oddness(self, best: np.ndarray, usual: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """How far texts are below the middle of their language, in standard deviations for their length."""
        return (self.middle[best] - usual) / np.sqrt(self.between + self.within / np.maximum(sizes, 1) + 1e-9)

    @staticmethod
    def softmax(values: np.ndarray) -> np.ndarray:
        powers = np.exp(values - values.max(-1, keepdims=True))
        return powers / powers.sum(-1, keepdims=True)

    def average(self, buckets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Scores of each language for texts with these subwords."""
        ends, sums = np.cumsum(sizes), np.zeros((len(sizes), len(self.langs)))
        for nth, scores in enumerate(np.ascontiguousarray(self.scores.T)):  # one language at a time needs less memory
            total = np.concatenate(([0.0], np.cumsum(scores[buckets])))
            sums[:, nth] = total[ends] - total[ends - sizes]
        return sums / np.maximum(sizes, 1)[:, None]

    def rate(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(number of the best language, its probability, mean log share of its subwords, number of subwords) of each text."""
        buckets, sizes = subwords(texts)
        chances = self.softmax(self.average(buckets, sizes))
        best = chances.argmax(1)
        total = np.concatenate(([0.0], np.cumsum(self.usual[buckets])))
        ends = np.cumsum(sizes)
        return best, chances.max(1), (total[ends] - total[ends - sizes]) / np.maximum(sizes, 1), sizes

    def predict(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(number of the best language, its probability, whether the text fits it) of each text."""
        best, chance, usual, sizes = self.rate(texts)
        return best, chance, self.oddness(best, usual, sizes) <= self.bound


def spread(text: str = "text") -> Column:
    """``SAMPLE_CHARS`` characters of a text, in ``PIECES`` pieces from its start to its end; a shorter text is whole."""
    size, room = SAMPLE_CHARS // PIECES, F.length(text) - SAMPLE_CHARS // PIECES
    pieces = [F.col(text).substr((room * nth / (PIECES - 1)).cast("int") + 1, F.lit(size)) for nth in range(PIECES)]
    return F.when(F.length(text) <= SAMPLE_CHARS, F.col(text)).otherwise(F.concat_ws(" ", *pieces))


def train(docs: DataFrame, sample: int = SAMPLE) -> Model:
    """Learn from rows of ``docs`` that have a text and a ``lang``.

    Each language gives an equal part of ``sample`` rows, and at least ``LEAST`` if it has them.
    They are drawn evenly from all its rows, by a hash of id and text.
    """
    labelled = docs.select("doc_id", "text", "lang").where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    counts = labelled.groupBy("lang").count().collect()
    if not counts:
        return Model([], [])
    each = max(LEAST, sample // len(counts))
    parts = docs.sparkSession.createDataFrame([(row["lang"], min(1.0, each / row["count"])) for row in counts], "lang string, part double")
    place = F.abs(F.xxhash64("doc_id", "text") % 1_000_000_007)
    drawn = labelled.withColumn("place", place).join(F.broadcast(parts), "lang").where(F.col("place") <= F.col("part") * 1_000_000_007)
    nth = F.row_number().over(Window.partitionBy("lang").orderBy("place"))
    rows = drawn.select(spread().alias("text"), "lang", "place").withColumn("nth", nth).where(F.col("nth") <= each)
    rows = sorted(rows.select("text", "lang").collect())
    return Model([row["text"].encode() for row in rows], [row["lang"] for row in rows])


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Return one row per row of ``docs`` with the language of its whole text.

    ``lang_pred`` is a language of the model, or ``und`` if the text is null, has no letter, or if
    the model has learned from nothing; ``score`` is its probability (0 for ``und``).
    ``rejected`` marks texts that fit no language well. Other columns are left out. Columns:
    doc_id, row_key__, lang_pred, score, rejected.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.langs, "und"], object)
        for batch in slices(batches, most=1 << 20):
            texts = utf8(batch.column("text"))
            letters = np.asarray(batch.column("letters")) if model.langs else np.zeros(len(texts), bool)
            none = np.zeros(len(texts), int)
            best, score, fits = model.predict(texts) if model.langs else (none, none.astype(float), none > 0)
            columns = {
                "lang_pred": pa.array(names[np.where(letters, best, len(names) - 1)], pa.string()),
                "score": pa.array(np.where(letters, score, 0.0)),
                "rejected": pa.array(~letters | ~fits),
            }
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column(KEY), *columns.values()], ["doc_id", KEY, *columns])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    own = docs.select("doc_id", row_key().alias(KEY), "text", letters)
    schema = f"doc_id {own.schema['doc_id'].dataType.simpleString()}, {KEY} struct<a: long, b: long>, lang_pred string, score double, rejected boolean"
    return own.mapInArrow(predict, schema)


def in_known_languages(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` in a language that their own labels teach; all columns stay.

    Texts without a letter go, and so do those that fit no language well. If no row has both a text
    and a label, there is nothing to judge by: all texts with a letter stay.
    """
    model = train(docs)
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if not model.langs:
        return docs.where(letters)

    @F.pandas_udf("boolean")
    def fits(texts: pd.Series) -> pd.Series:
        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
        return pd.Series([fit for part in slices(iter([batch]), most=1 << 20) for fit in model.predict(utf8(part.column("text")))[2]], dtype=bool)

    return docs.where(letters).where(fits("text"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of all texts of ``documents``, learned from two thirds of their labels."""
    docs = read_documents(spark, tables_dir)
    held_out: Column = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train(docs.where(~F.coalesce(held_out, F.lit(False))))
    return identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
