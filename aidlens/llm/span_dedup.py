"""Removal of repeated passages by hashes of blocks and windows.

The corpus is cut into blocks: neighbouring windows of words that share an anchor, a short word
sequence chosen by content, make a block, so equal passages are cut into equal blocks wherever
they stand. Blocks are counted over the whole corpus by their hash. One that occurs elsewhere is
a repeat as a whole. Where a repeated passage ends inside a block that only partly occurs
elsewhere, the windows there are counted one by one. What repeated blocks and windows cover is a
duplicate span.

A passage that many documents share is counted before it is shuffled, and no pairs of places
are made.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aidlens.llm.steps import written
from aidlens.llm.texts import KEY, read_documents, row_key, slices, utf8

WINDOW = 35  # words that must occur elsewhere in the same order
ANCHOR = 6  # words of an anchor
BASE = 0x9E3779B97F4A7C15  # odd multiplier of the rolling hash
MIX = np.uint64(0xD6E8FEB86659FD93)
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


class WordHashes(dict):
    """XXH64 of words, computed once for each."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh64_intdigest(word)
        if len(word) < 64:
            self[word] = value
        return value

    def of(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the words of all texts in a row, and the number of words of each text."""
        if len(self) > 300_000:
            self.clear()
        words = [text.split() for text in texts]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        return np.fromiter(map(self.__getitem__, chain.from_iterable(words)), np.uint64, int(sizes.sum())), sizes


@lru_cache(maxsize=2)
def powers(base: int, doublings: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64: 2**doublings numbers."""
    steps = np.full(1 << doublings, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class Rolling:
    """Hashes of the word sequences of some texts, from sums of word hashes times powers."""

    def __init__(self, words: np.ndarray):
        doublings = max(16, int(len(words)).bit_length())
        self.down = powers(pow(BASE, -1, 1 << 64), doublings)
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * powers(BASE, doublings)[: len(words)], out=self.sums[1:])

    def at(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Hash of the words from start to stop, wherever they stand."""
        value = (self.sums[stop] - self.sums[start]) * self.down[start]
        value = (value ^ (value >> np.uint64(32))) * MIX
        return value ^ (value >> np.uint64(29))


def extreme_of_next(values: np.ndarray, width: int, extreme: np.ufunc = np.minimum) -> np.ndarray:
    """For each place that has ``width`` values from there on, the smallest (or largest) of them."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = extreme(values[:-step], values[step:])
        done += step
    return values


def blocks(words: np.ndarray, sizes: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """The blocks of texts whose words stand in a row.

    Returns the text of each block, its first window counted from the start of that text, its
    number of windows, anchor and content, and whether a window may occur twice inside it.
    """
    rolling, begin, reach = Rolling(words), np.arange(len(words) - ANCHOR + 1), window - ANCHOR + 1
    anchors = rolling.at(begin, begin + ANCHOR)
    least = extreme_of_next(anchors, reach)
    text = np.repeat(np.arange(len(sizes)), np.maximum(sizes - window + 1, 0))
    starts = np.cumsum(sizes) - sizes
    before = np.cumsum(np.maximum(sizes - window + 1, 0)) - np.maximum(sizes - window + 1, 0)
    place = np.arange(len(text)) + (starts - before)[text]  # first word of each window inside one text
    value = least[place]
    new = np.concatenate(([True], (value[1:] != value[:-1]) | (text[1:] != text[:-1])))
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(place))
    if (last - first).max() > window:  # words that repeat keep one anchor for long
        nth = np.arange(len(place)) - np.repeat(first, last - first)
        first = np.flatnonzero(nth % window == 0)
        last = np.append(first[1:], len(place))
    # An anchor that stands twice within reach may bring the same window twice.
    chosen = np.flatnonzero(extreme_of_next(least, reach, np.maximum) == anchors[reach - 1 : len(least)]) + reach - 1
    chosen = np.concatenate((np.arange(reach - 1), chosen, np.arange(max(len(least), reach - 1), len(anchors))))
    chosen = chosen[np.argsort(anchors[chosen], kind="stable")]
    twice = (anchors[chosen[1:]] == anchors[chosen[:-1]]) & (chosen[1:] - chosen[:-1] < 2 * window)
    again = np.unique(anchors[chosen[1:][twice]])
    begin, end = place[first], place[last - 1] + window
    return text[first], begin - starts[text[first]], last - first, value[first], rolling.at(begin, end), np.isin(value[first], again)


def index(docs: DataFrame, window: int) -> DataFrame:
    """The blocks of all documents: (a, b, first, windows, anchor, content, loops); a and b are the row's key."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in slices(batches, most=4 << 20):
            words, sizes = hashes.of(utf8(batch.column("text")))
            if not len(sizes) or sizes.max() < window:
                continue
            row, first, windows, anchor, content, loops = blocks(words, sizes, window)
            own = [batch.column(name).take(pa.array(row)) for name in ("a", "b")]
            columns = [first.astype(np.int32), windows.astype(np.int32), anchor.view(np.int64), content.view(np.int64), loops]
            yield pa.RecordBatch.from_arrays([*own, *map(pa.array, columns)], ["a", "b", "first", "windows", "anchor", "content", "loops"])

    keys = docs.select(f"{KEY}.a", f"{KEY}.b", "text")
    return keys.mapInArrow(cut, "a long, b long, first int, windows int, anchor long, content long, loops boolean")


def boundary_windows(parsed: DataFrame, window: int) -> DataFrame:
    """The windows of the blocks to look into: (a, b, first, anchor, content)."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in slices(batches, most=4 << 20):
            words, sizes = hashes.of(utf8(batch.column("text")))
            rolling, starts = Rolling(words), np.cumsum(sizes) - sizes
            found = batch.column("look")
            row = np.repeat(np.arange(batch.num_rows), found.value_lengths().to_numpy())
            first, windows, anchor = (found.flatten().field(name).to_numpy() for name in ("first", "windows", "anchor"))
            block = np.repeat(np.arange(len(first)), windows)
            place = first[block] + np.arange(len(block)) - (np.cumsum(windows) - windows)[block]
            begin = place + starts[row[block]]
            own = [batch.column(name).take(pa.array(row[block])) for name in ("a", "b")]
            columns = [place.astype(np.int32), anchor[block], rolling.at(begin, begin + window).view(np.int64)]
            yield pa.RecordBatch.from_arrays([*own, *map(pa.array, columns)], ["a", "b", "first", "anchor", "content"])

    asked = parsed.where(F.size("look") > 0).select(f"{KEY}.a", f"{KEY}.b", "text", "look")
    return asked.mapInArrow(look, "a long, b long, first int, anchor long, content long")


def spans(factors: list[dict], boundary: list[int], n_words: int, window: int) -> np.ndarray:
    """(start, stop) in words of what factors and single windows cover, joined where they touch."""
    edges = np.zeros(n_words + 1, np.int64)
    for block in factors:
        edges[block["first"]] += 1
        edges[block["first"] + block["windows"] + window - 1] -= 1
    for first in boundary:
        edges[first] += 1
        edges[first + window] -= 1
    covered = np.concatenate(([False], np.cumsum(edges[:-1]) > 0, [False]))
    return np.flatnonzero(covered[1:] != covered[:-1]).reshape(-1, 2)


def without(text: bytes, removed: np.ndarray) -> bytes:
    """A text without the given spans of words; the white space before each span stays."""
    starts = [match.start() for match in WORD.finditer(text)] + [len(text)]
    kept, at = [], 0
    for start, stop in removed.tolist():
        kept.append(text[at : starts[start]])
        at = starts[stop]
    return b"".join([*kept, text[at:]])


def remove_repeats(spark: SparkSession, docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Return one row per row of ``docs`` with its text less all passages that occur elsewhere.

    A word goes if it is in a window of ``window`` words (between white space, unchanged) that
    also starts at another place, in the same document or in another; windows are judged on the
    input. A null text has no words and stays null; copies of a row repeat each other. All columns
    of ``docs`` stay as they were in the struct ``others``, without the text. Columns: others,
    text, n_words, n_removed.
    """
    others = F.struct(*[f"`{name}`" for name in docs.columns if name != "text"]).alias("others")
    keyed = docs.select(others, row_key().alias(KEY), "text")
    rows = index(keyed, window)
    # The column ``odd`` repeats one bit of a key: with it, Spark can split the rows of a frequent key.
    odd = (F.col("anchor") % 2).alias("odd")
    # An anchor that stands in one place only can't be in a repeated window.
    anchors = (
        rows.groupBy("anchor")
        .agg(F.count("*").alias("n"), (F.min("content") != F.max("content")).alias("mixed"), F.max("loops").alias("loop"))
        .where("n > 1 or loop")
        .select("anchor", odd, (F.col("mixed") | F.col("loop")).alias("mixed"))
    )
    shared = written(spark, rows.drop("loops").select("*", odd).join(anchors, ["anchor", "odd"]).drop("odd"))
    place = F.xxhash64("a", "b", "first")
    contents = shared.groupBy("anchor", "content").agg(F.count("*").alias("n"), F.min(place).alias("one")).select("*", odd)
    key = F.struct("a", "b").alias(KEY)
    found = (
        shared.select("*", odd, place.alias("place"))
        .join(contents, ["anchor", "content", "odd"])
        # One copy of each block is enough to look up windows in.
        .withColumn("ask", F.col("mixed") & ((F.col("n") == 1) | (F.col("place") == F.col("one"))))
        .where("n > 1 or ask")
        .groupBy(key)
        .agg(
            F.collect_set(F.when(F.col("n") > 1, F.struct("first", "windows"))).alias("factors"),
            F.collect_set(F.when(F.col("ask"), F.struct("first", "windows", "anchor"))).alias("look"),
        )
    )
    found = written(spark, found)
    windows = written(spark, boundary_windows(keyed.join(found.drop("factors"), KEY), window))
    again = windows.groupBy("anchor", "content").count().where("count > 1").select("anchor", "content", odd)
    boundary = (
        windows.select("*", odd).join(again, ["anchor", "content", "odd"]).groupBy(key).agg(F.collect_set("first").alias("boundary"))
    )
    covers = found.select(KEY, "factors").join(boundary, KEY, "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, counts, gone = batch.column("text").cast(pa.binary()).to_pylist(), [], []
            factors, boundary = batch.column("factors").to_pylist(), batch.column("boundary").to_pylist()
            for row, text in enumerate(texts):
                counts.append(len((text or b"").split()))
                gone.append(0)
                if factors[row] or boundary[row]:
                    removed = spans(factors[row] or [], boundary[row] or [], counts[-1], window)
                    gone[-1] = int((removed[:, 1] - removed[:, 0]).sum())
                    texts[row] = without(text, removed)
            columns = [pa.array(texts, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()), pa.array(gone, pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column("others"), *columns], ["others", "text", "n_words", "n_removed"])

    schema = StructType([keyed.schema["others"]]).add("text", "string").add("n_words", "long").add("n_removed", "long")
    return keyed.join(covers, KEY, "left").mapInArrow(cut, schema)


def without_repeats(spark: SparkSession, docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with the same rows and columns, their texts less all passages that occur elsewhere."""
    left = remove_repeats(spark, docs, window)
    return left.select(*["text" if name == "text" else f"others.`{name}`" for name in docs.columns])


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each text of ``documents`` without repeated passages, as a digest of its words."""
    words = F.btrim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    kept = F.sha2(F.encode(F.coalesce(words, F.lit("")), "UTF-8"), 256)
    left = remove_repeats(spark, read_documents(spark, tables_dir).select("doc_id", "text"))
    return left.select("others.doc_id", "n_words", "n_removed", kept.alias("kept_sha256"))
