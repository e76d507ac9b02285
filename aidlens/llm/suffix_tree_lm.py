"""Language-model scores of texts by a probabilistic suffix tree over words.

Each word is predicted from the words before it, as many as the tree holds as a context. A context
stays in the tree if it occurs often enough and if what follows it differs from what follows
the context that is one word shorter: by how much better it predicts its own followers, each of
them left out of the count. Its distribution is discounted, and the rest goes to the shorter
context; the shortest is the share of the word in all tokens, with one token for all words never
seen. So the probabilities after any context add up to one.

The tree grows with the corpus and is never in one place. Texts are cut into slices. For each
depth of the tree, a slice asks for its different word sequences; questions are dealt to buckets by
context, so that a bucket sees all that follows a context, counts it, decides whether it stays, and
answers each slice. Contexts that make up a large share of the corpus always stay, and their
followers are dealt to all buckets. The next depth only asks where the context was seen twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aidlens.llm.span_dedup import WordHashes
from aidlens.llm.steps import written
from aidlens.llm.texts import KEY, read_documents, row_key, slices, utf8

DEPTH = 2  # words of the longest context
LEAST = 2  # times that a context occurs
DISCOUNT = 0.75  # taken from the count of each follower
DIVERGENCE = 1.0  # least log-likelihood that a context gains over the shorter one, in nats
SLICE = 4 << 20  # bytes of text in a slice
BUCKET = 3_000_000  # tokens of the corpus for each bucket
LARGE = 1000  # contexts with more than this fraction of all tokens are spread over the buckets
TURNS = 2  # parts in which a depth's questions are asked, so that they take less disk at once
END = 0  # stands for the end of a text among word hashes

QUESTIONS = "bucket int, large boolean, slice long, keys binary, times binary, chances binary"
ANSWERS = "depth int, bucket int, large boolean, slice long, counts binary, fans binary, total long, seen long, fan array<struct<context: long, n: long>>"


def mixed(values: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def packed(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes: first all their lowest bytes, then the next ones, and so on."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little") * size, "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(size, -1).T).view(kind).ravel()


def places(which: np.ndarray, size: int) -> np.ndarray:
    """A place of each of ``size`` numbers in ``which``."""
    found = np.zeros(size, np.int64)
    found[which] = np.arange(len(which))
    return found


class Questions:
    """The different word sequences of a slice at one depth, in the order in which they are asked and answered.

    ``which`` tells for each token its place in ``unique``, ``bucket`` its bucket.
    """

    def __init__(self, unique: np.ndarray, which: np.ndarray, bucket: np.ndarray, buckets: int):
        first = places(which, len(unique))
        order = np.argsort(bucket[first], kind="stable")
        self.keys, self.first = unique[order], first[order]
        self.bucket, self.buckets = bucket[self.first], buckets
        self.which = places(order, len(order))[which]

    def rows(self, slice_: int, learns: np.ndarray, chance: np.ndarray, turn: int) -> pa.RecordBatch:
        """One row for each bucket of this turn: the keys, how often texts to learn from have them, and their chance in the shorter context."""
        times = np.bincount(self.which, learns, len(self.keys)).astype(np.uint32)
        chance = chance[self.first].astype(np.float32)
        found, starts = np.unique(self.bucket, return_index=True)
        spans = list(pairwise([*starts.tolist(), len(self.bucket)]))
        now = found % self.buckets % TURNS == turn
        found, spans = found[now], [span for span, due in zip(spans, now, strict=True) if due]
        columns = [pa.array((found % self.buckets).astype(np.int32)), pa.array(found >= self.buckets), pa.array(np.full(len(found), slice_))]
        columns += [pa.array([packed(values[a:b]) for a, b in spans], pa.binary()) for values in (self.keys, times, chance)]
        return pa.RecordBatch.from_arrays(columns, [name.split()[0] for name in QUESTIONS.split(", ")])


class Slice:
    """The tokens of some texts in a row, and what is known of them so far."""

    def __init__(self, row: dict, buckets: int):
        self.slice, self.buckets = row["slice"], buckets
        self.vocabulary, self.tokens = unpacked(row["vocabulary"], np.uint64), unpacked(row["tokens"], np.uint32)
        self.words = self.vocabulary[self.tokens]
        self.sizes = np.array(row["sizes"])
        self.learns = np.repeat(np.array(row["learns"], float), self.sizes)
        self.nth = np.arange(len(self.words)) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)

    def deal(self, keys: np.ndarray, contexts: np.ndarray, large: np.ndarray) -> np.ndarray:
        """The bucket of each word sequence; buckets of large contexts come after the others.

        A small context has all its followers in one bucket; those of a large one go to all buckets.
        """
        bucket = (mixed(np.where(large, keys, contexts)) >> np.uint64(20)) % np.uint64(self.buckets)
        # The smallest type that holds all buckets: 16 bits are sorted much faster.
        return (bucket.astype(np.int64) + large * self.buckets).astype(np.min_scalar_type(2 * self.buckets))

    def walk(self, answers: dict[int, list[dict]], facts: dict, turn: int = 0) -> Questions | None:
        """Go down the tree as far as there are answers; return the questions for the next depth, None below the last.

        Below the first depth these are only the questions of ``turn``, about the tokens ``live``.
        Leaves ``known`` (how often each token was learned) and ``chance`` (its probability).
        """
        bucket = self.deal(self.vocabulary, self.vocabulary, np.zeros(len(self.vocabulary), bool))
        asked = Questions(self.vocabulary, self.tokens, bucket[self.tokens], self.buckets)
        self.chance, self.live = np.ones(len(self.words)), np.arange(len(self.words))
        if 0 not in answers:
            return asked
        counts, _ = self.read(answers[0])
        self.known = times = counts[asked.which]
        self.chance = (times + 1) / facts["scale"]
        grams = self.words
        for depth in range(1, DEPTH + 1):
            # Tokens whose context was seen often enough: it ends at the token before.
            live = np.flatnonzero(self.nth >= depth)
            live = live[times[live - 1] >= LEAST]
            contexts, whole = grams[live - 1], times[live - 1]
            keys = (mixed(contexts) & np.uint64(0xFFFFFFFF00000000)) | (mixed(self.words[live]) >> np.uint64(32))
            bucket = self.deal(keys, contexts, whole > facts["large"])
            if depth not in answers:
                due = bucket % self.buckets % TURNS == turn
                live, keys, bucket = live[due], keys[due], bucket[due]
            asked, self.live = Questions(*np.unique(keys, return_inverse=True), bucket, self.buckets), live
            if depth not in answers:
                return asked
            counts, fans = self.read(answers[depth])
            count, fan = counts[asked.which], fans[asked.which]
            spread = np.flatnonzero(fan < 0)
            large, which = np.unique(keys[spread] >> np.uint64(32), return_inverse=True)
            fan[spread] = np.array([facts["fans"][depth].get(context, -1) for context in large.tolist()], fan.dtype)[which]
            shorter = self.chance[live]
            longer = (np.maximum(count - DISCOUNT, 0) + DISCOUNT * fan * shorter) / whole
            self.chance[live] = np.where(fan > 0, longer, shorter)
            grams, times = np.zeros(len(self.words), np.uint64), np.zeros(len(self.words), np.int64)
            grams[live], times[live] = keys, count
        return None

    @staticmethod
    def read(rows: list[dict]) -> tuple[np.ndarray, np.ndarray]:
        """(counts, followers of the context) in the order of the questions."""
        rows = sorted(rows, key=lambda row: (row["large"], row["bucket"]))
        none = np.empty(0, np.int64)
        return tuple(np.concatenate([none, *(unpacked(row[name], np.int32) for row in rows)]) for name in ("counts", "fans"))


def cut(docs: DataFrame, key: str) -> DataFrame:
    """Texts of ``docs`` in slices, as places in a list of the slice's word hashes."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, number = WordHashes(), TaskContext.get().partitionId() << 32
        for batch in slices(batches, most=SLICE):
            words, sizes = hashes.of([text.lower() for text in utf8(batch.column("text"))])
            words = np.insert(words, np.cumsum(sizes), np.uint64(END))
            vocabulary, tokens = np.unique(words, return_inverse=True)
            lists = [batch.column("doc_id"), batch.column(KEY), batch.column("learns"), pa.array(sizes + 1)]
            rows = [pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), column) for column in lists]
            binary = [pa.array([packed(values)], pa.binary()) for values in (vocabulary, tokens.astype(np.uint32))]
            columns = [pa.array([number]), pa.array([len(words)]), *rows, *binary]
            yield pa.RecordBatch.from_arrays(columns, ["slice", "n", "doc_ids", "keys", "learns", "sizes", "vocabulary", "tokens"])
            number += 1

    schema = f"slice long, n long, doc_ids array<{key}>, keys array<struct<a: long, b: long>>, learns array<boolean>, sizes array<long>, vocabulary binary, tokens binary"
    return docs.mapInArrow(read, schema)


def answer(questions: DataFrame, depth: int) -> DataFrame:
    """Count the word sequences of all slices by bucket and answer each slice.

    ``counts`` holds how often each sequence was learned, ``fans`` how many different words follow
    its context: 0 if the context doesn't stay, -1 if it is a large one, whose followers are in
    ``fan`` by bucket. ``total`` and ``seen`` count the bucket's tokens and different sequences once.
    """

    def decide(keys: np.ndarray, counts: np.ndarray, chance: np.ndarray) -> np.ndarray:
        """The number of followers of each sequence's context, 0 where it doesn't stay."""
        _, which = np.unique(keys >> np.uint64(32), return_inverse=True)
        fan, whole = np.bincount(which, counts > 0), np.bincount(which, counts)
        others = np.maximum(whole[which] - 1, 1)
        without = (np.maximum(counts - 1 - DISCOUNT, 0) + DISCOUNT * fan[which] * chance) / others
        gain = np.bincount(which, counts * np.log(np.maximum(without, 1e-300) / chance))
        return np.where((gain > DIVERGENCE) & (whole >= LEAST), fan, 0)[which]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (row for batch in batches for row in batch.to_pylist())
        for (bucket, large), group in groupby(stream, key=lambda row: (row["bucket"], row["large"])):
            rows = list(group)
            asked = [unpacked(row["keys"], np.uint64) for row in rows]
            keys, which = np.unique(np.concatenate(asked), return_inverse=True)
            counts = np.bincount(which, np.concatenate([unpacked(row["times"], np.uint32) for row in rows]), len(keys)).astype(np.int64)
            fans, fan = np.zeros(len(keys), np.int64), []
            if depth and large:
                fans -= 1
                contexts, n = np.unique(keys[counts > 0] >> np.uint64(32), return_counts=True)
                fan = [{"context": context, "n": number} for context, number in zip(contexts.tolist(), n.tolist(), strict=True)]
            elif depth:
                fans = decide(keys, counts, np.concatenate([unpacked(row["chances"], np.float32) for row in rows])[places(which, len(keys))].astype(float))
            ends = np.cumsum(list(map(len, asked)))
            total, seen = int(counts.sum()), int(np.count_nonzero(counts))
            for nth, (row, part) in enumerate(zip(rows, np.split(which, ends[:-1]), strict=True)):
                facts = {"total": 0, "seen": 0, "fan": []} if nth else {"total": total, "seen": seen, "fan": fan}
                yield {"depth": depth, "bucket": bucket, "large": large, "slice": row["slice"], "counts": packed(counts[part].astype(np.int32)),
                       "fans": packed(fans[part].astype(np.int32)), **facts}

    arrow = questions.sparkSession.createDataFrame([], ANSWERS).toArrow().schema

    def batched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in count(batches):
            yield pa.RecordBatch.from_pylist([row], arrow)

    return questions.repartition("bucket").sortWithinPartitions("bucket", "large", "slice").mapInArrow(batched, ANSWERS)


def score_texts(spark: SparkSession, docs: DataFrame, learns: Column) -> DataFrame:
    """Return one row per row of ``docs`` with the scores of its whole text.

    The model learns from the rows for which ``learns`` holds. Tokens are words between white
    space, A-Z in lower case, then one end for each text; a null text is an empty one and has an
    end only. Repeated rows stay; other columns are left out. Columns: doc_id, row_key__,
    n_tokens, n_known (tokens seen in training), train_tokens, base_score (smoothed unigrams), score
    (suffix tree); both scores are log10 probabilities. Without training rows every token is unknown.
    """
    key = docs.select("doc_id").schema[0].dataType.simpleString()
    keyed = docs.select("doc_id", row_key().alias(KEY), "text", F.coalesce(learns, F.lit(False)).alias("learns"))
    parts = written(spark, cut(keyed, key))
    buckets = 1 + (parts.agg(F.sum("n")).first()[0] or 0) // BUCKET
    facts: dict = {"fans": {}, "tokens": 0, "scale": 1.0}
    answers: DataFrame | None = None

    def beside_answers(use: Callable[[Slice, dict[int, list[dict]], dict], pa.Table], schema: str) -> DataFrame:
        """Apply ``use`` to each slice with the answers to its questions."""

        def apply(part: pa.Table, found: pa.Table) -> pa.Table:
            by_depth: dict[int, list[dict]] = {}
            for row in found.to_pylist():
                by_depth.setdefault(row["depth"], []).append(row)
            row = part.select(["slice", "sizes", "learns", "vocabulary", "tokens"]).to_pylist()[0]
            return use(Slice(row, buckets), by_depth, part)

        given = answers.select("slice", "depth", "bucket", "large", "counts", "fans")
        return parts.groupBy("slice").cogroup(given.groupBy("slice")).applyInArrow(apply, schema)

    def first(turn: int) -> DataFrame:
        def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    part = Slice(row, buckets)
                    yield part.walk({}, facts).rows(part.slice, part.learns, part.chance, turn)

        return parts.select("slice", "sizes", "learns", "vocabulary", "tokens").mapInArrow(ask, QUESTIONS)

    def further(turn: int) -> DataFrame:
        def ask(part: Slice, found: dict[int, list[dict]], _: pa.Table) -> pa.Table:
            asked = part.walk(found, facts, turn)
            return pa.Table.from_batches([asked.rows(part.slice, part.learns[part.live], part.chance[part.live], turn)])

        return beside_answers(ask, QUESTIONS)

    def score(part: Slice, found: dict[int, list[dict]], row: pa.Table) -> pa.Table:
        part.walk(found, facts)
        starts = np.cumsum(part.sizes) - part.sizes
        sums = [np.add.reduceat(values, starts) for values in (part.known > 0, np.log10((part.known + 1) / facts["scale"]), np.log10(part.chance))]
        lists = [row.column(name).combine_chunks().flatten() for name in ("doc_ids", "keys")]
        columns = [*lists, pa.array(part.sizes), pa.array(sums[0].astype(np.int64)), *map(pa.array, sums[1:])]
        return pa.Table.from_arrays(columns, names=["doc_id", KEY, "n_tokens", "n_known", "base_score", "score"])

    for depth in range(DEPTH + 1):
        turns = [written(spark, answer(further(turn) if depth else first(turn), depth)) for turn in range(TURNS)]
        given = reduce(DataFrame.unionByName, turns)
        if depth:  # at most ``LARGE`` contexts
            rows = given.select(F.inline("fan")).groupBy("context").agg(F.sum("n")).collect()
            facts["fans"][depth] = dict(map(tuple, rows))
        else:
            tokens, distinct = given.agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("seen"), F.lit(0))).first()
            facts |= {"tokens": tokens, "scale": float(tokens + distinct + 1), "large": tokens / LARGE}
        answers = given if answers is None else answers.unionByName(given)
    schema = f"doc_id {key}, {KEY} struct<a: long, b: long>, n_tokens long, n_known long, base_score double, score double"
    return beside_answers(score, schema).select(
        "doc_id", KEY, "n_tokens", "n_known", F.lit(facts["tokens"]).cast("long").alias("train_tokens"), "base_score", "score"
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all texts of ``documents`` by a model that learns from six of seven of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    docs = read_documents(spark, tables_dir)
    scores = score_texts(spark, docs, ~F.coalesce(held_out, F.lit(False)))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
