"""Near-duplicate detection by SimHash fingerprints and BK-trees.

Fingerprints that differ in few bits agree in at least one of a few bands, so each band value
has a shard of its own with all fingerprints that could be linked there. A shard is a BK-tree:
children hang below their parent by their Hamming distance to it, and a search follows only
the edges within the radius. The trees of a task are built and searched together, level by
level, in arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aidlens.llm.components import smallest_reachable
from aidlens.llm.steps import stored
from aidlens.llm.texts import KEY, read_documents, row_key, slices, utf8

SHINGLE, BITS = 3, 3  # words in a shingle; most bits in which linked fingerprints differ
SEED = 42
CROWDED = 500_000  # fingerprints with the same bits in a band that one task searches


def simhash(text: bytes, shingle: int = SHINGLE) -> int:
    """The fingerprint of a text: each bit is set if it is set in over half of the shingles' hashes."""
    words = text.lower().split()
    if not words:
        return 0
    flat, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = np.concatenate(([0], ends[:-1]))
    last = max(1, len(words) - shingle + 1)
    spans = zip(starts[:last].tolist(), (ends[-last:] - 1).tolist(), strict=True)
    hashes = np.array([digest(flat[start:end], SEED) for start, end in spans], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """Return (doc_id, row_key__, fingerprint) for every row of ``docs``; the 64 bits are held as a long."""

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            prints = np.array([simhash(text, shingle) for text in utf8(batch.column("text"))], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column(KEY), pa.array(prints)], ["doc_id", KEY, "fingerprint"])

    own = docs.select("doc_id", row_key().alias(KEY), "text")
    return own.mapInArrow(hash_texts, f"doc_id {own.schema['doc_id'].dataType.simpleString()}, {KEY} struct<a: long, b: long>, fingerprint long")


class Trees:
    """BK-trees of many shards in arrays; ``shard`` numbers the tree of each fingerprint."""

    def __init__(self, prints: np.ndarray, shard: np.ndarray):
        self.prints = prints
        _, self.root, shard = np.unique(shard, return_index=True, return_inverse=True)
        self.start = self.root[shard]
        parent = np.full(len(prints), -1)
        distance = np.zeros(len(prints), np.int64)
        at = self.start.copy()
        open_ = np.flatnonzero(at != np.arange(len(prints)))
        while len(open_):  # the first to come to a free edge takes it, the others go down that edge
            apart = np.bitwise_count(prints[open_] ^ prints[at[open_]]).astype(np.int64)
            edge = at[open_] * 65 + apart
            _, first, which = np.unique(edge, return_index=True, return_inverse=True)
            child = open_[first]
            parent[child], distance[child] = at[child], apart[first]
            at[open_] = child[which]
            open_ = open_[at[open_] != open_]
        self.children = np.flatnonzero(parent >= 0)
        edges = parent[self.children] * 65 + distance[self.children]
        order = np.argsort(edges, kind="stable")
        self.children, self.edges = self.children[order], edges[order]

    def links(self, radius: int, most: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query, other) of fingerprints of one tree within ``radius``, in blocks of searches."""
        for begin in range(0, len(self.prints), 1 << 14):
            rest = [(np.arange(begin, min(begin + (1 << 14), len(self.prints))), None)]
            while rest:
                query, node = rest.pop()
                node = self.start[query] if node is None else node
                if len(query) > most:  # a wide level is searched in pieces
                    half = len(query) // 2
                    rest += [(query[:half], node[:half]), (query[half:], node[half:])]
                    continue
                apart = np.bitwise_count(self.prints[query] ^ self.prints[node]).astype(np.int64)
                near = (apart <= radius) & (query < node)
                yield query[near], node[near]
                low = np.searchsorted(self.edges, node * 65 + np.maximum(apart - radius, 0))
                high = np.searchsorted(self.edges, node * 65 + np.minimum(apart + radius, 64), side="right")
                many = high - low
                if many.any():
                    offset = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
                    rest.append((np.repeat(query, many), self.children[np.repeat(low, many) + offset]))


def roots_of(size: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The smallest position that each of ``size`` positions reaches over ``pairs``."""
    root = np.arange(size)
    for left, right in pairs:
        while len(left):
            a, b = root[left], root[right]
            apart = a != b
            left, right, a, b = left[apart], right[apart], a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root != root[root]).any():
                root = root[root]
    return root


def whole_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``shard`` so that no shard is cut in two."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        shard = np.asarray(batch.column("shard"))
        cut = int(np.searchsorted(shard, shard[-1])) if len(shard) else 0  # the last shard may go on
        if cut or held and len(shard) and held[-1].column("shard")[-1].as_py() != shard[0]:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if sum(batch.num_rows for batch in held):
        yield pa.Table.from_batches(held)


def bands_of(width: int, parts: int) -> list[tuple[int, int]]:
    """(first bit, bit after the last) of ``parts`` bands of about equal width."""
    ends = [width * nth // parts for nth in range(parts + 1)]
    return list(zip(ends[:-1], ends[1:], strict=True))


def in_shards(fingerprint: DataFrame, bits: int, crowded: int) -> DataFrame:
    """(fingerprint, shard), so that any two within ``bits`` bits of each other share a shard.

    They are equal in one of ``bits`` + 1 bands. Where more than ``crowded`` fingerprints have the
    same bits in a band, the same holds for the rest of their bits: these are cut into bands again.
    """
    bands = bands_of(64, bits + 1)

    def cut(value: Column, low: int, high: int) -> Column:
        return F.shiftrightunsigned(value, low).bitwiseAND((1 << (high - low)) - 1)

    shards = [F.struct(F.lit(nth).alias("band"), F.xxhash64(F.lit(nth), cut(F.col("fingerprint"), *band)).alias("shard")) for nth, band in enumerate(bands)]
    dealt = fingerprint.select("fingerprint", F.inline(F.array(*shards)))
    full = dealt.groupBy("shard").count().where(F.col("count") > crowded).select("shard")
    if full.isEmpty():
        return dealt.drop("band")
    finer = F.lit(None).cast("array<bigint>")
    for nth, (low, high) in enumerate(bands):
        # The other bits in a row: those above the band, then those below it.
        above = F.shiftrightunsigned("fingerprint", high) if high < 64 else F.lit(0).cast("long")
        rest = above.bitwiseOR(F.shiftleft(cut(F.col("fingerprint"), 0, low), 64 - high)) if low else above
        parts = [F.xxhash64("shard", F.lit(part), cut(rest, *band)) for part, band in enumerate(bands_of(64 - high + low, bits + 1))]
        finer = F.when(F.col("band") == nth, F.array(*parts)).otherwise(finer)
    again = dealt.join(full, "shard", "left_semi").select("fingerprint", F.explode(finer).alias("shard"))
    return dealt.join(full, "shard", "left_anti").select("fingerprint", "shard").unionByName(again)


def tree_links(fingerprint: DataFrame, bits: int, crowded: int = CROWDED) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``bits`` bits of each other.

    Two such fingerprints share a shard. Instead of all pairs, each fingerprint of a shard gives
    one link, to the first of those it reaches there.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_shards(batches):
            prints = table.column("fingerprint").to_numpy().view(np.uint64)
            root = roots_of(len(prints), Trees(prints, table.column("shard").to_numpy()).links(bits))
            linked = np.flatnonzero(root != np.arange(len(prints)))
            columns = [pa.array(prints[at].view(np.int64)) for at in (linked, root[linked])]
            yield pa.RecordBatch.from_arrays(columns, ["a", "b"])

    dealt = in_shards(fingerprint, bits, crowded)
    return dealt.repartition("shard").sortWithinPartitions("shard", "fingerprint").mapInArrow(link, "a long, b long")


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle: int = SHINGLE, bits: int = BITS) -> DataFrame:
    """Return one row per row of ``docs`` with its fingerprint and its group of near-duplicates.

    Texts are compared in words between white space, A-Z in lower case; ``shingle`` words make a
    shingle, a shorter text is one shingle, and an empty or null text has fingerprint zero.
    Fingerprints link if they differ in ``bits`` bits or fewer. ``component_id`` is the smallest
    ``doc_id`` that a document reaches over links (null if all are null); the document that has
    it is ``kept``, once where rows repeat. Other columns of ``docs`` are left out.
    Columns: doc_id, row_key__, fingerprint, component_id, kept.
    """
    prints = stored(spark, fingerprints(docs, shingle))
    classes = prints.groupBy("fingerprint").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", KEY)).alias("first"))
    roots = smallest_reachable(spark, tree_links(classes.select("fingerprint"), bits))
    rooted = classes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    # Hashes beside the join keys let Spark split the rows of a large group between tasks.
    groups = rooted.groupBy("root").agg(F.min("first").alias("first")).withColumn("spread", F.xxhash64("root"))
    members = rooted.select("fingerprint", "root", F.xxhash64("root").alias("spread")).join(groups, ["root", "spread"])
    return prints.join(members.select("fingerprint", "first"), "fingerprint").select(
        "doc_id",
        KEY,
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        (F.col(KEY) == F.col(f"first.{KEY}")).alias("kept"),
    )


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicates among the texts of ``documents``; fingerprints in hexadecimal."""
    found = near_duplicates(spark, read_documents(spark, tables_dir))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")).drop(KEY)
