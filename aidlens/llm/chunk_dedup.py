"""Exact deduplication by content-defined chunk recipes.

Each text is cut into chunks where its content says so, so equal texts are cut alike. Chunks
are deduplicated to identifiers: a 64-bit name, verified by SHA-256 so that two contents never
share one. A document is then the ordered list of its chunk identifiers, and documents are
equal if their lists are. Only names and digests are shuffled, never the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aidlens.llm.texts import BLANKS, KEY, read_documents, row_key, slices, utf8

# A chunk ends where the top bits of the gear hash are zero, once in 2048 bytes on average.
CUT_BITS, LEAST, MOST = 11, 512, 16384
GEAR = np.random.default_rng(7).integers(0, 1 << 32, 256, dtype=np.uint32)
CHUNK = pa.struct([("name", pa.int64()), ("digest", pa.binary())])


def gear_cuts(data: np.ndarray) -> np.ndarray:
    """Positions after which the gear hash of the last 32 bytes asks for a cut."""
    value = GEAR[data]
    for step in (1, 2, 4, 8, 16):  # doubling: each pass adds as many earlier bytes as there are
        earlier = value[:-step] << np.uint32(step)
        value[step:] += earlier
    return np.flatnonzero(value >> np.uint32(32 - CUT_BITS) == 0) + 1


def chunk_ends(cuts: np.ndarray, size: int) -> list[int]:
    """Ends of a text's chunks: at cuts, but no chunk over MOST bytes, and only the last under LEAST."""
    ends, start = [], 0
    while size - start > LEAST:
        at = int(np.searchsorted(cuts, start + LEAST))
        start = min(int(cuts[at]) if at < len(cuts) else size, start + MOST, size)
        ends.append(start)
    return ends if ends and ends[-1] == size else [*ends, size]


def chunks_of(text: bytes) -> list[dict]:
    """Name and SHA-256 of each chunk of a text, in order; an empty text is one empty chunk."""
    cuts = gear_cuts(np.frombuffer(text, np.uint8)) if len(text) > LEAST else np.empty(0, np.int64)
    start, chunks = 0, []
    for end in chunk_ends(cuts, len(text)):
        chunk, start = text[start:end], end
        chunks.append({"name": xxhash.xxh64_intdigest(chunk) - (1 << 63), "digest": hashlib.sha256(chunk).digest()})
    return chunks


def cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text by the digest and the chunks of what it is without white space."""
    for batch in slices(batches):
        texts = [text.translate(None, BLANKS) for text in utf8(batch.column("text"))]
        own = {name: batch.column(name) for name in ("doc_id", KEY, "n_points")}
        yield pa.RecordBatch.from_pydict(
            own
            | {
                "text_sha256": pa.array([hashlib.sha256(text).hexdigest() for text in texts], pa.string()),
                "chunks": pa.array([chunks_of(text) for text in texts], pa.list_(CHUNK)),
            }
        )


def recipes(docs: DataFrame) -> DataFrame:
    """One row per distinct row of ``docs``: its ordered list of verified chunk identifiers, and how often it occurs."""
    own = docs.select("doc_id", row_key().alias(KEY), F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_points"), "text")
    schema = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in own.schema if field.name != "text")
    rows = own.mapInArrow(cut_texts, f"{schema}, text_sha256 string, chunks array<struct<name: long, digest: binary>>")
    places = rows.select("doc_id", KEY, "n_points", "text_sha256", F.posexplode("chunks").alias("place", "chunk")).select("*", "chunk.*").drop("chunk")

    # Contents that share a name are told apart by a number; nearly always it is 1.
    identifiers = (
        places.select("name", "digest")
        .distinct()
        .withColumn("variant", F.row_number().over(Window.partitionBy("name").orderBy("digest")))
    )
    return (
        places.join(identifiers, ["name", "digest"])
        .groupBy("doc_id", KEY, "n_points", "text_sha256")
        .agg(
            F.array_sort(F.collect_set(F.struct("place", "name", "variant"))).alias("recipe"),
            F.count_if(F.col("place") == 0).alias("copies"),
        )
    )


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one row per row of ``docs`` with the document that stands for its text.

    Texts are equal if they are the same without white space (space and \\x09-\\x0D); null counts
    as empty. Of equal texts the one with the most code points stays, then the smallest ``doc_id``
    (a null id comes last). Of rows that repeat the id and text that stay, one is kept. Other
    columns of ``docs`` are left out. Columns: doc_id, row_key__, keep_id, group_size, kept,
    text_sha256.
    """
    listed = recipes(docs).withColumn("list_hash", F.xxhash64("recipe"))
    stays = F.min(F.struct(-F.col("n_points"), F.col("doc_id").isNull(), "doc_id", KEY))
    groups = listed.groupBy("recipe").agg(stays.alias("stays"), F.sum("copies").alias("group_size"))
    # The hash is part of the join key so that a group of many copies can be split between tasks.
    return (
        listed.join(groups.withColumn("list_hash", F.xxhash64("recipe")), ["list_hash", "recipe"])
        .select("*", F.posexplode(F.sequence(F.lit(1), F.col("copies"))).alias("nth", "copy"))
        .select(
            "doc_id",
            KEY,
            F.col("stays.doc_id").alias("keep_id"),
            "group_size",
            ((F.col(KEY) == F.col(f"stays.{KEY}")) & (F.col("nth") == 0)).alias("kept"),
            "text_sha256",
        )
    )


def document_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates among the texts of ``documents``."""
    return exact_duplicates(read_documents(spark, tables_dir)).drop(KEY)
