"""Helpers that the corpus operators share: reading tables, row keys, Arrow columns."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# What bytes.split() and `[\x20\x09-\x0D]` both take for white space.
BLANKS = b" \t\n\x0b\x0c\r"

# Unicode's white space, as tokenizers take it.
WHITE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CUT = re.compile(f" (?=[^{WHITE}])")
LOOSE = re.compile(f"[ \n](?:[{WHITE}]|\\Z)")

KEY = "row_key__"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table ``documents`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def row_key() -> Column:
    """A stable name for a row of documents, made from its id and text.

    It is 128 bits wide, never null, and the same however often and wherever the row is
    read again. Only rows that repeat both id and text share it.
    """
    return F.struct(
        F.xxhash64("doc_id", "text").alias("a"),
        F.xxhash64(F.lit(1), F.col("text").isNull(), "text", "doc_id").alias("b"),
    )


def keep_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose key is in ``kept``, each key once, with the columns of ``docs``.

    Rows that repeat an id together with its text become one row.
    """
    once = Window.partitionBy(f"{KEY}.a", f"{KEY}.b").orderBy(F.lit(1))
    keyed = docs.withColumn(KEY, row_key())
    return (
        keyed.join(kept.select(KEY), KEY, "left_semi")
        .withColumn("nth__", F.row_number().over(once))
        .where("nth__ = 1")
        .select(*[f"`{name}`" for name in docs.columns])
    )


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow string column as UTF-8 bytes; null becomes empty."""
    return [text or b"" for text in column.cast(pa.large_binary()).to_pylist()]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``most`` bytes of text, or a single row."""
    for batch in batches:
        start = held = 0
        for row, size in enumerate(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()):
            if row > start and held + size > most:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size
        if batch.num_rows > start:
            yield batch.slice(start)


def spaced_parts(text: str) -> tuple[str, list[str]]:
    """Cut a text where byte-level tokenizers always start a new token.

    Returns what comes before the first cut, and the parts after it. A part follows one space,
    which is left out, or starts with a line break, which is left in.
    """
    if LOOSE.search(text):
        first, *rest = CUT.split(text)
    else:
        first, *rest = text.replace("\n", " \n").split(" ")
    return first, rest
