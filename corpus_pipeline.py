"""From raw documents to packed training sequences, in stages that can be run one by one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidlens.llm.chunk_dedup import exact_duplicates
from aidlens.llm.language_id import in_known_languages
from aidlens.llm.packing import byte_tokens, pack_documents
from aidlens.llm.simhash_dedup import near_duplicates
from aidlens.llm.span_dedup import without_repeats
from aidlens.llm.steps import written
from aidlens.llm.texts import keep_rows, read_documents


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the labels teach."""
    return in_known_languages(docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with equal texts."""
    return keep_rows(docs, exact_duplicates(docs).where("kept"))


def distinct_fingerprints(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_rows(docs, near_duplicates(spark, docs).where("kept"))


def new_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents without the passages that occur elsewhere; ``n_chars`` follows the text."""
    return without_repeats(spark, docs).withColumn("n_chars", F.length("text").cast("long"))


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents packed into sequences for a byte-level model."""
    return pack_documents(docs, byte_tokens())


STAGES = [
    ("language identification", known_languages),
    ("exact deduplication", distinct_texts),
    ("near-duplicate removal", distinct_fingerprints),
    ("repeated passages", new_passages),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written before the next stage reads it."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = written(spark, stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
