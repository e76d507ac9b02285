"""The corpus pipeline and hot groups, on small made-up tables."""

from __future__ import annotations

import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from aidlens.llm import components, language_id, simhash_dedup

LETTERS = {"one": "aeioustr", "two": "bdfgklmnou", "three": "cvwxyzé"}


def text(rng: random.Random, lang: str, n: int) -> str:
    return " ".join("".join(rng.choice(LETTERS[lang]) for _ in range(rng.randrange(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Documents in two known made-up languages and an unknown one, with copies, near copies and a shared passage."""
    rng = random.Random(12)
    rows = [(nth, text(rng, lang, 150), lang, "src", 0) for nth, lang in enumerate(["one", "two"] * 150)]
    shared = text(rng, "one", 60)
    rows += [(1000 + nth, f"{text(rng, 'one', 80)} {shared} {text(rng, 'one', 80)}", "one", "src", 0) for nth in range(3)]
    rows += [(2000 + nth, rows[nth][1], "one", "copy", 0) for nth in range(5)]
    rows += [(3000 + nth, text(rng, "three", 150), None, "unknown", 0) for nth in range(20)]
    return [*rows, (4000, None, "one", None, None), (4001, "", None, None, None), (4002, "12 34", "two", None, None), rows[7]]


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_all_stages(spark, corpus):
    folder = tempfile.mkdtemp(prefix="aidlens-pipeline-")
    spark.createDataFrame(corpus, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        kept.append({row.doc_id: row.text for row in docs.collect()})
    known, distinct, _, passages = kept
    assert not any(3000 <= number <= 4002 for number in known) and len(known) >= 300
    assert not set(range(2000, 2005)) & set(distinct) and set(range(5)) <= set(distinct)
    assert all(len(passages[1000 + nth].split()) == 160 for nth in range(3))
    packed = corpus_pipeline.run(spark, folder)
    assert {row.doc_id for row in packed.select("doc_id").distinct().collect()} == {number for number, content in passages.items() if content}


def test_language_stage_on_odd_tables(spark, corpus):
    docs = spark.createDataFrame(corpus, SCHEMA)
    letters = {number for number, content, *_ in corpus if content and content != "12 34"}
    plain = {row.doc_id for row in language_id.in_known_languages(docs).collect()}
    named = docs.withColumnRenamed("n_chars", "part").withColumn("place", F.lit(1)).withColumn("count", F.lit(2))
    found = language_id.in_known_languages(named)
    assert found.columns == named.columns and {row.doc_id for row in found.collect()} == plain
    # Without labels nothing can be judged but whether there are letters.
    assert {row.doc_id for row in language_id.in_known_languages(docs.withColumn("lang", F.lit(None).cast("string"))).collect()} == letters
    assert language_id.in_known_languages(docs.limit(0)).count() == 0


def test_a_star_of_links_is_not_sent_to_one_task(spark):
    links = [(0, nth) for nth in range(1, 3000)] + [(5000 + nth, 5001 + nth) for nth in range(200)]
    frame = spark.createDataFrame(links, "a long, b long").repartition(6)
    found = dict(components.smallest_reachable(spark, frame, many=100).collect())
    assert found == dict.fromkeys(range(1, 3000), 0) | dict.fromkeys(range(5001, 5201), 5000) | {node: found[node] for node in (0, 5000) if node in found}
    sizes = components.beside_least(frame, len(links), many=100).where("a = 0").groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) > 3


@pytest.mark.parametrize("bits", [2, 3])
def test_crowded_bands_are_cut_again(spark, bits):
    rng = np.random.default_rng(7)
    # The lowest bits are the same in all fingerprints, so one band has a single value.
    prints = np.unique((rng.integers(0, 1 << 40, 60) << 23).repeat(8) ^ (1 << rng.integers(23, 63, 480)) ^ (1 << rng.integers(23, 63, 480)))
    frame = spark.createDataFrame([(int(value),) for value in prints], "fingerprint long")
    assert simhash_dedup.in_shards(frame, bits, 100).groupBy("shard").count().agg(F.max("count")).first()[0] < len(prints) / 2

    def groups(crowded: int) -> dict[int, int]:
        links = simhash_dedup.tree_links(frame, bits, crowded)
        return dict(components.smallest_reachable(spark, links).collect())

    apart = [{int(value)} for value in prints]
    root = {int(value): group for value, group in zip(prints, apart, strict=True)}
    for a in map(int, prints):
        for b in map(int, prints):
            if a < b and (a ^ b).bit_count() <= bits and root[a] is not root[b]:
                root[a] |= root[b]
                for value in root[b]:
                    root[value] = root[a]
    wanted = {value: min(group) for value, group in root.items() if len(group) > 1}
    for crowded in (100, 10**6):
        found = groups(crowded)
        assert {value: found.get(value, value) for value in wanted} == wanted and set(found) <= set(wanted)
