"""Deduplication, language identification and scores against brute force on small made-up corpora."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidlens.llm import chunk_dedup, language_id, simhash_dedup, span_dedup, suffix_tree_lm, vector_dedup
from aidlens.llm.components import smallest_reachable
from aidlens.llm.texts import keep_rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, kept int, n_words int"


def corpus() -> list[tuple]:
    """Made-up documents: copies, near copies, shared passages, nulls, repeated rows and ids, a very long text."""
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 7)))
    shared, base = [word() for _ in range(50)], [word() for _ in range(400)]
    texts = [" ".join(word() for _ in range(rng.randrange(1, 200))) for _ in range(40)]
    texts += [" ".join([word(), *shared[: 30 + n], word()]) for n in range(20)]
    texts += [" ".join([*base[:n], word(), *base[n + 1 :]]) for n in range(0, 400, 40)]
    texts += [texts[0], texts[0].replace(" ", "\n"), texts[1] + "  ", "", None, None, " \t", "aa " * 90, "bb " * 36, "é\x1cß\x85 x", "z" * 40000]
    texts.append(" ".join(word() for _ in range(30000)))
    rows = [(number, text, number % 3, None) for number, text in enumerate(texts)]
    return [*rows, rows[3], rows[3], (None, "no id", 0, 0), (None, None, 1, 1), (5, "an id that occurs twice", 0, 0)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(3).cache()


def groups(size: int, linked) -> list[int]:
    """Components of positions by brute force; ``linked(a, b)`` for b < a."""
    root = list(range(size))

    def find(a: int) -> int:
        while root[a] != a:
            a = root[a]
        return a

    for a in range(size):
        for b in range(a):
            if linked(a, b):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return [find(a) for a in range(size)]


def test_exact_duplicates(spark, docs):
    wanted = defaultdict(list)
    for number, text, *_ in corpus():
        wanted[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), number is None, number or 0, number))
    found = chunk_dedup.exact_duplicates(docs).collect()
    rows = [(m[3], min(group)[3], len(group)) for group in wanted.values() for m in group]
    assert Counter((row.doc_id, row.keep_id, row.group_size) for row in found) == Counter(rows)
    assert sum(row.kept for row in found) == len(wanted)
    left = keep_rows(docs, chunk_dedup.exact_duplicates(docs).where("kept"))
    assert left.count() == len(wanted)
    assert left.columns == docs.columns
    assert chunk_dedup.exact_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates(spark, docs):
    prints = []
    for _, text, *_ in corpus():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[n : n + 3]) for n in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
        prints.append(sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)))
    root = groups(len(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    first = {r: min((row[0] for row, s in zip(corpus(), root, strict=True) if s == r and row[0] is not None), default=None) for r in root}
    found = simhash_dedup.near_duplicates(spark, docs).collect()
    wanted = Counter((row[0], p, first[r]) for row, p, r in zip(corpus(), prints, root, strict=True))
    assert Counter((row.doc_id, row.fingerprint % (1 << 64), row.component_id) for row in found) == wanted
    assert keep_rows(docs, simhash_dedup.near_duplicates(spark, docs).where("kept")).count() == len(set(root))
    assert simhash_dedup.near_duplicates(spark, docs.limit(0)).count() == 0


def test_trees_find_all_links():
    rng = np.random.default_rng(4)
    prints = rng.integers(0, 1 << 63, 40).astype(np.uint64)
    near = prints[rng.integers(0, 40, 300)] ^ (np.uint64(1) << rng.integers(0, 64, 300).astype(np.uint64))
    prints = np.unique(np.concatenate((prints, near)))
    found = {(a, b) for left, right in simhash_dedup.Trees(prints, np.zeros(len(prints))).links(3, most=50) for a, b in zip(left, right, strict=True)}
    wanted = {(a, b) for b in range(len(prints)) for a in range(b) if (int(prints[a]) ^ int(prints[b])).bit_count() <= 3}
    assert found == wanted


def test_components_of_a_chain_and_a_star(spark):
    links = [(n, n + 1) for n in range(40)] + [(100, 100 + n) for n in range(30)] + [(7, 7)]
    found = dict(smallest_reachable(spark, spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {n: 0 for n in range(1, 41)} | {100 + n: 100 for n in range(1, 30)}


def test_repeated_passages(spark, docs):
    words = [WORD.findall(text or "") for _, text, *_ in corpus()]
    times = Counter(tuple(own[n : n + 35]) for own in words for n in range(len(own) - 34))
    wanted = Counter()
    for (number, *_), own in zip(corpus(), words, strict=True):
        gone = {n + k for n in range(len(own) - 34) if times[tuple(own[n : n + 35])] > 1 for k in range(35)}
        wanted[number, len(own), len(gone), " ".join(word for n, word in enumerate(own) if n not in gone)] += 1
    found = span_dedup.remove_repeats(spark, docs).collect()
    assert Counter((row.others.doc_id, row.n_words, row.n_removed, " ".join(WORD.findall(row.text or ""))) for row in found) == wanted
    assert span_dedup.without_repeats(spark, docs).columns == docs.columns
    assert span_dedup.remove_repeats(spark, docs.limit(0)).count() == 0


def test_vectors(spark):
    rng = np.random.default_rng(6)
    centre = rng.normal(size=(12, 16))
    vectors = [(centre[n % 12] + rng.normal(size=16) * 0.06).tolist() for n in range(300)]
    vectors += [vectors[0]] * 5 + [None, [0.0] * 16, [math.nan] * 16, [None] * 16, [1e-200] * 16, [1e200] * 16]
    rows = [(number, vector, (number % 2 if number % 17 else None), 0) for number, vector in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, n_links int")
    unit = [None if v is None or None in v or not np.isfinite(v).all() or not any(v) else np.array(v) / max(map(abs, v)) for v in vectors]
    unit = [None if u is None else u / np.linalg.norm(u) for u in unit]

    def linked(a: int, b: int) -> bool:
        same = rows[a][2] is not None and rows[a][2] == rows[b][2]
        return same and unit[a] is not None and unit[b] is not None and float(unit[a] @ unit[b]) >= 0.98

    root = groups(len(rows), linked)
    wanted = {a: (sum(linked(a, b) for b in range(len(rows)) if a != b), root[a]) for a in range(len(rows))}
    found = {row.vec_id: (row.n_links, row.component_id) for row in vector_dedup.near_vectors(spark, table).collect()}
    assert sum(n for n, _ in wanted.values()) > 1000
    assert found == wanted
    assert vector_dedup.near_vectors(spark, table.limit(0)).count() == 0


def test_dense_lists_are_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "HELD", 16)
    rng = np.random.default_rng(2)
    vectors = np.concatenate((1 + rng.normal(size=(300, 8)) * 0.01, rng.normal(size=(20, 8))))
    table = spark.createDataFrame([(n, vector.tolist(), 1) for n, vector in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    dealt = table.select(F.lit(5).alias("shard"), (F.col("vec_id") < 300).alias("own"), F.col("vec_id").alias("node"))
    sizes = [row["n"] for row in vector_dedup.blocks(dealt).groupBy("shard").agg(F.sum(F.col("own").cast("int")).alias("n")).collect()]
    assert sum(sizes) == 300
    assert max(sizes) < 40
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.98
    root = groups(len(vectors), lambda a, b: near[a, b])
    found = {row.vec_id: (row.n_links, row.component_id) for row in vector_dedup.near_vectors(spark, table).collect()}
    assert found == {n: (near[n].sum() - 1, root[n]) for n in range(len(vectors))}


def test_language_of_unseen_texts(spark):
    rng = random.Random(8)
    # Two made-up languages with different syllables.
    parts = {"aa": ["ta", "ko", "mi", "ra", "su"], "bb": ["sch", "ein", "ung", "ver", "gt"]}
    text = lambda lang: " ".join("".join(rng.choice(parts[lang]) for _ in range(3)) for _ in range(20))
    rows = [(n, text(lang), lang) for n, lang in enumerate(["aa", "bb"] * 150)]
    table = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 .", None), (902, "", "bb")], "doc_id long, text string, lang string")
    found = language_id.identify(table, language_id.train(table.where("doc_id < 200"))).collect()
    right = [row.lang_pred == rows[row.doc_id][2] for row in found if 200 <= row.doc_id < 300]
    assert np.mean(right) > 0.98
    assert {row.lang_pred for row in found if row.doc_id >= 900} == {"und"}
    assert language_id.in_known_languages(table).count() >= 299
    assert {row.lang_pred for row in language_id.identify(table, language_id.train(table.limit(0))).collect()} == {"und"}


def test_texts_in_other_languages_are_rejected(spark):
    rng = random.Random(9)
    # Made-up languages; the labels teach only the first two.
    parts = {"aa": ["ta", "ko", "mi", "ra", "su"], "bb": ["sch", "ein", "ung", "ver", "gt"], "cc": ["ploz", "yw", "dja", "hux", "fe"]}
    text = lambda lang: " ".join("".join(rng.choice(parts[lang]) for _ in range(3)) for _ in range(20))
    rows = [(n, text(lang), lang) for n, lang in enumerate(["aa", "bb"] * 150)] + [(n, text("cc"), None) for n in range(300, 350)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = [row.doc_id for row in language_id.in_known_languages(table).collect()]
    assert sum(n < 300 for n in kept) >= 299
    assert not any(n >= 300 for n in kept)
    found = language_id.identify(table, language_id.train(table)).collect()
    assert all(row.rejected for row in found if row.doc_id >= 300)


def test_long_texts_are_learned_beyond_their_opening(spark):
    # Made-up languages behind the same made-up opening.
    opening = "all rights reserved under this licence " * 40
    rows = [(n, opening + ("tako mira suko " if n % 2 else "schein verung gtein ") * 300, "aa" if n % 2 else "bb") for n in range(60)]
    model = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert [model.langs[best] for best in model.predict([b"mira tako suko", b"verung schein gtein"])[0]] == ["aa", "bb"]


def test_a_rare_language_is_learned(spark):
    # Made-up languages; one has 12 of 20,012 rows.
    rows = spark.range(20012).select(
        F.col("id").alias("doc_id"),
        F.concat(F.expr("if(id < 12, 'schein verung gtein ungsch ', 'tako mira suko rami ')"), F.col("id").cast("string")).alias("text"),
        F.expr("if(id < 12, 'bb', 'aa')").alias("lang"),
    )
    model = language_id.train(rows, sample=400)
    assert model.langs == ["aa", "bb"]
    assert [model.langs[best] for best in model.predict([b"verung schein", b"mira tako"])[0]] == ["bb", "aa"]


def test_scores(spark, docs):
    learns = F.coalesce(F.col("doc_id") % 4 != 1, F.lit(True))
    words = [[*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), "\n"] for _, text, *_ in corpus()]
    times = Counter(word for (number, *_), own in zip(corpus(), words, strict=True) if number is None or number % 4 != 1 for word in own)
    scale = sum(times.values()) + len(times) + 1
    found = suffix_tree_lm.score_texts(spark, docs, learns).collect()
    wanted = sorted(
        (str(number), len(own), sum(times[word] > 0 for word in own), round(sum(math.log10((times[word] + 1) / scale) for word in own), 3))
        for (number, *_), own in zip(corpus(), words, strict=True)
    )
    assert sorted((str(row.doc_id), row.n_tokens, row.n_known, round(row.base_score, 3)) for row in found) == wanted
    assert suffix_tree_lm.score_texts(spark, docs.limit(0), learns).count() == 0
    no_contexts = suffix_tree_lm.score_texts(spark, spark.createDataFrame([(1, "one"), (2, None)], "doc_id long, text string"), F.lit(True))
    assert sorted((row.doc_id, row.n_tokens, row.n_known) for row in no_contexts.collect()) == [(1, 2, 2), (2, 1, 1)]


def tree_scores(learned: list[list[str]], texts: list[list[str]]) -> list[float]:
    """log10 probabilities of texts by a suffix tree in plain dictionaries; every text ends with an end."""
    lm = suffix_tree_lm
    times = Counter(tuple(text[at : at + n]) for text in learned for n in range(1, lm.DEPTH + 2) for at in range(len(text) - n + 1))
    followers = defaultdict(list)
    for gram in times:
        followers[gram[:-1]].append(gram[-1])
    tokens, distinct = sum(map(len, learned)), len(followers[()])

    @cache
    def stays(context: tuple) -> bool:
        n, fan = times[context], len(followers[context])
        if n < lm.LEAST or n > tokens / lm.LARGE:
            return n >= lm.LEAST
        gain = 0.0
        for word in followers[context]:
            count, shorter = times[*context, word], chance(context[1:], word)
            gain += count * math.log((max(count - 1 - lm.DISCOUNT, 0) + lm.DISCOUNT * fan * shorter) / (n - 1) / shorter)
        return gain > lm.DIVERGENCE

    @cache
    def chance(context: tuple, word: str) -> float:
        if not context:
            return (times[(word,)] + 1) / (tokens + distinct + 1)
        shorter = chance(context[1:], word)
        if not stays(context):
            return shorter
        return (max(times[*context, word] - lm.DISCOUNT, 0) + lm.DISCOUNT * len(followers[context]) * shorter) / times[context]

    return [sum(math.log10(chance(tuple(text[max(0, at - lm.DEPTH) : at]), word)) for at, word in enumerate(text)) for text in texts]


@pytest.mark.parametrize("large", [1000, 10**9, 20])
def test_tree_scores(spark, monkeypatch, large):
    rng = random.Random(5)
    words = [f"w{nth}" for nth in range(60)]
    follow = {word: rng.sample(words, 3) for word in words}

    def text() -> list[str]:
        said = [rng.choice(words)]
        while rng.random() < 0.97:
            said.append(rng.choice(follow[said[-1]]) if rng.random() < 0.8 else words[int(rng.expovariate(0.1)) % 60])
        return said

    texts = [text() for _ in range(300)]
    frame = spark.createDataFrame([(nth, " ".join(said)) for nth, said in enumerate(texts)], "doc_id long, text string").repartition(5)
    monkeypatch.setattr(suffix_tree_lm, "LARGE", large)
    monkeypatch.setattr(suffix_tree_lm, "BUCKET", 2000)
    found = {row.doc_id: row.score for row in suffix_tree_lm.score_texts(spark, frame, F.col("doc_id") < 200).collect()}
    ended = [[*said, "\n"] for said in texts]
    wanted = tree_scores(ended[:200], ended)
    assert [found[nth] for nth in range(300)] == pytest.approx(wanted, rel=1e-4)


def test_order_of_words_matters(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text")
    held_out = F.col("doc_id") % 7 == 2
    shuffled = F.concat_ws(" ", F.shuffle(F.split("text", r"[\x20\x09-\x0D]+"), F.lit(1)))

    def per_token(texts: DataFrame) -> tuple[float, float]:
        found = suffix_tree_lm.score_texts(spark, texts, ~held_out).where(held_out)
        score, base, n = found.agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
        return score / n, base / n

    (score, base), (mixed, _) = per_token(docs), per_token(docs.withColumn("text", F.when(held_out, shuffled).otherwise(F.col("text"))))
    assert score > base + 0.2 and score > mixed + 0.3
