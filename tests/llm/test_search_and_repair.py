"""Ranked search, conversation repair and quality scores against plain versions on small made-up tables."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from aidlens.llm import conversation_repair, lexical_search, quality

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LEGAL = ("su", "ua", "au")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranking(docs: list[tuple], queries: list[tuple], most: int) -> list[tuple]:
    """Every document scored for every query."""
    held = [(number, Counter(terms(text))) for number, text, *_ in docs if terms(text)]
    length, df = sum(sum(counts.values()) for _, counts in held), Counter(term for _, counts in held for term in counts)
    out = []
    for item, text in set(queries):
        scores = []
        for number, counts in held:
            norm, score = 50 + 50 * sum(counts.values()) * len(held) // length, 0
            for term in set(terms(text)) & set(counts):
                weight = math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[term] + 1)))
                score += weight * (10**9 * counts[term] // (1000 * counts[term] + 20 * norm))
            if score:
                scores.append((-score, number is None, number or 0, number))
        out += [(item, rank, found[3], -found[0]) for rank, found in enumerate(sorted(scores)[:most], 1)]
    return out


def test_search_equals_scoring_everything(spark):
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdé1") for _ in range(1 + nth % 4)) for nth in range(120)]
    draw = lambda n: [words[min(int(rng.expovariate(0.05)), 119)] for _ in range(n)]
    docs = [(number, rng.choice([" ", "-", "\n", "_A "]).join(draw(rng.randrange(1, 60))), "x", 1) for number in range(600)]
    docs += [(1000 + nth, docs[5][1], "a copy", 1) for nth in range(70)]
    docs += [(2000, None, "", 1), (2001, "", "", 1), (2002, "?! -", "", 1), (None, docs[7][1], "", 1), docs[9], docs[9], (2003, " ".join(draw(40000)), "", 1)]
    queries = [(item, " ".join(draw(rng.randrange(1, 30)))) for item in range(25)] + [(90, docs[5][1]), (90, docs[5][1]), (91, None), (92, "unheard of"), (93, "!")]
    table = spark.createDataFrame(docs, "doc_id long, text string, terms string, n int").repartition(5)
    items = spark.createDataFrame(queries, "item_id long, text string")
    found = lexical_search.search(table, items).collect()
    assert Counter(map(tuple, found)) == Counter(ranking(docs, queries, lexical_search.BEST))
    assert lexical_search.search(table.limit(0), items).count() == 0
    assert lexical_search.search(table, items.limit(0)).count() == 0


def test_pair_bounds_hold_and_are_tighter():
    rng = np.random.default_rng(5)
    doc, term = np.divmod(np.unique(rng.integers(0, 300 * 20, 2000)), 20)
    impact = rng.integers(1, 1000, len(doc))
    shard = lexical_search.Shard(doc, term, impact, 300)
    tighter = 0
    for a in range(20):
        for b in range(a):
            both = np.bincount(doc[(term == a) | (term == b)], impact[(term == a) | (term == b)])
            assert both.max() == shard.bound((b, a))
            tighter += shard.bound((b, a)) < shard.most[a] + shard.most[b]
    assert tighter > 100


def cheapest(rows: list[tuple]) -> tuple[int, str, tuple]:
    """(cost, edits, messages) by trying all edits from left to right; rows of (role, text, has to go, is cut off)."""
    due, names = {"": "u", "s": "u", "u": "a", "a": "u"}, {"u": "user", "a": "assistant"}

    def put(ways: dict, last: str, way: tuple) -> None:
        ways[last] = min(way, ways.get(last, way))

    def inserted(ways: dict) -> dict:
        for _ in range(4):
            for last, (cost, edits, said) in list(ways.items()):
                put(ways, due[last], (cost + 5, edits + "I", (*said, (names[due[last]], ""))))
        return ways

    ways = inserted({"": (0, "", ())})
    for role, text, must_go, cut_off in rows:
        after: dict = {}
        for last, (cost, edits, said) in ways.items():
            put(after, last, (cost + 2, edits + "D", said))
            if not must_go:
                put(after, due[last], (cost + 1 + 5 * cut_off, edits + "R", (*said, (names[due[last]], text))))
                if role[:1] == due[last] or (role[:1] == "s" and not last):
                    put(after, role[:1], (cost + 5 * cut_off, edits + "K", (*said, (role, text))))
        ways = inserted(after)
    return min(ways[last] for last in ("", "a") if last in ways)


def repaired(turns: list[tuple]) -> list[tuple]:
    """One row for each conversation, worked out in plain Python."""
    talks = defaultdict(list)
    for conv, turn, role, text, *_ in turns:
        talks[conv].append((turn, role or "", text or ""))
    out = []
    for conv, rows in talks.items():
        rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
        seen, faults, marked = set(), Counter(), []
        for _, role, text in rows:
            said = text.rstrip(" \t\n\x0b\x0c\r")
            fault = "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else ""
            faults[fault] += 1
            seen.add((role, text))
            marked.append((role, text, fault in ("blank", "duplicate"), fault == "truncated"))
        numbers = {turn for turn, *_ in rows if turn is not None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[1][:1] + b[1][:1] not in LEGAL for a, b in zip(rows, rows[1:], strict=False))
        cost, edits, said = cheapest(marked)
        digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in said).encode()).hexdigest()
        out.append((conv, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, edits, digest))
    return out


@pytest.fixture(scope="module")
def talks() -> list[tuple]:
    """Conversations of random lengths and faults, made up for this test."""
    rng = random.Random(8)
    roles, texts = ["user", "assistant", "user", "assistant", "system", "tool", "", None], ["Hi.", "So?", "and", " ", None, "Yes!", "well,", "No. "]
    rows = []
    for conv in range(150):
        for turn in range(rng.choice([1, 2, 3, 5, 8, 30])):
            role = rng.choice(roles) if rng.random() < 0.3 else roles[turn % 2]
            text = rng.choice(texts) if rng.random() < 0.4 else f"Number {rng.random()}{rng.choice('..!?x')}"
            rows += [(conv, rng.choice([turn, turn, turn, None, turn - 1]), role, text, "extra")] * rng.choice([1, 1, 1, 1, 2, 3])
    rows += [(None, 1, "user", "Nobody's.", ""), (None, 2, "assistant", "Indeed.", "")]
    return rows


@pytest.mark.parametrize("most_rows", [1, 3, 512])
def test_repairs_are_the_cheapest(spark, talks, most_rows):
    table = spark.createDataFrame(talks, "conv_id long, turn int, role string, text string, place string").repartition(4)
    found = conversation_repair.summarise(conversation_repair.repair_conversations(table, most_rows)).collect()
    assert Counter(map(tuple, found)) == Counter(repaired(talks))


def test_no_conversations(spark):
    table = spark.createDataFrame([], "conv_id string, turn int, role string, text string")
    assert conversation_repair.summarise(conversation_repair.repair_conversations(table)).count() == 0


def labelled(rng: random.Random, n: int) -> list[tuple]:
    """Made-up texts: plain sentences, and poor ones that repeat words, shout or are full of signs."""
    rows = []
    for number in range(n):
        words = ["".join(rng.choice("etaoinshr") for _ in range(rng.randrange(1, 9))) for _ in range(rng.randrange(20, 200))]
        kind = number % 8
        if kind == 0:
            words = [word for word in words[:12] for _ in range(9)]
        elif kind == 1:
            words = [word.upper() + "!!" for word in words]
        elif kind == 2:
            words = [word + rng.choice(["$$", "%%", " |"]) for word in words]
        rows.append((number, " ".join(words) + ".", int(kind > 2), "en"))
    return rows


def test_quality_of_texts_not_learned(spark):
    rows = labelled(random.Random(2), 1200)
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int, stats string").repartition(3)
    stats = quality.text_statistics(docs)
    model = quality.fit(stats.where("doc_id < 800").join(docs.select("doc_id", "label"), "doc_id"))
    scores = dict(quality.score_texts(stats, model).collect())
    right = [(scores[number] >= 0.5) == bool(label) for number, _, label, _ in rows[800:]]
    assert sum(right) / len(right) > 0.97


def test_quality_of_odd_texts(spark):
    rows = [(1, None, 1), (1, "", None), (1, "a", 0), (None, "b. " * 200_000, 1), (2, "c", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    stats = quality.text_statistics(docs)
    plain = quality.fit(stats.limit(0).join(docs.select("doc_id", "label"), "doc_id"))
    assert [row.score for row in quality.score_texts(stats, plain).collect()] == [0.5] * 5
    few = quality.fit(stats.where("doc_id = 1").join(docs.select("doc_id", "label"), "doc_id"))
    scores = [row.score for row in quality.score_texts(stats, few).collect()]
    assert len(scores) == 5 and all(0 <= score <= 1 for score in scores)
