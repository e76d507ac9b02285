"""Cheapest repair of conversations whose turns are missing, repeated, cut off or out of order.

A sound conversation may open with a system message and then alternates between user and
assistant, ending with the assistant. Each message is kept (K), given the role that is due (R) or
deleted (D), and messages without text can be inserted (I). Blank and repeated messages have to
go. The edits of a conversation are a path through a lattice: one step along it for each
message, one row for each role that can stand last. The cheapest path is found by Dijkstra's
algorithm from both ends at once; of equally cheap ones, the one with the least letters wins.

A conversation may be of any length. Messages are dealt out in their order, so that a long one is
cut into pieces which are solved in different tasks for every role that can stand before and
after them. Joining the pieces takes only those costs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidlens.llm.steps import written
from aidlens.llm.texts import slices

PIECE_ROWS, PIECE_CHARS = 512, 2_000_000  # messages and text that one piece may hold
RELABEL, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5  # costs; keeping is free, a message that is cut off costs more if it stays

# What the sound conversation ends with so far; it may stop after ASSISTANT or at the START.
START, SYSTEM, USER, ASSISTANT = range(4)
NAMES = {USER: "user", ASSISTANT: "assistant"}
DUE = (USER, USER, ASSISTANT, USER)  # the role that may be inserted or given after each of them
STOPS = (START, ASSISTANT)
ANY_STOP = -1
LEGAL = {"su", "ua", "au"}

MUST_GO = "x"
WHITE = " \t\n\x0b\x0c\r"


def steps_over(code: str) -> list[list[tuple[str, int, int]]]:
    """(letter, cost, role that stands last then) of all edits of a message, by what stood last before.

    ``code`` is the initial of its role, in upper case if the message is cut off.
    """
    extra = CUT_OFF if code.isupper() else 0
    role = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(code.lower())
    out = []
    for last in range(4):
        steps = [("D", DELETE, last), ("R", RELABEL + extra, DUE[last])]
        if role == DUE[last] or (role == SYSTEM and last == START):
            steps.append(("K", extra, role))
        out.append(steps)
    return out


STEPS = {code: steps_over(code) for code in "suaoSUAO"}
Node = tuple[int, int]  # messages passed, what stands last


def onward(codes: str, node: Node, ends: bool) -> Iterator[tuple[str, int, Node]]:
    """The edits that lead on from a node. Insertions stand before a message, or at the very end."""
    at, last = node
    if at < len(codes):
        for letter, cost, then in STEPS[codes[at]][last]:
            yield letter, cost, (at + 1, then)
    if at < len(codes) or ends:
        yield "I", INSERT, (at, DUE[last])


def backward(codes: str, node: Node, ends: bool) -> Iterator[tuple[int, Node]]:
    """The edits that lead to a node."""
    at, then = node
    for last in range(4):
        if at:
            for _, cost, reached in STEPS[codes[at - 1]][last]:
                if reached == then:
                    yield cost, (at - 1, last)
        if (at < len(codes) or ends) and DUE[last] == then:
            yield INSERT, (at, last)


@lru_cache(maxsize=50_000)
def cheapest(codes: str, entry: int, stop: int) -> tuple[int, str] | None:
    """(cost, letters) of the best edits of messages that follow ``entry`` and leave ``stop`` last.

    With ``ANY_STOP`` the conversation ends here. None if there is no way.
    """
    ends = stop == ANY_STOP
    first, goals = (0, entry), [(len(codes), last) for last in (STOPS if ends else (stop,))]
    reached, left = {first: 0}, dict.fromkeys(goals, 0)  # least costs known from the start and to the end
    done, finished = {}, dict.fromkeys(goals, 0)
    ahead, behind = [(0, first)], [(0, goal) for goal in goals]
    best = min((0 for goal in goals if goal == first), default=1 << 60)
    # All crossings of equal cost are finished, so the loop goes on while one more could tie.
    while ahead and behind and ahead[0][0] + behind[0][0] <= best:
        if ahead[0][0] <= behind[0][0]:
            cost, node = heappop(ahead)
            if node in done:
                continue
            done[node] = cost
            for _, more, then in onward(codes, node, ends):
                if cost + more < reached.get(then, 1 << 60):
                    reached[then] = cost + more
                    heappush(ahead, (cost + more, then))
                best = min(best, cost + more + left.get(then, 1 << 60))
        else:
            cost, node = heappop(behind)
            if cost > left[node]:
                continue
            finished[node] = cost
            for more, before in backward(codes, node, ends):
                if cost + more < left.get(before, 1 << 60):
                    left[before] = cost + more
                    heappush(behind, (cost + more, before))
                best = min(best, cost + more + reached.get(before, 1 << 60))
    if best == 1 << 60:
        return None
    # Nodes on a cheapest path that only the search from the start has passed get their rest from the crossings.
    for node in sorted(done, key=lambda node: (-node[0], -done[node])):
        if node not in finished and any(done[node] + more + finished.get(then, 1 << 60) == best for _, more, then in onward(codes, node, ends)):
            finished[node] = best - done[node]
    letters, node, rest = [], first, best
    while rest or node not in goals:
        letter, cost, node = min(step for step in onward(codes, node, ends) if finished.get(step[2]) == rest - step[1])
        letters.append(letter)
        rest -= cost
    return best, "".join(letters)


def ways_through(codes: str, whole: bool) -> list[dict]:
    """The best edits of a piece for all that may stand before and after it, sorted by their letters."""
    ends = [(START, ANY_STOP)] if whole else [(entry, stop) for entry in range(4) for stop in (ANY_STOP, *range(4))]
    found = [(cheapest(codes, entry, stop), entry, stop) for entry, stop in ends]
    ways = [{"entry": entry, "stop": stop, "cost": way[0], "letters": way[1]} for way, entry, stop in found if way]
    return sorted(ways, key=lambda way: way["letters"])


WAYS = "array<struct<entry: int, stop: int, cost: long, letters: string>>"
ROWS = "array<struct<role: string, text: string, code: string, copies: long>>"
FACTS = "low long, high long, turns long, opens string, closes string, blank long, duplicate long, truncated long, illegal long"
FACT_NAMES = [fact.split()[0] for fact in FACTS.split(", ")]


def describe(rows: list[tuple]) -> dict:
    """A piece of a conversation from its (turn, role, text, copies, seen) in order, without the ways through it."""
    turns = [turn for turn, *_ in rows if turn is not None]
    facts = dict.fromkeys(FACT_NAMES, 0) | {"low": min(turns, default=None), "high": max(turns, default=None), "turns": len(set(turns))}
    facts |= {"opens": rows[0][1][:1], "closes": rows[-1][1][:1]}
    messages = []
    for nth, (_, role, text, copies, seen) in enumerate(rows):
        said, initial = text.rstrip(WHITE), role[:1]
        fault = "blank" if not said else "duplicate" if seen else "truncated" if said[-1] not in ".!?" else None
        if fault:
            facts[fault] += 1
        facts["blank" if not said else "duplicate"] += copies - 1
        facts["illegal"] += copies - 1 + (nth > 0 and rows[nth - 1][1][:1] + initial not in LEGAL)
        code = initial if initial in ("s", "u", "a") else "o"
        code = MUST_GO if fault in ("blank", "duplicate") else code.upper() if fault else code
        messages.append({"role": role, "text": text, "code": code, "copies": copies})
    return facts | {"messages": messages}


def pieces(turns: DataFrame, most_rows: int = PIECE_ROWS) -> DataFrame:
    """Conversations in pieces of bounded size, in order of ``place``, with the ways through each."""
    at = F.coalesce("turn", F.lit(-(1 << 63)))
    said = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")]
    )
    name = [F.xxhash64("conv_id", "role", "text").alias("a"), F.xxhash64(F.lit(1), F.col("conv_id").isNull(), "text", "role", "conv_id").alias("b")]
    # Copies within a turn are counted before anything is sent; what comes back in a later turn is found by its first turn.
    counted = said.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies")).select("*", at.alias("at"), *name)
    again = said.select(at.alias("at"), *name).groupBy("a", "b").agg(F.min("at").alias("first"), F.max("at").alias("last")).where("first < last")
    marked = counted.join(again.drop("last"), ["a", "b"], "left").withColumn("seen", F.coalesce(F.col("at") > F.col("first"), F.lit(False)))
    order = [F.asc_nulls_first("conv_id"), "at", "role", "text"]
    key = turns.select("conv_id").schema[0].dataType.simpleString()
    schema = f"conv_id {key}, place long, whole boolean, {FACTS}, messages {ROWS}, ways {WAYS}"
    arrow = turns.sparkSession.createDataFrame([], schema).toArrow().schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, made, chars = TaskContext.get().partitionId() << 32, [], 0
        held, size, conv, opened = [], 0, None, False

        def close(ended: bool) -> None:
            nonlocal place, chars, held, size
            piece = describe(held)
            codes = "".join(row["code"] for row in piece["messages"] if row["code"] != MUST_GO)
            made.append(piece | {"conv_id": conv, "place": place, "whole": opened and ended, "ways": ways_through(codes, opened and ended)})
            place, chars, held, size = place + 1, chars + size, [], 0

        for batch in slices(batches):
            for conv_id, *row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if held and conv_id != conv:
                    close(True)
                    opened = True
                elif held and (len(held) >= most_rows or size + len(row[2]) > PIECE_CHARS):
                    close(False)
                    opened = False
                held.append(row)
                size, conv = size + len(row[2]), conv_id
                if chars > PIECE_CHARS or len(made) > 1000:
                    yield pa.RecordBatch.from_pylist(made, arrow)
                    made, chars = [], 0
        if held:
            close(False)
        if made:
            yield pa.RecordBatch.from_pylist(made, arrow)

    rows = marked.repartitionByRange(*order).sortWithinPartitions(*order)
    return rows.select("conv_id", "turn", "role", "text", "copies", "seen").mapInArrow(cut, schema)


def conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[dict]]]:
    """(conv_id, its rows) of batches that are sorted by conversation."""
    return groupby((row for batch in batches for row in batch.to_pylist()), key=lambda row: row["conv_id"])


def join_pieces(ways: list[list[dict]]) -> list[int]:
    """Which way to take through each piece of a conversation."""
    rest, chosen = {ANY_STOP: 0}, []
    for piece in reversed(ways):
        best: dict[int, tuple[int, int]] = {}
        for nth, way in enumerate(piece):  # sorted by letters, so the first of equal costs has the least ones
            if way["stop"] in rest:
                best[way["entry"]] = min(best.get(way["entry"], (1 << 60, 0)), (way["cost"] + rest[way["stop"]], nth))
        chosen.append({entry: nth for entry, (_, nth) in best.items()})
        rest = {entry: cost for entry, (cost, _) in best.items()}
    last, taken = START, []
    for piece, choice in zip(ways, reversed(chosen), strict=True):
        taken.append(choice[last])
        last = piece[taken[-1]]["stop"]
    return taken


def edit(piece: dict) -> dict:
    """Apply the chosen way to a piece: its cost, the letters of all its edits, and the messages that result."""
    way, letters, messages, cost = piece["way"], [], [], piece["way"]["cost"]
    last, edits = way["entry"], iter(way["letters"])

    def give(role: str, text: str) -> int:
        messages.append({"role": role, "text": text})
        return {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]

    for row in piece["messages"]:
        dropped = row["copies"]
        if row["code"] != MUST_GO:
            dropped -= 1
            while (letter := next(edits)) == "I":
                letters.append(letter)
                last = give(NAMES[DUE[last]], "")
            letters.append(letter)
            if letter != "D":
                last = give(row["role"] if letter == "K" else NAMES[DUE[last]], row["text"])
        letters.append("D" * dropped)
        cost += DELETE * dropped
    for letter in edits:
        letters.append(letter)
        last = give(NAMES[DUE[last]], "")
    return {name: piece[name] for name in ("conv_id", "place", *FACT_NAMES)} | {"cost": cost, "audit": "".join(letters), "messages": messages}


def repair_conversations(turns: DataFrame, most_rows: int = PIECE_ROWS) -> DataFrame:
    """Repair the conversations of ``turns`` (conv_id, turn, role, text) at the least cost.

    Returns them in pieces: conv_id, place (pieces of a conversation in order), counts of faults
    found in the piece, cost, audit (the letters of its edits) and messages, a list of (role,
    text). Most conversations are one piece. Messages are taken by turn, null first, and within
    a turn by role and text. Null roles and texts are empty ones. A message is blank if it has
    nothing but white space, a duplicate if the conversation had its role and text before, and
    truncated if it ends without one of ``.!?``; the first of these counts. Rows without a
    conv_id are one conversation. Other columns are left out. ``most_rows`` bounds the messages of a piece.
    """
    spark = turns.sparkSession
    found = written(spark, pieces(turns, most_rows))
    key, way = found.schema["conv_id"].dataType.simpleString(), "struct<entry: int, stop: int, cost: long, letters: string>"

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in conversations(batches):
            rows = list(rows)
            taken = join_pieces([row["ways"] for row in rows])
            yield pa.RecordBatch.from_arrays([pa.array([row["place"] for row in rows], pa.int64()), pa.array(taken, pa.int32())], ["place", "nth"])

    parts = found.where("not whole")
    costs = F.transform("ways", lambda w: F.struct(w["entry"].alias("entry"), w["stop"].alias("stop"), w["cost"].alias("cost")))
    sorted_ = parts.select("conv_id", "place", costs.alias("ways")).repartition("conv_id").sortWithinPartitions("conv_id", "place")
    chosen = sorted_.mapInArrow(choose, "place long, nth int")
    joined = parts.join(chosen, "place").withColumn("way", F.get("ways", "nth")).drop("ways", "nth")
    ready = found.where("whole").withColumn("way", F.get("ways", F.lit(0))).drop("ways").unionByName(joined)
    schema = f"conv_id {key}, place long, {FACTS}, cost long, audit string, messages array<struct<role: string, text: string>>"
    arrow = spark.createDataFrame([], schema).toArrow().schema

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                yield pa.RecordBatch.from_pylist([edit(piece) for piece in batch.slice(start, 500).to_pylist()], arrow)

    return ready.mapInArrow(apply, schema)


def summarise(repaired: DataFrame) -> DataFrame:
    """One row for each conversation of ``repair_conversations``.

    Columns: conv_id, gaps (numbers missing between its first and last turn), blank, duplicate,
    truncated, illegal (neighbours whose roles can't follow each other), cost, audit, and
    repaired_sha256, taken from the repaired messages as lines of ``role:text``.
    """
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, {', '.join(f'{name} long' for name in counts)}, audit string, repaired_sha256 string"
    arrow = repaired.sparkSession.createDataFrame([], schema).toArrow().schema

    def total(rows: Iterator[dict]) -> dict:
        sums, audit, digest, low, high, turns, closes, lines = dict.fromkeys(counts, 0), [], hashlib.sha256(), None, None, 0, None, 0
        for row in rows:
            for name in counts[1:]:
                sums[name] += row[name]
            sums["illegal"] += closes is not None and closes + row["opens"] not in LEGAL
            closes = row["closes"]
            if row["low"] is not None:
                turns += row["turns"] - (row["low"] == high)
                low, high = row["low"] if low is None else low, row["high"]
            audit.append(row["audit"])
            for message in row["messages"]:
                digest.update(f"{chr(10) if lines else ''}{message['role']}:{message['text']}".encode())
                lines += 1
        gaps = 0 if low is None else high - low + 1 - turns
        return sums | {"gaps": gaps, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = []
        for conv_id, rows in conversations(batches):
            made.append({"conv_id": conv_id} | total(rows))
            if len(made) == 1000:
                yield pa.RecordBatch.from_pylist(made, arrow)
                made = []
        if made:
            yield pa.RecordBatch.from_pylist(made, arrow)

    return repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(sum_up, schema)
