"""Token counts by a compiled finite-state tokenizer.

The pieces of a SentencePiece BPE model are compiled into a deterministic transducer whose
transitions carry the number of tokens they add. A stretch of text is then a state map: from
the state before it to the state after it and the tokens in between. Maps compose, so the
parts of a text are counted apart and joined by a prefix scan. A part that starts at a space
has a map that is the same for every state before it; most text is counted that way, each
distinct part once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidlens.llm.automaton import MergeRules, TokenMachine
from aidlens.llm.texts import read_documents, slices

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"  # stands for a space inside pieces
PARTS = re.compile(f"{SPACE}+[^{SPACE}]*")


def merge(text: str, scores: dict[str, float]) -> tuple[str, str]:
    """The two halves that a piece is made from when its characters are merged.

    The best-scored pair is joined first, the leftmost of equals, until the piece is whole.
    """
    parts = list(text)
    while len(parts) > 2:
        joined = [(-scores[both], at) for at in range(len(parts) - 1) if (both := parts[at] + parts[at + 1]) in scores]
        if not joined:
            break
        at = min(joined)[1]
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts[0], "".join(parts[1:])


def merge_rules(names: dict[int, str], scores: dict[str, float]) -> MergeRules:
    """The rules of a piece model: any two neighbours join if they make a piece, best score first."""
    numbers = {name: number for number, name in names.items()}
    ranks = {score: nth for nth, score in enumerate(sorted(set(scores.values()), reverse=True), 1)}
    made = {}
    for name, number in numbers.items():
        if len(name) > 1:
            left, right = merge(name, scores)
            if right in numbers and left in numbers:
                made[number] = (ranks[scores[name]], numbers[left], numbers[right])

    def merged_at(left: int, right: int) -> int | None:
        score = scores.get(names[left] + names[right])
        return None if score is None else ranks[score]

    return MergeRules(made, merged_at)


class Counter(dict):
    """Number of tokens of each part of a text: what follows one space, up to the next."""

    def __init__(self, model: bytes, most_parts: int = 1_000_000, stretch: int = 4096):
        super().__init__()
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        plain = [
            number
            for number in range(pieces.get_piece_size())
            if not (pieces.is_control(number) or pieces.is_unknown(number) or pieces.is_byte(number) or pieces.is_unused(number))
        ]
        names = {number: pieces.id_to_piece(number) for number in plain}
        rules = merge_rules(names, {name: pieces.get_score(number) for number, name in names.items()})
        # A character that is no piece is written as its bytes.
        self.machine = TokenMachine(((name, number) for number, name in names.items()), rules.may_follow, lambda char: len(char.encode()))
        self.most_parts, self.stretch = most_parts, stretch

    def __missing__(self, part: str) -> int:
        if len(self.machine.half_read) > self.machine.most_states:
            self.machine.clear()
        text = SPACE + part
        count = self.machine.count(text)[1] if len(text) <= self.stretch else self.scan(text)
        if len(part) < 64:
            self[part] = count
        return count

    def state_map(self, text: str, start: int, entry: int | None = None) -> dict[int, tuple[int, int]]:
        """{state before: (state after, tokens)} of one stretch; without ``entry``, for the state that the text just before it leads to."""
        if entry is None:
            entry = self.machine.count(text[max(0, start - 64) : start])[0]
        return {entry: self.machine.count(text[start : start + self.stretch], entry)}

    def scan(self, text: str) -> int:
        """Compose the state maps of a long part's stretches from left to right."""
        state = total = 0
        for start in range(0, len(text), self.stretch):
            arcs = self.state_map(text, start)
            if state not in arcs:
                arcs = self.state_map(text, start, state)
            state, tokens = arcs[state]
            total += tokens
        return total

    def count(self, text: str) -> int:
        """Number of tokens of a whole text."""
        if not text:
            return 0
        parts = text.split(" ")
        if "" in parts or SPACE in text:
            parts = [part[1:] for part in PARTS.findall(SPACE + text.replace(" ", SPACE))]
        if len(self) > self.most_parts:
            self.clear()
        return sum(map(self.__getitem__, parts))


@lru_cache(maxsize=1)
def counter_of(model: bytes) -> Counter:
    """The transducer of a model, compiled once in each Python process."""
    return Counter(model)


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """Return (doc_id, n_bytes, n_tokens) for every row of ``docs``.

    ``model_file`` is a SentencePiece BPE model with byte fallback that keeps text as it is.
    Begin and end tokens aren't counted. A null text counts as an empty one: no bytes and no
    tokens. Repeated rows stay; other columns are left out.
    """
    with open(model_file, "rb") as file:
        model = file.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = counter_of(model)
        for batch in slices(batches):
            counts = pa.array([counter.count(text or "") for text in batch.column("text").to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), counts], ["doc_id", "n_bytes", "n_tokens"])

    sized = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    key = sized.schema["doc_id"].dataType.simpleString()
    return sized.mapInArrow(count, f"doc_id {key}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None, limit: int = 4096) -> DataFrame:
    """Token counts of every text of ``documents``, and whether they exceed ``limit``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    counts = count_tokens(read_documents(spark, tables_dir), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
