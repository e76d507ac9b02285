"""Byte-level BPE encoding and decoding by a tokenization automaton.

The merges of a vocabulary are compiled into a deterministic automaton over tokens. It starts
with one arc per byte. The merge of ``u`` and ``v`` then adds a gadget: an arc for the joined
token wherever ``u`` could stand, leading on as ``v`` does, while ``v`` may no longer come
right after ``u``. The arcs that remain after the last merge allow exactly the token sequences
that merging produces. Pre-split words are encoded by table-driven transitions of this
automaton; decoding emits the labels of the arcs.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidlens.llm.automaton import MergeRules, TokenPaths
from aidlens.llm.texts import WHITE, read_documents, slices, spaced_parts

TOKENIZER_FILE = "byte_bpe_50k.json"

# The words that a byte-level vocabulary is merged within.
WORDS = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{WHITE}\p{{L}}\p{{N}}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+"
)


MARKS = frozenset(".,;:!?")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file: printable ones for themselves."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {chr(byte): byte for byte in shown} | {chr(256 + nth): byte for nth, byte in enumerate(hidden)}


class Codec:
    """Encoder and decoder of one vocabulary; ids are little-endian unsigned 32-bit integers."""

    def __init__(self, vocabulary: bytes, most_words: int = 250_000):
        spec = json.loads(vocabulary)
        letters, ids = byte_letters(), spec["model"]["vocab"]
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.labels: dict[int, bytes] = {
            number: bytes(letters[letter] for letter in token) for token, number in ids.items() if token not in self.special
        }
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in spec["model"]["merges"]]
        time = {(ids[left], ids[right]): nth for nth, (left, right) in enumerate(pairs, 1)}
        made = {ids[left + right]: (nth, ids[left], ids[right]) for nth, (left, right) in enumerate(pairs, 1)}
        rules = MergeRules(made, lambda left, right: time.get((left, right)))
        self.paths = TokenPaths({label: number for number, label in self.labels.items()}, rules)
        self.labels |= {number: text.encode() for text, number in self.special.items()}
        names = sorted(self.special, key=len, reverse=True)
        self.special_texts = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None
        self.words = KnownWords(self, most_words)

    def encode_part(self, text: str) -> bytes:
        """The ids of a text that starts where a word starts."""
        ids: list[int] = []
        for part in self.special_texts.split(text) if self.special_texts else [text]:
            if part in self.special:
                ids.append(self.special[part])
                continue
            for word in WORDS.findall(part):
                ids += self.paths.encode(word.encode())
        return array("I", ids).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a whole text."""
        first, rest = spaced_parts(text)
        if len(self.words) > self.words.most:
            self.words.age()
        return self.encode_part(first) + b"".join(map(self.words.__getitem__, rest))

    def decode(self, ids: bytes) -> str:
        """The text of ids; bytes that aren't UTF-8 become the replacement character."""
        labels = self.labels
        return b"".join([labels[number] for number in memoryview(ids).cast("I")]).decode("utf-8", "replace")


class KnownWords(dict):
    """Ids of the parts of texts, encoded once. Long parts aren't kept.

    Parts are remembered in two generations, so those in use outlast a change.
    """

    def __init__(self, codec: Codec, most: int):
        super().__init__()
        self.codec, self.most, self.older = codec, most, {}

    def age(self) -> None:
        """Forget the parts that weren't used since the last change."""
        self.older = dict(self)
        self.clear()

    def __missing__(self, part: str) -> bytes:
        ids = self.older.pop(part, None)
        if ids is None:
            if part.isalpha():  # a single word
                ids = array("I", self.codec.paths.encode(b" " + part.encode())).tobytes()
            elif part[-1:] in MARKS and part[:-1].isalpha():  # a word and one mark, which are two
                ids = self[part[:-1]] + self.codec.encode_part(part[-1])
            else:
                ids = self.codec.encode_part(part if part[:1] == "\n" else " " + part)
        if len(part) < 64:
            self[part] = ids
        return ids


@lru_cache(maxsize=1)
def codec_of(vocabulary: bytes) -> Codec:
    """The codec of a vocabulary, compiled once in each Python process."""
    return Codec(vocabulary)


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return (doc_id, ids) for every row of ``docs``: its whole text as token ids.

    ``tokenizer_file`` is the JSON file of a byte-level BPE vocabulary. ``ids`` is binary, four
    bytes a token, little-endian. The names of special tokens count as those tokens. A null text
    is an empty one and has no tokens; repeated rows stay; other columns are left out.
    """
    with open(tokenizer_file, "rb") as file:
        vocabulary = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(vocabulary)
        for batch in slices(batches):
            ids = [codec.encode(text or "") for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    key = docs.select("doc_id").schema[0].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {key}, ids binary")


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return (doc_id, ids, text) for rows of (doc_id, ids), the reverse of ``encode_documents``."""
    with open(tokenizer_file, "rb") as file:
        vocabulary = file.read()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(vocabulary)
        for batch in slices(batches, "ids"):
            texts = [codec.decode(ids or b"") for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    key = encoded.select("doc_id").schema[0].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {key}, ids binary, text string")


def encoding_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every text of ``documents``; one row per document with the digests of both.

    ``ids_sha256`` is taken from the ids, ``decoded_sha256`` from the text they decode to.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    decoded = decode_documents(encode_documents(read_documents(spark, tables_dir), path), path)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256"),
    )
