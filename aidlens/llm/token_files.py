"""Token files with direct access to every token.

Token ids are stored as directly addressable codes: an id is split into bytes, the lowest byte
of all ids makes the first level, and a bitmap marks the ids that go on in the next level. A
rank directory counts the marks before each stretch of the bitmap, so the place of any id in
the next level is known without decoding what comes before it. Files are Parquet; a row is a
block of whole documents, and blocks follow each other in the order of document ids.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aidlens.llm.texts import WHITE, read_documents, slices
from aidlens.session import shared_root

TOKENIZER_FILE = "byte_bpe_50k.json"
BLOCK = 1 << 18  # tokens after which a block is closed at the end of a document
CUT = "\0"  # put between words
STRETCH = 64  # bytes of a bitmap between two entries of the rank directory

LEVEL = pa.struct([("bytes", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])
LAYOUT = "part int, before long, doc_ids array<{key}>, sizes array<long>, levels array<struct<bytes: binary, more: binary, ranks: binary>>"


def pack(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of a sequence of ids (unsigned 32-bit integers)."""
    levels = []
    while len(ids) or not levels:
        more = ids > 255
        bitmap = np.packbits(more, bitorder="little")
        marks = np.add.reduceat(np.bitwise_count(bitmap), np.arange(0, len(bitmap), STRETCH), dtype=np.uint32) if len(bitmap) else bitmap
        ranks = np.concatenate(([0], np.cumsum(marks)[:-1])).astype("<u4") if len(bitmap) else np.empty(0, "<u4")
        levels.append({"bytes": (ids & 255).astype(np.uint8).tobytes(), "more": bitmap.tobytes(), "ranks": ranks.tobytes()})
        ids = ids[more] >> 8
    return levels


def token_at(levels: list[dict[str, bytes]], place: int) -> int:
    """The id at one place, read from one byte a level and its rank."""
    token, shift = 0, 0
    for level in levels:
        token |= level["bytes"][place] << shift
        byte, bit = divmod(place, 8)
        if not level["more"][byte] >> bit & 1:
            break
        stretch = byte // STRETCH
        before = level["more"][stretch * STRETCH : byte] + bytes([level["more"][byte] & (1 << bit) - 1])
        place = int.from_bytes(level["ranks"][4 * stretch : 4 * stretch + 4], "little") + int.from_bytes(before, "little").bit_count()
        shift += 8
    return token


def unpack(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of a block."""
    ids = np.frombuffer(levels[0]["bytes"], np.uint8).astype("<u4")
    places = np.arange(len(ids))
    for nth, level in enumerate(levels[1:], 1):
        more = np.unpackbits(np.frombuffer(levels[nth - 1]["more"], np.uint8), bitorder="little", count=len(places))
        places = places[more.view(bool)]
        ids[places] |= np.frombuffer(level["bytes"], np.uint8).astype("<u4") << np.uint32(8 * nth)
    return ids


class Encoder:
    """Ids of text by the tokenizers library, which sees each word between spaces once.

    Words are remembered in two generations: when the recent one is full, words that
    weren't used since the last change are forgotten.
    """

    def __init__(self, vocabulary: bytes, most: int = 300_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
        from tokenizers import Tokenizer

        self.library, self.most = Tokenizer.from_buffer(vocabulary), most
        self.library.no_truncation()
        self.library.no_padding()
        # Texts with one of these are encoded whole.
        self.apart = [CUT, *(token.content for token in self.library.get_added_tokens_decoder().values())]
        names = self.library.get_vocab()
        self.lengths = np.zeros(max(names.values(), default=0) + 1, np.int64)  # bytes of each token; its name has a letter for each
        self.lengths[list(names.values())] = list(map(len, names))
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def ids_of(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, four bytes each; a few at once, as the library's results are large."""
        return [
            np.array(one.ids, "<u4").tobytes()
            for start in range(0, len(texts), 500)
            for one in self.library.encode_batch_fast(texts[start : start + 500], add_special_tokens=False)
        ]

    def ids_in_a_row(self, words: list[str]) -> list[bytes]:
        """The ids of words that start with a blank. They are encoded as one text, which costs far less than each alone.

        No token reaches over such a blank, so the lengths of tokens and words tell whose they are.
        """
        found: list[bytes] = []
        for start in range(0, len(words), 5000):
            part = words[start : start + 5000]
            ids = np.array(self.library.encode_batch_fast(["".join(part)], add_special_tokens=False)[0].ids, "<u4")
            stops = np.searchsorted(np.cumsum(self.lengths[ids]), np.cumsum([len(word.encode()) for word in part])) + 1
            row = ids.tobytes()
            found += [row[4 * a : 4 * b] for a, b in zip([0, *stops[:-1].tolist()], stops.tolist(), strict=True)]
        return found

    def ids_of_words(self, words: list[str]) -> list[bytes]:
        """The same for different words, from memory where they are known."""
        if len(self.recent) > self.most:
            self.recent, self.older = {}, self.recent
        found = [self.recent.get(word) or self.older.get(word) for word in words]
        new = [word for word, ids in zip(words, found, strict=True) if ids is None]
        spaced = [word[:1] in (" ", "\n") for word in new]
        row = iter(self.ids_in_a_row([word for word, blank in zip(new, spaced, strict=True) if blank]))
        alone = iter(self.ids_of([word for word, blank in zip(new, spaced, strict=True) if not blank]))
        fresh = (next(row if blank else alone) for blank in spaced)
        found = [next(fresh) if ids is None else ids for ids in found]
        self.recent.update((word, ids) for word, ids in zip(words, found, strict=True) if len(word) < 64)
        return found

    def encode(self, texts: pa.Array) -> list[bytes | memoryview]:
        """The ids of each text of an Arrow column without nulls."""
        texts = texts.cast(pa.large_string())
        whole = reduce(pc.or_, [pc.match_substring(texts, name) for name in self.apart])
        rest = pc.if_else(whole, pa.scalar("", pa.large_string()), texts)
        # A new token always starts at the last blank before a word.
        if pc.any(pc.match_substring_regex(rest, f"[ \n](?:[{WHITE}]|\\z)")).as_py():
            rest = pc.replace_substring_regex(rest, f"([{WHITE}][^{WHITE}])", f"{CUT}\\1")
        else:
            rest = pc.replace_substring(pc.replace_substring(rest, "\n", f"{CUT}\n"), " ", f"{CUT} ")
        parts = pc.split_pattern(rest, CUT)
        words = parts.flatten().dictionary_encode()
        ids = pa.array(self.ids_of_words(words.dictionary.to_pylist()), pa.large_binary()).take(words.indices)
        firsts = np.cumsum([0, *pc.list_value_length(parts).to_pylist()])
        ends = np.frombuffer(ids.buffers()[1], np.int64)[firsts].tolist()
        joined = memoryview(ids.buffers()[2] or b"")
        alone = iter(self.ids_of(texts.filter(whole).to_pylist()))
        return [next(alone) if odd else joined[start:end] for odd, start, end in zip(whole.to_pylist(), ends, ends[1:], strict=False)]


@lru_cache(maxsize=1)
def encoder_of(vocabulary: bytes) -> Encoder:
    """The encoder of a vocabulary, made once in each Python process."""
    return Encoder(vocabulary)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0) -> None:
    """Encode the whole texts of ``docs`` and write them to the new folder ``path``.

    Each document is followed by ``end_id``; a null text is an empty one, so it has that id
    only. Documents are in ascending order of ``doc_id``, a null id first; rows that repeat an id
    all stay, ordered by a hash of their text. Other columns are left out.
    """
    with open(tokenizer_file, "rb") as file:
        vocabulary = file.read()
    key = docs.select("doc_id").schema[0].dataType
    key_type = pa.int64() if key.simpleString() == "bigint" else None
    end = int(end_id).to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = encoder_of(vocabulary), TaskContext.get().partitionId(), 0
        doc_ids, held, sizes, size = [], [], [], 0

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), "<u4")
            row = {"part": [part], "before": [before], "doc_ids": [doc_ids], "sizes": [sizes], "levels": [pack(ids)]}
            types = (pa.int32(), pa.int64(), pa.list_(key_type) if key_type else None, pa.list_(pa.int64()), pa.list_(LEVEL))
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row.values(), types, strict=True)], list(row))

        for batch in slices(batches):
            texts = pc.fill_null(batch.column("text"), "")
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(texts), strict=True):
                doc_ids.append(doc_id)
                held += [ids, end]
                sizes.append(len(ids) // 4 + 1)
                size += sizes[-1]
                if size >= BLOCK:
                    yield block()
                    before += size
                    doc_ids, held, sizes, size = [], [], [], 0
        if held:
            yield block()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(encode, LAYOUT.format(key=key.simpleString())).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return (doc_id, start, ids) for every document in the token files of a folder.

    ``ids`` is binary, four bytes a token, little-endian; ``start`` counts the ids of all
    documents before this one.
    """
    files = spark.read.parquet(path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1)
                ids = unpack(one.column("levels")[0].as_py()).tobytes()
                sizes = one.column("sizes").flatten().to_numpy()
                starts = np.cumsum(sizes) - sizes
                cut = [ids[4 * at : 4 * (at + size)] for at, size in zip(starts.tolist(), sizes.tolist(), strict=True)]
                columns = [one.column("doc_ids").flatten(), pa.array(starts + one.column("before")[0].as_py()), pa.array(cut, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids"])

    # Blocks know their place in their file; where files start is sent out, one number for each file.
    size = F.aggregate("sizes", F.lit(0).cast("long"), lambda total, one: total + one)
    parts = files.groupBy("part").agg(F.max(F.col("before") + size).alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("part_start"))
    placed = files.join(F.broadcast(parts), "part").withColumn("before", F.col("before") + F.col("part_start"))
    key = files.schema["doc_ids"].dataType.elementType.simpleString()
    return placed.select("doc_ids", "sizes", "levels", "before").mapInArrow(decode, f"doc_id {key}, start long, ids binary")


def token_file_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all texts of ``documents`` to token files, read them back and check-sum each document's ids."""
    path = f"{shared_root(spark)}/aidlens/token_files/{uuid.uuid4().hex}"
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    write_token_files(read_documents(spark, tables_dir), path, tokenizer_file)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
