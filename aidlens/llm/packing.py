"""Packing of documents into training sequences of several permitted lengths.

Best fit with variable capacity: a piece goes to the open sequence where it leaves the least
room. If it fits nowhere, a new sequence is opened with the length that costs least per token: short
ones have more overhead, long ones cost more attention, and room that no piece is left for is
lost. At the end each sequence shrinks to the shortest permitted length that holds its pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aidlens.llm.texts import read_documents

LENGTHS = (2048, 4096, 8192, 16384)  # permitted sequence lengths
OVERHEAD = 64  # cost of one more sequence, in tokens
ATTENTION = 32768  # length at which attention costs as much as everything else
BLOCK, BLOCK_TOKENS = 50_000, 1 << 27  # pieces that are packed together, and the tokens after which fewer are
END = b"\xff"  # ends a text among bytes


def pack(sizes: Sequence[int], lengths: Sequence[int] = LENGTHS, overhead: int = OVERHEAD) -> tuple[list[int], list[int], list[int]]:
    """Pack pieces of at most the longest length.

    Returns the sequence and the offset of each piece, and the length of each sequence. Larger
    pieces are placed first; of equal pieces the earlier one.
    """
    lengths = sorted(lengths)
    place, offset = [0] * len(sizes), [0] * len(sizes)
    used: list[int] = []
    room: list[tuple[int, int]] = []  # (free tokens, sequence), sorted
    order = sorted(range(len(sizes)), key=lambda nth: -sizes[nth])
    rest = sum(sizes)
    for nth in order:
        size = sizes[nth]
        at = bisect_left(room, (size, -1))
        if at < len(room):
            free, sequence = room.pop(at)
        else:
            # Cost for each token that is there to fill the length; the pieces left to place can fill it.
            length = min(
                (length for length in lengths if length >= size),
                key=lambda length: (overhead + length + length**2 / ATTENTION) / min(length, max(rest, 1)),
            )
            free, sequence = length, len(used)
            used.append(0)
        place[nth], offset[nth] = sequence, used[sequence]
        used[sequence] += size
        rest -= size
        if free > size:
            insort(room, (free - size, sequence))
    return place, offset, [lengths[bisect_left(lengths, filled)] for filled in used]


def cut(tokens: pa.Array, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """(row, number in its row, size, tokens) of the pieces of all rows of ``tokens``, which has no nulls.

    The pieces share the memory of the rows.
    """
    if pa.types.is_list(tokens.type) or pa.types.is_large_list(tokens.type):
        ends = tokens.offsets.to_numpy()
    else:
        wide = np.int64 if pa.types.is_large_binary(tokens.type) else np.int32
        ends = np.frombuffer(tokens.buffers()[1], wide)[tokens.offset : tokens.offset + len(tokens) + 1]
    counts = np.maximum(-(-np.diff(ends) // longest), 1)
    row = np.repeat(np.arange(len(tokens)), counts)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    bounds = np.append(ends[row] + nth * longest, ends[-1]).astype(ends.dtype)
    if pa.types.is_list(tokens.type) or pa.types.is_large_list(tokens.type):
        pieces = type(tokens).from_arrays(pa.array(bounds), tokens.values)
    else:
        pieces = pa.Array.from_buffers(tokens.type, len(row), [None, pa.py_buffer(bounds), tokens.buffers()[2]])
    return row, nth, np.diff(bounds), pieces


def pack_documents(docs: DataFrame, tokens: Column, lengths: Sequence[int] = LENGTHS, overhead: int = OVERHEAD) -> DataFrame:
    """Return the pieces of all rows of ``docs`` with their tokens and where they stand in training sequences.

    ``tokens`` holds the tokens of a row: an array of ids, or bytes; null counts as none. A
    sequence is the tokens of its pieces in the order of their offsets. A document over the
    longest length is cut into pieces, all but the last of that length; one without tokens is an
    empty piece. Pieces are packed in blocks of one task each, so no task holds them all. Repeated
    rows are packed once each; other columns are left out. Columns: doc_id, piece, piece_start,
    n_tokens, sequence (unique), offset, length (of the sequence), tokens.
    """
    longest = max(lengths)
    rows = docs.select("doc_id", tokens.alias("tokens"))
    kind = rows.schema["tokens"].dataType.simpleString()
    rows = rows.withColumn("tokens", F.coalesce("tokens", F.lit(b"") if kind == "binary" else F.array().cast(kind)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        held: list[tuple[pa.Array, np.ndarray, np.ndarray, pa.Array]] = []

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal first
            sequence, offset, length = pack(np.concatenate([size for _, _, size, _ in held]).tolist(), lengths, overhead)
            sequence, offset, length = np.array(sequence), np.array(offset), np.array(length)
            done = 0
            for doc_id, nth, size, pieces in held:
                own = slice(done, done := done + len(size))
                numbers = [nth * longest, size, first + sequence[own], offset[own], length[sequence[own]]]
                columns = [doc_id, pa.array(nth.astype(np.int32)), *(pa.array(one.astype(np.int64)) for one in numbers), pieces]
                names = ["doc_id", "piece", "piece_start", "n_tokens", "sequence", "offset", "length", "tokens"]
                yield pa.RecordBatch.from_arrays(columns, names)
            first += len(length)
            held.clear()

        count = filled = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            row, nth, size, pieces = cut(batch.column("tokens"), longest)
            held.append((batch.column("doc_id").take(pa.array(row)), nth, size, pieces))
            count, filled = count + len(row), filled + int(size.sum())
            if count >= BLOCK or filled >= BLOCK_TOKENS:
                yield from packed()
                count = filled = 0
        if held:
            yield from packed()

    key = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {key}, piece int, piece_start long, n_tokens long, sequence long, offset long, length long, tokens {kind}"
    return rows.mapInArrow(place, schema)


def byte_tokens() -> Column:
    """Tokens of a text for a byte-level model: its UTF-8 bytes and one end, a byte that UTF-8 never has."""
    return F.concat(F.coalesce(F.col("text").cast("binary"), F.lit(b"")), F.lit(END))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All texts of ``documents`` packed into sequences for a byte-level model."""
    return pack_documents(read_documents(spark, tables_dir), byte_tokens())
