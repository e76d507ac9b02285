"""Tokenizers, token files and packing against the libraries, exact round trips and plain rules."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest

from aidlens.llm import bpe_codec, packing, token_counts, token_files

FOLDER = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder of tokenizers")


def odd_texts() -> list[str]:
    """Made-up texts: odd spaces, special names, other scripts, long repeats."""
    rng = random.Random(5)
    letters = " \n\t  aeiou'sltr.,;éßñ▁\x00\x1c\x85\xa0 日本語😀"
    mixed = ["".join(rng.choice(letters) for _ in range(rng.randrange(1, 80))) for _ in range(1500)]
    close = ["".join(rng.choice("ab ") for _ in range(rng.randrange(1, 40))) for _ in range(500)]
    named = [f"a{blanks}<|endoftext|>{blanks}b" for blanks in ("   ", "\n\n ", " \n\n", "\t ", " " * 9)]
    return [*named, "", " ", "  ", " \n a", "a <|endoftext|> b<|endoftext|>", "a" * 9000, "ab " * 5000, *mixed, *close]


@needs_tokenizers
def test_codec_gives_the_library_s_ids_and_text():
    from tokenizers import Tokenizer

    path = os.path.join(FOLDER, bpe_codec.TOKENIZER_FILE)
    library = Tokenizer.from_file(path)
    with open(path, "rb") as file:
        codec = bpe_codec.Codec(file.read(), most_words=300)
    for text in odd_texts():
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == ids, repr(text[:60])
        assert codec.decode(codec.encode(text)) == library.decode(ids, skip_special_tokens=False)


@needs_tokenizers
def test_words_encoded_apart_give_the_library_s_ids():
    import pyarrow as pa
    from tokenizers import Tokenizer

    path = os.path.join(FOLDER, token_files.TOKENIZER_FILE)
    library = Tokenizer.from_file(path)
    with open(path, "rb") as file:
        encoder = token_files.Encoder(file.read(), most=300)
    plain = ["one two\nthree", "one, two", "", "two\tone"]
    for texts in (plain, odd_texts(), [*plain, *odd_texts()[:40]], plain, []):
        found = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(pa.array(texts, pa.string()))]
        assert found == [library.encode(text, add_special_tokens=False).ids for text in texts]


@needs_tokenizers
def test_counts_equal_the_library_s():
    import sentencepiece

    path = os.path.join(FOLDER, token_counts.MODEL_FILE)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    with open(path, "rb") as file:
        counter = token_counts.Counter(file.read(), stretch=50)  # short, so that state maps are composed
    for text in odd_texts():
        assert counter.count(text) == len(library.encode(text)), repr(text[:60])


def test_every_packed_id_can_be_read_alone():
    for ids in (np.empty(0, "<u4"), np.arange(3, dtype="<u4"), np.random.default_rng(2).integers(0, 1 << 28, 3000).astype("<u4")):
        levels = token_files.pack(ids)
        assert (token_files.unpack(levels) == ids).all()
        assert [token_files.token_at(levels, place) for place in range(len(ids))] == ids.tolist()


@needs_tokenizers
def test_token_files_round_trip(spark, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(FOLDER, token_files.TOKENIZER_FILE)
    rows = [(3, "one two", 1), (1, None, 2), (2, "", 3), (None, "no id", 4), (5, "x y " * 3000, 5), (3, "again", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, size int")
    token_files.write_token_files(docs, str(tmp_path / "files"), path)
    found = token_files.read_token_files(spark, str(tmp_path / "files")).orderBy("start").collect()
    library = Tokenizer.from_file(path)
    wanted = {(i, zlib.crc32(np.array([*library.encode(t or "", add_special_tokens=False).ids, 0], "<u4").tobytes())) for i, t, _ in rows}
    assert {(row.doc_id, zlib.crc32(row.ids)) for row in found} == wanted
    assert [row.doc_id for row in found] == [None, 1, 2, 3, 3, 5]
    assert [row.start for row in found] == [sum(len(r.ids) // 4 for r in found[:n]) for n in range(len(found))]


def test_packing_keeps_all_tokens_and_fits():
    rng = random.Random(3)
    sizes = [0, 1, 1024, *(rng.randrange(1, 600) for _ in range(400))]
    place, offset, length = packing.pack(sizes, lengths=(256, 512, 1024))
    for sequence, most in enumerate(length):
        own = sorted((offset[n], sizes[n]) for n in range(len(sizes)) if place[n] == sequence)
        filled = sum(size for _, size in own)
        assert all(at == sum(size for _, size in own[:n]) for n, (at, _) in enumerate(own))
        assert most == min(length for length in (256, 512, 1024) if length >= filled)
    assert sum(sizes) > 0.95 * sum(length)


def test_packing_cuts_long_documents(spark):
    from pyspark.sql import functions as F

    docs = spark.createDataFrame([(1, 2500), (2, 0), (3, None), (1, 2500)], "doc_id long, offset long")
    tokens = F.expr("transform(array_repeat(0, cast(offset as int)), (x, n) -> n)")
    found = packing.pack_documents(docs, tokens, lengths=(512, 1000)).collect()
    assert all(row.tokens == list(range(row.piece_start, row.piece_start + row.n_tokens)) for row in found)
    assert sorted((row.doc_id, row.piece_start, row.n_tokens) for row in found) == sorted(
        [(1, 0, 1000), (1, 1000, 1000), (1, 2000, 500)] * 2 + [(2, 0, 0), (3, 0, 0)]
    )
    assert packing.pack_documents(docs.limit(0), tokens).count() == 0


def test_packed_sequences_hold_the_texts(spark):
    # Made-up texts; ids are missing or repeat, so only the packed bytes tell them apart.
    texts = ["", "é" * 700, "one text", "one text", "another", None, "z" * 2500]
    docs = spark.createDataFrame([(None if n % 2 else 1, text) for n, text in enumerate(texts)], "doc_id long, text string")
    sequences = {}
    for row in packing.pack_documents(docs.coalesce(1), packing.byte_tokens(), lengths=(512, 1000)).collect():
        sequences.setdefault((row.sequence, row.length), {})[row.offset] = bytes(row.tokens)
    filled = []
    for (_, length), pieces in sequences.items():
        whole = b"".join(pieces[offset] for offset in sorted(pieces))
        assert len(whole) <= length
        assert all(whole[offset:].startswith(piece) for offset, piece in pieces.items())
        filled += pieces.values()
    wanted = [(text or "").encode() + b"\xff" for text in texts]
    assert sorted(filled) == sorted(text[at : at + 1000] for text in wanted for at in range(0, len(text), 1000))
