"""Encoding, token files and packing against the tokenizers library."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from sluice.llm import packing, token_files
from sluice.llm.chunk_encoding import ChunkEncoder, read_vocabulary
from sluice.sources.tables import read_table

# Texts made up to hold every kind of white space, mark and special token.
ODD_TEXTS = [None, "", " ", "\n\n", "  two  spaces ", "tab\tand\x0b vertical", "a b  c\x85d \x1ce", "it's we'll 12 3.4.,",
             "é ́x É.,", "end<|endoftext|> <|startoftext|>x", "Σίσυφος ΟΔΟΣ, İstanbul.", "漢字 かな。 emoji 👍🏽.", "x." * 3000,
             "a\n\n<|endoftext|>b\n\nc\n\n\nd\n", "Straße\nêtre### can't% ªµ× ÷ÿ'S", "word\n next \n\n  line.\r\n", "a , b . c", "...", ",. x", "z" * 5000, "nul\x00byte"]


MIXED_PARTS = ["a", "É", "ß", "÷", "ª", " ", "  ", "\n", "\n\n", "\t", ".", "'s", "'", "1", "<", "<|endoftext|>", "#", "中", "\u0301", "\xa0", "the", "\0"]


def encoded(name: str, texts: list) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.fixture(scope="module")
def texts(spark, sf_tiny):
    return ODD_TEXTS + [r.text for r in read_table(spark, sf_tiny, "documents").collect()]


@pytest.mark.parametrize("name", [token_files.VOCABULARY, packing.VOCABULARY])
def test_chunks_encode_as_whole_texts(texts, name):
    got = [ids.tolist() for ids in ChunkEncoder(read_vocabulary(None, name)).encode(texts)]
    assert got == encoded(name, texts)


@pytest.mark.parametrize("name", [token_files.VOCABULARY, packing.VOCABULARY])
def test_mixed_parts_encode_as_whole_texts(name):
    rng = random.Random(4)
    mixed = ["".join(rng.choices(MIXED_PARTS, k=rng.randint(0, 12))) for _ in range(20_000)]
    got = [ids.tolist() for ids in ChunkEncoder(read_vocabulary(None, name)).encode(mixed)]
    assert got == encoded(name, mixed)


@pytest.mark.parametrize("bits", [1, 7, 13, 16, 17, 31, 32])
def test_bit_packing_round_trip(bits):
    for count in (0, 1, 8, 1001):
        ids = np.random.default_rng(bits).integers(0, 2**bits, count)
        packed = np.frombuffer(token_files.pack(ids, bits), np.uint8)
        assert len(packed) == -(-count // 8) * bits
        assert token_files.unpack(packed, bits, count).tolist() == ids.tolist()


def test_token_file_random_access(tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 64)
    rng = np.random.default_rng(2)
    docs = [rng.integers(0, 50_257, n) for n in (0, 1, 63, 64, 65, 400, 7)]
    writer = token_files.TokenFileWriter(str(tmp_path / "a.ids"), 16)
    for k, ids in enumerate(docs):
        writer.add(k, ids)
    whole = np.concatenate(docs)
    assert writer.close() == len(whole)
    file = token_files.TokenFile(str(tmp_path / "a.ids"))
    assert file.ids(0, file.size).tolist() == whole.tolist()
    for a, b in ((0, 0), (3, 70), (64, 128), (100, 101), (599, 600)):
        assert file.ids(a, b).tolist() == whole[a:b].tolist()


def test_documents_read_back_from_files(spark, tmp_path, texts):
    docs = spark.createDataFrame([(7 * k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, start string")
    files = token_files.write_token_files(docs.repartition(5), str(tmp_path / "files"), read_vocabulary(None, token_files.VOCABULARY))
    rows = sorted(token_files.read_token_files(files).collect())
    want = [[*ids, 2] for ids in encoded(token_files.VOCABULARY, texts)]
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == want
    assert [r.start for r in rows] == np.cumsum([0, *map(len, want[:-1])]).tolist()


def test_no_documents_give_no_rows(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string")
    files = token_files.write_token_files(empty, str(tmp_path / "none"), read_vocabulary(None, token_files.VOCABULARY))
    assert token_files.read_token_files(files).collect() == []
    assert packing.pack_documents(empty, read_vocabulary(None, packing.VOCABULARY)).collect() == []


def check_sequences(pieces):
    """pieces: (document, start, length, sequence, offset)."""
    docs, sequences = {}, {}
    for document, start, length, sequence, offset in pieces:
        docs.setdefault(document, []).append((start, length))
        sequences.setdefault(sequence, []).append((offset, length))
    for parts in [*docs.values(), *sequences.values()]:
        at = 0
        for start, length in sorted(parts):
            assert start == at and length > 0
            at += length
    sizes = [sum(n for _, n in parts) for parts in sequences.values()]
    assert all(n <= 2048 and n & (n - 1) == 0 for n in sizes)
    return {d: sum(n for _, n in parts) for d, parts in docs.items()}, sequences


def test_lengths_fill_sequences_at_even_cost():
    rng = random.Random(4)
    for count in (1, 2, 50, 3000):
        lengths = [rng.choice([1, 2, 700, 2047, 2048, 2049, 9000, rng.randint(1, 5000)]) for _ in range(count)]
        placed, sequences = check_sequences(packing.pack_lengths(lengths))
        assert placed == dict(enumerate(lengths))
    costs = [sum(packing.piece_cost(n) for _, n in parts) for parts in sequences.values() if sum(n for _, n in parts) == 2048 and len(parts) > 1]
    assert np.std(costs) < 0.25 * np.mean(costs)


def test_packed_documents_hold_every_token(spark, texts):
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, offset string")
    rows = packing.pack_documents(docs, read_vocabulary(None, packing.VOCABULARY)).collect()
    check_sequences([(r.doc_id, r.start, r.length, r.sequence_id, r.offset) for r in rows])
    want = [np.array([*ids, 1], "<u4") for ids in encoded(packing.VOCABULARY, texts)]
    assert {r.doc_id for r in rows} == set(range(len(texts)))
    for r in rows:
        assert r.doc_tokens == len(want[r.doc_id])
        assert zlib.crc32(r.tokens) == zlib.crc32(want[r.doc_id][r.start: r.start + r.length].tobytes())
