"""Speculative encoding and decoding against the tokenizers library."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from sluice.llm import bpe
from sluice.llm.chunk_encoding import read_vocabulary
from sluice.sources.tables import read_table


@pytest.fixture(scope="module")
def texts(spark, sf_small):
    """Stored texts, and texts made up to hold odd marks, unusual merges and special tokens."""
    rng = random.Random(8)
    mixed = ["".join(rng.choice("aeinrstlhd") for _ in range(rng.randint(1, 30))) for _ in range(20_000)]
    odd = [None, "", " \n\t", "It'S we'll 12 3.4.,", "é ́x É.,", "a<|endoftext|>b <|startoftext|>", "ΟΔΟΣ İx", "漢字 👍🏽.", "x." * 3000,
           "z" * 3000, "nul\x00 \x85y\x1cz", "<a> <", "</w> w</w>x"]
    return odd + [" ".join(mixed)] + [r.text for r in read_table(spark, sf_small, "documents").collect()]


def test_equals_library(spark, texts):
    vocabulary = read_vocabulary(None, bpe.VOCABULARY)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    want = [e.ids for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = sorted(bpe.decode_ids(bpe.encode_texts(docs, vocabulary), vocabulary).collect())
    assert [r.ids for r in rows] == want
    assert [r.text for r in rows] == [library.decode(ids, skip_special_tokens=False) for ids in want]


def test_no_documents(spark):
    vocabulary = read_vocabulary(None, bpe.VOCABULARY)
    assert bpe.encode_texts(spark.createDataFrame([], "doc_id long, text string"), vocabulary).collect() == []
