"""Byte-pair encoding that guesses a word's tokens and merges only where the guess fails.

Merging pair by pair is exact but slow.  A list of tokens is the merged result
exactly if every two neighbours, merged from their own characters, stay as they
are.  So each word is first cut greedily into the longest known tokens; then all
neighbouring pairs of a batch are looked up in a sorted table of pairs known to
hold or not; only words with a failing pair are merged pair by pair.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.chunk_encoding import PLAIN_WORD, byte_characters, read_vocabulary
from sluice.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
# Words that a worker remembers before it starts afresh; bounds its memory, not the result.
REMEMBERED_WORDS = 1 << 20


class SpeculativeEncoder:
    """Encodes texts with a vocabulary whose tokens mark the ends of words."""

    _ready: dict[int, SpeculativeEncoder] = {}

    def __init__(self, vocabulary: str) -> None:
        from tokenizers import Tokenizer

        described = json.loads(vocabulary)
        model = described["model"]
        self.end = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.longest = max(map(len, self.ids))
        self.special = {token["content"]: token["id"] for token in described["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        size = 1 + max(*self.ids.values(), *self.special.values())
        self.tokens = [""] * size
        for token, number in [*self.ids.items(), *self.special.items()]:
            self.tokens[number] = token
        library = Tokenizer.from_str(vocabulary)
        self.written = byte_characters()
        self.normalise, self.words_of = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        # Neighbouring tokens seen so far, as sorted numbers, and whether they stay apart.
        self.pairs = np.zeros(0, np.int64)
        self.holds = np.zeros(0, bool)
        self.single: dict[int, bool] = {}
        self.known: dict[str, np.ndarray] = {}

    @classmethod
    def of(cls, vocabulary: str) -> SpeculativeEncoder:
        """This worker's encoder for a vocabulary; it outlives a task."""
        key = hash(vocabulary)
        if key not in cls._ready:
            cls._ready[key] = cls(vocabulary)
        return cls._ready[key]

    def merge(self, symbols: list[str]) -> list[int]:
        """Exact merging: join the pair of the lowest rank, leftmost first, until none is left."""
        symbols = list(symbols)
        rank_of, none = self.ranks.get, len(self.ranks)
        ranks = [rank_of(pair, none) for pair in zip(symbols, symbols[1:], strict=False)]
        while ranks and (rank := min(ranks)) < none:
            at = ranks.index(rank)
            symbols[at: at + 2] = [symbols[at] + symbols[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank_of((symbols[at - 1], symbols[at]), none)
            if at < len(ranks):
                ranks[at] = rank_of((symbols[at], symbols[at + 1]), none)
        return [self.ids[s] for s in symbols]

    def symbols(self, token: str) -> list[str]:
        """The characters that a token is merged from; the last one carries the end of the word."""
        if token.endswith(self.end) and len(token) > len(self.end):
            word = token[: -len(self.end)]
            return [*word[:-1], word[-1] + self.end]
        return list(token)

    def guess(self, word: str) -> list[int]:
        """Cut a word into the longest tokens from the left."""
        out, at, size = [], 0, len(word)
        while at < size:
            whole = self.ids.get(word[at:] + self.end)
            if whole is not None:
                out.append(whole)
                break
            for end in range(min(size - 1, at + self.longest), at, -1):
                found = self.ids.get(word[at:end])
                if found is not None:
                    out.append(found)
                    at = end
                    break
        return out

    def _holding(self, pairs: np.ndarray) -> np.ndarray:
        """Whether each pair of neighbours (first << 32 | second) survives merging."""
        wanted = np.unique(pairs)
        new = wanted[~np.isin(wanted, self.pairs, assume_unique=True)]
        if len(new):
            tested = [self.merge(self.symbols(self.tokens[p >> 32]) + self.symbols(self.tokens[p & 0xFFFFFFFF]))
                      == [p >> 32, p & 0xFFFFFFFF] for p in new.tolist()]
            everything = np.concatenate((self.pairs, new))
            order = np.argsort(everything)
            self.pairs, self.holds = everything[order], np.concatenate((self.holds, tested))[order]
        return self.holds[np.searchsorted(self.pairs, pairs)]

    def encode_words(self, words: list[str]) -> list[np.ndarray]:
        """Exact ids of words, each a string of byte characters."""
        guesses = [self.guess(word) for word in words]
        sizes = np.array([len(g) for g in guesses])
        flat = np.fromiter(chain.from_iterable(guesses), np.int64, int(sizes.sum()))
        owner = np.repeat(np.arange(len(words)), sizes)
        inside = owner[1:] == owner[:-1]
        good = np.ones(len(words), bool)
        good[owner[1:][inside][~self._holding((flat[:-1] << 32 | flat[1:])[inside])]] = False
        ends = np.cumsum(sizes)
        out = [flat[end - size: end] for end, size in zip(ends.tolist(), sizes.tolist(), strict=True)]
        for k in np.flatnonzero(sizes == 1).tolist():
            token = guesses[k][0]
            if token not in self.single:
                self.single[token] = self.merge(self.symbols(self.tokens[token])) == [token]
            good[k] = self.single[token]
        for k in np.flatnonzero(~good).tolist():
            out[k] = np.array(self.merge(self.symbols(words[k] + self.end)), np.int64)
        return out

    def _learn(self, chunks: list[str]) -> None:
        parts: list[list[str | int]] = []
        for chunk in chunks:
            found: list[str | int] = []
            for piece in self.special_pattern.split(chunk) if "<" in chunk else [chunk]:
                if piece in self.special:
                    found.append(self.special[piece])
                elif plain := PLAIN_WORD.fullmatch(piece):
                    found += [part.lower().translate(self.written) for part in plain.groups() if part]
                elif piece:
                    found += [word for word, _ in self.words_of(self.normalise(piece))]
            parts.append(found)
        words = list({part for found in parts for part in found if isinstance(part, str)})
        ids = dict(zip(words, self.encode_words(words), strict=True)) if words else {}
        for chunk, found in zip(chunks, parts, strict=True):
            encoded = [np.array([p], np.int64) if isinstance(p, int) else ids[p] for p in found]
            self.known[chunk] = np.concatenate(encoded).astype("<i4").tobytes() if encoded else b""

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of every text; null counts as empty.  White space never joins words, so each chunk stands alone."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        split = [(text or "").replace("\n", " ").split(" ") for text in texts]
        new = list(set(chain.from_iterable(split)).difference(self.known))
        for start in range(0, len(new), 20_000):
            self._learn(new[start: start + 20_000])
        return [np.frombuffer(b"".join(map(self.known.__getitem__, chunks)), "<i4") for chunks in split]


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """The ids of every row of ``docs`` (doc_id, text, ...): doc_id, ids.  A null or empty text has no ids."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = SpeculativeEncoder.of(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                some = batch.slice(start, 500)
                ids = encoder.encode(some.column(1).to_pylist())
                offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``text``: the tokens of ``ids``, special ones included, joined by spaces as a vocabulary without a decoder has it."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pa.array(SpeculativeEncoder.of(shared.value).tokens)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                some = batch.slice(start, 500)
                ids = some.column(1)
                offsets = pc.subtract(ids.offsets, ids.offsets[0])
                words = pa.ListArray.from_arrays(offsets, tokens.take(ids.flatten()))
                yield pa.RecordBatch.from_arrays([*some.columns, pc.binary_join(words, " ")], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length and checksums of the ids and of the decoded text of every row of ``documents``."""
    vocabulary = read_vocabulary(None, VOCABULARY)
    decoded = decode_ids(encode_texts(read_table(spark, tables_dir, "documents"), vocabulary), vocabulary)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))
