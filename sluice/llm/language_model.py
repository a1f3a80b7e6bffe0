"""Score texts with an interpolated modified Kneser-Ney model of word pairs.

Counting: tasks count words and pairs of neighbours as hashes and pack the counts
by ranges of the hash.  Counts of pairs are first summed in shares drawn from the
whole pair, so a frequent first word brings each of its pairs only once.  Each range is then summed in one task, which writes it as
a sorted array to the shared work folder.  Scoring: workers map those arrays into
memory and look hashes up, so they share one copy per machine.

A pair's 64-bit key is the upper half of the first word's hash and the upper half
of the second's.  Pairs of one first word therefore lie side by side, and its
totals are summed where its pairs are.  Single words count by their full hash.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.token_files import mounted
from sluice.llm.wordhash import END_OF_TEXT, word_hashes
from sluice.session import new_path
from sluice.sources.tables import read_table

# Text bytes per range of hashes, and tokens that a task counts before it passes counts on; both bound memory only.
RANGE_BYTES = 64 << 20
COUNTED_TOKENS = 4_000_000
HALF = np.uint64(32)
SCATTER = np.uint64(0x9E3779B97F4A7C15)
PACKED = "kind string, bucket int, keys binary, counts binary"


def token_stream(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, each text closed by its end, and the number of tokens of each text."""
    words, bounds = word_hashes(column)
    sizes = np.diff(bounds) + 1
    tokens = np.full(len(words) + len(sizes), END_OF_TEXT, np.uint64)
    inside = np.ones(len(tokens), bool)
    inside[np.cumsum(sizes) - 1] = False
    tokens[inside] = words
    return tokens, sizes


def pair_keys(tokens: np.ndarray) -> np.ndarray:
    """Keys of every token with the one before it; the first follows an end."""
    before = np.concatenate(([END_OF_TEXT], tokens[:-1])).astype(np.uint64)
    return (before >> HALF << HALF) | (tokens >> HALF)


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and their summed counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(counts[order], first)


def _rows(kind: str, keys: np.ndarray, counts: np.ndarray, cuts: np.ndarray) -> Iterator[pa.RecordBatch]:
    for bucket, (low, high) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        if high > low:
            yield pa.RecordBatch.from_pydict({"kind": [kind], "bucket": pa.array([bucket], pa.int32()), "keys": [keys[low:high].tobytes()],
                                              "counts": [counts[low:high].astype("<i8").tobytes()]})


def _packed(kind: str, keys: np.ndarray, counts: np.ndarray, bits: int) -> Iterator[pa.RecordBatch]:
    """Sorted keys and counts as one row per range of hashes."""
    return _rows(kind, keys, counts, np.searchsorted(keys >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64)))


def pair_shares(keys: np.ndarray, counts: np.ndarray, bits: int) -> Iterator[pa.RecordBatch]:
    """Pairs and counts as one row per share; the pairs of one first word spread over all shares."""
    share = (keys * SCATTER >> np.uint64(64 - bits)).astype(np.min_scalar_type((1 << bits) - 1))
    order = np.argsort(share, kind="stable")
    cuts = np.concatenate(([0], np.cumsum(np.bincount(share, minlength=1 << bits))))
    return _rows("pair share", keys[order], counts[order], cuts)


def _write(folder: str, name: str, arrays: dict[str, np.ndarray]) -> None:
    """Write arrays under their final names at once, so that a retried task leaves whole files."""
    for part, array in arrays.items():
        path = f"{folder}/{name}-{part}.npy"
        unfinished = f"{path}.{uuid.uuid4().hex}"
        with open(unfinished, "wb") as file:
            np.save(file, array)
        os.replace(unfinished, path)


def _discounts(n: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts of 0, 1, 2 and more, from how many keys occur 1 to 4 times."""
    one, two, three, four = (float(x) for x in n)
    share = one / (one + 2 * two) if one else 0.5
    found = [0.0, 1 - 2 * share * two / one if one else 0.5, 2 - 3 * share * three / two if two else 1.0,
             3 - 4 * share * four / three if three else 1.5]
    return np.clip(found, [0, 0.1, 0.2, 0.3], [0, 0.95, 1.9, 2.85])


class SortedCounts:
    """Values by hash from the mapped files of all ranges."""

    def __init__(self, folder: str, kind: str, bits: int, parts: list[str]) -> None:
        self.bits = bits
        self.files = {}
        for bucket in range(1 << bits):
            if os.path.exists(f"{folder}/{kind}{bucket}-keys.npy"):
                self.files[bucket] = [np.load(f"{folder}/{kind}{bucket}-{part}.npy", mmap_mode="r") for part in ["keys", *parts]]
        self.parts = len(parts)

    def find(self, keys: np.ndarray) -> list[np.ndarray]:
        """The values of each key, 0 where it is absent."""
        wanted, back = np.unique(keys, return_inverse=True)
        out = [np.zeros(len(wanted)) for _ in range(self.parts)]
        cuts = np.searchsorted(wanted >> np.uint64(64 - self.bits), np.arange((1 << self.bits) + 1, dtype=np.uint64))
        for bucket, (known, *values) in self.files.items():
            low, high = cuts[bucket], cuts[bucket + 1]
            at = np.minimum(np.searchsorted(known, wanted[low:high]), len(known) - 1)
            hit = known[at] == wanted[low:high]
            for found, value in zip(out, values, strict=True):
                found[low:high][hit] = value[at[hit]]
        return [found[back] for found in out]


class LanguageModel:
    """A model in a folder; ``totals`` are its corpus-wide sums."""

    def __init__(self, folder: str, bits: int, totals: dict[str, list[int]]) -> None:
        self.words = SortedCounts(folder, "word", bits, ["counts"])
        self.pairs = SortedCounts(folder, "pair", bits, ["counts"])
        self.firsts = SortedCounts(folder, "first", bits, ["counts", "ones", "twos", "more"])
        self.seconds = SortedCounts(folder, "second", bits, ["counts"])
        self.tokens, self.vocabulary = totals["word"][:2]
        self.pair_discounts = _discounts(np.array(totals["pair"][2:]))
        self.second_discounts = _discounts(np.array(totals["second"][2:]))
        self.distinct_pairs = totals["second"][0]
        kept = totals["second"][2:4]
        rest = totals["second"][1] - sum(kept)
        self.second_rest = (float(np.dot(self.second_discounts[1:], [*kept, rest])) / self.distinct_pairs) if self.distinct_pairs else 1.0

    def word_counts(self, tokens: np.ndarray) -> np.ndarray:
        return self.words.find(tokens)[0]

    def probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """The probability of every token of a stream after the one before it."""
        keys = pair_keys(tokens)
        seen = self.seconds.find(tokens >> HALF << HALF)[0]
        lower = np.maximum(seen - self.second_discounts[np.minimum(seen, 3).astype(int)], 0) / max(self.distinct_pairs, 1)
        lower += self.second_rest / (self.vocabulary + 1) if self.distinct_pairs else 1 / (self.vocabulary + 1)
        total, ones, twos, more = self.firsts.find(keys >> HALF << HALF)
        count = self.pairs.find(keys)[0]
        known = np.maximum(total, 1)
        own = np.maximum(count - self.pair_discounts[np.minimum(count, 3).astype(int)], 0) / known
        rest = np.where(total > 0, (self.pair_discounts[1] * ones + self.pair_discounts[2] * twos + self.pair_discounts[3] * more) / known, 1)
        return own + rest * lower


def train(docs: DataFrame, folder: str) -> tuple[str, int, dict[str, list[int]]]:
    """Count all ``docs`` (text, ...) into model files in ``folder``; returns the arguments of ``LanguageModel``."""
    spark = docs.sparkSession
    target = mounted(folder)
    os.makedirs(target, exist_ok=True)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(1, (size // RANGE_BYTES).bit_length())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        pairs: list[np.ndarray] = []

        def counted() -> Iterator[pa.RecordBatch]:
            yield from _packed("word", *np.unique(np.concatenate(waiting), return_counts=True), bits)
            waiting.clear()
            yield from pair_shares(*np.unique(np.concatenate(pairs), return_counts=True), bits)
            pairs.clear()

        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                tokens, _ = token_stream(batch.column(0).slice(start, 1000))
                waiting.append(tokens)
                pairs.append(pair_keys(tokens))
                if sum(map(len, waiting)) >= COUNTED_TOKENS:
                    yield from counted()
        if waiting:
            yield from counted()

    def add_up(key: tuple, table: pa.Table) -> pa.Table:
        kind, bucket = key[0].as_py(), key[1].as_py()
        if kind == "word totals":
            return table
        keys, counts = (np.frombuffer(b"".join(table.column(c).to_pylist()), t) for c, t in (("keys", "<u8"), ("counts", "<i8")))
        keys, counts = sum_by_key(keys, counts)
        if kind == "pair share":
            return pa.Table.from_batches(_packed("pair", keys, counts, bits))
        _write(target, f"{kind}{bucket}", {"keys": keys, "counts": counts.astype("<u4" if counts.max() < 2**32 else "<u8")})
        out = [pa.RecordBatch.from_pydict({"kind": [f"{kind} totals"], "bucket": pa.array([bucket], pa.int32()), "keys": [b""], "counts": [
            np.array([counts.sum(), len(keys), *((counts == n).sum() for n in (1, 2, 3, 4))], "<i8").tobytes()]})]
        if kind == "pair":
            firsts = keys >> HALF << HALF
            start = np.flatnonzero(np.concatenate(([True], firsts[1:] != firsts[:-1])))
            sums = {"counts": counts, "ones": counts == 1, "twos": counts == 2, "more": counts > 2}
            _write(target, f"first{bucket}", {"keys": firsts[start], **{k: np.add.reduceat(v.astype("<i8"), start) for k, v in sums.items()}})
            seconds, times = np.unique(keys << HALF, return_counts=True)
            out += list(_packed("second", seconds, times, bits))
        return pa.Table.from_batches(out)

    found = new_path(spark, "pair-counts")
    summed = docs.select("text").mapInArrow(count, PACKED).groupBy("kind", "bucket").applyInArrow(add_up, PACKED)
    summed.groupBy("kind", "bucket").applyInArrow(add_up, PACKED).write.parquet(found)
    found = spark.read.parquet(found)
    seconds = found.where("kind = 'second'").groupBy("kind", "bucket").applyInArrow(add_up, PACKED)
    totals = {kind: [0] * 6 for kind in ("word", "pair", "second")}
    for row in found.where("kind like '% totals'").union(seconds).select("kind", "counts").collect():
        kind = row.kind.split()[0]
        totals[kind] = [int(a + b) for a, b in zip(totals[kind], np.frombuffer(row.counts, "<i8"), strict=True)]
    return target, bits, totals


def score_texts(docs: DataFrame, model: tuple[str, int, dict[str, list[int]]]) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text, ...): doc_id, n_tokens, n_known, train_tokens, base_score, score.

    Scores are log10 probabilities of the text's words and its end; null counts as
    empty.  ``base_score`` uses single words with add-one smoothing.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = LanguageModel(*model)
        base = np.log10(known.tokens + known.vocabulary + 1)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                some = batch.slice(start, 1000)
                tokens, sizes = token_stream(some.column(1))
                counts = known.word_counts(tokens)
                first = np.cumsum(sizes) - sizes
                sums = [np.add.reduceat(x, first) for x in (
                    (counts > 0).astype(np.int64), np.log10(counts + 1) - base, np.log10(known.probabilities(tokens)))]
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), pa.array(sizes), pa.array(sums[0]), pa.array(np.full(len(sizes), known.tokens)), *map(pa.array, sums[1:])],
                    ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all ``documents`` by a model of those outside a held-out seventh."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    model = train(docs.where(~held_out), new_path(spark, "language-model"))
    return score_texts(docs, model).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
