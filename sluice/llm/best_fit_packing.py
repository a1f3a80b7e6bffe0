"""Pack whole documents into as few training sequences as possible.

Only documents longer than a sequence are cut.  Which lengths share a sequence is
decided once for the whole corpus, from the number of pieces of each length: that
table has at most as many rows as a sequence has tokens, whatever the corpus holds.
Best fit gives a first solution.  Where it may be beaten, a branch-and-bound search
completes the sequence of the longest piece left with each filling that no other
filling dominates, and gives up branches whose padding can't lead to fewer sequences.

Pieces then take their places by their rank among pieces of equal length.  Ranks are
counted where the pieces are written, and shifted by the counts of earlier tasks.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.chunk_encoding import ChunkEncoder, read_vocabulary
from sluice.session import materialize, new_path
from sluice.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
VOCABULARY = "byte_bpe_50k.json"
# Bounds of the search for fewer sequences than best fit needs: lengths looked at in all steps together, fillings
# compared at each step, and partial fillings looked at for them.
SEARCH_LENGTHS = 50_000
COMPARED_FILLINGS = 40
PARTIAL_FILLINGS = 400
# The counts of earlier tasks go to every task while they have so few rows; beyond that they are joined by a shuffle.
BROADCAST_COUNTS = 1_000_000

# A filling lists (length, times); a solution lists fillings with the number of sequences filled so.
Filling = tuple[tuple[int, int], ...]
Solution = list[tuple[Filling, int]]


def least_sequences(counts: np.ndarray) -> int:
    """A number of sequences that no packing undercuts; ``counts[n]`` pieces hold n tokens.

    Pieces above half a sequence never share one.  For every limit, pieces from the
    limit up to half fit only beside those that leave so much room.
    """
    capacity = len(counts) - 1
    tokens = np.cumsum(counts * np.arange(capacity + 1))
    pieces = np.cumsum(counts)
    half = capacity // 2
    limits = np.arange(half + 1)
    below = np.maximum(limits - 1, 0)
    large = pieces[-1] - pieces[half]
    shared = capacity * (pieces[capacity - limits] - pieces[half]) - (tokens[capacity - limits] - tokens[half])
    return int(large + np.maximum(0, -(-(tokens[half] - tokens[below] - shared) // capacity)).max())


def best_fit(counts: np.ndarray) -> Solution:
    """Longest pieces first, each into the fullest sequence with room; equal sequences are filled at once."""
    capacity = len(counts) - 1
    filled: dict[int, list[list]] = defaultdict(list)
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        for room in sorted(r for r in filled if r >= length) + [capacity]:
            groups = filled.pop(room, []) if room < capacity else [[(), left]]
            while groups and left:
                filling, copies = groups.pop()
                times = min(room // length, left)
                used = min(copies, left // times)
                filled[room - times * length].append([(*filling, (length, times)), used])
                left -= times * used
                if used < copies and room < capacity:
                    groups.append([filling, copies - used])
                elif left and room == capacity:
                    groups.append([(), left])
            if groups and room < capacity:
                filled[room] += groups
            if not left:
                break
    return [(filling, copies) for groups in filled.values() for filling, copies in groups]


def fillings(counts: np.ndarray, room: int, padding: int) -> list[Filling]:
    """Undominated ways to fill ``room`` with at most ``padding`` left over, fullest first.

    A filling is dominated if one of its pieces, or two together, could give way to a longer piece that is there.
    """
    lengths = np.flatnonzero(counts[: room + 1])
    found: list[tuple[int, int, Filling]] = []
    visits = 0

    def longest(at_most: int) -> int:
        k = int(np.searchsorted(lengths, at_most, "right"))
        return int(lengths[k - 1]) if k else 0

    def dominated(pieces: list[int], left: int) -> bool:
        held = Counter(pieces)

        def replaceable(tokens: int, least: int) -> bool:
            other = longest(tokens + left)
            return other >= least and counts[other] > held[other]

        return any(replaceable(a, a + 1) for a in held) or any(
            replaceable(a + b, a + b) for k, a in enumerate(pieces) for b in pieces[k + 1:])

    def extend(pieces: list[int], left: int) -> None:
        nonlocal visits
        visits += 1
        length = longest(min(left, pieces[-1] if pieces else left))
        if not length:
            if left <= padding and not dominated(pieces, left):
                found.append((left, len(pieces), tuple(Counter(pieces).items())))
            return
        # Tiny pieces beyond such a depth are left to best fit, which pads them by less than one of them.
        while length and len(pieces) < COMPARED_FILLINGS and len(found) < COMPARED_FILLINGS and visits < PARTIAL_FILLINGS:
            if counts[length] > pieces.count(length):
                extend([*pieces, length], left - length)
            length = longest(length - 1)

    extend([], room)
    return [filling for _, _, filling in sorted(found)]


def complete_bins(counts: np.ndarray) -> Solution:
    """A packing with as few sequences as the search finds; ``counts[n]`` pieces hold n tokens each."""
    best = best_fit(counts)
    fewest, least = sum(copies for _, copies in best), least_sequences(counts)
    capacity = len(counts) - 1
    # Every open branch: pieces left, sequences used, what they hold, and fillings still to try for the longest piece.
    branches: list[tuple[np.ndarray, int, Solution, Iterator[Filling]]] = []
    looked_at = 0

    def open_branch(left: np.ndarray, used: int, chosen: Solution) -> None:
        nonlocal best, fewest
        if not left.any():
            if used < fewest:
                best, fewest = chosen, used
            return
        # Best fit completes every branch, so that each step may improve the solution.
        rest = best_fit(left)
        if used + sum(copies for _, copies in rest) < fewest:
            best, fewest = chosen + rest, used + sum(copies for _, copies in rest)
        spare = (fewest - 1 - used) * capacity - int((left * np.arange(capacity + 1)).sum())
        if spare < 0 or used + least_sequences(left) >= fewest:
            return
        length = int(np.flatnonzero(left)[-1])
        without = left.copy()
        without[length] -= 1
        branches.append((left, used, chosen, iter(fillings(without, capacity - length, spare))))

    if fewest > least:
        open_branch(counts.copy(), 0, [])
    while branches and fewest > least and looked_at < SEARCH_LENGTHS:
        left, used, chosen, ways = branches[-1]
        filling = next(ways, None)
        if filling is None:
            branches.pop()
            continue
        looked_at += int(np.count_nonzero(left))
        held = Counter(dict(filling))
        held[int(np.flatnonzero(left)[-1])] += 1
        copies = min(int(left[length]) // times for length, times in held.items())
        rest = left.copy()
        for length, times in held.items():
            rest[length] -= copies * times
        open_branch(rest, used + copies, [*chosen, (tuple(held.items()), copies)])
    return best


def places(solution: Solution) -> dict[int, list[tuple[int, int, int, int]]]:
    """For every length, runs of places (first rank, times in a sequence, first sequence, offset), by rank."""
    runs: dict[int, list[tuple[int, int, int, int]]] = defaultdict(list)
    ranks: Counter = Counter()
    sequence = 0
    for filling, copies in solution:
        offset = 0
        for length, times in filling:
            runs[length].append((ranks[length], times, sequence, offset))
            ranks[length] += times * copies
            offset += times * length
        sequence += copies
    return runs


def cut_documents(docs: DataFrame, vocabulary: str, end_id: int, capacity: int) -> DataFrame:
    """Encode all ``docs`` into pieces of at most ``capacity`` tokens, each numbered in its task among its length."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder.of(shared.value)
        task = TaskContext.get().partitionId()
        seen: Counter = Counter()
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                some = batch.slice(low, 500)
                rows = []
                for doc_id, ids in zip(some.column(0).to_pylist(), encoder.encode(some.column(1).to_pylist()), strict=True):
                    ids = np.append(ids, encoder.kind.type(end_id)).astype("<u4")
                    first = len(ids) % capacity or capacity
                    for piece, start in enumerate([0, *range(first, len(ids), capacity)]):
                        part = ids[start: start + capacity if piece else first]
                        rows.append((doc_id, piece, start, len(part), part.tobytes(), task, seen[len(part)]))
                        seen[len(part)] += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (
                    pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()), strict=True)],
                    ["doc_id", "piece", "start", "length", "tokens", "task", "turn"])

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, tokens binary, task int, turn long")


def pack_whole_documents(docs: DataFrame, vocabulary: str, end_id: int = END_OF_DOCUMENT,
                         capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Encode and pack all ``docs`` (doc_id, text, ...); one row per piece.

    Columns: doc_id, piece, start (the document's tokens before the piece), length,
    tokens (32-bit, little-endian), sequence_id and offset (in the sequence).  A
    null or empty text is its ``end_id`` alone; repeated rows are packed each; an
    empty table gives no rows.  A document of more than ``capacity`` tokens is cut into
    full sequences, the shorter rest being its first piece.
    """
    spark = docs.sparkSession
    path = new_path(spark, "pieces")
    cut_documents(docs, vocabulary, end_id, capacity).write.parquet(path)
    pieces = spark.read.parquet(path)
    held = materialize(pieces.groupBy("length", "task").agg(F.count("*").alias("n")))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in held.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    runs = spark.createDataFrame(sorted(places(complete_bins(counts)).items()),
                                 "length long, runs array<struct<first: long, times: long, sequence: long, offset: long>>")
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = held.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    if held.count() <= BROADCAST_COUNTS:
        before = F.broadcast(before)
    rank = F.col("turn") + F.col("before")
    # One row per length, at most ``capacity``, so every task can hold the runs.
    placed = (pieces.join(before, ["length", "task"]).join(F.broadcast(runs), "length")
              .withColumn("run", F.element_at(F.filter("runs", lambda run: run["first"] <= rank), -1)))
    turn = rank - F.col("run.first")
    return placed.select("doc_id", "piece", "start", "length", "tokens",
                         (F.col("run.sequence") + F.floor(turn / F.col("run.times"))).alias("sequence_id"),
                         (F.col("run.offset") + turn % F.col("run.times") * F.col("length")).alias("offset"))


def sequences_of_whole_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every row of ``documents`` went, with a checksum of its ids."""
    packed = pack_whole_documents(read_table(spark, tables_dir, "documents"), read_vocabulary(None, VOCABULARY))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), "sequence_id", "offset")
