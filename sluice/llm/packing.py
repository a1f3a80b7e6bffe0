"""Pack documents into training sequences of equal cost.

A sequence costs a linear share per token and a quadratic share for attention
inside each document piece.  Whole sequences are cut from long documents; what
remains goes, longest first, to the cheapest sequence with room.  A document that
does not fit is cut where the sequence is full.

Sequences hold 2,048 tokens.  The last tokens of a run go to shorter sequences
whose lengths are powers of two, which need no padding either.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.chunk_encoding import ChunkEncoder, read_vocabulary
from sluice.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
VOCABULARY = "word_bpe_49k.json"
# Documents are packed together in runs of about so many tokens; bounds a task's memory, not what is packed.
RUN_TOKENS = 4_000_000
# Attention over a piece of this many tokens costs as much as everything else done for them.
BALANCED_TOKENS = 4096


def piece_cost(tokens: int) -> float:
    return tokens + tokens * tokens / BALANCED_TOKENS


def pack_lengths(lengths: list[int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Place documents of the given lengths; returns pieces (document, start, length, sequence, offset).

    ``capacity`` is a power of two.  Every sequence is full: all hold ``capacity``
    tokens but for the last few, which hold different smaller powers of two.
    """
    pieces, rest = [], []
    sequence = 0
    for document, length in enumerate(lengths):
        for start in range(0, length - capacity + 1, capacity):
            pieces.append((document, start, capacity, sequence, 0))
            sequence += 1
        if length % capacity:
            rest.append((-(length % capacity), document, length - length % capacity))
    total = -sum(r[0] for r in rest)
    rooms = [capacity] * (total // capacity) + [1 << bit for bit in reversed(range(capacity.bit_length() - 1)) if total % capacity >> bit & 1]
    # Shorter sequences start as if they were filled up to the common length, so that short documents reach them.
    open_sequences = [(piece_cost(capacity - room), sequence + k, room, 0) for k, room in enumerate(rooms)]
    heapq.heapify(open_sequences)
    heapq.heapify(rest)
    while rest:
        length, document, start = heapq.heappop(rest)
        cost, target, room, offset = heapq.heappop(open_sequences)
        placed = min(-length, room)
        pieces.append((document, start, placed, target, offset))
        if placed < room:
            heapq.heappush(open_sequences, (cost + piece_cost(placed), target, room - placed, offset + placed))
        if placed < -length:
            heapq.heappush(rest, (length + placed, document, start + placed))
    return pieces


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Encode and pack all ``docs`` (doc_id, text, ...); one row per piece.

    Columns: doc_id, start (the document's tokens before the piece), length,
    doc_tokens, sequence_id, offset (in the sequence) and tokens (32-bit,
    little-endian).  A null or empty text is its ``end_id`` alone; repeated rows
    are packed each.  Input partitions are packed where they are read, so nothing
    is shuffled.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder.of(shared.value)
        first_sequence = TaskContext.get().partitionId() << 40
        doc_ids: list[int] = []
        ids: list[np.ndarray] = []
        waiting = 0

        def packed_run() -> Iterator[pa.RecordBatch]:
            nonlocal first_sequence
            pieces = pack_lengths([len(i) for i in ids])
            for low in range(0, len(pieces), 4096):
                document, start, length, sequence, offset = (list(c) for c in zip(*pieces[low: low + 4096], strict=True))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": [doc_ids[d] for d in document], "start": start, "length": length,
                    "doc_tokens": [len(ids[d]) for d in document],
                    "sequence_id": [first_sequence + s for s in sequence], "offset": offset,
                    "tokens": pa.array([ids[d][s: s + n].astype("<u4").tobytes() for d, s, n in zip(document, start, length, strict=True)],
                                       pa.binary())})
            first_sequence += 1 + max(p[3] for p in pieces)

        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                some = batch.slice(start, 500)
                encoded = [np.append(i, encoder.kind.type(end_id)) for i in encoder.encode(some.column(1).to_pylist())]
                doc_ids += some.column(0).to_pylist()
                ids += encoded
                waiting += sum(map(len, encoded))
                if waiting >= RUN_TOKENS:
                    yield from packed_run()
                    doc_ids, ids, waiting = [], [], 0
        if ids:
            yield from packed_run()

    return docs.select("doc_id", "text").mapInArrow(
        pack, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, tokens binary")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every row of ``documents`` went, with a checksum of its ids."""
    packed = pack_documents(read_table(spark, tables_dir, "documents"), read_vocabulary(None, VOCABULARY))
    return packed.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of all packed ``docs``, with their tokens."""
    return pack_documents(docs, read_vocabulary(None, VOCABULARY))
