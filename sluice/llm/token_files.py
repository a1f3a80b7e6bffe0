"""Token files: ids packed in the fewest bits that hold the vocabulary.

One file holds a run of documents in ascending id order:

    magic | blocks | block offsets | document ids | document starts | footer

A block is ``BLOCK_IDS`` ids of ``bits`` bits each, lowest bit first.  Offsets, ids
and starts are 64-bit integers; the footer holds bits, ids, documents and
blocks.  Any range of ids is read by unpacking only its blocks.

Files live in a folder that all executors mount (``file:`` or a plain path).  A
task writes under a name of its own and then renames, so that retried and
speculative tasks leave one whole file.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.chunk_encoding import ChunkEncoder, read_vocabulary
from sluice.session import new_path
from sluice.sources.tables import read_table

MAGIC = b"PACKIDS1"
BLOCK_IDS = 1 << 16
END_OF_DOCUMENT = 2
VOCABULARY = "byte_bpe_50k.json"


def mounted(path: str) -> str:
    """The plain path of a folder on a shared mount."""
    if path.startswith("file:"):
        return "/" + path[5:].lstrip("/")
    if "://" in path:
        raise ValueError(f"token files need a mounted folder, not {path}")
    return path


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Pack ids of at most ``bits`` (1 to 32) bits; eight ids fill ``bits`` whole bytes."""
    groups = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    groups.reshape(-1)[: len(ids)] = ids
    out = np.zeros((len(groups), bits + 8), np.uint8)
    for k in range(8):
        first, shift = divmod(k * bits, 8)
        moved = groups[:, k] << np.uint64(shift)
        for byte in range((shift + bits + 7) // 8):
            out[:, first + byte] |= (moved >> np.uint64(8 * byte)).astype(np.uint8)
    return out[:, :bits].tobytes()


def unpack(data: np.ndarray, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of packed bytes."""
    groups = data.reshape(-1, bits)
    out = np.zeros((len(groups), 8), np.uint64)
    for k in range(8):
        first, shift = divmod(k * bits, 8)
        for byte in range((shift + bits + 7) // 8):
            out[:, k] |= groups[:, first + byte].astype(np.uint64) << np.uint64(8 * byte)
        out[:, k] = out[:, k] >> np.uint64(shift) & np.uint64((1 << bits) - 1)
    return out.reshape(-1)[:count].astype("<u4")


class TokenFileWriter:
    """Writes one file; memory holds a block of ids and two integers a document."""

    def __init__(self, path: str, bits: int) -> None:
        self.path, self.bits = path, bits
        self.unfinished = f"{path}.{uuid.uuid4().hex}"
        self.file = open(self.unfinished, "wb")
        self.file.write(MAGIC)
        self.waiting: list[np.ndarray] = []
        self.waiting_ids = self.written = 0
        self.offsets: list[int] = []
        self.doc_ids: list[int] = []
        self.starts = [0]

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self.doc_ids.append(doc_id)
        self.starts.append(self.starts[-1] + len(ids))
        self.waiting.append(ids)
        self.waiting_ids += len(ids)
        if self.waiting_ids >= BLOCK_IDS:
            ids = np.concatenate(self.waiting)
            whole = len(ids) // BLOCK_IDS * BLOCK_IDS
            for start in range(0, whole, BLOCK_IDS):
                self._write(ids[start: start + BLOCK_IDS])
            self.waiting, self.waiting_ids = [ids[whole:]], len(ids) - whole

    def _write(self, ids: np.ndarray) -> None:
        self.offsets.append(self.file.tell())
        self.file.write(pack(ids, self.bits))

    def close(self) -> int:
        """Finish the file under its name; returns its number of ids."""
        if self.waiting_ids:
            self._write(np.concatenate(self.waiting))
        footer = [self.bits, self.starts[-1], len(self.doc_ids), len(self.offsets)]
        for numbers in (self.offsets, self.doc_ids, self.starts, footer):
            self.file.write(np.array(numbers, "<i8").tobytes())
        self.file.close()
        os.replace(self.unfinished, self.path)
        return self.starts[-1]


class TokenFile:
    """Random access to a written file through a memory map."""

    def __init__(self, path: str) -> None:
        self.data = np.memmap(path, np.uint8, "r")
        if self.data[: len(MAGIC)].tobytes() != MAGIC:
            raise ValueError(f"not a token file: {path}")
        self.bits, self.size, docs, blocks = (int(x) for x in self.data[-32:].view("<i8"))
        tail = np.frombuffer(self.data[-32 - 8 * (blocks + 2 * docs + 1): -32], "<i8")
        self.offsets, self.doc_ids, self.starts = np.split(tail, [blocks, blocks + docs])

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids at positions ``start`` to ``end``, end excluded."""
        parts = [np.zeros(0, "<u4")]
        for block in range(start // BLOCK_IDS, -(-end // BLOCK_IDS)):
            low = block * BLOCK_IDS
            first, last = max(start - low, 0) // 8 * 8, min(end - low, BLOCK_IDS)
            at = int(self.offsets[block]) + first // 8 * self.bits
            packed = self.data[at: at + -(-(last - first) // 8) * self.bits]
            parts.append(unpack(packed, self.bits, last - first)[max(start - low - first, 0):])
        return np.concatenate(parts)


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Encode all ``docs`` (doc_id, text, ...) into files in ``folder``; returns (file, first, n_ids) per file.

    Every document's ids end with ``end_id``; a null text is empty.  Documents run
    in ascending doc_id order through the files; rows that repeat a doc_id are
    neighbours.  ``first`` counts the ids of all files before.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(vocabulary)
    target = mounted(folder)
    os.makedirs(target, exist_ok=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder.of(shared.value)
        name = f"{TaskContext.get().partitionId():06d}.ids"
        writer = None
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                some = batch.slice(start, 500)
                writer = writer or TokenFileWriter(f"{target}/{name}", max(encoder.size - 1, end_id).bit_length())
                for doc_id, ids in zip(some.column(0).to_pylist(), encoder.encode(some.column(1).to_pylist()), strict=True):
                    writer.add(doc_id, np.append(ids, encoder.kind.type(end_id)))
        if writer:
            yield pa.RecordBatch.from_pydict({"file": [f"{target}/{name}"], "n_ids": [writer.close()]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    listed = ordered.mapInArrow(write, "file string, n_ids long").collect()
    rows, first = [], 0
    for row in sorted(listed):
        rows.append((row.file, first, row.n_ids))
        first += row.n_ids
    return spark.createDataFrame(rows, "file string, first long, n_ids long")


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per document in the listed files: doc_id, start (ids of all documents before), ids (32-bit, little-endian)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                file = TokenFile(row["file"])
                low = 0
                while low < len(file.doc_ids):
                    high = max(low + 1, int(np.searchsorted(file.starts, file.starts[low] + 16 * BLOCK_IDS, "right")) - 1)
                    starts = file.starts[low: high + 1]
                    ids = file.ids(int(starts[0]), int(starts[-1]))
                    bounds = starts - starts[0]
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(file.doc_ids[low:high]), "start": pa.array(starts[:-1] + row["first"]),
                        "ids": pa.array([ids[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())})
                    low = high

    spread = files.repartition(max(1, files.count()), "file")
    return spread.mapInArrow(read, "doc_id long, start long, ids binary")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ``documents`` table as token files and read back each document's place, length and checksum."""
    files = write_token_files(read_table(spark, tables_dir, "documents"), new_path(spark, "token-files"),
                              read_vocabulary(None, VOCABULARY))
    return read_token_files(files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
