"""Compress vectors to four bytes: one codebook entry for each quarter of a vector.

Codebooks are fitted by Lloyd's rounds on integers, so results don't depend on how
rows are spread.  A task sorts its vectors' parts into a tree of boxes, and the
entries into another.  Bounds on the distances between two boxes rule out most
pairs from the top down.  A box left with one entry goes there whole, by its
stored sum; the parts in other boxes are compared with the remaining entries exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.session import materialize
from sluice.sources.tables import read_table

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
# Parts that are compared one by one once a box is so small.
BOX_PARTS = 128
EXACT_FLOAT = 1 << 53


class BoxTree:
    """Points halved by the widest side of their box, level by level.

    Box k of a level holds the points ``order[bounds[k]: bounds[k + 1]]``; boxes 2k and
    2k + 1 of the next level are its halves.  No box is empty.
    """

    def __init__(self, points: np.ndarray, box_points: int) -> None:
        count = len(points)
        self.order = np.arange(count)
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for level in range((count // box_points).bit_length() or 1):
            boxes = 1 << level
            bounds = count * np.arange(boxes + 1) // boxes
            if level:
                box = np.repeat(np.arange(boxes // 2), np.diff(self.levels[-1][0]))
                widest = (self.levels[-1][2] - self.levels[-1][1]).argmax(axis=1)
                self.order = self.order[np.lexsort((points[self.order, widest[box]], box))]
            placed = points[self.order]
            self.levels.append((bounds, np.minimum.reduceat(placed, bounds[:-1]), np.maximum.reduceat(placed, bounds[:-1])))
        self.points = points[self.order]
        self.sums = np.concatenate([np.zeros_like(points[:1]), np.cumsum(self.points, axis=0)])


def compare(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Each point's nearest entry by exact distance; the first of equals."""
    reach = max(int(np.abs(points).max()), int(np.abs(entries).max()))
    if 4 * reach * reach * points.shape[1] < EXACT_FLOAT:
        # Doubles hold all these integers exactly, and multiply faster.
        points, entries = points.astype(np.float64), entries.astype(np.float64)
    return ((entries * entries).sum(axis=1) - 2 * (points @ entries.T)).argmin(axis=1)


def nearest_entries(tree: BoxTree, entries: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """The nearest entry of each of ``tree.points``, lower index first, and the boxes (start, end, entry) assigned whole."""
    book = BoxTree(entries, 1)
    codes = np.full(len(tree.points), -1)
    whole: list[tuple[int, int, int]] = []
    boxes = groups = np.zeros(1, np.int64)
    level = book_level = 0
    while True:
        bounds, low, high = tree.levels[level]
        book_bounds, book_low, book_high = book.levels[book_level]
        nearest = np.maximum(np.maximum(low[boxes] - book_high[groups], book_low[groups] - high[boxes]), 0)
        farthest = np.maximum(high[boxes] - book_low[groups], book_high[groups] - low[boxes])
        first = np.flatnonzero(np.diff(boxes, prepend=-1))
        pairs = np.diff(first, append=len(boxes))
        limit = np.repeat(np.minimum.reduceat((farthest * farthest).sum(axis=1), first), pairs)
        kept = (nearest * nearest).sum(axis=1) <= limit
        boxes, groups = boxes[kept], groups[kept]
        alone = (np.bincount(boxes, minlength=len(low))[boxes] == 1) & (np.diff(book_bounds)[groups] == 1)
        for box, group in zip(boxes[alone].tolist(), groups[alone].tolist(), strict=True):
            start, end, entry = int(bounds[box]), int(bounds[box + 1]), int(book.order[book_bounds[group]])
            codes[start:end] = entry
            whole.append((start, end, entry))
        boxes, groups = boxes[~alone], groups[~alone]
        last, book_last = level == len(tree.levels) - 1, book_level == len(book.levels) - 1
        if not len(boxes) or last and book_last:
            break
        if not book_last:
            boxes, groups = np.repeat(boxes, 2), (2 * groups[:, None] + [0, 1]).ravel()
            book_level += 1
        if not last:
            boxes, groups = np.concatenate([2 * boxes, 2 * boxes + 1]), np.tile(groups, 2)
            by_box = np.argsort(boxes, kind="stable")
            boxes, groups = boxes[by_box], groups[by_box]
            level += 1
    edges = np.flatnonzero(np.diff(boxes, prepend=-1, append=-1))
    for start, end in zip(edges[:-1], edges[1:], strict=True):
        left = np.sort(np.concatenate([book.order[book_bounds[g]: book_bounds[g + 1]] for g in groups[start:end]]))
        rows = slice(bounds[boxes[start]], bounds[boxes[start] + 1])
        codes[rows] = left[compare(tree.points[rows], entries[left])]
    return codes, whole


def entry_sums(tree: BoxTree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many points each entry is nearest to, and their sums."""
    codes, whole = nearest_entries(tree, entries)
    counts = np.bincount(codes, minlength=len(entries))
    sums = np.zeros_like(entries)
    for start, end, entry in whole:
        sums[entry] += tree.sums[end] - tree.sums[start]
        codes[start:end] = -1
    np.add.at(sums, codes[codes >= 0], tree.points[codes >= 0])
    return counts, sums


def integer_parts(vectors: pa.Array, length: int) -> np.ndarray:
    """(vector, part, position) integers floor(1024 x), in equal parts; zeros fill the last one up.

    Very large components count as the largest that keep every distance within 64 bits.
    """
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), length)
    width = max(1, -(-length // PARTS))
    limit = 1 << (29 - (width.bit_length() + 1) // 2)
    out = np.zeros((len(vectors), PARTS * width), np.int64)
    out[:, :length] = np.clip(np.floor(values * SCALE), -limit, limit)
    return out.reshape(-1, PARTS, width)


def usable_vectors(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Rows whose embedding is there, finite and of the commonest length (the shortest of equals), and that length."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select("vec_id", "embedding", "label").where(F.col("embedding").isNotNull() & ~bad)
    common = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    length = common.n if common else 0
    return rows.where(F.size("embedding") == length), length


def fit_codebooks(rows: DataFrame, length: int, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, position) after ``rounds`` rounds from the rows with the smallest vec_ids."""
    first = rows.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).select("embedding").toArrow()
    books = integer_parts(first["embedding"].combine_chunks(), length).transpose(1, 0, 2).copy()
    spark = rows.sparkSession
    for _ in range(rounds if books.shape[1] else 0):
        shared = spark.sparkContext.broadcast(books)

        def add_up(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            books = shared.value
            counts, sums = np.zeros(books.shape[:2], np.int64), np.zeros_like(books)
            for batch in batches:
                if batch.num_rows:
                    parts = integer_parts(batch.column(0), length)
                    for part, book in enumerate(books):
                        more = entry_sums(BoxTree(parts[:, part], BOX_PARTS), book)
                        counts[part] += more[0]
                        sums[part] += more[1]
            part, entry = np.nonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(part), pa.array(entry), pa.array(counts[part, entry]), pa.array(list(sums[part, entry]), pa.list_(pa.int64()))],
                ["part", "entry", "n", "sums"])

        partial = rows.select("embedding").mapInArrow(add_up, "part long, entry long, n long, sums array<long>")
        totals = partial.groupBy("part", "entry").agg(
            F.sum("n").alias("n"), F.array(*(F.sum(F.get("sums", F.lit(k))) for k in range(books.shape[2]))).alias("sums"))
        # One row per codebook entry.
        for row in totals.collect():
            books[row.part, row.entry] = np.array(row.sums) // row.n
        shared.unpersist()
    return books


def encode_vectors(rows: DataFrame, length: int, books: np.ndarray) -> DataFrame:
    """``vec_id, label, code`` (an entry's index in two hex digits per part) and ``error``, the squared distance to those entries."""
    shared = rows.sparkSession.sparkContext.broadcast(books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = shared.value
        for batch in batches:
            if not batch.num_rows:
                continue
            parts = integer_parts(batch.column(2), length)
            codes, error = np.zeros((len(parts), PARTS), np.uint8), np.zeros(len(parts), np.int64)
            for part, book in enumerate(books):
                tree = BoxTree(parts[:, part], BOX_PARTS)
                codes[tree.order, part] = nearest_entries(tree, book)[0]
                error += ((parts[:, part] - book[codes[:, part]]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([code.tobytes().hex() for code in codes]), pa.array(error)],
                ["vec_id", "label", "code", "error"])

    label = rows.schema["label"].dataType.simpleString()
    return rows.select("vec_id", "label", "embedding").mapInArrow(encode, f"vec_id long, label {label}, code string, error long")


def codebooks_text(books: np.ndarray) -> str:
    return ",".join(map(str, books.ravel().tolist()))


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code of every usable row of ``embeddings``, its error and that of all rows with its label.

    Rows without a label count together.  Equal vec_ids are coded each; rows with a null
    vec_id seed codebooks last.  An error sum beyond 64 bits is null.
    """
    rows, length = usable_vectors(read_table(spark, tables_dir, "embeddings"))
    books = fit_codebooks(rows, length)
    coded = materialize(encode_vectors(rows, length, books))
    errors = coded.groupBy(F.col("label").alias("_label")).agg(F.try_sum("error").alias("label_error"))
    digest = hashlib.sha256(codebooks_text(books).encode()).hexdigest()
    return (coded.join(errors, F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
