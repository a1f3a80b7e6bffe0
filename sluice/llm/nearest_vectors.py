"""Approximate nearest neighbours by inner product with an inverted multi-index.

Vectors are cut in halves and each half is assigned to one of ``CENTROIDS``
centroids, which makes CENTROIDS squared cells.  A query walks through pairs of
centroids from the best summed product down, with a heap, until the cells passed
hold enough vectors.  As the walk is ordered, the last sum alone says which cells
were passed.  All vectors in them are then ranked by their exact product.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.session import materialize
from sluice.sources.tables import read_table

CENTROIDS = 64
NEIGHBOURS = 20
# Vectors that centroids are fitted on, drawn by a hash; all vectors are indexed.
FITTED_VECTORS = 20_000
FITTING_STEPS = 12
# A query's cells hold at least this share of all vectors and this many.  On vectors without
# any clusters, the hardest case, half of them give a recall over 0.9.
PROBED_SHARE = 0.5
LEAST_PROBED = 2_000
# Vectors and queries that meet in one task at once.
BLOCK_VECTORS = 20_000
BLOCK_QUERIES = 2_000


def usable(vector: str) -> Column:
    """True for vectors of finite numbers that are not all 0."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A list column of equal lengths as rows of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def fit_centroids(points: np.ndarray) -> np.ndarray:
    """Centroids of k-means from evenly spaced starts."""
    centroids = points[np.linspace(0, len(points) - 1, min(CENTROIDS, len(points))).astype(int)]
    for _ in range(FITTING_STEPS):
        nearest = assign(points, centroids)
        centroids = np.array([points[nearest == k].mean(axis=0) if (nearest == k).any() else c for k, c in enumerate(centroids)])
    return centroids


def assign(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids**2).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1)


def last_sum(first: np.ndarray, second: np.ndarray, held: np.ndarray, wanted: float) -> float:
    """Walk pairs of centroids by descending sum until their cells hold ``wanted`` vectors; returns the last sum."""
    rows, columns = np.argsort(-first), np.argsort(-second)
    heap = [(-(first[rows[0]] + second[columns[0]]), 0, 0)]
    passed, reached = 0, -np.inf
    while heap and passed < wanted:
        below, i, j = heapq.heappop(heap)
        reached = -below
        passed += held[rows[i], columns[j]]
        if j + 1 < len(columns):
            heapq.heappush(heap, (-(first[rows[i]] + second[columns[j + 1]]), i, j + 1))
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(heap, (-(first[rows[i + 1]] + second[columns[0]]), i + 1, 0))
    return reached if passed >= wanted else -np.inf


def best_in_block(vectors: pa.Table, queries: pa.Table) -> pa.Table:
    """The nearest neighbours of each query among the block's vectors in cells that the query passed."""
    out: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
    if vectors.num_rows and queries.num_rows:
        points, asked = matrix(vectors["vector"]), matrix(queries["vector"])
        ids = vectors["vec_id"].to_numpy()
        second = vectors["second"].to_numpy()
        sums = matrix(queries["sums"])
        for start in range(0, len(asked), 200):
            rough = asked[start: start + 200] @ points.T
            rough[sums[start: start + 200][:, second] < queries["reached"].to_numpy()[start: start + 200, None]] = -np.inf
            for k, row in enumerate(rough, start):
                query_id = queries["query_id"][k].as_py()
                row[ids == query_id] = -np.inf
                cut = np.partition(row, -NEIGHBOURS)[-NEIGHBOURS] if len(row) > NEIGHBOURS else -np.inf
                # Rounding differs between equal vectors in a matrix product, so near ties are computed again.
                near = np.flatnonzero((row >= cut - 1e-9 * max(1.0, abs(cut) if np.isfinite(cut) else 1.0)) & (row > -np.inf))
                exact = (points[near] * asked[k]).sum(axis=1)
                best = np.lexsort((ids[near], -exact))[:NEIGHBOURS]
                out["query_id"] += [query_id] * len(best)
                out["vec_id"] += ids[near][best].tolist()
                out["score"] += exact[best].tolist()
    return pa.table(out, schema=pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))


def nearest_vectors(vectors: DataFrame, is_query: Column) -> DataFrame:
    """For each query the nearest other rows of ``vectors`` (vec_id, embedding, ...): query_id, rank, vec_id, score.

    Nearness is the largest inner product in double precision; ties go to the
    smaller vec_id.  Null, zero and non-finite vectors take no part, nor do those
    that differ in length from most.
    """
    rows = vectors.select("vec_id", F.col("embedding").alias("vector"), is_query.alias("asks")).where(usable("vector"))
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows, half = rows.where(F.size("vector") == length.n), max(1, length.n // 2)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FITTED_VECTORS).select("vector").toArrow()
    points = matrix(sample["vector"])
    books = [fit_centroids(points[:, :half]), fit_centroids(points[:, half:])]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                points = matrix(batch.column(1))
                cells = [assign(p, book).astype(np.int32) for p, book in zip((points[:, :half], points[:, half:]), books, strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, cells)], ["vec_id", "vector", "asks", "first", "second"])

    kind = rows.schema["vector"].dataType.simpleString()
    index = materialize(rows.mapInArrow(place, f"vec_id long, vector {kind}, asks boolean, first int, second int"))
    held = np.zeros((len(books[0]), len(books[1])), np.int64)
    asking = 0
    for cell in index.groupBy("first", "second").agg(F.count("*").alias("n"), F.count_if("asks").alias("asking")).collect():
        held[cell.first, cell.second] = cell.n
        asking += cell.asking
    wanted = max(LEAST_PROBED, PROBED_SHARE * held.sum())
    query_blocks = max(1, -(-asking // BLOCK_QUERIES))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per query and list of a first centroid that has cells to search."""
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                some = batch.slice(start, 500)
                asked = matrix(some.column(1))
                first, second = asked[:, :half] @ books[0].T, asked[:, half:] @ books[1].T
                reached = np.array([last_sum(a, b, held, wanted) for a, b in zip(first, second, strict=True)])
                query, centroid = np.nonzero(first + second.max(axis=1)[:, None] >= reached[:, None] - 1e-9)
                sums = first[query, centroid][:, None] + second[query]
                offsets = pa.array(np.arange(len(query) + 1, dtype=np.int32) * sums.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [some.column(0).take(pa.array(query)), some.column(1).take(pa.array(query)), pa.array(centroid.astype(np.int32)),
                     pa.ListArray.from_arrays(offsets, pa.array(sums.ravel())), pa.array(reached[query] - 1e-9)],
                    ["query_id", "vector", "first", "sums", "reached"])

    queries = index.where("asks").select("vec_id", "vector").mapInArrow(
        walk, f"query_id long, vector {kind}, first int, sums array<double>, reached double")
    # Long lists are cut into blocks; a block meets its queries in groups of bounded size.
    blocks = F.lit([max(1, int(-(-n // BLOCK_VECTORS))) for n in held.sum(axis=1)])
    parts = F.get(blocks, F.col("first"))
    lists = index.select("vec_id", "vector", "first", "second", F.pmod(F.xxhash64("vec_id"), parts).alias("block"),
                         F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("group"))
    queries = queries.withColumns({"group": F.pmod(F.xxhash64("query_id"), F.lit(query_blocks)).cast("int"),
                                   "block": F.explode(F.sequence(F.lit(0).cast("long"), parts.cast("long") - 1))})
    keys = ["first", "block", "group"]
    found = lists.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(best_in_block, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= NEIGHBOURS).select("query_id", "rank", "vec_id", "score")


def neighbours_of_sampled_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest rows of ``embeddings`` for every row whose vec_id is divisible by 20."""
    return nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
