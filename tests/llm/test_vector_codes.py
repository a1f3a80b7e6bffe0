"""Vector codes against the same rounds in plain loops over all entries."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from sluice.llm.vector_codes import BoxTree, compressed_vectors, entry_sums, nearest_entries
from sluice.session import new_path

SCHEMA = "label INT, vec_id BIGINT, code STRING, embedding ARRAY<FLOAT>"


def plain_nearest(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return ((points[:, None] - entries[None]) ** 2).sum(axis=2).argmin(axis=1)


def plain_codes(rows: list[tuple]) -> dict[int, tuple]:
    kept = [r for r in rows if r[3] is not None and all(x is not None and math.isfinite(x) for x in r[3])]
    kept.sort(key=lambda r: r[1])
    parts = np.array([[math.floor(1024 * float(np.float32(x))) for x in r[3]] for r in kept]).reshape(len(kept), 4, -1)
    books = [parts[:256, p].copy() for p in range(4)]
    for _ in range(4):
        for p, book in enumerate(books):
            codes = plain_nearest(parts[:, p], book)
            for k in set(codes.tolist()):
                book[k] = parts[codes == k, p].sum(axis=0) // (codes == k).sum()
    codes = np.stack([plain_nearest(parts[:, p], books[p]) for p in range(4)], axis=1)
    error = sum(((parts[:, p] - books[p][codes[:, p]]) ** 2).sum(axis=1) for p in range(4))
    by_label: dict = defaultdict(int)
    for row, e in zip(kept, error.tolist(), strict=True):
        by_label[row[0]] += e
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()
    return {row[1]: ("".join(f"{c:02x}" for c in code), e, by_label[row[0]], digest)
            for row, code, e in zip(kept, codes.tolist(), error.tolist(), strict=True)}


def stored(spark, rows: list[tuple]) -> dict[int, tuple]:
    folder = new_path(spark, "vector-codes")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/embeddings.parquet")
    return {r[0]: tuple(r)[1:] for r in compressed_vectors(spark, folder).collect()}


@pytest.mark.parametrize("spread", [0.01, 0.3])
def test_codes_equal_plain_rounds(spark, spread):
    random = np.random.default_rng(5)
    centres = random.normal(size=(12, 16))
    vectors = centres[random.integers(0, 12, 1500)] + random.normal(scale=spread, size=(1500, 16))
    vectors[700:760] = vectors[3]
    rows = [(None if k % 9 == 0 else k % 4, 5000 - k, "x", v) for k, v in enumerate(vectors.tolist())]
    nan, infinite = float("nan"), float("inf")
    rows += [(1, 1, "x", None), (1, 2, "x", [nan] * 16), (1, 3, "x", [None] * 16), (1, 4, "x", [-infinite] * 16), (1, 5, "x", [0.0] * 16)]
    assert stored(spark, rows) == plain_codes(rows)


def test_few_and_no_vectors(spark):
    rows = [(1, 7, "x", [0.5] * 8), (None, 9, "x", [-0.25] * 8), (1, 11, "x", [0.5] * 8)]
    assert stored(spark, rows) == plain_codes(rows)
    assert stored(spark, []) == {}
    assert stored(spark, [(1, 1, "x", None)]) == {}
    # Odd lengths: the commonest counts, and huge components have a code too.
    odd = stored(spark, [(1, 1, "x", [1.0] * 5), (1, 2, "x", [3e38] * 5), (1, 3, "x", [1.0] * 4)])
    assert set(odd) == {1, 2} and odd[1][1] == odd[2][1] == 0


@pytest.mark.parametrize("count", [1, 2, 100, 127, 128, 129, 1000, 3001])
@pytest.mark.parametrize("entries", [1, 3, 200, 256])
def test_tree_search_is_exact(count, entries):
    random = np.random.default_rng(count)
    # Few different values, so that many distances tie.
    points = random.integers(-3, 4, (count, 3)) + 50 * random.integers(0, 4, (count, 1))
    book = random.integers(-3, 4, (entries, 3)) + 50 * random.integers(0, 4, (entries, 1))
    tree = BoxTree(points, 32)
    codes, whole = nearest_entries(tree, book)
    assert (codes == plain_nearest(points[tree.order], book)).all()
    counts, sums = entry_sums(tree, book)
    assert (counts == np.bincount(codes, minlength=entries)).all()
    assert all((sums[k] == tree.points[codes == k].sum(axis=0)).all() for k in range(entries))
    assert whole or count < 1000 or entries > 3
