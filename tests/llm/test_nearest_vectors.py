"""Nearest vectors against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sluice.llm import nearest_vectors as nv
from sluice.sources.tables import read_table


def brute_force(vectors, queries):
    out = {}
    ids = np.array(sorted(vectors))
    points = np.array([vectors[i] for i in ids], float)
    for q in queries:
        score = (points * np.array(vectors[q], float)).sum(axis=1)
        order = [k for k in np.lexsort((ids, -score)) if ids[k] != q][:20]
        out[q] = [(int(ids[k]), score[k]) for k in order]
    return out


def answers(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def test_recall_on_stored_vectors(spark, monkeypatch):
    import os
    monkeypatch.setattr(nv, "BLOCK_VECTORS", 30)
    monkeypatch.setattr(nv, "LEAST_PROBED", 100)
    table = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), "embeddings")
    got = answers(nv.nearest_vectors(table, F.col("vec_id") % 20 == 0).collect())
    vectors = {r.vec_id: r.embedding for r in table.collect()}
    want = brute_force(vectors, [i for i in vectors if i % 20 == 0])
    assert got.keys() == want.keys()
    hits = [len({i for i, _ in got[q]} & {i for i, _ in want[q]}) / 20 for q in want]
    assert np.mean(hits) >= 0.9
    assert all(s == pytest.approx(dict(want[q]).get(i, s)) for q in want for i, s in got[q])


def test_ties_and_unusable_vectors(spark):
    """Made-up vectors: many copies of one, and rows that take no part."""
    rows = [(k, [1.0, 2.0, 0.5]) for k in range(300)] + [(300 + k, [float(k), 1.0, -1.0]) for k in range(5)]
    odd = [(400, None), (420, []), (440, [0.0, 0.0, 0.0]), (460, [1.0, None, 2.0]), (480, [float("nan"), 1.0, 1.0]), (500, [float("inf"), 1.0, 1.0]),
           (520, [1.0])]
    table = spark.createDataFrame([(i, v, i) for i, v in rows + odd], "vec_id long, embedding array<float>, first long")
    got = answers(nv.nearest_vectors(table, F.col("vec_id") % 20 == 0).collect())
    assert got == brute_force(dict(rows), [i for i, _ in rows if i % 20 == 0])


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    assert nv.nearest_vectors(spark.createDataFrame([], schema), F.lit(True)).collect() == []
    rows = nv.nearest_vectors(spark.createDataFrame([(0, [1.0]), (1, [2.0])], schema), F.lit(True)).collect()
    assert answers(rows) == {0: [(1, 2.0)], 1: [(0, 2.0)]}
