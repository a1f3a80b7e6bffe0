"""The manifest against trees built one node at a time."""

from __future__ import annotations

import hashlib
import zlib

import pytest

from sluice.llm.dataset_manifest import verified_documents
from sluice.session import new_path

SCHEMA = "text STRING, doc_id BIGINT, extra INT, lang STRING, source STRING, n_chars BIGINT"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple, more: int = 0) -> str:
    text, doc_id, _, lang, source, n_chars = row
    values = [doc_id, source, lang, None if n_chars is None else n_chars + more, text]
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(hashes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each leaf its siblings as (left, right) pairs of which at most one is filled."""
    proofs: list[list[tuple[str, str]]] = [[] for _ in hashes]
    held = [[k] for k in range(len(hashes))]
    while len(hashes) > 1:
        above, above_held = [], []
        for k in range(0, len(hashes), 2):
            pair = hashes[k: k + 2]
            for one in held[k]:
                proofs[one].append(("", "".join(pair[1:])))
            for one in held[k + 1] if len(pair) == 2 else []:
                proofs[one].append((pair[0], ""))
            above.append(digest(*pair))
            above_held.append([one for group in held[k: k + 2] for one in group])
        hashes, held = above, above_held
    return hashes[0], proofs


def expected(rows: list[tuple]) -> list[tuple]:
    langs = sorted({r[3] for r in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    groups = [sorted((r for r in rows if r[3] == lang), key=lambda r: (r[1] is not None, r[1] or 0, leaf(r))) for lang in langs]
    trees = [climb([leaf(r) for r in group]) for group in groups]
    root, tops = climb([subroot for subroot, _ in trees])
    out = []
    for group, (subroot, proofs), top in zip(groups, trees, tops, strict=True):
        for row, proof in zip(group, proofs, strict=True):
            changed = row[1] is not None and zlib.crc32(str(row[1]).encode()) % 7 == 0
            folded = leaf(row, int(changed))
            for left, right in proof + top:
                folded = digest(left, folded, right)
            siblings = digest(*(left + right for left, right in proof + top))
            out.append((row[1], leaf(row), subroot, root, siblings, folded, folded == root))
    return out


def rows_of(count: int, langs: list[str | None]) -> list[tuple]:
    return [(None if k % 11 == 3 else "é" * (k % 5) + str(k), k * 3 % 1000, k, langs[k * k % len(langs)], None if k % 4 == 0 else "web",
             None if k % 5 == 0 else k) for k in range(count)]


@pytest.mark.parametrize("rows", [
    [("one", 7, 0, "en", "web", 3)],
    [("one", 7, 0, None, None, None), ("two", 7, 0, "en", "web", 3)],
    rows_of(75, ["en"]),
    rows_of(200, ["en", "de", None, "", "éo", "z", "en"]),
    # Repeated rows, a null id and the largest count.
    [("same", 14, 0, "en", "web", 4)] * 5 + [("", None, 0, "en", "web", 0), ("most", 25, 0, "en", "web", 2**63 - 1)],
], ids=["one row", "two languages", "odd levels", "many languages", "odd rows"])
def test_manifest_equals_plain_trees(spark, rows):
    folder = new_path(spark, "manifest-test")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    got = [tuple(r) for r in verified_documents(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(expected(rows), key=repr)
    if len(rows) > 20:
        assert {r[-1] for r in got} == {True, False}


def test_empty_table(spark):
    folder = new_path(spark, "manifest-empty")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert verified_documents(spark, folder).count() == 0
