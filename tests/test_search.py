"""Search jobs against a brute-force scorer over the sequential store model."""

from __future__ import annotations

import json
import math

import duckdb
import pytest
import regex

from sluice.plans import search as plans
from tests.doc_model import apply_log

TOKEN = regex.compile(r"[\p{L}\p{N}_]+")


def tokens(text):
    return TOKEN.findall(text.lower()) if isinstance(text, str) else []


@pytest.fixture(scope="module")
def expected(sf_small):
    con = duckdb.connect()
    snap = con.execute(f"select doc_index, doc_type, doc_id, version, source from "
                       f"'{sf_small}/doc_snapshot.parquet'").fetchall()
    reqs = con.execute(f"select seq, op, doc_index, doc_type, doc_id, source from "
                       f"'{sf_small}/doc_requests.parquet'").fetchall()
    store, _ = apply_log(snap, reqs)
    searches = con.execute(f"select distinct request_id, doc_index, doc_type, field, query_text, size "
                           f"from '{sf_small}/search_requests.parquet'").fetchall()
    return store, searches


def brute_force(store, index, dtype, field, text):
    corpus = {k[2]: obj for k, (_, obj) in store.items() if k[0] == index and k[1] == dtype}
    terms = sorted(set(tokens(text)))
    if not terms:
        return {}
    fields = {d: tokens(obj.get(field)) for d, obj in corpus.items()}
    df = {t: sum(1 for toks in fields.values() if t in toks) for t in terms}
    n = len(corpus)
    out = {}
    for d, toks in fields.items():
        present = [t for t in terms if t in toks]
        if not present:
            continue
        s = sum(math.sqrt(toks.count(t)) * (1 + math.log(n / (df[t] + 1))) ** 2 / math.sqrt(len(toks))
                for t in present)
        out[d] = round(len(present) / len(terms) * s, 6)
    return out


def test_match_scores(spark, sf_small, expected):
    store, searches = expected
    got = {}
    for r in plans.search_match(spark, sf_small).collect():
        got[(r.request_id, r.doc_id)] = r.score
    want = {}
    for rid, index, dtype, field, text, _ in searches:
        for d, s in brute_force(store, index, dtype, field, text).items():
            want[(rid, d)] = s
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) <= 2e-6 for k in want)
    hits = {r.request_id: r.hits for r in plans.search_total_hits(spark, sf_small).collect()}
    assert hits == {rid: sum(1 for k in want if k[0] == rid) for rid, *_ in searches}


def test_top_pages(spark, sf_small, expected):
    store, searches = expected
    got = {}
    for r in plans.search_top_k(spark, sf_small).collect():
        got.setdefault(r.request_id, []).append((r.rank, r.doc_id, r.source))
    for rid, index, dtype, field, text, size in searches:
        scores = brute_force(store, index, dtype, field, text)
        order = sorted(scores, key=lambda d: (-scores[d], d))[:size]
        page = sorted(got.get(rid, []))
        assert [d for _, d, _ in page] == order
        assert [rank for rank, _, _ in page] == list(range(1, len(order) + 1))
        for _, d, source in page:
            assert json.loads(source) == store[(index, dtype, d)][1]


def test_single_query(spark, sf_small, expected):
    store, _ = expected
    q = plans.SINGLE_QUERY
    scores = brute_force(store, q["doc_index"], q["doc_type"], q["field"], q["query_text"])
    rows = sorted(plans.search_single_query(spark, sf_small).collect(), key=lambda r: (r.rank is None, r.rank))
    order = sorted(scores, key=lambda d: (-scores[d], d))[:10]
    if not order:
        assert len(rows) == 1 and rows[0].rank is None and rows[0].total == 0
    else:
        assert [r.doc_id for r in rows] == order
        assert all(r.total == len(scores) for r in rows)


def test_top_k_ties(spark):
    from sluice.operators import search
    # Made-up matches: 30 equal scores, page size 10; the 10 smallest ids win.
    rows = [(1, f"{i}", 1.0, 10, "i", "t") for i in range(30)]
    matches = spark.createDataFrame(rows, "request_id long, doc_id string, score double, size int, "
                                          "doc_index string, doc_type string")
    page = search.top_k(matches, 10).orderBy("rank").collect()
    assert [r.doc_id for r in page] == sorted(f"{i}" for i in range(30))[:10]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_postings_are_merged_and_not_broadcast(spark, tmp_path):
    from sluice.operators import search
    # Made-up documents; the planner takes them for small, as it does with a large corpus that was stored on the way.
    docs = [("i", "t", f"{i}", f'{{"note": "{"red blue" if i % 2 else "red"}"}}') for i in range(40)]
    spark.createDataFrame(docs, "doc_index string, doc_type string, doc_id string, source string").write.parquet(f"{tmp_path}/store")
    store = spark.read.parquet(f"{tmp_path}/store")
    requests = spark.createDataFrame([(1, "i", "t", "note", "Red", 5), (2, "i", "t", "note", "blue red", 5)],
                                     "request_id long, doc_index string, doc_type string, field string, query_text string, size int")
    matches = search.search_match(store, requests)
    assert "SortMergeJoin" in _plan(matches) and "BroadcastHashJoin" not in _plan(matches)
    red = (1 + math.log(40 / 41)) ** 2
    both = (red + (1 + math.log(40 / 21)) ** 2) / math.sqrt(2)
    want = {(1, f"{i}"): red / math.sqrt(1 + i % 2) for i in range(40)} | {(2, f"{i}"): both if i % 2 else red / 2 for i in range(40)}
    rows = matches.collect()
    assert len(rows) == 80
    assert {(r.request_id, r.doc_id): r.score for r in rows} == pytest.approx(want, abs=1e-6)


def test_sources_are_merged_and_not_broadcast(spark, tmp_path):
    from sluice.operators import search
    # Made-up documents and one page that holds two of them.
    docs = [("i", "t", f"{i}", f'{{"n": {i}}}') for i in range(40)]
    spark.createDataFrame(docs, "doc_index string, doc_type string, doc_id string, source string").write.parquet(f"{tmp_path}/store")
    page = spark.createDataFrame([(1, 1, "7", 2.0, "i", "t"), (1, 2, "9", 1.0, "i", "t")],
                                 "request_id long, rank int, doc_id string, score double, doc_index string, doc_type string")
    found = search.with_sources(page, spark.read.parquet(f"{tmp_path}/store"))
    assert "BroadcastHashJoin" not in _plan(found)
    assert sorted((r.rank, r.source) for r in found.collect()) == [(1, '{"n": 7}'), (2, '{"n": 9}')]


def test_terms_of_a_request_are_summed_without_a_shuffle(spark):
    from sluice.operators import search
    # Made-up rows: a document that is stored twice, one without an id, one without text, and a repeated request.
    docs = [("i", "t", "a", '{"note": "red blue"}')] * 2 + [("i", "t", None, '{"note": "Blue"}'), ("i", "t", "b", None),
                                                            ("i", "t", "c", '{"note": "green red red"}')]
    store = spark.createDataFrame(docs, "doc_index string, doc_type string, doc_id string, source string")
    requests = spark.createDataFrame([(1, "i", "t", "note", "red, BLUE", 5)] * 2 + [(2, "i", "t", "note", "blue", 5), (3, "i", "t", "note", None, 5)],
                                     "request_id long, doc_index string, doc_type string, field string, query_text string, size int")
    matches = search.search_match(store, requests)
    assert "hashpartitioning(request_id" not in _plan(matches)
    weight = (1 + math.log(5 / 3)) ** 2  # five stored rows, two documents with either word
    want = {(1, "a"): 2 * weight, (1, None): weight / 2, (1, "c"): math.sqrt(2) * weight / math.sqrt(3) / 2,
            (2, "a"): weight, (2, None): weight}
    rows = matches.collect()
    assert len(rows) == len(want)
    assert {(r.request_id, r.doc_id): r.score for r in rows} == pytest.approx(want, abs=1e-6)
