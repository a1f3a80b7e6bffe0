"""Document-store jobs against the sequential dictionary model."""

from __future__ import annotations

import json
import re
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from sluice.operators import documents as docs
from sluice.plans import documents as plans
from tests.doc_model import apply_log, parse_object


def _rows(tables_dir, sql):
    con = duckdb.connect()
    return con.execute(sql.format(d=tables_dir)).fetchall()


@pytest.fixture(scope="module")
def log(sf_small):
    snap = _rows(sf_small, "select doc_index, doc_type, doc_id, version, source from '{d}/doc_snapshot.parquet'")
    reqs = _rows(sf_small, "select seq, op, doc_index, doc_type, doc_id, source, form "
                           "from '{d}/doc_requests.parquet'")
    return snap, reqs


def _store(df):
    return {(r.doc_index, r.doc_type, r.doc_id): (r.version, json.loads(r.source)) for r in df.collect()}


def test_session_equals_model(spark, sf_small, log):
    snap, reqs = log
    store, _ = apply_log(snap, [r[:6] for r in reqs])
    assert _store(plans.document_request_session(spark, sf_small)) == store


@pytest.mark.parametrize("block", [1, 50, 1 << 20])
def test_versions_and_report_any_block_size(spark, sf_small, log, block):
    snap, reqs = log
    _, actions = apply_log(snap, [r[:6] for r in reqs])
    applied = docs.apply_requests(plans.snapshot(spark, sf_small), plans.requests(spark, sf_small), block)
    got = {r.seq: (r.status, r.version, r.failed, r.message is None) for r in applied.actions.collect()}
    want = {a[0]: (a[3], a[4], a[3] == "failed", a[3] != "failed") for a in actions}
    assert got == want
    assert _store(applied.store.select(*docs.STORE_COLUMNS)) == apply_log(snap, [r[:6] for r in reqs])[0]


def test_bulk_summary_and_counts(spark, sf_small, log):
    snap, reqs = log
    store, actions = apply_log(snap, [r[:6] for r in reqs])
    summary = plans.doc_bulk_summary(spark, sf_small).collect()
    assert len(summary) == 1
    s = summary[0]
    assert s.actions == len(actions)
    assert s.failures == sum(a[3] == "failed" for a in actions)
    assert s.not_found == sum(a[3] == "not_found" for a in actions)
    assert s.has_failures == (s.failures > 0)
    count = plans.doc_count(spark, sf_small).collect()
    assert count[0]["count"] == sum(1 for k in store if k[0] == "people" and k[1] == "staff")
    by_type = {(r.doc_index, r.doc_type): r["count"] for r in plans.doc_count_by_type(spark, sf_small).collect()}
    assert sum(by_type.values()) == len(store)


def test_bulk_form_only(spark, sf_small, log):
    snap, reqs = log
    store, _ = apply_log(snap, [r[:6] for r in reqs if r[6] == "bulk"])
    assert _store(plans.doc_bulk(spark, sf_small)) == store


def test_get(spark, sf_small, log):
    snap, reqs = log
    store, _ = apply_log(snap, [r[:6] for r in reqs])
    got = {(r.doc_index, r.doc_type, r.doc_id): (r.found, r.version, r.source and json.loads(r.source))
           for r in plans.doc_get(spark, sf_small).collect()}
    keys = {r[2:5] for r in reqs}
    assert set(got) == keys
    for key in keys:
        if key in store:
            assert got[key] == (True, store[key][0], store[key][1])
        else:
            assert got[key] == (False, None, None)


@pytest.mark.parametrize("form", ["json", "map", "builder"])
def test_index_forms(spark, sf_small, log, form):
    snap, reqs = log
    base = {r[:3]: r[3] for r in snap}
    want = {}
    for seq, op, index, dtype, doc_id, source, f in sorted(reqs):
        obj = parse_object(source)
        if op == "index" and f == form and obj is not None:
            key = (index, dtype, doc_id)
            version = want[key][0] if key in want else base.get(key, 0)
            want[key] = (version + 1, obj)
    fn = {"json": plans.doc_index_json, "map": plans.doc_index_map, "builder": plans.doc_index_fields}[form]
    assert _store(fn(spark, sf_small)) == want


def _age(value):
    if isinstance(value, bool):
        return None
    if isinstance(value, int) and -2**31 <= value < 2**31:
        return value
    if isinstance(value, str) and re.fullmatch("[0-9]+", value) and int(value) < 2**31:
        return int(value)
    return None


def test_index_struct(spark, sf_small, log):
    snap, reqs = log
    base = {r[:3]: r[3] for r in snap}
    want = {}
    for seq, op, index, dtype, doc_id, source, f in sorted(reqs):
        obj = parse_object(source)
        if op == "index" and f == "bean" and index == "people" and obj is not None:
            key = (index, dtype, doc_id)
            version = want[key][0] if key in want else base.get(key, 0)
            name = obj.get("name")
            want[key] = (version + 1, None if name is None else str(name), _age(obj.get("age")))
    got = {(r.doc_index, r.doc_type, r.doc_id): (r.version, r.name, r.age)
           for r in plans.doc_index_struct(spark, sf_small).collect()}
    assert got == want


def test_update_only(spark, sf_small, log):
    snap, reqs = log
    store = {r[:3]: (r[3], parse_object(r[4])) for r in snap}
    want = {}
    for seq, op, index, dtype, doc_id, source, f in sorted(reqs):
        key = (index, dtype, doc_id)
        obj = parse_object(source)
        if op == "update" and obj is not None and key in store:
            version, content = want.get(key, store[key])
            merged = dict(content)
            merged.update({k: v for k, v in obj.items() if v is not None})
            want[key] = (version + 1, merged)
    assert _store(plans.doc_update(spark, sf_small)) == want


def test_delete_only(spark, sf_small, log):
    snap, reqs = log
    targets = {r[2:5] for r in reqs if r[1] == "delete"}
    want = {r[:3] for r in snap} - targets
    got = [(r.doc_index, r.doc_type, r.doc_id) for r in plans.doc_delete(spark, sf_small).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_small_log_rules(spark):
    # Made-up documents and requests for the rules: index, delete, patch of a
    # deleted document, re-index, a JSON null patch field and invalid JSON.
    snap = spark.createDataFrame([("people", "staff", "1", 4, '{"name": "a", "age": 3}')],
                                 "doc_index string, doc_type string, doc_id string, version long, source string")
    reqs = spark.createDataFrame([
        (1, "index", "people", "staff", "9", '{"name": "n", "old": 1}'),
        (2, "delete", "people", "staff", "9", None),
        (3, "update", "people", "staff", "9", '{"age": 5}'),
        (4, "index", "people", "staff", "9", '{"name": "m"}'),
        (5, "update", "people", "staff", "1", '{"age": null, "dept": "x"}'),
        (6, "update", "people", "staff", "1", '{"age": 7'),
        (7, "delete", "people", "staff", "404", None),
    ], "seq long, op string, doc_index string, doc_type string, doc_id string, source string")
    applied = docs.apply_requests(snap, reqs, block_size=2)
    acts = {r.seq: (r.status, r.version) for r in applied.actions.collect()}
    assert acts == {1: ("created", 1), 2: ("deleted", 2), 3: ("failed", None), 4: ("created", 3),
                    5: ("updated", 5), 6: ("failed", None), 7: ("not_found", 1)}
    store = _store(applied.store.select(*docs.STORE_COLUMNS))
    assert store[("people", "staff", "9")] == (3, {"name": "m"})
    assert store[("people", "staff", "1")] == (5, {"name": "a", "age": 3, "dept": "x"})
    assert ("people", "staff", "404") not in store
    empty = docs.count_documents(applied.store, "nobody", "none").collect()
    assert empty[0]["count"] == 0
    assert applied.actions.filter(F.col("failed")).count() == 2


def test_session_on_tables_with_copies_and_nulls(spark):
    import os

    from tests.conftest import data_root
    odd = os.path.join(data_root(), "odd")
    snap = _rows(odd, "select doc_index, doc_type, doc_id, version, source from '{d}/doc_snapshot.parquet'")
    reqs = _rows(odd, "select seq, op, doc_index, doc_type, doc_id, source from '{d}/doc_requests.parquet'")
    store, actions = apply_log(snap, reqs)
    assert _store(plans.document_request_session(spark, odd)) == store
    got = {r.seq: (r.status, r.version) for r in plans.doc_bulk_report(spark, odd).join(
        plans.doc_versions(spark, odd), "seq").collect()}
    assert got == {a[0]: (a[3], a[4]) for a in actions}


@pytest.mark.parametrize("name", ["doc_delete", "doc_index_struct"])
def test_matches_reference_sql(spark, sf_small, name):
    from tests.conftest import assert_same_rows, duck
    assert_same_rows(getattr(plans, name)(spark, sf_small), duck(sf_small), getattr(plans, f"{name.upper()}_SQL"))


def test_field_types(spark, sf_small):
    names = {str: "string", int: "number", float: "number", bool: "boolean", dict: "object", list: "array", type(None): "null"}
    want = Counter((r.doc_index, r.doc_type, field, names[type(value)]) for r in plans.store(spark, sf_small).collect()
                   for field, value in json.loads(r.source).items())
    assert {tuple(r)[:4]: r.documents for r in plans.document_field_types(spark, sf_small).collect()} == want


def test_retried_requests(spark, sf_small):
    last, want = {}, {}
    for r in sorted(plans.requests(spark, sf_small).collect()):
        content = tuple(r)[1:]
        if r.seq - last.get(content, -1000) <= 100:
            want[r.seq] = last[content]
        last[content] = r.seq
    versions = {r.seq: r.version for r in plans.session(spark, sf_small).actions.collect()}
    got = plans.retried_document_requests(spark, sf_small).collect()
    assert want and {r.seq: r.repeats_seq for r in got} == want
    assert all(r.version == versions[r.seq] for r in got)


STORED = "doc_index string, doc_type string, doc_id string, version long, source string"
LOGGED = "seq long, op string, doc_index string, doc_type string, doc_id string, source string"


def test_odd_rows_of_a_log(spark):
    # Made-up rows: a stored copy, a document without an id and stored texts that are no JSON objects.
    snap = [("i", "t", "1", 3, '{"b": 1, "a": 2}')] * 2 + [
        ("i", "t", None, 1, '{"x": 1}'), ("i", "t", "2", 4, "no object"), ("i", "t", "3", 1, "no object")]
    reqs = [(1, "update", "i", "t", "1", '{"c": "new", "b": null, "a": "n"}'), (2, "update", "i", "t", None, '{"x": 2}'),
            (3, "update", "i", "t", "2", '{"k": 1}'), (4, "update", "i", "t", "3", '{"broken'), (5, None, "i", "t", "4", "{}")]
    applied = docs.apply_requests(spark.createDataFrame(snap, STORED), spark.createDataFrame(reqs, LOGGED))
    assert sorted((r.doc_id or "", r.version, r.source) for r in applied.store.collect()) == [
        ("", 1, '{"x": 1}'), ("1", 4, '{"a":"n","b":1,"c":"new"}'), ("2", 5, '{"k":1}'), ("3", 1, None)]
    assert sorted(r.seq for r in applied.actions.collect()) == [1, 3, 4, 5]


def test_log_and_stored_documents_are_shuffled_once(spark, tmp_path):
    # Made-up documents and requests; the plans that ran show which exchanges were reused.
    spark.createDataFrame([("i", "t", "1", 3, "{}")], STORED).write.parquet(f"{tmp_path}/snap")
    spark.createDataFrame([(1, "update", "i", "t", "1", '{"a": 1}')], LOGGED).write.parquet(f"{tmp_path}/log")
    snap, log = spark.read.parquet(f"{tmp_path}/snap"), spark.read.parquet(f"{tmp_path}/log")

    def shuffled(df, rows):
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        return len(re.findall(rf"- Exchange hashpartitioning\([^)]*\).*\n.*{rows}", plan))

    assert shuffled(docs.request_outcomes(snap, log), r"FLOOR\(") == 1
    assert shuffled(docs.apply_requests(snap, log).store, "_stored#") == 1


def test_only_a_replay_is_looked_up_in_the_state(spark):
    # Made-up requests in two batches; the second one comes again with a request that is new.
    first = [(1, "index", "i", "t", "a", '{"n": 1}'), (2, "index", "i", "t", "b", '{"n": 1}')]
    second = [(3, "update", "i", "t", "a", '{"n": 2}'), (4, "delete", "i", "t", "b", None)]
    state = docs.initial_state(spark.createDataFrame([("i", "t", "c", 7, "{}"), ("i", "t", None, 1, "{}")], STORED))
    for batch, applied in [(first, [1, 2]), (second, [3, 4]), ([*second, (5, "index", "i", "t", "b", "{}")], [5]), (first, [])]:
        state, actions = docs.apply_to_state(state, spark.createDataFrame(batch, LOGGED))
        assert "LeftOuter" not in state._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.seq for r in actions.collect()) == applied
        state = state.checkpoint()
    assert {r.doc_id: (r.version, r.source, r.deleted, r.last_seq) for r in state.collect()} == {
        "a": (2, '{"n":2}', False, 3), "b": (3, "{}", False, 5), "c": (7, "{}", False, None), None: (1, "{}", False, None)}
