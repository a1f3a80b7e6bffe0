"""Delivery jobs against the reference SQL, plus writer and sink rules."""

from __future__ import annotations

import json
import os
import re

import duckdb
import pytest

from sluice.plans import delivery as plans
from sluice.plans import readings as reading_plans
from sluice.session import new_path
from sluice.sinks import foreach, keyvalue, search_index, sql, tables
from tests.conftest import assert_same_rows, duck

QUERIES = ["upsert_audit", "readings_sql_upsert_job", "latest_temperature_table_merge", "readings_hash_job",
           "readings_index_job", "readings_to_topic_job", "topic_sink_encode", "labelled_sink", "udf_sink",
           "fan_out"]


@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, sf_small, name):
    con = duck(sf_small)
    assert_same_rows(getattr(plans, name)(spark, sf_small), con, getattr(plans, f"{name.upper()}_SQL"))


def test_console_sample_is_capped_and_real(spark, sf_small):
    shown = [r.value for r in plans.console_sink(spark, sf_small).collect()]
    rendered = {r.value for r in reading_plans.render_records(spark, sf_small).collect()}
    assert len(shown) == 20 and set(shown) <= rendered


def readings(spark, rows):
    return spark.createDataFrame(rows, "seq long, id string, timestamp long, temperature double")


def test_upsert_rules(spark):
    target = spark.createDataFrame([("s1", 1.0), ("s1", 2.0), ("s2", None), ("s9", 9.0)], "sensor string, temp double")
    rows = readings(spark, [(1, "s1", 50, 10.0), (2, "s3", 1, 3.0), (3, "s3", 2, 4.0), (4, "s1", 10, 11.0)])
    latest = sql.latest_values(rows)
    merged = sorted(sql.merge_latest(target, latest).collect(), key=lambda r: (r.sensor, r.temp or 0))
    assert [(r.sensor, r.temp) for r in merged] == [("s1", 11.0), ("s1", 11.0), ("s2", None), ("s3", 4.0),
                                                    ("s9", 9.0)]
    again = sql.merge_latest(sql.merge_latest(target, latest), latest)
    assert sorted(again.collect(), key=str) == sorted(sql.merge_latest(target, latest).collect(), key=str)
    audit = {r.seq: r.updated for r in sql.upsert_audit(rows, target).collect()}
    assert audit == {1: 2, 2: 0, 3: 1, 4: 2}


def test_versioned_table(spark):
    root = new_path(spark, "versions")
    first = spark.createDataFrame([("a", 1.0)], "sensor string, temp double")
    assert tables.write_version(first, root) == 0
    assert tables.write_version(first.union(first), root) == 1
    assert tables.read_current(spark, root).count() == 2
    assert tables.committed_versions(spark, root) == [0, 1]


def test_hash_rules(spark):
    rows = readings(spark, [(1, "a", 1, 20.5), (2, "b", 1, 20.5), (3, "c", 1, -0.0), (4, "d", 1, 0.0),
                            (5, "e", 1, float("nan"))])
    got = {r.field: r.value for r in keyvalue.hash_fields(rows).collect()}
    assert got == {"20.5": "b", "-0.0": "c", "0.0": "d", "NaN": "e"}


def recording_client_class():
    """The class is built inside a function so executors receive it by value."""

    class RecordingClient:
        """Writes what it is sent to a folder, standing in for a network client."""

        def __init__(self, folder):
            folder = foreach.local_path(folder)
            self.folder = folder
            os.makedirs(folder, exist_ok=True)
            self.out = open(os.path.join(folder, f"{os.getpid()}-{id(self)}.jsonl"), "a", encoding="utf-8")

        def hset(self, name, mapping):
            self.out.write(json.dumps({"hash": name, "mapping": mapping}) + "\n")

        def bulk(self, body):
            self.out.write(json.dumps({"bulk": body}) + "\n")

        def close(self):
            self.out.close()

    return RecordingClient


def _sent(folder):
    folder = foreach.local_path(folder)
    for name in os.listdir(folder):
        with open(os.path.join(folder, name), encoding="utf-8") as fh:
            yield from (json.loads(line) for line in fh)


def test_hash_and_bulk_writers(spark):
    rows = readings(spark, [(i, f"s{i % 3}", i, float(i % 5)) for i in range(50)])
    folder = new_path(spark, "hash-client")
    client = recording_client_class()
    keyvalue.write_hash(keyvalue.hash_fields(rows), lambda: client(folder), chunk=2)
    fields = {}
    for msg in _sent(folder):
        fields.update(msg["mapping"])
    assert fields == {r.field: r.value for r in keyvalue.hash_fields(rows).collect()}
    docs = search_index.reading_documents(rows, rows.seq.cast("string"))
    folder = new_path(spark, "bulk-client")
    search_index.send_bulk(docs, lambda: client(folder), chunk=7)
    lines = [line for msg in _sent(folder) for line in msg["bulk"].splitlines()]
    assert len(lines) == 100
    actions = [json.loads(x) for x in lines[0::2]]
    assert all(a["index"]["_index"] == "sensor2" and a["index"]["_type"] == "TestData" for a in actions)
    assert sorted(a["index"]["_id"] for a in actions) == sorted(str(i) for i in range(50))


def test_user_sink_closes_on_error(spark):
    rows = readings(spark, [(i, "s", i, 1.0) for i in range(6)]).repartition(1)
    folder = new_path(spark, "failing-sink")

    class FailingWriter(foreach.FileRecordWriter):
        """A sink that fails on one record, to check that close still runs."""

        def process(self, row):
            if row["seq"] == 3:
                raise ValueError("made-up write failure")
            super().process(row)

        def close(self, error):
            with open(os.path.join(self.folder, "closed"), "a") as fh:
                fh.write("closed\n")
            super().close(error)

    with pytest.raises(Exception, match="made-up write failure"):
        foreach.deliver(rows, lambda: FailingWriter(folder, ("seq",)))
    assert os.path.exists(os.path.join(foreach.local_path(folder), "closed"))


def test_merge_statements_match_set_based_merge(spark):
    # Made-up target rows: a sensor stored twice, a null temperature, an untouched sensor.
    target_rows = [("s1", 1.0), ("s1", 2.0), ("s2", None), ("s9", 9.0)]
    latest_rows = [("s1", 11.0), ("s3", 4.0), ("s2", 7.5)]
    con = duckdb.connect()
    con.execute('CREATE TABLE temperatures ("sensor" VARCHAR, "temp" DOUBLE)')
    con.execute('CREATE TABLE staging ("sensor" VARCHAR, "temp" DOUBLE)')
    con.executemany("INSERT INTO temperatures VALUES (?, ?)", target_rows)
    con.executemany("INSERT INTO staging VALUES (?, ?)", latest_rows)
    for statement in sql.merge_statements("temperatures", "staging"):
        con.execute(statement)
    merged_in_db = sorted(con.execute("SELECT * FROM temperatures").fetchall(), key=str)
    target = spark.createDataFrame(target_rows, "sensor string, temp double")
    latest = spark.createDataFrame(latest_rows, "id string, temperature double")
    merged = sorted((tuple(r) for r in sql.merge_latest(target, latest).collect()), key=str)
    assert merged_in_db == merged


def test_batches_merge_once_per_id():
    con = duckdb.connect()
    con.execute('CREATE TABLE temperatures ("sensor" VARCHAR, "temp" DOUBLE)')
    con.execute('CREATE TABLE staging ("sensor" VARCHAR, "temp" DOUBLE)')
    con.execute("CREATE TABLE merged (batch_id VARCHAR PRIMARY KEY)")

    def upsert(batch_id: str, temp: float, fail: bool = False) -> bool:
        con.execute("DELETE FROM staging")
        con.execute("INSERT INTO staging VALUES ('s1', ?)", [temp])
        statements = sql.merge_statements("temperatures", "staging") + ["SELECT no_such_column"] * fail
        con.execute("BEGIN")
        try:
            merged = sql.merge_once(con.execute, lambda query: bool(con.execute(query).fetchall()), statements, "merged", batch_id)
            con.execute("COMMIT")
            return merged
        except duckdb.Error:
            con.execute("ROLLBACK")
            raise

    with pytest.raises(duckdb.Error):
        upsert("a-1", 1.0, fail=True)
    assert con.execute("SELECT * FROM temperatures").fetchall() == con.execute("SELECT * FROM merged").fetchall() == []
    assert upsert("a-1", 1.0) and upsert("a-2", 2.0)
    # A late replay of the first batch must not bring its temperature back.
    assert not upsert("a-1", 1.0)
    assert con.execute("SELECT * FROM temperatures").fetchall() == [("s1", 2.0)]
    with pytest.raises(ValueError, match="batch ids"):
        upsert("a'; --", 3.0)


def test_jobs_write_to_their_targets_and_store_rejects(spark, sf_tiny, capsys):
    client, sent = recording_client_class(), new_path(spark, "job-hash")
    want = {r.field: r.value for r in plans.readings_hash_job(spark, sf_tiny, lambda: client(sent)).collect()}
    assert {k: v for message in _sent(sent) for k, v in message["mapping"].items()} == want
    sent = new_path(spark, "job-index")
    docs = plans.readings_index_job(spark, sf_tiny, lambda: client(sent))
    assert sum(message["bulk"].count('"_id"') for message in _sent(sent)) == docs.count()
    written = {}
    table = plans.readings_sql_upsert_job(spark, sf_tiny, lambda latest, batch: written.update({r.sensor: r.temp for r in latest.collect()}))
    assert written and written.items() <= {r.sensor: r.temp for r in table.where("not isnan(temp)").collect()}.items() | {
        (k, v) for k, v in written.items() if v != v}
    reading_plans.sensor_filter_alerts(spark, sf_tiny)
    reading_plans.sensor_route_merge(spark, sf_tiny)
    folders = re.findall(r"rejected lines in (\S+)/accepted=false", capsys.readouterr().out)
    rejects = {(r.line_id, r.value, r.reason) for r in reading_plans.parse_rejects(spark, sf_tiny).collect()}
    assert len(folders) == 5 and rejects
    for folder in folders:
        kept = spark.read.parquet(folder).where("not accepted").select("line_id", "value", "reason")
        assert {tuple(r) for r in kept.collect()} == rejects


def test_key_by_name_or_position(spark):
    from sluice.operators import keyed
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a")], "seq long, id string")
    assert keyed.resolve_key(df, 1) == "id" and keyed.resolve_key(df, "seq") == "seq"
    with pytest.raises(ValueError):
        keyed.resolve_key(df, "missing")
    counts = keyed.running_count(keyed.key_by(df, 1), ["key"], ["seq"], "n")
    assert {r.seq: r.n for r in counts.collect()} == {1: 1, 2: 1, 3: 2}
