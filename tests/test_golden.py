"""Golden results on the small samples the jobs were first written for."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from sluice.operators import documents as docs
from sluice.operators import readings as rd, search, words
from sluice.sinks import files, sql

# Sample inputs: two note lines and six sensor readings (made up for the samples).
NOTE_LINES = ["hello world", "hello java"]
SENSOR_LINES = ["sensor_1, 1547718199, 35.80018327300259", "sensor_6, 1547718201, 15.402984393403084",
                "sensor_7, 1547718202, 6.720945201171228", "sensor_10, 1547718205, 38.101067604893444",
                "sensor_1, 1547718206, 35.1", "sensor_1, 1547718207, 35.6"]


def lines(spark, values):
    return spark.createDataFrame(list(enumerate(values, start=1)), "line_id long, value string")


def test_word_samples(spark):
    toks = words.tokenize(lines(spark, NOTE_LINES))
    assert [r.word for r in toks.orderBy("line_id", "pos").collect()] == ["hello", "world", "hello", "java"]
    assert {r.word: r["count"] for r in words.word_count(toks).collect()} == {"hello": 2, "world": 1, "java": 1}
    running = words.render_word_counts(words.running_word_count(toks)).orderBy("line_id", "pos")
    assert [r.value for r in running.collect()] == ["(hello,1)", "(world,1)", "(hello,2)", "(java,1)"]
    assert sorted(r.line for r in files.csv_lines(words.word_count(toks)).collect()) == [
        "hello,2", "java,1", "world,1"]


def test_document_samples(spark):
    empty = spark.createDataFrame([], "doc_index string, doc_type string, doc_id string, version long, "
                                      "source string")
    # The eight writes of the sample session, in order (made-up people).
    log = spark.createDataFrame([
        (1, "index", "foo", "emp", "50", '{"name": "tom", "age": 19}'),
        (2, "index", "foo", "emp", "51", '{"name": "skl", "age": 20}'),
        (3, "index", "foo", "emp", "52", '{"name": "haha", "age": 18}'),
        (4, "index", "foo", "emp", "53", '{"name": "zs", "age": 28}'),
        (5, "update", "foo", "emp", "53", '{"age": 29}'),
        (6, "delete", "foo", "emp", "53", None),
        (7, "index", "foo", "emp", "60", '{"name": "nana", "age": 29}'),
        (8, "delete", "foo", "emp", "51", None),
    ], "seq long, op string, doc_index string, doc_type string, doc_id string, source string")
    applied = docs.apply_requests(empty, log, block_size=3)
    assert {r.seq: r.version for r in applied.actions.collect()} == {1: 1, 2: 1, 3: 1, 4: 1, 5: 2, 6: 3, 7: 1, 8: 2}
    store = applied.store
    assert sorted(r.doc_id for r in store.collect()) == ["50", "52", "60"]
    assert docs.count_documents(store, "foo", "emp").collect()[0]["count"] == 3
    got = docs.get_documents(store, log.filter(F.col("doc_id") == "53")).collect()
    assert [(r.found, r.source) for r in got] == [(False, None)]
    reqs = spark.createDataFrame([(1, "foo", "emp", "name", "zs", 10)],
                                 "request_id long, doc_index string, doc_type string, field string, "
                                 "query_text string, size int")
    assert search.total_hits(search.search_match(store, reqs), reqs).collect()[0].hits == 0
    after_four = docs.apply_requests(empty, log.filter("seq <= 4")).store
    assert search.total_hits(search.search_match(after_four, reqs), reqs).collect()[0].hits == 1
    assert json.loads(after_four.filter("doc_id = '53'").collect()[0].source) == {"name": "zs", "age": 28}


def test_last_arrival_wins_whatever_its_timestamp(spark):
    readings = spark.createDataFrame([(1, "s", 100, 1.0), (2, "s", 50, 2.0)],
                                     "seq long, id string, timestamp long, temperature double")
    target = spark.createDataFrame([("s", 0.5)], "sensor string, temp double")
    assert [r.temp for r in sql.merge_latest(target, sql.latest_values(readings)).collect()] == [2.0]
    latest = rd.latest_reading_per_sensor(readings).collect()[0]
    assert (latest.seq, latest.timestamp, latest.temperature) == (2, 50, 2.0)
