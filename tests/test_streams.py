"""Streaming jobs, stopped part way and resumed, equal their batch forms."""

from __future__ import annotations

import json
import math
import re
from pathlib import Path

from pyspark.sql import functions as F

from sluice.operators.readings import parse_readings
from sluice.plans import documents, readings, streams, words
from sluice.session import new_path, work_dir
from sluice.sources.ordered import ordered_stream
from sluice.streaming.runner import run_until_caught_up
from sluice.streaming.scans import continue_scan, counting


def _rows(df):
    return sorted((tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in df.collect()),
                  key=repr)


def test_custom_source_reads_every_row_once(spark, sf_small):
    got = streams.custom_source_reader(spark, sf_small)
    want = spark.read.parquet(f"{sf_small}/level_steps.parquet")
    assert _rows(got) == _rows(want.select("step_id", "sensor_id", "tick_ms", "step"))


def test_custom_source_replays_after_stop(spark, sf_small):
    root = new_path(spark, "replay")
    path = f"{sf_small}/level_steps.parquet"
    for stop_at in (10, 1000, 1001, None):
        stream = ordered_stream(spark, path, "step_id", step=333, stop_at=stop_at)
        run_until_caught_up(stream.writeStream.format("parquet").option("path", f"{root}/out"),
                            f"{root}/ck", "replay-check")
    ids = [r.step_id for r in spark.read.parquet(f"{root}/out").collect()]
    assert len(ids) == len(set(ids)) == spark.read.parquet(path).count()


def test_rows_added_to_a_running_stream_arrive_once(spark):
    path, root = new_path(spark, "growing"), new_path(spark, "growing-out")

    def add(first: int, last: int) -> None:
        spark.range(first, last).repartition(2).write.mode("append").parquet(path)

    add(0, 100)
    query = (ordered_stream(spark, path, "id", step=30).writeStream.format("parquet").option("path", f"{root}/rows")
             .option("checkpointLocation", f"{root}/_checkpoint").start())
    try:
        query.processAllAvailable()
        add(100, 250)
        query.processAllAvailable()
        add(250, 251)
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(r.id for r in spark.read.parquet(f"{root}/rows").collect()) == list(range(251))


def test_timestamps_that_spark_stored_are_read(spark):
    path, root = new_path(spark, "timestamps"), new_path(spark, "timestamps-out")
    stored = spark.range(1, 5).selectExpr("id", "timestamp_micros(1772323200000001 * id) AS sent_at")
    assert spark.conf.get("spark.sql.parquet.outputTimestampType") == "INT96"
    stored.write.parquet(path)
    writer = ordered_stream(spark, path, "id").writeStream.format("parquet").option("path", f"{root}/rows")
    run_until_caught_up(writer, f"{root}/_checkpoint", "timestamps")
    assert _rows(spark.read.parquet(f"{root}/rows")) == _rows(stored)


def test_levels_stream_equals_batch(spark, sf_small):
    got = {r.step_id: r.level for r in streams.custom_source_levels(spark, sf_small).collect()}
    want = {r.step_id: r.level for r in readings.running_level(spark, sf_small).collect()}
    assert got == want


def test_rolling_reduce_stream_equals_batch(spark, sf_small):
    assert _rows(streams.rolling_reduce_stream(spark, sf_small)) == _rows(readings.rolling_reduce(spark, sf_small))


def test_word_streams_equal_batch(spark, sf_small):
    assert _rows(streams.running_word_totals_stream(spark, sf_small)) == _rows(words.word_count(spark, sf_small))
    assert (_rows(streams.socket_running_word_count(spark, sf_small))
            == _rows(words.running_word_count(spark, sf_small)))


def test_document_stream_equals_session(spark, sf_small):
    def store(df):
        return {(r.doc_index, r.doc_type, r.doc_id): (r.version, json.loads(r.source)) for r in df.collect()}
    assert store(streams.doc_request_stream(spark, sf_small)) == store(
        documents.document_request_session(spark, sf_small))


def test_replayed_request_batch_changes_nothing(spark, sf_small):
    snapshot = documents.snapshot(spark, sf_small)
    reqs = documents.requests(spark, sf_small).drop("form")
    from sluice.operators.documents import apply_to_state, initial_state
    once, _ = apply_to_state(initial_state(snapshot), reqs)
    once = once.checkpoint()
    twice, actions = apply_to_state(once, reqs)
    assert _rows(twice.select("doc_index", "doc_type", "doc_id", "version", "deleted")) == _rows(
        once.select("doc_index", "doc_type", "doc_id", "version", "deleted"))
    assert actions.count() == 0


def test_keyed_fold_stream_equals_batch(spark, sf_small):
    from sluice.plans import user_functions
    from sluice.streaming.state import keyed_fold_state
    root = new_path(spark, "fold-stream")
    path = f"{sf_small}/reading_lines.parquet"
    for stop_at in (4000, None):
        lines = ordered_stream(spark, path, "line_id", step=1500, stop_at=stop_at).select("line_id", "value")
        readings = parse_readings(lines).select("seq", "id", "temperature")
        folded = keyed_fold_state(readings, "id", "seq", user_functions.smoothing,
                                  "seq BIGINT, id STRING, temperature DOUBLE, value DOUBLE")
        run_until_caught_up(folded.writeStream.format("parquet").option("path", f"{root}/out"),
                            f"{root}/ck", "fold-check")
    got = {r.seq: r.value for r in spark.read.parquet(f"{root}/out").collect()}
    want = {r.seq: r.value for r in user_functions.udf_keyed_reduce(spark, sf_small).collect()}
    assert set(got) == set(want)
    assert all((math.isnan(want[k]) and math.isnan(got[k])) or got[k] == want[k] for k in want)


def test_user_sink_on_a_stream(spark, sf_small):
    import os

    from sluice.sinks.foreach import FileRecordWriter, deliver_stream, local_path
    folder = new_path(spark, "stream-sink")
    lines = ordered_stream(spark, f"{sf_small}/level_steps.parquet", "step_id", step=2000)
    query = deliver_stream(lines.select("step_id", "sensor_id"), FileRecordWriter(folder, ("step_id", "sensor_id")),
                           f"{folder}-ck", "sink-check")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = spark.read.schema("step_id BIGINT, sensor_id STRING").json(folder)
    assert got.count() == spark.read.parquet(f"{sf_small}/level_steps.parquet").count()
    assert os.path.isdir(local_path(folder))


def test_ordered_source_cuts_batches_and_resumes_at_the_stop(spark, sf_small):
    root = new_path(spark, "offsets")
    path = f"{sf_small}/level_steps.parquet"
    ranges = []
    for stop_at in (2500, None):
        stream = ordered_stream(spark, path, "step_id", step=1000, stop_at=stop_at)
        query = run_until_caught_up(stream.writeStream.format("parquet").option("path", f"{root}/out"),
                                    f"{root}/ck", "offsets-check")
        for progress in query.recentProgress:
            source = progress["sources"][0]
            ranges.append((_pos(source["startOffset"]), _pos(source["endOffset"])))
    ends = [end for _, end in ranges]
    assert 2500 in ends and ends == sorted(ends)
    assert all(end - (start if start is not None else 0) <= 1000 for start, end in ranges)
    assert spark.read.parquet(f"{root}/out").count() == spark.read.parquet(path).count()


def _pos(offset):
    if isinstance(offset, dict):
        return offset["pos"]
    if isinstance(offset, str):
        found = re.search(r"-?[0-9]+", offset)
        return int(found.group()) if found else None
    return None


def test_routing_stream_equals_batch(spark, sf_small):
    assert _rows(streams.sensor_route_merge_stream(spark, sf_small)) == _rows(readings.sensor_route_merge(spark, sf_small))


def test_a_scanned_batch_is_computed_at_most_three_times(spark, tmp_path):
    computed = spark.sparkContext.accumulator(0)

    def count_rows(frames):
        for frame in frames:
            computed.add(len(frame))
            yield frame

    batch = spark.range(90).select(F.col("id").alias("seq"), (F.col("id") % 4).alias("k")).mapInPandas(count_rows, "seq long, k long")
    counted = continue_scan(batch, 0, counting("k", ["seq"], "n"), str(tmp_path))
    assert sorted(r.n for r in counted.where("k = 1").collect()) == list(range(1, 24))
    assert computed.value <= 3 * 90


def test_word_totals_keep_few_state_parts(spark, sf_tiny):
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, "40")
    try:
        earlier = set(Path(work_dir(spark).removeprefix("file:")).glob("word-totals-*"))
        streams.running_word_totals_stream(spark, sf_tiny)
        assert spark.conf.get(name) == "40"
    finally:
        spark.conf.set(name, before)
    root, = set(Path(work_dir(spark).removeprefix("file:")).glob("word-totals-*")) - earlier
    parts = [p for p in (root / "_checkpoints/totals/state/0").iterdir() if p.name.isdigit()]
    assert len(parts) == 8
