"""Hot keys: one key holding a third of all rows gives exact results and bounded tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sluice.operators import keyed, words


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up readings: key "hot" holds every third row, 2,000 cold keys share the rest.
    n = 30_000
    return spark.range(1, n + 1).select(
        F.col("id").alias("seq"),
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 2000).cast("string")))
        .alias("id"),
        (F.lit(1_700_000_000) + F.col("id") * 7 % 1000).alias("timestamp"),
        (F.col("id") % 97).cast("double").alias("temperature"))


def test_hot_key_rolling_reduce_exact(spark, skewed):
    w = Window.partitionBy("id").orderBy("seq")
    want = skewed.select("seq", (F.first("timestamp").over(w) + F.row_number().over(w) - 1).alias("ts"))
    got = keyed.rolling_reduce(skewed, block_size=1000).select("seq", F.col("timestamp").alias("ts"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_hot_key_blocks_bound_task_size(spark, skewed):
    block = 1000
    sizes = (skewed.withColumn("_blk", F.floor(F.col("seq") / block))
             .groupBy("id", "_blk").count().agg(F.max("count")).collect()[0][0])
    assert sizes <= block
    hot_total = skewed.filter(F.col("id") == "hot").count()
    assert hot_total == 10_000 and sizes < hot_total / 5


def test_hot_word_running_count(spark):
    # Made-up lines where one word is a third of all tokens.
    lines = spark.range(1, 3001).select(F.col("id").alias("line_id"),
                                        F.concat_ws(" ", F.lit("the"), F.lit("x"), (F.col("id") % 50).cast("string"))
                                        .alias("value"))
    toks = words.tokenize(lines)
    got = words.running_word_count(toks, block_size=100)
    w = Window.partitionBy("word").orderBy("line_id", "pos")
    want = toks.select("line_id", "pos", "word", F.row_number().over(w).alias("running_count"))
    assert sorted(got.collect()) == sorted(want.collect())
    assert got.filter(F.col("word") == "the").agg(F.max("running_count")).collect()[0][0] == 3000


def test_running_count_sorts_its_rows_once(spark):
    tokens = spark.range(100).select(F.col("id").alias("line_id"), F.lit(0).alias("pos"), F.concat(F.lit("w"), F.col("id") % 7).alias("word"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = words.running_word_count(tokens)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" in plan
    # One sort of the tokens; two of the block totals, for their window and for the join.
    assert plan.count("Sort [") == 3


def test_hot_document_log(spark):
    import json
    import random

    from sluice.operators import documents as docs
    from tests.doc_model import apply_log
    # Made-up request log: document "1" receives a third of all requests.
    rng = random.Random(7)
    reqs = []
    for seq in range(1, 3001):
        doc_id = "1" if seq % 3 == 0 else str(rng.randrange(2, 200))
        op = rng.choice(["index", "update", "update", "delete", "index"])
        if op == "delete":
            source = None
        elif rng.random() < 0.05:
            source = '{"broken": '
        else:
            source = json.dumps({"name": rng.choice(["a", "b", None]), "age": rng.randrange(90)})
        reqs.append((seq, op, "people", "staff", doc_id, source))
    snap = [("people", "staff", "1", 5, '{"name": "z"}'), ("people", "staff", "7", 2, '{"age": 1}')]
    want_store, want_actions = apply_log(snap, reqs)
    snap_df = spark.createDataFrame(snap, "doc_index string, doc_type string, doc_id string, version long, "
                                          "source string")
    req_df = spark.createDataFrame(reqs, "seq long, op string, doc_index string, doc_type string, "
                                         "doc_id string, source string")
    applied = docs.apply_requests(snap_df, req_df, block_size=64)
    got_store = {(r.doc_index, r.doc_type, r.doc_id): (r.version, json.loads(r.source))
                 for r in applied.store.collect()}
    assert got_store == want_store
    got_versions = {r.seq: r.version for r in applied.actions.collect()}
    assert got_versions == {a[0]: a[4] for a in want_actions}


@pytest.fixture
def tasks_as_planned(spark):
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def largest_share(rows, scanned: str) -> float:
    """The share of ``rows`` that the fullest task holds; ``scanned`` is a column that the scan makes."""
    sizes = [r.n for r in rows.groupBy(F.spark_partition_id().alias("task")).agg(F.count("*").alias("n"), F.max(scanned)).collect()]
    return max(sizes) / sum(sizes)


def test_frequent_word_spreads_over_tasks(spark, tasks_as_planned):
    # Made-up lines that hold one word twice.
    lines = spark.range(1, 400_001).select(F.col("id").alias("line_id"), F.lit("the the").alias("value"))
    assert largest_share(words.running_word_count(words.tokenize(lines)), "running_count") < 0.5
