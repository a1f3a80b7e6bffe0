"""State tables change in part, and hourly statistics add up across batches and restarts."""

from __future__ import annotations

import math
import os
from collections import defaultdict

from pyspark.sql import functions as F
from sluice.session import new_path
from sluice.streaming.state_tables import apply_epoch, read_state, start_state
from tests.conftest import normalise


def size(folder: str) -> int:
    return sum(os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(folder.removeprefix("file:")) for name in names)


def test_bytes_written_follow_the_batch(spark):
    written, stored = [], []
    for rows in (1_000, 100_000):
        root = new_path(spark, "state")
        # Twice the buckets for twice the rows keeps buckets of one size.
        start_state(spark.range(rows).select(F.col("id").alias("key"), F.lit(0).cast("long").alias("n")), root, ["key"], buckets=rows // 500)
        batch = spark.createDataFrame([(7, 1), (rows + 5, 2)], "key BIGINT, n BIGINT")

        def add(current, batch=batch):
            return current.unionByName(batch).groupBy("key").agg(F.sum("n").alias("n"))

        assert apply_epoch(batch, root, 0, add)
        written.append(size(f"{root}/version=1"))
        stored.append(size(f"{root}/version=0"))
        # A repeated micro-batch changes nothing.
        assert not apply_epoch(batch, root, 0, add)
        state = read_state(spark, root)
        assert state.count() == rows + 1 and state.agg(F.sum("n")).first()[0] == 3
    # Two keys lie in one or two buckets.
    assert written[1] < 3 * written[0] and stored[1] > 40 * stored[0]


def test_rows_may_leave_and_empty_batches_pass(spark):
    root = new_path(spark, "state")
    start_state(spark.createDataFrame([(1, "a"), (2, "b")], "key BIGINT, v STRING"), root, ["key"], buckets=2)
    everything = spark.createDataFrame([(k,) for k in range(20)], "key BIGINT")
    assert apply_epoch(everything.limit(0), root, 0, lambda current: current)
    assert read_state(spark, root).count() == 2
    assert apply_epoch(everything, root, 1, lambda current: current.limit(0))
    assert read_state(spark, root).count() == 0
    assert apply_epoch(everything, root, 2, lambda current: current.unionByName(everything.withColumn("v", F.lit("c"))))
    assert read_state(spark, root).count() == 20


def expected_hours(readings: list) -> list[tuple]:
    hours = defaultdict(list)
    for r in readings:
        seconds = r.timestamp // 1000 if r.timestamp > 100_000_000_000 else r.timestamp
        hours[r.id, seconds // 3600 * 3600].append(r.temperature)
    out = []
    for (sensor, hour), temperatures in hours.items():
        known = [t for t in temperatures if not math.isnan(t)]
        out.append((sensor, hour, len(temperatures), min(known, default=None), max(known, default=None),
                    math.fsum(known) / len(known) if known else None))
    return out
