"""A resumed consumer group relays what it has not read, and never commits what it has not delivered."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sluice.plans import consumer_groups as plans
from sluice.session import new_path
from tests.conftest import assert_same_rows, duck

SCHEMA = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, timestampType INT"


def test_relays_unread_messages(spark, sf_small):
    assert assert_same_rows(plans.topic_resume_job(spark, sf_small), duck(sf_small), plans.TOPIC_RESUME_JOB_SQL) > 0


def message(partition: int, offset: int, value: str | None = "v", topic: str = "plant.readings") -> tuple:
    return None, None if value is None else f"{value}{partition}-{offset}".encode(), topic, partition, offset, None, 0


def write_files(spark, folder: str, groups: list[list[tuple]]) -> None:
    for group in groups:
        spark.createDataFrame(group, SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/topic_records.parquet")


def positions(commits) -> dict[int, int]:
    return {r.partition: r.next_offset for r in plans.committed_positions(commits).collect()}


def test_stop_between_delivery_and_commit(spark):
    folder, root = new_path(spark, "group-tables"), new_path(spark, "group-run")
    # Later offsets come in earlier files, one offset is missing, and partition 2 was never committed.
    write_files(spark, folder, [
        [message(0, o) for o in (7, 8, 9)] + [message(1, 3)], [message(0, 4), message(0, 5, None), message(2, 0)],
        [message(0, 1), message(0, 2), message(1, 4), message(1, 5, None)], [message(0, 3), message(0, 3, topic="lab.readings")]])
    commits = spark.createDataFrame(
        [(1, "consumer-group", "plant.readings", 0, 6, None), (5, "consumer-group", "plant.readings", 0, 2, None),
         (3, "consumer-group", "plant.readings", 1, 4, None), (9, "Consumer-Group", "plant.readings", 1, 0, None),
         (2, "consumer-group", "plant.readings", 3, 40, None), (4, "consumer-group", "plant.readings", 2, None, None)], plans.COMMIT_SCHEMA)
    delivered: list[tuple[int, int]] = []

    def run(stop_at: int | None):
        def deliver(batch, epoch: int) -> None:
            delivered.extend((r.partition, r.offset) for r in batch.collect())
            if epoch == stop_at:
                raise RuntimeError("stopped after delivery")

        records = spark.read.schema(SCHEMA).parquet(f"{folder}/topic_records.parquet")
        return plans.resume_group(spark, plans.topic_stream(spark, folder), records, commits, root, deliver=deliver)

    unread = {(0, o) for o in (2, 3, 4, 7, 8, 9)} | {(1, 4)}
    for stop_at in (0, 2):
        with pytest.raises(Exception, match="stopped after delivery"):
            run(stop_at)
        if stop_at:
            # Whatever lies below a committed position has been delivered.
            safe = positions(plans.committed_by(spark, root))
            assert safe and all((p, o) in delivered for p, o in unread if o < safe[p])
    assert {(r.partition, r.offset) for r in run(None).collect()} == unread == set(delivered)
    assert positions(plans.committed_by(spark, root)) == {0: 10, 1: 6, 2: 1, 3: 40}

    # New messages, also in the partition that had no position, arrive while the job is stopped.
    write_files(spark, folder, [[message(0, 10), message(2, 1), message(1, 6)]])
    got = run(None)
    assert sorted((r.partition, r.offset) for r in got.collect()) == sorted(unread | {(0, 10), (2, 1), (1, 6)})
    assert {r.value.decode() for r in got.where("partition = 2").collect()} == {"v2-1"}
    assert positions(plans.committed_by(spark, root)) == {0: 11, 1: 7, 2: 2, 3: 40}

    # Another run that knows only the commits finds nothing left.
    everything = commits.union(plans.committed_by(spark, root))
    again = plans.resume_group(spark, plans.topic_stream(spark, folder), spark.read.schema(SCHEMA).parquet(f"{folder}/topic_records.parquet"),
                               everything, new_path(spark, "group-again"))
    assert again.agg(F.count("*")).first()[0] == 0
