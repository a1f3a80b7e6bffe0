"""Continue a consumer group where its committed positions say, and commit new ones after delivery.

A stream of recorded messages meets files in any order, so the largest offset delivered
says little about what is still to come.  A partition's new position is therefore the
smallest offset of its messages in files not yet delivered, or the partition's end once
there are none.  Whoever starts from the committed positions alone may get messages
twice, but misses none.

``root`` holds what a group's run needs to go on after a stop:

    start/              first offset of every partition for this run
    messages/epoch=n    delivered messages; a repeated micro-batch replaces its own
    files/epoch=n       files they came from, written after delivery
    commits/epoch=n     positions committed after that, as rows of ``offset_commits``
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.plans.topics import OUTPUT_TOPIC, READINGS_TOPIC, topic_records, topic_stream
from sluice.session import new_path
from sluice.sinks import files
from sluice.sinks.tables import file_system
from sluice.sources.tables import BATCH_BYTES, read_table
from sluice.sources.topic import committed_positions, kafka_stream
from sluice.streaming.runner import run_available

GROUP = "consumer-group"
COMMIT_SCHEMA = "commit_id BIGINT, group_id STRING, topic STRING, partition BIGINT, next_offset BIGINT, committed_at TIMESTAMP"


def stored_once(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table at ``path``, which the first whole run of ``build`` writes."""
    fs, marker, _ = file_system(spark, f"{path}/_SUCCESS")
    if not fs.exists(marker):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def start_offsets(records: DataFrame, commits: DataFrame, group: str, topic: str) -> DataFrame:
    """``(partition, first)``: where the group goes on; partitions without a position start at their end."""
    ends = records.where(F.col("topic") == topic).groupBy(F.col("partition").cast("long").alias("partition")).agg(
        (F.max("offset") + 1).alias("end"))
    own = committed_positions(commits).where((F.col("group_id") == group) & (F.col("topic") == topic))
    return ends.join(own.select("partition", "next_offset"), "partition", "full").select(
        "partition", F.coalesce("next_offset", "end").alias("first"))


def new_positions(unread: DataFrame, delivered_files: DataFrame, start: DataFrame) -> DataFrame:
    """``(partition, next_offset)`` after the delivery of some files.

    ``unread`` lists (file, partition, first, last) of the messages from the start on.
    """
    waiting = unread.join(delivered_files, "file", "left_anti").groupBy("partition").agg(F.min("first").alias("next"))
    ends = unread.groupBy("partition").agg((F.max("last") + 1).alias("end"))
    return (start.join(ends, "partition", "left").join(waiting, "partition", "left")
            .select("partition", F.coalesce("next", "end", "first").alias("next_offset")))


def resume_group(spark: SparkSession, messages: DataFrame, records: DataFrame, commits: DataFrame, root: str,
                 group: str = GROUP, output_topic: str = OUTPUT_TOPIC, deliver: Callable[[DataFrame, int], None] | None = None,
                 topic: str = READINGS_TOPIC) -> DataFrame:
    """Relay every unread message of ``topic`` and commit the group's positions; returns all relayed messages.

    ``messages`` is the stream and ``records`` the table over the same files.  Run it again
    with the same ``root`` to go on after a stop.  ``deliver(messages, epoch)`` hands a
    micro-batch's messages (partition, offset, topic, value) on to a target outside; it
    may see a micro-batch twice.  Null values are read but not relayed.
    """
    start = stored_once(spark, f"{root}/start", lambda: start_offsets(records, commits, group, topic))
    # One number per partition of the topic.
    first = F.create_map(*[F.lit(x) for row in start.collect() for x in (row.partition, row.first)] or [F.lit(-1).cast("long")] * 2)

    def unread(rows: DataFrame) -> DataFrame:
        begins = F.try_element_at(first, F.col("partition").cast("long"))
        # A partition that appears later is new to the group, and read from its beginning.
        return rows.withColumn("file", F.col("_metadata.file_path")).where(
            (F.col("topic") == topic) & (F.col("offset") >= F.coalesce(begins, F.lit(0))))

    places = stored_once(spark, new_path(spark, "unread-files"), lambda: unread(records).groupBy(
        "file", F.col("partition").cast("long").alias("partition")).agg(F.min("offset").alias("first"), F.max("offset").alias("last")))
    last_commit = commits.agg(F.max("commit_id")).first()[0] or 0

    def relay(batch: DataFrame, epoch: int) -> None:
        kept = f"{root}/messages/epoch={epoch}"
        relayed = batch.where("value is not null").select("partition", "offset", F.lit(output_topic).alias("topic"), "value")
        relayed.write.mode("overwrite").parquet(kept)
        relayed = spark.read.schema(relayed.schema).parquet(kept)
        files.print_records(relayed, "value")
        if deliver is not None:
            deliver(relayed, epoch)
        batch.select("file").distinct().write.mode("overwrite").parquet(f"{root}/files/epoch={epoch}")
        delivered = spark.read.schema("file STRING").parquet(f"{root}/files").select("file")
        # Ids rise from one micro-batch to the next; a repeated one commits under the same ids.
        commit_id = F.lit(last_commit + 1) + F.lit(epoch).cast("long") * (1 << 32) + F.col("partition")
        new_positions(places, delivered, start).select(
            commit_id.alias("commit_id"), F.lit(group).alias("group_id"), F.lit(topic).alias("topic"), "partition", "next_offset",
            F.current_timestamp().alias("committed_at")).write.mode("overwrite").parquet(f"{root}/commits/epoch={epoch}")

    run_available(unread(messages).writeStream.foreachBatch(relay), f"{root}/_checkpoint", f"resume-{root[-12:]}")
    return spark.read.schema("partition INT, offset BIGINT, topic STRING, value BINARY").parquet(f"{root}/messages").drop("epoch")


def committed_by(spark: SparkSession, root: str) -> DataFrame:
    """The commits of a run, as rows of ``offset_commits``."""
    return spark.read.schema(COMMIT_SCHEMA).parquet(f"{root}/commits").drop("epoch")


def live_group_stream(spark: SparkSession, bootstrap_servers: str, commits: DataFrame, group: str = GROUP,
                      topic: str = READINGS_TOPIC) -> DataFrame:
    """A live topic from the group's positions on; partitions without one start at their end."""
    own = committed_positions(commits).where((F.col("group_id") == group) & (F.col("topic") == topic))
    offsets = {str(row.partition): row.next_offset for row in own.collect()}
    return kafka_stream(spark, bootstrap_servers, topic, group, json.dumps({topic: offsets}) if offsets else "latest")


def topic_resume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relay what ``consumer-group`` has not read of the readings topic, and commit its new positions."""
    return resume_group(spark, topic_stream(spark, tables_dir, BATCH_BYTES), topic_records(spark, tables_dir),
                        read_table(spark, tables_dir, "offset_commits"), new_path(spark, "topic-resume"))


TOPIC_RESUME_JOB_SQL = """WITH positions AS (
  SELECT "partition", next_offset FROM offset_commits WHERE group_id = 'consumer-group' AND topic = 'plant.readings'
  QUALIFY row_number() OVER (PARTITION BY "partition" ORDER BY commit_id DESC) = 1
)
SELECT r."partition", r."offset", 'kafka2sink' AS topic, r.value
FROM topic_records r JOIN positions p ON p."partition" = r."partition" AND r."offset" >= p.next_offset
WHERE r.topic = 'plant.readings' AND r.value IS NOT NULL"""
