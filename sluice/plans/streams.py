"""Streaming jobs over ordered tables, each stopped part way and resumed.

Every job here reads its table through the ordered custom source
(:mod:`sluice.sources.ordered`): micro-batches follow the table's order
column, and offsets are checkpointed.  Each job runs in two parts - up to
the middle of the order column, then (from the checkpoint) to the end - so
its result shows that state and progress survive a restart.  Results are
read back from the job's sink.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from sluice.operators import documents as docs
from sluice.operators import readings as rd
from sluice.operators import routing, words
from sluice.plans import readings as readings_plans
from sluice.plans import words as words_plans
from sluice.session import new_path
from sluice.sinks import files
from sluice.sinks.quarantine import set_apart
from sluice.sources.ordered import ordered_stream, row_groups, value_at
from sluice.sources.tables import table_path
from sluice.streaming import scans
from sluice.streaming.runner import run_until_caught_up
from sluice.streaming.scans import continue_scan
from sluice.streaming.state_tables import apply_epoch, read_state, start_state

BATCHES_PER_PART = 2
# About the most rows of one micro-batch, whatever the table's size.
LONGEST_BATCH = 20_000_000
LEAST_STATE_PARTS = 8
PRINT_CAP = 20
START_LEVEL = 65.0


def run_in_two_parts(spark: SparkSession, path: str, order_col: str, root: str,
                     build: Callable[[DataFrame], dict[str, DataStreamWriter]]) -> None:
    """Run the queries ``build`` makes from the ordered stream: to the middle, then to the end."""
    groups = row_groups(path, order_col)
    total = sum(rows for _, _, rows in groups)
    low, high = min((g[0] for g in groups), default=0), max((g[1] for g in groups), default=0)
    # Rounded up, so that no micro-batch is left over for the last few rows.
    batch_rows = max(1, min(LONGEST_BATCH, -(-total // (2 * BATCHES_PER_PART))))
    middle = value_at(groups, total // 2, low, high)
    for stop_at in (middle, None):
        stream = ordered_stream(spark, path, order_col, rows=batch_rows, stop_at=stop_at)
        for name, writer in build(stream).items():
            run_until_caught_up(writer, f"{root}/_checkpoints/{name}", f"{name}-{root.rsplit('-', 1)[-1]}")


@contextmanager
def one_state_part_per_core(spark: SparkSession) -> Iterator[None]:
    """Aggregating streams that start here keep their state in about as many parts as there are cores.

    Every micro-batch reads and commits a file for each part, also for those it hardly changes, and the
    number of parts stays as it was when the stream first started.
    """
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), max(LEAST_STATE_PARTS, spark.sparkContext.defaultParallelism))))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _to_files(df: DataFrame, path: str) -> DataStreamWriter:
    return df.writeStream.format("parquet").option("path", path).outputMode("append")


# ---------------------------------------------------------------- custom source

def custom_source_reader(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of ``level_steps`` read through the ordered custom source, across a restart."""
    root = new_path(spark, "custom-source")
    run_in_two_parts(spark, table_path(tables_dir, "level_steps"), "step_id", root,
                     lambda s: {"rows": _to_files(s, f"{root}/rows")})
    return spark.read.parquet(f"{root}/rows").select("step_id", "sensor_id", "tick_ms", "step")


def custom_source_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sensor's running level from the custom source's stream of increments; all levels are printed."""
    root = new_path(spark, "custom-levels")

    def keep_and_print(batch: DataFrame, epoch: int) -> None:
        levels = continue_scan(batch, epoch, scans.levels(START_LEVEL), root)
        files.print_records(levels.select(F.concat_ws(",", "step_id", "sensor_id", "tick_ms", "level").alias("value")), "value")

    run_in_two_parts(spark, table_path(tables_dir, "level_steps"), "step_id", root,
                     lambda s: {"levels": s.writeStream.foreachBatch(keep_and_print)})
    return spark.read.parquet(f"{root}/rows").select("step_id", "sensor_id", "tick_ms", "level")


# ---------------------------------------------------------------- readings

def rolling_reduce_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-sensor fold over a stream of reading lines, one row per reading.

    Lines that do not parse are stored with their line_id under ``lines/epoch=<n>/accepted=false``.
    """
    root = new_path(spark, "rolling-stream")

    def fold(batch: DataFrame, epoch: int) -> None:
        readings, _, _ = set_apart(batch, f"{root}/lines/epoch={epoch}")
        continue_scan(readings.withColumnRenamed("line_id", "seq"), epoch, scans.folding_readings(), root)

    run_in_two_parts(spark, table_path(tables_dir, "reading_lines"), "line_id", root,
                     lambda s: {"folded": rd.with_parse(s.select("line_id", "value")).writeStream.foreachBatch(fold)})
    return spark.read.parquet(f"{root}/rows").select("seq", "id", "timestamp", "temperature")


def sensor_route_merge_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The routing job on a stream of reading lines; lines that do not parse are stored beside its result."""
    return routing.route_and_merge(rolling_reduce_stream(spark, tables_dir), readings_plans.ROUTE_THRESHOLD)


# ---------------------------------------------------------------- words

def running_word_totals_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each word's total, kept by a streaming aggregation and emitted as it changes."""
    root = new_path(spark, "word-totals")

    def write_updates(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/updates/epoch={epoch}")

    def build(stream: DataFrame) -> dict[str, DataStreamWriter]:
        totals = words.word_count(words.tokenize(stream.select("line_id", "value")))
        return {"totals": totals.writeStream.outputMode("update").foreachBatch(write_updates)}

    with one_state_part_per_core(spark):
        run_in_two_parts(spark, table_path(tables_dir, "text_lines"), "line_id", root, build)
    updates = spark.read.parquet(f"{root}/updates")
    return updates.groupBy("word").agg(F.max("count").alias("count"))


def socket_running_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every token of a line stream, its word's running count so far.

    Each micro-batch prints a capped sample of ``(word,count)`` records.
    """
    root = new_path(spark, "socket-words")

    def count_and_print(batch: DataFrame, epoch: int) -> None:
        counting = scans.counting("word", ["line_id", "pos"], "running_count", words.LINES_PER_BLOCK)
        counted = continue_scan(batch, epoch, counting, root)
        files.console_sample(words.render_word_counts(counted), PRINT_CAP)

    run_in_two_parts(spark, table_path(tables_dir, "text_lines"), "line_id", root,
                     lambda s: {"counts": words.tokenize(s.select("line_id", "value")).writeStream.foreachBatch(count_and_print)})
    return spark.read.parquet(f"{root}/rows").select("line_id", "pos", "word", "running_count")


# ---------------------------------------------------------------- documents

def doc_request_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document store fed by a stream of write requests, of which each micro-batch rewrites the buckets it changes."""
    docs.allow_duplicate_fields(spark)
    root = new_path(spark, "doc-stream")
    store_root = f"{root}/store"
    start_state(docs.initial_state(spark.read.parquet(table_path(tables_dir, "doc_snapshot"))), store_root, docs.KEY)

    def per_batch(batch: DataFrame, epoch: int) -> None:
        def apply(current: DataFrame) -> DataFrame:
            store, actions = docs.apply_to_state(current, batch)
            actions.write.mode("overwrite").parquet(f"{root}/actions/epoch={epoch}")
            return store

        apply_epoch(batch, store_root, epoch, apply)

    def build(stream: DataFrame) -> dict[str, DataStreamWriter]:
        reqs = stream.select("seq", "op", *docs.KEY, "source")
        return {"requests": reqs.writeStream.foreachBatch(per_batch)}

    run_in_two_parts(spark, table_path(tables_dir, "doc_requests"), "seq", root, build)
    return read_state(spark, store_root).filter(~F.col("deleted")).select(*docs.STORE_COLUMNS)


# ---------------------------------------------------------------- reference SQL (equal to the batch forms)

CUSTOM_SOURCE_READER_SQL = "SELECT step_id, sensor_id, tick_ms, step FROM level_steps"

CUSTOM_SOURCE_LEVELS_SQL = ("SELECT step_id, sensor_id, tick_ms, 65 + coalesce(CAST(sum(CAST(step AS DECIMAL(38,18))) "
                            "OVER (PARTITION BY sensor_id ORDER BY step_id) AS DOUBLE), 0) AS level FROM level_steps")

ROLLING_REDUCE_STREAM_SQL = readings_plans.ROLLING_REDUCE_SQL

SENSOR_ROUTE_MERGE_STREAM_SQL = readings_plans.SENSOR_ROUTE_MERGE_SQL

RUNNING_WORD_TOTALS_STREAM_SQL = words_plans.WORD_COUNT_SQL

SOCKET_RUNNING_WORD_COUNT_SQL = words_plans.RUNNING_WORD_COUNT_SQL
