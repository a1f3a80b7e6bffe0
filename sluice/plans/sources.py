"""Source jobs: text folders in batch and as finite streams, collections, two flows.

These take what they read as arguments (a folder of text files, a list of
records) rather than a tables folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.render import labelled, reading_text
from sluice.operators.readings import READING_SCHEMA
from sluice.session import new_path
from sluice.sinks import files
from sluice.sources import text
from sluice.sources.collection import collection_source
from sluice.sources.tables import stream_table
from sluice.streaming.runner import run_available

READING_FIELDS = "id STRING, timestamp BIGINT, temperature DOUBLE"


def text_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the text files under ``folder``."""
    return text.scan_text(spark, folder)


def text_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of text files as a finite stream; run twice on one checkpoint.

    The second run finds every file already recorded in the checkpoint and
    reads nothing, which the result (each line once) shows.
    """
    root = new_path(spark, "text-stream")
    for _ in range(2):
        writer = text.text_stream(spark, folder).writeStream.format("parquet").option("path", f"{root}/lines")
        run_available(writer, f"{root}/_checkpoint", f"text-stream-{root.rsplit('-', 1)[-1]}")
    return spark.read.parquet(f"{root}/lines").select("file_path", "value")


def collection_table(spark: SparkSession, records: Sequence[tuple], schema: str) -> DataFrame:
    """A list of records as a table with its list order as ``seq``."""
    return collection_source(spark, records, schema)


def sensor_source_prints(spark: SparkSession, tables_dir: str, readings: Sequence[tuple]) -> DataFrame:
    """Two flows in one job, each printed through one writer with its label.

    ``stream1``: the in-memory list of ``(seq, id, timestamp, temperature)``
    readings, printed as reading records.  ``stream2``: the reading lines
    table read as a finite stream, printed raw.  Both run concurrently; the
    job waits for both.  Returns ``(flow, seq, line)`` for every printed line.
    """
    root = new_path(spark, "two-flows")
    lines = stream_table(spark, tables_dir, "reading_lines", "line_id BIGINT, file_path STRING, line_no INT, value STRING")
    printed2 = lines.select(F.col("line_id").alias("seq"), labelled("stream2:", F.col("value")).alias("line"))

    def print_batch(batch: DataFrame, epoch: int) -> None:
        files.one_writer(batch).write.mode("overwrite").parquet(f"{root}/stream2/epoch={epoch}")

    query = (printed2.writeStream.foreachBatch(print_batch).option("checkpointLocation", f"{root}/_checkpoint")
             .trigger(availableNow=True).start())
    listed = spark.createDataFrame(list(readings), READING_SCHEMA)
    printed1 = listed.select("seq", labelled("stream1:", reading_text(F.col("id"), F.col("timestamp"),
                                                                      F.col("temperature"))).alias("line"))
    files.one_writer(printed1).write.mode("errorifexists").parquet(f"{root}/stream1")
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    one = spark.read.parquet(f"{root}/stream1").select(F.lit("stream1").alias("flow"), "seq", "line")
    two = spark.read.parquet(f"{root}/stream2").select(F.lit("stream2").alias("flow"), "seq", "line")
    return one.unionByName(two)
