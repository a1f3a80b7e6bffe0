"""Text files, one record per line, in batch and as a finite stream.

Lines end at a line feed only.  The batch scan counts a carriage return right
before it as part of the line's end; the stream leaves it in the value.  Tabs,
spaces and any other carriage return stay in both.  ``file_path`` is the file's path below the
scanned folder (with a leading ``/``), so a folder that mirrors a source
layout reports the source paths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.sources.tables import BATCH_BYTES


def _relative_path(folder: str) -> Column:
    root = folder.rstrip("/")
    if root.startswith("/"):
        root = "file:" + root
    path = F.col("_metadata.file_path")
    return F.regexp_replace(path, "^" + _quote(root), "")


def _quote(text: str) -> str:
    return "".join("\\" + c if not c.isalnum() else c for c in text)


def _lines(df: DataFrame, folder: str, value: Column) -> DataFrame:
    return df.select(_relative_path(folder).alias("file_path"), value.alias("value"))


def scan_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file under ``folder``: ``(file_path, value)``."""
    raw = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
    return _lines(raw.select("value", "_metadata"), folder, F.regexp_replace("value", "\r\\z", ""))


def text_stream(spark: SparkSession, folder: str, bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """The files under ``folder`` as a stream of lines, oldest files first.

    Run it with ``trigger(availableNow=True)``: it reads every file present
    at the start, up to ``bytes_per_batch`` of them per micro-batch, then stops; the
    checkpoint remembers the files read, so a rerun reads only new files.
    """
    raw = (spark.readStream.option("lineSep", "\n").option("maxBytesPerTrigger", bytes_per_batch)
           .option("recursiveFileLookup", "true").text(folder))
    return _lines(raw.select("value", "_metadata"), folder, F.col("value"))
