"""Newline-delimited text from a network endpoint, as a stream of lines.

Host and port come from the caller; there are no defaults.  A socket
cannot replay what it sent before a restart, so a job reading it is not
fault tolerant: use it for interactive work, and a replayable source (files,
a topic, :mod:`sluice.sources.ordered`) for jobs that must survive restarts.
A carriage return right before the line feed is removed from the value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines received from ``host:port``: one ``value`` per line."""
    raw = spark.readStream.format("socket").option("host", host).option("port", str(port)).load()
    return raw.select(F.regexp_replace("value", "\r\\z", "").alias("value"))
