"""Message-topic sinks: encode records as broker messages and publish them.

Messages carry no key; the value is the UTF-8 text of a rendered record.
:func:`publish_stream` writes to Kafka with a checkpoint (at least once);
:func:`write_message_files` keeps the same message rows as Parquet files,
for targets that are folders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_TOPIC = "kafka2sink"


def encode_messages(df: DataFrame, topic: str = DEFAULT_TOPIC, value: Column | None = None,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """``(*keep, key, value, topic)``: null key, UTF-8 bytes of the text value."""
    text = value if value is not None else F.col("value")
    return df.select(*keep, F.lit(None).cast("binary").alias("key"), F.encode(text, "UTF-8").alias("value"),
                     F.lit(topic).alias("topic"))


def publish_stream(messages: DataFrame, bootstrap_servers: str, checkpoint: str, query_name: str):
    """Start a streaming write of ``(key, value, topic)`` rows to Kafka."""
    return (messages.select("key", "value", "topic").writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("checkpointLocation", checkpoint)
            .queryName(query_name).start())


def write_message_files(messages: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Keep message rows as Parquet files under ``path``."""
    messages.write.mode(mode).parquet(path)
