"""Search-index sink: one string-valued document per record, sent in bulk.

Each document carries an id derived from where the record came from (the
source name and its ``seq``, or a topic's partition and offset), so a replay
rewrites the same documents instead of adding copies.  Documents are
rendered as bulk NDJSON (an action line and a source line) per partition and
either written as files or sent in chunks through a caller's client.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.render import double_text

DEFAULT_INDEX = "sensor2"
DEFAULT_TYPE = "TestData"


def reading_documents(readings: DataFrame, doc_id: Column, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """``(*keep, doc_id, sensor_id, temperature, timestamp)`` with every field as text."""
    return readings.select(*keep, doc_id.alias("doc_id"), F.col("id").alias("sensor_id"),
                           double_text(F.col("temperature")).alias("temperature"),
                           F.col("timestamp").cast("string").alias("timestamp"))


def bulk_lines(documents: DataFrame, index: str = DEFAULT_INDEX, doc_type: str = DEFAULT_TYPE,
               fields: tuple[str, ...] = ("sensor_id", "temperature", "timestamp")) -> DataFrame:
    """Bulk NDJSON: an ``index`` action line then the source line, per document."""
    action = F.to_json(F.struct(F.struct(F.lit(index).alias("_index"), F.lit(doc_type).alias("_type"),
                                         F.col("doc_id").alias("_id")).alias("index")))
    source = F.to_json(F.struct(*[F.col(f) for f in fields]))
    return documents.select(F.explode(F.array(action, source)).alias("line"))


def send_bulk(documents: DataFrame, client_factory: Callable[[], object], index: str = DEFAULT_INDEX,
              doc_type: str = DEFAULT_TYPE, chunk: int = 1000) -> None:
    """Send NDJSON bulk bodies of at most ``chunk`` documents per request.

    ``client_factory`` runs on the executors and returns an object with
    ``bulk(body: str)`` and optionally ``close()``.
    """
    lines = bulk_lines(documents, index, doc_type)

    def send(rows: Iterable) -> None:
        client = client_factory()
        try:
            body: list[str] = []
            for row in rows:
                body.append(row["line"])
                if len(body) >= 2 * chunk:
                    client.bulk("\n".join(body) + "\n")
                    body = []
            if body:
                client.bulk("\n".join(body) + "\n")
        finally:
            close = getattr(client, "close", None)
            if close is not None:
                close()

    lines.foreachPartition(send)
