"""Run streaming queries to the end of the available input.

``trigger(availableNow=True)`` processes everything present when the query
starts, in as many micro-batches as the source's rate limits ask for, then
stops.  With the same checkpoint, the next run starts where this one ended.
"""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_available(writer: DataStreamWriter, checkpoint: str, query_name: str) -> StreamingQuery:
    """Start ``writer`` with a checkpoint, process all available input, wait for the end."""
    query = (writer.option("checkpointLocation", checkpoint).queryName(query_name)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str, query_name: str) -> StreamingQuery:
    """Start ``writer``, let it run micro-batches until its source has no new data, stop it.

    For sources that cut their own micro-batches (rate-limited custom
    sources), where ``availableNow`` would plan a single batch.
    """
    query = writer.option("checkpointLocation", checkpoint).queryName(query_name).start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query
