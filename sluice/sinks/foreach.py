"""User-written sinks and fan-out to several targets.

A user sink has three hooks: ``open(partition_id, epoch_id)`` once per task
and epoch (return False to skip the partition), ``process(row)`` per record
and ``close(error)`` always, also when a write fails.  :func:`deliver` runs
it over a batch DataFrame with ``foreachPartition``; :func:`deliver_stream`
hands the same object to ``writeStream.foreach``.  Retried tasks may write a
record again, so sinks should be idempotent per ``(partition, epoch)``.

:func:`fan_out_batch` writes one micro-batch to several targets from a
single computation: the batch is persisted, each target writes it, then it
is released.  The micro-batch commits only after every target has finished.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Mapping
from urllib.parse import urlparse

from pyspark import TaskContext
from pyspark.sql import DataFrame


def local_path(uri: str) -> str:
    """A POSIX path for a ``file:`` URI or a plain path (a mounted folder)."""
    parsed = urlparse(uri)
    if parsed.scheme in ("", "file"):
        return parsed.path
    raise ValueError(f"not a mounted file path: {uri}")


class FileRecordWriter:
    """A user sink that writes records as JSON lines, one file per task and epoch.

    The file is the sink's "connection": opened in ``open``, written per
    record, closed in ``close``.  Rewriting a (partition, epoch) replaces
    its file, so a retried task leaves no duplicates.
    """

    def __init__(self, folder: str, columns: tuple[str, ...]):
        self.folder = local_path(folder)
        self.columns = columns
        self._out = None

    def open(self, partition_id: int, epoch_id: int) -> bool:
        os.makedirs(self.folder, exist_ok=True)
        self._out = open(os.path.join(self.folder, f"part-{epoch_id:06d}-{partition_id:06d}.json"),
                         "w", encoding="utf-8")
        return True

    def process(self, row) -> None:
        self._out.write(json.dumps({c: row[c] for c in self.columns}, ensure_ascii=False) + "\n")

    def close(self, error) -> None:
        if self._out is not None:
            self._out.close()
            self._out = None
        if error is not None:
            raise error


def deliver(df: DataFrame, writer_factory: Callable[[], object], epoch_id: int = 0) -> None:
    """Run a user sink over every partition of a batch DataFrame."""
    def run(rows) -> None:
        writer = writer_factory()
        partition = TaskContext.get().partitionId()
        error = None
        try:
            if writer.open(partition, epoch_id):
                for row in rows:
                    writer.process(row)
        except BaseException as exc:
            error = exc
            raise
        finally:
            if error is None:
                writer.close(None)
            else:
                _close_quietly(writer, error)

    df.foreachPartition(run)


def _close_quietly(writer, error) -> None:
    try:
        writer.close(error)
    except BaseException:
        pass


def deliver_stream(df: DataFrame, writer: object, checkpoint: str, query_name: str):
    """Start a streaming query that hands every record to ``writer``."""
    return (df.writeStream.foreach(writer).option("checkpointLocation", checkpoint)
            .queryName(query_name).start())


def fan_out_batch(targets: Mapping[str, Callable[[DataFrame, int], None]]):
    """A ``foreachBatch`` function writing each micro-batch to every target once."""
    def run(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        try:
            for write in targets.values():
                write(batch, epoch_id)
        finally:
            batch.unpersist()
    return run
