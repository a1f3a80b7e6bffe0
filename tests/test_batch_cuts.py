"""Streams over stored tables need few micro-batches, however keys are spaced and rows are spread over files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sluice.plans import  sources, streams
from sluice.session import new_path

GAP = 2_000_000_000


def table_with_gaps(spark, rows, column: str) -> str:
    """A copy of ``rows`` in which every thousand values of ``column`` lie far from the next."""
    path = new_path(spark, "with-gaps")
    at = F.col(column)
    rows.withColumn(column, at + F.floor(at / 1000) * GAP).coalesce(1).sortWithinPartitions(column).write.option(
        "parquet.block.row.count.limit", 1000).parquet(path)
    return path


def test_gaps_between_values_add_no_batches(spark):
    path = table_with_gaps(spark, spark.range(1, 20_000).withColumnRenamed("id", "step_id"), "step_id")
    epochs, seen = [], []

    def keep(batch, epoch: int) -> None:
        rows = [r.step_id for r in batch.collect()]
        epochs.append(epoch)
        seen.extend(rows)
        assert len(rows) < 8_000
        assert batch.rdd.getNumPartitions() > 4

    streams.run_in_two_parts(spark, path, "step_id", new_path(spark, "gaps"), lambda s: {"rows": s.writeStream.foreachBatch(keep)})
    assert sorted(seen) == [r.step_id for r in spark.read.parquet(path).orderBy("step_id").collect()]
    assert len(epochs) <= 6


def batches(root: str) -> int:
    """Micro-batches that all queries with a checkpoint below ``root`` have committed."""
    return sum(name.isdigit() for at, _, names in os.walk(root.removeprefix("file:")) if at.endswith("/commits") for name in names)


def test_many_text_files_share_a_batch(spark, monkeypatch):
    folder, root = new_path(spark, "many-texts"), new_path(spark, "few-batches")
    spark.range(60).selectExpr("CAST(id AS STRING) AS value").repartition(6).write.text(folder)
    monkeypatch.setattr(sources, "new_path", lambda _, name: f"{root}/{name}")
    assert sources.text_stream(spark, folder).count() == 60
    assert batches(root) == 1
