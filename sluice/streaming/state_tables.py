"""Keyed state of streaming jobs, kept as files that a micro-batch changes in part.

A state table is split into buckets by a hash of its keys.  A micro-batch reads the
buckets of its own keys, writes those again, and then adds a manifest that names the
current folder of every bucket.  What is written thus follows the batch, not the table.

Versions follow the epochs of ``foreachBatch``: version 0 is the initial state and epoch
``n`` makes version ``n + 1``.  The manifest appears last and in one step.  A replayed
epoch finds its manifest and changes nothing; one that stopped earlier starts over; and
readers always see whole versions.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluice.sinks.tables import file_system

# Choose more for large tables: a bucket is the least that a batch rewrites.
BUCKETS = 64


def _manifests(spark: SparkSession, root: str) -> list[int]:
    fs, path, _ = file_system(spark, f"{root}/manifests")
    names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    return sorted(int(name.removesuffix(".json")) for name in names if name.endswith(".json"))


def _read_manifest(spark: SparkSession, root: str, version: int) -> dict:
    fs, path, jvm = file_system(spark, f"{root}/manifests/{version}.json")
    stream = fs.open(path)
    try:
        return json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def _write_manifest(spark: SparkSession, root: str, version: int, manifest: dict) -> None:
    fs, path, jvm = file_system(spark, f"{root}/manifests/{version}.json")
    unfinished = jvm.org.apache.hadoop.fs.Path(f"{root}/manifests/{version}-{uuid.uuid4().hex}.part")
    stream = fs.create(unfinished)
    stream.write(bytearray(json.dumps(manifest).encode()))
    stream.close()
    if not fs.rename(unfinished, path):
        raise OSError(f"could not write {path}")


def _bucket(keys: list[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def _read_buckets(spark: SparkSession, root: str, manifest: dict, only: list[int] | None = None) -> DataFrame:
    schema = StructType.fromJson(manifest["schema"])
    paths = [f"{root}/version={version}/_bucket={bucket}" for bucket, version in manifest["buckets"].items()
             if only is None or int(bucket) in only]
    if paths:
        return spark.read.schema(schema).parquet(*paths)
    # Unlike createDataFrame([]), this is known to be empty when planned and starts no Python workers.
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema])


def _write_buckets(rows: DataFrame, root: str, version: int, keys: list[str], count: int) -> dict[str, int]:
    """Write rows under ``version``; returns the version of every bucket that has rows."""
    path = f"{root}/version={version}"
    (rows.withColumn("_bucket", _bucket(keys, count)).repartition("_bucket")
     .write.mode("overwrite").partitionBy("_bucket").parquet(path))
    fs, folder, _ = file_system(rows.sparkSession, path)
    names = [s.getPath().getName() for s in fs.listStatus(folder)]
    return {name.removeprefix("_bucket="): version for name in names if name.startswith("_bucket=")}


def start_state(initial: DataFrame, root: str, keys: list[str], buckets: int = BUCKETS) -> None:
    """Store the initial state unless the table is there already.  Keys may repeat."""
    spark = initial.sparkSession
    if not _manifests(spark, root):
        _write_manifest(spark, root, 0, {"keys": keys, "count": buckets, "schema": json.loads(initial.schema.json()),
                                         "buckets": _write_buckets(initial, root, 0, keys, buckets)})


def read_state(spark: SparkSession, root: str) -> DataFrame:
    """The latest version of a state table."""
    return _read_buckets(spark, root, _read_manifest(spark, root, _manifests(spark, root)[-1]))


def state_before(batch: DataFrame, root: str, epoch: int) -> DataFrame:
    """The state of the batch's keys before ``epoch``, also when that epoch was applied already."""
    spark = batch.sparkSession
    manifest = _read_manifest(spark, root, max(v for v in _manifests(spark, root) if v <= epoch))
    keys = manifest["keys"]
    wanted = batch.select(*keys).distinct()
    touched = [row[0] for row in wanted.select(_bucket(keys, manifest["count"])).distinct().collect()]
    state, same = _read_buckets(spark, root, manifest, touched).alias("state"), wanted.alias("wanted")
    return state.join(same, [F.col(f"state.{k}").eqNullSafe(F.col(f"wanted.{k}")) for k in keys], "left_semi")


def apply_epoch(batch: DataFrame, root: str, epoch: int, step: Callable[[DataFrame], DataFrame]) -> bool:
    """Replace the state of the batch's keys by ``step(that state)``; returns False if the epoch was applied before.

    ``batch`` has the table's key columns.  ``step`` gets all rows of the buckets that its
    keys fall into, and returns all that shall remain there.
    """
    spark, version = batch.sparkSession, epoch + 1
    versions = _manifests(spark, root)
    if version in versions:
        return False
    manifest = _read_manifest(spark, root, max(v for v in versions if v < version))
    keys, count = manifest["keys"], manifest["count"]
    touched = [row[0] for row in batch.select(_bucket(keys, count)).distinct().collect()]
    written = _write_buckets(step(_read_buckets(spark, root, manifest, touched)), root, version, keys, count) if touched else {}
    kept = {bucket: v for bucket, v in manifest["buckets"].items() if int(bucket) not in touched}
    _write_manifest(spark, root, version, {**manifest, "buckets": kept | written})
    return True
