"""Tables kept as files, written as new versions and never in place.

A table lives under a root folder as ``version=<n>`` subfolders.  A write
goes to the next version's folder; Spark's commit protocol publishes the
``_SUCCESS`` marker only when every task has committed, and readers take the
highest version that has one.  A reader therefore sees the old or the new
version, never a mix, and an interrupted write leaves the old version
current.  Listing goes through the Hadoop file-system API, so the root can
be on any shared storage Spark can write to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def file_system(spark: SparkSession, root: str):
    """The Hadoop file system of ``root``, its path there, and the JVM."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path, jvm


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Versions under ``root`` whose write completed, ascending."""
    fs, path, jvm = file_system(spark, root)
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("version="):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The latest committed version of the table at ``root``."""
    versions = committed_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.parquet(f"{root.rstrip('/')}/version={versions[-1]}")


def write_version(df: DataFrame, root: str) -> int:
    """Write ``df`` as the next version of the table at ``root``; return its number."""
    spark = df.sparkSession
    versions = committed_versions(spark, root)
    fs, path, jvm = file_system(spark, root)
    taken = set(versions)
    if fs.exists(path):
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if name.startswith("version="):
                taken.add(int(name.split("=", 1)[1]))
    version = max(taken) + 1 if taken else 0
    df.write.mode("errorifexists").parquet(f"{root.rstrip('/')}/version={version}")
    return version
