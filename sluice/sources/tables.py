"""Parquet tables in a folder, one ``<name>.parquet`` per table.

Reads are lazy: callers select columns and filter afterwards, and Catalyst
prunes the scan to those columns and pushes the filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


# A micro-batch costs seconds whatever it holds, so jobs that catch up on stored files take many of them at once.
BATCH_BYTES = 8 << 30


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType | str,
                 files_per_batch: int | None = None, bytes_per_batch: int | None = None) -> DataFrame:
    """The files of the table ``name`` as a stream, whether it is one file or a folder of part files.

    A missing table is an error, not an empty stream.  Micro-batches take up to
    ``files_per_batch`` files or ``bytes_per_batch`` of them, else all there are.
    """
    path = table_path(tables_dir, name)
    spark.read.schema(schema).parquet(path)
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if bytes_per_batch is not None:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    # A stream takes folders and patterns only; this pattern names the path itself.
    return reader.parquet(path + "{,}")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored in ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))
