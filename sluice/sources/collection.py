"""In-memory collections as tables, keeping the list order as ``seq``.

For small lists a program holds (test fixtures, reference data): the list
is parallelised across tasks, and each record's 0-based list index becomes
``seq``, so order survives any later shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType


def collection_source(spark: SparkSession, records: Sequence[tuple], schema: StructType | str) -> DataFrame:
    """``(seq, *fields)`` for every record of ``records``, in list order."""
    fields = spark.createDataFrame([], schema).schema if isinstance(schema, str) else schema
    full = StructType([StructField("seq", LongType(), False), *fields.fields])
    return spark.createDataFrame([(i, *rec) for i, rec in enumerate(records)], full)
