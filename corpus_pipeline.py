"""Turn raw documents into packed training sequences.

Every stage takes (spark, docs, tables_dir) and returns a DataFrame; all but the
last return the columns of ``documents``.  Between stages the documents are
written as Parquet to the shared work folder, so a lost executor repeats part of
one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.llm.near_duplicates import drop_near_duplicates
from sluice.llm.packing import pack_sequences
from sluice.llm.personal_data import mask_personal_data
from sluice.llm.quality_rules import keep_good_documents
from sluice.session import new_path
from sluice.sources.tables import read_table

STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = new_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
