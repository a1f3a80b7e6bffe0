"""Full-text search jobs over the document store after the request log.

The corpus is the result of ``document_request_session``; requests come from
``search_requests`` (one field per request; exact copies of a request count
once).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import search
from sluice.plans.documents import store
from sluice.session import materialize
from sluice.sources.tables import read_table

# The standard single query: index, type, field, query text and page size.
SINGLE_QUERY = {"doc_index": "people", "doc_type": "staff", "field": "note",
                "query_text": "Ka, ro vin TEL mi", "size": 10}


def search_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "search_requests").select(
        "request_id", "doc_index", "doc_type", "field", "query_text", "size")


def corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document store, computed once: the match, the statistics and the sources all read it."""
    return materialize(store(spark, tables_dir))


def _matches(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    docs = corpus(spark, tables_dir)
    reqs = search_requests(spark, tables_dir)
    return search.search_match(docs, reqs), reqs, docs


def search_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request with every matching document and its score."""
    matches, _, _ = _matches(spark, tables_dir)
    return matches.select("request_id", "doc_id", "score")


def search_total_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of matches of every request, not limited by its page size."""
    matches, reqs, _ = _matches(spark, tables_dir)
    return search.total_hits(matches, reqs)


def search_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best page of every request, ranked, with the stored sources."""
    matches, reqs, docs = _matches(spark, tables_dir)
    largest = reqs.agg(F.max("size")).first()[0] or 0
    return search.with_sources(search.top_k(matches, largest), docs)


def search_single_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One match query with page size 10: the top page and the total hit count.

    With no match the result is one row with null rank, doc_id and score.
    """
    docs = corpus(spark, tables_dir)
    request = spark.createDataFrame([(1, SINGLE_QUERY["doc_index"], SINGLE_QUERY["doc_type"],
                                      SINGLE_QUERY["field"], SINGLE_QUERY["query_text"], SINGLE_QUERY["size"])],
                                    "request_id long, doc_index string, doc_type string, field string, "
                                    "query_text string, size int")
    matches = search.search_match(docs, request)
    page = search.top_k(matches, SINGLE_QUERY["size"]).select("request_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")
    totals = search.total_hits(matches, request).withColumnRenamed("hits", "total")
    return (totals.join(page, "request_id", "left")
            .select("rank", "doc_id", "score", "total"))
