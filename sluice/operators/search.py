"""Full-text match over document fields, with relevance scores and top pages.

Tokens are the maximal runs of letters, digits and underscore of the
lower-cased text; a field that is missing or not a JSON string has none.
A request matches the documents of its index and type whose field holds at
least one of its distinct query terms.  With ``N`` documents in the corpus,
``df`` the number of corpus documents whose field holds a term, ``tf`` the
term's count in the field, ``len`` the field's token count, ``q`` the number
of query terms and ``m`` of them present:

    score = (m / q) * sum over present terms of
            sqrt(tf) * (1 + ln(N / (df + 1)))^2 / sqrt(len)

rounded to 6 decimals.  Ties order by ``doc_id`` (code point order).

The plan is an inverted index built on the fly: document fields are
tokenised and counted per ``(document, field, term)``, restricted early to
the terms some request asks for, then joined to the request terms.  Term and
corpus statistics are grouped counts.  Top pages are taken in two phases -
the best ``size`` per request inside each hash bucket of documents, then the
best ``size`` of those - so a request that matches a large share of the
corpus is not ranked by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.text import search_tokens
from sluice.operators.documents import json_object
from sluice.session import materialize

CORPUS_KEY = ["doc_index", "doc_type"]


def request_terms(requests: DataFrame) -> DataFrame:
    """Distinct requests with their distinct query terms and term count ``q``."""
    reqs = requests.dropDuplicates(["request_id"])
    terms = F.array_distinct(search_tokens(F.col("query_text")))
    return (reqs.select("request_id", *CORPUS_KEY, "field", "size", terms.alias("_terms"))
            .select("request_id", *CORPUS_KEY, "field", "size", F.size("_terms").alias("q"),
                    F.explode("_terms").alias("term")))


def field_postings(store: DataFrame, wanted_terms: DataFrame) -> DataFrame:
    """``(doc_index, doc_type, doc_id, field, term, tf, len)`` for the wanted terms.

    ``wanted_terms`` has ``doc_index, doc_type, field, term``; only string
    fields are tokenised, and only postings of wanted terms are kept.
    """
    wanted_fields = wanted_terms.select(*CORPUS_KEY, "field").distinct()
    fields = (store.select(*CORPUS_KEY, "doc_id", F.explode(json_object(F.col("source"))).alias("field", "value"))
              .join(wanted_fields, [*CORPUS_KEY, "field"], "left_semi")
              .filter(F.schema_of_variant("value") == F.lit("STRING"))
              .select(*CORPUS_KEY, "doc_id", "field",
                      search_tokens(F.try_variant_get("value", "$", "string")).alias("_tokens")))
    tokens = fields.select(*CORPUS_KEY, "doc_id", "field", F.size("_tokens").alias("len"),
                           F.explode("_tokens").alias("term"))
    wanted = wanted_terms.select(*CORPUS_KEY, "field", "term").distinct()
    return (tokens.join(wanted, [*CORPUS_KEY, "field", "term"], "left_semi")
            .groupBy(*CORPUS_KEY, "doc_id", "field", "term")
            .agg(F.count(F.lit(1)).alias("tf"), F.first("len").alias("len")))


def search_match(store: DataFrame, requests: DataFrame) -> DataFrame:
    """``(request_id, doc_id, score)`` for every request and matching document."""
    terms = request_terms(requests)
    # The postings feed both the term statistics and the matches: tokenise once.
    postings = materialize(field_postings(store, terms))
    corpus_size = store.groupBy(*CORPUS_KEY).agg(F.count(F.lit(1)).alias("n_docs"))
    doc_freq = postings.groupBy(*CORPUS_KEY, "field", "term").agg(F.count(F.lit(1)).alias("df"))
    stats = doc_freq.join(corpus_size, CORPUS_KEY)
    weighted = materialize(terms.join(stats, [*CORPUS_KEY, "field", "term"]))
    weight = (F.sqrt("tf") * F.pow(F.lit(1.0) + F.log(F.col("n_docs") / (F.col("df") + F.lit(1))), 2)
              / F.sqrt("len"))
    # A part has whole documents, so what a request finds in one is summed where it was joined.
    found = _hits(weighted, postings).groupBy("request_id", "doc_id", "_part").agg(
        F.count(F.lit(1)).alias("m"), F.sum(weight).alias("_s"), *[F.first(c).alias(c) for c in ["q", "size", *CORPUS_KEY]])
    return found.select(
        "request_id", "doc_id", F.round(F.col("m") / F.col("q") * F.col("_s"), 6).alias("score"), "size", *CORPUS_KEY)


def _hits(weighted: DataFrame, postings: DataFrame) -> DataFrame:
    """Request terms with their postings, dealt out by document into ``_part``.

    Every task takes one part of the documents and its own copy of the request terms, so that
    neither a frequent term nor a large corpus is matched by one task.  The postings grow with
    the corpus and are merged, never broadcast, whatever size the planner expects.
    """
    # More tasks than other shuffles have: each makes many more rows than it reads, and sorts them for their sums.
    tasks = 2 * int(weighted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(tasks)).cast("int")
    copies = weighted.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))))
    return (copies.repartitionById(tasks, F.col("_part")).hint("merge")
            .join(postings.withColumn("_part", part).repartitionById(tasks, F.col("_part")), [*CORPUS_KEY, "field", "term", "_part"]))


def total_hits(matches: DataFrame, requests: DataFrame) -> DataFrame:
    """``(request_id, hits)`` for every distinct request, 0 when nothing matches."""
    counts = matches.groupBy("request_id").agg(F.count(F.lit(1)).alias("hits"))
    return (requests.select("request_id").distinct().join(counts, "request_id", "left")
            .select("request_id", F.coalesce("hits", F.lit(0)).cast("long").alias("hits")))


def top_k(matches: DataFrame, largest: int) -> DataFrame:
    """The first ``size`` matches per request by score desc, doc_id asc, with ``rank``.

    ``largest`` is the largest ``size`` of all requests.  As a fixed limit it lets
    every task drop all but its best ``largest`` matches of a request before they
    are brought together.
    """
    order = [F.col("score").desc(), F.col("doc_id").asc()]
    ranked = matches.withColumn("rank", F.row_number().over(Window.partitionBy("request_id").orderBy(*order)))
    return ranked.filter((F.col("rank") <= F.lit(largest)) & (F.col("rank") <= F.col("size")))


def with_sources(page: DataFrame, store: DataFrame) -> DataFrame:
    """Attach each hit's stored source: ``(request_id, rank, doc_id, score, source)``."""
    # The sources are the largest part of the store: merged, whatever size the planner expects.
    docs = store.select(*CORPUS_KEY, "doc_id", "source").hint("merge")
    return (page.join(docs, [*CORPUS_KEY, "doc_id"], "left")
            .select("request_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score", "source"))
