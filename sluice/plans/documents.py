"""Document-store jobs over ``doc_snapshot`` and ``doc_requests``.

``doc_snapshot`` is the store before the log; ``doc_requests`` is the
ordered write log (``seq`` orders it; ``form`` says which client form a
request came in).  ``document_request_session`` applies the whole log; the
other jobs are views of it or apply one kind of request on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import documents as docs
from sluice.operators.history import document_history
from sluice.operators.quality import nearby_repeats
from sluice.session import new_path
from sluice.sinks import tables
from sluice.sources.tables import read_table

COUNT_INDEX = "people"
COUNT_TYPE = "staff"
RETRY_REACH = 100


def snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "doc_snapshot").select(*docs.KEY, "version", "source")


def requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs.allow_duplicate_fields(spark)
    return read_table(spark, tables_dir, "doc_requests").select("seq", "op", "form", *docs.KEY, "source")


def session(spark: SparkSession, tables_dir: str) -> docs.Applied:
    return docs.apply_requests(snapshot(spark, tables_dir), requests(spark, tables_dir))


def outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return docs.request_outcomes(snapshot(spark, tables_dir), requests(spark, tables_dir))


def store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return session(spark, tables_dir).store.select(*docs.STORE_COLUMNS)


def write_session(spark: SparkSession, snapshot_rows: DataFrame, log: DataFrame, name: str) -> DataFrame:
    """Apply a request log to a snapshot and write the store as a new table version.

    The version holds the live documents, tombstones of deleted ones and the
    last applied ``seq`` per document, so applying the same log to it again
    (:func:`sluice.operators.documents.apply_to_state`) adds nothing.  The
    per-action report is written next to it.  Returns the live documents of
    the new version.
    """
    root = new_path(spark, name)
    applied = docs.apply_requests(snapshot_rows, log.select("seq", "op", *docs.KEY, "source"))
    tables.write_version(applied.state.select(*docs.STORE_COLUMNS, "deleted", "last_seq"), f"{root}/store")
    applied.actions.write.mode("errorifexists").parquet(f"{root}/actions")
    current = tables.read_current(spark, f"{root}/store")
    return current.filter(~F.col("deleted")).select(*docs.STORE_COLUMNS)


def document_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state that each stored document went through, stored as a table, to look the store up as of any request."""
    path = new_path(spark, "document-history")
    document_history(snapshot(spark, tables_dir), requests(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def document_request_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the whole request log and deliver the resulting document store (a new table version)."""
    return write_session(spark, snapshot(spark, tables_dir), requests(spark, tables_dir), "document-store")


def doc_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The version each request produced, null where it failed."""
    return outcomes(spark, tables_dir).select("seq", *docs.KEY, "version")


def doc_bulk_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of every request: created, updated, deleted, not_found or failed."""
    return outcomes(spark, tables_dir).select("seq", "op", "status", "failed", "message")


def doc_bulk_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: number of actions, failures, not-found deletes, any failure."""
    return docs.bulk_summary(doc_bulk_report(spark, tables_dir))


def doc_bulk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store after the requests sent as one bulk (form ``bulk``) only, as a new table version."""
    bulk = requests(spark, tables_dir).filter(F.col("form") == F.lit("bulk"))
    return write_session(spark, snapshot(spark, tables_dir), bulk, "bulk-store")


def _index_form(spark: SparkSession, tables_dir: str, form: str) -> DataFrame:
    reqs = requests(spark, tables_dir).filter((F.col("op") == F.lit("index")) & (F.col("form") == F.lit(form)))
    out = docs.index_documents(snapshot(spark, tables_dir), reqs)
    return out.select(*docs.KEY, "version", docs.object_text(F.col("_obj")).alias("source"))


def doc_index_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-document writes sent as JSON text."""
    return _index_form(spark, tables_dir, "json")


def doc_index_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-document writes sent as maps of mixed values."""
    return _index_form(spark, tables_dir, "map")


def doc_index_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-document writes assembled field by field (a repeated field keeps its last value)."""
    return _index_form(spark, tables_dir, "builder")


def doc_index_struct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed person records ``(name, age)`` written to the ``people`` index."""
    reqs = requests(spark, tables_dir).filter(
        (F.col("op") == F.lit("index")) & (F.col("form") == F.lit("bean"))
        & (F.col("doc_index") == F.lit("people")))
    out = docs.index_documents(snapshot(spark, tables_dir), reqs)
    name, age = docs.person_record(F.col("_obj"))
    return out.select(*docs.KEY, "version", name.alias("name"), age.alias("age"))


def doc_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partial patches applied to the stored documents only."""
    patches = requests(spark, tables_dir).filter(F.col("op") == F.lit("update"))
    return docs.update_documents(snapshot(spark, tables_dir), patches)


def doc_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored documents left after the delete requests."""
    deletes = requests(spark, tables_dir).filter(F.col("op") == F.lit("delete"))
    return docs.delete_documents(snapshot(spark, tables_dir), deletes)


def doc_get(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every requested document key looked up once in the final store."""
    return docs.get_documents(store(spark, tables_dir), requests(spark, tables_dir))


def doc_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live documents of index ``people``, type ``staff``."""
    counted = (F.col("doc_index") == COUNT_INDEX) & (F.col("doc_type") == COUNT_TYPE)
    live = docs.live_documents(snapshot(spark, tables_dir).filter(counted), requests(spark, tables_dir).filter(counted))
    return docs.count_documents(live, COUNT_INDEX, COUNT_TYPE)


def doc_count_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live documents of every index and type."""
    return docs.count_by_type(docs.live_documents(snapshot(spark, tables_dir), requests(spark, tables_dir)))


def document_field_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields of the stored documents with their JSON types, to plan typed tables."""
    return docs.field_types(store(spark, tables_dir))


def retried_document_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests that repeat the same content at most 100 ``seq`` later, with the version each one added."""
    log = requests(spark, tables_dir)
    retried = nearby_repeats(log, ["op", "form", *docs.KEY, "source"], "seq", "repeats_seq", RETRY_REACH)
    versions = outcomes(spark, tables_dir).select("seq", "version")
    return retried.select("seq", "repeats_seq", *docs.KEY).join(versions, "seq")


# ---------------------------------------------------------------- reference SQL

DOC_DELETE_SQL = """SELECT DISTINCT doc_index, doc_type, doc_id, version, source FROM doc_snapshot s
WHERE NOT EXISTS (SELECT 1 FROM doc_requests r WHERE r.op = 'delete' AND r.doc_index = s.doc_index
                  AND r.doc_type = s.doc_type AND r.doc_id = s.doc_id)"""

DOC_INDEX_STRUCT_SQL = """WITH valid AS (
  SELECT * FROM doc_requests
  WHERE op = 'index' AND form = 'bean' AND doc_index = 'people'
    AND json_valid(source) AND json_type(source) = 'OBJECT'
),
per_doc AS (
  SELECT doc_index, doc_type, doc_id, count(*) AS n, arg_max(source, seq) AS src FROM valid GROUP BY ALL
),
snap AS (SELECT DISTINCT doc_index, doc_type, doc_id, version FROM doc_snapshot)
SELECT p.doc_index, p.doc_type, p.doc_id, CAST(coalesce(s.version, 0) + p.n AS BIGINT) AS version,
       json_extract_string(p.src, '$.name') AS name,
       CASE WHEN json_type(p.src, '$.age') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract(p.src, '$.age') AS INTEGER)
            WHEN json_type(p.src, '$.age') = 'VARCHAR'
                 AND regexp_full_match(json_extract_string(p.src, '$.age'), '[0-9]+')
              THEN TRY_CAST(json_extract_string(p.src, '$.age') AS INTEGER) END AS age
FROM per_doc p LEFT JOIN snap s USING (doc_index, doc_type, doc_id)"""
