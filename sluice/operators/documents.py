"""Versioned JSON documents: index, patch, delete, get, count, bulk.

A document is addressed by ``(doc_index, doc_type, doc_id)`` and holds a
version and a JSON object.  Writes arrive as an ordered request log
``(seq, op, doc_index, doc_type, doc_id, source)`` and apply in ``seq``
order per document:

* ``index`` with a valid JSON object replaces the document whole;
* ``update`` overwrites the patch's non-null top-level fields (a JSON null
  means "unchanged"); it fails if the document is absent;
* ``delete`` removes the document; deleting an absent one is not a failure;
* a source that is not a valid JSON object fails the request;
* every request that does not fail adds 1 to the version, across deletes
  too, starting from the stored version (0 for a new document).

The log is applied set-wise, not one request at a time.  Whether a document
is present before a request depends only on the last ``index``/``delete``
before it (a *reset*), so presence, failure and versions are ordered scans
per document.  They use the blocked two-level scan of
:mod:`sluice.operators.keyed`, which keeps a hot document (thousands of
requests on one id) from landing in one task.  The final content of a
document is its last reset's object merged with the successful patches after
it, field by field - a grouped ``max_by`` per (document, field), combined
map-side.

JSON is handled as ``VARIANT``: ``try_parse_json`` rejects invalid text,
values keep their JSON types (``"29"`` stays a string), and a field named
twice keeps its last value.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.operators.keyed import DEFAULT_BLOCK
from sluice.session import materialize

KEY = ["doc_index", "doc_type", "doc_id"]
STORE_COLUMNS = [*KEY, "version", "source"]
ACTION_COLUMNS = ["seq", "op", *KEY, "status", "failed", "message", "version"]
_BLK = "_blk"
_INDEX, _DELETE = 1, 2
_UNBOUNDED = Window.unboundedPreceding


def allow_duplicate_fields(spark: SparkSession) -> None:
    """Let JSON objects name a field twice; the last value wins."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def json_object(source: Column) -> Column:
    """``MAP<STRING, VARIANT>`` of a JSON object text; null unless a valid object."""
    return F.try_variant_get(F.try_parse_json(source), "$", "map<string,variant>")


def request_object() -> Column:
    """The JSON object that a request writes; null for a delete and for an invalid source."""
    return F.when(F.col("op") != F.lit("delete"), json_object(F.col("source")))


def object_text(obj: Column) -> Column:
    """JSON text of a ``MAP<STRING, VARIANT>``; JSON null fields are kept."""
    return F.to_json(obj)


def stored_rows(snapshot: DataFrame) -> DataFrame:
    """The rows of a snapshot or of a stored state, copies included.

    A stored state may hold tombstones - deleted documents kept with their
    version (``deleted`` true) so versions keep rising after a delete - and
    the last applied ``seq`` of each document.
    """
    deleted = F.col("deleted") if "deleted" in snapshot.columns else F.lit(False)
    last_seq = F.col("last_seq") if "last_seq" in snapshot.columns else F.lit(None).cast("long")
    return snapshot.select(*KEY, "version", "source", deleted.alias("deleted"), last_seq.alias("last_seq"))


def prepare_snapshot(snapshot: DataFrame) -> DataFrame:
    """One row per document (copies of a document are identical)."""
    return stored_rows(snapshot).drop("last_seq").dropDuplicates(KEY)


@dataclass
class Applied:
    """Result of applying a request log.

    ``actions``: per-request outcomes.  ``store``: the live documents.
    ``state``: the live documents and the tombstones of deleted ones, with
    ``deleted`` and ``last_seq`` columns, to apply later logs to.
    """

    actions: DataFrame
    store: DataFrame
    state: DataFrame


def _actions(snapshot: DataFrame, requests: DataFrame, block_size: int) -> DataFrame:
    """Per-request outcome: presence before, failure, status and version after."""
    op = F.col("op")
    # Dealt out before sources are parsed: the block totals and the scan then read the same shuffled
    # rows, and a source is shorter as text than as an object.  Without a seq a request has no place.
    dealt = (requests.select("seq", "op", *KEY, "source", F.floor(F.col("seq") / F.lit(block_size)).cast("long").alias(_BLK))
             .filter(F.col(_BLK).isNotNull()).repartition(*KEY, _BLK))
    reqs = (dealt.withColumn("_valid", (op == F.lit("delete"))
                             | (op.isin("index", "update") & request_object().isNotNull()))
            .withColumn("_reset", F.col("_valid") & op.isin("index", "delete")))

    in_block = Window.partitionBy(*KEY, _BLK).orderBy("seq")
    # Resets as small integers (1 index, 2 delete) keep the block aggregation hash-based.
    reset_code = F.when(F.col("_reset"), F.when(op == F.lit("index"), F.lit(_INDEX)).otherwise(F.lit(_DELETE)))
    rows = reqs.withColumn("_prev_in_blk",
                           F.last(reset_code, ignorenulls=True).over(in_block.rowsBetween(_UNBOUNDED, -1)))
    valid_update = (op == F.lit("update")) & F.col("_valid")
    fixed_ok = F.col("_reset") | (valid_update & F.coalesce(F.col("_prev_in_blk") == F.lit(_INDEX),
                                                             F.lit(False)))
    depends = valid_update & F.col("_prev_in_blk").isNull()

    blocks = rows.groupBy(*KEY, _BLK).agg(
        F.max_by(reset_code, F.when(F.col("_reset"), F.col("seq"))).alias("_b_last_reset"),
        F.max(F.when(F.col("_reset"), F.col("seq"))).alias("_b_last_reset_seq"),
        F.sum(fixed_ok.cast("long")).alias("_b_fixed_ok"),
        F.sum(depends.cast("long")).alias("_b_dep"))
    snap = snapshot.select(*KEY, F.col("version").alias("_v0"), (~F.col("deleted")).alias("_in_snapshot"))
    over_blocks = Window.partitionBy(*KEY).orderBy(_BLK)
    earlier = over_blocks.rowsBetween(_UNBOUNDED, -1)
    in_state = F.last("_b_last_reset", ignorenulls=True).over(earlier)
    blocks = (blocks.join(snap, KEY, "left")
              .withColumn("_in_snapshot", F.coalesce(F.col("_in_snapshot"), F.lit(False)))
              .withColumn("_in_present", F.when(in_state.isNull(), F.col("_in_snapshot"))
                          .otherwise(in_state == F.lit(_INDEX)))
              .withColumn("_b_ok", F.col("_b_fixed_ok")
                          + F.when(F.col("_in_present"), F.col("_b_dep")).otherwise(F.lit(0)))
              .withColumn("_ok_before", F.coalesce(F.sum("_b_ok").over(earlier), F.lit(0)))
              .withColumn("_final_reset_seq", F.max("_b_last_reset_seq").over(Window.partitionBy(*KEY))))
    carried = blocks.select(*KEY, _BLK, "_in_present", "_final_reset_seq",
                            (F.coalesce("_v0", F.lit(0)) + F.col("_ok_before")).alias("_version_before"))

    present_before = F.when(F.col("_prev_in_blk").isNull(), F.col("_in_present")).otherwise(
        F.col("_prev_in_blk") == F.lit(_INDEX))
    joined = rows.join(carried, [*KEY, _BLK]).withColumn("_present_before", present_before)
    failed = ~F.col("_valid") | ((op == F.lit("update")) & ~F.col("_present_before"))
    joined = joined.withColumn("failed", failed)
    ok_so_far = F.sum((~F.col("failed")).cast("long")).over(in_block.rowsBetween(_UNBOUNDED, Window.currentRow))
    status = (F.when(F.col("failed"), F.lit("failed"))
              .when(op == F.lit("index"), F.when(F.col("_present_before"), F.lit("updated"))
                    .otherwise(F.lit("created")))
              .when(op == F.lit("update"), F.lit("updated"))
              .otherwise(F.when(F.col("_present_before"), F.lit("deleted")).otherwise(F.lit("not_found"))))
    message = (F.when(~F.col("failed"), F.lit(None).cast("string"))
               .when(~op.isin("index", "update", "delete"), F.concat(F.lit("unknown operation "), op))
               .when(~F.col("_valid"), F.lit("source is not a valid JSON object"))
               .otherwise(F.lit("document not found")))
    version = F.when(~F.col("failed"), F.col("_version_before") + ok_so_far)
    return joined.select("seq", "op", *KEY, "source", "_reset", "_final_reset_seq", "failed", status.alias("status"),
                         message.alias("message"), version.cast("long").alias("version"))


def request_outcomes(snapshot: DataFrame, requests: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Per-action outcomes of a request log as in :func:`apply_requests`, without building the store."""
    return _actions(prepare_snapshot(snapshot), requests, block_size).select(*ACTION_COLUMNS)


def successful_requests(snapshot: DataFrame, requests: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """``(KEY, version, seq, op, object)`` of the requests that did not fail, with the version each one made."""
    return (_actions(prepare_snapshot(snapshot), requests, block_size).where("not failed")
            .select(*KEY, "version", "seq", "op", request_object().alias("object")))


def live_documents(snapshot: DataFrame, requests: DataFrame) -> DataFrame:
    """``KEY`` of the documents that exist after a request log.

    Only a document's last valid whole write or delete decides; contents are not merged.
    """
    op = F.col("op")
    exists = F.when(op == "delete", False).when((op == "index") & json_object(F.col("source")).isNotNull(), True)
    last = (requests.select(*KEY, "seq", exists.alias("_exists")).filter("_exists is not null")
            .groupBy(*KEY).agg(F.max_by("_exists", "seq").alias("_exists")))
    stored = prepare_snapshot(snapshot).select(*KEY, (~F.col("deleted")).alias("_stored"))
    return stored.join(last, KEY, "full").filter(F.coalesce("_exists", "_stored")).select(*KEY)


def field_types(store: DataFrame) -> DataFrame:
    """``(doc_index, doc_type, field, json_type, documents)``: the top-level fields of stored documents by JSON type."""
    written = F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0)
    json_type = (F.when(written == "STRING", "string").when(written == "BOOLEAN", "boolean").when(written == "OBJECT", "object")
                 .when(written == "ARRAY", "array").when(written == "VOID", "null").otherwise("number"))
    fields = store.select("doc_index", "doc_type", F.explode(json_object(F.col("source"))).alias("field", "value"))
    return (fields.groupBy("doc_index", "doc_type", "field", json_type.alias("json_type"))
            .agg(F.count(F.lit(1)).alias("documents")))


def merge_patches(base: DataFrame, patches: DataFrame) -> DataFrame:
    """Overlay patch fields on base objects, field by field.

    ``base`` has ``KEY``, ``_base`` (``MAP<STRING, VARIANT>``) and any other
    columns, one row per document; ``patches`` has ``KEY``, ``seq`` and
    ``_obj``, for documents of ``base`` only.  Per field, the non-null value
    of the latest patch wins, else the base value stays.
    Returns ``base`` with ``_merged`` in place of ``_base``.
    """
    others = [c for c in base.columns if c not in (*KEY, "_base")]
    patch_fields = (patches.select(*KEY, "seq", F.explode("_obj").alias("field", "value"))
                    .filter(~F.is_variant_null("value"))
                    .groupBy(*KEY, "field").agg(F.max_by("value", "seq").alias("_patch")))
    # The other columns go with the fields, so that the documents need no second read to be joined again.
    base_fields = base.select(*KEY, *others, F.explode_outer("_base").alias("field", "_old"))
    entry = F.when(F.col("field").isNotNull(), F.struct("field", F.coalesce("_patch", "_old").alias("value")))
    return (base_fields.join(patch_fields, [*KEY, "field"], "full")
            .select(*KEY, *others, entry.alias("_entry"))
            .groupBy(*KEY).agg(*[F.first(c, ignorenulls=True).alias(c) for c in others],
                               F.map_from_entries(F.collect_list("_entry")).alias("_merged")))


def apply_requests(snapshot: DataFrame, requests: DataFrame,
                   block_size: int = DEFAULT_BLOCK) -> Applied:
    """Apply an ordered request log to a document store.

    ``snapshot``: ``(doc_index, doc_type, doc_id, version, source)``; copies
    of a document are allowed.  ``requests``: ``(seq, op, doc_index,
    doc_type, doc_id, source)``.  Returns per-action outcomes
    ``(seq, op, KEY, status, failed, message, version)`` and the final store
    ``(KEY, version, source, last_seq)``.
    """
    # Outcomes feed the store, the patches and the report: compute them once.
    acts = materialize(_actions(prepare_snapshot(snapshot), requests, block_size))

    final_reset = F.col("_reset") & (F.col("seq") == F.col("_final_reset_seq"))
    after_reset = F.col("_final_reset_seq").isNull() | (F.col("seq") > F.col("_final_reset_seq"))
    patches_last = (F.col("op") == F.lit("update")) & ~F.col("failed") & after_reset
    applied = acts.select(*KEY, "seq", F.lit(True).alias("_requested"), patches_last.alias("_patched"),
                          (~F.col("failed")).cast("long").alias("_ok"),
                          F.when(final_reset, F.struct("op", "source")).alias("_reset"))
    # One grouping brings a document's stored copies and its requests together.
    stored = stored_rows(snapshot).select(*KEY, F.struct("version", "source", "deleted", "last_seq").alias("_stored"))
    per_doc = applied.unionByName(stored, allowMissingColumns=True).groupBy(*KEY).agg(
        F.first("_stored", ignorenulls=True).alias("_stored"),
        F.first("_reset", ignorenulls=True).alias("_reset"),
        F.max("_requested").alias("_requested"),
        F.max("_patched").alias("_patched"),
        F.sum("_ok").alias("_n_ok"),
        F.max("seq").alias("last_seq"))
    untouched = F.col("_requested").isNull()
    present = F.when(F.col("_reset").isNull(), F.coalesce(~F.col("_stored.deleted"), F.lit(False))).otherwise(
        F.col("_reset.op") == F.lit("index"))
    documents = per_doc.select(
        *KEY, untouched.alias("_untouched"), F.coalesce("_patched", F.lit(False)).alias("_patched"),
        F.when(untouched, F.col("_stored.version"))
        .otherwise(F.coalesce(F.col("_stored.version"), F.lit(0)) + F.col("_n_ok")).alias("version"),
        F.when(F.col("_reset").isNull(), F.col("_stored.source")).otherwise(F.col("_reset.source")).alias("_whole"),
        F.coalesce("last_seq", "_stored.last_seq").alias("last_seq"),
        F.when(untouched, F.col("_stored.deleted")).otherwise(~present).alias("deleted"))
    # Only patched documents are taken apart; the others keep their last whole object.
    whole = documents.filter(~F.col("_patched")).select(
        *KEY, "version", F.when(F.col("_untouched"), F.col("_whole"))
        .when(~F.col("deleted"), object_text(json_object(F.col("_whole")))).alias("source"), "last_seq", "deleted")
    merged = merge_patches(
        documents.filter("_patched").select(*KEY, "version", "last_seq", "deleted", json_object(F.col("_whole")).alias("_base")),
        acts.filter(patches_last).select(*KEY, "seq", request_object().alias("_obj")))
    state = whole.unionByName(merged.select(*KEY, "version", object_text(F.col("_merged")).alias("source"), "last_seq", "deleted"))
    store = state.filter(~F.col("deleted")).drop("deleted")
    actions = acts.select(*ACTION_COLUMNS)
    return Applied(actions=actions, store=store, state=state)


def index_documents(snapshot: DataFrame, requests: DataFrame) -> DataFrame:
    """Whole-document writes only: per document the last valid object wins.

    One row per document with at least one valid request; the version rises
    by one per valid request from the stored version (0 if new).  A grouped
    ``max_by`` per document, combined map-side.
    """
    reqs = requests.select("seq", *KEY, json_object(F.col("source")).alias("_obj")).filter(
        F.col("_obj").isNotNull())
    per_doc = reqs.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_n"), F.max_by("_obj", "seq").alias("_obj"))
    snap = prepare_snapshot(snapshot).select(*KEY, F.col("version").alias("_v0"))
    return (per_doc.join(snap, KEY, "left")
            .select(*KEY, (F.coalesce("_v0", F.lit(0)) + F.col("_n")).alias("version"), "_obj"))


def person_record(obj: Column) -> tuple[Column, Column]:
    """``(name, age)`` of a person object.

    ``name`` is the JSON name as text (null if missing); ``age`` is the JSON
    age when it is an integral number or a string of decimal digits, as INT.
    """
    age = obj.getItem("age")
    age_type = F.schema_of_variant(age)
    age_text = F.try_variant_get(age, "$", "string")
    integral = age_type.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | age_type.rlike(r"^DECIMAL\(\d+,0\)$")
    age_value = (F.when(integral, F.try_variant_get(age, "$", "int"))
                 .when((age_type == F.lit("STRING")) & age_text.rlike("^[0-9]+$"), age_text.try_cast("int")))
    name = F.try_variant_get(obj.getItem("name"), "$", "string")
    return name, age_value


def update_documents(snapshot: DataFrame, patches: DataFrame) -> DataFrame:
    """Patches only, against the stored documents: ``(KEY, version, source)``.

    A patch to a document missing from the store, or one that is not a valid
    JSON object, fails; documents with at least one successful patch are
    returned with their merged object and raised version.
    """
    snap = prepare_snapshot(snapshot).filter(~F.col("deleted"))
    ok = (patches.select("seq", *KEY, json_object(F.col("source")).alias("_obj"))
          .filter(F.col("_obj").isNotNull())
          .join(snap.select(*KEY), KEY, "left_semi"))
    counts = ok.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_n"))
    base = (snap.join(counts, KEY)
            .select(*KEY, (F.col("version") + F.col("_n")).alias("version"),
                    json_object(F.col("source")).alias("_base")))
    merged = merge_patches(base, ok)
    return merged.select(*KEY, "version", object_text(F.col("_merged")).alias("source"))


def delete_documents(snapshot: DataFrame, deletes: DataFrame) -> DataFrame:
    """Stored documents that no delete request targets, unchanged."""
    live = prepare_snapshot(snapshot).filter(~F.col("deleted")).drop("deleted")
    return live.join(deletes.select(*KEY), KEY, "left_anti")


def get_documents(store: DataFrame, lookups: DataFrame) -> DataFrame:
    """One row per distinct lookup key: ``found``, ``version``, ``source``."""
    wanted = lookups.select(*KEY).distinct()
    hits = store.select(*KEY, "version", "source", F.lit(True).alias("_hit"))
    return (wanted.join(hits, KEY, "left")
            .select(*KEY, F.coalesce("_hit", F.lit(False)).alias("found"), "version", "source"))


def count_documents(store: DataFrame, index: str, doc_type: str) -> DataFrame:
    """Exactly one row: the number of stored documents of ``index``/``doc_type``."""
    return (store.filter((F.col("doc_index") == F.lit(index)) & (F.col("doc_type") == F.lit(doc_type)))
            .agg(F.count(F.lit(1)).alias("count")))


def count_by_type(store: DataFrame) -> DataFrame:
    """Live documents per ``(doc_index, doc_type)``."""
    return store.groupBy("doc_index", "doc_type").agg(F.count(F.lit(1)).alias("count"))


def initial_state(snapshot: DataFrame) -> DataFrame:
    """A stored snapshot as a state to apply logs to: no tombstones, nothing applied yet."""
    return prepare_snapshot(snapshot).withColumn("last_seq", F.lit(None).cast("long"))


def bulk_summary(report: DataFrame) -> DataFrame:
    """Exactly one row: totals of a per-action report and whether any failed."""
    return report.agg(F.count(F.lit(1)).alias("actions"),
                      F.count(F.when(F.col("status") == F.lit("failed"), 1)).alias("failures"),
                      F.count(F.when(F.col("status") == F.lit("not_found"), 1)).alias("not_found")
                      ).withColumn("has_failures", F.col("failures") > F.lit(0))


def apply_to_state(previous: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply a batch of requests to a stored state that records ``last_seq``.

    The state holds live documents and tombstones.  Requests at or below a
    document's ``last_seq`` were applied before and are skipped, so a
    replayed micro-batch changes nothing.  Returns the new state and the
    per-action outcomes.
    """
    latest = previous.agg(F.max("last_seq")).first()[0]
    # Requests arrive in order, so that only a replay has some that must be looked up in the state.
    if latest is not None and not batch.filter(F.col("seq").isNull() | (F.col("seq") <= latest)).isEmpty():
        applied_before = previous.select(*KEY, F.col("last_seq").alias("_applied"))
        batch = (batch.join(applied_before, KEY, "left")
                 .filter(F.col("_applied").isNull() | (F.col("seq") > F.col("_applied"))).drop("_applied"))
    result = apply_requests(previous, batch)
    return result.state.select(*STORE_COLUMNS, "deleted", "last_seq"), result.actions
