"""Every state that stored documents went through under an ordered request log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators.documents import KEY, json_object, object_text, prepare_snapshot, successful_requests
from sluice.operators.keyed import DEFAULT_BLOCK, blocked_scan, running_sum
from sluice.session import materialize


def document_history(snapshot: DataFrame, requests: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """``(KEY, version, source, from_seq, to_seq)``: one row per document and version at which it was present.

    A state lasts from the request ``from_seq`` (null for the snapshot's) up to, not including, the
    document's next successful request ``to_seq`` (null if it still stands).

    A whole write begins a new life of a document, and patches change fields within it.  Each
    field is carried forward on its own, in blocks of versions, so a document with very
    many patches spreads over tasks.
    """
    done = materialize(successful_requests(snapshot, requests, block_size))
    stored = prepare_snapshot(snapshot).where("not deleted").select(
        *KEY, "version", F.lit(None).cast("long").alias("seq"), F.lit("index").alias("op"), json_object(F.col("source")).alias("object"))
    whole = F.when(F.col("op") == "index", 1).otherwise(0)
    states = materialize(running_sum(stored.unionByName(done.where("op != 'delete'")), KEY, ["version"], whole, "life", block_size))

    names = (states.select(*KEY, "life", F.explode(F.map_keys("object")).alias("name"))
             .groupBy(*KEY, "life").agg(F.collect_set("name").alias("names")))
    cells = states.join(names, [*KEY, "life"]).select(*KEY, "life", "version", "op", "object", F.explode("names").alias("name"))
    given = F.try_element_at("object", F.col("name"))
    # A null in a patch changes nothing; in a whole document it is a value.
    cells = cells.select(*KEY, "life", "version", "name", F.when((F.col("op") == "index") | ~F.is_variant_null(given), given).alias("value"))

    def prefix(earlier, _upto):
        return [F.last("_last", ignorenulls=True).over(earlier).alias("_before")]

    def inner(_earlier, upto):
        return [F.last("value", ignorenulls=True).over(upto).alias("_in_block")]

    last = F.max_by("value", F.when(F.col("value").isNotNull(), F.col("version"))).alias("_last")
    filled = blocked_scan(cells, [*KEY, "life", "name"], ["version"], [last], prefix, inner,
                          [F.coalesce("_in_block", "_before").alias("_value")], block_size)
    objects = filled.where("_value is not null").groupBy(*KEY, "version").agg(
        F.map_from_entries(F.collect_list(F.struct("name", "_value"))).alias("fields"))
    # Every successful request raises the version by one.
    ends = done.select(*KEY, (F.col("version") - 1).alias("version"), F.col("seq").alias("to_seq"))
    source = object_text(F.coalesce("fields", F.create_map().cast("map<string,variant>")))
    return (states.select(*KEY, "version", F.col("seq").alias("from_seq")).join(objects, [*KEY, "version"], "left")
            .join(ends, [*KEY, "version"], "left").select(*KEY, "version", source.alias("source"), "from_seq", "to_seq"))
