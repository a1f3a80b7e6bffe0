"""Connected components of a graph held in a DataFrame.

Alternates the large-star and small-star steps: each rewires edges towards the
smallest neighbour until every component is one star.  Every step is a
combinable minimum and a join, so no vertex's edges meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.session import materialize


def _toward_smallest(edges: DataFrame, keep_larger: bool) -> DataFrame:
    smallest = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    joined = edges.join(smallest, "u")
    if keep_larger:
        return joined.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    hooked = joined.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return hooked.union(smallest.select("u", F.col("m").alias("v")))


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (id, component) for every id in ``links`` (a, b).

    ``component`` is the smallest id reachable.  Repeated and reversed links
    and links of an id with itself change nothing; no links, no rows.
    """
    edges = materialize(links.where("a != b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    state = None
    while True:
        both_ways = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _toward_smallest(both_ways, keep_larger=True).distinct()
        edges = materialize(_toward_smallest(large, keep_larger=False).where("u != v").distinct())
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    roots = edges.select("v").distinct().select(F.col("v").alias("id"), F.col("v").alias("component"))
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(roots)
