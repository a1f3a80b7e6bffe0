"""Merkle manifest of a corpus: one root hash that vouches for every document, with a proof for each.

Every document is a leaf.  The leaves of a language form a binary tree in doc_id order,
and the trees' roots form one more tree in language order.  Each level is an equijoin of
nodes with the places of their siblings; nodes at even places then give the parents.
Proofs are handed down from the root, so each level's rows are read once.

Hashes are SHA-256 over the concatenated lower-case hex text of their inputs.

Equal doc_ids are ordered by their leaves.  A null doc_id comes first, and so does the
null language.  An empty table has an empty manifest.  Other columns of the table
play no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.session import new_path
from sluice.sources.tables import read_table

LEAF_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
# Spark numbers the rows of one partition in so many low bits.
ROW_BITS = 33
# Proofs are stored after so many levels, which keeps the plans of tall trees small.
LEVELS_PER_PLAN = 3


def hex_text(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def parent_hash(*children: Column) -> Column:
    """The digest (32 bytes) of one or two child digests."""
    return F.unhex(F.sha2(F.concat(*map(hex_text, children)), 256))


def leaf_hash(values: list[Column]) -> Column:
    """The digest of a row: every value's length in bytes, a colon and its text; ``-`` stands for null."""
    texts = [value.cast("string") for value in values]
    fields = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.unhex(F.sha2(F.concat(*fields), 256))


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared work folder.

    A checkpoint would pass on what the optimizer knows of the columns, which doubles with every level.
    """
    path = new_path(df.sparkSession, "manifest")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def number_leaves(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``tree`` (a number per group, ascending like ``group``), ``place`` (0, 1, ... in the group) and ``size`` (its rows).

    Rows are sorted over the whole cluster and counted per partition, so a group
    that holds most of the rows takes many tasks.
    """
    # Stored first: a sort by ranges reads its input twice.
    ordered = stored(stored(rows).repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                          .withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", ROW_BITS)
    inside = Window.partitionBy("_group")
    earlier = inside.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = (ordered.groupBy(F.col(group).alias("_group"), part.alias("_part"))
            .agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
            .select("_group", "_part", F.min("_first").over(inside).alias("tree"), F.sum("_n").over(inside).alias("size"),
                    (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift")))
    return (ordered.join(runs, (part == F.col("_part")) & F.col(group).eqNullSafe(F.col("_group")))
            .withColumn("place", F.col("_at") + F.col("_shift")).drop("_at", "_group", "_part", "_shift"))


def build_levels(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All levels from the leaves up, each node with its ``sibling``, and the roots.

    ``nodes`` has tree, place, size and hash; more columns stay with the leaves.  The
    root of a small tree passes unchanged through the levels that larger trees need.
    """
    nodes = stored(nodes)
    largest = nodes.agg(F.max("size")).first()[0] or 1
    levels = []
    while largest > 1:
        siblings = nodes.select("tree", F.col("place").bitwiseXOR(F.lit(1)).alias("place"), F.col("hash").alias("sibling"))
        level = stored(nodes.join(siblings.hint("merge"), ["tree", "place"], "left"))
        levels.append(level)
        joined = (F.when(F.col("size") == 1, F.col("hash")).when(F.col("sibling").isNull(), parent_hash(F.col("hash")))
                  .otherwise(parent_hash(F.col("hash"), F.col("sibling"))))
        nodes = level.where("place % 2 = 0").select("tree", F.shiftright("place", 1).alias("place"),
                                                    F.shiftright(F.col("size") + 1, 1).alias("size"), joined.alias("hash"))
        largest = (largest + 1) // 2
    return levels, nodes


def hand_down(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The leaves with the proofs of their trees' roots extended to them.

    ``roots`` has tree, ``siblings`` and ``path``; its other columns reach every leaf too.
    ``siblings`` lists the digests to join on the way up, null where a node stands
    alone; the lowest bits of ``path`` say on which side the leaf's branch stands.
    """
    below = roots.withColumn("place", F.lit(0).cast("long"))
    given = [c for c in roots.columns if c not in ("tree", "siblings", "path")]
    for depth, level in enumerate(reversed(levels)):
        if depth and depth % LEVELS_PER_PLAN == 0:
            below = stored(below)
        above = below.select(F.col("tree").alias("_tree"), F.col("place").alias("_place"), F.col("siblings").alias("_siblings"),
                             F.col("path").alias("_path"), *given)
        own = [c for c in level.columns if c != "sibling"]
        root = F.col("size") == 1
        below = level.join(above.hint("merge"), (F.col("tree") == F.col("_tree")) & (F.shiftright("place", 1) == F.col("_place"))).select(
            *own, *given,
            F.when(root, F.col("_siblings")).otherwise(F.concat(F.array("sibling"), "_siblings")).alias("siblings"),
            F.when(root, F.col("_path")).otherwise(F.col("_path") * 2 + F.col("place") % 2).alias("path"))
    return below


def manifest(leaves: DataFrame) -> DataFrame:
    """Add ``subroot``, ``root``, ``siblings`` and ``path`` to leaves (lang, doc_id, hash and any more columns)."""
    numbered = stored(number_leaves(leaves, "lang", ["doc_id", "hash"]))
    levels, subroots = build_levels(numbered)
    subroots = subroots.select(F.lit(0).alias("all"), F.col("tree").alias("language_tree"), "hash")
    top = stored(number_leaves(subroots, "all", ["language_tree"]))
    top_levels, root = build_levels(top)
    start = root.select("tree", F.col("hash").alias("root"), F.array().cast("array<binary>").alias("siblings"), F.lit(0).cast("long").alias("path"))
    if not top_levels:
        proven = top.join(start, "tree")
    else:
        proven = hand_down(top_levels, start)
    proven = stored(proven.select(F.col("language_tree").alias("tree"), F.col("hash").alias("subroot"), "root", "siblings", "path"))
    return hand_down(levels, proven) if levels else numbered.join(proven, "tree")


def folded_root(leaf: Column, siblings: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    def join(node: Column, sibling: Column) -> Column:
        digest = (F.when(sibling.isNull(), parent_hash(node["hash"])).when(node["path"] % 2 == 0, parent_hash(node["hash"], sibling))
                  .otherwise(parent_hash(sibling, node["hash"])))
        return F.struct(digest.alias("hash"), F.shiftright(node["path"], 1).alias("path"))

    return F.aggregate(siblings, F.struct(leaf.alias("hash"), path.alias("path")), join, lambda node: node["hash"])


def proof_hash(siblings: Column) -> Column:
    """Lower-case hex digest of a proof's siblings."""
    return F.sha2(F.array_join(F.transform(siblings, hex_text), ""), 256)


def verified_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of ``documents``, and whether it exposes a change to ``n_chars`` in about every seventh row."""
    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    # As a decimal, so that the largest count has a successor too.
    claimed = F.when(changed, F.col("n_chars").cast("decimal(20)") + 1).otherwise(F.col("n_chars"))
    docs = read_table(spark, tables_dir, "documents")
    leaves = docs.select("doc_id", "lang", leaf_hash([F.col(c) for c in LEAF_COLUMNS]).alias("hash"),
                         F.when(changed, leaf_hash([claimed if c == "n_chars" else F.col(c) for c in LEAF_COLUMNS])).alias("changed"))
    folded = folded_root(F.coalesce("changed", "hash"), F.col("siblings"), F.col("path"))
    proven = manifest(leaves).select("doc_id", "hash", "subroot", "root", proof_hash(F.col("siblings")).alias("proof_sha256"),
                                     F.explode(F.array(folded)).alias("folded"))
    return proven.select("doc_id", hex_text(F.col("hash")).alias("leaf"), hex_text(F.col("subroot")).alias("subroot"),
                         hex_text(F.col("root")).alias("root"), "proof_sha256", hex_text(F.col("folded")).alias("folded_root"),
                         (F.col("folded") == F.col("root")).alias("verified"))
