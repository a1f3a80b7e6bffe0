"""Near-duplicate documents by SetSketch registers, verified on whole shingle sets.

1. Every text becomes its set of five-word shingles and a sketch of that set:
   per register the smallest of exponential draws, cut to an exponentially
   spaced integer.  Equal sets form one class, so copies are compared once.
2. Classes that share a band of registers are candidates.
3. A maximum-likelihood estimate from both sketches drops hopeless pairs.
4. The rest is confirmed on the full sets; links join into components.

Candidates come in two rounds, both linear in the size of a group of near copies.
First every member of a bucket meets two members of it: the one most like the
others and the smallest.  A link between two members that share nothing outside
the smallest is settled by that, as both are then linked with it.  So in the
second round a member that is still apart looks for partners only through its
rarest shingles, as many as the overlap that a link demands leaves open.
No link between members of one bucket is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.components import connected_components
from sluice.llm.wordhash import shingle_hashes, word_hashes
from sluice.session import materialize, new_path
from sluice.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
# Documents at the threshold share no band in 5 of a million cases.
BANDS = 32
BAND_REGISTERS = 4
REGISTERS = BANDS * BAND_REGISTERS
# Registers grow with log_SPACING of a set's size; RATE shifts them so that small sets do not reach 0.
SPACING = 1.001
RATE = 20.0
LARGEST_REGISTER = 2**16 - 1
# An estimate has a standard deviation of at most 0.05; pairs this far below the threshold cannot be links.
ESTIMATE_MARGIN = 0.2
MULTIPLIERS = np.random.default_rng(5).integers(1, 2**63, (REGISTERS, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(words: np.ndarray) -> np.ndarray:
    return np.unique(shingle_hashes(words, SHINGLE_WORDS))


def sketch(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers of a non-empty set of 64-bit hashes; sketches of unions are elementwise maxima."""
    smallest = np.full(REGISTERS, 2**64 - 1, np.uint64)
    for start in range(0, len(shingles), 1024):
        smallest = np.minimum(smallest, (MULTIPLIERS * shingles[None, start: start + 1024]).min(axis=1))
    draws = -np.log1p(-(smallest.astype(np.float64) + 0.5) / 2.0**64 * (1 - 2**-53)) / RATE
    return np.clip(np.floor(1 - np.log(draws) / np.log(SPACING)), 0, LARGEST_REGISTER).astype("<u2")


def estimated_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of sketch pairs (rows), given both set sizes."""
    above = (a > b).sum(axis=1)[:, None]
    below = (a < b).sum(axis=1)[:, None]
    equal = REGISTERS - above - below
    share_a = (size_a / (size_a + size_b))[:, None]
    share_b = 1 - share_a
    grid = np.linspace(0, 1, 65)[None, :] * np.minimum(share_a / share_b, share_b / share_a)

    def exceeds(x: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-np.clip(x, 0, 1) * (SPACING - 1) / SPACING) / np.log(SPACING), 1e-12, 1)

    p_above, p_below = exceeds(share_a - share_b * grid), exceeds(share_b - share_a * grid)
    likelihood = above * np.log(p_above) + below * np.log(p_below)
    likelihood += equal * np.log(np.clip(1 - p_above - p_below, 1e-12, 1))
    return np.take_along_axis(grid, likelihood.argmax(axis=1)[:, None], axis=1)[:, 0]


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for start in range(0, whole.num_rows, 1000):
            batch = whole.slice(start, 1000)
            words, bounds = word_hashes(batch.column(1))
            sizes, prints, registers = [], [], []
            for low, high in zip(bounds[:-1], bounds[1:], strict=True):
                shingles = shingle_set(words[low:high])
                sizes.append(len(shingles))
                weighted = shingles * (shingles >> np.uint64(7) | np.uint64(1))
                prints.append(np.array([shingles.sum(dtype=np.uint64), weighted.sum(dtype=np.uint64)]).tobytes())
                registers.append(sketch(shingles).tobytes() if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()),
                 pa.array(registers, pa.binary())], ["doc_id", "n_shingles", "fingerprint", "registers"])


def _set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for start in range(0, whole.num_rows, 500):
            batch = whole.slice(start, 500)
            words, bounds = word_hashes(batch.column(1))
            sets = [shingle_set(words[low:high]).view(np.int64) for low, high in zip(bounds[:-1], bounds[1:], strict=True)]
            offsets = np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int32)
            values = pa.array(np.concatenate(sets) if sets else np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(offsets), values)], ["id", "shingles"])


def _likely_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u2").reshape(-1, REGISTERS) for c in ("reg_a", "reg_b"))
        sizes = [batch.column(c).to_numpy().astype(np.float64) for c in ("n_a", "n_b")]
        keep = np.concatenate([
            estimated_similarity(a[i: i + 4096], b[i: i + 4096], sizes[0][i: i + 4096], sizes[1][i: i + 4096])
            for i in range(0, batch.num_rows, 4096)]) >= SIMILARITY_PERCENT / 100 - ESTIMATE_MARGIN
        yield batch.select(["a", "b"]).filter(pa.array(keep))


def _confirmed(pairs: DataFrame, classes: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    sides = pairs
    for side in ("a", "b"):
        sides = sides.join(classes.select(F.col("id").alias(side), F.col("registers").alias(f"reg_{side}"),
                                          F.col("n_shingles").alias(f"n_{side}")), side)
    likely = materialize(sides.where("100 * least(n_a, n_b) >= %d * greatest(n_a, n_b)" % SIMILARITY_PERCENT)
                         .mapInArrow(_likely_batches, "a long, b long"))
    for side in ("a", "b"):
        likely = likely.join(sets.select(F.col("id").alias(side), F.col("shingles").alias(f"set_{side}")), side)
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return (likely.select("a", "b", shared.alias("shared"), (F.size("set_a") + F.size("set_b")).alias("total"))
            .where(F.col("shared") * 100 >= (F.col("total") - F.col("shared")) * SIMILARITY_PERCENT).select("a", "b"))


def _with_centres(buckets: DataFrame) -> DataFrame:
    """Set ``weight``, how often a member meets others, and per bucket ``central``, the heaviest member, and ``smallest``."""
    weights = buckets.groupBy("id").agg(F.sum("members").alias("weight"))
    buckets = buckets.join(weights, "id")
    centres = buckets.groupBy("key").agg(F.max(F.struct("weight", "id")).alias("central"), F.min(F.struct("n_shingles", "id")).alias("smallest"))
    return buckets.join(centres.select("key", F.col("central.id").alias("central"), "smallest"), "key").select(
        "key", "id", "n_shingles", "weight", "central", "smallest")


def _centre_pairs(buckets: DataFrame) -> DataFrame:
    return (buckets.select("id", F.explode(F.array("central", "smallest.id")).alias("centre")).where("id != centre")
            .select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")).distinct())


def _remaining_pairs(buckets: DataFrame, components: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of different components that may be linked although no centre joined them.

    Of two such members of a bucket, one at least is outside the bucket's main component; that
    one searches.  Two linked sets a and b share at least 3/7 of |a| + |b|.  If ``found`` of a's
    shingles occur elsewhere, the rarest found - 3/7 (|a| + |b|) + 1 of them thus include one of
    b's, and the other way round.  So each shingle, by its place in that order, serves partners
    of up to ``most`` shingles.
    """
    labels = materialize(buckets.drop("central").join(components, "id", "left").withColumn("component", F.coalesce("component", "id")))
    main = (labels.groupBy("key", "component").agg(F.count("*").alias("members"), F.sum("weight").alias("weight"))
            .groupBy("key").agg(F.count("*").alias("parts"), F.max(F.struct("members", "weight", "component")).alias("main")).where("parts > 1"))
    mixed = labels.join(main.select("key", F.col("main.component").alias("main")), "key")
    members = materialize(mixed.groupBy("id", "component", "n_shingles").agg(
        F.max(F.expr("component != main")).alias("searches"), F.min(F.expr("if(component != main, smallest.n_shingles, null)")).alias("least")))
    holders = sets.join(members, "id").select("id", "component", "n_shingles", "searches", "least", F.explode("shingles").alias("shingle"))
    shared = (holders.groupBy("shingle").agg(F.count("*").alias("holders"), F.max("searches").alias("searched"),
                                             F.min("component").alias("first"), F.max("component").alias("last"))
              .where("searched and first < last").select("shingle", "holders"))
    search = Window.partitionBy("id")
    rarest = materialize(
        holders.join(shared, "shingle")
        .withColumn("place", F.row_number().over(search.orderBy("holders", "shingle"))).withColumn("found", F.count("*").over(search))
        .withColumn("most", F.expr(f"(found - place + 1) * {100 + SIMILARITY_PERCENT} div {SIMILARITY_PERCENT} - n_shingles"))
        .where(f"most >= coalesce(least, 0) and 100 * most >= {SIMILARITY_PERCENT} * n_shingles")
        .select("id", "component", "n_shingles", "searches", "most", "shingle"))
    partners = rarest.drop("searches").toDF("partner", "other", "size", "limit", "shingle")
    return (rarest.where("searches").join(partners, "shingle").where("component != other and size <= most and n_shingles <= limit")
            .select(F.least("id", "partner").alias("a"), F.greatest("id", "partner").alias("b")).distinct())


def near_duplicate_components(docs: DataFrame) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text, ...): doc_id, n_shingles, component_id, kept.

    Texts are lower-cased (A-Z); words are split at ASCII white space.  A text
    with fewer than five words has its whole sequence as its one shingle.  Null,
    empty and blank texts have no shingles and stay alone.  Documents are linked
    if their sets have a Jaccard similarity of 0.75 or more; ``component_id`` is
    the smallest doc_id reachable and ``kept`` marks that document.  Further
    columns of ``docs`` play no part; no documents, no rows.
    """
    spark = docs.sparkSession
    path = new_path(spark, "sketches")
    docs.select("doc_id", "text").mapInArrow(
        _sketch_batches, "doc_id long, n_shingles long, fingerprint binary, registers binary").write.parquet(path)
    sketches = spark.read.parquet(path)
    copies = ["n_shingles", "fingerprint"]
    classes = materialize(sketches.where("n_shingles > 0").groupBy(*copies).agg(
        F.min("doc_id").alias("id"), F.first("registers").alias("registers")))

    width = 2 * BAND_REGISTERS
    bands = classes.select("id", "n_shingles", F.explode(F.array(*(
        F.xxhash64(F.lit(k), F.substring("registers", k * width + 1, width)) for k in range(BANDS)))).alias("key"))
    shared = bands.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    buckets = materialize(_with_centres(materialize(bands.join(shared, "key"))))
    sets = docs.select(F.col("doc_id").alias("id"), "text").join(buckets.select("id").distinct(), "id", "left_semi")
    set_path = new_path(spark, "shingles")
    sets.mapInArrow(_set_batches, "id long, shingles array<long>").write.parquet(set_path)
    sets = spark.read.parquet(set_path)

    components = materialize(connected_components(_confirmed(_centre_pairs(buckets), classes, sets)))
    links = _confirmed(_remaining_pairs(buckets, components, sets), classes, sets)
    joined = components.select(F.col("id").alias("a"), F.col("component").alias("b"))
    components = connected_components(joined.union(links))

    labelled = classes.join(components, "id", "left").select(*copies, F.coalesce("component", "id").alias("component_id"))
    return (sketches.drop("registers").join(labelled, copies, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of the whole ``documents`` table."""
    return near_duplicate_components(read_table(spark, tables_dir, "documents"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of every group of near-duplicates: the one with the smallest doc_id.

    Rows may repeat a doc_id or lack one; a row without one is kept if its whole group has none.
    """
    path = new_path(spark, "numbered")
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = near_duplicate_components(rows.select(F.col("row").alias("doc_id"), "doc.text")).select(F.col("doc_id").alias("row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row")).alias("first")
    kept = groups.join(rows.select("row", "doc.doc_id"), "row").groupBy("component_id").agg(first).select("first.row")
    return rows.join(kept, "row", "left_semi").select("doc.*")
