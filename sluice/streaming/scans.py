"""Running counts, sums and folds on streams, without a task per key.

A micro-batch is scanned in blocks, as a table is (:mod:`sluice.operators.keyed`), on top
of each key's totals so far.  The totals live in a state table, of which the batch
rewrites the buckets of its own keys.  A key that holds much of a batch spreads
over many tasks.

Each micro-batch must hold rows later in the ordering than the previous ones;
:mod:`sluice.sources.ordered` guarantees it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.operators import keyed
from sluice.streaming.state_tables import apply_epoch, start_state, state_before


@dataclass
class Scan:
    """A scan that can go on from totals.

    ``totals`` aggregates rows and ``merged`` earlier and later totals of a key, under
    the same names; ``run(rows, carried)`` is the scan itself.
    """

    keys: list[str]
    totals: Callable[[], list[Column]]
    merged: Callable[[], list[Column]]
    run: Callable[[DataFrame, DataFrame], DataFrame]


def counting(key: str, order: list[str], out: str, block_size: int = keyed.DEFAULT_BLOCK) -> Scan:
    """The number of the key's rows so far."""
    return Scan([key], lambda: [F.count(F.lit(1)).alias("_bcount")], lambda: [F.sum("_bcount").alias("_bcount")],
                lambda rows, carried: keyed.running_count(rows, [key], order, out, block_size, carried))


def folding_readings() -> Scan:
    """:func:`sluice.operators.keyed.rolling_reduce` of readings by id."""
    return Scan(["id"], lambda: [F.count(F.lit(1)).alias("_bcount"), F.min_by("timestamp", "seq").alias("_bfirst"), F.min("seq").alias("_from")],
                lambda: [F.sum("_bcount").alias("_bcount"), F.min_by("_bfirst", "_from").alias("_bfirst"), F.min("_from").alias("_from")],
                lambda rows, carried: keyed.rolling_reduce(rows, carried=carried.drop("_from")))


def levels(start: float) -> Scan:
    """:func:`sluice.operators.keyed.running_level` of steps by sensor."""
    return Scan(["sensor_id"], lambda: [F.sum(F.col("step").cast("decimal(38,18)")).alias("_bsum")],
                lambda: [F.sum("_bsum").cast("decimal(38,18)").alias("_bsum")],
                lambda rows, carried: keyed.running_level(rows, start, carried=carried))


def continue_scan(batch: DataFrame, epoch: int, scan: Scan, root: str) -> DataFrame:
    """Scan a micro-batch after all earlier ones; stores and returns its rows.

    A repeated micro-batch gives the same rows again and counts once.
    """
    spark, computed = batch.sparkSession, batch.groupBy(*scan.keys).agg(*scan.totals())
    state, added, out = f"{root}/totals", f"{root}/added/epoch={epoch}", f"{root}/rows/epoch={epoch}"
    # Stored, since several steps need them and each would compute the batch again from its source.
    computed.write.mode("overwrite").parquet(added)
    totals = spark.read.schema(computed.schema).parquet(added)
    start_state(totals.limit(0), state, scan.keys)
    rows = scan.run(batch, state_before(totals, state, epoch))
    rows.write.mode("overwrite").parquet(out)
    apply_epoch(totals, state, epoch, lambda current: current.unionByName(totals).groupBy(*scan.keys).agg(*scan.merged()))
    return spark.read.schema(rows.schema).parquet(out)
