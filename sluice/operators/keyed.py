"""Keyed running operators: running counts and sums, rolling folds, key_by.

Rolling operators emit one row per input row, in the order given by an
explicit ordering column (``seq``), never by arrival in a partition.

Skew.  A plain ``Window.partitionBy(key)`` sends every row of a key to one
task, so a key holding a third of the data would run in one task.  The
running operators here are exact two-level scans instead:

1. rows are cut into *blocks* of the ordering column (``floor(seq / B)``);
2. a partial aggregation per ``(key, block)`` gives block totals (map-side
   combined, so hot keys shrink before the shuffle);
3. a window over the small table of block totals gives each block's offset;
4. a window per ``(key, block)`` scans the rows inside the block;
5. a join adds each block's offset.

The window in step 4 leaves rows partitioned and sorted as the join in step 5
needs them, so the big input is shuffled once and sorted once; the totals of
step 2 read only the key and order columns and are combined map-side.  A block
holds at most ``B`` ordering values, which bounds the largest task whatever the
key skew.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

DEFAULT_BLOCK = 1 << 20
_BLK = "_blk"


def _key_parts(df: DataFrame, keys: Sequence[str]) -> list[tuple[str, Column]]:
    """Non-null stand-ins for the keys: a filled value and a null flag per key.

    Joining and partitioning on these plain columns matches null keys to each
    other, and keeps the join's output partitioned exactly as the following
    window needs, so no extra shuffle is planned between them.
    """
    parts = []
    for i, key in enumerate(keys):
        dtype = df.schema[key].dataType.typeName()
        if dtype == "string":
            filled = F.coalesce(F.col(key), F.lit(""))
        elif dtype in ("long", "integer", "short", "byte", "double", "float"):
            filled = F.coalesce(F.col(key), F.lit(0).cast(dtype))
        else:
            filled = F.col(key)
        parts.append((f"_k{i}", filled))
        parts.append((f"_n{i}", F.col(key).isNull()))
    return parts


def blocked_scan(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str],
                 block_aggs: Sequence[Column],
                 block_prefix: Callable[[Window, Window], Sequence[Column]],
                 inner: Callable[[Window, Window], Sequence[Column]],
                 outputs: Sequence[Column],
                 block_size: int = DEFAULT_BLOCK, carried: DataFrame | None = None) -> DataFrame:
    """Generic two-level ordered scan per key (see the module docstring).

    ``block_aggs`` are aggregations per ``(keys, block)``.  ``block_prefix``
    receives windows over a key's blocks (all earlier blocks; earlier blocks
    and this one) and returns columns computed on the block table.
    ``inner`` receives windows over a ``(key, block)`` in order (earlier rows
    only; up to and including the current row) and returns columns computed on
    the rows other than their keys.  ``outputs`` are the columns to add to
    ``df``, made from those of ``inner`` and ``block_prefix``.

    ``carried`` holds the totals of earlier rows that are not in ``df``: one row per
    key with the columns of ``block_aggs``.  It joins the block table as a first block.
    """
    keys = list(keys)
    key_parts = _key_parts(df, keys)
    part_names = [name for name, _ in key_parts]
    # The parts stand for the keys until the end, so that no row carries its key twice.
    blocked = df.select(*[c for c in df.columns if c not in keys], *[expr.alias(name) for name, expr in key_parts],
                        F.coalesce(F.floor(F.col(order_cols[0]) / F.lit(block_size)).cast("long"),
                                   F.lit(0).cast("long")).alias(_BLK))
    totals = blocked.groupBy(*part_names, _BLK).agg(*block_aggs)
    if carried is not None:
        first_block = carried.select(*[expr.alias(name) for name, expr in _key_parts(carried, keys)],
                                     F.lit(-(1 << 63)).alias(_BLK), *[c for c in carried.columns if c not in keys])
        totals = totals.unionByName(first_block)
    over_blocks = Window.partitionBy(*part_names).orderBy(_BLK)
    earlier_blocks = over_blocks.rowsBetween(Window.unboundedPreceding, -1)
    upto_block = over_blocks.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prefix = totals.select(*part_names, _BLK, *block_prefix(earlier_blocks, upto_block))
    in_block = Window.partitionBy(*part_names, _BLK).orderBy(*order_cols)
    earlier_rows = in_block.rowsBetween(Window.unboundedPreceding, -1)
    upto_row = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scanned = blocked.select("*", *inner(earlier_rows, upto_row)).join(prefix, [*part_names, _BLK])
    restored = {key: F.when(~F.col(f"_n{i}"), F.col(f"_k{i}")).alias(key) for i, key in enumerate(keys)}
    return scanned.select(*[restored.get(c, F.col(c)) for c in df.columns], *outputs)


def running_sum(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str],
                value: Column, out_col: str, block_size: int = DEFAULT_BLOCK, carried: DataFrame | None = None) -> DataFrame:
    """Inclusive running sum of ``value`` per key in order; nulls add nothing.

    Integral values sum as longs; other values sum as ``DECIMAL(38,18)`` and
    are cast back to double, so the result does not depend on how rows are
    grouped into tasks or blocks.
    """
    probe = df.select(value.alias("_v")).schema["_v"].dataType.typeName()
    exact = probe in ("long", "integer", "short", "byte")
    v = value.cast("long") if exact else value.cast("decimal(38,18)")
    staged = df.withColumn("_v", v)

    def prefix(earlier, _upto):
        return [F.coalesce(F.sum("_bsum").over(earlier), F.lit(0)).alias("_off")]

    def inner(_earlier, upto):
        return [F.sum("_v").over(upto).alias("_in_block")]

    # DECIMAL(36,18) operands keep all 18 fractional digits through the addition.
    width = "long" if exact else "decimal(36,18)"
    total = F.coalesce(F.col("_off"), F.lit(0)).cast(width) + F.coalesce(F.col("_in_block"), F.lit(0)).cast(width)
    # Through text: Spark's direct decimal-to-double cast is not always the
    # nearest double, the JVM's text parser is.
    output = (total if exact else total.cast("string").cast("double")).alias(out_col)
    out = blocked_scan(staged, keys, order_cols, [F.sum("_v").alias("_bsum")],
                       prefix, inner, [output], block_size, carried)
    return out.drop("_v")


def running_count(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str],
                  out_col: str, block_size: int = DEFAULT_BLOCK, carried: DataFrame | None = None) -> DataFrame:
    """1, 2, 3, ... per key in order: the number of rows so far, this one included."""
    def prefix(earlier, _upto):
        return [F.coalesce(F.sum("_bcount").over(earlier), F.lit(0)).alias("_off")]

    def inner(_earlier, upto):
        return [F.row_number().over(upto).alias("_in_block")]

    output = (F.col("_off") + F.col("_in_block")).cast("long").alias(out_col)
    return blocked_scan(df, keys, order_cols, [F.count(F.lit(1)).alias("_bcount")],
                        prefix, inner, [output], block_size, carried)


def rolling_reduce(readings: DataFrame, key: str = "id", order_col: str = "seq",
                   ts_col: str = "timestamp", block_size: int = DEFAULT_BLOCK, carried: DataFrame | None = None) -> DataFrame:
    """Per key, the n-th reading gets timestamp = first timestamp + n - 1.

    This is the fold ``(acc, r) -> (r.id, acc.timestamp + 1, r.temperature)``
    in closed form: a key's first reading passes unchanged; later readings
    keep their own temperature and ignore their own timestamp.
    """
    def prefix(earlier, upto):
        return [F.coalesce(F.sum("_bcount").over(earlier), F.lit(0)).alias("_off"),
                F.first("_bfirst").over(upto).alias("_first_ts")]

    def inner(_earlier, upto):
        return [F.row_number().over(upto).alias("_in_block")]

    rolled = (F.col("_first_ts") + (F.col("_off") + F.col("_in_block")) - F.lit(1)).cast("long").alias("_rolled")
    aggs = [F.count(F.lit(1)).alias("_bcount"), F.min_by(ts_col, order_col).alias("_bfirst")]
    out = blocked_scan(readings, [key], [order_col], aggs, prefix, inner, [rolled], block_size, carried)
    return out.withColumn(ts_col, F.col("_rolled")).drop("_rolled").select(*readings.columns)


def running_level(steps: DataFrame, start: float = 65.0, key: str = "sensor_id",
                  order_col: str = "step_id", step_col: str = "step",
                  block_size: int = DEFAULT_BLOCK, carried: DataFrame | None = None) -> DataFrame:
    """Level = ``start`` + the sum of the non-null steps of the key so far."""
    out = running_sum(steps, [key], [order_col], F.col(step_col), "_sum", block_size, carried)
    return out.withColumn("level", F.lit(start) + F.col("_sum")).drop("_sum")


def resolve_key(df: DataFrame, key: str | int) -> str:
    """A key given as a column name or a 0-based position, as a column name."""
    if isinstance(key, int):
        return df.columns[key]
    if key not in df.columns:
        raise ValueError(f"no column {key!r} in {df.columns}")
    return key


def key_by(df: DataFrame, key: str | int, num_partitions: int | None = None) -> DataFrame:
    """Add a ``key`` column holding the value of the named or numbered column.

    Later keyed work states its own partitioning, so rows are not moved here and a
    hot key stays spread.  ``num_partitions`` hash-partitions by the key now.
    """
    keyed = df.withColumn("key", F.col(resolve_key(df, key)))
    return keyed if num_partitions is None else keyed.repartition(num_partitions, "key")


def keyed_fold(df: DataFrame, key: str, order_col: str,
               fold: Callable[[object, dict], object], out_schema: StructType | str,
               out_col: str = "value", init: Callable[[dict], object] | None = None) -> DataFrame:
    """Fold each key's rows in order with an opaque two-argument function.

    The first row of a key yields ``init(row)`` (default: the row itself
    through ``fold(None, row)``); each later row yields
    ``fold(previous_output, row)``.  The function may be non-associative, so
    it is applied strictly in order and never pre-combined: rows are
    hash-partitioned by key, sorted by ``(key, order)`` inside each partition,
    and streamed through ``mapInPandas`` in Arrow batches with the
    accumulator carried across batch boundaries.  Memory per task stays one
    batch, whatever the size of a key.
    """
    ordered = df.repartition(key).sortWithinPartitions(key, order_col)
    columns = df.columns

    def run(batches):
        current_key = object()
        acc = None
        for pdf in batches:
            out = []
            for row in pdf[columns].to_dict("records"):
                k = row[key]
                if k != current_key:
                    current_key = k
                    acc = init(row) if init is not None else fold(None, row)
                else:
                    acc = fold(acc, row)
                out.append(acc)
            # Arrow-backed so that NaN results stay NaN (a plain float column would turn them null).
            values = pa.array(out, from_pandas=False)
            yield pdf.assign(**{out_col: pd.Series(values, index=pdf.index, dtype=pd.ArrowDtype(values.type))})

    return ordered.mapInPandas(run, out_schema)
