"""Adapters that run user-written Python functions over DataFrames.

Fixed operators in this library are Column expressions; these adapters are
for logic a user supplies as opaque Python.  All of them move data between
the JVM and Python in Arrow batches (never row by row) and keep per-task
setup out of the per-record path:

* :func:`map_records` - one output value per record (``pandas_udf``);
* :func:`filter_records` - a predicate object built once per task
  (``mapInPandas``);
* :func:`flat_map_records` - zero or more outputs per record, exploded on the
  JVM side with their positions;
* keyed, order-dependent folds are :func:`sluice.operators.keyed.keyed_fold`.

Prefer built-in expressions where they can say the same thing: they stay in
whole-stage generated code.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType


def _records(frame: pd.DataFrame, columns: Sequence[str]) -> Iterator[dict]:
    values = [frame[c].tolist() for c in columns]
    for row in zip(*values):
        yield dict(zip(columns, row))


def map_records(df: DataFrame, fn: Callable[[dict], object], columns: Sequence[str],
                return_type: DataType | str = StringType()) -> Column:
    """A Column holding ``fn(record)`` for every row; the record has ``columns``."""
    cols = list(columns)

    @F.pandas_udf(return_type)
    def apply(packed: pd.DataFrame) -> pd.Series:
        return pd.Series([fn(rec) for rec in _records(packed, cols)], index=packed.index)

    return apply(F.struct(*[F.col(c) for c in cols]))


def filter_records(df: DataFrame, predicate_factory: Callable[[], Callable[[dict], bool]]) -> DataFrame:
    """Rows for which the predicate is true; the factory runs once per task."""
    cols = df.columns

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        predicate = predicate_factory()
        for frame in batches:
            keep = [bool(predicate(rec)) for rec in _records(frame, cols)]
            yield frame[pd.Series(keep, index=frame.index, dtype=bool)]

    return df.mapInPandas(run, df.schema)


def flat_map_records(df: DataFrame, fn: Callable[[object], list], column: str,
                     keep: Sequence[str] = (), element_type: DataType | None = None,
                     value_name: str = "value") -> DataFrame:
    """One row per element ``fn(value)`` returns: ``(*keep, pos, value_name)``."""
    element = element_type or StringType()

    @F.pandas_udf(ArrayType(element))
    def apply(values: pd.Series) -> pd.Series:
        return pd.Series([list(fn(v)) for v in values], index=values.index)

    return df.select(*keep, F.posexplode(apply(F.col(column))).alias("pos", value_name))
