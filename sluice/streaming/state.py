"""A user's keyed fold on a stream, with ``applyInPandasWithState``.

Its function need not be associative, so a key's rows can't be split as in
:mod:`sluice.streaming.scans`.  A key's rows of one micro-batch reach
the function in one or more Arrow chunks and in no particular order; they
are gathered and sorted by the ordering column first.  The state is one
small record per key and never expires unless the caller asks.

Each micro-batch must hold rows later in the ordering than the previous
ones - the ordered sources of :mod:`sluice.sources.ordered` guarantee it.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


def _gather(frames: Iterator[pd.DataFrame], order_col: str) -> pd.DataFrame:
    parts = list(frames)
    frame = parts[0] if len(parts) == 1 else pd.concat(parts, ignore_index=True)
    return frame.sort_values(order_col, kind="stable").reset_index(drop=True)


def keyed_fold_state(df: DataFrame, key: str, order_col: str, fold, out_schema: str,
                     out_col: str = "value") -> DataFrame:
    """Streaming form of :func:`sluice.operators.keyed.keyed_fold`.

    The accumulator is any picklable Python value, kept per key as bytes in
    the state store.  A key's rows of one micro-batch are folded in order
    after the accumulator left by earlier micro-batches.  ``out_schema``
    names the input columns plus ``out_col``.
    """
    columns = df.columns

    def run(key_values, frames, state: GroupState):
        rows = _gather(frames, order_col)
        acc = pickle.loads(state.get[0]) if state.exists else None
        first = not state.exists
        out = []
        for record in rows[columns].to_dict("records"):
            acc = fold(None, record) if first else fold(acc, record)
            first = False
            out.append(acc)
        state.update((pickle.dumps(acc),))
        nan_flags = [isinstance(v, float) and v != v for v in out]
        yield rows[columns].assign(**{out_col: out, "_nan": nan_flags})

    folded = df.groupBy(key).applyInPandasWithState(
        run, f"{out_schema}, _nan BOOLEAN", "acc BINARY", "append", GroupStateTimeout.NoTimeout)
    # Arrow turns NaN from pandas into null, so NaN results travel as a flag.
    if folded.schema[out_col].dataType.typeName() == "double":
        nan = F.lit(float("nan")).cast("double")
        folded = folded.withColumn(out_col, F.when(F.col("_nan"), nan).otherwise(F.col(out_col)))
    return folded.drop("_nan")
