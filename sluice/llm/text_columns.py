"""Column expressions over whole texts, shared by the operators that run on SQL functions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[ \t-\r]+"


def with_values(docs: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Add columns that are computed once per row, however often later expressions use them.

    The optimizer copies an ordinary column's expression into the filters and
    functions above it, which would run whole-text work once per array element.
    It doesn't copy a generator's output, so each row passes a one-row generator.
    """
    kept = [c for c in docs.columns if c not in values]
    return docs.select(*kept, F.inline(F.array(F.struct(*(value.alias(name) for name, value in values.items())))))


def with_words(docs: DataFrame, text: Column) -> DataFrame:
    """Add ``words``: the runs of anything but ASCII white space; null or blank texts have none."""
    return with_values(docs, {"words": F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")})


def with_window_hashes(docs: DataFrame, width: int, name: str) -> DataFrame:
    """Add ``name``: a 64-bit hash of every run of ``width`` words of ``words``, in order."""
    following = [lambda i, k=k: F.get("words", i + k) for k in range(1, width)]
    windows = F.slice("words", 1, F.greatest(F.size("words") - (width - 1), F.lit(0)))
    # Sizes go into the hash so that windows of differently cut words differ.
    hashes = F.transform(windows, lambda x, i: F.xxhash64(x, *(part for f in following for part in (F.lit(1), f(i)))))
    return with_values(docs, {name: hashes})
