"""String expressions with JVM-style splitting and trimming rules.

The readings and word-count jobs split text the way ``String.split`` does on
the JVM: leading and inner empty pieces are kept and trailing empty pieces are
dropped, so ``""`` gives one empty piece and ``" "`` gives none.  Fields are
trimmed of the characters U+0000 to U+0020, which is what ``String.trim``
removes (Spark's own ``trim`` removes only spaces).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that String.trim removes: U+0000 through U+0020.
TRIM_CHARS = "".join(chr(c) for c in range(0x21))

# A token for full-text search: a maximal run of letters, digits and underscore.
WORD_RUN = r"[\p{L}\p{N}_]+"


def strip_controls(col: Column) -> Column:
    """Remove characters U+0000 to U+0020 from both ends."""
    return F.btrim(col, F.lit(TRIM_CHARS))


def split_keep_leading(col: Column, sep: str) -> Column:
    """Split on a literal one-character separator with JVM trailing-empty rules.

    Trailing empty pieces are exactly a run of separators at the end of the
    string, so they are cut before splitting.  A non-empty string made only of
    separators gives no pieces; the empty string gives one empty piece.
    """
    pattern = "\\" + sep if not sep.isalnum() else sep
    body = F.rtrim(col, F.lit(sep))
    pieces = F.split(body, pattern, -1)
    only_separators = (body == F.lit("")) & (col != F.lit(""))
    return F.when(only_separators, F.array().cast("array<string>")).otherwise(pieces)


def search_tokens(col: Column) -> Column:
    """Lower-cased runs of letters, digits and underscore; empty for null."""
    return F.coalesce(F.regexp_extract_all(F.lower(col), F.lit(f"({WORD_RUN})"), 1),
                      F.array().cast("array<string>"))
