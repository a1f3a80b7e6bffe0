"""Word counts: tokenize lines, count words, running counts, sketches.

Lines split on the space character only, with the JVM's trailing-empty rule
(see :func:`sluice.functions.text.split_keep_leading`): tabs, carriage
returns, punctuation and case all stay inside tokens, and the empty token is
a word.

``word_count`` is a grouped count, planned as a partial aggregation before
the shuffle, so a very frequent word (``the``) is combined map-side.
``running_word_count`` uses the blocked scan of :mod:`sluice.operators.keyed`
so that a frequent word is not scanned by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.render import tuple_text
from sluice.functions.text import split_keep_leading
from sluice.operators.keyed import running_count

# Lines of one block.  A frequent word stands in a line several times, so its blocks hold more rows than lines.
LINES_PER_BLOCK = 1 << 15


def tokenize(lines: DataFrame, id_col: str = "line_id", value_col: str = "value") -> DataFrame:
    """One row per token: ``(line_id, pos, word)``, ``pos`` 0-based within the line."""
    pieces = split_keep_leading(F.col(value_col), " ")
    return lines.select(F.col(id_col).alias("line_id"), F.posexplode(pieces).alias("pos", "word"))


def pair_with_one(tokens: DataFrame) -> DataFrame:
    """``(word, n = 1)`` per token, ready for summing."""
    return tokens.select("word", F.lit(1).alias("n"))


def word_count(tokens: DataFrame) -> DataFrame:
    """``(word, count)`` per distinct word."""
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def running_word_count(tokens: DataFrame, block_size: int = LINES_PER_BLOCK) -> DataFrame:
    """``running_count``: occurrences of the word at or before ``(line_id, pos)``."""
    out = running_count(tokens.select("line_id", "pos", "word"), ["word"], ["line_id", "pos"],
                        "running_count", block_size)
    return out.select("line_id", "pos", "word", "running_count")


def render_word_counts(counts: DataFrame, count_col: str = "running_count") -> DataFrame:
    """``(line_id, pos, value)`` with value ``(word,count)``, the word as it is."""
    return counts.select("line_id", "pos", tuple_text(F.col("word"), F.col(count_col)).alias("value"))


def approx_distinct_words(tokens: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row: an HyperLogLog++ estimate of the number of distinct words.

    ``rsd`` is the relative standard deviation; 0.01 keeps the estimate within
    5 % by a wide margin.  Sketches merge map-side; nothing is sampled.
    """
    return tokens.agg(F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words"))


def approx_frequent_words(tokens: DataFrame, share: float = 0.001) -> DataFrame:
    """Words making up at least ``share`` of all tokens, with their counts.

    Two passes, each bounded in memory:

    1. ``freqItems`` (a frequent-items summary with at most ``2 / share``
       counters, merged map-side) proposes candidates; every word with a
       share of at least ``share / 2`` is among them.
    2. Tokens are matched against the candidates - a broadcast whose size is
       bounded by the summary, not by the data - and counted exactly, with
       the total token count taken in the same aggregation.

    ``est_count`` is exact for the reported words.
    """
    summary = tokens.freqItems(["word"], share / 2)
    candidates = summary.select(F.explode(F.col("word_freqItems")).alias("candidate")).distinct()
    marked = tokens.select("word").join(F.broadcast(candidates), F.col("word").eqNullSafe(F.col("candidate")),
                                        "left")
    per_candidate = marked.groupBy("candidate", F.col("candidate").isNull().alias("_other")).agg(
        F.count(F.lit(1)).alias("n"))
    with_total = per_candidate.withColumn("total", F.sum("n").over(Window.partitionBy(F.lit(0))))
    hits = with_total.filter(~F.col("_other") & (F.col("n") >= F.lit(share) * F.col("total")))
    return hits.select(F.col("candidate").alias("word"), F.col("n").cast("double").alias("est_count"))
