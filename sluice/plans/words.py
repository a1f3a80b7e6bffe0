"""Word-count jobs over the ``text_lines`` table (free-text shift notes).

``line_id`` orders the lines; tokens are numbered by ``pos`` inside a line.
The ``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.operators import words
from sluice.session import new_path
from sluice.sinks import files
from sluice.sources.tables import read_table

FREQUENT_SHARE = 0.001


def text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines").select("line_id", "value")


def tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.tokenize(text_lines(spark, tables_dir))


def counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.word_count(tokens(spark, tables_dir))


TOKENS_CTE = """
tokens AS (
  SELECT line_id, unnest(range(len(parts))) AS pos, unnest(parts) AS word
  FROM (SELECT line_id, string_split(rtrim(value, ' '), ' ') AS parts
        FROM text_lines WHERE value = '' OR rtrim(value, ' ') <> '')
),
counts AS (SELECT word, count(*)::BIGINT AS "count" FROM tokens GROUP BY word)"""


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token of every line: ``(line_id, pos, word)``."""
    return tokens(spark, tables_dir)


TOKENIZE_SQL = f"WITH {TOKENS_CTE} SELECT line_id, pos, word FROM tokens"


def pair_with_one(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token paired with 1."""
    return words.pair_with_one(tokens(spark, tables_dir))


PAIR_WITH_ONE_SQL = f"WITH {TOKENS_CTE} SELECT word, 1 AS n FROM tokens"


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each distinct word."""
    return counts(spark, tables_dir)


WORD_COUNT_SQL = f"WITH {TOKENS_CTE} SELECT word, \"count\" FROM counts"


def running_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every token, the occurrences of its word so far in line order."""
    return words.running_word_count(tokens(spark, tables_dir))


RUNNING_WORD_COUNT_SQL = (f"WITH {TOKENS_CTE} SELECT line_id, pos, word, "
                          "row_number() OVER (PARTITION BY word ORDER BY line_id, pos) AS running_count "
                          "FROM tokens")


def render_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running word counts as ``(word,count)`` text."""
    return words.render_word_counts(words.running_word_count(tokens(spark, tables_dir)))


RENDER_WORD_COUNTS_SQL = (f"WITH {TOKENS_CTE} SELECT line_id, pos, '(' || word || ',' || "
                          "CAST(row_number() OVER (PARTITION BY word ORDER BY line_id, pos) AS VARCHAR) "
                          "|| ')' AS value FROM tokens")


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct words (HyperLogLog++, well within 5 %)."""
    return words.approx_distinct_words(tokens(spark, tables_dir))


def approx_frequent_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words making up at least 0.1 % of all tokens, with their counts."""
    return words.approx_frequent_words(tokens(spark, tables_dir), FREQUENT_SHARE)


def batch_word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count all words and write ``word,count`` lines to a new folder.

    Returns the written files read back as ``(word, count)`` rows.
    """
    out = new_path(spark, "word-counts")
    files.write_csv(counts(spark, tables_dir), out, quoted=True)
    return files.read_csv(spark, out, "word STRING, count BIGINT")


BATCH_WORD_COUNT_JOB_SQL = WORD_COUNT_SQL


def csv_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts written as quoted CSV lines; returns the written lines."""
    out = new_path(spark, "word-counts-csv")
    files.write_csv(counts(spark, tables_dir), out, quoted=True)
    return files.read_lines(spark, out)


CSV_SINK_SQL = (f"WITH {TOKENS_CTE} SELECT CASE WHEN word = '' OR regexp_matches(word, '[,\"\\r\\n]') "
                "THEN '\"' || replace(word, '\"', '\"\"') || '\"' ELSE word END || ',' || "
                "CAST(\"count\" AS VARCHAR) AS line FROM counts")


def csv_sink_unquoted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts written as plain ``word,count`` lines; returns the written lines."""
    out = new_path(spark, "word-counts-plain")
    files.write_csv(counts(spark, tables_dir), out, quoted=False)
    return files.read_lines(spark, out)


CSV_SINK_UNQUOTED_SQL = (f"WITH {TOKENS_CTE} SELECT word || ',' || CAST(\"count\" AS VARCHAR) AS line "
                         "FROM counts")
