"""File and console sinks: CSV lines, labelled single-writer prints, samples.

Writers never overwrite: they fail when the target folder exists, so a job
rerun with the same output location cannot silently replace results.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sluice.functions.render import labelled


def csv_field(col: Column) -> Column:
    """A CSV field: quoted when empty or holding a comma, quote, CR or LF.

    Inside quotes each double quote is doubled; nothing else is escaped or
    trimmed, so the lines read back to the same values.
    """
    text = col.cast("string")
    needs_quotes = (text == F.lit("")) | text.rlike('[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(needs_quotes, quoted).otherwise(text)


def csv_lines(df: DataFrame, quoted: bool = True) -> DataFrame:
    """One ``line`` per row: the fields joined by commas, no header."""
    fields = [csv_field(F.col(c)) if quoted else F.col(c).cast("string") for c in df.columns]
    return df.select(F.concat_ws(",", *fields).alias("line"))


def write_lines(lines: DataFrame, path: str, single_writer: bool = False) -> None:
    """Write a one-column frame as text lines ending in LF; fail if ``path`` exists."""
    out = one_writer(lines) if single_writer else lines
    out.write.mode("errorifexists").option("lineSep", "\n").text(path)


def one_writer(df: DataFrame) -> DataFrame:
    """Route all rows to one task for writing, after computing them in parallel.

    ``repartition(1)`` rather than ``coalesce(1)``: a coalesce would also
    pull the upstream computation into that single task.
    """
    return df.repartition(1)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path``, split on LF only."""
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")


def write_csv(df: DataFrame, path: str, quoted: bool = True) -> None:
    """Write rows as comma-separated lines (quoted as :func:`csv_field` says)."""
    write_lines(csv_lines(df, quoted), path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read back what :func:`write_csv` wrote with quoting on."""
    return (spark.read.schema(schema).option("quote", '"').option("escape", '"')
            .option("multiLine", "true").option("lineSep", "\n")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .option("emptyValue", "").option("nullValue", None).option("mode", "FAILFAST")
            .csv(path))


def labelled_lines(df: DataFrame, label: str, value_col: str = "value",
                   keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """``line = label + '> ' + value`` next to the kept columns."""
    return df.select(*keep, labelled(label, F.col(value_col)).alias("line"))


def print_through_one_writer(lines: DataFrame, path: str) -> None:
    """Write the lines through a single task, as a print with parallelism 1.

    The computation stays parallel; only the final write is one task, as the
    operator asks.  Use it for diagnostics streams, not bulk output.
    """
    write_lines(lines.select("line"), path, single_writer=True)


def print_records(df: DataFrame, col: str) -> None:
    """Print every value of ``col``, each in the task that holds it, to its executor's output."""
    def show(rows: Iterator[Row]) -> None:
        for row in rows:
            print(row[0])

    df.select(F.col(col).cast("string")).foreachPartition(show)


DEFAULT_CAP = 20


def console_sample(df: DataFrame, cap: int = DEFAULT_CAP, col: str = "value") -> list[str]:
    """Print up to ``cap`` full values on the driver console and return them.

    Only ``cap`` rows are fetched (``take``), never the whole input.
    """
    rows = [r[0] for r in df.select(col).take(cap)]
    for value in rows:
        print(value)
    return rows
