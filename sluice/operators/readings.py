"""Sensor readings: parse reading lines, filter, alert and render.

A reading line is ``id, timestamp, temperature``.  Parsing follows the JVM
rules the reading jobs were written against:

* the value is split at every comma and trailing empty fields are dropped;
  at least three fields must remain and fields after the third are ignored;
* each field is trimmed of U+0000..U+0020 at both ends;
* the timestamp is a signed decimal 64-bit integer, kept in whatever unit it
  was written (seconds and milliseconds both occur);
* the temperature is a decimal number with an optional exponent, or ``NaN``.

A line that breaks a rule is rejected with the first rule it breaks
(``fields``, ``timestamp``, ``temperature``).  Accepted and rejected lines
together are exactly the input.  Everything is a single projection plus a
filter, evaluated in whole-stage generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.render import reading_text
from sluice.functions.text import strip_controls

READING_COLUMNS = ["seq", "id", "timestamp", "temperature"]
READING_SCHEMA = "seq BIGINT, id STRING, timestamp BIGINT, temperature DOUBLE"

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$|^NaN$"

# The word printed for a reading that raises no alert ("normal").
NORMAL_TEXT = "正常"


def with_parse(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``id``, ``timestamp``, ``temperature`` and ``reason`` (null when accepted).

    ``split`` with a limit of 4 gives the first three fields and the rest of
    the line without a regular expression.  Trailing empty fields only
    matter when the third field is empty: then at least three fields remain
    only if something other than commas follows it.

    The pieces, texts and values of a line are each unpacked by a generator of
    their own.  The optimizer copies plain expressions into every later
    expression and filter that uses them, so that a line would be split once per use.
    """
    def unpacked(df: DataFrame, **fields: Column) -> DataFrame:
        return df.select("*", F.inline(F.array(F.struct(*[expr.alias(name) for name, expr in fields.items()]))))

    value, parts = F.col(value_col), F.col("_parts")
    third, rest = F.get(parts, 2), F.get(parts, 3)
    too_few = (F.size(parts) < 3) | ((third == F.lit("")) & F.coalesce(~rest.rlike("[^,]"), F.lit(True)))
    pieces = unpacked(lines, _parts=F.split(value, ",", 4))
    texts = unpacked(pieces, id=strip_controls(F.get(parts, 0)), _ts=strip_controls(F.get(parts, 1)), _temp=strip_controls(third),
                     _too_few=value.isNull() | too_few)
    values = unpacked(texts, timestamp=F.when(F.col("_ts").rlike(INTEGER_PATTERN), F.col("_ts").try_cast("bigint")),
                      temperature=F.when(F.col("_temp").rlike(NUMBER_PATTERN), F.col("_temp").try_cast("double")))
    reason = (F.when(F.col("_too_few"), F.lit("fields"))
              .when(F.col("timestamp").isNull(), F.lit("timestamp"))
              .when(F.col("temperature").isNull(), F.lit("temperature")))
    return values.select(*lines.columns, "id", "timestamp", "temperature", reason.alias("reason"))


def parse_readings(lines: DataFrame, seq_col: str = "line_id",
                   value_col: str = "value") -> DataFrame:
    """Typed readings ``(seq, id, timestamp, temperature)`` of the lines that parse."""
    parsed = with_parse(lines.select(F.col(seq_col).alias("seq"), F.col(value_col).alias("_v")), "_v")
    return parsed.filter(F.col("reason").isNull()).select(*READING_COLUMNS)


def parse_rejects(lines: DataFrame, seq_col: str = "line_id",
                  value_col: str = "value") -> DataFrame:
    """The lines that do not parse: ``(line_id, value, reason)``."""
    parsed = with_parse(lines.select(F.col(seq_col).alias("line_id"), F.col(value_col).alias("value")))
    return parsed.filter(F.col("reason").isNotNull()).select("line_id", "value", "reason")


def parse_readings_strict(lines: DataFrame, seq_col: str = "line_id",
                          value_col: str = "value") -> DataFrame:
    """Like :func:`parse_readings`, but any malformed line fails the job.

    All lines are checked before anything is returned, so that no reading gets
    out, not even under a row limit.  The error names the first malformed
    ``line_id`` and the rule it breaks.
    """
    first = parse_rejects(lines, seq_col, value_col).orderBy("line_id").select("line_id", "reason").first()
    if first is not None:
        raise ValueError(f"malformed reading line, line_id={first.line_id}, rule={first.reason}")
    return parse_readings(lines, seq_col, value_col)


def hotter_than(temp: Column, threshold: float) -> Column:
    """Strictly above ``threshold``; NaN and null never qualify."""
    return (temp > F.lit(threshold)) & ~F.isnan(temp) & temp.isNotNull()


def threshold_filter(readings: DataFrame, threshold: float = 35.0,
                     temp_col: str = "temperature") -> DataFrame:
    """Readings with temperature strictly above ``threshold``."""
    return readings.filter(hotter_than(F.col(temp_col), threshold))


def keyword_filter(df: DataFrame, keyword: str = "sensor_1", col: str = "value") -> DataFrame:
    """Rows whose ``col`` holds ``keyword`` as a case-sensitive substring."""
    return df.filter(F.col(col).contains(F.lit(keyword)))


def render_records(readings: DataFrame) -> DataFrame:
    """``(seq, value)`` with the printed record ``SensorReading(id,ts,temp)``."""
    return readings.select("seq", reading_text(F.col("id"), F.col("timestamp"),
                                               F.col("temperature")).alias("value"))


def alert_map(readings: DataFrame, threshold: float = 35.0) -> DataFrame:
    """``(seq, value)``: the record text when hotter than ``threshold``, else the normal word."""
    text = reading_text(F.col("id"), F.col("timestamp"), F.col("temperature"))
    value = F.when(hotter_than(F.col("temperature"), threshold), text).otherwise(F.lit(NORMAL_TEXT))
    return readings.select("seq", value.alias("value"))


def alert_messages(readings: DataFrame, threshold: float = 35.0) -> DataFrame:
    """``(seq, id, message)`` for every reading hotter than ``threshold``."""
    hot = threshold_filter(readings, threshold)
    return hot.select("seq", "id", reading_text(F.col("id"), F.col("timestamp"),
                                                F.col("temperature")).alias("message"))


_FIXED_WIDTH = ("long", "integer", "short", "byte", "double", "float", "boolean", "date", "timestamp")


def latest_per_key(df: DataFrame, key: str, order_col: str, value_cols: list[str]) -> DataFrame:
    """One row per ``key`` with the values of its row of largest ``order_col``.

    A grouped ``max_by`` is a partial aggregation: each task keeps one row
    per key before the shuffle, so a hot key costs no more than a cold one.
    With fixed-width values each column gets its own ``max_by``, which plans
    as a hash aggregation; other values travel in one struct (a sort-based
    aggregation, still combined map-side).
    """
    types = {f.name: f.dataType.typeName() for f in df.schema.fields}
    if all(types[c] in _FIXED_WIDTH for c in value_cols):
        aggs = [F.max(order_col).alias(order_col)] + [F.max_by(c, order_col).alias(c) for c in value_cols]
        return df.groupBy(key).agg(*aggs)
    packed = F.struct(*[F.col(c) for c in [order_col, *value_cols]])
    latest = df.groupBy(key).agg(F.max_by(packed, F.col(order_col)).alias("_last"))
    return latest.select(key, *[F.col(f"_last.{c}").alias(c) for c in [order_col, *value_cols]])


def latest_reading_per_sensor(readings: DataFrame) -> DataFrame:
    """Each id's last arrived reading (largest ``seq``), whatever its timestamp."""
    return latest_per_key(readings, "id", "seq", ["timestamp", "temperature"])
