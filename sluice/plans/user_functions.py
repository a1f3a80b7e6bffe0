"""User-function jobs: opaque Python map, filter, flat-map and keyed fold.

Each job runs a user-written Python function through the adapters of
:mod:`sluice.functions.user` and checks out against the built-in
expression that says the same thing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.render import java_double_text
from sluice.functions.user import filter_records, flat_map_records, map_records
from sluice.operators.keyed import keyed_fold
from sluice.operators.readings import NORMAL_TEXT
from sluice.plans.readings import ALERT_MAP_SQL, KEYWORD_FILTER_SQL, accepted_readings, reading_lines
from sluice.plans.words import TOKENIZE_SQL, text_lines

ALERT_THRESHOLD = 35.0


def alert_function(reading: dict) -> str:
    """The alert map as a user would write it: record text when hot, else normal."""
    temp = reading["temperature"]
    if temp is not None and temp == temp and temp > ALERT_THRESHOLD:
        return (f"SensorReading({reading['id']},{reading['timestamp']},"
                f"{java_double_text(temp)})")
    return NORMAL_TEXT


class KeywordPredicate:
    """A predicate built with its own keyword: true when the value contains it."""

    def __init__(self, keyword: str):
        self.keyword = keyword
        self.ready = False

    def setup(self) -> KeywordPredicate:
        self.ready = True
        return self

    def __call__(self, record: dict) -> bool:
        value = record["value"]
        return value is not None and self.keyword in value


def jvm_space_split(line: str) -> list[str]:
    """Split on single spaces; keep leading and inner empties, drop trailing ones."""
    pieces = line.split(" ")
    while len(pieces) > 1 and pieces[-1] == "":
        pieces.pop()
    if pieces == [""] and line != "":
        return []
    return pieces


def smoothing(previous, reading: dict) -> float:
    """Exponential smoothing: half the previous value plus half the new temperature."""
    if previous is None:
        return reading["temperature"]
    return 0.5 * previous + 0.5 * reading["temperature"]


def udf_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading through a user-written one-to-one function (the alert map)."""
    readings = accepted_readings(spark, tables_dir)
    value = map_records(readings, alert_function, ["id", "timestamp", "temperature"])
    return readings.select("seq", value.alias("value"))


UDF_MAP_SQL = ALERT_MAP_SQL


def udf_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines kept by a user predicate built with the keyword ``sensor_7``."""
    return filter_records(reading_lines(spark, tables_dir), lambda: KeywordPredicate("sensor_7").setup())


UDF_FILTER_SQL = KEYWORD_FILTER_SQL.replace("'sensor_1'", "'sensor_7'")


def udf_flat_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text line through a user function returning its words (single-space split)."""
    return flat_map_records(text_lines(spark, tables_dir), jvm_space_split, "value", keep=("line_id",),
                            value_name="word")


UDF_FLAT_MAP_SQL = TOKENIZE_SQL


def udf_keyed_reduce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sensor's readings folded in seq order by a user two-argument function."""
    readings = accepted_readings(spark, tables_dir).select("seq", "id", "temperature")
    out = keyed_fold(readings, "id", "seq", smoothing,
                     "seq BIGINT, id STRING, temperature DOUBLE, value DOUBLE")
    return out.select("seq", "id", F.col("value").cast("double").alias("value"))
