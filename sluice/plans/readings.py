"""Sensor-reading jobs over a folder of tables.

Each function takes a session and the folder holding ``<table>.parquet``
files and returns the job's result as a lazy DataFrame.  Reading lines come
from ``reading_lines`` (``line_id`` is the arrival order and becomes ``seq``);
per-sensor increments come from ``level_steps``.

The ``*_SQL`` constants state the same results in DuckDB SQL over the same
tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.operators import keyed, readings as rd, routing
from sluice.plans.reference_sql import READINGS_CTE, ROLLED_CTE, parse_ctes, reading_text_sql
from sluice.session import new_path
from sluice.sinks.files import print_records
from sluice.sinks.quarantine import set_apart
from sluice.sources.tables import read_table

# Tag threshold of the routing job and alert threshold of the filter job.
ROUTE_THRESHOLD = 30.0
ALERT_THRESHOLD = 35.0


def reading_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "reading_lines").select("line_id", "value")


def accepted_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rd.parse_readings(reading_lines(spark, tables_dir))


def stored_readings(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    """The accepted readings for ``job``, parsed once and stored.

    Lines that do not parse are stored beside them, with their line_id and the rule they
    break, and the job's output says where and how many.
    """
    path = new_path(spark, f"{job}-lines")
    accepted, _, counts = set_apart(rd.with_parse(reading_lines(spark, tables_dir)), path)
    print(f"{job}: {counts}; rejected lines in {path}/accepted=false")
    return accepted.withColumnRenamed("line_id", "seq")


def folded_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed.rolling_reduce(accepted_readings(spark, tables_dir))


def tagged_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routing.split_tags(folded_readings(spark, tables_dir),
                              routing.high_low_selector(ROUTE_THRESHOLD))


# ---------------------------------------------------------------- parsing

def parse_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings of every line that parses."""
    return accepted_readings(spark, tables_dir)


PARSE_READINGS_SQL = f"WITH {READINGS_CTE} SELECT seq, id, \"timestamp\", temperature FROM readings"


def parse_readings_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings; the job fails naming a line_id if any line is malformed."""
    return rd.parse_readings_strict(reading_lines(spark, tables_dir))


def parse_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reading lines that do not parse, with the first rule each breaks."""
    return rd.parse_rejects(reading_lines(spark, tables_dir))


PARSE_REJECTS_SQL = (f"WITH {parse_ctes()} SELECT seq AS line_id, value, reason "
                     "FROM reading_checked WHERE reason IS NOT NULL")


# ---------------------------------------------------------------- filters and text

def threshold_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings strictly hotter than 35 degrees."""
    return rd.threshold_filter(accepted_readings(spark, tables_dir), ALERT_THRESHOLD)


THRESHOLD_FILTER_SQL = (f"WITH {READINGS_CTE} SELECT * FROM readings "
                        "WHERE temperature > 35 AND NOT isnan(temperature)")


def keyword_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines containing ``sensor_1`` as a case-sensitive substring."""
    return rd.keyword_filter(reading_lines(spark, tables_dir), "sensor_1")


KEYWORD_FILTER_SQL = "SELECT line_id, value FROM reading_lines WHERE contains(value, 'sensor_1')"


def render_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading as its printed record text."""
    return rd.render_records(accepted_readings(spark, tables_dir))


RENDER_RECORDS_SQL = (f"WITH {READINGS_CTE} SELECT seq, "
                      f"{reading_text_sql('id', chr(34) + 'timestamp' + chr(34), 'temperature')} AS value "
                      "FROM readings")


def alert_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading mapped to its text when hotter than 35, else the normal word."""
    return rd.alert_map(accepted_readings(spark, tables_dir), ALERT_THRESHOLD)


ALERT_MAP_SQL = (f"WITH {READINGS_CTE} SELECT seq, CASE WHEN temperature > 35 AND NOT isnan(temperature) "
                 f"THEN {reading_text_sql('id', chr(34) + 'timestamp' + chr(34), 'temperature')} "
                 f"ELSE '{rd.NORMAL_TEXT}' END AS value FROM readings")


def sensor_filter_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert messages for readings hotter than 35 degrees, each judged alone; all are printed."""
    alerts = rd.alert_messages(stored_readings(spark, tables_dir, "sensor-filter-alerts"), ALERT_THRESHOLD)
    print_records(alerts, "message")
    return alerts


SENSOR_FILTER_ALERTS_SQL = (f"WITH {READINGS_CTE} SELECT seq, id, "
                            f"{reading_text_sql('id', chr(34) + 'timestamp' + chr(34), 'temperature')} AS message "
                            "FROM readings WHERE temperature > 35 AND NOT isnan(temperature)")


def latest_reading_per_sensor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sensor's last arrived reading, whatever its timestamp."""
    return rd.latest_reading_per_sensor(accepted_readings(spark, tables_dir))


LATEST_READING_PER_SENSOR_SQL = (f"WITH {READINGS_CTE} SELECT id, max(seq) AS seq, "
                                 "arg_max(\"timestamp\", seq) AS \"timestamp\", "
                                 "arg_max(temperature, seq) AS temperature FROM readings GROUP BY id")


# ---------------------------------------------------------------- fold, tag, route

def rolling_reduce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-sensor fold: first timestamp plus one per later reading, newest temperature."""
    return folded_readings(spark, tables_dir)


ROLLING_REDUCE_SQL = f"WITH {ROLLED_CTE} SELECT seq, id, \"timestamp\", temperature FROM rolled"


def split_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folded readings tagged ``['high']`` above 30 degrees, else ``['low']``."""
    return tagged_readings(spark, tables_dir)


SPLIT_TAGS_SQL = (f"WITH {ROLLED_CTE} SELECT seq, id, \"timestamp\", temperature, [tag] AS tags "
                  "FROM tagged")


def select_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tagged readings carrying the tag ``high``."""
    return routing.select_tag(tagged_readings(spark, tables_dir), "high")


SELECT_TAG_SQL = (f"WITH {ROLLED_CTE} SELECT seq, id, \"timestamp\", temperature, [tag] AS tags "
                  "FROM tagged WHERE tag = 'high'")


def select_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tagged readings carrying ``high`` or ``low``."""
    return routing.select_tags(tagged_readings(spark, tables_dir), ["high", "low"])


SELECT_TAGS_SQL = SPLIT_TAGS_SQL


def warning_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High folded readings as ``(seq, id, temperature)``."""
    high = routing.select_tag(tagged_readings(spark, tables_dir), "high")
    return routing.warning_projection(high)


WARNING_PROJECTION_SQL = f"WITH {ROLLED_CTE} SELECT seq, id, temperature FROM tagged WHERE tag = 'high'"


def union_streams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The high and the low selections merged back, duplicates kept.

    Both selections come from one fold: the union is taken in one pass over
    the tagged rows, so the fold is not planned once per branch.
    """
    return routing.union_of_selections(tagged_readings(spark, tables_dir), ["high", "low"])


UNION_STREAMS_SQL = SPLIT_TAGS_SQL


def connect_comap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warning pairs and low readings merged into one status stream, in one pass over the fold."""
    return routing.status_stream(tagged_readings(spark, tables_dir), "high")


CONNECT_COMAP_SQL = (f"WITH {ROLLED_CTE} SELECT seq, id, CASE WHEN tag = 'high' THEN temperature END "
                     "AS temperature, CASE WHEN tag = 'high' THEN 'warning' ELSE 'healthy' END AS status "
                     "FROM tagged")


def sensor_route_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse, fold per sensor, tag at 30 degrees, select both tags and union."""
    readings = stored_readings(spark, tables_dir, "sensor-route-merge")
    return routing.route_and_merge(keyed.rolling_reduce(readings), ROUTE_THRESHOLD)


SENSOR_ROUTE_MERGE_SQL = f"WITH {ROLLED_CTE} SELECT seq, id, \"timestamp\", temperature, tag FROM tagged"


# ---------------------------------------------------------------- keyed state

def key_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings keyed by position 1 (the sensor id), with the running count per key.

    The key is resolved from its position, rows are hash-partitioned by it,
    and the running count is state scoped to the key.
    """
    keyed_rows = keyed.key_by(accepted_readings(spark, tables_dir), 1)
    return keyed.running_count(keyed_rows, ["key"], ["seq"], "key_count")


KEY_BY_SQL = (f"WITH {READINGS_CTE} SELECT seq, id, \"timestamp\", temperature, id AS key, "
              "row_number() OVER (PARTITION BY id ORDER BY seq) AS key_count FROM readings")


def running_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sensor's level: 65 plus its non-null steps so far, in step_id order."""
    steps = read_table(spark, tables_dir, "level_steps").select("step_id", "sensor_id", "step")
    return keyed.running_level(steps, 65.0).select("step_id", "sensor_id", "level")


RUNNING_LEVEL_SQL = ("SELECT step_id, sensor_id, 65 + coalesce(CAST(sum(CAST(step AS DECIMAL(38,18))) "
                     "OVER (PARTITION BY sensor_id ORDER BY step_id) AS DOUBLE), 0) AS level FROM level_steps")
