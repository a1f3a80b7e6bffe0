"""Reading-quality reports over ``reading_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.operators import quality
from sluice.operators.readings import latest_reading_per_sensor
from sluice.plans.readings import ALERT_THRESHOLD, READINGS_CTE, accepted_readings, reading_lines
from sluice.sources.tables import read_table

RETRY_WINDOW = 100


def late_reading_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings that arrived after a newer reading of the same sensor, and by how much."""
    return quality.late_readings(accepted_readings(spark, tables_dir))


_SECONDS = "CASE WHEN abs(\"timestamp\") > 100000000000 THEN floor(\"timestamp\" / 1000) ELSE \"timestamp\" END"

LATE_READING_REPORT_SQL = f"""WITH {READINGS_CTE},
scanned AS (
  SELECT seq, id, "timestamp", CAST({_SECONDS} AS BIGINT) AS s,
         max(CAST({_SECONDS} AS BIGINT)) OVER (PARTITION BY id ORDER BY seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
  FROM readings
)
SELECT seq, id, "timestamp", newest_before, newest_before - s AS late_by FROM scanned WHERE newest_before > s"""


def timestamp_unit_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading's timestamp unit (seconds or milliseconds) and its value in seconds."""
    return quality.timestamp_units(accepted_readings(spark, tables_dir))


TIMESTAMP_UNIT_CHECK_SQL = (f"WITH {READINGS_CTE} SELECT seq, id, \"timestamp\", CASE WHEN abs(\"timestamp\") > "
                            f"100000000000 THEN 'ms' ELSE 's' END AS unit, CAST({_SECONDS} AS BIGINT) AS seconds "
                            "FROM readings")


def retried_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading lines that repeat an identical line at most 100 lines earlier."""
    return quality.retried_lines(reading_lines(spark, tables_dir), RETRY_WINDOW)


RETRIED_READINGS_SQL = f"""WITH scanned AS (
  SELECT line_id, value, max(line_id) OVER (PARTITION BY value ORDER BY line_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_line_id
  FROM reading_lines WHERE regexp_matches(value, '[^\\x00-\\x20]')
)
SELECT line_id, value, previous_line_id FROM scanned WHERE line_id - previous_line_id <= {RETRY_WINDOW}"""


def sensor_alert_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each unbroken run of readings hotter than 35 degrees of a sensor, and whether it is over."""
    return quality.alert_episodes(accepted_readings(spark, tables_dir), ALERT_THRESHOLD)


SENSOR_ALERT_EPISODES_SQL = f"""WITH {READINGS_CTE},
scanned AS (
  SELECT seq, id, temperature, temperature > 35 AND NOT isnan(temperature) AS hot,
         max(seq) OVER (PARTITION BY id) AS newest,
         count(*) FILTER (WHERE NOT (temperature > 35 AND NOT isnan(temperature))) OVER (PARTITION BY id ORDER BY seq) AS run
  FROM readings
)
SELECT id, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS readings, max(temperature) AS peak,
       any_value(newest) > max(seq) AS ended
FROM scanned WHERE hot GROUP BY id, run"""


def temperature_table_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored temperature rows of each sensor against its latest reading."""
    return quality.stored_against_latest(latest_reading_per_sensor(accepted_readings(spark, tables_dir)),
                                         read_table(spark, tables_dir, "temperatures"))


TEMPERATURE_TABLE_CHECK_SQL = f"""WITH {READINGS_CTE},
latest AS (SELECT id, arg_max(temperature, seq) AS latest_temp FROM readings GROUP BY id)
SELECT coalesce(t.sensor, l.id) AS sensor, any_value(latest_temp) AS latest_temp, count(t.sensor) AS stored_rows,
       count(*) FILTER (WHERE t.temp = latest_temp) AS matching_rows
FROM temperatures t FULL JOIN latest l ON t.sensor = l.id GROUP BY 1"""
