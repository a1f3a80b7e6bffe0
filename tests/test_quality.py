"""Reading-quality reports against the reference SQL and with small blocks."""

from __future__ import annotations

import pytest

from sluice.operators.quality import retried_lines
from sluice.operators import quality
from sluice.plans import quality as plans
from sluice.plans.readings import accepted_readings, reading_lines
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize("name", ["late_reading_report", "timestamp_unit_check", "retried_readings",
                                  "sensor_alert_episodes", "temperature_table_check"])
def test_matches_reference_sql(spark, sf_small, name):
    assert_same_rows(getattr(plans, name)(spark, sf_small), duck(sf_small), getattr(plans, f"{name.upper()}_SQL"))


def test_small_blocks(spark, sf_small):
    con = duck(sf_small)
    assert_same_rows(quality.late_readings(accepted_readings(spark, sf_small), block_size=50), con,
                     plans.LATE_READING_REPORT_SQL)
    assert_same_rows(quality.retried_lines(reading_lines(spark, sf_small), 100, block_size=50), con,
                     plans.RETRIED_READINGS_SQL)


def test_blank_lines_are_not_retries(spark):
    lines = spark.createDataFrame([(1, "\t "), (2, "\t "), (3, "a"), (4, "a")], "line_id long, value string")
    assert [r.line_id for r in retried_lines(lines).collect()] == [4]


def test_episodes_end_with_a_cool_reading(spark):
    rows = [(1, "a", 36.0), (2, "b", 40.0), (3, "a", 37.0), (4, "a", float("nan")), (5, "a", 35.5), (6, "b", 35.0)]
    readings = spark.createDataFrame(rows, "seq long, id string, temperature double")
    for block in (2, 1 << 20):
        got = sorted(tuple(r) for r in quality.alert_episodes(readings, 35.0, block).collect())
        assert got == [("a", 1, 3, 2, 37.0, True), ("a", 5, 5, 1, 35.5, False), ("b", 2, 2, 1, 40.0, True)]
