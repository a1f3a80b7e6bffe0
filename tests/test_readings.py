"""Reading parse, filter, fold and routing jobs against the reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sluice.operators import keyed, readings as rd
from sluice.plans import readings as plans
from tests.conftest import assert_same_rows, duck

QUERIES = ["parse_readings", "parse_rejects", "threshold_filter", "keyword_filter", "render_records",
           "alert_map", "sensor_filter_alerts", "latest_reading_per_sensor", "rolling_reduce",
           "split_tags", "select_tag", "select_tags", "warning_projection", "union_streams",
           "connect_comap", "sensor_route_merge", "key_by", "running_level"]


@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, sf_small, name):
    con = duck(sf_small)
    df = getattr(plans, name)(spark, sf_small)
    assert_same_rows(df, con, getattr(plans, f"{name.upper()}_SQL"))


def lines(spark, values):
    return spark.createDataFrame(list(enumerate(values, start=1)), "line_id long, value string")


def test_parse_edge_cases(spark):
    rows = lines(spark, ["s, 1, 2.0, extra", "\ts\t,\t7 ,\t3.5\t", "s, 1", "s, 12.0, 2", "s, 1, x", "",
                         "  ", "s,1,NaN", "s,1,n/a", "s,+5,-.5e1", "a,,", ",1,2", "s,99999999999999999999,1",
                         "s,1,1.", "s,1,inf", "s,1,Infinity", "s,1,1.5d"])
    ok = {r.seq: (r.id, r.timestamp, r.temperature) for r in rd.parse_readings(rows).collect()}
    bad = {r.line_id: r.reason for r in rd.parse_rejects(rows).collect()}
    assert ok[1] == ("s", 1, 2.0)
    assert ok[2] == ("s", 7, 3.5)
    assert ok[10] == ("s", 5, -5.0)
    assert ok[12] == ("", 1, 2.0)
    assert ok[14] == ("s", 1, 1.0)
    assert ok[8][2] != ok[8][2]  # NaN
    assert bad == {3: "fields", 4: "timestamp", 5: "temperature", 6: "fields", 7: "fields",
                   9: "temperature", 11: "fields", 13: "timestamp", 15: "temperature",
                   16: "temperature", 17: "temperature"}
    assert len(ok) + len(bad) == rows.count()


def test_a_line_is_split_once(spark):
    lines = spark.range(3).select(F.col("id").alias("line_id"), F.concat_ws(",", F.lit("a"), "id", "id").alias("value"))
    plan = rd.parse_readings(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1


def test_strict_parse_names_line(spark):
    rows = lines(spark, ["s, 1, 2.0", "broken", "s, 2, 3.0"])
    with pytest.raises(Exception, match="line_id=2"):
        rd.parse_readings_strict(rows).take(1)
    good = lines(spark, ["s, 1, 2.0", "t, 2, 3.0"])
    assert rd.parse_readings_strict(good).count() == 2


def test_render_forms(spark):
    df = spark.createDataFrame([(1, "sensor_1", 1547718206, 35.1), (2, "a", 1, 35.0), (3, "b", 2, 1e7),
                                (4, "c", 3, 1e-4), (5, "d", 4, -0.0), (6, "e", 5, float("nan"))],
                               "seq long, id string, timestamp long, temperature double")
    out = dict(rd.render_records(df).collect())
    assert out[1] == "SensorReading(sensor_1,1547718206,35.1)"
    assert out[2] == "SensorReading(a,1,35.0)"
    assert out[3] == "SensorReading(b,2,1.0E7)"
    assert out[4] == "SensorReading(c,3,1.0E-4)"
    assert out[5] == "SensorReading(d,4,-0.0)"
    assert out[6] == "SensorReading(e,5,NaN)"
    alerts = dict(rd.alert_map(df).collect())
    assert alerts[2] == "正常" and alerts[1].startswith("SensorReading(")


def test_rolling_reduce_ignores_later_timestamps(spark):
    df = spark.createDataFrame([(1, "k", 100, 1.0), (2, "k", 50, 2.0), (3, "k", 900, 3.0), (4, "j", 7, 4.0)],
                               "seq long, id string, timestamp long, temperature double")
    out = {r.seq: r.timestamp for r in keyed.rolling_reduce(df).collect()}
    assert out == {1: 100, 2: 101, 3: 102, 4: 7}


@pytest.mark.parametrize("block", [1, 3, 1 << 20])
def test_blocked_scans_equal_plain_windows(spark, sf_small, block):
    from pyspark.sql import Window
    readings = plans.accepted_readings(spark, sf_small)
    w = Window.partitionBy("id").orderBy("seq")
    want = readings.select("seq", (F.first("timestamp").over(w) + F.row_number().over(w) - 1).alias("ts"))
    got = keyed.rolling_reduce(readings, block_size=block).select("seq", F.col("timestamp").alias("ts"))
    assert sorted(got.collect()) == sorted(want.collect())
    counts = keyed.running_count(readings, ["id"], ["seq"], "n", block_size=block)
    want_n = readings.select("seq", F.row_number().over(w).alias("n"))
    assert sorted(counts.select("seq", "n").collect()) == sorted(want_n.collect())


def test_keyed_fold_is_sequential(spark):
    df = spark.createDataFrame([(i, "k" if i % 3 else "j", float(i)) for i in range(1, 40)],
                               "seq long, id string, temperature double")

    def smooth(acc, row):
        return row["temperature"] if acc is None else 0.5 * acc + 0.5 * row["temperature"]

    out = keyed.keyed_fold(df, "id", "seq", smooth, "seq long, id string, temperature double, value double")
    got = {r.seq: r.value for r in out.collect()}
    expect, acc = {}, {}
    for i in range(1, 40):
        k = "k" if i % 3 else "j"
        acc[k] = float(i) if k not in acc else 0.5 * acc[k] + 0.5 * i
        expect[i] = acc[k]
    assert got == expect


def test_numbers_print_with_the_fewest_digits(spark):
    from sluice.functions.render import double_text
    # The first two are numbers for which some JVMs print a digit too many.
    texts = ["-6.20365445455555E17", "1.1744623489347198E17", "0.002", "4.9E-324", "1.0E7", "9999999.5", "-0.0", "NaN", "Infinity"]
    numbers = spark.createDataFrame([(k, float(t)) for k, t in enumerate(texts)], "k int, x double").coalesce(1)
    assert [r.t for r in numbers.select("k", double_text(numbers.x).alias("t")).orderBy("k").collect()] == texts
