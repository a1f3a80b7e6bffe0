"""Work folder and checkpoint helpers."""

from __future__ import annotations

from sluice.session import materialize, new_path, work_dir


def test_work_dir_comes_from_the_session(spark):
    folder = work_dir(spark)
    assert folder == spark.sparkContext.getCheckpointDir().rstrip("/")
    first, second = new_path(spark, "x"), new_path(spark, "x")
    assert first != second and first.startswith(folder + "/x-")


def test_materialize_cuts_lineage_and_keeps_rows(spark):
    df = spark.range(100).selectExpr("id", "id * 2 AS twice")
    done = materialize(df.filter("id % 7 = 0"))
    assert sorted(r.id for r in done.collect()) == list(range(0, 100, 7))
    plan = done._jdf.queryExecution().optimizedPlan().toString()
    assert "Filter" not in plan
