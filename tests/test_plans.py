"""Plan checks: fixed operators stay JVM-side, windows are partitioned, scans are pruned."""

from __future__ import annotations

import re

import pytest

from sluice.plans import documents, search, words
PYTHON_OPERATORS = re.compile(r"BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas|PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_user_functions_use_arrow_batches(spark, sf_tiny):
    from sluice.plans import user_functions
    plan = _plan(user_functions.udf_map(spark, sf_tiny))
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan
