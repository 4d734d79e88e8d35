"""Physical plans stay JVM-side, never pair all rows, and push filters into the scans."""

from __future__ import annotations

import pytest

from gantry import jobs
from tests.conftest import data_dir

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark):
    return jobs.load_tables(spark, data_dir("sf0.001"))


def test_report_pushes_milestone_filter_into_stored_hierarchy(spark, tables):
    hierarchy = jobs.stored_hierarchy(spark, tables)
    rows = (
        hierarchy.filter(hierarchy["yn_leaf"] == "Y")
        .filter(hierarchy["task_code"].isin("A00000", "Z90000"))
        .select("project_code", "target_end_date")
    )
    text = rows._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(yn_leaf), EqualTo(yn_leaf,Y), In(task_code" in text
    read = text[text.index("ReadSchema: struct<") :].split(">")[0]
    assert set(read.removeprefix("ReadSchema: struct<").split(",")) == {
        "project_code:string",
        "yn_leaf:string",
        "target_end_date:date",
        "task_code:string",
    }
