"""Small hand-worked schedules with known answers, including the awkward rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gantry.functions.keys import key_from_number, key_from_text
from gantry.functions.text import clean_site_code
from gantry.plans import schedule as sch
from gantry.sources.tables import CALENDAR_SCHEMA, TASK_SCHEMA, WBS_SCHEMA

D = dt.date


def wbs_df(spark, rows):
    return spark.createDataFrame(rows, WBS_SCHEMA)


def task_df(spark, rows):
    full = []
    for r in rows:
        project, tid, wbs, code, hours, cal = r
        full.append((project, tid, wbs, code, f"Task {code}", "TT_Task", None, None, None, None, None, None, hours, cal, dt.datetime(2025, 1, 1)))
    return spark.createDataFrame(full, TASK_SCHEMA)


def cal_df(spark, rows):
    return spark.createDataFrame([(c, f"cal {c}", h) for c, h in rows], CALENDAR_SCHEMA)


@pytest.fixture
def bridge(spark):
    wbs = wbs_df(
        spark,
        [
            (1, 10, 999, "P", "Bridge", "Y"),
            (1, 11, 10, "CIV", "Civil", "N"),
            (1, 12, 11, None, "Piers", "N"),
            (1, 13, 10, "EMP", "Empty", "N"),
            (1, 14, 77, "ORP", "Orphan", "N"),
            (2, 15, 10, "X", "Other project", "N"),
        ],
    )
    task = task_df(
        spark,
        [
            (1, 101, 11, "T1", 15.0, 1),
            (1, 102, 11, "T2", -12.0, 1),
            (1, 103, 12, "T3", 16.0, 2),
            (1, 104, 10, "T4", 40.0, 9),
            (1, 105, 14, "T5", 8.0, 1),
        ],
    )
    return wbs, task, cal_df(spark, [(1, 8.0), (2, 0.0)])


def test_hand_worked_hierarchy(ansi_spark, bridge):
    wbs, task, cal = bridge
    out = sch.schedule_hierarchy(wbs, task, cal)
    got = {
        r["id"]: (r["lv"], r["code"], r["yn_leaf"], r["lv1_id"], r["lv2_id"], r["lv3_id"], r["lv4_id"], r["TF"])
        for r in out.collect()
    }
    assert got == {
        "10": (1, "P", "N", "10", None, None, None, None),
        "11": (2, "P.CIV", "N", "10", "11", None, None, None),
        "13": (2, "P.EMP", "N", "10", "13", None, None, None),
        "104": (2, "P.T4", "Y", "10", "104", None, None, None),
        "12": (3, None, "N", "10", "11", "12", None, None),
        "101": (3, "P.CIV.T1", "Y", "10", "11", "101", None, 1),
        "102": (3, "P.CIV.T2", "Y", "10", "11", "102", None, -1),
        "103": (4, None, "Y", "10", "11", "12", "103", None),
    }
    assert out.columns == [name for name, _ in sch.hierarchy_columns()]
    wbs_row = out.filter(F.col("id") == "11").first()
    assert (wbs_row["prj_code"], wbs_row["prj_category"], wbs_row["total_float"]) == ("CIV", "Civil", 0.0)
    assert wbs_row["task_code"] is None and wbs_row["clndr_code"] is None


def test_depth_cap_and_chain(spark):
    rows = [(1, 1, None, "R", "root", "Y")] + [(1, k, k - 1, f"N{k}", f"n{k}", "N") for k in range(2, 11)]
    wbs = wbs_df(spark, rows)
    task = task_df(spark, [])
    cal = cal_df(spark, [(1, 8.0)])
    assert sch.schedule_hierarchy(wbs, task, cal).count() == 9
    assert sch.schedule_hierarchy(wbs, task, cal, max_depth=10).count() == 10


def test_flagged_child_appears_twice(spark):
    wbs = wbs_df(spark, [(1, 1, None, "A", "a", "Y"), (1, 2, 1, "B", "b", "Y")])
    out = sch.schedule_hierarchy(wbs, task_df(spark, []), cal_df(spark, [(1, 8.0)]))
    assert sorted((r["id"], r["lv"]) for r in out.collect()) == [("1", 1), ("2", 1), ("2", 2)]


def test_self_parent_root_repeats_to_cap(spark):
    wbs = wbs_df(spark, [(1, 1, 1, "A", "a", "Y")])
    out = sch.schedule_hierarchy(wbs, task_df(spark, []), cal_df(spark, [(1, 8.0)]))
    assert sorted(r["lv"] for r in out.collect()) == list(range(1, 10))


def test_repeated_task_row_gives_two_rows(spark):
    wbs = wbs_df(spark, [(1, 1, None, "A", "a", "Y")])
    task = task_df(spark, [(1, 5, 1, "T", 8.0, 1), (1, 5, 1, "T", 8.0, 1)])
    out = sch.schedule_hierarchy(wbs, task, cal_df(spark, [(1, 8.0)]))
    assert out.filter(F.col("yn_leaf") == "Y").count() == 2


def test_task_id_equal_to_wbs_id_has_no_children(spark):
    wbs = wbs_df(spark, [(1, 1, None, "A", "a", "Y"), (1, 7, 1, "B", "b", "N"), (1, 8, 7, "C", "c", "N")])
    task = task_df(spark, [(1, 7, 1, "T", 8.0, 1)])
    out = sch.schedule_hierarchy(wbs, task, cal_df(spark, [(1, 8.0)])).collect()
    task_rows = [r for r in out if r["yn_leaf"] == "Y"]
    assert len(task_rows) == 1 and task_rows[0]["lv"] == 2
    wbs7 = [r for r in out if r["id"] == "7" and r["yn_leaf"] == "N"]
    assert len(wbs7) == 1 and wbs7[0]["task_code"] is None
    assert [r["lv"] for r in out if r["id"] == "8"] == [3]


def test_task_id_in_two_projects_keeps_own_calendar(spark):
    wbs = wbs_df(spark, [(1, 1, None, "A", "a", "Y"), (2, 2, None, "B", "b", "Y")])
    task = task_df(spark, [(1, 5, 1, "T", 16.0, 1), (2, 5, 2, "T", 16.0, 2)])
    out = sch.schedule_hierarchy(wbs, task, cal_df(spark, [(1, 8.0), (2, 4.0)]))
    got = sorted((r["project_code"], r["clndr_code"], r["TF"]) for r in out.filter(F.col("yn_leaf") == "Y").collect())
    assert got == [("1", 1, 2), ("2", 2, 4)]


@pytest.mark.parametrize(
    "hours,day,expected",
    [(15.0, 8.0, 1), (-12.0, 8.0, -1), (8.0, 0.0, None), (8.0, None, None), (None, 8.0, None),
     (float("nan"), 8.0, None), (1e300, 8.0, None), (float("inf"), 8.0, None), (-1e12, 1.0, None)],
)
def test_float_days_edges(ansi_spark, hours, day, expected):
    from gantry.functions.floats import float_days

    df = ansi_spark.createDataFrame([(hours, day)], "h double, d double")
    assert df.select(float_days(F.col("h"), F.col("d")).alias("x")).first()["x"] == expected


def test_key_normalization_rules(ansi_spark):
    texts = ["101.0", "101.9", " 007 ", "abc", "1e2", "3000000000", "+5", "-3.5", "", "99999999999999999999", None]
    df = ansi_spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["k"] for r in df.select(key_from_text(F.col("t")).alias("k")).collect()]
    assert got == [101, 101, 7, None, None, 3000000000, 5, -3, None, None, None]
    nums = [101.0, 101.9, -2.7, float("nan"), float("inf"), 1e19, None]
    df = ansi_spark.createDataFrame([(x,) for x in nums], "x double")
    got = [r["k"] for r in df.select(key_from_number(F.col("x")).alias("k")).collect()]
    assert got == [101, 101, -2, None, None, None, None]


def test_clean_site_code(spark):
    df = spark.createDataFrame([("AB-1",), ("AB-10",), ("A-1B-1",)], "n string")
    assert [r[0] for r in df.select(clean_site_code(F.col("n"))).collect()] == ["AB", "AB0", "AB"]


REPORT_ROWS = [
    ("Alpha", 1, "A [Baseline]", "A00000", "TT_Mile", D(2023, 1, 10), None),
    ("Alpha", 1, "A [Baseline]", "A90000", "TT_FinMile", None, D(2025, 6, 30)),
    ("Alpha", 1, "A [Baseline]", "Z90000", "TT_FinMile", None, D(2025, 6, 15)),
    ("Alpha", 2, "A [전월]", "A90030", "TT_FinMile", None, D(2025, 7, 31)),
    ("Alpha", 2, "A [전월]", "Z90000", "TT_FinMile", None, D(2025, 9, 1)),
    ("Alpha", 3, "A [당월]", "A00000", "TT_Mile", D(2023, 1, 5), None),
    ("Alpha", 3, "A [당월]", "A90010", "TT_FinMile", None, D(2025, 8, 31)),
    ("Alpha", 3, "A [당월]", "A90020", "TT_FinMile", None, D(2025, 9, 30)),
    ("Alpha", 3, "A [당월]", "A90099", "TT_Task", None, D(2027, 1, 1)),
    ("Alpha", 3, "A [당월]", "Z10000", "TT_FinMile", None, D(2025, 5, 1)),
    ("Alpha", 3, "A [당월]", "Z90000", "TT_FinMile", None, D(2025, 10, 10)),
    ("Beta", 4, "B [Baseline]", "A90000", "TT_FinMile", None, D(2024, 12, 31)),
    ("Beta", 5, "B [금월]", "A00000", "TT_Mile", D(2022, 3, 1), None),
    ("Beta", 5, "B [금월]", "A90000", "TT_FinMile", None, D(2025, 2, 28)),
    ("Beta", 5, "B [금월]", "Z90000", "TT_FinMile", None, D(2024, 12, 20)),
    ("Beta", 6, "B2 [당월]", "Z90000", "TT_Task", None, D(2024, 12, 1)),
    ("Beta", 7, "B [전월]", "A00000", "TT_Mile", D(2022, 2, 1), None),
    ("Gamma", 8, "C [당월] [Baseline]", "A90000", "TT_FinMile", None, D(2026, 1, 31)),
    ("Gamma", 9, "C [당월]", "A90010", "TT_FinMile", None, D(2026, 3, 31)),
    ("Gamma", 9, "C [당월]", "A90020", "TT_FinMile", None, None),
    ("Gamma", 9, "C [당월]", "Z90000", "TT_FinMile", None, D(2026, 2, 10)),
    ("Gamma", 10, "C [전월]", "A00000", "TT_Mile", D(2024, 4, 1), None),
    ("Delta", 11, "D [baseline]", "Z90000", "TT_FinMile", None, D(2025, 1, 1)),
    ("Omit", 12, "E [당월]", "Z90000", "TT_FinMile", None, D(2025, 1, 1)),
]


def report_inputs(spark, rows):
    cols = ", ".join(
        [
            "site_name string, project_code bigint, lv1_name string, task_code string, task_type string",
            "target_begin_date date, target_end_date date",
        ]
    )
    df = spark.createDataFrame(rows, cols)
    hierarchy = df.select(
        F.col("project_code").cast("string").alias("project_code"),
        F.lit("x").alias("id"),
        "lv1_name",
        F.lit(None).cast("string").alias("code"),
        F.lit("n").alias("name"),
        "task_code",
        "task_type",
        "target_begin_date",
        "target_end_date",
        F.lit(None).cast("date").alias("act_begin_date"),
        F.lit(None).cast("date").alias("act_end_date"),
        F.lit(None).cast("date").alias("early_end_date"),
        F.lit(0.0).alias("total_float"),
        F.lit("Y").alias("yn_leaf"),
    )
    site_map = df.select(
        F.lit(1).cast("bigint").alias("obs_code"), "project_code", F.col("site_name").alias("site_code"), "site_name"
    ).distinct()
    return hierarchy, site_map


def test_lookup_joins(spark, bridge):
    from gantry.operators.lookups import attach_calendar_code, attach_task_attributes, attach_wbs_attributes

    wbs, task, cal = bridge
    rows = spark.createDataFrame([("1", "101"), ("1", "11"), ("2", "101")], "project_code string, id string")
    got = {(r["project_code"], r["id"]): r["task_code"] for r in attach_task_attributes(rows, task).collect()}
    assert got == {("1", "101"): "T1", ("1", "11"): None, ("2", "101"): None}
    got = {(r["project_code"], r["id"]): r["prj_code"] for r in attach_wbs_attributes(rows, wbs).collect()}
    assert got == {("1", "101"): None, ("1", "11"): "CIV", ("2", "101"): None}
    got = {(r["project_code"], r["id"]): r["clndr_code"] for r in attach_calendar_code(rows, task).collect()}
    assert got == {("1", "101"): 1, ("1", "11"): None, ("2", "101"): 1}


def test_nodes_at_depth(spark, bridge):
    wbs, _, _ = bridge
    paths = sch.wbs_paths(wbs)
    assert sorted(r["path"][-1]["id"] for r in sch.nodes_at_depth(paths, 2).collect()) == [11, 13]
