"""Work that has to stay small or spread out: stored join sides, sketches, near codes and common task names."""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import functions as F

from gantry.operators.materialize import store_for_joins, store_rows
from gantry.plans import audits as au
from gantry.plans import matching as mt
from gantry.plans.portfolio import snapshot_tasks
from gantry.plans.schedule import hierarchy_of_projects, schedule_hierarchy, wbs_path_index, wbs_paths
from gantry.plans.sites import site_schedule_nodes
from gantry.plans.tasks import current_tasks
from gantry.sources.tables import CALENDAR_SCHEMA, TASK_SCHEMA, WBS_SCHEMA


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_side_stored_for_joins_is_not_shuffled_again(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        nodes = store_for_joins(spark.range(100).selectExpr("id % 7 AS p", "id AS parent"), ["p", "parent"])
        level = store_rows(spark.range(50).selectExpr("id % 7 AS project", "id AS tip"))
        joined = level.join(nodes, (level["project"] == nodes["p"]) & (level["tip"] == nodes["parent"]))
        assert plan_of(joined).count("Exchange hashpartitioning") == 1
        assert joined.count() == 50
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_stored_rows_are_written_small(spark):
    assert all(f.endswith(".zstd.parquet") for f in store_rows(spark.range(10)).inputFiles())


def test_near_codes_are_looked_for_one_edit_away_first(spark):
    one, two = spark.range(1).select(F.size(mt.shortened(F.lit("SP12345"), 1)), F.size(mt.shortened(F.lit("SP12345")))).first()
    assert one == 8 and two > 20
    gaps = spark.createDataFrame([("unit_without_site", "SP12345"), ("unit_without_site", "XY99")], "kind string, key string")
    site = spark.createDataFrame([("SP12346", "a"), ("SP12366", "b"), ("XY00", "c")], "site_code string, site_name string")
    got = {(r["unit_name"], r["site_code"], r["distance"]) for r in mt.unit_site_suggestions(gaps, site).collect()}
    assert got == {("SP12345", "SP12346", 1), ("XY99", "XY00", 2)}


def small_wbs(spark):
    return spark.createDataFrame([(1, 10, 5, "a", "A", "Y"), (1, 11, 10, "b", "B", "N"), (2, 20, None, "c", "C", "Y")], WBS_SCHEMA)


def test_tasks_carry_only_what_is_returned_and_take_sites_from_paths(spark):
    task = [1, 100, 11, "T1", "a name", "TT_Task", *[None] * 6, 8.0, 3, None]
    tasks, calendar = spark.createDataFrame([task], TASK_SCHEMA), spark.createDataFrame([(3, "c", 8.0)], CALENDAR_SCHEMA)
    sites = spark.createDataFrame([(7, 1, "S1", "one"), (8, 1, "S2", "two")], "obs_code long, project_code long, site_code string, site_name string")
    nodes = site_schedule_nodes(schedule_hierarchy(small_wbs(spark), tasks, calendar, labels=sites))
    plan = nodes._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("task_code#") > 1 and plan.count("task_name#") == 1  # named by the table alone
    got = sorted((r.site_code, r.lv, r.code, r.lv1_name, r.TF) for r in nodes.collect() if r.task_code)
    assert got == [("S1", 3, "a.b.T1", "A", 1), ("S2", 3, "a.b.T1", "A", 1)]
    assert nodes.count() == 6


def test_path_nodes_do_not_repeat_their_parents(spark):
    paths = wbs_paths(small_wbs(spark))
    assert paths.schema["path"].dataType.elementType.names == ["id", "code", "name"]
    assert sorted((r.path[-1].id, r.parent) for r in paths.collect()) == [(10, 5), (11, 10), (20, None)]


def test_current_tasks_reduce_only_the_columns_asked_for(spark):
    rows = [[p, 100, 11, "T1", "a name", "TT_Task", *[None] * 6, 8.0, 3, dt.datetime(2026, 1, day)] for p, day in ((1, 1), (2, 5), (2, 5))]
    few = current_tasks(spark.createDataFrame(rows, TASK_SCHEMA), "project_code")
    reduced = few._jdf.queryExecution().optimizedPlan().toString().split("LogicalRDD")[0]
    assert "update_date" in reduced and "task_name" not in reduced
    assert [tuple(r) for r in few.collect()] == [(100, 2)] and few.columns == ["task_code_1", "project_code"]


def test_a_refresh_takes_the_paths_of_all_projects(spark):
    tasks = spark.createDataFrame([[p, i, w, "T", "n", "TT_Task", *[None] * 6, 8.0, 3, None] for p, i, w in ((1, 100, 11), (2, 200, 20))], TASK_SCHEMA)
    calendar = spark.createDataFrame([(3, "c", 8.0)], CALENDAR_SCHEMA)
    changed = spark.createDataFrame([(2,)], "project_code long")
    got = hierarchy_of_projects(wbs_paths(small_wbs(spark)), tasks, calendar, changed).collect()
    assert sorted((r.project_code, r.id, r.lv) for r in got) == [("2", "20", 1), ("2", "200", 2)]


def test_a_path_index_without_names_does_not_carry_them(spark):
    whole, codes = wbs_path_index(small_wbs(spark)), wbs_path_index(small_wbs(spark), names=False)
    assert codes.columns == [c for c in whole.columns if c != "path_names"]
    assert sorted(map(str, codes.collect())) == sorted(map(str, whole.drop("path_names").collect()))
    assert wbs_paths(small_wbs(spark), names=False).schema["path"].dataType.elementType.names == ["id", "code"]


def test_rows_are_compared_in_more_parts_the_more_there_are(spark, monkeypatch):
    monkeypatch.setattr(au, "ROWS_PER_TASK", 100)
    rows = spark.range(3000).selectExpr("nullif(id % 1500, 0) AS id", "double('NaN') AS x", "CAST(NULL AS STRING) AS y")
    counts = au.duplicate_counts("t", rows)
    assert "REPARTITION_BY_NUM" in plan_of(counts) and "30)" in plan_of(counts)
    assert counts.first()[:] == ("t", 3000, 1500, 1499)


def test_tasks_meet_their_sites_without_a_shuffle(spark):
    wbs = spark.createDataFrame([(1, 10, None, "A", "Bridge [당월]", "Y"), (2, 20, None, "A", "Bridge [전월]", "Y")], WBS_SCHEMA)
    sites = spark.createDataFrame([("S1", 1), ("S1", 2)], "site_code string, project_code long")
    tasks = spark.range(9).selectExpr("id", "id % 3 AS project_code")
    joined = snapshot_tasks(tasks, wbs, sites, ["previous", "current"])
    assert "Exchange hashpartitioning" not in plan_of(joined)
    assert {(r["project_code"], r["snapshot"], r["site_code"]) for r in joined.collect()} == {(1, "current", "S1"), (2, "previous", "S1")}
