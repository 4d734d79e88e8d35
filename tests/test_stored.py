"""Stored tables are replaced without disturbing readers; streams go on where they stopped."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from gantry import jobs
from gantry.operators.upsert import CurrentRows
from gantry.plans import structure, tasks
from gantry.sources.tables import TABLE_FILES, newest_version
from tests.conftest import data_dir, normalise

FOLDER = "sf0.001"


def test_a_second_write_replaces_the_first(spark):
    target = tempfile.mkdtemp(prefix="gantry-table-")
    first = jobs.task_latest_version(spark, data_dir(FOLDER), target)
    rows = first.count()
    second = jobs.task_latest_version(spark, data_dir("odd"), target)
    assert second.count() != rows == first.count()
    assert normalise(newest_version(spark, target).collect()) == normalise(second.collect())
    # A write that stopped halfway has no success mark and doesn't count.
    os.mkdir(f"{target}/version=99999999999999999999")
    assert newest_version(spark, target).count() == second.count()


def test_the_report_reads_a_stored_hierarchy(spark):
    target = tempfile.mkdtemp(prefix="gantry-table-")
    with pytest.raises(FileNotFoundError):
        newest_version(spark, target)
    jobs.schedule_hierarchy(spark, data_dir(FOLDER), target)
    got = jobs.site_report(spark, data_dir(FOLDER), hierarchy=target)
    assert normalise(got.collect()) == normalise(jobs.site_report(spark, data_dir(FOLDER)).collect())


def test_current_rows_survive_replays_and_compaction(spark):
    schema = "task_code_1 long, update_date timestamp, task_name string"
    row = lambda task, day, name: (task, datetime(2026, 1, day), name)
    updates = [[row(1, 1, "a"), row(2, 5, "b")], [row(1, 3, "c")], [row(2, 2, "late")], [], [row(3, 4, "d"), row(None, 1, "e")]]
    frames = [spark.createDataFrame(u, schema) for u in updates]
    current = CurrentRows(tempfile.mkdtemp(prefix="gantry-current-"), frames[0].schema, compact_every=2)
    assert current.read(spark).count() == 0
    for number, frame in enumerate(frames):
        current.merge(frame, number)
        current.merge(frame, number)  # as after a stop
    got = {(r["task_code_1"], r["task_name"]) for r in current.read(spark).collect()}
    assert got == {(1, "c"), (2, "b"), (3, "d"), (None, "e")}
    assert current.read(spark).count() == 4


STREAMS = [
    jobs.task_stream_latest, jobs.hourly_update_counts, jobs.streaming_project_progress, jobs.negative_float_alerts,
    jobs.milestone_change_stream, jobs.project_update_sessions, jobs.streaming_site_report,
]


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_a_stream_job_started_again_goes_on(spark, job):
    folder, root = tempfile.mkdtemp(prefix="gantry-tables-"), tempfile.mkdtemp(prefix="gantry-stream-")
    for name, file in TABLE_FILES.items():
        if name != "task":
            os.symlink(f"{data_dir(FOLDER)}/{file}", f"{folder}/{file}")
    extract = pq.read_table(f"{data_dir(FOLDER)}/{TABLE_FILES['task']}")
    parts, half = f"{folder}/{TABLE_FILES['task']}", extract.num_rows // 2
    os.mkdir(parts)
    pq.write_table(extract.slice(half), f"{parts}/a.parquet")
    job(spark, folder, root)
    pq.write_table(extract.slice(0, half), f"{parts}/b.parquet")
    got = normalise(job(spark, folder, root).collect())
    assert sorted(os.listdir(f"{root}/_checkpoint/commits"))[-1] == "1"
    assert got == normalise(job(spark, data_dir(FOLDER)).collect())


def test_lost_nodes_are_described(spark):
    # A made-up project: root 1, a loop of 5 and 6, and a chain too deep for two levels.
    wbs = spark.createDataFrame(
        [(9, 1, None, "R", "root", "Y"), (9, 2, 1, "A", "deep", "N"), (9, 3, 2, "B", "deeper", "N"), (9, 3, 2, "B", "deeper", "N"),
         (9, 5, 6, "C", "loop", "N"), (9, 6, 5, None, "pool", "N")],
        "project_code long, wbs_code long, upper_wbs_code long, wbs_short_name string, wbs_name string, project_node_flag string",
    )
    versions = [(9, 70, 5, "T0", "old", 1, 1.0), (9, 70, 5, "T1", "new", 4, 2.0), (9, 71, 44, "T2", "stray", 5, 1.0), (9, 72, 1, "T3", "fine", 4, 1.0)]
    task = spark.createDataFrame(
        versions, "project_code long, task_code_1 long, wbs_code long, task_code string, task_name string, clndr_code long, day double"
    ).selectExpr(
        "project_code", "task_code_1", "wbs_code", "task_code", "task_name", "'TT_Task' AS task_type", "date'2026-01-01' AS target_begin_date",
        "date'2026-01-01' AS target_end_date", "'' AS act_begin_date", "date'2026-01-01' AS act_end_date", "date'2026-01-02' AS early_end_date",
        "date'2026-01-03' AS expect_end_date", "0D AS total_float_hr_count", "clndr_code", "timestamp_seconds(day) AS update_date",
    )
    calendar = spark.createDataFrame([(4, "week", 8.0)], "clndr_code long, clndr_name string, day_hr_count double")
    rows = structure.lost_node_details(wbs, task, calendar, max_depth=2).collect()
    got = {(r.id, r.is_task): (r.reason, r.code, r.name, r.upper_id, r.clndr_code, r.clndr_name, r.day_hr_count) for r in rows}
    assert len(rows) == len(got)
    assert got == {
        (3, False): ("too_deep", "B", "deeper", 2, None, None, None),
        (5, False): ("cycle", "C", "loop", 6, None, None, None),
        (6, False): ("cycle", None, "pool", 5, None, None, None),
        (70, True): ("cycle", "T1", "new", 5, 4, "week", 8.0),
        (71, True): ("missing_parent", "T2", "stray", 44, 5, None, None),
    }


def test_history_holds_the_latest_version_of_any_moment(spark):
    task = jobs.load_tables(spark, data_dir(FOLDER)).task
    history = tasks.task_history(task).persist()
    for moment in ("2025-10-01", "2026-02-01", "2030-01-01"):
        held = history.filter(f"valid_from <= '{moment}' AND (valid_to > '{moment}' OR valid_to IS NULL)").drop("valid_from", "valid_to")
        latest = tasks.current_tasks(task.filter(f"update_date <= '{moment}'")).drop("update_date")
        assert normalise(held.collect()) == normalise(latest.select(*held.columns).collect())
    history.unpersist()
