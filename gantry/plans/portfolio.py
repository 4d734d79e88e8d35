"""Per-site views of the current schedules: changes, variance, workload, overdue and upcoming work.

A project's snapshot is its root's tag; a project belongs to the sites of the
project-to-site map. Tasks are the current version of each task. The site map is
reduced to distinct ``(site_code, project_code)`` pairs first, so a project
linked to a site through several units is counted once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gantry.functions.dates import days_between
from gantry.operators.materialize import store_rows
from gantry.plans.snapshots import project_snapshots, snapshot_classification
from gantry.plans.tasks import is_work

DEFAULT_AS_OF = dt.date(2026, 7, 1)


def site_projects(site_map: DataFrame) -> DataFrame:
    return site_map.select("site_code", "project_code").distinct()


def snapshot_tasks(current: DataFrame, wbs: DataFrame, site_map: DataFrame, snapshots: list[str]) -> DataFrame:
    """Current tasks of projects whose snapshot is one of ``snapshots``, with their site codes."""
    snaps = project_snapshots(wbs).filter(F.col("snapshot").isin(snapshots))
    # The tasks are joined once, so that adaptive execution can split a project with very many.
    # They are stored first: Spark then knows how few bytes they have, and needn't shuffle the tasks to meet them.
    projects = store_rows(snaps.join(site_projects(site_map), "project_code"))
    return current.join(projects, "project_code")


def _paired_ends(current, wbs, site_map, first: str, second: str) -> DataFrame:
    rows = snapshot_tasks(current, wbs, site_map, [first, second])
    return rows.groupBy("site_code", "task_code").agg(
        F.min(F.when(F.col("snapshot") == first, F.col("target_end_date"))).alias("_a"),
        F.min(F.when(F.col("snapshot") == second, F.col("target_end_date"))).alias("_b"),
    )


def month_over_month_task_changes(current: DataFrame, wbs: DataFrame, site_map: DataFrame) -> DataFrame:
    """Per site and task code, planned finishes that moved between last month and this month."""
    ends = _paired_ends(current, wbs, site_map, "previous", "current")
    moved = ends.filter(F.col("_a").isNotNull() & F.col("_b").isNotNull() & (F.col("_a") != F.col("_b")))
    return moved.select(
        "site_code",
        "task_code",
        F.col("_a").alias("prev_end"),
        F.col("_b").alias("cur_end"),
        days_between(F.col("_b"), F.col("_a")).alias("shift_days"),
    )


def baseline_task_variance(current: DataFrame, wbs: DataFrame, site_map: DataFrame) -> DataFrame:
    """Per site and task code, this month's planned finish against the baseline's."""
    ends = _paired_ends(current, wbs, site_map, "baseline", "current")
    both = ends.filter(F.col("_a").isNotNull() & F.col("_b").isNotNull())
    return both.select(
        "site_code",
        "task_code",
        F.col("_a").alias("baseline_end"),
        F.col("_b").alias("current_end"),
        days_between(F.col("_b"), F.col("_a")).alias("variance_days"),
    )


def site_portfolio_summary(
    current_with_float: DataFrame, wbs: DataFrame, site_map: DataFrame
) -> DataFrame:
    """Per mapped site: snapshot projects, current tasks and tasks on negative float.

    Tasks are counted per project first, so the site join moves one row per project."""
    pairs = site_projects(site_map)
    snaps = project_snapshots(wbs)
    per_project = current_with_float.groupBy("project_code").agg(
        F.count(F.lit(1)).alias("_tasks"), F.count(F.when(F.col("float_days") < 0, 1)).alias("_neg")
    )
    flags = snaps.groupBy("project_code").agg(
        *[F.max(F.when(F.col("snapshot") == s, 1).otherwise(0)).alias(f"_{s}") for s in ("baseline", "previous", "current")]
    )
    rows = pairs.join(per_project, "project_code", "left").join(flags, "project_code", "left")
    agg = rows.groupBy("site_code").agg(
        F.count(F.lit(1)).alias("projects"),
        F.coalesce(F.sum("_baseline"), F.lit(0)).cast("bigint").alias("baseline_projects"),
        F.coalesce(F.sum("_previous"), F.lit(0)).cast("bigint").alias("previous_projects"),
        F.coalesce(F.sum("_current"), F.lit(0)).cast("bigint").alias("current_projects"),
        F.coalesce(F.sum("_tasks"), F.lit(0)).cast("bigint").alias("tasks"),
        F.coalesce(F.sum("_neg"), F.lit(0)).cast("bigint").alias("negative_float_tasks"),
    )
    names = site_map.select("site_code", "site_name").distinct()
    return agg.join(names, "site_code", "inner").select(
        "site_code",
        "site_name",
        "projects",
        "baseline_projects",
        "previous_projects",
        "current_projects",
        "tasks",
        "negative_float_tasks",
    )


def overdue_tasks(current: DataFrame, wbs: DataFrame, site_map: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Unfinished tasks of this month's schedules whose planned finish lies before ``as_of``."""
    day = F.lit(as_of)
    rows = snapshot_tasks(current, wbs, site_map, ["current"]).filter(
        F.col("act_end_date").isNull() & (F.col("target_end_date") < day)
    )
    return rows.select(
        "site_code", "project_code", "task_code_1", "task_code", "target_end_date",
        days_between(day, F.col("target_end_date")).alias("days_overdue"),
    ).distinct()


def upcoming_milestones(
    current: DataFrame, wbs: DataFrame, site_map: DataFrame, as_of: dt.date = DEFAULT_AS_OF, horizon_days: int = 90
) -> DataFrame:
    """Unfinished milestones of this month's schedules due within ``horizon_days`` of ``as_of``."""
    day = F.lit(as_of)
    due = F.coalesce(F.col("target_end_date"), F.col("target_begin_date"))
    rows = (
        snapshot_tasks(current, wbs, site_map, ["current"])
        .filter(F.col("task_type").isin("TT_Mile", "TT_FinMile") & F.col("act_end_date").isNull())
        .withColumn("due_date", due)
        .filter((F.col("due_date") >= day) & (F.col("due_date") <= F.date_add(day, horizon_days)))
    )
    return rows.select(
        "site_code", "project_code", "task_code_1", "task_code", "due_date",
        days_between(F.col("due_date"), day).alias("days_left"),
    ).distinct()


def work_package_slip(path_index: DataFrame, wbs: DataFrame, rollup: DataFrame, site_map: DataFrame) -> DataFrame:
    """Per site and WBS path code, this month's latest planned finish against last month's and the baseline's.

    ``rollup`` has the ``last_end`` of every WBS node's subtree. A path belongs to the snapshot of its root."""
    roots = snapshot_classification(wbs).select("project_code", F.col("root_wbs_code").alias("_root"), "snapshot").distinct()
    packages = path_index.filter(F.col("code").isNotNull()).select(
        "project_code", "wbs_code", "code", F.col("path_ids")[0].alias("_root")
    )
    ends = rollup.filter(F.col("last_end").isNotNull()).select("project_code", "wbs_code", "last_end")
    finishes = (
        packages.join(ends, ["project_code", "wbs_code"])
        .join(roots, ["project_code", "_root"])
        .groupBy("project_code", "snapshot", "code")
        .agg(F.max("last_end").alias("_end"))
    )
    latest = finishes.join(site_projects(site_map), "project_code").groupBy("site_code", "code").agg(
        *[F.max(F.when(F.col("snapshot") == s, F.col("_end"))).alias(f"{s}_end") for s in ("baseline", "previous", "current")]
    )
    comparable = F.col("current_end").isNotNull() & (F.col("previous_end").isNotNull() | F.col("baseline_end").isNotNull())
    return latest.filter(comparable).select(
        "*",
        days_between(F.col("current_end"), F.col("previous_end")).alias("slip_vs_previous_days"),
        days_between(F.col("current_end"), F.col("baseline_end")).alias("slip_vs_baseline_days"),
    )


def site_progress_curve(current: DataFrame, wbs: DataFrame, site_map: DataFrame) -> DataFrame:
    """Per site and month, the cumulative percentage of work tasks due by the baseline, due by this
    month's schedule, and finished.

    Tasks are counted per project and month first, so the later steps see months, not tasks."""
    month = lambda kind, date: F.struct(F.lit(kind).alias("kind"), F.trunc(date, "month").alias("month"))
    marks = current.filter(is_work(F.col("task_type"))).select(
        "project_code", F.explode(F.array(month("due", "target_end_date"), month("done", "act_end_date"))).alias("_m")
    )
    counts = marks.groupBy("project_code", "_m.kind", "_m.month").agg(F.count(F.lit(1)).alias("_n"))
    snaps = project_snapshots(wbs).filter(F.col("snapshot").isin("baseline", "current"))
    dealt = counts.join(snaps.join(site_projects(site_map), "project_code"), "project_code")
    curves = {"baseline_pct": ("baseline", "due"), "planned_pct": ("current", "due"), "actual_pct": ("current", "done")}
    months = dealt.filter((F.col("snapshot") == "current") | (F.col("kind") == "due")).groupBy("site_code", "month").agg(
        *[F.sum(F.when((F.col("snapshot") == s) & (F.col("kind") == k), F.col("_n"))).alias(c) for c, (s, k) in curves.items()]
    )
    # Tasks without the date stand in the row without a month, which comes last and counts in the total only.
    whole = Window.partitionBy("site_code")
    so_far = whole.orderBy(F.col("month").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    shares = [(F.coalesce(F.sum(c).over(so_far), F.lit(0)) * 100.0 / F.sum(c).over(whole)).alias(c) for c in curves]
    return months.select("site_code", "month", *shares).filter(F.col("month").isNotNull())


def snapshot_structure_diff(path_index: DataFrame, wbs: DataFrame, site_map: DataFrame) -> DataFrame:
    """Per site with both a baseline and a current schedule, WBS path codes found on one side only."""
    snaps = project_snapshots(wbs).filter(F.col("snapshot").isin("baseline", "current"))
    site_snaps = site_projects(site_map).join(snaps, "project_code", "inner")
    both = (
        site_snaps.groupBy("site_code")
        .agg(F.countDistinct("snapshot").alias("_sides"))
        .filter(F.col("_sides") == 2)
        .select("site_code")
    )
    codes = path_index.filter(F.col("code").isNotNull()).select("project_code", "code").distinct()
    sided = site_snaps.join(both, "site_code", "left_semi").join(codes, "project_code", "inner")
    flags = sided.groupBy("site_code", "code").agg(
        F.max(F.col("snapshot") == "baseline").alias("_b"), F.max(F.col("snapshot") == "current").alias("_c")
    )
    one_side = flags.filter(F.col("_b") != F.col("_c"))
    return one_side.select(
        "site_code", "code", F.when(F.col("_b"), "baseline_only").otherwise("current_only").alias("side")
    )
