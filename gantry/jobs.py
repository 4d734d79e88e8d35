"""Runnable jobs: each takes a SparkSession and the folder holding the raw tables.

A job binds the seven tables with fixed schemas, runs one plan and returns its
result as a DataFrame. Jobs whose result is a stored table (the hierarchy, the
report, the current-task table) write it under the session's shared
checkpoint folder and return a scan of what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gantry.functions.milestones import DEFAULT_RULES, MilestoneRules
from gantry.plans import audits as au
from gantry.plans import estimates as es
from gantry.plans import matching as mt
from gantry.plans import models as md
from gantry.plans import portfolio as pf
from gantry.plans import report as rp
from gantry.plans import schedule as sch
from gantry.plans import sites as st
from gantry.plans import snapshots as sn
from gantry.plans import structure as ws
from gantry.plans import tasks as tk
from gantry.plans import workload as wl
from gantry.operators.materialize import store_rows
from gantry.operators.upsert import CurrentRows
from gantry.operators.versions import versions_before
from gantry.session import run_dir
from gantry.sources.tables import TABLE_FILES, ScheduleTables, load_tables, newest_version, table_path, write_bucketed, write_version
from gantry.streaming import tasks as stream
from gantry.streaming.store import KeyedResults

# Default parameters of the parameterised jobs.
DEFAULT_SUBSET_PROJECTS = (7000000001, 7100000001, 7100000004)
DEFAULT_SEARCH_TERM = "A90"
DEFAULT_EXCLUDED_SITES = ("Halmae Crosslink 통합현장",)


def store(spark: SparkSession, df: DataFrame, name: str, target: str | None = None) -> DataFrame:
    """Write ``df`` as a table and return a scan of it.

    With a ``target`` folder it replaces the version that ``newest_version`` finds there; without
    one it is a new table in the shared folder."""
    return spark.read.parquet(write_version(df, target or run_dir(spark, name)))


def fresh_hierarchy(tables: ScheduleTables) -> DataFrame:
    return sch.schedule_hierarchy(tables.wbs, tables.task, tables.calendar)


def stored_hierarchy(spark: SparkSession, tables: ScheduleTables, target: str | None = None) -> DataFrame:
    return store(spark, fresh_hierarchy(tables), "schedule_hierarchy", target)


def site_map_of(tables: ScheduleTables) -> DataFrame:
    return st.site_project_map(tables.org_unit, tables.org_project, tables.site, tables.register)


# --- schedule hierarchy ----------------------------------------------------


def schedule_hierarchy(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Build the flattened schedule hierarchy and store it, replacing any previous version in ``target``."""
    return stored_hierarchy(spark, load_tables(spark, base_dir), target)


def project_hierarchy_subset(
    spark: SparkSession, base_dir: str, projects: tuple[int, ...] = DEFAULT_SUBSET_PROJECTS
) -> DataFrame:
    t = load_tables(spark, base_dir)
    return sch.project_hierarchy_subset(t.wbs, t.task, t.calendar, list(projects))


def task_type_hierarchy(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return sch.task_type_hierarchy(t.wbs, t.task, t.calendar)


def schedule_code_search(spark: SparkSession, base_dir: str, term: str = DEFAULT_SEARCH_TERM) -> DataFrame:
    return sch.search_codes(fresh_hierarchy(load_tables(spark, base_dir)), term)


def level_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return sch.level_summary(sch.schedule_hierarchy(t.wbs, t.task, t.calendar))


def wbs_path_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return sch.wbs_path_index(load_tables(spark, base_dir).wbs)


# --- sites -------------------------------------------------------------------


def site_project_map(spark: SparkSession, base_dir: str) -> DataFrame:
    return site_map_of(load_tables(spark, base_dir))


def key_normalization(spark: SparkSession, base_dir: str) -> DataFrame:
    return st.key_normalization(load_tables(spark, base_dir).org_project)


def site_schedule_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return st.site_schedule_nodes(sch.schedule_hierarchy(t.wbs, t.task, t.calendar, labels=site_map_of(t)))


def duplicate_site_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return st.duplicate_site_names(load_tables(spark, base_dir).site)


def site_link_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return st.site_link_gaps(t.org_unit, t.org_project, t.site, t.register, t.wbs)


def unit_site_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    return mt.unit_site_suggestions(site_link_gaps(spark, base_dir), load_tables(spark, base_dir).site)


# --- milestones and the report ---------------------------------------------------


def site_milestone_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return rp.site_milestone_cells(sch.schedule_hierarchy(t.wbs, t.task, t.calendar), site_map_of(t))


def site_milestone_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return rp.site_milestone_matrix(sch.schedule_hierarchy(t.wbs, t.task, t.calendar), site_map_of(t))


def milestone_detail_view(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return rp.milestone_detail_view(
        sch.schedule_hierarchy(t.wbs, t.task, t.calendar), site_map_of(t), st.normalized_links(t.org_project)
    )


def report_of(spark: SparkSession, tables: ScheduleTables, rules: MilestoneRules = DEFAULT_RULES) -> DataFrame:
    """The report over a stored hierarchy, itself stored; returns a scan of the stored report."""
    hierarchy = stored_hierarchy(spark, tables)
    return store(spark, rp.site_report(hierarchy, site_map_of(tables), rules), "site_report")


def fresh_report(tables: ScheduleTables) -> DataFrame:
    """The report without storing the hierarchy, so only milestone rows leave the task scan."""
    return rp.site_report(fresh_hierarchy(tables), site_map_of(tables))


def site_report(spark: SparkSession, base_dir: str, target: str | None = None, hierarchy: str | None = None) -> DataFrame:
    """The flagship job: store the hierarchy, read it back, and store the site slip report.

    ``hierarchy`` names the folder of a stored hierarchy to report on instead of building one;
    the report replaces any previous version in ``target``."""
    tables = load_tables(spark, base_dir)
    rows = newest_version(spark, hierarchy) if hierarchy else stored_hierarchy(spark, tables)
    return store(spark, rp.site_report(rows, site_map_of(tables)), "site_report", target)


def site_report_excluding(spark: SparkSession, base_dir: str, names: tuple[str, ...] = DEFAULT_EXCLUDED_SITES) -> DataFrame:
    """The report without the sites of the given names, which must match exactly."""
    rules = MilestoneRules(excluded_sites=tuple(names))
    return report_of(spark, load_tables(spark, base_dir), rules)


def project_report_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every scheduled project, with the first step at which it drops out of the site report."""
    t = load_tables(spark, base_dir)
    site_map = site_map_of(t)
    in_units = st.org_projects(st.child_org_units(st.normalized_units(t.org_unit)), st.normalized_links(t.org_project))
    return rp.project_report_status(
        scheduled=t.wbs.select("project_code").union(t.task.select("project_code")),
        registered=t.register,
        in_units=in_units,
        site_map=site_map,
        roots=sn.snapshot_classification(t.wbs),
        cells=rp.site_milestone_cells(fresh_hierarchy(t), site_map),
    )


def top_slipping_sites(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.top_slipping_sites(fresh_report(load_tables(spark, base_dir)))


def slip_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.slip_distribution(fresh_report(load_tables(spark, base_dir)))


def monthly_forecast_finish(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.monthly_forecast_finish(fresh_report(load_tables(spark, base_dir)))


# --- snapshots ---------------------------------------------------------------


def snapshot_classification(spark: SparkSession, base_dir: str) -> DataFrame:
    return sn.snapshot_classification(load_tables(spark, base_dir).wbs)


def snapshot_tag_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return sn.snapshot_tag_audit(load_tables(spark, base_dir).wbs)


# --- tasks -------------------------------------------------------------------


def task_float_days(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return tk.task_float_days(t.task, t.calendar)


def latest_revision_milestones(spark: SparkSession, base_dir: str) -> DataFrame:
    return tk.latest_revision_milestones(load_tables(spark, base_dir).task)


def task_latest_version(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Reduce task versions to the current one per task and store it, replacing any previous version in ``target``."""
    t = load_tables(spark, base_dir)
    return store(spark, tk.current_tasks(t.task), "current_tasks", target)


def task_history(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Store every task's history with validity periods, replacing any previous version in ``target``."""
    return store(spark, tk.task_history(load_tables(spark, base_dir).task), "task_history", target)


def task_type_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return tk.task_type_mix(tk.current_tasks(load_tables(spark, base_dir).task))


def float_days_by_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return tk.float_days_by_calendar(tk.current_tasks(t.task), t.calendar)


def calendar_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return tk.calendar_coverage(tk.current_tasks(t.task), t.calendar)


def task_date_variance(spark: SparkSession, base_dir: str) -> DataFrame:
    return tk.task_date_variance(tk.current_tasks(load_tables(spark, base_dir).task))


def project_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    return tk.project_progress(tk.current_tasks(load_tables(spark, base_dir).task))


def critical_tasks(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return tk.critical_tasks(tk.current_tasks(t.task), t.calendar)


def forecast_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    return tk.forecast_drift(load_tables(spark, base_dir).task)


# --- WBS structure and the organisation tree --------------------------------------


def unbounded_hierarchy(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return ws.unbounded_hierarchy(t.wbs, t.task)


def depth_overflow_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return ws.depth_overflow_nodes(t.wbs, t.task)


def unreachable_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return ws.unreachable_nodes(t.wbs, t.task)


def lost_node_details(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return ws.lost_node_details(t.wbs, t.task, t.calendar)


def wbs_cycles(spark: SparkSession, base_dir: str) -> DataFrame:
    return ws.wbs_cycles(load_tables(spark, base_dir).wbs)


def wbs_shape_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return ws.wbs_shape_stats(t.wbs, t.task)


def wbs_rollup_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return ws.wbs_rollup_dates(t.wbs, tk.current_tasks(t.task))


def wbs_rollup_float(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return ws.wbs_rollup_float(t.wbs, tk.with_float_days(tk.current_tasks(t.task), t.calendar))


def repeated_wbs_branches(spark: SparkSession, base_dir: str) -> DataFrame:
    return mt.repeated_wbs_branches(load_tables(spark, base_dir).wbs)


def work_package_sheet(spark: SparkSession, base_dir: str, buckets: int | None = None) -> DataFrame:
    """Store WBS nodes and current tasks in buckets by project and node, and list each node with its own tasks."""
    t, cur = _current(spark, base_dir)
    count = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    nodes, tasks = (
        write_bucketed(df, run_dir(spark, name), ["project_code", "wbs_code"], count) for df, name in ((t.wbs, "nodes"), (cur, "tasks"))
    )
    return ws.work_package_sheet(nodes, tasks)


def org_unit_hierarchy(spark: SparkSession, base_dir: str) -> DataFrame:
    return ws.org_unit_hierarchy(load_tables(spark, base_dir).org_unit)


def org_rollup_report(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return ws.org_rollup_report(t.org_unit, site_map_of(t), fresh_report(t))


# --- streams -------------------------------------------------------------------
#
# ``root`` is the folder of a stream's checkpoint and results. A job started again with the same
# one goes on where it stopped; without one it starts afresh in the shared folder.


def _task_source(base_dir: str) -> str:
    return table_path(base_dir, "task")


def task_stream_latest(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    return stream.task_stream_latest(spark, _task_source(base_dir), root or run_dir(spark, "task_stream_latest"))


def hourly_update_counts(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    return stream.hourly_update_counts(spark, _task_source(base_dir), root or run_dir(spark, "hourly_update_counts"))


def streaming_project_progress(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    return stream.streaming_project_progress(spark, _task_source(base_dir), root or run_dir(spark, "streaming_project_progress"))


def negative_float_alerts(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    t = load_tables(spark, base_dir)
    return stream.negative_float_alerts(spark, _task_source(base_dir), t.calendar, root or run_dir(spark, "negative_float_alerts"))


def milestone_change_stream(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    return stream.milestone_change_stream(spark, _task_source(base_dir), root or run_dir(spark, "milestone_change_stream"))


def project_update_sessions(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    return stream.project_update_sessions(spark, _task_source(base_dir), root or run_dir(spark, "project_update_sessions"))


def streaming_site_report(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    t = load_tables(spark, base_dir)
    return stream.streaming_site_report(
        spark, _task_source(base_dir), t.wbs, t.calendar, site_map_of(t), root or run_dir(spark, "streaming_site_report")
    )


def late_update_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Task versions stored after much later ones, with the watermark they missed."""
    return tk.late_versions(spark.read.parquet(_task_source(base_dir)))


# --- per-site views of the current schedules -----------------------------------------


def _current(spark: SparkSession, base_dir: str):
    t = load_tables(spark, base_dir)
    return t, tk.current_tasks(t.task)


def month_over_month_task_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    t, cur = _current(spark, base_dir)
    return pf.month_over_month_task_changes(cur, t.wbs, site_map_of(t))


def baseline_task_variance(spark: SparkSession, base_dir: str) -> DataFrame:
    t, cur = _current(spark, base_dir)
    return pf.baseline_task_variance(cur, t.wbs, site_map_of(t))


def site_portfolio_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t, cur = _current(spark, base_dir)
    return pf.site_portfolio_summary(tk.with_float_days(cur, t.calendar), t.wbs, site_map_of(t))


def overdue_tasks(spark: SparkSession, base_dir: str) -> DataFrame:
    t, cur = _current(spark, base_dir)
    return pf.overdue_tasks(cur, t.wbs, site_map_of(t))


def upcoming_milestones(spark: SparkSession, base_dir: str) -> DataFrame:
    t, cur = _current(spark, base_dir)
    return pf.upcoming_milestones(cur, t.wbs, site_map_of(t))


def work_package_slip(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    cur = tk.current_tasks(t.task, "project_code", "wbs_code", "target_begin_date", "target_end_date")
    return pf.work_package_slip(sch.wbs_path_index(t.wbs, names=False), t.wbs, ws.wbs_rollup_dates(t.wbs, cur), site_map_of(t))


def site_daily_workload(spark: SparkSession, base_dir: str) -> DataFrame:
    t, cur = _current(spark, base_dir)
    return wl.site_daily_workload(cur, t.wbs, site_map_of(t))


def site_finish_range(spark: SparkSession, base_dir: str) -> DataFrame:
    t, cur = _current(spark, base_dir)
    return wl.site_finish_range(cur, t.wbs, site_map_of(t))


def optimistic_tasks(spark: SparkSession, base_dir: str) -> DataFrame:
    t, cur = _current(spark, base_dir)
    return wl.optimistic_tasks(cur, t.wbs)


def site_progress_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    t, cur = _current(spark, base_dir)
    return pf.site_progress_curve(cur, t.wbs, site_map_of(t))


def snapshot_structure_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return pf.snapshot_structure_diff(sch.wbs_path_index(t.wbs, names=False), t.wbs, site_map_of(t))


DEFAULT_AS_OF = "2026-01-01 00:00:00"


def as_of_site_report(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The report over the current version of each task as extracted at ``as_of`` (UTC)."""
    t = load_tables(spark, base_dir)
    known = tk.current_tasks(versions_before(t.task, F.timestamp_seconds(F.lit(_epoch(as_of)))))
    return report_of(spark, t.replace(task=known))


# --- audits --------------------------------------------------------------------


def task_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write distinct passing task rows to a clean table and failing ones to a quarantine table;
    return the quarantine."""
    t = load_tables(spark, base_dir)
    checked = store(spark, au.task_checks(t.task, t.wbs, t.calendar), "task_checks")
    clean, quarantine = au.split_valid(checked)
    store(spark, clean, "task_clean")
    return store(spark, quarantine, "task_quarantine")


def wbs_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write distinct passing WBS rows to a clean node table and failing ones to a quarantine table;
    return the quarantine."""
    t = load_tables(spark, base_dir)
    checked = store(spark, au.wbs_checks(t.wbs), "wbs_checks")
    clean, quarantine = au.split_valid(checked)
    store(spark, clean, "wbs_clean")
    return store(spark, quarantine, "wbs_quarantine")


def register_date_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return au.register_date_audit(load_tables(spark, base_dir).register)


def exact_duplicate_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts over the raw extracts as stored (all columns, stored types)."""
    frames = [
        au.duplicate_counts(TABLE_FILES[name].removesuffix(".parquet"), spark.read.parquet(table_path(base_dir, name)))
        for name in TABLE_FILES
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# --- tables kept up to date in place ----------------------------------------------

MERGE_START = "2026-01-01 00:00:00"
MERGE_END = "2026-07-01 00:00:00"
REFRESH_CUTOFF = "2026-04-01 00:00:00"


def _epoch(text: str) -> int:
    import datetime as dt

    return int(dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc).timestamp())


def task_upsert_merge(
    spark: SparkSession, base_dir: str, start: str = MERGE_START, end: str = MERGE_END, batches: int = 10
) -> DataFrame:
    """Load tasks extracted before ``start``, then merge ``batches`` change batches cut at equal
    extraction-time intervals up to ``end`` (later rows join the last batch), in time order."""
    t = load_tables(spark, base_dir)
    current = CurrentRows(run_dir(spark, "current_tasks_merged"), t.task.schema)
    first, last = _epoch(start), _epoch(end)
    step = (last - first) / batches
    ts = F.unix_seconds(F.col("update_date"))
    current.merge(t.task.filter(ts < first), 0)
    for k in range(batches):
        lo = first + k * step
        cond = ts >= F.lit(lo)
        if k < batches - 1:
            cond = cond & (ts < F.lit(first + (k + 1) * step))
        current.merge(t.task.filter(cond), k + 1)
    return current.read(spark)


def hierarchy_incremental_refresh(spark: SparkSession, base_dir: str, cutoff: str = REFRESH_CUTOFF) -> DataFrame:
    """Store the hierarchy built from tasks extracted before ``cutoff``, then rebuild and store only
    the projects that received later task rows; a reader takes each project's newest rows."""
    t = load_tables(spark, base_dir)
    ts = F.unix_seconds(F.col("update_date"))
    changed = t.task.filter((ts >= _epoch(cutoff)) & F.col("project_code").isNotNull()).select("project_code").distinct()
    paths = sch.wbs_paths(t.wbs)  # the WBS is the same before and after
    before = sch.hierarchy_on_paths(paths, t.task.filter(ts < _epoch(cutoff)), t.calendar)
    stored = KeyedResults(run_dir(spark, "schedule_hierarchy_by_project"), ["project_code"], before.schema)
    as_stored = F.col("project_code").cast(before.schema["project_code"].dataType).alias("project_code")
    stored.write(0, t.wbs.select(as_stored), before)
    stored.write(1, changed.select(as_stored), sch.hierarchy_of_projects(paths, t.task, t.calendar, changed))
    return stored.read(spark)


# --- estimates and samples ---------------------------------------------------------


def approx_distinct_task_codes_per_site(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return es.approx_distinct_task_codes_per_site(t.task, site_map_of(t))


def approx_float_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    t, cur = _current(spark, base_dir)
    return es.approx_float_quantiles(tk.with_float_days(cur, t.calendar))


def approx_slip_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return es.approx_slip_quantiles(fresh_report(load_tables(spark, base_dir)))


def frequent_task_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    return es.frequent_task_codes(load_tables(spark, base_dir).task)


def stratified_task_sample(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    _, cur = _current(spark, base_dir)
    return es.stratified_task_sample(cur, seed)


def float_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    t, cur = _current(spark, base_dir)
    return es.float_outliers(tk.with_float_days(cur, t.calendar))


def similar_task_names(spark: SparkSession, base_dir: str) -> DataFrame:
    _, cur = _current(spark, base_dir)
    return es.similar_task_names(cur)


# --- models --------------------------------------------------------------------------


def slip_risk_model(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    site_map = site_map_of(t)
    # Learning reads its rows many times, so what they are made of is stored: a row for each site.
    matrix = store_rows(rp.site_milestone_matrix(fresh_hierarchy(t), site_map))
    report = rp.report_from_matrix(matrix)
    names = site_map.select("site_name", "project_code").distinct()
    # Only what was known before this month's snapshots.
    earlier = sn.project_snapshots(t.wbs).filter(F.col("snapshot").isin("baseline", "previous")).select("project_code").distinct()
    per_project = tk.current_tasks(t.task, "project_code").groupBy("project_code").agg(F.count(F.lit(1)).alias("_tasks"))
    counts = names.join(earlier, "project_code").join(per_project, "project_code", "left").groupBy("site_name").agg(
        F.countDistinct("project_code").alias("projects"), F.sum("_tasks").alias("tasks")
    )
    return md.slip_risk_model(md.slip_features(matrix, store_rows(counts)), report)


def task_duration_model(spark: SparkSession, base_dir: str) -> DataFrame:
    t, cur = _current(spark, base_dir)
    return md.task_duration_model(md.duration_rows(cur, sch.calendar_hours(t.calendar)))


def task_name_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    _, cur = _current(spark, base_dir)
    return md.task_name_topics(cur)
