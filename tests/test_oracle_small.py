"""Each query against its DuckDB statement on the smallest table copy, ANSI on and off."""

from __future__ import annotations

import pytest

from gantry import jobs
from gantry.plans import duckdb_sql as ref
from tests.conftest import assert_same_rows, data_dir, duck

CASES = [
    ("schedule_hierarchy", jobs.schedule_hierarchy, ref.SCHEDULE_HIERARCHY_SQL),
    ("site_project_map", jobs.site_project_map, ref.SITE_PROJECT_MAP_SQL),
    ("site_report", jobs.site_report, ref.SITE_REPORT_SQL),
    ("site_milestone_cells", jobs.site_milestone_cells, ref.SITE_MILESTONE_CELLS_SQL),
    ("site_milestone_matrix", jobs.site_milestone_matrix, ref.SITE_MILESTONE_MATRIX_SQL),
    ("wbs_path_index", jobs.wbs_path_index, ref.WBS_PATH_INDEX_SQL),
    ("site_schedule_nodes", jobs.site_schedule_nodes, ref.SITE_SCHEDULE_NODES_SQL),
    ("level_summary", jobs.level_summary, ref.LEVEL_SUMMARY_SQL),
    ("task_type_hierarchy", jobs.task_type_hierarchy, ref.TASK_TYPE_HIERARCHY_SQL),
    ("snapshot_classification", jobs.snapshot_classification, ref.SNAPSHOT_CLASSIFICATION_SQL),
    ("key_normalization", jobs.key_normalization, ref.KEY_NORMALIZATION_SQL),
    ("task_float_days", jobs.task_float_days, ref.TASK_FLOAT_DAYS_SQL),
    ("latest_revision_milestones", jobs.latest_revision_milestones, ref.LATEST_REVISION_MILESTONES_SQL),
    ("duplicate_site_names", jobs.duplicate_site_names, ref.DUPLICATE_SITE_NAMES_SQL),
    ("top_slipping_sites", jobs.top_slipping_sites, ref.TOP_SLIPPING_SITES_SQL),
    ("slip_distribution", jobs.slip_distribution, ref.SLIP_DISTRIBUTION_SQL),
    ("monthly_forecast_finish", jobs.monthly_forecast_finish, ref.MONTHLY_FORECAST_FINISH_SQL),
    ("task_latest_version", jobs.task_latest_version, ref.TASK_LATEST_VERSION_SQL),
    ("task_type_mix", jobs.task_type_mix, ref.TASK_TYPE_MIX_SQL),
    ("float_days_by_calendar", jobs.float_days_by_calendar, ref.FLOAT_DAYS_BY_CALENDAR_SQL),
    ("calendar_coverage", jobs.calendar_coverage, ref.CALENDAR_COVERAGE_SQL),
    ("task_date_variance", jobs.task_date_variance, ref.TASK_DATE_VARIANCE_SQL),
    ("project_progress", jobs.project_progress, ref.PROJECT_PROGRESS_SQL),
    ("critical_tasks", jobs.critical_tasks, ref.CRITICAL_TASKS_SQL),
    ("forecast_drift", jobs.forecast_drift, ref.FORECAST_DRIFT_SQL),
    ("site_link_gaps", jobs.site_link_gaps, ref.SITE_LINK_GAPS_SQL),
    ("snapshot_tag_audit", jobs.snapshot_tag_audit, ref.SNAPSHOT_TAG_AUDIT_SQL),
    ("schedule_code_search", jobs.schedule_code_search, ref.SCHEDULE_CODE_SEARCH_SQL),
    ("project_hierarchy_subset", jobs.project_hierarchy_subset, ref.PROJECT_HIERARCHY_SUBSET_SQL),
    ("milestone_detail_view", jobs.milestone_detail_view, ref.MILESTONE_DETAIL_VIEW_SQL),
    ("month_over_month_task_changes", jobs.month_over_month_task_changes, ref.MONTH_OVER_MONTH_TASK_CHANGES_SQL),
    ("baseline_task_variance", jobs.baseline_task_variance, ref.BASELINE_TASK_VARIANCE_SQL),
    ("site_portfolio_summary", jobs.site_portfolio_summary, ref.SITE_PORTFOLIO_SUMMARY_SQL),
    ("overdue_tasks", jobs.overdue_tasks, ref.OVERDUE_TASKS_SQL),
    ("upcoming_milestones", jobs.upcoming_milestones, ref.UPCOMING_MILESTONES_SQL),
    ("snapshot_structure_diff", jobs.snapshot_structure_diff, ref.SNAPSHOT_STRUCTURE_DIFF_SQL),
    ("site_daily_workload", jobs.site_daily_workload, ref.SITE_DAILY_WORKLOAD_SQL),
    ("optimistic_tasks", jobs.optimistic_tasks, ref.OPTIMISTIC_TASKS_SQL),
    ("unit_site_suggestions", jobs.unit_site_suggestions, ref.UNIT_SITE_SUGGESTIONS_SQL),
    ("work_package_sheet", jobs.work_package_sheet, ref.WORK_PACKAGE_SHEET_SQL),
    ("register_date_audit", jobs.register_date_audit, ref.REGISTER_DATE_AUDIT_SQL),
    ("task_validation", jobs.task_validation, ref.TASK_VALIDATION_SQL),
    ("exact_duplicate_audit", jobs.exact_duplicate_audit, ref.EXACT_DUPLICATE_AUDIT_SQL),
    ("milestone_change_stream", jobs.milestone_change_stream, ref.MILESTONE_CHANGES_SQL),
    ("negative_float_alerts", jobs.negative_float_alerts, ref.NEGATIVE_FLOAT_ALERTS_SQL),
    ("hourly_update_counts", jobs.hourly_update_counts, ref.HOURLY_UPDATE_COUNTS_SQL),
    ("project_update_sessions", jobs.project_update_sessions, ref.PROJECT_UPDATE_SESSIONS_SQL),
    ("as_of_site_report", jobs.as_of_site_report, ref.AS_OF_SITE_REPORT_SQL),
    ("streaming_site_report", jobs.streaming_site_report, ref.STREAMING_SITE_REPORT_SQL),
    ("task_stream_latest", jobs.task_stream_latest, ref.TASK_LATEST_VERSION_SQL),
    ("task_upsert_merge", jobs.task_upsert_merge, ref.TASK_LATEST_VERSION_SQL),
    ("streaming_project_progress", jobs.streaming_project_progress, ref.PROJECT_PROGRESS_SQL),
    ("site_report_excluding", jobs.site_report_excluding, ref.SITE_REPORT_EXCLUDING_SQL),
    ("project_report_status", jobs.project_report_status, ref.PROJECT_REPORT_STATUS_SQL),
    ("work_package_slip", jobs.work_package_slip, ref.WORK_PACKAGE_SLIP_SQL),
    ("site_progress_curve", jobs.site_progress_curve, ref.SITE_PROGRESS_CURVE_SQL),
    ("task_history", jobs.task_history, ref.TASK_HISTORY_SQL),
    ("hierarchy_incremental_refresh", jobs.hierarchy_incremental_refresh, ref.SCHEDULE_HIERARCHY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_duckdb_statement(ansi_spark, folder, name, job, sql):
    path = data_dir(folder)
    assert_same_rows(job(ansi_spark, path), duck(path), sql)
