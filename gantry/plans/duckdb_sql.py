"""Independent DuckDB statements of what the schedule queries return.

Each constant is a complete DuckDB query over the raw tables registered as views
under their file names (``project_wbs``, ``project_task``, ``work_calendar``,
``org_unit``, ``org_project``, ``site_master``, ``project_register``). They restate
the rules with a recursive CTE and filtered aggregates, independently of the
Spark plans, and the tests compare the two.

Dialect notes: DuckDB's cast to integer rounds, so ``trunc`` comes first; ``||``
propagates NULL where ``concat`` would skip it; ``replace`` is literal.
"""

from __future__ import annotations

# Hours per working day per calendar code.
CALENDAR_CTE = """
cal AS (
  SELECT clndr_code, max(day_hr_count) AS day_hr_count FROM work_calendar GROUP BY clndr_code
)"""

# WBS root-to-node paths of at most nine nodes; repeats multiply, cycles repeat to the cap.
WBS_PATHS_CTE = """
wpaths AS (
  SELECT project_code, wbs_code AS tip, upper_wbs_code AS up, wbs_short_name AS last_code,
         wbs_name AS last_name, 1 AS lv, wbs_short_name AS code,
         [wbs_code] AS ids, [wbs_name] AS names
  FROM project_wbs WHERE project_node_flag = 'Y'
  UNION ALL
  SELECT p.project_code, c.wbs_code, c.upper_wbs_code, c.wbs_short_name, c.wbs_name, p.lv + 1,
         p.code || '.' || c.wbs_short_name, list_append(p.ids, c.wbs_code), list_append(p.names, c.wbs_name)
  FROM wpaths p JOIN project_wbs c ON c.project_code = p.project_code AND c.upper_wbs_code = p.tip
  WHERE p.lv < 9
)"""


def _levels(ids: str, names: str) -> str:
    return ", ".join(f"CAST({ids}[{k}] AS VARCHAR) AS lv{k}_id, {names}[{k}] AS lv{k}_name" for k in range(1, 10))


_TF = """CASE
      WHEN c.day_hr_count IS NULL OR c.day_hr_count = 0 OR t.total_float_hr_count IS NULL THEN NULL
      WHEN isnan(t.total_float_hr_count / c.day_hr_count)
        OR t.total_float_hr_count / c.day_hr_count >= 2147483648
        OR t.total_float_hr_count / c.day_hr_count <= -2147483649 THEN NULL
      ELSE CAST(trunc(t.total_float_hr_count / c.day_hr_count) AS INTEGER) END"""

_ACT_BEGIN = """CASE WHEN regexp_full_match(t.act_begin_date,
      '[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
      THEN TRY_CAST(substr(t.act_begin_date, 1, 10) AS DATE) END"""

HIERARCHY_CTE = (
    CALENDAR_CTE
    + ","
    + WBS_PATHS_CTE
    + """,
hierarchy AS (
  SELECT CAST(NULL AS BIGINT) AS clndr_code, CAST(project_code AS VARCHAR) AS project_code,
         CAST(tip AS VARCHAR) AS id, CAST(lv AS INTEGER) AS lv, code, last_name AS name,
         CAST(up AS VARCHAR) AS upper_id, 'N' AS yn_leaf,
         CAST(NULL AS DATE) AS target_begin_date, CAST(NULL AS DATE) AS target_end_date,
         CAST(NULL AS DATE) AS act_begin_date, CAST(NULL AS DATE) AS act_end_date,
         CAST(0 AS DOUBLE) AS total_float, """
    + _levels("ids", "names")
    + """,
         CAST(NULL AS VARCHAR) AS task_code, CAST(NULL AS VARCHAR) AS task_type,
         CAST(NULL AS DATE) AS early_end_date, CAST(NULL AS DATE) AS expect_end_date,
         last_code AS prj_code, last_name AS prj_category, CAST(NULL AS BIGINT) AS task_code_1,
         CAST(NULL AS DOUBLE) AS day_hr_count, CAST(NULL AS INTEGER) AS TF
  FROM wpaths
  UNION ALL
  SELECT t.clndr_code, CAST(t.project_code AS VARCHAR), CAST(t.task_code_1 AS VARCHAR),
         CAST(p.lv + 1 AS INTEGER), p.code || '.' || t.task_code, t.task_name, CAST(t.wbs_code AS VARCHAR), 'Y',
         t.target_begin_date, t.target_end_date, """
    + _ACT_BEGIN
    + """, t.act_end_date,
         t.total_float_hr_count, """
    + _levels("list_append(p.ids, t.task_code_1)", "list_append(p.names, t.task_name)")
    + """,
         t.task_code, t.task_type, t.early_end_date, t.expect_end_date,
         CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), t.task_code_1, c.day_hr_count, """
    + _TF
    + """
  FROM project_task t
  JOIN wpaths p ON p.project_code = t.project_code AND p.tip = t.wbs_code AND p.lv < 9
  LEFT JOIN cal c ON c.clndr_code = t.clndr_code
)"""
)


def _key_number(x: str) -> str:
    return (
        f"CASE WHEN isnan({x}) OR {x} >= 9.223372036854775808e18 OR {x} < -9.223372036854775808e18 "
        f"THEN NULL ELSE CAST(trunc({x}) AS BIGINT) END"
    )


def _key_text(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({x}, ' '), '[+-]?[0-9]+([.][0-9]*)?') "
        f"THEN TRY_CAST(regexp_extract(trim({x}, ' '), '^([+-]?[0-9]+)', 1) AS BIGINT) END"
    )


SITE_MAP_CTE = f"""
units AS (
  SELECT {_key_number('obs_code')} AS obs_code, {_key_number('upper_obs_code')} AS upper_obs_code,
         replace(obs_name, '-1', '') AS site_key
  FROM org_unit
),
links AS (
  SELECT {_key_number('obs_code')} AS obs_code, {_key_text('project_code')} AS project_code,
         {_key_number('wbs_code')} AS wbs_code
  FROM org_project
),
site_map AS (
  SELECT DISTINCT u.obs_code, l.project_code, s.site_code, s.site_name
  FROM units u
  JOIN links l ON l.obs_code = u.obs_code
  JOIN site_master s ON s.site_code = u.site_key
  WHERE u.upper_obs_code IS NOT NULL AND s.site_name IS NOT NULL
    AND l.project_code IN (SELECT project_code FROM project_register)
)"""

# Dated milestone cells per site row, from the hierarchy's task rows.
CELLS_CTE = """
mtasks AS (
  SELECT CAST(project_code AS BIGINT) AS project_code, lv1_name, task_code, task_type,
         target_begin_date, target_end_date
  FROM hierarchy WHERE yn_leaf = 'Y'
),
cand AS (
  SELECT * FROM mtasks WHERE starts_with(task_code, 'A90') AND task_type = 'TT_FinMile'
),
latest AS (SELECT project_code, max(task_code) AS task_code FROM cand GROUP BY project_code),
mrows AS (
  SELECT project_code, lv1_name, task_code, target_begin_date, target_end_date,
         CASE task_code WHEN 'A00000' THEN 'contract_start' WHEN 'A90000' THEN 'original_end'
                        WHEN 'Z10000' THEN 'target_end' WHEN 'Z90000' THEN 'forecast_end' END AS milestone
  FROM mtasks WHERE task_code IN ('A00000', 'A90000', 'Z10000', 'Z90000')
  UNION ALL
  SELECT c.project_code, c.lv1_name, c.task_code, c.target_begin_date, c.target_end_date, 'revised_end'
  FROM cand c JOIN latest l ON l.project_code = c.project_code AND l.task_code = c.task_code
  WHERE c.task_code <> 'A90000'
),
classed AS (
  SELECT *, CASE WHEN contains(lv1_name, '[Baseline]') THEN 'baseline'
                 WHEN contains(lv1_name, '[전월]') THEN 'previous'
                 WHEN contains(lv1_name, '[당월]') OR contains(lv1_name, '[금월]') THEN 'current'
                 ELSE '' END AS snapshot
  FROM mrows
),
cells AS (
  SELECT m.site_code, m.site_name, r.project_code, r.snapshot, r.milestone, r.task_code,
         CASE WHEN r.milestone = 'contract_start' THEN r.target_begin_date ELSE r.target_end_date END AS date
  FROM classed r JOIN site_map m ON m.project_code = r.project_code
  WHERE ((r.milestone IN ('contract_start', 'forecast_end') AND r.snapshot IN ('baseline', 'previous', 'current'))
      OR (r.milestone = 'original_end' AND r.snapshot = 'baseline')
      OR (r.milestone = 'revised_end' AND r.snapshot = 'current'))
    AND (CASE WHEN r.milestone = 'contract_start' THEN r.target_begin_date ELSE r.target_end_date END) IS NOT NULL
)"""

_CELL_NAMES = [
    ("contract_start", "baseline"),
    ("contract_start", "previous"),
    ("contract_start", "current"),
    ("original_end", "baseline"),
    ("revised_end", "current"),
    ("forecast_end", "baseline"),
    ("forecast_end", "previous"),
    ("forecast_end", "current"),
]

MATRIX_CTE = (
    """
matrix AS (
  SELECT site_name, """
    + ", ".join(
        f"min(date) FILTER (WHERE milestone = '{m}' AND snapshot = '{s}') AS {m}_{s}" for m, s in _CELL_NAMES
    )
    + """
  FROM cells GROUP BY site_name
)"""
)

REPORT_CTE = """
report AS (
  SELECT site_name,
         coalesce(contract_start_baseline, contract_start_current, contract_start_previous) AS contract_start,
         coalesce(revised_end_current, original_end_baseline) AS contract_end,
         forecast_end_baseline AS baseline_end, forecast_end_previous, forecast_end_current,
         CAST(date_diff('day', forecast_end_previous, forecast_end_current) AS INTEGER) AS slip_vs_previous_days,
         CAST(date_diff('day', coalesce(revised_end_current, original_end_baseline), forecast_end_current) AS INTEGER)
           AS slip_vs_contract_days
  FROM matrix
)"""

SCHEDULE_HIERARCHY_SQL = "WITH RECURSIVE " + HIERARCHY_CTE + "\nSELECT * FROM hierarchy"

SITE_PROJECT_MAP_SQL = "WITH " + SITE_MAP_CTE + "\nSELECT * FROM site_map"

SITE_MILESTONE_CELLS_SQL = "WITH RECURSIVE " + HIERARCHY_CTE + "," + SITE_MAP_CTE + "," + CELLS_CTE + "\nSELECT * FROM cells"

SITE_MILESTONE_MATRIX_SQL = (
    "WITH RECURSIVE " + HIERARCHY_CTE + "," + SITE_MAP_CTE + "," + CELLS_CTE + "," + MATRIX_CTE + "\nSELECT * FROM matrix"
)

SITE_REPORT_SQL = (
    "WITH RECURSIVE "
    + HIERARCHY_CTE
    + ","
    + SITE_MAP_CTE
    + ","
    + CELLS_CTE
    + ","
    + MATRIX_CTE
    + ","
    + REPORT_CTE
    + "\nSELECT * FROM report"
)

SITE_REPORT_EXCLUDING_SQL = SITE_REPORT_SQL + " WHERE site_name <> 'Halmae Crosslink 통합현장'"

PROJECT_REPORT_STATUS_SQL = (
    "WITH RECURSIVE " + HIERARCHY_CTE + "," + SITE_MAP_CTE + "," + CELLS_CTE + """,
root_tags AS (
  SELECT project_code, wbs_name SIMILAR TO '.*(\\[Baseline\\]|\\[전월\\]|\\[당월\\]|\\[금월\\]).*' AS tagged
  FROM project_wbs WHERE project_node_flag = 'Y'
)
SELECT p.project_code, CASE
    WHEN NOT EXISTS (SELECT 1 FROM project_register r WHERE r.project_code = p.project_code) THEN 'unregistered'
    WHEN NOT EXISTS (SELECT 1 FROM links l JOIN units u ON u.obs_code = l.obs_code
                     WHERE u.upper_obs_code IS NOT NULL AND l.project_code = p.project_code) THEN 'no_unit'
    WHEN NOT EXISTS (SELECT 1 FROM site_map m WHERE m.project_code = p.project_code) THEN 'no_site'
    WHEN NOT EXISTS (SELECT 1 FROM root_tags t WHERE t.project_code = p.project_code) THEN 'no_root'
    WHEN NOT EXISTS (SELECT 1 FROM root_tags t WHERE t.project_code = p.project_code AND t.tagged) THEN 'no_snapshot'
    WHEN NOT EXISTS (SELECT 1 FROM cells c WHERE c.project_code = p.project_code) THEN 'no_milestone'
    ELSE 'reported' END AS status
FROM (SELECT project_code FROM project_wbs UNION SELECT project_code FROM project_task) p"""
)

WBS_PATH_INDEX_SQL = (
    "WITH RECURSIVE "
    + WBS_PATHS_CTE
    + "\nSELECT project_code, tip AS wbs_code, CAST(lv AS INTEGER) AS lv, code, ids AS path_ids, names AS path_names FROM wpaths"
)

SITE_SCHEDULE_NODES_SQL = (
    "WITH RECURSIVE "
    + HIERARCHY_CTE
    + ","
    + SITE_MAP_CTE
    + """
SELECT m.site_code, m.site_name, m.obs_code, m.project_code, h.id, h.lv, h.code, h.lv1_name, h.task_code,
       h.task_type, h.target_begin_date, h.target_end_date, h.total_float, h.TF
FROM hierarchy h JOIN site_map m ON m.project_code = CAST(h.project_code AS BIGINT)"""
)

LEVEL_SUMMARY_SQL = (
    "WITH RECURSIVE "
    + HIERARCHY_CTE
    + """
SELECT project_code, lv, count(*) FILTER (WHERE yn_leaf = 'N') AS wbs_rows,
       count(*) FILTER (WHERE yn_leaf = 'Y') AS task_rows
FROM hierarchy GROUP BY project_code, lv"""
)

TASK_TYPE_HIERARCHY_SQL = (
    "WITH RECURSIVE "
    + HIERARCHY_CTE
    + "\nSELECT * FROM hierarchy WHERE yn_leaf = 'N' OR task_type IN ('TT_Task', 'TT_FinMile', 'TT_Mile')"
)

TOP_SLIPPING_SITES_SQL = (
    "WITH RECURSIVE "
    + HIERARCHY_CTE
    + ","
    + SITE_MAP_CTE
    + ","
    + CELLS_CTE
    + ","
    + MATRIX_CTE
    + ","
    + REPORT_CTE
    + """
SELECT CAST(row_number() OVER (ORDER BY slip_vs_contract_days DESC, site_name) AS INTEGER) AS rank,
       site_name, slip_vs_contract_days, forecast_end_current, contract_end
FROM report WHERE slip_vs_contract_days IS NOT NULL
ORDER BY slip_vs_contract_days DESC, site_name LIMIT 20"""
)

SLIP_DISTRIBUTION_SQL = (
    "WITH RECURSIVE "
    + HIERARCHY_CTE
    + ","
    + SITE_MAP_CTE
    + ","
    + CELLS_CTE
    + ","
    + MATRIX_CTE
    + ","
    + REPORT_CTE
    + """,
b AS (SELECT CAST(floor(slip_vs_contract_days / 30.0) * 30 AS INTEGER) AS bucket_start
      FROM report WHERE slip_vs_contract_days IS NOT NULL)
SELECT bucket_start, count(*) AS n_sites, count(*) / (SELECT count(*) FROM b) AS share
FROM b GROUP BY bucket_start"""
)

MONTHLY_FORECAST_FINISH_SQL = (
    "WITH RECURSIVE "
    + HIERARCHY_CTE
    + ","
    + SITE_MAP_CTE
    + ","
    + CELLS_CTE
    + ","
    + MATRIX_CTE
    + ","
    + REPORT_CTE
    + """
SELECT CAST(date_trunc('month', forecast_end_current) AS DATE) AS month, count(*) AS n_sites,
       count(*) FILTER (WHERE slip_vs_contract_days > 0) AS n_late
FROM report WHERE forecast_end_current IS NOT NULL GROUP BY 1"""
)

SNAPSHOT_CLASSIFICATION_SQL = """
SELECT DISTINCT project_code, wbs_code AS root_wbs_code, wbs_name AS root_name,
       CASE WHEN contains(wbs_name, '[Baseline]') THEN 'baseline'
            WHEN contains(wbs_name, '[전월]') THEN 'previous'
            WHEN contains(wbs_name, '[당월]') OR contains(wbs_name, '[금월]') THEN 'current'
            ELSE '' END AS snapshot
FROM project_wbs WHERE project_node_flag = 'Y'"""

KEY_NORMALIZATION_SQL = f"""
SELECT obs_code, project_code, wbs_code,
       {_key_number('obs_code')} AS obs_key, {_key_text('project_code')} AS project_key,
       {_key_number('wbs_code')} AS wbs_key,
       ({_key_number('obs_code')}) IS NOT NULL AND ({_key_text('project_code')}) IS NOT NULL AS valid
FROM (SELECT DISTINCT obs_code, project_code, wbs_code FROM org_project)"""

TASK_FLOAT_DAYS_SQL = f"""
WITH {CALENDAR_CTE.strip()}
SELECT t.project_code, t.task_code_1, t.update_date, t.clndr_code, t.total_float_hr_count, c.day_hr_count,
       {_TF} AS float_days
FROM project_task t LEFT JOIN cal c ON c.clndr_code = t.clndr_code"""

LATEST_REVISION_MILESTONES_SQL = """
WITH cand AS (
  SELECT * FROM project_task WHERE starts_with(task_code, 'A90') AND task_type = 'TT_FinMile'
), latest AS (SELECT project_code, max(task_code) AS task_code FROM cand GROUP BY project_code)
SELECT c.project_code, c.task_code_1, c.task_code, c.target_end_date, c.update_date,
       c.task_code <> 'A90000' AS is_revision
FROM cand c JOIN latest l ON l.project_code = c.project_code AND l.task_code = c.task_code"""

DUPLICATE_SITE_NAMES_SQL = """
SELECT site_name, list_sort(list(DISTINCT site_code)) AS site_codes,
       CAST(count(DISTINCT site_code) AS INTEGER) AS n_sites
FROM site_master WHERE site_name IS NOT NULL
GROUP BY site_name HAVING count(DISTINCT site_code) >= 2"""

# The latest version of each task (rows equal in id and extraction time are copies).
CURRENT_TASKS_CTE = """
cur AS (
  SELECT * FROM project_task
  QUALIFY row_number() OVER (PARTITION BY task_code_1 ORDER BY update_date DESC) = 1
)"""

_ACT_START_CUR = _ACT_BEGIN.replace("t.act_begin_date", "act_begin_date")

TASK_LATEST_VERSION_SQL = "WITH " + CURRENT_TASKS_CTE + "\nSELECT * FROM cur"

TASK_TYPE_MIX_SQL = (
    "WITH "
    + CURRENT_TASKS_CTE
    + """
SELECT project_code, task_type, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY project_code) AS share
FROM cur GROUP BY project_code, task_type"""
)

FLOAT_DAYS_BY_CALENDAR_SQL = (
    "WITH "
    + CURRENT_TASKS_CTE
    + ","
    + CALENDAR_CTE
    + f""",
f AS (SELECT t.clndr_code, {_TF} AS float_days FROM cur t LEFT JOIN cal c ON c.clndr_code = t.clndr_code)
SELECT clndr_code, count(*) AS tasks, min(float_days) AS min_float_days, max(float_days) AS max_float_days,
       avg(float_days) AS avg_float_days
FROM f WHERE float_days IS NOT NULL GROUP BY clndr_code"""
)

CALENDAR_COVERAGE_SQL = (
    "WITH "
    + CURRENT_TASKS_CTE
    + ","
    + CALENDAR_CTE
    + """
SELECT t.project_code, count(*) AS tasks,
       count(*) FILTER (WHERE c.clndr_code IS NULL) AS no_calendar,
       count(*) FILTER (WHERE c.clndr_code IS NOT NULL AND (c.day_hr_count IS NULL OR c.day_hr_count = 0)) AS zero_hours
FROM cur t LEFT JOIN cal c ON c.clndr_code = t.clndr_code GROUP BY t.project_code"""
)

TASK_DATE_VARIANCE_SQL = (
    "WITH "
    + CURRENT_TASKS_CTE
    + f""",
v AS (
  SELECT project_code, task_code_1, task_code,
         CAST(date_diff('day', target_begin_date, {_ACT_START_CUR}) AS INTEGER) AS start_var_days,
         CAST(date_diff('day', target_end_date, act_end_date) AS INTEGER) AS finish_var_days
  FROM cur
)
SELECT * FROM v WHERE start_var_days IS NOT NULL OR finish_var_days IS NOT NULL"""
)

PROJECT_PROGRESS_SQL = (
    "WITH "
    + CURRENT_TASKS_CTE
    + f""",
w AS (SELECT * FROM cur WHERE task_type IS NULL OR task_type NOT IN ('TT_WBS', 'TT_LOE'))
SELECT project_code, count(*) AS tasks,
       count(*) FILTER (WHERE ({_ACT_START_CUR}) IS NOT NULL OR act_end_date IS NOT NULL) AS started,
       count(*) FILTER (WHERE act_end_date IS NOT NULL) AS finished,
       100.0 * count(*) FILTER (WHERE act_end_date IS NOT NULL) / count(*) AS pct_finished
FROM w GROUP BY project_code"""
)

CRITICAL_TASKS_SQL = (
    "WITH "
    + CURRENT_TASKS_CTE
    + ","
    + CALENDAR_CTE
    + f""",
f AS (
  SELECT t.project_code, t.task_code_1, t.task_code, t.task_name, {_TF} AS float_days, t.target_end_date
  FROM cur t LEFT JOIN cal c ON c.clndr_code = t.clndr_code
  WHERE t.act_end_date IS NULL AND (t.task_type IS NULL OR t.task_type NOT IN ('TT_WBS', 'TT_LOE'))
)
SELECT * FROM f WHERE float_days <= 0"""
)

FORECAST_DRIFT_SQL = """
WITH v AS (
  SELECT DISTINCT ON (task_code_1, update_date) * FROM project_task WHERE task_code = 'Z90000'
), s AS (
  SELECT *, lag(target_end_date) OVER (PARTITION BY task_code_1 ORDER BY update_date) AS prev_end,
         row_number() OVER (PARTITION BY task_code_1 ORDER BY update_date) AS k
  FROM v
)
SELECT task_code_1, max(project_code) AS project_code,
       first(target_end_date ORDER BY update_date) AS first_forecast,
       last(target_end_date ORDER BY update_date) AS last_forecast,
       CAST(date_diff('day', first(target_end_date ORDER BY update_date), last(target_end_date ORDER BY update_date)) AS INTEGER)
         AS drift_days,
       count(*) AS versions,
       count(*) FILTER (WHERE k > 1 AND prev_end IS DISTINCT FROM target_end_date) AS changes
FROM s GROUP BY task_code_1"""

SITE_LINK_GAPS_SQL = (
    "WITH "
    + SITE_MAP_CTE
    + """,
ukeys AS (SELECT DISTINCT site_key AS key FROM units WHERE upper_obs_code IS NOT NULL),
skeys AS (SELECT DISTINCT site_code AS key FROM site_master),
lp AS (SELECT {key} AS project_key, project_code FROM org_project),
good AS (SELECT DISTINCT project_key FROM lp WHERE project_key IS NOT NULL)
SELECT DISTINCT * FROM (
  SELECT 'unit_without_site' AS kind, key FROM ukeys WHERE key NOT IN (SELECT key FROM skeys)
  UNION ALL SELECT 'site_without_unit', key FROM skeys WHERE key NOT IN (SELECT key FROM ukeys WHERE key IS NOT NULL)
  UNION ALL SELECT 'bad_project_key', project_code FROM lp WHERE project_key IS NULL
  UNION ALL SELECT 'unregistered_project', CAST(project_key AS VARCHAR) FROM good
            WHERE project_key NOT IN (SELECT project_code FROM project_register)
  UNION ALL SELECT 'project_without_schedule', CAST(project_key AS VARCHAR) FROM good
            WHERE project_key NOT IN (SELECT project_code FROM project_wbs)
)""".replace("{key}", _key_text("project_code"))
)

SNAPSHOT_TAG_AUDIT_SQL = """
WITH r AS (
  SELECT DISTINCT project_code, wbs_code AS root_wbs_code, wbs_name AS root_name FROM project_wbs
  WHERE project_node_flag = 'Y'
), c AS (
  SELECT *,
    CASE WHEN contains(root_name, '[Baseline]') THEN 'baseline' WHEN contains(root_name, '[전월]') THEN 'previous'
         WHEN contains(root_name, '[당월]') OR contains(root_name, '[금월]') THEN 'current' ELSE '' END AS snapshot,
    CAST(contains(root_name, '[Baseline]') AS INTEGER) + CAST(contains(root_name, '[전월]') AS INTEGER)
      + CAST(contains(root_name, '[당월]') AS INTEGER) + CAST(contains(root_name, '[금월]') AS INTEGER) AS n_tags,
    replace(replace(regexp_replace(lower(root_name), '\\s+', '', 'g'), '(', '['), ')', ']') AS loose
  FROM r
), i AS (
  SELECT project_code, root_wbs_code, root_name,
    CASE WHEN n_tags >= 2 THEN 'multiple_tags'
         WHEN snapshot = '' AND (contains(loose, '[baseline]') OR contains(loose, '[전월]')
              OR contains(loose, '[당월]') OR contains(loose, '[금월]')) THEN 'near_miss'
         WHEN snapshot = '' THEN 'untagged' END AS issue
  FROM c
)
SELECT * FROM i WHERE issue IS NOT NULL"""

SCHEDULE_CODE_SEARCH_SQL = (
    "WITH RECURSIVE "
    + HIERARCHY_CTE
    + """
SELECT project_code, id, lv, code, name, yn_leaf, task_code FROM hierarchy
WHERE contains(code, 'A90') OR contains(task_code, 'A90')"""
)

PROJECT_HIERARCHY_SUBSET_SQL = (
    "WITH RECURSIVE "
    + HIERARCHY_CTE
    + "\nSELECT * FROM hierarchy WHERE CAST(project_code AS BIGINT) IN (7000000001, 7100000001, 7100000004)"
)

MILESTONE_DETAIL_VIEW_SQL = (
    "WITH RECURSIVE "
    + HIERARCHY_CTE
    + ","
    + SITE_MAP_CTE
    + ","
    + CELLS_CTE.replace(
        "SELECT CAST(project_code AS BIGINT) AS project_code, lv1_name, task_code, task_type,\n         target_begin_date, target_end_date\n  FROM hierarchy",
        "SELECT CAST(project_code AS BIGINT) AS project_code, lv1_name, task_code, task_type,\n         target_begin_date, target_end_date, code, name, act_begin_date, act_end_date, early_end_date, total_float\n  FROM hierarchy",
    )
    .replace(
        "SELECT project_code, lv1_name, task_code, target_begin_date, target_end_date,\n         CASE task_code",
        "SELECT project_code, lv1_name, task_code, target_begin_date, target_end_date,\n         task_type, code, name, act_begin_date, act_end_date, early_end_date, total_float,\n         CASE task_code",
    )
    .replace(
        "SELECT c.project_code, c.lv1_name, c.task_code, c.target_begin_date, c.target_end_date, 'revised_end'",
        "SELECT c.project_code, c.lv1_name, c.task_code, c.target_begin_date, c.target_end_date,\n         c.task_type, c.code, c.name, c.act_begin_date, c.act_end_date, c.early_end_date, c.total_float, 'revised_end'",
    )
    .replace(
        "SELECT m.site_code, m.site_name, r.project_code, r.snapshot, r.milestone, r.task_code,",
        "SELECT m.site_code, m.site_name, m.obs_code, r.project_code, r.snapshot, r.milestone, r.task_code,\n         r.lv1_name, r.task_type, r.code, r.name, r.act_begin_date, r.act_end_date, r.early_end_date,\n         r.total_float, r.target_begin_date, r.target_end_date,",
    )
    + """,
roots AS (SELECT DISTINCT obs_code, project_code, wbs_code FROM links)
SELECT c.site_code, c.site_name, r.wbs_code, c.date, c.lv1_name AS project_name, c.snapshot AS class, c.code,
       c.milestone || '_' || c.snapshot AS class_code, c.task_code, c.name, c.milestone AS activity_type,
       c.task_type, c.project_code, c.early_end_date, c.target_begin_date, c.target_end_date,
       c.act_begin_date, c.act_end_date, c.total_float,
       CASE WHEN c.task_code IN ('A00000', 'A90000', 'Z10000', 'Z90000') THEN 'y' ELSE 'n' END AS task_label
FROM cells c LEFT JOIN roots r ON r.obs_code = c.obs_code AND r.project_code = c.project_code"""
)

# Projects with a tagged root and the snapshot of that root.
SNAPSHOTS_CTE = """
snaps AS (
  SELECT DISTINCT project_code,
         CASE WHEN contains(wbs_name, '[Baseline]') THEN 'baseline'
              WHEN contains(wbs_name, '[전월]') THEN 'previous'
              WHEN contains(wbs_name, '[당월]') OR contains(wbs_name, '[금월]') THEN 'current' ELSE '' END AS snapshot
  FROM project_wbs WHERE project_node_flag = 'Y'
),
tagged AS (SELECT * FROM snaps WHERE snapshot <> ''),
sp AS (SELECT DISTINCT site_code, project_code FROM site_map)"""

_SITE_TASKS = "WITH " + SITE_MAP_CTE + "," + CURRENT_TASKS_CTE + "," + SNAPSHOTS_CTE


def _paired(first: str, second: str) -> str:
    return f"""
ends AS (
  SELECT sp.site_code, c.task_code,
         min(c.target_end_date) FILTER (WHERE g.snapshot = '{first}') AS a,
         min(c.target_end_date) FILTER (WHERE g.snapshot = '{second}') AS b
  FROM cur c JOIN tagged g ON g.project_code = c.project_code JOIN sp ON sp.project_code = c.project_code
  WHERE g.snapshot IN ('{first}', '{second}')
  GROUP BY sp.site_code, c.task_code
)"""


MONTH_OVER_MONTH_TASK_CHANGES_SQL = (
    _SITE_TASKS
    + ","
    + _paired("previous", "current")
    + """
SELECT site_code, task_code, a AS prev_end, b AS cur_end, CAST(date_diff('day', a, b) AS INTEGER) AS shift_days
FROM ends WHERE a IS NOT NULL AND b IS NOT NULL AND a <> b"""
)

BASELINE_TASK_VARIANCE_SQL = (
    _SITE_TASKS
    + ","
    + _paired("baseline", "current")
    + """
SELECT site_code, task_code, a AS baseline_end, b AS current_end, CAST(date_diff('day', a, b) AS INTEGER) AS variance_days
FROM ends WHERE a IS NOT NULL AND b IS NOT NULL"""
)

SITE_PORTFOLIO_SUMMARY_SQL = (
    _SITE_TASKS
    + ","
    + CALENDAR_CTE
    + f""",
pt AS (
  SELECT t.project_code, count(*) AS n, count(*) FILTER (WHERE ({_TF}) < 0) AS neg
  FROM cur t LEFT JOIN cal c ON c.clndr_code = t.clndr_code GROUP BY t.project_code
)
SELECT sp.site_code, (SELECT min(site_name) FROM site_map m WHERE m.site_code = sp.site_code) AS site_name,
       count(*) AS projects,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM tagged g WHERE g.project_code = sp.project_code AND g.snapshot = 'baseline')) AS baseline_projects,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM tagged g WHERE g.project_code = sp.project_code AND g.snapshot = 'previous')) AS previous_projects,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM tagged g WHERE g.project_code = sp.project_code AND g.snapshot = 'current')) AS current_projects,
       CAST(coalesce(sum(pt.n), 0) AS BIGINT) AS tasks, CAST(coalesce(sum(pt.neg), 0) AS BIGINT) AS negative_float_tasks
FROM sp LEFT JOIN pt ON pt.project_code = sp.project_code
GROUP BY sp.site_code"""
)

OVERDUE_TASKS_SQL = (
    _SITE_TASKS
    + """
SELECT DISTINCT sp.site_code, c.project_code, c.task_code_1, c.task_code, c.target_end_date,
       CAST(date_diff('day', c.target_end_date, DATE '2026-07-01') AS INTEGER) AS days_overdue
FROM cur c JOIN tagged g ON g.project_code = c.project_code AND g.snapshot = 'current'
JOIN sp ON sp.project_code = c.project_code
WHERE c.act_end_date IS NULL AND c.target_end_date < DATE '2026-07-01'"""
)

UPCOMING_MILESTONES_SQL = (
    _SITE_TASKS
    + """,
d AS (
  SELECT c.*, coalesce(c.target_end_date, c.target_begin_date) AS due_date FROM cur c
  WHERE c.task_type IN ('TT_Mile', 'TT_FinMile') AND c.act_end_date IS NULL
)
SELECT DISTINCT sp.site_code, d.project_code, d.task_code_1, d.task_code, d.due_date,
       CAST(date_diff('day', DATE '2026-07-01', d.due_date) AS INTEGER) AS days_left
FROM d JOIN tagged g ON g.project_code = d.project_code AND g.snapshot = 'current'
JOIN sp ON sp.project_code = d.project_code
WHERE d.due_date BETWEEN DATE '2026-07-01' AND DATE '2026-07-01' + INTERVAL 90 DAY"""
)

SNAPSHOT_STRUCTURE_DIFF_SQL = (
    "WITH RECURSIVE "
    + WBS_PATHS_CTE
    + ","
    + SITE_MAP_CTE
    + ","
    + SNAPSHOTS_CTE
    + """,
ss AS (SELECT sp.site_code, sp.project_code, g.snapshot FROM sp JOIN tagged g ON g.project_code = sp.project_code
       WHERE g.snapshot IN ('baseline', 'current')),
both_sides AS (SELECT site_code FROM ss GROUP BY site_code HAVING count(DISTINCT snapshot) = 2),
codes AS (SELECT DISTINCT project_code, code FROM wpaths WHERE code IS NOT NULL),
f AS (
  SELECT ss.site_code, c.code, bool_or(ss.snapshot = 'baseline') AS b, bool_or(ss.snapshot = 'current') AS cu
  FROM ss JOIN codes c ON c.project_code = ss.project_code
  WHERE ss.site_code IN (SELECT site_code FROM both_sides)
  GROUP BY ss.site_code, c.code
)
SELECT site_code, code, CASE WHEN b THEN 'baseline_only' ELSE 'current_only' END AS side FROM f WHERE b <> cu"""
)

WORK_PACKAGE_SLIP_SQL = (
    "WITH RECURSIVE " + WBS_PATHS_CTE + "," + SITE_MAP_CTE + "," + CURRENT_TASKS_CTE + """,
below AS (
  SELECT DISTINCT project_code, wbs_code AS top, wbs_code AS node FROM project_wbs
  UNION
  SELECT b.project_code, b.top, c.wbs_code
  FROM below b JOIN project_wbs c ON c.project_code = b.project_code AND c.upper_wbs_code = b.node
),
ends AS (
  SELECT b.project_code, b.top, max(t.target_end_date) AS last_end
  FROM below b JOIN cur t ON t.project_code = b.project_code AND t.wbs_code = b.node GROUP BY ALL
),
packages AS (
  SELECT m.site_code, w.code, e.last_end,
         CASE WHEN contains(w.names[1], '[Baseline]') THEN 'baseline'
              WHEN contains(w.names[1], '[전월]') THEN 'previous'
              WHEN contains(w.names[1], '[당월]') OR contains(w.names[1], '[금월]') THEN 'current' END AS snapshot
  FROM wpaths w
  JOIN ends e ON e.project_code = w.project_code AND e.top = w.tip
  JOIN site_map m ON m.project_code = w.project_code
  WHERE w.code IS NOT NULL
),
latest AS (
  SELECT site_code, code, max(last_end) FILTER (WHERE snapshot = 'baseline') AS baseline_end,
         max(last_end) FILTER (WHERE snapshot = 'previous') AS previous_end,
         max(last_end) FILTER (WHERE snapshot = 'current') AS current_end
  FROM packages GROUP BY site_code, code
)
SELECT *, CAST(date_diff('day', previous_end, current_end) AS INTEGER) AS slip_vs_previous_days,
       CAST(date_diff('day', baseline_end, current_end) AS INTEGER) AS slip_vs_baseline_days
FROM latest WHERE current_end IS NOT NULL AND (previous_end IS NOT NULL OR baseline_end IS NOT NULL)"""
)

SITE_DAILY_WORKLOAD_SQL = (
    _SITE_TASKS
    + """,
spans AS (
  SELECT DISTINCT sp.site_code, c.task_code_1, c.target_begin_date AS b, c.target_end_date AS e
  FROM cur c JOIN tagged g ON g.project_code = c.project_code AND g.snapshot = 'current'
  JOIN sp ON sp.project_code = c.project_code
  WHERE c.task_type IN ('TT_Task', 'TT_Rsrc') AND c.target_begin_date <= c.target_end_date
),
days AS (SELECT site_code, CAST(unnest(generate_series(b, e, INTERVAL 1 DAY)) AS DATE) AS day FROM spans),
counts AS (SELECT site_code, day, count(*) AS tasks FROM days GROUP BY site_code, day)
SELECT *, max(tasks) OVER (PARTITION BY site_code) AS peak_tasks FROM counts"""
)

OPTIMISTIC_TASKS_SQL = (
    "WITH " + SITE_MAP_CTE + "," + CURRENT_TASKS_CTE + "," + SNAPSHOTS_CTE
    + f""",
work AS (
  SELECT project_code, task_code_1, task_name, act_end_date,
         trim(regexp_replace(regexp_replace(lower(task_name), '[0-9]', '', 'g'), '\\s+', ' ', 'g')) AS work,
         date_diff('day', {_ACT_START_CUR}, act_end_date) AS took,
         CAST(date_diff('day', target_begin_date, target_end_date) AS INTEGER) AS planned_days
  FROM cur
  WHERE task_type IN ('TT_Task', 'TT_Rsrc') AND project_code IN (SELECT project_code FROM tagged WHERE snapshot = 'current')
),
judged AS (
  SELECT o.project_code, o.task_code_1, o.task_name, o.planned_days, count(*) AS finished_tasks,
         count(*) FILTER (WHERE f.took > o.planned_days) AS longer_tasks
  FROM work o JOIN work f ON f.work = o.work AND f.took >= 0
  WHERE o.act_end_date IS NULL AND o.planned_days >= 0 AND o.work <> ''
  GROUP BY o.project_code, o.task_code_1, o.task_name, o.planned_days
)
SELECT * FROM judged WHERE finished_tasks >= 10 AND 10 * longer_tasks >= 9 * finished_tasks"""
)

UNIT_SITE_SUGGESTIONS_SQL = (
    "WITH gaps AS (" + SITE_LINK_GAPS_SQL + """),
near AS (
  SELECT g.key AS unit_name, s.site_code, s.site_name, CAST(levenshtein(g.key, s.site_code) AS INTEGER) AS distance
  FROM gaps g CROSS JOIN site_master s WHERE g.kind = 'unit_without_site'
)
SELECT *, site_code NOT IN (SELECT key FROM gaps WHERE kind = 'site_without_unit') AS has_unit
FROM near WHERE distance <= 2 QUALIFY distance = min(distance) OVER (PARTITION BY unit_name)"""
)

WORK_PACKAGE_SHEET_SQL = (
    "WITH " + CURRENT_TASKS_CTE
    + """,
names AS (SELECT DISTINCT project_code, wbs_code, wbs_short_name, wbs_name FROM project_wbs)
SELECT n.project_code, n.wbs_code, any_value(n.wbs_short_name), any_value(n.wbs_name), count(c.task_code_1) AS tasks,
       count(c.task_code_1) FILTER (WHERE c.act_end_date IS NULL) AS open_tasks,
       min(c.target_begin_date) AS first_begin, max(c.target_end_date) AS last_end
FROM names n LEFT JOIN cur c ON c.project_code = n.project_code AND c.wbs_code = n.wbs_code
GROUP BY n.project_code, n.wbs_code"""
)

SITE_PROGRESS_CURVE_SQL = (
    _SITE_TASKS + """,
pairs AS (SELECT DISTINCT m.site_code, m.project_code, s.snapshot FROM site_map m JOIN snaps s ON s.project_code = m.project_code),
work AS (
  SELECT p.site_code, p.snapshot, CAST(date_trunc('month', c.target_end_date) AS DATE) AS due,
         CAST(date_trunc('month', c.act_end_date) AS DATE) AS done
  FROM cur c JOIN pairs p ON p.project_code = c.project_code
  WHERE p.snapshot IN ('baseline', 'current') AND coalesce(c.task_type, '') NOT IN ('TT_WBS', 'TT_LOE')
),
months AS (
  SELECT site_code, due AS month FROM work WHERE due IS NOT NULL
  UNION SELECT site_code, done FROM work WHERE snapshot = 'current' AND done IS NOT NULL
)
SELECT m.site_code, m.month,
       100.0 * count(*) FILTER (WHERE snapshot = 'baseline' AND due <= month)
         / CAST(nullif(count(*) FILTER (WHERE snapshot = 'baseline'), 0) AS DOUBLE) AS baseline_pct,
       100.0 * count(*) FILTER (WHERE snapshot = 'current' AND due <= month)
         / CAST(nullif(count(*) FILTER (WHERE snapshot = 'current'), 0) AS DOUBLE) AS planned_pct,
       100.0 * count(*) FILTER (WHERE snapshot = 'current' AND done <= month)
         / CAST(nullif(count(*) FILTER (WHERE snapshot = 'current'), 0) AS DOUBLE) AS actual_pct
FROM months m JOIN work w ON w.site_code = m.site_code GROUP BY m.site_code, m.month"""
)

# Rows of a task that follow each other without any change but the extraction time count once.
_TASK_STATE = """struct_pack(project_code, wbs_code, task_code, task_name, task_type, target_begin_date, target_end_date,
    act_begin_date, act_end_date, early_end_date, expect_end_date, total_float_hr_count, clndr_code)"""

TASK_HISTORY_SQL = f"""
WITH states AS (SELECT DISTINCT task_code_1, update_date, {_TASK_STATE} AS state FROM project_task),
starts AS (
  SELECT * FROM states
  QUALIFY lag(state) OVER (PARTITION BY task_code_1 ORDER BY update_date) IS DISTINCT FROM state
)
SELECT state.project_code, task_code_1, state.wbs_code, state.task_code, state.task_name, state.task_type,
       state.target_begin_date, state.target_end_date, state.act_begin_date, state.act_end_date, state.early_end_date,
       state.expect_end_date, state.total_float_hr_count, state.clndr_code, update_date AS valid_from,
       lead(update_date) OVER (PARTITION BY task_code_1 ORDER BY update_date) AS valid_to
FROM starts"""

REGISTER_DATE_AUDIT_SQL = """
WITH r AS (SELECT DISTINCT project_code, add_date, creation_date, update_date FROM project_register),
i AS (
  SELECT *, list_sort(list_filter([
      CASE WHEN creation_date < add_date THEN 'created_before_added' END,
      CASE WHEN update_date < creation_date THEN 'updated_before_created' END,
      CASE WHEN update_date IS NULL THEN 'null_update' END], lambda x: x IS NOT NULL)) AS issues
  FROM r
)
SELECT * FROM i WHERE len(issues) > 0"""

TASK_VALIDATION_SQL = (
    "WITH "
    + CALENDAR_CTE
    + f""",
d AS (
  SELECT project_code, task_code_1, wbs_code, task_code, task_name, task_type, target_begin_date, target_end_date,
         act_begin_date, act_end_date, early_end_date, expect_end_date, total_float_hr_count, clndr_code,
         update_date, count(*) AS copies
  FROM project_task GROUP BY ALL
),
r AS (
  SELECT d.*, list_sort(list_filter([
      CASE WHEN d.wbs_code IS NULL THEN 'null_wbs' END,
      CASE WHEN d.wbs_code IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM project_wbs w WHERE w.project_code = d.project_code AND w.wbs_code = d.wbs_code) THEN 'unknown_wbs' END,
      CASE WHEN d.target_begin_date IS NULL OR d.target_end_date IS NULL THEN 'null_target_date' END,
      CASE WHEN d.target_end_date < d.target_begin_date THEN 'end_before_begin' END,
      CASE WHEN d.act_begin_date IS NOT NULL AND ({_ACT_BEGIN.replace('t.act_begin_date', 'd.act_begin_date')}) IS NULL
           THEN 'bad_act_begin' END,
      CASE WHEN d.act_end_date IS NOT NULL AND d.act_begin_date IS NULL THEN 'finish_without_start' END,
      CASE WHEN d.total_float_hr_count IS NULL OR isnan(d.total_float_hr_count)
                OR abs(d.total_float_hr_count) > 100000 THEN 'bad_float' END,
      CASE WHEN d.clndr_code NOT IN (SELECT clndr_code FROM cal WHERE clndr_code IS NOT NULL) OR d.clndr_code IS NULL
           THEN 'unknown_calendar' END], lambda x: x IS NOT NULL)) AS reasons
  FROM d
)
SELECT * FROM r WHERE len(reasons) > 0"""
)


def _dup(name: str, first: str) -> str:
    return f"""SELECT '{name}' AS table_name, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS distinct_rows,
       count(DISTINCT {first}) AS distinct_keys
FROM {name}"""


# First stored column of each raw table.
_FIRST_COLUMNS = {
    "project_wbs": "project_code",
    "project_task": "project_code",
    "work_calendar": "clndr_code",
    "org_unit": "obs_code",
    "org_project": "obs_code",
    "site_master": "site_code",
    "project_register": "project_code",
}

EXACT_DUPLICATE_AUDIT_SQL = "\nUNION ALL\n".join(_dup(n, c) for n, c in _FIRST_COLUMNS.items())

MILESTONE_CHANGES_SQL = """
WITH v AS (
  SELECT DISTINCT ON (task_code_1, update_date) * FROM project_task
  WHERE task_code IN ('A00000', 'A90000', 'Z10000', 'Z90000') OR starts_with(task_code, 'A90')
), s AS (
  SELECT *, lag(target_end_date) OVER (PARTITION BY task_code_1 ORDER BY update_date) AS old_end,
         row_number() OVER (PARTITION BY task_code_1 ORDER BY update_date) AS k
  FROM v
)
SELECT task_code_1, project_code, task_code, update_date, old_end, target_end_date AS new_end,
       CAST(date_diff('day', old_end, target_end_date) AS INTEGER) AS shift_days
FROM s WHERE k > 1 AND old_end IS DISTINCT FROM target_end_date"""

NEGATIVE_FLOAT_ALERTS_SQL = (
    "WITH "
    + CALENDAR_CTE
    + f""",
v AS (SELECT DISTINCT ON (task_code_1, update_date) * FROM project_task),
f AS (SELECT t.*, {_TF} AS float_days FROM v t LEFT JOIN cal c ON c.clndr_code = t.clndr_code),
s AS (
  SELECT *, lag(float_days) OVER (PARTITION BY task_code_1 ORDER BY update_date) AS prev,
         row_number() OVER (PARTITION BY task_code_1 ORDER BY update_date) AS k
  FROM f
)
SELECT task_code_1, project_code, task_code, update_date, float_days FROM s
WHERE float_days < 0 AND (k = 1 OR prev IS NULL OR prev >= 0)"""
)

HOURLY_UPDATE_COUNTS_SQL = """
WITH h AS (SELECT *, to_timestamp(floor(epoch(update_date) / 3600) * 3600) AS window_start FROM project_task)
SELECT project_code, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS rows,
       count(DISTINCT task_code_1) AS distinct_tasks
FROM h GROUP BY project_code, window_start"""

PROJECT_UPDATE_SESSIONS_SQL = """
WITH o AS (
  SELECT project_code, update_date,
         CASE WHEN epoch_us(update_date) - lag(epoch_us(update_date)) OVER w <= 1800000000 THEN 0 ELSE 1 END AS opened
  FROM project_task WINDOW w AS (PARTITION BY project_code ORDER BY update_date)
), g AS (
  SELECT *, sum(opened) OVER (PARTITION BY project_code ORDER BY update_date RANGE UNBOUNDED PRECEDING) AS sid FROM o
)
SELECT project_code, min(update_date) AS session_start, max(update_date) AS session_end, count(*) AS rows
FROM g GROUP BY project_code, sid"""

AS_OF_SITE_REPORT_SQL = SITE_REPORT_SQL.replace(
    "FROM project_task t\n  JOIN wpaths p",
    "FROM (SELECT * FROM project_task WHERE update_date <= TIMESTAMPTZ '2026-01-01 00:00:00+00'\n"
    "        QUALIFY row_number() OVER (PARTITION BY task_code_1 ORDER BY update_date DESC) = 1) t\n  JOIN wpaths p",
)

STREAMING_SITE_REPORT_SQL = SITE_REPORT_SQL.replace(
    "FROM project_task t\n  JOIN wpaths p",
    "FROM (SELECT * FROM project_task\n"
    "        QUALIFY row_number() OVER (PARTITION BY task_code_1 ORDER BY update_date DESC) = 1) t\n  JOIN wpaths p",
)
