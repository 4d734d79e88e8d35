"""The schedule hierarchy: WBS nodes and tasks flattened to nine levels.

WBS rows form a forest per project (a node's parent is the WBS row of the same
project whose ``wbs_code`` equals its ``upper_wbs_code``); roots are the rows whose
``project_node_flag`` is exactly ``'Y'``, whatever their parent. Tasks hang below
the WBS node named by their ``wbs_code``. Only WBS rows are parents, so the WBS
forest is expanded level by level and all tasks are then attached with a single
join to the WBS paths that still have room below the depth cap. That reads the
task table once and costs at most ``max_depth - 1`` WBS joins plus one task join.

One output row per root-to-node path of at most ``max_depth`` nodes; repeated
input rows multiply paths and a parent cycle repeats until the cap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType, StringType

from gantry.functions.dates import text_to_date
from gantry.functions.floats import float_days
from gantry.functions.text import join_codes
from gantry.operators.hierarchy import at_level, expand_paths, tip

MAX_DEPTH = 9

# Task types kept by the ordinary-task variant of the hierarchy.
ORDINARY_TASK_TYPES = ("TT_Task", "TT_FinMile", "TT_Mile")


def _null(dtype) -> Column:
    return F.lit(None).cast(dtype)


def hierarchy_columns(max_depth: int = MAX_DEPTH) -> list[tuple[str, object]]:
    """Names and types of the flattened hierarchy, in output order."""
    levels: list[tuple[str, object]] = []
    for k in range(1, max_depth + 1):
        levels += [(f"lv{k}_id", StringType()), (f"lv{k}_name", StringType())]
    return [
        ("clndr_code", LongType()),
        ("project_code", StringType()),
        ("id", StringType()),
        ("lv", IntegerType()),
        ("code", StringType()),
        ("name", StringType()),
        ("upper_id", StringType()),
        ("yn_leaf", StringType()),
        ("target_begin_date", DateType()),
        ("target_end_date", DateType()),
        ("act_begin_date", DateType()),
        ("act_end_date", DateType()),
        ("total_float", DoubleType()),
        *levels,
        ("task_code", StringType()),
        ("task_type", StringType()),
        ("early_end_date", DateType()),
        ("expect_end_date", DateType()),
        ("prj_code", StringType()),
        ("prj_category", StringType()),
        ("task_code_1", LongType()),
        ("day_hr_count", DoubleType()),
        ("TF", IntegerType()),
    ]


def root_nodes() -> Column:
    """Roots are WBS rows flagged exactly 'Y', whatever their parent."""
    return F.col("project_node_flag") == F.lit("Y")


def wbs_nodes(wbs: DataFrame) -> DataFrame:
    """WBS rows in node shape: id, parent, path piece, name and root flag."""
    return wbs.select(
        F.col("project_code"),
        F.col("wbs_code").alias("id"),
        F.col("upper_wbs_code").alias("parent"),
        F.col("wbs_short_name").alias("code"),
        F.col("wbs_name").alias("name"),
        root_nodes().alias("is_root"),
    )


def task_nodes(task: DataFrame) -> DataFrame:
    """Task rows in node shape: id ``task_code_1``, parent ``wbs_code``, path piece ``task_code``.
    A task is never a root and never a parent."""
    return task.select(
        F.col("project_code"),
        F.col("task_code_1").alias("id"),
        F.col("wbs_code").alias("parent"),
        F.col("task_code").alias("code"),
        F.col("task_name").alias("name"),
        F.lit(False).alias("is_root"),
    )


def unify_nodes(wbs_node_rows: DataFrame, task_node_rows: DataFrame) -> DataFrame:
    """WBS and task nodes in one table, with a flag telling them apart; repeats stay."""
    return wbs_node_rows.withColumn("is_task", F.lit(False)).unionByName(
        task_node_rows.withColumn("is_task", F.lit(True))
    )


def wbs_paths(wbs: DataFrame, max_depth: int = MAX_DEPTH, cut_cycles: bool = False, names: bool = True) -> DataFrame:
    """Root-to-node WBS paths: ``project_code, path, parent`` with path nodes ``(id, code, name)``,
    or ``(id, code)`` without ``names``."""
    nodes = wbs_nodes(wbs)
    return expand_paths(
        nodes,
        scope=["project_code"],
        node_id="id",
        parent="parent",
        is_root=F.col("is_root"),
        payload=["code", "name"] if names else ["code"],
        max_depth=max_depth,
        cut_cycles=cut_cycles,
    )


def level_columns(path: Column, max_depth: int = MAX_DEPTH) -> list[Column]:
    """``lvK_id`` and ``lvK_name`` for K = 1 .. max_depth from a path; NULL beyond its length."""
    cols = []
    for k in range(1, max_depth + 1):
        node = at_level(path, k)
        cols.append(node["id"].cast("string").alias(f"lv{k}_id"))
        cols.append(node["name"].alias(f"lv{k}_name"))
    return cols


def nodes_at_depth(paths: DataFrame, depth: int) -> DataFrame:
    """Paths of exactly ``depth`` nodes from a root."""
    return paths.filter(F.size("path") == depth)


def calendar_hours(calendar: DataFrame) -> DataFrame:
    """One row per calendar code with its hours per working day, broadcast because work calendars are few and don't grow with the tasks."""
    cal = calendar.groupBy("clndr_code").agg(F.max("day_hr_count").alias("day_hr_count"))
    return F.broadcast(cal)


def attach_day_hours(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add ``day_hr_count`` by the row's own ``clndr_code``; NULL for an unknown calendar."""
    return df.join(calendar_hours(calendar), "clndr_code", "left")


def attach_tasks(
    task: DataFrame, paths: DataFrame, calendar: DataFrame, max_depth: int = MAX_DEPTH, more: list[str] | None = None
) -> DataFrame:
    """Task rows of the hierarchy: each task joined to every WBS path ending at its parent node.
    They take the columns ``more`` from the path's row."""
    # What a task takes from its parent's path stands in columns of its own, so a query that reads
    # few of them shuffles few.
    path = F.col("path")
    parents = paths.filter(F.size(path) < max_depth).select(
        F.col("project_code").alias("_p_project"),
        tip(path)["id"].alias("_p_wbs"),
        F.size(path).alias("_p_lv"),
        join_codes(path["code"]).alias("_p_code"),
        *(more or []),
        *[at_level(path, k)[field].alias(f"_p_lv{k}_{field}") for k in range(1, max_depth) for field in ("id", "name")],
    )
    # Both sides grow with the data and the checkpointed paths carry no size statistics,
    # so a sort-merge join is asked for instead of letting a file-size estimate of the
    # compressed task table trigger a broadcast of it.
    tasks = task.withColumn("act_begin_date", text_to_date(F.col("act_begin_date"))).hint("merge")
    joined = tasks.join(
        parents,
        (tasks["project_code"] == parents["_p_project"]) & (tasks["wbs_code"] == parents["_p_wbs"]),
        "inner",
    )
    joined = attach_day_hours(joined, calendar)

    def level(k: int, field: str, own: str) -> Column:
        above = F.col(f"_p_lv{k}_{field}").cast("string") if k < max_depth else _null("string")
        # A task is never a root.
        value = above if k == 1 else F.when(F.col("_p_lv") == k - 1, F.col(own).cast("string")).otherwise(above)
        return value.alias(f"lv{k}_{field}")

    return joined.select(
        F.col("clndr_code"),
        F.col("project_code").cast("string").alias("project_code"),
        F.col("task_code_1").cast("string").alias("id"),
        (F.col("_p_lv") + 1).alias("lv"),
        F.concat("_p_code", F.lit("."), "task_code").alias("code"),  # NULL if either is
        F.col("task_name").alias("name"),
        F.col("wbs_code").cast("string").alias("upper_id"),
        F.lit("Y").alias("yn_leaf"),
        F.col("target_begin_date"),
        F.col("target_end_date"),
        F.col("act_begin_date"),
        F.col("act_end_date"),
        F.col("total_float_hr_count").alias("total_float"),
        *[level(k, field, own) for k in range(1, max_depth + 1) for field, own in (("id", "task_code_1"), ("name", "task_name"))],
        F.col("task_code"),
        F.col("task_type"),
        F.col("early_end_date"),
        F.col("expect_end_date"),
        _null("string").alias("prj_code"),
        _null("string").alias("prj_category"),
        F.col("task_code_1"),
        F.col("day_hr_count"),
        float_days(F.col("total_float_hr_count"), F.col("day_hr_count")).alias("TF"),
        *(more or []),
    )


def wbs_rows(paths: DataFrame, max_depth: int = MAX_DEPTH, more: list[str] | None = None) -> DataFrame:
    """WBS rows of the hierarchy: task columns NULL, float 0, own short name and name as prj columns.
    They keep the columns ``more`` of ``paths``."""
    last = tip("path")
    return paths.select(
        _null("bigint").alias("clndr_code"),
        F.col("project_code").cast("string").alias("project_code"),
        last["id"].cast("string").alias("id"),
        F.size("path").alias("lv"),
        join_codes(F.col("path")["code"]).alias("code"),
        last["name"].alias("name"),
        F.col("parent").cast("string").alias("upper_id"),
        F.lit("N").alias("yn_leaf"),
        _null("date").alias("target_begin_date"),
        _null("date").alias("target_end_date"),
        _null("date").alias("act_begin_date"),
        _null("date").alias("act_end_date"),
        F.lit(0.0).alias("total_float"),
        *level_columns(F.col("path"), max_depth),
        _null("string").alias("task_code"),
        _null("string").alias("task_type"),
        _null("date").alias("early_end_date"),
        _null("date").alias("expect_end_date"),
        last["code"].alias("prj_code"),
        last["name"].alias("prj_category"),
        _null("bigint").alias("task_code_1"),
        _null("double").alias("day_hr_count"),
        _null("int").alias("TF"),
        *(more or []),
    )


def schedule_hierarchy(
    wbs: DataFrame, task: DataFrame, calendar: DataFrame, max_depth: int = MAX_DEPTH, labels: DataFrame | None = None
) -> DataFrame:
    """WBS nodes and tasks flattened to ``max_depth`` levels with path codes, ancestors and float days.

    With ``labels``, rows by ``project_code``, every hierarchy row is paired with every label of its
    project and takes its other columns; a project without labels is left out. The labels are joined
    to the WBS paths, which are fewer than the tasks."""
    paths, more = wbs_paths(wbs, max_depth), []
    if labels is not None:
        paths, more = paths.join(labels, "project_code"), [c for c in labels.columns if c != "project_code"]
    return hierarchy_on_paths(paths, task, calendar, max_depth, more)


def hierarchy_on_paths(
    paths: DataFrame, task: DataFrame, calendar: DataFrame, max_depth: int = MAX_DEPTH, more: list[str] | None = None
) -> DataFrame:
    """The hierarchy rows of WBS paths and of the tasks below them, with the columns ``more`` of ``paths``."""
    more = more or []
    out = wbs_rows(paths, max_depth, more).unionByName(attach_tasks(task, paths, calendar, max_depth, more))
    return out.select(*[F.col(name).cast(dtype).alias(name) for name, dtype in hierarchy_columns(max_depth)], *more)


def restrict_projects(df: DataFrame, projects: list[int]) -> DataFrame:
    """Rows whose project_code is in ``projects``; an empty list keeps nothing."""
    if not projects:
        return df.filter(F.lit(False))
    return df.filter(F.col("project_code").isin([int(p) for p in projects]))


def project_hierarchy_subset(
    wbs: DataFrame, task: DataFrame, calendar: DataFrame, projects: list[int], max_depth: int = MAX_DEPTH
) -> DataFrame:
    """The hierarchy of the listed projects only. Trees never cross projects, so the inputs are
    restricted first and the filter reaches the Parquet scans."""
    return schedule_hierarchy(restrict_projects(wbs, projects), restrict_projects(task, projects), calendar, max_depth)


def task_type_hierarchy(
    wbs: DataFrame,
    task: DataFrame,
    calendar: DataFrame,
    task_types: tuple[str, ...] = ORDINARY_TASK_TYPES,
    max_depth: int = MAX_DEPTH,
) -> DataFrame:
    """The hierarchy built only from tasks of the given types; WBS rows are unchanged."""
    return schedule_hierarchy(wbs, task.filter(F.col("task_type").isin(list(task_types))), calendar, max_depth)


def search_codes(hierarchy: DataFrame, term: str) -> DataFrame:
    """Hierarchy rows whose path code or task code contains ``term`` (case-sensitive, as stored)."""
    hit = F.col("code").contains(term) | F.col("task_code").contains(term)
    return hierarchy.filter(F.coalesce(hit, F.lit(False))).select(
        "project_code", "id", "lv", "code", "name", "yn_leaf", "task_code"
    )


def level_summary(hierarchy: DataFrame) -> DataFrame:
    """Per project and level, how many WBS rows and task rows sit there."""
    return hierarchy.groupBy("project_code", "lv").agg(
        F.count(F.when(F.col("yn_leaf") == "N", 1)).alias("wbs_rows"),
        F.count(F.when(F.col("yn_leaf") == "Y", 1)).alias("task_rows"),
    )


def wbs_path_index(wbs: DataFrame, max_depth: int = MAX_DEPTH, names: bool = True) -> DataFrame:
    """WBS-only root-to-node paths with level, dotted path code and ancestor id and name lists.

    Without ``names`` the list of names is left out, and no level of the walk carries them."""
    paths = wbs_paths(wbs, max_depth, names=names)
    return paths.select(
        F.col("project_code"),
        tip("path")["id"].alias("wbs_code"),
        F.size("path").alias("lv"),
        join_codes(F.col("path")["code"]).alias("code"),
        F.col("path")["id"].alias("path_ids"),
        *([F.col("path")["name"].alias("path_names")] if names else []),
    )


def hierarchy_of_projects(paths: DataFrame, task: DataFrame, calendar: DataFrame, projects: DataFrame) -> DataFrame:
    """The hierarchy of the projects in the column ``project_code`` of ``projects``, over the WBS paths of all.

    Only the paths are restricted: tasks of other projects find no parent among them."""
    return hierarchy_on_paths(paths.join(projects.select("project_code"), "project_code", "left_semi"), task, calendar)
