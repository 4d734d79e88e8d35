"""Shape and integrity of the WBS forest: unbounded paths, overflow, orphans, cycles, rollups.

These queries use the hierarchy's nodes, roots and parent links without the
nine-level cap. Walks that would not end on a parent cycle cut the cycle: a link
back to a node already on the path is not followed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gantry.functions.keys import normalize_key_of
from gantry.functions.text import join_codes
from gantry.operators.graph import ancestor_closure, cycle_members, endless_chains, reach_depths, roll_up
from gantry.operators.hierarchy import expand_paths, tip
from gantry.operators.lookups import attach_task_attributes, attach_wbs_attributes
from gantry.operators.materialize import cut_lineage, store_rows
from gantry.plans.schedule import MAX_DEPTH, task_nodes, unify_nodes, wbs_nodes, wbs_paths

SCOPE = ["project_code"]


def _wbs_graph(wbs: DataFrame) -> DataFrame:
    return wbs_nodes(wbs).select("project_code", "id", "parent", "is_root")


def unbounded_hierarchy(wbs: DataFrame, task: DataFrame) -> DataFrame:
    """Every simple root-to-node path at any depth, WBS nodes and tasks."""
    paths = wbs_paths(wbs, max_depth=None, cut_cycles=True)
    wbs_out = paths.select(
        "project_code",
        tip("path")["id"].alias("id"),
        F.lit(False).alias("is_task"),
        F.size("path").alias("lv"),
        join_codes(F.col("path")["code"]).alias("code"),
        F.col("path")["id"].alias("path_ids"),
    )
    parents = paths.select(
        F.col("project_code").alias("_p"), tip("path")["id"].alias("_w"), F.col("path").alias("_path")
    )
    t = task.select("project_code", "task_code_1", "wbs_code", "task_code")
    joined = t.join(parents, (t["project_code"] == parents["_p"]) & (t["wbs_code"] == parents["_w"]), "inner")
    codes = F.concat(F.col("_path")["code"], F.array(F.col("task_code")))
    ids = F.concat(F.col("_path")["id"], F.array(F.col("task_code_1")))
    task_out = joined.select(
        "project_code",
        F.col("task_code_1").alias("id"),
        F.lit(True).alias("is_task"),
        (F.size("_path") + 1).alias("lv"),
        join_codes(codes).alias("code"),
        ids.alias("path_ids"),
    )
    return wbs_out.unionByName(task_out)


def node_depths(wbs: DataFrame, task: DataFrame) -> DataFrame:
    """Shortest root distance (in nodes) of every reachable WBS node and task:
    ``(project_code, id, is_task, min_lv)``."""
    g = _wbs_graph(wbs)
    wbs_depth = reach_depths(g, scope=SCOPE, node_id="id", parent="parent", is_root=F.col("is_root"))
    t = task.select("project_code", F.col("task_code_1").alias("id"), F.col("wbs_code").alias("parent")).distinct()
    w = wbs_depth.select(F.col("project_code").alias("_p"), F.col("id").alias("_w"), F.col("min_lv").alias("_lv"))
    tasks = (
        t.join(w, (t["project_code"] == w["_p"]) & (t["parent"] == w["_w"]), "inner")
        .groupBy("project_code", "id")
        .agg((F.min("_lv") + 1).alias("min_lv"))
    )
    return wbs_depth.withColumn("is_task", F.lit(False)).unionByName(tasks.withColumn("is_task", F.lit(True)))


def depth_overflow_nodes(wbs: DataFrame, task: DataFrame, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Nodes reachable only by paths longer than ``max_depth`` nodes."""
    return _too_deep(node_depths(wbs, task), max_depth)


def _too_deep(depths: DataFrame, max_depth: int) -> DataFrame:
    return depths.filter(F.col("min_lv") > max_depth).select(
        "project_code", "id", "is_task", F.col("min_lv").cast("int").alias("min_lv")
    )


def unreachable_nodes(wbs: DataFrame, task: DataFrame) -> DataFrame:
    """Nodes no root reaches, with the first reason that applies:
    'null_parent', 'missing_parent', 'cycle' or 'ancestor_unreachable'."""
    return _unreached(wbs, task, node_depths(wbs, task))


def _unreached(wbs: DataFrame, task: DataFrame, depths: DataFrame) -> DataFrame:
    g = _wbs_graph(wbs)
    reached = depths.select("project_code", "id", "is_task")
    everything = unify_nodes(wbs_nodes(wbs), task_nodes(task)).select("project_code", "id", "parent", "is_task").distinct()
    lost = cut_lineage(everything.join(reached, ["project_code", "id", "is_task"], "left_anti"))
    ids = g.select(F.col("project_code").alias("_p"), F.col("id").alias("_pid")).distinct()
    # All ancestors of a lost node are lost too, so only lost nodes can lie on an endless chain of one.
    endless = endless_chains(lost.filter(~F.col("is_task")), scope=SCOPE, node_id="id", parent="parent").select(
        F.col("project_code").alias("_ep"), F.col("id").alias("_eid"), F.lit(True).alias("_endless")
    )
    known = ids.withColumn("_known", F.lit(True))
    rows = lost.join(known, (lost["project_code"] == known["_p"]) & (lost["parent"] == known["_pid"]), "left")
    # A WBS node's chain loops when the node itself never ends; a task's when its parent does not.
    chain_from = F.when(F.col("is_task"), F.col("parent")).otherwise(F.col("id"))
    rows = rows.join(
        endless, (rows["project_code"] == endless["_ep"]) & (chain_from == endless["_eid"]), "left"
    )
    rank = (
        F.when(F.col("parent").isNull(), 1)
        .when(F.col("_known").isNull(), 2)
        .when(F.col("_endless").isNotNull(), 3)
        .otherwise(4)
    )
    best = rows.groupBy("project_code", "id", "is_task").agg(F.min(rank).alias("_rank"))
    reason = (
        F.when(F.col("_rank") == 1, "null_parent")
        .when(F.col("_rank") == 2, "missing_parent")
        .when(F.col("_rank") == 3, "cycle")
        .otherwise("ancestor_unreachable")
    )
    return best.select("project_code", "id", "is_task", reason.alias("reason"))


def lost_node_details(wbs: DataFrame, task: DataFrame, calendar: DataFrame, max_depth: int = MAX_DEPTH) -> DataFrame:
    """The nodes that the ``max_depth``-level hierarchy drops, with the reason and what planners need
    to find them: code, name and parent, and for tasks their type, end dates and calendar.

    The reason is that of ``unreachable_nodes``, or 'too_deep'. A task is described by its latest row."""
    depths = cut_lineage(node_depths(wbs, task))
    key = ["project_code", "id", "is_task"]
    lost = cut_lineage(
        _unreached(wbs, task, depths).unionByName(_too_deep(depths, max_depth).select(*key, F.lit("too_deep").alias("reason")))
    )
    nodes = wbs.groupBy("project_code", "wbs_code").agg(F.max(F.struct("wbs_short_name", "wbs_name", "upper_wbs_code")).alias("_d"))
    details = ["task_type", "early_end_date", "expect_end_date", "clndr_code"]
    rows = task.join(
        lost.filter("is_task").select("project_code", F.col("id").alias("task_code_1")), ["project_code", "task_code_1"], "left_semi"
    )
    tasks = rows.groupBy("project_code", "task_code_1").agg(
        F.max(F.struct("update_date", "task_code", "task_name", "wbs_code", *details)).alias("_d")
    )
    calendars = calendar.groupBy("clndr_code").agg(F.max(F.struct("clndr_name", "day_hr_count")).alias("_c"))
    lost_wbs = attach_wbs_attributes(
        lost.filter(~F.col("is_task")), nodes.select("project_code", "wbs_code", "_d.*"), ["upper_wbs_code"]
    ).select(*key, "reason", F.col("prj_code").alias("code"), F.col("prj_category").alias("name"), F.col("upper_wbs_code").alias("upper_id"))
    lost_tasks = (
        attach_task_attributes(
            lost.filter("is_task"), tasks.select("project_code", "task_code_1", "_d.*"), ["task_name", "wbs_code", "clndr_code"]
        )
        .join(calendars, "clndr_code", "left")
        .select(
            *key, "reason", F.col("task_code").alias("code"), F.col("task_name").alias("name"), F.col("wbs_code").alias("upper_id"),
            *details, "_c.clndr_name", "_c.day_hr_count",
        )
    )
    return lost_tasks.unionByName(lost_wbs, allowMissingColumns=True)


def wbs_cycles(wbs: DataFrame) -> DataFrame:
    """WBS nodes on a parent loop, with the loop's size and smallest id."""
    g = _wbs_graph(wbs)
    return cycle_members(g, scope=SCOPE, node_id="id", parent="parent").select(
        "project_code", F.col("id").alias("wbs_code"), "cycle_length", "cycle_min_id"
    )


def wbs_shape_stats(wbs: DataFrame, task: DataFrame) -> DataFrame:
    """Per project: nodes, roots, leaves, widest fan-out and deepest level of its WBS tree."""
    rows = wbs.select("project_code", "wbs_code", "upper_wbs_code", "project_node_flag").distinct()
    ids = rows.select("project_code", F.col("wbs_code").alias("_pid")).distinct()
    child_links = (
        rows.select("project_code", F.col("upper_wbs_code").alias("_pid"), F.col("wbs_code").alias("child"))
        .join(ids, ["project_code", "_pid"], "left_semi")
        .distinct()
    )
    fan = child_links.groupBy("project_code", "_pid").agg(F.count(F.lit(1)).alias("n_children"))
    others = child_links.filter(F.col("child") != F.col("_pid")).select("project_code", "_pid").distinct()
    nodes = ids.join(others.withColumn("_has_child", F.lit(True)), ["project_code", "_pid"], "left").join(
        fan, ["project_code", "_pid"], "left"
    )
    per_project = nodes.groupBy("project_code").agg(
        F.count(F.lit(1)).alias("nodes"),
        F.count(F.when(F.col("_has_child").isNull(), 1)).alias("leaves"),
        F.coalesce(F.max("n_children"), F.lit(0)).alias("max_children"),
    )
    roots = (
        rows.filter(F.col("project_node_flag") == "Y")
        .groupBy("project_code")
        .agg(F.countDistinct("wbs_code").alias("roots"))
    )
    # Depth needs the ids on a path, not the names.
    paths = expand_paths(
        _wbs_graph(wbs).distinct(), scope=SCOPE, node_id="id", parent="parent", is_root=F.col("is_root"), payload=[], max_depth=None, cut_cycles=True
    )
    depth = paths.groupBy("project_code").agg(F.max(F.size("path")).cast("int").alias("max_depth"))
    out = per_project.join(roots, "project_code", "left").join(depth, "project_code", "left")
    return out.select(
        "project_code",
        "nodes",
        F.coalesce(F.col("roots"), F.lit(0)).cast("bigint").alias("roots"),
        "leaves",
        F.col("max_children").cast("bigint").alias("max_children"),
        "max_depth",
    )


def subtree_pairs(wbs: DataFrame) -> DataFrame:
    """``(project_code, wbs_code, member)``: every reachable WBS node with each WBS node of its
    subtree (itself included), parent cycles cut."""
    g = _wbs_graph(wbs)
    reached = reach_depths(g, scope=SCOPE, node_id="id", parent="parent", is_root=F.col("is_root"))
    starts = reached.select("project_code", F.col("id").alias("node"))
    closure = ancestor_closure(g, scope=SCOPE, node_id="id", parent="parent", starts=starts)
    return closure.join(
        reached.select("project_code", F.col("id").alias("ancestor")), ["project_code", "ancestor"], "left_semi"
    ).select("project_code", F.col("ancestor").alias("wbs_code"), F.col("node").alias("member"))


def tangled_projects(graph: DataFrame) -> DataFrame:
    """Projects whose WBS isn't a plain forest: a node has several parents, or a root lies below a node
    (which every parent loop that a root reaches implies)."""
    several = graph.groupBy("project_code", "id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("project_code")
    parents = graph.select("project_code", F.col("id").alias("parent"))
    below = graph.filter("is_root").join(parents, ["project_code", "parent"], "left_semi").select("project_code")
    return several.unionByName(below).distinct()


def subtree_totals(wbs: DataFrame, per_node: DataFrame, merge: dict[str, Callable[[str], Column]]) -> DataFrame:
    """``(project_code, wbs_code)`` and merged columns of ``per_node`` (by project and ``id``) over each
    reachable WBS node's subtree. The few tangled projects are handled apart, by node and ancestor."""
    graph = store_rows(_wbs_graph(wbs).distinct())
    per_node = store_rows(per_node)  # roots and lower nodes are read apart
    apart = store_rows(tangled_projects(graph))
    valued = graph.join(per_node, ["project_code", "id"], "left")
    plain = valued.join(apart, "project_code", "left_anti")
    totals = roll_up(plain, scope=SCOPE, node_id="id", parent="parent", is_root=F.col("is_root"), merge=merge)
    totals = totals.withColumnRenamed("id", "wbs_code")
    if apart.isEmpty():
        return totals
    pairs = subtree_pairs(wbs.join(apart, "project_code", "left_semi")).withColumnRenamed("member", "id")
    return totals.unionByName(pairs.join(per_node, ["project_code", "id"], "left").groupBy("project_code", "wbs_code").agg(*[put(c).alias(c) for c, put in merge.items()]))


def wbs_rollup_dates(wbs: DataFrame, current: DataFrame) -> DataFrame:
    """Per reachable WBS node: tasks in its subtree, earliest planned start, latest planned finish."""
    per_node = current.groupBy("project_code", F.col("wbs_code").alias("id")).agg(
        F.count(F.lit(1)).alias("tasks"),
        F.min("target_begin_date").alias("first_begin"),
        F.max("target_end_date").alias("last_end"),
    )
    return subtree_totals(wbs, per_node, {"tasks": F.sum, "first_begin": F.min, "last_end": F.max}).select(
        "project_code", "wbs_code", F.coalesce("tasks", F.lit(0)).cast("bigint").alias("tasks"), "first_begin", "last_end"
    )


def wbs_rollup_float(wbs: DataFrame, current_with_float: DataFrame) -> DataFrame:
    """Per reachable WBS node: the smallest float in days below it and how many tasks run negative."""
    per_node = current_with_float.groupBy("project_code", F.col("wbs_code").alias("id")).agg(
        F.min("float_days").alias("min_float_days"), F.count(F.when(F.col("float_days") < 0, 1)).alias("negative_tasks")
    )
    return subtree_totals(wbs, per_node, {"min_float_days": F.min, "negative_tasks": F.sum}).select(
        "project_code", "wbs_code", F.col("min_float_days").cast("int").alias("min_float_days"),
        F.coalesce("negative_tasks", F.lit(0)).cast("bigint").alias("negative_tasks"),
    )


def work_package_sheet(nodes: DataFrame, current: DataFrame) -> DataFrame:
    """Every WBS node with the current tasks that hang directly from it.

    If both tables are bucketed by project and node, nothing is shuffled."""
    key = ["project_code", "wbs_code"]
    names = nodes.groupBy(*key).agg(F.max(F.struct("wbs_short_name", "wbs_name")).alias("_n"))
    tasks = current.groupBy(*key).agg(
        F.count(F.lit(1)).alias("tasks"),
        F.count(F.when(F.col("act_end_date").isNull(), 1)).alias("open_tasks"),
        F.min("target_begin_date").alias("first_begin"),
        F.max("target_end_date").alias("last_end"),
    )
    return names.join(tasks, key, "left").select(
        *key, "_n.wbs_short_name", "_n.wbs_name", F.coalesce("tasks", F.lit(0)).alias("tasks"),
        F.coalesce("open_tasks", F.lit(0)).alias("open_tasks"), "first_begin", "last_end",
    )


def org_units(org_unit: DataFrame) -> DataFrame:
    """Units with 64-bit ids and parents."""
    return org_unit.select(
        normalize_key_of(org_unit, "obs_code").alias("obs_code"),
        normalize_key_of(org_unit, "upper_obs_code").alias("upper_obs_code"),
        F.col("obs_name"),
    )


def org_unit_hierarchy(org_unit: DataFrame, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Root-to-unit paths of the organisation tree (roots have no parent), capped at ``max_depth``."""
    units = org_units(org_unit).filter(F.col("obs_code").isNotNull())
    paths = expand_paths(
        units,
        scope=[],
        node_id="obs_code",
        parent="upper_obs_code",
        is_root=F.col("upper_obs_code").isNull(),
        payload=["obs_name"],
        max_depth=max_depth,
    )
    return paths.select(
        tip("path")["obs_code"].alias("obs_code"),
        F.size("path").alias("lv"),
        join_codes(F.col("path")["obs_name"]).alias("code"),
        F.col("path")["obs_code"].alias("path_codes"),
    )


def org_rollup_report(org_unit: DataFrame, site_map: DataFrame, report: DataFrame) -> DataFrame:
    """Per unit: reported sites under it, how many are late, and the worst slip."""
    units = org_units(org_unit).filter(F.col("obs_code").isNotNull())
    starts = site_map.select(F.col("obs_code").alias("node")).distinct()
    closure = ancestor_closure(units, scope=[], node_id="obs_code", parent="upper_obs_code", starts=starts)
    sites = (
        site_map.select(F.col("obs_code").alias("node"), "site_code", "site_name")
        .distinct()
        .join(report.select("site_name", "slip_vs_contract_days"), "site_name", "inner")
    )
    under = closure.join(sites, "node", "inner").select(
        F.col("ancestor").alias("obs_code"), "site_code", "slip_vs_contract_days"
    ).distinct()
    return under.groupBy("obs_code").agg(
        F.countDistinct("site_code").alias("sites"),
        F.countDistinct(F.when(F.col("slip_vs_contract_days") > 0, F.col("site_code"))).alias("late_sites"),
        F.max("slip_vs_contract_days").alias("max_slip_days"),
    )
