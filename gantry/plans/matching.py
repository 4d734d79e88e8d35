"""Finding what belongs together without a common key: misspelt sites, recoded tasks, repeated branches."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gantry.functions.dates import days_between
from gantry.operators.materialize import store_rows
from gantry.plans.portfolio import snapshot_tasks

#: Characters of a code that the deletion index looks at.
INDEXED = 14


def shortened(text: Column, most: int = 2) -> Column:
    """The start of a text with at most ``most`` characters left out, one or two.

    Two texts at most as many edits apart share one of these: what they have in common within
    their first characters lacks at most so many of each."""
    start = F.substring(text, 1, INDEXED)

    def without_one(t: Column) -> Column:
        places = F.filter(F.sequence(F.lit(0), F.length(t)), lambda i: i > 0)
        return F.transform(places, lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t))))

    one = without_one(start)
    two = [F.flatten(F.transform(one, without_one))] if most > 1 else []
    return F.array_distinct(F.concat(F.array(start), one, *two))


def unit_site_suggestions(gaps: DataFrame, site: DataFrame, most_edits: int = 2) -> DataFrame:
    """For each unit name that no site has for its code, the sites with the nearest codes, at most two edits away.

    ``gaps`` has the breaks between units and sites by ``kind`` and ``key``. Names and codes meet
    through an index of shortened texts, so only similar ones are compared. Names with a site one edit
    away aren't compared with the many codes that are two edits away."""
    names = gaps.filter("kind = 'unit_without_site'").select(F.col("key").alias("unit_name")).distinct()
    idle = gaps.filter("kind = 'site_without_unit'").select(F.col("key").alias("site_code"), F.lit(False).alias("has_unit"))
    codes = site.select("site_code").distinct()
    steps, left = [], store_rows(names)
    for edits in range(1, most_edits + 1):
        pairs = left.withColumn("short", F.explode(shortened(F.col("unit_name"), edits))).join(
            codes.withColumn("short", F.explode(shortened(F.col("site_code"), edits))), "short"
        )
        # Filtered before repeats are dropped, as most pairs that share a shortened text lie further apart.
        close = pairs.select("unit_name", "site_code", F.levenshtein("unit_name", "site_code").alias("distance")).filter(F.col("distance") <= edits)
        steps.append(store_rows(close.distinct()))
        left = left.join(steps[-1], "unit_name", "left_anti")
    near = reduce(DataFrame.unionByName, steps).withColumn("_least", F.min("distance").over(Window.partitionBy("unit_name")))
    sites = site.select("site_code", "site_name").distinct()
    found = near.filter("distance = _least").join(sites, "site_code").join(idle, "site_code", "left")
    return found.select("unit_name", "site_code", "site_name", "distance", F.coalesce("has_unit", F.lit(True)).alias("has_unit"))


def match_once(pairs: DataFrame, scope: list[str], left: str, right: str, order: list[str]) -> DataFrame:
    """Rows of ``pairs`` taken in ``order`` within a scope, skipping those whose ``left`` or ``right`` is taken.

    ``order`` must tell all pairs of a scope apart. A pair that comes first for both its sides
    is taken in any case, so all such pairs are taken at once and their rivals dropped, until no pair is left."""
    taken, rest = [], store_rows(pairs)
    while not rest.isEmpty():
        rank = F.struct(*order)
        first = rest.withColumns({f"_{side}": F.min(rank).over(Window.partitionBy(*scope, side)) for side in (left, right)})
        chosen = store_rows(first.filter((F.col(f"_{left}") == rank) & (F.col(f"_{right}") == rank)).select(*pairs.columns))
        taken.append(chosen)
        for side in (left, right):
            rest = rest.join(chosen.select(*scope, side), [*scope, side], "left_anti")
        rest = store_rows(rest)
    return reduce(DataFrame.unionByName, taken) if taken else rest


def recoded_tasks(current: DataFrame, wbs: DataFrame, site_map: DataFrame, paths: DataFrame) -> DataFrame:
    """Pairs of a site's tasks that were given a new code between last month's and this month's schedule.

    Tasks whose code the other schedule lacks may pair if they have the same name and lie in
    work packages with the same path code; those with the nearest planned ends pair first."""
    tasks = snapshot_tasks(current, wbs, site_map, ["previous", "current"]).select(
        "site_code", "snapshot", "project_code", "wbs_code", "task_code_1", "task_code", "target_end_date",
        F.regexp_replace("task_name", r"(?U)^\s+|\s+$", "").alias("name"),
    )
    # A site's rows of one code meet in one window, so whole tasks are shuffled once to find the codes of
    # one schedule only. A missing code equals no other.
    same = Window.partitionBy("site_code", "task_code")
    both = F.col("task_code").isNotNull() & (F.min("snapshot").over(same) != F.max("snapshot").over(same))
    alone = tasks.withColumn("_both", both).filter(~F.col("_both")).drop("_both")
    packages = paths.filter("code IS NOT NULL").select("project_code", "wbs_code", "code").distinct()

    def left_over(snapshot: str) -> DataFrame:
        columns = {"task_code_1": f"{snapshot}_task", "task_code": f"{snapshot}_code", "target_end_date": f"{snapshot}_end"}
        own = alone.filter(F.col("snapshot") == snapshot).join(packages, ["project_code", "wbs_code"])
        return own.withColumnsRenamed(columns).drop("project_code", "wbs_code", "snapshot")

    pairs = left_over("previous").join(left_over("current"), ["site_code", "code", "name"]).drop("code", "name").distinct()
    shift = days_between(F.col("current_end"), F.col("previous_end"))
    pairs = pairs.withColumns({"shift_days": shift, "undated": shift.isNull(), "days": F.abs(shift)})
    matched = match_once(pairs, ["site_code"], "previous_task", "current_task", ["undated", "days", "previous_task", "current_task"])
    return matched.select("site_code", "previous_task", "current_task", "previous_code", "current_code", "shift_days")


def _prints(parts: list[Column]) -> list[Column]:
    """Two independent 64-bit hashes of a node's name and its children's sums."""
    return [F.xxhash64(F.lit(seed), *parts).alias(f"print{seed}") for seed in (1, 2)]


def repeated_wbs_branches(wbs: DataFrame) -> DataFrame:
    """WBS nodes whose whole branch, by short names, is found in another project too.

    A branch's fingerprint comes from its top's name and the sum of its children's fingerprints, so
    their order doesn't matter. Leaves come first, then every node whose children are all
    known; nodes on a parent loop never are. ``branch_id`` is the smallest node id among equal branches."""
    nodes = wbs.select("project_code", "wbs_code", F.col("upper_wbs_code").alias("parent"), "wbs_short_name").distinct()
    links = nodes.filter("parent IS NOT NULL").select("project_code", F.col("parent").alias("wbs_code"))
    children = links.groupBy("project_code", "wbs_code").agg(F.count(F.lit(1)).alias("children"))
    nodes = store_rows(nodes.join(children, ["project_code", "wbs_code"], "left").fillna(0, ["children"]))
    # A null name differs from an empty one.
    name = [F.col("wbs_short_name").isNull(), F.coalesce("wbs_short_name", F.lit(""))]
    exact = "decimal(38,0)"  # sums of hashes stay exact
    nothing = [F.lit(0).cast(exact), F.lit(0).cast(exact)]
    done = [store_rows(nodes.filter("children = 0").select("project_code", "wbs_code", "parent", F.lit(1).cast("long").alias("nodes"), *_prints([*name, *nothing])))]
    sums = [F.sum(F.col(c).cast("decimal(20,0)")).cast(exact).alias(c) for c in ("print1", "print2")]
    waiting = None
    while not done[-1].isEmpty():
        known = done[-1].filter("parent IS NOT NULL").groupBy("project_code", F.col("parent").alias("wbs_code")).agg(
            F.count(F.lit(1)).alias("known"), F.sum("nodes").alias("nodes"), *sums
        )
        if waiting is not None:
            merged = [F.sum(c).cast(t).alias(c) for c, t in (("known", "long"), ("nodes", "long"), ("print1", exact), ("print2", exact))]
            known = known.unionByName(waiting).groupBy("project_code", "wbs_code").agg(*merged)
        known = store_rows(known.join(nodes.filter("children > 0"), ["project_code", "wbs_code"]))
        ready = known.filter("known = children")
        done.append(store_rows(ready.select("project_code", "wbs_code", "parent", (F.col("nodes") + 1).alias("nodes"), *_prints([*name, F.col("print1"), F.col("print2")]))))
        waiting = known.filter("known < children").select("project_code", "wbs_code", "known", "nodes", "print1", "print2")
    branches = reduce(DataFrame.unionByName, done).filter("nodes > 1").drop("parent")
    same = ["print1", "print2", "nodes"]
    groups = branches.groupBy(*same).agg(F.min("wbs_code").alias("branch_id"), F.countDistinct("project_code").alias("projects"))
    return branches.join(groups.filter("projects > 1"), same).select("project_code", "wbs_code", "branch_id", "nodes", "projects")
