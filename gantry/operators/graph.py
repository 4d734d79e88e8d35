"""Graph walks over parent links: reachability depths, ancestor closures and parent cycles.

All walks are iterated joins of a frontier with an edge table, with each
frontier stored in the shared folder, so the plan of iteration ``k`` does not contain
iterations ``1 .. k-1``. Iterations stop when the frontier is empty, so their
number follows the depth of the data, not a fixed cap.

Parent cycles are found by pointer doubling on the parent function: after round
``r`` every node points ``2**r`` steps up its chain, so ``O(log depth)`` joins
suffice. A node whose chain ends (at a NULL or unknown parent) drops out; the
nodes left once a round drops nothing are exactly those whose chain never ends.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gantry.operators.materialize import store_for_joins, store_rows


def _on(left: DataFrame, right: DataFrame, scope: list[str], pairs: list[tuple[str, str]]) -> Column:
    cond = F.lit(True)
    for s in scope:
        cond = cond & (left[s] == right[f"_r_{s}"])
    for a, b in pairs:
        cond = cond & (left[a] == right[b])
    return cond


def _parallelism(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _prefixed(df: DataFrame, scope: list[str]) -> DataFrame:
    return df.select(*[F.col(s).alias(f"_r_{s}") for s in scope], *[c for c in df.columns if c not in scope])


def parent_edges(nodes: DataFrame, scope: list[str], node_id: str, parent: str) -> DataFrame:
    """Distinct ``(scope..., child, parent)`` links whose parent is itself a node of the same scope."""
    links = nodes.select(*scope, F.col(node_id).alias("child"), F.col(parent).alias("parent")).distinct()
    ids = _prefixed(nodes.select(*scope, F.col(node_id).alias("_pid")).distinct(), scope)
    joined = links.join(ids, _on(links, ids, scope, [("parent", "_pid")]), "left_semi")
    return joined


def reach_depths(
    nodes: DataFrame, *, scope: list[str], node_id: str, parent: str, is_root: Column
) -> DataFrame:
    """Breadth-first search from the roots: ``(scope..., id, min_lv)`` for every reachable node,
    where ``min_lv`` counts the nodes of its shortest path (a root is 1). Shortest paths never
    repeat a node, so this is also the shortest simple path."""
    edges = store_rows(_prefixed(parent_edges(nodes, scope, node_id, parent), scope))
    frontier = store_rows(nodes.filter(is_root).select(*scope, F.col(node_id).alias("id")).distinct())
    levels = [frontier.withColumn("min_lv", F.lit(1))]
    depth = 1
    size = frontier.count()
    while size > 0:
        depth += 1
        seen = reduce(DataFrame.unionByName, [lv.drop("min_lv") for lv in levels])
        step = frontier.join(edges, _on(frontier, edges, scope, [("id", "parent")]), "inner").select(
            *[frontier[s] for s in scope], edges["child"].alias("id")
        )
        fresh = step.distinct().join(seen, [*scope, "id"], "left_anti")
        frontier = store_rows(fresh)
        size = frontier.count()
        levels.append(frontier.withColumn("min_lv", F.lit(depth)))
    return reduce(DataFrame.unionByName, levels).coalesce(_parallelism(nodes))


def ancestor_closure(
    nodes: DataFrame, *, scope: list[str], node_id: str, parent: str, starts: DataFrame | None = None
) -> DataFrame:
    """``(scope..., node, ancestor)`` for every node and each node on its parent chain, itself
    included; the walk stops before revisiting a node, so parent cycles end it.

    ``starts`` (columns ``scope..., node``) limits the walk to chosen nodes.
    """
    edges = store_rows(_prefixed(parent_edges(nodes, scope, node_id, parent), scope))
    if starts is None:
        starts = nodes.select(*scope, F.col(node_id).alias("node")).distinct()
    frontier = store_rows(
        starts.select(*scope, "node", F.col("node").alias("ancestor"), F.array(F.col("node")).alias("_seen"))
    )
    out = [frontier.drop("_seen")]
    size = frontier.count()
    while size > 0:
        step = frontier.join(edges, _on(frontier, edges, scope, [("ancestor", "child")]), "inner")
        step = step.filter(~F.array_contains(frontier["_seen"], edges["parent"])).select(
            *[frontier[s] for s in scope],
            frontier["node"],
            edges["parent"].alias("ancestor"),
            F.concat(frontier["_seen"], F.array(edges["parent"])).alias("_seen"),
        )
        frontier = store_rows(step)
        size = frontier.count()
        out.append(frontier.drop("_seen"))
    return reduce(DataFrame.unionByName, out).coalesce(_parallelism(nodes)).distinct()


def roll_up(
    nodes: DataFrame, *, scope: list[str], node_id: str, parent: str, is_root: Column, merge: dict[str, Callable[[str], Column]]
) -> DataFrame:
    """Totals of every reachable node's subtree: ``(scope..., id)`` and the columns named in ``merge``.

    ``merge`` gives for each column of values the aggregate that puts totals together, for
    example ``{"n": F.sum}``. A node must have one parent, and a root none
    among the nodes, so every node but the roots lies one level below its parent. One walk down finds the levels; on
    the way back each level's totals are added to its parents. Every row moves twice, however
    deep the tree is, and no node is ever paired with its ancestors.
    """
    names, sums = list(merge), [put(c).alias(c) for c, put in merge.items()]
    is_root = F.coalesce(is_root, F.lit(False))
    below = store_for_joins(_prefixed(nodes.filter(~is_root & F.col(parent).isNotNull()), scope), [*[f"_r_{s}" for s in scope], parent])
    levels = [store_rows(nodes.filter(is_root).select(*scope, node_id, parent, *names))]
    while not levels[-1].isEmpty():
        above = levels[-1].select(*scope, F.col(node_id).alias("_above"))
        step = below.join(above, _on(above, below, scope, [("_above", parent)]))
        levels.append(store_rows(step.select(*scope, below[node_id], below[parent], *[below[c] for c in names])))
    totals: list[DataFrame] = []
    for level in reversed(levels[:-1]):
        if totals:
            # The totals of the level below count for its parents, whose own parents they don't know.
            up = totals[-1].select(*scope, F.col(parent).alias(node_id), F.lit(None).cast(level.schema[parent].dataType).alias(parent), *names)
            level = level.unionByName(up)
        totals.append(store_rows(level.groupBy(*scope, node_id).agg(F.max(parent).alias(parent), *sums)))
    if not totals:
        return levels[0].groupBy(*scope, node_id).agg(*sums)
    return reduce(DataFrame.unionByName, totals).drop(parent).coalesce(_parallelism(nodes))


def endless_chains(nodes: DataFrame, *, scope: list[str], node_id: str, parent: str) -> DataFrame:
    """Nodes whose parent chain never ends, by pointer doubling; ``(scope..., id, ptr)``.

    The parent links must form a function (one parent per node id and scope).
    The returned ``ptr`` lies ``2**r`` steps up the chain for the last round ``r``.
    """
    edges = parent_edges(nodes, scope, node_id, parent)
    state = store_rows(edges.select(*scope, F.col("child").alias("id"), F.col("parent").alias("ptr")))
    n = state.count()
    while True:
        other = _prefixed(state.select(*scope, F.col("id").alias("_via"), F.col("ptr").alias("_next")), scope)
        nxt = state.join(other, _on(state, other, scope, [("ptr", "_via")]), "inner").select(
            *[state[s] for s in scope], state["id"], other["_next"].alias("ptr")
        )
        nxt = store_rows(nxt.distinct())
        m = nxt.count()
        if m == n:
            return nxt
        state, n = nxt, m


def cycle_members(nodes: DataFrame, *, scope: list[str], node_id: str, parent: str) -> DataFrame:
    """Nodes lying on a parent cycle with the cycle's size and smallest id:
    ``(scope..., id, cycle_length, cycle_min_id)``."""
    endless = endless_chains(nodes, scope=scope, node_id=node_id, parent=parent)
    # Keep doubling until the set of pointer targets stops shrinking: it is then the cycles.
    state = endless
    targets = state.select(*scope, "ptr").distinct().count()
    while True:
        other = _prefixed(state.select(*scope, F.col("id").alias("_via"), F.col("ptr").alias("_next")), scope)
        state = store_rows(
            state.join(other, _on(state, other, scope, [("ptr", "_via")]), "inner").select(
                *[state[s] for s in scope], state["id"], other["_next"].alias("ptr")
            )
        )
        now = state.select(*scope, "ptr").distinct().count()
        if now == targets:
            break
        targets = now
    members = state.select(*scope, F.col("ptr").alias("id")).distinct()
    links = nodes.select(*scope, F.col(node_id).alias("id"), F.col(parent).alias("up")).distinct()
    ring = store_rows(members.join(links, [*scope, "id"], "inner").select(*scope, "id", F.col("up").alias("ptr"), F.col("id").alias("mn")))
    if ring.isEmpty():
        return ring.select(*scope, "id", F.lit(0).alias("cycle_length"), F.col("mn").alias("cycle_min_id"))
    bound = ring.groupBy(*scope).count().agg(F.max("count")).first()[0]
    window = 1
    while window < bound:
        other = _prefixed(ring.select(*scope, F.col("id").alias("_via"), F.col("ptr").alias("_next"), F.col("mn").alias("_mn")), scope)
        ring = store_rows(
            ring.join(other, _on(ring, other, scope, [("ptr", "_via")]), "inner").select(
                *[ring[s] for s in scope],
                ring["id"],
                other["_next"].alias("ptr"),
                F.least(ring["mn"], other["_mn"]).alias("mn"),
            )
        )
        window *= 2
    sizes = ring.groupBy(*scope, "mn").agg(F.count(F.lit(1)).cast("int").alias("cycle_length"))
    return ring.join(sizes, [*scope, "mn"], "inner").select(
        *scope, "id", "cycle_length", F.col("mn").alias("cycle_min_id")
    )
