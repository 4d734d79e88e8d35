"""Flattening adjacency lists into root-to-node paths.

A forest is given as rows ``(scope..., id, parent, payload...)``: a row's
parent is the row of the same scope whose id equals its parent value. Roots
are chosen by a predicate, whatever their parent. The expansion starts from the
roots and joins the current frontier to its children once per level, carrying
the path as an array of structs. Each frontier is stored in the shared folder, so level
``k`` costs one join instead of ``k - 1``, and the loop stops as soon as a frontier is empty.

Each level joins the frontier to the node table on ``(scope, parent)``. The node table is
stored in buckets by these keys, so it is shuffled once and not again for every level. Spark
knows a stored frontier's size: it broadcasts a small one and shuffles a larger one. Join keys
always include the node's parent id, never the scope alone, so a scope holding a large share
of all rows spreads over many tasks.

Repeated input rows multiply paths. With ``cut_cycles=False`` a parent cycle is
walked again and again until ``max_depth``; with ``cut_cycles=True`` a link back to
a node already on the path is not followed, which bounds the walk without a cap.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gantry.operators.materialize import store_for_joins, store_rows


def expand_paths(
    nodes: DataFrame,
    *,
    scope: list[str],
    node_id: str,
    parent: str,
    is_root: Column,
    payload: list[str],
    max_depth: int | None = 9,
    cut_cycles: bool = False,
) -> DataFrame:
    """One row per path from a root: ``scope..., path, parent`` with ``path`` an array of
    ``struct(node_id, payload...)`` from root to node, and the last node's parent value.

    ``max_depth`` caps the number of nodes on a path (``None``: no cap, which
    requires ``cut_cycles``).
    """
    if max_depth is None and not cut_cycles:
        raise ValueError("an uncapped expansion must cut cycles")
    if max_depth is not None and max_depth < 1:
        return nodes.sparkSession.createDataFrame([], _path_schema(nodes, scope, node_id, parent, payload))

    node = F.struct(*[F.col(c) for c in [node_id, *payload]]).alias("_node")
    scoped = [F.col(s) for s in scope]

    roots = nodes.filter(is_root).select(*scoped, F.array(node).alias("path"), F.col(node_id).alias("_tip"), F.col(parent).alias("parent"))
    level = store_rows(roots)

    child_scope = [f"_c_{s}" for s in scope]
    children = store_for_joins(
        nodes.filter(F.col(parent).isNotNull()).select(
            *[F.col(s).alias(c) for s, c in zip(scope, child_scope)],
            F.col(parent).alias("_parent"),
            node,
        ),
        [*child_scope, "_parent"],
    )
    n_parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    levels = [level]
    depth = 1
    size = level.count()
    while (max_depth is None or depth < max_depth) and size > 0:
        cond = [level[s] == children[c] for s, c in zip(scope, child_scope)]
        cond.append(level["_tip"] == children["_parent"])
        joined = level.join(children, cond, "inner")
        if cut_cycles:
            joined = joined.filter(~F.exists("path", lambda x: x[node_id] == F.col("_node")[node_id]))
        nxt = joined.select(
            *[level[s] for s in scope],
            F.concat(level["path"], F.array(children["_node"])).alias("path"),
            children["_node"][node_id].alias("_tip"),
            children["_parent"].alias("parent"),
        )
        level = store_rows(nxt)
        size = level.count()
        levels.append(level)
        depth += 1

    # Each stored level has partitions of its own; merging them without a shuffle
    # keeps later stages from running one task per level and partition.
    return stack_levels(levels).coalesce(n_parts).select(*scoped, "path", "parent")


def stack_levels(levels: list[DataFrame]) -> DataFrame:
    """Stack per-level tables by column name, keeping repeats."""
    return reduce(DataFrame.unionByName, levels)


def _path_schema(nodes: DataFrame, scope: list[str], node_id: str, parent: str, payload: list[str]):
    from pyspark.sql.types import ArrayType, StructField, StructType

    fields = {f.name: f for f in nodes.schema.fields}
    node_type = StructType([StructField(c, fields[c].dataType, True) for c in [node_id, *payload]])
    path = StructField("path", ArrayType(node_type, False), True)
    return StructType([fields[s] for s in scope] + [path, StructField("parent", fields[parent].dataType, True)])


def tip(path: str | Column = "path") -> Column:
    """The last node of a path array."""
    p = F.col(path) if isinstance(path, str) else path
    return F.element_at(p, -1)


def at_level(path: str | Column, k: int) -> Column:
    """The k-th node of a path (1 is the root); NULL beyond the path's length."""
    p = F.col(path) if isinstance(path, str) else path
    return F.try_element_at(p, F.lit(k))
