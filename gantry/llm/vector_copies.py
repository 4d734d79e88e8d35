"""Near-duplicate embeddings by neighbour-graph refinement (NN-descent).

Equal vectors are searched for as one. The first neighbour lists come from random
hyperplane trees. Lists that aren't full are refined with the neighbours of their
neighbours until that finds nothing new. Lists are short, but no link is lost with what
they leave out: whatever links connect within a leaf, or are found later, is tied together
in a table of its own. Its components are then compared block by block, which counts all
links. There are as many trees as a lone pair needs to share a leaf, which grows with their
depth. A sample of vectors is compared with all others; while links are missing, more trees
are added.

No list needs a neighbour farther than a link of a link can be: for links at cosine t,
that is 2t² - 1.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gantry.llm.components import components
from gantry.operators.materialize import cut_lineage

NEIGHBOURS = 12
LEAF_ROWS = 256
BLOCK_ROWS = 1024
#: Trees searched at a time.
TREES = 8
#: Chance that a pair just near enough to be linked shares no leaf.
MISSED = 0.001


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Unit vectors in double precision, one for each row of binary doubles."""
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def _unit(vectors: pa.Array) -> pa.Array:
    out = []
    for v in vectors:
        x = np.array(v.as_py() if v.is_valid else [], dtype=object)
        x = np.array([], float) if any(c is None for c in x) else x.astype(float)
        scale = np.abs(x).max() if len(x) else 0.0
        if not np.isfinite(scale) or scale == 0:
            out.append(None)
            continue
        x = x / scale
        out.append((x / np.sqrt(x @ x)).tobytes())
    return pa.array(out, pa.binary())


def trees_needed(depth: int, link: float) -> int:
    """Trees of ``depth`` planes after which a pair at cosine ``link`` is ``MISSED`` at most."""
    together = (1 - math.acos(max(-1.0, min(1.0, link))) / math.pi) ** depth
    if together == 0:
        raise ValueError("opposite vectors share no leaf: link must be above -1")
    return 1 if together >= 1 - MISSED else math.ceil(math.log(MISSED) / math.log1p(-together))


def _leaves(unit: DataFrame, depth: int, trees: range) -> DataFrame:
    """Every vector once for each tree, with its leaf; overfull leaves are dealt into blocks.

    Each pair of a leaf's blocks is a ``cell``, so that all its vectors meet.
    """

    def codes(vectors: pa.Array) -> pa.Array:
        rows = vectors.to_pylist()
        out: list = [None] * len(rows)
        for size in {len(r) for r in rows}:
            own = [i for i, r in enumerate(rows) if len(r) == size]
            x = np.frombuffer(b"".join(rows[i] for i in own), np.float64).reshape(len(own), -1)
            planes = [np.random.default_rng([size, t]).standard_normal((x.shape[1], depth)) for t in trees]
            each = np.stack([(x @ p > 0) @ (1 << np.arange(depth, dtype=np.int64)) for p in planes], axis=1)
            for i, row in zip(own, each.tolist()):
                out[i] = row
        return pa.array(out, pa.list_(pa.int64()))

    coded = unit.select("id", "v", F.posexplode(F.arrow_udf(codes, "array<long>")("v")).alias("tree", "code"))
    coded = coded.withColumn("leaf", F.concat_ws("/", F.octet_length("v"), "tree", "code"))
    sizes = coded.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks")).filter("blocks > 1")
    dealt = coded.join(sizes, "leaf", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long")))
    dealt = dealt.withColumns({"own": F.pmod(F.xxhash64("id", "tree"), "blocks"), "facing": F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))})
    low, high = F.least("own", "facing"), F.greatest("own", "facing")
    return dealt.select("id", "v", "own", low.alias("low"), high.alias("high"), F.concat_ws("/", "leaf", low, high).alias("cell"))


def _roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest place that the links between places ``a`` and ``b`` connect each of ``n`` with."""
    root = np.arange(n)
    while True:
        least, new = np.minimum(root[a], root[b]), root.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _nearest(leaves: DataFrame, link: float, reach: float) -> DataFrame:
    """``id, other, cosine`` of the nearest vectors within each leaf, as far as ``reach``.

    Rows without a cosine tie together what links connect within the leaf, through however
    many neighbours.
    """

    def closest(ids: np.ndarray, others: np.ndarray, cosine: np.ndarray) -> pa.Table:
        best = np.argsort(-cosine, axis=1, kind="stable")[:, :NEIGHBOURS]
        of = np.repeat(np.arange(len(ids)), best.shape[1])
        value = cosine[of, best.ravel()]
        near = value >= reach
        return pa.table({"id": ids[of[near]], "other": others[best.ravel()[near]], "cosine": value[near]})

    def compare(cell: pa.Table) -> pa.Table:
        ids, own, x = cell.column("id").to_numpy(), cell.column("own").to_numpy(), _matrix(cell.column("v"))
        low, high = cell.column("low")[0].as_py(), cell.column("high")[0].as_py()
        a, b = np.flatnonzero(own == low), np.flatnonzero(own == high)
        cosine = x[a] @ x[b].T
        cosine[ids[a][:, None] == ids[b]] = -2
        found = [closest(ids[a], ids[b], cosine)]
        if low != high:
            found.append(closest(ids[b], ids[a], cosine.T))
        i, j = np.nonzero(cosine >= link)
        root = _roots(a[i], b[j], len(ids))
        tied = np.flatnonzero(root != np.arange(len(ids)))
        found.append(pa.table({"id": ids[tied], "other": ids[root[tied]], "cosine": pa.nulls(len(tied), pa.float64())}))
        return pa.concat_tables(found)

    return cut_lineage(leaves.groupBy("cell").applyInArrow(compare, "id long, other long, cosine double"))


def _shortened(edges: DataFrame) -> DataFrame:
    """The nearest neighbours of each vector, from edges in both directions."""
    both = edges.union(edges.select("other", "id", "cosine")).groupBy("id", "other").agg(F.max("cosine").alias("cosine"))
    order = Window.partitionBy("id").orderBy(F.desc("cosine"), "other")
    return cut_lineage(both.withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= NEIGHBOURS).drop("_n"))


def _descend(graph: DataFrame, unit: DataFrame, link: float, reach: float) -> tuple[DataFrame, DataFrame]:
    """Refine lists that aren't full of links until their neighbours' neighbours add nothing.

    Gives the lists and all links found on the way, also those that the lists have no room for.
    """

    def cosine(a: pa.Array, b: pa.Array) -> pa.Array:
        pairs = zip(a.to_pylist(), b.to_pylist())
        return pa.array([float(np.frombuffer(x) @ np.frombuffer(y)) if len(x) == len(y) else -2.0 for x, y in pairs], pa.float64())

    left, right = unit.select("id", F.col("v").alias("_v")), unit.select(F.col("id").alias("other"), F.col("v").alias("_w"))
    tried, links = None, graph.filter(F.col("cosine") >= link).select("id", "other")
    while True:
        full = graph.filter(F.col("cosine") >= link).groupBy("id").count().filter(F.col("count") >= NEIGHBOURS).select("id")
        step = graph.join(full, "id", "left_anti").select("id", F.col("other").alias("mid"))
        further = graph.select(F.col("id").alias("mid"), "other")
        pairs = step.join(further, "mid").filter("id <> other").select("id", "other").distinct().join(graph, ["id", "other"], "left_anti")
        pairs = cut_lineage(pairs if tried is None else pairs.join(tried, ["id", "other"], "left_anti"))
        tried = pairs if tried is None else tried.union(pairs)
        found = pairs.join(left, "id").join(right, "other").select("id", "other", F.arrow_udf(cosine, "double")("_v", "_w").alias("cosine"))
        found = cut_lineage(found.filter(F.col("cosine") >= reach))
        new = found.filter(F.col("cosine") >= link).select("id", "other")
        if new.isEmpty():
            return graph, links
        links = links.union(new)
        graph = _shortened(graph.union(found))


def _count_links(unit: DataFrame, names: DataFrame, link: float) -> DataFrame:
    """``id, n_links``: links of each vector within its component, counted block by block.

    A link with a vector that stands for several ``copies`` counts as many.
    """
    sizes = names.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    members = unit.join(names.withColumnRenamed("node", "id"), "id").join(sizes, "component")
    blocks = F.ceil(F.col("size") / BLOCK_ROWS)
    own = F.pmod(F.xxhash64("id"), blocks)
    # Components of one block share groups, so that small ones don't each cost a task's round trip.
    shared = max(1, names.count() // BLOCK_ROWS)
    placed = members.withColumns({"own": own, "facing": F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))}).select(
        "id", "v", "copies", "component", "own",
        F.when(blocks > 1, F.col("component")).otherwise(-1 - F.pmod(F.xxhash64("component"), F.lit(shared))).alias("group"),
        F.least("own", "facing").alias("low"), F.greatest("own", "facing").alias("high"),
    )

    def count(group: pa.Table) -> pa.Table:
        ids, of, own, copies = (group.column(c).to_numpy() for c in ("id", "component", "own", "copies"))
        low, high = group.column("low")[0].as_py(), group.column("high")[0].as_py()
        rows = group.column("v").to_pylist()
        counts = np.zeros(len(ids), np.int64)
        for size in {len(r) for r in rows}:
            same = np.array([i for i, r in enumerate(rows) if len(r) == size])
            x = np.frombuffer(b"".join(rows[i] for i in same)).reshape(len(same), -1)
            a, b = same[own[same] == low], same[own[same] == high]
            xa, xb = x[own[same] == low], x[own[same] == high]
            for at in range(0, len(a), BLOCK_ROWS):
                part = a[at : at + BLOCK_ROWS]
                linked = (xa[at : at + BLOCK_ROWS] @ xb.T >= link) & (of[part][:, None] == of[b]) & (ids[part][:, None] != ids[b])
                counts[part] += linked @ copies[b]
                if low != high:
                    counts[b] += copies[part] @ linked
        return pa.table({"id": ids, "n_links": counts})

    counted = placed.groupBy("group", "low", "high").applyInArrow(count, "id long, n_links long")
    return counted.groupBy("id").agg(F.sum("n_links").alias("n_links"))


def _recall(unit: DataFrame, counts: DataFrame, link: float, queries: int) -> float:
    """Share of its true links that was counted for a sampled vector, on average.

    Vectors with few links and those with many are averaged apart, and the lower figure is
    given, so that a crowd doesn't hide lost pairs. Vectors without links don't count.
    """
    sample = unit.orderBy(F.xxhash64("id")).limit(queries).toPandas()

    def compare(batches):
        for batch in batches:
            ids, rows, copies = batch.column("id").to_numpy(), batch.column("v").to_pylist(), batch.column("copies").to_numpy()
            for size in {len(r) for r in rows}:
                own, asked = np.array([len(r) == size for r in rows]), sample[sample["v"].map(len) == size]
                x = np.frombuffer(b"".join(r for r in rows if len(r) == size)).reshape(own.sum(), -1)
                q = np.frombuffer(b"".join(map(bytes, asked["v"]))).reshape(len(asked), x.shape[1])
                linked = (q @ x.T >= link + 1e-12) & (asked["id"].to_numpy()[:, None] != ids[own])
                yield pa.RecordBatch.from_pydict({"id": asked["id"].to_numpy(), "links": linked @ copies[own]})

    true = unit.mapInArrow(compare, "id long, links long").groupBy("id").agg(F.sum("links").alias("links"))
    # A cosine within rounding of the limit may be taken either way.
    share = F.least(F.lit(1.0), F.coalesce("n_links", F.lit(0)) / F.col("links"))
    each = true.filter("links > 0").join(counts, "id", "left").groupBy(F.col("links") <= NEIGHBOURS).agg(F.avg(share).alias("share"))
    return min((row["share"] for row in each.collect()), default=1.0)


def vector_copies(
    df: DataFrame, *, link: float = 0.95, key: str = "vec_id", vector: str = "embedding", least_recall: float = 0.99, queries: int = 500
) -> DataFrame:
    """``key``, ``n_links``, ``component_id`` and ``kept`` of every row.

    Two vectors of equal length are linked at cosine ``link`` or more, in double precision.
    ``n_links`` counts the other vectors linked directly; ``component_id`` is the smallest
    key that links connect, and ``kept`` marks its row. Vectors that are null, empty, zero,
    or hold null or non-finite components link with nothing, nor do rows with a null key,
    whose component is null. ``key`` must be an integer column. Comparing a component costs
    the square of its size, spread over blocks. Links are searched for until ``queries``
    sampled vectors have ``least_recall`` of theirs.
    """
    rows = df.select(F.col(key).cast("long").alias("id"), F.arrow_udf(_unit, "binary")(F.col(vector)).alias("v"))
    rows = cut_lineage(rows.filter("id is not null and v is not null").distinct())
    # Equal vectors are one, named by the smallest key; keys with several vectors stand for themselves.
    several = rows.groupBy("id").count().filter("count > 1").select("id", F.col("id").alias("alone"))
    rows = rows.join(several, "id", "left")
    unit = cut_lineage(rows.groupBy("v", "alone").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")))
    reach, depth = 2 * link**2 - 1, max(0, math.ceil(math.log2(max(1, unit.count()) / LEAF_ROWS)))
    graph = ties = None
    trees, wanted = 0, trees_needed(depth, link)
    while True:
        while trees < wanted:
            upto = min(trees + TREES, wanted)
            found = _nearest(_leaves(unit, depth, range(trees, upto)), link, reach)
            near, tied = found.filter("cosine is not null"), found.filter("cosine is null").select("id", "other")
            graph = _shortened(near if graph is None else graph.union(near))
            ties = tied if ties is None else ties.union(tied)
            trees = upto
        graph, links = _descend(graph, unit, link, reach)
        ties = cut_lineage(ties.union(links).distinct())
        names = components(ties, "id", "other")
        counts = cut_lineage(_count_links(unit, names, link))
        # Every further tree can join any pair, so this ends.
        if _recall(unit, counts, link, queries) >= least_recall:
            break
        wanted = 2 * trees
    each = unit.join(counts, "id", "left").join(names.withColumnRenamed("node", "id"), "id", "left").select(
        F.col("v").alias("_v"), F.col("alone").alias("_alone"), F.coalesce("component", "id").alias("component"),
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    same = (F.col("v") == F.col("_v")) & F.col("alone").eqNullSafe(F.col("_alone"))
    known = rows.join(each, same).select("id", "n_links", "component").distinct()
    return df.select(F.col(key).cast("long").alias("id")).join(known, "id", "left").select(
        F.col("id").alias(key),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.coalesce("component", "id") == F.col("id"), F.lit(True)).alias("kept"),
    )
