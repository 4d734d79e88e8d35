"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gantry.operators.materialize import cut_lineage


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node with a link.

    Links turn, round by round, into stars around smaller and smaller nodes: first each
    node's larger neighbours move to its smallest neighbour, then its smaller ones do.
    When nothing moves any more, every star is a component. Rounds grow with the logarithm
    of the longest path; counts and minima are partial aggregations, so a node with very
    many links is no burden to one task.
    """
    edges = cut_lineage(
        links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).filter("hi <> lo").distinct()
    )
    while True:
        both = edges.union(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        least = both.groupBy("hi").agg(F.min("lo").alias("least")).select(F.col("hi").alias("node"), F.least("hi", "least").alias("least"))
        far = both.filter("lo > hi").join(least, F.col("hi") == F.col("node")).select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
        large = cut_lineage(far.filter("hi <> lo").distinct())
        top = large.groupBy("hi").agg(F.min("lo").alias("least"))
        near = large.join(top, "hi").select(F.explode(F.array(F.struct("hi", F.col("least").alias("lo")), F.struct(F.col("lo").alias("hi"), F.col("least").alias("lo")))).alias("e")).select("e.*")
        small = cut_lineage(near.filter("hi <> lo").distinct())
        same = small.count() == edges.count() and small.join(edges, ["hi", "lo"], "left_anti").isEmpty()
        edges = small
        if same:
            roots = edges.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(roots)
