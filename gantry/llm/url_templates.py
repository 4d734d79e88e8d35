"""Filtering URLs by rules and, beyond them, by learned path templates.

URLs that a rule decides serve as labelled examples. For each host their paths form a
tree of segments. Numbers are variable from the start; a segment whose share of blocked
URLs doesn't differ clearly from that of its siblings is merged with them into a
wildcard. Every resulting template has a purity, the share of blocked URLs, smoothed
by the same template's share on all hosts. Templates above the limit are rejected.

Everything is built from DataFrame expressions. URLs are grouped by host and path shape
before anything else, so a host with most of the rows is a few grouped rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gantry.operators.materialize import cut_lineage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, ``?``, ``#`` or the end, with A-Z lowered."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest ``(verdict, rule)`` that fits, as a struct; null if none does.

    A rule such as ``example.org/en/`` fits its host and all subdomains where the path
    starts with the rule's.
    """
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r[1])):
        name, _, start = rule.partition("/")
        hit = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        fits.append(F.when(hit, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))))
    return F.coalesce(*fits, F.lit(None).cast("struct<verdict:string,rule:string>"))


def _telling(counts: DataFrame, scope: list[str], significance: float) -> DataFrame:
    """Segments whose share of blocked URLs differs clearly from that of all their siblings."""
    own = counts.groupBy(*scope, "segment").agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
    parents = own.groupBy(*scope).agg(F.sum("n").alias("all_n"), F.sum("k").alias("all_k"))
    share = F.col("all_k") / F.greatest("all_n", F.lit(1))
    clear = F.abs(F.col("k") - F.col("n") * share) > significance * F.sqrt(F.col("n") * share * (1 - share) + 1)
    return own.join(parents, scope).filter(clear).select(*scope, "segment")


def path_templates(shapes: DataFrame, significance: float = 2.0) -> DataFrame:
    """Add ``template`` to rows of ``host, shape, labelled, blocked``, one tree level at a time.

    A segment keeps its name if it tells blocked URLs apart on its host or over all hosts.
    """
    segments = F.split(F.substring(F.col("shape"), 2, (1 << 31) - 1), "/")
    rows = cut_lineage(shapes.withColumns({"_segments": segments, "template": F.lit("")}))
    for depth in range(rows.agg(F.max(F.size("_segments"))).first()[0] or 0):
        rows = rows.withColumn("segment", F.coalesce(F.concat(F.lit("/"), F.get("_segments", F.lit(depth))), F.lit("")))
        counts = rows.groupBy("host", "template", "segment").agg(F.sum("labelled").alias("n"), F.sum("blocked").alias("k"))
        here = _telling(counts, ["host", "template"], significance).withColumn("_here", F.lit(True))
        anywhere = _telling(counts, ["template"], significance).withColumn("_anywhere", F.lit(True))
        rows = rows.join(here, ["host", "template", "segment"], "left").join(anywhere, ["template", "segment"], "left")
        named = F.coalesce("_here", "_anywhere", F.col("segment") == "")
        step = F.when(named, F.col("segment")).otherwise("/*")
        # Each level reads the last one several times.
        rows = cut_lineage(rows.withColumn("template", F.concat("template", step)).drop("_here", "_anywhere", "segment"))
    return rows.drop("_segments")


def judge_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str]], *, url: str = "url", weight: float = 10.0, limit: float = 0.5
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``template``, ``purity`` and ``verdict`` (allow or block).

    ``rules`` are ``(verdict, host/path)`` pairs, a list short enough to write down; they
    decide where they fit, and the smoothed purity of the URL's template elsewhere. With no
    rule that fits any URL, all are allowed. A null URL, or one without ``://``, has an
    empty host and path and is judged like any other. Repeated URLs get equal verdicts.
    """
    own = pages.drop("host", "path", "rule", "template", "purity", "verdict")
    host, path = host_of(F.col(url)), path_of(F.col(url))
    parsed = own.withColumns({"host": host, "path": path}).withColumns({
        "_rule": longest_rule(F.col("host"), F.col("path"), rules),
        "shape": F.regexp_replace("path", r"[0-9]+", "0"),
    })
    blocked = (F.col("_rule.verdict") == "block").cast("long")
    shapes = parsed.groupBy("host", "shape").agg(
        F.count("_rule").alias("labelled"), F.coalesce(F.sum(blocked), F.lit(0)).alias("blocked")
    )
    templates = path_templates(shapes)
    by_host = templates.groupBy("host", "template").agg(F.sum("labelled").alias("n"), F.sum("blocked").alias("k"))
    anywhere = by_host.groupBy("template").agg(F.sum("n").alias("_tn"), F.sum("k").alias("_tk"))
    overall = by_host.agg((F.sum("k") / F.greatest(F.sum("n"), F.lit(1))).alias("_p"))
    prior = (F.col("_tk") + weight * F.col("_p")) / (F.col("_tn") + weight)
    # A single row of totals goes to every task.
    purity = by_host.join(anywhere, "template").join(F.broadcast(overall)).select(
        "host", "template", ((F.col("k") + weight * prior) / (F.col("n") + weight)).alias("purity")
    )
    judged = templates.select("host", "shape", "template").join(purity, ["host", "template"])
    learned = F.when(F.col("purity") > limit, "block").otherwise("allow")
    return parsed.join(judged, ["host", "shape"], "left").select(
        *own.columns, "host", "path", F.col("_rule.rule").alias("rule"), "template", "purity",
        F.coalesce("_rule.verdict", learned).alias("verdict"),
    )
