"""Finish ranges, one-to-one matching, repeated branches, the deletion index and bucketed tables."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gantry import jobs
from gantry.operators.materialize import store_rows
from gantry.plans.matching import match_once, repeated_wbs_branches, shortened
from gantry.plans.structure import work_package_sheet
from gantry.plans.workload import finish_days
from gantry.session import run_dir
from gantry.sources.tables import open_bucketed, write_bucketed
from tests.conftest import data_dir, normalise

WBS = "project_code long, wbs_code long, upper_wbs_code long, wbs_short_name string, wbs_name string, project_node_flag string"


def test_finish_days_agree_with_many_draws():
    ends, overruns = pd.Series({100: 3, 104: 1, 110: 2}), pd.Series({-2: 4, 0: 9, 5: 3, 30: 1})
    rng = np.random.default_rng(1)
    draws = np.repeat(ends.index.to_numpy(), ends) + rng.choice(np.repeat(overruns.index.to_numpy(), overruns), (40_000, ends.sum()))
    last = draws.max(axis=1)
    for chance, day in zip((0.1, 0.5, 0.9), finish_days(ends, overruns)):
        assert np.quantile(last, chance - 0.02) <= day <= np.quantile(last, chance + 0.02)
    assert finish_days(pd.Series({7: 1}), pd.Series({0: 10})) == [7, 7, 7]
    assert finish_days(pd.Series({0: 1}), pd.Series({1: 1, 2: 4, 3: 5})) == [1, 2, 3]


def test_finish_range_covers_open_tasks(spark):
    rows = jobs.site_finish_range(spark, data_dir("sf0.01")).collect()
    assert rows and all(r.open_tasks > 0 and r.finish_p10 <= r.finish_p50 <= r.finish_p90 for r in rows)


def test_matching_equals_taking_pairs_in_order(spark):
    rng = random.Random(4)
    pairs = list({(rng.randint(0, 2), rng.randint(0, 25), rng.randint(0, 25)): rng.randint(0, 4) for _ in range(700)}.items())
    rows = [(s, a, b, cost) for (s, a, b), cost in pairs]
    got = match_once(spark.createDataFrame(rows, "s int, a int, b int, cost int"), ["s"], "a", "b", ["cost", "a", "b"]).collect()
    used, want = set(), []
    for s, a, b, cost in sorted(rows, key=lambda r: (r[3], r[1], r[2])):
        if not {(s, "a", a), (s, "b", b)} & used:
            used |= {(s, "a", a), (s, "b", b)}
            want.append((s, a, b, cost))
    assert sorted(map(tuple, got)) == sorted(want)


def test_similar_texts_share_a_shortened_one(spark):
    rng = random.Random(2)
    base = ["".join(rng.choice("ab가-1") for _ in range(rng.randint(0, 24))) for _ in range(300)]

    def edited(text):
        for _ in range(2):
            at = rng.randint(0, len(text))
            text = text[:at] + rng.choice(["", "x", "a"]) + text[at + rng.randint(0, 1) :]
        return text

    rows = spark.createDataFrame([(t, edited(t)) for t in base], "a string, b string")
    near = rows.filter(F.levenshtein("a", "b") <= 2)
    assert near.count() > 200 and near.filter(~F.arrays_overlap(shortened(F.col("a")), shortened(F.col("b")))).count() == 0


def plain_branches(rows):
    children, names = defaultdict(set), {}
    for project, node, up, name, *_ in set(rows):
        children[project, up].add(node)
        names[project, node] = name
    shapes = {}

    def shape(project, node, above=()):
        if node in above:
            return None
        if (project, node) not in shapes:
            below = [shape(project, c, (*above, node)) for c in children[project, node]]
            if None in below:
                return None
            shapes[project, node] = (str(names[project, node]), names[project, node] is None, tuple(sorted(below)))
        return shapes[project, node]

    def size(s):
        return 1 + sum(map(size, s[2]))

    groups = defaultdict(list)
    for project, node in names:
        s = shape(project, node)
        if s and size(s) > 1:
            groups[s].append((project, node))
    return sorted(
        (p, n, min(x[1] for x in same), size(s), len({x[0] for x in same}))
        for s, same in groups.items() if len({x[0] for x in same}) > 1 for p, n in same
    )


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_repeated_branches_equal_tree_comparison(spark, folder):
    stored = [tuple(r) for r in spark.read.parquet(f"{data_dir(folder)}/project_wbs.parquet").select(*[c.split()[0] for c in WBS.split(", ")]).collect()]
    assert sorted(map(tuple, jobs.repeated_wbs_branches(spark, data_dir(folder)).collect())) == plain_branches(stored)


def test_repeated_branches_of_odd_trees(spark):
    """Other order, a null and an empty name, repeated rows, a loop with a branch below it."""
    def tree(p, first, names, ups):
        return [(p, first + i, None if u is None else first + u, n, "x", "N") for i, (n, u) in enumerate(zip(names, ups))]

    rows = tree(1, 10, ["a", "b", "c", "c"], [None, 0, 0, 1]) + tree(2, 20, ["a", "c", "b", "c"], [None, 0, 0, 2])
    rows += tree(3, 30, ["a", None, "b"], [None, 0, 0]) + tree(4, 40, ["a", "", "b"], [None, 0, 0]) + tree(5, 50, ["a", "b", "b"], [None, 0, 0])
    rows += [(6, 60, 61, "l", "x", "N"), (6, 61, 60, "l", "x", "N"), (6, 62, 60, "b", "x", "N"), (6, 63, 62, "c", "x", "N")]
    got = repeated_wbs_branches(spark.createDataFrame(rows + rows[:3], WBS)).collect()
    assert sorted(map(tuple, got)) == plain_branches(rows) and {r.wbs_code for r in got} == {10, 11, 20, 22, 62}


def test_bucketed_tables_join_without_a_shuffle(spark):
    keys, folder = ["project_code", "wbs_code"], data_dir("sf0.01")
    stored = {}
    for name in ("project_wbs", "project_task"):
        path = run_dir(spark, name)
        write_bucketed(spark.read.parquet(f"{folder}/{name}.parquet"), path, keys, 8)
        stored[name] = open_bucketed(spark, path, keys, 8)
    sheet = work_package_sheet(stored["project_wbs"], stored["project_task"])
    assert "Exchange" not in sheet._jdf.queryExecution().executedPlan().toString().replace("BroadcastExchange", "")
    plain = work_package_sheet(*(store_rows(df) for df in stored.values()))
    assert normalise(sheet.collect()) == normalise(plain.collect())
    # The largest project spreads over the buckets like any other.
    top = stored["project_task"].groupBy("project_code").count().orderBy(F.desc("count")).first()[0]
    sizes = [r[0] for r in stored["project_task"].filter(F.col("project_code") == top).groupBy(F.input_file_name()).count().select("count").collect()]
    assert len(sizes) == 8 and max(sizes) < 0.5 * sum(sizes)
