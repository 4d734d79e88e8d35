"""Graph queries against plain-Python walks over the same rows (no Spark in the expected side)."""

from __future__ import annotations

import collections
import math

import pandas as pd
import pytest

from gantry import jobs
from tests.conftest import data_dir

FOLDERS = ["sf0.001", "odd"]


def _none(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def load(folder):
    wbs = pd.read_parquet(f"{data_dir(folder)}/project_wbs.parquet")
    task = pd.read_parquet(f"{data_dir(folder)}/project_task.parquet")
    wrows = [tuple(_none(v) for v in r) for r in wbs[["project_code", "wbs_code", "upper_wbs_code", "wbs_short_name", "wbs_name", "project_node_flag"]].astype(object).itertuples(index=False)]
    trows = [tuple(_none(v) for v in r) for r in task[["project_code", "task_code_1", "wbs_code", "task_code"]].astype(object).itertuples(index=False)]
    return wrows, trows, task


def simple_paths(wrows, trows):
    """All root-to-node paths that never revisit a node, repeats multiplying."""
    kids = collections.defaultdict(list)
    for r in wrows:
        if r[2] is not None:
            kids[(r[0], r[2])].append(r)
    tasks = collections.defaultdict(list)
    for t in trows:
        if t[2] is not None:
            tasks[(t[0], t[2])].append(t)
    out = []
    stack = [(r[0], [r[1]], [r[3]]) for r in wrows if r[5] == "Y"]
    while stack:
        p, ids, codes = stack.pop()
        code = None if any(c is None for c in codes) else ".".join(codes)
        out.append((p, ids[-1], False, len(ids), code, tuple(ids)))
        for t in tasks[(p, ids[-1])]:
            tc = codes + [t[3]]
            tcode = None if any(c is None for c in tc) else ".".join(tc)
            out.append((p, t[1], True, len(ids) + 1, tcode, tuple(ids + [t[1]])))
        for c in kids[(p, ids[-1])]:
            if c[1] not in ids:
                stack.append((p, ids + [c[1]], codes + [c[3]]))
    return out


def parents_of(wrows):
    up = {}
    for r in wrows:
        up[(r[0], r[1])] = r[2]
    return up


@pytest.mark.parametrize("folder", FOLDERS)
def test_unbounded_and_overflow(spark, folder):
    wrows, trows, _ = load(folder)
    expected = simple_paths(wrows, trows)
    got = jobs.unbounded_hierarchy(spark, data_dir(folder)).collect()
    norm = lambda rows: sorted((r[0], r[1], r[2], r[3], r[4], tuple(r[5])) for r in rows)
    assert norm(got) == norm(expected)

    shortest = {}
    for p, i, is_task, lv, _, _ in expected:
        k = (p, i, is_task)
        shortest[k] = min(lv, shortest.get(k, lv))
    want = sorted((p, i, t, lv) for (p, i, t), lv in shortest.items() if lv > 9)
    got = sorted(tuple(r) for r in jobs.depth_overflow_nodes(spark, data_dir(folder)).collect())
    assert got == want


def walk_loops(start, up, project):
    seen = []
    x = start
    while True:
        if x in seen:
            return seen, x
        seen.append(x)
        nxt = up.get((project, x))
        if nxt is None or (project, nxt) not in up:
            return seen, None
        x = nxt


@pytest.mark.parametrize("folder", FOLDERS)
def test_unreachable_and_cycles(spark, folder):
    wrows, trows, _ = load(folder)
    reached = {(p, i, t) for p, i, t, *_ in simple_paths(wrows, trows)}
    up = parents_of(wrows)
    nodes = {(r[0], r[1], False, r[2]) for r in wrows} | {(t[0], t[1], True, t[2]) for t in trows}
    ranks = {}
    for p, i, is_task, parent in nodes:
        if (p, i, is_task) in reached:
            continue
        if parent is None:
            rank = 1
        elif (p, parent) not in up:
            rank = 2
        else:
            _, loop = walk_loops(parent if is_task else i, up, p)
            rank = 3 if loop is not None else 4
        k = (p, i, is_task)
        ranks[k] = min(rank, ranks.get(k, rank))
    names = {1: "null_parent", 2: "missing_parent", 3: "cycle", 4: "ancestor_unreachable"}
    want = sorted((p, i, t, names[r]) for (p, i, t), r in ranks.items())
    got = sorted(tuple(r) for r in jobs.unreachable_nodes(spark, data_dir(folder)).collect())
    assert got == want

    cyc = {}
    for (p, i) in up:
        seen, loop = walk_loops(i, up, p)
        if loop == i:
            cyc[(p, i)] = (len(seen), min(seen))
    want = sorted((p, i, n, m) for (p, i), (n, m) in cyc.items())
    got = sorted(tuple(r) for r in jobs.wbs_cycles(spark, data_dir(folder)).collect())
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_rollup_dates(spark, folder):
    wrows, trows, task = load(folder)
    reachable = {(p, i) for p, i, t, *_ in simple_paths(wrows, []) if not t}
    kids = collections.defaultdict(set)
    for r in wrows:
        kids[(r[0], r[2])].add(r[1])
    cur = task.sort_values("update_date").groupby("task_code_1").tail(1)
    by_node = collections.defaultdict(list)
    for r in cur.itertuples(index=False):
        by_node[(r.project_code, r.wbs_code)].append(r)
    want = []
    for p, i in reachable:
        sub, todo = {i}, [i]
        while todo:
            x = todo.pop()
            for c in kids[(p, x)]:
                if c not in sub:
                    sub.add(c)
                    todo.append(c)
        rows = [t for x in sub for t in by_node[(p, x)]]
        begins = [t.target_begin_date for t in rows if not pd.isna(t.target_begin_date)]
        ends = [t.target_end_date for t in rows if not pd.isna(t.target_end_date)]
        want.append((p, i, len(rows), min(begins) if begins else None, max(ends) if ends else None))
    got = [tuple(r) for r in jobs.wbs_rollup_dates(spark, data_dir(folder)).collect()]
    conv = lambda v: v.date() if hasattr(v, "date") and not isinstance(v, type(None)) and hasattr(v, "hour") else v
    assert sorted(got, key=str) == sorted([(a, b, c, conv(d), conv(e)) for a, b, c, d, e in want], key=str)
