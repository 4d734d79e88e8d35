"""More queries against plain-Python versions over the same rows."""

from __future__ import annotations

import collections
import math

import pandas as pd
import pytest

from gantry import jobs
from gantry.plans import audits, tasks
from gantry.plans import duckdb_sql as ref
from tests.conftest import assert_same_rows, data_dir, duck
from tests.test_graph_bruteforce import load, simple_paths

FOLDERS = ["sf0.001", "odd"]


def _float_days(h, d):
    if h is None or d is None or (isinstance(h, float) and math.isnan(h)) or d == 0:
        return None
    q = h / d
    if math.isnan(q) or q >= 2147483648 or q <= -2147483649:
        return None
    return int(q)


@pytest.mark.parametrize("folder", FOLDERS)
def test_rollup_float(spark, folder):
    wrows, _, task = load(folder)
    cal = pd.read_parquet(f"{data_dir(folder)}/work_calendar.parquet").groupby("clndr_code")["day_hr_count"].max().to_dict()
    reachable = {(p, i) for p, i, t, *_ in simple_paths(wrows, []) if not t}
    kids = collections.defaultdict(set)
    for r in wrows:
        kids[(r[0], r[2])].add(r[1])
    cur = task.sort_values("update_date").groupby("task_code_1").tail(1)
    by_node = collections.defaultdict(list)
    for r in cur.itertuples(index=False):
        hours = None if pd.isna(r.total_float_hr_count) else r.total_float_hr_count
        day = cal.get(r.clndr_code)
        day = None if day is None or pd.isna(day) else day
        by_node[(r.project_code, r.wbs_code)].append(_float_days(hours, day))
    want = set()
    for p, i in reachable:
        sub, todo = {i}, [i]
        while todo:
            x = todo.pop()
            for c in kids[(p, x)]:
                if c not in sub:
                    sub.add(c)
                    todo.append(c)
        vals = [f for x in sub for f in by_node[(p, x)]]
        known = [f for f in vals if f is not None]
        want.add((p, i, min(known) if known else None, sum(1 for f in known if f < 0)))
    got = {tuple(r) for r in jobs.wbs_rollup_float(spark, data_dir(folder)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_shape_stats(spark, folder):
    wrows, _, _ = load(folder)
    rows = set((r[0], r[1], r[2], r[5]) for r in wrows)
    ids = collections.defaultdict(set)
    for p, i, _, _ in rows:
        ids[p].add(i)
    children = collections.defaultdict(set)
    for p, i, up, _ in rows:
        if up is not None and up in ids[p]:
            children[(p, up)].add(i)
    depth = collections.defaultdict(int)
    for p, i, is_task, lv, *_ in simple_paths(wrows, []):
        depth[p] = max(depth[p], lv)
    want = set()
    for p, nodes in ids.items():
        roots = len({i for q, i, _, f in rows if q == p and f == "Y"})
        leaves = sum(1 for i in nodes if not (children[(p, i)] - {i}))
        widest = max([len(children[(p, i)]) for i in nodes] or [0])
        want.add((p, len(nodes), roots, leaves, widest, depth[p] if p in depth else None))
    got = {tuple(r) for r in jobs.wbs_shape_stats(spark, data_dir(folder)).collect()}
    assert got == want


def _key(x):
    if x is None or (isinstance(x, float) and (math.isnan(x) or abs(x) >= 2**63)):
        return None
    return int(x)


@pytest.mark.parametrize("folder", FOLDERS)
def test_org_unit_hierarchy(spark, folder):
    units = pd.read_parquet(f"{data_dir(folder)}/org_unit.parquet").astype(object)
    rows = [(_key(r.obs_code), _key(r.upper_obs_code), r.obs_name) for r in units.itertuples(index=False)]
    rows = [r for r in rows if r[0] is not None]
    kids = collections.defaultdict(list)
    for r in rows:
        if r[1] is not None:
            kids[r[1]].append(r)
    want = []
    stack = [([r[0]], [r[2]]) for r in rows if r[1] is None]
    while stack:
        codes, names = stack.pop()
        name = None if any(n is None for n in names) else ".".join(names)
        want.append((codes[-1], len(codes), name, tuple(codes)))
        if len(codes) < 9:
            for c in kids[codes[-1]]:
                stack.append((codes + [c[0]], names + [c[2]]))
    got = [(r[0], r[1], r[2], tuple(r[3])) for r in jobs.org_unit_hierarchy(spark, data_dir(folder)).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_org_rollup(spark, folder):
    con = duck(data_dir(folder))
    site_map = con.execute(ref.SITE_PROJECT_MAP_SQL).fetchall()
    report = dict(con.execute(ref.SITE_REPORT_SQL.replace("SELECT * FROM report", "SELECT site_name, slip_vs_contract_days FROM report")).fetchall())
    units = pd.read_parquet(f"{data_dir(folder)}/org_unit.parquet").astype(object)
    up = {_key(r.obs_code): _key(r.upper_obs_code) for r in units.itertuples(index=False) if _key(r.obs_code) is not None}
    under = collections.defaultdict(dict)
    for obs, _, site_code, site_name in site_map:
        if site_name not in report:
            continue
        seen, x = [], obs
        while x is not None and x not in seen and (x in up or x == obs):
            seen.append(x)
            x = up.get(x)
        for a in seen:
            under[a][site_code] = report[site_name]
    want = set()
    for a, sites in under.items():
        slips = [s for s in sites.values() if s is not None]
        want.add((a, len(sites), sum(1 for s in slips if s > 0), max(slips) if slips else None))
    got = {tuple(r) for r in jobs.org_rollup_report(spark, data_dir(folder)).collect()}
    assert got == want


def test_report_excluding_names(spark):
    folder = data_dir("sf0.001")
    full = {r["site_name"]: tuple(r) for r in jobs.site_report(spark, folder).collect()}
    drop = sorted(full)[:2]
    got = {r["site_name"]: tuple(r) for r in jobs.site_report_excluding(spark, folder, tuple(drop)).collect()}
    assert got == {k: v for k, v in full.items() if k not in drop}
    assert_same_rows(jobs.site_report_excluding(spark, folder, ()), duck(folder), ref.SITE_REPORT_SQL)


def test_wbs_validation_partitions_rows(spark):
    folder = data_dir("odd")
    quarantine = jobs.wbs_validation(spark, folder)
    wbs = pd.read_parquet(f"{folder}/project_wbs.parquet")
    distinct = len(wbs.drop_duplicates())
    bad = quarantine.collect()
    assert bad and all(r["reasons"] == sorted(set(r["reasons"])) and r["reasons"] for r in bad)
    assert sum(r["copies"] for r in bad) <= len(wbs)
    assert len(bad) < distinct
    nulls = {(r["project_code"], r["wbs_code"]) for r in bad if "null_short_name" in r["reasons"]}
    assert nulls == {(p, w) for p, w, s in wbs[["project_code", "wbs_code", "wbs_short_name"]].itertuples(index=False) if s is None}


def test_task_name_topics_cover_named_tasks(spark):
    folder = data_dir("sf0.001")
    out = jobs.task_name_topics(spark, folder).collect()
    con = duck(folder)
    named = con.execute(
        "WITH " + ref.CURRENT_TASKS_CTE + " SELECT count(*) FROM cur WHERE length(trim(task_name)) > 0"
    ).fetchall()[0][0]
    assert len(out) == named
    assert all(0 <= r["topic"] < 8 and 0.0 <= r["topic_weight"] <= 1.0 and r["top_words"] for r in out)


def test_task_name_topics_work_out_current_tasks_once(spark):
    out = jobs.task_name_topics(spark, data_dir("sf0.001"))
    assert not [f for f in out.inputFiles() if "project_task" in f]  # read back from what was stored
    rows = out.select("task_name", "topic", "topic_weight").distinct()
    assert rows.count() == rows.select("task_name").distinct().count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_task_validation_splits_every_distinct_row_once(spark, folder):
    from gantry.plans import audits as au

    t = jobs.load_tables(spark, data_dir(folder))
    clean, quarantine = au.split_valid(au.task_checks(t.task, t.wbs, t.calendar))
    distinct = t.task.distinct().count()
    assert clean.count() == clean.distinct().count()
    assert clean.count() + quarantine.count() == distinct
    assert clean.join(quarantine.drop("copies", "reasons"), t.task.columns, "inner").count() == 0
    assert quarantine.agg({"copies": "sum"}).first()[0] + clean.count() <= t.task.count()


def test_each_wbs_rule_flags_its_row(spark):
    # Made-up rows, one fault each.
    rows = {
        "root": ((1, 10, 99, "R", "root", "Y"), []),
        "child": ((1, 11, 10, "C", "x" * 1000, "N"), []),
        "no_parent": ((1, 12, None, "C", "c", "N"), ["missing_parent"]),
        "other_project": ((2, 13, 10, "C", "c", "N"), ["missing_parent"]),
        "tab": ((1, 14, 10, "C", "c\t", "N"), ["padded_name"]),
        "long": ((1, 15, 10, "C", "x" * 1001, "N"), ["long_name"]),
        "flag": ((1, 16, 10, "C", "c", None), ["bad_flag"]),
        "short": ((1, 17, 10, None, "c", "N"), ["null_short_name"]),
        "many": ((1, 18, 5, None, " c", "y"), ["bad_flag", "missing_parent", "null_short_name", "padded_name"]),
    }
    schema = "project_code long, wbs_code long, upper_wbs_code long, wbs_short_name string, wbs_name string, project_node_flag string"
    got = {r.wbs_code: list(r.reasons) for r in audits.wbs_checks(spark.createDataFrame([r for r, _ in rows.values()], schema)).collect()}
    assert got == {r[1]: reasons for r, reasons in rows.values()}


def test_late_versions_equal_a_pass_over_the_file(spark):
    folder = data_dir("sf0.001")
    times = pd.read_parquet(f"{folder}/project_task.parquet", columns=["task_code_1", "update_date"])
    want, seen = [], None
    for start in range(0, len(times), 500):
        block = times.iloc[start : start + 500]
        if seen is not None:
            want += block.task_code_1[block.update_date < seen - pd.Timedelta(hours=1)].tolist()
        seen = block.update_date.max() if seen is None else max(seen, block.update_date.max())
    got = tasks.late_versions(spark.read.parquet(f"{folder}/project_task.parquet"), block_rows=500)
    assert want and sorted(r.task_code_1 for r in got.collect()) == sorted(want)


def test_as_of_report_does_not_depend_on_the_session_time_zone(spark):
    folder, zone = data_dir("sf0.001"), spark.conf.get("spark.sql.session.timeZone")
    moment = "2025-10-01 03:00:00"
    here = sorted(map(str, jobs.as_of_site_report(spark, folder, moment).collect()))
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Seoul")
        assert sorted(map(str, jobs.as_of_site_report(spark, folder, moment).collect())) == here
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
