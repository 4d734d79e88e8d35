"""Estimates within their stated error, samples of the exact size, models beating their baselines."""

from __future__ import annotations

import collections
import math

import pytest

from gantry import jobs
from gantry.plans import duckdb_sql as ref
from tests.conftest import data_dir, duck

FOLDER = "sf0.01"


def exact_quantile(values, q):
    """Smallest v with at least q*n values at most v."""
    s = sorted(values)
    need = q * len(s)
    for i, v in enumerate(s, start=1):
        if i >= need - 1e-9:
            return v
    return s[-1]


def test_approx_distinct_codes_within_five_percent(spark):
    got = {r["site_code"]: r["approx_codes"] for r in jobs.approx_distinct_task_codes_per_site(spark, data_dir(FOLDER)).collect()}
    con = duck(data_dir(FOLDER))
    want = dict(
        con.execute(
            "WITH " + ref.SITE_MAP_CTE + """
            SELECT m.site_code, count(DISTINCT t.task_code) FROM project_task t
            JOIN (SELECT DISTINCT site_code, project_code FROM site_map) m ON m.project_code = t.project_code
            WHERE t.task_code IS NOT NULL GROUP BY m.site_code"""
        ).fetchall()
    )
    assert set(got) == set(want)
    for site, n in want.items():
        assert abs(got[site] - n) <= 0.05 * n


def test_float_quantiles_within_rank_error(spark):
    got = {r["project_code"]: (r["p50"], r["p90"]) for r in jobs.approx_float_quantiles(spark, data_dir(FOLDER)).collect()}
    con = duck(data_dir(FOLDER))
    rows = con.execute(
        "WITH " + ref.CURRENT_TASKS_CTE + "," + ref.CALENDAR_CTE
        + f" SELECT t.project_code, {ref._TF} FROM cur t LEFT JOIN cal c ON c.clndr_code = t.clndr_code"
    ).fetchall()
    per = collections.defaultdict(list)
    for p, v in rows:
        if v is not None:
            per[p].append(v)
    assert set(got) == set(per)
    for p, vals in per.items():
        for q, est in zip((0.5, 0.9), got[p]):
            assert exact_quantile(vals, max(q - 0.01, 0)) <= est <= exact_quantile(vals, min(q + 0.01, 1))


def test_slip_quantiles_within_rank_error(spark):
    got = {r["q"]: r["slip_days"] for r in jobs.approx_slip_quantiles(spark, data_dir(FOLDER)).collect()}
    con = duck(data_dir(FOLDER))
    slips = [r[0] for r in con.execute(ref.SITE_REPORT_SQL.replace("SELECT * FROM report", "SELECT slip_vs_contract_days FROM report WHERE slip_vs_contract_days IS NOT NULL")).fetchall()]
    assert sorted(got) == [0.1, 0.25, 0.5, 0.75, 0.9]
    for q, est in got.items():
        assert exact_quantile(slips, q - 0.01) <= est <= exact_quantile(slips, q + 0.01)


def test_frequent_codes_bounds(spark):
    got = {r["task_code"]: r["est_share"] for r in jobs.frequent_task_codes(spark, data_dir(FOLDER)).collect()}
    con = duck(data_dir(FOLDER))
    total, = con.execute("SELECT count(*) FROM project_task WHERE task_code IS NOT NULL").fetchall()[0]
    shares = {c: n / total for c, n in con.execute("SELECT task_code, count(*) FROM project_task WHERE task_code IS NOT NULL GROUP BY 1").fetchall()}
    for code, share in shares.items():
        if share >= 0.001:
            assert code in got
        if share < 0.0005:
            assert code not in got
    for code, est in got.items():
        assert abs(est - shares[code]) <= 0.0005


def test_stratified_sample_sizes_and_reproducibility(spark):
    a = jobs.stratified_task_sample(spark, data_dir(FOLDER), seed=5).collect()
    b = jobs.stratified_task_sample(spark, data_dir(FOLDER), seed=5).collect()
    c = jobs.stratified_task_sample(spark, data_dir(FOLDER), seed=6).collect()
    assert sorted(r["task_code_1"] for r in a) == sorted(r["task_code_1"] for r in b)
    assert sorted(r["task_code_1"] for r in a) != sorted(r["task_code_1"] for r in c)
    con = duck(data_dir(FOLDER))
    sizes = dict(con.execute("WITH " + ref.CURRENT_TASKS_CTE + " SELECT project_code, count(*) FROM cur GROUP BY 1").fetchall())
    drawn = collections.Counter(r["project_code"] for r in a)
    assert len({r["task_code_1"] for r in a}) == len(a)
    assert dict(drawn) == {p: math.ceil(n / 100) for p, n in sizes.items()}


def test_float_outliers_match_brute_force(spark):
    con = duck(data_dir(FOLDER))
    rows = con.execute(
        "WITH " + ref.CURRENT_TASKS_CTE + "," + ref.CALENDAR_CTE
        + f" SELECT t.project_code, t.task_code_1, {ref._TF} AS f FROM cur t LEFT JOIN cal c ON c.clndr_code = t.clndr_code"
    ).fetchall()
    per = collections.defaultdict(list)
    for p, tid, f in rows:
        if f is not None:
            per[p].append((tid, f))
    want = set()
    for p, items in per.items():
        vals = sorted(f for _, f in items)
        med = vals[math.ceil(len(vals) / 2) - 1]
        devs = sorted(abs(f - med) for f in vals)
        mad = devs[math.ceil(len(devs) / 2) - 1]
        for tid, f in items:
            if mad > 0 and abs(f - med) > 5 * mad:
                want.add((p, tid, f, med, mad))
    got = {tuple(r) for r in jobs.float_outliers(spark, data_dir(FOLDER)).collect()}
    assert got == want


def test_similar_names_against_all_pairs(spark):
    con = duck(data_dir("sf0.001"))
    rows = con.execute("WITH " + ref.CURRENT_TASKS_CTE + " SELECT project_code, task_code_1, task_name FROM cur").fetchall()
    per = collections.defaultdict(list)
    for p, tid, name in rows:
        toks = frozenset(w for w in name.strip().lower().split() if w) if name is not None else frozenset()
        if toks:
            per[p].append((tid, toks))
    want = {}
    for p, items in per.items():
        for i in range(len(items)):
            for j in range(len(items)):
                (ta, sa), (tb, sb) = items[i], items[j]
                if ta < tb:
                    sim = len(sa & sb) / len(sa | sb)
                    if sim >= 0.8:
                        want[(p, ta, tb)] = sim
    got = {(r[0], r[1], r[2]): r[3] for r in jobs.similar_task_names(spark, data_dir("sf0.001")).collect()}
    assert all(s >= 0.8 for s in got.values())
    assert len(set(got) & set(want)) >= 0.9 * len(want)
    for k in set(got) & set(want):
        assert abs(got[k] - want[k]) < 1e-9


def test_slip_risk_auc(spark):
    rows = jobs.slip_risk_model(spark, data_dir("sf0.1")).collect()
    con = duck(data_dir("sf0.1"))
    labels = {
        r[0]: r[1] > 0
        for r in con.execute(ref.SITE_REPORT_SQL.replace("SELECT * FROM report", "SELECT site_name, slip_vs_contract_days FROM report WHERE slip_vs_contract_days IS NOT NULL")).fetchall()
    }
    assert {r["site_name"] for r in rows} == set(labels)
    test = [(r["risk"], labels[r["site_name"]]) for r in rows if r["in_test"]]
    pos = [s for s, y in test if y]
    neg = [s for s, y in test if not y]
    assert pos and neg
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    assert wins / (len(pos) * len(neg)) >= 0.7
    assert all(0.0 <= r["risk"] <= 1.0 for r in rows)


def test_duration_model_beats_plan(spark):
    t = jobs.load_tables(spark, data_dir(FOLDER))
    from gantry.plans import models as md
    from gantry.plans import schedule as sch
    from gantry.plans import tasks as tk

    rows = md.duration_rows(tk.current_tasks(t.task), sch.calendar_hours(t.calendar))
    planned = {r["task_code_1"]: r["planned_days"] for r in rows.collect()}
    out = jobs.task_duration_model(spark, data_dir(FOLDER)).collect()
    assert out
    model_mae = sum(abs(r["predicted_days"] - r["actual_days"]) for r in out) / len(out)
    plan_mae = sum(abs((planned[r["task_code_1"]] or 0) - r["actual_days"]) for r in out) / len(out)
    assert model_mae < plan_mae
