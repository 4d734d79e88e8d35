"""Near copies of documents and vectors against brute force."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from gantry.llm import vector_copies as search
from gantry.llm.near_copies import BLOCK_ROWS, SLOTS, bag_min_hash, comparison_cells, drop_near_copies, near_copy_classes
from gantry.llm.vector_copies import vector_copies


def bag(text):
    words = (text or "").lower().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def classes_of(nodes, linked):
    """The smallest node that links connect each node with."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return label


def test_classes_equal_brute_force(spark):
    # Invented words; copies differ in a few words, and the repeated word tests counts.
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    texts = [None, "", " \n ", None, "two words", "two words", "Two  WORDS", "la " * 300, "la " * 290, "la " * 100]
    for _ in range(12):
        base = [word() for _ in range(120)]
        for edits in (0, 0, 1, 2, 5, 9):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(120)] = word()
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i * 3, t, "x", 0) for i, t in enumerate(texts)], "doc_id long, text string, key string, band int")
    bags = {i * 3: bag(t) for i, t in enumerate(texts)}

    def linked(a, b):
        common, every = (bags[a] & bags[b]).total(), (bags[a] | bags[b]).total()
        return every > 0 and common / every >= 0.8

    want = classes_of(list(bags), linked)
    assert {r.doc_id: r.class_id for r in near_copy_classes(docs).collect()} == want
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(k for k, c in want.items() if k == c)


def test_null_and_repeated_keys(spark):
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(None, text), (None, None), (5, text), (5, text), (7, text)], "doc_id long, text string")
    assert sorted(near_copy_classes(docs).collect(), key=str) == [(5, 5), (5, 5), (7, 5), (None, None), (None, None)]
    assert sorted((r.doc_id is None, r.doc_id) for r in drop_near_copies(docs).filter("doc_id is not null").collect()) == [(False, 5)]
    assert near_copy_classes(docs.filter("doc_id > 9")).count() == 0


def test_no_task_gets_a_whole_band(spark):
    members = spark.range(8000).selectExpr("1L band", "id key", "id component")
    groups = comparison_cells(members).groupBy("group").count().collect()
    assert max(r["count"] for r in groups) < 3 * BLOCK_ROWS


def test_signatures_estimate_weighted_similarity():
    shingles = np.arange(1, 401, dtype=np.uint64)
    a, b = np.where(shingles % 2 == 0, 3, 1), np.where(shingles % 2 == 0, 1, 2)
    agree = []
    for trial in range(30):
        every = np.concatenate([shingles, shingles]) + np.uint64(trial * 1000)
        first = bag_min_hash(np.repeat([0, 1], 400), every, np.concatenate([a, b]), 2)
        agree.append((first[0] == first[1]).mean())
    truth = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert abs(np.mean(agree) - truth) < 4 * np.sqrt(truth * (1 - truth) / SLOTS / 30)


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    base = rng.standard_normal((40, 16))
    rows = [(base[rng.integers(40)] + 0.12 * rng.standard_normal(16)) * rng.uniform(0.1, 9) for _ in range(700)]
    rows += [base[0] + 0.01 * rng.standard_normal(16) for _ in range(300)]  # a crowd larger than any neighbour list
    x = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = x @ x.T >= 0.95
    np.fill_diagonal(linked, False)
    label = np.arange(len(x))
    while (new := np.array([min(label[i], *label[linked[i]], label[i]) for i in range(len(x))])).tolist() != label.tolist():
        label = new
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]
    data = [(i, [float(v) for v in r]) for i, r in enumerate(rows)] + [(len(rows) + i, v) for i, v in enumerate(odd)] + [(None, odd[-1])]
    got = {r.vec_id: r for r in vector_copies(spark.createDataFrame(data, "vec_id long, embedding array<double>")).collect()}
    assert len(got) == len(data)
    assert [got[i].n_links for i in range(len(x))] == linked.sum(1).tolist()
    assert [got[i].component_id for i in range(len(x))] == label.tolist()
    assert all(got[len(x) + i][1:] == (0, len(x) + i, True) for i in range(len(odd)))


def test_links_between_crowds_are_kept(spark):
    rng = np.random.default_rng(8)
    a, side = np.eye(32)[0], np.eye(32)[1]
    b = 0.96 * a + np.sqrt(1 - 0.96**2) * side
    near = lambda v: v + 1e-4 * rng.standard_normal(32)
    equal = [a] * 20 + [b] * 20
    rows = equal + [near(-a) for _ in range(1500)] + [near(-b) for _ in range(30)]  # more than a block of one leaf
    data = [(i, v.tolist()) for i, v in enumerate(rows)] + [(9000, a.tolist()), (9000, b.tolist())]
    got = {r.vec_id: r[1:] for r in vector_copies(spark.createDataFrame(data, "vec_id long, embedding array<double>")).collect()}
    assert [got[i] for i in range(40)] == [(41, 0, i == 0) for i in range(40)]
    assert {got[i] for i in range(40, len(rows))} == {(1529, 40, True), (1529, 40, False)}
    assert got[9000] == (80, 0, False)


def test_lone_pairs_are_found_beside_a_crowd(spark, monkeypatch):
    monkeypatch.setattr(search, "LEAF_ROWS", 4)  # trees as deep as those of a large table
    rng = np.random.default_rng(9)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    first, side = unit(rng.standard_normal((1000, 64))), rng.standard_normal((1000, 64))
    side = unit(side - (side * first).sum(1, keepdims=True) * first)
    second = 0.951 * first + np.sqrt(1 - 0.951**2) * side
    crowd = unit(rng.standard_normal((1, 64))) + 0.001 * rng.standard_normal((1000, 64))
    data = [(i, v.tolist()) for i, v in enumerate(np.concatenate([first, second, crowd]))]
    got = {r.vec_id: r for r in vector_copies(spark.createDataFrame(data, "vec_id long, embedding array<double>")).collect()}
    assert sum(got[1000 + i].component_id == i for i in range(1000)) >= 995
    assert all(got[i].n_links == 999 for i in range(2000, 3000))
