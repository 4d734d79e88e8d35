"""Shared beginnings of conversations against a plain dictionary of them."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from gantry.llm.turn_tries import DoubleArray, conversation_turns, prefix_nodes


def expected(conversations):
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for key, turns in conversations:
        for d in range(len(turns) + 1):
            members[turns[:d]].append(key)
            if d:
                children[turns[: d - 1]].add(turns[:d])
        ends[turns].append(key)
    rows = {}
    for node in sorted(members, key=len, reverse=True):
        below = [rows[c] for c in children[node]]
        size = len(node[-1][1].encode()) if node else 0
        digest = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        rows[node] = (
            min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below),
            sum(r[5] for r in below) or 1, (len(members[node]) - 1) * size + sum(r[6] for r in below), digest,
        )
    return sorted(rows.values(), key=str)


def made_up(seed, count):
    """Made-up chats over few turns, so that many begin alike, some are equal and some are empty."""
    rng = random.Random(seed)
    turns = [(r, t) for r in ("user", "bot", "") for t in ("", "hi", "ü?", "a" * 300)]
    rows = [(k * 40_000, tuple(rng.choice(turns[: 3 + k % 9]) for _ in range(rng.choice([0, 1, 2, 3, 5, 9])))) for k in range(count)]
    return rows + [(-5 - k, (turns[1],) * 4) for k in range(count // 3)] + [(10**12, tuple(rng.choice(turns) for _ in range(700)))]


@pytest.mark.parametrize("partitions", ["1", "8", "40"])
def test_nodes_equal_a_plain_version(spark, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        rows = made_up(int(partitions), 150)
        frame = spark.createDataFrame(rows, "conv_id long, turns array<struct<role:string,text:string>>").repartition(4)
        got = prefix_nodes(frame).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(tuple, got), key=str) == expected(rows)


def test_nulls_and_empty_tables(spark):
    kind = "conv_id long, turns array<struct<role:string,text:string>>"
    assert prefix_nodes(spark.createDataFrame([], kind)).count() == 0
    rows = [(1, None), (2, [(None, None)]), (3, [("", "")]), (None, [("user", "x")])]
    got = prefix_nodes(spark.createDataFrame(rows, kind)).collect()
    assert sorted(map(tuple, got), key=str) == expected([(1, ()), (2, (("", ""),)), (3, (("", ""),))])


def test_turns_in_order(spark):
    rows = [(1, 2, "b", "late"), (1, None, None, "first"), (1, 0, "a", None), (1, 2, "a", "tie"), (2, 0, "a", "x"), (2, 0, "a", "x")]
    got = dict(conversation_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect())
    assert got == {1: [("", "first"), ("a", ""), ("a", "tie"), ("b", "late")], 2: [("a", "x")] * 2}


def test_double_array_finds_every_sequence():
    rng = np.random.default_rng(5)
    rows = sorted({tuple(rng.integers(0, 400, rng.integers(0, 6)).tolist()) for _ in range(3000)})
    lengths = np.array([len(r) for r in rows])
    trie = DoubleArray(np.array([c for r in rows for c in r], np.int64), np.cumsum(lengths) - lengths, lengths)
    at = {}
    for depth, found, nodes in trie.walk():
        for row, node in zip(found.tolist(), nodes.tolist()):
            assert at.setdefault(node, rows[row][:depth]) == rows[row][:depth]
    assert len(at) == len({r[:d] for r in rows for d in range(len(r) + 1)})
