"""The draw towards a target collection against a plain-Python version of it."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from gantry.llm.resampling import resample

#: Made-up texts: separators of all kinds, other scripts, repeats, nothing at all.
TEXTS = [None, "", " .,! ", "one", "One  TWO,two\n\tTwo-two", "Ünder ÜBER über 12a 中文 x\x80y", "a b " * 40, "a b " * 40, "target words here " * 9]


def features(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), [zlib.crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def expected(docs, target):
    bags = {i: features(t) for i, t in docs}
    corpus = Counter(b for _, bag in bags.values() for b in bag)
    wanted = Counter(b for t in target for b in features(t)[1])
    s, t = sum(corpus.values()), sum(wanted.values())
    rows = {}
    for i, (n, bag) in bags.items():
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((corpus[b] + 1) * (t + 10_000)))) for b in bag]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [n, len(bag), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))]
    able = sorted((-row[3], i) for i, row in rows.items() if row[0] >= 20)
    ranks = {i: k for k, (_, i) in enumerate(able[: 25 * len(able) // 100], 1)}
    return [(i, *row[1:], ranks.get(i)) for i, row in sorted(rows.items())]


@pytest.mark.parametrize("copies", [1, 12])
def test_draw_equals_a_plain_version(spark, copies):
    docs = list(enumerate(TEXTS * copies))
    target = ["target words", None, "", "here and there über"]
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, score string").repartition(5)
    got = resample(frame, spark.createDataFrame([(t,) for t in target], "text string"))
    assert sorted(map(tuple, got.collect())) == expected(docs, target)


def test_empty_tables_and_null_keys(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resample(none, none).count() == 0
    rows = resample(spark.createDataFrame([(None, "a b"), (None, "a b"), (1, None)], "doc_id long, text string"), none).collect()
    assert sorted(r.n_features for r in rows) == [0, 3, 3] and {r["rank"] for r in rows} == {None}
