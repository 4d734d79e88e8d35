"""Quality rules, toxicity, URL templates, licences and shards."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from gantry.llm.licences import find_licences, fit_licence_model, windows
from gantry.llm.line_rules import clean_documents, judge_documents
from gantry.llm.shards import shard_by_bytes, text_order_key
from gantry.llm.toxicity import fit_toxicity, score_documents
from gantry.llm.url_templates import judge_urls


def prose(rng, n):
    """Invented prose in sentences."""
    words = ["".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(2, 8))) for _ in range(n)]
    return " ".join(w + "." if i % 9 == 8 else w for i, w in enumerate(words))


def test_measures_equal_plain_counts(spark):
    rng = random.Random(1)
    texts = [None, "", "a b c a b c", "\x0b x\u00a0y \n\n x\u00a0y \n x", "# a|b $", "to be or not to be or " * 20, prose(rng, 200), "x" * 50_000]
    texts += [" ".join(rng.choice("ab\n") for _ in range(rng.randint(0, 90))) for _ in range(60)]
    rows = judge_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).select("doc_id", "verdict.*").collect()
    for row in rows:
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = {w for w, n in Counter(windows).items() if n > 1}
        repeated = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert (row.n_symbols, row.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert row.n_repeat_words == len(repeated)
        assert row.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))


def test_failed_lines_go_and_gutted_documents_too(spark):
    rng = random.Random(2)
    good, menu = prose(rng, 120), " | ".join(prose(rng, 60).split())
    docs = spark.createDataFrame([(1, good, 0), (2, f"{good}\n{menu[:150]}", 0), (3, f"{menu}\n{prose(rng, 20)}", 0)], "doc_id int, text string, n_chars long")
    assert {r.doc_id: (r.text, r.n_chars) for r in clean_documents(docs).collect()} == {1: (good, len(good)), 2: (good, len(good))}


def test_toxicity_is_learned_and_tolerates_inserted_letters(spark):
    # Made-up insults, planted in invented prose.
    rng = random.Random(3)
    insults = ["blorgwit", "drekhund", "fizzlump"]
    rows = []
    for i in range(900):
        words = prose(rng, 60).split()
        toxic = i % 5 == 0
        if toxic:
            words[rng.randrange(60)] = rng.choice(insults)
        rows.append((i, " ".join(words), int(toxic)))
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(data.filter("doc_id < 600"))
    scored = score_documents(data.filter("doc_id >= 600"), model).collect()
    assert sum((r.score >= 0.5) == r.toxic for r in scored) > 0.95 * len(scored)
    plain = prose(rng, 30)
    odd = [None, "", plain, f"{plain} Drekxhund!", f"{plain} b l o r g w i t {plain}", f"{plain} fizz.lump"]
    got = [r.score for r in score_documents(spark.createDataFrame([(t,) for t in odd], "text string"), model).collect()]
    assert max(got[:3]) < 0.5 < min(got[3:])
    one_class = fit_toxicity(data.filter("toxic = 0"))
    assert score_documents(data.limit(3), one_class).filter("score < 0.5").count() == 3


def test_rules_decide_and_templates_generalise(spark):
    rules = [("allow", "org/"), ("block", "shop.org/ad/"), ("block", "com/ad/"), ("allow", "com/news/")]
    urls = [f"http://a{i % 3}.com/{'ad' if i % 2 else 'news'}/{i}" for i in range(200)]
    odd = [None, "", "no scheme", "HTTP://WWW.Shop.ORG/ad/1?x=/y", "x://org", "http://new.net/ad/77#z", "http://new.net/news/5", "http://notorg/x", urls[0]]
    pages = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(odd + urls)], "page_id int, url string, host string")
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert len(rows) == len(odd + urls)
    assert rows[0] == rows[1] == rows[2] == ("", "", None, "allow")
    assert rows[3] == ("www.shop.org", "/ad/1", "shop.org/ad/", "block")
    assert rows[4][:3] == ("org", "", None)
    assert rows[7][2] is None and rows[8] == rows[9]
    assert rows[6] == ("new.net", "/news/5", None, "allow")


def test_licences_are_named_and_other_uses_are_not(spark):
    cases = {
        "Released under the MIT License.": "MIT",
        "licensed under the apache license, version 2.0": "Apache",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
        "All rights reserved.": "proprietary",
        "He lost his fishing licence in the river on Monday.": "unknown",
        "No permission was asked before the party.": "unknown",
    }
    docs = spark.createDataFrame([(i, f"Plain line.\n{t}") for i, t in enumerate(cases)] + [(90, None), (91, ""), (92, "nothing here")], "doc_id int, text string")
    found = find_licences(docs, fit_licence_model(spark)).collect()
    assert {(r.passage, r.family) for r in found} == set(cases.items())
    assert {r.paragraph for r in found} == {1}


def test_licences_are_named_in_long_lines_and_by_name_only(spark):
    # Standard notices and made-up sentences around them.
    permission = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions:"
    )
    story = "the old mill by the river was painted again last summer and many people came to see it"
    cases = {
        permission: "MIT",
        f"All photos of {story} are licensed under CC BY 4.0 and {story}.": "CC-BY",
        f"All photos of {story} are licensed under CC BY-NC 4.0 and {story}.": "CC-BY-NC",
        "Released under GPLv3.": "GPL",
        "Distributed under the GPL, version 2 or later.": "GPL",
        "Available under Apache 2.0.": "Apache",
        "Published under the MIT terms.": "MIT",
        "Released under Apache2.": "Apache",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA",
        "Licensed under CC BY-ND 4.0.": "CC-BY-ND",
        f"The text of {story} is available under CC BY-NC-SA 3.0, and {story}.": "CC-BY-NC-SA",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "MPL",
        "Dedicated to the public under CC0 1.0.": "CC0",
        "Not released under the MIT License.": "unknown",
        "The code is no longer available under the Apache License 2.0.": "unknown",
        f"The photos are not licensed under CC BY 4.0, but {story} is released under the MIT License.": "MIT",
    }
    plain = [f"He met a professor from MIT when {story}.", "Sie fuhr mit dem Rad unter der alten Brücke durch.", "ER GING MIT DEM HUND."]
    docs = spark.createDataFrame(list(enumerate([*cases, *plain])), "doc_id int, text string")
    assert {r.passage: r.family for r in find_licences(docs, fit_licence_model(spark)).collect()} == cases


def test_shards_are_even_and_keep_equal_texts_together(spark):
    """Copies in groups of all sizes: one of more than a shard, some of nearly half of one, many pairs."""
    rng = random.Random(5)
    texts = ["copy"] * 6000 + ["half a shard"] * 800 + ["as much"] * 1100 + ["a few"] * 60 + [None, ""]
    texts += ["".join(rng.choice("abc") for _ in range(rng.randint(0, 90))) for _ in range(900)] * 2
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    filled = F.coalesce("text", F.lit(""))
    sized = docs.withColumns({"size": F.octet_length(filled).cast("long") + 1, "key": text_order_key(filled, F.col("doc_id"))})
    rows = shard_by_bytes(sized, 5).collect()
    sizes, slots, homes = Counter(), {}, {}
    for r in rows:
        sizes[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
        homes.setdefault(r.text or "", set()).add(r.shard)
    share = sum(sizes.values()) / 5
    assert len(rows) == len(texts) and len(sizes) == 5 and max(abs(s - share) for s in sizes.values()) <= 0.03 * share
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(t == "copy" for t in texts) * 5 > share and {t for t, h in homes.items() if len(h) > 1} == {"copy"}
    assert shard_by_bytes(sized.filter("doc_id < 0"), 5).count() == 0


def test_labels_deep_in_a_path_are_learned(spark):
    """Made-up URLs whose sixth segment alone tells blocked ones apart."""
    urls = [f"http://{h}.net/a/b/c/d/e/{word}/{i}" for h in ("x", "y") for word in ("good", "bad") for i in range(60)]
    rules = [("block", "x.net/a/b/c/d/e/bad/"), ("allow", "x.net/a/b/c/d/e/good/")]
    rows = judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()
    assert all(r.verdict == ("block" if "/bad/" in r.url else "allow") for r in rows)


def test_long_lines_without_a_lone_cue_are_looked_at_whole(spark):
    rows = spark.createDataFrame([([f"w{i}" for i in range(n)],) for n in (0, 40, 41, 173)], "words array<string>")
    for words, runs in rows.select("words", windows(F.col("words"))).collect():
        assert {w for run in runs for w in run} == set(words) and max(map(len, runs)) <= 40
