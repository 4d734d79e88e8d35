"""Finding licence statements and naming their family.

A sparse logistic regression over word n-grams classifies paragraphs into licence
families and an unknown class. It is trained on passages of standard notices and on
other sentences that mention licensing terms. Its limit of certainty is set on held-out
sentences of the unknown class, and a family is reported only if the passage also shares
enough n-grams with that family's notices. Paragraphs are judged by short runs of words
around whatever speaks of licensing, so a statement counts wherever it stands.

Training and scoring use Spark ML and DataFrame expressions only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "unknown"

#: Standard notices of each family, as their licences ask to place them, and their main clauses.
NOTICES = {
    "Apache": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        "This project is available under the Apache 2.0 license.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
        "See the License for the specific language governing permissions and limitations under the License.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "MIT": [
        "Released under the MIT License.",
        "This software is licensed under the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction.",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        "SPDX-License-Identifier: MIT",
    ],
    "BSD": [
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "SPDX-License-Identifier: ISC",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation.",
        "You can redistribute it under the terms of the GNU Affero General Public License.",
        "You should have received a copy of the GNU General Public License along with this program.",
        "Distributed under the GNU GPL v2 or later.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "CC0": [
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "SPDX-License-Identifier: CC0-1.0",
    ],
    "proprietary": [
        "All rights reserved.",
        "Copyright by the publisher. All rights reserved.",
        "No part of this publication may be reproduced without the prior written permission of the copyright holder.",
    ],
}

#: What the licences are called where a text only names them.
NAMES = {
    "Apache": ["Apache 2.0", "Apache2", "Apache License 2.0", "the Apache License", "Apache-2.0"],
    "MIT": ["MIT", "the MIT License", "the MIT terms"],
    "BSD": ["BSD", "the BSD License", "the 2-Clause BSD License", "BSD-3-Clause"],
    "ISC": ["the ISC License", "ISC"],
    "GPL": ["GPL", "GPLv2", "GPLv3", "the GPL, version 2 or later", "the GNU GPL", "the LGPL", "the AGPL", "GPL-3.0"],
    "MPL": ["the Mozilla Public License", "MPL 2.0", "MPL-2.0"],
    "CC0": ["CC0", "CC0 1.0", "Creative Commons Zero", "CC0-1.0"],
}

#: The Creative Commons licences that ask for attribution, by their short names.
COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
for short, long in COMMONS.items():
    NOTICES[f"CC-{short}"] = [f"This work is licensed under a Creative Commons {long} 4.0 International License.", f"SPDX-License-Identifier: CC-{short}-4.0"]
    NAMES[f"CC-{short}"] = [f"CC {short}", f"CC {short} 4.0", f"CC {short} 3.0", f"CC-{short}-4.0", f"Creative Commons {long}", f"the Creative Commons {long} License"]

VERBS = ("Licensed", "Released", "Distributed", "Available", "Published")
STATEMENTS = {c: texts + [f"{verb} under {name}." for name in NAMES.get(c, []) for verb in VERBS] for c, texts in NOTICES.items()}

#: Sentences that use the same words without stating a licence.
OTHER_SENTENCES = [
    "You need a driving licence to rent a car in this country.",
    "The council will license three new restaurants this year.",
    "She renewed her fishing license at the town hall last week.",
    "The warranty covers all parts for two years after purchase.",
    "Permission from the landlord is needed before painting the walls.",
    "Ask your parents for permission to join the trip.",
    "The museum is open to the general public from May to October.",
    "Public transport in the city is free of charge on Sundays.",
    "The copyright lawyer spoke about her work with young authors.",
    "The court ruled that the rights of the workers had been ignored.",
    "Version 2.0 of the map shows the new cycle paths.",
    "The software was installed on every computer in the school.",
    "They were free to use the source of the river for their mill.",
    "Redistribution of income was the topic of the debate.",
    "Under the terms of the agreement both sides withdraw.",
    "The common attribution of the painting to his pupil is wrong.",
    "She studied physics at MIT before she moved to Boston.",
    "The Apache helicopter landed near the village under fire.",
    "Er kam mit dem Hund und ging mit der Katze.",
    "The letter went to the director with his assistant in cc.",
]

#: What every statement of a licence holds: a word about licensing, or a licence's name. MIT is
#: also a common German word, so it counts only where something is put under it. The letters
#: ahead are those that cues begin with: most words are passed over by their first letter.
CUES = (
    r"(?i)\b(?=[abcglmprsu])(?:(?:sub|un|re)?licen[cs]|copyright|rights reserved|permission|redistribut|creative commons|mozilla public|spdx"
    r"|gnu\b|apache|bsd\b|cc(?:0|[ -]by)\b|[al]?gpl(?:v?[0-9.]+)?\b|mpl\b|under (?:the )?(?:mit|isc)\b)"
)
#: The same for a single word.
CUE_WORDS = r"licen[cs]|copyright|^reserved$|permission|redistribut|^(?:commons|mozilla|spdx|gnu|apache[0-9.]*|mit|isc|bsd|cc0?|mpl|[al]?gpl(?:v?[0-9.]+)?)(?:-|$)"

#: A clause that denies a licence, up to its end.
DENIAL = r"(?i)\b(?:not|never|no longer)\s+(?:\w+\s+){0,2}(?:licen[cs]ed|released|distributed|available|published)\s+under\b(?:[^.;,\n]|\.(?=[0-9]))*"

#: Words judged together, and those up to which a line is also judged as a whole.
WINDOW, WHOLE = 5, 40


def has_cue(text: Column) -> Column:
    return text.rlike(CUES)


def words_of(text: Column) -> Column:
    """Lower-cased words; hyphens join, as they do in names of licences. A denied licence is one word."""
    stated = F.regexp_replace(text, DENIAL, "unlicensed")
    return F.filter(F.split(F.lower(stated), r"[^\p{L}\p{N}.-]+|\.(?![0-9])|-(?![\p{L}\p{N}])|(?<![\p{L}\p{N}])-"), lambda w: w != "")


def ngrams_of(words: Column) -> Column:
    """Words and word pairs, with edge markers."""
    framed = F.concat(F.array(F.lit("^")), words, F.array(F.lit("$")))
    pairs = F.zip_with(F.slice(framed, F.lit(1), F.size(framed) - 1), F.slice(framed, F.lit(2), F.size(framed)), lambda a, b: F.concat_ws(" ", a, b))
    return F.concat(words, pairs)


def ngrams(text: Column) -> Column:
    """Lower-cased words and word pairs of a text, with edge markers."""
    return ngrams_of(words_of(text))


def windows(words: Column) -> Column:
    """All runs of ``WINDOW`` words around a cue, and a line of up to ``WHOLE`` words itself.

    A longer line without a cue that is a word of its own is taken in overlapping runs of ``WHOLE``."""
    last = F.greatest(F.size(words) - WINDOW + 1, F.lit(1))
    at = F.filter(F.transform(words, lambda w, i: F.when(w.rlike(CUE_WORDS), i + 1)), lambda i: i.isNotNull())
    starts = F.array_distinct(F.flatten(F.transform(at, lambda i: F.sequence(F.least(last, F.greatest(i - WINDOW + 1, F.lit(1))), F.least(last, i)))))
    runs = F.transform(F.sequence(F.lit(1), F.greatest(F.size(words), F.lit(1)), F.lit(WHOLE // 2)), lambda i: F.slice(words, i, F.lit(WHOLE)))
    whole = F.when(F.size(words) <= WHOLE, F.array(words)).when(F.size(at) == 0, runs).otherwise(F.array().cast("array<array<string>>"))
    return F.concat(whole, F.transform(starts, lambda i: F.slice(words, i, F.lit(WINDOW))))


@dataclass(frozen=True)
class LicenceModel:
    """A fitted classifier, its classes in label order, the least probability to accept, and the
    n-grams of each family's notices, one a line."""

    pipeline: PipelineModel
    classes: tuple[str, ...]
    least: float
    notices: dict[str, str]


def _passages(df: DataFrame) -> DataFrame:
    """Every run of 4 or more words that starts or ends a sentence, and the sentence itself."""
    words = F.split("text", " ")
    n = F.size("_w")
    spans = F.concat(
        F.transform(F.sequence(F.least(n, F.lit(4)), n), lambda k: F.slice("_w", F.lit(1), k)),
        F.transform(F.sequence(F.lit(1), F.greatest(n - 3, F.lit(1))), lambda k: F.slice("_w", k, n)),
    )
    return df.withColumn("_w", words).withColumn("_s", F.explode(F.array_distinct(spans))).withColumn("text", F.concat_ws(" ", "_s")).drop("_w", "_s")


def fit_licence_model(spark: SparkSession, false_alarms: float = 0.01) -> LicenceModel:
    """Fit on passages of the notices and other sentences (a few hundred rows, whatever the corpus).

    The least probability is the highest that all but ``false_alarms`` of the held-out
    unknown passages stay below, and 0.5 at least.
    """
    classes = (UNKNOWN, *NOTICES)
    known = [(float(classes.index(c)), i, t) for c, texts in STATEMENTS.items() for i, t in enumerate(texts)]
    rows = known + [(0.0, i, t) for i, t in enumerate(OTHER_SENTENCES)]
    passages = _passages(spark.createDataFrame(rows, "label double, i int, text string").coalesce(1)).withColumn("grams", ngrams(F.col("text")))
    held_out = (F.col("label") == 0) & (F.col("i") % 4 == 0)
    learner = LogisticRegression(regParam=0.0005, maxIter=25, family="multinomial")
    hashing = HashingTF(inputCol="grams", outputCol="features", numFeatures=1 << 13, binary=True)
    model = Pipeline(stages=[hashing, learner]).fit(passages.filter(~held_out).cache())
    certain = F.array_max(F.slice(vector_to_array("probability"), 2, len(NOTICES)))
    alarm = model.transform(passages.filter(held_out)).select(F.percentile(certain, F.lit(1 - false_alarms))).first()[0]
    grams = spark.createDataFrame(known, "label double, i int, text string").select("label", F.explode(ngrams(F.col("text"))).alias("gram"))
    notices = grams.groupBy("label").agg(F.array_join(F.collect_set("gram"), "\n")).collect()
    return LicenceModel(model, classes, max(0.5, alarm), {classes[int(label)]: lines for label, lines in notices})


def find_licences(docs: DataFrame, model: LicenceModel, *, key: str = "doc_id", text: str = "text", least_shared: float = 0.5) -> DataFrame:
    """One row for each paragraph that speaks of licensing: key, ``paragraph`` (its line number
    from 0), ``family``, ``probability``, ``shared`` (part of the n-grams in the family's
    notices, 0 if unknown) and ``passage``. Both measures are those of the best run of words.

    ``family`` is the one that most of the paragraph speaks for, and unknown if the classifier
    isn't certain of any run of words or the notices don't confirm it, or if the licence is denied.
    Null and empty texts have no such paragraph. Repeated rows give repeated results.
    """
    notices = F.create_map(*[x for c, lines in model.notices.items() for x in (F.lit(c), F.split(F.lit(lines), "\n"))])
    lines = docs.filter(has_cue(F.col(text))).select(F.col(key).alias("_key"), F.posexplode(F.split(text, "\n")).alias("paragraph", "passage"))
    lines = lines.filter(has_cue(F.col("passage"))).withColumn("_row", F.monotonically_increasing_id())
    parts = lines.withColumn("_part", F.explode(windows(words_of(F.col("passage"))))).withColumn("grams", ngrams_of(F.col("_part")))
    names = F.array(*[F.lit(c) for c in model.classes])
    guess = F.element_at(names, F.col("prediction").cast("int") + 1)
    scored = model.pipeline.transform(parts).withColumns({"_guess": guess, "probability": F.array_max(vector_to_array("probability"))})
    certain = (F.col("_guess") != UNKNOWN) & (F.col("probability") >= model.least)
    grams = F.array_distinct("grams")
    scored = scored.withColumn("shared", F.when(certain, F.size(F.array_intersect(grams, notices[F.col("_guess")])) / F.size(grams)))
    row = ["_row", "_key", "paragraph", "passage"]
    votes = scored.withColumn("family", F.when(F.col("shared") >= least_shared, F.col("_guess"))).groupBy(*row, "family").agg(
        F.sum("probability").alias("votes"), F.max("probability").alias("p"), F.max("shared").alias("s")
    )
    stated = F.when(F.col("family").isNotNull(), F.struct("votes", "family", "p", "s"))
    judged = votes.groupBy(*row).agg(F.max(stated).alias("_best"), F.max("p").alias("_p"))
    return judged.select(
        F.col("_key").alias(key), "paragraph", F.coalesce("_best.family", F.lit(UNKNOWN)).alias("family"),
        F.coalesce("_best.p", "_p").alias("probability"), F.coalesce("_best.s", F.lit(0.0)).alias("shared"), "passage",
    )
