"""Document quality by cleaning lines first.

Each line is judged alone: by its punctuation and symbols, as navigation, and as
boilerplate or repetition. Lines that fail are removed; a document is rejected if that
takes too much of it, or if it fails the base measures of the whole text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOL = re.compile(r"[#*$%&|<>]")
SHOUT = re.compile(r"[!?]{2,}(?=\s|$)")
MENU_MARK = re.compile(r"(?:^|\s)[|»›•·>](?=\s|$)")
#: Phrases of page furniture; a short line with one of them is removed.
BOILERPLATE = re.compile(
    r"all rights reserved|cookie policy|privacy policy|terms of (?:use|service)|enable javascript|"
    r"click here|read more|sign up for|subscribe to our|skip to (?:main )?content",
    re.IGNORECASE,
)


@dataclass(frozen=True)
class LineRules:
    """Limits of the rules; shares are of a line's words, or of the document's word characters."""

    min_words: int = 50
    max_repeat_share: float = 0.5
    max_marked_share: float = 0.3
    max_menu_share: float = 0.2
    max_stutter_share: float = 0.5
    boilerplate_words: int = 20
    max_lost_share: float = 0.5

    def keeps_line(self, line: str, words: list[str]) -> bool:
        n = len(words)
        if len(SYMBOL.findall(line)) > self.max_marked_share * n and n > 2:  # punctuation: symbols
            return False
        if len(SHOUT.findall(line)) > self.max_marked_share * n:  # punctuation: runs of marks
            return False
        if len(MENU_MARK.findall(line)) > self.max_menu_share * n:  # navigation
            return False
        if n <= self.boilerplate_words and BOILERPLATE.search(line):
            return False
        return not (n > 5 and sum(a == b for a, b in zip(words, words[1:])) > self.max_stutter_share * n)


def repeated_words(words: list[str]) -> int:
    """Words that lie in a three-word window found twice or more in the text."""
    if len(words) < 4:
        return 0
    codes: dict[str, int] = {}
    w = np.fromiter((codes.setdefault(x, len(codes)) for x in words), np.int64, len(words))
    pairs = np.unique(w[:-1] * len(codes) + w[1:], return_inverse=True)[1].astype(np.int64)
    _, of, counts = np.unique(pairs[:-1] * len(codes) + w[2:], return_inverse=True, return_counts=True)
    again = np.concatenate([counts[of] > 1, [False, False]])
    return int((again | np.roll(again, 1) | np.roll(again, 2)).sum())


def judge(text: str | None, rules: LineRules) -> tuple:
    """The measures, the base verdict, the verdict and the cleaned text of one document."""
    text = text or ""
    words = WORD.findall(text)
    chars, seen, duplicates, lost, kept = sum(map(len, words)), set(), 0, 0, []
    for line in text.split("\n"):
        own = WORD.findall(line)
        if own and line in seen:
            duplicates += 1
        seen.add(line)
        if own and not rules.keeps_line(line, own):
            lost += sum(map(len, own))
        else:
            kept.append(line)
    repeats = repeated_words(words)
    failed = len(words) < rules.min_words or repeats > rules.max_repeat_share * len(words)
    keep = not failed and lost <= rules.max_lost_share * chars
    return len(words), chars, len(SYMBOL.findall(text)), duplicates, repeats, failed, keep, "\n".join(kept)


MEASURES = [
    *((n, pa.int64()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
    ("base_failed", pa.bool_()), ("kept", pa.bool_()), ("cleaned", pa.string()),
]


def judge_documents(df: DataFrame, rules: LineRules = LineRules(), *, text: str = "text", verdict: str = "verdict") -> DataFrame:
    """Add a struct ``verdict`` with the measures, ``base_failed``, ``kept`` and the ``cleaned`` text.

    Words are what lies between ASCII white space, in the whole text. Null and empty texts
    have no words and fail the base measures. No row is dropped, and rows of equal text get
    equal verdicts; an existing column of the verdict's name is replaced.
    """

    @F.arrow_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, cleaned string")
    def judged(texts: pa.Array) -> pa.Array:
        rows = [judge(t.as_py(), rules) for t in texts]
        columns = zip(*rows) if rows else [[] for _ in MEASURES]
        return pa.StructArray.from_arrays([pa.array(list(c), t) for c, (_, t) in zip(columns, MEASURES)], [n for n, _ in MEASURES])

    # As a plain expression it would run a second time for every filter on the verdict.
    return df.withColumn(verdict, judged.asNondeterministic()(F.col(text)))


def clean_documents(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """The documents that pass, without their failed lines; ``n_chars``, if present, follows the text."""
    judged = judge_documents(docs, rules, verdict="_verdict").filter("_verdict.kept").withColumn("text", F.col("_verdict.cleaned"))
    if "n_chars" in docs.columns:
        judged = judged.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return judged.select(*docs.columns)
