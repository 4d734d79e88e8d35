"""Drawing the documents that look most like a target collection.

Every text is a bag of word n-grams hashed into buckets. A bucket's gain is the log ratio of
its share in the target to its share in the corpus; a document's weight is the mean gain of
its n-grams. Adding Gumbel noise to the weights and keeping the highest scores draws
documents without replacement, with odds that grow with the weight.

A text's separators are collapsed to single spaces, so one overlapped regular expression for
each order finds every n-gram as a span of the text, without a list of words in between.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gantry.session import run_dir

#: Bytes of words stay as they are, all others (ASCII but letters and digits) separate words.
WORD_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
SPACES = re.compile(rb"  +")


def ngram_pattern(order: int) -> regex.Pattern:
    """Runs of ``order`` words, each bounded by single spaces; to be searched overlapped."""
    return regex.compile(rb" ([^ ]++(?: [^ ]++){%d})(?= )" % (order - 1))


def collapsed(text: bytes) -> bytes:
    """The text's words in lower case (A-Z only), one space before and after each."""
    return SPACES.sub(b" ", b" " + text.lower().translate(WORD_BYTES) + b" ")


def hashed_ngrams(rows: DataFrame, orders: int, buckets: int) -> DataFrame:
    """``rows`` (key, text) with each text's number of words and the bucket of each of its
    n-grams of 1 to ``orders`` words, as little-endian unsigned 32-bit integers."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = [ngram_pattern(n) for n in range(1, orders + 1)]
        for batch in batches:
            words, found = [], []
            for text in batch.column("text"):
                spaced = collapsed(text.as_py() or b"")
                words.append(spaced.count(b" ") - 1)
                codes = [crc32(m[1]) for p in patterns for m in p.finditer(spaced, overlapped=True)]
                found.append((np.array(codes, "<u4") % buckets).astype("<u4").tobytes())
            columns = [batch.column("key"), pa.array(words, pa.int64()), pa.array(found, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "n_words", "buckets"])

    kind = rows.schema["key"].dataType.simpleString()
    texts = rows.select("key", F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(scan, f"key {kind}, n_words long, buckets binary")


def bucket_counts(hashed: DataFrame, buckets: int) -> np.ndarray:
    """How many n-grams of all rows fall into each bucket; only sums leave a task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for codes in batch.column("buckets"):
                total += np.bincount(np.frombuffer(codes.as_buffer(), "<u4"), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    sums = hashed.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, np.int64)
    for row in sums.collect():  # a row for each bucket at most
        counts[row.bucket] = row.n
    return counts


def bucket_gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of the smoothed shares, rounded down."""
    n, target_sum, corpus_sum = len(corpus), int(target.sum()), int(corpus.sum())
    ratios = ((t + 1) * (corpus_sum + n) / ((c + 1) * (target_sum + n)) for t, c in zip(target.tolist(), corpus.tolist()))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def weigh(hashed: DataFrame, gains: np.ndarray) -> DataFrame:
    """``key``, ``n_words``, ``n_features`` and ``weight``, the mean gain of the row's n-grams rounded down."""

    def mean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [np.frombuffer(x.as_buffer(), "<u4") for x in batch.column("buckets")]
            weights = [int(gains[c].sum()) // max(1, len(c)) for c in codes]
            columns = [batch.column("key"), batch.column("n_words"), pa.array(map(len, codes), pa.int64()), pa.array(weights, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "n_words", "n_features", "weight"])

    kind = hashed.schema["key"].dataType.simpleString()
    return hashed.mapInArrow(mean, f"key {kind}, n_words long, n_features long, weight long")


def gumbel_noise(key, seed: int):
    """Thousandths of Gumbel noise that only the key and the seed decide, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(uniform)))


def rank_highest(rows: DataFrame, percent: int) -> DataFrame:
    """``rows`` (key, score, ...) with ``rank`` 1, 2, 3... for the given share with the highest
    scores, ties by key, null for the rest.

    Scores are spread thousandths, so a count for each distinct score is a small table that
    one task can add up, and the rows of one score are few enough to be numbered together.
    """
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("score").agg(F.count(F.lit(1)).alias("_n"))
    drawn = F.floor(F.sum("_n").over(Window.partitionBy()) * percent / 100)
    before = counts.select("score", F.coalesce(F.sum("_n").over(higher), F.lit(0)).alias("_before"), drawn.alias("_drawn"))
    rank = F.col("_before") + F.row_number().over(Window.partitionBy("score").orderBy("key"))
    ranked = rows.join(before, "score").withColumn("rank", rank)
    return ranked.withColumn("rank", F.when(F.col("rank") <= F.col("_drawn"), F.col("rank"))).drop("_before", "_drawn")


def resample(
    docs: DataFrame, target: DataFrame, *, percent: int = 25, least_words: int = 20, orders: int = 2,
    buckets: int = 10_000, seed: int = 7, key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Every document's ``n_features``, ``weight``, ``score`` and ``rank`` in a draw towards ``target``.

    Of the documents with at least ``least_words`` words the given share is drawn; the rank of
    all others is null. A null or empty text has no n-grams and the weight 0. Null keys share
    one noise value; repeated rows are scored and ranked each. Other columns of ``docs`` are
    left out. Without documents the result is empty, without target texts all gains come from
    the corpus alone. Hashed n-grams are stored once in the shared folder, so each text is
    scanned a single time.
    """
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "resampling")
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    hashed_ngrams(rows, orders, buckets).write.parquet(f"{path}/ngrams")
    hashed = spark.read.parquet(f"{path}/ngrams")
    wanted = hashed_ngrams(target.select(F.lit(0).alias("key"), F.col(text).alias("text")), orders, buckets)
    gains = bucket_gains(bucket_counts(wanted, buckets), bucket_counts(hashed, buckets))
    score = (F.col("weight") + gumbel_noise(F.col("key"), seed)).alias("score")
    weigh(hashed, gains).select("*", score).write.parquet(f"{path}/scores")
    scored = spark.read.parquet(f"{path}/scores")
    ranked = rank_highest(scored.filter(F.col("n_words") >= least_words), percent)
    rest = scored.filter(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).select(F.col("key").alias(key), "n_features", "weight", "score", "rank")
