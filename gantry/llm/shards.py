"""Cutting a table into shards of nearly equal bytes.

Rows are ordered by a key. Splitters are quantiles of a sample of keys drawn in
proportion to row size; they cut the table into many narrow ranges. Exact sizes of the
ranges then tell where each shard ends, so sampling error moves no shard border.

Rows whose keys agree in their upper bits are a group, such as equal texts, and stay in one
shard. The few large groups are placed first, whole as long as a shard has room for them;
a group that none has room for is cut like any run of rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Keys drawn for the splitters, about; it bounds what the driver receives.
SAMPLE_KEYS = 50_000
#: Ranges for each shard at least, and the rows of an average range at most.
RANGES_PER_SHARD, RANGE_ROWS = 32, 1_000_000
#: Lower bits of a key that tell the rows of one group apart.
ROW_BITS = 24
#: Groups of this share of a shard or more are placed before all others.
LARGE = 0.02


def text_order_key(text: Column, *row: Column) -> Column:
    """A 64-bit key that brings equal texts together and orders the rows of one text by ``row``.

    The upper 40 bits come from the text and the lower 24 from the row, so a splitter can
    also fall within a large group of copies.
    """
    upper = F.shiftleft(F.shiftrightunsigned(F.xxhash64(text), ROW_BITS), ROW_BITS)
    return upper.bitwiseOR(F.shiftrightunsigned(F.xxhash64(*row), 64 - ROW_BITS))


def _splitters(df: DataFrame, key: str, size: str, total: int, ranges: int) -> np.ndarray:
    """Key quantiles by size, from a sample in which a row's chance grows with its size."""
    step = total / SAMPLE_KEYS  # rows of this size or more are certain to be drawn
    chance = (F.xxhash64(F.lit("splitters"), key, size).bitwiseAND((1 << 30) - 1)) / float(1 << 30)
    drawn = df.filter(chance * step < F.col(size)).select(key, F.greatest(F.col(size).cast("double"), F.lit(step)).alias("w"))
    sample = drawn.toPandas().sort_values(key)
    reached = np.cumsum(sample["w"].to_numpy())
    if not len(reached):
        return np.array([], np.int64)
    at = np.searchsorted(reached, reached[-1] * np.arange(1, ranges) / ranges)
    return np.unique(sample[key].to_numpy()[np.minimum(at, len(reached) - 1)])


def place_large(groups: list[tuple[int, int]], room: float, shards: int) -> tuple[dict[int, int], np.ndarray]:
    """A shard for each ``(group, size)`` that fits whole, the largest first into the emptiest; and what is left of each shard."""
    left, placed = np.full(shards, room), {}
    for group, size in sorted(groups, key=lambda g: (-g[1], g[0])):
        at = int(left.argmax())
        if size <= left[at]:
            placed[group] = at
            left[at] -= size
    return placed, left


def shard_by_bytes(df: DataFrame, shards: int, *, size: str = "size", key: str = "key", tie: str = "doc_id") -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (the row's place in its shard, without gaps from 0).

    ``size`` and ``key`` are filled long columns, the key as ``text_order_key`` makes it; rows with
    equal keys are ordered by ``tie``. Rows of one group go to one shard unless none has room
    for them all. Shards differ by about one row's size or a fiftieth of a shard, whichever is
    more. An empty table stays empty; columns named ``shard``, ``slot`` or like the helpers
    ``_group``, ``_range``, ``_whole``, ``_bytes``, ``_start``, ``_end``, ``_place`` and ``_base`` may not be there before.
    """
    total, rows = df.agg(F.sum(size), F.count(F.lit(1))).first()
    if total is None:
        return df.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")})
    grouped = df.withColumn("_group", F.shiftright(key, ROW_BITS))
    large = grouped.groupBy("_group").agg(F.sum(size).alias("n")).filter(F.col("n") >= LARGE * total / shards).collect()  # 50 for each shard at most
    whole, left = place_large([tuple(g) for g in large], total / shards, shards)
    splitters = _splitters(df, key, size, total, max(shards * RANGES_PER_SHARD, rows // RANGE_ROWS))
    inside = np.isin(splitters >> ROW_BITS, [g[0] for g in large])
    splitters = np.unique(np.where(inside, splitters, splitters >> ROW_BITS << ROW_BITS))  # only large groups lie in several ranges
    borders = np.cumsum(left)[:-1]

    @F.pandas_udf("int")
    def range_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, keys.to_numpy(), side="right"), dtype="int32")

    @F.pandas_udf("int")
    def whole_shard(groups: pd.Series) -> pd.Series:
        return groups.map(whole).fillna(-1).astype("int32")

    @F.pandas_udf("int")
    def shard_at(middle: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(borders, middle.to_numpy(), side="right"), dtype="int32")

    # Groups that are placed already take no room on the way along the ranges.
    room = F.when(F.col("_whole") < 0, F.col(size)).otherwise(0)
    ranged = grouped.withColumns({"_range": range_of(key), "_whole": whole_shard("_group")}).withColumn("_bytes", room)
    # The running sum over ranges is a small table.
    sums = ranged.groupBy("_range").agg(F.sum("_bytes").alias("_sum"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("_range", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    in_range = Window.partitionBy("_range").orderBy(key, tie).rowsBetween(Window.unboundedPreceding, 0)
    placed = ranged.join(F.broadcast(starts), "_range").withColumn("_end", F.col("_start") + F.sum("_bytes").over(in_range))
    # The middle of a group decides, so that it goes where most of it lies; of a cut group, that of each row.
    first, own = F.col("_end") - F.col("_bytes"), Window.partitionBy("_range", "_group")
    cut = F.col("_group").isin([g[0] for g in large if g[0] not in whole])
    middle = F.when(cut, first + F.col("_end")).otherwise(F.min(first).over(own) + F.max("_end").over(own)) / 2
    placed = placed.withColumn("_middle", middle)
    placed = placed.withColumn("shard", F.when(F.col("_whole") < 0, shard_at("_middle")).otherwise(F.col("_whole")))
    placed = placed.withColumn("_place", F.row_number().over(Window.partitionBy("_range", "shard").orderBy(key, tie)))
    counts = placed.groupBy("shard", "_range").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("shard").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("shard", "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_base"))
    slotted = placed.join(F.broadcast(bases), ["shard", "_range"])
    return slotted.withColumn("slot", F.col("_base") + F.col("_place") - 1).select(*df.columns, "shard", "slot")
