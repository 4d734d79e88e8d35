"""Reducing re-extracted rows to the current version of each key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_version(df: DataFrame, key: str = "task_code_1", order: str = "update_date") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` value, all columns kept.

    The rows are packed into a struct led by ``order`` and reduced with ``max``,
    a partial aggregation: each map task keeps one candidate per key before the
    shuffle, so a key holding a large share of all rows costs no more than any
    other. Remaining ties on ``order`` fall to the full row, so the choice is
    deterministic and storage order or late arrival never matters.
    """
    rest = [c for c in df.columns if c not in (key, order)]
    packed = F.struct(F.col(order), *[F.col(c) for c in rest]).alias("_v")
    reduced = df.groupBy(key).agg(F.max(packed).alias("_v"))
    return reduced.select(*[F.col(key) if c == key else F.col("_v")[c].alias(c) for c in df.columns])


def versions_before(df: DataFrame, as_of, order: str = "update_date") -> DataFrame:
    """Rows extracted at or before ``as_of``."""
    return df.filter(F.col(order) <= F.lit(as_of))
