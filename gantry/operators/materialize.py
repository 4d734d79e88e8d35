"""Lineage cuts."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from gantry.session import run_dir, shared_dir
from gantry.sources.tables import compressed, write_bucketed


def cut_lineage(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and store it as a reliable checkpoint in the shared folder.

    The result reads from the checkpoint files, so it survives the loss of
    executors and does not recompute its inputs; its partitioning is kept, so
    a later join on the same keys does not shuffle it again.
    """
    shared_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist(blocking=False)
    return out


def store_rows(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, store it as Parquet in the shared folder and return a scan of it.

    Unlike a checkpoint, the files tell Spark how many bytes there are, so it broadcasts a
    small table in later joins by itself.
    """
    path = run_dir(df.sparkSession, "rows")
    compressed(df).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store_for_joins(df: DataFrame, keys: list[str]) -> DataFrame:
    """Compute ``df`` once and store it in buckets by ``keys`` in the shared folder.

    However often the result is joined on these keys, only the other side is shuffled. Each join
    has a task for every bucket, so there are fewer buckets than shuffle partitions.
    """
    spark = df.sparkSession
    buckets = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // 4)
    return write_bucketed(df, run_dir(spark, "buckets"), keys, buckets)
