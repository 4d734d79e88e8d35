"""Where a job keeps the tables and checkpoints it writes.

Written tables and lineage cuts live under the folder the cluster names in
``spark.checkpoint.dir`` (a shared file system on a real cluster). The library
only reads that setting. When it is unset and Spark runs in local mode, a fresh
temporary folder is taken and set, which is what unit tests rely on; on a
cluster an unset checkpoint folder is an error, since machine-local folders do
not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting a local one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example on HDFS or an object store) before running gantry jobs"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gantry-ckpt-"))
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder path, unique to this call, under the shared folder."""
    return f"{shared_dir(spark)}/gantry/{name}-{uuid.uuid4().hex[:12]}"
