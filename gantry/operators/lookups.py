"""Attribute lookups onto flattened schedule rows by node id.

The flattened hierarchy already carries each row's own task and WBS attributes.
These joins add them to any table of ``(project_code, id)`` rows, for example a
hierarchy built elsewhere or a filtered extract of one. Ids are compared as
decimal text, as the hierarchy stores them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_task_attributes(df: DataFrame, task: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    """Add task code, type, early end, expected end and ``more`` task columns by ``(project_code, id)``."""
    attrs = task.select(
        F.col("project_code").cast("string").alias("_tp"),
        F.col("task_code_1").cast("string").alias("_tid"),
        "task_code",
        "task_type",
        "early_end_date",
        "expect_end_date",
        *more,
    )
    joined = df.join(attrs, (df["project_code"] == attrs["_tp"]) & (df["id"] == attrs["_tid"]), "left")
    return joined.drop("_tp", "_tid")


def attach_wbs_attributes(df: DataFrame, wbs: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    """Add ``prj_code`` and ``prj_category`` (the WBS node's own short name and name) and ``more`` WBS columns."""
    attrs = wbs.select(
        F.col("project_code").cast("string").alias("_wp"),
        F.col("wbs_code").cast("string").alias("_wid"),
        F.col("wbs_short_name").alias("prj_code"),
        F.col("wbs_name").alias("prj_category"),
        *more,
    )
    joined = df.join(attrs, (df["project_code"] == attrs["_wp"]) & (df["id"] == attrs["_wid"]), "left")
    return joined.drop("_wp", "_wid")


def attach_calendar_code(df: DataFrame, task: DataFrame) -> DataFrame:
    """Add ``task_code_1`` and ``clndr_code`` by task id alone, whatever the project.

    A task id reused in another project matches there too; prefer the calendar a
    task row carries itself where it is available."""
    attrs = task.select(
        F.col("task_code_1").cast("string").alias("_cid"), F.col("task_code_1"), F.col("clndr_code")
    )
    return df.join(attrs, df["id"] == attrs["_cid"], "left").drop("_cid")
