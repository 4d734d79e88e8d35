"""Data-quality audits: validation with quarantine, register dates and repeated extracts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gantry.functions.dates import text_to_date
from gantry.plans.schedule import calendar_hours

# Float beyond this many hours in magnitude is treated as broken.
MAX_FLOAT_HOURS = 100000.0


def _reasons(*pairs) -> F.Column:
    """Sorted distinct names of the rules that fail (``pairs`` of condition and name)."""
    flagged = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for cond, name in pairs])
    return F.array_sort(F.array_distinct(F.array_compact(flagged)))


def task_checks(task: DataFrame, wbs: DataFrame, calendar: DataFrame) -> DataFrame:
    """Distinct task rows with their number of copies and the reasons they fail (maybe empty)."""
    rows = task.groupBy(*task.columns).agg(F.count(F.lit(1)).alias("copies"))
    nodes = wbs.select(F.col("project_code").alias("_wp"), F.col("wbs_code").alias("_ww")).distinct()
    cal = calendar_hours(calendar).select(F.col("clndr_code").alias("_cal"))
    joined = rows.join(
        nodes, (rows["project_code"] == nodes["_wp"]) & (rows["wbs_code"] == nodes["_ww"]), "left"
    ).join(cal, rows["clndr_code"] == cal["_cal"], "left")
    hours = F.col("total_float_hr_count")
    reasons = _reasons(
        (F.col("wbs_code").isNull(), "null_wbs"),
        (F.col("wbs_code").isNotNull() & F.col("_ww").isNull(), "unknown_wbs"),
        (F.col("target_begin_date").isNull() | F.col("target_end_date").isNull(), "null_target_date"),
        (F.col("target_end_date") < F.col("target_begin_date"), "end_before_begin"),
        (F.col("act_begin_date").isNotNull() & text_to_date(F.col("act_begin_date")).isNull(), "bad_act_begin"),
        (F.col("act_end_date").isNotNull() & F.col("act_begin_date").isNull(), "finish_without_start"),
        (hours.isNull() | F.isnan(hours) | (F.abs(hours) > MAX_FLOAT_HOURS), "bad_float"),
        (F.col("_cal").isNull(), "unknown_calendar"),
    )
    return joined.select(*task.columns, "copies", reasons.alias("reasons"))


def split_valid(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows without audit columns, quarantined rows with copies and reasons)."""
    clean = checked.filter(F.size("reasons") == 0).drop("copies", "reasons")
    quarantine = checked.filter(F.size("reasons") > 0)
    return clean, quarantine


#: Longest WBS name that passes, in characters.
MAX_NAME_LENGTH = 1000


def wbs_checks(wbs: DataFrame) -> DataFrame:
    """Distinct WBS rows with copies and failing rules: NULL short name, flag other than 'Y'/'N',
    NULL or unknown parent on a row not flagged 'Y', white space around the name, overlong name."""
    rows = wbs.groupBy(*wbs.columns).agg(F.count(F.lit(1)).alias("copies"))
    ids = wbs.select(F.col("project_code").alias("_p"), F.col("wbs_code").alias("_id")).distinct()
    joined = rows.join(ids, (rows["project_code"] == ids["_p"]) & (rows["upper_wbs_code"] == ids["_id"]), "left")
    flag = F.coalesce("project_node_flag", F.lit(""))
    reasons = _reasons(
        (F.col("wbs_short_name").isNull(), "null_short_name"),
        (~flag.isin("Y", "N"), "bad_flag"),
        ((flag != "Y") & F.col("_id").isNull(), "missing_parent"),
        (F.col("wbs_name").rlike(r"(?U)^\s|\s$"), "padded_name"),
        (F.length("wbs_name") > MAX_NAME_LENGTH, "long_name"),
    )
    return joined.select(*wbs.columns, "copies", reasons.alias("reasons"))


def register_date_audit(register: DataFrame) -> DataFrame:
    """Distinct register rows whose audit dates are missing or out of order."""
    rows = register.select("project_code", "add_date", "creation_date", "update_date").distinct()
    issues = _reasons(
        (F.col("creation_date") < F.col("add_date"), "created_before_added"),
        (F.col("update_date") < F.col("creation_date"), "updated_before_created"),
        (F.col("update_date").isNull(), "null_update"),
    )
    return rows.withColumn("issues", issues).filter(F.size("issues") > 0)


#: Rows of a raw table that one task compares.
ROWS_PER_TASK = 500_000


def rows_with_copies(df: DataFrame) -> DataFrame:
    """Distinct rows with their number of copies ``_n``.

    Equal rows are brought together before they are counted, in as many parts as the table has
    need of, so a task's memory doesn't grow with the table."""
    parts = math.ceil(df.count() / ROWS_PER_TASK)
    dealt = df.repartition(parts, *df.columns) if parts > 1 else df
    return dealt.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))


def duplicate_counts(name: str, df: DataFrame) -> DataFrame:
    """Rows, distinct rows (NULL equal to NULL, NaN to NaN) and distinct non-NULL values of the
    first column of one raw table, from a single grouping of the table's rows."""
    first = df.columns[0]
    return rows_with_copies(df).agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.countDistinct(first).alias("distinct_keys"),
    ).select(F.lit(name).alias("table_name"), "rows", "distinct_rows", "distinct_keys")
