"""Task-level analytics over the current version of every task.

Task rows are re-extracted over time; ``current_tasks`` keeps the latest
version of each task id and is the input of most measures here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gantry.functions.dates import days_between, text_to_date
from gantry.functions.floats import float_days
from gantry.functions.milestones import DEFAULT_RULES, MilestoneRules, is_revision_candidate
from gantry.operators.versions import latest_version
from gantry.plans.report import latest_revision_rows
from gantry.plans.schedule import calendar_hours

# Task types that are not real work: WBS summaries and level-of-effort bars.
NON_WORK_TYPES = ("TT_WBS", "TT_LOE")


def current_tasks(task: DataFrame, *columns: str) -> DataFrame:
    """The latest extracted version of each task id, with all columns or its id and ``columns`` only.

    Fewer columns make it much cheaper. Rows of one version are copies, so they are the same either way."""
    if columns:
        return latest_version(task.select("task_code_1", *columns, "update_date")).drop("update_date")
    return latest_version(task, "task_code_1", "update_date")


def with_float_days(task: DataFrame, calendar: DataFrame) -> DataFrame:
    """Task rows with their calendar's hours per day and float in whole working days."""
    return task.join(calendar_hours(calendar), "clndr_code", "left").withColumn(
        "float_days", float_days(F.col("total_float_hr_count"), F.col("day_hr_count"))
    )


def task_float_days(task: DataFrame, calendar: DataFrame) -> DataFrame:
    return with_float_days(task, calendar).select(
        "project_code", "task_code_1", "update_date", "clndr_code", "total_float_hr_count", "day_hr_count", "float_days"
    )


def latest_revision_milestones(task: DataFrame, rules: MilestoneRules = DEFAULT_RULES) -> DataFrame:
    """Per project, the task rows holding its greatest revised-finish milestone code."""
    candidates = task.filter(is_revision_candidate(F.col("task_code"), F.col("task_type"), rules))
    rows = latest_revision_rows(candidates)
    return rows.select(
        "project_code",
        "task_code_1",
        "task_code",
        "target_end_date",
        "update_date",
        (F.col("task_code") != rules.original_end_code).alias("is_revision"),
    )


def task_type_mix(current: DataFrame) -> DataFrame:
    """Per project and task type, the count and share of current tasks."""
    counts = current.groupBy("project_code", "task_type").agg(F.count(F.lit(1)).alias("n"))
    per_project = current.groupBy("project_code").agg(F.count(F.lit(1)).alias("_total"))
    return counts.join(per_project, "project_code").select(
        "project_code", "task_type", "n", (F.col("n") / F.col("_total")).alias("share")
    )


def float_days_by_calendar(current: DataFrame, calendar: DataFrame) -> DataFrame:
    rows = with_float_days(current, calendar).filter(F.col("float_days").isNotNull())
    return rows.groupBy("clndr_code").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.min("float_days").alias("min_float_days"),
        F.max("float_days").alias("max_float_days"),
        F.avg("float_days").alias("avg_float_days"),
    )


def calendar_coverage(current: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per project, tasks whose calendar is missing or has no working hours."""
    cal = calendar_hours(calendar).withColumn("_known", F.lit(True))
    rows = current.join(cal, "clndr_code", "left")
    return rows.groupBy("project_code").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.count(F.when(F.col("_known").isNull(), 1)).alias("no_calendar"),
        F.count(F.when(F.col("_known") & (F.col("day_hr_count").isNull() | (F.col("day_hr_count") == 0)), 1)).alias(
            "zero_hours"
        ),
    )


def task_date_variance(current: DataFrame) -> DataFrame:
    """Actual start and finish against planned dates, in days; positive means late."""
    act_start = text_to_date(F.col("act_begin_date"))
    rows = current.select(
        "project_code",
        "task_code_1",
        "task_code",
        days_between(act_start, F.col("target_begin_date")).alias("start_var_days"),
        days_between(F.col("act_end_date"), F.col("target_end_date")).alias("finish_var_days"),
    )
    return rows.filter(F.col("start_var_days").isNotNull() | F.col("finish_var_days").isNotNull())


def is_work(task_type):
    return ~F.coalesce(task_type.isin(list(NON_WORK_TYPES)), F.lit(False))


def progress_marks(task: DataFrame) -> DataFrame:
    """What each task row adds to its project's ``tasks``, ``started`` and ``finished``: 1 or 0."""
    work, finished = is_work(F.col("task_type")), F.col("act_end_date").isNotNull()
    started = finished | text_to_date(F.col("act_begin_date")).isNotNull()
    marks = {"tasks": work, "started": work & started, "finished": work & finished}
    return task.select("project_code", "task_code_1", "update_date", *[m.cast("long").alias(n) for n, m in marks.items()])


def sum_progress(marks: DataFrame) -> DataFrame:
    return marks.groupBy("project_code").agg(*[F.sum(c).alias(c) for c in ("tasks", "started", "finished")])


def with_share_finished(counts: DataFrame) -> DataFrame:
    """Projects that have work tasks, with the percentage that is finished."""
    return counts.filter("tasks > 0").withColumn("pct_finished", F.lit(100.0) * F.col("finished") / F.col("tasks"))


def project_progress(current: DataFrame) -> DataFrame:
    """Per project, how many current work tasks have started and finished."""
    return with_share_finished(sum_progress(progress_marks(current)))


def critical_tasks(current: DataFrame, calendar: DataFrame) -> DataFrame:
    """Unfinished current work tasks with no or negative float."""
    rows = with_float_days(
        current.filter(F.col("act_end_date").isNull() & is_work(F.col("task_type"))), calendar
    )
    return rows.filter(F.col("float_days") <= 0).select(
        "project_code", "task_code_1", "task_code", "task_name", "float_days", "target_end_date"
    )


def distinct_versions(task: DataFrame) -> DataFrame:
    """Task rows with exact repeats removed (rows equal in id and extraction time are copies)."""
    return task.dropDuplicates(["task_code_1", "update_date"])


def task_history(task: DataFrame) -> DataFrame:
    """Every task's rows with the period in which they held, from ``valid_from`` until before ``valid_to``.

    Successive versions that differ in nothing but ``update_date`` form one period; a task's last
    period has no end. Of different rows with one task id and time the greatest counts, as in
    ``current_tasks``."""
    key, kept = ["task_code_1", "update_date"], [c for c in task.columns if c not in ("task_code_1", "update_date")]
    versions = task.groupBy(*key).agg(F.max(F.struct(*kept)).alias("_row"))
    w = Window.partitionBy("task_code_1").orderBy("update_date")
    starts = versions.withColumn("_last", F.lag("_row").over(w)).filter(~F.col("_row").eqNullSafe(F.col("_last")))
    return starts.select(
        *[F.col(c) if c == "task_code_1" else F.col(f"_row.{c}") for c in task.columns if c != "update_date"],
        F.col("update_date").alias("valid_from"),
        F.lead("update_date").over(w).alias("valid_to"),
    )


def forecast_drift(task: DataFrame, code: str = "Z90000") -> DataFrame:
    """Per forecast-finish task: first and last forecast, drift, versions and changes."""
    versions = distinct_versions(task.filter(F.col("task_code") == code))
    w = Window.partitionBy("task_code_1").orderBy("update_date")
    marked = versions.withColumn(
        "_changed",
        F.when(F.row_number().over(w) == 1, F.lit(False)).otherwise(
            ~F.col("target_end_date").eqNullSafe(F.lag("target_end_date").over(w))
        ),
    )
    agg = marked.groupBy("task_code_1").agg(
        F.max("project_code").alias("project_code"),
        F.min_by("target_end_date", "update_date").alias("first_forecast"),
        F.max_by("target_end_date", "update_date").alias("last_forecast"),
        F.count(F.lit(1)).alias("versions"),
        F.count(F.when(F.col("_changed"), 1)).alias("changes"),
    )
    return agg.select(
        "task_code_1",
        "project_code",
        "first_forecast",
        "last_forecast",
        days_between(F.col("last_forecast"), F.col("first_forecast")).alias("drift_days"),
        "versions",
        "changes",
    )


def is_milestone_code(task_code, rules: MilestoneRules = DEFAULT_RULES):
    """Milestone rows: the fixed milestone codes and every code with the revision prefix."""
    return task_code.isin(list(rules.milestone_codes)) | task_code.startswith(rules.revision_prefix)


def milestone_changes(task: DataFrame, rules: MilestoneRules = DEFAULT_RULES) -> DataFrame:
    """Every milestone version whose planned finish differs from the task's preceding version.

    Versions of a task are ordered by extraction time and exact repeats count once;
    a task's first version gives no row. NULL differs from a date."""
    return moved_finishes(distinct_versions(task.filter(is_milestone_code(F.col("task_code"), rules))))


def moved_finishes(versions: DataFrame) -> DataFrame:
    """Of distinct versions, those whose planned finish differs from the task's preceding one."""
    w = Window.partitionBy("task_code_1").orderBy("update_date")
    prev = F.lag("target_end_date").over(w)
    marked = versions.select(
        "task_code_1",
        "project_code",
        "task_code",
        "update_date",
        prev.alias("old_end"),
        F.col("target_end_date").alias("new_end"),
        (F.row_number().over(w) > 1).alias("_later"),
    )
    changed = marked.filter(F.col("_later") & ~F.col("old_end").eqNullSafe(F.col("new_end")))
    return changed.select(
        "task_code_1",
        "project_code",
        "task_code",
        "update_date",
        "old_end",
        "new_end",
        days_between(F.col("new_end"), F.col("old_end")).alias("shift_days"),
    )


def negative_float_alert_rows(task: DataFrame, calendar: DataFrame) -> DataFrame:
    """Versions whose float in days turns negative: below 0 while the preceding version of
    the task was 0 or more or NULL; a first version alerts when it is already below 0."""
    return turned_negative(with_float_days(distinct_versions(task), calendar))


def turned_negative(versions: DataFrame) -> DataFrame:
    """Of distinct versions with ``float_days``, those that alert."""
    w = Window.partitionBy("task_code_1").orderBy("update_date")
    marked = versions.withColumn("_prev", F.lag("float_days").over(w)).withColumn(
        "_first", F.row_number().over(w) == 1
    )
    alert = (F.col("float_days") < 0) & (F.col("_first") | F.col("_prev").isNull() | (F.col("_prev") >= 0))
    return marked.filter(F.coalesce(alert, F.lit(False))).select(
        "task_code_1", "project_code", "task_code", "update_date", "float_days"
    )


def hour_start(ts):
    """Start of the UTC hour holding ``ts`` (epoch arithmetic, so the session time zone does not matter)."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))


def task_hours(task: DataFrame) -> DataFrame:
    """How many rows of each task were extracted in each UTC hour."""
    hours = task.select("project_code", hour_start(F.col("update_date")).alias("window_start"), "task_code_1", F.lit(1).cast("long").alias("n"))
    return merge_task_hours(hours)


def merge_task_hours(hours: DataFrame) -> DataFrame:
    return hours.groupBy("project_code", "window_start", "task_code_1").agg(F.sum("n").alias("n"))


def count_hours(hours: DataFrame) -> DataFrame:
    """Per project and hour: rows (repeats included) and distinct task ids."""
    agg = hours.groupBy("project_code", "window_start").agg(F.sum("n").alias("rows"), F.count("task_code_1").alias("distinct_tasks"))
    return agg.select(
        "project_code",
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "rows",
        "distinct_tasks",
    )


def hourly_update_counts(task: DataFrame) -> DataFrame:
    """Per project and UTC hour of extraction: rows (repeats included) and distinct task ids."""
    return count_hours(task_hours(task))


def update_slots(task: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per project and slot of ``gap_minutes``: first and last extraction (epoch microseconds) and rows.

    Extractions within one slot are never further apart than the gap, so a slot lies in one session."""
    us = F.unix_micros(F.col("update_date"))
    slot = F.floor(us / F.lit(gap_minutes * 60 * 1_000_000))
    rows = task.select("project_code", slot.alias("slot"), us.alias("first"), us.alias("last"), F.lit(1).cast("long").alias("rows"))
    return merge_slots(rows)


def merge_slots(slots: DataFrame) -> DataFrame:
    return slots.groupBy("project_code", "slot").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("rows").alias("rows")
    )


def join_slots(slots: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions: runs of slots whose extractions are no further apart than the gap."""
    in_time = Window.partitionBy("project_code").orderBy("slot")
    opened = F.when(F.col("first") - F.lag("last").over(in_time) <= gap_minutes * 60 * 1_000_000, 0).otherwise(1)
    sessions = slots.withColumn("_opened", opened).withColumn("_session", F.sum("_opened").over(in_time))
    agg = sessions.groupBy("project_code", "_session").agg(
        F.timestamp_micros(F.min("first")).alias("session_start"),
        F.timestamp_micros(F.max("last")).alias("session_end"),
        F.sum("rows").alias("rows"),
    )
    return agg.drop("_session")


def update_sessions(task: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per project, extracts grouped into sessions separated by more than ``gap_minutes``.

    Rows are first summed up by slot, before any shuffle, so a project holding a large share
    of all rows is a few dozen slots a day like any other."""
    return join_slots(update_slots(task, gap_minutes), gap_minutes)


def late_versions(stored: DataFrame, delay_seconds: int = 3600, block_rows: int = 10_000) -> DataFrame:
    """Task versions extracted before the watermark of the rows stored ahead of them.

    ``stored`` is a Parquet scan. Its rows are taken in storage order, in blocks of
    ``block_rows`` within each file and file after file; a block's watermark is the latest
    extraction time of all earlier blocks less ``delay_seconds``. Running maxima are taken
    over blocks within a file, then over files, so no task sees all rows.
    """
    rows = stored.select(
        "task_code_1", "project_code", "update_date", F.col("_metadata.file_path").alias("_file"),
        F.floor(F.col("_metadata.row_index") / block_rows).alias("block"),
    )
    tops = rows.groupBy("_file", "block").agg(F.max("update_date").alias("_top"))
    earlier = Window.partitionBy("_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    files = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    before = tops.groupBy("_file").agg(F.max("_top").alias("_top")).select("_file", F.max("_top").over(files).alias("_before"))
    seen = tops.withColumn("_seen", F.max("_top").over(earlier)).join(before, "_file")
    delay = F.make_interval(secs=F.lit(delay_seconds))
    marks = seen.select("_file", "block", (F.greatest("_seen", "_before") - delay).alias("watermark"))
    late = rows.join(marks, ["_file", "block"]).filter(F.col("update_date") < F.col("watermark"))
    by = F.unix_seconds("watermark") - F.unix_seconds("update_date")
    return late.select("task_code_1", "project_code", "update_date", "watermark", by.alias("late_by_seconds"), "block")
