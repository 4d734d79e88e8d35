"""What lies ahead: tasks under way by day, likely finish dates, and plans that look too short."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gantry.functions.dates import days_between, text_to_date
from gantry.plans.portfolio import snapshot_tasks
from gantry.plans.snapshots import project_snapshots
from gantry.plans.tasks import is_work

#: Task types that stand for work done by crews or equipment.
CREW_TYPES = ("TT_Task", "TT_Rsrc")
FINISH_CHANCES = (0.1, 0.5, 0.9)


def site_daily_workload(current: DataFrame, wbs: DataFrame, site_map: DataFrame) -> DataFrame:
    """Per site and day, how many tasks of this month's schedule are under way, and the site's peak.

    A task adds one on its first day and takes it away on the day after its last. Only these
    changes are summed up by day and then added along a site's calendar; no task is ever
    spread over its days."""
    tasks = snapshot_tasks(current.filter(F.col("task_type").isin(*CREW_TYPES)), wbs, site_map, ["current"])
    usable = tasks.filter(F.col("target_begin_date") <= F.col("target_end_date"))
    begin = F.struct(F.col("target_begin_date").alias("day"), F.lit(1).alias("change"))
    end = F.struct(F.date_add("target_end_date", 1).alias("day"), F.lit(-1).alias("change"))
    changes = usable.select("site_code", F.inline(F.array(begin, end))).groupBy("site_code", "day").agg(F.sum("change").alias("change"))
    in_time = Window.partitionBy("site_code").orderBy("day")
    level = F.sum("change").over(in_time.rowsBetween(Window.unboundedPreceding, 0))
    steps = changes.select("site_code", "day", level.alias("tasks"), F.lead("day").over(in_time).alias("until")).filter("tasks > 0")
    peaks = steps.withColumn("peak_tasks", F.max("tasks").over(Window.partitionBy("site_code")))
    days = F.explode(F.sequence("day", F.date_sub("until", 1))).alias("day")
    return peaks.select("site_code", days, "tasks", "peak_tasks")


def finish_days(ends: pd.Series, overruns: pd.Series, chances: tuple[float, ...] = FINISH_CHANCES) -> list[int]:
    """The earliest days by which all tasks are done with the given chances.

    ``ends`` counts open tasks by planned end, ``overruns`` finished ones by days past their plan.
    Each open task overruns like one of the finished ones, independently, so the chance that
    all are done by a day is the product of their own chances; no draws are needed."""
    late, share = overruns.index.to_numpy(), np.append(0, overruns.cumsum() / overruns.sum())
    days = np.arange(ends.index.max() + late[0], ends.index.max() + late[-1] + 1)
    done = np.zeros(len(days))
    with np.errstate(divide="ignore"):
        for end, tasks in ends.items():
            done += tasks * np.log(share[np.searchsorted(late, days - end, side="right")])
    return [int(days[np.argmax(done >= np.log(chance) - 1e-9)]) for chance in chances]


def site_finish_range(current: DataFrame, wbs: DataFrame, site_map: DataFrame) -> DataFrame:
    """An early, middle and late date for each site's last open task, judged by how far its finished ones overran.

    Tasks are counted by planned end and by overrun first, so a site is a few thousand rows at
    most, however many tasks it has."""
    tasks = snapshot_tasks(current.filter(is_work(F.col("task_type"))), wbs, site_map, ["current"]).filter("target_end_date IS NOT NULL")
    is_open = F.col("act_end_date").isNull()
    day = F.when(is_open, F.unix_date("target_end_date")).otherwise(days_between(F.col("act_end_date"), F.col("target_end_date")))
    counts = tasks.groupBy("site_code", is_open.alias("open"), day.alias("day")).agg(F.count(F.lit(1)).alias("tasks"))

    def dated(site: pd.DataFrame) -> pd.DataFrame:
        by_day = site.sort_values("day").set_index("day")
        ends, overruns = by_day.loc[by_day["open"], "tasks"], by_day.loc[~by_day["open"], "tasks"]
        rows = [[site["site_code"].iloc[0], ends.sum(), *finish_days(ends, overruns)]] if len(ends) and len(overruns) else []
        return pd.DataFrame(rows, columns=["site_code", "open_tasks", "p10", "p50", "p90"])

    found = counts.groupBy("site_code").applyInPandas(dated, "site_code string, open_tasks long, p10 int, p50 int, p90 int")
    return found.select("site_code", "open_tasks", *[F.date_from_unix_date(p).alias(f"finish_{p}") for p in ("p10", "p50", "p90")])


def kind_of_work(task_name: Column) -> Column:
    """A task name without case, digits and surplus white space."""
    return F.trim(F.regexp_replace(F.regexp_replace(F.lower(task_name), "[0-9]", ""), r"(?U)\s+", " "))


def optimistic_tasks(current: DataFrame, wbs: DataFrame, least_finished: int = 10, least_percent: int = 90) -> DataFrame:
    """Open tasks planned shorter than the same work took in most finished cases, over all current schedules.

    Finished tasks are counted by work and days taken; running sums over those days answer
    every open task, so a very common kind of work costs no more than a rare one."""
    projects = project_snapshots(wbs).filter("snapshot = 'current'").select("project_code")
    tasks = current.filter(F.col("task_type").isin(*CREW_TYPES)).join(projects, "project_code", "left_semi")
    tasks = tasks.withColumn("work", kind_of_work(F.col("task_name"))).filter("work <> ''")
    took = days_between(F.col("act_end_date"), text_to_date(F.col("act_begin_date")))
    planned = days_between(F.col("target_end_date"), F.col("target_begin_date"))
    finished = tasks.select("work", took.alias("days"), F.lit(1).alias("n")).filter("days >= 0")
    open_tasks = tasks.filter("act_end_date IS NULL").withColumn("planned_days", planned).filter("planned_days >= 0")
    asked = open_tasks.select("work", F.col("planned_days").alias("days"), F.lit(0).alias("n"))
    counts = finished.unionByName(asked).groupBy("work", "days").agg(F.sum("n").alias("n"))
    longer = Window.partitionBy("work").orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, -1)
    judged = counts.select(
        "work", F.col("days").alias("planned_days"), F.sum("n").over(Window.partitionBy("work")).alias("finished_tasks"),
        F.coalesce(F.sum("n").over(longer), F.lit(0)).alias("longer_tasks"),
    )
    short = judged.filter((F.col("finished_tasks") >= least_finished) & (100 * F.col("longer_tasks") >= least_percent * F.col("finished_tasks")))
    return open_tasks.join(short, ["work", "planned_days"]).select(
        "project_code", "task_code_1", "task_name", "planned_days", "finished_tasks", "longer_tasks"
    )
