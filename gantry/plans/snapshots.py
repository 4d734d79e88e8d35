"""Schedule snapshots: which roots are baseline, last-month or this-month schedules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gantry.functions.milestones import DEFAULT_RULES, MilestoneRules, snapshot_class


def snapshot_classification(wbs: DataFrame, rules: MilestoneRules = DEFAULT_RULES) -> DataFrame:
    """One row per distinct flagged root with its snapshot ('' when no exact tag matches)."""
    roots = (
        wbs.filter(F.col("project_node_flag") == "Y")
        .select("project_code", F.col("wbs_code").alias("root_wbs_code"), F.col("wbs_name").alias("root_name"))
        .distinct()
    )
    return roots.withColumn("snapshot", snapshot_class(F.col("root_name"), rules))


def project_snapshots(wbs: DataFrame, rules: MilestoneRules = DEFAULT_RULES) -> DataFrame:
    """Distinct ``(project_code, snapshot)`` of projects whose root carries a tag."""
    return (
        snapshot_classification(wbs, rules)
        .filter(F.col("snapshot") != "")
        .select("project_code", "snapshot")
        .distinct()
    )


def snapshot_tag_audit(wbs: DataFrame, rules: MilestoneRules = DEFAULT_RULES) -> DataFrame:
    """Roots whose tag is ambiguous ('multiple_tags'), misspelt ('near_miss') or absent ('untagged')."""
    roots = snapshot_classification(wbs, rules)
    tags = [*rules.baseline_tags, *rules.previous_tags, *rules.current_tags]
    n_tags = sum(F.when(F.col("root_name").contains(t), 1).otherwise(0) for t in tags)
    loose = F.translate(F.regexp_replace(F.lower(F.col("root_name")), r"(?U)\s+", ""), "()", "[]")
    near = F.lit(False)
    for t in tags:
        near = near | loose.contains(t.lower())
    issue = (
        F.when(n_tags >= 2, "multiple_tags")
        .when((F.col("snapshot") == "") & near, "near_miss")
        .when(F.col("snapshot") == "", "untagged")
    )
    return roots.select("project_code", "root_wbs_code", "root_name", issue.alias("issue")).filter(
        F.col("issue").isNotNull()
    )
