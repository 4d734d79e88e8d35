"""Milestone codes, snapshot tags and the cells of the site report.

A schedule snapshot is told apart by a tag in its root node's name. A
milestone is a task recognised by its business code. A *cell* pairs a
milestone with a snapshot and takes one planned date of the milestone.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed milestone task codes.
CONTRACT_START = "A00000"
ORIGINAL_END = "A90000"
TARGET_END = "Z10000"
FORECAST_END = "Z90000"

# Snapshot tags matched as literal, case-sensitive substrings of the root name:
# baseline, last month (전월) and this month (당월 or 금월).
BASELINE_TAGS = ("[Baseline]",)
PREVIOUS_TAGS = ("[전월]",)
CURRENT_TAGS = ("[당월]", "[금월]")

# The eight milestone/snapshot cells that carry a date, with the planned date
# each takes.
DEFAULT_CELLS = (
    ("contract_start", "baseline", "target_begin_date"),
    ("contract_start", "previous", "target_begin_date"),
    ("contract_start", "current", "target_begin_date"),
    ("original_end", "baseline", "target_end_date"),
    ("revised_end", "current", "target_end_date"),
    ("forecast_end", "baseline", "target_end_date"),
    ("forecast_end", "previous", "target_end_date"),
    ("forecast_end", "current", "target_end_date"),
)


@dataclass(frozen=True)
class MilestoneRules:
    """Codes, tags and cells that drive the site report; defaults are the production rules."""

    milestone_codes: dict[str, str] = field(
        default_factory=lambda: {
            CONTRACT_START: "contract_start",
            ORIGINAL_END: "original_end",
            TARGET_END: "target_end",
            FORECAST_END: "forecast_end",
        }
    )
    revision_prefix: str = "A90"
    revision_task_type: str = "TT_FinMile"
    original_end_code: str = ORIGINAL_END
    baseline_tags: tuple[str, ...] = BASELINE_TAGS
    previous_tags: tuple[str, ...] = PREVIOUS_TAGS
    current_tags: tuple[str, ...] = CURRENT_TAGS
    cells: tuple[tuple[str, str, str], ...] = DEFAULT_CELLS
    excluded_sites: tuple[str, ...] = ()


DEFAULT_RULES = MilestoneRules()


def _contains_any(c: Column, tags: tuple[str, ...]) -> Column:
    cond = F.lit(False)
    for tag in tags:
        cond = cond | c.contains(tag)
    return cond


def snapshot_class(root_name: Column, rules: MilestoneRules = DEFAULT_RULES) -> Column:
    """'baseline', 'previous' or 'current' by the first tag found in that order, else ''."""
    return (
        F.when(_contains_any(root_name, rules.baseline_tags), "baseline")
        .when(_contains_any(root_name, rules.previous_tags), "previous")
        .when(_contains_any(root_name, rules.current_tags), "current")
        .otherwise("")
    )


def milestone_flag(task_code: Column, rules: MilestoneRules = DEFAULT_RULES) -> Column:
    """'y' when the task code is one of the fixed milestone codes, else 'n' (NULL too)."""
    return F.when(task_code.isin(list(rules.milestone_codes)), "y").otherwise("n")


def milestone_type(task_code: Column, rules: MilestoneRules = DEFAULT_RULES) -> Column:
    """The milestone name of a fixed code, else NULL."""
    out = None
    for code, name in rules.milestone_codes.items():
        out = F.when(task_code == code, name) if out is None else out.when(task_code == code, name)
    return out


def is_revision_candidate(task_code: Column, task_type: Column, rules: MilestoneRules = DEFAULT_RULES) -> Column:
    """Finish milestones whose code starts with the revision prefix."""
    return task_code.startswith(rules.revision_prefix) & (task_type == rules.revision_task_type)


def revision_type(task_label: Column) -> Column:
    """On latest-revision rows: 'revised_end' unless the code is a fixed milestone (then NULL)."""
    return F.when(task_label == "n", F.lit("revised_end"))


def cell_key(milestone: Column, snapshot: Column) -> Column:
    """'<milestone>_<snapshot>'; a NULL part is skipped."""
    return F.concat_ws("_", milestone, snapshot)


def milestone_date(milestone: Column, snapshot: Column, rules: MilestoneRules = DEFAULT_RULES) -> Column:
    """The planned date a listed cell takes (start for contract start, else finish); NULL otherwise."""
    out = None
    for m, s, date_col in rules.cells:
        hit = (milestone == m) & (snapshot == s)
        out = F.when(hit, F.col(date_col)) if out is None else out.when(hit, F.col(date_col))
    return out


def contract_start(cells_prefix: str = "contract_start") -> Column:
    """Baseline contract start, else this month's, else last month's."""
    return F.coalesce(
        F.col(f"{cells_prefix}_baseline"), F.col(f"{cells_prefix}_current"), F.col(f"{cells_prefix}_previous")
    )


def contract_end() -> Column:
    """This month's revised contract end, else the baseline's original end."""
    return F.coalesce(F.col("revised_end_current"), F.col("original_end_baseline"))
