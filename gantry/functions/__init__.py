"""Column expressions: key normalisation, dates, float days, path codes, milestone rules."""

from gantry.functions.dates import days_between, text_to_date
from gantry.functions.floats import float_days
from gantry.functions.keys import key_from_number, key_from_text, normalize_key
from gantry.functions.milestones import DEFAULT_RULES, MilestoneRules, snapshot_class
from gantry.functions.text import clean_site_code, join_codes

__all__ = [
    "DEFAULT_RULES",
    "MilestoneRules",
    "clean_site_code",
    "days_between",
    "float_days",
    "join_codes",
    "key_from_number",
    "key_from_text",
    "normalize_key",
    "snapshot_class",
    "text_to_date",
]
