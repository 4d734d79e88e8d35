"""Date helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted forms of a textual timestamp: 'YYYY-MM-DD', optionally followed by a
# space and a 24-hour 'HH:MM:SS' time.
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?$"


def text_to_date(c: Column) -> Column:
    """The calendar date of text 'YYYY-MM-DD[ HH:MM:SS]'; NULL for any other or invalid text."""
    return F.when(c.rlike(_DATE_TEXT), F.substring(c, 1, 10).try_cast("date"))


def days_between(end: Column, start: Column) -> Column:
    """Calendar days from ``start`` to ``end`` (positive when ``end`` is later); NULL if either is NULL."""
    return F.datediff(end, start)
