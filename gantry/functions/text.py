"""Path codes and site-code cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def join_codes(codes: Column, sep: str = ".") -> Column:
    """Join an array of codes root to node with ``sep``; NULL if any element is NULL."""
    return F.when(F.exists(codes, lambda x: x.isNull()), F.lit(None).cast("string")).otherwise(
        F.array_join(codes, sep)
    )


def clean_site_code(c: Column, pattern: str = "-1") -> Column:
    """Remove every occurrence of the literal ``pattern`` ('AB-10' gives 'AB0')."""
    return F.replace(c, F.lit(pattern), F.lit(""))
