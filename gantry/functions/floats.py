"""Task float in working days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quotients in (-2**31 - 1, 2**31) truncate into the 32-bit integer range.
_INT_UPPER = 2147483648.0
_INT_LOWER = -2147483649.0


def float_days(hours: Column, day_hours: Column) -> Column:
    """Float hours divided by working hours per day, truncated toward zero.

    15 / 8 gives 1 and -12 / 8 gives -1. The result is NULL when either input is
    NULL, the divisor is 0, or the quotient is NaN, infinite or outside the
    32-bit integer range. ``try_divide`` never raises, so ANSI mode does not
    change the result.
    """
    q = F.try_divide(hours.cast("double"), day_hours.cast("double"))
    bad = q.isNull() | F.isnan(q) | (q >= F.lit(_INT_UPPER)) | (q <= F.lit(_INT_LOWER))
    return F.when(bad, F.lit(None).cast("int")).otherwise(q.cast("int"))
