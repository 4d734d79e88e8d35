"""Lenient normalisation of loosely typed integer keys to 64-bit integers.

The organisation extracts carry ids as doubles (``101.0``) or as text in forms
such as ``'101'``, ``' 101 '``, ``'101.0'`` or junk like ``'n/a'``. A key is
normalised the same way on both sides of every join:

* a number truncates toward zero; NaN, infinities and values beyond the
  64-bit range give NULL;
* text is trimmed of spaces and must be an optional sign, digits and an
  optional ``.`` fraction, which is dropped (``'101.9'`` gives 101,
  ``' 007 '`` gives 7); anything else (``'1e2'``, ``'n/a'``, ``''``) gives NULL,
  as does a value beyond the 64-bit range.

The rules are written with ``when`` guards and ``try_cast`` so the result is
the same with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType, FloatType, StringType

# 2**63 as a double: the first value above the 64-bit integer range.
_TWO_POW_63 = 9.223372036854775808e18
_KEY_TEXT = r"^([+-]?[0-9]+)([.][0-9]*)?$"


def key_from_number(c: Column) -> Column:
    """Truncate a floating-point key toward zero; NULL when it is no 64-bit integer."""
    out_of_range = F.isnan(c) | (c >= F.lit(_TWO_POW_63)) | (c < F.lit(-_TWO_POW_63))
    return F.when(out_of_range, F.lit(None).cast("bigint")).otherwise(c.cast("bigint"))


def key_from_text(c: Column) -> Column:
    """Parse a textual key: optional sign, digits, optional fraction (dropped)."""
    t = F.trim(c)
    digits = F.regexp_extract(t, _KEY_TEXT, 1)
    return F.when(t.rlike(_KEY_TEXT), digits.try_cast("bigint"))


def normalize_key(c: Column, data_type: DataType) -> Column:
    """Normalise key column ``c`` whose stored type is ``data_type``."""
    if isinstance(data_type, StringType):
        return key_from_text(c)
    if isinstance(data_type, (DoubleType, FloatType)):
        return key_from_number(c.cast("double"))
    if isinstance(data_type, DecimalType):
        return c.try_cast("bigint")
    return c.cast("bigint")


def normalize_key_of(df, name: str) -> Column:
    """``normalize_key`` on column ``name`` of ``df``, dispatching on its stored type."""
    return normalize_key(F.col(name), df.schema[name].dataType)
