"""Numeric cleaning of dirty text columns.

Bureau extracts write numbers as text with stray underscores, thousands separators, currency
signs and spaces. Two families of cleaners exist:

* audited cleaners delete only the decoration (`_ , $` and white space) and keep sign and
  decimal point; the raw text is kept beside the number for audit;
* strict (legacy) cleaners keep digits only (and the point for decimals), so signs vanish and
  `100.0` read as an integer becomes 1000.

All of them return NULL for anything unreadable, never raise, and never return NaN or infinity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters deleted by the audited cleaner: underscore, comma, dollar sign and white space.
DECORATION_PATTERN = r"[_,$\s]"
# A plain decimal number, optionally signed, optionally with an exponent.
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
INFINITY = float("inf")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_or_null(c: Column) -> Column:
    """NULL for NaN and infinities, the value otherwise."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def read_decimal(text: Column) -> Column:
    """Read text as a double when it is a plain decimal number; NULL otherwise.

    Every step uses the one before it once, so that Spark does not clean the same text several times.
    """
    number = F.regexp_extract(text, DECIMAL_PATTERN, 0).try_cast("double")
    return F.nullif(F.nullif(number, F.lit(INFINITY)), F.lit(-INFINITY))


def clean_decimal(c) -> Column:
    """Delete `_ , $` and white space, keep sign and point, read a double (audited mode)."""
    c = _col(c)
    return read_decimal(F.regexp_replace(c.cast("string"), DECORATION_PATTERN, ""))


def truncate_to_int(d: Column) -> Column:
    """Truncate a double toward zero to int; NULL when out of int range."""
    return d.try_cast("int")


def clean_int(c) -> Column:
    """Audited cleaner read as a decimal and truncated toward zero to int."""
    return truncate_to_int(clean_decimal(c))


def unsigned_int(c) -> Column:
    """Legacy cleaner: delete every character but 0-9 and read an int (overflow gives NULL)."""
    c = _col(c)
    return F.regexp_replace(c.cast("string"), r"[^0-9]", "").try_cast("int")


def unsigned_decimal(c) -> Column:
    """Legacy cleaner: keep 0-9 and the point and read a double (`1.2.3` gives NULL)."""
    c = _col(c)
    return read_decimal(F.regexp_replace(c.cast("string"), r"[^0-9.]", ""))


def signed_int(c) -> Column:
    """Legacy cleaner for signed signals: keep 0-9 and `-` and read an int."""
    c = _col(c)
    kept = F.regexp_replace(c.cast("string"), r"[^0-9-]", "")
    return F.when(kept.rlike(r"^-?\d+$"), kept.try_cast("int"))


def safe_divide(num, den) -> Column:
    """num / den; NULL for a zero divisor or a NULL operand (a negative divisor divides)."""
    return F.try_divide(_col(num), _col(den))


def guarded_divide(num, den) -> Column:
    """num / den only when den > 0, else NULL."""
    num, den = _col(num), _col(den)
    return F.when(den > 0, num / den)
