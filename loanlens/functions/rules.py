"""Validation rules as boolean Column expressions.

Every rule returns a definite boolean: a NULL input is invalid, never unknown, so that
`kept + rejected = input` holds for any split made on a rule.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Customer id format: `CUS_0x` followed by hexadecimal digits, no surrounding spaces.
CUSTOMER_ID_PATTERN = r"^CUS_0x[0-9A-Fa-f]+$"
# Social security number format.
SSN_PATTERN = r"^\d{3}-\d{2}-\d{4}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def definite(cond: Column) -> Column:
    """Turn a three-valued condition into a two-valued one (NULL is false)."""
    return F.coalesce(cond, F.lit(False))


def matches(c, pattern: str) -> Column:
    return definite(_col(c).rlike(pattern))


def valid_customer_id(c="Customer_ID") -> Column:
    return matches(c, CUSTOMER_ID_PATTERN)


def valid_ssn(c="SSN") -> Column:
    return matches(c, SSN_PATTERN)


def positive(c) -> Column:
    return definite(_col(c) > 0)


def non_negative(c) -> Column:
    return definite(_col(c) >= 0)


def in_range(c, lo, hi) -> Column:
    """Inclusive bounds; NULL is invalid."""
    return definite(_col(c).between(lo, hi))


def outside(c, lo, hi) -> Column:
    """True only for a known value outside inclusive bounds (NULL never fails)."""
    return definite(~_col(c).between(lo, hi))


def in_domain(c, values) -> Column:
    """Membership in an upper-cased list after upper-casing and trimming the value."""
    return definite(F.upper(F.trim(_col(c))).isin([v.upper() for v in values]))


def present(c, excluded=()) -> Column:
    """Not NULL, not empty after trimming and not one of `excluded`."""
    t = F.trim(_col(c))
    cond = t.isNotNull() & (F.length(t) > 0)
    if excluded:
        cond = cond & ~t.isin(list(excluded))
    return definite(cond)


def first_failing(rules) -> Column:
    """Name of the first failing rule of an ordered list of (name, fails) pairs, NULL if none."""
    expr = None
    for name, fails in reversed(list(rules)):
        expr = F.when(fails, F.lit(name)) if expr is None else F.when(fails, F.lit(name)).otherwise(expr)
    return expr if expr is not None else F.lit(None).cast("string")
