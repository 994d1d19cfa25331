"""Date parsing and month arithmetic as Spark Column expressions.

Source extracts carry dates as text in more than one format. Every parser here is a `try_*`
expression, so junk gives NULL instead of failing the job under ANSI mode, and each format is
gated by a strict regular expression so that no lenient parse slips through.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict shapes of the accepted date formats.
ISO_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"
DMY2_PATTERN = r"^\d{1,2}/\d{1,2}/\d{2}$"
DMY4_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4}$"

# Earliest date a source row may carry and still be considered valid.
MIN_VALID_DATE = "2020-01-01"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso(c) -> Column:
    """`yyyy-MM-dd`, strictly; anything else is NULL."""
    c = _col(c)
    # A cast reads a text of this shape several times faster than a format does.
    return F.when(c.rlike(ISO_PATTERN), c.try_cast("date"))


def parse_dmy2(c) -> Column:
    """`d/M/yy` with the two-digit year read as 20yy; anything else is NULL."""
    c = _col(c)
    return F.when(c.rlike(DMY2_PATTERN), F.try_to_date(c, "d/M/yy"))


def parse_dmy4(c) -> Column:
    """`d/M/yyyy` with a four-digit year; anything else is NULL."""
    c = _col(c)
    return F.when(c.rlike(DMY4_PATTERN), F.try_to_date(c, "d/M/yyyy"))


def parse_date_multi(c) -> Column:
    """First format that parses: ISO, then `d/M/yy`; NULL when none does."""
    return F.coalesce(parse_iso(c), parse_dmy2(c))


def to_date_lit(d) -> Column:
    """A date literal from a `datetime.date` or an ISO string."""
    if isinstance(d, _dt.date):
        d = d.isoformat()
    return F.to_date(F.lit(d))


def as_date(d) -> _dt.date:
    """Normalise a parameter given as date or ISO text."""
    if isinstance(d, _dt.datetime):
        return d.date()
    if isinstance(d, _dt.date):
        return d
    return _dt.date.fromisoformat(str(d))


def add_months_py(d, months: int) -> _dt.date:
    """Month arithmetic for month-start parameters, on the driver (no data involved)."""
    d = as_date(d)
    total = d.year * 12 + (d.month - 1) + months
    y, m = divmod(total, 12)
    last_day = [31, 29 if (y % 4 == 0 and (y % 100 != 0 or y % 400 == 0)) else 28, 31, 30, 31, 30,
                31, 31, 30, 31, 30, 31][m]
    return _dt.date(y, m + 1, min(d.day, last_day))


def in_valid_window(date_col, as_of, min_date=MIN_VALID_DATE) -> Column:
    """True when the date lies in [min_date, as_of]; a NULL date gives false."""
    date_col = _col(date_col)
    return F.coalesce(date_col.between(to_date_lit(min_date), to_date_lit(as_of)), F.lit(False))


def loan_id_cohort(loan_id) -> Column:
    """Start date encoded at the end of a loan id as `_yyyy_MM_dd`; NULL when absent or not a real date."""
    loan_id = _col(loan_id)
    digits = F.regexp_extract(loan_id, r"_(\d{4})_(\d{2})_(\d{2})$", 0)
    return F.when(digits != "", F.try_to_date(digits, "_yyyy_MM_dd"))
