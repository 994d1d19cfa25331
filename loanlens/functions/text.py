"""Text normalisation for categorical columns and free-text durations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder tokens that mean "missing" in the bureau's categorical columns.
CATEGORY_PLACEHOLDERS = ["_______", "_", "NM", "!@9#%8"]
# Placeholder tokens that mean "missing" in the occupation column.
OCCUPATION_PLACEHOLDERS = ["_______", "_"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_placeholders(c, tokens=CATEGORY_PLACEHOLDERS) -> Column:
    """NULL when the trimmed value is one of `tokens` (case-sensitive), else the value as is."""
    c = _col(c)
    return F.when(~F.trim(c).isin(list(tokens)), c)


def normalize_category(c) -> Column:
    """Upper-case and trim; NULL stays NULL."""
    return F.upper(F.trim(_col(c)))


def clean_category(c, tokens=CATEGORY_PLACEHOLDERS) -> Column:
    """Placeholders to NULL, then upper-case and trim."""
    return normalize_category(null_placeholders(c, tokens))


def trim_or_null(c) -> Column:
    """Trimmed value; empty after trimming gives NULL."""
    t = F.trim(_col(c))
    return F.when(t != "", t)


def duration_months(c, singular: bool = True, null_as_zero: bool = False) -> Column:
    """Months in a duration such as `17 Years and 5 Months`: 12 * years + months.

    With `singular` the words `Year` and `Month` count as well as the plurals. A missing part
    counts 0, so text with neither part gives 0. NULL input gives NULL, or 0 with `null_as_zero`.
    Matching is case-sensitive.
    """
    c = _col(c)
    if singular:
        years = F.regexp_extract(c, r"(\d+)\s+Years?", 1)
        months = F.regexp_extract(c, r"(\d+)\s+Months?", 1)
    else:
        years = F.regexp_extract(c, r"(\d+)\s+Years", 1)
        months = F.regexp_extract(c, r"(\d+)\s+Months", 1)
    total = F.try_add(F.try_multiply(F.coalesce(years.try_cast("int"), F.lit(0)), F.lit(12)),
                      F.coalesce(months.try_cast("int"), F.lit(0)))
    if null_as_zero:
        return F.when(c.isNull(), F.lit(0)).otherwise(total)
    return F.when(c.isNotNull(), total)
