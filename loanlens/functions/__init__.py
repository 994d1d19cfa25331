"""Scalar Column builders: dates, numbers, text and validation rules."""

from loanlens.functions.dates import (
    add_months_py,
    as_date,
    in_valid_window,
    loan_id_cohort,
    parse_date_multi,
    parse_dmy2,
    parse_dmy4,
    parse_iso,
    to_date_lit,
)
