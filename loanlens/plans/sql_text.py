"""Building blocks for the DuckDB SQL that tests compare each job with.

The SQL restates, independently of the Spark code, what a job returns. Tables are registered
as views under their own names.
"""

from __future__ import annotations


def parse_date(col: str) -> str:
    """DuckDB: strict ISO date, else strict d/M/yy read as 20yy, else NULL."""
    iso = (f"CASE WHEN regexp_matches({col}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
           f"THEN try_strptime({col}, '%Y-%m-%d')::DATE END")
    dmy = (f"CASE WHEN regexp_matches({col}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{2}}$') "
           f"THEN try_strptime('20' || split_part({col}, '/', 3) || '-' || split_part({col}, '/', 2)"
           f" || '-' || split_part({col}, '/', 1), '%Y-%m-%d')::DATE END")
    return f"coalesce({iso}, {dmy})"


def valid_id(col: str = "Customer_ID") -> str:
    return f"coalesce(regexp_matches({col}, '^CUS_0x[0-9A-Fa-f]+$'), false)"


def clean_decimal(col: str) -> str:
    """DuckDB: delete `_ , $` and white space, read a plain decimal number, else NULL."""
    stripped = f"regexp_replace({col}, '[_,$\\s]', '', 'g')"
    return (f"CASE WHEN regexp_matches({stripped}, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
            f"AND isfinite(try_cast({stripped} AS DOUBLE)) THEN try_cast({stripped} AS DOUBLE) END")


def trunc_int(expr: str) -> str:
    """DuckDB: truncate a double toward zero to int, NULL outside int range."""
    return (f"CASE WHEN trunc({expr}) BETWEEN -2147483648 AND 2147483647 "
            f"THEN CAST(trunc({expr}) AS INTEGER) END")


CURRENT_LEDGER = """
current_ledger AS (
    SELECT * FROM loan_daily
    QUALIFY row_number() OVER (PARTITION BY loan_id, installment_num ORDER BY ingested_at DESC) = 1
)"""

MISSED = ("CASE WHEN due_amt > 0 AND overdue_amt IS NOT NULL "
          "THEN CAST(ceil(overdue_amt / due_amt) AS INTEGER) ELSE 0 END")


def dpd(snapshot: str = "snap", missed: str = "missed") -> str:
    """DuckDB: days from `snapshot` minus `missed` months to `snapshot`, 0 when nothing missed."""
    return (f"CASE WHEN {missed} = 0 THEN CASE WHEN {snapshot} IS NOT NULL THEN 0 END "
            f"ELSE datediff('day', ({snapshot} - to_months({missed}))::DATE, {snapshot}) END")


# Labels of every snapshot: current instalment-6 rows, valid id, parseable snapshot, 30+ dpd.
LABELS = f"""
labels AS (
    SELECT loan_id, Customer_ID, CAST({dpd()} >= 30 AS INTEGER) AS label,
           '30dpd_6mob' AS label_def, snap AS snapshot_date
    FROM (SELECT *, {parse_date('snapshot_date')} AS snap, {MISSED} AS missed
          FROM current_ledger WHERE installment_num = 6 AND {valid_id()})
    WHERE snap IS NOT NULL
)"""

# Latest score per model and loan; predicted class is probability above 0.5.
LATEST_SCORES = """
scores AS (
    SELECT model_id, model_version, loan_id, Customer_ID, inference_date, prediction_proba,
           CAST(prediction_proba > 0.5 AS INTEGER) AS prediction_label
    FROM loan_scores
    QUALIFY row_number() OVER (PARTITION BY model_id, loan_id ORDER BY inference_timestamp DESC) = 1
)"""

PAIRS = """
pairs AS (
    SELECT s.*, l.label FROM scores s JOIN labels l USING (loan_id, Customer_ID)
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"
