"""Bronze and silver snapshot jobs, the legacy full refresh, and the monthly catch-up."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.dates import add_months_py, as_date, parse_date_multi, to_date_lit
from loanlens.operators import bureau as B
from loanlens.operators import catch_up as CU
from loanlens.operators import silver as S
from loanlens.operators.reuse import ensure_checkpoint_dir
from loanlens.plans.sql_text import CURRENT_LEDGER, MISSED, dpd, parse_date, valid_id, with_ctes
from loanlens.sources.tables import SOURCE_TABLES, read_parquet, read_table, write_table

DEFAULT_SNAPSHOT = "2024-06-01"
DEFAULT_AS_OF = "2025-06-01"
CATCH_UP_FIRST, CATCH_UP_LAST = "2023-01-01", "2025-06-01"


def work_dir(spark: SparkSession, name: str, root: str) -> str:
    """Output folder of job `name` for the tables under `root`, the same in every session.

    It lies under `spark.loanlens.output.dir`, or else under the configured `spark.checkpoint.dir`.
    With neither set, outputs last as long as the session. The data set is told apart by its fully
    qualified path, so it does not matter from where a job is started.
    """
    base = spark.conf.get("spark.loanlens.output.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        ensure_checkpoint_dir(spark)
        base = spark.sparkContext.getCheckpointDir()
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    key = hashlib.sha1(files.makeQualified(path).toString().encode()).hexdigest()[:16]
    return os.path.join(base, "loanlens", name, key)


def silver_ledger_snapshot(spark: SparkSession, root: str, snapshot: str = DEFAULT_SNAPSHOT) -> DataFrame:
    """Typed, validated ledger of one snapshot with days-past-due columns."""
    return S.silver_ledger(read_table(spark, root, "loan_daily"), as_date(snapshot))


SILVER_LEDGER_SNAPSHOT_SQL = with_ctes(CURRENT_LEDGER) + f"""
SELECT loan_id, Customer_ID, start AS loan_start_date, tenure, installment_num, loan_amt, due_amt, paid_amt,
       overdue_amt, balance, snap AS snapshot_date, coalesce(loan_amt > 0, false) AS valid_loan_amt,
       coalesce(due_amt >= 0, false) AS valid_due_amt, coalesce(paid_amt >= 0, false) AS valid_paid_amt,
       coalesce(overdue_amt >= 0, false) AS valid_overdue_amt, coalesce(balance >= 0, false) AS valid_balance,
       installment_num AS mob, missed AS installments_missed,
       CASE WHEN missed <> 0 THEN (snap - to_months(missed))::DATE END AS first_missed_date, {dpd()} AS dpd
FROM (SELECT *, {parse_date('snapshot_date')} AS snap, {parse_date('loan_start_date')} AS start,
             {MISSED} AS missed FROM current_ledger WHERE {valid_id()})
WHERE snap = DATE '{DEFAULT_SNAPSHOT}' AND start IS NOT NULL
"""


def _id_date_sql(as_of: str) -> str:
    d = parse_date("snapshot_date")
    return (f"CASE WHEN {valid_id()} THEN Customer_ID END AS Customer_ID, {valid_id()} AS valid_customer_id, "
            f"CASE WHEN coalesce({d} BETWEEN DATE '2020-01-01' AND DATE '{as_of}', false) THEN {d} END AS snapshot_date, "
            f"coalesce({d} BETWEEN DATE '2020-01-01' AND DATE '{as_of}', false) AS valid_snapshot_date")


def silver_clickstream_snapshot(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Typed, validated clickstream signals."""
    return S.silver_clickstream(read_table(spark, root, "customer_clickstream"), as_of)


SILVER_CLICKSTREAM_SNAPSHOT_SQL = (
    f"SELECT {_id_date_sql(DEFAULT_AS_OF)}, "
    + ", ".join(f"CASE WHEN fe_{i} >= 0 THEN fe_{i} ELSE 0 END AS fe_{i}" for i in range(1, 21)) + ", "
    + ", ".join(f"coalesce(fe_{i} >= 0, false) AS valid_fe_{i}" for i in range(1, 21))
    + " FROM customer_clickstream")


def silver_attributes_snapshot(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Typed, validated customer attributes."""
    return S.silver_attributes(read_table(spark, root, "customer_attributes"), as_of)


def _age_sql():
    from loanlens.plans.sql_text import clean_decimal, trunc_int
    return trunc_int(clean_decimal("Age"))


SILVER_ATTRIBUTES_SNAPSHOT_SQL = f"""
SELECT {_id_date_sql(DEFAULT_AS_OF)}, Name, Age AS Age_original, {_age_sql()} AS Age,
       coalesce({_age_sql()} BETWEEN 18 AND 100, false) AS valid_age,
       CASE WHEN {_age_sql()} < 0 THEN 18 WHEN {_age_sql()} > 150 THEN 65 ELSE {_age_sql()} END AS Age_capped,
       SSN, coalesce(regexp_matches(SSN, '^[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}$'), false) AS valid_ssn,
       upper(trim(Occupation)) AS Occupation
FROM customer_attributes
"""


def silver_financials_snapshot(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Typed, validated bureau rows kept after quarantine, with flags, ratios and loan-type columns."""
    fin = read_table(spark, root, "customer_financials")
    kept, _ = S.silver_financials(fin, as_of, B.fitted_vocabulary(fin))
    return kept


def bronze_snapshot_extract(spark: SparkSession, root: str, snapshot: str = DEFAULT_SNAPSHOT) -> DataFrame:
    """Ledger rows of one snapshot date, all columns as delivered but the date parsed."""
    ledger = read_table(spark, root, "loan_daily")
    return ledger.withColumn("snapshot_date", parse_date_multi("snapshot_date")).filter(
        F.col("snapshot_date") == to_date_lit(as_date(snapshot))).select(*ledger.columns)


BRONZE_SNAPSHOT_EXTRACT_SQL = f"""
SELECT * REPLACE ({parse_date('snapshot_date')} AS snapshot_date) FROM loan_daily
WHERE {parse_date('snapshot_date')} = DATE '{DEFAULT_SNAPSHOT}'
"""


def write_bronze_snapshot(spark: SparkSession, root: str, out_root: str,
                          snapshot: str = DEFAULT_SNAPSHOT) -> dict:
    """Write the ledger slice as CSV under the date and copy the customer tables whole."""
    from loanlens.sources.snapshots import write_csv_snapshot
    d = as_date(snapshot)
    paths = {"loan_daily": write_csv_snapshot(bronze_snapshot_extract(spark, root, d),
                                              os.path.join(out_root, "loan_daily"), d)}
    for t in SOURCE_TABLES[1:]:
        paths[t] = write_csv_snapshot(read_table(spark, root, t), os.path.join(out_root, t), d)
    return paths


def silver_strict_refresh(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Legacy full refresh: clean the four sources, purge flagged customers, write four tables.

    Returns the rows per table before and after. Each table is replaced as a whole.
    """
    sources = {t: read_table(spark, root, t) for t in SOURCE_TABLES}
    out_root = out_root or work_dir(spark, "silver_strict", root)
    written = {}
    for name, table in S.strict_refresh(sources).items():
        path = os.path.join(out_root, name)
        write_table(table, path)
        written[name] = read_parquet(spark, path)
    return S.refresh_report(sources, written)


def month_starts(first, last) -> list:
    out, m = [], as_date(first)
    while m <= as_date(last):
        out.append(m)
        m = add_months_py(m, 1)
    return out


def monthly_snapshot_catch_up(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Publish silver-ledger and label partitions for every month, resuming after a stop.

    Without `out_root`, the tables go to this data set's output folder (see `work_dir`).
    """
    if out_root is None:
        out_root = work_dir(spark, "monthly_snapshots", root)
    return CU.monthly_catch_up(spark, read_table(spark, root, "loan_daily"), out_root,
                               month_starts(CATCH_UP_FIRST, CATCH_UP_LAST))
