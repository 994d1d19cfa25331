"""Ledger jobs: current ledger, days past due, labels, spine and portfolio summaries.

Each job is a function of (spark, root) that reads the portfolio tables under `root` and
returns a lazy DataFrame. Beside each job is the DuckDB SQL that states its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.dates import loan_id_cohort, parse_date_multi
from loanlens.operators import ledger as L
from loanlens.operators.reconciliation import reconcile_ledger
from loanlens.plans.sql_text import (CURRENT_LEDGER, LABELS, MISSED, dpd, parse_date, valid_id,
                                     with_ctes)
from loanlens.sources.tables import read_table


def default_rate_by_origination_month(spark: SparkSession, root: str) -> DataFrame:
    """30-days-past-due default rate at month-on-book 6, per origination month."""
    return L.default_rate_by_origination(read_table(spark, root, "loan_daily"))


DEFAULT_RATE_BY_ORIGINATION_MONTH_SQL = with_ctes(CURRENT_LEDGER) + f"""
SELECT date_trunc('month', start)::DATE AS origination_month, count(*) AS loans,
       count(*) FILTER (WHERE {dpd()} >= 30) AS defaults,
       count(*) FILTER (WHERE {dpd()} >= 30) / count(*) AS default_rate
FROM (SELECT {parse_date('snapshot_date')} AS snap, {parse_date('loan_start_date')} AS start,
             {MISSED} AS missed
      FROM current_ledger WHERE installment_num = 6 AND {valid_id()})
WHERE snap IS NOT NULL AND start IS NOT NULL
GROUP BY 1
"""


def loan_days_past_due(spark: SparkSession, root: str) -> DataFrame:
    """Days past due and missed instalments for every current-ledger row."""
    cur = L.current_ledger(read_table(spark, root, "loan_daily"))
    cur = cur.withColumn("snapshot_date", parse_date_multi("snapshot_date")).filter(
        F.col("snapshot_date").isNotNull())
    return L.with_days_past_due(cur).select(
        "loan_id", "installment_num", "snapshot_date", "mob", "installments_missed",
        "first_missed_date", "dpd")


LOAN_DAYS_PAST_DUE_SQL = with_ctes(CURRENT_LEDGER) + f"""
SELECT loan_id, installment_num, snap AS snapshot_date, installment_num AS mob,
       missed AS installments_missed,
       CASE WHEN missed <> 0 THEN (snap - to_months(missed))::DATE END AS first_missed_date,
       {dpd()} AS dpd
FROM (SELECT *, {parse_date('snapshot_date')} AS snap, {MISSED} AS missed FROM current_ledger)
WHERE snap IS NOT NULL
"""


def gold_label_store(spark: SparkSession, root: str, snapshot: str = "2024-12-01") -> DataFrame:
    """Default labels that mature on `snapshot`: loans at month-on-book 6, 30+ days past due."""
    return L.matured_labels(read_table(spark, root, "loan_daily"), snapshot=snapshot)


GOLD_LABEL_STORE_SQL = with_ctes(CURRENT_LEDGER, LABELS) + """
SELECT * FROM labels WHERE snapshot_date = DATE '2024-12-01'
"""


def application_spine(spark: SparkSession, root: str) -> DataFrame:
    """One application row per loan: the instalment-0 row with amount, tenure and start date."""
    return L.application_spine(read_table(spark, root, "loan_daily"))


APPLICATION_SPINE_SQL = with_ctes(CURRENT_LEDGER) + f"""
SELECT loan_id, Customer_ID, {parse_date('loan_start_date')} AS loan_start_date, loan_amt, tenure
FROM current_ledger WHERE installment_num = 0
"""


def overdue_window_labels(spark: SparkSession, root: str) -> DataFrame:
    """Legacy label per loan: any overdue amount between months on book 3 and 6."""
    return L.overdue_window_labels(read_table(spark, root, "loan_daily"))


OVERDUE_WINDOW_LABELS_SQL = with_ctes(CURRENT_LEDGER) + f"""
SELECT a.Customer_ID, a.loan_id, (a.start + INTERVAL 3 MONTH)::DATE AS prediction_date,
       (a.start + INTERVAL 6 MONTH)::DATE AS observation_date,
       coalesce((SELECT max(CASE WHEN overdue_amt > 0 THEN 1 ELSE 0 END) FROM current_ledger c
                 WHERE c.loan_id = a.loan_id AND c.installment_num BETWEEN 3 AND 6), 0) AS label
FROM (SELECT loan_id, Customer_ID, {parse_date('loan_start_date')} AS start
      FROM current_ledger WHERE installment_num = 0) a
WHERE a.start IS NOT NULL
"""


def delinquency_by_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Portfolio delinquency per snapshot month."""
    return L.delinquency_by_snapshot(read_table(spark, root, "loan_daily"))


DELINQUENCY_BY_SNAPSHOT_SQL = with_ctes(CURRENT_LEDGER) + f"""
, rows_ AS (SELECT loan_id, snap, overdue_amt, {dpd()} AS dpd
            FROM (SELECT *, {parse_date('snapshot_date')} AS snap, {MISSED} AS missed FROM current_ledger)
            WHERE snap IS NOT NULL)
SELECT snap AS snapshot_date, count(DISTINCT loan_id) AS loans,
       count(DISTINCT loan_id) FILTER (WHERE dpd >= 30) AS dpd30_loans,
       count(DISTINCT loan_id) FILTER (WHERE dpd >= 90) AS dpd90_loans,
       coalesce(sum(overdue_amt), 0) AS overdue_total,
       count(DISTINCT loan_id) FILTER (WHERE dpd >= 30) / count(DISTINCT loan_id) AS dpd30_share
FROM rows_ GROUP BY snap
"""


def ledger_latest_merge(spark: SparkSession, root: str) -> DataFrame:
    """Current ledger: the latest delivery of every loan instalment, values as stored."""
    ledger = read_table(spark, root, "loan_daily")
    return L.current_ledger(ledger).select(*ledger.columns)


LEDGER_LATEST_MERGE_SQL = with_ctes(CURRENT_LEDGER) + "SELECT * FROM current_ledger"


def early_repayment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per customer totals over instalments 0-2 and the paid-to-due ratio."""
    return L.early_repayment_summary(read_table(spark, root, "loan_daily"))


EARLY_REPAYMENT_SUMMARY_SQL = with_ctes(CURRENT_LEDGER) + """
SELECT Customer_ID, coalesce(sum(paid_amt), 0) AS hist_total_paid,
       coalesce(sum(due_amt), 0) AS hist_total_due, coalesce(sum(overdue_amt), 0) AS hist_total_overdue,
       CASE WHEN coalesce(sum(due_amt), 0) > 0 THEN coalesce(sum(paid_amt), 0) / sum(due_amt) ELSE 1.0 END
           AS hist_payment_ratio
FROM current_ledger WHERE installment_num BETWEEN 0 AND 2 GROUP BY Customer_ID
"""


def loan_start_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Loan start cohorts encoded at the end of scored loan ids, with distinct loans per cohort."""
    scores = read_table(spark, root, "loan_scores").select("loan_id")
    return (scores.select("loan_id", loan_id_cohort("loan_id").alias("cohort_date"))
            .filter(F.col("cohort_date").isNotNull())
            .groupBy("cohort_date").agg(F.count_distinct("loan_id").alias("loans"))
            .orderBy("cohort_date"))


LOAN_START_COHORTS_SQL = """
SELECT d AS cohort_date, count(DISTINCT loan_id) AS loans
FROM (SELECT loan_id, try_strptime(regexp_extract(loan_id, '_([0-9]{4}_[0-9]{2}_[0-9]{2})$', 1),
                                   '%Y_%m_%d')::DATE AS d FROM loan_scores)
WHERE d IS NOT NULL GROUP BY d ORDER BY d
"""


def snapshot_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot month: ledger rows, labels, defaults, scored loans and models seen."""
    ledger = read_table(spark, root, "loan_daily")
    cur = L.current_ledger(ledger)
    rows = cur.select(parse_date_multi("snapshot_date").alias("snapshot_date")).filter(F.col("snapshot_date").isNotNull()).groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("ledger_rows"))
    labels = L.labels_from_current(cur).groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("label_rows"), F.sum("label").cast("long").alias("defaults"))
    scores = read_table(spark, root, "loan_scores")
    scored = scores.groupBy(F.col("inference_date").alias("snapshot_date")).agg(
        F.count_distinct("loan_id").alias("scored_loans"),
        F.count_distinct("model_id").alias("models"))
    out = rows.join(labels, "snapshot_date", "left").join(scored, "snapshot_date", "left")
    return out.select("snapshot_date", "ledger_rows",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                        for c in ["label_rows", "defaults", "scored_loans", "models"]])


SNAPSHOT_COVERAGE_SQL = with_ctes(CURRENT_LEDGER, LABELS) + f"""
, months AS (SELECT {parse_date('snapshot_date')} AS snapshot_date, count(*) AS ledger_rows
             FROM current_ledger GROUP BY 1 HAVING snapshot_date IS NOT NULL)
SELECT m.snapshot_date, m.ledger_rows,
       coalesce((SELECT count(*) FROM labels l WHERE l.snapshot_date = m.snapshot_date), 0) AS label_rows,
       coalesce((SELECT sum(label) FROM labels l WHERE l.snapshot_date = m.snapshot_date), 0) AS defaults,
       (SELECT count(DISTINCT loan_id) FROM loan_scores s WHERE s.inference_date = m.snapshot_date) AS scored_loans,
       (SELECT count(DISTINCT model_id) FROM loan_scores s WHERE s.inference_date = m.snapshot_date) AS models
FROM months m
"""


def vintage_curves(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative 30+ and 90+ days-past-due rates by origination month and month on book."""
    return L.vintage_curves(read_table(spark, root, "loan_daily"))


_OBSERVED_SQL = with_ctes(CURRENT_LEDGER) + f"""
, obs AS (SELECT loan_id, installment_num AS mob, date_trunc('month', start)::DATE AS cohort, snap, {dpd()} AS dpd
          FROM (SELECT *, {parse_date('snapshot_date')} AS snap, {parse_date('loan_start_date')} AS start,
                       {MISSED} AS missed FROM current_ledger WHERE {valid_id()})
          WHERE snap IS NOT NULL AND start IS NOT NULL)
"""

VINTAGE_CURVES_SQL = _OBSERVED_SQL + """
, per_loan AS (SELECT loan_id, min(cohort) AS cohort, min(mob) FILTER (WHERE dpd >= 30) AS first30,
                      min(mob) FILTER (WHERE dpd >= 90) AS first90 FROM obs GROUP BY loan_id),
grid AS (SELECT cohort, mob, count(DISTINCT loan_id) AS loans_observed FROM obs GROUP BY ALL)
SELECT g.cohort AS origination_month, g.mob,
       (SELECT count(*) FROM per_loan p WHERE p.cohort = g.cohort) AS cohort_loans, g.loans_observed,
       (SELECT count(*) FROM per_loan p WHERE p.cohort = g.cohort AND p.first30 <= g.mob) AS ever_30dpd,
       (SELECT count(*) FROM per_loan p WHERE p.cohort = g.cohort AND p.first90 <= g.mob) AS ever_90dpd,
       (SELECT count(*) FROM per_loan p WHERE p.cohort = g.cohort AND p.first30 <= g.mob)
         / (SELECT count(*) FROM per_loan p WHERE p.cohort = g.cohort) AS ever_30dpd_rate,
       (SELECT count(*) FROM per_loan p WHERE p.cohort = g.cohort AND p.first90 <= g.mob)
         / (SELECT count(*) FROM per_loan p WHERE p.cohort = g.cohort) AS ever_90dpd_rate
FROM grid g
"""


def roll_rates(spark: SparkSession, root: str) -> DataFrame:
    """Transitions between days-past-due buckets from one instalment to the next, per month."""
    return L.roll_rates(read_table(spark, root, "loan_daily"))


ROLL_RATES_SQL = _OBSERVED_SQL + """
, b AS (SELECT *, CASE WHEN dpd >= 90 THEN '90+' WHEN dpd >= 60 THEN '60-89' WHEN dpd >= 30 THEN '30-59'
                       WHEN dpd >= 1 THEN '1-29' WHEN dpd >= 0 THEN 'current' END AS bucket FROM obs),
p AS (SELECT snap, bucket, lag(mob) OVER (PARTITION BY loan_id ORDER BY mob) AS prev,
             lag(bucket) OVER (PARTITION BY loan_id ORDER BY mob) AS from_bucket, mob FROM b),
c AS (SELECT snap AS snapshot_date, from_bucket, bucket AS to_bucket, count(*) AS loans
      FROM p WHERE prev = mob - 1 GROUP BY ALL)
SELECT *, loans / sum(loans) OVER (PARTITION BY snapshot_date, from_bucket) AS share FROM c
"""


def ledger_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows whose arrears or balance don't follow from the payments, and the labels that hinge on them."""
    return reconcile_ledger(read_table(spark, root, "loan_daily"))


_DUE_DAYS = lambda overdue: dpd(missed=f"(CASE WHEN due_amt > 0 AND {overdue} IS NOT NULL "
                                       f"THEN CAST(ceil({overdue} / due_amt) AS INTEGER) ELSE 0 END)")

LEDGER_RECONCILIATION_SQL = with_ctes(CURRENT_LEDGER) + f"""
, pairs AS (
    SELECT c.*, {parse_date('c.snapshot_date')} AS snap, c.installment_num > 0 AND e.loan_id IS NULL AS gap,
           CASE WHEN c.installment_num = 0 THEN 0 ELSE e.overdue_amt END + c.due_amt - c.paid_amt AS arrears,
           CASE WHEN c.installment_num = 0 THEN c.loan_amt ELSE e.balance END - c.paid_amt AS owed
    FROM current_ledger c LEFT JOIN current_ledger e ON e.loan_id = c.loan_id AND e.installment_num = c.installment_num - 1
                                                    AND e.installment_num >= 0
    WHERE c.installment_num >= 0),
checked AS (SELECT * REPLACE (CASE WHEN arrears < 0 THEN 0 ELSE arrears END AS arrears,
                              CASE WHEN owed < 0 THEN 0 ELSE owed END AS owed) FROM pairs)
SELECT loan_id, installment_num, 'gap' AS finding, NULL::DOUBLE AS stored, NULL::DOUBLE AS expected, false AS label_changes
FROM checked WHERE gap
UNION ALL
SELECT loan_id, installment_num, 'overdue_amt', overdue_amt, arrears,
       installment_num = 6 AND coalesce(({_DUE_DAYS('overdue_amt')} >= 30) <> ({_DUE_DAYS('arrears')} >= 30), false)
FROM checked WHERE NOT gap AND abs(overdue_amt - arrears) > 0.05
UNION ALL
SELECT loan_id, installment_num, 'balance', balance, owed, false FROM checked WHERE NOT gap AND abs(balance - owed) > 0.05
"""
