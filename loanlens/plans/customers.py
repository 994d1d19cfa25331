"""Jobs on the persons behind the portfolio: joining their ids, and hiding them from outsiders."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.numbers import clean_int
from loanlens.operators import identity as I
from loanlens.operators import ledger as L
from loanlens.operators.reuse import shared
from loanlens.plans.audits import age_segment, occupation_segment
from loanlens.plans.history import ASOF_CUSTOMER_PROFILE_SQL, asof_customer_profile
from loanlens.plans.silver import work_dir
from loanlens.plans.sql_text import CURRENT_LEDGER, LABELS, clean_decimal, trunc_int, with_ctes
from loanlens.sources.tables import SOURCE_TABLES, read_parquet, read_table, write_table


def customer_identity_links(spark: SparkSession, root: str) -> DataFrame:
    """The person behind every customer id of the four sources, stored as `customer_identities` for joins."""
    ids = reduce(DataFrame.unionAll, [read_table(spark, root, t).groupBy("Customer_ID").count() for t in SOURCE_TABLES])
    ids = ids.groupBy("Customer_ID").agg(F.sum("count").alias("rows")).where("Customer_ID IS NOT NULL")
    path = work_dir(spark, "customer_identities", root)
    write_table(I.linked_persons(ids, read_table(spark, root, "customer_attributes")), path)
    return read_parquet(spark, path)


_REPAIRED_SQL = r"""CASE WHEN regexp_matches(regexp_replace(Customer_ID, '[\s_]', '', 'g'), '^(?i:cus0x[0-9a-f]+)$')
         THEN 'CUS_0x' || lower(regexp_replace(Customer_ID, '[\s_]', '', 'g')[6:]) ELSE Customer_ID END"""

CUSTOMER_IDENTITY_LINKS_SQL = rf"""
WITH RECURSIVE ids AS (
    SELECT Customer_ID, count(*) AS rows, {_REPAIRED_SQL} AS id
    FROM ({' UNION ALL '.join(f'SELECT Customer_ID FROM {t}' for t in SOURCE_TABLES)}) GROUP BY Customer_ID),
known AS (
    SELECT DISTINCT {_REPAIRED_SQL} AS id, regexp_replace(SSN, '[-\s]', '', 'g') AS number,
           lower(regexp_replace(Name, '^\s+|\s+$', '', 'g')) AS name FROM customer_attributes),
links AS (
    SELECT DISTINCT a.id AS a, b.id AS b FROM known a JOIN known b USING (number, name)
    WHERE a.id <> b.id AND regexp_matches(number, '^[0-9]{{9}}$') AND name <> ''),
reached AS (SELECT DISTINCT id, id AS other FROM ids UNION SELECT r.id, l.b FROM reached r JOIN links l ON l.a = r.other),
persons AS (SELECT id, min(other) AS person_id FROM reached GROUP BY id)
SELECT Customer_ID, person_id, count(*) OVER (PARTITION BY person_id) AS person_ids, rows FROM ids JOIN persons USING (id)
"""


def anonymised_loan_release(spark: SparkSession, root: str, least: int = 10) -> DataFrame:
    """Labelled loans for outside analysts: coarse traits, each combination shared by `least` customers or more."""
    ledger = read_table(spark, root, "loan_daily")
    job = F.when(occupation_segment("Occupation") == "unknown", "unknown").otherwise(F.lower(F.trim("Occupation")))
    profile = asof_customer_profile(spark, root).select(
        "loan_id", F.year("loan_start_date").alias("start_year"), age_segment(clean_int("Age")).alias("age_group"), job.alias("occupation"))
    loans = (L.matured_labels(ledger).select("loan_id", "Customer_ID", "label").join(profile, "loan_id")
             .join(L.application_spine(ledger).select("loan_id", "loan_amt", "tenure"), "loan_id"))
    loans, traits = shared(loans), ["start_year", "age_group", "occupation"]
    public = I.publishable_traits(loans, "Customer_ID", traits, least)
    return loans.join(public, traits).select(
        F.col("start_year"), F.col("public_age_group").alias("age_group"), F.col("public_occupation").alias("occupation"),
        "tenure", F.floor(F.col("loan_amt") / 1000).alias("loan_thousands"), "label")


ANONYMISED_LOAN_RELEASE_SQL = with_ctes(CURRENT_LEDGER, LABELS) + f"""
, profile AS ({ASOF_CUSTOMER_PROFILE_SQL}),
loans AS (
    SELECT l.Customer_ID AS customer, year(p.loan_start_date) AS start_year, a.tenure, l.label,
           CAST(floor(a.loan_amt / 1000) AS BIGINT) AS loan_thousands, {trunc_int(clean_decimal('p.Age'))} AS years,
           CASE WHEN coalesce(trim(p.Occupation), '') IN ('', '_', '_______') THEN 'unknown' ELSE lower(trim(p.Occupation)) END AS job
    FROM labels l JOIN profile p USING (loan_id) JOIN current_ledger a ON a.loan_id = l.loan_id AND a.installment_num = 0),
aged AS (
    SELECT *, CASE WHEN years BETWEEN 18 AND 39 THEN '18-39' WHEN years BETWEEN 40 AND 59 THEN '40-59'
                   WHEN years BETWEEN 60 AND 100 THEN '60-100' ELSE 'unknown' END AS age FROM loans),
first AS (SELECT *, count(DISTINCT customer) OVER (PARTITION BY start_year, age, job) AS n FROM aged),
second AS (SELECT * EXCLUDE n, count(DISTINCT customer) OVER (PARTITION BY start_year, age) AS n FROM first WHERE n < 10),
third AS (SELECT * EXCLUDE n, count(DISTINCT customer) OVER (PARTITION BY start_year) AS n FROM second WHERE n < 10)
SELECT start_year, age AS age_group, job AS occupation, tenure, loan_thousands, label FROM first WHERE n >= 10
UNION ALL SELECT start_year, age, '*', tenure, loan_thousands, label FROM second WHERE n >= 10
UNION ALL SELECT start_year, '*', '*', tenure, loan_thousands, label FROM third WHERE n >= 10
"""
