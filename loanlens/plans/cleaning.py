"""Cleaning, validation and bureau-feature jobs over the raw source extracts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.dates import in_valid_window, parse_date_multi, parse_dmy4
from loanlens.functions.numbers import clean_int
from loanlens.functions.rules import in_range
from loanlens.functions.text import duration_months
from loanlens.operators import bureau as B
from loanlens.operators import quality as Q
from loanlens.plans.sql_text import clean_decimal, parse_date, trunc_int, valid_id
from loanlens.sources.tables import SOURCE_TABLES, read_table

DEFAULT_AS_OF = "2025-06-01"


def parse_dates_multi(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every distinct raw date string of the sources, parsed under both formats, with validity."""
    raws = [read_table(spark, root, "loan_daily").select(F.col("snapshot_date").alias("raw")),
            read_table(spark, root, "loan_daily").select(F.col("loan_start_date").alias("raw"))]
    for t in SOURCE_TABLES[1:]:
        raws.append(read_table(spark, root, t).select(F.col("snapshot_date").alias("raw")))
    distinct = reduce(DataFrame.unionByName, raws).filter(F.col("raw").isNotNull()).distinct()
    multi = parse_date_multi("raw")
    return distinct.select("raw", parse_dmy4("raw").alias("date_dmy4"), multi.alias("date_multi"),
                           in_valid_window(multi, as_of).alias("valid"))


PARSE_DATES_MULTI_SQL = f"""
WITH raws AS (
    SELECT snapshot_date AS raw FROM loan_daily UNION SELECT loan_start_date FROM loan_daily
    UNION SELECT snapshot_date FROM customer_attributes UNION SELECT snapshot_date FROM customer_financials
    UNION SELECT snapshot_date FROM customer_clickstream)
SELECT raw,
       CASE WHEN regexp_matches(raw, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$')
            THEN try_strptime(split_part(raw, '/', 3) || '-' || split_part(raw, '/', 2) || '-'
                              || split_part(raw, '/', 1), '%Y-%m-%d')::DATE END AS date_dmy4,
       {parse_date('raw')} AS date_multi,
       coalesce({parse_date('raw')} BETWEEN DATE '2020-01-01' AND DATE '2025-06-01', false) AS valid
FROM raws WHERE raw IS NOT NULL
"""


def clean_numeric_audited(spark: SparkSession, root: str) -> DataFrame:
    """Numeric text of bureau rows cleaned, the raw text kept beside each number."""
    fin = read_table(spark, root, "customer_financials")
    cols = B.AUDITED_NUMERIC_COLUMNS
    out = B.clean_numeric_audited(fin)
    return out.select("Customer_ID", "snapshot_date", *cols, *[f"{c}_original" for c in cols])


CLEAN_NUMERIC_AUDITED_SQL = "SELECT Customer_ID, snapshot_date, " + ", ".join(
    (trunc_int(clean_decimal(c)) if c in B.AUDITED_INT_COLUMNS else clean_decimal(c)) + f" AS {c}"
    for c in B.AUDITED_NUMERIC_COLUMNS) + ", " + ", ".join(
    f"{c} AS {c}_original" for c in B.AUDITED_NUMERIC_COLUMNS) + " FROM customer_financials"


def clean_numeric_strict(spark: SparkSession, root: str) -> DataFrame:
    """Legacy unsigned integer and decimal cleaners over bureau text."""
    return B.clean_numeric_strict(read_table(spark, root, "customer_financials"))


def _unsigned_int_sql(c):
    d = f"regexp_replace({c}, '[^0-9]', '', 'g')"
    return f"CASE WHEN length({d}) BETWEEN 1 AND 10 THEN try_cast({d} AS INTEGER) END"


def _unsigned_dec_sql(c):
    d = f"regexp_replace({c}, '[^0-9.]', '', 'g')"
    return (f"CASE WHEN regexp_matches({d}, '^([0-9]+\\.?[0-9]*|\\.[0-9]+)$') "
            f"THEN try_cast({d} AS DOUBLE) END")


CLEAN_NUMERIC_STRICT_SQL = f"""
SELECT Customer_ID, snapshot_date, {_unsigned_int_sql('Num_of_Loan')} AS num_of_loan,
       {_unsigned_int_sql('Num_of_Delayed_Payment')} AS num_delayed,
       {_unsigned_dec_sql('Outstanding_Debt')} AS outstanding_debt,
       {_unsigned_dec_sql('Annual_Income')} AS annual_income,
       {_unsigned_dec_sql('Changed_Credit_Limit')} AS changed_credit_limit
FROM customer_financials
"""


def clean_categories(spark: SparkSession, root: str) -> DataFrame:
    """Placeholder tokens to NULL; case and spacing normalised in categorical bureau columns."""
    fin = read_table(spark, root, "customer_financials")
    return B.clean_categories(fin).select("Customer_ID", "snapshot_date", "Credit_Mix",
                                          "Payment_of_Min_Amount", "Payment_Behaviour",
                                          "Type_of_Loan")


def _cat_sql(c):
    return (f"CASE WHEN trim({c}) IN ('_______', '_', 'NM', '!@9#%8') THEN NULL "
            f"ELSE upper(trim({c})) END AS {c}")


CLEAN_CATEGORIES_SQL = f"""
SELECT Customer_ID, snapshot_date, {_cat_sql('Credit_Mix')}, {_cat_sql('Payment_of_Min_Amount')},
       {_cat_sql('Payment_Behaviour')}, nullif(trim(Type_of_Loan), '') AS Type_of_Loan
FROM customer_financials
"""


def credit_history_months(spark: SparkSession, root: str) -> DataFrame:
    """Months of credit history per distinct duration text, under both conventions."""
    fin = read_table(spark, root, "customer_financials").select("Credit_History_Age").distinct()
    months_b = duration_months("Credit_History_Age", singular=True)
    return fin.select("Credit_History_Age",
                      duration_months("Credit_History_Age", singular=False,
                                      null_as_zero=True).alias("months_a"),
                      months_b.alias("months_b"),
                      in_range(months_b, 0, 600).alias("valid_b"))


def _dur_sql(pattern):
    e = f"regexp_extract(Credit_History_Age, '{pattern}', 1)"
    return f"coalesce(CASE WHEN length({e}) BETWEEN 1 AND 9 THEN CAST({e} AS INTEGER) END, 0)"


CREDIT_HISTORY_MONTHS_SQL = f"""
SELECT Credit_History_Age,
       CASE WHEN Credit_History_Age IS NULL THEN 0
            ELSE {_dur_sql('([0-9]+)\\s+Years')} * 12 + {_dur_sql('([0-9]+)\\s+Months')} END AS months_a,
       CASE WHEN Credit_History_Age IS NOT NULL
            THEN {_dur_sql('([0-9]+)\\s+Years?')} * 12 + {_dur_sql('([0-9]+)\\s+Months?')} END AS months_b,
       coalesce(CASE WHEN Credit_History_Age IS NOT NULL
            THEN {_dur_sql('([0-9]+)\\s+Years?')} * 12 + {_dur_sql('([0-9]+)\\s+Months?')} END
            BETWEEN 0 AND 600, false) AS valid_b
FROM (SELECT DISTINCT Credit_History_Age FROM customer_financials)
"""


def validate_customer_ids(spark: SparkSession, root: str) -> DataFrame:
    """Customer id format failures per source table."""
    return Q.customer_id_summary({t: read_table(spark, root, t).select("Customer_ID")
                                  for t in SOURCE_TABLES})


VALIDATE_CUSTOMER_IDS_SQL = " UNION ALL ".join(f"""
SELECT '{t}' AS table_name, count(*) AS rows, count(*) FILTER (WHERE NOT {valid_id()}) AS invalid_rows,
       count(DISTINCT Customer_ID) FILTER (WHERE NOT {valid_id()}) AS distinct_invalid FROM {t}"""
                                               for t in SOURCE_TABLES)


def quarantine_income_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Bureau rows tagged with their first failing hard income or salary bound."""
    fin = read_table(spark, root, "customer_financials")
    return Q.income_quarantine(fin).select("Customer_ID", "snapshot_date", "income",
                                           "Monthly_Inhand_Salary", "rule", "quarantined",
                                           "valid_income_soft")


QUARANTINE_INCOME_OUTLIERS_SQL = f"""
SELECT Customer_ID, snapshot_date, income, Monthly_Inhand_Salary,
       CASE WHEN income NOT BETWEEN 1000 AND 10000000 THEN 'Annual_Income'
            WHEN Monthly_Inhand_Salary NOT BETWEEN 100 AND 1000000 THEN 'Monthly_Inhand_Salary' END AS rule,
       coalesce(income NOT BETWEEN 1000 AND 10000000, false)
         OR coalesce(Monthly_Inhand_Salary NOT BETWEEN 100 AND 1000000, false) AS quarantined,
       coalesce(income BETWEEN 10000 AND 10000000, false) AS valid_income_soft
FROM (SELECT *, {clean_decimal('Annual_Income')} AS income FROM customer_financials)
"""


def flagged_customer_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of customers with a legacy data-quality issue in any source."""
    per_customer = Q.flagged_customers([
        (read_table(spark, root, "customer_attributes"), Q.attribute_issue()),
        (read_table(spark, root, "customer_financials"), Q.financial_issue()),
        (read_table(spark, root, "loan_daily"), Q.ledger_issue()),
    ])
    return Q.flagged_rate(per_customer)


FLAGGED_CUSTOMER_RATE_SQL = f"""
WITH flags AS (
    SELECT Customer_ID,
           coalesce(try_cast(nullif(regexp_replace(Age, '[^0-9]', '', 'g'), '') AS BIGINT)
                    NOT BETWEEN 18 AND 100, false)
           OR NOT coalesce(regexp_matches(trim(SSN), '^[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}$'), false) AS issue
    FROM customer_attributes
    UNION ALL
    SELECT Customer_ID, coalesce({clean_decimal('Annual_Income')} < 0, false)
           OR coalesce(Monthly_Inhand_Salary < 0, false) OR coalesce({clean_decimal('Outstanding_Debt')} < 0, false)
    FROM customer_financials
    UNION ALL
    SELECT Customer_ID, coalesce(loan_amt < 0, false) OR coalesce(due_amt < 0, false)
           OR coalesce(paid_amt < 0, false) OR coalesce(overdue_amt < 0, false)
    FROM loan_daily),
per AS (SELECT Customer_ID, bool_or(issue) AS issue FROM flags GROUP BY Customer_ID)
SELECT count(*) FILTER (WHERE issue) AS flagged_customers, count(*) AS total_customers,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE issue) / count(*) ELSE 0 END AS flagged_pct
FROM per
"""


def age_outlier_replacement(spark: SparkSession, root: str) -> DataFrame:
    """Ages parsed, flagged outside 18-100 and impossible values replaced, per customer version."""
    attrs = read_table(spark, root, "customer_attributes")
    age = clean_int("Age")
    return attrs.select(
        "Customer_ID", "snapshot_date", F.col("Age").alias("Age_original"), age.alias("Age"),
    ).select("*", in_range("Age", *Q.ADULT_AGE).alias("valid_age"),
             F.when(F.col("Age") < 0, 18).when(F.col("Age") > 150, 65)
             .otherwise(F.col("Age")).alias("Age_capped"))


AGE_OUTLIER_REPLACEMENT_SQL = f"""
SELECT Customer_ID, snapshot_date, Age_original, Age, coalesce(Age BETWEEN 18 AND 100, false) AS valid_age,
       CASE WHEN Age < 0 THEN 18 WHEN Age > 150 THEN 65 ELSE Age END AS Age_capped
FROM (SELECT Customer_ID, snapshot_date, Age AS Age_original, {trunc_int(clean_decimal('Age'))} AS Age
      FROM customer_attributes)
"""


def affordability_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Debt-to-income, savings ratio, monthly surplus and debt to annual income per bureau row."""
    fin = read_table(spark, root, "customer_financials")
    return B.affordability_ratios(fin).select("Customer_ID", "snapshot_date", "DTI",
                                              "Savings_Ratio", "Monthly_Surplus",
                                              "Debt_to_Annual_Income")


AFFORDABILITY_RATIOS_SQL = f"""
SELECT Customer_ID, snapshot_date,
       CASE WHEN Monthly_Inhand_Salary <> 0 THEN Total_EMI_per_month / Monthly_Inhand_Salary END AS DTI,
       CASE WHEN Monthly_Inhand_Salary <> 0 THEN {clean_decimal('Amount_invested_monthly')} / Monthly_Inhand_Salary END
           AS Savings_Ratio,
       Monthly_Inhand_Salary - Total_EMI_per_month - {clean_decimal('Amount_invested_monthly')} AS Monthly_Surplus,
       CASE WHEN {clean_decimal('Annual_Income')} <> 0
            THEN {clean_decimal('Outstanding_Debt')} / {clean_decimal('Annual_Income')} END AS Debt_to_Annual_Income
FROM customer_financials
"""


def credit_capacity_features(spark: SparkSession, root: str) -> DataFrame:
    """Product counts, guarded credit ratios and repayment features per bureau row."""
    fin = read_table(spark, root, "customer_financials")
    return B.credit_capacity_features(fin).select(
        "Customer_ID", "snapshot_date", "Num_Fin_Pdts", "Loans_per_Credit_Item", "Debt_to_Salary",
        "EMI_to_Salary", "Repayment_Ability", "Loan_Extent")


CREDIT_CAPACITY_FEATURES_SQL = f"""
SELECT Customer_ID, snapshot_date,
       CASE WHEN NOT (Num_Bank_Accounts IS NULL AND Num_Credit_Card IS NULL AND loans IS NULL)
            THEN CAST(coalesce(Num_Bank_Accounts, 0) + coalesce(Num_Credit_Card, 0) + coalesce(loans, 0) AS INTEGER)
       END AS Num_Fin_Pdts,
       CASE WHEN coalesce(Num_Bank_Accounts, 0) + coalesce(Num_Credit_Card, 0) > 0
            THEN loans / (coalesce(Num_Bank_Accounts, 0) + coalesce(Num_Credit_Card, 0)) END AS Loans_per_Credit_Item,
       CASE WHEN Monthly_Inhand_Salary > 0 THEN debt / Monthly_Inhand_Salary END AS Debt_to_Salary,
       CASE WHEN Monthly_Inhand_Salary > 0 THEN emi / Monthly_Inhand_Salary END AS EMI_to_Salary,
       Monthly_Inhand_Salary - emi AS Repayment_Ability,
       CASE WHEN CAST(Delay_from_due_date AS BIGINT) * loans BETWEEN -2147483648 AND 2147483647
            THEN CAST(Delay_from_due_date AS BIGINT) * loans END AS Loan_Extent
FROM (SELECT *, {trunc_int(clean_decimal('Num_of_Loan'))} AS loans, {clean_decimal('Outstanding_Debt')} AS debt,
             CASE WHEN Total_EMI_per_month < 0 THEN 0.0 ELSE Total_EMI_per_month END AS emi
      FROM customer_financials)
"""


def loan_type_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Product names found in loan-type lists, with how many records mention each."""
    return B.loan_type_vocabulary(read_table(spark, root, "customer_financials"))


LOAN_TYPE_PIECES_SQL = """
pieces AS (
    SELECT rid, trim(p) AS token
    FROM (SELECT row_number() OVER () AS rid, Type_of_Loan FROM customer_financials
          WHERE Type_of_Loan IS NOT NULL),
         unnest(regexp_split_to_array(Type_of_Loan, ',| and ')) AS u(p)
)"""

LOAN_TYPE_VOCABULARY_SQL = f"""
WITH {LOAN_TYPE_PIECES_SQL}
SELECT token, count(DISTINCT rid) AS records FROM pieces
WHERE contains(token, 'Loan') AND token <> '' AND token <> 'Not Specified'
GROUP BY token
"""


def loan_type_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Indicator per distinct loan-type list and vocabulary token."""
    fin = read_table(spark, root, "customer_financials")
    return B.loan_type_indicators(fin, B.fitted_vocabulary(fin))


LOAN_TYPE_INDICATORS_SQL = f"""
WITH {LOAN_TYPE_PIECES_SQL},
vocab AS (SELECT DISTINCT token FROM pieces
          WHERE contains(token, 'Loan') AND token <> '' AND token <> 'Not Specified'),
lists AS (SELECT DISTINCT Type_of_Loan FROM customer_financials WHERE Type_of_Loan IS NOT NULL)
SELECT Type_of_Loan, 'has_' || replace(replace(lower(token), ' ', '_'), '-', '_') AS feature,
       CAST(regexp_matches(Type_of_Loan, '(^|[^A-Za-z0-9_])' || regexp_escape(token) || '($|[^A-Za-z0-9_])')
            AS INTEGER) AS flag,
       CAST(trim(Type_of_Loan) <> '' AND trim(Type_of_Loan) <> 'Not Specified' AS INTEGER) AS has_any_loan
FROM lists, vocab
"""


def bureau_category_encodings(spark: SparkSession, root: str) -> DataFrame:
    """Payment behaviour decomposed; minimum-payment and credit-mix categories one-hot encoded."""
    fin = read_table(spark, root, "customer_financials")
    return B.category_encodings(fin).select(
        "Customer_ID", "snapshot_date", "spending_level", "value_size", "payment_min_yes",
        "payment_min_nm", "credit_mix_good", "credit_mix_standard", "credit_mix_bad")


BUREAU_CATEGORY_ENCODINGS_SQL = """
SELECT Customer_ID, snapshot_date,
       coalesce(CAST(contains(upper(trim(Payment_Behaviour)), 'HIGH_SPENT') AS INTEGER), 0) AS spending_level,
       CASE WHEN contains(upper(trim(Payment_Behaviour)), 'LARGE') THEN 2
            WHEN contains(upper(trim(Payment_Behaviour)), 'MEDIUM') THEN 1 ELSE 0 END AS value_size,
       coalesce(CAST(upper(trim(Payment_of_Min_Amount)) = 'YES' AS INTEGER), 0) AS payment_min_yes,
       coalesce(CAST(upper(trim(Payment_of_Min_Amount)) = 'NM' AS INTEGER), 0) AS payment_min_nm,
       coalesce(CAST(upper(trim(Credit_Mix)) = 'GOOD' AS INTEGER), 0) AS credit_mix_good,
       coalesce(CAST(upper(trim(Credit_Mix)) = 'STANDARD' AS INTEGER), 0) AS credit_mix_standard,
       coalesce(CAST(upper(trim(Credit_Mix)) = 'BAD' AS INTEGER), 0) AS credit_mix_bad
FROM customer_financials
"""


def occupation_pmet_flag(spark: SparkSession, root: str) -> DataFrame:
    """Professional, managerial, executive and technical occupation flag per customer version."""
    attrs = read_table(spark, root, "customer_attributes")
    return attrs.select("Customer_ID", "snapshot_date", "Occupation",
                        B.pmet_flag("Occupation").alias("is_PMET"))


OCCUPATION_PMET_FLAG_SQL = """
SELECT Customer_ID, snapshot_date, Occupation,
       coalesce(CAST(lower(trim(Occupation)) IN ('lawyer', 'doctor', 'accountant', 'manager', 'scientist',
           'architect', 'teacher', 'engineer', 'developer', 'media_manager', 'journalist') AS INTEGER), 0) AS is_PMET
FROM customer_attributes
"""


def approx_median_fill(spark: SparkSession, root: str) -> DataFrame:
    """Approximate medians of fifteen bureau columns over all versions (for NULL filling)."""
    fin = B.numeric_bureau_columns(read_table(spark, root, "customer_financials"))
    return B.approx_medians(fin)


def category_codes(spark: SparkSession, root: str) -> DataFrame:
    """Sorted integer codes of occupation levels, with `Unknown` for missing and unseen values."""
    from loanlens.operators.modeling import fit_category_codes
    return fit_category_codes(read_table(spark, root, "customer_attributes"), "Occupation")


CATEGORY_CODES_SQL = """
WITH lv AS (SELECT coalesce(upper(trim(Occupation)), 'Unknown') AS level, count(*) AS rows
            FROM customer_attributes GROUP BY 1
            UNION ALL SELECT 'Unknown', 0),
agg AS (SELECT level, sum(rows) AS rows FROM lv GROUP BY level)
SELECT level, CAST(row_number() OVER (ORDER BY level COLLATE C) - 1 AS INTEGER) AS code, rows FROM agg
"""


def raw_table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per table and column: Spark type, row count and NULL count."""
    from loanlens.sources.profile import profile_tables
    names = SOURCE_TABLES + ["loan_scores"]
    return profile_tables({t: read_table(spark, root, t) for t in names})


RAW_TABLE_PROFILE_SQL = " UNION ALL ".join(f"""
SELECT '{t}' AS table_name, u.column_name,
       CASE c.data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
            WHEN 'DATE' THEN 'date' WHEN 'BIGINT' THEN 'bigint' WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(c.data_type) END AS data_type,
       (SELECT count(*) FROM {t}) AS rows, (SELECT count(*) FROM {t}) - u.nonnull AS nulls
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM {t}) ON COLUMNS(*) INTO NAME column_name VALUE nonnull) u
JOIN information_schema.columns c ON c.table_name = '{t}' AND c.column_name = u.column_name"""
                                       for t in SOURCE_TABLES + ["loan_scores"])
