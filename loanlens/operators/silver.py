"""Silver-layer recipes: typed, validated source tables built from rule specifications.

Each recipe is one projection (plus a filter where rows are dropped), so Catalyst fuses the
casts, cleaners and rule flags into a single codegen stage after the scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from loanlens.functions.dates import in_valid_window, parse_date_multi, to_date_lit
from loanlens.functions.numbers import clean_int, signed_int, unsigned_decimal, unsigned_int
from loanlens.functions.rules import (definite, in_domain, in_range, non_negative, positive,
                                      present, valid_customer_id, valid_ssn)
from loanlens.functions.text import (CATEGORY_PLACEHOLDERS, OCCUPATION_PLACEHOLDERS,
                                     duration_months, null_placeholders, normalize_category)
from loanlens.operators import bureau as B
from loanlens.operators import ledger as L
from loanlens.operators import quality as Q
from loanlens.operators.reuse import shared

SIGNALS = [f"fe_{i}" for i in range(1, 21)]
# Accepted values of the bureau's categorical columns (upper-cased before comparison).
PAYMENT_BEHAVIOURS = [f"{s}_spent_{v}_value_payments" for s in ("High", "Low")
                      for v in ("Small", "Medium", "Large")]
MIN_PAYMENT_VALUES = ["Yes", "No"]
CREDIT_MIX_VALUES = ["Bad", "Good", "Standard"]


def silver_ledger(ledger: DataFrame, snapshot) -> DataFrame:
    """Current ledger rows of one snapshot (or a list of them): valid id, parsed dates, amount
    flags, days past due."""
    snaps = snapshot if isinstance(snapshot, (list, tuple)) else [snapshot]
    cur = L.parse_ledger_dates(L.current_ledger(ledger))
    cur = cur.filter(F.col("snapshot_date").isin([to_date_lit(s) for s in snaps])
                     & valid_customer_id("Customer_ID")
                     & F.col("loan_start_date").isNotNull())
    cur = cur.withColumns({
        "valid_loan_amt": positive("loan_amt"),
        "valid_due_amt": non_negative("due_amt"),
        "valid_paid_amt": non_negative("paid_amt"),
        "valid_overdue_amt": non_negative("overdue_amt"),
        "valid_balance": non_negative("balance"),
    })
    return L.with_days_past_due(cur).select(
        "loan_id", "Customer_ID", "loan_start_date", "tenure", "installment_num", "loan_amt",
        "due_amt", "paid_amt", "overdue_amt", "balance", "snapshot_date", "valid_loan_amt",
        "valid_due_amt", "valid_paid_amt", "valid_overdue_amt", "valid_balance", "mob",
        "installments_missed", "first_missed_date", "dpd")


def _id_and_date(df: DataFrame, as_of) -> dict:
    valid_id = valid_customer_id("Customer_ID")
    parsed = parse_date_multi("snapshot_date")
    valid_date = in_valid_window(parsed, as_of)
    return {
        "valid_customer_id": valid_id,
        "Customer_ID": F.when(valid_id, F.col("Customer_ID")),
        "valid_snapshot_date": valid_date,
        "snapshot_date": F.when(valid_date, parsed),
    }


def silver_clickstream(clicks: DataFrame, as_of) -> DataFrame:
    """Ids and dates nulled when invalid; missing or negative signals set to 0 and flagged."""
    cols = _id_and_date(clicks, as_of)
    for c in SIGNALS:
        cols[f"valid_{c}"] = non_negative(c)
        cols[c] = F.when(non_negative(c), F.col(c)).otherwise(F.lit(0))
    out = clicks.select(*[cols[k].alias(k) for k in cols])
    return out.select("Customer_ID", "valid_customer_id", "snapshot_date", "valid_snapshot_date",
                      *SIGNALS, *[f"valid_{c}" for c in SIGNALS])


def silver_attributes(attrs: DataFrame, as_of) -> DataFrame:
    """Ids and dates checked, age parsed, flagged and outlier-replaced, SSN checked, occupation normalised."""
    cols = _id_and_date(attrs, as_of)
    age = clean_int("Age")
    out = attrs.select(
        cols["Customer_ID"].alias("Customer_ID"), cols["valid_customer_id"].alias("valid_customer_id"),
        "Name", F.col("Age").alias("Age_original"), age.alias("Age"),
        "SSN", valid_ssn("SSN").alias("valid_ssn"),
        normalize_category("Occupation").alias("Occupation"),
        cols["snapshot_date"].alias("snapshot_date"),
        cols["valid_snapshot_date"].alias("valid_snapshot_date"))
    return out.select(
        "Customer_ID", "valid_customer_id", "Name", "Age_original", "Age",
        in_range("Age", *Q.ADULT_AGE).alias("valid_age"),
        F.when(F.col("Age") < 0, 18).when(F.col("Age") > 150, 65).otherwise(F.col("Age")).alias("Age_capped"),
        "SSN", "valid_ssn", "Occupation", "snapshot_date", "valid_snapshot_date")


def silver_financials(fin: DataFrame, as_of, vocabulary) -> tuple[DataFrame, DataFrame]:
    """Typed, validated bureau rows: (kept, quarantined).

    Order of work: numeric text cleaned with audit copies; id and date rules (invalid rows are
    dropped into the quarantine); hard income and salary bounds (quarantine); soft bounds and
    about twenty flag rules; EMI and investment defaulted to 0 when negative or missing; product
    counts, guarded ratios and repayment features; loan-type indicators for a frozen vocabulary;
    credit history in months.
    """
    df = B.clean_numeric_audited(fin)
    id_ok = valid_customer_id("Customer_ID")
    parsed = parse_date_multi("snapshot_date")
    df = df.withColumn("snapshot_date", parsed)
    df = Q.income_quarantine(df, cleaned=True)
    date_ok = in_valid_window(F.col("snapshot_date"), as_of)
    rule = (F.when(~id_ok, F.lit("Customer_ID")).when(~date_ok, F.lit("snapshot_date"))
            .otherwise(F.col("rule")))
    df = df.withColumn("rule", rule).withColumn("quarantined", F.col("rule").isNotNull())
    for c in ("Total_EMI_per_month", "Amount_invested_monthly"):
        df = df.withColumn(c, F.when(non_negative(c), F.col(c)).otherwise(F.lit(0.0)))
    df = df.withColumn("Credit_Mix", null_placeholders(F.col("Credit_Mix"), ["_"]))
    flags = {
        "valid_income_hard": ~definite(F.col("rule") == "Annual_Income"),
        "valid_income": in_range("income", 10_000.0, 10_000_000.0),
        "valid_salary": in_range("Monthly_Inhand_Salary", *Q.SALARY_SOFT_BOUNDS),
        "valid_credit_utilization": in_range("Credit_Utilization_Ratio", 0.0, 1.0),
        "valid_interest_rate": in_range("Interest_Rate", 0.0, 100.0),
        "valid_outstanding_debt": non_negative("Outstanding_Debt"),
        "valid_monthly_balance": non_negative("Monthly_Balance"),
        "valid_payment_behaviour": in_domain("Payment_Behaviour", PAYMENT_BEHAVIOURS),
        "valid_payment_of_min_amount": in_domain("Payment_of_Min_Amount", MIN_PAYMENT_VALUES),
        "valid_credit_mix": in_domain("Credit_Mix", CREDIT_MIX_VALUES),
        "valid_type_of_loan": present("Type_of_Loan", ["Not Specified"]),
    }
    df = df.withColumns(flags)
    df = B.credit_capacity_features(df, cleaned=True)
    df = df.withColumns({
        "valid_num_fin_pdts": non_negative("Num_Fin_Pdts"),
        "valid_loans_per_credit_item": non_negative("Loans_per_Credit_Item"),
        "valid_debt_to_salary": non_negative("Debt_to_Salary"),
        "valid_emi_to_salary": non_negative("EMI_to_Salary"),
        "valid_repayment_ability": definite(F.col("Repayment_Ability").isNotNull()),
        "valid_loan_extent": definite(F.col("Loan_Extent").isNotNull()),
        "Credit_History_Age_Months": duration_months("Credit_History_Age", singular=True),
    })
    df = df.withColumn("valid_credit_history_age", in_range("Credit_History_Age_Months", 0, 600))
    df = B.with_loan_type_columns(df, vocabulary)
    df = df.withColumns({c: normalize_category(c) for c in B.CATEGORICAL_COLUMNS})
    kept = df.filter(~F.col("quarantined")).drop("rule", "quarantined")
    rejected = df.filter(F.col("quarantined"))
    return kept, rejected


def _number(df: DataFrame, name: str, clean_text, kind: str):
    """A column as a number: text is cleaned, a numeric column only cast."""
    text = isinstance(df.schema[name].dataType, StringType)
    return (clean_text(name) if text else F.col(name)).cast(kind).alias(name)


def strict_clean(tables: dict) -> dict:
    """Legacy full-refresh cleaning of the four sources, each row with a 0/1 `data_quality_issue`.

    Numbers delivered as text go through the digit-stripping cleaners, numeric columns keep their
    values; dates are ISO or `d/M/yy`; categorical placeholders become NULL.
    """
    out = {}
    attrs = tables["customer_attributes"]
    out["customer_attributes"] = attrs.select(
        "Customer_ID", "Name", unsigned_int("Age").alias("Age"), F.trim("SSN").alias("SSN"),
        null_placeholders("Occupation", OCCUPATION_PLACEHOLDERS).alias("Occupation"),
        parse_date_multi("snapshot_date").alias("snapshot_date"),
        Q.attribute_issue().cast("int").alias("data_quality_issue"))
    fin = tables["customer_financials"]
    int_cols = ["Num_Bank_Accounts", "Num_Credit_Card", "Num_of_Loan", "Delay_from_due_date",
                "Num_of_Delayed_Payment", "Num_Credit_Inquiries"]
    float_cols = ["Annual_Income", "Monthly_Inhand_Salary", "Interest_Rate", "Changed_Credit_Limit",
                  "Outstanding_Debt", "Credit_Utilization_Ratio", "Total_EMI_per_month",
                  "Amount_invested_monthly", "Monthly_Balance"]
    cats = ["Credit_Mix", "Payment_of_Min_Amount", "Payment_Behaviour"]
    out["customer_financials"] = fin.select(
        "Customer_ID",
        *[_number(fin, c, unsigned_int, "int") for c in int_cols],
        *[_number(fin, c, unsigned_decimal, "double") for c in float_cols],
        *[null_placeholders(c, CATEGORY_PLACEHOLDERS).alias(c) for c in cats],
        "Type_of_Loan", "Credit_History_Age",
        parse_date_multi("snapshot_date").alias("snapshot_date"),
        Q.financial_issue().cast("int").alias("data_quality_issue"))
    led = tables["loan_daily"]
    amounts = ["loan_amt", "due_amt", "paid_amt", "overdue_amt", "balance"]
    out["loan_daily"] = led.select(
        "loan_id", "Customer_ID", parse_date_multi("loan_start_date").alias("loan_start_date"),
        *[_number(led, c, unsigned_int, "int") for c in ("tenure", "installment_num")],
        *[_number(led, c, unsigned_decimal, "double") for c in amounts],
        parse_date_multi("snapshot_date").alias("snapshot_date"),
        Q.ledger_issue().cast("int").alias("data_quality_issue"))
    clicks = tables["customer_clickstream"]
    out["customer_clickstream"] = clicks.select(
        "Customer_ID", *[_number(clicks, c, signed_int, "int") for c in SIGNALS],
        parse_date_multi("snapshot_date").alias("snapshot_date"),
        F.lit(0).alias("data_quality_issue"))
    return out


def strict_refresh(tables: dict) -> dict:
    """Legacy silver layer: clean, flag, and remove every flagged customer from every table."""
    cleaned = strict_clean(tables)
    flagged = Q.flagged_customers([(df, F.col("data_quality_issue") == 1) for df in cleaned.values()])
    flagged_ids = shared(flagged.filter(F.col("issue") == 1).select("Customer_ID"))
    return Q.purge_customers(cleaned, flagged_ids)


def refresh_report(before: dict, after: dict) -> DataFrame:
    """Rows per table before and after a refresh, and how many it removed."""
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows", F.lit(new).alias("new"))
              for new, tables in ((False, before), (True, after)) for name, df in tables.items()]
    rows = lambda new: F.sum(F.when(F.col("new") == new, F.col("rows")))
    return (reduce(DataFrame.unionByName, counts).groupBy("table_name")
            .agg(rows(False).alias("rows_before"), rows(True).alias("rows_after"))
            .withColumn("removed", F.col("rows_before") - F.col("rows_after")))
