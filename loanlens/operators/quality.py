"""Data-quality operators: rule checks, invalid-value policies, quarantine and customer purges."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.numbers import clean_decimal, unsigned_int
from loanlens.functions.rules import (SSN_PATTERN, definite, first_failing,
                                      outside, valid_customer_id)

# Hard bounds outside which a bureau row is quarantined, tested in this order.
INCOME_HARD_BOUNDS = (1_000.0, 10_000_000.0)
SALARY_HARD_BOUNDS = (100.0, 1_000_000.0)
# Soft (plausibility) bounds, flagged only.
INCOME_SOFT_BOUNDS = (10_000.0, 10_000_000.0)
SALARY_SOFT_BOUNDS = (1_000.0, 100_000.0)
# Adult age range.
ADULT_AGE = (18, 100)


def customer_id_summary(tables: dict, id_col: str = "Customer_ID") -> DataFrame:
    """Per table: rows, rows with a malformed or NULL id, distinct malformed non-NULL ids."""
    parts = []
    for name, df in tables.items():
        bad = ~valid_customer_id(id_col)
        parts.append(df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(bad).alias("invalid_rows"),
            F.count_distinct(F.when(bad, F.col(id_col))).alias("distinct_invalid"),
        ).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)


def handle_invalid(df: DataFrame, column: str, valid: Column, policy: str, default=None):
    """Apply an invalid-value policy to `column` given a validity condition.

    Policies: `drop` removes the row, `flag` only records the flag, `default` replaces the value
    (a no-op without a default), `null` sets it NULL, `quarantine` moves the row out.
    Returns (kept, rejected); `rejected` is None except for `drop` and `quarantine`.
    A NULL condition counts as invalid, so kept + rejected always equals the input.
    """
    flag = f"valid_{column}"
    df = df.withColumn(flag, definite(valid))
    if policy == "flag":
        return df, None
    if policy == "default":
        if default is None:
            return df, None
        return df.withColumn(column, F.when(F.col(flag), F.col(column)).otherwise(F.lit(default))), None
    if policy == "null":
        return df.withColumn(column, F.when(F.col(flag), F.col(column))), None
    if policy in ("drop", "quarantine"):
        return df.filter(F.col(flag)), df.filter(~F.col(flag))
    raise ValueError(f"unknown policy {policy!r}")


def income_quarantine(df: DataFrame, cleaned: bool = False) -> DataFrame:
    """Tag each bureau row with its first failing hard bound (income, then salary).

    NULL values never fail. Adds `income`, `rule`, `quarantined` and `valid_income_soft`.
    With `cleaned`, `Annual_Income` is already numeric.
    """
    income = F.col("Annual_Income") if cleaned else clean_decimal("Annual_Income")
    salary = F.col("Monthly_Inhand_Salary")
    rule = first_failing([
        ("Annual_Income", outside(income, *INCOME_HARD_BOUNDS)),
        ("Monthly_Inhand_Salary", outside(salary, *SALARY_HARD_BOUNDS)),
    ])
    return (df.withColumn("income", income)
            .withColumn("rule", rule)
            .withColumn("quarantined", F.col("rule").isNotNull())
            .withColumn("valid_income_soft",
                        definite(F.col("income").between(*INCOME_SOFT_BOUNDS))))


def split_quarantine(tagged: DataFrame):
    """(kept, quarantined) of a frame tagged with `rule`."""
    return tagged.filter(F.col("rule").isNull()), tagged.filter(F.col("rule").isNotNull())


def attribute_issue(age="Age", ssn="SSN", null_age_is_issue: bool = False) -> Column:
    """Legacy attribute issue: digits-only age outside 18-100, or malformed or NULL SSN."""
    age_num = unsigned_int(age)
    age_bad = ~age_num.between(*ADULT_AGE)
    age_bad = F.coalesce(age_bad, F.lit(null_age_is_issue))
    ssn_bad = ~definite(F.trim(F.col(ssn)).rlike(SSN_PATTERN))
    return age_bad | ssn_bad


def financial_issue() -> Column:
    """Legacy bureau issue: negative income, salary or debt after removing decoration."""
    return (definite(clean_decimal("Annual_Income") < 0)
            | definite(F.col("Monthly_Inhand_Salary") < 0)
            | definite(clean_decimal("Outstanding_Debt") < 0))


def ledger_issue() -> Column:
    """Legacy ledger issue: a negative loan, due, paid or overdue amount."""
    return reduce(lambda a, b: a | b,
                  [definite(F.col(c) < 0) for c in ["loan_amt", "due_amt", "paid_amt", "overdue_amt"]])


def flagged_customers(flagged: list) -> DataFrame:
    """Per customer over (df, issue) pairs: whether any row has an issue.

    Each input is reduced per customer map-side before the union is shuffled, so a customer
    with a third of all rows sends one row per task.
    """
    parts = [df.select(F.col("Customer_ID"), issue.cast("int").alias("issue")) for df, issue in flagged]
    union = reduce(DataFrame.unionByName, parts)
    return union.groupBy("Customer_ID").agg(F.max("issue").alias("issue"))


def flagged_rate(per_customer: DataFrame) -> DataFrame:
    """One row: flagged customers, all customers and the flagged percentage (0 when empty)."""
    return per_customer.agg(
        F.count_if(F.col("issue") == 1).alias("flagged_customers"),
        F.count(F.lit(1)).alias("total_customers"),
    ).withColumn("flagged_pct", F.when(F.col("total_customers") > 0,
                                       100.0 * F.col("flagged_customers") / F.col("total_customers"))
                 .otherwise(F.lit(0.0)))


def purge_customers(tables: dict, flagged_ids: DataFrame, key: str = "Customer_ID") -> dict:
    """Anti-join every table against the flagged customer ids."""
    return {name: df.join(flagged_ids.select(key), key, "left_anti") for name, df in tables.items()}
