"""Bureau (customer financials) cleaning, ratios and encodings.

All operators are row-wise projections, so they fuse into one whole-stage-codegen span after
the Parquet scan. The only aggregations are the loan-type vocabulary and the fitted medians,
both of which return a bounded number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.numbers import (clean_decimal, clean_int, guarded_divide, safe_divide,
                                        unsigned_decimal, unsigned_int)
from loanlens.functions.text import CATEGORY_PLACEHOLDERS, clean_category, trim_or_null

# Text columns of the bureau extract that hold numbers, and the ones read as integers.
AUDITED_NUMERIC_COLUMNS = ["Annual_Income", "Num_of_Loan", "Num_of_Delayed_Payment",
                           "Changed_Credit_Limit", "Outstanding_Debt", "Amount_invested_monthly",
                           "Monthly_Balance"]
AUDITED_INT_COLUMNS = ["Num_of_Loan", "Num_of_Delayed_Payment"]
# Categorical bureau columns that may carry placeholder tokens.
CATEGORICAL_COLUMNS = ["Credit_Mix", "Payment_of_Min_Amount", "Payment_Behaviour"]
# Occupations counted as professional, managerial, executive or technical (lower case).
PMET_OCCUPATIONS = ["lawyer", "doctor", "accountant", "manager", "scientist", "architect",
                    "teacher", "engineer", "developer", "media_manager", "journalist"]
# Bureau columns imputed with approximate medians in the full-refresh modelling table.
APPROX_MEDIAN_COLUMNS = ["Monthly_Inhand_Salary", "Num_Bank_Accounts", "Num_Credit_Card",
                         "Interest_Rate", "Num_Credit_Inquiries", "Credit_Utilization_Ratio",
                         "Total_EMI_per_month", "Delay_from_due_date", "Annual_Income",
                         "Outstanding_Debt", "Amount_invested_monthly", "Monthly_Balance",
                         "Num_of_Loan", "Num_of_Delayed_Payment", "Changed_Credit_Limit"]
# Of those, the columns stored as text that need cleaning first.
TEXT_NUMERIC_COLUMNS = {"Annual_Income", "Outstanding_Debt", "Amount_invested_monthly",
                        "Monthly_Balance", "Num_of_Loan", "Num_of_Delayed_Payment",
                        "Changed_Credit_Limit"}


def clean_numeric_audited(df: DataFrame, columns=AUDITED_NUMERIC_COLUMNS,
                          int_columns=AUDITED_INT_COLUMNS) -> DataFrame:
    """Clean numeric text columns, keeping the raw text in `<col>_original`.

    The numbers come out of a one-element array, as later filters on them would otherwise repeat the
    cleaning for each comparison.
    """
    numbers = F.struct(*[(clean_int(c) if c in int_columns else clean_decimal(c)).alias(c) for c in columns])
    out = {f"{c}_original": F.col(c) for c in columns} | {c: F.col(f"_numbers.{c}") for c in columns}
    return df.select("*", F.explode(F.array(numbers)).alias("_numbers")).withColumns(out).drop("_numbers")


def clean_numeric_strict(df: DataFrame) -> DataFrame:
    """Legacy digit-stripping cleaners of the full-refresh pipeline."""
    return df.select(
        "Customer_ID", "snapshot_date",
        unsigned_int("Num_of_Loan").alias("num_of_loan"),
        unsigned_int("Num_of_Delayed_Payment").alias("num_delayed"),
        unsigned_decimal("Outstanding_Debt").alias("outstanding_debt"),
        unsigned_decimal("Annual_Income").alias("annual_income"),
        unsigned_decimal("Changed_Credit_Limit").alias("changed_credit_limit"),
    )


def clean_categories(df: DataFrame, columns=CATEGORICAL_COLUMNS,
                     tokens=CATEGORY_PLACEHOLDERS) -> DataFrame:
    """Placeholders to NULL and upper-case/trim the categorical columns; trim the loan-type list."""
    out = {c: clean_category(c, tokens) for c in columns}
    out["Type_of_Loan"] = trim_or_null("Type_of_Loan")
    return df.withColumns(out)


def affordability_ratios(df: DataFrame) -> DataFrame:
    """DTI, savings ratio, monthly surplus and debt to annual income (zero divisor gives NULL)."""
    salary = F.col("Monthly_Inhand_Salary")
    emi = F.col("Total_EMI_per_month")
    invested = clean_decimal("Amount_invested_monthly")
    return df.withColumns({
        "DTI": safe_divide(emi, salary),
        "Savings_Ratio": safe_divide(invested, salary),
        "Monthly_Surplus": salary - emi - invested,
        "Debt_to_Annual_Income": safe_divide(clean_decimal("Outstanding_Debt"),
                                             clean_decimal("Annual_Income")),
    })


def credit_capacity_features(df: DataFrame, cleaned: bool = False) -> DataFrame:
    """Product count, guarded credit ratios and repayment features per bureau record.

    With `cleaned`, loan count and debt are already numeric (see `clean_numeric_audited`).
    """
    loans = F.col("Num_of_Loan") if cleaned else clean_int("Num_of_Loan")
    debt = F.col("Outstanding_Debt") if cleaned else clean_decimal("Outstanding_Debt")
    salary = F.col("Monthly_Inhand_Salary")
    emi = F.greatest(F.col("Total_EMI_per_month"), F.lit(0.0))
    emi = F.when(F.col("Total_EMI_per_month").isNotNull(), emi)
    accounts, cards = F.col("Num_Bank_Accounts"), F.col("Num_Credit_Card")
    all_null = accounts.isNull() & cards.isNull() & loans.isNull()
    credit_items = F.try_add(F.coalesce(accounts, F.lit(0)), F.coalesce(cards, F.lit(0)))
    products = F.try_add(credit_items, F.coalesce(loans, F.lit(0)))
    return df.withColumns({
        "Num_Fin_Pdts": F.when(~all_null, products),
        "Loans_per_Credit_Item": guarded_divide(loans, credit_items),
        "Debt_to_Salary": guarded_divide(debt, salary),
        "EMI_to_Salary": guarded_divide(emi, salary),
        "Repayment_Ability": salary - emi,
        "Loan_Extent": F.try_multiply(F.col("Delay_from_due_date"), loans),
    })


def category_encodings(df: DataFrame) -> DataFrame:
    """Spending level and value size from payment behaviour; one-hot min-payment and credit mix."""
    behaviour = F.upper(F.trim(F.col("Payment_Behaviour")))
    minimum = F.upper(F.trim(F.col("Payment_of_Min_Amount")))
    mix = F.upper(F.trim(F.col("Credit_Mix")))

    def flag(cond):
        return F.coalesce(cond.cast("int"), F.lit(0))

    return df.withColumns({
        "spending_level": flag(behaviour.contains("HIGH_SPENT")),
        "value_size": F.when(behaviour.contains("LARGE"), 2)
                       .when(behaviour.contains("MEDIUM"), 1).otherwise(0),
        "payment_min_yes": flag(minimum == "YES"),
        "payment_min_nm": flag(minimum == "NM"),
        "credit_mix_good": flag(mix == "GOOD"),
        "credit_mix_standard": flag(mix == "STANDARD"),
        "credit_mix_bad": flag(mix == "BAD"),
    })


def pmet_flag(occupation="Occupation", occupations=PMET_OCCUPATIONS):
    """1 for a professional, managerial, executive or technical occupation, else 0."""
    return F.coalesce(F.lower(F.trim(F.col(occupation))).isin(list(occupations)).cast("int"),
                      F.lit(0))


def loan_type_pieces(col="Type_of_Loan"):
    """Product names of a loan-type list: split on commas and ' and ', trimmed, containing 'Loan'."""
    pieces = F.transform(F.split(F.col(col), r",| and "), lambda p: F.trim(p))
    return F.array_distinct(F.filter(
        pieces, lambda p: p.contains("Loan") & (p != "") & (p != "Not Specified")))


def loan_type_vocabulary(df: DataFrame, col="Type_of_Loan") -> DataFrame:
    """Distinct product names with the number of records that mention each.

    Lists repeat heavily, so they are counted once per distinct text first (partial
    aggregation before the shuffle) and only the distinct lists are split.
    """
    lists = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    tokens = lists.select(F.explode(loan_type_pieces(col)).alias("token"), "n")
    return tokens.groupBy("token").agg(F.sum("n").alias("records"))


def token_pattern(token: str) -> str:
    """Java regex matching `token` literally, not preceded or followed by a word character."""
    return r"(?<![A-Za-z0-9_])\Q" + token.replace(r"\E", r"\E\\E\Q") + r"\E(?![A-Za-z0-9_])"


def feature_name(token: str) -> str:
    return "has_" + token.lower().replace(" ", "_").replace("-", "_")


def loan_type_flags(col, vocabulary):
    """Array of (feature, flag) structs for a fitted vocabulary, built as literal expressions."""
    return F.array(*[F.struct(F.lit(feature_name(t)).alias("feature"),
                              F.coalesce(F.col(col).rlike(token_pattern(t)).cast("int"),
                                         F.lit(0)).alias("flag"))
                     for t in vocabulary])


def has_any_loan(col="Type_of_Loan"):
    t = F.trim(F.col(col))
    return F.coalesce(((t != "") & (t != "Not Specified")).cast("int"), F.lit(0))


def fitted_vocabulary(df: DataFrame, col="Type_of_Loan") -> list[str]:
    """Sorted product names. Each becomes a column of the encoded table, so they are brought to the
    driver like any other part of its schema."""
    return [r.token for r in loan_type_vocabulary(df, col).select("token").orderBy("token").collect()]


def loan_type_indicators(df: DataFrame, vocabulary, col="Type_of_Loan") -> DataFrame:
    """One row per distinct non-NULL list and vocabulary token with the indicator flag."""
    lists = df.select(col).filter(F.col(col).isNotNull()).distinct()
    return (lists.select(col, F.explode(loan_type_flags(col, vocabulary)).alias("f"),
                         has_any_loan(col).alias("has_any_loan"))
            .select(col, "f.feature", "f.flag", "has_any_loan"))


def with_loan_type_columns(df: DataFrame, vocabulary, col="Type_of_Loan") -> DataFrame:
    """Wide one-hot columns `has_<token>` plus `has_any_loan`, for a frozen vocabulary.

    Tokens that differ only in case, spaces or hyphens share a column, which is 1 if any occurs.
    """
    found: dict[str, Column] = {}
    for t in vocabulary:
        # The plain search is fast and spares most texts the pattern.
        has = F.col(col).contains(t) & F.col(col).rlike(token_pattern(t))
        found[feature_name(t)] = found[feature_name(t)] | has if feature_name(t) in found else has
    cols = {name: F.coalesce(has.cast("int"), F.lit(0)) for name, has in found.items()}
    cols["has_any_loan"] = has_any_loan(col)
    return df.withColumns(cols)


def numeric_bureau_columns(df: DataFrame, columns=APPROX_MEDIAN_COLUMNS) -> DataFrame:
    """The imputed bureau columns as doubles (text ones cleaned first)."""
    return df.withColumns({c: (clean_decimal(c) if c in TEXT_NUMERIC_COLUMNS
                               else F.col(c).cast("double")) for c in columns})


def approx_medians(df: DataFrame, columns=APPROX_MEDIAN_COLUMNS,
                   accuracy: int = 100) -> DataFrame:
    """Approximate median (rank error within n / accuracy) and non-NULL count per column.

    One pass: every column's quantile sketch is built in the same aggregate, merged map-side,
    and the single result row is unpivoted to one row per column.
    """
    aggs = []
    for c in columns:
        aggs.append(F.percentile_approx(F.col(c), 0.5, accuracy).cast("double").alias(f"m__{c}"))
        aggs.append(F.count(F.col(c)).alias(f"n__{c}"))
    one = df.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"m__{c}").alias("median"),
                               F.col(f"n__{c}").alias("n")) for c in columns])
    return one.select(F.inline(pairs))


def fill_with(df: DataFrame, values: dict) -> DataFrame:
    """Replace NULLs of each column by a fitted value (a small dict brought to the driver)."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()
                           if v is not None})
