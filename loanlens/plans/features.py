"""Gold feature tables: the point-in-time feature store, the legacy modelling table and the
training set that joins features to matured labels."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from loanlens.functions.dates import as_date, to_date_lit
from loanlens.functions.rules import valid_customer_id
from loanlens.functions.text import OCCUPATION_PLACEHOLDERS, duration_months, null_placeholders
from loanlens.functions.numbers import clean_decimal, unsigned_int
from loanlens.operators import bureau as B
from loanlens.operators import ledger as L
from loanlens.operators import silver as S
from loanlens.operators import temporal as T
from loanlens.operators.reuse import shared
from loanlens.plans import history as H
from loanlens.plans.silver import work_dir
from loanlens.plans.sql_text import parse_date
from loanlens.sources import monthly_store
from loanlens.sources.tables import read_table

DEFAULT_AS_OF = "2025-06-01"
DEFAULT_CUTOFF = "2025-01-01"
# Columns that identify a row or carry its label; everything else numeric is a model input.
ID_COLUMNS = ["loan_id", "Customer_ID", "snapshot_date", "feature_snapshot_date", "label",
              "label_def", "split", "feature_date", "prediction_date", "observation_date"]
# Bureau columns carried from the latest version dated on or before the application.
BUREAU_VALUES = ["Annual_Income", "Monthly_Inhand_Salary", "Num_Bank_Accounts", "Num_Credit_Card",
                 "Interest_Rate", "Num_of_Loan", "Delay_from_due_date", "Num_of_Delayed_Payment",
                 "Changed_Credit_Limit", "Num_Credit_Inquiries", "Outstanding_Debt",
                 "Credit_Utilization_Ratio", "Total_EMI_per_month", "Amount_invested_monthly",
                 "Monthly_Balance", "Credit_History_Age_Months", "Num_Fin_Pdts",
                 "Loans_per_Credit_Item", "Debt_to_Salary", "EMI_to_Salary", "Repayment_Ability",
                 "Loan_Extent", "Credit_Mix", "Payment_of_Min_Amount", "Payment_Behaviour"]
# The fifteen inputs of the legacy full-refresh model.
STRICT_FEATURES = ["Credit_History_Months", "Credit_Mix", "Age", "Monthly_Inhand_Salary",
                   "Occupation", "loan_amt", "tenure", "Interest_Rate", "fe_10_mean", "fe_10_std",
                   "Savings_Ratio", "DTI", "Num_Bank_Accounts", "Num_Credit_Card",
                   "Amount_invested_monthly"]


def customer_versions(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                      vocabulary=None) -> tuple[DataFrame, DataFrame, list]:
    """Validated, dated attribute and bureau versions that applications are joined to.

    Returns (attributes, bureau, loan-type indicator columns). Streams build these once and
    reuse them for every micro-batch.
    """
    attrs = S.silver_attributes(read_table(spark, root, "customer_attributes"), as_of).filter(
        F.col("valid_customer_id") & F.col("valid_snapshot_date"))
    attrs = attrs.select("Customer_ID", F.col("snapshot_date").alias("version_date"),
                         F.col("Age_capped").alias("Age"), "valid_age", "valid_ssn", "Occupation",
                         B.pmet_flag("Occupation").alias("is_PMET"))
    fin_raw = read_table(spark, root, "customer_financials")
    vocab = B.fitted_vocabulary(fin_raw) if vocabulary is None else list(vocabulary)
    fin, _ = S.silver_financials(fin_raw, as_of, vocab)
    loan_flags = list(dict.fromkeys(B.feature_name(t) for t in vocab)) + ["has_any_loan"]
    fin = fin.select("Customer_ID", F.col("snapshot_date").alias("fin_date"),
                     *BUREAU_VALUES, *loan_flags)
    return attrs, fin, loan_flags


def feature_store(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                  vocabulary=None, spine: DataFrame | None = None, versions=None,
                  valid_ids: bool = True) -> DataFrame:
    """Point-in-time features per loan application (one snapshot per application month).

    Spine: current instalment-0 rows with a valid id and a parseable start date. Each spine row
    gets the latest validated attribute and bureau versions dated on or before its start, the
    six-month clickstream means, occupation and category encodings, loan-type indicators for
    a frozen vocabulary, and `feature_snapshot_date`. Many snapshots are built in one job.
    `spine` replaces the ledger's application rows (for instance one micro-batch of them) and
    `versions` the result of `customer_versions`. `valid_ids=False` keeps malformed customer ids.
    """
    if spine is None:
        spine = L.application_spine(read_table(spark, root, "loan_daily"))
    # Every join below reads the spine, so the ledger is resolved once.
    spine = shared(spine.filter(F.col("loan_start_date").isNotNull() & (valid_customer_id() | F.lit(not valid_ids)))
                   .select("loan_id", "Customer_ID", "loan_start_date", "loan_amt", "tenure"))
    attrs, fin, loan_flags = versions or customer_versions(spark, root, as_of, vocabulary)
    out = T.asof_latest(spine, attrs, "loan_start_date", "version_date",
                        ["Age", "valid_age", "valid_ssn", "Occupation", "is_PMET"])
    out = out.drop("version_date")
    out = T.asof_latest(out, fin, "loan_start_date", "fin_date", BUREAU_VALUES + loan_flags)
    known = out.columns
    out = H.with_lookback(spark, root, out)
    # An application without a loan id gets no signals.
    out = out.withColumns({c: F.when(F.col("loan_id").isNotNull(), F.col(c)) for c in out.columns if c not in known})
    out = B.category_encodings(out).drop("Credit_Mix", "Payment_of_Min_Amount", "Payment_Behaviour",
                                         "Occupation", "fin_date")
    return out.withColumns({"snapshot_date": F.col("loan_start_date"), "mob": F.lit(0),
                            "feature_snapshot_date": F.col("loan_start_date")}).drop("loan_start_date")


def month_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Checksum per application `month` of its applications and of the customer rows they may look up.

    Those are all rows of the customer dated up to the application, so a new version changes the
    customer's later months only. Rows are summed per customer and date before the running sum.
    """
    def halves(df: DataFrame, name: str) -> list:
        """The row's 64-bit hash in two halves, whose sums are whole numbers that cannot overflow."""
        row = F.xxhash64(*df.columns)
        return [F.shiftrightunsigned(row, 32).alias(f"{name}_high"), row.bitwiseAND(F.lit(0xFFFFFFFF)).alias(f"{name}_low")]

    spine = L.application_spine(read_table(spark, root, "loan_daily")).where("loan_start_date IS NOT NULL")
    dated = spine.select("Customer_ID", F.col("loan_start_date").alias("at"), *halves(spine, "own"))
    versions = [T.dated_versions(read_table(spark, root, name), out="at")
                for name in ("customer_attributes", "customer_financials", "customer_clickstream")]
    looked_up = reduce(DataFrame.unionByName, [rows.select("Customer_ID", "at", *halves(rows, "past")) for rows in versions])
    # Placed by customer once, rows need not move again for the running sum.
    rows = dated.unionByName(looked_up, allowMissingColumns=True).repartition("Customer_ID")
    sums = rows.groupBy("Customer_ID", "at").agg(
        *[F.sum(c).alias(c) for c in ("own_high", "own_low", "past_high", "past_low")])
    so_far = Window.partitionBy("Customer_ID").orderBy("at")
    sums = sums.select("Customer_ID", "at", "own_high", "own_low", F.sum("past_high").over(so_far).alias("past_high"),
                       F.sum("past_low").over(so_far).alias("past_low")).where("own_high IS NOT NULL")
    return (sums.groupBy(F.trunc("at", "month").alias("month"))
            .agg(F.sum(F.xxhash64(*sums.columns).cast("decimal(20,0)")).alias("fingerprint")))


def refresh_feature_store(spark: SparkSession, root: str) -> list:
    """Rebuild the stored feature months that new or corrected rows affect, and return them."""
    def build(months: list) -> DataFrame:
        month = F.trunc("loan_start_date", "month")
        spine = L.application_spine(read_table(spark, root, "loan_daily")).where(month.isin(months))
        return feature_store(spark, root, spine=spine, valid_ids=False).withColumn("month", F.trunc("snapshot_date", "month"))

    return monthly_store.refresh(spark, work_dir(spark, "feature_store", root), month_fingerprints(spark, root), build)


def stored_features(spark: SparkSession, root: str, upto: str | None = None) -> DataFrame:
    """Features of all applications with a valid customer id, from the refreshed store.

    A loan type that a month was built without is 0 there: no customer of that month had it.
    """
    refresh_feature_store(spark, root)
    rows = monthly_store.read(spark, work_dir(spark, "feature_store", root), upto and as_date(upto))
    known = F.when(F.col("has_any_loan").isNotNull(), 0)
    types = {c: F.coalesce(F.col(c), known) for c in rows.columns if c.startswith("has_") and c != "has_any_loan"}
    return rows.withColumns(types).where(valid_customer_id())


def gold_feature_store(spark: SparkSession, root: str) -> DataFrame:
    """Point-in-time feature store of every application snapshot, kept by month."""
    return stored_features(spark, root)


def incremental_feature_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Bring the feature store up to date and report what every ledger delivery changed in it.

    Deliveries that arrived since the last run are stored together; each has its own rows in the report.
    """
    refresh_feature_store(spark, root)
    return L.application_changes(read_table(spark, root, "loan_daily"))


INCREMENTAL_FEATURE_REFRESH_SQL = f"""
WITH delivery AS (
    SELECT month, lag(month) OVER (ORDER BY month) AS previous
    FROM (SELECT DISTINCT date_trunc('month', ingested_at)::DATE AS month FROM loan_daily)),
spine AS (
    SELECT d.month, l.loan_id, l.Customer_ID, {parse_date('l.loan_start_date')} AS start, l.loan_amt, l.tenure,
           date_trunc('month', {parse_date('l.loan_start_date')})::DATE AS application_month
    FROM delivery d JOIN loan_daily l ON l.installment_num = 0 AND date_trunc('month', l.ingested_at) <= d.month
    QUALIFY row_number() OVER (PARTITION BY d.month, l.loan_id ORDER BY l.ingested_at DESC) = 1),
now AS (SELECT * FROM spine WHERE application_month IS NOT NULL),
before AS (SELECT d.month AS next, n.* FROM delivery d JOIN now n ON n.month = d.previous),
change AS (
    SELECT coalesce(n.month, b.next) AS delivery_month, coalesce(n.application_month, b.application_month) AS application_month,
           count(*) FILTER (WHERE b.loan_id IS NULL) AS added, count(*) FILTER (WHERE n.loan_id IS NULL) AS removed,
           count(*) FILTER (WHERE n.loan_id = b.loan_id AND (n.Customer_ID, n.start, n.loan_amt, n.tenure)
                                  IS DISTINCT FROM (b.Customer_ID, b.start, b.loan_amt, b.tenure)) AS changed,
           count(n.loan_id) AS applications
    FROM now n FULL JOIN before b
      ON b.next = n.month AND b.loan_id = n.loan_id AND b.application_month = n.application_month
    GROUP BY ALL)
SELECT * FROM change WHERE added + removed + changed > 0
"""


def training_set(spark: SparkSession, root: str, cutoff: str = DEFAULT_CUTOFF,
                 features: DataFrame | None = None) -> DataFrame:
    """Stored feature snapshots up to `cutoff` inner-joined to matured labels on loan and customer."""
    fs = stored_features(spark, root, upto=cutoff) if features is None else features
    fs = fs.filter(F.col("feature_snapshot_date") <= to_date_lit(cutoff))
    labels = L.matured_labels(read_table(spark, root, "loan_daily")).select(
        "loan_id", "Customer_ID", "label", "label_def")
    return fs.join(labels, ["loan_id", "Customer_ID"], "inner")


def training_set_assembly(spark: SparkSession, root: str) -> DataFrame:
    """Training table: features up to the cut-off joined to labels, keeping the feature date."""
    return training_set(spark, root)


def numeric_features(df: DataFrame) -> list:
    """Every numeric column except identifiers and labels."""
    return [f.name for f in df.schema.fields
            if f.name not in ID_COLUMNS and isinstance(f.dataType, NumericType)]


def strict_modelling_table(spark: SparkSession, root: str) -> DataFrame:
    """Legacy modelling table: overdue-window labels with fifteen point-in-time features.

    Attributes and bureau data come from the latest version dated on or before each loan's
    prediction date; the signal statistics use only events before the loan start. Numeric
    inputs missing after the joins are filled with approximate medians over all versions.
    """
    ledger = read_table(spark, root, "loan_daily")
    labels = L.overdue_window_labels(ledger)
    app = L.application_spine(ledger).select("loan_id", "loan_start_date", "loan_amt", "tenure")
    spine = labels.join(app, "loan_id", "inner")
    attrs = T.dated_versions(read_table(spark, root, "customer_attributes")).select(
        "Customer_ID", "version_date", unsigned_int("Age").alias("Age"),
        null_placeholders("Occupation", OCCUPATION_PLACEHOLDERS).alias("Occupation"))
    fin = T.dated_versions(read_table(spark, root, "customer_financials"), out="fin_date")
    salary = F.col("Monthly_Inhand_Salary")
    invested = clean_decimal("Amount_invested_monthly")
    fin = fin.select(
        "Customer_ID", "fin_date",
        duration_months("Credit_History_Age", singular=False, null_as_zero=True).alias("Credit_History_Months"),
        null_placeholders("Credit_Mix").alias("Credit_Mix"), salary.alias("Monthly_Inhand_Salary"),
        F.col("Interest_Rate"), F.col("Num_Bank_Accounts"), F.col("Num_Credit_Card"),
        invested.alias("Amount_invested_monthly"),
        F.try_divide(invested, salary).alias("Savings_Ratio"),
        F.try_divide(F.col("Total_EMI_per_month"), salary).alias("DTI"))
    fin_cols = [c for c in fin.columns if c not in ("Customer_ID", "fin_date")]
    out = T.asof_latest(spine, attrs, "prediction_date", "version_date", ["Age", "Occupation"])
    out = out.drop("version_date")
    out = T.asof_latest(out, fin, "prediction_date", "fin_date", fin_cols).drop("fin_date")
    prior = H.prior_signal_stats(spark, root).select("loan_id", "fe_10_mean", "fe_10_std")
    out = out.join(prior, "loan_id", "left")
    numeric = [c for c in STRICT_FEATURES if c not in ("Credit_Mix", "Occupation")]
    # Bureau columns are filled from all bureau versions, the others from the joined rows.
    bureau = [c for c in numeric if c in fin_cols]
    others = [c for c in numeric if c not in (*fin_cols, "loan_amt", "tenure")]
    fill = {r.column_name: r.median for r in B.approx_medians(fin, bureau).unionByName(
        B.approx_medians(out, others)).collect()}
    out = B.fill_with(out.withColumns({c: F.col(c).cast("double") for c in fill}), fill)
    return out.select("Customer_ID", "loan_id", "prediction_date", "observation_date", "label",
                      *STRICT_FEATURES)


def gold_features_strict(spark: SparkSession, root: str) -> DataFrame:
    """Full-refresh modelling table with fifteen features."""
    return strict_modelling_table(spark, root)


def feature_psi(spark: SparkSession, root: str, snapshot: str = DEFAULT_CUTOFF,
                label_lag: int = 6) -> DataFrame:
    """Population stability of every numeric model input, per application month, against the
    training window of `snapshot` (ten equal-width bins over the training range).

    Inputs are unpivoted to (feature, value) rows, so one job covers every feature and month;
    NULL values are left out of the shares.
    """
    from loanlens.operators import metrics as M
    from loanlens.operators import modeling as MD
    fs = stored_features(spark, root)
    cols = numeric_features(fs)
    lo, hi = MD.relative_windows(snapshot, label_lag)["train"]
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
                      for c in cols])
    long = shared(fs.select(F.trunc("feature_snapshot_date", "month").alias("month"), F.inline(pairs))
                  .filter(F.col("value").isNotNull()))
    baseline = long.filter(F.col("month").between(to_date_lit(lo), to_date_lit(hi))) \
        .withColumn("period", F.lit("baseline"))
    months = long.withColumn("period", F.date_format("month", "yyyy-MM-dd"))
    tagged = baseline.unionByName(months).select("feature", "period", F.col("value").alias("prediction_proba"))
    psi = M.psi_against_baseline(tagged, "feature", "period", "baseline")
    return psi.filter(F.col("period") != "baseline").select(
        "feature", F.to_date("period").alias("month"), "psi", "drift_status")
