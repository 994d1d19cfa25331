"""Point-in-time jobs: as-of customer profile, prior versions, prior signals, look-back windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators import ledger as L
from loanlens.operators import temporal as T
from loanlens.plans.sql_text import CURRENT_LEDGER, parse_date, with_ctes
from loanlens.sources.tables import read_table

SIGNALS = [f"fe_{i}" for i in range(1, 21)]


def dated_spine(spark: SparkSession, root: str) -> DataFrame:
    """Application spine restricted to loans with a parseable start date."""
    spine = L.application_spine(read_table(spark, root, "loan_daily"))
    return spine.filter(F.col("loan_start_date").isNotNull())


SPINE_SQL = with_ctes(CURRENT_LEDGER) + f"""
, spine AS (SELECT loan_id, Customer_ID, {parse_date('loan_start_date')} AS loan_start_date, loan_amt
            FROM current_ledger WHERE installment_num = 0 AND {parse_date('loan_start_date')} IS NOT NULL)
"""


def asof_customer_profile(spark: SparkSession, root: str) -> DataFrame:
    """Latest attribute version dated on or before each loan's start."""
    spine = dated_spine(spark, root).select("loan_id", "Customer_ID", "loan_start_date")
    versions = T.dated_versions(read_table(spark, root, "customer_attributes"))
    out = T.asof_latest(spine, versions, "loan_start_date", "version_date",
                        value_cols=["Age", "SSN", "Occupation"],
                        tiebreak=["Name", "Age", "SSN", "Occupation"])
    return out.select("loan_id", "Customer_ID", "loan_start_date", "version_date", "Age", "SSN",
                      "Occupation")


ASOF_CUSTOMER_PROFILE_SQL = SPINE_SQL + f"""
, v AS (SELECT *, {parse_date('snapshot_date')} AS version_date FROM customer_attributes),
best AS (
    SELECT s.loan_id, v.version_date, v.Age, v.SSN, v.Occupation
    FROM spine s JOIN v ON v.Customer_ID = s.Customer_ID AND v.version_date <= s.loan_start_date
    QUALIFY row_number() OVER (PARTITION BY s.loan_id ORDER BY v.version_date DESC,
        v.Name DESC NULLS LAST, v.Age DESC NULLS LAST, v.SSN DESC NULLS LAST, v.Occupation DESC NULLS LAST) = 1)
SELECT s.loan_id, s.Customer_ID, s.loan_start_date, b.version_date, b.Age, b.SSN, b.Occupation
FROM spine s LEFT JOIN best b USING (loan_id)
"""


def all_prior_versions_join(spark: SparkSession, root: str) -> DataFrame:
    """Each application joined to every bureau version dated on or before its start."""
    spine = dated_spine(spark, root).select("loan_id", "Customer_ID", "loan_start_date", "loan_amt")
    versions = T.dated_versions(read_table(spark, root, "customer_financials")).select(
        "Customer_ID", "version_date", "Annual_Income", "Credit_Mix", "Type_of_Loan")
    return T.all_prior_versions(spine, versions, "loan_start_date", "version_date")


ALL_PRIOR_VERSIONS_JOIN_SQL = SPINE_SQL + f"""
, v AS (SELECT *, {parse_date('snapshot_date')} AS version_date FROM customer_financials
        WHERE {parse_date('snapshot_date')} IS NOT NULL)
SELECT s.loan_id, s.Customer_ID, s.loan_start_date, s.loan_amt, v.version_date, v.Annual_Income,
       v.Credit_Mix, v.Type_of_Loan
FROM spine s LEFT JOIN v ON v.Customer_ID = s.Customer_ID AND v.version_date <= s.loan_start_date
"""


def prior_signal_stats(spark: SparkSession, root: str, signal: str = "fe_10") -> DataFrame:
    """Mean, sample deviation and count of one behaviour signal strictly before each loan start."""
    spine = dated_spine(spark, root).select("loan_id", "Customer_ID", "loan_start_date")
    events = T.dated_versions(read_table(spark, root, "customer_clickstream"),
                              out="event_date").filter(F.col(signal).isNotNull())
    x = F.col(signal).cast("long")
    sums = T.running_sums(spine, events, "loan_start_date", "event_date", {"n": F.lit(1), "total": x, "squares": x * x}, last_day=-1)
    # n * squares - total ** 2 is exact before it is divided.
    spread = F.col("n").cast("decimal(38,0)") * F.col("squares") - F.col("total").cast("decimal(38,0)") * F.col("total")
    out = spine.join(sums, ["Customer_ID", "loan_start_date"], "left")
    return out.select("loan_id", F.try_divide("total", "n").alias(f"{signal}_mean"),
                      F.when(F.col("n") > 1, F.sqrt(spread.cast("double") / F.col("n") / (F.col("n") - 1))).alias(f"{signal}_std"),
                      F.coalesce("n", F.lit(0)).alias("n_signals"))


PRIOR_SIGNAL_STATS_SQL = SPINE_SQL + f"""
, e AS (SELECT *, {parse_date('snapshot_date')} AS d FROM customer_clickstream WHERE fe_10 IS NOT NULL)
SELECT s.loan_id, avg(e.fe_10) AS fe_10_mean, stddev_samp(e.fe_10) AS fe_10_std, count(e.d) AS n_signals
FROM spine s LEFT JOIN e ON e.Customer_ID = s.Customer_ID AND e.d < s.loan_start_date
GROUP BY s.loan_id
"""


def clickstream_lookback_6m(spark: SparkSession, root: str, days: int = 180) -> DataFrame:
    """Mean of each of the twenty signals over the 180 days up to each loan start, and the count."""
    spine = dated_spine(spark, root).select("loan_id", "Customer_ID", "loan_start_date")
    return with_lookback(spark, root, spine, days).drop("Customer_ID", "loan_start_date")


def with_lookback(spark: SparkSession, root: str, rows: DataFrame, days: int = 180) -> DataFrame:
    """Rows with `Customer_ID` and `loan_start_date`, and their look-back window statistics.

    The statistics are joined on customer and date, so rows already placed by them do not move again.
    """
    events = T.dated_versions(read_table(spark, root, "customer_clickstream"), out="event_date")
    aggs = [F.avg(c).alias(f"avg_{c}_last_6m") for c in SIGNALS]
    aggs.append(F.count(F.lit(1)).alias("clickstream_snapshot_count"))
    out = T.window_stats(rows, events.select("Customer_ID", "event_date", *SIGNALS),
                         "loan_start_date", "event_date", T.days_back_inclusive(days), aggs)
    return out.select(*rows.columns, *[f"avg_{c}_last_6m" for c in SIGNALS],
                      F.coalesce(F.col("clickstream_snapshot_count"), F.lit(0))
                      .alias("clickstream_snapshot_count"))


CLICKSTREAM_LOOKBACK_6M_SQL = SPINE_SQL + f"""
, e AS (SELECT *, {parse_date('snapshot_date')} AS d FROM customer_clickstream)
SELECT s.loan_id, {", ".join(f"avg(e.{c}) AS avg_{c}_last_6m" for c in SIGNALS)},
       count(e.d) AS clickstream_snapshot_count
FROM spine s LEFT JOIN e ON e.Customer_ID = s.Customer_ID
     AND e.d BETWEEN s.loan_start_date - INTERVAL 180 DAY AND s.loan_start_date
GROUP BY s.loan_id
"""
