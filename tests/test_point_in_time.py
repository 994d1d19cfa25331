"""Point-in-time joins never look ahead: rows dated after a loan's start change nothing."""

from pyspark.sql import functions as F

from datasets import data_root
from loanlens.operators import temporal as T
from loanlens.plans import history as H
from loanlens.sources.tables import read_table

SIGNALS = [f"fe_{i}" for i in range(1, 21)]


def _rows(df, key="loan_id"):
    return {r[key]: tuple(r) for r in df.collect()}


def test_later_versions_and_signals_change_no_feature(spark):
    root = data_root("sf0.001")
    spine = H.dated_spine(spark, root).select("loan_id", "Customer_ID", "loan_start_date")
    attrs = T.dated_versions(read_table(spark, root, "customer_attributes"))
    # Made-up future versions for the test: every customer gets a version dated after all starts.
    future = attrs.withColumn("version_date", F.to_date(F.lit("2099-01-01"))).withColumn("Age", F.lit("99"))
    before = T.asof_latest(spine, attrs, "loan_start_date", "version_date", ["Age", "SSN", "Occupation"])
    after = T.asof_latest(spine, attrs.unionByName(future), "loan_start_date", "version_date",
                          ["Age", "SSN", "Occupation"])
    assert _rows(before) == _rows(after)

    clicks = T.dated_versions(read_table(spark, root, "customer_clickstream"), out="event_date")
    # Made-up signals for the test, all dated after every loan start.
    later = clicks.withColumn("event_date", F.to_date(F.lit("2099-01-01")))
    aggs = [F.avg("fe_10").alias("m"), F.count(F.lit(1)).alias("n")]
    base = T.window_stats(spine, clicks.select("Customer_ID", "event_date", "fe_10"), "loan_start_date",
                          "event_date", T.strictly_before, aggs)
    more = T.window_stats(spine, clicks.unionByName(later).select("Customer_ID", "event_date", "fe_10"),
                          "loan_start_date", "event_date", T.strictly_before, aggs)
    assert _rows(base) == _rows(more)


def test_ties_on_the_version_date_pick_the_greatest_tuple(spark):
    spine = spark.createDataFrame([("L1", "C1", "2024-03-01")], "loan_id string, Customer_ID string, d string") \
        .select("loan_id", "Customer_ID", F.to_date("d").alias("loan_start_date"))
    versions = spark.createDataFrame(
        [("C1", "2024-02-01", "30", None), ("C1", "2024-02-01", "30", "B"), ("C1", "2024-01-01", "31", "Z"),
         ("C1", "2024-04-01", "50", "Z")],
        "Customer_ID string, d string, Age string, SSN string").withColumn("version_date", F.to_date("d"))
    out = T.asof_latest(spine, versions, "loan_start_date", "version_date", ["Age", "SSN"]).collect()[0]
    assert (str(out.version_date), out.Age, out.SSN) == ("2024-02-01", "30", "B")
