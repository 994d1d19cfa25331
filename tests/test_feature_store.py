"""The feature store rebuilds only months whose inputs changed, and training reads what it holds."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from datasets import data_root, duck_for
from loanlens.plans import features as FT
from loanlens.sources.tables import read_table, table_path

SOURCES = ["loan_daily", "customer_attributes", "customer_financials", "customer_clickstream"]


@pytest.fixture
def tables(spark, tmp_out):
    """A copy of the smallest tables that a test may add rows to."""
    for name in SOURCES:
        read_table(spark, data_root("sf0.001"), name).write.parquet(table_path(tmp_out, name))
    return tmp_out


def add(spark, root, name, rows):
    """Append rows, invented from existing ones."""
    spark.createDataFrame(rows.collect(), rows.schema).write.mode("append").parquet(table_path(root, name))


def content(df):
    columns = sorted(df.columns)
    return {tuple(None if v != v else v for v in r) for r in df.select(*columns).collect()}


def test_wide_rows_stay_where_customer_and_date_put_them(spark, tables):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = FT.feature_store(spark, tables)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "hashpartitioning(Customer_ID" in plan and "hashpartitioning(loan_id" not in plan


def test_checksums_place_a_customers_rows_once(spark, tables):
    plan = FT.month_fingerprints(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(Customer_ID") == 1


def test_only_months_with_changed_inputs_are_rebuilt(spark, tables):
    months = FT.refresh_feature_store(spark, tables)
    assert len(months) > 12 and FT.refresh_feature_store(spark, tables) == []
    assert content(FT.stored_features(spark, tables)) == content(FT.feature_store(spark, tables))

    # A late application, and a repeated row that changes nothing.
    ledger = read_table(spark, tables, "loan_daily").where("installment_num = 0 AND loan_start_date = '2024-03-01'").limit(1)
    add(spark, tables, "loan_daily", ledger)
    assert FT.refresh_feature_store(spark, tables) == []
    add(spark, tables, "loan_daily", ledger.withColumn("loan_id", F.lit("LN00000000ff_2024_03_01")))
    assert FT.refresh_feature_store(spark, tables) == [dt.date(2024, 3, 1)]

    # A new version with an unknown loan type touches the customer's applications from its date on.
    apps = read_table(spark, tables, "loan_daily").where("installment_num = 0")
    busy = apps.groupBy("Customer_ID").agg(F.count_distinct("loan_start_date").alias("n")).orderBy(F.desc("n")).first().Customer_ID
    version = read_table(spark, tables, "customer_financials").where("Type_of_Loan IS NOT NULL").limit(1)
    add(spark, tables, "customer_financials", version.withColumns({
        "Customer_ID": F.lit(busy), "snapshot_date": F.lit("2024-06-01"), "Type_of_Loan": F.lit("Moon Loan")}))
    changed = FT.refresh_feature_store(spark, tables)
    starts = {r.month for r in FT.L.application_spine(apps).where(F.col("Customer_ID") == busy).select(
        F.trunc("loan_start_date", "month").alias("month")).collect()}
    assert changed == sorted(m for m in starts if m and m >= dt.date(2024, 6, 1)) and changed

    # Months built before know the new type as 0, so the store equals one built at once.
    stored = FT.stored_features(spark, tables)
    (moon,) = [c for c in stored.columns if "moon" in c.lower()]
    assert stored.where((F.col(moon) == 1) & (F.col("snapshot_date") < "2024-06-01")).count() == 0
    assert content(stored) == content(FT.feature_store(spark, tables))


def test_training_reads_the_stored_months(spark, tables):
    whole = FT.training_set(spark, tables, features=FT.feature_store(spark, tables))
    assert content(FT.training_set(spark, tables)) == content(whole) and whole.count() > 0
    assert FT.training_set(spark, tables, cutoff="2023-06-01").agg(F.max("feature_snapshot_date")).first()[0] <= dt.date(2023, 6, 1)


def test_an_empty_ledger_gives_an_empty_store(spark, tables):
    read_table(spark, data_root("sf0.001"), "loan_daily").limit(0).write.mode("overwrite").parquet(table_path(tables, "loan_daily"))
    for _ in range(2):
        assert FT.stored_features(spark, tables).count() == 0
    assert FT.incremental_feature_refresh(spark, tables).count() == 0


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_delivery_report_equals_sql(spark, name):
    got = FT.incremental_feature_refresh(spark, data_root(name))
    assert_same_rows(got, duck_for(data_root(name)).execute(FT.INCREMENTAL_FEATURE_REFRESH_SQL))
    final = {r.month: r["count"] for r in FT.L.application_spine(read_table(spark, data_root(name), "loan_daily"))
             .groupBy(F.trunc("loan_start_date", "month").alias("month")).count().collect() if r.month}
    rows = got.groupBy("application_month").agg(F.sum(F.col("added") - F.col("removed")).alias("n")).collect()
    assert {r.application_month: r.n for r in rows if r.n} == final
