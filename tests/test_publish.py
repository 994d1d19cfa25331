"""Jobs that store their snapshots: stored once, other partitions untouched, results unchanged."""

import os

import pytest

from datasets import data_root
from loanlens.plans import cleaning, portfolio, publish, silver
from loanlens.sources.snapshots import quarantine_counts

JOBS = [(publish.label_store, portfolio.gold_label_store, "label_store"),
        (publish.silver_ledger, silver.silver_ledger_snapshot, "silver_ledger"),
        (publish.silver_clickstream, silver.silver_clickstream_snapshot, "silver_clickstream"),
        (publish.silver_attributes, silver.silver_attributes_snapshot, "silver_attributes"),
        (publish.silver_financials, silver.silver_financials_snapshot, "silver_financials")]


@pytest.mark.parametrize("job,rows,table", JOBS, ids=[j[2] for j in JOBS])
def test_a_rerun_stores_the_same_rows_once(spark, job, rows, table):
    root = data_root("odd")
    job(spark, root, "2024-05-01")
    other = spark.read.parquet(os.path.join(silver.work_dir(spark, table, root), "snapshot=2024-05-01")).count()
    for _ in range(2):
        got = job(spark, root, "2024-06-01")
    want = rows(spark, root, "2024-06-01")
    assert got.columns == want.columns
    assert got.exceptAll(want).count() == 0 and got.count() == want.count() > 0
    stored = spark.read.parquet(silver.work_dir(spark, table, root)).groupBy("snapshot").count().collect()
    assert {str(r.snapshot): r["count"] for r in stored} == {"2024-05-01": other, "2024-06-01": got.count()}


def test_rejected_incomes_are_quarantined_once(spark):
    root = data_root("odd")
    for _ in range(2):
        rows = publish.income_quarantine(spark, root)
    store = quarantine_counts(spark, silver.work_dir(spark, "quarantine", root)).where("`table` = 'customer_financials'")
    assert sum(r.rows for r in store.collect()) == rows.where("quarantined").count() > 0
    assert rows.count() == cleaning.quarantine_income_outliers(spark, root).count()


def test_bronze_tables_are_stored_as_csv(spark):
    root = data_root("odd")
    rows = publish.bronze_extract(spark, root).count()
    stored = spark.read.option("header", "true").csv(os.path.join(silver.work_dir(spark, "bronze", root), "loan_daily"))
    assert stored.count() == rows > 0
