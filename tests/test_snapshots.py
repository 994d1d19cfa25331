"""Sinks and restartable jobs: partition replacement, catch-up resume, quarantine and purge laws."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from datasets import data_root
from loanlens.operators import bureau as B
from loanlens.operators import catch_up as CU
from loanlens.operators import silver as S
from loanlens.plans import silver as SV
from loanlens.sources import snapshots as SN
from loanlens.sources.tables import SOURCE_TABLES, read_table

SCHEMA = "id int, v string, snapshot_date date"


def test_write_snapshot_replaces_only_its_partition_even_when_empty(spark, tmp_out):
    table = os.path.join(tmp_out, "t")
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    SN.write_snapshot(spark.createDataFrame([(1, "a", d1), (2, "b", d1)], SCHEMA), table, d1)
    SN.write_snapshot(spark.createDataFrame([(3, "c", d2)], SCHEMA), table, d2)
    SN.write_snapshot(spark.createDataFrame([(4, "d", d1)], SCHEMA), table, d1)
    schema = spark.createDataFrame([], SCHEMA).schema
    rows = sorted((r.id, r.snapshot_date) for r in SN.read_history(spark, table, schema).collect())
    assert rows == [(3, d2), (4, d1)]
    SN.write_snapshot(spark.createDataFrame([], SCHEMA), table, d1)
    assert SN.read_snapshot(spark, table, d1, schema).count() == 0
    assert SN.read_snapshot(spark, table, d2, schema).count() == 1
    assert SN.read_history(spark, table, schema, upto=d1).count() == 0


def test_catch_up_resumes_and_matches_an_uninterrupted_run(spark, tmp_out):
    ledger = read_table(spark, data_root("sf0.001"), "loan_daily")
    months = SV.month_starts("2023-05-01", "2023-10-01")
    straight = CU.monthly_catch_up(spark, ledger, os.path.join(tmp_out, "a"), months)
    resumed_root = os.path.join(tmp_out, "b")
    CU.monthly_catch_up(spark, ledger, resumed_root, months[:3])
    resumed = CU.monthly_catch_up(spark, ledger, resumed_root, months)
    again = CU.monthly_catch_up(spark, ledger, resumed_root, months)
    key = ["snapshot_date"]
    assert sorted(straight.collect()) == sorted(resumed.collect()) == sorted(again.collect())
    assert len(CU.completed_months(spark, resumed_root)) == len(months)
    by_month = {r.snapshot_date: r for r in straight.collect()}
    expect = SV.silver_ledger_snapshot(spark, data_root("sf0.001"), "2023-08-01").count()
    assert by_month[dt.date(2023, 8, 1)].ledger_rows == expect
    assert set(straight.columns) == set(key + ["ledger_rows", "label_rows", "defaults"])


def test_financials_quarantine_keeps_every_row_once(spark):
    fin = read_table(spark, data_root("odd"), "customer_financials")
    kept, rejected = S.silver_financials(fin, "2025-06-01", B.fitted_vocabulary(fin))
    assert kept.count() + rejected.count() == fin.count()
    assert rejected.filter(F.col("rule").isNull()).count() == 0


def test_strict_refresh_removes_every_flagged_customer(spark):
    root = data_root("odd")
    tables = {t: read_table(spark, root, t) for t in SOURCE_TABLES}
    purged = S.strict_refresh(tables)
    report = S.refresh_report(tables, purged)
    cleaned = S.strict_clean(tables)
    flagged = set()
    for df in cleaned.values():
        flagged |= {r.Customer_ID for r in df.filter("data_quality_issue = 1").select("Customer_ID").collect()}
    for name, df in purged.items():
        left = {r.Customer_ID for r in df.select("Customer_ID").distinct().collect()}
        assert not (left & flagged), name
    for r in report.collect():
        assert r.rows_before - r.rows_after == r.removed
        assert r.rows_before == tables[r.table_name].count()


def test_bronze_snapshot_written_as_csv_and_rerun_replaces_it(spark, tmp_out):
    root = data_root("sf0.001")
    paths = SV.write_bronze_snapshot(spark, root, tmp_out, "2024-06-01")
    first = spark.read.option("header", "true").csv(paths["loan_daily"]).count()
    SV.write_bronze_snapshot(spark, root, tmp_out, "2024-06-01")
    assert spark.read.option("header", "true").csv(paths["loan_daily"]).count() == first
    assert first == SV.bronze_snapshot_extract(spark, root, "2024-06-01").count()
    attrs = spark.read.option("header", "true").csv(paths["customer_attributes"]).count()
    assert attrs == read_table(spark, root, "customer_attributes").count()


def test_landing_keeps_text_and_nulls_only_the_tokens(spark, tmp_out):
    from loanlens.sources.landing import land_sources
    # Made-up extract for the test: padded text, null tokens, an empty field and a lower-case id.
    path = os.path.join(tmp_out, "extract.csv")
    with open(path, "w") as fh:
        fh.write("Customer_ID,Age,Name\n")
        fh.write(" CUS_0xab,34_,  Ann \n")
        fh.write("CUS_0x1,NA,null\n")
        fh.write("cus_0x2,,NaN\n")
    report = land_sources(spark, {"people": path, "absent": os.path.join(tmp_out, "none.csv")},
                          os.path.join(tmp_out, "bronze"))
    assert [(r.table_name, r.rows, r.columns) for r in report.collect()] == [("people", 3, 3)]
    rows = spark.read.parquet(os.path.join(tmp_out, "bronze", "people")).collect()
    got = sorted((r.Customer_ID, r.Age, r.Name) for r in rows)
    assert got == sorted([(" CUS_0xab", "34_", "  Ann "), ("CUS_0x1", None, None), ("cus_0x2", None, None)])


def test_quarantine_store_replaces_a_run_and_keeps_others(spark, tmp_out):
    from loanlens.operators import quality as Q
    fin = read_table(spark, data_root("odd"), "customer_financials")
    _, rejected = Q.split_quarantine(Q.income_quarantine(fin))
    store = os.path.join(tmp_out, "quarantine")
    SN.write_quarantine(rejected, store, "customer_financials", "2024-06-01")
    SN.write_quarantine(rejected, store, "customer_financials", "2024-06-01")
    SN.write_quarantine(rejected.limit(0), store, "customer_financials", "2024-07-01")
    counts = {(r.rule, str(r.run_date)): r.rows for r in SN.quarantine_counts(spark, store).collect()}
    want = {(r.rule, "2024-06-01"): r["count"] for r in rejected.groupBy("rule").count().collect()}
    assert counts == want


def test_inferred_csv_and_table_check(spark, tmp_out):
    from loanlens.sources.landing import read_csv_inferred
    from loanlens.sources.profile import table_check
    # Made-up extract for the test.
    path = os.path.join(tmp_out, "typed.csv")
    with open(path, "w") as fh:
        fh.write("loan_id,tenure,loan_amt\nL1,6,100.5\nL2,12,\n")
    df = read_csv_inferred(spark, path)
    assert dict(df.dtypes) == {"loan_id": "string", "tenure": "int", "loan_amt": "double"}
    report = table_check(df, required=["loan_id", "snapshot_date"], sample_rows=1)
    assert report["rows"] == 2 and report["missing"] == ["snapshot_date"] and len(report["sample"]) == 1


def test_parquet_table_round_trip_and_overwrite(spark, tmp_out):
    from loanlens.sources.tables import read_parquet, write_table
    ledger = read_table(spark, data_root("odd"), "loan_daily")
    path = os.path.join(tmp_out, "ledger")
    write_table(ledger, path)
    write_table(ledger, path)
    back = read_parquet(spark, path)
    assert back.schema == ledger.schema
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, ledger.collect()), key=repr)


def test_strict_refresh_keeps_amounts_and_dates_and_writes_four_tables(spark, tmp_out):
    root = data_root("sf0.001")
    report = {r.table_name: r for r in SV.silver_strict_refresh(spark, root, tmp_out).collect()}
    assert set(report) == set(SOURCE_TABLES)
    ledger = spark.read.parquet(os.path.join(tmp_out, "loan_daily"))
    assert ledger.count() == report["loan_daily"].rows_after > 0
    source = read_table(spark, root, "loan_daily").join(ledger.select("Customer_ID").distinct(), "Customer_ID", "left_semi")
    total = F.sum("loan_amt")
    assert ledger.agg(total).first()[0] == source.agg(total).first()[0]
    assert ledger.filter("snapshot_date IS NULL").count() < 0.02 * ledger.count()
    bureau = spark.read.parquet(os.path.join(tmp_out, "customer_financials"))
    assert bureau.agg(F.median("Num_Credit_Inquiries")).first()[0] < 20


def test_outputs_have_the_same_place_in_every_session(spark):
    root = data_root("sf0.001")
    base = spark.conf.get("spark.checkpoint.dir")
    first = SV.work_dir(spark, "store", root)
    assert first == SV.work_dir(spark, "store", "file://" + root) and first.startswith(os.path.join(base, "loanlens"))
    assert spark.sparkContext.getCheckpointDir() not in first
    assert first != SV.work_dir(spark, "store", data_root("odd"))
