"""Reason codes, the challenger comparison and the jobs that store their records."""

import json
import os

import pytest
from pyspark.sql import functions as F

from datasets import data_root
from loanlens.plans import monitoring, portfolio, publish, silver, training
from loanlens.sources.tables import read_table


def test_reason_codes_explain_every_application(spark):
    root = data_root("sf0.01")
    rows = training.application_reason_codes(spark, root).collect()
    applications = portfolio.application_spine(spark, root).count()
    assert len(rows) == 4 * applications
    loans = {}
    for r in sorted(rows, key=lambda r: (r.loan_id, r["rank"])):
        loans.setdefault(r.loan_id, []).append(r)
    for four in loans.values():
        assert [r["rank"] for r in four] == [1, 2, 3, 4] and len({(r.probability, r.declined) for r in four}) == 1
        assert [-r.contribution for r in four] == sorted(-r.contribution for r in four)
    # The probability is that of the fitted model on the same inputs.
    design = training.logistic_design(spark, root)
    model, prep = training.fit_default_model(design)
    for r in training.score_applications(model, prep, design).select("loan_id", "prediction_proba").limit(50).collect():
        assert loans[r.loan_id][0].probability == pytest.approx(r.prediction_proba, rel=1e-6)


@pytest.mark.parametrize("job,rows,table", [
    (publish.monitoring_record, monitoring.monitor_matured_predictions, "monitoring_history"),
    (publish.monitoring_report, monitoring.monitoring_report_strict, "monitoring_report"),
    (publish.retrain_decision, monitoring.retrain_decision, "retrain_decisions")], ids=["record", "report", "decision"])
def test_records_are_stored_once_as_table_and_json(spark, job, rows, table):
    root = data_root("sf0.01")
    for _ in range(2):
        got = job(spark, root)
    assert sorted(r.model_id for r in got.collect()) == sorted(r.model_id for r in rows(spark, root).collect())
    assert spark.read.parquet(silver.work_dir(spark, table, root)).count() == got.count() > 0
    documents = [json.loads(r.value) for r in spark.read.text(silver.work_dir(spark, f"{table}_json", root)).collect()]
    assert sorted(d["model_id"] for d in documents) == sorted(r.model_id for r in got.collect())


def test_unmatched_cohorts_are_reported_when_no_prediction_matures(spark):
    root = data_root("sf0.01")
    assert publish.monitoring_record(spark, root, "2023-08-01").count() == 0
    stored = spark.read.parquet(os.path.join(silver.work_dir(spark, "monitoring_unmatched", root), "snapshot=2023-08-01"))
    assert {r.side for r in stored.collect()} == {"labels_only", "scores_only"}


def test_ledger_deliveries_merge_in_any_order(spark, tmp_out):
    ledger = read_table(spark, data_root("sf0.001"), "loan_daily")
    middle = ledger.agg(F.percentile_approx(F.unix_micros("ingested_at"), 0.5)).first()[0]
    old, new = (ledger.where(F.unix_micros("ingested_at") <= middle), ledger.where(F.unix_micros("ingested_at") > middle))
    want = {tuple(r) for r in portfolio.ledger_latest_merge(spark, data_root("sf0.001")).collect()}
    for name, deliveries in (("forward", [old, new]), ("backward", [new, old, new])):
        root, table = os.path.join(tmp_out, name), os.path.join(tmp_out, name, "loan_daily.parquet")
        for delivery in deliveries:
            delivery.write.mode("overwrite").parquet(table)
            merged = publish.merge_ledger(spark, root)
        assert {tuple(r) for r in merged.collect()} == want and merged.count() == len(want)


def test_backtest_covers_every_later_loan(spark):
    root = data_root("sf0.01")
    rows = training.retraining_backtest(spark, root, ("2024-01-01", "2024-07-01")).collect()
    loans = [(r.feature_date, r.label) for r in training.labelled_loans(spark, root).collect() if r.feature_date]
    for date, first, last in (("2024-01-01", "2022-08-01", "2023-07-01"), ("2024-07-01", "2023-02-01", "2024-01-01")):
        mine = [r for r in rows if str(r.retrained_on) == date]
        assert {r.train_loans for r in mine} == {sum(first <= str(d) <= last for d, _ in loans)}
        months = {}
        for day, label in loans:
            if str(day) >= date:
                months.setdefault(day.replace(day=1), []).append(label)
        assert {r.loan_month: (r.loans, r.defaults) for r in mine} == {m: (len(v), sum(v)) for m, v in months.items()}
        assert all((r.roc_auc is None) == (r.defaults in (0, r.loans)) for r in mine)
        assert all(r.age_months == (r.loan_month.year - r.retrained_on.year) * 12 + r.loan_month.month - r.retrained_on.month for r in mine)
