"""Physical plans stay on the fast path: no Python UDFs, no Cartesian products, pushed filters."""

import pytest

from datasets import data_root
from loanlens.plans import cleaning, history, monitoring, portfolio, silver, training

JOBS = [portfolio.default_rate_by_origination_month, portfolio.overdue_window_labels,
        portfolio.delinquency_by_snapshot, portfolio.snapshot_coverage, cleaning.flagged_customer_rate,
        cleaning.loan_type_indicators, history.asof_customer_profile, history.all_prior_versions_join,
        history.clickstream_lookback_6m, monitoring.period_metrics, monitoring.score_psi_drift,
        monitoring.unmatched_prediction_samples, silver.silver_financials_snapshot,
        training.temporal_split_assignment]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_and_no_cartesian(spark, job):
    plan = _plan(job(spark, data_root("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


@pytest.mark.parametrize("job,instalment", [(portfolio.default_rate_by_origination_month, 6),
                                            (portfolio.application_spine, 0),
                                            (portfolio.gold_label_store, 6)])
def test_instalment_filter_reaches_the_scan(spark, job, instalment):
    plan = _plan(job(spark, data_root("sf0.001")))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line and "loan_daily" in line]
    assert scans and all(f"EqualTo(installment_num,{instalment})" in s for s in scans)


def test_ledger_dedup_is_the_only_shuffle_before_per_loan_aggregation(spark):
    df = portfolio.overdue_window_labels(spark, data_root("sf0.001"))
    physical = _plan(df)
    assert physical.count("Exchange hashpartitioning") == 1
