"""Each job against the DuckDB SQL that states its result, on the odd-rows data set and at scale 0.01."""

import pytest

from compare import assert_same_rows
from datasets import data_root, duck_for
from loanlens.plans import portfolio as P

CASES = [
    (P.default_rate_by_origination_month, P.DEFAULT_RATE_BY_ORIGINATION_MONTH_SQL),
    (P.loan_days_past_due, P.LOAN_DAYS_PAST_DUE_SQL),
    (P.gold_label_store, P.GOLD_LABEL_STORE_SQL),
    (P.application_spine, P.APPLICATION_SPINE_SQL),
    (P.overdue_window_labels, P.OVERDUE_WINDOW_LABELS_SQL),
    (P.delinquency_by_snapshot, P.DELINQUENCY_BY_SNAPSHOT_SQL),
    (P.ledger_latest_merge, P.LEDGER_LATEST_MERGE_SQL),
    (P.early_repayment_summary, P.EARLY_REPAYMENT_SUMMARY_SQL),
    (P.loan_start_cohorts, P.LOAN_START_COHORTS_SQL),
    (P.snapshot_coverage, P.SNAPSHOT_COVERAGE_SQL),
]


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_its_sql(spark, dataset, job, sql):
    root = data_root(dataset)
    assert_same_rows(job(spark, root), duck_for(root).execute(sql))

from loanlens.plans import cleaning as C

CLEANING_CASES = [
    (C.parse_dates_multi, C.PARSE_DATES_MULTI_SQL),
    (C.clean_numeric_audited, C.CLEAN_NUMERIC_AUDITED_SQL),
    (C.clean_numeric_strict, C.CLEAN_NUMERIC_STRICT_SQL),
    (C.clean_categories, C.CLEAN_CATEGORIES_SQL),
    (C.credit_history_months, C.CREDIT_HISTORY_MONTHS_SQL),
    (C.validate_customer_ids, C.VALIDATE_CUSTOMER_IDS_SQL),
    (C.quarantine_income_outliers, C.QUARANTINE_INCOME_OUTLIERS_SQL),
    (C.flagged_customer_rate, C.FLAGGED_CUSTOMER_RATE_SQL),
    (C.age_outlier_replacement, C.AGE_OUTLIER_REPLACEMENT_SQL),
    (C.affordability_ratios, C.AFFORDABILITY_RATIOS_SQL),
    (C.credit_capacity_features, C.CREDIT_CAPACITY_FEATURES_SQL),
    (C.loan_type_vocabulary, C.LOAN_TYPE_VOCABULARY_SQL),
    (C.loan_type_indicators, C.LOAN_TYPE_INDICATORS_SQL),
    (C.bureau_category_encodings, C.BUREAU_CATEGORY_ENCODINGS_SQL),
    (C.occupation_pmet_flag, C.OCCUPATION_PMET_FLAG_SQL),
    (C.category_codes, C.CATEGORY_CODES_SQL),
    (C.raw_table_profile, C.RAW_TABLE_PROFILE_SQL),
]


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CLEANING_CASES, ids=[c[0].__name__ for c in CLEANING_CASES])
def test_cleaning_job_matches_its_sql(spark, dataset, job, sql):
    root = data_root(dataset)
    assert_same_rows(job(spark, root), duck_for(root).execute(sql))

from loanlens.plans import history as H

HISTORY_CASES = [
    (H.asof_customer_profile, H.ASOF_CUSTOMER_PROFILE_SQL),
    (H.all_prior_versions_join, H.ALL_PRIOR_VERSIONS_JOIN_SQL),
    (H.prior_signal_stats, H.PRIOR_SIGNAL_STATS_SQL),
    (H.clickstream_lookback_6m, H.CLICKSTREAM_LOOKBACK_6M_SQL),
]


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", HISTORY_CASES, ids=[c[0].__name__ for c in HISTORY_CASES])
def test_history_job_matches_its_sql(spark, dataset, job, sql):
    root = data_root(dataset)
    assert_same_rows(job(spark, root), duck_for(root).execute(sql))

from loanlens.plans import monitoring as MN

MONITORING_CASES = [
    (MN.model_confusion_metrics, MN.MODEL_CONFUSION_METRICS_SQL),
    (MN.classification_report, MN.CLASSIFICATION_REPORT_SQL),
    (MN.period_metrics, MN.PERIOD_METRICS_SQL),
    (MN.roc_curve_points, MN.ROC_CURVE_POINTS_SQL),
    (MN.pr_curve_points, MN.PR_CURVE_POINTS_SQL),
    (MN.score_summary, MN.SCORE_SUMMARY_SQL),
    (MN.score_histogram, MN.SCORE_HISTOGRAM_SQL),
    (MN.score_psi_drift, MN.SCORE_PSI_DRIFT_SQL),
    (MN.score_bands, MN.SCORE_BANDS_SQL),
    (MN.auc_stability, MN.AUC_STABILITY_SQL),
    (MN.matured_prediction_join, MN.MATURED_PREDICTION_JOIN_SQL),
    (MN.monitor_matured_predictions, MN.MONITOR_MATURED_PREDICTIONS_SQL),
    (MN.latest_monitoring_metrics, MN.LATEST_MONITORING_METRICS_SQL),
    (MN.metric_trend, MN.METRIC_TREND_SQL),
    (MN.model_leaderboard, MN.MODEL_LEADERBOARD_SQL),
    (MN.metrics_vs_baseline, MN.METRICS_VS_BASELINE_SQL),
    (MN.snapshot_alerts, MN.SNAPSHOT_ALERTS_SQL),
    (MN.threshold_evaluation, MN.THRESHOLD_EVALUATION_SQL),
    (MN.retrain_decision, MN.RETRAIN_DECISION_SQL),
    (MN.monitoring_report_strict, MN.MONITORING_REPORT_STRICT_SQL),
    (MN.retrain_gate_strict, MN.RETRAIN_GATE_STRICT_SQL),
    (MN.resolve_prediction_cohort, MN.RESOLVE_PREDICTION_COHORT_SQL),
    (MN.unmatched_prediction_samples, MN.UNMATCHED_PREDICTION_SAMPLES_SQL),
]


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", MONITORING_CASES, ids=[c[0].__name__ for c in MONITORING_CASES])
def test_monitoring_job_matches_its_sql(spark, dataset, job, sql):
    root = data_root(dataset)
    assert_same_rows(job(spark, root), duck_for(root).execute(sql))

from loanlens.plans import registry as RG

REGISTRY_CASES = [
    (RG.oot_degradation, RG.OOT_DEGRADATION_SQL),
    (RG.oot_trend, RG.OOT_TREND_SQL),
    (RG.select_best_model, RG.SELECT_BEST_MODEL_SQL),
    (RG.latest_registered_model, RG.LATEST_REGISTERED_MODEL_SQL),
    (RG.inference_backfill, RG.INFERENCE_BACKFILL_SQL),
    (RG.snapshot_readiness, RG.SNAPSHOT_READINESS_SQL),
]


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", REGISTRY_CASES, ids=[c[0].__name__ for c in REGISTRY_CASES])
def test_registry_job_matches_its_sql(spark, dataset, job, sql):
    root = data_root(dataset)
    assert_same_rows(job(spark, root), duck_for(root).execute(sql))

from loanlens.plans import silver as SV

SILVER_CASES = [
    (SV.silver_ledger_snapshot, SV.SILVER_LEDGER_SNAPSHOT_SQL),
    (SV.silver_clickstream_snapshot, SV.SILVER_CLICKSTREAM_SNAPSHOT_SQL),
    (SV.silver_attributes_snapshot, SV.SILVER_ATTRIBUTES_SNAPSHOT_SQL),
    (SV.bronze_snapshot_extract, SV.BRONZE_SNAPSHOT_EXTRACT_SQL),
]


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", SILVER_CASES, ids=[c[0].__name__ for c in SILVER_CASES])
def test_silver_job_matches_its_sql(spark, dataset, job, sql):
    root = data_root(dataset)
    assert_same_rows(job(spark, root), duck_for(root).execute(sql))

ADDED_CASES = [
    (P.vintage_curves, P.VINTAGE_CURVES_SQL),
    (P.roll_rates, P.ROLL_RATES_SQL),
]


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", ADDED_CASES, ids=[c[0].__name__ for c in ADDED_CASES])
def test_portfolio_view_matches_its_sql(spark, dataset, job, sql):
    root = data_root(dataset)
    assert_same_rows(job(spark, root), duck_for(root).execute(sql))
