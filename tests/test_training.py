"""Splits, fitted preprocessing and the logistic model against independent computations."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from datasets import data_root, duck_for
from loanlens.operators import modeling as MD
from loanlens.plans import training as T

CASES = [
    (T.temporal_split_assignment, T.TEMPORAL_SPLIT_ASSIGNMENT_SQL),
    (T.split_summary, T.SPLIT_SUMMARY_SQL),
    (T.balanced_class_weights, T.BALANCED_CLASS_WEIGHTS_SQL),
    (T.train_median_fill, T.TRAIN_MEDIAN_FILL_SQL),
    (T.train_standardize, T.TRAIN_STANDARDIZE_SQL),
]


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_training_job_matches_its_sql(spark, dataset, job, sql):
    root = data_root(dataset)
    assert_same_rows(job(spark, root), duck_for(root).execute(sql))


def test_relative_windows_worked_example():
    w = MD.relative_windows("2024-12-01", label_lag_months=6)
    as_text = {k: (lo.isoformat(), hi.isoformat()) for k, (lo, hi) in w.items()}
    assert as_text == {"oot": ("2024-06-01", "2024-06-01"), "test": ("2024-04-01", "2024-05-01"),
                       "validation": ("2024-01-01", "2024-03-01"),
                       "train": ("2023-01-01", "2023-12-01")}


def test_stratified_split_counts_and_independence_from_partitioning(spark):
    root = data_root("sf0.01")
    split = T.stratified_holdout_split(spark, root)
    rows = split.collect()
    by_label = {}
    for r in rows:
        by_label.setdefault(r.label, []).append(r.split)
    for label, splits in by_label.items():
        n = len(splits)
        assert splits.count("test") == int(np.floor(0.2 * n + 0.5)), label
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = {(r.loan_id, r.split) for r in T.stratified_holdout_split(spark, root).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert again == {(r.loan_id, r.split) for r in rows}
    assert len({r.loan_id for r in rows}) == len(rows)


def _newton_logistic(X, y, w, C, iters=100):
    """Independent solver: minimise 0.5|beta|^2 + C sum w_i logloss_i, intercept unpenalised."""
    Xb = np.hstack([X, np.ones((X.shape[0], 1))])
    beta = np.zeros(Xb.shape[1])
    reg = np.eye(Xb.shape[1]) / C
    reg[-1, -1] = 0.0
    for _ in range(iters):
        p = 1.0 / (1.0 + np.exp(-Xb @ beta))
        grad = Xb.T @ (w * (p - y)) + reg @ beta
        hess = (Xb * (w * p * (1 - p))[:, None]).T @ Xb + reg
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return beta


def test_logistic_coefficients_match_a_newton_solver(spark):
    root = data_root("sf0.01")
    got = {r.feature: r.coefficient for r in T.train_logistic_l2(spark, root).collect()}
    design = T.logistic_design(spark, root).filter(F.col("split") == "train")
    prep = T.fit_preprocessing(design, T.LOGISTIC_FEATURES)
    ready = T.apply_preprocessing(design, prep).select(*T.LOGISTIC_FEATURES, "label").toPandas()
    X = ready[T.LOGISTIC_FEATURES].to_numpy(dtype=float)
    y = ready["label"].to_numpy(dtype=float)
    counts = {c: (y == c).sum() for c in (0.0, 1.0)}
    w = np.array([len(y) / (2 * counts[v]) for v in y])
    beta = _newton_logistic(X, y, w, C=1.0)
    want = dict(zip(T.LOGISTIC_FEATURES + ["(intercept)"], beta))
    for k, v in want.items():
        assert abs(got[k] - v) <= max(1e-4 * abs(v), 1e-6), (k, got[k], v)
