"""Choosing and releasing default models: candidate settings side by side, and the release checklist."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.dates import as_date
from loanlens.operators import learners as LR
from loanlens.operators import ledger as L
from loanlens.operators import modeling as MD
from loanlens.operators import ranking as R
from loanlens.operators.reuse import shared
from loanlens.plans import training as TR
from loanlens.plans.silver import work_dir

# Settings compared by the search, as model family, setting and value.
CANDIDATES = [("logistic", "C", 0.01), ("logistic", "C", 0.1), ("logistic", "C", 1), ("random_forest", "depth", 5),
              ("random_forest", "depth", 10), ("boosted_trees", "depth", 3), ("boosted_trees", "depth", 5)]
MIN_VALIDATION_LOANS = 100
# Release checks: the limit, and whether a value keeps to it.
CHECKS = {"oot_auc": (0.80, lambda value: value >= 0.80), "oot_vs_test": (0.03, lambda value: value <= 0.03),
          "overfitting": (0.05, lambda value: value < 0.05), "missing_inputs": (0.10, lambda value: value <= 0.10)}


def fit_candidate(train: DataFrame, kind: str, value: float):
    """One candidate, fitted on rows with the model inputs, `label` and `_weight`."""
    if kind == "logistic":
        return LR.fit_logistic(train, TR.LOGISTIC_FEATURES, "label", "_weight", C=value)
    if kind == "random_forest":
        return LR.fit_forest(train, TR.LOGISTIC_FEATURES, "label", "_weight", depth=value)
    return LR.fit_boosted(train, TR.LOGISTIC_FEATURES, "label", depth=value)


def hyperparameter_search(spark: SparkSession, root: str, snapshot: str = TR.DEFAULT_SNAPSHOT,
                          candidates: list = CANDIDATES, parallel: int = 4) -> DataFrame:
    """Fit every candidate on the training window, compare them on the validation window, keep the best.

    The inputs are prepared and stored once, and `parallel` candidates are fitted at a time. The best
    validation AUC wins, then the accuracy, then the order of the list; nothing is selected from fewer
    than `MIN_VALIDATION_LOANS` loans. The winner is registered as `tuned_default` with its setting.
    """
    design = TR.logistic_design(spark, root, snapshot).where("split IN ('train', 'validation')")
    design = shared(design)
    train = design.where("split = 'train'")
    prep = TR.fit_preprocessing(train, TR.LOGISTIC_FEATURES)
    ready = shared(LR.with_weights(TR.apply_preprocessing(design, prep), "label", MD.balanced_weights(train, "label")))
    learned, held = ready.where("split = 'train'"), ready.where("split = 'validation'")
    loans = held.count()
    if learned.select("label").distinct().count() < 2:
        return search_result(spark, [(kind, f"{name}={value}", loans, None, None, False) for kind, name, value in candidates])

    with ThreadPoolExecutor(parallel) as pool:
        models = list(pool.map(lambda c: fit_candidate(learned, c[0], c[2]), candidates))
    scored = shared(reduce(DataFrame.unionByName, [
        LR.score(model, held, TR.LOGISTIC_FEATURES).select(F.lit(i).alias("candidate"), "label", "prediction_proba", "prediction_label")
        for i, model in enumerate(models)]))
    metrics = {r.candidate: r for r in LR.evaluate(scored, ["candidate"]).collect()}
    auc = [metrics[i].roc_auc if i in metrics else None for i in range(len(models))]
    accuracy = [metrics[i].accuracy if i in metrics else None for i in range(len(models))]
    ranked = sorted((i for i in range(len(models)) if auc[i] is not None), key=lambda i: (-auc[i], -accuracy[i], i))
    best = ranked[0] if ranked and loans >= MIN_VALIDATION_LOANS else None
    if best is not None:
        kind, name, value = candidates[best]
        LR.save_bundle(spark, work_dir(spark, "model_store", root), "tuned_default", "v" + as_date(snapshot).strftime("%Y_%m"),
                       kind, models[best], {
                           "features": TR.LOGISTIC_FEATURES, "prep": prep, "training_snapshot": str(as_date(snapshot)),
                           "label_definition": L.label_tag(), "hyperparameters": {name: value},
                           "metrics": {"validation_loans": loans, "roc_auc": auc[best], "accuracy": accuracy[best]}})
    return search_result(spark, [(kind, f"{name}={value}", loans, auc[i], accuracy[i], i == best)
                                 for i, (kind, name, value) in enumerate(candidates)])


def search_result(spark: SparkSession, rows: list) -> DataFrame:
    return spark.createDataFrame(rows, "model_type string, setting string, validation_loans long, val_roc_auc double, "
                                       "val_accuracy double, selected boolean")


def release_check(spark: SparkSession, root: str, snapshot: str = TR.DEFAULT_SNAPSHOT) -> DataFrame:
    """Retrain the default model and test it against the release checklist.

    Checks the out-of-time AUC, its distance from the test AUC, the loss of AUC from training to
    validation, and the greatest share of missing values in an input. The model is registered as
    `default_release` with its checks and whether it is released; deployed models stay as they are.
    """
    design = shared(TR.logistic_design(spark, root, snapshot))
    model, prep = TR.fit_default_model(design)
    scored = TR.score_applications(model, prep, design)
    auc = {r.split: r.roc_auc for r in R.exact_auc(scored, ["split"], "prediction_proba", "label").collect()}
    missing = design.where("split = 'train'").agg(*[F.avg(F.col(c).isNull().cast("double")) for c in TR.LOGISTIC_FEATURES]).first()

    def gap(a: str, b: str) -> float | None:
        return None if auc.get(a) is None or auc.get(b) is None else auc[a] - auc[b]

    apart = gap("oot", "test")
    values = {"oot_auc": auc.get("oot"), "oot_vs_test": apart if apart is None else abs(apart),
              "overfitting": gap("train", "validation"), "missing_inputs": max((m for m in missing if m is not None), default=None)}
    passed = {name: value is not None and CHECKS[name][1](value) for name, value in values.items()}
    releasable = all(passed.values())
    LR.save_bundle(spark, work_dir(spark, "model_store", root), "default_release", "v" + as_date(snapshot).strftime("%Y_%m"),
                   "logistic", model, {
                       "features": TR.LOGISTIC_FEATURES, "prep": prep, "training_snapshot": str(as_date(snapshot)),
                       "label_definition": L.label_tag(), "hyperparameters": LR.LOGISTIC_PARAMS, "metrics": auc,
                       "checks": values, "released": releasable})
    return spark.createDataFrame([(name, value, CHECKS[name][0], passed[name], releasable) for name, value in values.items()],
                                 "check string, value double, limit double, passed boolean, releasable boolean")
