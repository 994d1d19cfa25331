"""Candidate search, release checklist, default forecast, and what the tree models learn."""

import datetime as dt
import json
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from loanlens.operators import learners as LR
from loanlens.plans import forecasts


def auc(labels, scores):
    """Share of (defaulted, good) pairs ranked right; ties count half."""
    bad, good = [s for l, s in zip(labels, scores) if l], [s for l, s in zip(labels, scores) if not l]
    return np.mean([(b > g) + (b == g) / 2 for b in bad for g in good])


def test_calibrated_rates_are_looked_up_in_order(spark):
    rng = random.Random(2)
    learnt = {m: sorted((rng.random(), i / 40) for i in range(40)) for m in "ab"}
    learnt = {m: list(zip(sorted(p for p, _ in rows), sorted(r for _, r in rows))) for m, rows in learnt.items()}
    asked = [(m, rng.random()) for m in "abc" for _ in range(200)] + [("a", 0.0), ("b", 1.0), ("a", learnt["a"][3][0])]
    rates = forecasts.calibrated_rates(
        spark.createDataFrame([(m, *row) for m, rows in learnt.items() for row in rows], "model_id string, prediction_proba double, rate double"),
        spark.createDataFrame(asked, "model_id string, prediction_proba double"))
    got = {(r.model_id, r.prediction_proba): r.calibrated_proba for r in rates.collect()}
    for m, score in asked:
        below = [rate for p, rate in learnt.get(m, []) if p <= score]
        assert got[m, score] == (below[-1] if below else learnt[m][0][1] if m in learnt else None)


@pytest.fixture(scope="module")
def separable(spark):
    """Invented rows on which only `x` tells the label; a fifth is set aside."""
    rng = random.Random(4)
    rows = [(i, rng.random(), rng.random(), i % 5 == 0) for i in range(1500)]
    return spark.createDataFrame([(i, x, y, int(0.3 < x < 0.7), 1.0, aside) for i, x, y, aside in rows],
                                 "id long, x double, y double, label int, _weight double, aside boolean")


def test_tree_models_learn_what_tells_the_label(separable):
    train, test = separable.where("NOT aside"), separable.where("aside")
    fitted = {"forest": LR.fit_forest(train, ["y", "x"], "label", "_weight", trees=20, depth=4),
              "boosted": LR.fit_boosted(train, ["y", "x"], "label", rounds=15, rate=0.3)}
    for model in fitted.values():
        assert LR.importances(model, ["y", "x"])[0][0] == "x"
        (row,) = LR.evaluate(LR.score(model, test, ["y", "x"]).withColumn("part", F.lit("test")), ["part"]).collect()
        assert row.samples == 300 and row.accuracy > 0.95 and row.roc_auc > 0.98


def test_boosting_stops_when_validation_no_longer_improves(separable):
    noise = separable.withColumn("label", (F.rand(1) > 0.5).cast("int"))
    stopped = LR.fit_boosted(noise, ["y"], "label", rounds=30, rate=0.3, validation="aside")
    assert stopped.getNumTrees < 30
    useful = LR.fit_boosted(separable, ["x"], "label", rounds=5, rate=0.1, validation="aside")
    assert useful.getNumTrees == 5
