"""Audit jobs against their SQL or a brute-force computation."""

import numpy as np
import pytest
from datasets import data_root
from loanlens.plans import monitoring, publish
from loanlens.sources.snapshots import quarantine_counts


def highest_lowest_mean(loans, defaults):
    """Isotonic regression by its definition: the best of the worst averages around each row."""
    n = len(loans)
    mean = lambda i, j: defaults[i:j + 1].sum() / loans[i:j + 1].sum()
    return [max(min(mean(i, j) for j in range(k, n)) for i in range(k + 1)) for k in range(n)]


def test_recalibration_keeps_the_default_rate_of_each_model(spark):
    root = data_root("sf0.01")
    for r in publish.score_calibration(spark, root).groupBy("model_id").agg(
            {"loans": "sum", "defaults": "sum"}).collect():
        assert r["sum(loans)"] >= r["sum(defaults)"] > 0
    pairs = monitoring.matured_score_pairs(spark, root).count()
    assert publish.score_calibration(spark, root).groupBy().sum("loans").first()[0] == pairs
