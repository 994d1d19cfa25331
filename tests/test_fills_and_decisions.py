"""Approximate medians against exact ranks, filled features, and decisions over all months."""

import datetime as dt

from pyspark.sql import functions as F

from datasets import data_root
from loanlens.operators import bureau as B
from loanlens.plans import cleaning, features, monitoring
from loanlens.sources.tables import read_table


def test_approximate_medians_lie_near_the_middle_rank(spark):
    root = data_root("sf0.01")
    table = B.numeric_bureau_columns(read_table(spark, root, "customer_financials")).select(*B.APPROX_MEDIAN_COLUMNS).toPandas()
    rows = cleaning.approx_median_fill(spark, root).collect()
    assert sorted(r.column_name for r in rows) == sorted(B.APPROX_MEDIAN_COLUMNS)
    for r in rows:
        values = table[r.column_name].dropna()
        below, upto = (values < r.median).sum(), (values <= r.median).sum()
        assert r.n == len(values) and upto > below
        assert below - 1 <= r.n * 0.51 and upto + 1 >= r.n * 0.49


def test_modelling_table_has_no_missing_numbers(spark):
    root = data_root("sf0.01")
    table = features.gold_features_strict(spark, root)
    numbers = [c for c in features.STRICT_FEATURES if c not in ("Credit_Mix", "Occupation", "loan_amt", "tenure")]
    missing = table.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in numbers]).first().asDict()
    assert table.count() > 0 and not any(missing.values()), missing


def test_decision_history_holds_each_months_decision(spark):
    root = data_root("sf0.01")
    history = monitoring.decision_history(spark, root).where(F.col("snapshot_date") == dt.date(2025, 1, 1))
    pick = lambda rows: sorted((r.model_id, r.action, tuple(r.alerts), r.total_samples) for r in rows.collect())
    assert pick(history) == pick(monitoring.retrain_decision(spark, root, "2025-01-01")) != []
