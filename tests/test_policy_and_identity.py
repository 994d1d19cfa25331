"""Ledger reconciliation, identity links, anonymised release, cut-offs and the scorecard."""

import math

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from datasets import data_root, duck_for
from loanlens.operators.identity import publishable_traits
from loanlens.plans import customers as C
from loanlens.plans import policy, portfolio
from loanlens.plans import training as TR

CASES = [
    (portfolio.ledger_reconciliation, portfolio.LEDGER_RECONCILIATION_SQL),
    (C.customer_identity_links, C.CUSTOMER_IDENTITY_LINKS_SQL),
    (C.anonymised_loan_release, C.ANONYMISED_LOAN_RELEASE_SQL),
    (policy.approval_cutoff_impact, policy.APPROVAL_CUTOFF_IMPACT_SQL),
]


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_its_sql(spark, dataset, job, sql):
    root = data_root(dataset)
    assert_same_rows(job(spark, root), duck_for(root).execute(sql))


def test_small_groups_give_up_their_last_traits(spark):
    people = [(f"p{i}", 2024, "young", "cook") for i in range(3)] + [("p0", 2024, "young", "cook")] * 5
    people += [("q1", 2024, "young", "smith"), ("q2", 2024, "young", "baker"), ("q3", 2024, "young", "poet")]
    people += [("r1", 2024, "old", "cook"), ("r2", 2024, "old", "smith"), ("s1", 2023, "old", "cook")]
    frame = spark.createDataFrame(people, "id string, year int, age string, job string")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in publishable_traits(frame, "id", ["year", "age", "job"], least=3).collect()}
    hidden = {(2024, "young", job): (2024, "young", "*") for job in ("smith", "baker", "poet")}
    assert got == {(2024, "young", "cook"): (2024, "young", "cook"), **hidden}  # two old people are too few to show


def test_scorecard_bins_follow_their_definition_and_score_like_the_model(spark):
    root = data_root("sf0.01")
    card = policy.default_scorecard(spark, root)
    rows = card.collect()
    train = TR.logistic_design(spark, root).where("split = 'train'").toPandas()
    bad = train["label"].sum()
    for feature in ("loan_amt", "tenure", "avg_fe_3_last_6m"):
        known = sorted(float(v) for v in train[feature].dropna())
        place = {v: 1 + 10 * known.index(v) // len(known) for v in set(known)}
        bins = train[feature].map(lambda v: place[float(v)] if v == v and v is not None else 0)
        mine = {r.bin: r for r in rows if r.feature == feature}
        assert set(mine) == set(bins)
        for number, r in mine.items():
            labels = train["label"][bins == number]
            assert (r.loans, r.defaults) == (len(labels), labels.sum())
            b, g = (r.defaults + 0.5) / (bad + 0.5), (r.loans - r.defaults + 0.5) / (len(train) - bad + 0.5)
            assert math.isclose(r.woe, math.log(b / g), rel_tol=1e-9, abs_tol=1e-12)

    # With balanced weights, an unpenalised intercept makes the weighted mean score one half.
    design = TR.logistic_design(spark, root).where("split = 'train'")
    scored = design.withColumn("p", policy.scorecard_probability(card, TR.LOGISTIC_FEATURES))
    means = {r.label: r.p for r in scored.groupBy("label").agg(F.avg("p").alias("p")).collect()}
    assert means[1] > means[0] and math.isclose((means[0] + means[1]) / 2, 0.5, abs_tol=1e-5)
