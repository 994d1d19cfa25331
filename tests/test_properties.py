"""Properties: results do not depend on the partition count; AUC equals its pairwise definition."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from datasets import data_root
from loanlens.operators import ranking as R
from loanlens.plans import history, monitoring, portfolio

JOBS = [portfolio.default_rate_by_origination_month, portfolio.delinquency_by_snapshot,
        history.asof_customer_profile, monitoring.period_metrics]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_result_does_not_depend_on_partition_count(spark, job):
    root = data_root("odd")
    want = sorted(map(tuple, job(spark, root).collect()), key=repr)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        got = sorted(map(tuple, job(spark, root).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert got == want


def _pairwise(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    if not pos or not neg:
        return None
    return sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 20).map(lambda k: k / 20), st.integers(0, 1)), min_size=1, max_size=40))
def test_auc_equals_pairwise_share(spark, rows):
    df = spark.createDataFrame([("g", s, y) for s, y in rows], "g string, s double, y int")
    got = R.exact_auc(df, ["g"], "s", "y", buckets=5).collect()[0].roc_auc
    want = _pairwise(rows)
    assert (got is None and want is None) or abs(got - want) < 1e-12


def test_feature_psi_matches_a_direct_computation(spark):
    import math

    from loanlens.operators import modeling as MD
    from loanlens.plans import features as FT
    root = data_root("sf0.01")
    psi = {(r.feature, r.month): r.psi for r in FT.feature_psi(spark, root).collect()}
    fs = FT.feature_store(spark, root).select("feature_snapshot_date", "loan_amt").toPandas()
    lo, hi = MD.relative_windows(FT.DEFAULT_CUTOFF, 6)["train"]
    base = fs[(fs.feature_snapshot_date >= lo) & (fs.feature_snapshot_date <= hi)].loan_amt.dropna()
    a_lo, a_hi = base.min(), base.max()

    def shares(values):
        bins = [0] * 10
        for v in values:
            b = 0 if a_hi == a_lo else min(max(math.floor((v - a_lo) * 10 / (a_hi - a_lo)), 0), 9)
            bins[b] += 1
        return [max(c / len(values), 0.0) for c in bins]

    e = [x if x > 0 else 0.0001 for x in shares(list(base))]
    month = sorted({m for f, m in psi if f == "loan_amt"})[-1]
    cur = fs[fs.feature_snapshot_date == month].loan_amt.dropna()
    a = [x if x > 0 else 0.0001 for x in shares(list(cur))]
    want = sum((ai - ei) * math.log(ai / ei) for ai, ei in zip(a, e))
    assert abs(psi[("loan_amt", month)] - want) < 1e-9
