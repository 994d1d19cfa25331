"""Distributed rank statistics against brute-force definitions on awkward inputs."""

import random
import statistics

import pytest

from loanlens.operators import ranking as R


def _pairwise_auc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    if not pos or not neg:
        return None
    won = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return won / (len(pos) * len(neg))


CASES = {
    "ties": [(0.4, 1), (0.4, 0), (0.4, 0), (0.1, 0), (0.9, 1), (0.9, 1)],
    "one_value": [(0.5, 1), (0.5, 0), (0.5, 1)],
    "one_class": [(0.1, 0), (0.2, 0)],
    "heavy_tail": [(float(10 ** (i % 9)), i % 2) for i in range(60)] + [(1e26, 1)],
    "fixture": [(0.1, 0), (0.4, 0), (0.4, 1), (0.7, 0), (0.8, 1), (0.9, 1)],
}


@pytest.mark.parametrize("name", list(CASES))
def test_exact_auc_equals_pairwise_definition(spark, name):
    rows = CASES[name]
    df = spark.createDataFrame([("g", s, y) for s, y in rows], "g string, s double, y int")
    got = R.exact_auc(df, ["g"], "s", "y", buckets=4).collect()[0].roc_auc
    want = _pairwise_auc(rows)
    assert (got is None and want is None) or abs(got - want) < 1e-12


def test_exact_median_matches_statistics_median(spark):
    rnd = random.Random(7)
    groups = {"a": [rnd.choice([1.0, 2.0, 2.0, 3.0, 1e9]) for _ in range(101)],
              "b": [float(i) for i in range(1, 5)],
              "c": [5.0]}
    df = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs] + [("b", None)],
                               "g string, v double")
    got = {r.g: r.median for r in R.exact_median(df, ["g"], "v", buckets=8).collect()}
    assert got == {g: statistics.median(vs) for g, vs in groups.items()}
    assert got["b"] == 2.5


def test_running_totals_without_groups(spark):
    df = spark.createDataFrame([(float(v), 1) for v in range(50)], "v double, n int")
    got = sorted((r.v, r.cum_n) for r in R.running_totals(df, [], "v", ["n"], buckets=7).collect())
    assert got == [(float(v), v + 1) for v in range(50)]


def test_smallest_k_is_exact(spark):
    ids = [f"L{i:04d}" for i in range(300)]
    random.Random(3).shuffle(ids)
    df = spark.createDataFrame([("m", i) for i in ids] + [("m", ids[0])], "g string, id string")
    got = R.smallest_k(df, ["g"], "id", 5, buckets=16).collect()[0].samples
    assert got == sorted(set(ids))[:5]


def test_auc_of_more_pairs_than_a_long_can_count(spark, monkeypatch):
    counts = spark.createDataFrame([("g", 0.2, 1_000_000_000, 4_000_000_000), ("g", 0.8, 3_000_000_000, 0)],
                                   "g string, s double, pos long, neg long")
    monkeypatch.setattr(R, "class_counts", lambda df, *_: df)
    assert R.exact_auc(counts, ["g"], "s", "y").collect()[0].roc_auc == pytest.approx(0.875)
