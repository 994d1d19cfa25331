"""Worked small cases: each operator on a handful of rows built here, with hand-checked results."""

import datetime as dt
import math
import random
import statistics

from pyspark.sql import functions as F

from loanlens.functions import dates as D
from loanlens.functions import numbers as N
from loanlens.functions import text as X
from loanlens.operators import bureau as B
from loanlens.operators import governance as G
from loanlens.operators import learners as LR
from loanlens.operators import ledger as L
from loanlens.operators import metrics as M
from loanlens.operators import modeling as MD
from loanlens.operators import quality as Q
from loanlens.operators import ranking as R
from loanlens.operators import temporal as T


def _col(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_numeric_cleaners(spark):
    assert _col(spark, ["34_", "-500", "100.0", "_"], N.unsigned_int) == [34, 500, 1000, None]
    assert _col(spark, ["__250.5__", "-3.5", "1.2.3"], N.unsigned_decimal) == [250.5, 3.5, None]
    assert _col(spark, ["-12", "7_", "-"], N.signed_int) == [-12, 7, None]
    assert _col(spark, ["$1,200.50_", "-3.5", "abc", "NaN", "1e400"], N.clean_decimal) == [1200.5, -3.5, None, None, None]
    assert _col(spark, ["4.7", "-4.7", "99999999999"], N.clean_int) == [4, -4, None]


def test_dates_parse_strictly(spark):
    got = _col(spark, ["1/5/23", "2023-05-01", "1/5/2023", "31/2/23", " 2023-05-01", None], D.parse_date_multi)
    assert got == [dt.date(2023, 5, 1), dt.date(2023, 5, 1), None, None, None, None]
    assert _col(spark, ["1/5/2023", "1/5/23"], D.parse_dmy4) == [dt.date(2023, 5, 1), None]
    assert _col(spark, ["LN1_2024_07_01", "LN1_2024_13_01", "LN1"], D.loan_id_cohort) == [dt.date(2024, 7, 1), None, None]


def test_iso_dates_are_cast_without_a_format(spark):
    odd = ["2024-02-29", "0000-01-01", "2023-02-29", "2023-05-01\n", "2023-5-1", "2023-05-01 ", "+2023-05-1", "2023-05-01T00:00"]
    assert _col(spark, odd, lambda c: D.parse_iso(c).cast("string")) == ["2024-02-29", "0000-01-01"] + [None] * 6
    df = spark.createDataFrame([("2024-02-29",)], "v string").select(D.parse_iso("v"))
    assert "gettimestamp" not in df._jdf.queryExecution().optimizedPlan().toString().lower()


def test_a_number_is_cleaned_once(spark):
    df = spark.createDataFrame([("1_0",), ("-1e999",), (None,)], "v string").select(N.clean_decimal("v").alias("x"))
    assert [r.x for r in df.collect()] == [10.0, None, None]
    assert df._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace") == 1


def test_filters_do_not_repeat_the_cleaning_of_numbers(spark):
    df = spark.createDataFrame([("1_0", "2"), ("900", "3")], "Annual_Income string, Num_of_Loan string")
    kept = B.clean_numeric_audited(df, list(df.columns)).where("Annual_Income BETWEEN 5 AND 100")
    assert [tuple(r) for r in kept.collect()] == [(10.0, 2, "1_0", "2")]
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace(Annual_Income") == 1


def test_loan_types_are_whole_words(spark):
    texts = ["Auto Loan, and Auto-Loan", "Auto Loans", "xAuto Loan", "auto-loan", None]
    df = spark.createDataFrame([(t,) for t in texts], "Type_of_Loan string")
    flags = B.with_loan_type_columns(df, ["Auto Loan", "auto-loan"])
    assert [r.has_auto_loan for r in flags.collect()] == [1, 0, 0, 1, 0]


def test_age_replacement_and_durations(spark):
    df = spark.createDataFrame([(-1,), (10,), (150,), (151,)], "Age int")
    capped = [r[0] for r in df.select(F.when(F.col("Age") < 0, 18).when(F.col("Age") > 150, 65)
                                      .otherwise(F.col("Age"))).collect()]
    assert capped == [18, 10, 150, 65]
    texts = ["10 Years and 9 Months", "1 Year and 1 Month", "NA", None]
    assert _col(spark, texts, lambda c: X.duration_months(c, singular=False, null_as_zero=True)) == [129, 0, 0, 0]
    assert _col(spark, texts, lambda c: X.duration_months(c, singular=True)) == [129, 13, 0, None]


def test_income_quarantine_bounds(spark):
    df = spark.createDataFrame([("999",), ("1000",), ("10000",), (None,)], "Annual_Income string") \
        .withColumn("Monthly_Inhand_Salary", F.lit(5000.0))
    rows = Q.income_quarantine(df).select("rule", "valid_income_soft").collect()
    assert [(r.rule, r.valid_income_soft) for r in rows] == [
        ("Annual_Income", False), (None, False), (None, True), (None, False)]


def test_days_past_due_and_labels(spark):
    rows = [("L1", "CUS_0x1", 6, "2023-07-01", 100.0, 100.0), ("L2", "CUS_0x2", 6, "2023-03-01", 100.0, 100.0),
            ("L3", "CUS_0x3", 6, "2023-07-01", 100.0, 150.0), ("L4", "CUS_0x4", 6, "2023-07-01", 0.0, 100.0)]
    df = spark.createDataFrame(rows, "loan_id string, Customer_ID string, installment_num int, "
                                     "snapshot_date string, due_amt double, overdue_amt double") \
        .withColumn("ingested_at", F.current_timestamp())
    out = {r.loan_id: (r.dpd, r.label) for r in L.with_days_past_due(
        df.withColumn("snapshot_date", D.parse_date_multi("snapshot_date"))).select(
        "loan_id", "dpd", (F.col("dpd") >= 30).cast("int").alias("label")).collect()}
    assert out == {"L1": (30, 1), "L2": (28, 0), "L3": (61, 1), "L4": (0, 0)}
    labels = {r.loan_id: r.label for r in L.labels_from_current(df).collect()}
    assert labels == {"L1": 1, "L2": 0, "L3": 1, "L4": 0}


def test_overdue_window_label(spark):
    rows = []
    for loan, bad in (("A", 2), ("B", 3), ("C", 6), ("D", 7)):
        for i in range(0, 8):
            rows.append((f"{loan}_2023_01_01", "CUS_0x1", "2023-01-01", i, 10.0 if i == bad else 0.0))
    df = spark.createDataFrame(rows, "loan_id string, Customer_ID string, loan_start_date string, "
                                     "installment_num int, overdue_amt double") \
        .withColumn("ingested_at", F.current_timestamp())
    got = {r.loan_id[0]: r.label for r in L.overdue_window_labels(df).collect()}
    assert got == {"A": 0, "B": 1, "C": 1, "D": 0}


def test_loan_type_vocabulary(spark):
    df = spark.createDataFrame([("Auto Loan, Auto Loan, and Credit-Builder Loan",), ("Not Specified",), (None,)],
                               "Type_of_Loan string")
    got = {r.token: r.records for r in B.loan_type_vocabulary(df).collect()}
    assert got == {"Auto Loan": 1, "Credit-Builder Loan": 1}
    flags = {(r.Type_of_Loan, r.feature): r.flag for r in B.loan_type_indicators(df, sorted(got)).collect()}
    assert flags[("Not Specified", "has_auto_loan")] == 0
    assert flags[("Auto Loan, Auto Loan, and Credit-Builder Loan", "has_credit_builder_loan")] == 1


def test_prior_and_lookback_means(spark):
    spine = spark.createDataFrame([("L1", "C1")], "loan_id string, Customer_ID string") \
        .withColumn("loan_start_date", F.to_date(F.lit("2023-07-01")))
    ev = spark.createDataFrame([("C1", "2023-01-01", 1), ("C1", "2023-01-02", 2), ("C1", "2023-07-01", 4),
                                ("C1", "2023-07-02", 8)], "Customer_ID string, d string, fe int") \
        .withColumn("event_date", F.to_date("d"))
    prior = T.window_stats(spine, ev, "loan_start_date", "event_date", T.strictly_before,
                           [F.avg("fe").alias("m")]).collect()[0].m
    look = T.window_stats(spine, ev, "loan_start_date", "event_date", T.days_back_inclusive(180),
                          [F.avg("fe").alias("m"), F.count(F.lit(1)).alias("n")]).collect()[0]
    assert prior == 1.5 and (look.m, look.n) == (3.0, 2)


def test_train_median_is_interpolated(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    row = MD.exact_medians(df, ["x"]).collect()[0]
    assert (row.median, row.missing) == (2.5, 1)


def test_binary_metrics_fixture(spark):
    rows = [(0.1, 0), (0.4, 0), (0.4, 1), (0.7, 0), (0.8, 1), (0.9, 1)]
    df = spark.createDataFrame([("m", s, y) for s, y in rows], "model_id string, prediction_proba double, label int") \
        .withColumn("prediction_label", (F.col("prediction_proba") > 0.5).cast("int"))
    c = M.confusion_metrics(df, ["model_id"]).collect()[0]
    assert (c.tn, c.fp, c.fn, c.tp) == (2, 1, 1, 2)
    for m in ("accuracy", "precision", "recall", "f1_score"):
        assert abs(c[m] - 2 / 3) < 1e-12
    ranked = R.auc_and_median(df, ["model_id"], "prediction_proba", "label").collect()[0]
    assert abs(ranked.roc_auc - 0.833333) < 1e-6 and abs(ranked.median - 0.55) < 1e-12
    stats = M.score_statistics(df, ["model_id"]).collect()[0]
    assert abs(stats.mean - 0.55) < 1e-12 and abs(stats.std - 0.275379) < 1e-6


def test_psi_with_baseline_edges(spark):
    exp = spark.createDataFrame([("m", v) for v in (0.1, 0.2, 0.3, 0.4)], "model_id string, prediction_proba double")
    act = spark.createDataFrame([("m", v) for v in (0.6, 0.7, 0.8, 0.9)], "model_id string, prediction_proba double")
    psi = M.psi_two_samples(exp, act, "model_id", bins=2).collect()[0]
    want = (1.0 - 0.5) * math.log(1.0 / 0.5) + (0.0001 - 0.5) * math.log(0.0001 / 0.5)
    assert abs(psi.psi - want) < 1e-9 and psi.drift_status == "Critical Drift"
    same = M.psi_two_samples(exp, exp, "model_id", bins=10).collect()[0]
    assert abs(same.psi) < 1e-12 and same.drift_status == "No Drift"


def test_governance_actions(spark):
    cases = {"a": (0.73, 0.80, 0.86), "b": (0.785, 0.80, 0.86), "c": (0.81, 0.80, 0.86), "d": (0.80, 0.80, None)}
    rows = [(k, dt.date(2025, 1, 1), auc, acc, 0.7, 0.7, 0.7) for k, (auc, acc, _) in cases.items()]
    records = spark.createDataFrame(rows, "model_id string, snapshot_date date, roc_auc double, accuracy double, "
                                          "f1_score double, precision double, recall double")
    long = G.unpivot_metrics(records, ["model_id", "snapshot_date"], [m[0] for m in G.METRIC_LIMITS])
    base = spark.createDataFrame([(k, "roc_auc", b) for k, (_, _, b) in cases.items()],
                                 "model_id string, metric string, baseline double")
    rated = long.join(F.broadcast(G.limits_table(spark)), "metric").join(base, ["model_id", "metric"], "left") \
        .withColumn("status", G.metric_status(F.col("value"), F.col("business"), F.col("data_science"),
                                              F.col("max_drop"), F.col("baseline")))
    got = {r.model_id: r.action for r in G.overall_action(rated, ["model_id", "snapshot_date"]).collect()}
    assert got == {"a": "retrain", "b": "active_monitoring", "c": "active_monitoring", "d": "monitor"}


def test_backfill_months_and_windows():
    months = [D.add_months_py("2024-12-01", -k) for k in range(7, -1, -1)]
    assert months[0] == dt.date(2024, 5, 1) and months[-1] == dt.date(2024, 12, 1)


def test_equal_width_bins_clamp_extreme_values(spark):
    df = spark.createDataFrame([(-3.3e26,), (0.0,), (0.55,), (1.0,), (1e30,)], "v double")
    got = [r[0] for r in df.select(M.equal_width_bin(F.col("v"), F.lit(0.0), F.lit(1.0), 10)).collect()]
    assert got == [1, 1, 6, 10, 10]


def test_duration_overflow_gives_null(spark):
    # Made-up junk duration for the test: a year count whose month total exceeds int range.
    got = _col(spark, ["999999999 Years and 1 Month", "2 Years"], lambda c: X.duration_months(c, singular=True))
    assert got == [None, 24]


def test_invalid_value_policies(spark):
    df = spark.createDataFrame([(1, 5.0), (2, -1.0), (3, None)], "id int, amt double")
    valid = F.col("amt") >= 0
    kept, rejected = Q.handle_invalid(df, "amt", valid, "quarantine")
    assert sorted(r.id for r in kept.collect()) == [1] and sorted(r.id for r in rejected.collect()) == [2, 3]
    flagged, none = Q.handle_invalid(df, "amt", valid, "flag")
    assert none is None and [r.valid_amt for r in flagged.orderBy("id").collect()] == [True, False, False]
    defaulted, _ = Q.handle_invalid(df, "amt", valid, "default", 0.0)
    assert [r.amt for r in defaulted.orderBy("id").collect()] == [5.0, 0.0, 0.0]
    nulled, _ = Q.handle_invalid(df, "amt", valid, "null")
    assert [r.amt for r in nulled.orderBy("id").collect()] == [5.0, None, None]
    dropped, gone = Q.handle_invalid(df, "amt", valid, "drop")
    assert dropped.count() + gone.count() == df.count()
    unchanged, _ = Q.handle_invalid(df, "amt", valid, "default")
    assert [r.amt for r in unchanged.orderBy("id").collect()] == [5.0, -1.0, None]


def test_running_sums_equal_the_events_in_each_window(spark):
    rng = random.Random(6)
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n)
    events = [(rng.choice("AB"), day(rng.randrange(60)), rng.choice([None, -3, 5, 2**40])) for _ in range(150)]
    spine = [(i, rng.choice("ABC"), day(rng.randrange(-5, 70))) for i in range(40)]
    frame = spark.createDataFrame(events, "Customer_ID string, day date, x long")
    asked = spark.createDataFrame(spine, "loan_id long, Customer_ID string, at date")
    for first, last in ((None, -1), (-10, 0), (None, 0)):
        sums = T.running_sums(asked, frame, "at", "day", {"n": F.lit(1), "total": F.col("x")}, first, last)
        got = {(r.Customer_ID, r.at): (r.n, r.total) for r in sums.collect()}
        for _, who, at in spine:
            inside = [x for c, d, x in events if c == who and (first is None or d >= at + dt.timedelta(days=first))
                      and d <= at + dt.timedelta(days=last)]
            assert got[who, at] == (len(inside), sum(x or 0 for x in inside))


def test_medians_by_narrowing_ranges(spark):
    rng = random.Random(8)
    columns = {"even": [rng.random() for _ in range(400)], "ties": [rng.choice([1.0, 2.0, 7.5]) for _ in range(400)],
               "wild": [rng.choice([-1e300, 1e300, 3.0, rng.gauss(0, 1), None]) for _ in range(400)],
               "one": [4.0] + [None] * 399, "none": [None] * 400, "nan": [float("nan"), 1.0, 2.0] + [None] * 397,
               "close": [1 + rng.randrange(9) * 2**-52 for _ in range(400)], "pair": [-5.0, 8.0] + [None] * 398}
    df = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{c} double" for c in columns))
    got = {r.column_name: (r.median, r.missing) for r in MD.exact_medians(df, list(columns)).collect()}
    for c, values in columns.items():
        known = [v for v in values if v is not None and v == v]
        assert got[c] == (statistics.median(known) if known else None, len(values) - len(known)), c
    assert {r.median for r in MD.exact_medians(df.limit(0), ["even", "ties"]).collect()} == {None}


def test_fits_store_only_the_columns_they_read(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(LR, "shared", lambda df: stored.append(set(df.columns)) or df)
    df = spark.createDataFrame([(f"loan {i}", i % 5.0, i % 3.0, i % 2, 1.0, i > 40) for i in range(60)],
                               "loan_id string, x double, y double, label int, _weight double, _aside boolean")
    LR.fit_logistic(df, ["x", "y"], "label", "_weight")
    LR.fit_boosted(df, ["x", "y"], "label", rounds=2, validation="_aside")
    assert stored == [{LR.FEATURES_COL, "label", "_weight"}, {LR.FEATURES_COL, "label", "_aside"}]


def test_column_statistics_over_several_blocks(spark):
    columns = [f"c{i}" for i in range(2 * MD.BLOCK_COLUMNS + 1)]
    df = spark.createDataFrame([[float(i * k) for i in range(len(columns))] for k in (1, 2, 6)], columns)
    medians = {r.column_name: r.median for r in MD.exact_medians(df, columns).collect()}
    stats = {r.column_name: (r.mean, r.n) for r in MD.standard_stats(df, columns).collect()}
    assert medians == {c: 2.0 * i for i, c in enumerate(columns)}
    assert stats == {c: (3.0 * i, 3) for i, c in enumerate(columns)}
