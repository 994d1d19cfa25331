"""Model performance and drift metrics as grouped aggregates.

Every metric takes grouping columns, so one job covers every model, month or split at once.
Counts come from `count_if` in a single aggregate with partial aggregation before the shuffle;
rank-based metrics (AUC, curves, medians) use the bucketed running totals of `ranking`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.operators import ranking as R

# Probability above which a loan is predicted to default.
DECISION_THRESHOLD = 0.5
# Zero bin shares are replaced by this value before taking logarithms in the PSI.
PSI_FLOOR = 0.0001


def latest_scores(scores: DataFrame) -> DataFrame:
    """Latest score per (model_id, loan_id) by `inference_timestamp`, with the predicted class."""
    w = Window.partitionBy("model_id", "loan_id").orderBy(F.col("inference_timestamp").desc())
    return (scores.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")
            .withColumn("prediction_label",
                        (F.col("prediction_proba") > DECISION_THRESHOLD).cast("int")))


def scored_pairs(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Latest scores joined to their loans' labels on loan and customer; unlabelled scores drop."""
    lab = labels.select("loan_id", "Customer_ID", "label")
    return latest_scores(scores).join(lab, ["loan_id", "Customer_ID"], "inner")


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, 0 for a zero divisor."""
    return F.when(den != 0, num / den).otherwise(F.lit(0.0))


def confusion_counts(df: DataFrame, group_cols: list, label="label",
                     prediction="prediction_label") -> DataFrame:
    """n, tn, fp, fn, tp per group with the label as truth."""
    y, p = F.col(label), F.col(prediction)
    return df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"))


def threshold_metrics(tn="tn", fp="fp", fn="fn", tp="tp", n="n") -> dict:
    """Accuracy, precision, recall and F1 from confusion counts; a zero divisor gives 0."""
    tn, fp, fn, tp, n = (F.col(c) for c in (tn, fp, fn, tp, n))
    precision = safe_ratio(tp, tp + fp)
    recall = safe_ratio(tp, tp + fn)
    return {
        "accuracy": safe_ratio(tp + tn, n),
        "precision": precision,
        "recall": recall,
        "f1_score": safe_ratio(2 * precision * recall, precision + recall),
    }


def confusion_metrics(df: DataFrame, group_cols: list) -> DataFrame:
    """Confusion counts, their percentage of all rows, and the four threshold metrics."""
    c = confusion_counts(df, group_cols)
    pct = {f"pct_{k}": 100.0 * F.col(k) / F.col("n") for k in ("tn", "fp", "fn", "tp")}
    return c.withColumns(pct).withColumns(threshold_metrics())


def classification_report(df: DataFrame, group_cols: list) -> DataFrame:
    """Precision, recall, F1 and support per class, with macro and weighted averages."""
    c = confusion_counts(df, group_cols)
    tn, fp, fn, tp, n = (F.col(k) for k in ("tn", "fp", "fn", "tp", "n"))

    def cls(name, t_pos, f_pos, f_neg, support):
        p = safe_ratio(t_pos, t_pos + f_pos)
        r = safe_ratio(t_pos, t_pos + f_neg)
        return F.struct(F.lit(name).alias("class_name"), p.alias("precision"), r.alias("recall"),
                        safe_ratio(2 * p * r, p + r).alias("f1"), support.alias("support"))

    rows = c.select(*group_cols, "n", cls("0", tn, fn, fp, tn + fp).alias("c0"),
                    cls("1", tp, fp, fn, tp + fn).alias("c1"))
    macro = F.struct(F.lit("macro avg").alias("class_name"),
                     ((F.col("c0.precision") + F.col("c1.precision")) / 2).alias("precision"),
                     ((F.col("c0.recall") + F.col("c1.recall")) / 2).alias("recall"),
                     ((F.col("c0.f1") + F.col("c1.f1")) / 2).alias("f1"),
                     F.col("n").alias("support"))

    def weighted(m):
        return (F.col(f"c0.{m}") * F.col("c0.support") + F.col(f"c1.{m}") * F.col("c1.support")) / F.col("n")

    wavg = F.struct(F.lit("weighted avg").alias("class_name"), weighted("precision").alias("precision"),
                    weighted("recall").alias("recall"), weighted("f1").alias("f1"),
                    F.col("n").alias("support"))
    return rows.select(*group_cols, F.inline(F.array("c0", "c1", macro, wavg)))


def score_statistics(df: DataFrame, group_cols: list, score="prediction_proba",
                     prefix: str = "", suffix: str = "") -> DataFrame:
    """Count, mean, exact median, population deviation, min and max of the score per group."""
    s = F.col(score)
    basic = df.groupBy(*group_cols).agg(
        F.count(s).alias("_n"),
        F.avg(s).alias(f"{prefix}mean{suffix}"),
        F.stddev_pop(s).alias(f"{prefix}std{suffix}"),
        F.min(s).alias(f"{prefix}min{suffix}"),
        F.max(s).alias(f"{prefix}max{suffix}"))
    med = R.exact_median(df, group_cols, score, out=f"{prefix}median{suffix}")
    if not group_cols:
        key = F.lit(0).alias("_all_rows")
        return basic.select("*", key).join(med.select("*", key), "_all_rows", "left").drop("_all_rows")
    return basic.join(med, list(group_cols), "left")


def roc_points(df: DataFrame, group_cols: list, score="prediction_proba", label="label") -> DataFrame:
    """(fpr, tpr) at every distinct threshold, plus a start point with NULL threshold at (0, 0)."""
    t = R.threshold_table(df, group_cols, score, label)
    pts = t.select(*group_cols, "threshold",
                   F.when(F.col("N") > 0, F.col("fp") / F.col("N")).alias("fpr"),
                   F.when(F.col("P") > 0, F.col("tp") / F.col("P")).alias("tpr"))
    start = df.select(*group_cols).distinct().select(
        *group_cols, F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return pts.unionByName(start)


def pr_points(df: DataFrame, group_cols: list, score="prediction_proba", label="label") -> DataFrame:
    """(precision, recall) at every distinct threshold, plus the end point (recall 0, precision 1)."""
    t = R.threshold_table(df, group_cols, score, label)
    pts = t.select(*group_cols, "threshold",
                   (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
                   F.when(F.col("P") > 0, F.col("tp") / F.col("P")).alias("recall"))
    end = df.select(*group_cols).distinct().select(
        *group_cols, F.lit(None).cast("double").alias("threshold"),
        F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return pts.unionByName(end)


def equal_width_bin(value: Column, lo: Column, hi: Column, bins: int, first: int = 1) -> Column:
    """Equal-width bin over [lo, hi], last bin closed; values outside go to the outer bins.

    The bin index is clamped before it is narrowed to int, so extreme values cannot overflow.
    """
    raw = F.floor(F.try_divide((value - lo) * bins, hi - lo))
    idx = F.when(hi > lo, F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))) \
        .otherwise(F.when(value > hi, F.lit(bins - 1)).otherwise(F.lit(0)))
    return idx.cast("int") + first


def score_histogram(df: DataFrame, group_cols: list, by: str, bins: int = 30,
                    score="prediction_proba", classes=(0, 1)) -> DataFrame:
    """Counts per group, class and equal-width bin shared by the classes; empty bins included."""
    span = df.groupBy(*group_cols).agg(F.min(score).alias("_lo"), F.max(score).alias("_hi"))
    binned = df.join(F.broadcast(span), list(group_cols), "inner").withColumn(  # one row per model
        "bin", equal_width_bin(F.col(score), F.col("_lo"), F.col("_hi"), bins))
    counts = binned.groupBy(*group_cols, by, "bin").agg(F.count(F.lit(1)).alias("count"))
    width = (F.col("_hi") - F.col("_lo")) / bins
    grid = span.select(*group_cols, "_lo", "_hi",
                       F.explode(F.array(*[F.lit(c) for c in classes])).alias(by),
                       F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    grid = grid.select(*group_cols, by, "bin",
                       (F.col("_lo") + (F.col("bin") - 1) * width).alias("bin_low"),
                       (F.col("_lo") + F.col("bin") * width).alias("bin_high"))
    return grid.join(counts, [*group_cols, by, "bin"], "left").withColumn(
        "count", F.coalesce(F.col("count"), F.lit(0)))


def psi_against_baseline(df: DataFrame, model_col: str, period_col: str, baseline,
                         score="prediction_proba", bins: int = 10) -> DataFrame:
    """Population stability of every period's scores against a baseline period, per model.

    Bins are equal-width over the baseline's range, outer bins open. Zero shares become
    `PSI_FLOOR` without renormalising. Models without baseline scores get no rows.
    """
    base = df.filter(F.col(period_col) == F.lit(baseline).cast(df.schema[period_col].dataType))
    span = base.groupBy(model_col).agg(F.min(score).alias("_lo"), F.max(score).alias("_hi"))
    binned = df.join(F.broadcast(span), model_col, "inner").withColumn(  # one row per model
        "_bin", equal_width_bin(F.col(score), F.col("_lo"), F.col("_hi"), bins, first=0))
    counts = binned.groupBy(model_col, period_col, "_bin").agg(F.count(F.lit(1)).alias("_c"))
    totals = binned.groupBy(model_col, period_col).agg(F.count(F.lit(1)).alias("_t"))
    base_share = (counts.filter(F.col(period_col) == F.lit(baseline).cast(df.schema[period_col].dataType))
                  .join(totals, [model_col, period_col])
                  .select(model_col, "_bin", (F.col("_c") / F.col("_t")).alias("_e")))
    grid = totals.select(model_col, period_col, "_t",
                         F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("_bin"))
    shares = (grid.join(counts, [model_col, period_col, "_bin"], "left")
              .join(base_share, [model_col, "_bin"], "left"))
    a = F.coalesce(F.col("_c"), F.lit(0)) / F.col("_t")
    e = F.coalesce(F.col("_e"), F.lit(0.0))
    a = F.when(a == 0, F.lit(PSI_FLOOR)).otherwise(a)
    e = F.when(e == 0, F.lit(PSI_FLOOR)).otherwise(e)
    term = (a - e) * F.log(a / e)
    psi = shares.groupBy(model_col, period_col).agg(F.sum(term).alias("psi"))
    return psi.withColumn("drift_status", drift_status(F.col("psi")))


def psi_two_samples(expected: DataFrame, actual: DataFrame, model_col: str,
                    score="prediction_proba", bins: int = 10) -> DataFrame:
    """PSI of `actual` against `expected` per model, bins over the expected range."""
    tagged = (expected.select(model_col, score).withColumn("_period", F.lit(0))
              .unionByName(actual.select(model_col, score).withColumn("_period", F.lit(1))))
    psi = psi_against_baseline(tagged, model_col, "_period", 0, score, bins)
    return psi.filter(F.col("_period") == 1).drop("_period")


def drift_status(psi: Column) -> Column:
    """No Drift below 0.1, Warning below 0.2, Critical Drift otherwise."""
    return (F.when(psi < 0.1, F.lit("No Drift")).when(psi < 0.2, F.lit("Warning"))
            .when(psi.isNotNull(), F.lit("Critical Drift")))


def score_bands(df: DataFrame, group_cols: list, score="prediction_proba") -> DataFrame:
    """Share of scores in five right-closed bands of width 0.2, mean and sample deviation."""
    s = F.col(score)
    n = F.count(F.lit(1))
    edges = [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]
    names = ["band_0_20", "band_20_40", "band_40_60", "band_60_80", "band_80_100"]
    aggs = [(F.count_if((s > lo) & (s <= hi)) / n).alias(nm)
            for nm, lo, hi in zip(names, edges[:-1], edges[1:])]
    return df.groupBy(*group_cols).agg(*aggs, F.avg(s).alias("mean"), F.stddev_samp(s).alias("std"))
