"""Monitoring records: predictions joined to the labels that matured after them.

A score made on date P is judged when its loan's label matures, `lag_months` later. One join
of labels to scores on (loan, customer, prediction date = label date - lag) produces the
matched pairs of every snapshot at once; grouping by (model, snapshot) then yields the whole
monitoring history in one job instead of one job per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.operators import metrics as M
from loanlens.operators import ranking as R

LABEL_LAG_MONTHS = 6


def matured_pairs(labels: DataFrame, latest: DataFrame, lag_months: int = LABEL_LAG_MONTHS) -> DataFrame:
    """Labels joined to the latest scores made `lag_months` before the label's snapshot date."""
    lab = labels.select("loan_id", "Customer_ID", "label",
                        F.col("snapshot_date"),
                        F.add_months("snapshot_date", -lag_months).alias("inference_date"))
    return latest.join(lab, ["loan_id", "Customer_ID", "inference_date"], "inner")


def monitoring_records(pairs: DataFrame, group_cols=("model_id", "snapshot_date")) -> DataFrame:
    """Confusion counts, threshold metrics, AUC and score statistics per group."""
    g = list(group_cols)
    s = F.col("prediction_proba")
    c = M.confusion_counts(pairs, g).withColumns(M.threshold_metrics())
    basic = pairs.groupBy(*g).agg(F.avg(s).alias("mean_prediction_proba"),
                                  F.stddev_pop(s).alias("std_prediction_proba"),
                                  F.min(s).alias("min_prediction_proba"),
                                  F.max(s).alias("max_prediction_proba"))
    ranked = R.auc_and_median(pairs, g, "prediction_proba", "label", median_out="median_prediction_proba")
    out = c.join(basic, g, "left").join(ranked, g, "left")
    return out.select(
        *g,
        F.col("n").alias("total_samples"),
        F.col("tn").alias("true_negatives"), F.col("fp").alias("false_positives"),
        F.col("fn").alias("false_negatives"), F.col("tp").alias("true_positives"),
        (F.col("tp") + F.col("fn")).alias("actual_positives"),
        (F.col("tn") + F.col("fp")).alias("actual_negatives"),
        (F.col("tp") + F.col("fp")).alias("predicted_positives"),
        (F.col("tn") + F.col("fn")).alias("predicted_negatives"),
        "accuracy", "precision", "recall", "f1_score", "roc_auc",
        "mean_prediction_proba", "median_prediction_proba", "std_prediction_proba",
        "min_prediction_proba", "max_prediction_proba")


def cohort_samples(left: DataFrame, right: DataFrame, keys: list, id_col: str = "loan_id",
                   samples: int = 5) -> DataFrame:
    """Rows of `left` without a match in `right`: distinct ids and the smallest few, per model."""
    unmatched = left.join(right, keys, "left_anti").select("model_id", id_col).distinct()
    counts = unmatched.groupBy("model_id").agg(F.count(F.lit(1)).alias("unmatched"))
    return counts.join(R.smallest_k(unmatched, ["model_id"], id_col, samples), "model_id", "left")
