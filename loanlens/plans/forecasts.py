"""Forecasts for loans that are still too young for a default label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.functions.dates import to_date_lit
from loanlens.operators import ledger as L
from loanlens.operators import metrics as M
from loanlens.operators.reuse import shared
from loanlens.plans.audits import isotonic_rates
from loanlens.sources.tables import read_table


def calibrated_rates(learnt: DataFrame, scores: DataFrame) -> DataFrame:
    """Calibrated probability of every distinct (`model_id`, `prediction_proba`) of `scores`.

    `learnt` has the `rate` of the scores it was learnt from. Another score takes the rate of the
    greatest learnt score below it, or of the least if it lies below all. Rates never fall as scores
    rise, so that is the highest rate so far. Scores are ordered in ranges, in parallel, and only one
    row per range is ordered across a model.
    """
    asked = scores.select("model_id", "prediction_proba", F.lit(None).cast("double").alias("rate"))
    values = learnt.select(*asked.columns).unionByName(asked).groupBy("model_id", "prediction_proba").agg(F.max("rate").alias("rate"))
    ranged = shared(values.repartitionByRange("model_id", "prediction_proba").withColumn("range", F.spark_partition_id()))
    before = Window.partitionBy("model_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy("model_id", "range").agg(F.max("rate").alias("top"), F.min("rate").alias("least")).select(
        "model_id", "range", F.max("top").over(before).alias("reached"), F.min("least").over(Window.partitionBy("model_id")).alias("least"))
    so_far = F.max("rate").over(Window.partitionBy("model_id", "range").orderBy("prediction_proba"))
    return ranged.withColumn("own", so_far).join(ranges, ["model_id", "range"]).select(
        "model_id", "prediction_proba", F.coalesce(F.greatest("own", "reached"), "least").alias("calibrated_proba"))


def default_forecast(spark: SparkSession, root: str, newest_label: str = "2025-06-01") -> DataFrame:
    """Expected defaults, and the money lent to them, among scored loans without a label yet.

    Open loans are those scored in the six months up to `newest_label`. Per model, raw scores are turned
    into default probabilities learnt from the labels known by then. One row per model and scoring month.
    """
    day = to_date_lit(newest_label)
    ledger, scores = read_table(spark, root, "loan_daily"), M.latest_scores(read_table(spark, root, "loan_scores"))
    labels = L.matured_labels(ledger).where(F.col("snapshot_date") <= day).select("loan_id", "Customer_ID", "label")
    counts = scores.join(labels, ["loan_id", "Customer_ID"]).groupBy("model_id", "prediction_proba").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("label").alias("defaults"))
    waiting = (F.col("inference_date") > F.add_months(day, -L.DEFAULT_MOB)) & (F.col("inference_date") <= day)
    still_open = shared(scores.where(waiting).select("model_id", "loan_id", "inference_date", "prediction_proba"))
    rates = calibrated_rates(isotonic_rates(counts, "model_id", "prediction_proba"), still_open)
    amounts = L.application_spine(ledger).select("loan_id", "loan_amt")
    chance = F.col("calibrated_proba")
    return (still_open.join(rates, ["model_id", "prediction_proba"], "left").join(amounts, "loan_id", "left")
            .groupBy("model_id", "inference_date").agg(
                F.count(F.lit(1)).alias("loans"), F.sum(chance).alias("expected_defaults"), F.avg(chance).alias("expected_default_rate"),
                F.sum(chance * F.coalesce("loan_amt", F.lit(0.0))).alias("expected_default_amount")))
