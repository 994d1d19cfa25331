"""Jobs for credit policy: what an approval cut-off costs, and a scorecard that people can read."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.operators import learners as LR
from loanlens.operators import ledger as L
from loanlens.operators import metrics as M
from loanlens.operators import modeling as MD
from loanlens.operators import ranking as R
from loanlens.operators.reuse import shared
from loanlens.plans import training as TR
from loanlens.plans.silver import work_dir
from loanlens.plans.sql_text import CURRENT_LEDGER, LABELS, LATEST_SCORES, PAIRS, with_ctes
from loanlens.sources.tables import read_parquet, read_table, write_table

BINS = 10
INTERCEPT = "(intercept)"


def approval_cutoff_impact(spark: SparkSession, root: str) -> DataFrame:
    """Defaults let in and good loans refused by each model at every cut-off from 0 to 100 per cent.

    Loans are first summed by the lowest cut-off that approves them, at most 102 rows a model; running
    sums over these then give every cut-off.
    """
    ledger = L.current_ledger(read_table(spark, root, "loan_daily"), installments=[L.DEFAULT_MOB])
    labels = L.labels_from_current(ledger, extra=("balance", "loan_amt")).drop("snapshot_date", "label_def")
    pairs = M.latest_scores(read_table(spark, root, "loan_scores")).join(labels, ["loan_id", "Customer_ID"])

    score, near = F.col("prediction_proba"), F.ceil(F.col("prediction_proba") * 100)
    # The product is rounded, so the cut-offs on both sides are compared with the score itself.
    lowest = F.when(score <= (near - 1) / 100, near - 1).when(score <= near / 100, near).otherwise(near + 1)
    lowest = F.when(score <= 0, 0).when(score <= 1, lowest).otherwise(101).cast("int")
    bad, amount = F.col("label") == 1, lambda c: F.coalesce(F.nanvl(c, F.lit(0.0)), F.lit(0.0))
    sums = shared(pairs.groupBy("model_id", lowest.alias("cutoff_pct")).agg(
        F.count(F.lit(1)).alias("pairs"), F.count_if(bad).alias("bad"), F.count_if(~bad).alias("good"),
        F.sum(F.when(bad, amount("balance")).otherwise(0.0)).alias("bad_balance"),
        F.sum(F.when(bad, 0.0).otherwise(amount("loan_amt"))).alias("good_amount")))

    grid = sums.select("model_id").distinct().withColumn("cutoff_pct", F.explode(F.sequence(F.lit(0), F.lit(101))))
    steps = grid.join(sums, ["model_id", "cutoff_pct"], "left").na.fill(0)
    by_cutoff = Window.partitionBy("model_id").orderBy("cutoff_pct")
    approved = lambda c: F.sum(c).over(by_cutoff.rowsBetween(Window.unboundedPreceding, 0))
    refused = lambda c: F.coalesce(F.sum(c).over(by_cutoff.rowsBetween(1, Window.unboundedFollowing)), F.lit(0))
    return steps.select(
        "model_id", "cutoff_pct", approved("pairs").alias("approved"), refused("pairs").alias("refused"),
        F.try_divide(approved("bad"), approved("pairs")).alias("approved_default_rate"),
        approved("bad").alias("approved_defaults"), approved("bad_balance").alias("defaulted_balance"),
        refused("good").alias("refused_good"), refused("good_amount").alias("refused_good_amount")).where("cutoff_pct <= 100")


APPROVAL_CUTOFF_IMPACT_SQL = with_ctes(CURRENT_LEDGER, LABELS, LATEST_SCORES, PAIRS) + """
, judged AS (
    SELECT p.model_id, c.cutoff_pct, p.label, p.prediction_proba <= c.cutoff_pct::DOUBLE / 100 AS yes,
           CASE WHEN isnan(l.balance) THEN 0 ELSE coalesce(l.balance, 0) END AS balance,
           CASE WHEN isnan(l.loan_amt) THEN 0 ELSE coalesce(l.loan_amt, 0) END AS loan_amt
    FROM pairs p JOIN current_ledger l ON l.loan_id = p.loan_id AND l.installment_num = 6,
         (SELECT unnest(range(101))::INTEGER AS cutoff_pct) c)
SELECT model_id, cutoff_pct, count(*) FILTER (WHERE yes) AS approved, count(*) FILTER (WHERE NOT yes) AS refused,
       avg(label) FILTER (WHERE yes) AS approved_default_rate, count(*) FILTER (WHERE yes AND label = 1) AS approved_defaults,
       coalesce(sum(balance) FILTER (WHERE yes AND label = 1), 0) AS defaulted_balance,
       count(*) FILTER (WHERE NOT yes AND label = 0) AS refused_good,
       coalesce(sum(loan_amt) FILTER (WHERE NOT yes AND label = 0), 0) AS refused_good_amount
FROM judged GROUP BY ALL
"""


def binned_risk(train: DataFrame, features: list[str]) -> DataFrame:
    """Every feature cut into up to `BINS` ranges of about as many loans, with their weight of evidence.

    Equal values share a bin and missing ones make bin 0. The result has at most `BINS` + 1 rows a feature.
    """
    values = train.select("label", F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])))
    counts = shared(values.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("loans"), F.sum("label").alias("defaults")))
    ladder = R.running_totals(counts.where("value IS NOT NULL"), ["feature"], "value", ["loans"])
    known = counts.where("value IS NOT NULL").groupBy("feature").agg(F.sum("loans").alias("known"))
    place = F.expr(f"CAST(1 + {BINS} * (cum_loans - loans) DIV known AS INT)")
    placed = ladder.join(known, "feature").select("feature", "value", "loans", "defaults", place.alias("bin"))
    missing = counts.where("value IS NULL").select("feature", "value", "loans", "defaults", F.lit(0).alias("bin"))
    bins = placed.unionByName(missing).groupBy("feature", "bin").agg(
        F.min("value").alias("low"), F.max("value").alias("high"), F.sum("loans").alias("loans"), F.sum("defaults").alias("defaults"))

    feature = Window.partitionBy("feature")
    share = lambda part: (part + 0.5) / (F.sum(part).over(feature) + 0.5)
    bins = bins.withColumns({"b": share(F.col("defaults")), "g": share(F.col("loans") - F.col("defaults"))})
    bins = bins.withColumn("woe", F.log(F.col("b") / F.col("g")))
    return bins.withColumn("information_value", F.sum((F.col("b") - F.col("g")) * F.col("woe")).over(feature)).drop("b", "g")


def bin_values(bins: list, feature: str, column: str) -> Column:
    """What `column` of the scorecard rows `bins` says of each row's value of `feature`.

    A value between two bins belongs to the lower one, one below all bins to the first. A missing value
    counts 0 where the training loans had none missing.
    """
    mine = sorted((r for r in bins if r["feature"] == feature), key=lambda r: -r["bin"])
    ranges, missing = [r for r in mine if r["bin"]], [r[column] for r in mine if not r["bin"]]
    value = F.when(F.col(feature).isNull(), missing[0] if missing else 0.0)
    for r in ranges[:-1]:
        value = value.when(F.col(feature) >= r["low"], r[column])
    return value.otherwise(ranges[-1][column] if ranges else 0.0)


def fit_scorecard(train: DataFrame, features: list[str]) -> DataFrame:
    """Scorecard of the loans in `train`: their binned risk, and each bin's share in the log-odds of default."""
    risk = shared(binned_risk(train, features))
    bins = risk.collect()  # at most BINS + 1 rows a feature
    evidence = train.select("label", *[bin_values(bins, f, "woe").alias(f) for f in features])
    ready = LR.with_weights(evidence, "label", MD.balanced_weights(train, "label"))
    model = LR.fit_logistic(ready, features, "label", "_weight")
    weights = F.create_map(*[F.lit(x) for pair in zip(features, model.coefficients.toArray().tolist()) for x in pair])
    card = risk.withColumn("log_odds", weights[F.col("feature")] * F.col("woe"))
    top = risk.sparkSession.createDataFrame([(INTERCEPT, 0, float(model.intercept))], "feature string, bin int, log_odds double")
    return card.unionByName(top, allowMissingColumns=True)


def scorecard_probability(card: DataFrame, features: list[str]) -> Column:
    """Probability of default by a stored scorecard, for rows with the raw inputs `features`."""
    rows = card.collect()  # at most BINS + 1 rows a feature
    total = F.lit(math.fsum(r["log_odds"] for r in rows if r["feature"] == INTERCEPT))
    for f in features:
        total = total + bin_values(rows, f, "log_odds")
    return 1 / (1 + F.exp(-total))


def default_scorecard(spark: SparkSession, root: str, snapshot: str = TR.DEFAULT_SNAPSHOT) -> DataFrame:
    """Every input of the default model cut into ranges, with each range's risk and share in the score.

    The scorecard is stored as `default_scorecard`; `scorecard_probability` scores later applications with it.
    """
    train = shared(TR.logistic_design(spark, root, snapshot).where("split = 'train'"))
    path = work_dir(spark, "default_scorecard", root)
    write_table(fit_scorecard(train, TR.LOGISTIC_FEATURES).coalesce(1), path)
    return read_parquet(spark, path).select("feature", "bin", "low", "high", "loans", "defaults", "woe", "information_value", "log_odds")
