"""Governance rules as decision tables: metric thresholds, retraining actions and gates.

Rules are small literal tables joined to metric rows, so a model fleet of any size is decided
in one job and changing a limit never changes code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.functions.dates import to_date_lit

# Monitoring limits per metric: priority, business limit, data-science limit and the allowed
# relative drop from the out-of-time baseline (None where a limit does not apply).
METRIC_LIMITS = [
    ("roc_auc", "P0", 0.75, 0.80, 0.05),
    ("accuracy", "P1", 0.70, 0.75, 0.05),
    ("f1_score", "P2", None, 0.60, None),
    ("precision", "P3", None, 0.60, None),
    ("recall", "P3", None, 0.65, None),
]
# Priorities whose statuses decide the overall action.
DECIDING_PRIORITIES = ["P0", "P1"]
# Floors checked at the latest monitoring snapshot.
SNAPSHOT_ALERT_FLOORS = [("roc_auc", 0.75), ("accuracy", 0.70), ("f1_score", 0.60)]
# Legacy retraining gate: metric, comparison and limit, in reporting order.
LEGACY_GATE = [("roc_auc", "<", 0.70), ("precision", "<", 0.60), ("recall", "<", 0.50),
               ("psi", ">=", 0.2)]


def limits_table(spark: SparkSession, limits=METRIC_LIMITS) -> DataFrame:
    return spark.createDataFrame(
        limits, "metric string, priority string, business double, data_science double, max_drop double")


def unpivot_metrics(df: DataFrame, keys: list, metrics: list) -> DataFrame:
    """One row per key and metric: (metric, value)."""
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                      for m in metrics])
    return df.select(*keys, F.inline(pairs))


def metric_status(value: Column, business: Column, ds: Column, max_drop: Column,
                  baseline: Column) -> Column:
    """First match: CRITICAL below business, WARNING below data science, WARNING on a relative
    drop from baseline above the allowance, UNKNOWN for a missing value, else OK."""
    drop = F.try_divide(baseline - value, baseline)
    return (F.when(value < business, F.lit("CRITICAL"))
            .when(value < ds, F.lit("WARNING"))
            .when(drop > max_drop, F.lit("WARNING"))
            .when(value.isNull(), F.lit("UNKNOWN"))
            .otherwise(F.lit("OK")))


def newest_version_on(registry: DataFrame, dates: DataFrame, date_col: str) -> DataFrame:
    """Per (model_id, date): the model's newest registered version trained on or before it."""
    r = registry.select("model_id", "model_version", "training_snapshot", "trained_at")
    j = dates.join(r, (dates["model_id"] == r["model_id"]) & (r["training_snapshot"] <= dates[date_col]),
                   "left").drop(r["model_id"])
    best = j.groupBy("model_id", date_col).agg(F.max(F.struct(
        "training_snapshot", "trained_at", "model_version")).alias("_v"))
    return best.select("model_id", date_col, F.col("_v.model_version").alias("model_version"))


def split_values(split_metrics: DataFrame, split: str, metrics=("roc_auc", "accuracy")) -> DataFrame:
    """Per (model, version, metric): the metric of one training split."""
    s = split_metrics.filter(F.col("split") == split)
    return unpivot_metrics(s, ["model_id", "model_version"], list(metrics))


def evaluate_thresholds(records: DataFrame, registry: DataFrame, split_metrics: DataFrame,
                        limits: DataFrame) -> DataFrame:
    """Status of every monitored metric of every record, against limits and the OOT baseline."""
    keys = ["model_id", "snapshot_date"]
    long = unpivot_metrics(records, keys, [m[0] for m in METRIC_LIMITS])
    version = newest_version_on(registry, records.select(*keys).distinct(), "snapshot_date")
    base = split_values(split_metrics, "oot1").withColumnRenamed("value", "baseline")
    rated = (long.join(F.broadcast(limits), "metric", "inner")
             .join(version, keys, "left")
             .join(base, ["model_id", "model_version", "metric"], "left"))
    return rated.withColumn("status", metric_status(
        F.col("value"), F.col("business"), F.col("data_science"), F.col("max_drop"),
        F.col("baseline")))


def overall_action(rated: DataFrame, keys: list) -> DataFrame:
    """retrain on any CRITICAL, active_monitoring on any WARNING or UNKNOWN, else monitor.

    Only deciding priorities count; alerts are the sorted metrics at the deciding status.
    """
    d = rated.filter(F.col("priority").isin(DECIDING_PRIORITIES))
    crit = F.col("status") == "CRITICAL"
    warn = F.col("status").isin("WARNING", "UNKNOWN")
    agg = d.groupBy(*keys).agg(
        F.sort_array(F.collect_set(F.when(crit, F.col("metric")))).alias("_crit"),
        F.sort_array(F.collect_set(F.when(warn, F.col("metric")))).alias("_warn"))
    action = (F.when(F.size("_crit") > 0, F.lit("retrain"))
              .when(F.size("_warn") > 0, F.lit("active_monitoring")).otherwise(F.lit("monitor")))
    alerts = (F.when(F.size("_crit") > 0, F.col("_crit"))
              .when(F.size("_warn") > 0, F.col("_warn"))
              .otherwise(F.array().cast("array<string>")))
    return agg.select(*keys, action.alias("action"), alerts.alias("alerts"))


def decision_record(rated: DataFrame, decisions: DataFrame, keys: list) -> DataFrame:
    """Decision per model with a map of metric to (value, status, priority) for the audit trail."""
    summary = rated.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct(
        "metric", F.struct("value", "status", "priority")))).alias("metric_summary"))
    return decisions.join(summary, keys, "left")


def legacy_gate(report: DataFrame, gate=LEGACY_GATE) -> DataFrame:
    """Retrain with reasons when any metric crosses its fixed limit; NULL metrics add nothing."""
    def crosses(metric, op, limit):
        c = F.col(metric)
        return c < limit if op == "<" else c >= limit

    reasons = F.array_compact(F.array(*[F.when(crosses(m, op, lim), F.lit(m)) for m, op, lim in gate]))
    return report.select("model_id", (F.size(reasons) > 0).alias("retrain"), reasons.alias("reasons"))


def snapshot_alerts(latest: DataFrame, floors=SNAPSHOT_ALERT_FLOORS) -> DataFrame:
    """One row per record and breached floor."""
    long = unpivot_metrics(latest, ["model_id", "snapshot_date"], [m for m, _ in floors])
    lim = F.create_map(*[x for m, v in floors for x in (F.lit(m), F.lit(v))])
    return (long.withColumn("limit", lim[F.col("metric")])
            .filter(F.col("value") < F.col("limit")))


def latest_per_model(history: DataFrame, order_col: str = "snapshot_date") -> DataFrame:
    """The record with the greatest `order_col` per model."""
    cols = [c for c in history.columns if c != "model_id"]
    best = history.groupBy("model_id").agg(F.max_by(F.struct(*cols), F.col(order_col)).alias("_r"))
    return best.select("model_id", *[F.col(f"_r.{c}").alias(c) for c in cols])


def metric_trend(history: DataFrame, metrics=("roc_auc", "accuracy", "f1_score")) -> DataFrame:
    """Latest minus earliest value per model with more than one snapshot, named by sign."""
    aggs = [F.count(F.lit(1)).alias("snapshots"),
            F.count_distinct("snapshot_date").alias("_dates")]
    for m in metrics:
        aggs.append(F.max_by(F.col(m), F.col("snapshot_date")).alias(f"_last_{m}"))
        aggs.append(F.min_by(F.col(m), F.col("snapshot_date")).alias(f"_first_{m}"))
    g = history.groupBy("model_id").agg(*aggs).filter(F.col("_dates") > 1)
    out = [F.col("model_id"), F.col("snapshots")]
    for m in metrics:
        d = F.col(f"_last_{m}") - F.col(f"_first_{m}")
        out.append(d.alias(f"delta_{m}"))
        out.append(F.when(d > 0, "improving").when(d < 0, "declining").when(d == 0, "unchanged")
                   .alias(f"dir_{m}"))
    return g.select(*out)


def leaderboard(history: DataFrame) -> DataFrame:
    """Models at the latest snapshot overall, ranked by AUC (NULL last, then model id)."""
    latest_date = history.agg(F.max("snapshot_date").alias("snapshot_date"))
    at = history.join(F.broadcast(latest_date), "snapshot_date", "inner")
    w = Window.orderBy(F.col("roc_auc").desc_nulls_last(), F.col("model_id"))
    return (at.withColumn("auc_rank", F.row_number().over(w))
            .withColumn("recommended", F.col("auc_rank") == 1))


def oot_degradation(split_metrics: DataFrame) -> DataFrame:
    """Validation AUC minus each out-of-time AUC, rated significant, moderate or stable."""
    keys = ["model_id", "model_version"]
    val = (split_metrics.filter(F.col("split") == "validation")
           .select(*keys, F.col("roc_auc").alias("_val")))
    oot = split_metrics.filter(F.col("split").startswith("oot"))
    d = oot.join(val, keys, "left").withColumn("degradation", F.col("_val") - F.col("roc_auc"))
    status = (F.when(F.col("degradation") > 0.05, "significant")
              .when(F.col("degradation") > 0.02, "moderate")
              .when(F.col("degradation").isNotNull(), "stable"))
    return d.select(*keys, "split", "degradation", status.alias("status"))


def oot_trend(split_metrics: DataFrame) -> DataFrame:
    """Step changes between consecutive OOT windows and the overall direction per version."""
    keys = ["model_id", "model_version"]
    oot = split_metrics.filter(F.col("split").startswith("oot") & F.col("roc_auc").isNotNull())
    w = Window.partitionBy(*keys).orderBy("window_start")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    step = F.col("roc_auc") - F.lag("roc_auc").over(w)
    overall = F.last("roc_auc").over(whole) - F.first("roc_auc").over(whole)
    out = oot.select(*keys, "split", step.alias("step"), overall.alias("overall"))
    return out.select(
        *keys, "split", "step",
        F.when(F.col("step") > 0.01, "up").when(F.col("step") < -0.01, "down")
        .when(F.col("step").isNotNull(), "flat").alias("step_dir"),
        "overall",
        F.when(F.col("overall") < -0.05, "degrading").when(F.col("overall") > 0.02, "improving")
        .otherwise("stable").alias("trend"))


def select_best_model(split_metrics: DataFrame) -> DataFrame:
    """Per training run (version): the model with the highest test AUC; ties to the smaller id."""
    t = split_metrics.filter((F.col("split") == "test") & F.col("roc_auc").isNotNull())
    w = Window.partitionBy("model_version").orderBy(F.col("roc_auc").desc(), F.col("model_id"))
    return (t.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
            .select("model_version", F.col("model_id").alias("best_model_id"),
                    F.col("roc_auc").alias("test_roc_auc")))


def latest_registered(registry: DataFrame, on) -> DataFrame:
    """Per model: the latest-trained version with training snapshot on or before `on`."""
    models = registry.select("model_id").distinct()
    usable = registry.filter(F.col("training_snapshot") <= to_date_lit(on))
    best = usable.groupBy("model_id").agg(F.max_by(F.struct(
        "model_version", "model_type", "feature_count"), F.col("trained_at")).alias("_v"))
    return models.join(best, "model_id", "left").select(
        "model_id", F.col("_v.model_version").alias("model_version"),
        F.col("_v.model_type").alias("model_type"),
        F.col("_v.feature_count").alias("feature_count"),
        F.col("_v").isNotNull().alias("found"))
