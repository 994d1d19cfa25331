"""Model monitoring jobs: performance, curves, score distributions, drift and decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.functions.dates import add_months_py, as_date, loan_id_cohort, to_date_lit
from loanlens.operators import governance as G
from loanlens.operators import ledger as L
from loanlens.operators import metrics as M
from loanlens.operators import monitoring as MO
from loanlens.operators import ranking as R
from loanlens.operators.reuse import shared
from loanlens.plans.sql_text import CURRENT_LEDGER, LABELS, LATEST_SCORES, PAIRS, with_ctes
from loanlens.sources.tables import read_table

DEFAULT_MONITOR_DATE = "2025-01-01"
HISTORY_START, HISTORY_END = "2023-07-01", "2025-06-01"
PSI_BASELINE = "2024-05-01"


def _labels(spark, root, snapshot=None):
    return L.matured_labels(read_table(spark, root, "loan_daily"), snapshot=snapshot)


def _latest(spark, root):
    return M.latest_scores(read_table(spark, root, "loan_scores"))


def matured_score_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Latest scores joined to their loans' labels (any snapshot date), materialised once
    because every monitoring table reads them several times."""
    return shared(M.scored_pairs(read_table(spark, root, "loan_scores"), _labels(spark, root)))


PAIRS_SQL = with_ctes(CURRENT_LEDGER, LABELS, LATEST_SCORES, PAIRS)


def auc_sql(src: str, groups: str, score: str = "prediction_proba", label: str = "label") -> str:
    """DuckDB: AUC per group from average ranks (ties share their mean rank)."""
    return f"""
    SELECT {groups},
           CASE WHEN sum({label}) > 0 AND sum(1 - {label}) > 0
                THEN (sum(CASE WHEN {label} = 1 THEN rnk END) - sum({label}) * (sum({label}) + 1) / 2.0)
                     / (sum({label}) * sum(1 - {label})) END AS auc
    FROM (SELECT *, rank() OVER (PARTITION BY {groups} ORDER BY {score})
                    + (count(*) OVER (PARTITION BY {groups}, {score}) - 1) / 2.0 AS rnk FROM {src})
    GROUP BY {groups}"""


def _metrics_sql(tp="tp", fp="fp", fn="fn", tn="tn", n="n"):
    p = f"CASE WHEN {tp} + {fp} > 0 THEN {tp} / ({tp} + {fp}) ELSE 0 END"
    r = f"CASE WHEN {tp} + {fn} > 0 THEN {tp} / ({tp} + {fn}) ELSE 0 END"
    return (f"CASE WHEN {n} > 0 THEN ({tp} + {tn}) / {n} ELSE 0 END AS accuracy, {p} AS precision, {r} AS recall, "
            f"CASE WHEN ({p}) + ({r}) > 0 THEN 2 * ({p}) * ({r}) / (({p}) + ({r})) ELSE 0 END AS f1_score")


COUNTS_SQL = ("count(*) AS n, count(*) FILTER (WHERE label = 0 AND prediction_label = 0) AS tn, "
              "count(*) FILTER (WHERE label = 0 AND prediction_label = 1) AS fp, "
              "count(*) FILTER (WHERE label = 1 AND prediction_label = 0) AS fn, "
              "count(*) FILTER (WHERE label = 1 AND prediction_label = 1) AS tp")


def model_confusion_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts, shares and threshold metrics per model and scoring month."""
    return M.confusion_metrics(matured_score_pairs(spark, root), ["model_id", "inference_date"])


MODEL_CONFUSION_METRICS_SQL = PAIRS_SQL + f"""
SELECT model_id, inference_date, n, tn, fp, fn, tp, 100.0 * tn / n AS pct_tn, 100.0 * fp / n AS pct_fp,
       100.0 * fn / n AS pct_fn, 100.0 * tp / n AS pct_tp, {_metrics_sql()}
FROM (SELECT model_id, inference_date, {COUNTS_SQL} FROM pairs GROUP BY ALL)
"""


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-class precision, recall, F1 and support per model, with macro and weighted means."""
    return M.classification_report(matured_score_pairs(spark, root), ["model_id"])


CLASSIFICATION_REPORT_SQL = PAIRS_SQL + """
, c AS (SELECT model_id, """ + COUNTS_SQL + """ FROM pairs GROUP BY model_id),
per AS (
    SELECT model_id, '0' AS class_name,
           CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p,
           CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r, tn + fp AS support, n FROM c
    UNION ALL
    SELECT model_id, '1', CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END,
           CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END, tp + fn, n FROM c),
cls AS (SELECT *, CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END AS f FROM per)
SELECT model_id, class_name, p AS precision, r AS recall, f AS f1, support FROM cls
UNION ALL
SELECT model_id, 'macro avg', avg(p), avg(r), avg(f), max(n) FROM cls GROUP BY model_id
UNION ALL
SELECT model_id, 'weighted avg', sum(p * support) / max(n), sum(r * support) / max(n),
       sum(f * support) / max(n), max(n) FROM cls GROUP BY model_id
"""


def period_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Calendar-month performance per model: size, default rates, threshold metrics and AUC."""
    pairs = matured_score_pairs(spark, root)
    keys = ["model_id", "period"]
    pairs = pairs.withColumnRenamed("inference_date", "period")
    c = M.confusion_counts(pairs, keys).withColumns(M.threshold_metrics())
    rates = pairs.groupBy(*keys).agg(F.avg("label").alias("actual_default_rate"),
                                     F.avg("prediction_label").alias("predicted_default_rate"))
    auc = R.exact_auc(pairs, keys, "prediction_proba", "label", out="auc_roc")
    return c.join(rates, keys).join(auc, keys).select(
        *keys, F.col("n").alias("num_predictions"), "actual_default_rate",
        "predicted_default_rate", "accuracy", "precision", "recall", "f1_score", "auc_roc")


PERIOD_METRICS_SQL = PAIRS_SQL + f"""
, a AS ({auc_sql('pairs', 'model_id, inference_date')})
SELECT c.model_id, c.inference_date AS period, n AS num_predictions, actual_default_rate,
       predicted_default_rate, {_metrics_sql()}, a.auc AS auc_roc
FROM (SELECT model_id, inference_date, {COUNTS_SQL}, avg(label) AS actual_default_rate,
             avg(prediction_label) AS predicted_default_rate FROM pairs GROUP BY ALL) c
JOIN a USING (model_id, inference_date)
"""


def roc_curve_points(spark: SparkSession, root: str) -> DataFrame:
    """ROC curve per model over all matured loans."""
    return M.roc_points(matured_score_pairs(spark, root), ["model_id"])


_THRESHOLDS_SQL = """
, t AS (SELECT DISTINCT model_id, prediction_proba AS threshold FROM pairs),
tot AS (SELECT model_id, sum(label) AS P, sum(1 - label) AS N FROM pairs GROUP BY model_id),
pts AS (SELECT t.model_id, t.threshold, tot.P, tot.N,
               (SELECT count(*) FROM pairs p WHERE p.model_id = t.model_id AND p.prediction_proba >= t.threshold
                AND p.label = 1) AS tp,
               (SELECT count(*) FROM pairs p WHERE p.model_id = t.model_id AND p.prediction_proba >= t.threshold
                AND p.label = 0) AS fp
        FROM t JOIN tot USING (model_id))
"""

ROC_CURVE_POINTS_SQL = PAIRS_SQL + _THRESHOLDS_SQL + """
SELECT model_id, threshold, CASE WHEN N > 0 THEN fp / N END AS fpr, CASE WHEN P > 0 THEN tp / P END AS tpr FROM pts
UNION ALL SELECT DISTINCT model_id, NULL, 0.0, 0.0 FROM pairs
"""


def pr_curve_points(spark: SparkSession, root: str) -> DataFrame:
    """Precision-recall curve per model over all matured loans."""
    return M.pr_points(matured_score_pairs(spark, root), ["model_id"])


PR_CURVE_POINTS_SQL = PAIRS_SQL + _THRESHOLDS_SQL + """
SELECT model_id, threshold, tp / (tp + fp) AS precision, CASE WHEN P > 0 THEN tp / P END AS recall FROM pts
UNION ALL SELECT DISTINCT model_id, NULL, 1.0, 0.0 FROM pairs
"""


def score_summary(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of predicted probabilities per model and scoring month."""
    latest = shared(_latest(spark, root))
    keys = ["model_id", "inference_date"]
    stats = M.score_statistics(latest, keys)
    pos = latest.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                                    F.count_if(F.col("prediction_label") == 1).alias("predicted_positives"))
    return pos.join(stats, keys).select(
        *keys, "n", "mean", "median", "std", "min", "max", "predicted_positives",
        (F.col("n") - F.col("predicted_positives")).alias("predicted_negatives"),
        (F.col("predicted_positives") / F.col("n")).alias("predicted_positive_share"))


SCORE_SUMMARY_SQL = with_ctes(LATEST_SCORES) + """
SELECT model_id, inference_date, count(*) AS n, avg(prediction_proba) AS mean, median(prediction_proba) AS median,
       stddev_pop(prediction_proba) AS std, min(prediction_proba) AS min, max(prediction_proba) AS max,
       sum(prediction_label) AS predicted_positives, count(*) - sum(prediction_label) AS predicted_negatives,
       sum(prediction_label) / count(*) AS predicted_positive_share
FROM scores GROUP BY model_id, inference_date
"""


def score_histogram(spark: SparkSession, root: str, bins: int = 30) -> DataFrame:
    """30-bin histogram of scores per model and true class, bins shared by the classes."""
    out = M.score_histogram(matured_score_pairs(spark, root), ["model_id"], "label", bins)
    return out.select("model_id", "label", "bin", "bin_low", "bin_high", "count")


SCORE_HISTOGRAM_SQL = PAIRS_SQL + """
, span AS (SELECT model_id, min(prediction_proba) AS lo, max(prediction_proba) AS hi FROM pairs GROUP BY model_id),
binned AS (SELECT p.model_id, p.label,
                  CASE WHEN hi > lo THEN least(greatest(floor((prediction_proba - lo) * 30 / (hi - lo)), 0), 29) + 1
                       ELSE 1 END AS bin
           FROM pairs p JOIN span USING (model_id)),
grid AS (SELECT model_id, lo, hi, l.label, b.bin FROM span, (VALUES (0), (1)) l(label),
         range(1, 31) b(bin))
SELECT g.model_id, g.label, g.bin, lo + (g.bin - 1) * (hi - lo) / 30 AS bin_low, lo + g.bin * (hi - lo) / 30 AS bin_high,
       (SELECT count(*) FROM binned x WHERE x.model_id = g.model_id AND x.label = g.label AND x.bin = g.bin) AS count
FROM grid g
"""


def score_psi_drift(spark: SparkSession, root: str, baseline: str = PSI_BASELINE) -> DataFrame:
    """PSI of each model's monthly scores against a baseline month, with a drift status."""
    return M.psi_against_baseline(shared(_latest(spark, root)), "model_id", "inference_date",
                                  as_date(baseline))


def psi_sql(src: str, base_filter: str, period: str) -> str:
    """DuckDB: PSI per (model, period) of `src` against the rows matching `base_filter`."""
    return f"""
    WITH src AS (SELECT * FROM {src}),
    span AS (SELECT model_id, min(prediction_proba) AS lo, max(prediction_proba) AS hi
             FROM src WHERE {base_filter} GROUP BY model_id),
    binned AS (SELECT s.model_id, s.{period} AS period, ({base_filter}) AS is_base,
                      CASE WHEN hi > lo THEN least(greatest(floor((prediction_proba - lo) * 10 / (hi - lo)), 0), 9)
                           WHEN prediction_proba > hi THEN 9 ELSE 0 END AS bin
               FROM src s JOIN span USING (model_id)),
    tot AS (SELECT model_id, period, count(*) AS t FROM binned GROUP BY ALL),
    cnt AS (SELECT model_id, period, bin, count(*) AS c FROM binned GROUP BY ALL),
    base AS (SELECT model_id, bin, count(*) / any_value(bt) AS e
             FROM binned JOIN (SELECT model_id, count(*) AS bt FROM binned WHERE is_base GROUP BY model_id)
                  USING (model_id) WHERE is_base GROUP BY ALL),
    grid AS (SELECT model_id, period, t, b.bin FROM tot, range(0, 10) b(bin)),
    sh AS (SELECT g.model_id, g.period,
                  CASE WHEN coalesce(c, 0) = 0 THEN 0.0001 ELSE c / t END AS a,
                  CASE WHEN coalesce(e, 0) = 0 THEN 0.0001 ELSE e END AS e
           FROM grid g LEFT JOIN cnt USING (model_id, period, bin) LEFT JOIN base USING (model_id, bin))
    SELECT model_id, period, sum((a - e) * ln(a / e)) AS psi FROM sh GROUP BY ALL"""


SCORE_PSI_DRIFT_SQL = with_ctes(LATEST_SCORES) + f"""
SELECT model_id, period AS inference_date, psi,
       CASE WHEN psi < 0.1 THEN 'No Drift' WHEN psi < 0.2 THEN 'Warning' ELSE 'Critical Drift' END AS drift_status
FROM ({psi_sql('scores', "inference_date = DATE '2024-05-01'", 'inference_date')})
"""


def score_bands(spark: SparkSession, root: str) -> DataFrame:
    """Monthly share of scores in five probability bands per model, with mean and deviation."""
    return M.score_bands(_latest(spark, root), ["model_id", "inference_date"])


SCORE_BANDS_SQL = with_ctes(LATEST_SCORES) + """
SELECT model_id, inference_date,
       count(*) FILTER (WHERE prediction_proba > 0 AND prediction_proba <= 0.2) / count(*) AS band_0_20,
       count(*) FILTER (WHERE prediction_proba > 0.2 AND prediction_proba <= 0.4) / count(*) AS band_20_40,
       count(*) FILTER (WHERE prediction_proba > 0.4 AND prediction_proba <= 0.6) / count(*) AS band_40_60,
       count(*) FILTER (WHERE prediction_proba > 0.6 AND prediction_proba <= 0.8) / count(*) AS band_60_80,
       count(*) FILTER (WHERE prediction_proba > 0.8 AND prediction_proba <= 1.0) / count(*) AS band_80_100,
       avg(prediction_proba) AS mean, stddev_samp(prediction_proba) AS std
FROM scores GROUP BY model_id, inference_date
"""


def auc_stability(spark: SparkSession, root: str) -> DataFrame:
    """Mean and sample deviation of monthly AUC per model, with a stability verdict."""
    pm = period_metrics(spark, root).filter(F.col("auc_roc").isNotNull())
    out = pm.groupBy("model_id").agg(F.count(F.lit(1)).alias("months"),
                                     F.avg("auc_roc").alias("mean_auc"),
                                     F.stddev_samp("auc_roc").alias("std_auc"))
    return out.withColumn("status", F.when(F.col("std_auc") < 0.05, "STABLE").otherwise("UNSTABLE"))


AUC_STABILITY_SQL = PAIRS_SQL + f"""
, a AS ({auc_sql('pairs', 'model_id, inference_date')})
SELECT model_id, count(*) AS months, avg(auc) AS mean_auc, stddev_samp(auc) AS std_auc,
       CASE WHEN stddev_samp(auc) < 0.05 THEN 'STABLE' ELSE 'UNSTABLE' END AS status
FROM a WHERE auc IS NOT NULL GROUP BY model_id
"""


def matured_prediction_join(spark: SparkSession, root: str,
                            snapshot: str = DEFAULT_MONITOR_DATE) -> DataFrame:
    """Labels that matured on `snapshot` joined to the predictions made six months earlier."""
    pairs = MO.matured_pairs(_labels(spark, root, snapshot), _latest(spark, root))
    return pairs.select("model_id", "loan_id", "Customer_ID", "prediction_proba",
                        "prediction_label", "label")


def _matured_sql(d: str) -> str:
    return (with_ctes(CURRENT_LEDGER, LABELS, LATEST_SCORES)
            + f""", mp AS (SELECT s.*, l.label, l.snapshot_date FROM scores s JOIN labels l USING (loan_id, Customer_ID)
               WHERE l.snapshot_date = DATE '{d}' AND s.inference_date = (DATE '{d}' - INTERVAL 6 MONTH)::DATE)
""")


MATURED_PREDICTION_JOIN_SQL = _matured_sql(DEFAULT_MONITOR_DATE) + """
SELECT model_id, loan_id, Customer_ID, prediction_proba, prediction_label, label FROM mp
"""


def monitor_matured_predictions(spark: SparkSession, root: str,
                                snapshot: str = DEFAULT_MONITOR_DATE) -> DataFrame:
    """Monitoring record per model for the labels that matured on `snapshot`."""
    pairs = shared(MO.matured_pairs(_labels(spark, root, snapshot), _latest(spark, root)))
    return MO.monitoring_records(pairs)


def _record_sql(src: str) -> str:
    return f"""
    SELECT c.model_id, c.snapshot_date, n AS total_samples, tn AS true_negatives, fp AS false_positives,
           fn AS false_negatives, tp AS true_positives, tp + fn AS actual_positives, tn + fp AS actual_negatives,
           tp + fp AS predicted_positives, tn + fn AS predicted_negatives, {_metrics_sql()}, a.auc AS roc_auc,
           mean_prediction_proba, median_prediction_proba, std_prediction_proba, min_prediction_proba,
           max_prediction_proba
    FROM (SELECT model_id, snapshot_date, {COUNTS_SQL}, avg(prediction_proba) AS mean_prediction_proba,
                 median(prediction_proba) AS median_prediction_proba,
                 stddev_pop(prediction_proba) AS std_prediction_proba,
                 min(prediction_proba) AS min_prediction_proba, max(prediction_proba) AS max_prediction_proba
          FROM {src} GROUP BY ALL) c
    JOIN ({auc_sql(src, 'model_id, snapshot_date')}) a USING (model_id, snapshot_date)"""


MONITOR_MATURED_PREDICTIONS_SQL = _matured_sql(DEFAULT_MONITOR_DATE) + _record_sql("mp")


def monitoring_history(spark: SparkSession, root: str, start: str = HISTORY_START,
                       end: str = HISTORY_END) -> DataFrame:
    """Monitoring records of every month start from `start` to `end`, in one job."""
    labels = _labels(spark, root).filter(
        F.col("snapshot_date").between(to_date_lit(start), to_date_lit(end))
        & (F.dayofmonth("snapshot_date") == 1))
    return MO.monitoring_records(shared(MO.matured_pairs(labels, _latest(spark, root))))


HISTORY_SQL = with_ctes(CURRENT_LEDGER, LABELS, LATEST_SCORES) + f"""
, hp AS (SELECT s.*, l.label, l.snapshot_date FROM scores s JOIN labels l USING (loan_id, Customer_ID)
         WHERE l.snapshot_date BETWEEN DATE '{HISTORY_START}' AND DATE '{HISTORY_END}'
           AND day(l.snapshot_date) = 1
           AND s.inference_date = (l.snapshot_date - INTERVAL 6 MONTH)::DATE),
history AS ({_record_sql('hp')})
"""


def latest_monitoring_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Newest monitoring record per model."""
    latest = G.latest_per_model(monitoring_history(spark, root))
    return latest.select("model_id", "snapshot_date", "roc_auc", "accuracy", "f1_score",
                         "precision", "recall", "total_samples")


LATEST_MONITORING_METRICS_SQL = HISTORY_SQL + """
SELECT model_id, snapshot_date, roc_auc, accuracy, f1_score, precision, recall, total_samples
FROM history QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY snapshot_date DESC) = 1
"""


def metric_trend(spark: SparkSession, root: str) -> DataFrame:
    """Change of AUC, accuracy and F1 per model from its first to its latest snapshot."""
    return G.metric_trend(monitoring_history(spark, root))


def _trend_sql(m):
    d = f"(arg_max({m}, snapshot_date) - arg_min({m}, snapshot_date))"
    return (f"{d} AS delta_{m}, CASE WHEN {d} > 0 THEN 'improving' WHEN {d} < 0 THEN 'declining' "
            f"WHEN {d} = 0 THEN 'unchanged' END AS dir_{m}")


METRIC_TREND_SQL = HISTORY_SQL + f"""
SELECT model_id, count(*) AS snapshots, {_trend_sql('roc_auc')}, {_trend_sql('accuracy')}, {_trend_sql('f1_score')}
FROM history GROUP BY model_id HAVING count(DISTINCT snapshot_date) > 1
"""


def model_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Models side by side at the latest monitoring snapshot, best AUC recommended."""
    lb = G.leaderboard(monitoring_history(spark, root))
    return lb.select("model_id", "snapshot_date", "roc_auc", "accuracy", "f1_score",
                     "total_samples", F.col("auc_rank").cast("int").alias("auc_rank"), "recommended")


MODEL_LEADERBOARD_SQL = HISTORY_SQL + """
SELECT model_id, snapshot_date, roc_auc, accuracy, f1_score, total_samples,
       CAST(row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, model_id) AS INTEGER) AS auc_rank,
       row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, model_id) = 1 AS recommended
FROM history WHERE snapshot_date = (SELECT max(snapshot_date) FROM history)
"""


def metrics_vs_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Monitored AUC and accuracy next to the training-time test and OOT values."""
    history = shared(monitoring_history(spark, root))
    registry = read_table(spark, root, "model_registry")
    splits = read_table(spark, root, "model_split_metrics")
    keys = ["model_id", "snapshot_date"]
    long = G.unpivot_metrics(history, keys, ["roc_auc", "accuracy"])
    version = G.newest_version_on(registry, history.select(*keys), "snapshot_date")
    test = G.split_values(splits, "test").withColumnRenamed("value", "test_value")
    oot = G.split_values(splits, "oot1").withColumnRenamed("value", "oot_value")
    out = (long.join(version, keys, "left")
           .join(test, ["model_id", "model_version", "metric"], "left")
           .join(oot, ["model_id", "model_version", "metric"], "left"))
    delta = F.col("value") - F.col("oot_value")
    return out.select(*keys, "metric", "value", "model_version", "test_value", "oot_value",
                      delta.alias("delta"),
                      F.when(F.col("oot_value") != 0, 100.0 * delta / F.col("oot_value")).alias("delta_pct"))


METRICS_VS_BASELINE_SQL = HISTORY_SQL + """
, long AS (SELECT model_id, snapshot_date, 'roc_auc' AS metric, roc_auc AS value FROM history
           UNION ALL SELECT model_id, snapshot_date, 'accuracy', accuracy FROM history),
ver AS (SELECT h.model_id, h.snapshot_date,
               (SELECT model_version FROM model_registry r WHERE r.model_id = h.model_id
                  AND r.training_snapshot <= h.snapshot_date
                ORDER BY training_snapshot DESC, trained_at DESC LIMIT 1) AS model_version
        FROM (SELECT DISTINCT model_id, snapshot_date FROM history) h)
SELECT l.model_id, l.snapshot_date, l.metric, l.value, v.model_version,
       CASE l.metric WHEN 'roc_auc' THEN t.roc_auc ELSE t.accuracy END AS test_value,
       CASE l.metric WHEN 'roc_auc' THEN o.roc_auc ELSE o.accuracy END AS oot_value,
       l.value - (CASE l.metric WHEN 'roc_auc' THEN o.roc_auc ELSE o.accuracy END) AS delta,
       CASE WHEN (CASE l.metric WHEN 'roc_auc' THEN o.roc_auc ELSE o.accuracy END) <> 0
            THEN 100.0 * (l.value - (CASE l.metric WHEN 'roc_auc' THEN o.roc_auc ELSE o.accuracy END))
                 / (CASE l.metric WHEN 'roc_auc' THEN o.roc_auc ELSE o.accuracy END) END AS delta_pct
FROM long l JOIN ver v USING (model_id, snapshot_date)
LEFT JOIN model_split_metrics t ON t.model_id = l.model_id AND t.model_version = v.model_version AND t.split = 'test'
LEFT JOIN model_split_metrics o ON o.model_id = l.model_id AND o.model_version = v.model_version AND o.split = 'oot1'
"""


def snapshot_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts at the latest monitoring snapshot for models below fixed floors."""
    history = shared(monitoring_history(spark, root))
    latest_date = history.agg(F.max("snapshot_date").alias("snapshot_date"))
    at = history.join(F.broadcast(latest_date), "snapshot_date", "inner")
    return G.snapshot_alerts(at).select("model_id", "snapshot_date", "metric", "value", "limit")


SNAPSHOT_ALERTS_SQL = HISTORY_SQL + """
, latest_rows AS (SELECT * FROM history WHERE snapshot_date = (SELECT max(snapshot_date) FROM history))
SELECT model_id, snapshot_date, 'roc_auc' AS metric, roc_auc AS value, 0.75::DOUBLE AS "limit" FROM latest_rows WHERE roc_auc < 0.75
UNION ALL SELECT model_id, snapshot_date, 'accuracy', accuracy, 0.70 FROM latest_rows WHERE accuracy < 0.70
UNION ALL SELECT model_id, snapshot_date, 'f1_score', f1_score, 0.60 FROM latest_rows WHERE f1_score < 0.60
"""


def _rated(spark, root, snapshot):
    record = shared(monitor_matured_predictions(spark, root, snapshot))
    return record, G.evaluate_thresholds(record, read_table(spark, root, "model_registry"),
                                         read_table(spark, root, "model_split_metrics"),
                                         G.limits_table(spark))


def threshold_evaluation(spark: SparkSession, root: str,
                         snapshot: str = DEFAULT_MONITOR_DATE) -> DataFrame:
    """Status of each monitored metric of each model on `snapshot`."""
    _, rated = _rated(spark, root, snapshot)
    return rated.select("model_id", "metric", "value", "priority", "baseline", "status")


def _rated_sql(d: str) -> str:
    return _matured_sql(d) + f""", rec AS ({_record_sql('mp')}),
lim(metric, priority, business, ds, max_drop) AS (VALUES ('roc_auc', 'P0', 0.75, 0.80, 0.05),
    ('accuracy', 'P1', 0.70, 0.75, 0.05), ('f1_score', 'P2', NULL, 0.60, NULL),
    ('precision', 'P3', NULL, 0.60, NULL), ('recall', 'P3', NULL, 0.65, NULL)),
long AS (SELECT model_id, snapshot_date, total_samples, 'roc_auc' AS metric, roc_auc AS value FROM rec
         UNION ALL SELECT model_id, snapshot_date, total_samples, 'accuracy', accuracy FROM rec
         UNION ALL SELECT model_id, snapshot_date, total_samples, 'f1_score', f1_score FROM rec
         UNION ALL SELECT model_id, snapshot_date, total_samples, 'precision', precision FROM rec
         UNION ALL SELECT model_id, snapshot_date, total_samples, 'recall', recall FROM rec),
ver AS (SELECT DISTINCT l.model_id,
               (SELECT model_version FROM model_registry r WHERE r.model_id = l.model_id
                  AND r.training_snapshot <= DATE '{d}' ORDER BY training_snapshot DESC, trained_at DESC LIMIT 1)
               AS model_version FROM long l),
rated AS (
    SELECT l.*, lim.priority,
           CASE l.metric WHEN 'roc_auc' THEN o.roc_auc WHEN 'accuracy' THEN o.accuracy END AS baseline,
           lim.business, lim.ds, lim.max_drop
    FROM long l JOIN lim USING (metric) JOIN ver USING (model_id)
    LEFT JOIN model_split_metrics o ON o.model_id = l.model_id AND o.model_version = ver.model_version
         AND o.split = 'oot1'),
status AS (
    SELECT *, CASE WHEN value < business THEN 'CRITICAL' WHEN value < ds THEN 'WARNING'
                   WHEN baseline <> 0 AND (baseline - value) / baseline > max_drop THEN 'WARNING'
                   WHEN value IS NULL THEN 'UNKNOWN' ELSE 'OK' END AS status FROM rated)
"""


THRESHOLD_EVALUATION_SQL = _rated_sql(DEFAULT_MONITOR_DATE) + """
SELECT model_id, metric, value, priority, baseline, status FROM status
"""


DECISION_COLUMNS = ["model_id", "snapshot_date", "action", "alerts", "total_samples"]


def decision_record(spark: SparkSession, root: str, snapshot: str = DEFAULT_MONITOR_DATE) -> DataFrame:
    """Decision per model for `snapshot`, with value, status and priority of every rated metric."""
    record, rated = _rated(spark, root, snapshot)
    keys = ["model_id", "snapshot_date"]
    decisions = G.decision_record(rated, G.overall_action(rated, keys), keys)
    return decisions.join(record.select(*keys, "total_samples"), keys).select(*DECISION_COLUMNS, "metric_summary")


def retrain_decision(spark: SparkSession, root: str, snapshot: str = DEFAULT_MONITOR_DATE) -> DataFrame:
    """Tiered action per model for `snapshot`: retrain, active_monitoring or monitor."""
    return decision_record(spark, root, snapshot).select(*DECISION_COLUMNS)


RETRAIN_DECISION_SQL = _rated_sql(DEFAULT_MONITOR_DATE) + """
, d AS (SELECT model_id, snapshot_date, total_samples,
               list_sort(list(metric) FILTER (WHERE status = 'CRITICAL')) AS crit,
               list_sort(list(metric) FILTER (WHERE status IN ('WARNING', 'UNKNOWN'))) AS warn
        FROM status WHERE priority IN ('P0', 'P1') GROUP BY ALL)
SELECT model_id, snapshot_date,
       CASE WHEN len(coalesce(crit, [])) > 0 THEN 'retrain' WHEN len(coalesce(warn, [])) > 0
            THEN 'active_monitoring' ELSE 'monitor' END AS action,
       CASE WHEN len(coalesce(crit, [])) > 0 THEN crit WHEN len(coalesce(warn, [])) > 0 THEN warn
            ELSE []::VARCHAR[] END AS alerts, total_samples
FROM d
"""


def monitoring_report_strict(spark: SparkSession, root: str, expected_month: str = "2024-06-01",
                             actual_month: str = "2025-06-01") -> DataFrame:
    """Whole-history report per model: metrics, 2x2 confusion matrix, score PSI and drift status."""
    ledger = read_table(spark, root, "loan_daily")
    truth = L.overdue_truth(ledger)
    latest = shared(_latest(spark, root))
    pairs = shared(latest.join(truth, "loan_id", "inner"))
    g = ["model_id"]
    c = M.confusion_counts(pairs, g).withColumns(M.threshold_metrics())
    auc = R.exact_auc(pairs, g, "prediction_proba", "label", out="roc_auc")
    psi = M.psi_two_samples(latest.filter(F.col("inference_date") == to_date_lit(expected_month)),
                            latest.filter(F.col("inference_date") == to_date_lit(actual_month)),
                            "model_id")
    matrix = F.array(F.array(F.col("tn"), F.col("fp")), F.array(F.col("fn"), F.col("tp")))
    return (c.join(auc, g, "left").join(psi, g, "left")
            .select("model_id", "accuracy", "precision", "recall", "f1_score", "roc_auc",
                    matrix.alias("confusion_matrix"), "psi", "drift_status"))


REPORT_SQL = with_ctes(CURRENT_LEDGER, LATEST_SCORES) + f"""
, truth AS (SELECT loan_id, max(CASE WHEN installment_num BETWEEN 3 AND 6 AND overdue_amt > 0 THEN 1 ELSE 0 END) AS label
            FROM current_ledger GROUP BY loan_id),
rp AS (SELECT s.*, t.label FROM scores s JOIN truth t USING (loan_id)),
c AS (SELECT model_id, {COUNTS_SQL} FROM rp GROUP BY model_id),
a AS ({auc_sql('rp', 'model_id')}),
ps AS ({psi_sql("(SELECT * FROM scores WHERE inference_date IN (DATE '2024-06-01', DATE '2025-06-01'))",
                "inference_date = DATE '2024-06-01'", 'inference_date')}),
report AS (
    SELECT c.model_id, {_metrics_sql()}, a.auc AS roc_auc, [[tn, fp], [fn, tp]] AS confusion_matrix,
           ps.psi,
           CASE WHEN ps.psi < 0.1 THEN 'No Drift' WHEN ps.psi < 0.2 THEN 'Warning'
                WHEN ps.psi IS NOT NULL THEN 'Critical Drift' END AS drift_status
    FROM c JOIN a USING (model_id) LEFT JOIN ps ON ps.model_id = c.model_id AND ps.period = DATE '2025-06-01')
"""

MONITORING_REPORT_STRICT_SQL = REPORT_SQL + "SELECT * FROM report"


def retrain_gate_strict(spark: SparkSession, root: str) -> DataFrame:
    """Legacy retraining gate per model over the whole-history report."""
    return G.legacy_gate(monitoring_report_strict(spark, root))


RETRAIN_GATE_STRICT_SQL = REPORT_SQL + """
SELECT model_id, len(r) > 0 AS retrain, r AS reasons
FROM (SELECT model_id, list_filter([CASE WHEN roc_auc < 0.70 THEN 'roc_auc' END,
                                    CASE WHEN precision < 0.60 THEN 'precision' END,
                                    CASE WHEN recall < 0.50 THEN 'recall' END,
                                    CASE WHEN psi >= 0.2 THEN 'psi' END], lambda x: x IS NOT NULL) AS r FROM report)
"""


def resolve_prediction_cohort(spark: SparkSession, root: str,
                              snapshot: str = DEFAULT_MONITOR_DATE) -> DataFrame:
    """Per model, the first candidate prediction date with stored scores for the labels of `snapshot`."""
    d = as_date(snapshot)
    lagged = add_months_py(d, -MO.LABEL_LAG_MONTHS)
    labels = _labels(spark, root, snapshot)
    cohorts = (labels.select(loan_id_cohort("loan_id").alias("candidate"))
               .filter(F.col("candidate").isNotNull() & (F.col("candidate") != to_date_lit(lagged)))
               .distinct())
    ranked = cohorts.select("candidate",
                            (F.dense_rank().over(Window.orderBy("candidate")) + 1).alias("rank"))
    n_cohorts = cohorts.agg(F.count(F.lit(1)).alias("_n"))
    tail = n_cohorts.select(to_date_lit(d).alias("candidate"), (F.col("_n") + 2).cast("int").alias("rank"))
    head = spark.range(1).select(to_date_lit(lagged).alias("candidate"), F.lit(1).alias("rank"))
    candidates = (head.unionByName(ranked.select("candidate", F.col("rank").cast("int")))
                  .unionByName(tail)
                  .groupBy("candidate").agg(F.min("rank").alias("rank")))
    scored = read_table(spark, root, "loan_scores").select(
        "model_id", F.col("inference_date").alias("candidate")).distinct()
    hits = scored.join(F.broadcast(candidates), "candidate", "inner").groupBy("model_id").agg(
        F.min_by("candidate", "rank").alias("prediction_date"), F.min("rank").alias("rank"))
    models = read_table(spark, root, "model_registry").select("model_id").distinct()
    return models.join(hits, "model_id", "left").select(
        "model_id", "prediction_date", F.col("rank").cast("int").alias("rank"))


RESOLVE_PREDICTION_COHORT_SQL = with_ctes(CURRENT_LEDGER, LABELS) + f"""
, lab AS (SELECT * FROM labels WHERE snapshot_date = DATE '{DEFAULT_MONITOR_DATE}'),
coh AS (SELECT DISTINCT try_strptime(regexp_extract(loan_id, '_([0-9]{{4}}_[0-9]{{2}}_[0-9]{{2}})$', 1), '%Y_%m_%d')::DATE AS c
        FROM lab),
coh2 AS (SELECT c FROM coh WHERE c IS NOT NULL AND c <> (DATE '{DEFAULT_MONITOR_DATE}' - INTERVAL 6 MONTH)::DATE),
cand0 AS (SELECT (DATE '{DEFAULT_MONITOR_DATE}' - INTERVAL 6 MONTH)::DATE AS c, 1 AS rnk
          UNION ALL SELECT c, 1 + row_number() OVER (ORDER BY c) FROM coh2
          UNION ALL SELECT DATE '{DEFAULT_MONITOR_DATE}', 2 + (SELECT count(*) FROM coh2)),
cand AS (SELECT c, min(rnk) AS rnk FROM cand0 GROUP BY c),
hits AS (SELECT s.model_id, arg_min(cand.c, cand.rnk) AS prediction_date, min(cand.rnk) AS rnk
         FROM (SELECT DISTINCT model_id, inference_date FROM loan_scores) s JOIN cand ON cand.c = s.inference_date
         GROUP BY s.model_id)
SELECT m.model_id, h.prediction_date, CAST(h.rnk AS INTEGER) AS rank
FROM (SELECT DISTINCT model_id FROM model_registry) m LEFT JOIN hits h USING (model_id)
"""


def unmatched_prediction_samples(spark: SparkSession, root: str,
                                 snapshot: str = DEFAULT_MONITOR_DATE) -> DataFrame:
    """Counts and the five smallest ids of matured labels and six-month-old scores left unmatched."""
    d = as_date(snapshot)
    lagged = add_months_py(d, -MO.LABEL_LAG_MONTHS)
    labels = _labels(spark, root, snapshot).select("loan_id", "Customer_ID")
    scores = (read_table(spark, root, "loan_scores")
              .filter(F.col("inference_date") == to_date_lit(lagged))
              .select("model_id", "loan_id", "Customer_ID").distinct())
    models = read_table(spark, root, "model_registry").select("model_id").distinct()
    model_ids = [r.model_id for r in models.collect()]
    per_model_labels = labels.withColumn(
        "model_id", F.explode(F.array(*[F.lit(m) for m in model_ids]).cast("array<string>")))
    labels_only = MO.cohort_samples(per_model_labels, scores, ["model_id", "loan_id", "Customer_ID"])
    scores_only = MO.cohort_samples(scores, per_model_labels, ["model_id", "loan_id", "Customer_ID"])
    out = []
    for side, df in (("labels_only", labels_only), ("scores_only", scores_only)):
        out.append(models.join(df, "model_id", "left").select(
            "model_id", F.lit(side).alias("side"),
            F.coalesce(F.col("unmatched"), F.lit(0)).alias("unmatched"),
            F.coalesce(F.col("samples"), F.array().cast("array<string>")).alias("samples")))
    return out[0].unionByName(out[1])


UNMATCHED_PREDICTION_SAMPLES_SQL = with_ctes(CURRENT_LEDGER, LABELS) + f"""
, lab AS (SELECT loan_id, Customer_ID FROM labels WHERE snapshot_date = DATE '{DEFAULT_MONITOR_DATE}'),
sc AS (SELECT DISTINCT model_id, loan_id, Customer_ID FROM loan_scores
       WHERE inference_date = (DATE '{DEFAULT_MONITOR_DATE}' - INTERVAL 6 MONTH)::DATE),
m AS (SELECT DISTINCT model_id FROM model_registry),
lo AS (SELECT m.model_id, l.loan_id FROM m, lab l
       WHERE NOT EXISTS (SELECT 1 FROM sc WHERE sc.model_id = m.model_id AND sc.loan_id = l.loan_id
                         AND sc.Customer_ID = l.Customer_ID)),
so AS (SELECT sc.model_id, sc.loan_id FROM sc
       WHERE NOT EXISTS (SELECT 1 FROM lab l WHERE l.loan_id = sc.loan_id AND l.Customer_ID = sc.Customer_ID))
SELECT m.model_id, 'labels_only' AS side,
       (SELECT count(DISTINCT loan_id) FROM lo WHERE lo.model_id = m.model_id) AS unmatched,
       coalesce((SELECT list(loan_id ORDER BY loan_id COLLATE C)[1:5] FROM (SELECT DISTINCT loan_id FROM lo
                 WHERE lo.model_id = m.model_id)), []) AS samples
FROM m
UNION ALL
SELECT m.model_id, 'scores_only',
       (SELECT count(DISTINCT loan_id) FROM so WHERE so.model_id = m.model_id),
       coalesce((SELECT list(loan_id ORDER BY loan_id COLLATE C)[1:5] FROM (SELECT DISTINCT loan_id FROM so
                 WHERE so.model_id = m.model_id)), [])
FROM m
"""


def decision_history(spark: SparkSession, root: str, history: DataFrame | None = None) -> DataFrame:
    """Retraining decision of every model and monitored snapshot, in one job."""
    history = monitoring_history(spark, root) if history is None else history
    rated = G.evaluate_thresholds(history, read_table(spark, root, "model_registry"),
                                  read_table(spark, root, "model_split_metrics"), G.limits_table(spark))
    keys = ["model_id", "snapshot_date"]
    decisions = G.decision_record(rated, G.overall_action(rated, keys), keys)
    return decisions.join(history.select(*keys, "total_samples"), keys)


def monitoring_history_json(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write monitoring and decision records as JSON per snapshot and read every document back.

    One row per document: record type, model, parsed snapshot date, source file name and the
    record's remaining fields as JSON text, ordered by snapshot.
    """
    from loanlens.plans.silver import work_dir
    from loanlens.sources import json_records as J
    import os
    out_root = out_root or work_dir(spark, "monitoring_json", root)
    history = shared(monitoring_history(spark, root))
    decisions = decision_history(spark, root, history)
    kinds = {"monitoring": history, "decision": decisions}
    out = []
    for kind, df in kinds.items():
        path = os.path.join(out_root, kind)
        J.write_records(df, path)
        back = J.read_records(spark, path, df.schema)
        payload = F.to_json(F.struct(*[c for c in df.columns if c not in ("model_id", "snapshot_date")]))
        out.append(back.select(F.lit(kind).alias("record_type"), "model_id", "snapshot_date",
                               "source_file", payload.alias("payload")))
    return out[0].unionByName(out[1]).orderBy("snapshot_date", "record_type", "model_id")
