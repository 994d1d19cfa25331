"""Model-registry jobs: training-time evaluation, version lookup, backfill and readiness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.dates import add_months_py, as_date, parse_date_multi, to_date_lit
from loanlens.operators import governance as G
from loanlens.plans.sql_text import parse_date
from loanlens.sources.tables import read_table

# Snapshot from which enough history (23 months after the first) exists to train.
TRAINING_READY_FROM = "2024-12-01"


def oot_degradation(spark: SparkSession, root: str) -> DataFrame:
    """Validation AUC minus each out-of-time AUC per trained model version."""
    return G.oot_degradation(read_table(spark, root, "model_split_metrics"))


OOT_DEGRADATION_SQL = """
SELECT o.model_id, o.model_version, o.split, v.roc_auc - o.roc_auc AS degradation,
       CASE WHEN v.roc_auc - o.roc_auc > 0.05 THEN 'significant' WHEN v.roc_auc - o.roc_auc > 0.02 THEN 'moderate'
            WHEN v.roc_auc - o.roc_auc IS NOT NULL THEN 'stable' END AS status
FROM model_split_metrics o
LEFT JOIN model_split_metrics v ON v.model_id = o.model_id AND v.model_version = o.model_version
     AND v.split = 'validation'
WHERE starts_with(o.split, 'oot')
"""


def oot_trend(spark: SparkSession, root: str) -> DataFrame:
    """Step changes across consecutive out-of-time windows and the overall direction."""
    return G.oot_trend(read_table(spark, root, "model_split_metrics"))


OOT_TREND_SQL = """
WITH o AS (SELECT * FROM model_split_metrics WHERE starts_with(split, 'oot') AND roc_auc IS NOT NULL),
s AS (SELECT model_id, model_version, split,
             roc_auc - lag(roc_auc) OVER (PARTITION BY model_id, model_version ORDER BY window_start) AS step,
             last(roc_auc) OVER (PARTITION BY model_id, model_version ORDER BY window_start
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
             - first(roc_auc) OVER (PARTITION BY model_id, model_version ORDER BY window_start
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS overall
      FROM o)
SELECT model_id, model_version, split, step,
       CASE WHEN step > 0.01 THEN 'up' WHEN step < -0.01 THEN 'down' WHEN step IS NOT NULL THEN 'flat' END AS step_dir,
       overall,
       CASE WHEN overall < -0.05 THEN 'degrading' WHEN overall > 0.02 THEN 'improving' ELSE 'stable' END AS trend
FROM s
"""


def select_best_model(spark: SparkSession, root: str) -> DataFrame:
    """Per training run, the model with the highest test AUC."""
    return G.select_best_model(read_table(spark, root, "model_split_metrics"))


SELECT_BEST_MODEL_SQL = """
SELECT model_version, model_id AS best_model_id, roc_auc AS test_roc_auc
FROM model_split_metrics WHERE split = 'test' AND roc_auc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY model_version ORDER BY roc_auc DESC, model_id) = 1
"""


def latest_registered_model(spark: SparkSession, root: str, on: str = "2025-06-01") -> DataFrame:
    """Newest registered version of each model usable on `on`, or found = false."""
    return G.latest_registered(read_table(spark, root, "model_registry"), as_date(on))


LATEST_REGISTERED_MODEL_SQL = """
WITH best AS (SELECT model_id, model_version, model_type, feature_count FROM model_registry
              WHERE training_snapshot <= DATE '2025-06-01'
              QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY trained_at DESC) = 1)
SELECT m.model_id, b.model_version, b.model_type, b.feature_count, b.model_id IS NOT NULL AS found
FROM (SELECT DISTINCT model_id FROM model_registry) m LEFT JOIN best b USING (model_id)
"""


def inference_backfill(spark: SparkSession, root: str, snapshot: str = "2024-12-01",
                       months: int = 8) -> DataFrame:
    """Model-month pairs among the last `months` month starts (ending at `snapshot`) without scores."""
    end = as_date(snapshot)
    start = add_months_py(end, -(months - 1))
    models = read_table(spark, root, "model_registry").select("model_id").distinct()
    grid = models.select("model_id", F.explode(F.sequence(
        to_date_lit(start), to_date_lit(end), F.expr("INTERVAL 1 MONTH"))).alias("inference_date"))
    scored = read_table(spark, root, "loan_scores").select("model_id", "inference_date")
    return grid.join(scored, ["model_id", "inference_date"], "left_anti")


INFERENCE_BACKFILL_SQL = """
SELECT m.model_id, d.inference_date::DATE AS inference_date
FROM (SELECT DISTINCT model_id FROM model_registry) m,
     generate_series(DATE '2024-05-01', DATE '2024-12-01', INTERVAL 1 MONTH) d(inference_date)
WHERE NOT EXISTS (SELECT 1 FROM loan_scores s WHERE s.model_id = m.model_id
                  AND s.inference_date = d.inference_date::DATE)
"""


def snapshot_readiness(spark: SparkSession, root: str) -> DataFrame:
    """Per ledger snapshot month: whether scoring, monitoring and training may run."""
    months = (read_table(spark, root, "loan_daily")
              .select(parse_date_multi("snapshot_date").alias("snapshot_date"))
              .filter(F.col("snapshot_date").isNotNull()).distinct())
    registry = read_table(spark, root, "model_registry")
    fleet = registry.groupBy("model_id").agg(F.min("training_snapshot").alias("first_trained"))
    fleet_size = fleet.agg(F.count(F.lit(1)).alias("models"),
                           F.max("first_trained").alias("all_trained_from"))
    scored = (read_table(spark, root, "loan_scores").select("model_id", "inference_date").distinct()
              .join(F.broadcast(fleet.select("model_id")), "model_id", "left_semi")
              .groupBy("inference_date").agg(F.count(F.lit(1)).alias("scored_models")))
    m = (months.withColumn("_k", F.lit(1))
         .join(F.broadcast(fleet_size.withColumn("_k", F.lit(1))), "_k", "left")
         .join(scored, F.add_months(F.col("snapshot_date"), -6) == scored["inference_date"], "left"))
    can_score = F.coalesce((F.col("models") > 0) & (F.col("snapshot_date") >= F.col("all_trained_from")),
                           F.lit(False))
    can_monitor = can_score & F.coalesce(F.col("scored_models") == F.col("models"), F.lit(False))
    return m.select("snapshot_date", can_score.alias("can_score"), can_monitor.alias("can_monitor"),
                    (F.col("snapshot_date") >= to_date_lit(TRAINING_READY_FROM)).alias("can_train"))


SNAPSHOT_READINESS_SQL = f"""
WITH months AS (SELECT DISTINCT {parse_date('snapshot_date')} AS snapshot_date FROM loan_daily),
fleet AS (SELECT model_id, min(training_snapshot) AS first_trained FROM model_registry GROUP BY model_id)
SELECT m.snapshot_date,
       coalesce((SELECT count(*) FROM fleet) > 0 AND m.snapshot_date >= (SELECT max(first_trained) FROM fleet), false)
           AS can_score,
       coalesce((SELECT count(*) FROM fleet) > 0 AND m.snapshot_date >= (SELECT max(first_trained) FROM fleet), false)
       AND (SELECT count(DISTINCT model_id) FROM loan_scores s
            WHERE s.model_id IN (SELECT model_id FROM fleet) AND s.inference_date = (m.snapshot_date - INTERVAL 6 MONTH)::DATE) = (SELECT count(*) FROM fleet)
           AS can_monitor,
       m.snapshot_date >= DATE '2024-12-01' AS can_train
FROM months m WHERE m.snapshot_date IS NOT NULL
"""
