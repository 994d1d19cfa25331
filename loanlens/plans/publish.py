"""Snapshot jobs that store what they compute.

Each job writes one partition of its table in the data set's output folder and returns the stored
rows. A re-run replaces that partition alone, even by an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators import bureau as B
from loanlens.operators import ledger as L
from loanlens.operators import silver as S
from loanlens.operators.reuse import shared
from loanlens.plans import audits, cleaning, models, monitoring, portfolio, registry, silver
from loanlens.sources.snapshots import path_exists, write_quarantine, write_snapshot
from loanlens.sources.tables import read_table


def store_snapshot(spark: SparkSession, root: str, table: str, snapshot: str, rows: DataFrame) -> DataFrame:
    """Replace partition `snapshot` of an output table by `rows` and read it back."""
    path = write_snapshot(rows, silver.work_dir(spark, table, root), snapshot, column="snapshot")
    return spark.read.schema(rows.schema).parquet(path)


def label_store(spark: SparkSession, root: str, snapshot: str = "2024-12-01") -> DataFrame:
    """Default labels that mature on `snapshot`, stored as its partition of the label store."""
    return store_snapshot(spark, root, "label_store", snapshot, portfolio.gold_label_store(spark, root, snapshot))


def silver_ledger(spark: SparkSession, root: str, snapshot: str = silver.DEFAULT_SNAPSHOT) -> DataFrame:
    """Validated ledger of one snapshot, stored as its partition."""
    return store_snapshot(spark, root, "silver_ledger", snapshot, silver.silver_ledger_snapshot(spark, root, snapshot))


def silver_clickstream(spark: SparkSession, root: str, as_of: str = silver.DEFAULT_AS_OF) -> DataFrame:
    """Validated clickstream signals, stored for the run date."""
    return store_snapshot(spark, root, "silver_clickstream", as_of, silver.silver_clickstream_snapshot(spark, root, as_of))


def silver_attributes(spark: SparkSession, root: str, as_of: str = silver.DEFAULT_AS_OF) -> DataFrame:
    """Validated customer attributes, stored for the run date."""
    return store_snapshot(spark, root, "silver_attributes", as_of, silver.silver_attributes_snapshot(spark, root, as_of))


def silver_financials(spark: SparkSession, root: str, as_of: str = silver.DEFAULT_AS_OF) -> DataFrame:
    """Validated bureau rows, stored for the run date; rejected rows go to the quarantine store."""
    bureau = read_table(spark, root, "customer_financials")
    kept, rejected = S.silver_financials(bureau, as_of, B.fitted_vocabulary(bureau))
    write_quarantine(rejected, silver.work_dir(spark, "quarantine", root), "silver_financials", as_of)
    return store_snapshot(spark, root, "silver_financials", as_of, kept)


def bronze_extract(spark: SparkSession, root: str, snapshot: str = silver.DEFAULT_SNAPSHOT) -> DataFrame:
    """Ledger rows of one snapshot; they and the customer tables are stored as CSV under its date."""
    silver.write_bronze_snapshot(spark, root, silver.work_dir(spark, "bronze", root), snapshot)
    return silver.bronze_snapshot_extract(spark, root, snapshot)


def income_quarantine(spark: SparkSession, root: str, run_date: str = silver.DEFAULT_AS_OF) -> DataFrame:
    """Bureau rows with their first failing income or salary bound; rejected ones are quarantined."""
    rows = shared(cleaning.quarantine_income_outliers(spark, root))
    write_quarantine(rows.where("quarantined"), silver.work_dir(spark, "quarantine", root), "customer_financials", run_date)
    return rows


def store_record(spark: SparkSession, root: str, table: str, snapshot: str, record: DataFrame) -> DataFrame:
    """Store a record of a few rows as a partition of its table and as JSON, and read it back."""
    stored = store_snapshot(spark, root, table, snapshot, record)
    write_snapshot(stored, silver.work_dir(spark, f"{table}_json", root), snapshot, column="snapshot", fmt="json")
    return stored


def monitoring_record(spark: SparkSession, root: str, snapshot: str = monitoring.DEFAULT_MONITOR_DATE) -> DataFrame:
    """Monitoring record of `snapshot`, stored in the monitoring history.

    When no prediction meets a label, the unmatched loans of each side are stored instead.
    """
    record = store_record(spark, root, "monitoring_history", snapshot,
                          monitoring.monitor_matured_predictions(spark, root, snapshot))
    if record.isEmpty():
        store_record(spark, root, "monitoring_unmatched", snapshot,
                     monitoring.unmatched_prediction_samples(spark, root, snapshot))
    return record


def monitoring_report(spark: SparkSession, root: str, expected_month: str = "2024-06-01",
                      actual_month: str = "2025-06-01") -> DataFrame:
    """Whole-history report per model, stored with the time of the run."""
    report = monitoring.monitoring_report_strict(spark, root, expected_month, actual_month)
    return store_record(spark, root, "monitoring_report", actual_month,
                        report.withColumn("run_timestamp", F.current_timestamp())).drop("run_timestamp")


def retrain_decision(spark: SparkSession, root: str, snapshot: str = monitoring.DEFAULT_MONITOR_DATE) -> DataFrame:
    """Advised action per model; the decision is stored with every rated metric."""
    return store_record(spark, root, "retrain_decisions", snapshot,
                        monitoring.decision_record(spark, root, snapshot)).select(*monitoring.DECISION_COLUMNS)


def retrain_gate(spark: SparkSession, root: str) -> DataFrame:
    """Whether each model needs retraining; if any does, the full-refresh training runs."""
    gate = shared(monitoring.retrain_gate_strict(spark, root))
    if not gate.where("retrain").isEmpty():
        models.strict_model_training(spark, root)
    return gate


def merge_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Merge the delivered ledger rows into the stored ledger and return its current rows.

    Only rows that are new or newer than the stored ones are added, so a re-run adds nothing and an
    older delivery changes nothing. Readers take the latest delivery of each instalment.
    """
    path = silver.work_dir(spark, "current_ledger", root)
    arriving = portfolio.ledger_latest_merge(spark, root)
    stored = spark.read.schema(arriving.schema)
    if path_exists(spark, path):
        newest = stored.parquet(path).groupBy(*L.LEDGER_KEY).agg(F.max("ingested_at").alias("stored_at"))
        arriving = (arriving.join(newest, L.LEDGER_KEY, "left")
                    .where("stored_at IS NULL OR ingested_at > stored_at").select(*arriving.columns))
    arriving.write.mode("append").parquet(path)
    return L.current_ledger(stored.parquet(path))


def score_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Calibrated default probability of every score, stored for use in scoring."""
    return store_snapshot(spark, root, "score_calibration", "latest", audits.score_recalibration(spark, root))


def validation_scorecard(spark: SparkSession, root: str, run_date: str = silver.DEFAULT_AS_OF) -> DataFrame:
    """Missing and failing values per column and month; rejected rows are quarantined by column."""
    store = silver.work_dir(spark, "validation_quarantine", root)
    for table, rejected in audits.rejected_rows(spark, root).items():
        write_quarantine(rejected, store, table, run_date)
    return audits.validation_scorecard(spark, root)


def batch_inference(spark: SparkSession, root: str, snapshot: str = models.SCORING_SNAPSHOT,
                    model_id: str = "model_1") -> DataFrame:
    """Scores of one snapshot's applications by the newest stored model, stored as its predictions."""
    scored = models.batch_inference(spark, root, snapshot, model_id=model_id)
    table = silver.work_dir(spark, "predictions", root)
    path = write_snapshot(scored.drop("model_id"), f"{table}/model_id={model_id}", snapshot, "inference_date")
    return spark.read.schema(scored.schema).option("basePath", table).parquet(path)


def inference_backfill(spark: SparkSession, root: str, snapshot: str = "2024-12-01", months: int = 8) -> DataFrame:
    """Model-month pairs among the last `months` month starts that the delivered scores lack.

    Each is scored and stored among the predictions, unless an earlier run has done so.
    """
    pairs = shared(registry.inference_backfill(spark, root, snapshot, months))
    models.backfill_scores(spark, root, pairs, silver.work_dir(spark, "predictions", root))
    return pairs
