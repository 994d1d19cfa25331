"""Classifier training, scoring, evaluation and the model bundle, on Spark ML.

Fitting runs as Spark jobs over partitioned training rows (L-BFGS for the logistic model,
distributed tree induction for forests and boosted trees). Only model parameters and fitted
statistics reach the driver.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

from pyspark.ml.classification import (GBTClassificationModel, GBTClassifier,
                                       LogisticRegression, LogisticRegressionModel,
                                       RandomForestClassificationModel, RandomForestClassifier)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from loanlens.operators import ranking as R
from loanlens.operators.reuse import shared

FEATURES_COL = "_features"
MODEL_CLASSES = {
    "logistic": LogisticRegressionModel,
    "random_forest": RandomForestClassificationModel,
    "boosted_trees": GBTClassificationModel,
}
# Hyperparameters of the three model families.
LOGISTIC_PARAMS = {"C": 1.0, "max_iter": 1000, "class_weight": "balanced", "penalty": "l2"}
FOREST_PARAMS = {"n_estimators": 100, "max_depth": 10, "class_weight": "balanced", "seed": 42}
BOOSTED_PARAMS = {"n_estimators": 100, "max_depth": 3, "learning_rate": 0.05,
                  "min_samples_leaf": 20, "subsample": 0.8, "seed": 42}
LEGACY_BOOSTED_PARAMS = {"n_estimators": 100, "max_depth": 5, "learning_rate": 0.1, "seed": 42}


def assemble(df: DataFrame, features: list) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol=FEATURES_COL,
                           handleInvalid="keep").transform(df)


def with_weights(df: DataFrame, label: str, weights: DataFrame, out: str = "_weight") -> DataFrame:
    """Attach the per-class weight (a k-row table, broadcast)."""
    return df.join(F.broadcast(weights.select(label, F.col("weight").alias(out))), label, "left")


def fit_logistic(train: DataFrame, features: list, label: str, weight: str | None,
                 C: float = 1.0, max_iter: int = 1000, tol: float = 1e-12):
    """L2 logistic regression minimising 0.5 |w|^2 + C * sum_i weight_i * logloss_i.

    Spark scales the data term by 1 / sum(weights), so regParam = 1 / (C * sum(weights)); the
    intercept is not penalised and inputs are used as given (standardise them first).
    """
    total = train.agg(F.sum(F.col(weight)) if weight else F.count(F.lit(1))).first()[0]
    lr = LogisticRegression(featuresCol=FEATURES_COL, labelCol=label, maxIter=max_iter,
                            regParam=1.0 / (C * float(total)), elasticNetParam=0.0,
                            standardization=False, fitIntercept=True, tol=tol)
    if weight:
        lr = lr.setWeightCol(weight)
    return _fit_persisted(lr, assemble(train, features).withColumn(label, F.col(label).cast("double")))


def _fit_persisted(estimator, data: DataFrame):
    """Fit on a stored and cached copy of the assembled input.

    Iterative fits run one or more jobs per iteration over the input, so it is stored once
    (iterations read it instead of recomputing the joins that built it, also after the loss of an
    executor). Only the columns that the fit reads are kept. Rows are dealt and sorted by a hash of their values, so a seeded fit does not depend
    on how the input was partitioned, and the files are read in partitions that fit their size.
    """
    params = ("featuresCol", "labelCol", "weightCol", "validationIndicatorCol")
    used = [estimator.getOrDefault(p) for p in params if estimator.hasParam(p) and estimator.isDefined(p)]
    key = F.xxhash64(*[c for c in data.columns if c != FEATURES_COL])
    dealt = data.select(*used, key.alias("_key")).repartition("_key").sortWithinPartitions("_key").drop("_key")
    data = shared(dealt).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return estimator.fit(data)
    finally:
        data.unpersist()


def fit_forest(train: DataFrame, features: list, label: str, weight: str | None,
               trees: int = 100, depth: int = 10, seed: int = 42):
    rf = RandomForestClassifier(featuresCol=FEATURES_COL, labelCol=label, numTrees=trees,
                                maxDepth=depth, seed=seed)
    if weight:
        rf = rf.setWeightCol(weight)
    return _fit_persisted(rf, assemble(train, features).withColumn(label, F.col(label).cast("double")))


def fit_boosted(train: DataFrame, features: list, label: str, rounds: int = 100, depth: int = 3,
                rate: float = 0.05, min_leaf: int = 20, subsample: float = 0.8, seed: int = 42,
                validation: str | None = None):
    """Boosted trees, `rounds` of them at most.

    `validation` names a boolean column. Its rows are not learned from; boosting ends when another
    tree no longer lowers their loss by a thousandth, and the trees up to the best one are kept.
    """
    gbt = GBTClassifier(featuresCol=FEATURES_COL, labelCol=label, maxIter=rounds, maxDepth=depth,
                        stepSize=rate, minInstancesPerNode=min_leaf, subsamplingRate=subsample,
                        seed=seed)
    if validation:
        gbt = gbt.setParams(validationIndicatorCol=validation, validationTol=0.001)
    return _fit_persisted(gbt, assemble(train, features).withColumn(label, F.col(label).cast("double")))


def score(model, df: DataFrame, features: list, threshold: float = 0.5) -> DataFrame:
    """Probability of class 1 and the predicted class (probability above the threshold)."""
    out = model.transform(assemble(df, features))
    proba = vector_to_array(F.col(model.getProbabilityCol()))[1]
    keep = [c for c in df.columns]
    return out.select(*keep, proba.alias("prediction_proba")).withColumn(
        "prediction_label", (F.col("prediction_proba") > threshold).cast("int"))


def evaluate(scored: DataFrame, group_cols: list, label: str = "label") -> DataFrame:
    """Samples, accuracy and exact AUC per group (for example per model and split).

    Both measures read the scores, so each row is scored once and its scores are stored.
    """
    scored = shared(scored.select(*group_cols, label, "prediction_label", "prediction_proba"))
    acc = scored.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg((F.col("prediction_label") == F.col(label)).cast("double")).alias("accuracy"))
    auc = R.exact_auc(scored, group_cols, "prediction_proba", label, out="roc_auc")
    return acc.join(auc, group_cols, "left")


def importances(model, features: list, top: int = 20) -> list:
    """(feature, importance) ranked by absolute coefficient or tree importance."""
    if hasattr(model, "coefficients"):
        values = [abs(v) for v in model.coefficients.toArray()]
    else:
        values = list(model.featureImportances.toArray())
    ranked = sorted(zip(features, values), key=lambda x: (-x[1], x[0]))
    return ranked[:top]


def save_bundle(spark: SparkSession, store: str, model_id: str, version: str, kind: str, model,
                meta: dict) -> str:
    """Save model and metadata (features, fitted statistics, metrics) and register the version.

    Each save has a folder of its own and is registered last, so the registry never names a model that
    is only half written, also when a version is trained again.
    """
    path = os.path.join(store, model_id, f"{version}-{uuid.uuid4().hex}")
    model.write().save(os.path.join(path, "model"))
    doc = dict(meta, model_id=model_id, model_version=version, model_type=kind)
    spark.createDataFrame([(json.dumps(doc, default=str),)], "doc string").coalesce(1) \
        .write.mode("overwrite").text(os.path.join(path, "meta"))
    spark.createDataFrame(
        [(model_id, version, kind, _date_or_none(meta.get("training_snapshot")),
          meta.get("label_definition"),
          len(meta.get("features", [])), dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
          json.dumps(meta.get("hyperparameters", {})), path)],
        "model_id string, model_version string, model_type string, training_snapshot date, "
        "label_definition string, feature_count int, trained_at timestamp, hyperparameters string, "
        "path string").write.mode("append").parquet(os.path.join(store, "registry"))
    return path


def _date_or_none(value):
    return dt.date.fromisoformat(str(value)) if value else None


def latest_bundle(spark: SparkSession, store: str, model_id: str, on=None):
    """Load the registered bundle of a model with the newest training snapshot, on or before `on`; of
    several the last trained. Error if there is none."""
    registry = os.path.join(store, "registry")
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(registry)
    if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        raise LookupError(f"no model registry at {store}")
    reg = spark.read.parquet(registry).filter(F.col("model_id") == model_id)
    if on is not None:
        reg = reg.filter(F.col("training_snapshot") <= F.lit(on).cast("date"))
    row = reg.orderBy(F.desc_nulls_last("training_snapshot"), F.desc("trained_at")).first()
    if row is None:
        raise LookupError(f"no registered version of {model_id}")
    meta = json.loads(spark.read.text(os.path.join(row.path, "meta")).first()[0])
    model = MODEL_CLASSES[row.model_type].load(os.path.join(row.path, "model"))
    return model, meta
