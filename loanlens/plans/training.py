"""Training-data jobs: labelled loans, temporal and stratified splits, fitted preprocessing,
and the L2 logistic default model."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.functions.dates import add_months_py, as_date, parse_date_multi, to_date_lit
from loanlens.operators import learners as LR
from loanlens.operators import ledger as L
from loanlens.operators import metrics as M
from loanlens.operators import modeling as MD
from loanlens.operators import ranking as R
from loanlens.operators.reuse import shared
from loanlens.plans import history as H
from loanlens.plans.silver import work_dir
from loanlens.plans.sql_text import CURRENT_LEDGER, LABELS, parse_date, with_ctes
from loanlens.sources.snapshots import write_snapshot
from loanlens.sources.tables import read_table

DEFAULT_SNAPSHOT = "2025-01-01"
LABEL_LAG = 6
TRAIN_FIRST, TRAIN_LAST = "2023-01-01", "2023-12-01"
# Bureau columns with fitted medians and scaling statistics.
BUREAU_FIT_COLUMNS = ["Monthly_Inhand_Salary", "Interest_Rate", "Num_Credit_Inquiries",
                      "Credit_Utilization_Ratio", "Total_EMI_per_month", "Num_Bank_Accounts",
                      "Num_Credit_Card", "Delay_from_due_date"]
# Inputs of the logistic default model: application amount and tenure, six-month signal means.
LOGISTIC_FEATURES = ["loan_amt", "tenure"] + [f"avg_fe_{i}_last_6m" for i in range(1, 21)]


def labelled_loans(spark: SparkSession, root: str) -> DataFrame:
    """Labels of every snapshot with the loan's parsed start date as its feature date."""
    cur = L.current_ledger(read_table(spark, root, "loan_daily"), installments=[L.DEFAULT_MOB])
    lab = L.labels_from_current(cur, extra=("loan_start_date",))
    return lab.withColumn("feature_date", parse_date_multi("loan_start_date")).drop("loan_start_date")


def temporal_split_assignment(spark: SparkSession, root: str, snapshot: str = DEFAULT_SNAPSHOT,
                              label_lag: int = LABEL_LAG) -> DataFrame:
    """Labelled loans assigned to train, validation, test and out-of-time windows."""
    windows = MD.relative_windows(snapshot, label_lag)
    lab = labelled_loans(spark, root).withColumn("split", MD.assign_window("feature_date", windows))
    return lab.filter(F.col("split").isNotNull()).select("loan_id", "feature_date", "label", "split")


_W = MD.relative_windows(DEFAULT_SNAPSHOT, LABEL_LAG)
SPLITS_SQL = with_ctes(CURRENT_LEDGER, LABELS) + f"""
, fl AS (SELECT l.loan_id, l.label, {parse_date('c.loan_start_date')} AS feature_date
         FROM labels l JOIN current_ledger c ON c.loan_id = l.loan_id AND c.installment_num = 6),
splits AS (
    SELECT loan_id, feature_date, label,
           CASE {" ".join(f"WHEN date_trunc('month', feature_date) BETWEEN DATE '{lo}' AND DATE '{hi}' THEN '{k}'"
                          for k, (lo, hi) in _W.items())} END AS split
    FROM fl)
"""

TEMPORAL_SPLIT_ASSIGNMENT_SQL = SPLITS_SQL + "SELECT * FROM splits WHERE split IS NOT NULL"


def split_summary(spark: SparkSession, root: str, snapshot: str = DEFAULT_SNAPSHOT,
                  label_lag: int = LABEL_LAG) -> DataFrame:
    """Rows and default rate per temporal split, empty splits included, with the training guard."""
    windows = MD.relative_windows(snapshot, label_lag)
    frame = MD.windows_frame(spark, windows)
    stats = temporal_split_assignment(spark, root, snapshot, label_lag).groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("label").alias("default_rate"))
    out = frame.join(stats, "split", "left").withColumn("rows", F.coalesce("rows", F.lit(0)).cast("long"))
    guard = F.min(F.when(F.col("split").isin("train", "validation"), F.col("rows"))).over(
        Window.partitionBy())
    return out.select("split", "window_start", "window_end", "rows", "default_rate",
                      (guard > 0).alias("usable"))


SPLIT_SUMMARY_SQL = SPLITS_SQL + f"""
, w(split, window_start, window_end) AS (VALUES {", ".join(f"('{k}', DATE '{lo}', DATE '{hi}')"
                                                           for k, (lo, hi) in _W.items())}),
s AS (SELECT w.split, w.window_start, w.window_end, count(x.loan_id) AS rows, avg(x.label) AS default_rate
      FROM w LEFT JOIN splits x ON x.split = w.split GROUP BY ALL)
SELECT *, (SELECT min(rows) FROM s WHERE split IN ('train', 'validation')) > 0 AS usable FROM s
"""


def balanced_class_weights(spark: SparkSession, root: str, snapshot: str = DEFAULT_SNAPSHOT,
                           label_lag: int = LABEL_LAG) -> DataFrame:
    """Balanced class weights of the training split."""
    train = temporal_split_assignment(spark, root, snapshot, label_lag).filter(F.col("split") == "train")
    return MD.balanced_weights(train, "label")


BALANCED_CLASS_WEIGHTS_SQL = SPLITS_SQL + """
SELECT label, count(*) AS rows,
       (SELECT count(*) FROM splits WHERE split = 'train')
       / ((SELECT count(DISTINCT label) FROM splits WHERE split = 'train') * count(*)) AS weight
FROM splits WHERE split = 'train' GROUP BY label
"""


def stratified_holdout_split(spark: SparkSession, root: str, test_share: float = 0.2,
                             seed: int = 42) -> DataFrame:
    """Seeded 80/20 split of the legacy labelled loans, class shares kept."""
    labels = L.overdue_window_labels(read_table(spark, root, "loan_daily"))
    return MD.stratified_split(labels, "loan_id", "label", test_share, seed)


def train_window_financials(spark: SparkSession, root: str, first: str = TRAIN_FIRST,
                            last: str = TRAIN_LAST) -> DataFrame:
    fin = read_table(spark, root, "customer_financials")
    d = parse_date_multi("snapshot_date")
    return fin.filter(d.between(to_date_lit(first), to_date_lit(last)))


def train_median_fill(spark: SparkSession, root: str, first: str = TRAIN_FIRST,
                      last: str = TRAIN_LAST) -> DataFrame:
    """Exact medians of bureau columns learnt on the training window only, with NULL counts."""
    return MD.exact_medians(train_window_financials(spark, root, first, last), BUREAU_FIT_COLUMNS)


_TRAIN_FIN_SQL = f"""
WITH t AS (SELECT * FROM customer_financials
           WHERE {parse_date('snapshot_date')} BETWEEN DATE '{TRAIN_FIRST}' AND DATE '{TRAIN_LAST}')
"""

TRAIN_MEDIAN_FILL_SQL = _TRAIN_FIN_SQL + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, median({c}::DOUBLE) AS median, count(*) - count({c}) AS missing FROM t"
    for c in BUREAU_FIT_COLUMNS)


def train_standardize(spark: SparkSession, root: str, first: str = TRAIN_FIRST,
                      last: str = TRAIN_LAST) -> DataFrame:
    """Mean and population deviation of bureau columns on the training window."""
    return MD.standard_stats(train_window_financials(spark, root, first, last), BUREAU_FIT_COLUMNS)


TRAIN_STANDARDIZE_SQL = _TRAIN_FIN_SQL + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, avg({c}::DOUBLE) AS mean, stddev_pop({c}::DOUBLE) AS std, "
    f"count({c}) AS n FROM t" for c in BUREAU_FIT_COLUMNS)


def logistic_design(spark: SparkSession, root: str, snapshot: str = DEFAULT_SNAPSHOT,
                    label_lag: int = LABEL_LAG) -> DataFrame:
    """Labelled, split loans with the logistic model's raw inputs."""
    return with_model_inputs(spark, root, temporal_split_assignment(spark, root, snapshot, label_lag))


def with_model_inputs(spark: SparkSession, root: str, loans: DataFrame) -> DataFrame:
    """`loans` with the logistic model's raw inputs.

    Only the applications of these loans are looked up in the clickstream.
    """
    loans = shared(loans)
    spine = L.application_spine(read_table(spark, root, "loan_daily")).join(loans, "loan_id", "left_semi")
    return loans.join(model_inputs(spark, root, spine), "loan_id", "left")


def model_inputs(spark: SparkSession, root: str, spine: DataFrame) -> DataFrame:
    """`loan_id` and the logistic model's raw inputs for the applications in `spine`."""
    spine = shared(spine.where("loan_id IS NOT NULL")
                   .select("loan_id", "Customer_ID", "loan_start_date", "loan_amt", "tenure"))
    return H.with_lookback(spark, root, spine).drop("Customer_ID", "loan_start_date")


def fit_preprocessing(train: DataFrame, features: list) -> dict:
    """Train-only medians, then mean and population deviation of the filled columns."""
    medians = MD.fitted_values(MD.exact_medians(train, features), "median")
    filled = MD.fill_with_values(train, medians)
    stats = MD.standard_stats(filled, features)
    return {"medians": medians, "means": MD.fitted_values(stats, "mean"),
            "stds": MD.fitted_values(stats, "std")}


def apply_preprocessing(df: DataFrame, prep: dict) -> DataFrame:
    return MD.scale_columns(MD.fill_with_values(df, prep["medians"]), prep["means"], prep["stds"])


def fit_default_model(design: DataFrame, C: float = 1.0):
    """Balanced L2 logistic model of the training rows of `design`, and its fitted preprocessing."""
    train = design.filter(F.col("split") == "train")
    prep = fit_preprocessing(train, LOGISTIC_FEATURES)
    weights = MD.balanced_weights(train, "label")
    ready = LR.with_weights(apply_preprocessing(train, prep), "label", weights)
    return LR.fit_logistic(ready, LOGISTIC_FEATURES, "label", "_weight", C=C), prep


def score_applications(model, prep: dict, inputs: DataFrame) -> DataFrame:
    """Probability of default for rows with the logistic model's raw inputs."""
    return LR.score(model, apply_preprocessing(inputs, prep), LOGISTIC_FEATURES)


def register_default_model(spark: SparkSession, store: str, model_id: str, snapshot: str, model, prep: dict,
                           scored: DataFrame) -> None:
    """Store model, medians, scaling and feature list as one bundle, with its metrics per split."""
    metrics = [r.asDict() for r in LR.evaluate(scored, ["split"]).collect()]
    LR.save_bundle(spark, store, model_id, "v" + as_date(snapshot).strftime("%Y_%m"), "logistic", model, {
        "features": LOGISTIC_FEATURES, "prep": prep, "training_snapshot": str(as_date(snapshot)),
        "label_definition": L.label_tag(), "hyperparameters": LR.LOGISTIC_PARAMS, "metrics": metrics})


def train_logistic_l2(spark: SparkSession, root: str, snapshot: str = DEFAULT_SNAPSHOT,
                      label_lag: int = LABEL_LAG, C: float = 1.0) -> DataFrame:
    """Coefficients of the balanced L2 logistic default model fitted on the training window.

    The model is registered as `default_logistic` in the data set's model store.
    """
    design = shared(logistic_design(spark, root, snapshot, label_lag))
    model, prep = fit_default_model(design, C)
    register_default_model(spark, work_dir(spark, "model_store", root), "default_logistic", snapshot, model, prep,
                           score_applications(model, prep, design))
    rows = list(zip(LOGISTIC_FEATURES, [float(v) for v in model.coefficients.toArray()]))
    rows.append(("(intercept)", float(model.intercept)))
    return spark.createDataFrame(rows, "feature string, coefficient double")


def application_reason_codes(spark: SparkSession, root: str, snapshot: str = DEFAULT_SNAPSHOT,
                             reasons: int = 4) -> DataFrame:
    """The inputs that raise each application's default score most, as reasons for declined loans.

    A feature contributes its coefficient times its scaled value, so one at its training mean
    contributes nothing. Returns `reasons` rows per application, the greatest contribution first.
    """
    model, prep = fit_default_model(shared(logistic_design(spark, root, snapshot)))
    spine = L.application_spine(read_table(spark, root, "loan_daily"))
    scaled = apply_preprocessing(model_inputs(spark, root, spine), prep)
    parts = [F.struct((-float(w) * F.col(c)).alias("lowers"), F.lit(c).alias("feature"))
             for c, w in zip(LOGISTIC_FEATURES, model.coefficients.toArray())]
    ranked = scaled.select("loan_id", F.array_sort(F.array(*parts)).alias("parts"))
    lowers = F.aggregate("parts", F.lit(-float(model.intercept)), lambda total, p: total + p["lowers"])
    return (ranked.withColumn("probability", 1 / (1 + F.exp(lowers)))
            .select("loan_id", "probability", F.posexplode(F.slice("parts", 1, reasons)).alias("at", "part"))
            .select("loan_id", (F.col("at") + 1).alias("rank"), "part.feature", (-F.col("part.lowers")).alias("contribution"),
                    "probability", (F.col("probability") > 0.5).alias("declined")))


RETRAINING_DATES = ("2024-01-01", "2024-04-01", "2024-07-01", "2024-10-01")


def retraining_backtest(spark: SparkSession, root: str, dates: tuple[str, ...] = RETRAINING_DATES) -> DataFrame:
    """How well a model retrained on each date would have ranked the loans of every later month.

    Each model learns from the twelve start months whose labels had matured by its date. The AUC is
    NULL where the training loans or the month's loans hold one class only.
    """
    loans = labelled_loans(spark, root).where("feature_date IS NOT NULL").select("loan_id", "feature_date", "label")
    loans = shared(with_model_inputs(spark, root, loans))
    runs = []
    for date in map(as_date, dates):
        learned = F.col("feature_date").between(to_date_lit(add_months_py(date, -LABEL_LAG - 11)),
                                                to_date_lit(add_months_py(date, -LABEL_LAG)))
        design = loans.withColumn("split", F.when(learned, "train"))
        classes = [r["count"] for r in design.where(learned).groupBy("label").count().collect()]
        later = loans.where(F.col("feature_date") >= to_date_lit(date))
        if len(classes) == 2:
            later = score_applications(*fit_default_model(design), later)
        else:
            later = later.withColumn("prediction_proba", F.lit(None).cast("double"))
        runs.append(later.select(to_date_lit(date).alias("retrained_on"), F.trunc("feature_date", "month").alias("loan_month"),
                                 F.lit(sum(classes)).cast("long").alias("train_loans"), "label", "prediction_proba"))
    scored = shared(reduce(DataFrame.unionByName, runs))
    keys = ["retrained_on", "loan_month"]
    auc = R.exact_auc(scored.where("prediction_proba IS NOT NULL"), keys, "prediction_proba", "label")
    return (scored.groupBy(*keys, "train_loans").agg(F.count(F.lit(1)).alias("loans"), F.sum("label").alias("defaults"))
            .join(auc, keys, "left").select(
                *keys, F.months_between("loan_month", "retrained_on").cast("int").alias("age_months"),
                "train_loans", "loans", "defaults", "roc_auc"))


def challenger_promotion(spark: SparkSession, root: str, snapshot: str = DEFAULT_SNAPSHOT) -> DataFrame:
    """Whether a freshly trained default model may replace each deployed model.

    Both are compared on the test and out-of-time loans that the deployed model scored. The
    challenger is registered as `challenger`, and its predictions and the comparison are stored
    apart from those of deployed models, which stay as they are.
    """
    design = shared(logistic_design(spark, root, snapshot))
    model, prep = fit_default_model(design)
    scored = shared(score_applications(model, prep, design).select("loan_id", "split", "label", "prediction_proba", "prediction_label"))
    register_default_model(spark, work_dir(spark, "model_store", root), "challenger", snapshot, model, prep, scored)
    write_snapshot(scored, work_dir(spark, "challenger_predictions", root), snapshot)

    deployed = M.latest_scores(read_table(spark, root, "loan_scores")).select(
        "model_id", "loan_id", F.col("prediction_proba").alias("deployed_proba"))
    both = shared(scored.where("split IN ('test', 'oot')").join(deployed, "loan_id"))
    ratio = F.try_divide("challenger_auc", "deployed_auc")
    result = (both.groupBy("model_id").agg(F.count(F.lit(1)).alias("loans"))
              .join(R.exact_auc(both, ["model_id"], "deployed_proba", "label", out="deployed_auc"), "model_id")
              .join(R.exact_auc(both, ["model_id"], "prediction_proba", "label", out="challenger_auc"), "model_id")
              .withColumn("auc_ratio", ratio)
              .withColumn("decision", F.when(F.col("auc_ratio") >= 1.02, "proceed")
                          .when(F.col("auc_ratio") < 0.98, "investigate").otherwise("review")))
    path = write_snapshot(result, work_dir(spark, "challenger_comparisons", root), snapshot)
    return spark.read.schema(result.schema).parquet(path)
