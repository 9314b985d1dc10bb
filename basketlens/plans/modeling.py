"""Model jobs: splits, churn and LTV training, scoring, cross-validation, requests."""

from __future__ import annotations

import threading
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators import bootstrap, models, splits
from basketlens.operators.evaluation import classification_report, regression_metrics, roc_auc, roc_curve
from basketlens.plans.customers import CUSTOMERS_SQL, features
from basketlens.plans.presets import APP, NOTEBOOK, Preset
from basketlens.plans.transactions import input_version, nan_to_null_sql, table_path
from basketlens.sources import new_output_dir, read_table, write_table

TEST_FRACTION = 0.2
SEED = 42


_FEATURES: dict[tuple, tuple[tuple, DataFrame]] = {}


def feature_table(spark: SparkSession, data_dir: str, preset: Preset = NOTEBOOK) -> DataFrame:
    """The model input table, built once per application, input and value cutoff, and persisted.

    Every split, fit and score reads it; it is derived from the written
    clean table, so a lost cached block is recomputed from there.
    """
    # A DataFrame belongs to its session, so the session is part of the key.
    key = (spark.sparkContext.applicationId, id(spark), data_dir.rstrip("/"), preset.ltv_convention)
    version = input_version(spark, data_dir)
    found = _FEATURES.get(key)
    if found is None or found[0] != version:
        if found is not None:
            found[1].unpersist()
        found = _FEATURES[key] = (version, features(spark, data_dir, preset.ltv_convention).persist())
    return found[1]


def churn_split(feats: DataFrame) -> DataFrame:
    return splits.stratified_split(
        feats.select("customer_id", "is_churned"), "customer_id", "is_churned", TEST_FRACTION, SEED
    )


def ltv_rows(feats: DataFrame) -> DataFrame:
    return feats.where(F.col("future_ltv") > 0)


def ltv_split(rows: DataFrame, preset: Preset = NOTEBOOK) -> DataFrame:
    """By first purchase (notebook) or pseudo-random (dashboard), 80/20."""
    if preset.ltv_split == "random":
        return splits.random_split(rows.select("customer_id"), "customer_id", TEST_FRACTION, SEED)
    return splits.temporal_split(rows.select("customer_id", "first_purchase"), "customer_id", "first_purchase", 1 - TEST_FRACTION)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_split(features(spark, data_dir)).select("customer_id", "is_churned", "is_test")


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = ltv_rows(features(spark, data_dir)).select("customer_id")
    return splits.random_split(rows, "customer_id", TEST_FRACTION, SEED).select("customer_id", "is_test")


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return ltv_split(ltv_rows(features(spark, data_dir))).select(
        "customer_id", "first_purchase", "position", "is_test"
    )


def churn_folds(split: DataFrame, folds: int = 5) -> DataFrame:
    train = split.where(~F.col("is_test")).select("customer_id", "is_churned")
    return splits.assign_folds(train, "customer_id", "is_churned", folds, SEED)


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_folds(churn_split(features(spark, data_dir))).select("customer_id", "is_churned", "fold")


# Models fitted in this application, by (application, input, model, settings):
# scoring, importances, segmentation and exports reuse one fit.
_FITTED: dict[tuple, tuple[tuple, models.FittedModel]] = {}
_FIT_LOCK = threading.Lock()


def _cached_fit(spark: SparkSession, data_dir: str, kind: str, preset: Preset, fit) -> models.FittedModel:
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), kind, preset)
    version = input_version(spark, data_dir)
    with _FIT_LOCK:
        found = _FITTED.get(key)
    if found is None or found[0] != version:
        found = (version, fit())
        with _FIT_LOCK:
            _FITTED[key] = found
    return found[1]


def fit_churn(feats: DataFrame, preset: Preset = NOTEBOOK) -> models.FittedModel:
    return models.train_churn(feats, churn_split(feats), preset.churn_params)


def fit_ltv(feats: DataFrame, preset: Preset = NOTEBOOK) -> models.FittedModel:
    rows = ltv_rows(feats)
    return models.train_ltv(rows, ltv_split(rows, preset), preset.ltv_params, preset.ltv_medians)


def churn_model(spark: SparkSession, data_dir: str, preset: Preset = NOTEBOOK) -> models.FittedModel:
    """The churn model of ``data_dir``, fitted once per application."""
    return _cached_fit(spark, data_dir, "churn", preset, lambda: fit_churn(feature_table(spark, data_dir, preset), preset))


def ltv_model(spark: SparkSession, data_dir: str, preset: Preset = NOTEBOOK) -> models.FittedModel:
    """The LTV model of ``data_dir``, fitted once per application."""
    return _cached_fit(spark, data_dir, "ltv", preset, lambda: fit_ltv(feature_table(spark, data_dir, preset), preset))


def in_parallel(tasks: list, workers: int = 5) -> list:
    """Run independent fits concurrently; Spark interleaves their jobs.

    Boosting on small data is bound by job latency, not by cores, so
    overlapping the folds' jobs shortens the wall time.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tasks)))) as pool:
        return list(pool.map(lambda t: t(), tasks))


def _metrics_row(spark: SparkSession, metrics: dict, schema: str) -> DataFrame:
    names = [f.split()[0] for f in schema.split(",")]
    return spark.createDataFrame([tuple(metrics[n] for n in names)], schema)


CHURN_METRICS_SCHEMA = (
    "train_rows bigint, test_rows bigint, test_auc double, accuracy double, churned_precision double, churned_recall double"
)
LTV_METRICS_SCHEMA = "train_rows bigint, test_rows bigint, mean_actual double, r2 double, mae double"


def train_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the churn classifier and report its hold-out quality (one row)."""
    fitted = churn_model(spark, data_dir)
    return _metrics_row(
        spark,
        fitted.metrics,
        "train_rows bigint, test_rows bigint, test_auc double, accuracy double, churned_precision double, churned_recall double",
    )


def score_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability of every customer, training rows included."""
    feats = feature_table(spark, data_dir)
    scored = churn_model(spark, data_dir).score(feats, "churn_prob")
    return scored.select(
        "customer_id", "churn_prob", (F.col("churn_prob") > 0.5).alias("churn_pred"), "is_churned"
    )


def train_ltv_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the six-month value regressor and report hold-out R squared and MAE (one row)."""
    fitted = ltv_model(spark, data_dir)
    return _metrics_row(
        spark, fitted.metrics, "train_rows bigint, test_rows bigint, mean_actual double, r2 double, mae double"
    )


def train_churn_model_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's churn classifier (100 trees, rate 0.1, no sampling) and its hold-out quality."""
    return _metrics_row(spark, churn_model(spark, data_dir, APP).metrics, CHURN_METRICS_SCHEMA)


def train_ltv_model_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's LTV regressor: its value cutoff, a random split, medians taken before the split, 100 trees at 0.1."""
    return _metrics_row(spark, ltv_model(spark, data_dir, APP).metrics, LTV_METRICS_SCHEMA)


def ltv_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual against predicted six-month value on the LTV model's test rows, for the fit plot."""
    feats = feature_table(spark, data_dir)
    rows = ltv_rows(feats)
    test = ltv_split(rows).where(F.col("is_test")).select("customer_id")
    scored = ltv_model(spark, data_dir).score(rows.join(test, "customer_id", "inner"), "predicted_ltv")
    return scored.select("customer_id", F.col("future_ltv").alias("actual_ltv"), "predicted_ltv")


def churn_holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of the fitted churn model on customers it has not seen; their ROC curve is written beside it."""
    feats = feature_table(spark, data_dir)
    test = churn_split(feats).where(F.col("is_test") & F.col("is_churned").isNotNull()).select("customer_id")
    scored = churn_model(spark, data_dir).score(feats.join(test, "customer_id"), "churn_prob")
    scored = spark.read.parquet(
        write_table(scored.select("customer_id", "is_churned", "churn_prob"), new_output_dir(spark, "churn_holdout"))
    )
    write_table(roc_curve(scored, "is_churned", "churn_prob"), new_output_dir(spark, "churn_holdout_roc"))
    report = classification_report(scored.withColumn("churn_pred", F.col("churn_prob") > 0.5), "is_churned", "churn_pred")
    area = roc_auc(scored, "is_churned", "churn_prob").select("auc")
    spread = bootstrap.bootstrap_auc(scored, "is_churned", "churn_prob").select(
        F.col("mean_auc").alias("auc_mean"), F.col("ci_low").alias("auc_low"), F.col("ci_high").alias("auc_high")
    )
    return report.crossJoin(F.broadcast(area)).crossJoin(F.broadcast(spread))  # one row each


def ltv_holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """R squared and mean absolute error of the fitted value model on customers it has not seen, with 95% intervals."""
    rows = spark.read.parquet(write_table(ltv_holdout_predictions(spark, data_dir), new_output_dir(spark, "ltv_holdout")))
    exact = regression_metrics(rows, "actual_ltv", "predicted_ltv")
    both = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("estimate")) for m in ("r2", "mae")])
    exact = exact.select(F.col("rows").alias("test_rows"), F.explode(both).alias("m")).select("test_rows", "m.*")
    spread = bootstrap.bootstrap_regression(rows, "customer_id", "actual_ltv", "predicted_ltv")
    return exact.join(spread, "metric", "left").select("metric", "test_rows", "estimate", "mean", "ci_low", "ci_high")


def distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """LTV estimate requests, resubmissions collapsed (copies share their request_id)."""
    return read_table(spark, table_path(data_dir, "ltv_requests")).dropDuplicates(["request_id"])


def impute_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests with missing figures filled by the medians of the distinct requests."""
    reqs = distinct_requests(spark, data_dir)
    medians = models.fit_medians(reqs)
    filled = models.fill_medians(reqs, medians, count_col="imputed")
    return filled.select(
        "request_id",
        F.col("num_transactions").cast("double").alias("num_transactions"),
        F.col("total_spend").cast("double").alias("total_spend"),
        F.col("customer_lifetime_days").cast("double").alias("customer_lifetime_days"),
        "imputed",
    )


def score_ltv_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted six-month value for every distinct request, written and read back."""
    fitted = ltv_model(spark, data_dir)
    reqs = distinct_requests(spark, data_dir)
    scored = fitted.score(reqs, "predicted_ltv").select("request_id", "predicted_ltv")
    out = write_table(scored, new_output_dir(spark, "ltv_request_scores"))
    return spark.read.parquet(out)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized split-gain importance of the three features in both models."""
    fits = in_parallel([lambda: churn_model(spark, data_dir), lambda: ltv_model(spark, data_dir)])
    rows = []
    for name, fitted in zip(("churn", "ltv"), fits):
        ranked = sorted(fitted.importances(), key=lambda t: (-t[1], t[0]))
        rows += [(name, f, v, i + 1) for i, (f, v) in enumerate(ranked)]
    return spark.createDataFrame(rows, "model string, feature string, importance double, rank int")


def _spread(values: list[float]) -> tuple[float, float]:
    n = len(values)
    mean = sum(values) / n
    return mean, 2.0 * (sum((v - mean) ** 2 for v in values) / n) ** 0.5


def churn_cross_validation(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Five-fold cross-validated AUC of the churn model on its training rows.

    Each fold's model uses the churn model's medians (all rows), a scaler
    fitted on the other four folds, and the same tree settings.
    """
    feats = feature_table(spark, data_dir)
    assigned = churn_folds(churn_split(feats), folds).where(F.col("is_churned").isNotNull())
    rows = feats.join(assigned.select("customer_id", "fold"), "customer_id", "inner").persist()
    medians = models.fit_medians(feats)

    def run(f: int):
        train, test = rows.where(F.col("fold") != f), rows.where(F.col("fold") == f)
        fitted = models.fit_model(train, "is_churned", "churn", models.CHURN_PARAMS, medians=medians, scaler_from=train)
        auc = roc_auc(fitted.score(test, "churn_prob"), "is_churned", "churn_prob").first()["auc"]
        return (f, train.count(), test.count(), auc)

    out = in_parallel([lambda f=f: run(f) for f in range(folds)], folds)
    rows.unpersist()
    mean, two_std = _spread([a for *_, a in out])
    return spark.createDataFrame(
        [(f, tr, te, a, mean, two_std) for f, tr, te, a in out],
        "fold int, train_rows bigint, test_rows bigint, auc double, mean_auc double, two_std double",
    )


def ltv_cross_validation(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Five-fold cross-validated R squared and MAE of the LTV model on its training rows.

    One fit per fold serves both metrics; medians and scaler come from the
    fold's training rows.
    """
    rows_all = ltv_rows(feature_table(spark, data_dir))
    split = ltv_split(rows_all)
    train_ids = split.where(~F.col("is_test")).select("customer_id")
    assigned = splits.assign_folds(train_ids, "customer_id", None, folds, SEED)
    rows = rows_all.join(assigned, "customer_id", "inner").persist()

    def run(f: int):
        train, test = rows.where(F.col("fold") != f), rows.where(F.col("fold") == f)
        fitted = models.fit_model(train, "future_ltv", "ltv", models.LTV_PARAMS, medians_from=train, scaler_from=train)
        m = regression_metrics(fitted.score(test, "ltv_pred"), "future_ltv", "ltv_pred").first()
        return (f, m["rows"], m["r2"], m["mae"])

    out = in_parallel([lambda f=f: run(f) for f in range(folds)], folds)
    rows.unpersist()
    mr, sr = _spread([r for _, _, r, _ in out])
    mm, sm = _spread([m for *_, m in out])
    return spark.createDataFrame(
        [(f, n, r, m, mr, sr, mm, sm) for f, n, r, m in out],
        "fold int, test_rows bigint, r2 double, mae double, mean_r2 double, two_std_r2 double, mean_mae double, two_std_mae double",
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

TEMPORAL_SPLIT_SQL = (
    CUSTOMERS_SQL
    + """,
ltv AS (SELECT customer_id, first_purchase FROM features WHERE future_ltv > 0),
pos AS (SELECT customer_id, first_purchase,
               row_number() OVER (ORDER BY first_purchase NULLS LAST, customer_id) - 1 AS position,
               count(*) OVER () AS n FROM ltv)
SELECT customer_id, first_purchase, position, position >= floor(0.8 * n) AS is_test FROM pos"""
)

IMPUTE_REQUEST_FEATURES_SQL = f"""
WITH r0 AS (SELECT DISTINCT * FROM ltv_requests),
r AS (SELECT request_id, num_transactions, {nan_to_null_sql('total_spend')} AS total_spend, customer_lifetime_days FROM r0),
m AS (SELECT quantile_cont(num_transactions, 0.5) AS mn, quantile_cont(total_spend, 0.5) AS ms,
             quantile_cont(customer_lifetime_days, 0.5) AS ml FROM r)
SELECT request_id,
       coalesce(CAST(num_transactions AS DOUBLE), mn) AS num_transactions,
       coalesce(total_spend, ms) AS total_spend,
       coalesce(CAST(customer_lifetime_days AS DOUBLE), ml) AS customer_lifetime_days,
       CAST((num_transactions IS NULL)::INT + (total_spend IS NULL)::INT
            + (customer_lifetime_days IS NULL)::INT AS INTEGER) AS imputed
FROM r, m"""
