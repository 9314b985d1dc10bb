"""Segmentation jobs: standardized RFM, PCA, K-means and the choice of k."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators import customers as cust
from basketlens.operators import bootstrap, kmeans, pca, reports, stats
from basketlens.operators import segmentation as seg
from basketlens.operators.forecasting import features_at
from basketlens.operators.ordering import with_positions
from basketlens.plans.customers import CUSTOMERS_SQL
from basketlens.plans.modeling import churn_model, feature_table
from basketlens.plans.presets import NOTEBOOK, Preset
from basketlens.plans.transactions import input_version, load_clean, table_path
from basketlens.sources import (
    new_output_dir,
    read_csv_export,
    read_table,
    write_csv_folder,
    write_single_csv,
    write_table,
)


def rfm_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM with standardized log columns, as a lazy plan."""
    rfm = cust.rfm(load_clean(spark, data_dir))
    return seg.standardize(rfm, seg.RFM_LOG_COLUMNS, seg.RFM_Z_COLUMNS)


def standardized_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm_space(spark, data_dir).select("customer_id", *seg.RFM_Z_COLUMNS)


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    z = standardized_rfm(spark, data_dir)
    return pca.pca_projection(z, "customer_id", seg.RFM_Z_COLUMNS, 2)


def kmeans_segments(spark: SparkSession, data_dir: str, k: int = 5, n_init: int = 10) -> DataFrame:
    """Five K-means clusters of standardized log RFM; the customer cluster table is written."""
    z = standardized_rfm(spark, data_dir).persist()
    labeled, _ = kmeans.kmeans_segments(z, k=k, n_init=n_init)
    out = write_table(labeled, new_output_dir(spark, "customer_clusters"))
    z.unpersist()
    return spark.read.parquet(out)


def select_k(spark: SparkSession, data_dir: str, n_init: int = 10) -> DataFrame:
    """Inertia, exact silhouette and Davies-Bouldin for k = 2..10."""
    z = standardized_rfm(spark, data_dir).persist()
    try:
        # The table of nine rows is built eagerly, so the points can be released.
        return kmeans.select_k(z, range(2, 11), n_init=n_init)
    finally:
        z.unpersist()


SEGMENT_CUSTOMER_COLUMNS = [
    "customer_id",
    "cluster",
    "segment",
    "churn_prob",
    "total_spend",
    "recency",
    "frequency",
    "monetary",
]


def _log_rfm() -> list[Column]:
    return [F.log1p(c).alias(f"{c}_log") for c in ("recency", "frequency", "monetary")]


_SEGMENTED: dict[tuple, tuple[tuple, str]] = {}


def segment_table_path(
    spark: SparkSession, data_dir: str, k: int = 5, n_init: int = 10, preset: Preset = NOTEBOOK
) -> str:
    """Fit the segmentation once per application and input; return the folder of its ``customers`` and ``model``.

    The feature table is built once and reused by the clustering and the
    churn model. Clusters are named from their rounded mean R, F, M; the
    job fails unless all five names occur. The written table carries the
    customer columns the reports and exports need.
    """
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), k, n_init, preset)
    version = input_version(spark, data_dir)
    found = _SEGMENTED.get(key)
    if found is not None and found[0] == version:
        return found[1]
    feats = feature_table(spark, data_dir, preset)
    logs = feats.select("customer_id", *_log_rfm())
    scaler = seg.fit_scaler(logs, seg.RFM_LOG_COLUMNS)
    space = scaler.transform(logs, seg.RFM_Z_COLUMNS).persist()
    labels, fitted = kmeans.kmeans_segments(space, k=k, n_init=n_init)
    labeled = feats.join(labels, "customer_id", "inner")
    digits = 2 if preset.round_cluster_means else None
    names = seg.name_segments(seg.rank_clusters(seg.cluster_profile(labeled, digits=digits)))
    segmented = seg.assign_segments(labeled, names)
    scored = churn_model(spark, data_dir, preset).score(segmented, "churn_prob")
    path = new_output_dir(spark, "segmented_customers")
    write_table(scored, f"{path}/customers")
    by_cluster = {r["cluster"]: r["segment"] for r in names.collect()}  # one row per cluster
    seg.SegmentModel(scaler, fitted.centers, tuple(by_cluster[i] for i in range(k))).save(spark, f"{path}/model")
    space.unpersist()
    _SEGMENTED[key] = (version, path)
    return path


def segmented_customers(spark: SparkSession, data_dir: str, preset: Preset = NOTEBOOK) -> DataFrame:
    """Every customer with features, cluster, segment and modelled churn probability."""
    return spark.read.parquet(f"{segment_table_path(spark, data_dir, preset=preset)}/customers")


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: features, five K-means clusters, churn model, scores, names; the five-row report is written too."""
    write_table(segment_profiles(spark, data_dir), new_output_dir(spark, "segment_report"))
    return segmented_customers(spark, data_dir).select(*SEGMENT_CUSTOMER_COLUMNS)


def segment_migration(spark: SparkSession, data_dir: str, days: int = 90, preset: Preset = NOTEBOOK) -> DataFrame:
    """How customers moved between segments over the last 90 days, with the money at stake.

    Customers as they were then are put into today's clusters; nothing is fitted again.
    """
    model = seg.load_segment_model(spark, f"{segment_table_path(spark, data_dir, preset=preset)}/model")
    clean = load_clean(spark, data_dir)
    now = cust.latest_timestamp(clean).first()["max_ts"]
    past = features_at(clean, now - timedelta(days=days)).select(
        "customer_id",
        (F.col("days_since_last_purchase") + 1).alias("recency"),
        F.col("num_transactions").alias("frequency"),
        F.col("total_spend").alias("monetary"),
    )
    dated = segmented_customers(spark, data_dir, preset).where(F.col("last_purchase").isNotNull())
    return seg.segment_moves(model.assign(past.select("customer_id", *_log_rfm())), dated)


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five-row report of the fitted segmentation."""
    return reports.segment_report(segmented_customers(spark, data_dir))


def country_segment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and revenue of each fitted segment per country."""
    return reports.country_segment_mix(load_clean(spark, data_dir), segmented_customers(spark, data_dir))


def segment_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly retention by age since first purchase for each fitted segment."""
    from basketlens.operators import cohorts

    assignments = cohorts.cohort_assignments(load_clean(spark, data_dir))
    return cohorts.retention_by_group(assignments, segmented_customers(spark, data_dir), "segment")


def churn_score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed churn rate per decile of the modelled churn probability."""
    from basketlens.operators.evaluation import calibration_by_quantile

    scored = churn_model(spark, data_dir).score(feature_table(spark, data_dir), "churn_prob")
    return calibration_by_quantile(scored, "customer_id", "is_churned", "churn_prob", 10)


def churn_watchlist(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Every customer likelier than ``threshold`` to churn, most at risk first, with segment, spend and days inactive."""
    scored = churn_model(spark, data_dir).score(feature_table(spark, data_dir), "churn_prob")
    risky = with_positions(scored.where(F.col("churn_prob") > threshold), [("churn_prob", False), ("customer_id", True)])
    named = segmented_customers(spark, data_dir).select("customer_id", "segment")
    return risky.join(named, "customer_id", "left").select(
        (F.col("position") + 1).alias("rank"),
        "customer_id",
        "churn_prob",
        "segment",
        "total_spend",
        "days_since_last_purchase",
    )


def compare_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the fitted segments differ in spend: rank test and effect size per pair, each mean with its interval."""
    spend = segmented_customers(spark, data_dir).select("customer_id", "segment", "monetary")
    tests = stats.pairwise_mann_whitney(spend, "segment", "monetary")
    effects = stats.pairwise_cohens_d(spend, "segment", "monetary")
    known = [c for c in tests.columns if c not in ("segment_a", "segment_b")]
    pairs = tests.join(effects.drop(*known), ["segment_a", "segment_b"])
    ranges = bootstrap.bootstrap_mean_ci(spend, "customer_id", "segment", "monetary")
    for side in ("a", "b"):
        own = ranges.select(
            F.col("segment").alias(f"segment_{side}"), F.col("ci_low").alias(f"low_{side}"), F.col("ci_high").alias(f"high_{side}")
        )
        pairs = pairs.join(own, f"segment_{side}")
    return pairs.select(
        "segment_a", "segment_b", "n_a", "n_b", "u", "p_value", "stars", "mean_a", "mean_b", "d", "effect",
        "low_a", "high_a", "low_b", "high_b",
    )


def segment_action_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk, value flag, extra action and playbook steps of each fitted segment."""
    report = segment_profiles(spark, data_dir)
    advice = reports.segment_recommendations(report).select("segment", "extra_action", "risk_level", "high_value")
    steps = read_table(spark, table_path(data_dir, "playbook_actions")).select(
        "segment", F.col("position").cast("int").alias("position"), "action"
    )
    return report.join(advice, "segment").join(steps.distinct(), "segment", "left").select(
        "segment", "position", "action", "extra_action", "risk_level", "high_value", "customers",
        "revenue_share_pct", "customer_share_pct", "avg_churn_prob", "avg_spend", "avg_recency",
    )


EXPORT_SCHEMA = (
    "customer_id bigint, segment string, churn_prob double, future_ltv double, num_transactions bigint, "
    "total_spend double, days_since_last_purchase bigint, recency bigint, frequency bigint, monetary double"
)

PROFILE_SCHEMA = (
    "segment string, customers bigint, total_revenue double, avg_spend double, avg_frequency double, "
    "avg_recency double, avg_churn_prob double, avg_future_ltv double, revenue_share_pct double, "
    "customer_share_pct double"
)


def export_customer_segments(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write every scored customer as a headered CSV folder (replacing it) and read it back."""
    rows = reports.customer_export(segmented_customers(spark, data_dir))
    out = write_csv_folder(rows, path or new_output_dir(spark, "customer_segments_csv"))
    return read_csv_export(spark, out, EXPORT_SCHEMA)


def export_segment_profiles(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the five-row segment profile as one CSV file sorted by segment and read it back."""
    report = segment_profiles(spark, data_dir)
    out = write_single_csv(report, path or new_output_dir(spark, "segment_profiles_csv"), ["segment"])
    return read_csv_export(spark, out, PROFILE_SCHEMA)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

STANDARDIZED_RFM_SQL = (
    CUSTOMERS_SQL
    + """,
st AS (SELECT avg(recency_log) AS mr, stddev_pop(recency_log) AS sr, avg(frequency_log) AS mf,
              stddev_pop(frequency_log) AS sf, avg(monetary_log) AS mm, stddev_pop(monetary_log) AS sm FROM rfm)
SELECT customer_id,
  CASE WHEN sr > 0 THEN (recency_log - mr) / sr ELSE recency_log - mr END AS recency_z,
  CASE WHEN sf > 0 THEN (frequency_log - mf) / sf ELSE frequency_log - mf END AS frequency_z,
  CASE WHEN sm > 0 THEN (monetary_log - mm) / sm ELSE monetary_log - mm END AS monetary_z
FROM rfm, st"""
)
