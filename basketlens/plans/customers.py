"""Customer-level jobs: aggregates, RFM, model features, targets, profiles, histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators import customers as cust
from basketlens.operators import histograms, profiling
from basketlens.plans.transactions import CLEAN_LINES_SQL, load_clean, money_mean_sql, money_sum_sql
from basketlens.sources import new_output_dir, write_table


def customer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per customer of the clean lines, written and read back."""
    table = cust.customer_table(load_clean(spark, data_dir))
    out = write_table(table, new_output_dir(spark, "customers"))
    return spark.read.parquet(out)


def rfm_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency, monetary per customer with log transforms, written and read back."""
    table = cust.rfm(load_clean(spark, data_dir))
    out = write_table(table, new_output_dir(spark, "rfm"))
    return spark.read.parquet(out)


def most_valuable_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM rows ordered by monetary value, highest first (ties by customer)."""
    return cust.rfm(load_clean(spark, data_dir)).orderBy(
        F.col("monetary").desc(), F.col("customer_id").asc()
    )


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model input table, written and read back."""
    table = cust.customer_features(load_clean(spark, data_dir))
    out = write_table(table, new_output_dir(spark, "customer_features"))
    return spark.read.parquet(out)


def features(spark: SparkSession, data_dir: str, convention: str = "notebook") -> DataFrame:
    """The model input table as a lazy plan (no write), for jobs that build on it."""
    return cust.customer_features(load_clean(spark, data_dir), convention=convention)


def ltv_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.ltv_targets(load_clean(spark, data_dir))


def churn_label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.label_summary(features(spark, data_dir))


def purchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many days customers wait between invoices, and how often longer than the 90-day churn horizon."""
    return cust.purchase_interval_summary(cust.purchase_gaps(load_clean(spark, data_dir)), 90)


DESCRIBED_CUSTOMER_MEASURES = [
    "num_transactions",
    "total_spend",
    "avg_order_value",
    "total_items",
    "customer_lifetime_days",
    "days_since_last_purchase",
    "purchase_rate",
]


def describe_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    table = cust.customer_table(load_clean(spark, data_dir))
    return profiling.describe_numeric(table, DESCRIBED_CUSTOMER_MEASURES, digits=2)


def describe_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    table = cust.rfm(load_clean(spark, data_dir))
    return profiling.describe_numeric(table, ["recency", "frequency", "monetary"], digits=2)


HISTOGRAM_MEASURES = ["num_transactions", "total_spend", "avg_order_value", "customer_lifetime_days"]


def customer_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """50-bin histograms of four customer measures and 60-bin histograms of R, F, M."""
    table = cust.customer_features(load_clean(spark, data_dir))
    return histograms.histograms(table, HISTOGRAM_MEASURES, 50).unionByName(
        histograms.histograms(table, ["recency", "frequency", "monetary"], 60)
    )


def clipped_customer_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """60-bin histograms of four customer measures capped at their 99th percentile."""
    table = cust.customer_table(load_clean(spark, data_dir))
    return histograms.clipped_histograms(table, HISTOGRAM_MEASURES, 60, 0.99)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

CUSTOMERS_SQL = (
    CLEAN_LINES_SQL
    + f""",
maxts AS (SELECT max(invoice_ts) AS max_ts FROM clean),
agg AS (
  SELECT customer_id, count(DISTINCT invoice) AS num_transactions, {money_sum_sql('line_total')} AS total_spend,
         {money_mean_sql('line_total')} AS avg_order_value, stddev_samp(line_total) AS std_order_value,
         sum(quantity) AS total_items, min(invoice_ts) AS first_purchase, max(invoice_ts) AS last_purchase,
         {money_sum_sql("CASE WHEN invoice_ts >= (SELECT max_ts FROM maxts) - INTERVAL 180 DAY THEN line_total ELSE 0 END")} AS ltv_nb,
         {money_sum_sql("CASE WHEN invoice_ts >= (SELECT max_ts FROM maxts) - INTERVAL 179 DAY THEN line_total ELSE 0 END")} AS ltv_app
  FROM clean GROUP BY customer_id
),
customers AS (
  SELECT customer_id, num_transactions, total_spend, avg_order_value, std_order_value, total_items,
         first_purchase, last_purchase,
         date_sub('day', first_purchase, last_purchase) AS customer_lifetime_days,
         date_sub('day', last_purchase, (SELECT max_ts FROM maxts)) AS days_since_last_purchase,
         num_transactions / (date_sub('day', first_purchase, last_purchase) + 1) AS purchase_rate,
         ltv_nb, ltv_app
  FROM agg
),
features AS (
  SELECT customer_id, num_transactions, total_spend, avg_order_value, std_order_value, total_items,
         first_purchase, last_purchase, customer_lifetime_days, days_since_last_purchase, purchase_rate,
         days_since_last_purchase + 1 AS recency, num_transactions AS frequency, total_spend AS monetary,
         days_since_last_purchase > 90 AS is_churned, coalesce(ltv_nb, 0) AS future_ltv
  FROM customers
),
rfm AS (
  SELECT customer_id, recency, frequency, monetary, ln(1 + recency) AS recency_log,
         ln(1 + frequency) AS frequency_log, ln(1 + monetary) AS monetary_log
  FROM features
)"""
)

CUSTOMER_TABLE_SQL = (
    CUSTOMERS_SQL
    + """
SELECT customer_id, num_transactions, total_spend, avg_order_value, std_order_value, total_items,
       first_purchase, last_purchase, customer_lifetime_days, days_since_last_purchase, purchase_rate
FROM customers"""
)

RFM_TABLE_SQL = CUSTOMERS_SQL + "\nSELECT * FROM rfm"

MOST_VALUABLE_CUSTOMERS_SQL = CUSTOMERS_SQL + "\nSELECT * FROM rfm ORDER BY monetary DESC, customer_id"

CUSTOMER_FEATURES_SQL = CUSTOMERS_SQL + "\nSELECT * FROM features"

LTV_TARGETS_SQL = (
    CUSTOMERS_SQL
    + "\nSELECT customer_id, ltv_app AS future_ltv_app, ltv_nb AS future_ltv_notebook FROM customers"
)

PURCHASE_INTERVALS_SQL = (
    CLEAN_LINES_SQL
    + """,
inv AS (SELECT customer_id, invoice, min(invoice_ts) AS ts FROM clean WHERE invoice_ts IS NOT NULL GROUP BY 1, 2),
g AS (
  SELECT customer_id,
         date_sub('day', lag(ts) OVER (PARTITION BY customer_id ORDER BY ts, invoice), ts) AS gap_days
  FROM inv
),
gaps AS (SELECT * FROM g WHERE gap_days IS NOT NULL)
SELECT count(*) AS gaps, count(DISTINCT customer_id) AS customers,
       quantile_cont(gap_days, 0.5) AS median_days, quantile_cont(gap_days, 0.75) AS p75_days,
       quantile_cont(gap_days, 0.9) AS p90_days, quantile_cont(gap_days, 0.95) AS p95_days,
       avg(CAST(gap_days > 90 AS DOUBLE)) AS share_over_horizon
FROM gaps"""
)

CHURN_LABEL_SUMMARY_SQL = (
    CUSTOMERS_SQL
    + f"""
SELECT count(*) AS customers, count(*) FILTER (WHERE is_churned) AS churned,
       count(*) FILTER (WHERE is_churned) / count(*) AS churn_rate,
       {money_mean_sql('future_ltv')} AS mean_future_ltv, count(*) FILTER (WHERE future_ltv > 0) AS ltv_positive
FROM features"""
)


def _describe_sql(source: str, measures: list[str]) -> str:
    union = "\n  UNION ALL ".join(
        f"SELECT '{m}' AS measure, CAST({m} AS DOUBLE) AS value FROM {source}" for m in measures
    )
    r = "round_even({x} * 100, 0) / 100"
    stats = {
        "mean": "avg(value)",
        "std": "stddev_samp(value)",
        "min": "min(value)",
        "q25": "quantile_cont(value, 0.25)",
        "median": "quantile_cont(value, 0.5)",
        "q75": "quantile_cont(value, 0.75)",
        "max": "max(value)",
    }
    cols = ", ".join(f"{r.format(x=e)} AS {k}" for k, e in stats.items())
    return f""",
long AS (
  {union}
)
SELECT measure, count(value) AS count, {cols}
FROM long WHERE value IS NOT NULL GROUP BY measure"""


DESCRIBE_CUSTOMERS_SQL = CUSTOMERS_SQL + _describe_sql("customers", DESCRIBED_CUSTOMER_MEASURES)

DESCRIBE_RFM_SQL = CUSTOMERS_SQL + _describe_sql("rfm", ["recency", "frequency", "monetary"])


def _histogram_sql(name: str, source: str, measure: str, bins: int, capped: bool = False) -> str:
    value = f"CAST({measure} AS DOUBLE)"
    cap = ""
    if capped:
        cap = f"least({value}, (SELECT quantile_cont({value}, 0.99) FROM {source} WHERE {measure} IS NOT NULL))"
        value = cap
    return f"""
{name}_v AS (SELECT {value} AS value FROM {source} WHERE {measure} IS NOT NULL),
{name}_r AS (
  SELECT CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
         CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
  FROM {name}_v
),
{name}_b AS (
  SELECT '{measure}' AS measure, CAST(b.bin AS INTEGER) AS bin,
         r.lo + b.bin * (r.hi - r.lo) / {bins} AS bin_low, r.lo + (b.bin + 1) * (r.hi - r.lo) / {bins} AS bin_high,
         (SELECT count(*) FROM {name}_v v
          WHERE least(CAST(floor((v.value - r.lo) / ((r.hi - r.lo) / {bins})) AS INTEGER), {bins - 1}) = b.bin) AS count
  FROM {name}_r r, range(0, {bins}) b(bin)
)"""


def _histograms_sql(specs: list[tuple[str, str, int]], capped: bool = False) -> str:
    parts = [_histogram_sql(f"h{i}", src, m, bins, capped) for i, (src, m, bins) in enumerate(specs)]
    union = "\nUNION ALL ".join(f"SELECT * FROM h{i}_b" for i in range(len(specs)))
    return CUSTOMERS_SQL + "," + ",".join(parts) + "\n" + union


CUSTOMER_HISTOGRAMS_SQL = _histograms_sql(
    [("customers", m, 50) for m in HISTOGRAM_MEASURES]
    + [("rfm", m, 60) for m in ["recency", "frequency", "monetary"]]
)

CLIPPED_CUSTOMER_HISTOGRAMS_SQL = _histograms_sql(
    [("customers", m, 60) for m in HISTOGRAM_MEASURES], capped=True
)
