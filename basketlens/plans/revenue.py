"""Revenue and cohort jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.operators import cohorts, revenue
from basketlens.plans.transactions import CLEAN_LINES_SQL, load_clean, money_sum_sql
from basketlens.sources import new_output_dir, write_table


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.monthly_revenue(load_clean(spark, data_dir))


def revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.revenue_summary(revenue.monthly_revenue(load_clean(spark, data_dir)))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why revenue changed each month: customers won, returned, grown, shrunk and lost."""
    return revenue.revenue_bridge(load_clean(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.top_products(load_clean(spark, data_dir), 10)


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.top_countries(load_clean(spark, data_dir), 10)


def cohort_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_assignments(load_clean(spark, data_dir))


def cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_counts(cohorts.cohort_assignments(load_clean(spark, data_dir)))


def retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form retention as a lazy plan."""
    return cohorts.cohort_retention(
        cohorts.cohort_counts(cohorts.cohort_assignments(load_clean(spark, data_dir)))
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form retention, written and read back."""
    out = write_table(retention(spark, data_dir), new_output_dir(spark, "retention"))
    return spark.read.parquet(out)


def retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.retention_matrix(retention(spark, data_dir), cohorts=12, ages=13)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

MONTHLY_REVENUE_SQL = (
    CLEAN_LINES_SQL
    + f"""
SELECT CAST(date_trunc('month', invoice_ts) AS DATE) AS month, {money_sum_sql('line_total')} AS revenue
FROM clean WHERE invoice_ts IS NOT NULL GROUP BY 1"""
)

REVENUE_SUMMARY_SQL = (
    CLEAN_LINES_SQL
    + f""",
m AS (SELECT CAST(date_trunc('month', invoice_ts) AS DATE) AS month, {money_sum_sql('line_total')} AS revenue
      FROM clean WHERE invoice_ts IS NOT NULL GROUP BY 1)
SELECT {money_sum_sql('revenue')} AS total_revenue, count(*) AS months, {money_sum_sql('revenue')} / count(*) AS mean_monthly_revenue,
       (SELECT month FROM m ORDER BY revenue DESC, month LIMIT 1) AS peak_month, max(revenue) AS peak_revenue
FROM m"""
)

TOP_PRODUCTS_SQL = (
    CLEAN_LINES_SQL
    + f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, description) AS INTEGER) AS rank, description, revenue, units
FROM (SELECT description, {money_sum_sql('line_total')} AS revenue, sum(quantity) AS units
      FROM clean WHERE description IS NOT NULL GROUP BY description)
ORDER BY revenue DESC, description LIMIT 10"""
)

TOP_COUNTRIES_SQL = (
    CLEAN_LINES_SQL
    + f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, country) AS INTEGER) AS rank, country, revenue, customers
FROM (SELECT country, {money_sum_sql('line_total')} AS revenue, count(DISTINCT customer_id) AS customers
      FROM clean GROUP BY country)
ORDER BY revenue DESC, country LIMIT 10"""
)

COHORTS_SQL = (
    CLEAN_LINES_SQL
    + """,
act AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_ts) AS DATE) AS activity_month
        FROM clean WHERE invoice_ts IS NOT NULL),
asg AS (
  SELECT customer_id, activity_month, min(activity_month) OVER (PARTITION BY customer_id) AS cohort_month FROM act
),
asg2 AS (
  SELECT customer_id, activity_month, cohort_month,
         CAST(12 * (year(activity_month) - year(cohort_month)) + month(activity_month) - month(cohort_month) AS INTEGER) AS cohort_age
  FROM asg
),
cnt AS (SELECT cohort_month, cohort_age, count(*) AS customers FROM asg2 GROUP BY 1, 2),
ret AS (
  SELECT cohort_month, cohort_age, customers,
         100.0 * customers / max(CASE WHEN cohort_age = 0 THEN customers END) OVER (PARTITION BY cohort_month) AS retention_pct
  FROM cnt
)"""
)

COHORT_ASSIGNMENTS_SQL = COHORTS_SQL + "\nSELECT * FROM asg2"
COHORT_COUNTS_SQL = COHORTS_SQL + "\nSELECT * FROM cnt"
COHORT_RETENTION_SQL = COHORTS_SQL + "\nSELECT * FROM ret"

RETENTION_MATRIX_SQL = (
    COHORTS_SQL
    + """,
firsts AS (SELECT DISTINCT cohort_month FROM ret ORDER BY cohort_month LIMIT 12)
SELECT f.cohort_month,
"""
    + ",\n".join(
        f"  coalesce(max(CASE WHEN r.cohort_age = {a} THEN r.retention_pct END), 0.0) AS age_{a}"
        for a in range(13)
    )
    + """
FROM firsts f JOIN ret r USING (cohort_month) GROUP BY f.cohort_month"""
)

REVENUE_BRIDGE_SQL = (
    CLEAN_LINES_SQL
    + f""",
spend AS (
  SELECT customer_id, CAST(date_trunc('month', invoice_ts) AS DATE) AS month, {money_sum_sql('line_total')} AS spend
  FROM clean WHERE invoice_ts IS NOT NULL GROUP BY ALL
),
months AS (
  SELECT CAST(m AS DATE) AS month
  FROM (SELECT unnest(generate_series(min(month)::TIMESTAMP, max(month)::TIMESTAMP, INTERVAL 1 MONTH)) AS m FROM spend)
),
pairs AS (
  SELECT m.month, c.customer_id, coalesce(s.spend, 0) AS now, coalesce(p.spend, 0) AS before, c.first
  FROM months m CROSS JOIN (SELECT customer_id, min(month) AS first FROM spend GROUP BY customer_id) c
  LEFT JOIN spend s ON s.customer_id = c.customer_id AND s.month = m.month
  LEFT JOIN spend p ON p.customer_id = c.customer_id AND p.month = m.month - INTERVAL 1 MONTH
)
SELECT month, sum(before) AS previous_revenue, coalesce(sum(now) FILTER (WHERE first = month), 0) AS new_revenue,
       coalesce(sum(now) FILTER (WHERE first < month AND before = 0), 0) AS returning_revenue,
       coalesce(sum(now - before) FILTER (WHERE before > 0 AND now > before), 0) AS growth,
       coalesce(sum(now - before) FILTER (WHERE now > 0 AND now < before), 0) AS decline,
       coalesce(-sum(before) FILTER (WHERE now = 0), 0) AS lost_revenue, sum(now) AS revenue
FROM pairs GROUP BY month"""
)
