"""Product jobs: affinity, cross-sell offers, the product table, reorder reminders, cancelled sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.operators import products, returns
from basketlens.plans.transactions import CLEAN_LINES_SQL, load_clean, load_transactions, money_sum_sql
from basketlens.sources import new_output_dir, write_table


def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return spark.read.parquet(write_table(df, new_output_dir(spark, name)))


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which products are bought together, for bundles and cross-selling."""
    baskets = _written(spark, products.baskets(load_clean(spark, data_dir)), "baskets")
    return products.product_affinity(baskets)


def cross_sell_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three products for each customer that fit what they bought and that they never had, written and read back."""
    affinity = _written(spark, product_affinity(spark, data_dir), "product_affinity")
    return _written(spark, products.cross_sell_offers(load_clean(spark, data_dir), affinity), "cross_sell_offers")


def match_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cancelled line with the sale it reverses, to see what revenue was really earned."""
    cancelled = returns.cancelled_lines(load_transactions(spark, data_dir))
    return returns.match_cancellations(cancelled, load_clean(spark, data_dir))


def product_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each product earns, whether buyers come back for it and what is sent back, written and read back."""
    cancelled = returns.cancelled_lines(load_transactions(spark, data_dir))
    return _written(spark, products.product_table(load_clean(spark, data_dir), cancelled), "products")


def replenishment_reminders(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each customer should be reminded to reorder what they keep buying, written and read back."""
    return _written(spark, products.replenishment_reminders(load_clean(spark, data_dir)), "replenishment_reminders")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_AFFINITY_SQL = (
    CLEAN_LINES_SQL
    + """,
items AS (SELECT DISTINCT invoice, stock_code FROM clean WHERE regexp_matches(stock_code, '^[0-9]{5}')),
total AS (SELECT count(DISTINCT invoice) AS n FROM items),
counts AS (SELECT stock_code, count(*) AS n FROM items GROUP BY stock_code),
pairs AS (
  SELECT a.stock_code AS product_a, b.stock_code AS product_b, count(*) AS baskets
  FROM items a JOIN items b ON a.invoice = b.invoice AND a.stock_code < b.stock_code
  GROUP BY a.stock_code, b.stock_code HAVING 100 * count(*) >= (SELECT n FROM total)
),
affinity AS (
  SELECT product_a, product_b, baskets, baskets / t.n AS support, baskets / a.n AS confidence_ab,
         baskets / b.n AS confidence_ba, (baskets / t.n) / ((a.n / t.n) * (b.n / t.n)) AS lift
  FROM pairs, total t, counts a, counts b WHERE a.stock_code = product_a AND b.stock_code = product_b
)"""
)

PRODUCT_AFFINITY_SQL = _AFFINITY_SQL + "\nSELECT * FROM affinity"

CROSS_SELL_OFFERS_SQL = (
    _AFFINITY_SQL
    + """,
rules AS (SELECT product_a AS bought, product_b AS fits, confidence_ab AS confidence FROM affinity
          UNION ALL SELECT product_b, product_a, confidence_ba FROM affinity),
owned AS (SELECT DISTINCT customer_id, stock_code FROM clean),
fitting AS (
  SELECT o.customer_id, r.fits AS stock_code, r.bought AS because_of, r.confidence,
         row_number() OVER (PARTITION BY o.customer_id, r.fits ORDER BY r.confidence DESC, r.bought) AS place
  FROM owned o JOIN rules r ON o.stock_code = r.bought
  WHERE NOT EXISTS (SELECT 1 FROM owned x WHERE x.customer_id = o.customer_id AND x.stock_code = r.fits)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY confidence DESC, stock_code) AS rank
  FROM fitting WHERE place = 1
)
SELECT customer_id, CAST(rank AS INTEGER) AS rank, stock_code, because_of, confidence FROM ranked WHERE rank <= 3"""
)

_CANCELLED_SQL = (
    CLEAN_LINES_SQL
    + """,
cancelled AS (
  SELECT row_number() OVER () AS line, invoice AS cancel_invoice, customer_id, stock_code, invoice_ts AS cancel_ts,
         -quantity AS units, -quantity * price AS cancelled_value
  FROM typed WHERE starts_with(invoice, 'C') AND customer_id IS NOT NULL AND quantity < 0
)"""
)

MATCH_CANCELLATIONS_SQL = (
    _CANCELLED_SQL
    + """,
matched AS (
  SELECT x.*, s.invoice AS sale_invoice, s.invoice_ts AS sale_ts, s.price AS sale_price,
         row_number() OVER (PARTITION BY x.line ORDER BY s.invoice_ts DESC NULLS LAST, s.invoice, s.price DESC) AS place
  FROM cancelled x LEFT JOIN clean s
    ON s.customer_id = x.customer_id AND s.stock_code = x.stock_code AND s.invoice_ts <= x.cancel_ts AND s.quantity >= x.units
)
SELECT cancel_invoice, customer_id, stock_code, cancel_ts, units, cancelled_value, sale_invoice, sale_ts, sale_price
FROM matched WHERE place = 1"""
)

PRODUCT_TABLE_SQL = (
    _CANCELLED_SQL
    + f""",
names AS (
  SELECT stock_code, description, row_number() OVER (PARTITION BY stock_code ORDER BY count(*) DESC, description) AS place
  FROM clean WHERE description IS NOT NULL GROUP BY stock_code, description
),
buyers AS (SELECT stock_code, customer_id, count(DISTINCT invoice) AS times FROM clean GROUP BY ALL),
repeats AS (SELECT stock_code, count(*) FILTER (WHERE times > 1) AS n FROM buyers GROUP BY stock_code),
returned AS (SELECT stock_code, sum(units) AS n FROM cancelled GROUP BY stock_code),
sales AS (
  SELECT stock_code, count(DISTINCT invoice) AS invoices, count(DISTINCT customer_id) AS customers, sum(quantity) AS units,
         {money_sum_sql('line_total')} AS revenue, min(invoice_ts) AS first_sold, max(invoice_ts) AS last_sold
  FROM clean GROUP BY stock_code
)
SELECT s.stock_code, names.description, invoices, customers, repeats.n AS repeat_customers, units, revenue,
       first_sold, last_sold, coalesce(returned.n, 0.0) AS returned_units
FROM sales s JOIN repeats USING (stock_code) LEFT JOIN returned USING (stock_code)
LEFT JOIN names ON names.stock_code = s.stock_code AND names.place = 1"""
)

REPLENISHMENT_REMINDERS_SQL = (
    CLEAN_LINES_SQL
    + """,
days AS (
  SELECT customer_id, stock_code, CAST(invoice_ts AS DATE) AS day, sum(quantity) AS units
  FROM clean WHERE invoice_ts IS NOT NULL AND regexp_matches(stock_code, '^[0-9]{5}') GROUP BY ALL
),
gaps AS (SELECT *, day - lag(day) OVER (PARTITION BY customer_id, stock_code ORDER BY day) AS gap FROM days),
rhythm AS (
  SELECT customer_id, stock_code, count(*) AS purchase_days, quantile_cont(CAST(gap AS DOUBLE), 0.5) AS gap_days,
         max(day) AS last_bought, quantile_cont(units, 0.5) AS usual_units
  FROM gaps GROUP BY customer_id, stock_code HAVING count(*) >= 3
),
due AS (SELECT *, last_bought + CAST(ceil(gap_days) AS INTEGER) AS due_date FROM rhythm)
SELECT customer_id, stock_code, purchase_days, gap_days, last_bought, CAST(due_date AS DATE) AS due_date, usual_units,
       CAST((SELECT CAST(max(invoice_ts) AS DATE) FROM clean) - CAST(due_date AS DATE) AS BIGINT) AS days_overdue
FROM due"""
)
