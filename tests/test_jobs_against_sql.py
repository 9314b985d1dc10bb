"""Every job that has reference SQL gives the same rows as DuckDB does.

Run on the smallest tables and on the odd copy of them (nulls, repeated
rows, repeated keys).
"""

from __future__ import annotations

import os

import pytest

from basketlens.plans import customers, modeling, products, revenue, segments, transactions
from basketlens.streaming import incremental, win_backs
from tests.frames import differences, duck

JOBS = {
    "clean_transactions": (transactions.clean_transactions, transactions.CLEAN_TRANSACTIONS_SQL),
    "ingest_invoice_feeds": (transactions.ingest_invoice_feeds, transactions.INGEST_INVOICE_FEEDS_SQL),
    "column_profile": (transactions.column_profile, transactions.COLUMN_PROFILE_SQL),
    "duplicate_count": (transactions.duplicate_count, transactions.DUPLICATE_COUNT_SQL),
    "cleaning_funnel": (transactions.cleaning_funnel, transactions.CLEANING_FUNNEL_SQL),
    "outlier_fences": (transactions.outlier_fences, transactions.OUTLIER_FENCES_SQL),
    "describe_transactions": (transactions.describe_transactions, transactions.DESCRIBE_TRANSACTIONS_SQL),
    "overview_metrics": (transactions.overview_metrics, transactions.OVERVIEW_METRICS_SQL),
    "dataset_overview": (transactions.dataset_overview, transactions.DATASET_OVERVIEW_SQL),
    "outlier_summary": (transactions.outlier_summary, transactions.OUTLIER_SUMMARY_SQL),
    "customer_table": (customers.customer_table, customers.CUSTOMER_TABLE_SQL),
    "rfm_table": (customers.rfm_table, customers.RFM_TABLE_SQL),
    "customer_features": (customers.customer_features, customers.CUSTOMER_FEATURES_SQL),
    "ltv_targets": (customers.ltv_targets, customers.LTV_TARGETS_SQL),
    "churn_label_summary": (customers.churn_label_summary, customers.CHURN_LABEL_SUMMARY_SQL),
    "purchase_intervals": (customers.purchase_intervals, customers.PURCHASE_INTERVALS_SQL),
    "describe_customers": (customers.describe_customers, customers.DESCRIBE_CUSTOMERS_SQL),
    "describe_rfm": (customers.describe_rfm, customers.DESCRIBE_RFM_SQL),
    "customer_histograms": (customers.customer_histograms, customers.CUSTOMER_HISTOGRAMS_SQL),
    "clipped_customer_histograms": (customers.clipped_customer_histograms, customers.CLIPPED_CUSTOMER_HISTOGRAMS_SQL),
    "monthly_revenue": (revenue.monthly_revenue, revenue.MONTHLY_REVENUE_SQL),
    "revenue_summary": (revenue.revenue_summary, revenue.REVENUE_SUMMARY_SQL),
    "revenue_bridge": (revenue.revenue_bridge, revenue.REVENUE_BRIDGE_SQL),
    "reconcile_deliveries": (transactions.reconcile_deliveries, transactions.RECONCILE_DELIVERIES_SQL),
    "product_affinity": (products.product_affinity, products.PRODUCT_AFFINITY_SQL),
    "cross_sell_offers": (products.cross_sell_offers, products.CROSS_SELL_OFFERS_SQL),
    "match_cancellations": (products.match_cancellations, products.MATCH_CANCELLATIONS_SQL),
    "product_table": (products.product_table, products.PRODUCT_TABLE_SQL),
    "replenishment_reminders": (products.replenishment_reminders, products.REPLENISHMENT_REMINDERS_SQL),
    "stream_win_backs": (win_backs.stream_win_backs, win_backs.STREAM_WIN_BACKS_SQL),
    "top_products": (revenue.top_products, revenue.TOP_PRODUCTS_SQL),
    "top_countries": (revenue.top_countries, revenue.TOP_COUNTRIES_SQL),
    "cohort_assignments": (revenue.cohort_assignments, revenue.COHORT_ASSIGNMENTS_SQL),
    "cohort_counts": (revenue.cohort_counts, revenue.COHORT_COUNTS_SQL),
    "cohort_retention": (revenue.cohort_retention, revenue.COHORT_RETENTION_SQL),
    "retention_matrix": (revenue.retention_matrix, revenue.RETENTION_MATRIX_SQL),
    "standardized_rfm": (segments.standardized_rfm, segments.STANDARDIZED_RFM_SQL),
    "temporal_split": (modeling.temporal_split, modeling.TEMPORAL_SPLIT_SQL),
    "impute_request_features": (modeling.impute_request_features, modeling.IMPUTE_REQUEST_FEATURES_SQL),
    "stream_clean_transactions": (incremental.stream_clean_transactions, incremental.STREAM_CLEAN_TRANSACTIONS_SQL),
    "stream_monthly_revenue": (incremental.stream_monthly_revenue, revenue.MONTHLY_REVENUE_SQL),
    "stream_customer_activity": (incremental.stream_customer_activity, incremental.STREAM_CUSTOMER_ACTIVITY_SQL),
    "upsert_customer_features": (incremental.upsert_customer_features, incremental.UPSERT_CUSTOMER_FEATURES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    job, sql = JOBS[name]
    got = job(spark, data_dir).toPandas()
    want = duck(data_dir).execute(sql).df()
    assert differences(got, want) == []
