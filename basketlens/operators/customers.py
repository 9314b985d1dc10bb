"""Customer aggregates, RFM, labels and targets: one row per customer.

Everything comes from one keyed aggregate over clean lines (one shuffle on
``customer_id``, partially aggregated map-side, so one very large customer
costs a single row per task before the shuffle) plus projections. Dataset
scalars such as the latest timestamp are one-row aggregates joined back by
broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions import completed_days, money_mean, money_sum


def latest_timestamp(clean: DataFrame) -> DataFrame:
    """One row, ``max_ts``: the latest invoice time of all clean lines."""
    return clean.agg(F.max("invoice_ts").alias("max_ts"))


def ltv_cutoff(max_ts: Column, window_days: int = 180, convention: str = "notebook") -> Column:
    """Start of the trailing value window.

    ``notebook``: ``max_ts`` - 180 days. ``app``: snapshot (``max_ts`` + 1 day)
    - 180 days, i.e. ``max_ts`` - 179 days.
    """
    if convention == "notebook":
        days = window_days
    elif convention == "app":
        days = window_days - 1
    else:
        raise ValueError(f"unknown LTV convention {convention!r}")
    return F.timestamp_add("DAY", F.lit(-days), max_ts)


def _spend_since(cutoff: Column) -> Column:
    return money_sum(F.when(F.col("invoice_ts") >= cutoff, F.col("line_total")).otherwise(F.lit(0.0)))


def customer_aggregates(
    clean: DataFrame, ltv_conventions: tuple[str, ...] = (), max_ts: DataFrame | None = None
) -> DataFrame:
    """Per customer: invoices, spend, line mean and sample std, items, first and last purchase.

    ``avg_order_value`` is the mean **line** total, not the mean invoice total,
    as the shop's reports have always computed it. For each name in
    ``ltv_conventions`` a column ``_ltv_<name>`` holds the spend at or after
    that cutoff, computed in the same aggregate. Money is summed exactly
    (see :func:`basketlens.functions.money_sum`).
    """
    lines = clean
    extra = []
    if ltv_conventions:
        scalar = max_ts if max_ts is not None else latest_timestamp(clean)
        lines = clean.crossJoin(F.broadcast(scalar))
        extra = [
            _spend_since(ltv_cutoff(F.col("max_ts"), convention=c)).alias(f"_ltv_{c}")
            for c in ltv_conventions
        ]
    return lines.groupBy("customer_id").agg(
        F.count_distinct("invoice").alias("num_transactions"),
        money_sum("line_total").alias("total_spend"),
        money_mean("line_total").alias("avg_order_value"),
        F.stddev_samp("line_total").alias("std_order_value"),
        F.sum("quantity").alias("total_items"),
        F.min("invoice_ts").alias("first_purchase"),
        F.max("invoice_ts").alias("last_purchase"),
        *extra,
    )


def with_tenure(customers: DataFrame, max_ts: DataFrame) -> DataFrame:
    """Lifetime days, days since the last purchase (to ``max_ts``) and purchase rate."""
    joined = customers.crossJoin(F.broadcast(max_ts))
    return joined.withColumns(
        {
            "customer_lifetime_days": completed_days(F.col("first_purchase"), F.col("last_purchase")),
            "days_since_last_purchase": completed_days(F.col("last_purchase"), F.col("max_ts")),
        }
    ).withColumn(
        "purchase_rate",
        F.col("num_transactions") / (F.col("customer_lifetime_days") + F.lit(1)),
    )


CUSTOMER_TABLE_COLUMNS = [
    "customer_id",
    "num_transactions",
    "total_spend",
    "avg_order_value",
    "std_order_value",
    "total_items",
    "first_purchase",
    "last_purchase",
    "customer_lifetime_days",
    "days_since_last_purchase",
    "purchase_rate",
]


def customer_table(clean: DataFrame) -> DataFrame:
    """One row per customer with aggregates, tenure, inactivity and purchase rate."""
    aggs = customer_aggregates(clean)
    return with_tenure(aggs, latest_timestamp(clean)).select(*CUSTOMER_TABLE_COLUMNS)


def rfm_from_customers(customers: DataFrame) -> DataFrame:
    """Recency, frequency, monetary from a customer table, with their log1p.

    The snapshot is ``max_ts`` + 1 day, so recency = days inactive + 1; no
    second pass over the lines is needed.
    """
    return customers.select(
        "customer_id",
        (F.col("days_since_last_purchase") + F.lit(1)).cast("long").alias("recency"),
        F.col("num_transactions").cast("long").alias("frequency"),
        F.col("total_spend").alias("monetary"),
    ).withColumns(
        {
            "recency_log": F.log1p("recency"),
            "frequency_log": F.log1p("frequency"),
            "monetary_log": F.log1p("monetary"),
        }
    )


def rfm(clean: DataFrame) -> DataFrame:
    """RFM table of clean lines."""
    return rfm_from_customers(customer_table(clean))


def churn_flag(days: int = 90) -> Column:
    """Churned when inactive for more than ``days`` days (exactly ``days`` is active)."""
    return F.col("days_since_last_purchase") > F.lit(days)


FEATURE_COLUMNS = CUSTOMER_TABLE_COLUMNS + [
    "recency",
    "frequency",
    "monetary",
    "is_churned",
    "future_ltv",
]


def customer_features(clean: DataFrame, convention: str = "notebook", churn_days: int = 90) -> DataFrame:
    """The model input table: customer columns, RFM, churn label and six-month value.

    ``future_ltv`` is the spend in the trailing window, which is also inside
    ``total_spend``: the label overlaps the features by definition, so
    model scores measure fit, not forecasting.
    """
    max_ts = latest_timestamp(clean)
    aggs = customer_aggregates(clean, ltv_conventions=(convention,), max_ts=max_ts)
    base = with_tenure(aggs, max_ts)
    return base.select(
        *CUSTOMER_TABLE_COLUMNS,
        (F.col("days_since_last_purchase") + F.lit(1)).cast("long").alias("recency"),
        F.col("num_transactions").cast("long").alias("frequency"),
        F.col("total_spend").alias("monetary"),
        churn_flag(churn_days).alias("is_churned"),
        F.coalesce(F.col(f"_ltv_{convention}"), F.lit(0.0)).alias("future_ltv"),
    )


def ltv_targets(clean: DataFrame) -> DataFrame:
    """Trailing six-month spend under the app's and the notebook's cutoff."""
    aggs = clean.crossJoin(F.broadcast(latest_timestamp(clean))).groupBy("customer_id").agg(
        _spend_since(ltv_cutoff(F.col("max_ts"), convention="app")).alias("future_ltv_app"),
        _spend_since(ltv_cutoff(F.col("max_ts"), convention="notebook")).alias("future_ltv_notebook"),
    )
    return aggs


def label_summary(features: DataFrame) -> DataFrame:
    """Customers, churned count and rate, mean future value, customers with value > 0."""
    return features.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("is_churned")).alias("churned"),
        F.try_divide(F.count_if(F.col("is_churned")), F.count(F.lit(1))).alias("churn_rate"),
        money_mean("future_ltv").alias("mean_future_ltv"),
        F.count_if(F.col("future_ltv") > 0).alias("ltv_positive"),
    )


def purchase_gaps(clean: DataFrame) -> DataFrame:
    """Completed days between each customer's consecutive invoices: (customer_id, gap_days).

    Invoices are first reduced to one row each (their time). Consecutive
    invoices are found by global position over (customer, time), taken with
    the bucketed running count, whose buckets split a customer holding a
    third of all invoices; the previous invoice is then an equi-join on
    position - 1, which spreads evenly.
    """
    from basketlens.operators.ordering import with_positions

    invoices = (
        clean.where(F.col("invoice_ts").isNotNull())
        .groupBy("customer_id", "invoice")
        .agg(F.min("invoice_ts").alias("ts"))
    )
    pos = with_positions(invoices, [("customer_id", True), ("ts", True), ("invoice", True)], name="pos")
    prev = pos.select(
        (F.col("pos") + 1).alias("pos"), F.col("customer_id").alias("prev_customer"), F.col("ts").alias("prev_ts")
    )
    pairs = pos.join(prev, "pos", "inner").where(F.col("customer_id") == F.col("prev_customer"))
    return pairs.select("customer_id", completed_days(F.col("prev_ts"), F.col("ts")).alias("gap_days"))


def purchase_interval_summary(gaps: DataFrame, horizon_days: int = 90) -> DataFrame:
    """Gaps, customers with a repeat purchase, gap quantiles, and the share of gaps above ``horizon_days``."""
    from basketlens.operators.quantiles import exact_quantiles

    q = {r["p"]: r["quantile"] for r in exact_quantiles(gaps, ["gap_days"], [0.5, 0.75, 0.9, 0.95]).collect()}
    agg = gaps.agg(
        F.count(F.lit(1)).alias("gaps"),
        F.count_distinct("customer_id").alias("customers"),
        F.avg((F.col("gap_days") > F.lit(horizon_days)).cast("double")).alias("share_over_horizon"),
    )
    return agg.select(
        "gaps",
        "customers",
        F.lit(q.get(0.5)).cast("double").alias("median_days"),
        F.lit(q.get(0.75)).cast("double").alias("p75_days"),
        F.lit(q.get(0.9)).cast("double").alias("p90_days"),
        F.lit(q.get(0.95)).cast("double").alias("p95_days"),
        "share_over_horizon",
    )
