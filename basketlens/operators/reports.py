"""Segment reports, recommendations and customer exports.

Reports have one row per segment (five), so their windows run over five
rows; customer-level inputs are reduced by one grouped aggregate first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions import money_mean, money_sum, round_half_even
from basketlens.operators.ordering import with_positions

REPORT_COLUMNS = [
    "segment",
    "customers",
    "total_revenue",
    "avg_spend",
    "avg_frequency",
    "avg_recency",
    "avg_churn_prob",
    "avg_future_ltv",
    "revenue_share_pct",
    "customer_share_pct",
]


def segment_report(scored: DataFrame, prob: str = "churn_prob") -> DataFrame:
    """Per segment: customers, revenue, means (2 decimals) and revenue / customer shares (1 decimal).

    Shares are computed from the rounded revenue, so they add up as displayed.
    """
    agg = scored.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        money_sum("monetary").alias("total_revenue"),
        money_mean("monetary").alias("avg_spend"),
        F.avg("frequency").alias("avg_frequency"),
        F.avg("recency").alias("avg_recency"),
        F.avg(prob).alias("avg_churn_prob"),
        money_mean("future_ltv").alias("avg_future_ltv"),
    )
    rounded = agg.select(
        "segment",
        "customers",
        *[
            round_half_even(F.col(c), 2).alias(c)
            for c in ("total_revenue", "avg_spend", "avg_frequency", "avg_recency", "avg_churn_prob", "avg_future_ltv")
        ],
    )
    everyone = Window.partitionBy()
    return rounded.select(
        "*",
        round_half_even(F.lit(100.0) * F.col("total_revenue") / F.sum("total_revenue").over(everyone), 1).alias(
            "revenue_share_pct"
        ),
        round_half_even(F.lit(100.0) * F.col("customers") / F.sum("customers").over(everyone), 1).alias(
            "customer_share_pct"
        ),
    ).select(*REPORT_COLUMNS)


# Extra action the dashboard adds for three segments.
EXTRA_ACTIONS = {
    "At Risk": "win_back",
    "New Customers": "onboarding",
    "Low Value": "automated_nurture",
}


def segment_recommendations(report: DataFrame, high: float = 0.5, moderate: float = 0.3, value_q: float = 0.75) -> DataFrame:
    """Risk tier from mean churn, high-value flag above the segments' spend quartile, extra action."""
    q = report.agg(F.percentile("avg_spend", value_q).alias("_q"))
    action = F.lit(None).cast("string")
    for seg, act in EXTRA_ACTIONS.items():
        action = F.when(F.col("segment") == F.lit(seg), F.lit(act)).otherwise(action)
    return report.crossJoin(F.broadcast(q)).select(
        "segment",
        "avg_churn_prob",
        "avg_spend",
        F.when(F.col("avg_churn_prob") > high, F.lit("high"))
        .when(F.col("avg_churn_prob") > moderate, F.lit("moderate"))
        .otherwise(F.lit("low"))
        .alias("risk_level"),
        (F.col("avg_spend") > F.col("_q")).alias("high_value"),
        action.alias("extra_action"),
    )


def segment_playbook(report: DataFrame, playbook: DataFrame) -> DataFrame:
    """Each present segment's numbered actions beside its shares, churn, spend and recency."""
    actions = playbook.select("segment", F.col("position").cast("int").alias("position"), "action").distinct()
    return report.join(F.broadcast(actions), "segment", "inner").select(
        "segment",
        "position",
        "action",
        "revenue_share_pct",
        "customer_share_pct",
        "avg_churn_prob",
        "avg_spend",
        "avg_recency",
    )


def high_risk_customers(scored: DataFrame, prob: str = "churn_prob", threshold: float = 0.7, n: int = 10) -> DataFrame:
    """The ``n`` customers most likely to churn (ties by id) and the count above ``threshold``."""
    count = scored.agg(F.count_if(F.col(prob) > threshold).alias("high_risk_count"))
    top = scored.orderBy(F.col(prob).desc(), F.col("customer_id").asc()).limit(n)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col(prob).desc(), F.col("customer_id").asc())).cast("int")
    )
    return ranked.crossJoin(F.broadcast(count)).select(
        "rank", "customer_id", F.col(prob).alias("churn_prob"), "segment", "total_spend", "days_since_last_purchase", "high_risk_count"
    )


EXPORT_COLUMNS = [
    "customer_id",
    "segment",
    "churn_prob",
    "future_ltv",
    "num_transactions",
    "total_spend",
    "days_since_last_purchase",
    "recency",
    "frequency",
    "monetary",
]


def customer_export(scored: DataFrame) -> DataFrame:
    """The customer export's rows: segment, churn probability, value and RFM figures."""
    return scored.select(*EXPORT_COLUMNS)


def country_segment_mix(clean: DataFrame, segmented: DataFrame) -> DataFrame:
    """Customers and revenue per (country, segment), with the segment's revenue share in the country.

    Lines are first reduced to one row per (customer, country), so the join
    with the per-customer segment table moves one row per pair rather than
    every line (a customer with a third of all lines is a handful of rows).
    A customer seen under two countries counts in both.
    """
    per_pair = clean.groupBy("customer_id", "country").agg(money_sum("line_total").alias("revenue"))
    joined = per_pair.join(segmented.select("customer_id", "segment"), "customer_id", "inner")
    mix = joined.groupBy("country", "segment").agg(
        F.count(F.lit(1)).alias("customers"), money_sum("revenue").alias("revenue")
    )
    in_country = Window.partitionBy("country")
    return mix.withColumn(
        "revenue_share_pct", F.lit(100.0) * F.col("revenue") / F.sum("revenue").over(in_country)
    )


CAMPAIGN_COLUMNS = ["campaign", "priority", "customer_id", "segment", "churn_prob", "forecast_spend", "offer_1", "offer_2", "offer_3"]


def plan_campaigns(customers: DataFrame, recommendations: DataFrame, forecasts: DataFrame, offers: DataFrame) -> DataFrame:
    """One row per campaign and customer, the customers with the highest forecast spend first.

    The churn risk of a segment decides between retention, loyalty and
    cross-selling; valuable segments are also treated as VIPs, and some get an
    extra action. Positions within a campaign are counted over ranges of the
    forecast, so the largest campaign is not one task's work.
    """
    by_risk = F.when(F.col("risk_level") == "high", "retention").when(F.col("risk_level") == "moderate", "loyalty").otherwise("cross_sell")
    campaigns = F.array_compact(F.array(by_risk, F.when(F.col("high_value"), "vip"), F.col("extra_action")))
    per_segment = recommendations.select("segment", F.explode(campaigns).alias("campaign"))
    best = offers.groupBy("customer_id").agg(*[F.max(F.when(F.col("rank") == i, F.col("stock_code"))).alias(f"offer_{i}") for i in (1, 2, 3)])
    chosen = (
        customers.select("customer_id", "segment", "churn_prob")
        .join(F.broadcast(per_segment), "segment")  # a few rows per segment
        .join(forecasts.select("customer_id", "forecast_spend"), "customer_id", "left")
        .join(best, "customer_id", "left")
        .withColumn("order", F.coalesce("forecast_spend", F.lit(float("-inf"))))
    )
    placed = with_positions(chosen, [("order", False), ("customer_id", True)], ["campaign"])
    return placed.withColumn("priority", F.col("position") + 1).select(*CAMPAIGN_COLUMNS)
