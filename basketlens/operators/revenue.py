"""Revenue aggregations and top-k reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions import money_sum, month_start
from basketlens.functions.numbers import MONEY_TYPE


def monthly_revenue(clean: DataFrame) -> DataFrame:
    """Sum of line totals per calendar month; months without lines are absent."""
    return (
        clean.where(F.col("invoice_ts").isNotNull())
        .groupBy(month_start(F.col("invoice_ts")).alias("month"))
        .agg(money_sum("line_total").alias("revenue"))
    )


def revenue_summary(monthly: DataFrame) -> DataFrame:
    """Total, months, mean per month present, and the peak month (earliest on a tie)."""
    return monthly.agg(
        money_sum("revenue").alias("total_revenue"),
        F.count(F.lit(1)).alias("months"),
        F.try_divide(money_sum("revenue"), F.count(F.lit(1))).alias("mean_monthly_revenue"),
        F.min_by("month", F.struct(-F.col("revenue"), F.col("month"))).alias("peak_month"),
        F.max("revenue").alias("peak_revenue"),
    )


def _ranked_top(df: DataFrame, key: str, n: int) -> DataFrame:
    """Top ``n`` rows by revenue, ties by ``key`` ascending, numbered from 1.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps its
    best ``n``); the rank is then numbered over at most ``n`` rows.
    """
    top = df.orderBy(F.col("revenue").desc(), F.col(key).asc()).limit(n)
    w = Window.orderBy(F.col("revenue").desc(), F.col(key).asc())
    return top.withColumn("rank", F.row_number().over(w))


def top_products(clean: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` product descriptions with the highest revenue, with units sold.

    Descriptions are compared exactly; lines with no description are left out.
    """
    grouped = (
        clean.where(F.col("description").isNotNull())
        .groupBy("description")
        .agg(money_sum("line_total").alias("revenue"), F.sum("quantity").alias("units"))
    )
    return _ranked_top(grouped, "description", n).select("rank", "description", "revenue", "units")


def top_countries(clean: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` countries with the highest revenue, with distinct customers."""
    grouped = clean.groupBy("country").agg(
        money_sum("line_total").alias("revenue"),
        F.count_distinct("customer_id").alias("customers"),
    )
    return _ranked_top(grouped, "country", n).select("rank", "country", "revenue", "customers")


BRIDGE_PARTS = ["previous_revenue", "new_revenue", "returning_revenue", "growth", "decline", "lost_revenue", "revenue"]


def revenue_bridge(clean: DataFrame) -> DataFrame:
    """Each month's revenue from that of the month before: new, returning, growing, shrinking and lost customers.

    Lines are first reduced to one row per customer and month, so a
    customer's window holds one row per calendar month at most. Each such row
    counts in its own month and, as previous or lost revenue, in the next.
    Months without lines have a row too.
    """
    spend = (
        clean.where(F.col("invoice_ts").isNotNull())
        .groupBy("customer_id", month_start(F.col("invoice_ts")).alias("month"))
        .agg(F.sum(F.col("line_total").cast(MONEY_TYPE)).alias("spend"))
    )
    w = Window.partitionBy("customer_id").orderBy("month")
    beside = spend.select(
        "month",
        "spend",
        F.lag("month").over(w).alias("last_month"),
        F.lag("spend").over(w).alias("last_spend"),
        F.coalesce(F.lead("month").over(w) == F.add_months("month", 1), F.lit(False)).alias("stays"),
    )
    first, follows = F.col("last_month").isNull(), F.col("last_month") == F.add_months("month", -1)
    more = F.col("spend") - F.col("last_spend")
    here = {
        "new_revenue": F.when(first, F.col("spend")),
        "returning_revenue": F.when(~first & ~follows, F.col("spend")),
        "growth": F.when(follows & (more > 0), more),
        "decline": F.when(follows & (more < 0), more),
        "revenue": F.col("spend"),
    }
    after = {"previous_revenue": F.col("spend"), "lost_revenue": F.when(~F.col("stays"), -F.col("spend"))}

    def part(month, values: dict):
        kind = "decimal(38,12)"
        return F.struct(month.alias("month"), *[values.get(c, F.lit(None)).cast(kind).alias(c) for c in BRIDGE_PARTS])

    parts = beside.select(F.explode(F.array(part(F.col("month"), here), part(F.add_months("month", 1), after))).alias("p")).select("p.*")
    sums = parts.groupBy("month").agg(*[F.sum(c).cast("double").alias(c) for c in BRIDGE_PARTS])
    ends = spend.agg(F.min("month").alias("low"), F.max("month").alias("high")).where(F.col("low").isNotNull())
    months = ends.select(F.explode(F.expr("sequence(low, high, interval 1 month)")).alias("month"))
    return months.join(sums, "month", "left").select("month", *[F.coalesce(c, F.lit(0.0)).alias(c) for c in BRIDGE_PARTS])
