"""Monthly acquisition cohorts and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions import calendar_month_diff, month_start


def cohort_assignments(clean: DataFrame) -> DataFrame:
    """One row per (customer, active month) with the cohort month and age in months.

    Lines are first reduced to distinct (customer, month) pairs, so the
    window that finds each customer's first month sees at most one row per
    month of activity, however many lines the customer bought.
    """
    active = (
        clean.where(F.col("invoice_ts").isNotNull())
        .select("customer_id", month_start(F.col("invoice_ts")).alias("activity_month"))
        .distinct()
    )
    first = F.min("activity_month").over(Window.partitionBy("customer_id"))
    return active.withColumn("cohort_month", first).withColumn(
        "cohort_age", calendar_month_diff(F.col("activity_month"), F.col("cohort_month"))
    )


def cohort_counts(assignments: DataFrame) -> DataFrame:
    """Active customers per (cohort month, age); a customer is one row per month already."""
    return assignments.groupBy("cohort_month", "cohort_age").agg(
        F.count(F.lit(1)).alias("customers")
    )


def cohort_retention(counts: DataFrame) -> DataFrame:
    """Percent of the cohort's size (its age-0 count) active at each age; not cumulative.

    The window is partitioned by cohort over the (cohort, age) table, which
    has at most months x months rows.
    """
    size = F.max(F.when(F.col("cohort_age") == 0, F.col("customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return counts.withColumn("retention_pct", F.lit(100.0) * F.col("customers") / size)


def retention_matrix(retention: DataFrame, cohorts: int = 12, ages: int = 13) -> DataFrame:
    """Wide retention table: the first ``cohorts`` cohorts by the first ``ages`` observed ages.

    Cells with no active customer, including ages a cohort has not reached,
    are 0. The pivot values are found first (a bounded list of ages), so the
    pivot does not need a second pass to discover them.
    """
    observed = [
        r["cohort_age"]
        for r in retention.select("cohort_age").distinct().orderBy("cohort_age").limit(ages).collect()
    ]
    first = (
        retention.select("cohort_month").distinct().orderBy("cohort_month").limit(cohorts)
    )
    kept = retention.join(F.broadcast(first), "cohort_month", "inner").where(
        F.col("cohort_age").isin(observed)
    )
    wide = kept.groupBy("cohort_month").pivot("cohort_age", observed).agg(
        F.first("retention_pct")
    )
    cols = [
        F.coalesce(F.col(str(a)), F.lit(0.0)).cast("double").alias(f"age_{a}") for a in observed
    ]
    return wide.select("cohort_month", *cols)


def retention_by_group(assignments: DataFrame, groups: DataFrame, group: str = "segment") -> DataFrame:
    """Share of each group's customers active at each age since their first purchase month.

    ``groups`` has one row per customer; the join is on ``customer_id`` with
    at most one row per customer and active month on the other side. The
    age-0 count of a group is its number of customers with any dated
    purchase, so retention is 100 at age 0 and can rise again later.
    """
    joined = assignments.join(groups.select("customer_id", group), "customer_id", "inner")
    counts = joined.groupBy(group, "cohort_age").agg(F.count(F.lit(1)).alias("customers"))
    size = F.max(F.when(F.col("cohort_age") == 0, F.col("customers"))).over(Window.partitionBy(group))
    return counts.withColumn("retention_pct", F.lit(100.0) * F.col("customers") / size)
