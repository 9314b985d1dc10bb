"""Products: what is bought together, what to offer, what each one earns and when it is due again.

A product is a stock code that begins with five digits; shipping, fees and
vouchers are none. Repeated lines and quantities never change what counts as
bought together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.numbers import MONEY_TYPE


def is_product() -> Column:
    return F.coalesce(F.col("stock_code").rlike("^[0-9]{5}"), F.lit(False))


def baskets(clean: DataFrame) -> DataFrame:
    """The distinct products of each invoice that has any: (invoice, products).

    A set is merged in every task before the shuffle and is never larger than the range of products.
    """
    return clean.where(is_product()).groupBy("invoice").agg(F.collect_set("stock_code").alias("products"))


def product_affinity(baskets: DataFrame, min_percent: int = 1) -> DataFrame:
    """Pairs of products in at least ``min_percent`` of all ``baskets``, with support, confidences and lift.

    Both products of such a pair are themselves in as many baskets. All
    others are dropped before any pair is made, which leaves at most
    100 / ``min_percent`` times the mean basket size of products, so the pairs
    of even the largest basket are bounded. ``baskets`` is read three times
    and should be a written table.
    """
    total = F.lit(baskets.count())
    common = (
        baskets.select(F.explode("products").alias("product"))
        .groupBy("product")
        .agg(F.count("*").alias("n"))
        .where(100 * F.col("n") >= min_percent * total)
    )
    counts = {r["product"]: r["n"] for r in common.collect()}  # bounded, see above
    spark = baskets.sparkSession
    common = spark.createDataFrame(list(counts.items()), "product string, n long")
    kept = F.array_sort(F.array_intersect("products", F.lit(sorted(counts)).cast("array<string>")))
    pairs = (
        baskets.select(kept.alias("kept"))
        .select("kept", F.posexplode("kept").alias("place", "product_a"))
        .select("product_a", F.explode(F.expr("slice(kept, place + 2, size(kept))")).alias("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("baskets"))
        .where(100 * F.col("baskets") >= min_percent * total)
    )
    for side in ("a", "b"):
        own = common.select(F.col("product").alias(f"product_{side}"), F.col("n").alias(f"n_{side}"))
        pairs = pairs.join(F.broadcast(own), f"product_{side}")
    return pairs.select(
        "product_a",
        "product_b",
        "baskets",
        (F.col("baskets") / total).alias("support"),
        (F.col("baskets") / F.col("n_a")).alias("confidence_ab"),
        (F.col("baskets") / F.col("n_b")).alias("confidence_ba"),
        ((F.col("baskets") / total) / ((F.col("n_a") / total) * (F.col("n_b") / total))).alias("lift"),
    )


def cross_sell_offers(clean: DataFrame, affinity: DataFrame, offers: int = 3) -> DataFrame:
    """Each customer's best ``offers`` products that they never bought, by confidence from one they did buy.

    Only products of ``affinity`` matter, so a customer has a bounded number
    of them whatever they bought. What is owned and what would fit meet in
    one aggregate, and the best few per customer are first picked in every
    task. ``affinity`` should be a written table, so that Spark knows its size.
    """
    forward = affinity.select(
        F.col("product_a").alias("bought"), F.col("product_b").alias("fits"), F.col("confidence_ab").alias("confidence")
    )
    backward = affinity.select(F.col("product_b"), F.col("product_a"), F.col("confidence_ba"))
    rules = forward.union(backward)
    owned = (
        clean.select("customer_id", F.col("stock_code").alias("bought"))
        .join(rules.select("bought").distinct(), "bought", "left_semi")
        .distinct()
    )
    # The smallest reason has the highest confidence and, on ties, the first bought product.
    reason = F.struct((-F.col("confidence")).alias("order"), F.col("bought").alias("because_of"))
    candidates = owned.join(rules, "bought").select("customer_id", F.col("fits").alias("stock_code"), reason.alias("reason"))
    known = owned.select("customer_id", F.col("bought").alias("stock_code"), F.lit(None).cast(candidates.schema["reason"].dataType).alias("reason"))
    new = (
        candidates.withColumn("owned", F.lit(False))
        .union(known.withColumn("owned", F.lit(True)))
        .groupBy("customer_id", "stock_code")
        .agg(F.min("reason").alias("reason"), F.max("owned").alias("owned"))
        .where(~F.col("owned"))
    )
    best = Window.partitionBy("customer_id").orderBy("reason.order", "stock_code")
    return (
        new.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= offers)
        .select("customer_id", "rank", "stock_code", "reason.because_of", (-F.col("reason.order")).alias("confidence"))
    )


def product_table(clean: DataFrame, cancelled: DataFrame) -> DataFrame:
    """One row per stock code sold: usual name, invoices, buyers, repeat buyers, units, revenue, dates, returned units.

    Every step aggregates in the tasks first, so the best-selling product is as cheap as any other.
    """
    names = (
        clean.where(F.col("description").isNotNull())
        .groupBy("stock_code", "description")
        .agg(F.count("*").alias("lines"))
        .groupBy("stock_code")
        .agg(F.min(F.struct(-F.col("lines"), "description")).alias("usual"))
        .select("stock_code", "usual.description")
    )
    purchases = clean.groupBy("stock_code", "customer_id", "invoice").agg(
        F.sum("quantity").alias("units"),
        F.sum(F.col("line_total").cast(MONEY_TYPE)).alias("revenue"),
        F.min("invoice_ts").alias("first_sold"),
        F.max("invoice_ts").alias("last_sold"),
    )
    invoices = purchases.select("stock_code", "invoice").distinct().groupBy("stock_code").agg(F.count("*").alias("invoices"))
    sums = [F.sum("units").alias("units"), F.sum("revenue").alias("revenue")]
    dates = [F.min("first_sold").alias("first_sold"), F.max("last_sold").alias("last_sold")]
    sales = (
        purchases.groupBy("stock_code", "customer_id")
        .agg(F.count("*").alias("times"), *sums, *dates)
        .groupBy("stock_code")
        .agg(F.count("*").alias("customers"), F.count_if(F.col("times") > 1).alias("repeat_customers"), *sums, *dates)
    )
    returned = cancelled.groupBy("stock_code").agg(F.sum("units").alias("returned_units"))
    joined = sales.join(invoices, "stock_code").join(names, "stock_code", "left").join(returned, "stock_code", "left")
    return joined.select(
        "stock_code",
        "description",
        "invoices",
        "customers",
        "repeat_customers",
        "units",
        F.col("revenue").cast("double").alias("revenue"),
        "first_sold",
        "last_sold",
        F.coalesce("returned_units", F.lit(0.0)).alias("returned_units"),
    )


def _middle(sorted_values: str) -> Column:
    """Median of a sorted array column: the mean of the middle two if there are two."""
    return F.expr(f"({sorted_values}[(size({sorted_values}) - 1) div 2] + {sorted_values}[size({sorted_values}) div 2]) / 2")


def replenishment_reminders(clean: DataFrame, min_days: int = 3) -> DataFrame:
    """When each customer is due to reorder each product bought on at least ``min_days`` days, from their own rhythm.

    Lines are first reduced to purchase days, so an array holds one value per calendar day at most.
    """
    dated = clean.where(F.col("invoice_ts").isNotNull())
    today = dated.agg(F.max("invoice_ts").cast("date").alias("today"))
    days = (
        dated.where(is_product())
        .groupBy("customer_id", "stock_code", F.to_date("invoice_ts").alias("day"))
        .agg(F.sum("quantity").alias("units"))
    )
    kept = (
        days.groupBy("customer_id", "stock_code")
        .agg(F.sort_array(F.collect_list("day")).alias("days"), F.sort_array(F.collect_list("units")).alias("units"))
        .where(F.size("days") >= min_days)
        .withColumn("gaps", F.expr("sort_array(zip_with(slice(days, 2, size(days)), slice(days, 1, size(days) - 1), (b, a) -> datediff(b, a)))"))
    )
    due = kept.select(
        "customer_id",
        "stock_code",
        F.size("days").cast("long").alias("purchase_days"),
        _middle("gaps").alias("gap_days"),
        F.element_at("days", -1).alias("last_bought"),
        _middle("units").alias("usual_units"),
    ).withColumn("due_date", F.date_add("last_bought", F.ceil("gap_days").cast("int")))
    return due.crossJoin(F.broadcast(today)).select(
        "customer_id",
        "stock_code",
        "purchase_days",
        "gap_days",
        "last_bought",
        "due_date",
        "usual_units",
        F.datediff("today", "due_date").cast("long").alias("days_overdue"),
    )
