"""Customer activity kept current by merging deliveries (files or micro-batches).

State lives in a folder of Parquet tables:

- ``customers/v=<k>``: per-customer partial aggregates after the k-th
  applied delivery: lines, line-total mean and sum of squared deviations
  (merged with Chan's formula, so the standard deviation stays exact and
  stable), spend in whole ten-thousandths (so merged totals equal the
  batch totals exactly), items, first and last purchase, distinct invoices.
- ``pairs/v=<k>``: the (customer, invoice) pairs first seen in delivery k,
  so a re-delivered invoice is not counted twice.
- ``ledger/v=<k>``: the id of delivery k, written last. A delivery whose id
  is already in the ledger is skipped, which makes re-applying a delivery
  (or replaying a micro-batch after a restart) a no-op. Files of a version
  without a ledger row are leftovers of an interrupted attempt; they are
  ignored and overwritten by the next attempt.

A merge first writes the delivery's clean lines to the shared work folder, so
that the delivery is read and cleaned once. It then reads the previous version,
joins the delivery's per-customer aggregates on ``customer_id`` (one shuffle on
the key) and writes the next version. A customer with a third of all lines is one row on each side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions import completed_days
from basketlens.functions.numbers import MONEY_TYPE
from basketlens.sources.workspace import new_output_dir

_STATE_SCHEMA = (
    "customer_id bigint, lines bigint, mean_line double, m2_line double, spend decimal(38,12), "
    "total_items double, first_purchase timestamp_ntz, last_purchase timestamp_ntz, num_transactions bigint"
)


def _spend():
    """Total spend from its exact integer form (as the batch jobs sum it)."""
    return F.col("spend").cast("double")


class CustomerState:
    """Versioned per-customer aggregates under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, table: str, version: int | None = None) -> str:
        base = f"{self.root}/{table}"
        return base if version is None else f"{base}/v={version}"

    def _ledger(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self._path("ledger"))
        except Exception as exc:  # no ledger yet: nothing applied
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return None
            raise

    def version(self) -> int:
        """The number of deliveries applied so far."""
        ledger = self._ledger()
        if ledger is None:
            return 0
        v = ledger.agg(F.max("v")).first()[0]
        return int(v) if v is not None else 0

    def applied(self, delivery_id: str) -> bool:
        ledger = self._ledger()
        return ledger is not None and ledger.where(F.col("delivery_id") == delivery_id).limit(1).count() > 0

    def customers(self) -> DataFrame:
        v = self.version()
        if v == 0:
            return self.spark.createDataFrame([], _STATE_SCHEMA)
        return self.spark.read.parquet(self._path("customers", v))

    def pairs(self, upto: int | None = None) -> DataFrame:
        v = self.version() if upto is None else upto
        if v == 0:
            return self.spark.createDataFrame([], "customer_id bigint, invoice string")
        return self.spark.read.parquet(self._path("pairs")).where(F.col("v") <= v).select("customer_id", "invoice")

    def apply(self, delivery_id: str, clean: DataFrame) -> bool:
        """Merge the clean lines of one delivery; False when it was applied before."""
        if self.applied(delivery_id):
            return False
        prev = self.version()
        nxt = prev + 1
        slim = clean.select("customer_id", "invoice", "line_total", "quantity", "invoice_ts")
        work = f"{new_output_dir(self.spark, 'delivery')}/lines"
        slim.write.parquet(work)
        lines = self.spark.read.schema(slim.schema).parquet(work)

        known = self.pairs(prev)
        fresh = lines.select("customer_id", "invoice").distinct().join(known, ["customer_id", "invoice"], "left_anti")
        fresh.write.mode("overwrite").parquet(self._path("pairs", nxt))
        new_pairs = self.spark.read.parquet(self._path("pairs", nxt))
        new_invoices = new_pairs.groupBy("customer_id").agg(F.count(F.lit(1)).alias("new_invoices"))

        batch = lines.groupBy("customer_id").agg(
            F.count(F.lit(1)).alias("b_lines"),
            F.avg("line_total").alias("b_mean"),
            (F.var_pop("line_total") * F.count(F.lit(1))).alias("b_m2"),
            F.sum(F.col("line_total").cast(MONEY_TYPE)).alias("b_spend"),
            F.sum("quantity").alias("b_items"),
            F.min("invoice_ts").alias("b_first"),
            F.max("invoice_ts").alias("b_last"),
        ).join(new_invoices, "customer_id", "left")

        old = self.customers()
        merged = old.join(batch, "customer_id", "full_outer")
        na = F.coalesce(F.col("lines"), F.lit(0)).cast("double")
        nb = F.coalesce(F.col("b_lines"), F.lit(0)).cast("double")
        n = na + nb
        ma = F.coalesce(F.col("mean_line"), F.lit(0.0))
        mb = F.coalesce(F.col("b_mean"), F.lit(0.0))
        delta = mb - ma
        out = merged.select(
            "customer_id",
            n.cast("long").alias("lines"),
            F.when(n > 0, ma + delta * nb / n).alias("mean_line"),
            (
                F.coalesce(F.col("m2_line"), F.lit(0.0))
                + F.coalesce(F.col("b_m2"), F.lit(0.0))
                + F.when(n > 0, delta * delta * na * nb / n).otherwise(F.lit(0.0))
            ).alias("m2_line"),
            (F.coalesce(F.col("spend"), F.lit(0)) + F.coalesce(F.col("b_spend"), F.lit(0))).cast("decimal(38,12)").alias("spend"),
            (F.coalesce(F.col("total_items"), F.lit(0.0)) + F.coalesce(F.col("b_items"), F.lit(0.0))).alias("total_items"),
            F.least(F.col("first_purchase"), F.col("b_first")).alias("first_purchase"),
            F.greatest(F.col("last_purchase"), F.col("b_last")).alias("last_purchase"),
            (F.coalesce(F.col("num_transactions"), F.lit(0)) + F.coalesce(F.col("new_invoices"), F.lit(0))).cast("long").alias("num_transactions"),
        )
        out.write.mode("overwrite").parquet(self._path("customers", nxt))
        self.spark.createDataFrame([(delivery_id,)], "delivery_id string").write.mode("overwrite").parquet(
            self._path("ledger", nxt)
        )
        return True

    def activity(self) -> DataFrame:
        """Running totals per customer: lines, invoices, spend, items, first and last purchase."""
        return self.customers().select(
            "customer_id",
            "lines",
            "num_transactions",
            _spend().alias("total_spend"),
            "total_items",
            "first_purchase",
            "last_purchase",
        )

    def customer_table(self) -> DataFrame:
        """The customer table over all applied deliveries.

        Inactivity is measured to the latest purchase of any customer, so it
        moves for customers a delivery did not touch.
        """
        state = self.customers()
        max_ts = state.agg(F.max("last_purchase").alias("max_ts"))
        lifetime = completed_days(F.col("first_purchase"), F.col("last_purchase"))
        return state.crossJoin(F.broadcast(max_ts)).select(
            "customer_id",
            "num_transactions",
            _spend().alias("total_spend"),
            (_spend() / F.col("lines")).alias("avg_order_value"),
            F.when(F.col("lines") > 1, F.sqrt(F.greatest(F.col("m2_line"), F.lit(0.0)) / (F.col("lines") - 1))).alias(
                "std_order_value"
            ),
            "total_items",
            "first_purchase",
            "last_purchase",
            lifetime.alias("customer_lifetime_days"),
            completed_days(F.col("last_purchase"), F.col("max_ts")).alias("days_since_last_purchase"),
            (F.col("num_transactions") / (lifetime + F.lit(1))).alias("purchase_rate"),
        )
