"""Customers who buy again after a long silence, from a stream of invoice lines.

A late invoice can fall into a gap and disprove a win-back reported before, or
open a new one. So what is kept across batches is not the report but every
customer's purchases: each micro-batch is reduced to one row per purchase and
written beside the earlier ones, and the report follows from all of them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.functions import completed_days, month_start
from basketlens.functions.numbers import MONEY_TYPE
from basketlens.plans.transactions import CLEAN_LINES_SQL, money_sum_sql
from basketlens.sources import new_output_dir
from basketlens.streaming.incremental import clean_stream, delivery_source, read_delivery_stream

SILENT_DAYS = 90


class PurchaseLog:
    """Purchases of all batches under ``root``.

    ``batches/<id>-<attempt>`` has the purchases of one batch, and ``ledger``
    one row per finished batch with the name of its folder, added last. A
    batch that is replayed after a restart is already in the ledger and is
    skipped; folders of interrupted attempts are not in it and are never read.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _finished(self) -> dict[int, str]:
        ledger = self.spark.read.schema("batch long, folder string")
        try:
            return {r["batch"]: r["folder"] for r in ledger.parquet(f"{self.root}/ledger").collect()}
        except Exception as error:
            if getattr(error, "getCondition", lambda: None)() == "PATH_NOT_FOUND":  # nothing recorded yet
                return {}
            raise

    def record(self, batch: int, clean: DataFrame) -> None:
        """Add the clean lines of one batch, once."""
        if batch in self._finished():
            return
        folder = f"{batch}-{uuid.uuid4().hex}"
        clean.groupBy("customer_id", "invoice").agg(
            F.min("invoice_ts").alias("purchase_ts"), F.sum(F.col("line_total").cast(MONEY_TYPE)).alias("spend")
        ).write.parquet(f"{self.root}/batches/{folder}")
        done = self.spark.createDataFrame([(batch, folder)], "batch long, folder string")
        done.coalesce(1).write.mode("append").parquet(f"{self.root}/ledger")

    def purchases(self) -> DataFrame:
        """(customer_id, invoice, purchase_ts, spend) over all batches; an invoice may have come in several."""
        folders = [f"{self.root}/batches/{f}" for f in self._finished().values()]
        schema = "customer_id long, invoice string, purchase_ts timestamp_ntz, spend decimal(38,12)"
        parts = self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)
        return parts.groupBy("customer_id", "invoice").agg(
            F.min("purchase_ts").alias("purchase_ts"), F.sum("spend").alias("spend")
        )


def win_backs(purchases: DataFrame, silent_days: int = SILENT_DAYS) -> DataFrame:
    """Purchases more than ``silent_days`` completed days after the customer's previous one; undated ones count nowhere.

    Purchases are put in order within each customer's month, and the first of
    a month looks up the last of the customer's earlier months. So an account
    with a tenth of all invoices is spread over its months.
    """
    dated = purchases.where(F.col("purchase_ts").isNotNull()).withColumn("month", month_start(F.col("purchase_ts")))
    months = dated.groupBy("customer_id", "month").agg(F.max("purchase_ts").alias("last"))
    earlier = F.lag("last").over(Window.partitionBy("customer_id").orderBy("month"))
    months = months.select("customer_id", "month", earlier.alias("before"))
    in_month = F.lag("purchase_ts").over(Window.partitionBy("customer_id", "month").orderBy("purchase_ts", "invoice"))
    return (
        dated.withColumn("in_month", in_month)
        .join(months, ["customer_id", "month"])
        .withColumn("previous_ts", F.coalesce("in_month", "before"))
        .withColumn("days_inactive", completed_days(F.col("previous_ts"), F.col("purchase_ts")))
        .where(F.col("days_inactive") > silent_days)
        .select("customer_id", "invoice", "purchase_ts", "previous_ts", "days_inactive", F.col("spend").cast("double").alias("spend"))
    )


def run_purchase_stream(
    spark: SparkSession, source_dir: str, log_dir: str, checkpoint_dir: str,
    pattern: str = "invoice_lines*.parquet", files_per_batch: int | None = None,
) -> None:
    """Record the purchases of all available delivery files; resumes after a stop."""
    log = PurchaseLog(spark, log_dir)
    query = (
        clean_stream(read_delivery_stream(spark, source_dir, pattern, files_per_batch))
        .writeStream.foreachBatch(lambda batch, number: log.record(number, batch))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_win_backs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers won back after more than 90 days, so that campaigns can be measured."""
    base = new_output_dir(spark, "stream_win_backs")
    source, pattern = delivery_source(spark, data_dir)
    run_purchase_stream(spark, source, f"{base}/purchases", f"{base}/checkpoint", pattern)
    return win_backs(PurchaseLog(spark, f"{base}/purchases").purchases())


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

STREAM_WIN_BACKS_SQL = (
    CLEAN_LINES_SQL
    + f""",
purchases AS (
  SELECT customer_id, invoice, min(invoice_ts) AS purchase_ts, {money_sum_sql('line_total')} AS spend
  FROM clean GROUP BY customer_id, invoice HAVING min(invoice_ts) IS NOT NULL
),
ordered AS (
  SELECT *, lag(purchase_ts) OVER (PARTITION BY customer_id ORDER BY purchase_ts, invoice) AS previous_ts FROM purchases
)
SELECT customer_id, invoice, purchase_ts, previous_ts, datesub('day', previous_ts, purchase_ts) AS days_inactive, spend
FROM ordered WHERE datesub('day', previous_ts, purchase_ts) > 90"""
)
