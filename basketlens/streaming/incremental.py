"""Streaming and incremental jobs over deliveries of invoice lines.

Streams read delivery files with a declared schema (the text export's),
clean them with the same row-wise rules as the batch job, and record their
progress in a checkpoint folder, so a restarted query resumes after the
last committed batch. No watermark is set anywhere: late invoices (months
before their neighbours) must still count, so no lateness bound may drop
them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions import money_sum, month_start
from basketlens.operators import cleaning
from basketlens.plans.customers import CUSTOMER_TABLE_SQL
from basketlens.plans.transactions import CLEAN_LINES_SQL, load_transactions, money_sum_sql, nan_to_null_sql, table_path
from basketlens.schema import RAW_TEXT_SCHEMA
from basketlens.sources import new_output_dir, table_files, to_transactions
from basketlens.streaming.state import CustomerState

STREAM_COLUMNS = [
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "invoice_ts",
    "price",
    "customer_id",
    "country",
    "line_total",
    "year",
    "month",
    "day_of_week",
    "hour",
]


def read_delivery_stream(spark: SparkSession, source_dir: str, pattern: str = "invoice_lines*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Delivery files arriving in ``source_dir`` as a stream of raw text rows."""
    reader = spark.readStream.schema(RAW_TEXT_SCHEMA).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def delivery_source(spark: SparkSession, data_dir: str, name: str = "invoice_lines") -> tuple[str, str]:
    """Folder and file pattern to stream table ``name`` from, whether it is one file or a folder of parts."""
    path = table_path(data_dir, name)
    first = table_files(spark, path).first()
    if first is not None and first["path"].endswith(f"/{name}.parquet"):
        return data_dir, f"{name}*.parquet"
    return path, "*.parquet"


def clean_stream(raw: DataFrame) -> DataFrame:
    """Row-wise cleaning of a stream (no outlier flags: their fences need the whole table)."""
    return cleaning.clean_lines(to_transactions(raw)).transform(cleaning.with_calendar_parts).select(*STREAM_COLUMNS)


def run_clean_stream(spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str, pattern: str = "invoice_lines*.parquet") -> None:
    """Append clean lines of all available files to ``output_dir``; resumable, exactly once.

    The file sink commits each batch in its metadata log together with the
    checkpointed source offsets, so a restart neither skips nor repeats a file.
    """
    query = (
        clean_stream(read_delivery_stream(spark, source_dir, pattern))
        .writeStream.format("parquet")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the delivery stream of ``data_dir`` into an appended clean table and read it."""
    base = new_output_dir(spark, "stream_clean")
    source, pattern = delivery_source(spark, data_dir)
    run_clean_stream(spark, source, f"{base}/table", f"{base}/checkpoint", pattern)
    return spark.read.parquet(f"{base}/table")


def run_monthly_revenue_stream(spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str, pattern: str = "invoice_lines*.parquet") -> None:
    """Keep monthly revenue current: the month table is rewritten from state after each batch.

    The state holds one row per month (a bounded table), and the query
    runs in complete mode, so a late line adds to its own month whenever it
    arrives. Rewriting the whole month table per batch is idempotent, so a
    replayed batch leaves the same table.
    """
    lines = clean_stream(read_delivery_stream(spark, source_dir, pattern)).where(F.col("invoice_ts").isNotNull())
    monthly = lines.groupBy(month_start(F.col("invoice_ts")).alias("month")).agg(money_sum("line_total").alias("revenue"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output_dir)

    query = (
        monthly.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    base = new_output_dir(spark, "stream_monthly_revenue")
    source, pattern = delivery_source(spark, data_dir)
    run_monthly_revenue_stream(spark, source, f"{base}/table", f"{base}/checkpoint", pattern)
    return spark.read.parquet(f"{base}/table")


def run_customer_activity_stream(spark: SparkSession, source_dir: str, state_dir: str, checkpoint_dir: str, pattern: str = "invoice_lines*.parquet") -> None:
    """Merge each micro-batch into versioned per-customer state (see :class:`CustomerState`).

    Batch ids are recorded as delivery ids, so a batch replayed after a
    restart is skipped rather than counted twice.
    """
    state = CustomerState(spark, state_dir)
    lines = clean_stream(read_delivery_stream(spark, source_dir, pattern))

    def merge(batch: DataFrame, batch_id: int) -> None:
        state.apply(f"batch-{batch_id}", batch)

    query = (
        lines.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    base = new_output_dir(spark, "stream_customer_activity")
    source, pattern = delivery_source(spark, data_dir)
    run_customer_activity_stream(spark, source, f"{base}/state", f"{base}/checkpoint", pattern)
    return CustomerState(spark, f"{base}/state").activity()


def apply_delivery(spark: SparkSession, state_dir: str, delivery_id: str, transactions: DataFrame) -> bool:
    """Clean a typed delivery and merge it into the customer state; False if already applied."""
    return CustomerState(spark, state_dir).apply(delivery_id, cleaning.clean_lines(transactions))


def upsert_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer table from the text export, then merge the typed delivery into it.

    The typed delivery is applied twice to show that a repeat is a no-op.
    """
    state_dir = f"{new_output_dir(spark, 'customer_state')}"
    apply_delivery(spark, state_dir, "invoice_lines", load_transactions(spark, data_dir, "invoice_lines"))
    for _ in range(2):
        apply_delivery(spark, state_dir, "invoice_typed", load_transactions(spark, data_dir, "invoice_typed"))
    return CustomerState(spark, state_dir).customer_table()


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

STREAM_CLEAN_TRANSACTIONS_SQL = (
    CLEAN_LINES_SQL
    + """
SELECT invoice, stock_code, description, quantity, invoice_ts, price, customer_id, country, line_total,
       CAST(year(invoice_ts) AS INTEGER) AS year, CAST(month(invoice_ts) AS INTEGER) AS month,
       CAST(isodow(invoice_ts) - 1 AS INTEGER) AS day_of_week, CAST(hour(invoice_ts) AS INTEGER) AS hour
FROM clean"""
)

STREAM_CUSTOMER_ACTIVITY_SQL = (
    CLEAN_LINES_SQL
    + f"""
SELECT customer_id, count(*) AS lines, count(DISTINCT invoice) AS num_transactions, {money_sum_sql('line_total')} AS total_spend,
       sum(quantity) AS total_items, min(invoice_ts) AS first_purchase, max(invoice_ts) AS last_purchase
FROM clean GROUP BY customer_id"""
)

_TYPED_UNION = f"""
typed_lines AS (
  SELECT Invoice AS invoice, CAST(Quantity AS DOUBLE) AS quantity, CAST(InvoiceDate AS TIMESTAMP) AS invoice_ts,
         {nan_to_null_sql('Price')} AS price,
         CAST(trunc({nan_to_null_sql('Customer_ID')}) AS BIGINT) AS customer_id
  FROM invoice_typed
),
typed_clean AS (
  SELECT invoice, quantity, invoice_ts, price, customer_id, quantity * price AS line_total FROM typed_lines
  WHERE customer_id IS NOT NULL AND NOT coalesce(starts_with(invoice, 'C'), false) AND quantity > 0 AND price > 0
),
both_clean AS (
  SELECT invoice, quantity, invoice_ts, customer_id, line_total FROM clean
  UNION ALL SELECT invoice, quantity, invoice_ts, customer_id, line_total FROM typed_clean
)"""

UPSERT_CUSTOMER_FEATURES_SQL = CUSTOMER_TABLE_SQL.replace(
    "maxts AS (SELECT max(invoice_ts) AS max_ts FROM clean),",
    _TYPED_UNION + ",\nmaxts AS (SELECT max(invoice_ts) AS max_ts FROM both_clean),",
).replace("FROM clean GROUP BY customer_id", "FROM both_clean GROUP BY customer_id")
