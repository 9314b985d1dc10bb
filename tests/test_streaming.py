"""Streams and delivery merges: restarts neither lose nor repeat lines."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from basketlens.operators import cleaning, customers, revenue
from basketlens.plans.transactions import load_transactions
from basketlens.sources import to_transactions
from basketlens.streaming import incremental
from basketlens.streaming.state import CustomerState
from tests.frames import differences


def _deliver(src: str, dest: str, parts: int) -> list[str]:
    """Split a table into ``parts`` delivery files (written later, one wave at a time)."""
    table = pq.read_table(src)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dest, f"invoice_lines_{i:03d}.parquet")
        paths.append((path, table.slice(i * size, size)))
    return paths


@pytest.fixture()
def waves(small_dir, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    files = _deliver(os.path.join(small_dir, "invoice_lines.parquet"), landing, 4)

    def arrive(which):
        for i in which:
            path, part = files[i]
            pq.write_table(part, path)

    return landing, arrive


def test_clean_stream_resumes_without_loss_or_repeats(spark, small_dir, scratch, waves):
    landing, arrive = waves
    out, ckpt = os.path.join(scratch, "clean"), os.path.join(scratch, "ckpt")
    arrive([0, 1])
    incremental.run_clean_stream(spark, landing, out, ckpt)
    first = spark.read.parquet(out).count()
    arrive([2, 3])
    incremental.run_clean_stream(spark, landing, out, ckpt)
    incremental.run_clean_stream(spark, landing, out, ckpt)
    got = spark.read.parquet(out)
    batch = cleaning.clean_lines(load_transactions(spark, small_dir)).transform(cleaning.with_calendar_parts)
    want = batch.select(*incremental.STREAM_COLUMNS)
    assert 0 < first < got.count()
    assert differences(got.toPandas(), want.toPandas()) == []


def test_monthly_stream_counts_late_lines_once(spark, small_dir, scratch, waves):
    landing, arrive = waves
    out, ckpt = os.path.join(scratch, "monthly"), os.path.join(scratch, "ckpt")
    arrive([0, 2])
    incremental.run_monthly_revenue_stream(spark, landing, out, ckpt)
    arrive([1, 3])
    incremental.run_monthly_revenue_stream(spark, landing, out, ckpt)
    got = spark.read.parquet(out).toPandas()
    want = revenue.monthly_revenue(cleaning.clean_lines(load_transactions(spark, small_dir))).toPandas()
    assert differences(got, want) == []


def test_customer_activity_stream_and_replayed_batches(spark, small_dir, scratch, waves):
    landing, arrive = waves
    state_dir, ckpt = os.path.join(scratch, "state"), os.path.join(scratch, "ckpt")
    arrive([0])
    incremental.run_customer_activity_stream(spark, landing, state_dir, ckpt)
    arrive([1, 2, 3])
    incremental.run_customer_activity_stream(spark, landing, state_dir, ckpt)
    state = CustomerState(spark, state_dir)
    version = state.version()
    # A batch replayed after a restart carries an id already in the ledger.
    assert state.apply("batch-0", spark.createDataFrame([], "customer_id bigint, invoice string, line_total double, quantity double, invoice_ts timestamp_ntz")) is False
    assert state.version() == version
    clean = cleaning.clean_lines(load_transactions(spark, small_dir))
    want = customers.customer_aggregates(clean).join(
        clean.groupBy("customer_id").agg(F.count(F.lit(1)).alias("lines")), "customer_id"
    ).select("customer_id", "lines", "num_transactions", "total_spend", "total_items", "first_purchase", "last_purchase")
    assert differences(state.activity().toPandas(), want.toPandas()) == []


def test_delivery_merge_equals_customer_table_over_both_deliveries(spark, small_dir, scratch):
    state_dir = os.path.join(scratch, "customers")
    text = load_transactions(spark, small_dir, "invoice_lines")
    typed = load_transactions(spark, small_dir, "invoice_typed")
    assert incremental.apply_delivery(spark, state_dir, "text", text)
    assert incremental.apply_delivery(spark, state_dir, "typed", typed)
    assert not incremental.apply_delivery(spark, state_dir, "typed", typed)
    merged = CustomerState(spark, state_dir).customer_table()
    both = cleaning.clean_lines(text.unionByName(typed))
    want = customers.customer_table(both)
    assert differences(merged.toPandas(), want.toPandas()) == []


def test_typed_dialect_reads_like_the_text_dialect(spark):
    rows = [("1", "A", "X", 2, None, float("nan"), float("nan"), "UK"), ("2", "B", "Y", 3, None, 1.5, 12.9, "UK")]
    df = spark.createDataFrame(
        rows,
        "Invoice string, StockCode string, Description string, Quantity bigint, InvoiceDate timestamp, "
        "Price double, Customer_ID double, Country string",
    ).withColumnRenamed("Customer_ID", "CustomerID")
    got = to_transactions(df).orderBy("invoice").collect()
    assert got[0]["price"] is None and got[0]["customer_id"] is None
    assert got[1]["customer_id"] == 12 and got[1]["quantity"] == 3.0
