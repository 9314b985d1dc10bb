"""Replaced files, tables written as folders, customers without a dated purchase, other time zones."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from basketlens.functions import money_sum, parse_invoice_ts, round_half_even
from basketlens.operators import splits
from basketlens.plans import revenue, transactions
from basketlens.streaming import incremental


def test_a_replaced_export_gives_new_results(spark, small_dir, scratch):
    lines = spark.read.parquet(os.path.join(small_dir, "invoice_lines.parquet"))
    path = os.path.join(scratch, "invoice_lines.parquet")
    lines.write.parquet(path)
    before = revenue.revenue_summary(spark, scratch).first()["total_revenue"]
    lines.write.mode("append").parquet(path)
    after = revenue.revenue_summary(spark, scratch).first()["total_revenue"]
    assert abs(after - 2 * before) < 0.01


def test_streams_read_a_table_written_as_a_folder(spark, small_dir, scratch):
    lines = spark.read.parquet(os.path.join(small_dir, "invoice_lines.parquet"))
    lines.repartition(3).write.parquet(os.path.join(scratch, "invoice_lines.parquet"))
    streamed = incremental.stream_clean_transactions(spark, scratch).count()
    assert streamed == transactions.clean_transactions(spark, scratch).count() > 0
    monthly = {r["month"]: r["revenue"] for r in incremental.stream_monthly_revenue(spark, scratch).collect()}
    assert monthly == {r["month"]: r["revenue"] for r in revenue.monthly_revenue(spark, scratch).collect()}


def test_customers_without_a_label_are_split_too(spark):
    rows = [(i, None if i % 10 == 0 else i % 2 == 0) for i in range(40)]
    df = spark.createDataFrame(rows, "customer_id long, is_churned boolean")
    out = splits.stratified_split(df, "customer_id", "is_churned").collect()
    assert len(out) == 40 and sum(r["is_test"] for r in out) == 8
    assert len(splits.assign_folds(df, "customer_id", "is_churned").collect()) == 40


def test_small_amounts_add_up_and_rounding_happens_once(spark):
    assert abs(spark.range(1000).select(money_sum(F.lit(0.00004))).first()[0] - 0.04) < 1e-12
    assert spark.range(1).select(round_half_even(F.lit(0.1250000004), 2)).first()[0] == 0.13


def test_times_do_not_depend_on_the_session_zone(spark):
    text = spark.createDataFrame([("2022-03-13 02:30:00",)], "t string")  # skipped by the clocks of New York
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = text.select(parse_invoice_ts(F.col("t")).cast("string")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == "2022-03-13 02:30:00"
