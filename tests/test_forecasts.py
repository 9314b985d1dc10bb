"""Forecasts on invented lines: nothing after the cutoff reaches a feature, and nobody's own outcome their backtest."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from basketlens.operators import models, splits
from basketlens.operators.customers import customer_features
from basketlens.plans import modeling
from basketlens.plans.transactions import load_clean

FAST = models.TreeParams(trees=5, depth=3, learning_rate=0.3)
END = datetime(2023, 12, 20, 12)


def _export(spark, lines, folder) -> str:
    rows = [(f"{i}", "10001", "CUP", "1", None if ts is None else str(ts), f"{price:.2f}", str(who), "UK") for i, (who, ts, price) in enumerate(lines)]
    names = "Invoice string, StockCode string, Description string, Quantity string, InvoiceDate string, Price string, CustomerID string, Country string"
    spark.createDataFrame(rows, names).write.parquet(f"{folder}/invoice_lines.parquet")
    return folder


@pytest.fixture(scope="module")
def lines():
    """Made-up purchases: customers with a low number buy every few days, others rarely; one has no dated line."""
    rng = random.Random(3)
    out = [(1, END, 5.0), (1000, None, 9.0), (1001, END - timedelta(days=3), 4.0)]
    for who in range(1, 160):
        moment = datetime(2022, 6, 1) + timedelta(days=rng.randrange(60))
        while moment < END:
            out.append((who, moment, 5.0 + who % 7))
            moment += timedelta(days=rng.randrange(5, 30) if who < 80 else rng.randrange(30, 300), seconds=rng.randrange(9999))
    return out


def test_customers_without_a_label_are_scored_but_never_trained_on(spark, lines):
    clean = spark.createDataFrame(
        [(w, f"{i}", 1.0, ts, p) for i, (w, ts, p) in enumerate(lines)],
        "customer_id long, invoice string, quantity double, invoice_ts timestamp_ntz, line_total double",
    )
    features = customer_features(clean).persist()
    assert features.where("is_churned is null").count() == 1
    fitted = models.train_churn(features, modeling.churn_split(features), FAST)
    assert fitted.metrics["train_rows"] + fitted.metrics["test_rows"] == features.count() - 1
    assert fitted.score(features, "p").where(F.col("p").isNull()).count() == 0
    folds = splits.assign_folds(features.select("customer_id", "is_churned"), "customer_id", "is_churned")
    assert folds.groupBy("fold").count().count() == 5
