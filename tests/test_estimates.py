"""Estimating jobs stay within their stated error of the exact answers."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketlens.functions import month_start
from basketlens.plans import transactions


@pytest.fixture(scope="module")
def mid_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_approximate_fences_fall_in_the_rank_band(spark, mid_dir):
    clean = transactions.load_clean(spark, mid_dir).select("quantity", "line_total").toPandas()
    got = {r["measure"]: r for r in transactions.approx_outlier_fences(spark, mid_dir).collect()}
    for measure in ("quantity", "line_total"):
        values = np.sort(clean[measure].to_numpy(float))
        n = len(values)
        for col, p in (("q1", 0.25), ("q3", 0.75)):
            q = got[measure][col]
            below, through = np.searchsorted(values, q, "left"), np.searchsorted(values, q, "right")
            assert q in values
            # Some rank the value occupies lies within 0.001 n of the target rank.
            assert below - 0.001 * n <= p * n <= through + 0.001 * n
        r = got[measure]
        assert r["iqr"] == pytest.approx(r["q3"] - r["q1"])
        assert r["lower"] == pytest.approx(r["q1"] - 1.5 * r["iqr"])


def test_monthly_distinct_estimates_within_five_percent(spark, mid_dir):
    clean = transactions.load_clean(spark, mid_dir).where(F.col("invoice_ts").isNotNull())
    exact = {
        r["month"]: r
        for r in clean.groupBy(month_start(F.col("invoice_ts")).alias("month"))
        .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("customer_id").alias("c"), F.count_distinct("stock_code").alias("p"))
        .collect()
    }
    got = transactions.approx_dataset_overview(spark, mid_dir).collect()
    assert {r["month"] for r in got} == set(exact)
    for r in got:
        e = exact[r["month"]]
        assert r["lines"] == e["lines"]
        assert abs(r["customers_approx"] - e["c"]) <= 0.05 * e["c"]
        assert abs(r["products_approx"] - e["p"]) <= 0.05 * e["p"]
