"""End-to-end segmentation on the smallest tables: the laws its outputs must keep.

A preset with few trees keeps the test quick; the laws do not depend on
the tree count.
"""

from __future__ import annotations

import dataclasses
import datetime
import os

import pytest
from pyspark.sql import functions as F

from basketlens.operators import reports
from basketlens.operators.models import TreeParams
from basketlens.plans import campaigns, segments
from basketlens.plans.modeling import feature_table
from basketlens.plans.presets import NOTEBOOK
from basketlens.schema import SEGMENT_NAMES
from basketlens.sources import read_csv_export, write_csv_folder

QUICK = dataclasses.replace(
    NOTEBOOK,
    name="quick",
    churn_params=TreeParams(trees=10, depth=3, learning_rate=0.3),
    ltv_params=TreeParams(trees=10, depth=3, learning_rate=0.3),
)


@pytest.fixture(scope="module")
def segmented(spark, small_dir):
    path = segments.segment_table_path(spark, small_dir, k=5, n_init=3, preset=QUICK)
    return spark.read.parquet(f"{path}/customers")


def test_every_customer_gets_one_of_five_segments(spark, small_dir, segmented):
    feats = feature_table(spark, small_dir, QUICK)
    assert segmented.count() == feats.count()
    assert segmented.select("customer_id").distinct().count() == feats.count()
    names = {r["segment"] for r in segmented.select("segment").distinct().collect()}
    assert names == set(SEGMENT_NAMES)
    mapping = segmented.groupBy("cluster").agg(F.count_distinct("segment").alias("n")).collect()
    assert len(mapping) == 5 and all(r["n"] == 1 for r in mapping)
    lo, hi = segmented.agg(F.min("churn_prob"), F.max("churn_prob")).first()
    assert 0.0 <= lo <= hi <= 1.0


def test_report_and_export_laws(spark, small_dir, scratch, segmented):
    report = reports.segment_report(segmented).collect()
    feats = feature_table(spark, small_dir, QUICK)
    assert sum(r["customers"] for r in report) == feats.count()
    spend = feats.agg(F.sum("total_spend")).first()[0]
    assert sum(r["total_revenue"] for r in report) == pytest.approx(spend, abs=0.01 * len(report))
    assert sum(r["revenue_share_pct"] for r in report) == pytest.approx(100.0, abs=0.05 * len(report))
    assert sum(r["customer_share_pct"] for r in report) == pytest.approx(100.0, abs=0.05 * len(report))

    rows = reports.customer_export(segmented)
    folder = os.path.join(scratch, "export")
    write_csv_folder(rows, folder)
    back = read_csv_export(spark, folder, segments.EXPORT_SCHEMA)
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0


def test_kmeans_segments_is_a_fixed_point(spark, small_dir):
    import numpy as np

    from basketlens.operators import segmentation as seg

    z = segments.standardized_rfm(spark, small_dir)
    labels = segments.kmeans_segments(spark, small_dir, n_init=3)
    joined = z.join(labels, "customer_id").toPandas()
    assert len(joined) == z.count() and sorted(joined["cluster"].unique()) == [0, 1, 2, 3, 4]
    cols = seg.RFM_Z_COLUMNS
    means = joined.groupby("cluster")[cols].mean()
    assert list(means["monetary_z"]) == sorted(means["monetary_z"])
    pts = joined[cols].to_numpy()
    d = ((pts[:, None, :] - means.to_numpy()[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(pts)), joined["cluster"].to_numpy()]
    assert np.all(own <= d.min(axis=1) + 1e-9)


def test_select_k_flags_one_best_each(spark, small_dir):
    rows = segments.select_k(spark, small_dir, n_init=2).orderBy("k").collect()
    assert [r["k"] for r in rows] == list(range(2, 11))
    assert sum(r["best_by_silhouette"] for r in rows) == 1 and sum(r["best_by_db"] for r in rows) == 1
    best = max(rows, key=lambda r: (r["silhouette"], -r["k"]))
    assert best["best_by_silhouette"]
    assert all(-1.0 <= r["silhouette"] <= 1.0 and r["inertia"] > 0 for r in rows)


def test_model_jobs_keep_their_laws(spark, small_dir):
    import math

    from basketlens.plans import modeling

    churn = modeling.churn_model(spark, small_dir, QUICK)
    n = feature_table(spark, small_dir, QUICK).count()
    m = churn.metrics
    assert m["test_rows"] == math.ceil(0.2 * n) and m["train_rows"] + m["test_rows"] == n
    assert 0.0 <= m["test_auc"] <= 1.0 and 0.0 <= m["accuracy"] <= 1.0
    ltv = modeling.ltv_model(spark, small_dir, QUICK)
    rows = modeling.ltv_rows(feature_table(spark, small_dir, QUICK)).count()
    assert ltv.metrics["train_rows"] == math.floor(0.8 * rows)
    imp = dict(ltv.importances())
    assert sum(imp.values()) == pytest.approx(1.0) and min(imp.values()) >= 0.0


def test_moves_between_segments_add_up(spark, small_dir):
    moves = segments.segment_migration(spark, small_dir, preset=QUICK).collect()
    now = segments.segmented_customers(spark, small_dir, QUICK).where("last_purchase is not null")
    latest = now.agg(F.max("last_purchase")).first()[0]
    for name in SEGMENT_NAMES:
        assert sum(r["customers"] for r in moves if r["segment_now"] == name) == now.where(F.col("segment") == name).count()
    new = now.where(F.col("first_purchase") > F.lit(latest - datetime.timedelta(days=90))).count()
    assert sum(r["customers"] for r in moves if r["segment_then"] == "Not yet a customer") == new
    # Over no time at all nobody moves.
    assert all(r["segment_then"] == r["segment_now"] for r in segments.segment_migration(spark, small_dir, 0, QUICK).collect())


def test_every_segmented_customer_gets_one_campaign_by_risk(spark, small_dir):
    lists = campaigns.plan_campaigns(spark, small_dir, QUICK, QUICK.ltv_params).toPandas()
    customers = segments.segmented_customers(spark, small_dir, QUICK)
    by_risk = lists[lists["campaign"].isin(["retention", "loyalty", "cross_sell"])]
    assert sorted(by_risk["customer_id"]) == sorted(r[0] for r in customers.select("customer_id").collect())
    own = lists.sort_values("campaign").groupby(["segment", "customer_id"])["campaign"].agg(tuple).reset_index()
    assert own.groupby("segment")["campaign"].nunique().eq(1).all()
    for _, rows in lists.groupby("campaign"):
        ranked = rows.sort_values("priority")
        assert list(ranked["priority"]) == list(range(1, len(rows) + 1))
        want = rows.sort_values(["forecast_spend", "customer_id"], ascending=[False, True], na_position="last")
        assert list(ranked["customer_id"]) == list(want["customer_id"])
    assert lists["offer_1"].notna().any()
