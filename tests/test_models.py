"""Model invariants on planted data.

The rows are made up for the test: churn is a threshold on lifetime days,
and future value is proportional to spend. Fewer trees than the production
default keep the test quick; the invariants do not depend on the count.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketlens.operators import models, splits
from basketlens.operators.evaluation import roc_auc

FAST = models.TreeParams(trees=20, depth=3, learning_rate=0.3)


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(4)
    n = 600
    life = rng.integers(0, 700, n)
    spend = rng.gamma(2.0, 500.0, n).round(2)
    tx = rng.integers(1, 30, n)
    rows = []
    for i in range(n):
        missing = i % 50 == 0
        rows.append(
            (
                int(i + 1),
                None if missing else int(tx[i]),
                float(spend[i]),
                int(life[i]),
                bool(life[i] < 200),
                float(spend[i]) * 0.3,
            )
        )
    return spark.createDataFrame(
        rows,
        "customer_id long, num_transactions long, total_spend double, customer_lifetime_days long, "
        "is_churned boolean, future_ltv double",
    ).persist()


def test_medians_fill_missing_values(spark, planted):
    med = models.fit_medians(planted)
    values = sorted(r["num_transactions"] for r in planted.collect() if r["num_transactions"] is not None)
    assert med["num_transactions"] == pytest.approx(float(np.median(values)))
    filled = models.fill_medians(planted, med, count_col="imputed")
    assert filled.where(F.col("num_transactions").isNull()).count() == 0
    assert filled.agg(F.sum("imputed")).first()[0] == planted.where(F.col("num_transactions").isNull()).count()


def test_churn_model_learns_a_threshold(spark, planted):
    split = splits.stratified_split(planted.select("customer_id", "is_churned"), "customer_id", "is_churned")
    fitted = models.train_churn(planted, split, FAST)
    assert fitted.metrics["test_auc"] > 0.95
    scored = fitted.score(planted, "churn_prob")
    lo, hi = scored.agg(F.min("churn_prob"), F.max("churn_prob")).first()
    assert 0.0 <= lo <= hi <= 1.0
    assert scored.columns == planted.columns + ["churn_prob"]
    imp = dict(fitted.importances())
    assert sum(imp.values()) == pytest.approx(1.0)
    assert max(imp, key=imp.get) == "customer_lifetime_days"
    assert roc_auc(scored, "is_churned", "churn_prob").first()["auc"] > 0.95


def test_ltv_model_fits_proportional_value(spark, planted):
    split = splits.random_split(planted.select("customer_id"), "customer_id")
    fitted = models.train_ltv(planted, split, FAST)
    assert fitted.metrics["r2"] > 0.9
    assert fitted.metrics["test_rows"] == 120
