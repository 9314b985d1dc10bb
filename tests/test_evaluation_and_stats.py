from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketlens.operators import evaluation, stats
from basketlens.operators import segmentation as seg
from basketlens.operators.histograms import histograms

GROUP_A = [1, 2, 2, 3, 4, 5, 6, 7, 8]
GROUP_B = [2, 5, 6, 8, 9, 10, 11, 12, 13]


@pytest.fixture(scope="module")
def scores(spark):
    rows = [(0, 0.1), (0, 0.4), (1, 0.4), (0, 0.5), (1, 0.8), (1, 0.9)]
    return spark.createDataFrame(
        [(i, bool(y), s) for i, (y, s) in enumerate(rows)], "id long, y boolean, s double"
    ).withColumn("pred", F.col("s") > 0.5)


def test_auc_counts_ties_half(scores):
    r = evaluation.roc_auc(scores, "y", "s").first()
    assert (r["positives"], r["negatives"]) == (3, 3)
    assert r["auc"] == pytest.approx(5 / 6)


def test_auc_is_null_for_one_class(spark):
    df = spark.createDataFrame([(True, 0.1), (True, 0.3)], "y boolean, s double")
    assert evaluation.roc_auc(df, "y", "s").first()["auc"] is None


def test_roc_curve_points(scores):
    pts = [(r["point"], r["fpr"], r["tpr"]) for r in evaluation.roc_curve(scores, "y", "s").orderBy("point").collect()]
    assert pts[0] == (0, 0.0, 0.0)
    assert pts[-1][1:] == (1.0, 1.0)
    assert [p[1:] for p in pts] == [(0.0, 0.0), (0.0, 1 / 3), (0.0, 2 / 3), (1 / 3, 2 / 3), (2 / 3, 1.0), (1.0, 1.0)]


def test_roc_curve_drops_collinear_points(spark):
    # Three single positives, then two single negatives: 0.8 and 0.6 repeat the next step.
    rows = [(1, 0.9), (1, 0.8), (1, 0.7), (0, 0.6), (0, 0.5)]
    df = spark.createDataFrame([(bool(y), s) for y, s in rows], "y boolean, s double")
    pts = [(r["threshold"], r["fpr"], r["tpr"]) for r in evaluation.roc_curve(df, "y", "s").orderBy("point").collect()]
    assert [p[0] for p in pts] == [None, 0.9, 0.7, 0.5]


def test_classification_report(scores):
    rep = {r["label"]: r for r in evaluation.classification_report(scores, "y", "pred").collect()}
    assert rep["accuracy"]["f1"] == pytest.approx(5 / 6)
    assert rep["Churned"]["precision"] == pytest.approx(1.0)
    assert rep["Churned"]["recall"] == pytest.approx(2 / 3)
    assert rep["Active"]["precision"] == pytest.approx(0.75)
    assert rep["Active"]["recall"] == pytest.approx(1.0)
    assert rep["macro avg"]["support"] == 6 and rep["accuracy"]["precision"] is None
    acc = evaluation.accuracy(scores, "y", "pred").first()
    assert (acc["customers"], acc["correct"]) == (6, 5)


def test_regression_metrics(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 2.0), (6.0, 6.0)], "y double, p double")
    r = evaluation.regression_metrics(df, "y", "p").first()
    assert r["r2"] == pytest.approx(6 / 7)
    assert r["mae"] == pytest.approx(0.5)
    assert r["mean_actual"] == pytest.approx(3.0)
    const = spark.createDataFrame([(2.0, 2.0), (2.0, 2.0)], "y double, p double")
    assert evaluation.regression_metrics(const, "y", "p").first()["r2"] == 1.0


@pytest.fixture(scope="module")
def two_groups(spark):
    rows = [(i, "a", float(v)) for i, v in enumerate(GROUP_A)] + [
        (100 + i, "b", float(v)) for i, v in enumerate(GROUP_B)
    ]
    return spark.createDataFrame(rows, "id long, g string, v double")


def test_mann_whitney(two_groups):
    r = stats.pairwise_mann_whitney(two_groups, "g", "v").first()
    assert (r["segment_a"], r["segment_b"], r["n_a"], r["n_b"]) == ("a", "b", 9, 9)
    assert r["u"] == pytest.approx(13.5)
    assert r["z"] == pytest.approx(2.348505, abs=1e-6)
    assert r["p_value"] == pytest.approx(0.018849, abs=1e-6)
    assert r["stars"] == "*"


def test_cohens_d(two_groups):
    r = stats.pairwise_cohens_d(two_groups, "g", "v").first()
    assert r["d"] == pytest.approx(-1.379995, abs=1e-6)
    assert r["effect"] == "large"


def test_cohens_d_single_row_group_is_zero(spark):
    df = spark.createDataFrame([(1, "a", 5.0), (2, "b", 1.0), (3, "b", 3.0)], "id long, g string, v double")
    assert stats.pairwise_cohens_d(df, "g", "v").first()["d"] == 0.0


def test_standardize_uses_population_std(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (4.0,), (6.0,)], "x double")
    scaler = seg.fit_scaler(df, ["x"])
    assert scaler.stds[0] == pytest.approx(2.384848, abs=1e-6)
    const = seg.standardize(spark.createDataFrame([(3.0,), (3.0,)], "x double"), ["x"]).collect()
    assert [r["x"] for r in const] == [0.0, 0.0]


def test_histogram_closes_last_bin(spark):
    df = spark.createDataFrame([(0.0,), (2.0,), (4.0,), (9.0,), (10.0,)], "x double")
    got = [r["count"] for r in histograms(df, ["x"], 5).orderBy("bin").collect()]
    assert got == [1, 1, 1, 0, 2]
    const = histograms(spark.createDataFrame([(3.0,), (3.0,)], "x double"), ["x"], 4).orderBy("bin").collect()
    assert const[0]["bin_low"] == 2.5 and const[-1]["bin_high"] == 3.5 and sum(r["count"] for r in const) == 2


def _numpy_bootstrap_means(values, reps, seed=0):
    rng = np.random.default_rng(seed)
    v = np.asarray(values)
    idx = rng.integers(0, len(v), size=(reps, len(v)))
    return v[idx].mean(axis=1)


def test_p_value_is_two_sided(spark):
    rows = [(i, "a", float(i)) for i in range(30)] + [(100 + i, "b", float(i) + 0.5) for i in range(30)]
    r = stats.pairwise_mann_whitney(spark.createDataFrame(rows, "id long, g string, v double"), "g", "v").first()
    assert r["p_value"] == pytest.approx(2 * (1 - NormalDist().cdf(r["z"])))
    same = spark.createDataFrame([(1, "a", 2.0), (2, "b", 2.0)], "id long, g string, v double")
    assert stats.pairwise_mann_whitney(same, "g", "v").first()["p_value"] == 1.0


def test_calibration_groups_are_equal_sized_and_ordered(spark):
    rng = np.random.default_rng(9)
    p = rng.random(1000).round(3)
    y = rng.random(1000) < p
    df = spark.createDataFrame([(i, bool(a), float(b)) for i, (a, b) in enumerate(zip(y, p))], "id long, y boolean, s double")
    rows = evaluation.calibration_by_quantile(df, "id", "y", "s", 10).orderBy("bin").collect()
    assert [r["customers"] for r in rows] == [100] * 10
    assert all(rows[i]["score_high"] <= rows[i + 1]["score_low"] for i in range(9))
    assert rows[-1]["observed_rate"] > rows[0]["observed_rate"]
