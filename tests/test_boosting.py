"""Boosted trees of few rows take no jobs of their own, and rows dealt over several tasks give the same trees."""

from __future__ import annotations

import numpy as np
import pytest

from basketlens.operators import boosting
from basketlens.operators.boosting import TreeParams, fit_trees


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(7)
    a, b = rng.integers(0, 40, 900), rng.normal(size=900).round(3)
    y = (a > 20) ^ (b > 0.5)
    return spark.createDataFrame([(float(i), float(j), bool(k)) for i, j, k in zip(a, b, y)], "a double, b double, y boolean").persist()


def test_more_trees_take_no_more_jobs(spark, rows):
    jobs = []
    for trees in (2, 30):
        spark.sparkContext.setJobGroup(f"trees-{trees}", "boosting")
        try:
            fit_trees(rows, ["a", "b"], "y", True, TreeParams(trees=trees, depth=3))
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"trees-{trees}")))
    assert 0 < jobs[1] < jobs[0] + 5


def test_trees_are_the_same_in_one_task_and_in_several(spark, rows, monkeypatch):
    params = TreeParams(trees=12, depth=3, learning_rate=0.2, row_fraction=0.8)
    alone = fit_trees(rows, ["a", "b"], "y", True, params)
    monkeypatch.setattr(boosting, "ROWS_PER_TASK", 500)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    spread = fit_trees(rows, ["a", "b"], "y", True, params)
    values = [np.array([r[c] for r in rows.collect()], float) for c in ("a", "b", "y")]
    np.testing.assert_allclose(alone.raw(values[:2]), spread.raw(values[:2]), rtol=1e-6)
    assert ((alone.raw(values[:2]) > 0) == values[2]).mean() > 0.95


def test_one_split_separates_two_values_and_counts_equal_rows(spark):
    rows = spark.createDataFrame([(1.0, 10.0)] * 3 + [(2.0, 40.0), (2.0, 60.0), (3.0, None)], "x double, y double")
    tree = fit_trees(rows, ["x"], "y", False, TreeParams(trees=1, depth=1))
    assert tree.threshold.tolist() == [[1.5]]
    assert tree.value.tolist() == [[10.0, 50.0]]
    assert tree.gain.tolist() == [[pytest.approx(3 * 10**2 + 2 * 50**2 - 130**2 / 5)]]


def _jobs_and_trees(spark, rows, columns, classes, params, name):
    spark.sparkContext.setJobGroup(name, "boosting")
    try:
        trees = fit_trees(rows, columns, "y", classes, params)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(name)), trees


@pytest.mark.parametrize("classes", [True, False])
def test_many_rows_take_few_jobs_and_give_the_trees_of_all_rows(spark, classes, monkeypatch):
    rng = np.random.default_rng(5)
    x = rng.random((30_000, 2))
    y = (x[:, 0] > 0.4).astype(float) if classes else 10 * x[:, 0] + rng.random(30_000)
    rows = spark.createDataFrame(np.column_stack([x, y]), ["a", "b", "y"]).persist()
    params = TreeParams(trees=12, depth=3, learning_rate=0.2, max_bins=32)
    jobs, merged = _jobs_and_trees(spark, rows, ["a", "b"], classes, params, f"merged-{classes}")
    monkeypatch.setattr(boosting, "MERGED_FROM", 100_000)
    _, each = _jobs_and_trees(spark, rows, ["a", "b"], classes, params, f"each-{classes}")
    assert jobs < 20
    np.testing.assert_array_equal(merged.threshold, each.threshold)
    np.testing.assert_allclose(merged.value, each.value, rtol=1e-9, atol=1e-12)


def test_a_level_starts_from_the_nodes_of_the_level_above():
    grown = boosting._Grown(1, 2)
    share = boosting._Share(np.array([[0, 1, 2, 3]], np.int16), np.zeros(4), np.ones(4), np.arange(4, dtype=np.uint64), np.zeros(4))
    grown.cut[0] = [1, 0, 2]
    assert share.node(grown, 0, 1).tolist() == [0, 0, 1, 1]
    grown.cut[0, 0] = 9  # seen only by who walks down from the root again
    assert share.node(grown, 0, 2).tolist() == [0, 1, 2, 3]
