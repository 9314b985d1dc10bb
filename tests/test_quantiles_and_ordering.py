import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from basketlens.operators.ordering import with_positions, with_running_totals
from basketlens.operators.quantiles import approx_quantiles, exact_quantiles, exact_quantiles_long, to_long


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    values = np.concatenate([rng.integers(0, 50, 3000), rng.normal(100, 30, 2000).round(2), [12.0] * 1500])
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = {
        r["p"]: r["quantile"]
        for r in exact_quantiles_long(to_long(df, ["x"]), probs).collect()
    }
    for p in probs:
        assert got[p] == pytest.approx(float(np.quantile(values, p)), rel=1e-12, abs=1e-12)


def test_exact_quantiles_ignore_nulls(spark):
    df = spark.createDataFrame([(1.0,), (None,), (2.0,), (4.0,), (10.0,)], "x double")
    got = {r["p"]: r["quantile"] for r in exact_quantiles(df, ["x"], [0.25, 0.75]).collect()}
    assert got == {0.25: 1.75, 0.75: 5.5}


def test_approx_quantiles_within_rank_error(spark):
    values = np.arange(100_000, dtype=float)
    df = spark.createDataFrame([(float(v),) for v in values], "x double").repartition(6)
    got = {r["p"]: r["quantile"] for r in approx_quantiles(df, ["x"], [0.25, 0.75], 0.001).collect()}
    assert abs(got[0.25] - 25_000) <= 100
    assert abs(got[0.75] - 75_000) <= 100


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(-50, 50), min_size=1, max_size=300), st.integers(1, 9))
def test_running_totals_match_cumsum(spark, xs, parts):
    df = spark.createDataFrame([(i, float(x)) for i, x in enumerate(xs)], "id long, x double").repartition(parts)
    out = with_running_totals(df, [("x", True), ("id", True)], {"s": F.col("x"), "n": F.lit(1)}, buckets=4)
    rows = sorted(out.collect(), key=lambda r: (r["x"], r["id"]))
    running = 0.0
    for pos, r in enumerate(rows):
        assert r["n_before"] == pos
        assert r["s_before"] == pytest.approx(running)
        running += r["x"]


def test_positions_restart_per_group_and_ignore_partitioning(spark):
    df = spark.createDataFrame([(i, i % 3, float((i * 37) % 101)) for i in range(500)], "id long, g int, v double")
    a = {r["id"]: r["position"] for r in with_positions(df.repartition(1), [("v", False), ("id", True)], ["g"]).collect()}
    b = {r["id"]: r["position"] for r in with_positions(df.repartition(9), [("v", False), ("id", True)], ["g"]).collect()}
    assert a == b
    for g in range(3):
        members = sorted((-(i * 37 % 101), i) for i in range(500) if i % 3 == g)
        assert [a[i] for _, i in members] == list(range(len(members)))


def test_a_heavy_value_is_spread_and_positions_stay_exact(spark):
    from basketlens.operators.ordering import SUB_COL, with_bucket

    # A third of the rows share one score; ids break the ties.
    rows = [(i, 5.0 if i % 3 == 0 else float(i % 97)) for i in range(6000)]
    df = spark.createDataFrame(rows, "id long, s double").repartition(5)
    buckets = with_bucket(df, [("s", False), ("id", True)], buckets=8)
    subs = buckets.where("s = 5.0").select(SUB_COL).distinct().count()
    assert subs > 3
    pos = {r["id"]: r["position"] for r in with_positions(df, [("s", False), ("id", True)], buckets=8).collect()}
    want = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert [pos[i] for i, _ in want] == list(range(len(rows)))
