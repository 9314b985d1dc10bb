import math

import numpy as np
import pytest

from basketlens.operators import pca, reports, splits
from basketlens.operators import segmentation as seg
from basketlens.schema import SEGMENT_NAMES

# A five-segment profile with known answers: cluster means of recency,
# frequency, monetary value, mean churn probability and segment name.
STORED_PROFILE = [
    (0, 291.61, 3.8, 1415.52, 0.59, "At Risk"),
    (1, 18.17, 32.76, 21171.5, 0.06, "Champions"),
    (2, 48.94, 9.1, 3721.82, 0.23, "Core Customers"),
    (3, 418.68, 1.25, 263.81, 0.77, "Low Value"),
    (4, 32.7, 2.5, 688.3, 0.53, "New Customers"),
]


@pytest.fixture(scope="module")
def profile(spark):
    return spark.createDataFrame(
        [(c, 100, r, f, m) for c, r, f, m, _, _ in STORED_PROFILE],
        "cluster int, customers bigint, avg_recency double, avg_frequency double, avg_monetary double",
    )


def test_ranks_and_names_from_the_stored_profile(profile):
    ranked = {r["cluster"]: r for r in seg.rank_clusters(profile).collect()}
    assert [ranked[c]["composite"] for c in range(5)] == [8.0, 15.0, 11.0, 3.0, 8.0]
    names = {r["cluster"]: r["segment"] for r in seg.name_segments(seg.rank_clusters(profile)).collect()}
    assert names == {c: name for c, *_, name in STORED_PROFILE}


def test_average_ranks_share_ties(spark):
    tied = spark.createDataFrame(
        [(0, 1, 5.0, 1.0, 1.0), (1, 1, 5.0, 2.0, 2.0), (2, 1, 1.0, 3.0, 3.0)],
        "cluster int, customers bigint, avg_recency double, avg_frequency double, avg_monetary double",
    )
    ranks = {r["cluster"]: r["recency_rank"] for r in seg.rank_clusters(tied).collect()}
    assert ranks == {0: 1.5, 1: 1.5, 2: 3.0}


def test_naming_needs_five_clusters(spark, profile):
    with pytest.raises(seg.SegmentNamingError):
        seg.name_segments(seg.rank_clusters(profile.where("cluster < 4")))


def test_recommendations_from_the_stored_profile(spark):
    report = spark.createDataFrame(
        [(name, m, churn) for _, _, _, m, churn, name in STORED_PROFILE],
        "segment string, avg_spend double, avg_churn_prob double",
    )
    rec = {r["segment"]: r for r in reports.segment_recommendations(report).collect()}
    assert [rec[n]["risk_level"] for _, *_, n in STORED_PROFILE] == ["high", "low", "low", "high", "high"]
    assert [n for n in rec if rec[n]["high_value"]] == ["Champions"]
    assert rec["At Risk"]["extra_action"] == "win_back" and rec["Champions"]["extra_action"] is None


def test_pca_matches_eigendecomposition(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(500, 3))
    x = base @ np.array([[1.0, 0.6, 0.2], [0.0, 1.0, 0.5], [0.0, 0.0, 1.0]])
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    df = spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(x)], "customer_id long, a double, b double, c double")
    out = pca.pca_projection(df, "customer_id", ["a", "b", "c"]).orderBy("customer_id").collect()
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    order = np.argsort(vals)[::-1]
    top = vecs[:, order[0]]
    top = top if top[np.argmax(np.abs(top))] > 0 else -top
    pc1 = np.array([r["pc1"] for r in out])
    assert np.allclose(pc1, x @ top, atol=1e-8)
    assert out[0]["explained_1"] == pytest.approx(vals[order[0]] / vals.sum())
    assert abs(pc1.mean()) < 1e-9 and abs(np.corrcoef(pc1, [r["pc2"] for r in out])[0, 1]) < 1e-8


@pytest.fixture(scope="module")
def labelled(spark):
    return spark.createDataFrame([(i, i % 7 == 0) for i in range(1, 1001)], "customer_id long, is_churned boolean")


def test_stratified_split_quotas_and_stability(labelled):
    a = splits.stratified_split(labelled.repartition(1), "customer_id", "is_churned")
    b = splits.stratified_split(labelled.repartition(9), "customer_id", "is_churned")
    ta = {r["customer_id"] for r in a.where("is_test").collect()}
    assert ta == {r["customer_id"] for r in b.where("is_test").collect()}
    assert len(ta) == math.ceil(0.2 * 1000)
    churned = {r["customer_id"] for r in labelled.where("is_churned").collect()}
    assert abs(len(ta & churned) - 0.2 * len(churned)) < 1


def test_quota_rounding():
    assert sum(splits.stratum_quotas({False: 3, True: 3}, 0.2).values()) == 2
    q = splits.stratum_quotas({"a": 7, "b": 11, "c": 5}, 0.2)
    assert sum(q.values()) == math.ceil(0.2 * 23)
    assert all(abs(q[k] - 0.2 * n) < 1 for k, n in {"a": 7, "b": 11, "c": 5}.items())


def test_random_and_temporal_splits(spark, labelled):
    r = splits.random_split(labelled.select("customer_id"), "customer_id")
    assert r.where("is_test").count() == 200
    df = spark.createDataFrame([(i, float(1000 - i) if i % 10 else None) for i in range(50)], "customer_id long, t double")
    t = {x["customer_id"]: x for x in splits.temporal_split(df, "customer_id", "t").collect()}
    assert sum(1 for x in t.values() if x["is_test"]) == 50 - math.floor(0.8 * 50)
    assert t[49]["position"] == 0
    assert all(t[i]["is_test"] for i in range(0, 50, 10))


def test_folds_are_balanced_within_class(labelled):
    folds = splits.assign_folds(labelled, "customer_id", "is_churned", 5)
    sizes = folds.groupBy("is_churned", "fold").count().collect()
    for cls in (True, False):
        counts = [r["count"] for r in sizes if r["is_churned"] == cls]
        assert len(counts) == 5 and max(counts) - min(counts) <= 1


def test_segment_names_are_the_five():
    assert sorted(SEGMENT_NAMES) == ["At Risk", "Champions", "Core Customers", "Low Value", "New Customers"]


def test_country_segment_mix_keeps_totals(spark):
    # Made-up lines: customer 1 buys in two countries and holds most lines.
    lines = [(1, "UK", 10.0)] * 50 + [(1, "France", 5.0), (2, "UK", 7.0), (3, "France", 1.0)]
    clean = spark.createDataFrame(lines, "customer_id long, country string, line_total double")
    segs = spark.createDataFrame([(1, "Champions"), (2, "At Risk"), (3, "At Risk")], "customer_id long, segment string")
    mix = {(r["country"], r["segment"]): r for r in reports.country_segment_mix(clean, segs).collect()}
    assert mix[("UK", "Champions")]["revenue"] == 500.0 and mix[("France", "Champions")]["customers"] == 1
    assert mix[("France", "At Risk")]["revenue"] == 1.0
    assert sum(r["revenue"] for r in mix.values()) == pytest.approx(513.0)
    uk = [r["revenue_share_pct"] for (c, _), r in mix.items() if c == "UK"]
    assert sum(uk) == pytest.approx(100.0)


def test_naming_when_every_cluster_ties(spark):
    tied = spark.createDataFrame(
        [(c, 10, 50.0, 3.0, 900.0) for c in range(5)],
        "cluster int, customers bigint, avg_recency double, avg_frequency double, avg_monetary double",
    )
    names = {r["cluster"]: r["segment"] for r in seg.name_segments(seg.rank_clusters(tied)).collect()}
    assert names == {0: "Champions", 1: "Low Value", 2: "At Risk", 3: "New Customers", 4: "Core Customers"}
