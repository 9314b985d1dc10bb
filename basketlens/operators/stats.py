"""Comparing a value between groups: Mann-Whitney U and Cohen's d for every pair.

Groups are few (segments), values many. The U test needs pooled ranks for
each pair; instead of ranking each pair separately, the values are counted
once per (value, group) with one column per group, the running count of
each group below each value is taken with the bucketed helper, and every
pair's U and tie correction are sums over that one table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.operators.ordering import with_running_totals


def significance_stars(p: Column) -> Column:
    return (
        F.when(p < 0.001, F.lit("***"))
        .when(p < 0.01, F.lit("**"))
        .when(p < 0.05, F.lit("*"))
        .otherwise(F.lit("ns"))
    )


def group_names(df: DataFrame, group: str) -> list[str]:
    """Distinct group names in code-point order (a short list: segments)."""
    return sorted(r[0] for r in df.select(group).where(F.col(group).isNotNull()).distinct().collect())


def pairwise_mann_whitney(df: DataFrame, group: str, value: str) -> DataFrame:
    """Two-sided Mann-Whitney U (normal approximation, tie and continuity corrected) per pair.

    For a pair (a, b), a < b: u = sum over a's values of (b's values below +
    half of b's equal values), which equals a's rank sum minus n_a(n_a+1)/2.
    sigma^2 = n_a n_b / 12 (N + 1 - T / (N (N - 1))), T = sum of t^3 - t over
    pooled ties; z = (|u - n_a n_b / 2| - 0.5) / sigma; p = erfc(z / sqrt 2),
    capped at 1, and 1 when sigma = 0.
    """
    names = group_names(df, group)
    idx = {n: i for i, n in enumerate(names)}
    vals = df.where(F.col(value).isNotNull() & F.col(group).isNotNull())
    counts = vals.groupBy(F.col(value).cast("double").alias("v")).agg(
        *[F.count_if(F.col(group) == F.lit(n)).cast("double").alias(f"c{i}") for n, i in idx.items()]
    )
    ranked = with_running_totals(counts, [("v", True)], {f"c{i}": F.col(f"c{i}") for i in idx.values()})
    pairs = [(a, b) for a in names for b in names if a < b]
    aggs = []
    for a, b in pairs:
        ia, ib = idx[a], idx[b]
        ca, cb = F.col(f"c{ia}"), F.col(f"c{ib}")
        t = ca + cb
        aggs += [
            F.sum(ca * (F.col(f"c{ib}_before") + cb / 2.0)).alias(f"u_{ia}_{ib}"),
            F.sum(t * t * t - t).alias(f"t_{ia}_{ib}"),
            F.sum(ca).alias(f"na_{ia}_{ib}"),
            F.sum(cb).alias(f"nb_{ia}_{ib}"),
        ]
    if not pairs:
        return df.sparkSession.createDataFrame(
            [], "segment_a string, segment_b string, n_a bigint, n_b bigint, u double, z double, p_value double, stars string"
        )
    sums = ranked.agg(*aggs)
    rows = []
    for a, b in pairs:
        ia, ib = idx[a], idx[b]
        rows.append(
            F.struct(
                F.lit(a).alias("segment_a"),
                F.lit(b).alias("segment_b"),
                F.col(f"na_{ia}_{ib}").alias("na"),
                F.col(f"nb_{ia}_{ib}").alias("nb"),
                F.col(f"u_{ia}_{ib}").alias("u"),
                F.col(f"t_{ia}_{ib}").alias("t"),
            )
        )
    long = sums.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    n = F.col("na") + F.col("nb")
    sigma2 = F.col("na") * F.col("nb") / 12.0 * (n + 1 - F.col("t") / (n * (n - 1)))
    sigma = F.sqrt(F.greatest(sigma2, F.lit(0.0)))
    z = (F.abs(F.col("u") - F.col("na") * F.col("nb") / 2.0) - 0.5) / sigma
    with_z = long.withColumn("z", F.when(sigma > 0, z))
    erfc = F.udf(math.erfc, "double")  # one call per pair of groups
    p = F.least(F.lit(1.0), erfc(F.coalesce("z", F.lit(0.0)) / F.lit(math.sqrt(2.0))))
    return with_z.select(
        "segment_a",
        "segment_b",
        F.col("na").cast("long").alias("n_a"),
        F.col("nb").cast("long").alias("n_b"),
        "u",
        "z",
        p.alias("p_value"),
    ).withColumn("stars", significance_stars(F.col("p_value")))


def effect_label(d: Column) -> Column:
    return (
        F.when(F.abs(d) >= 0.8, F.lit("large"))
        .when(F.abs(d) >= 0.5, F.lit("medium"))
        .otherwise(F.lit("small"))
    )


def pairwise_cohens_d(df: DataFrame, group: str, value: str) -> DataFrame:
    """Cohen's d of ``value`` for every pair of groups (a < b), with its size label.

    One aggregate gives each group's count, mean and sample variance; the
    pairs are a join of that few-row summary with itself on a < b.
    """
    stats = df.where(F.col(value).isNotNull() & F.col(group).isNotNull()).groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean"), F.var_samp(value).alias("var")
    )
    a = stats.select(*[F.col(c).alias(f"{c}_a") for c in (group, "n", "mean", "var")])
    b = stats.select(*[F.col(c).alias(f"{c}_b") for c in (group, "n", "mean", "var")])
    pairs = a.join(F.broadcast(b), F.col(f"{group}_a") < F.col(f"{group}_b"))
    pooled = F.sqrt(
        ((F.col("n_a") - 1) * F.coalesce(F.col("var_a"), F.lit(0.0)) + (F.col("n_b") - 1) * F.coalesce(F.col("var_b"), F.lit(0.0)))
        / (F.col("n_a") + F.col("n_b") - 2)
    )
    d = F.when(
        (F.col("n_a") > 1) & (F.col("n_b") > 1) & (F.col("pooled_std") > 0),
        (F.col("mean_a") - F.col("mean_b")) / F.col("pooled_std"),
    ).otherwise(F.lit(0.0))
    return (
        pairs.withColumn("pooled_std", F.when(F.col("n_a") + F.col("n_b") > 2, pooled))
        .select(
            F.col(f"{group}_a").alias("segment_a"),
            F.col(f"{group}_b").alias("segment_b"),
            "mean_a",
            "mean_b",
            "pooled_std",
            d.alias("d"),
        )
        .withColumn("effect", effect_label(F.col("d")))
    )
