"""Train / test splits and cross-validation folds that do not depend on partitioning.

Rows are ordered by a seeded hash of their key (ties by key) within each
stratum, positioned with the bucketed running count, and cut at exact
quotas. ``randomSplit`` would instead depend on how rows happen to be
partitioned, and could not hit exact test sizes.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions import uniform_hash
from basketlens.operators.ordering import with_positions


def _hash_positions(df: DataFrame, key: str, seed: int, strata: list[str]) -> DataFrame:
    keyed = df.withColumn("_h", uniform_hash(seed, key))
    return with_positions(keyed, [("_h", True), (key, True)], partition_by=strata, name="_pos").drop("_h")


def stratum_quotas(sizes: dict, fraction: float) -> dict:
    """Test rows per stratum: the total is ceil(fraction * n) and each stratum is within 1 of its share.

    Each stratum gets floor(fraction * size); the rows still owed go one each
    to the strata with the largest remainders (ties by stratum value).
    """
    total = sum(sizes.values())
    want = math.ceil(round(fraction * total, 9))
    base = {k: math.floor(round(fraction * v, 9)) for k, v in sizes.items()}
    short = want - sum(base.values())
    order = sorted(sizes, key=lambda k: (-(fraction * sizes[k] - base[k]), str(k)))
    for k in order[:short]:
        base[k] += 1
    return base


def stratified_split(df: DataFrame, key: str, label: str, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``is_test``: ceil(test_fraction * n) rows, class shares kept within one row; a null label is a class of its own."""
    sizes = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = stratum_quotas(sizes, test_fraction)
    positioned = _hash_positions(df, key, seed, [label])
    quota = F.lit(0)
    for k, q in quotas.items():
        quota = F.when(F.col(label).eqNullSafe(F.lit(k)), F.lit(q)).otherwise(quota)
    return positioned.withColumn("is_test", F.col("_pos") < quota).drop("_pos")


def random_split(df: DataFrame, key: str, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``is_test`` on exactly ceil(test_fraction * n) pseudo-random rows."""
    n = df.count()
    quota = math.ceil(round(test_fraction * n, 9))
    positioned = _hash_positions(df, key, seed, [])
    return positioned.withColumn("is_test", F.col("_pos") < F.lit(quota)).drop("_pos")


def temporal_split(df: DataFrame, key: str, order_col: str, train_fraction: float = 0.8) -> DataFrame:
    """Add ``position`` by (``order_col``, key) and ``is_test`` after the first floor(train_fraction * n)."""
    n = df.count()
    cut = math.floor(round(train_fraction * n, 9))
    positioned = with_positions(df, [(order_col, True), (key, True)], name="position")
    return positioned.withColumn("is_test", F.col("position") >= F.lit(cut))


def assign_folds(df: DataFrame, key: str, label: str | None = None, folds: int = 5, seed: int = 42) -> DataFrame:
    """Add ``fold`` in 0..folds-1; within each class fold sizes differ by at most one."""
    strata = [label] if label else []
    positioned = _hash_positions(df, key, seed + 1, strata)
    return positioned.withColumn("fold", (F.col("_pos") % F.lit(folds)).cast("int")).drop("_pos")
