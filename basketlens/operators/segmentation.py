"""Customer segmentation in standardized log RFM space.

Per-customer work (standardizing, assigning to the nearest center, scoring)
is column arithmetic with the few fitted constants as literals, so it runs
inside whole-stage code generation with no shuffle. Per-cluster summaries
have one row per cluster (k <= 10), and only those reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.functions import money_mean, money_sum, round_half_even
from basketlens.schema import SEGMENT_NAMES

RFM_LOG_COLUMNS = ["recency_log", "frequency_log", "monetary_log"]
RFM_Z_COLUMNS = ["recency_z", "frequency_z", "monetary_z"]


@dataclass(frozen=True)
class Scaler:
    """Fitted column means and population standard deviations."""

    columns: tuple[str, ...]
    means: tuple[float, ...]
    stds: tuple[float, ...]

    def transform(self, df: DataFrame, outputs: Sequence[str] | None = None) -> DataFrame:
        """(x - mean) / std per column; a constant column is only centred."""
        outputs = list(outputs or self.columns)
        exprs = {}
        for c, o, m, s in zip(self.columns, outputs, self.means, self.stds):
            centred = F.col(c).cast("double") - F.lit(m)
            exprs[o] = centred / F.lit(s) if s and s > 0 else centred
        return df.withColumns(exprs)


def fit_scaler(df: DataFrame, columns: Sequence[str]) -> Scaler:
    """Means and population standard deviations of ``columns`` in one aggregate."""
    row = df.agg(
        *[F.avg(c).alias(f"m{i}") for i, c in enumerate(columns)],
        *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(columns)],
    ).first()
    means = tuple(float(row[f"m{i}"]) if row[f"m{i}"] is not None else 0.0 for i in range(len(columns)))
    stds = tuple(float(row[f"s{i}"]) if row[f"s{i}"] is not None else 0.0 for i in range(len(columns)))
    return Scaler(tuple(columns), means, stds)


def standardize(df: DataFrame, columns: Sequence[str], outputs: Sequence[str] | None = None, fit_on: DataFrame | None = None) -> DataFrame:
    """Z-scores with population std, fitted on ``fit_on`` (default: ``df`` itself)."""
    scaler = fit_scaler(fit_on if fit_on is not None else df, columns)
    return scaler.transform(df, outputs)


def standardized_rfm(rfm: DataFrame) -> DataFrame:
    """Standardized log recency, frequency and monetary value per customer."""
    return standardize(rfm, RFM_LOG_COLUMNS, RFM_Z_COLUMNS).select("customer_id", *RFM_Z_COLUMNS)


def squared_distance(columns: Sequence[str], center: Sequence[float]) -> Column:
    """Squared Euclidean distance to ``center`` over the coordinates a row has.

    A missing coordinate (a customer with no dated purchase has no recency)
    adds nothing, so such a row is placed by the coordinates it does have.
    """
    expr = None
    for c, v in zip(columns, center):
        term = F.coalesce((F.col(c) - F.lit(float(v))) * (F.col(c) - F.lit(float(v))), F.lit(0.0))
        expr = term if expr is None else expr + term
    return expr


def nearest_center(columns: Sequence[str], centers: Sequence[Sequence[float]]) -> Column:
    """Index of the nearest center in Euclidean distance; the lowest index wins ties."""
    dists = [squared_distance(columns, c) for c in centers]
    if len(dists) == 1:
        return F.lit(0)
    best = F.least(*dists)
    expr = None
    for j, d in enumerate(dists):
        expr = F.when(d == best, F.lit(j)) if expr is None else expr.when(d == best, F.lit(j))
    return expr.cast("int")


def assign_to_centers(df: DataFrame, columns: Sequence[str], centers: Sequence[Sequence[float]], out: str = "cluster") -> DataFrame:
    return df.withColumn(out, nearest_center(columns, centers))


def cluster_centroids(df: DataFrame, columns: Sequence[str], label: str = "cluster") -> DataFrame:
    """Mean of each column per cluster, and the cluster's size: one row per cluster."""
    return df.groupBy(label).agg(
        F.count(F.lit(1)).alias("size"), *[F.avg(c).alias(f"c_{c}") for c in columns]
    )


def _with_centroid_distance(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    cents = cluster_centroids(df, columns, label)
    joined = df.join(F.broadcast(cents), label, "inner")
    sq = None
    for c in columns:
        term = (F.col(c) - F.col(f"c_{c}")) * (F.col(c) - F.col(f"c_{c}"))
        sq = term if sq is None else sq + term
    return joined.withColumn("_sq", sq)


def inertia(df: DataFrame, columns: Sequence[str], label: str = "cluster") -> DataFrame:
    """Clusters, customers, and the sum of squared distances to the own cluster mean.

    The k centroids are joined back by broadcast (k rows), so this is two
    passes with no shuffle of the points.
    """
    d = _with_centroid_distance(df, columns, label)
    return d.agg(
        F.count_distinct(label).cast("int").alias("clusters"),
        F.count(F.lit(1)).alias("customers"),
        F.sum("_sq").alias("inertia"),
    )


def cluster_spread(df: DataFrame, columns: Sequence[str], label: str = "cluster") -> list[dict]:
    """Per cluster: centroid and mean distance of members to it (k rows, to the driver)."""
    d = _with_centroid_distance(df, columns, label)
    rows = d.groupBy(label).agg(
        *[F.first(f"c_{c}").alias(f"c_{c}") for c in columns],
        F.avg(F.sqrt("_sq")).alias("spread"),
    ).collect()
    return [
        {"cluster": r[label], "centroid": [float(r[f"c_{c}"]) for c in columns], "spread": float(r["spread"])}
        for r in rows
    ]


def davies_bouldin_value(spread: list[dict]) -> float | None:
    """Mean over clusters of the worst (s_i + s_j) / d(c_i, c_j); coincident centroids skipped."""
    if len(spread) < 2:
        return None
    worst = []
    for a in spread:
        ratios = []
        for b in spread:
            if a is b:
                continue
            dist = math.dist(a["centroid"], b["centroid"])
            if dist > 0:
                ratios.append((a["spread"] + b["spread"]) / dist)
        if ratios:
            worst.append(max(ratios))
    return sum(worst) / len(spread) if worst else None


def davies_bouldin(df: DataFrame, columns: Sequence[str], label: str = "cluster") -> DataFrame:
    """Davies-Bouldin index over non-empty clusters: one row (clusters, davies_bouldin).

    Centroids and spreads are Spark aggregates; the final k x k comparison
    runs on the k summary rows.
    """
    spread = cluster_spread(df, columns, label)
    value = davies_bouldin_value(spread)
    return df.sparkSession.createDataFrame(
        [(len(spread), value)], "clusters int, davies_bouldin double"
    )


def cluster_profile(rfm_labeled: DataFrame, label: str = "cluster", digits: int | None = 2) -> DataFrame:
    """Size, share of customers (1 decimal) and mean R, F, M per cluster, rounded to ``digits`` (None: unrounded)."""
    agg = rfm_labeled.groupBy(label).agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("recency").alias("avg_recency"),
        F.avg("frequency").alias("avg_frequency"),
        money_mean("monetary").alias("avg_monetary"),
    )
    total = F.sum("customers").over(Window.partitionBy())

    def shown(c: str):
        return (round_half_even(F.col(c), digits) if digits is not None else F.col(c)).alias(c)

    return agg.select(
        label,
        "customers",
        shown("avg_recency"),
        shown("avg_frequency"),
        shown("avg_monetary"),
        round_half_even(F.lit(100.0) * F.col("customers") / total, 1).alias("customer_pct"),
    )


def average_rank(col: str, ascending: bool) -> Column:
    """Rank with ties sharing the mean of their positions (1.5, 2.5, ...).

    For small summary tables (one row per cluster or segment).
    """
    order = F.col(col).asc() if ascending else F.col(col).desc()
    r = F.rank().over(Window.orderBy(order))
    ties = F.count(F.lit(1)).over(Window.partitionBy(col))
    return (r + (ties - F.lit(1)) / F.lit(2.0)).cast("double")


def rank_clusters(profile: DataFrame, label: str = "cluster") -> DataFrame:
    """Recency ranked descending, frequency and monetary ascending; composite = their sum."""
    ranked = profile.select(
        label,
        "avg_recency",
        average_rank("avg_recency", ascending=False).alias("recency_rank"),
        average_rank("avg_frequency", ascending=True).alias("frequency_rank"),
        average_rank("avg_monetary", ascending=True).alias("monetary_rank"),
    )
    return ranked.withColumn(
        "composite", F.col("recency_rank") + F.col("frequency_rank") + F.col("monetary_rank")
    )


class SegmentNamingError(ValueError):
    """The naming rules need exactly five clusters."""


def name_segments(ranked: DataFrame, label: str = "cluster") -> DataFrame:
    """Name five clusters from their composite rank and mean recency.

    In order, among clusters not yet named, lowest cluster id winning ties:
    highest composite is Champions, lowest composite Low Value, highest mean
    recency At Risk, lowest mean recency New Customers, the rest Core
    Customers. Runs as successive windows over the five summary rows.
    """
    n = ranked.count()
    if n != 5:
        raise SegmentNamingError(f"segment naming needs exactly 5 clusters, got {n}")
    rules = [
        ("Champions", F.col("composite").desc()),
        ("Low Value", F.col("composite").asc()),
        ("At Risk", F.col("avg_recency").desc()),
        ("New Customers", F.col("avg_recency").asc()),
        ("Core Customers", F.col(label).asc()),
    ]
    named = ranked.withColumn("segment", F.lit(None).cast("string"))
    for name, order in rules:
        pick = F.row_number().over(
            Window.orderBy(F.col("segment").isNotNull().asc(), order, F.col(label).asc())
        )
        named = named.withColumn(
            "segment", F.when(F.col("segment").isNull() & (pick == 1), F.lit(name)).otherwise(F.col("segment"))
        )
    return named.select(label, "segment")


def check_all_segments(names: DataFrame) -> DataFrame:
    """Fail unless every segment name occurs (checked on the five-row name table)."""
    found = {r["segment"] for r in names.select("segment").distinct().collect()}
    missing = [s for s in SEGMENT_NAMES if s not in found]
    if missing:
        raise SegmentNamingError("segments missing: " + ", ".join(missing))
    return names


def assign_segments(labeled: DataFrame, names: DataFrame, label: str = "cluster") -> DataFrame:
    """Attach each customer's segment through its cluster (broadcast of the k-row map)."""
    check_all_segments(names)
    return labeled.join(F.broadcast(names), label, "inner")


def segment_radar(rfm_segmented: DataFrame, group: str = "segment") -> DataFrame:
    """Segment means of R, F, M min-max scaled across segments; recency flipped."""
    means = rfm_segmented.groupBy(group).agg(
        F.avg("recency").alias("r"), F.avg("frequency").alias("f"), money_mean("monetary").alias("m")
    )
    allw = Window.partitionBy()

    def scaled(c: str) -> Column:
        lo, hi = F.min(c).over(allw), F.max(c).over(allw)
        return F.when(hi == lo, F.lit(0.0)).otherwise((F.col(c) - lo) / (hi - lo))

    return means.select(
        group,
        (F.lit(1.0) - scaled("r")).alias("recency_score"),
        scaled("f").alias("frequency_score"),
        scaled("m").alias("monetary_score"),
    )


def segment_sizes(segmented: DataFrame, label: str = "cluster") -> DataFrame:
    return segmented.groupBy(label, "segment").agg(F.count(F.lit(1)).alias("customers"))


@dataclass(frozen=True)
class SegmentModel:
    """What puts a customer into a named segment: scaler of the log RFM columns, cluster centers and their names."""

    scaler: Scaler
    centers: tuple[tuple[float, ...], ...]
    names: tuple[str, ...]

    def assign(self, rfm: DataFrame, out: str = "segment") -> DataFrame:
        """``rfm`` with the segment of the nearest center; nothing is fitted."""
        z = [f"_z{i}" for i in range(len(self.scaler.columns))]
        placed = self.scaler.transform(rfm, z)
        names = F.array(*[F.lit(n) for n in self.names])
        return placed.withColumn(out, names[nearest_center(z, self.centers)]).drop(*z)

    def save(self, spark: SparkSession, path: str) -> None:
        """Keep the model in the new folder ``path``, one row per cluster."""
        rows = [(i, n, list(c), list(self.scaler.means), list(self.scaler.stds)) for i, (n, c) in enumerate(zip(self.names, self.centers, strict=True))]
        schema = "cluster int, segment string, center array<double>, means array<double>, stds array<double>"
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)


def load_segment_model(spark: SparkSession, path: str) -> SegmentModel:
    """A model kept by :meth:`SegmentModel.save`."""
    rows = spark.read.parquet(path).orderBy("cluster").collect()  # one per cluster
    scaler = Scaler(tuple(RFM_LOG_COLUMNS), tuple(rows[0]["means"]), tuple(rows[0]["stds"]))
    return SegmentModel(scaler, tuple(tuple(r["center"]) for r in rows), tuple(r["segment"] for r in rows))


NOT_YET = "Not yet a customer"


def segment_moves(then: DataFrame, now: DataFrame) -> DataFrame:
    """Customers and their spend by earlier and present segment: (segment_then, segment_now, customers, total_spend).

    ``then`` has the earlier segment of those who were customers, ``now`` the
    present one and ``monetary`` of all.
    """
    both = now.select("customer_id", F.col("segment").alias("segment_now"), "monetary").join(
        then.select("customer_id", F.col("segment").alias("segment_then")), "customer_id", "left"
    )
    return both.groupBy(F.coalesce("segment_then", F.lit(NOT_YET)).alias("segment_then"), "segment_now").agg(
        F.count("*").alias("customers"), money_sum("monetary").alias("total_spend")
    )
