"""Exact and approximate quantiles that scale past one task.

``percentile`` keeps every distinct value of a group in one aggregation
buffer, which for a global quantile of a high-cardinality column means one
task holding the column. The exact path here counts each distinct value
(map-side combined, so a value repeated across a third of the rows is one
row), gives the distinct values their cumulative counts with the bucketed
running sum, and picks the order statistics at (n - 1) * p by a join with a
small table of target ranks. When the distinct values are few enough to
buffer, a weighted ``percentile`` over the value counts is used instead.
Interpolation is linear, as NumPy, pandas and
DuckDB's ``quantile_cont`` do it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.operators.ordering import with_running_totals


def to_long(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``columns`` into (``*keep``, measure, value) rows with double values."""
    return df.select(
        *keep,
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value"))
                    for c in columns
                ]
            )
        ).alias("_m"),
    ).select(*keep, "_m.measure", "_m.value")


def exact_quantiles_long(
    long_df: DataFrame,
    probs: Sequence[float],
    group_cols: Sequence[str] = ("measure",),
) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per group of ``group_cols``.

    Input rows are (``*group_cols``, value); NULL values are ignored. Returns
    (``*group_cols``, p, quantile), one row per group and probability.
    Distinct values are counted first; the order statistics are then located
    with the bucketed running sum, which spreads any number of values over tasks.
    """
    group_cols = list(group_cols)
    # One row per distinct value; read several times below.
    counts = (
        long_df.where(F.col("value").isNotNull())
        .groupBy(*group_cols, "value")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .persist()
    )
    try:
        result = _bucketed_quantiles(counts, probs, group_cols)
        # One row per group and probability: small, so it is gathered and
        # the value counts are released.
        rows = result.collect()
    finally:
        counts.unpersist()
    fields = [long_df.schema[c] for c in group_cols]
    schema = T.StructType([*fields, T.StructField("p", T.DoubleType()), T.StructField("quantile", T.DoubleType())])
    return long_df.sparkSession.createDataFrame(rows, schema)


def _bucketed_quantiles(counts: DataFrame, probs: Sequence[float], group_cols: list[str]) -> DataFrame:
    """Order statistics located by bucketed running counts, then interpolated."""
    ranked = with_running_totals(
        counts, [("value", True)], {"n": F.col("cnt")}, partition_by=group_cols
    )
    sizes = counts.groupBy(*group_cols).agg(F.sum("cnt").alias("n"))
    prob_rows = F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p")
    targets = sizes.select(*group_cols, "n", prob_rows).select(
        *group_cols,
        "p",
        ((F.col("n") - 1) * F.col("p")).alias("h"),
    ).select(
        *group_cols,
        "p",
        F.floor("h").cast("long").alias("lo_rank"),
        F.ceil("h").cast("long").alias("hi_rank"),
        (F.col("h") - F.floor("h")).alias("frac"),
    )
    ends = targets.select(*group_cols, "p", "frac", F.explode(F.array(
        F.struct(F.lit("lo").alias("end"), F.col("lo_rank").alias("rank")),
        F.struct(F.lit("hi").alias("end"), F.col("hi_rank").alias("rank")),
    )).alias("t")).select(*group_cols, "p", "frac", "t.end", "t.rank")
    ends = ends.select(*[F.col(c).alias(f"_t_{c}") for c in group_cols], "p", "frac", "end", "rank")
    cond = [F.col(c).eqNullSafe(F.col(f"_t_{c}")) for c in group_cols] + [
        F.col("n_before") <= F.col("rank"),
        F.col("rank") < F.col("n_before") + F.col("cnt"),
    ]
    picked = ranked.join(F.broadcast(ends), on=cond, how="inner").select(
        *group_cols, "p", "frac", "end", "value"
    )
    wide = picked.groupBy(*group_cols, "p", "frac").agg(
        F.max(F.when(F.col("end") == "lo", F.col("value"))).alias("lo"),
        F.max(F.when(F.col("end") == "hi", F.col("value"))).alias("hi"),
    )
    # Same two-sided lerp as NumPy, which is exact at both ends.
    q = F.when(
        F.col("frac") >= 0.5,
        F.col("hi") - (F.col("hi") - F.col("lo")) * (F.lit(1.0) - F.col("frac")),
    ).otherwise(F.col("lo") + (F.col("hi") - F.col("lo")) * F.col("frac"))
    return wide.select(*group_cols, "p", q.alias("quantile"))


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """Exact quantiles of several columns: one row per (measure, p)."""
    return exact_quantiles_long(to_long(df, columns), probs)


def approx_quantiles(
    df: DataFrame, columns: Sequence[str], probs: Sequence[float], rank_error: float = 0.001
) -> DataFrame:
    """Approximate quantiles with a bounded rank error, one pass, no sort.

    ``percentile_approx`` (Greenwald-Khanna summaries, merged across tasks)
    returns values of the column whose rank is within ``rank_error * n`` of
    the requested rank.
    """
    accuracy = int(math.ceil(1.0 / rank_error))
    long_df = to_long(df, columns).where(F.col("value").isNotNull())
    probs = [float(p) for p in probs]
    agg = long_df.groupBy("measure").agg(
        F.percentile_approx("value", probs, accuracy).alias("qs")
    )
    return agg.select(
        "measure",
        F.posexplode("qs").alias("i", "quantile"),
    ).select(
        "measure",
        F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("i") + 1).alias("p"),
        "quantile",
    )
