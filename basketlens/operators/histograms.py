"""Equal-width histograms with every bin present.

Bin edges depend on each measure's (or group's) minimum and maximum: one
aggregate finds them, a broadcast join (one row per measure and group)
attaches them to the values, and the counts are a grouped aggregate. Empty
bins come from a generated bin list, so no bin is missing from the output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.operators.quantiles import exact_quantiles_long, to_long


def histogram_long(long_df: DataFrame, bins: int, group_cols: Sequence[str] = ()) -> DataFrame:
    """Histogram of ``value`` per (``*group_cols``, measure).

    lo and hi are the group's minimum and maximum (widened by 0.5 each way
    when equal). Bin b covers [lo + b w, lo + (b + 1) w) with w = (hi - lo) /
    bins; the maximum falls in the last bin.
    """
    keys = [*group_cols, "measure"]
    vals = long_df.where(F.col("value").isNotNull())
    ranges = vals.groupBy(*keys).agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    ranges = ranges.select(
        *keys,
        F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
        F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    binned = vals.join(F.broadcast(ranges), keys, "inner").select(
        *keys,
        F.least(
            F.floor((F.col("value") - F.col("lo")) / F.col("w")).cast("int"), F.lit(bins - 1)
        ).alias("bin"),
    )
    counts = binned.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = ranges.select(*keys, "lo", "w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, [*keys, "bin"], "left").select(
        *keys,
        "bin",
        (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_low"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("bin_high"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )
    return out


def histograms(df: DataFrame, columns: Sequence[str], bins: int) -> DataFrame:
    """(measure, bin, bin_low, bin_high, count) for each of ``columns``."""
    return histogram_long(to_long(df, columns), bins).select(
        "measure", "bin", "bin_low", "bin_high", "count"
    )


def clipped_histograms(df: DataFrame, columns: Sequence[str], bins: int = 60, q: float = 0.99) -> DataFrame:
    """Histograms after capping each column at its exact ``q`` quantile; no row is dropped."""
    long_df = to_long(df, columns).where(F.col("value").isNotNull())
    caps = exact_quantiles_long(long_df, [q]).select("measure", F.col("quantile").alias("cap"))
    capped = long_df.join(F.broadcast(caps), "measure", "inner").select(
        "measure", F.least(F.col("value"), F.col("cap")).alias("value")
    )
    return histogram_long(capped, bins).select("measure", "bin", "bin_low", "bin_high", "count")


def grouped_histograms(df: DataFrame, group_col: str, columns: Sequence[str], bins: int = 30) -> DataFrame:
    """Histograms per group, each over its own group's range."""
    long_df = to_long(df, columns, keep=[group_col])
    return histogram_long(long_df, bins, group_cols=[group_col]).select(
        group_col, "measure", "bin", "bin_low", "bin_high", "count"
    )
