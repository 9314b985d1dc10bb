"""Global positions and running sums without a single-task window.

A window with no ``partitionBy`` (or partitioned by a two-valued label) moves
every row to one task. Here the ordering key is first cut into buckets at
approximate-quantile edges (a heavily repeated value gets its own bucket,
cut again on the next ordering column); the running sum is taken inside
each bucket by a window partitioned by bucket, and the totals of earlier
buckets (one row per bucket, a table whose size is the bucket count) are
added back with a broadcast join. Each bucket holds about
``rows / buckets`` rows, so the work spreads over as many tasks as there
are buckets.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_COL = "_order_bucket"
SUB_COL = "_order_sub"
_KEY_COL = "_order_key"


def default_buckets(df: DataFrame) -> int:
    """One bucket per shuffle partition: the cluster's chosen unit of parallelism."""
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def _key_expr(df: DataFrame, name: str, ascending: bool) -> Column:
    dtype = df.schema[name].dataType.typeName()
    col = F.col(name)
    if dtype == "timestamp_ntz":
        epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        key = F.timestamp_diff("MICROSECOND", epoch, col).cast("double")
    elif dtype == "timestamp":
        key = F.unix_micros(col).cast("double")
    elif dtype == "date":
        key = F.unix_date(col).cast("double")
    elif dtype == "boolean":
        key = col.cast("int").cast("double")
    else:
        key = col.cast("double")
    return key if ascending else -key


def _quantile_cuts(df: DataFrame, key: Column, buckets: int, accuracy: int = 10_000) -> list[float]:
    """Approximate-quantile cut points of ``key``, repeats kept (a repeat marks a heavy value)."""
    if buckets <= 1:
        return []
    probs = [i / buckets for i in range(1, buckets)]
    row = df.select(F.percentile_approx(key, probs, accuracy).alias("e")).first()
    edges = row["e"] if row is not None and row["e"] is not None else []
    return [float(e) for e in edges if e is not None]


def bucket_edges(df: DataFrame, key: Column, buckets: int, accuracy: int = 10_000) -> list[float]:
    """Approximate-quantile cut points of ``key``: at most ``buckets - 1`` distinct values."""
    return sorted(set(_quantile_cuts(df, key, buckets, accuracy)))


def _rank_among(edges: list[float], key: Column) -> Column:
    """Number of ``edges`` at or below ``key`` (NULL keys after all of them)."""
    arr = F.array(*[F.lit(float(e)) for e in edges])
    return F.when(key.isNull(), F.lit(len(edges) + 1)).otherwise(F.size(F.filter(arr, lambda e: e <= key)))


def with_bucket(df: DataFrame, order: Sequence[tuple[str, bool]], buckets: int | None = None) -> DataFrame:
    """Add ``_order_bucket`` and ``_order_sub``: rows earlier in ``order`` never fall in a later (bucket, sub) pair.

    Buckets are cut at approximate quantiles of the first ordering column.
    A value that holds more than one bucket's share of the rows repeats
    among the cut points; it gets a bucket of its own, which is then cut
    again on the second ordering column, so even a value holding a third
    of all rows is spread over many window partitions.
    """
    first, ascending = order[0]
    keyed = df.withColumn(_KEY_COL, _key_expr(df, first, ascending))
    n_buckets = buckets or default_buckets(df)
    cuts = _quantile_cuts(keyed, F.col(_KEY_COL), n_buckets)
    edges = sorted(set(cuts))
    if not edges:
        return keyed.withColumns({BUCKET_COL: F.lit(0.0), SUB_COL: F.lit(0)}).drop(_KEY_COL)
    heavy = sorted({e for e in edges if cuts.count(e) > 1})
    splits = sorted({float("-inf"), *edges, *[math.nextafter(h, math.inf) for h in heavy], float("inf")})
    bucketizer = Bucketizer(splits=splits, inputCol=_KEY_COL, outputCol=BUCKET_COL, handleInvalid="keep")
    # NULL keys sort last, as in the window below.
    bucketed = bucketizer.transform(keyed.fillna({_KEY_COL: float("inf")}))
    sub = F.lit(0)
    if heavy and len(order) > 1:
        second, asc2 = order[1]
        k2 = _key_expr(df, second, asc2)
        probs = [i / n_buckets for i in range(1, n_buckets)]
        inner = (
            keyed.where(F.col(_KEY_COL).isin(heavy))
            .groupBy(_KEY_COL)
            .agg(F.percentile_approx(k2, probs, 10_000).alias("e"))
            .collect()
        )
        for r in inner:
            cut2 = sorted({float(e) for e in (r["e"] or []) if e is not None})
            if cut2:
                sub = F.when(F.col(_KEY_COL) == F.lit(r[_KEY_COL]), _rank_among(cut2, k2)).otherwise(sub)
    return bucketed.withColumn(SUB_COL, sub.cast("int")).drop(_KEY_COL)


def with_running_totals(
    df: DataFrame,
    order: Sequence[tuple[str, bool]],
    sums: Mapping[str, Column],
    partition_by: Sequence[str] = (),
    buckets: int | None = None,
) -> DataFrame:
    """Add ``<name>_before``: the sum of ``sums[name]`` over rows strictly earlier in ``order``.

    ``order`` is a list of (column, ascending), NULLs last; the first column
    must be numeric, a date or a timestamp and is used for bucketing. Rows that tie
    on the whole order are ranked arbitrarily, so callers collapse ties first
    (for instance by counting distinct values). Sums restart in each group of
    ``partition_by``, where null is a group of its own; the offsets table that
    is broadcast has one row per (group, bucket), so ``partition_by`` must
    have few values (classes, folds, replicates), never a customer key. With ``sums={'n':
    F.lit(1)}``, ``n_before`` is the 0-based position.
    """
    bucketed = with_bucket(df, order, buckets)
    for name, expr in sums.items():
        bucketed = bucketed.withColumn(f"_w_{name}", expr)
    group = [*partition_by, BUCKET_COL, SUB_COL]
    sort_cols = [F.col(c).asc_nulls_last() if asc else F.col(c).desc_nulls_last() for c, asc in order]
    w = Window.partitionBy(*group).orderBy(*sort_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    within = bucketed
    for name in sums:
        within = within.withColumn(
            f"_in_{name}", F.sum(f"_w_{name}").over(w) - F.col(f"_w_{name}")
        )

    totals = bucketed.groupBy(*group).agg(
        *[F.sum(f"_w_{name}").alias(f"_t_{name}") for name in sums]
    )
    prior = Window.partitionBy(*partition_by).orderBy(BUCKET_COL, SUB_COL).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        *[F.col(c).alias(f"_g_{i}") for i, c in enumerate(group)],
        *[F.coalesce(F.sum(f"_t_{name}").over(prior), F.lit(0)).alias(f"_o_{name}") for name in sums],
    )
    same = [F.col(c).eqNullSafe(F.col(f"_g_{i}")) for i, c in enumerate(group)]
    joined = within.join(F.broadcast(offsets), on=same, how="inner")
    out = joined
    for name in sums:
        out = out.withColumn(f"{name}_before", F.col(f"_o_{name}") + F.col(f"_in_{name}"))
    drop = [BUCKET_COL, SUB_COL, *[f"_g_{i}" for i in range(len(group))]] + [f"_{p}_{n}" for n in sums for p in ("w", "in", "o")]
    return out.drop(*drop)


def with_positions(
    df: DataFrame,
    order: Sequence[tuple[str, bool]],
    partition_by: Sequence[str] = (),
    name: str = "position",
    buckets: int | None = None,
) -> DataFrame:
    """Add a 0-based position in ``order`` (within ``partition_by`` groups)."""
    out = with_running_totals(df, order, {"_pos": F.lit(1).cast("long")}, partition_by, buckets)
    return out.withColumnRenamed("_pos_before", name)
