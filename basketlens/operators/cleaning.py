"""Cleaning typed transactions into the clean lines every later job reads.

Order of steps: drop anonymous lines, drop cancellations, keep lines with a
positive quantity and price, add the line total, flag (never drop) outliers,
add calendar parts. Repeated lines are kept: the shop's export repeats rows,
but so do real identical purchases, and the reports count both.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.operators.quantiles import exact_quantiles


def drop_anonymous(df: DataFrame) -> DataFrame:
    """Drop lines with no customer number."""
    return df.where(F.col("customer_id").isNotNull())


def is_cancellation(prefix: str = "C"):
    """Case-sensitive test for a cancelled invoice; a missing invoice is not one."""
    return F.coalesce(F.col("invoice").startswith(prefix), F.lit(False))


def drop_cancellations(df: DataFrame, prefix: str = "C") -> DataFrame:
    """Drop invoices starting with upper-case ``prefix``; ``c`` and ``A`` invoices stay.

    The original sale of a cancelled invoice is not netted off.
    """
    return df.where(~is_cancellation(prefix))


def is_valid_line():
    """Quantity and price both present and positive (NULL fails)."""
    return F.coalesce((F.col("quantity") > 0) & (F.col("price") > 0), F.lit(False))


def keep_valid_lines(df: DataFrame) -> DataFrame:
    """Keep lines with quantity > 0 and price > 0."""
    return df.where(is_valid_line())


def with_line_total(df: DataFrame) -> DataFrame:
    """``line_total`` = quantity * price, unrounded."""
    return df.withColumn("line_total", F.col("quantity") * F.col("price"))


def with_calendar_parts(df: DataFrame) -> DataFrame:
    """Year, month, weekday (Monday = 0) and hour of ``invoice_ts``."""
    ts = F.col("invoice_ts")
    return df.withColumns(
        {
            "year": F.year(ts),
            "month": F.month(ts),
            "day_of_week": F.weekday(ts),
            "hour": F.hour(ts),
        }
    )


def clean_lines(transactions: DataFrame) -> DataFrame:
    """Typed transactions to clean lines, without outlier flags.

    A row-wise filter and projection: it needs no other row, so it also
    runs unchanged on a stream.
    """
    return (
        transactions.transform(drop_anonymous)
        .transform(drop_cancellations)
        .transform(keep_valid_lines)
        .transform(with_line_total)
    )


def iqr_fences(clean: DataFrame, columns: Sequence[str] = ("quantity", "line_total"), k: float = 1.5) -> DataFrame:
    """Exact quartile fences per column: (measure, q1, q3, iqr, lower, upper)."""
    q = exact_quantiles(clean, list(columns), [0.25, 0.75])
    wide = q.groupBy("measure").agg(
        F.max(F.when(F.col("p") == 0.25, F.col("quantile"))).alias("q1"),
        F.max(F.when(F.col("p") == 0.75, F.col("quantile"))).alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    return wide.select(
        "measure",
        "q1",
        "q3",
        iqr.alias("iqr"),
        (F.col("q1") - F.lit(k) * iqr).alias("lower"),
        (F.col("q3") + F.lit(k) * iqr).alias("upper"),
    )


def collect_fences(fences: DataFrame) -> dict[str, tuple[float, float]]:
    """The fences as a small dict; one row per measure, so bounded by the column count."""
    return {r["measure"]: (r["lower"], r["upper"]) for r in fences.collect()}


def outside(col: str, lower: float | None, upper: float | None):
    """Strictly below ``lower`` or strictly above ``upper``; a value on a fence is inside."""
    if lower is None or upper is None:
        return F.lit(False)
    return F.coalesce((F.col(col) < F.lit(lower)) | (F.col(col) > F.lit(upper)), F.lit(False))


def flag_outliers(
    clean: DataFrame, columns: Sequence[str] = ("quantity", "line_total"), k: float = 1.5
) -> DataFrame:
    """Add ``is_outlier``: outside the fences of any of ``columns``. Rows are kept.

    The fences are data-dependent scalars, so they are computed first (one
    small job) and enter the plan as literals.
    """
    bounds = collect_fences(iqr_fences(clean, columns, k))
    flag = F.lit(False)
    for c in columns:
        lo, hi = bounds.get(c, (None, None))
        flag = flag | outside(c, lo, hi)
    return clean.withColumn("is_outlier", flag)


def clean_transactions(transactions: DataFrame) -> DataFrame:
    """The whole cleaning chain: clean lines, outlier flags, calendar parts."""
    return flag_outliers(clean_lines(transactions)).transform(with_calendar_parts)
