"""Profiling the raw export and the clean lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions import money_sum, read_number, round_half_even, truncate_to_long
from basketlens.operators.quantiles import exact_quantiles_long, to_long


def column_profile(raw: DataFrame) -> DataFrame:
    """Position, header, declared type and NULL count of every column, with the row count.

    One scan: every count is an aggregate of the same pass.
    """
    fields = raw.schema.fields
    counts = raw.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"_m{i}") for i, f in enumerate(fields)],
    )
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(i + 1).alias("position"),
                    F.lit(f.name).alias("column_name"),
                    F.lit(f.dataType.simpleString()).alias("data_type"),
                    F.col(f"_m{i}").alias("missing_count"),
                )
                for i, f in enumerate(fields)
            ]
        )
    ).alias("c")
    return counts.select(rows, "_rows").select(
        "c.position", "c.column_name", "c.data_type", "c.missing_count", F.col("_rows").alias("row_count")
    )


def duplicate_count(raw: DataFrame) -> DataFrame:
    """Rows, distinct rows and rows repeating an earlier one (NULL equals NULL).

    A row repeated a million times is combined map-side before the shuffle.
    The texts of a row are grouped by their SHA-256, so that memory and shuffle
    hold 32 bytes for them, however long they are.
    """
    texts = [F.col(f"`{c}`") for c, kind in raw.dtypes if kind == "string"]
    others = [F.col(f"`{c}`") for c, kind in raw.dtypes if kind != "string"]
    # Lengths keep "ab", "c" and "a", "bc" apart.
    told = [F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in texts]
    per_row = raw.groupBy(F.unhex(F.sha2(F.concat(F.lit(""), *told), 256)).alias("_texts"), *others).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.agg(
        F.sum("_n").cast("long").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).select(
        F.coalesce("total_rows", F.lit(0)).cast("long").alias("total_rows"),
        "distinct_rows",
        (F.coalesce("total_rows", F.lit(0)) - F.col("distinct_rows")).cast("long").alias("duplicate_rows"),
    )


def cleaning_funnel(raw: DataFrame) -> DataFrame:
    """Lines left after each cleaning step, counted in one scan of the raw export."""
    has_customer = truncate_to_long(read_number(F.col("CustomerID"))).isNotNull()
    not_cancelled = has_customer & ~F.coalesce(F.col("Invoice").startswith("C"), F.lit(False))
    valid = (
        not_cancelled
        & F.coalesce(read_number(F.col("Quantity")) > 0, F.lit(False))
        & F.coalesce(read_number(F.col("Price")) > 0, F.lit(False))
    )
    counts = raw.agg(
        F.count(F.lit(1)).alias("s0"),
        F.count_if(has_customer).alias("s1"),
        F.count_if(not_cancelled).alias("s2"),
        F.count_if(valid).alias("s3"),
    )
    names = ["raw", "with_customer", "not_cancelled", "valid"]
    return counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("step"),
                        F.lit(n).alias("step_name"),
                        F.col(f"s{i}").cast("long").alias("rows"),
                    )
                    for i, n in enumerate(names)
                ]
            )
        ).alias("s")
    ).select("s.step", "s.step_name", "s.rows")


def with_source_position(raw: DataFrame) -> DataFrame:
    """Add ``_file`` and ``_row_in_file``: where each row stands in its delivery.

    Delivery order is files by name, rows in file order. Adding the row
    counts of earlier files (:func:`file_offsets`, one row per file) to the
    index in the file gives the global position without sorting the rows.
    Must be applied to a file scan.
    """
    tagged = raw.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row_in_file"),
    )
    return tagged


def file_offsets(tagged: DataFrame) -> DataFrame:
    """Rows in all files before each file, one row per file."""
    from pyspark.sql import Window

    per_file = tagged.groupBy("_file").agg(F.count(F.lit(1)).alias("_rows"))
    w = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    return per_file.select("_file", F.coalesce(F.sum("_rows").over(w), F.lit(0)).alias("_offset"))


def describe_numeric(df: DataFrame, columns: Sequence[str], digits: int | None = None) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max per column; NULLs ignored.

    The moments come from one aggregate over the unpivoted columns; the
    quartiles are exact (see :mod:`basketlens.operators.quantiles`).
    """
    long_df = to_long(df, columns).where(F.col("value").isNotNull())
    moments = long_df.groupBy("measure").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    q = exact_quantiles_long(long_df, [0.25, 0.5, 0.75])
    qw = q.groupBy("measure").agg(
        F.max(F.when(F.col("p") == 0.25, F.col("quantile"))).alias("q25"),
        F.max(F.when(F.col("p") == 0.5, F.col("quantile"))).alias("median"),
        F.max(F.when(F.col("p") == 0.75, F.col("quantile"))).alias("q75"),
    )
    out = moments.join(qw, "measure", "left")
    stats = ["mean", "std", "min", "q25", "median", "q75", "max"]
    if digits is not None:
        out = out.select(
            "measure", "count", *[round_half_even(F.col(s), digits).alias(s) for s in stats]
        )
    return out.select("measure", F.col("count").cast("long").alias("count"), *stats)


def dataset_overview(clean: DataFrame) -> DataFrame:
    """Lines, first and last time, distinct customers, products and countries."""
    return clean.agg(
        F.count(F.lit(1)).alias("line_count"),
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("stock_code").alias("products"),
        F.count_distinct("country").alias("countries"),
    )


def outlier_summary(clean: DataFrame) -> DataFrame:
    """Clean lines, flagged lines, their percent, and quality score = 100 - percent."""
    agg = clean.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("is_outlier")).alias("outlier_count"),
    )
    pct = F.try_divide(F.lit(100.0) * F.col("outlier_count"), F.col("lines"))
    return agg.select(
        "lines", "outlier_count", pct.alias("outlier_pct"), (F.lit(100.0) - pct).alias("quality_score")
    )


def overview_metrics(clean: DataFrame) -> DataFrame:
    """The dashboard's overview row: lines, customers, revenue, date range, quality."""
    agg = clean.agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("customer_id").alias("customers"),
        money_sum("line_total").alias("total_revenue"),
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
        F.count_if(F.col("is_outlier")).alias("_outliers"),
    )
    pct = F.try_divide(F.lit(100.0) * F.col("_outliers"), F.col("line_count"))
    return agg.select(
        "line_count",
        "customers",
        "total_revenue",
        "first_ts",
        "last_ts",
        pct.alias("outlier_pct"),
        (F.lit(100.0) - pct).alias("quality_score"),
    )


def approx_monthly_activity(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per calendar month: exact line count, HyperLogLog++ distinct customers and products.

    ``approx_count_distinct`` merges fixed-size sketches, so its memory does
    not grow with the number of customers; ``rsd`` is the target relative
    standard deviation.
    """
    from basketlens.functions import month_start

    return (
        clean.where(F.col("invoice_ts").isNotNull())
        .groupBy(month_start(F.col("invoice_ts")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.approx_count_distinct("customer_id", rsd).alias("customers_approx"),
            F.approx_count_distinct("stock_code", rsd).alias("products_approx"),
        )
    )
