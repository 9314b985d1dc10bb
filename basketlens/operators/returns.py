"""Cancelled lines, and the sale that each of them reverses.

The sale is the latest earlier line of the same customer and product with at
least as many units: an as-of join with a second condition. Sales and
cancellations are put in order of time and read once, keeping only sales that
no later, larger one has made irrelevant.

A busy customer and product is split by day. Each day is read on its own and
hands on the few sales that could still answer a later cancellation; a second
pass over those answers what its own day could not.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.operators.cleaning import is_cancellation

_DAY = 86_400_000_000  # microseconds
# A sale, or a wanted sale with its request's time and units; the last three columns are the sale.
_EVENTS = (
    "customer_id long, stock_code string, ts timestamp_ntz, units double, wanted boolean, "
    "invoice string, sale_ts timestamp_ntz, price double"
)


def cancelled_lines(transactions: DataFrame) -> DataFrame:
    """Lines of cancelled invoices with a customer and a negative quantity, repeats kept."""
    units = -F.col("quantity")
    return transactions.where(is_cancellation() & F.col("customer_id").isNotNull() & (F.col("quantity") < 0)).select(
        F.col("invoice").alias("cancel_invoice"),
        "customer_id",
        "stock_code",
        F.col("invoice_ts").alias("cancel_ts"),
        units.alias("units"),
        (units * F.col("price")).alias("cancelled_value"),
    )


def _find_sales(batches: Iterator[pa.RecordBatch], within_day: bool) -> Iterator[pa.RecordBatch]:
    """Fill in the last sale before each request that has enough units.

    Rows come by customer, product and time, the preferred of equally late
    sales last, requests after them. ``within_day`` looks at one day at a time
    and also returns the sales that a later request could want.
    """
    schema = None
    group, falling, sales = None, [], []  # units of ``sales``, negated so that they can be searched

    def rows_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
        plain = [pa.int64() if pa.types.is_timestamp(f.type) else f.type for f in schema]
        arrays = [pa.array(c, t).cast(f.type) for c, t, f in zip(columns, plain, schema, strict=True)]
        return pa.RecordBatch.from_arrays(arrays, schema=schema)

    for batch in batches:
        schema = batch.schema
        columns = [c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c for c in batch.columns]
        out = []
        for row in zip(*[c.to_pylist() for c in columns], strict=True):
            customer, product, ts, units, wanted, _, sale_ts, _ = row
            if wanted and sale_ts is not None:
                out.append(row)
                continue
            own = (customer, product, ts // _DAY if within_day else None)
            if own != group:
                out += sales if within_day else []
                group, falling, sales = own, [], []
            if wanted:
                last = bisect_right(falling, -units)
                out.append((*row[:5], *sales[last - 1][5:]) if last else row)
                continue
            while falling and falling[-1] >= -units:
                falling.pop()
                sales.pop()
            falling.append(-units)
            sales.append(row)
        yield rows_of(out)
    if within_day and sales:
        yield rows_of(sales)


def match_cancellations(cancelled: DataFrame, clean: DataFrame) -> DataFrame:
    """``cancelled`` lines with ``sale_invoice``, ``sale_ts`` and ``sale_price`` of the sale that each reverses.

    The sale is a clean line of the same customer and stock code, not later
    than the cancellation and with at least its units: the latest one, on ties
    that of the first invoice, then the dearest. Without such a line, or
    without a time, the three are null. One sale may answer several cancellations.
    """
    key = ["customer_id", "stock_code"]
    requests = cancelled.where(F.col("cancel_ts").isNotNull()).select(*key, F.col("cancel_ts").alias("ts"), "units").distinct()
    sales = (
        clean.where(F.col("invoice_ts").isNotNull())
        .join(requests.select(*key).distinct(), key, "left_semi")
        .groupBy(*key, F.col("invoice_ts").alias("ts"), F.col("quantity").alias("units"))
        .agg(F.min(F.struct("invoice", (-F.col("price")).alias("price"))).alias("sale"))
    )
    events = sales.select(
        *key, "ts", "units", F.lit(False).alias("wanted"), "sale.invoice", F.col("ts").alias("sale_ts"), (-F.col("sale.price")).alias("price")
    ).unionByName(requests.withColumn("wanted", F.lit(True)), allowMissingColumns=True)

    order = [*key, "ts", "wanted", F.col("invoice").desc(), "price"]
    day = F.to_date("ts")
    answered = F.col("wanted") & F.col("sale_ts").isNotNull()
    by_day = events.repartition(*key, day).sortWithinPartitions(*order).mapInArrow(lambda b: _find_sales(b, True), _EVENTS)
    # What has its answer is only passed on, from any task.
    over_days = by_day.repartition(*key, F.when(answered, day)).sortWithinPartitions(*order)
    found = over_days.mapInArrow(lambda b: _find_sales(b, False), _EVENTS).where(answered)
    return cancelled.join(
        found.select(
            *key,
            F.col("ts").alias("cancel_ts"),
            "units",
            F.col("invoice").alias("sale_invoice"),
            "sale_ts",
            F.col("price").alias("sale_price"),
        ),
        [*key, "cancel_ts", "units"],
        "left",
    ).select(*cancelled.columns, "sale_invoice", "sale_ts", "sale_price")
