"""Readers and writers: both header dialects, CSV and Parquet, exports read back exactly."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from basketlens.operators.reports import EXPORT_COLUMNS
from basketlens.sources import read_csv_export, read_transactions, write_csv_folder, write_single_csv

# Made-up delivery rows: an embedded comma and quote in a description, a
# blank-padded customer number, junk quantity, a missing date.
ROWS = [
    ["1001", "A1", 'MUG, "LARGE"', "2", "2010-01-31 23:00:00", "5.0", " 1.0", "UK"],
    ["1002", "B2", "LAMP", "x", "2010-02-01 01:00:00", "20.0", "2", "UK"],
    ["1003", "B2", "LAMP", "1", None, "3.5", "3.00", "France"],
]


@pytest.mark.parametrize("header", ["Customer ID", "Customer_ID", "CustomerID"])
@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_delivery_in_any_dialect_reads_the_same(spark, scratch, header, fmt):
    cols = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", header, "Country"]
    frame = pd.DataFrame(ROWS, columns=cols)
    path = os.path.join(scratch, f"delivery.{fmt}")
    if fmt == "csv":
        frame.to_csv(path, index=False)
    else:
        frame.to_parquet(path, index=False)
    got = read_transactions(spark, path).orderBy("invoice").collect()
    assert [r["customer_id"] for r in got] == [1, 2, 3]
    assert [r["quantity"] for r in got] == [2.0, None, 1.0]
    assert got[0]["description"] == 'MUG, "LARGE"'
    assert got[2]["invoice_ts"] is None


def test_exports_read_back_exactly(spark, scratch):
    rows = [
        (1, "Champions", 0.125, 10.5, 3, 100.25, 4, 5, 3, 100.25),
        (2, 'At "Risk", maybe', None, 0.0, 1, 5.0, 200, 201, 1, 5.0),
    ]
    schema = (
        "customer_id bigint, segment string, churn_prob double, future_ltv double, num_transactions bigint, "
        "total_spend double, days_since_last_purchase bigint, recency bigint, frequency bigint, monetary double"
    )
    df = spark.createDataFrame(rows, schema).select(*EXPORT_COLUMNS)
    folder = os.path.join(scratch, "customers_csv")
    write_csv_folder(df, folder)
    write_csv_folder(df, folder)
    back = read_csv_export(spark, folder, schema).orderBy("customer_id").collect()
    assert [tuple(r) for r in back] == rows

    single = os.path.join(scratch, "profile_csv")
    write_single_csv(df.select("segment", "customer_id"), single, ["segment"])
    parts = [f for f in os.listdir(single) if f.endswith(".csv")]
    assert len(parts) == 1
    text = open(os.path.join(single, parts[0]), encoding="utf-8").read().splitlines()
    assert text[0] == "segment,customer_id"
    assert text[1].startswith('"At \\"Risk\\", maybe"') or text[1].startswith('"At ""Risk"", maybe"')


def test_preview_follows_delivery_order(spark, small_dir):
    import pyarrow.parquet as pq

    from basketlens.operators import cleaning, profiling
    from basketlens.plans import transactions

    got = transactions.preview_rows(spark, small_dir).orderBy("row_number").collect()
    positions = [r["row_number"] for r in got]
    assert len(got) == 100 and positions == sorted(positions)
    raw = transactions.read_raw(spark, small_dir)
    tagged = cleaning.clean_lines(transactions.to_transactions(profiling.with_source_position(raw)))
    first = sorted(r["_row_in_file"] for r in tagged.select("_row_in_file").collect())[:100]
    assert positions == first
    table = pq.read_table(os.path.join(small_dir, "invoice_lines.parquet")).to_pandas()
    for r in got[:20]:
        src = table.iloc[r["row_number"]]
        assert (src["Invoice"], src["StockCode"]) == (r["invoice"], r["stock_code"])


def test_extra_delivery_columns_pass_through(spark):
    # Made-up delivery with an extra channel column.
    df = spark.createDataFrame(
        [("1", "A", "MUG", "2", "2022-01-03 10:05:00", "1.50", "7.0", "UK", "web")],
        "Invoice string, StockCode string, Description string, Quantity string, InvoiceDate string, "
        "Price string, Customer_ID string, Country string, `Sales Channel` string",
    )
    from basketlens.sources import normalize_headers, to_transactions

    got = to_transactions(normalize_headers(df))
    assert got.columns[-1] == "Sales Channel"
    r = got.first()
    assert (r["customer_id"], r["price"], r["Sales Channel"]) == (7, 1.5, "web")
