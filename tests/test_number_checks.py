"""Texts of the export are read as numbers once, with the same lines left."""

from __future__ import annotations

from basketlens.operators import cleaning
from basketlens.plans import transactions
from basketlens.sources import numeric_lines, to_transactions


def test_each_number_of_the_export_is_checked_once(spark, small_dir):
    plan = transactions.build_clean_table(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 4  # three numbers and the date


def test_lines_without_numbers_are_those_that_cleaning_drops(spark):
    # Odd texts made up for the test.
    texts = ["6", " 7 ", "-2.5", ".5", "1e2", "NaN", "Infinity", "1.5d", "0x1p3", "\t5", "1,25", "12 pcs", "", ".", None]
    rows = [("1", "a", "d", q, "2022-01-03 08:03:00", p, c, "UK") for q in texts for p in texts for c in ("13085.0", *texts)]
    columns = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "CustomerID", "Country"]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    whole = cleaning.clean_lines(to_transactions(raw))
    quick = cleaning.clean_lines(to_transactions(numeric_lines(raw), numerals=True))
    assert sorted(map(tuple, quick.collect())) == sorted(map(tuple, whole.collect()))
    assert whole.count() == 4 * 4 * 6
