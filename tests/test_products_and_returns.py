"""Affinity, offers, cancellations, the ledger and win-backs on invented lines, against brute force and their laws."""

from __future__ import annotations

import itertools
import os
import random
from collections import Counter
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from basketlens.operators import deliveries, products, returns
from basketlens.schema import TRANSACTION_SCHEMA
from basketlens.streaming.win_backs import PurchaseLog, run_purchase_stream, win_backs

START = datetime(2023, 1, 1)
CLEAN = "invoice string, stock_code string, customer_id long, quantity double, price double, invoice_ts timestamp_ntz"


def test_one_huge_basket_counts_like_any_other(spark, scratch):
    """Made-up baskets: two products are often together; one invoice holds 3,000 products."""
    rng = random.Random(1)
    baskets = [{"10001", "10002"} | {f"2{rng.randrange(3000):04d}"} for _ in range(150)]
    baskets += [{"10001", f"2{rng.randrange(3000):04d}"} for _ in range(50)] + [{f"2{i:04d}" for i in range(3000)} | {"10002"}]
    rows = [(f"i{n}", p) for n, basket in enumerate(baskets) for p in [*basket, *basket]] + [("i0", "SHIP"), ("x", "FEE")]
    spark.createDataFrame(rows, "invoice string, stock_code string").transform(products.baskets).write.parquet(f"{scratch}/b")
    got = {(r["product_a"], r["product_b"]): r for r in products.product_affinity(spark.read.parquet(f"{scratch}/b")).collect()}
    n = len(baskets)
    single = Counter(p for basket in baskets for p in basket)
    common = {p for p, count in single.items() if 100 * count >= n}
    pairs = Counter(pair for basket in baskets for pair in itertools.combinations(sorted(basket & common), 2))
    want = {pair: count for pair, count in pairs.items() if 100 * count >= n}
    assert {pair: r["baskets"] for pair, r in got.items()} == want
    both = got["10001", "10002"]
    assert both["confidence_ab"] == 150 / 200 and both["confidence_ba"] == 150 / 151
    assert abs(both["lift"] - (150 / n) / (200 / n * 151 / n)) < 1e-12


def test_no_customer_is_offered_what_they_own(spark):
    affinity = spark.createDataFrame(
        [("A", "B", 0.5, 0.9), ("A", "C", 0.7, 0.1), ("A", "D", 0.7, 0.2), ("A", "E", 0.6, 0.2), ("B", "C", 0.7, 0.3)],
        "product_a string, product_b string, confidence_ab double, confidence_ba double",
    )
    bought = spark.createDataFrame([(1, "A"), (1, "A"), (1, "B"), (2, "A"), (3, "Z")], "customer_id long, stock_code string")
    got = {(r["customer_id"], r["rank"]): (r["stock_code"], r["because_of"], r["confidence"]) for r in products.cross_sell_offers(bought, affinity).collect()}
    assert got == {
        (1, 1): ("C", "A", 0.7), (1, 2): ("D", "A", 0.7), (1, 3): ("E", "A", 0.6),
        (2, 1): ("C", "A", 0.7), (2, 2): ("D", "A", 0.7), (2, 3): ("E", "A", 0.6),
    }


def test_cancellations_find_their_sales_also_for_one_busy_customer(spark):
    """Made-up lines: nearly all belong to one customer and product, with many ties in time, units and invoice."""
    rng = random.Random(2)

    def moment() -> datetime | None:
        return None if rng.random() < 0.02 else START + timedelta(hours=6 * rng.randrange(120))

    sales = [
        (f"{rng.randrange(300)}", rng.choice(["10001"] * 9 + ["10002"]), rng.choice([1] * 9 + [2]), float(rng.choice([1, 2, 3, 5, 8, 40])), rng.choice([0.5, 1.0, 2.0]), moment())
        for _ in range(900)
    ]
    cancels = [
        (f"C{i % 90}", rng.choice(["10001"] * 9 + ["10002", "10003"]), rng.choice([1] * 9 + [2, 3]), float(rng.choice([1, 2, 3, 4, 9, 40, 41])), moment())
        for i in range(300)
    ]
    cancels += cancels[:5]
    cancelled = spark.createDataFrame(cancels, "cancel_invoice string, stock_code string, customer_id long, units double, cancel_ts timestamp_ntz")
    found = returns.match_cancellations(cancelled, spark.createDataFrame(sales, CLEAN))
    got = Counter((r["cancel_invoice"], r["stock_code"], r["customer_id"], r["units"], r["cancel_ts"], r["sale_invoice"], r["sale_ts"], r["sale_price"]) for r in found.collect())
    want = Counter()
    for invoice, code, customer, units, ts in cancels:
        fitting = [s for s in sales if ts and s[5] and s[1:3] == (code, customer) and s[3] >= units and s[5] <= ts]
        best = min(fitting, key=lambda s: (START - s[5], s[0], -s[4]), default=None)
        want[invoice, code, customer, units, ts, *((best[0], best[5], best[4]) if best else (None,) * 3)] += 1
    assert got == want and sum(1 for x in want if x[5]) > 100


def test_a_repeated_delivery_changes_nothing(spark):
    a = ("1", "10001", "CUP", 2.0, START, 1.5, 7, "UK")
    b = ("C2", "10001", None, -1.0, None, 1.5, 7, "UK")
    c = ("3", "10002", "cup ", None, START, None, None, "UK")
    one, two = (spark.createDataFrame(rows, TRANSACTION_SCHEMA) for rows in ([a, a, b], [a, b, b, b, c]))
    want = Counter({(*a, None): 2, (*b, "cancelled"): 3, (*c, "no_customer"): 1})
    for feeds in ([one, two], [two, one], [one, two, one], [two, one, two]):
        assert Counter(tuple(r) for r in deliveries.reconcile(feeds).collect()) == want


def test_a_late_invoice_disproves_a_win_back(spark, scratch):
    """Made-up deliveries of one customer: a gap of 200 days is reported, then a late invoice falls into it."""

    def deliver(name: str, days: list[int]) -> None:
        text = {
            "Invoice": [f"i{d}" for d in days], "StockCode": ["10001"] * len(days), "Description": ["CUP"] * len(days),
            "Quantity": ["2"] * len(days), "InvoiceDate": [str(START + timedelta(days=d)) for d in days],
            "Price": ["1.50"] * len(days), "CustomerID": ["7.0"] * len(days), "Country": ["UK"] * len(days),
        }
        pq.write_table(pa.table(text), f"{landing}/invoice_lines_{name}.parquet")

    landing, log, progress = f"{scratch}/landing", f"{scratch}/log", f"{scratch}/progress"
    os.makedirs(landing)

    def report() -> list[tuple]:
        run_purchase_stream(spark, landing, log, progress, files_per_batch=1)
        return sorted((r["invoice"], r["days_inactive"], r["spend"]) for r in win_backs(PurchaseLog(spark, log).purchases()).collect())

    deliver("a", [0, 90, 290])
    assert report() == [("i290", 200, 3.0)]
    assert report() == [("i290", 200, 3.0)]
    deliver("b", [195, 290])
    deliver("c", [600])
    assert report() == [("i195", 105, 3.0), ("i290", 95, 6.0), ("i600", 310, 3.0)]
    # A batch that is replayed after a restart counts once.
    PurchaseLog(spark, log).record(0, spark.createDataFrame([], "customer_id long, invoice string, invoice_ts timestamp_ntz, line_total double"))
    assert len(report()) == 3
