"""Cleaning, revenue, cohorts and customer features on a small dirty delivery.

The rows are made up for the test. They cover a repeated line, a
cancellation, a lower-case invoice, an anonymous sale, zero, junk and NaN
numbers, a line exactly on an outlier fence, two hours across a month end,
a line exactly on the value cutoff, and inactivity of 90 and 91 days.
"""

from datetime import date

import pytest
from pyspark.sql import functions as F

from basketlens.operators import cleaning, cohorts, customers, profiling, revenue
from basketlens.sources import MissingColumnsError, normalize_headers, require_columns, to_transactions

HEADER = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer ID", "Country"]
ROWS = [
    ("1001", "A1", "MUG", "2", "2010-01-31 23:00:00", "5.0", "1.0", "UK"),
    ("1001", "A1", "MUG", "2", "2010-01-31 23:00:00", "5.0", "1.0", "UK"),
    ("1002", "B2", "LAMP", "1", "2010-02-01 01:00:00", "20.0", "1.0", "UK"),
    ("C1003", "A1", "MUG", "2", "2010-02-02 10:00:00", "5.0", "1.0", "UK"),
    ("c1004", "B2", None, "3", "2010-01-15 10:00:00", "4.0", "2.0", "France"),
    ("1005", "A1", "MUG", "4", "2010-03-01 10:00:00", "5.0", None, "UK"),
    ("1006", "A1", "MUG", "0", "2010-03-02 10:00:00", "5.0", "2.0", "France"),
    ("1007", "A1", "MUG", "1", "2010-03-03 10:00:00", "0.0", "2.0", "France"),
    ("1008", "A1", "MUG", "abc", "2010-03-04 10:00:00", "5.0", "2.0", "France"),
    ("1009", "A1", "MUG", "1", "2010-03-05 10:00:00", "NaN", "2.0", "France"),
    ("1010", "B2", "LAMP", "100", "2010-12-31 12:00:00", "2.0", "3.0", "Germany"),
    ("1011", "A1", "MUG", "1", "2010-10-01 13:00:00", "5.0", "4.0", "UK"),
    ("1012", "A1", "MUG", "2", "2010-10-01 12:00:00", "5.0", "5.0", "UK"),
    ("1013", "B2", "LAMP", "3", "2010-07-04 12:00:00", "4.0", "2.0", "France"),
]


@pytest.fixture(scope="module")
def raw(spark):
    schema = ", ".join(f"`{h}` string" for h in HEADER)
    return normalize_headers(spark.createDataFrame(ROWS, schema))


@pytest.fixture(scope="module")
def clean(raw):
    return cleaning.clean_transactions(to_transactions(raw)).persist()


def test_headers_are_unified_and_checked(spark, raw):
    assert "CustomerID" in raw.columns
    partial = spark.createDataFrame([("1", "2")], "Invoice string, Quantity string")
    with pytest.raises(MissingColumnsError) as err:
        require_columns(partial)
    for name in ["StockCode", "Description", "InvoiceDate", "Price", "CustomerID", "Country"]:
        assert name in str(err.value)


def test_funnel(raw):
    got = [(r["step_name"], r["rows"]) for r in profiling.cleaning_funnel(raw).orderBy("step").collect()]
    assert got == [("raw", 14), ("with_customer", 13), ("not_cancelled", 12), ("valid", 8)]


def test_clean_lines_keep_repeats_and_lower_case_invoices(clean):
    invoices = sorted(r["invoice"] for r in clean.collect())
    assert invoices == ["1001", "1001", "1002", "1010", "1011", "1012", "1013", "c1004"]
    assert clean.agg(F.sum("line_total")).first()[0] == pytest.approx(279.0)


def test_fences_and_outliers(clean):
    fences = {r["measure"]: r for r in cleaning.iqr_fences(clean).collect()}
    assert (fences["quantity"]["q1"], fences["quantity"]["q3"]) == (1.75, 3.0)
    assert (fences["line_total"]["q1"], fences["line_total"]["q3"]) == (10.0, 14.0)
    flagged = sorted(r["invoice"] for r in clean.where("is_outlier").collect())
    assert flagged == ["1010"]


def test_calendar_parts(clean):
    r = clean.where(F.col("invoice") == "1011").first()
    assert (r["year"], r["month"], r["day_of_week"], r["hour"]) == (2010, 10, 4, 13)


def test_revenue_reports(clean):
    monthly = {r["month"]: r["revenue"] for r in revenue.monthly_revenue(clean).collect()}
    assert monthly == {
        date(2010, 1, 1): 32.0,
        date(2010, 2, 1): 20.0,
        date(2010, 7, 1): 12.0,
        date(2010, 10, 1): 15.0,
        date(2010, 12, 1): 200.0,
    }
    summary = revenue.revenue_summary(revenue.monthly_revenue(clean)).first()
    assert summary["mean_monthly_revenue"] == pytest.approx(55.8)
    assert summary["peak_month"] == date(2010, 12, 1)
    products = [(r["description"], r["revenue"]) for r in revenue.top_products(clean).orderBy("rank").collect()]
    assert products == [("LAMP", 232.0), ("MUG", 35.0)]
    countries = [(r["country"], r["revenue"]) for r in revenue.top_countries(clean).orderBy("rank").collect()]
    assert countries == [("Germany", 200.0), ("UK", 55.0), ("France", 24.0)]


def test_cohorts(clean):
    ret = cohorts.cohort_retention(cohorts.cohort_counts(cohorts.cohort_assignments(clean)))
    jan = {r["cohort_age"]: r["retention_pct"] for r in ret.where(F.col("cohort_month") == date(2010, 1, 1)).collect()}
    assert jan == {0: 100.0, 1: 50.0, 6: 50.0}
    sizes = {r["cohort_month"]: r["customers"] for r in ret.where("cohort_age = 0").collect()}
    assert sizes == {date(2010, 1, 1): 2, date(2010, 10, 1): 2, date(2010, 12, 1): 1}
    wide = cohorts.retention_matrix(ret).orderBy("cohort_month").collect()
    assert [r["cohort_month"] for r in wide] == [date(2010, 1, 1), date(2010, 10, 1), date(2010, 12, 1)]
    assert wide[0]["age_6"] == 50.0 and wide[1]["age_1"] == 0.0


def test_customer_features(clean):
    feats = {r["customer_id"]: r for r in customers.customer_features(clean).collect()}
    ltv_app = {r["customer_id"]: r["future_ltv_app"] for r in customers.ltv_targets(clean).collect()}
    expected = {
        1: (2, 40.0, 5.773503, 0, 333, 334, True, 0.0, 0.0),
        2: (2, 24.0, 0.0, 170, 180, 181, True, 0.0, 12.0),
        3: (1, 200.0, None, 0, 0, 1, False, 200.0, 200.0),
        4: (1, 5.0, None, 0, 90, 91, False, 5.0, 5.0),
        5: (1, 10.0, None, 0, 91, 92, True, 10.0, 10.0),
    }
    assert set(feats) == set(expected)
    for cid, (inv, spend, std, life, idle, rec, churned, app, nb) in expected.items():
        r = feats[cid]
        assert r["num_transactions"] == inv
        assert r["total_spend"] == pytest.approx(spend)
        if std is None:
            assert r["std_order_value"] is None
        else:
            assert r["std_order_value"] == pytest.approx(std, abs=1e-6)
        assert r["customer_lifetime_days"] == life
        assert r["days_since_last_purchase"] == idle
        assert r["recency"] == rec
        assert r["is_churned"] == churned
        assert r["future_ltv"] == pytest.approx(nb)
        assert ltv_app[cid] == pytest.approx(app)
    assert feats[1]["avg_order_value"] == pytest.approx(40.0 / 3)


def test_duplicates_and_profile(spark, raw):
    d = profiling.duplicate_count(raw).first()
    assert (d["total_rows"], d["distinct_rows"], d["duplicate_rows"]) == (14, 13, 1)
    prof = {r["column_name"]: r["missing_count"] for r in profiling.column_profile(raw).collect()}
    assert prof["CustomerID"] == 1 and prof["Description"] == 1 and prof["Invoice"] == 0


def test_retention_by_group(spark, clean):
    assignments = cohorts.cohort_assignments(clean)
    groups = spark.createDataFrame([(1, "g1"), (2, "g1"), (3, "g2"), (4, "g2"), (5, "g2")], "customer_id long, segment string")
    got = {(r["segment"], r["cohort_age"]): r["retention_pct"] for r in cohorts.retention_by_group(assignments, groups).collect()}
    assert got[("g1", 0)] == 100.0 and got[("g1", 1)] == 50.0 and got[("g1", 6)] == 50.0
    assert got[("g2", 0)] == 100.0 and ("g2", 1) not in got


def test_duplicates_are_told_apart_without_keeping_their_texts(spark):
    rows = [("a", "bc", 1), ("ab", "c", 1), ("ab", "c", 1), ("ab", "c", 2), (None, "-", 1), ("-", None, 1), (None, "", None), (None, "", None)]
    found = profiling.duplicate_count(spark.createDataFrame(rows, "x string, y string, n int"))
    assert tuple(found.first()) == (8, 6, 2)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [x#" not in plan
