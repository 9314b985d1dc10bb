from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketlens.functions import completed_days, parse_invoice_ts, poisson_draws, read_number, round_half_even, truncate_to_long, uniform_hash


def test_read_number_accepts_numerals_only(spark):
    cases = {
        "6": 6.0,
        " 6": 6.0,
        "6 ": 6.0,
        "-2.5": -2.5,
        "1e2": 100.0,
        "2.0": 2.0,
        ".5": 0.5,
        "1.5": 1.5,
        "NaN": None,
        "n/a": None,
        "?": None,
        "abc": None,
        "12 pcs": None,
        "1,25": None,
        "£2.50": None,
        "free": None,
        "--": None,
        "": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r["v"]: r["x"] for r in df.select("v", read_number(F.col("v")).alias("x")).collect()}
    assert got == cases


def test_a_number_is_parsed_once(spark):
    assert str(truncate_to_long(read_number(F.col("v")))).lower().count("rlike") == 1


def test_read_number_turns_nan_doubles_to_null(spark):
    df = spark.createDataFrame([(float("nan"),), (3.0,), (None,)], "v double")
    got = [r[0] for r in df.select(read_number(F.col("v"))).collect()]
    assert got == [None, 3.0, None]


def test_round_half_even_follows_the_binary_value(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (2.5,), (0.5,), (-1.005,)], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"), 2)).collect()]
    assert got == [0.12, 1.01, 2.5, 0.5, -1.0]
    ones = [r[0] for r in df.select(round_half_even(F.col("x"), 0)).collect()]
    assert ones[2] == 2.0 and ones[3] == 0.0


def test_completed_days_counts_whole_days(spark):
    rows = [
        (datetime(2010, 1, 31, 23, 0), datetime(2010, 2, 1, 1, 0), 0),
        (datetime(2010, 1, 1, 10, 0), datetime(2010, 4, 1, 9, 0), 89),
        (datetime(2010, 1, 1, 10, 0), datetime(2010, 4, 1, 10, 0), 90),
    ]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz, want int")
    for r in df.select(completed_days(F.col("a"), F.col("b")).alias("d"), "want").collect():
        assert r["d"] == r["want"]


def test_parse_invoice_ts_keeps_nulls_and_fails_on_bad_text(spark):
    ok = spark.createDataFrame([("2022-01-03 10:05:00",), (None,)], "t string")
    got = [r[0] for r in ok.select(parse_invoice_ts(F.col("t"))).collect()]
    assert got == [datetime(2022, 1, 3, 10, 5), None]
    bad = spark.createDataFrame([("03/01/2022 10:05",)], "t string")
    with pytest.raises(Exception):
        bad.select(parse_invoice_ts(F.col("t"))).collect()


def test_poisson_draws_have_the_mean_and_variance_of_their_counts():
    keys = np.arange(3000, dtype=np.int64) * -7919
    for times in (0, 1, 40):
        drawn = poisson_draws(keys, np.full(3000, times), 101)
        assert drawn.shape == (3000, 101)
        assert drawn.mean() == pytest.approx(times, rel=0.01)
        assert drawn.var() == pytest.approx(times, rel=0.02)
    assert (poisson_draws(keys[5:7], np.array([1, 40]), 101)[1] == drawn[6]).all()


def test_uniform_hash_is_independent_of_partitioning(spark):
    base = spark.range(1000).withColumn("u", uniform_hash(42, F.col("id")))
    a = {r["id"]: r["u"] for r in base.repartition(1).collect()}
    b = {r["id"]: r["u"] for r in base.repartition(7).collect()}
    assert a == b
    assert all(0.0 <= v < 1.0 for v in a.values())


def test_money_sums_are_exact_and_order_free(spark):
    from basketlens.functions import money_mean, money_sum

    values = [0.1, 0.2, 0.3, 15.44, 2.88 * 48, 1.33 * 3] * 500
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    a = df.repartition(1).agg(money_sum("x").alias("s"), money_mean("x").alias("m")).first()
    b = df.repartition(13).agg(money_sum("x").alias("s"), money_mean("x").alias("m")).first()
    assert a["s"] == b["s"] and a["m"] == b["m"]
    assert a["s"] == round(sum(round(v * 10000) for v in values) / 10000.0, 6)
