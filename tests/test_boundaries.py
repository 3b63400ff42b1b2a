"""Threshold boundaries of scores, dayparts, percents, ranges and parsing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplens.config import SEGMENTS
from shoplens.functions import (
    daypart,
    frequency_score,
    monetary_score,
    percent,
    recency_days,
    recency_score,
    rfm_segment,
)
from shoplens.operators.distributions import histogram
from shoplens.operators.filters import price_range


def column_values(spark, values, expr_fn, dtype):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr_fn(F.col("v"))).collect()]


def test_recency_score(spark):
    got = column_values(spark, [-1, 7, 8, 14, 15, 30, 31, 90, 91, 999], recency_score, "bigint")
    assert got == [5, 5, 4, 4, 3, 3, 2, 2, 1, 1]


def test_frequency_score(spark):
    assert column_values(spark, [0, 1, 2, 3, 4, 5, 9, 10], frequency_score, "bigint") == [1, 2, 2, 3, 3, 4, 4, 5]


def test_monetary_score(spark):
    values = [99.99, 100.0, 249.99, 250.0, 499.99, 500.0, 999.99, 1000.0]
    assert column_values(spark, values, monetary_score, "double") == [1, 2, 2, 3, 3, 4, 4, 5]


def test_segment_counts_over_all_triples(spark):
    triples = [(r, f, m) for r in range(1, 6) for f in range(1, 6) for m in range(1, 6)]
    df = spark.createDataFrame(triples, "r int, f int, m int")
    counts = {row[0]: row[1] for row in df.groupBy(rfm_segment(F.col("r"), F.col("f"), F.col("m"))).count().collect()}
    expected = dict(zip(SEGMENTS, (8, 19, 32, 16, 18, 14, 2, 16)))
    assert counts == expected


def test_daypart(spark):
    got = column_values(spark, [4, 5, 11, 12, 16, 17, 21, 22], daypart, "int")
    assert got == ["night", "morning", "morning", "afternoon", "afternoon", "evening", "evening", "night"]


def test_percent_rounds_like_numpy(spark):
    df = spark.createDataFrame([(1, 32), (3, 32), (0, 0), (1, 8)], "p bigint, t bigint")
    got = [r[0] for r in df.select(percent(F.col("p"), F.col("t"))).collect()]
    assert got == [3.12, 9.38, 0.0, 12.5]


def test_percent_matches_numpy_on_many_pairs(spark):
    import numpy as np

    pairs = [(p, t) for t in range(1, 121) for p in range(t + 1)]
    df = spark.createDataFrame(pairs, "p bigint, t bigint")
    got = [r[0] for r in df.select(percent(F.col("p"), F.col("t"))).collect()]
    want = [float(np.round(np.float64(p) / t * 100, 2)) for p, t in pairs]
    assert got == want


def test_recency_floors_days(spark):
    as_of = dt.datetime(2019, 11, 30)
    times = [dt.datetime(2019, 11, 30, 10), dt.datetime(2019, 11, 29, 0, 0, 1), dt.datetime(2019, 11, 23), None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(times)], "i int, v timestamp_ntz")
    got = [r[0] for r in df.orderBy("i").select(recency_days(F.col("v"), as_of, 999)).collect()]
    assert got == [-1, 0, 7, 999]


def test_price_range_is_strict(spark):
    df = spark.createDataFrame([(v,) for v in (0.0, 0.01, 999.99, 1000.0, None)], "price double")
    assert sorted(r.price for r in price_range(df, 0, 1000).collect()) == [0.01, 999.99]


def test_histogram_bins_and_constant_input(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,)], "x double")
    rows = [tuple(r) for r in histogram(df, "x", 2).collect()]
    assert rows == [(0, 0.0, 5.0, 1), (1, 5.0, 10.0, 2)]
    const = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    assert [tuple(r) for r in histogram(const, "x", 20).collect()] == [(0, 3.0, 3.0, 2)]
    empty = spark.createDataFrame([], "x double")
    assert histogram(empty, "x", 20).count() == 0


# Made-up raw CSV field values for the parser, including deliberately broken ones.
TIME_CASES = [
    ("2019-10-01 08:00:00 UTC", dt.datetime(2019, 10, 1, 8)),
    ("2019-10-01T11:00:00+03:00", dt.datetime(2019, 10, 1, 8)),
    ("2019-10-01T01:30:00-02:30", dt.datetime(2019, 10, 1, 4)),
    ("2019-13-45 99:00:00 UTC", None),
    ("2019-02-30 10:00:00 UTC", None),
    ("2019-10-01 08:00:00", None),
    ("event_time", None),
    (None, None),
]
ID_CASES = [("123", 123), ("123.0", 123), ("+7", 7), ("-4.00", -4), ("2.19e+18", None), ("N/A", None),
            ("12.5", None), ("", None), ("99999999999999999999", None)]
PRICE_CASES = [("12.5", 12.5), ("-1.0", -1.0), (".5", 0.5), ("3.", 3.0), ("abc", None), ("1e3", None), ("price", None)]
