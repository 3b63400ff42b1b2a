"""Operator laws on generated inputs: histograms, percents, pages, top-k."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplens.functions.rates import percent
from shoplens.functions.time import day_label
from shoplens.operators.distributions import density_curve, histogram
from shoplens.operators.ranking import key_page, top_k
from shoplens.plans.reports import hourly_event_trend
from shoplens.schema import EVENT_SCHEMA

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False)), max_size=60), st.integers(1, 25))
def test_histogram_counts_every_value_once(spark, values, bins):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = histogram(df, "x", bins).collect()
    present = [v for v in values if v is not None]
    assert sum(r["count"] for r in rows) == len(present)
    if not present:
        assert rows == []
    elif min(present) == max(present):
        assert len(rows) == 1
    else:
        assert [r.bin for r in rows] == list(range(bins))
        for r in rows:
            last = r.bin == bins - 1
            inside = [v for v in present if r.bin_lo <= v and (v < r.bin_hi or last)]
            assert r["count"] == len(inside)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 500), st.integers(0, 500)), min_size=1, max_size=40))
def test_percent_matches_numpy(spark, pairs):
    import numpy as np

    df = spark.createDataFrame(pairs, "p bigint, t bigint")
    got = [r[0] for r in df.select(percent(F.col("p"), F.col("t"))).collect()]
    want = [float(np.round(np.float64(p) / t * 100, 2)) if t > 0 else 0.0 for p, t in pairs]
    assert got == want


def test_density_integrates_to_about_one(spark):
    import random

    rnd = random.Random(3)
    df = spark.createDataFrame([(rnd.gauss(50, 10),) for _ in range(400)], "x double")
    rows = density_curve(df, "x", 200).collect()
    step = rows[1].x - rows[0].x
    assert len(rows) == 200 and all(r.density >= 0 for r in rows)
    assert 0.9 < sum(r.density for r in rows) * step < 1.01


def test_density_matches_brute_force(spark):
    import math

    values = [0.0, 0.0, 1.0, 2.5, 7.0, 7.0, 7.0, 10.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = density_curve(df, "x", 50).collect()
    n = len(values)
    mean = sum(values) / n
    s = math.sqrt(sum((v - mean) ** 2 for v in values) / (n - 1))
    h = s * n ** -0.2
    for r in rows:
        want = sum(math.exp(-0.5 * ((r.x - v) / h) ** 2) for v in values) / (n * h * math.sqrt(2 * math.pi))
        assert math.isclose(r.density, want, rel_tol=1e-12, abs_tol=1e-300)


def test_density_needs_spread(spark):
    same = spark.createDataFrame([(4.0,), (4.0,)], "x double")
    single = spark.createDataFrame([(4.0,)], "x double")
    assert density_curve(same, "x").count() == 0 and density_curve(single, "x").count() == 0


def test_pages_cover_ids_once(spark):
    ids = spark.createDataFrame([(i % 37,) for i in range(200)], "user_id bigint")
    pages = [key_page(ids, "user_id", 10, p).collect() for p in range(5)]
    flat = [r.user_id for page in pages for r in page]
    assert flat == list(range(37))
    assert [r.position for r in pages[3]] == list(range(31, 38))
    assert pages[4] == []


def test_top_k_breaks_ties_by_key(spark):
    df = spark.createDataFrame([(k, v) for k, v in [(5, 1), (2, 3), (9, 3), (1, 1), (4, 2)]], "k bigint, v bigint")
    got = [(r["rank"], r.k) for r in top_k(df, 3, [F.desc("v"), F.asc("k")]).collect()]
    assert got == [(1, 2), (2, 9), (3, 4)]


def test_sparse_hourly_trend(spark):
    rows = [(dt.datetime(2019, 10, 1, h), "view", 1, None, None, None, None, 1, "s") for h in (3, 3, 17)]
    events = spark.createDataFrame(rows, EVENT_SCHEMA)
    assert [tuple(r) for r in hourly_event_trend(events, dense=False).collect()] == [(3, 2), (17, 1)]
    dense = hourly_event_trend(events).collect()
    assert len(dense) == 24 and sum(r.events for r in dense) == 3


def test_day_label_is_plain_text(spark):
    times = spark.sql("SELECT TIMESTAMP_NTZ '2019-10-01 23:59:59' AS t UNION ALL SELECT NULL")
    assert {r[0] for r in times.select(day_label(F.col("t"))).collect()} == {"2019-10-01", None}
