"""Sketch results stay within their stated error bounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from shoplens.jobs import approximate
from shoplens.jobs.features import feature_events
from shoplens.jobs.reports import events_of


def test_daily_unique_users_within_five_percent(spark, sf001):
    exact = events_of(spark, sf001).groupBy(F.to_date("event_time").alias("day")).agg(
        F.count_distinct("user_id").alias("exact"))
    got = approximate.approx_daily_unique_users(spark, sf001).join(exact, "day")
    bad = got.filter((F.abs(F.col("approx_users") - F.col("exact")) > 0.05 * F.col("exact"))
                     | (F.col("approx_users") < 1) | (F.col("approx_users") > F.col("events") * 1.05))
    assert got.count() > 0 and bad.count() == 0


def test_users_per_product_within_five_percent(spark, sf001):
    exact = feature_events(spark, sf001).groupBy("product_id").agg(F.count_distinct("user_id").alias("exact"))
    got = approximate.approx_users_per_product(spark, sf001).join(exact, "product_id")
    assert got.filter(F.abs(F.col("approx_users") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0


def _rank_ok(values, q, p):
    n = len(values)
    below = sum(v < q for v in values)
    above = sum(v > q for v in values)
    slack = 0.01 * n + 1
    return q in values and below <= p * n + slack and above <= (1 - p) * n + slack


def test_product_median_rank_error(spark, sf001):
    prices = {}
    for r in feature_events(spark, sf001).filter(F.col("price").isNotNull()).select("product_id", "price").collect():
        prices.setdefault(r.product_id, []).append(r.price)
    for r in approximate.approx_product_median_price(spark, sf001).collect():
        if r.prices == 0:
            assert r.approx_median is None
        else:
            assert r.prices == len(prices[r.product_id]) and _rank_ok(prices[r.product_id], r.approx_median, 0.5)


def test_category_quartiles_rank_error(spark, sf001):
    prices = {}
    known = events_of(spark, sf001).filter((F.col("category_code") != "unknown") & F.col("price").isNotNull())
    for r in known.select("category_code", "price").collect():
        prices.setdefault(r.category_code, []).append(r.price)
    for r in approximate.approx_category_price_quartiles(spark, sf001).collect():
        vals = prices[r.category_code]
        assert r.q1 <= r.q2 <= r.q3
        assert all(_rank_ok(vals, q, p) for q, p in ((r.q1, 0.25), (r.q2, 0.5), (r.q3, 0.75)))


def test_capped_price_rows_is_a_subset(spark, sf001):
    from shoplens.jobs import reports

    got = sorted(r.price for r in reports.capped_price_rows(spark, sf001).collect())
    kept = sorted(r.price for r in events_of(spark, sf001).filter("price > 0 and price < 1000").select("price").collect())
    assert got == kept
