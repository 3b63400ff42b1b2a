"""Behaviour plans on small made-up logs, against plain Python."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from shoplens.jobs.behaviour import build_session_features
from shoplens.operators import latest_per_key, number_rows
from shoplens.plans import behaviour
from shoplens.schema import EVENT_SCHEMA

START = dt.datetime(2019, 10, 1)


def log_of(spark, rows, path=None):
    """Events from (minutes, type, product, category, price, user, session)."""
    events = [(START + dt.timedelta(minutes=m), kind, p, None, code, None, price, u, s) for m, kind, p, code, price, u, s in rows]
    events = spark.createDataFrame(events, EVENT_SCHEMA)
    if path:
        events.write.parquet(f"{path}/shop_events.parquet")
    return events


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    kinds = ["view", "view", "view", "cart", "cart", "purchase", "remove_from_cart", "Purchase"]
    codes = [None, "a", "a.b", "a.b.c", "a..c", "d.b"]
    made = [(rng.randrange(0, 60 * 24 * 50, 60), rng.choice(kinds), rng.randrange(8), rng.choice(codes),
             rng.choice([None, 0.0, 1.1, 2.35]), rng.randrange(12), rng.choice([None, "s1", "s2", "s3"])) for _ in range(900)]
    return made + made[:100]


def test_abandoned_carts(spark, rows):
    by_item = defaultdict(list)
    for m, kind, p, _, price, u, _ in rows:
        by_item[u, p].append((m, kind, price))
    want = {}
    for item, acts in by_item.items():
        carts = [m for m, kind, _ in acts if kind == "cart"]
        if carts and not any(m >= max(carts) and kind in ("purchase", "remove_from_cart") for m, kind, _ in acts):
            prices = [price for m, kind, price in acts if kind == "cart" and m == max(carts) and price is not None]
            want[item] = (START + dt.timedelta(minutes=max(carts)), max(prices, default=None))
    got = behaviour.abandoned_cart_items(log_of(spark, rows)).collect()
    assert {(r.user_id, r.product_id): (r.cart_time, r.price) for r in got} == want and want


def test_category_levels_add_up(spark, rows):
    buyers = defaultdict(set)
    for m, kind, _, code, _, u, _ in rows:
        if kind == "purchase":
            parts = (code or "unknown").split(".")
            for level in range(len(parts) + 1):
                month = (START + dt.timedelta(minutes=m)).date().replace(day=1)
                buyers[month, level, ".".join(parts[:level])].add(u)
    got = behaviour.monthly_category_sales(log_of(spark, rows)).collect()
    assert {(r.month, r.level, r.category_path): r.buyers for r in got} == {k: len(v) for k, v in buyers.items()}
    for month in {r.month for r in got}:
        total, first = ([r for r in got if r.month == month and r.level == level] for level in (0, 1))
        assert sum(r.purchases for r in first) == total[0].purchases
        assert sum(r.revenue for r in first) == pytest.approx(total[0].revenue)


def test_active_users_of_trailing_days(spark, rows):
    days = defaultdict(set)
    for m, *_, u, _ in rows:
        days[(START + dt.timedelta(minutes=m)).date()].add(u)
    got = behaviour.rolling_active_users(log_of(spark, rows)).collect()
    assert len(got) == (max(days) - min(days)).days + 1
    for r in got:
        back = [set().union(*[days.get(r.event_date - dt.timedelta(days=i), set()) for i in range(n)]) for n in (1, 7, 30)]
        assert (r.daily_users, r.weekly_users, r.monthly_users) == tuple(map(len, back))


def test_sessions(spark, rows, scratch):
    log_of(spark, rows, scratch)
    got = build_session_features(spark, scratch).collect()
    sessions = defaultdict(list)
    for row in rows:
        if row[-1] is not None:
            sessions[row[-2], row[-1]].append(row)
    assert {(r.user_id, r.user_session) for r in got} == set(sessions)
    order = {u: sorted((min(sessions[k])[0], k[1]) for k in sessions if k[0] == u) for u, _ in sessions}
    for r in got:
        acts = sessions[r.user_id, r.user_session]
        first = min(a[0] for a in acts)
        assert r.session_no == order[r.user_id].index((first, r.user_session)) + 1
        assert r.entry_product_id == min(a[2] for a in acts if a[0] == first)
        assert r.unique_products == len({a[2] for a in acts})
        assert r.total_spent == pytest.approx(sum(a[4] or 0 for a in acts if a[1] == "purchase"))
    assert len({r.last_updated for r in got}) == 1


def test_rows_are_numbered_over_many_ranges(spark, scratch):
    df = spark.range(1000).select((F.col("id") % 3).alias("g"), F.col("id").alias("x"), F.lit("a").alias("other"))
    got = number_rows(df.repartition(9), ["g"], ["x"], "n", scratch + "/numbered").collect()
    assert all(r.n == r.x // 3 for r in got) and len(got) == 1000


def test_latest_per_key(spark):
    df = spark.createDataFrame([(1, 5, "a"), (1, 7, "b"), (2, 1, "c"), (1, 7, "d")], "k int, t int, v string")
    got = latest_per_key(df, ["k"], [F.desc("t"), F.asc("v")]).collect()
    assert sorted(tuple(r) for r in got) == [(1, 7, "b"), (2, 1, "c")]
