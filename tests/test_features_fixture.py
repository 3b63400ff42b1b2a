"""A hand-worked event log through the user, product and interaction builds.

Nine events, worked out by hand with cutoff 2019-10-01 and as-of 2019-11-30:
a purchase just before the cutoff, a view exactly at it, one user whose last
event falls on the as-of day (recency -1), an 'other' event type, NULL
category, brand and price.
"""

from __future__ import annotations

import datetime as dt

import pytest

from shoplens.operators.filters import since
from shoplens.plans import labels, products, reports, users
from shoplens.schema import EVENT_SCHEMA

NOW = dt.datetime(2020, 1, 1, 12, 0, 0)
CUTOFF = dt.datetime(2019, 10, 1)


def t(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


ROWS = [
    (t("2019-09-30 23:59:59"), "purchase", 10, 1, "a.x", "acme", 999.0, 1),
    (t("2019-10-01 00:00:00"), "view", 10, 1, "a.x", "acme", 100.0, 1),
    (t("2019-11-20 05:00:00"), "cart", 10, 1, "a.x", "acme", 110.0, 1),
    (t("2019-11-20 12:00:00"), "purchase", 10, 1, "a.x", "acme", 120.0, 1),
    (t("2019-11-20 17:00:00"), "purchase", 20, 2, "unknown", "unknown", 130.0, 1),
    (t("2019-11-22 22:00:00"), "view", 10, 1, "a.x", None, 200.0, 1),
    (t("2019-11-30 10:00:00"), "purchase", 30, None, None, None, None, 2),
    (t("2019-10-30 00:00:00"), "cart", 20, 2, "unknown", "unknown", 130.0, 3),
    (t("2019-10-30 00:00:01"), "other", 20, 2, "unknown", "unknown", 130.0, 4),
]


@pytest.fixture(scope="module")
def events(spark):
    rows = [r + (f"s{i}",) for i, r in enumerate(ROWS)]
    return spark.createDataFrame(rows, EVENT_SCHEMA)


@pytest.fixture(scope="module")
def recent(events):
    return since(events, CUTOFF)


def by_key(rows, key="user_id"):
    return {r[key]: r for r in rows}


def test_user_activity(recent):
    got = by_key(users.user_activity(recent).collect())
    assert set(got) == {1, 2, 3, 4}
    u1 = got[1]
    assert (u1.total_events, u1.view_count, u1.cart_count, u1.purchase_count) == (5, 2, 1, 2)
    assert (u1.cart_conversion_rate, u1.purchase_conversion_rate) == (0.5, 2.0)
    assert u1.total_spent == 250.0
    assert (u1.unique_products_interacted, u1.unique_products_purchased) == (2, 2)
    assert (got[2].total_events, got[2].purchase_count, got[2].total_spent) == (1, 1, 0.0)
    assert (got[4].total_events, got[4].view_count, got[4].cart_count, got[4].purchase_count) == (1, 0, 0, 0)


def test_user_rfm(recent):
    got = by_key(users.user_rfm(recent).collect())
    expect = {
        1: (7, 1, 250.0, 523, "Recent Customers", "active"),
        2: (-1, 1, 0.0, 521, "Recent Customers", "active"),
        3: (31, 0, 0.0, 211, "Others", "lapsed"),
        4: (30, 0, 0.0, 311, "Promising", "active"),
    }
    for uid, (rec, freq, mon, comb, seg, status) in expect.items():
        r = got[uid]
        assert (r.recency, r.frequency, r.monetary, r.combined, r.segment, r.activity_status) == (
            rec, freq, mon, comb, seg, status)


def test_category_preferences_and_time_patterns(recent):
    prefs = {(r.user_id, r.category_key): r.preference_pct for r in users.user_category_preferences(recent).collect()}
    assert prefs == {(1, "1"): 66.67, (1, "2"): 33.33, (2, "unknown"): 100.0, (3, "2"): 100.0, (4, "2"): 0.0}
    times = by_key(users.user_time_patterns(recent).collect())
    assert tuple(times[1][1:]) == (20.0, 20.0, 20.0, 40.0)
    assert tuple(times[2][1:]) == (100.0, 0.0, 0.0, 0.0)
    assert tuple(times[3][1:]) == (0.0, 0.0, 0.0, 100.0)


def test_nested_user_features(recent):
    got = by_key(users.user_features(recent, NOW).collect())
    u1 = got[1]
    assert u1.category_preferences == {"1": 66.67, "2": 33.33}
    assert u1.rfm_metrics.rfm_score.segment == "Recent Customers"
    assert u1.rfm_metrics.monetary == u1.basic_metrics.total_spent == 250.0
    assert u1.last_updated == NOW
    assert got[4].category_preferences == {"2": 0.0}


def test_product_features(recent):
    got = by_key(products.product_features(recent, NOW).collect(), "product_id")
    p10, p20, p30 = got[10], got[20], got[30]
    assert (p10.view_count, p10.cart_count, p10.purchase_count, p10.unique_users) == (2, 1, 1, 1)
    assert (p10.price, p10.cart_rate, p10.purchase_rate, p10.brand) == (115.0, 0.5, 1.0, None)
    assert (p20.view_count, p20.cart_count, p20.purchase_count, p20.unique_users) == (0, 1, 1, 3)
    assert (p20.price, p20.cart_rate, p20.purchase_rate, p20.brand) == (130.0, 0.0, 1.0, "unknown")
    assert (p30.price, p30.cart_rate, p30.purchase_rate) == (None, 0.0, 0.0)


def test_product_variants_fan_out(recent):
    rows = products.product_variants(recent).collect()
    counts = {}
    for r in rows:
        counts[r.product_id] = counts.get(r.product_id, 0) + 1
    assert counts == {10: 4, 20: 1, 30: 1}


def test_reports_ignore_cutoff(events):
    funnel = [tuple(r) for r in reports.purchase_funnel(events).collect()]
    assert funnel == [("View", 1), ("Cart", 2), ("Purchase", 2)]
    assert tuple(reports.cart_abandonment(events).first()) == (2, 2, 0)
    assert [tuple(r) for r in reports.top_brands(events).collect()] == [(1, "acme", 2)]
    assert [tuple(r) for r in reports.top_categories(events).collect()] == [(1, "a.x", 5)]


def test_labels_all_zero(spark, recent, events):
    built = users.user_features(recent, NOW)
    bought = labels.purchases(events)
    windows = {r.user_id: r.valid for r in labels.label_windows(built, bought).collect()}
    assert windows == {1: True, 2: False, 3: True, 4: True}
    got = {r.user_id: r.label for r in labels.purchase_labels(labels.label_windows(built, bought), bought).collect()}
    assert got == {1: 0, 2: 0, 3: 0, 4: 0}


def test_purchase_recency_basis(recent):
    from shoplens.config import FeatureConfig

    got = by_key(users.user_rfm(recent, FeatureConfig(recency_basis="purchase")).collect())
    assert (got[1].recency, got[1].activity_status) == (9, "active")
    assert (got[3].recency, got[3].activity_status, got[3].r_score) == (999, "inactive", 1)
    assert (got[4].recency, got[4].activity_status) == (999, "inactive")
