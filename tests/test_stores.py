"""Versioned stores, key upserts and the incremental refresh."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shoplens.jobs import stores
from shoplens.plans import refresh, users
from shoplens.sources.store import VersionedStore, merge_by_key

SCHEMA = "k bigint, a string, b double, last_updated timestamp_ntz"
OLD = dt.datetime(2019, 1, 1)
NOW = dt.datetime(2020, 2, 2, 2, 2, 2)


def test_merge_replaces_fields_inserts_and_keeps(spark):
    store = spark.createDataFrame([(1, "x", 1.0, OLD), (2, "y", 2.0, OLD)], SCHEMA)
    updates = spark.createDataFrame([(1, None, 5.0), (3, "z", 3.0)], "k bigint, a string, b double")
    got = {r.k: tuple(r) for r in merge_by_key(store, updates, ["k"], NOW).collect()}
    assert got == {1: (1, None, 5.0, NOW), 2: (2, "y", 2.0, OLD), 3: (3, "z", 3.0, NOW)}


def test_merge_twice_equals_once(spark):
    store = spark.createDataFrame([(1, "x", 1.0, OLD), (2, "y", 2.0, OLD)], SCHEMA)
    updates = spark.createDataFrame([(1, "n", 5.0)], "k bigint, a string, b double")
    once = merge_by_key(store, updates, ["k"], NOW)
    twice = merge_by_key(once, updates, ["k"], NOW)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_versioned_store_switches_to_newest(spark, scratch):
    store = VersionedStore(spark, f"{scratch}/s", ["k"])
    assert store.latest_version() is None
    v1 = store.commit(spark.createDataFrame([(1, "x", 1.0, OLD)], SCHEMA), OLD)
    v2 = store.upsert(spark.createDataFrame([(2, "y", 2.0)], "k bigint, a string, b double"), NOW)
    assert store.versions() == [v1, v2]
    assert sorted(r.k for r in store.read().collect()) == [1, 2]
    assert [r.k for r in store.read(v1).collect()] == [1]
    nested = store.read_fields(["a", "last_updated"])
    assert nested.columns == ["a", "last_updated"]


def test_upsert_job_keeps_every_stored_key(spark, sf001):
    prior = stores.stored_users(spark, sf001)
    merged = stores.upsert_user_features(spark, sf001)
    assert merged.count() == merged.select("user_id").distinct().count()
    assert prior.join(merged, "user_id", "left_anti").count() == 0
    stamps = merged.join(prior.select("user_id", F.col("last_updated").alias("old")), "user_id", "left")
    refreshed = stamps.filter(F.col("old").isNull() | (F.col("last_updated") != F.col("old")))
    assert refreshed.select("last_updated").distinct().count() == 1


def test_incremental_refresh_touches_only_stale_users(spark, sf001):
    prior = stores.stored_users(spark, sf001)
    events = stores.feature_events(spark, sf001)
    stale = {r.user_id for r in refresh.refresh_set(events, prior).collect()}
    merged = stores.incremental_feature_refresh(spark, sf001)
    before = {r.user_id: r for r in prior.collect()}
    after = {r.user_id: r for r in merged.collect()}
    now = max(r.last_updated for r in after.values())
    assert {u for u, row in after.items() if row.last_updated == now} == stale
    built = {r.user_id: r for r in users.user_features(events, now).collect()}
    assert all(after[u] == built[u] for u in stale)
    assert set(before) <= set(after)
    assert all(after[u] == row for u, row in before.items() if u not in stale)


def test_build_counts_reconcile(spark, sf001):
    rows = stores.feature_count_reconciliation(spark, sf001).collect()
    assert [r.event_type for r in rows] == ["view", "cart", "purchase"]
    assert all(r.consistent for r in rows)
