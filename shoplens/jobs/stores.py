"""Jobs over the stored feature tables: reports, upserts and refreshes.

Upsert jobs merge a fresh build into a store and commit the result as a new
version, which they return as read back by a reader. ``root`` names the folder
of the store; its first version starts from the stored table in ``folder``, each
later one from the newest before it. Without ``root`` a fresh folder is taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.jobs.features import feature_events
from shoplens.plans import interactions, products, refresh, segments, stored, users
from shoplens.schema import (
    INTERACTION_FEATURES_SCHEMA,
    INTERACTION_KEY,
    PRODUCT_FEATURES_SCHEMA,
    PRODUCT_KEY,
    USER_FEATURES_SCHEMA,
    USER_KEY,
    USER_SEGMENTS_SCHEMA,
)
from shoplens.session import ensure_utc, run_folder, side_by_side
from shoplens.sources.store import VersionedStore, run_timestamp, stamp, written
from shoplens.sources.tables import INTERACTION_STORE, PRODUCT_STORE, USER_STORE, read_table


def stored_users(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, folder, USER_STORE)


def flatten_user_features(spark: SparkSession, folder: str) -> DataFrame:
    """Stored user features as one flat row per user."""
    return stored.flatten_user_features(stored_users(spark, folder))


def user_segment_view(spark: SparkSession, folder: str) -> DataFrame:
    """Activity status, total spent and RFM segment per stored user."""
    return users.user_segment_view(stored_users(spark, folder))


def segment_status_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Stored users and spending per RFM segment and activity status."""
    return stored.segment_status_matrix(stored_users(spark, folder))


def activity_status_share(spark: SparkSession, folder: str) -> DataFrame:
    """Users and percent per activity status."""
    return stored.activity_status_share(stored_users(spark, folder))


def rfm_segment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored users per RFM segment, largest first."""
    return stored.rfm_segment_counts(stored_users(spark, folder))


def spend_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty-bin histogram of stored users' total spending."""
    return stored.spend_histogram(stored_users(spark, folder))


def spend_density_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Density curve of stored users' total spending."""
    return stored.spend_density_curve(stored_users(spark, folder))


def _store(spark: SparkSession, name: str, keys, schema, root: str | None) -> VersionedStore:
    return VersionedStore(spark, root or run_folder(spark, name), keys, schema)


def _current(store: VersionedStore, prior: DataFrame) -> DataFrame:
    """The store's newest version, or ``prior`` while it has none."""
    version = store.latest_version()
    return store.read(version) if version else prior


def _upsert(store: VersionedStore, prior: DataFrame, build: DataFrame, now) -> DataFrame:
    store.upsert(build, now, base=_current(store, prior))
    return store.read()


def upsert_user_features(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Merge a fresh user build into the stored user table; new version."""
    now = run_timestamp()
    build = users.user_features(feature_events(spark, folder), now)
    store = _store(spark, "user_features", USER_KEY, USER_FEATURES_SCHEMA, root)
    return _upsert(store, stored_users(spark, folder), build, now)


def upsert_product_features(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Merge a fresh product build into the stored product table; new version."""
    now = run_timestamp()
    build = products.product_features(feature_events(spark, folder), now)
    store = _store(spark, "product_features", PRODUCT_KEY, PRODUCT_FEATURES_SCHEMA, root)
    return _upsert(store, read_table(spark, folder, PRODUCT_STORE), build, now)


def upsert_interaction_features(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Merge a fresh interaction build into the stored interaction table."""
    now = run_timestamp()
    build = interactions.interaction_features(feature_events(spark, folder), now)
    store = _store(spark, "interaction_features", INTERACTION_KEY, INTERACTION_FEATURES_SCHEMA, root)
    return _upsert(store, read_table(spark, folder, INTERACTION_STORE), build, now)


def incremental_feature_refresh(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Recompute only users with newer events (or none stored) and merge."""
    now = run_timestamp()
    store = _store(spark, "user_features", USER_KEY, USER_FEATURES_SCHEMA, root)
    current = _current(store, stored_users(spark, folder))
    events, work = feature_events(spark, folder), run_folder(spark, "incremental_refresh")
    ids = written(refresh.refresh_set(events, current), f"{work}/users")
    mine = events.join(ids, "user_id", "left_semi")
    summary = written(users.activity_summary(mine), f"{work}/summary")
    days = users.purchase_days(mine)
    store.upsert(users.user_features_from_summary(summary, days, now), now, base=current)
    return store.read()


def segment_users(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Learn groups of users who behave alike; segment 1 is the largest.

    Writes the user_segments store, and the segments' sizes and mean features
    beside it. Returns the segments of this run.
    """
    now, work = run_timestamp(), run_folder(spark, "segment_users")
    root = root or work
    features = written(users.flat_features(feature_events(spark, folder)), f"{work}/features")
    groups = written(segments.user_groups(segments.scaled_points(features)), f"{work}/groups")
    found = segments.numbered_by_size(groups)
    store = VersionedStore(spark, f"{root}/user_segments", USER_KEY, USER_SEGMENTS_SCHEMA)
    store.upsert(found, now)
    current = store.read().filter(F.col("last_updated") == stamp(now)).select("user_id", "segment")
    segments.segment_profiles(current, features).withColumn("built_at", stamp(now)).write.mode("append").parquet(f"{root}/segment_profiles")
    return current


def segment_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Stored users moved between RFM segments by a fresh build."""
    return refresh.segment_transitions(stored_users(spark, folder), users.user_rfm(feature_events(spark, folder)))


def feature_count_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Event totals against the user, product and interaction builds."""
    return refresh.feature_count_reconciliation(feature_events(spark, folder), run_timestamp())


def build_all_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build and upsert all three feature tables, then their summary reports.

    The log is first reduced to one row per user, product and category, from
    which most features follow. Tables and reports are written under one run folder; the result lists
    each with its row count (columns: output, kind, rows, path).
    """
    now = run_timestamp()
    root = run_folder(spark, "build_all_features")
    events = feature_events(spark, folder)
    summary = written(users.activity_summary(events), f"{root}/summary")
    pairs = users.pairs_from_summary(summary)
    stores = {
        "user_features": (VersionedStore(spark, f"{root}/user_features", USER_KEY, USER_FEATURES_SCHEMA),
                          users.user_features_from_summary(summary, users.purchase_days(events), now), stored_users(spark, folder)),
        "product_features": (VersionedStore(spark, f"{root}/product_features", PRODUCT_KEY, PRODUCT_FEATURES_SCHEMA),
                             products.product_features(events, now, pairs), read_table(spark, folder, PRODUCT_STORE)),
        "interaction_features": (
            VersionedStore(spark, f"{root}/interaction_features", INTERACTION_KEY, INTERACTION_FEATURES_SCHEMA),
            interactions.scored_pairs(pairs), read_table(spark, folder, INTERACTION_STORE)),
    }
    tables = {}
    for name, (store, build, prior) in stores.items():
        store.upsert(build, now, base=prior)
        tables[name] = store.read()

    user_table, product_table, pair_table = (
        tables["user_features"], tables["product_features"], tables["interaction_features"])
    summaries = {
        "activity_status_share": stored.activity_status_share(user_table),
        "rfm_segment_counts": stored.rfm_segment_counts(user_table),
        "spend_histogram": stored.spend_histogram(user_table),
        "spend_density_curve": stored.spend_density_curve(user_table),
        "top_viewed_products": products.top_viewed_products(product_table),
        "top_cart_rate_products": products.top_cart_rate_products(product_table),
        "largest_categories": products.largest_categories(product_table),
        "category_price_box": products.category_price_box(products.products_in_top_categories(product_table)),
        "interaction_totals": interactions.interaction_totals(pair_table),
        "products_per_user_histogram": interactions.products_per_user_histogram(pair_table),
        "products_per_user_density": interactions.products_per_user_density(pair_table),
        "users_per_product_histogram": interactions.users_per_product_histogram(pair_table),
        "users_per_product_density": interactions.users_per_product_density(pair_table),
    }
    paths = {name: f"{root}/reports/{name}" for name in summaries}
    reports = side_by_side({name: lambda df=df, path=paths[name]: written(df, path).count() for name, df in summaries.items()})
    rows = [(name, "table", df.count(), None) for name, df in tables.items()]
    rows += [(name, "report", n, paths[name] if n is not None else None) for name, n in reports.items()]
    return spark.createDataFrame(rows, "output string, kind string, rows bigint, path string")
