"""Feature build jobs: user, product and user-product tables and their reports.

Every job reads the event log of a warehouse folder, keeps events at or after
the feature cutoff, and returns a lazy DataFrame. Jobs that write a feature
table do so under a fresh run folder of the shared checkpoint location.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shoplens.config import DEFAULT_FEATURES, FeatureConfig
from shoplens.operators.cohort import restrict_to_cohort
from shoplens.operators.filters import since
from shoplens.operators.ranking import key_page, smallest_keys
from shoplens.plans import interactions, products, users
from shoplens.schema import INTERACTION_KEY, PRODUCT_KEY, USER_KEY
from shoplens.session import ensure_utc, run_folder
from shoplens.sources.store import VersionedStore, run_timestamp
from shoplens.sources.tables import read_events

USER_PAGE_SIZE = 10_000
USER_CAP = 100_000


def feature_events(spark: SparkSession, folder: str, config: FeatureConfig = DEFAULT_FEATURES) -> DataFrame:
    """Events at or after the feature cutoff (the filter reaches the scan)."""
    ensure_utc(spark)
    return since(read_events(spark, folder), config.cutoff)


# --- users -----------------------------------------------------------------


def user_activity_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user counts, distinct products, spend and conversion rates."""
    return users.user_activity(feature_events(spark, folder))


def user_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user recency, frequency, monetary, scores, segment and status."""
    return users.user_rfm(feature_events(spark, folder))


def rfm_segment_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Users and purchase revenue per RFM segment since the cutoff."""
    return users.segment_revenue(users.user_rfm(feature_events(spark, folder)))


def user_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """View, cart and purchase counts per user and category."""
    return users.user_category_counts(feature_events(spark, folder))


def user_hour_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Event counts per user and hour of day."""
    return users.user_hour_counts(feature_events(spark, folder))


def user_category_preferences(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's percent of the user's weighted engagement."""
    return users.user_category_preferences(feature_events(spark, folder))


def user_time_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Percent of each user's events per daypart."""
    return users.user_time_patterns(feature_events(spark, folder))


def build_user_features(spark: SparkSession, folder: str, now: dt.datetime | None = None) -> DataFrame:
    """The nested user feature table for every user with events."""
    return users.user_features(feature_events(spark, folder), now or run_timestamp())


def user_id_page(spark: SparkSession, folder: str, page: int = 0, page_size: int = USER_PAGE_SIZE) -> DataFrame:
    """One page of distinct active user ids in ascending order."""
    return key_page(feature_events(spark, folder), "user_id", page_size, page)


def capped_user_activity(spark: SparkSession, folder: str, cap: int = USER_CAP) -> DataFrame:
    """User activity for the ``cap`` smallest active user ids only.

    The cohort has at most ``cap`` ids, a fixed bound, so it is broadcast to
    the semi join that restricts the events.
    """
    events = feature_events(spark, folder)
    cohort = smallest_keys(events, "user_id", cap)
    return users.user_activity(restrict_to_cohort(events, cohort, ["user_id"], bounded=True))


# --- products --------------------------------------------------------------


def build_product_features(spark: SparkSession, folder: str, now: dt.datetime | None = None) -> DataFrame:
    """One feature row per product with events since the cutoff."""
    return products.product_features(feature_events(spark, folder), now or run_timestamp())


def product_attribute_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct attribute and price combinations per product."""
    return products.product_attribute_variants(feature_events(spark, folder))


def product_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Product statistics fanned out over attribute and price variants."""
    return products.product_variants(feature_events(spark, folder))


def top_viewed_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most viewed products."""
    return products.top_viewed_products(products.product_counts(feature_events(spark, folder)))


def top_cart_rate_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products with more than 100 views and the highest cart rate."""
    return products.top_cart_rate_products(products.product_counts(feature_events(spark, folder)))


def _product_build(spark: SparkSession, folder: str) -> DataFrame:
    return products.product_features(feature_events(spark, folder), run_timestamp())


def largest_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The eight category codes with the most products."""
    return products.largest_categories(_product_build(spark, folder))


def products_in_top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose category is one of the eight largest."""
    return products.products_in_top_categories(_product_build(spark, folder))


def category_price_box(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot statistics of product prices in the eight largest categories."""
    return products.category_price_box(products.products_in_top_categories(_product_build(spark, folder)))


# --- interactions ----------------------------------------------------------


def build_interaction_features(spark: SparkSession, folder: str, now: dt.datetime | None = None) -> DataFrame:
    """One scored row per user-product pair with events since the cutoff."""
    return interactions.interaction_features(feature_events(spark, folder), now or run_timestamp())


def _pairs(spark: SparkSession, folder: str) -> DataFrame:
    return interactions.interaction_counts(feature_events(spark, folder))


def interaction_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Grand totals of views, carts and purchases over interaction rows."""
    return interactions.interaction_totals(_pairs(spark, folder))


def products_per_user_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Thirty-bin histogram of distinct products per user."""
    return interactions.products_per_user_histogram(_pairs(spark, folder))


def products_per_user_density(spark: SparkSession, folder: str) -> DataFrame:
    """Density curve of distinct products per user."""
    return interactions.products_per_user_density(_pairs(spark, folder))


def users_per_product_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Thirty-bin histogram of distinct users per product."""
    return interactions.users_per_product_histogram(_pairs(spark, folder))


def users_per_product_density(spark: SparkSession, folder: str) -> DataFrame:
    """Density curve of distinct users per product."""
    return interactions.users_per_product_density(_pairs(spark, folder))


# --- written tables --------------------------------------------------------


def write_feature_table(spark: SparkSession, df: DataFrame, name: str, keys: tuple[str, ...]) -> DataFrame:
    """Commit a freshly built table to a new store under a run folder."""
    store = VersionedStore(spark, run_folder(spark, name), keys)
    store.commit(df)
    return store.read()


def write_user_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the nested user table, write it keyed by user_id, read it back."""
    now = run_timestamp()
    return write_feature_table(spark, build_user_features(spark, folder, now), "user_features", USER_KEY)


def write_product_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the product table, write it keyed by product_id, read it back."""
    now = run_timestamp()
    return write_feature_table(spark, build_product_features(spark, folder, now), "product_features", PRODUCT_KEY)


def write_interaction_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the interaction table, write it keyed by (user, product), read it back."""
    now = run_timestamp()
    built = build_interaction_features(spark, folder, now)
    return write_feature_table(spark, built, "interaction_features", INTERACTION_KEY)
