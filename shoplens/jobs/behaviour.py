"""Jobs on shoppers' behaviour over time, each taking (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.jobs.features import feature_events
from shoplens.jobs.reports import events_of
from shoplens.plans import behaviour
from shoplens.session import ensure_utc, run_folder
from shoplens.sources.store import VersionedStore, run_timestamp
from shoplens.sources.tables import ARRIVALS, read_table


def abandoned_cart_items(spark: SparkSession, folder: str) -> DataFrame:
    """Products left in carts, for reminders."""
    return behaviour.abandoned_cart_items(events_of(spark, folder))


def monthly_category_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases, revenue and buyers per month and level of the category path."""
    return behaviour.monthly_category_sales(events_of(spark, folder))


def weekly_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Users of each first week who are active again in later weeks."""
    return behaviour.weekly_cohort_retention(events_of(spark, folder))


def rolling_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Daily, weekly and monthly active users for every day of the log."""
    return behaviour.rolling_active_users(events_of(spark, folder))


def purchase_journeys(spark: SparkSession, folder: str) -> DataFrame:
    """Views, sessions and time before each purchase."""
    return behaviour.purchase_journeys(events_of(spark, folder))


def late_event_report(spark: SparkSession, folder: str) -> DataFrame:
    """Events per arrival lag, to size a stream's watermark."""
    ensure_utc(spark)
    return behaviour.late_event_report(read_table(spark, folder, ARRIVALS))


def build_session_features(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Build the session feature table and commit it as a new version."""
    now, work = run_timestamp(), run_folder(spark, "session_features")
    built = behaviour.session_features(feature_events(spark, folder), now, f"{work}/numbered")
    store = VersionedStore(spark, root or f"{work}/store", ("user_id", "user_session"))
    return store.read(store.commit(built, now))
