"""Report jobs over the whole event log of a warehouse folder.

Each job takes a session and the folder holding the shop tables and returns
the report as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.plans import reports
from shoplens.session import ensure_utc, run_folder
from shoplens.sources.tables import read_events


def events_of(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return read_events(spark, folder)


def event_type_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Events per exact event type, largest first."""
    return reports.event_type_distribution(events_of(spark, folder))


def purchase_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct viewers, carters and purchasers over the whole log."""
    return reports.purchase_funnel(events_of(spark, folder))


def daily_purchase_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct viewers, carters and purchasers per calendar day."""
    return reports.daily_purchase_funnel(events_of(spark, folder))


def session_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions with a view, a cart and a purchase, and their shares."""
    return reports.session_funnel(events_of(spark, folder))


def daily_event_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Events per calendar day."""
    return reports.daily_event_volume(events_of(spark, folder))


def hourly_event_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Events per hour of day, all 24 hours."""
    return reports.hourly_event_trend(events_of(spark, folder))


def price_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty-bin histogram of prices strictly between 0 and 1000."""
    return reports.price_histogram(events_of(spark, folder))


def capped_price_rows(spark: SparkSession, folder: str) -> DataFrame:
    """At most a million prices strictly between 0 and 1000."""
    return reports.capped_price_rows(events_of(spark, folder))


def events_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Event count per user with fewer than 500 events."""
    return reports.events_per_user(events_of(spark, folder))


def user_activity_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Users per event count, among users with fewer than 500 events."""
    return reports.user_activity_distribution(events_of(spark, folder))


def category_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Conversion per known category with more than 1000 views."""
    return reports.category_conversion(events_of(spark, folder))


def brand_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Views, carts, purchases and conversion per known brand."""
    return reports.brand_conversion(events_of(spark, folder))


def cart_abandonment(spark: SparkSession, folder: str) -> DataFrame:
    """Carting users, purchasing users and their difference."""
    return reports.cart_abandonment(events_of(spark, folder))


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty known categories with the most events."""
    return reports.top_categories(events_of(spark, folder))


def top_brands(spark: SparkSession, folder: str) -> DataFrame:
    """The fifteen known brands with the most purchases."""
    return reports.top_brands(events_of(spark, folder))


def top_converting_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The fifteen best-converting categories with more than 1000 views."""
    return reports.top_converting_categories(events_of(spark, folder))


def duplicate_event_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Exact repeated event rows per day."""
    return reports.duplicate_event_audit(events_of(spark, folder))


def run_eda_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ten reports into a fresh run folder; one row per report.

    Columns: report, succeeded, rows.
    """
    results = reports.run_eda_reports(events_of(spark, folder), run_folder(spark, "eda_reports"))
    return reports.eda_summary(results)
