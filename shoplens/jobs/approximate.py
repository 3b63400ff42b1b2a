"""Approximate aggregate jobs for dashboards over the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.jobs.features import feature_events
from shoplens.jobs.reports import events_of
from shoplens.plans import approximate


def approx_daily_unique_users(spark: SparkSession, folder: str) -> DataFrame:
    """Events and approximate distinct users per day, whole log."""
    return approximate.approx_daily_unique_users(events_of(spark, folder))


def approx_users_per_product(spark: SparkSession, folder: str) -> DataFrame:
    """Events and approximate distinct users per product since the cutoff."""
    return approximate.approx_users_per_product(feature_events(spark, folder))


def approx_product_median_price(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median price per product since the cutoff."""
    return approximate.approx_product_median_price(feature_events(spark, folder))


def approx_category_price_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate price quartiles per known category, whole log."""
    return approximate.approx_category_price_quartiles(events_of(spark, folder))
