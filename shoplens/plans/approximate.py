"""Sketch-based aggregates: bounded-error distinct counts and quantiles.

HyperLogLog++ distinct counts and Greenwald-Khanna style quantile summaries
have fixed-size per-group buffers that merge map-side, so a key holding a
third of all rows costs one small sketch per task instead of a per-key set
of values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.time import event_day
from shoplens.operators.filters import known

# Two to this power registers keep the error of a distinct count within 5%, and
# small groups nearly exact: the sketch lists few values before it estimates.
SKETCH_BITS = 14
# Quantile summary accuracy: rank error at most 1 / accuracy of the count.
QUANTILE_ACCURACY = 10_000


def approx_distinct_per_key(events: DataFrame, key: Column, value: str, key_name: str) -> DataFrame:
    """Exact rows and bounded-error distinct ``value`` count per key, in one pass."""
    return events.groupBy(key.alias(key_name)).agg(
        F.count(F.lit(1)).alias("events"),
        F.hll_sketch_estimate(F.hll_sketch_agg(value, F.lit(SKETCH_BITS))).alias("approx_users"),
    )


def approx_daily_unique_users(events: DataFrame) -> DataFrame:
    """Per day: exact event count and approximate distinct users."""
    return approx_distinct_per_key(events, event_day(F.col("event_time")), "user_id", "day").orderBy("day")


def approx_users_per_product(events: DataFrame) -> DataFrame:
    """Per product: exact event count and approximate distinct users."""
    return approx_distinct_per_key(events, F.col("product_id"), "user_id", "product_id")


def approx_product_median_price(events: DataFrame) -> DataFrame:
    """Per product: number of prices and an approximate median (one of them)."""
    return events.groupBy("product_id").agg(
        F.count("price").alias("prices"),
        F.percentile_approx("price", 0.5, QUANTILE_ACCURACY).alias("approx_median"),
    )


def approx_category_price_quartiles(events: DataFrame) -> DataFrame:
    """Per known category: number of prices and approximate quartiles."""
    priced = known(events, "category_code").filter(F.col("price").isNotNull())
    q = F.percentile_approx("price", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), QUANTILE_ACCURACY)
    per_code = priced.groupBy("category_code").agg(F.count(F.lit(1)).alias("prices"), q.alias("q"))
    return per_code.select(
        "category_code", "prices", F.col("q")[0].alias("q1"), F.col("q")[1].alias("q2"), F.col("q")[2].alias("q3")
    )
