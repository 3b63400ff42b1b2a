"""Product feature plans and the reports drawn from the product build.

A product's statistics come from three aggregates on product_id (counts and
latest attributes; the median from price frequencies; distinct users from
(product, user) pairs), each combined map-side, so the hot product that holds
a tenth of the log reaches its final tasks as a handful of partial rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.config import CART, DEFAULT_PRODUCT_REPORTS, PURCHASE, VIEW, ProductReportConfig
from shoplens.functions.rates import conversion_rate
from shoplens.operators.filters import is_type
from shoplens.operators.ranking import top_k

ATTRIBUTE_COLUMNS = ("product_id", "category_id", "category_code", "brand", "price")

PRODUCT_COLUMNS = (
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "view_count",
    "cart_count",
    "purchase_count",
    "unique_users",
    "cart_rate",
    "purchase_rate",
)


def _count_if(cond: Column) -> Column:
    return F.count_if(cond).cast("bigint")


def product_activity(events: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Per product: view, cart, purchase counts, distinct users, median price
    and the attributes of its latest event.

    Three aggregates, each hash-partitioned on product_id, joined on it:

    - counts and the latest attributes: ties at the latest time go to the
      greatest (category_id, category_code, brand), NULL lowest and text by
      code point, which is exactly struct ordering. Spark sorts the input of
      such a maximum, so events are first hashed down to one row per product
      and attributes;
    - the exact median from (product, price) frequencies, so the percentile
      buffer holds one entry per distinct price and the hot product sends one
      partial row per task and price;
    - distinct users from (product, user) pairs.

    ``pairs`` may give the distinct (product, user) rows, to save finding them.
    Keeping the median apart from the distinct count matters: in one
    aggregate Spark's distinct rewrite would keep a percentile buffer per
    (product, user) pair.
    """
    by_attributes = events.groupBy("product_id", "category_id", "category_code", "brand").agg(
        F.max("event_time").alias("event_time"),
        _count_if(is_type(VIEW)).alias("view_count"),
        _count_if(is_type(CART)).alias("cart_count"),
        _count_if(is_type(PURCHASE)).alias("purchase_count"),
    )
    counts = by_attributes.groupBy("product_id").agg(
        *[F.sum(c).alias(c) for c in ("view_count", "cart_count", "purchase_count")],
        F.max(F.struct("event_time", "category_id", "category_code", "brand")).alias("latest"),
    )
    price_counts = (
        events.filter(F.col("price").isNotNull())
        .groupBy("product_id", "price")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    medians = price_counts.groupBy("product_id").agg(
        F.percentile("price", F.lit(0.5), F.col("_n")).alias("median_price")
    )
    pairs = pairs if pairs is not None else events.select("product_id", "user_id").distinct()
    users = pairs.groupBy("product_id").agg(F.count("user_id").alias("unique_users"))
    return counts.join(medians, "product_id", "left").join(users, "product_id", "left").withColumn(
        "unique_users", F.coalesce(F.col("unique_users"), F.lit(0)).cast("bigint")
    )


def _with_rates(products: DataFrame) -> DataFrame:
    return products.withColumns(
        {
            "cart_rate": conversion_rate(F.col("cart_count"), F.col("view_count")),
            "purchase_rate": conversion_rate(F.col("purchase_count"), F.col("cart_count")),
        }
    )


def product_features(events: DataFrame, now: dt.datetime, pairs: DataFrame | None = None) -> DataFrame:
    """One feature row per product with events, stamped with ``now``."""
    stats = _with_rates(product_activity(events, pairs))
    return stats.select(
        "product_id",
        F.col("latest.category_id").alias("category_id"),
        F.col("latest.category_code").alias("category_code"),
        F.col("latest.brand").alias("brand"),
        F.col("median_price").alias("price"),
        "view_count",
        "cart_count",
        "purchase_count",
        "unique_users",
        "cart_rate",
        "purchase_rate",
        F.lit(now).cast("timestamp_ntz").alias("last_updated"),
    )


def product_counts(events: DataFrame) -> DataFrame:
    """Per product view, cart and purchase counts only (no distinct, no median)."""
    return events.groupBy("product_id").agg(
        _count_if(is_type(VIEW)).alias("view_count"),
        _count_if(is_type(CART)).alias("cart_count"),
        _count_if(is_type(PURCHASE)).alias("purchase_count"),
    )


def product_attribute_variants(events: DataFrame) -> DataFrame:
    """Distinct (product, category id, category code, brand, price) rows."""
    return events.select(*ATTRIBUTE_COLUMNS).distinct()


def product_variants(events: DataFrame) -> DataFrame:
    """Product statistics fanned out over every attribute and price variant.

    price is the product's median, or the variant's own price when the
    product has no price at all; variants differing only in price thus give
    identical rows, and all are kept. The join on product_id is skewed
    towards products with many variants; adaptive execution splits such
    partitions.
    """
    stats = _with_rates(product_activity(events)).drop("latest")
    variants = product_attribute_variants(events)
    joined = variants.join(stats, "product_id", "left")
    return joined.select(
        "product_id",
        "category_id",
        "category_code",
        "brand",
        F.coalesce(F.col("median_price"), F.col("price")).alias("price"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in
          ("view_count", "cart_count", "purchase_count", "unique_users")],
        F.coalesce(F.col("cart_rate"), F.lit(0.0)).alias("cart_rate"),
        F.coalesce(F.col("purchase_rate"), F.lit(0.0)).alias("purchase_rate"),
    )


def top_viewed_products(products: DataFrame, config: ProductReportConfig = DEFAULT_PRODUCT_REPORTS) -> DataFrame:
    """Products with the most views; ties by product_id ascending."""
    ranked = top_k(products, config.top_viewed, [F.desc("view_count"), F.asc("product_id")])
    return ranked.select("rank", "product_id", "view_count")


def top_cart_rate_products(counts: DataFrame, config: ProductReportConfig = DEFAULT_PRODUCT_REPORTS) -> DataFrame:
    """Products with more than ``cart_rate_min_views`` views, by cart rate."""
    eligible = counts.filter(F.col("view_count") > config.cart_rate_min_views).withColumn(
        "cart_rate", F.col("cart_count").cast("double") / F.col("view_count")
    )
    ranked = top_k(eligible, config.top_cart_rate, [F.desc("cart_rate"), F.asc("product_id")])
    return ranked.select("rank", "product_id", "view_count", "cart_count", "cart_rate")


def largest_categories(products: DataFrame, config: ProductReportConfig = DEFAULT_PRODUCT_REPORTS) -> DataFrame:
    """Category codes holding the most products; NULL dropped, 'unknown' kept."""
    per_code = (
        products.filter(F.col("category_code").isNotNull())
        .groupBy("category_code")
        .agg(F.count(F.lit(1)).alias("products"))
    )
    ranked = top_k(per_code, config.largest_categories, [F.desc("products"), F.asc("category_code")])
    return ranked.select("rank", "category_code", "products")


def products_in_top_categories(
    products: DataFrame, config: ProductReportConfig = DEFAULT_PRODUCT_REPORTS
) -> DataFrame:
    """Product rows whose category is one of the largest categories.

    The category list has at most ``largest_categories`` rows, a fixed
    bound, so it is broadcast to the semi join.
    """
    top = largest_categories(products, config).select("category_code")
    return products.join(F.broadcast(top), "category_code", "left_semi").select(
        "product_id", "category_code", "price"
    )


def category_price_box(members: DataFrame) -> DataFrame:
    """Box-plot statistics of product prices per category.

    Quartiles interpolate at 0-based position p * (n - 1); whiskers are the
    extreme prices within 1.5 IQR of the quartiles; outliers lie beyond.
    The per-category statistics (one row per category) join back to the
    products, then a second aggregation finds whiskers and outliers.
    """
    priced = members.filter(F.col("price").isNotNull())
    quartiles = priced.groupBy("category_code").agg(
        F.count(F.lit(1)).alias("products"),
        F.percentile("price", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"),
    )
    stats = quartiles.select(
        "category_code",
        "products",
        F.col("q")[0].alias("q1"),
        F.col("q")[1].alias("median"),
        F.col("q")[2].alias("q3"),
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    low_fence = F.col("q1") - 1.5 * F.col("iqr")
    high_fence = F.col("q3") + 1.5 * F.col("iqr")
    price = F.col("price")
    return (
        priced.join(stats, "category_code")
        .groupBy("category_code", "products", "q1", "median", "q3")
        .agg(
            F.min(F.when(price >= low_fence, price)).alias("whisker_lo"),
            F.max(F.when(price <= high_fence, price)).alias("whisker_hi"),
            _count_if((price < low_fence) | (price > high_fence)).alias("outliers"),
        )
    )
