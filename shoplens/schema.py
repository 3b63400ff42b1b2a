"""Schemas of the event log, the raw CSV rows and the three feature tables."""

from __future__ import annotations

from pyspark.sql import types as T

EVENT_COLUMNS = (
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "user_id",
    "user_session",
)

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("category_code", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("user_session", T.StringType()),
    ]
)

# The nine event fields as text, the way a header CSV file holds them.
RAW_EVENT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in EVENT_COLUMNS])

# Raw rows identified by their file and 1-based line number (line 1 = header).
RAW_ROW_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
    + list(RAW_EVENT_SCHEMA.fields)
)

LOADED_EVENT_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
    + list(EVENT_SCHEMA.fields)
)

BASIC_METRICS = T.StructType(
    [
        T.StructField("total_events", T.LongType()),
        T.StructField("view_count", T.LongType()),
        T.StructField("cart_count", T.LongType()),
        T.StructField("purchase_count", T.LongType()),
        T.StructField("total_spent", T.DoubleType()),
        T.StructField("unique_products_interacted", T.LongType()),
        T.StructField("unique_products_purchased", T.LongType()),
    ]
)

CONVERSION_METRICS = T.StructType(
    [
        T.StructField("cart_conversion_rate", T.DoubleType()),
        T.StructField("purchase_conversion_rate", T.DoubleType()),
    ]
)

RFM_SCORE = T.StructType(
    [
        T.StructField("r_score", T.IntegerType()),
        T.StructField("f_score", T.IntegerType()),
        T.StructField("m_score", T.IntegerType()),
        T.StructField("combined", T.IntegerType()),
        T.StructField("segment", T.StringType()),
    ]
)

RFM_METRICS = T.StructType(
    [
        T.StructField("recency", T.LongType()),
        T.StructField("frequency", T.LongType()),
        T.StructField("monetary", T.DoubleType()),
        T.StructField("rfm_score", RFM_SCORE),
        T.StructField("activity_status", T.StringType()),
    ]
)

TIME_PATTERNS = T.StructType(
    [
        T.StructField("morning", T.DoubleType()),
        T.StructField("afternoon", T.DoubleType()),
        T.StructField("evening", T.DoubleType()),
        T.StructField("night", T.DoubleType()),
    ]
)

USER_FEATURES_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("basic_metrics", BASIC_METRICS),
        T.StructField("conversion_metrics", CONVERSION_METRICS),
        T.StructField("rfm_metrics", RFM_METRICS),
        T.StructField("category_preferences", T.MapType(T.StringType(), T.DoubleType())),
        T.StructField("time_patterns", TIME_PATTERNS),
        T.StructField("last_updated", T.TimestampNTZType()),
    ]
)

PRODUCT_FEATURES_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("category_code", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("view_count", T.LongType()),
        T.StructField("cart_count", T.LongType()),
        T.StructField("purchase_count", T.LongType()),
        T.StructField("unique_users", T.LongType()),
        T.StructField("cart_rate", T.DoubleType()),
        T.StructField("purchase_rate", T.DoubleType()),
        T.StructField("last_updated", T.TimestampNTZType()),
    ]
)

INTERACTION_FEATURES_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("view_count", T.LongType()),
        T.StructField("cart_count", T.LongType()),
        T.StructField("purchase_count", T.LongType()),
        T.StructField("interaction_score", T.LongType()),
        T.StructField("last_interaction", T.TimestampNTZType()),
        T.StructField("last_updated", T.TimestampNTZType()),
    ]
)

USER_KEY = ("user_id",)
PRODUCT_KEY = ("product_id",)
INTERACTION_KEY = ("user_id", "product_id")

# One row per user: the products recommended to them, best first.
RECOMMENDED = T.StructType(
    [T.StructField("rank", T.IntegerType()), T.StructField("product_id", T.LongType()), T.StructField("score", T.DoubleType())]
)
RECOMMENDATIONS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("products", T.ArrayType(RECOMMENDED)),
        T.StructField("last_updated", T.TimestampNTZType()),
    ]
)

# One row per user: the learned group of users who behave alike.
USER_SEGMENTS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("segment", T.IntegerType()),
        T.StructField("last_updated", T.TimestampNTZType()),
    ]
)
