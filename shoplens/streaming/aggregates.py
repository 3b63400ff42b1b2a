"""Stateful streaming aggregates over the event stream.

Each plan is an update-mode aggregation: Spark keeps one state row per key in
its checkpointed state store and emits the keys a micro-batch changed. None
sets a watermark, because no event may be dropped for lateness; the state is
one row per key of the output table, which is what the table holds anyway.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.config import CART, DEFAULT_FEATURES, PURCHASE, VIEW
from shoplens.functions.rates import interaction_score
from shoplens.operators.filters import is_type, since

EVENT_TYPE_COUNTS_SCHEMA = T.StructType(
    [T.StructField("event_type", T.StringType()), T.StructField("count", T.LongType())]
)
HOURLY_VOLUME_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("window_end", T.TimestampNTZType()),
        T.StructField("events", T.LongType()),
    ]
)
INTERACTION_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("view_count", T.LongType()),
        T.StructField("cart_count", T.LongType()),
        T.StructField("purchase_count", T.LongType()),
        T.StructField("interaction_score", T.LongType()),
        T.StructField("last_interaction", T.TimestampNTZType()),
    ]
)
USER_LAST_SEEN_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("first_event_time", T.TimestampNTZType()),
        T.StructField("last_event_time", T.TimestampNTZType()),
        T.StructField("events", T.LongType()),
    ]
)
USER_STAGES_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("did_view", T.IntegerType()),
        T.StructField("did_cart", T.IntegerType()),
        T.StructField("did_purchase", T.IntegerType()),
    ]
)


def event_type_counts(events: DataFrame) -> DataFrame:
    """Running count per exact event type."""
    return events.groupBy("event_type").agg(F.count(F.lit(1)).alias("count"))


def hourly_volume(events: DataFrame) -> DataFrame:
    """Event count per tumbling one-hour event-time window, late rows included."""
    per_window = events.groupBy(F.window("event_time", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("events"))
    return per_window.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "events"
    )


def interaction_counts(events: DataFrame, cutoff: dt.datetime = DEFAULT_FEATURES.cutoff) -> DataFrame:
    """Per (user, product) since the cutoff: counts, score, last event time."""
    pairs = since(events, cutoff).groupBy("user_id", "product_id").agg(
        F.count_if(is_type(VIEW)).cast("bigint").alias("view_count"),
        F.count_if(is_type(CART)).cast("bigint").alias("cart_count"),
        F.count_if(is_type(PURCHASE)).cast("bigint").alias("purchase_count"),
        F.max("event_time").alias("last_interaction"),
    )
    score = interaction_score(F.col("view_count"), F.col("cart_count"), F.col("purchase_count"))
    return pairs.select(
        "user_id", "product_id", "view_count", "cart_count", "purchase_count",
        score.cast("bigint").alias("interaction_score"), "last_interaction",
    )


def user_last_seen(events: DataFrame) -> DataFrame:
    """Per user: first and last event time and event count."""
    return events.groupBy("user_id").agg(
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
        F.count(F.lit(1)).alias("events"),
    )


def user_stages(events: DataFrame) -> DataFrame:
    """Per user: whether they ever viewed, carted, purchased (1 or 0)."""
    return events.groupBy("user_id").agg(
        *[F.max(is_type(t).cast("int")).alias(f"did_{t}") for t in (VIEW, CART, PURCHASE)]
    )


def funnel_from_stages(stages: DataFrame) -> DataFrame:
    """The three funnel rows from the per-user stage table."""
    sums = stages.agg(*[F.coalesce(F.sum(f"did_{t}"), F.lit(0)).cast("bigint").alias(t) for t in (VIEW, CART, PURCHASE)])
    stacked = sums.select(F.expr("stack(3, 0, 'View', view, 1, 'Cart', cart, 2, 'Purchase', purchase) as (ord, stage, users)"))
    return stacked.orderBy("ord").select("stage", "users")
