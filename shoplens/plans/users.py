"""User feature plans: activity, RFM, category preferences, daypart shares.

Input is the event log already restricted to the feature window (see
``shoplens.operators.since``). Shuffle plan: events are pre-aggregated per
(user, product) with map-side partial aggregation, and every per-user measure
except purchase days and categories rolls up from those pairs. A user with a
third of all events therefore never sends raw events to one task; only one
partial row per task and pair moves.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.config import CART, DEFAULT_FEATURES, PURCHASE, UNKNOWN, VIEW, FeatureConfig
from shoplens.functions.rates import conversion_rate, interaction_score, money, money_to_double, percent
from shoplens.functions.rfm import activity_status, recency_days, rfm_score_struct
from shoplens.functions.time import daypart, event_day, event_hour
from shoplens.operators.filters import is_type
from shoplens.operators.windows import share_of_total

DAYPART_COLUMNS = ("morning", "afternoon", "evening", "night")

ACTIVITY_COLUMNS = (
    "user_id",
    "total_events",
    "view_count",
    "cart_count",
    "purchase_count",
    "unique_products_interacted",
    "unique_products_purchased",
    "total_spent",
    "cart_conversion_rate",
    "purchase_conversion_rate",
)


def _count_if(cond: Column) -> Column:
    return F.count_if(cond).cast("bigint")


PAIR = ("user_id", "product_id")


def user_product_activity(events: DataFrame, with_dayparts: bool = False, keys: tuple[str, ...] = PAIR) -> DataFrame:
    """One row per ``keys``, (user_id, product_id): event counts, spend and last time.

    Columns: user_id, product_id, events, view_count, cart_count,
    purchase_count, spend (exact decimal sum of purchase prices, NULL when
    none), last_event_time; with ``with_dayparts`` also the events per
    daypart.
    """
    aggs = [
        F.count(F.lit(1)).alias("events"),
        _count_if(is_type(VIEW)).alias("view_count"),
        _count_if(is_type(CART)).alias("cart_count"),
        _count_if(is_type(PURCHASE)).alias("purchase_count"),
        F.sum(F.when(is_type(PURCHASE), money(F.col("price")))).alias("spend"),
        F.max("event_time").alias("last_event_time"),
        F.max(F.when(is_type(PURCHASE), F.col("event_time"))).alias("last_purchase_time"),
    ]
    if with_dayparts:
        part = daypart(event_hour(F.col("event_time")))
        aggs += [_count_if(part == F.lit(name)).alias(name) for name in DAYPART_COLUMNS]
    return events.groupBy(*keys).agg(*aggs)


def activity_summary(events: DataFrame) -> DataFrame:
    """One row per user, product and category, from which the user and the
    interaction features follow. Written once, it saves reading the log again."""
    return user_product_activity(events, with_dayparts=True, keys=(*PAIR, "category_id"))


def pairs_from_summary(summary: DataFrame) -> DataFrame:
    """The (user, product) rows of ``user_product_activity`` from a summary."""
    latest = ("last_event_time", "last_purchase_time")
    sums = [c for c in summary.columns if c not in (*PAIR, "category_id", *latest)]
    return summary.groupBy(*PAIR).agg(*[F.sum(c).alias(c) for c in sums], *[F.max(c).alias(c) for c in latest])


def _user_rollup(pairs: DataFrame, with_dayparts: bool) -> DataFrame:
    aggs = [
        F.sum("events").cast("bigint").alias("total_events"),
        F.sum("view_count").cast("bigint").alias("view_count"),
        F.sum("cart_count").cast("bigint").alias("cart_count"),
        F.sum("purchase_count").cast("bigint").alias("purchase_count"),
        F.count(F.lit(1)).alias("unique_products_interacted"),
        _count_if(F.col("purchase_count") > 0).alias("unique_products_purchased"),
        F.sum("spend").alias("spend"),
        F.max("last_event_time").alias("last_event_time"),
        F.max("last_purchase_time").alias("last_purchase_time"),
    ]
    if with_dayparts:
        aggs += [F.sum(name).cast("bigint").alias(name) for name in DAYPART_COLUMNS]
    return pairs.groupBy("user_id").agg(*aggs)


def _with_rates(users: DataFrame) -> DataFrame:
    return users.withColumns(
        {
            "total_spent": money_to_double(F.col("spend")),
            "cart_conversion_rate": conversion_rate(F.col("cart_count"), F.col("view_count")),
            "purchase_conversion_rate": conversion_rate(F.col("purchase_count"), F.col("cart_count")),
        }
    )


def user_activity(events: DataFrame) -> DataFrame:
    """Per-user counts, distinct products, exact spend and conversion rates.

    Columns: ``ACTIVITY_COLUMNS``. Other event types count only in
    total_events and unique_products_interacted.
    """
    users = _with_rates(_user_rollup(user_product_activity(events), with_dayparts=False))
    return users.select(*ACTIVITY_COLUMNS)


def purchase_days(events: DataFrame) -> DataFrame:
    """Per user, the number of distinct calendar days with a purchase."""
    days = events.filter(is_type(PURCHASE)).select("user_id", event_day(F.col("event_time")).alias("day"))
    return days.distinct().groupBy("user_id").agg(F.count(F.lit(1)).alias("frequency"))


# Recency of a user whose basis time is unknown (no purchase, with the
# purchase basis).
UNKNOWN_RECENCY_DAYS = 999


def _rfm_columns(users: DataFrame, config: FeatureConfig) -> DataFrame:
    """Add recency, monetary, the RFM record and the status to rolled-up users."""
    basis = "last_purchase_time" if config.recency_basis == "purchase" else "last_event_time"
    last = F.col(basis)
    scored = users.withColumns(
        {
            "recency": recency_days(last, config.as_of, UNKNOWN_RECENCY_DAYS),
            "frequency": F.coalesce(F.col("frequency"), F.lit(0)).cast("bigint"),
            "monetary": money_to_double(F.col("spend")),
        }
    )
    status = F.when(last.isNull(), F.lit("inactive")).otherwise(activity_status(F.col("recency"), config.active_days))
    return scored.withColumns(
        {
            "rfm_score": rfm_score_struct(F.col("recency"), F.col("frequency"), F.col("monetary")),
            "activity_status": status,
        }
    )


def user_rfm(events: DataFrame, config: FeatureConfig = DEFAULT_FEATURES) -> DataFrame:
    """Per-user recency, frequency, monetary, their scores, segment and status.

    recency: floored days from the latest event of any type (or the latest
    purchase, with ``recency_basis="purchase"``) to ``as_of``;
    frequency: distinct purchase days; monetary: exact purchase spend.
    Columns: user_id, recency, frequency, monetary, r_score, f_score,
    m_score, combined, segment, activity_status.
    """
    base = events.groupBy("user_id").agg(
        F.max("event_time").alias("last_event_time"),
        F.max(F.when(is_type(PURCHASE), F.col("event_time"))).alias("last_purchase_time"),
        F.sum(F.when(is_type(PURCHASE), money(F.col("price")))).alias("spend"),
    )
    users = base.join(purchase_days(events), "user_id", "left")
    scored = _rfm_columns(users, config)
    return scored.select(
        "user_id",
        "recency",
        "frequency",
        "monetary",
        F.col("rfm_score.r_score").alias("r_score"),
        F.col("rfm_score.f_score").alias("f_score"),
        F.col("rfm_score.m_score").alias("m_score"),
        F.col("rfm_score.combined").alias("combined"),
        F.col("rfm_score.segment").alias("segment"),
        "activity_status",
    )


def flat_features(events: DataFrame, config: FeatureConfig = DEFAULT_FEATURES) -> DataFrame:
    """Activity and recency, frequency, monetary in one flat row per user."""
    rfm = user_rfm(events, config).select("user_id", "recency", "frequency", "monetary")
    return user_activity(events).join(rfm, "user_id")


def segment_revenue(rfm: DataFrame) -> DataFrame:
    """Users and revenue (exact, to cents) per RFM segment held by a user."""
    return rfm.groupBy("segment").agg(
        F.count(F.lit(1)).alias("users"),
        F.round(F.sum(money(F.col("monetary"))), 2).cast("double").alias("revenue"),
    )


def category_key(category_id: Column) -> Column:
    """Category id as exact decimal text, or 'unknown' when NULL."""
    return F.coalesce(category_id.cast("string"), F.lit(UNKNOWN))


def user_category_counts(events: DataFrame) -> DataFrame:
    """View, cart and purchase counts per (user_id, category_id); NULL is a group."""
    return events.groupBy("user_id", "category_id").agg(
        _count_if(is_type(VIEW)).alias("view_count"),
        _count_if(is_type(CART)).alias("cart_count"),
        _count_if(is_type(PURCHASE)).alias("purchase_count"),
    )


def user_category_scores(counts: DataFrame, weights: tuple[int, int, int] = DEFAULT_FEATURES.weights) -> DataFrame:
    """Weighted engagement per (user_id, category_key), zero scores kept.

    category_key is one-to-one with category_id (a bigint's digits, or the
    word 'unknown' for NULL), so the (user, category_id) counts need no
    second grouping.
    """
    return counts.select(
        "user_id",
        category_key(F.col("category_id")).alias("category_key"),
        interaction_score(F.col("view_count"), F.col("cart_count"), F.col("purchase_count"), weights).alias("score"),
    )


def user_category_preferences(events: DataFrame, config: FeatureConfig = DEFAULT_FEATURES) -> DataFrame:
    """Each category's percent share of the user's weighted engagement.

    One row per (user_id, category_key); 0 when the user's total is 0.
    """
    scores = user_category_scores(user_category_counts(events), config.weights)
    shares = share_of_total(scores, ["user_id"], "score", "preference_pct")
    return shares.select("user_id", "category_key", "preference_pct")


def category_preference_maps(counts: DataFrame, config: FeatureConfig = DEFAULT_FEATURES) -> DataFrame:
    """Per user, a map from category_key to percent, keys in ascending order.

    The per-user collection holds one entry per category the user touched,
    so its size is bounded by the category count, not by the user's events.
    """
    scores = user_category_scores(counts, config.weights)
    per_user = scores.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("category_key", "score"))).alias("entries"),
        F.sum("score").alias("total"),
    )
    as_percent = F.transform(
        F.col("entries"), lambda e: F.struct(e["category_key"], percent(e["score"], F.col("total")))
    )
    return per_user.select("user_id", F.map_from_entries(as_percent).alias("category_preferences"))


def _time_pattern_columns(total: Column) -> list[Column]:
    return [percent(F.col(name), total).alias(name) for name in DAYPART_COLUMNS]


def user_time_patterns(events: DataFrame) -> DataFrame:
    """Percent of each user's events in the morning, afternoon, evening, night."""
    part = daypart(event_hour(F.col("event_time")))
    counts = events.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total"), *[_count_if(part == F.lit(name)).alias(name) for name in DAYPART_COLUMNS]
    )
    return counts.select("user_id", *_time_pattern_columns(F.col("total")))


def user_hour_counts(events: DataFrame) -> DataFrame:
    """Event count per (user_id, UTC hour of day); empty hours are absent."""
    return events.groupBy("user_id", event_hour(F.col("event_time")).alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("event_count")
    )


def user_features(
    events: DataFrame, now: dt.datetime, config: FeatureConfig = DEFAULT_FEATURES
) -> DataFrame:
    """The nested user feature table, one row per user with events."""
    pairs = user_product_activity(events, with_dayparts=True)
    return _joined_features(pairs, purchase_days(events), user_category_counts(events), now, config)


def user_features_from_summary(
    summary: DataFrame, days: DataFrame, now: dt.datetime, config: FeatureConfig = DEFAULT_FEATURES
) -> DataFrame:
    """The same table from a written ``activity_summary`` and ``purchase_days``."""
    counts = summary.groupBy("user_id", "category_id").agg(
        *[F.sum(c).alias(c) for c in ("view_count", "cart_count", "purchase_count")])
    return _joined_features(pairs_from_summary(summary), days, counts, now, config)


def _joined_features(
    pairs: DataFrame, days: DataFrame, categories: DataFrame, now: dt.datetime, config: FeatureConfig
) -> DataFrame:
    """Join three per-user aggregates, all hash-partitioned on user_id, so that the
    joins add no exchange of their own: the pair rollup (counts, spend, recency,
    dayparts), purchase days, and category maps."""
    users = _with_rates(_user_rollup(pairs, with_dayparts=True))
    users = users.join(days, "user_id", "left")
    users = _rfm_columns(users, config)
    users = users.join(category_preference_maps(categories, config), "user_id", "left")
    return nest_user_features(users, now)


def nest_user_features(flat: DataFrame, now: dt.datetime | Column) -> DataFrame:
    """Pack flat per-user metrics into the stored nested record layout."""
    stamp = now if isinstance(now, Column) else F.lit(now).cast("timestamp_ntz")
    total = F.col("total_events")
    return flat.select(
        F.col("user_id").cast("bigint").alias("user_id"),
        F.struct(
            F.col("total_events").cast("bigint").alias("total_events"),
            F.col("view_count").cast("bigint").alias("view_count"),
            F.col("cart_count").cast("bigint").alias("cart_count"),
            F.col("purchase_count").cast("bigint").alias("purchase_count"),
            F.col("total_spent").cast("double").alias("total_spent"),
            F.col("unique_products_interacted").cast("bigint").alias("unique_products_interacted"),
            F.col("unique_products_purchased").cast("bigint").alias("unique_products_purchased"),
        ).alias("basic_metrics"),
        F.struct(
            F.col("cart_conversion_rate").cast("double").alias("cart_conversion_rate"),
            F.col("purchase_conversion_rate").cast("double").alias("purchase_conversion_rate"),
        ).alias("conversion_metrics"),
        F.struct(
            F.col("recency").cast("bigint").alias("recency"),
            F.col("frequency").cast("bigint").alias("frequency"),
            F.col("monetary").cast("double").alias("monetary"),
            F.col("rfm_score"),
            F.col("activity_status"),
        ).alias("rfm_metrics"),
        F.coalesce(
            F.col("category_preferences"), F.create_map().cast("map<string,double>")
        ).alias("category_preferences"),
        F.struct(*_time_pattern_columns(total)).alias("time_patterns"),
        stamp.alias("last_updated"),
    )


def user_segment_view(users: DataFrame) -> DataFrame:
    """Narrow view of stored users: status, total spent and RFM segment.

    A NULL rfm_metrics, rfm_score or segment reads as 'Unknown'.
    """
    return users.select(
        "user_id",
        F.col("rfm_metrics.activity_status").alias("activity_status"),
        F.col("basic_metrics.total_spent").alias("total_spent"),
        F.coalesce(F.col("rfm_metrics.rfm_score.segment"), F.lit("Unknown")).alias("rfm_segment"),
    )
