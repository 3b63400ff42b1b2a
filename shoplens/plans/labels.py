"""Seven-day purchase labels, the train/test split and class weights.

The label window of a stored user ends ``label_days`` after an anchor placed
back from the latest purchase in the log (M) by the user's stored recency.
Labels are an interval existence join: a purchase of the same user inside
(anchor, window_end]. The join is on user_id with the range as a residual
condition, and runs purchases-first so adaptive execution can split the
partitions of users with very many purchases.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.config import DEFAULT_FEATURES, DEFAULT_MODEL, PURCHASE, FeatureConfig, ModelConfig
from shoplens.functions.ids import seeded_fraction, seeded_hash
from shoplens.operators.filters import between_times, is_type, ntz

# Users are bucketed by the top 16 bits of their 32-bit hash to find the
# seeded draw's boundary without ranking all users in one place.
HASH_BUCKET_SHIFT = 16


def purchases(events: DataFrame) -> DataFrame:
    """Distinct (user_id, event_time) of exact 'purchase' events."""
    return events.filter(is_type(PURCHASE)).select("user_id", "event_time").distinct()


def label_windows(users: DataFrame, purchase_times: DataFrame, days: int = DEFAULT_MODEL.label_days) -> DataFrame:
    """Per stored user: anchor, window_end and whether the window is valid.

    anchor = M - recency days (24-hour days), window_end = anchor + days,
    valid = window_end <= M. A NULL recency, or no purchases at all, gives
    NULL times and valid false. M is a scalar subquery.
    """
    latest = purchase_times.select(F.max("event_time")).scalar()
    recency = F.col("rfm_metrics.recency")
    anchor = latest - F.make_dt_interval(days=recency.cast("int"))
    window_end = anchor + F.make_dt_interval(days=F.lit(days))
    return users.select(
        "user_id",
        anchor.alias("anchor"),
        window_end.alias("window_end"),
        F.coalesce(window_end <= latest, F.lit(False)).alias("valid"),
    )


def positive_users(windows: DataFrame, purchase_times: DataFrame) -> DataFrame:
    """Valid users with a purchase in (anchor, window_end]."""
    valid = windows.filter(F.col("valid"))
    p, w = purchase_times.alias("p"), valid.alias("w")
    cond = (
        (F.col("p.user_id") == F.col("w.user_id"))
        & (F.col("p.event_time") > F.col("w.anchor"))
        & (F.col("p.event_time") <= F.col("w.window_end"))
    )
    return p.join(w, cond, "inner").select(F.col("p.user_id").alias("user_id")).distinct()


def purchase_labels(windows: DataFrame, purchase_times: DataFrame) -> DataFrame:
    """Label 1 for valid users who bought inside their window, else 0."""
    positives = positive_users(windows, purchase_times).withColumn("hit", F.lit(1))
    return windows.join(positives, "user_id", "left").select(
        "user_id", F.coalesce(F.col("hit"), F.lit(0)).cast("int").alias("label")
    )


def label_diagnostics(windows: DataFrame, labels: DataFrame, purchase_times: DataFrame) -> DataFrame:
    """One row: purchase and anchor ranges, valid/total users, label counts."""
    p = purchase_times.agg(F.min("event_time").alias("first_purchase"), F.max("event_time").alias("last_purchase"))
    w = windows.agg(
        F.min("anchor").alias("first_anchor"),
        F.max("anchor").alias("last_anchor"),
        F.count_if(F.col("valid")).cast("bigint").alias("valid_users"),
        F.count(F.lit(1)).alias("total_users"),
    )
    lab = labels.agg(
        F.count_if(F.col("label") == 1).cast("bigint").alias("positives"),
        F.count_if(F.col("label") == 0).cast("bigint").alias("negatives"),
    )
    return p.select(
        "first_purchase",
        "last_purchase",
        w.select("first_anchor").scalar().alias("first_anchor"),
        w.select("last_anchor").scalar().alias("last_anchor"),
        w.select("valid_users").scalar().alias("valid_users"),
        w.select("total_users").scalar().alias("total_users"),
        lab.select("positives").scalar().alias("positives"),
        lab.select("negatives").scalar().alias("negatives"),
    )


def seed_positive_labels(labels: DataFrame, seed: int | str = DEFAULT_MODEL.seed,
                         fraction: float = DEFAULT_MODEL.seed_fraction) -> DataFrame:
    """When only one label occurs, set a seeded tenth of users to 1.

    With n users, the floor(fraction * n) users with the smallest
    ``seeded_hash`` (ties by user_id) get label 1. The draw is exact without
    a global sort: users are counted per hash bucket (at most 65,536 rows),
    a running total over the buckets finds the boundary bucket, and only that
    bucket's users are ranked. With both labels present nothing changes.
    """
    h = seeded_hash(F.col("user_id"), seed)
    hashed = labels.withColumns({"_h": h, "_bucket": F.shiftright(h, HASH_BUCKET_SHIFT)})
    n = labels.select(F.count(F.lit(1))).scalar()
    classes = labels.select(F.count_distinct("label")).scalar()
    k = F.floor(n * F.lit(fraction))

    buckets = hashed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    running = buckets.withColumn(
        "_through", F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0))
    )
    boundary = running.filter(F.col("_through") >= k).select(F.min("_bucket")).scalar()
    before = running.filter(F.col("_bucket") < boundary).select(F.coalesce(F.sum("_n"), F.lit(0))).scalar()

    edge = hashed.filter(F.col("_bucket") == boundary).select(
        "user_id", F.row_number().over(Window.partitionBy("_bucket").orderBy("_h", "user_id")).alias("_pos")
    )
    chosen_edge = edge.filter(F.col("_pos") <= k - before).select("user_id", F.lit(True).alias("_edge"))
    drawn = (F.col("_bucket") < boundary) | F.coalesce(F.col("_edge"), F.lit(False))
    reseed = (classes == 1) & (k > 0) & drawn
    return hashed.join(chosen_edge, "user_id", "left").select(
        "user_id", F.when(reseed, F.lit(1)).otherwise(F.col("label")).cast("int").alias("label")
    )


def split_column(user_id: Column, config: ModelConfig = DEFAULT_MODEL) -> Column:
    """'test' when the seeded hash fraction is below ``test_fraction``."""
    return F.when(seeded_fraction(user_id, config.seed) < F.lit(config.test_fraction), F.lit("test")).otherwise(
        F.lit("train")
    )


def train_test_split(users: DataFrame, config: ModelConfig = DEFAULT_MODEL) -> DataFrame:
    """Per user a 'train' or 'test' split that depends only on the user id."""
    return users.select("user_id", split_column(F.col("user_id"), config).alias("split"))


def class_weights(train: DataFrame) -> DataFrame:
    """Balanced weights n / (k * n_c) for each label present in ``train``."""
    counts = train.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
    n = counts.select(F.sum("rows")).scalar()
    k = counts.select(F.count(F.lit(1))).scalar()
    return counts.select(
        F.col("label").cast("int").alias("label"),
        "rows",
        (n.cast("double") / (k * F.col("rows"))).alias("weight"),
    ).orderBy("label")


TRAINING_FIELDS = (
    ("basic_metrics", "total_events"),
    ("basic_metrics", "view_count"),
    ("basic_metrics", "cart_count"),
    ("basic_metrics", "purchase_count"),
    ("basic_metrics", "total_spent"),
    ("basic_metrics", "unique_products_interacted"),
    ("conversion_metrics", "cart_conversion_rate"),
    ("conversion_metrics", "purchase_conversion_rate"),
    ("rfm_metrics", "recency"),
    ("rfm_metrics", "frequency"),
    ("rfm_metrics", "monetary"),
)


def training_matrix(users: DataFrame, labels: DataFrame) -> DataFrame:
    """The eleven stored model features per user (NULLs kept) and the label."""
    features = users.select("user_id", *[F.col(f"{rec}.{leaf}").alias(leaf) for rec, leaf in TRAINING_FIELDS])
    return features.join(labels, "user_id", "left").withColumn(
        "label", F.coalesce(F.col("label"), F.lit(0)).cast("int")
    )


def fixed_anchor_labels(events: DataFrame, anchor: dt.datetime, config: FeatureConfig = DEFAULT_FEATURES,
                        days: int = DEFAULT_MODEL.label_days) -> DataFrame:
    """Users active in [cutoff, anchor], labelled 1 if they buy in (anchor, anchor + days]."""
    seen = between_times(events, config.cutoff, anchor).select("user_id").distinct()
    end = anchor + dt.timedelta(days=days)
    t = F.col("event_time")
    buyers = (
        events.filter(is_type(PURCHASE) & (t > ntz(anchor)) & (t <= ntz(end)))
        .select("user_id")
        .distinct()
        .withColumn("hit", F.lit(1))
    )
    return seen.join(buyers, "user_id", "left").select(
        "user_id", F.coalesce(F.col("hit"), F.lit(0)).cast("int").alias("label")
    )
