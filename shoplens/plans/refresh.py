"""Store maintenance plans: upserts, incremental refresh and count checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.config import CART, PURCHASE, VIEW
from shoplens.operators.filters import is_type
from shoplens.plans.interactions import interaction_counts
from shoplens.plans.products import product_features
from shoplens.plans.users import user_activity

EVENT_TYPES = (VIEW, CART, PURCHASE)


def refresh_set(events: DataFrame, store: DataFrame) -> DataFrame:
    """Users with an event newer than their stored update, or not stored.

    Only user_id and last_updated are read from the store.
    """
    latest = events.groupBy("user_id").agg(F.max("event_time").alias("latest_event"))
    stored = store.select("user_id", "last_updated")
    stale = latest.join(stored, "user_id", "left").filter(
        F.col("last_updated").isNull() | (F.col("latest_event") > F.col("last_updated"))
    )
    return stale.select("user_id")


def segment_transitions(store: DataFrame, rfm: DataFrame) -> DataFrame:
    """Users per (stored segment, freshly built segment).

    from_segment is the stored RFM segment ('Unknown' when missing, 'New'
    for a user the store does not hold); to_segment is the segment of a
    fresh RFM build ('Absent' for a stored user without events in it). A full
    outer join on user_id, then a count per pair.
    """
    stored = store.select(
        "user_id", F.coalesce(F.col("rfm_metrics.rfm_score.segment"), F.lit("Unknown")).alias("_from")
    )
    fresh = rfm.select("user_id", F.col("segment").alias("_to"))
    pairs = stored.join(fresh, "user_id", "full_outer").select(
        F.coalesce(F.col("_from"), F.lit("New")).alias("from_segment"),
        F.coalesce(F.col("_to"), F.lit("Absent")).alias("to_segment"),
    )
    return pairs.groupBy("from_segment", "to_segment").agg(F.count(F.lit(1)).alias("users"))


def _stacked_totals(df: DataFrame, name: str) -> DataFrame:
    sums = df.agg(*[F.sum(f"{t}_count").cast("bigint").alias(t) for t in EVENT_TYPES])
    rows = ", ".join(f"'{t}', {t}" for t in EVENT_TYPES)
    return sums.select(F.expr(f"stack({len(EVENT_TYPES)}, {rows}) as (event_type, {name})"))


def feature_count_reconciliation(events: DataFrame, now: dt.datetime) -> DataFrame:
    """View, cart and purchase totals from the events and from each build.

    consistent is true when all four agree; a false row reports an event
    lost or doubled by a build. Every side is a one-row aggregate, so the
    final joins are over three rows each.
    """
    counted = events.agg(*[F.count_if(is_type(t)).cast("bigint").alias(f"{t}_count") for t in EVENT_TYPES])
    sides = [
        _stacked_totals(counted, "events"),
        _stacked_totals(user_activity(events), "user_total"),
        _stacked_totals(product_features(events, now), "product_total"),
        _stacked_totals(interaction_counts(events), "interaction_total"),
    ]
    out = sides[0]
    for side in sides[1:]:
        out = out.join(side, "event_type")
    totals = [F.coalesce(F.col(c), F.lit(0)) for c in ("events", "user_total", "product_total", "interaction_total")]
    consistent = (totals[0] == totals[1]) & (totals[0] == totals[2]) & (totals[0] == totals[3])
    order = F.array_position(F.array(*[F.lit(t) for t in EVENT_TYPES]), F.col("event_type"))
    return out.select(
        "event_type",
        *[t.cast("bigint").alias(c) for t, c in
          zip(totals, ("events", "user_total", "product_total", "interaction_total"))],
        consistent.alias("consistent"),
    ).orderBy(order)
